"""Helpers for running Python on executors: distributing code and models, and processing text in bounded chunks."""

from __future__ import annotations

import io
import pickle
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortline.errors import UnusableInputError
from cohortline.runtime import create_scratch_dir
from cohortline.sources import filesystem

CHUNK_BYTES = 2 << 20
MAX_MODEL_BYTES = 256 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, even if it is not installed there."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark, package_dir.name)
    path = f"{scratch_dir}/{Path(scratch_dir).name}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Validate a model's size and broadcast it. Each worker reuses its copy, including cached state, across tasks."""
    if (n_bytes := len(pickle.dumps(model))) > MAX_MODEL_BYTES:
        raise UnusableInputError(
            f"a model of {n_bytes:,} bytes is too large to send to every executor"
        )
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``CHUNK_BYTES``, to bound worker memory regardless of batch size."""
    yield from chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    pa.default_memory_pool().release_unused()


def encode_utf8(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text_column: str,
    return_type: str,
) -> Column:
    """Apply ``func`` to chunks of texts encoded by :func:`encode_utf8`. It must return one value per text."""
    broadcast_func = broadcast_model(spark, func)

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                broadcast_func.value(texts[chunk]) for chunk in iter_text_chunks(texts)
            )

    return F.arrow_udf(map_chunks, return_type)(encode_utf8(text_column))
