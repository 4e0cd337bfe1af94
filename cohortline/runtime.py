"""Spark runtime utilities: shared scratch space, durable intermediate results and bounded collects."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from cohortline.errors import StudyError, UnusableInputError
from cohortline.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_SUMMARY_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8

# Temporary directories created inside the innermost active `intermediates` block.
_scoped_temp_dirs: ContextVar[list[str] | None] = ContextVar(
    "block_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a folder that goes with the application.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise StudyError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/cohortline-{uuid.uuid4().hex}"
        filesystem.create_dir(spark, checkpoint_dir, temporary=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the checkpoint directory, to be deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem.create_dir(spark, path, temporary=True)
    return path


def create_scoped_temp_dir(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted when the enclosing :func:`intermediates` block exits."""
    path = create_scratch_dir(spark, "temporary")
    if (temp_dirs := _scoped_temp_dirs.get()) is not None:
        temp_dirs.append(path)
    return path


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized in this block on exit. DataFrames that read it must not outlive the block."""
    temp_dirs: list[str] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for path in temp_dirs:
            filesystem.remove_created_dir(spark, path)


def releases_intermediates(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to run inside :func:`intermediates`.

    The job must take the session as its first argument, and its result must not depend on intermediate data.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Result:
        with intermediates(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _write_and_reread(frame: DataFrame, temp_dir: str) -> DataFrame:
    frame.write.parquet(f"{temp_dir}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{temp_dir}/rows")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it can be reused even after executor loss.

    Parquet is much faster to read than a checkpoint, supports column pruning and gives the optimizer size statistics.
    """
    return _write_and_reread(frame, create_scoped_temp_dir(frame.sparkSession))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate data it created."""
    result_dir = create_scoped_temp_dir(spark)
    with intermediates(spark):
        return _write_and_reread(build_df(), result_dir)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, computed in the same pass."""
    frame, observation = observe_metrics(frame, {"n_rows": F.count("*")})
    return materialize(frame), observation.get["n_rows"]


def materialize_preserving_layout(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, this preserves partitioning and row order."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if statistics are missing."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_plan_leaves(frame: DataFrame) -> list:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def get_input_paths(frame: DataFrame) -> list[str]:
    """Return a DataFrame's root input paths. Unlike ``inputFiles``, this does not list the files under them."""
    relations = [
        leaf.relation()
        for leaf in _get_plan_leaves(frame)
        if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    paths = []
    for relation in file_relations:
        base_path = relation.options().get("basePath")
        paths += (
            [base_path.get()]
            if base_path.isDefined()
            else relation.location().rootPaths().mkString("\n").splitlines()
        )
    return paths


def is_derived(frame: DataFrame, col_name: str) -> bool:
    """Return whether a column is computed rather than read directly from a source."""
    attributes = frame.select(col_name)._jdf.queryExecution().analyzed().outputSet()
    return not any(
        attributes.subsetOf(leaf.outputSet()) for leaf in _get_plan_leaves(frame)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost cache blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def collect_summary(
    frame: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver, and fail rather than truncate if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise UnusableInputError(f"expected at most {limit:,} {description}")
    return rows


def observe_metrics(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach named aggregates that the next action, usually a write, computes without an extra pass."""
    observation = Observation()
    return (
        frame.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Submit independent Spark jobs from a thread pool, so that short stages do not leave executors idle.

    Results are in the order of ``items``. Each call to ``func`` inherits the caller's job group, tags and context.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda func: func(), funcs)
