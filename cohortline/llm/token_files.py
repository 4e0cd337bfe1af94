"""Read and write a tokenized corpus as files of range-coded blocks, sorted by document id.

Each shard is a Parquet file with one row per block, so Spark handles commits, splits and retries on any
storage backend. A row holds the ``block`` (see :mod:`cohortline.llm.range_coder`), its ``shard``, its token offset
in the shard (``position``), its ``n_tokens``, and the ``doc_ids`` and ``lengths`` of the complete documents in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.ragged import from_binary, sizes_to_offsets, to_binary, to_lists
from cohortline.llm.range_coder import decode_block, encode_block
from cohortline.llm.tokenizing import BatchTokenizer
from cohortline.llm.workers import broadcast_model, iter_text_chunks, encode_utf8
from cohortline.runtime import collect_summary

BLOCK_TOKENS = 2_000_000
MAX_SHARDS = 2_000_000

_BLOCK_SCHEMA = "shard int, position long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
# Tuned for a small number of large, already compressed rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, eos_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            ids, offsets = tokenizer.encode(batch["text"][chunk])
            ids_with_eos = to_binary(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], "ids": ids_with_eos}
            )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch tokenized documents into blocks, ending each at the document that reaches ``block_tokens``."""
    pending, remaining_tokens = [], block_tokens
    for batch in batches:
        offsets = from_binary(batch["ids"], "<i4")[1]
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_tokens))
        ) < len(offsets):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
            remaining_tokens = block_tokens
            start = end
        pending.append(batch[start:])
        remaining_tokens -= offsets[-1] - offsets[start]
    if remaining_tokens < block_tokens:
        yield pa.concat_batches(pending)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document, append ``eos_id``, and write the token ids to a new directory at ``path``.

    Null and empty texts produce only the EOS token. Documents are never split, so a block can exceed
    ``block_tokens``. Null ids sort first, and rows with duplicate ids are all written in a deterministic
    order. Other columns are ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """
    tokenizer_broadcast = broadcast_model(
        documents.sparkSession,
        BatchTokenizer(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, position = tokenizer_broadcast.value, 0
        for block_docs in _group_into_blocks(
            _tokenize_batches(batches, tokenizer, eos_id), block_tokens
        ):
            ids, offsets = from_binary(block_docs["ids"], "<i4")
            list_offsets = np.array([0, len(block_docs)])
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "position": [position],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_lists(block_docs["doc_id"], list_offsets),
                    "lengths": to_lists(np.diff(offsets), list_offsets),
                    "block": [encode_block(ids, int(ids.max()) + 1)],
                }
            )
            position += len(ids)

    texts_df = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        encode_utf8(text_column).alias("text"),
    )
    sort_keys = ["doc_id", "digest"]
    sorted_df = (
        texts_df.withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    sorted_df.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_token_files`, decoding and verifying blocks in parallel.

    Returns one row per document with ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens``
    (including EOS) and ``ids`` (packed little-endian 32-bit integers). A corrupt block fails the job.
    """
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    shard_sizes = dict(
        sorted(
            collect_summary(
                blocks_df.groupBy("shard").sum("n_tokens"), "shards", MAX_SHARDS
            )
        )
    )
    shard_offsets = broadcast_model(
        spark,
        dict(zip(shard_sizes, sizes_to_offsets(list(shard_sizes.values())).tolist())),
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            offsets = sizes_to_offsets(row["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": shard_offsets.value[row["shard"].as_py()]
                    + row["position"].as_py()
                    + offsets[:-1],
                    "n_tokens": row["lengths"].values,
                    "ids": to_binary(decode_block(row["block"].as_py()), offsets),
                }
            )

    return blocks_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
