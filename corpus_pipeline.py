"""Corpus preparation pipeline: quality filtering, near-duplicate removal, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input schema. Null text is treated as an empty string, and
empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.byte_bpe import ByteBpe, encode_texts
from cohortline.llm.queries import (
    BYTE_RANKS,
    build_cyclic_mix,
    train_quality_classifier,
    resolve_tokenizer_path,
)
from cohortline.llm.simhash import drop_near_duplicates
from cohortline.runtime import materialize, materialize_result
from cohortline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Duplicate rows get the same decision."""
    return train_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning a row per sampled document and epoch with the sampled text and ``n_chars``.

    Documents from small sources appear up to three times with the same id; documents with no words are dropped.
    """
    mixed_df = build_cyclic_mix(docs).mixed_documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE and return ``doc_id``, ``n_tokens`` and ``ids``."""
    encoded_df = encode_texts(
        docs, ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS)), offsets=False
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("byte_bpe", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
