"""Queries that apply each corpus operator to the full ``documents`` or ``embeddings`` table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.errors import MissingInputError
from cohortline.llm.bit_search import approximate_top_k
from cohortline.llm.byte_bpe import ByteBpe, encode_texts
from cohortline.llm.kd_search import exact_top_k
from cohortline.llm.language_model import fit_language_model
from cohortline.llm.licenses import scan_licenses
from cohortline.llm.mixing import Mix, mix_sources
from cohortline.llm.quality import QualityClassifier, fit_classifier
from cohortline.llm.simhash import find_near_duplicate_groups
from cohortline.llm.token_counts import count_tokens
from cohortline.llm.token_files import read_token_files, write_token_files
from cohortline.runtime import create_scratch_dir
from cohortline.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _sample_every_nth(n: int, vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % n == 0)


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train the classifier on four of five label folds, holding out the first for testing."""
    return fit_classifier(documents, labels.filter(_assign_fold(5) != 0))


def build_cyclic_mix(documents: DataFrame) -> Mix:
    """Build a corpus-sized mix whose weights cycle through 1, 2, 3 over the sources, sorted by name with nulls last."""
    return mix_sources(
        documents,
        (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1,
    )


def range_coded_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document's offset, token count and checksum."""
    path = f"{create_scratch_dir(spark, 'tokens')}/blocks"
    vocab_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, vocab_path, END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours of every 100th embedding, by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(_sample_every_nth(100, vectors), vectors, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = train_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    ).classify(documents)
    return scored.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`build_cyclic_mix` samples from each document."""
    return build_cyclic_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).taken_words()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, with counts of tokens and characters covered."""
    vocabulary = ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0))
        .cast("long")
        .alias("n_chars"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th embedding, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(_sample_every_nth(20, vectors), vectors, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    scores = fit_language_model(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
