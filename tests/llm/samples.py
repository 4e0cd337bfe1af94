"""Sample documents and vectors for tests. All text is synthetic, and malformed-looking values are intentional."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.frames import create_local_frame

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "block bucket component_id digest features fingerprint id ids label n n_tokens notices origin rank row row_key "
    "salt score shard size start taken target vector weight word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS  ",
    "It's what they've said: 'hello', (twice)!!  12.50 or 1,000?\n\n\nNext  line \r\n",
    "ÉCOLE école Straße ΟΔΟΣ İstanbul é ́x naïve.",
    "漢字かな交じり文。 😀👨‍👩‍👧 𝔘𝔫𝔦 \U0010fffd\U0010fffd",
    "no break    \n　 wide\u0085 space\x1c \x00nul ﻿",
    "before<|endoftext|>after <s> </s> <unk> <0x41> ▁mark",
    "a" * 3000,
    "again and again and again and again and again and again",
]


def generate_text(
    n_words: int, seed: int, syllables: str = "ka lo mi ren tu sha ve dor"
) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def make_edge_case_rows(
    long_text_words: int = 20_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows covering every edge-case text, a long text, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(long_text_words, seed=0)], start=-2)
    )
    return [
        *rows,
        rows[5],
        (rows[3][0], "another text under a used id"),
        (None, "a text without an id"),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"not the {name}") for name in CLASHING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any columns in ``schema_suffix`` and ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        create_local_frame(
            spark, rows, "doc_id long, text string" + schema_suffix
        ).coalesce(2)
    )


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        create_local_frame(spark, rows, "vec_id long, embedding array<float>").coalesce(
            2
        )
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def read_document_texts(data_dir: str) -> dict[int, str]:
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
