"""Content-based row keys for joining per-row results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.cells import quoted


def row_key(documents: DataFrame, id_column: str) -> Column:
    """Build a join key that sorts by id (nulls last) and distinguishes rows by a hash of all columns."""
    columns = [F.col(quoted(name)) for name in documents.columns]
    digest = F.xxhash64(
        *[
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        ]
    )
    return F.struct(
        F.col(id_column).isNull().alias("no_id"),
        F.col(id_column).alias("id"),
        digest.alias("digest"),
    )


def join_source_rows(
    results: DataFrame, documents: DataFrame, id_column: str
) -> DataFrame:
    """Join each result to its source document on ``row_key``, adding the document as the struct column ``row``.

    Duplicate rows are dropped before the shuffle, so they cannot cause partition skew.
    """
    # Match the other side's key type exactly so the deduplication and the join share one shuffle of the documents.
    join_key = row_key(documents, id_column).cast(results.schema["row_key"].dataType)
    keyed_df = documents.select(join_key.alias("row_key"), F.struct("*").alias("row"))
    return keyed_df.dropDuplicates(["row_key"]).join(results, "row_key")
