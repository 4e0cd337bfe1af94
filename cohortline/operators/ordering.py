"""Running totals, exact medians and row numbers without shuffling a whole group to one task.

A window over a group sorts that group in a single task. This module instead range-partitions the values
into buckets at approximate quantiles. Each bucket is summed independently and then offset by the total
of the preceding buckets. The bucket boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortline.operators.frames import union_by_name
from cohortline.runtime import materialize_with_count, get_shuffle_partitions

BUCKET_ROWS = 32_768
BUCKETS_PER_PARTITION = 4
SAMPLE_PER_BUCKET = 200
COPIES_PER_RUN = 10_000


def _with_buckets(df: DataFrame, n_rows: int, name: str) -> DataFrame:
    """Add a quantile ``bucket`` that increases with column ``name``, targeting ``BUCKET_ROWS`` rows per bucket."""
    n_buckets = min(
        math.ceil(n_rows / BUCKET_ROWS),
        BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    sample_df = df.sample(min(1.0, SAMPLE_PER_BUCKET * n_buckets / n_rows), seed=0)
    quantiles = sample_df.approxQuantile(
        name, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(splits=splits, inputCol=name, outputCol="bucket").transform(df)


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``<column>_before`` and ``<column>_total`` for each integer column in ``sum_cols``.

    The first sums the group's preceding rows in ``order_by`` order; the second sums all its rows.
    ``order_by`` must uniquely identify rows within a group, and its first column must be numeric,
    finite and nearly unique on its own; aggregate duplicate values first.
    """
    df, n_rows = materialize_with_count(df)
    group_window = Window.partitionBy(*group_by)
    frame = (Window.unboundedPreceding, Window.currentRow)
    if n_rows <= BUCKET_ROWS:
        prefix_sums = _preceding_sums(
            sum_cols, group_window.orderBy(*order_by).rowsBetween(*frame)
        )
        return df.withColumns(
            prefix_sums
            | {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
        )

    df = _with_buckets(df, n_rows, order_by[0])
    bucket_sums_df = df.groupBy(*group_by, "bucket").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    prefix_sums = _preceding_sums(
        sum_cols, group_window.orderBy("bucket").rowsBetween(*frame)
    )
    # Prepend an offset row to each bucket, holding the sum of the preceding buckets and the group total.
    offsets_df = bucket_sums_df.select(
        *group_by,
        "bucket",
        F.lit(True).alias("opens"),
        *[prefix_sums[f"{name}_before"].alias(name) for name in sum_cols],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
    )
    bucket_window = (
        Window.partitionBy(*group_by, "bucket")
        .orderBy(F.desc_nulls_last("opens"), *order_by)
        .rowsBetween(*frame)
    )
    sum_exprs = _preceding_sums(sum_cols, bucket_window)
    sum_exprs |= {
        f"{name}_total": F.max(f"{name}_total").over(bucket_window) for name in sum_cols
    }
    totals_df = (
        union_by_name([df, offsets_df])
        .withColumns(sum_exprs)
        .filter(F.col("opens").isNull())
    )
    return totals_df.select(*df.columns, *sum_exprs).drop("bucket")


def _preceding_sums(sum_cols: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {
        f"{name}_before": F.sum(name).over(window) - F.col(name) for name in sum_cols
    }


def cumulative_value_counts(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null ``value``s with their count ``n``, ``n_before`` and ``n_total``."""
    counts_df = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*group_by, "value")
        .agg(F.count("*").alias("n"))
    )
    return running_totals(counts_df, group_by, ["value"], ["n"])


def median() -> Column:
    """Aggregate one group of :func:`cumulative_value_counts` to its exact median."""
    n_before = F.col("n_before")
    n_total = F.col("n_total")
    lower_median = F.min(F.when(2 * (n_before + F.col("n")) >= n_total, F.col("value")))
    upper_median = F.max(F.when(2 * n_before <= n_total, F.col("value")))
    return (lower_median + upper_median) / 2


def mode() -> Column:
    """Aggregate one group of :func:`cumulative_value_counts` to its most frequent value (the smallest on ties)."""
    return F.max(F.struct("n", -F.col("value"), "value"))["value"]


def assign_row_ids(df: DataFrame) -> DataFrame:
    """Add a consecutive ``row_id``, starting at 1, that depends only on the table's content.

    Duplicate rows get adjacent ids. They are aggregated into one row with a count and then exploded
    in small chunks, so even a table of mostly duplicates is numbered without skew.
    """
    columns = df.columns
    distinct_df = (
        df.groupBy(columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("digest", F.xxhash64(*columns))
    )
    offsets_df = running_totals(distinct_df, [], ["digest", *columns], ["copies"])
    last_id = F.col("copies_before") + F.col("copies")
    chunk_start = F.explode(
        F.sequence(F.col("copies_before") + 1, last_id, F.lit(COPIES_PER_RUN))
    )
    chunks_df = offsets_df.select(
        *columns, last_id.alias("last_id"), chunk_start.alias("start")
    )
    chunks_df = chunks_df.repartition(get_shuffle_partitions(df.sparkSession), "start")
    row_ids = F.sequence(
        "start", F.least(F.col("start") + (COPIES_PER_RUN - 1), "last_id")
    )
    return chunks_df.select(F.explode(row_ids).alias("row_id"), *columns)
