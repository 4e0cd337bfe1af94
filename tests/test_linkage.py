"""Tests that salted joins match plain joins exactly and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from cohortline.errors import UnusableInputError
from cohortline.operators import linkage
from cohortline.operators.cohort import link_examinations
from cohortline.operators.frames import create_local_frame, sum_counters_by_key
from cohortline.runtime import materialize
from tests.comparison import assert_rows_equal


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(linkage, "MIN_SLICE_ROWS", 10)


def table(spark, value_col, keys):
    return create_local_frame(
        spark,
        [(key, i % 7) for i, key in enumerate(keys)],
        f"key string, {value_col} int",
    )


@pytest.fixture
def left(spark, small_slices):
    return table(
        spark,
        "a",
        ["both"] * 30
        + ["left"] * 40
        + ["lonely"] * 30
        + [None] * 30
        + ["right", "x", "y"],
    )


@pytest.fixture
def right(spark):
    return table(
        spark, "b", ["both"] * 25 + ["right"] * 60 + [None] * 30 + ["left", "x", "z"]
    )


def test_only_hot_keys_are_salted(left, right):
    key_hashes = dict(left.select("key", F.xxhash64("key")).collect())
    left_hot, right_hot = linkage.find_hot_keys([left, right], ["key"], "left")
    assert left_hot == {
        key_hashes["both"]: 9,
        key_hashes["left"]: 4,
        key_hashes["lonely"]: 3,
        key_hashes[None]: 3,
    }
    assert right_hot == {key_hashes["both"]: 8, key_hashes["right"]: 6}


def test_sampling_detects_hot_key_in_large_table(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1L, id) AS key")
    (key_hash,) = df.filter("key = -1").select(F.xxhash64("key")).first()
    assert linkage.find_hot_keys([df], ["key"]) == [{key_hash: 6}]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_chained_salted_joins_match_plain_joins(spark, left, right, how):
    third_df = table(spark, "c", ["x"] * 40 + ["both", "right"])
    expected = left.join(right, "key", how).join(third_df, "key", how).collect()
    assert_rows_equal(
        linkage.join_tables(left, [right, third_df], ["key"], how), expected
    )


def test_salted_left_join_is_correct_with_false_positive_hot_keys(left, right):
    hot_keys = {
        key_hash: 20 for (key_hash,) in left.select(F.xxhash64("key")).collect()
    }
    joined_df = linkage.salted_join(left, right, ["key"], "left", hot_keys, hot_keys)
    assert_rows_equal(joined_df, left.join(right, "key", "left").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_plain_join(left, right, how):
    lookup_df = right.groupBy("key").count()
    assert_rows_equal(
        linkage.look_up(left, lookup_df, ["key"], how),
        left.join(lookup_df, "key", how).collect(),
    )


def test_join_distributes_duplicate_rows_across_partitions(spark, small_slices):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = session.range(32_000, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = linkage.join_tables(
        duplicates_df, [session.range(5).toDF("key")], ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 16_000


def measure_partition_skew(df):
    """Return the total row count and the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return sum(partition_sizes), max(partition_sizes) / sum(partition_sizes)


def test_join_distributes_duplicate_rows_from_single_partition(spark):
    duplicates_df = materialize(
        spark.range(200_000, numPartitions=1).selectExpr("0L AS key")
    )
    n_rows, skew = measure_partition_skew(
        linkage.join_tables(duplicates_df, [spark.range(5).toDF("key")], ["key"])
    )
    assert n_rows == 200_000 and skew < 0.35


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_distributes_key_skewed_only_by_fan_out(spark, how):
    df = spark.range(200_000).selectExpr("if(id % 22 = 0, -1L, id) AS key", "id")
    n_rows, skew = measure_partition_skew(
        linkage.join_tables(df, [df.withColumnRenamed("id", "other")], ["key"], how)
    )
    assert n_rows == 9091**2 + 200_000 - 9091 and skew < 0.25


def test_link_examinations_distributes_hot_household_key(spark):
    def make_persons_df(n_rows, hot_key_interval, line_number_expr):
        household_expr = f"if(id % {hot_key_interval} = 0, -1L, id) AS household"
        return materialize(
            spark.range(n_rows).selectExpr(
                "2024 AS anio", household_expr, line_number_expr, "id"
            )
        )

    women_df = make_persons_df(100_000, 200, "1L AS v003").withColumn(
        "caseid", F.col("id").cast("string")
    )
    n_rows, skew = measure_partition_skew(
        link_examinations(
            women_df, make_persons_df(100_000, 25, "1L AS qsnumero"), ["id"]
        )
    )
    assert n_rows == 500 * 4000 + 96_000 and skew < 0.25


def test_low_frequency_duplicate_keys_are_not_salted(spark):
    df = spark.range(1_000_000).selectExpr("id div 3 AS key")
    assert linkage.find_hot_keys([df] * 4, ["key"]) == [{}] * 4


def test_join_side_with_hot_keys_is_not_broadcast(left, right, capsys):
    linkage.join_tables(left, [right], ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_shared_column_is_taken_from_base_table(spark):
    joined_df = linkage.join_tables(
        table(spark, "a", ["k"]), [table(spark, "a", ["j", "k"])], ["key"]
    )
    assert_rows_equal(joined_df, [("k", 0)])


@pytest.mark.parametrize("limit", [0, 100])
def test_join_group_summary_matches_plain_join_with_and_without_broadcast(
    left, monkeypatch, limit
):
    monkeypatch.setattr(linkage, "MAX_BROADCAST_ROWS", limit)
    counts_df = left.groupBy("key").count()
    assert_rows_equal(
        linkage.join_group_summary(left, counts_df, ["key"]),
        left.join(counts_df, "key").collect(),
    )


def test_counters_default_to_zero_for_missing_keys(spark):
    first_df = table(spark, "a", ["k", "k", None])
    second_df = table(spark, "b", ["j", "k"])
    counts_df = sum_counters_by_key(
        ["key"],
        (first_df, {"n": 1, "positive": F.col("a") > 0}),
        (second_df, {"sum": F.col("b")}),
    )
    assert_rows_equal(counts_df, [("k", 2, 1, 1), ("j", 0, 0, 0), (None, 1, 1, 0)])


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(UnusableInputError, match="twice"):
        linkage.require_unique(
            table(spark, "a", ["once", "twice", "twice"]), ["key"], "the table"
        )
