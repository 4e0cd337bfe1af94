"""Tests for the stratified split: exact sizes, determinism and independence from row order."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortline.errors import UnusableInputError
from cohortline.functions.draws import random_bits
from cohortline.operators import splitting
from cohortline.plans.features import stratified_split


def make_labelled_df(spark, n_rows):
    row_id = F.col("row_id")
    target = F.when(row_id < n_rows // 11, 1).when(row_id < n_rows - 3, 0)
    return spark.range(n_rows).toDF("row_id").withColumn("target", target)


def held_out(split_df):
    return {row.row_id for row in split_df.filter("subset = 'test'").collect()}


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=4))
def test_allocated_counts_sum_to_test_size_and_are_proportional(sizes):
    test_counts = splitting.allocate_test_counts(dict(enumerate(sizes)))
    n_test = math.ceil(splitting.TEST_SHARE * sum(sizes))
    assert sum(test_counts.values()) == n_test
    assert all(
        abs(test_counts[label] * sum(sizes) - n_test * size) < sum(sizes)
        for label, size in enumerate(sizes)
    )


def test_remainder_ties_are_broken_by_smaller_label():
    assert splitting.allocate_test_counts({1: 5, 0: 5}) == {0: 2, 1: 1}


@pytest.mark.parametrize("bits", [2, 10])
def test_holds_out_rows_with_lowest_random_keys_per_class(spark, monkeypatch, bits):
    monkeypatch.setattr(splitting, "BITS_PER_PASS", bits)
    monkeypatch.setattr(splitting, "MAX_LISTED_DRAWS", 2**bits)
    df = make_labelled_df(spark, 20_003)
    test_counts = splitting.allocate_test_counts({1: 1818, 0: 18182})
    rank = F.row_number().over(
        Window.partitionBy("target").orderBy(
            random_bits(F.col("row_id"), 2023, "split")
        )
    )
    ranked = df.dropna().withColumn("place", rank).collect()
    assert held_out(splitting.split_rows(df)) == {
        row.row_id for row in ranked if row.place <= test_counts[row.target]
    }


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = make_labelled_df(spark, 5_003)
    test_ids = held_out(splitting.split_rows(df))
    assert (
        held_out(
            splitting.split_rows(
                df.repartition(5).sortWithinPartitions(F.desc("row_id"))
            )
        )
        == test_ids
    )
    assert len(test_ids & held_out(splitting.split_rows(df, seed=1))) == pytest.approx(
        0.3 * 1500, rel=0.15
    )
    assert sum(test_ids) / len(test_ids) == pytest.approx(2_500, rel=0.05)


def test_split_is_empty_without_labelled_rows(spark):
    assert splitting.split_rows(make_labelled_df(spark, 3)).count() == 0


def test_rejects_duplicate_row_ids(spark):
    with pytest.raises(UnusableInputError, match="unique row_id"):
        splitting.split_rows(
            make_labelled_df(spark, 100).withColumn("row_id", F.lit(1))
        )


def test_cohort_split_matches_allocated_counts(spark, odd_dir):
    rows = stratified_split(spark, odd_dir).collect()
    assert (
        len(rows)
        == spark.read.parquet(f"{odd_dir}/cohort_rows.parquet")
        .dropna(subset="target")
        .count()
    )
    test_counts = Counter(row.target for row in rows if row.subset == "test")
    assert test_counts == splitting.allocate_test_counts(
        Counter(row.target for row in rows)
    )
