"""Stratified random train/test split with exact sizes, without sorting or shuffling the rows.

Each row gets a pseudorandom draw derived from its ``row_id``, and the rows with the lowest draws in
each class form the test set. This needs only one cutoff per class, which is found by building
histograms over progressively longer bit prefixes of the draws.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import SEED
from cohortline.errors import UnusableInputError
from cohortline.functions.draws import random_bits
from cohortline.operators.ordering import running_totals
from cohortline.runtime import collect_summary

TEST_SHARE = Fraction(3, 10)
TRAIN, TEST = "train", "test"

BITS_PER_PASS = 10
MAX_LISTED_DRAWS = 2**BITS_PER_PASS


def allocate_test_counts(
    class_sizes: Mapping[int, int], test_share: Fraction = TEST_SHARE
) -> dict[int, int]:
    """Allocate the rounded-up test size across classes by largest remainder, breaking ties by smallest label."""
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(test_share * n_rows)
    quotas = {label: n_test * size // n_rows for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % n_rows), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass(frozen=True)
class _CutoffRange:
    """An inclusive range containing ``size`` draws, of which the ``rank``-th lowest is the class's cutoff."""

    low: int
    high: int
    rank: int
    size: int


def _build_histograms(draws_df: DataFrame, shift: int) -> dict[int, Counter]:
    counts_df = draws_df.groupBy("target", F.shiftright("draw", shift)).count()
    histograms: dict[int, Counter] = {}
    for label, prefix, size in collect_summary(
        counts_df, "histogram cells; the target has too many classes"
    ):
        histograms.setdefault(label, Counter())[prefix] = size
    return histograms


def _find_cutoff_range(histogram: Counter, shift: int, rank: int) -> _CutoffRange:
    for prefix, size in sorted(histogram.items()):
        if rank <= size:
            return _CutoffRange(
                prefix << shift, ((prefix + 1) << shift) - 1, rank, size
            )
        rank -= size
    raise UnusableInputError("the rows changed while they were being split")


def _find_cutoffs(draws_df: DataFrame, test_share: Fraction) -> dict[int, int]:
    """Return the inclusive upper bound on test set draws for each class that has test rows."""
    shift = 64 - BITS_PER_PASS
    histograms = _build_histograms(draws_df, shift)
    quotas = allocate_test_counts(
        {label: histogram.total() for label, histogram in histograms.items()},
        test_share,
    )
    ranges = {
        label: _find_cutoff_range(histograms[label], shift, quota)
        for label, quota in quotas.items()
        if quota
    }
    while unresolved := {label: r for label, r in ranges.items() if r.rank < r.size}:
        if shift == 0:
            raise UnusableInputError("an exact split needs a unique row_id")
        can_collect_draws = all(r.size <= MAX_LISTED_DRAWS for r in unresolved.values())
        shift = 0 if can_collect_draws else max(0, shift - BITS_PER_PASS)
        filters = [
            (F.col("target") == label) & F.col("draw").between(r.low, r.high)
            for label, r in unresolved.items()
        ]
        histograms = _build_histograms(
            draws_df.filter(reduce(operator.or_, filters)), shift
        )
        ranges |= {
            label: _find_cutoff_range(histograms[label], shift, r.rank)
            for label, r in unresolved.items()
        }
    return {label: r.high for label, r in ranges.items()}


def split_rows(
    df: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a ``subset`` column of ``train`` or ``test``, stratified by class.

    The assignment depends only on the seed and on the ``row_id`` and ``target`` columns.
    """
    labelled_df = df.dropna(subset="target")
    draw = random_bits(F.col("row_id"), seed, "split")
    cutoffs = _find_cutoffs(
        labelled_df.select("target", draw.alias("draw")), test_share
    )
    test_filters = [
        (F.col("target") == label) & (draw <= cutoff)
        for label, cutoff in cutoffs.items()
    ]
    return labelled_df.withColumn(
        "subset",
        F.when(reduce(operator.or_, test_filters, F.lit(False)), TEST).otherwise(TRAIN),
    )


def train_and_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames, filtered on the ``subset`` column."""
    return split.filter(F.col("subset") == TRAIN), split.filter(F.col("subset") == TEST)


def split_at_year(df: DataFrame, first_test_year: int) -> DataFrame:
    """Add a ``subset`` column that assigns ``first_test_year`` and all later years to the test set."""
    return df.withColumn(
        "subset", F.when(F.col("anio") < first_test_year, TRAIN).otherwise(TEST)
    )


def with_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign a random, stratified ``fold_no`` from 1 to ``n_folds``. Remainder rows go to the lowest-numbered folds."""
    draws_df = df.withColumns(
        {"draw": random_bits(F.col("row_id"), seed, "fold"), "dealt": F.lit(1)}
    )
    fold_no = (F.col("dealt_before") % n_folds + 1).cast("int").alias("fold_no")
    return running_totals(draws_df, ["target"], ["draw"], ["dealt"]).select(
        *df.columns, fold_no
    )
