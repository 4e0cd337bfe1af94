"""Check that sibling histogram subtraction aggregates fewer rows on large tables without changing results."""

import pytest

from cohortline.models import binned, budget, trees
from cohortline.models.selection import ShadowTest
from cohortline.models.tree_arrays import Bagging
from tests.samples import TOY_FEATURES, make_df, make_toy_rows


@pytest.fixture
def with_rows_counted(spark, monkeypatch):
    """Return a function that runs a job on binned trees and returns its result and the number of rows sampled."""
    row_counter = spark.sparkContext.accumulator(0)

    class CountingBagging(Bagging):
        def sample(self, tree_no, keys, quantiles):
            rows, multiplicities = super().sample(tree_no, keys, quantiles)
            row_counter.add(len(rows))
            return rows, multiplicities

    def run(job):
        row_counter.value = 0
        return sorted(job().collect()), row_counter.value

    monkeypatch.setattr(budget, "MAX_UNBINNED_ROWS", 0)
    monkeypatch.setattr(trees, "Bagging", CountingBagging)
    return run


def test_shadow_round_uses_sibling_subtraction_within_histogram_cache_limit(
    spark, monkeypatch, with_rows_counted
):
    def run_one_round():
        return ShadowTest(max_rounds=1, depth=4).run(
            make_df(spark, make_toy_rows(900)), TOY_FEATURES.names
        )

    actual, n_with_subtraction = with_rows_counted(run_one_round)
    monkeypatch.setattr(binned, "MAX_KEPT_COUNTS", 0)
    expected, n_without_subtraction = with_rows_counted(run_one_round)
    assert actual == expected and 0 < n_with_subtraction < n_without_subtraction * 5 / 8


def test_forest_scores_are_unchanged_when_subtraction_stops_early(
    spark, monkeypatch, with_rows_counted
):
    def fit_and_score():
        model = trees.Forest(trees=5, depth=5).fit(
            make_df(spark, make_toy_rows(3000)), TOY_FEATURES
        )
        return model.score(make_df(spark, make_toy_rows(300, seed=1)))

    actual, n_with_subtraction = with_rows_counted(fit_and_score)
    monkeypatch.setattr(binned, "MAX_PARENTS", 1)
    expected, n_with_early_stop = with_rows_counted(fit_and_score)
    assert actual == expected and 0 < n_with_subtraction < n_with_early_stop * 2 / 3
