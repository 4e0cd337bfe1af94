"""Tests for deep forests that predict on holdout rows without materializing the full trees."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from cohortline.models import binned, deep_forest, selection
from cohortline.models.training import ClassCounts
from cohortline.models.trees import Forest
from tests.samples import TOY_FEATURES, make_df, make_toy_rows
from tests.test_binned_forest import FEATURE_NAMES, make_bagging_without_sampling


def test_validation_keeps_only_top_tree_levels_in_memory(spark, monkeypatch):
    partial_trees = []

    def spy_grow_forest(*args):
        partial_trees.extend(binned.grow_forest(*args))
        return partial_trees

    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    monkeypatch.setattr(deep_forest, "grow_forest", spy_grow_forest)
    train_df = make_df(spark, make_toy_rows(26_000))
    test_df = make_df(spark, make_toy_rows(1000, seed=1))
    (result,) = selection.validate_features(
        train_df, test_df, "all", FEATURE_NAMES
    ).collect()
    assert result.test_rows == 1000 and result.balanced_accuracy > 0.9
    assert (
        len(partial_trees) == 100
        and max(len(tree.left) for tree in partial_trees) < 100
    )


@pytest.mark.parametrize("depth", [4, 14])
def test_separately_grown_subtrees_match_full_tree_predictions(
    spark, monkeypatch, depth
):
    train_df = make_df(spark, make_toy_rows(3000))
    test_df = make_df(spark, make_toy_rows(2000, seed=1))
    bagging = make_bagging_without_sampling(ClassCounts.of(train_df))
    bin_edges = binned.find_bin_edges(train_df, FEATURE_NAMES, bagging.class_weights)
    with binned.binned_blocks(train_df, FEATURE_NAMES, bin_edges, 3000, 0) as blocks:
        expected = (
            binned.BinnedForest(
                binned.grow_forest(blocks, bagging, 1, depth), FEATURE_NAMES, bin_edges
            )
            .score(test_df)
            .toPandas()
        )
    monkeypatch.setattr(deep_forest, "MAX_HELD_ROWS", 0)
    monkeypatch.setattr(deep_forest, "MAX_BINNED_DEPTH", 0)
    monkeypatch.setattr(Forest, "bagging", lambda *_: bagging)
    actual = deep_forest.held_out_predictions(
        Forest(2, depth), train_df, test_df, TOY_FEATURES
    ).toPandas()
    assert list(np.bincount(2 * actual.target + actual.pred)) == list(
        np.bincount(2 * expected.target + expected.pred)
    )
