"""Tests for gradient boosting on binned rows, including parity with MLlib probabilities."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier

from cohortline.models import binned_boosting, budget
from cohortline.models.trees import Boosting
from tests.samples import TOY_FEATURES, make_df, make_toy_rows


@pytest.mark.parametrize(
    "learner", [Boosting(4, 6, 0.3), Boosting(7, 3, 0.1)], ids=["deep", "shallow"]
)
def test_binned_boosting_matches_mllib(spark, monkeypatch, learner):
    df = make_df(
        spark,
        make_toy_rows(5000).assign(
            target=lambda pdf: pdf.target.mask(pdf.row_id % 7 == 0, 1)
        ),
    )
    expected = learner.fit(df, TOY_FEATURES).score(df).toPandas()
    monkeypatch.setattr(budget, "MAX_UNBINNED_ROWS", 0)
    monkeypatch.setattr(binned_boosting, "ROUNDS_PER_LINEAGE", 3)
    monkeypatch.setattr(GBTClassifier, "fit", None)
    actual = learner.fit(df, TOY_FEATURES).score(df).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert list(actual.proba) == pytest.approx(list(expected.proba), abs=1e-7)


def test_margins_are_persisted_periodically_without_changing_trees(spark, monkeypatch):
    bins = np.random.default_rng(0).integers(32, size=(2, 3, 2000), dtype=np.uint8)
    blocks = spark.sparkContext.parallelize(
        [(block, np.uint8(block[0] > block[1]), None) for block in bins], 2
    )
    persisted_rdds, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or persist(rdd, level),
    )
    trees = binned_boosting.fit_boosted_trees(blocks, 10, 2, 0.3)
    assert [rdd.is_cached for rdd in persisted_rdds] == [False, False]
    monkeypatch.setattr(binned_boosting, "ROUNDS_PER_COPY", 1)
    np.testing.assert_equal(
        list(map(astuple, trees)),
        list(map(astuple, binned_boosting.fit_boosted_trees(blocks, 10, 2, 0.3))),
    )


def test_root_counts_are_not_recomputed_per_tree(spark, monkeypatch):
    bins = np.random.default_rng(0).integers(32, size=(2, 3, 40_000), dtype=np.uint8)
    blocks = spark.sparkContext.parallelize(
        [(block, np.uint8(block[2] > 20), None) for block in bins], 3
    )
    n_counted = spark.sparkContext.accumulator(0)
    target_sums = binned_boosting.target_sums

    def spy_target_sums(block, rows, *args):
        n_counted.add(len(rows))
        return target_sums(block, rows, *args)

    monkeypatch.setattr(binned_boosting, "target_sums", spy_target_sums)
    trees = binned_boosting.fit_boosted_trees(blocks, 3, 1, 0.1)
    n_positive = (bins[:, 2] > 20).sum()
    assert [tree.weight.tolist() for tree in trees] == [
        [80_000, 80_000 - n_positive, n_positive]
    ] * 3
    assert n_counted.value == 0
