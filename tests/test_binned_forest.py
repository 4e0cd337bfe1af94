"""Tests for random forests on binned rows: parity with MLlib and invariance to the number of tasks."""

from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier

from cohortline.catalog import Features
from cohortline.models import binned, budget
from cohortline.models.training import ClassCounts, feature_vector, label_column
from cohortline.models.tree_arrays import (
    Bagging,
    Block,
    Tree,
    class_counts,
    poisson_quantiles,
)
from cohortline.models.trees import Forest, TreeEnsemble
from tests.samples import TOY_FEATURES, make_df, pairwise_auc, make_toy_rows

FEATURE_NAMES = TOY_FEATURES.names


def make_bagging_without_sampling(counts):
    """Return a ``Bagging`` in which every tree uses each row once and considers all features."""

    class NoSamplingBagging(Bagging):
        def sample(self, tree_index, keys, quantiles):
            return np.arange(len(keys)), np.ones(len(keys), np.uint8)

        def tried(self, tree_index, tree):
            return np.tile(np.arange(self.n_features), (len(tree.open), 1))

    return NoSamplingBagging(0, len(FEATURE_NAMES), counts.class_weights())


def test_large_table_is_fitted_on_binned_rows(spark, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    model = Forest(trees=6, depth=4).fit(
        make_df(spark, make_toy_rows(120_000)), TOY_FEATURES
    )
    assert [tree.weight[0] for tree in model.trees] == pytest.approx(
        [120_000] * 6, rel=0.01
    )
    assert (
        pairwise_auc(model.score(make_df(spark, make_toy_rows(400, seed=1))).toPandas())
        > 0.9
    )


def test_tree_matches_mllib_without_sampling(spark):
    df = make_df(
        spark,
        make_toy_rows(6000).assign(
            target=lambda pdf: pdf.target.mask(pdf.row_id % 4 == 0, 1)
        ),
    )
    counts = ClassCounts.of(df)
    bin_edges = binned.find_bin_edges(df, FEATURE_NAMES, counts.class_weights())
    with binned.binned_blocks(df, FEATURE_NAMES, bin_edges, counts.n_rows, 0) as blocks:
        (tree,) = binned.grow_forest(
            blocks, make_bagging_without_sampling(counts), 1, 9
        )
    train_df = df.select(
        feature_vector(FEATURE_NAMES),
        label_column(),
        counts.balanced_weight().alias("weight"),
    )
    params = {
        "numTrees": 1,
        "maxDepth": 9,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
        "weightCol": "weight",
    }
    expected = TreeEnsemble(
        PipelineModel([RandomForestClassifier(**params).fit(train_df).copy()]),
        FEATURE_NAMES,
    )
    actual = binned.BinnedForest([tree.pruned()], FEATURE_NAMES, bin_edges)
    assert list(actual.score(df).toPandas().proba) == pytest.approx(
        list(expected.score(df).toPandas().proba)
    )
    assert actual.importances() == pytest.approx(expected.importances())


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    keys = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    counts = np.zeros((20, 200_000))
    for tree_index, tree_counts in enumerate(counts):
        rows, sample_counts = Bagging(1, 4, (1, 1)).sample(
            tree_index, keys, poisson_quantiles()
        )
        tree_counts[rows] = sample_counts
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.005
    )
    assert np.abs(np.corrcoef(counts) - np.eye(20)).max() < 0.012


def test_trees_are_independent_of_partitioning_and_task_count(spark, monkeypatch):
    monkeypatch.setattr(budget, "MAX_UNBINNED_ROWS", 0)
    df = make_df(spark, make_toy_rows(900))
    forest = Forest(3, 3, balance_classes=True, partition_rows=300)
    expected = forest.fit(df, TOY_FEATURES)
    monkeypatch.setattr(binned, "MIN_TASK_ROWS", 200)
    actual = forest.fit(df.repartition(7), TOY_FEATURES)
    np.testing.assert_equal(
        list(map(astuple, expected.trees)), list(map(astuple, actual.trees))
    )


def test_large_table_with_nan_feature_is_rejected(spark):
    noise_expr = "IF(id = 7, double('nan'), id) AS noise"
    df = spark.range(120_000).selectExpr(
        "id AS row_id", "int(id % 2) AS target", noise_expr
    )
    with pytest.raises(Exception, match="feature values must not be NaN or infinite"):
        Forest(trees=1, depth=1).fit(df, Features(("noise",)))


def test_small_blocks_are_merged_per_task_without_changing_trees(spark, monkeypatch):
    df = (
        make_df(spark, make_toy_rows(1200))
        .repartition(8, "row_id")
        .sortWithinPartitions("row_id")
    )
    bin_edges = binned.find_bin_edges(df, FEATURE_NAMES)

    def get_block_sizes_and_trees():
        with binned.binned_blocks(df, FEATURE_NAMES, bin_edges, 1200, 0) as blocks:
            trees = binned.grow_forest(
                blocks, Bagging(0, len(FEATURE_NAMES), (1, 1)), 2, 3
            )
            return blocks.map(lambda block: len(block[1])).collect(), list(
                map(astuple, trees)
            )

    merged_sizes, actual = get_block_sizes_and_trees()
    assert (len(merged_sizes), sum(merged_sizes)) == (2, 1200)
    monkeypatch.setattr(binned, "JOINED_ROWS", 1)
    unmerged_sizes, expected = get_block_sizes_and_trees()
    assert len(unmerged_sizes) == 8
    np.testing.assert_equal(actual, expected)


def test_tree_broadcast_is_created_and_destroyed_once_per_level(spark, monkeypatch):
    events = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast_var: events.append("released") or destroy(broadcast_var),
    )
    df = make_df(spark, make_toy_rows(600))
    with binned.binned_blocks(
        df, FEATURE_NAMES, binned.find_bin_edges(df, FEATURE_NAMES), 600, 0
    ) as blocks:
        binned.grow_forest(blocks, Bagging(0, len(FEATURE_NAMES), (1, 1)), 4, 3)
    assert events == ["sent", "released"] * 3


@pytest.mark.parametrize(
    "scored_rows, block_rows", [(1, [30] * 90 + [10] * 10), (50, [60] * 60 + [40] * 40)]
)
def test_scoring_bounds_block_size_and_preserves_row_order(
    spark, monkeypatch, scored_rows, block_rows
):
    class StubTree:
        """Tree stub whose prediction encodes the block size and the row's bin."""

        means = None

        def at_leaves(self, node_values, block, rows):
            return 100.0 * block.n_rows + block.bins[0]

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    monkeypatch.setattr(binned, "SCORED_ROWS", scored_rows)
    df = session.range(100, numPartitions=1).selectExpr("id % 7 AS answer")
    leaf_sum = binned.sum_leaf_predictions(
        [StubTree()], ["answer"], [np.arange(6) + 0.5]
    )
    assert [row[0] for row in df.select(leaf_sum).collect()] == [
        100 * n + i % 7 for i, n in enumerate(block_rows)
    ]
    assert df.where("answer < 0").select(leaf_sum).collect() == []


def make_random_blocks(spark, n_features, n_rows):
    """Build two blocks of random bins. Low bins of the first feature are all class 0, so some nodes stop splitting early."""
    rng = np.random.default_rng(0)
    bins = rng.integers(32, size=(2, n_features, n_rows // 2), dtype=np.uint8)
    labels = np.uint8(
        (bins[:, 0] > 9) & (rng.integers(40, size=(2, n_rows // 2)) < bins[:, -1])
    )
    keys = rng.integers(2**32, size=labels.shape, dtype=np.uint32)
    return spark.sparkContext.parallelize(list(zip(bins, labels, keys, strict=True)), 2)


def test_upper_levels_below_root_aggregate_at_most_half_the_sample(spark):
    n_counted = spark.sparkContext.accumulator(0)

    class SpyBagging(Bagging):
        def sample(self, tree_index, keys, quantiles):
            rows, sample_counts = super().sample(tree_index, keys, quantiles)
            n_counted.add(int(sample_counts.sum()))
            return rows, sample_counts

    (tree,) = binned.grow_forest(
        make_random_blocks(spark, 9, 20_000), SpyBagging(0, 9, (1, 1)), 1, 7
    )
    assert tree.depth == 7 and tree.weight[0] < n_counted.value <= tree.weight[0] * (
        1 + 6 / 2
    )


@pytest.mark.parametrize("n_features, larger_than", [(1, 0), (5, 0), (10, 300)])
def test_histogram_subtraction_matches_counting_every_leaf(
    spark, n_features, larger_than
):
    blocks = make_random_blocks(spark, n_features, 9000)
    bagging = Bagging(3, n_features, (0.625, 2.5))
    bins, labels, keys = map(np.hstack, zip(*blocks.collect(), strict=True))
    for tree_index, actual in enumerate(
        binned.grow_forest(blocks, bagging, 4, 9, larger_than)
    ):
        block, tree, (rows, sample_counts) = (
            Block(bins),
            Tree.root(),
            bagging.sample(tree_index, keys, poisson_quantiles()),
        )
        while len(tree.open) and tree.depth < 9:
            feature_subsets = bagging.tried(tree_index, tree)
            leaf_indices = tree.places(tree.open)[tree.route(block, rows)]
            tree = bagging.split(
                tree,
                class_counts(
                    block,
                    rows,
                    leaf_indices,
                    labels[rows],
                    sample_counts,
                    feature_subsets,
                ),
                feature_subsets,
            )
            tree = replace(
                tree, open=tree.open[bagging.sizes(tree)[tree.open] > larger_than]
            )
        np.testing.assert_equal(astuple(actual), astuple(tree))
