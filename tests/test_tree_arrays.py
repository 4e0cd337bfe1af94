"""Tests comparing vectorized tree operations with row-wise reference implementations."""

import numpy as np
import pytest

from cohortline.models import tree_arrays
from cohortline.models.tree_arrays import (
    N_BINS,
    Bagging,
    Block,
    Tree,
    class_counts,
    poisson_quantiles,
    to_bins,
)


def make_random_block(n_features, n_rows):
    return Block(
        np.random.default_rng(0).integers(
            N_BINS, size=(n_features, n_rows), dtype=np.uint8
        )
    )


def test_bin_index_is_number_of_thresholds_below_value():
    values = np.array([-np.inf, -1, 0, 0.5, 2, 3, np.inf, np.nan])
    thresholds = [np.array([0.0, 2.0]), np.array([])]
    assert to_bins([values, values], thresholds).tolist() == [
        [0, 0, 0, 1, 1, 2, 2, 2],
        [0] * 8,
    ]


def test_block_caches_split_bitmasks(monkeypatch):
    block = make_random_block(3, 100)
    original_packbits = np.packbits
    packed_sizes = []
    monkeypatch.setattr(
        np,
        "packbits",
        lambda bits, **kwargs: packed_sizes.append(bits.size)
        or original_packbits(bits, **kwargs),
    )
    for _ in range(5):
        list(block.above(np.array([0, 2, 0]), np.array([7, 7, 7])))
    assert sum(packed_sizes) == 2 * 100


def test_bootstrap_weights_match_poisson_quantiles_of_hashed_keys():
    bagging = Bagging(1, 4, (1, 1))
    keys = np.random.default_rng(0).integers(2**32, size=500_000, dtype=np.uint32)
    expected = poisson_quantiles()[
        keys * (bagging._generator(3).integers(2**32, dtype=np.uint32) | 1) >> 16
    ]
    np.testing.assert_equal(
        bagging.sample(3, keys, poisson_quantiles()),
        (*expected.nonzero(), expected[expected > 0]),
    )


@pytest.mark.parametrize("n_rows", [500, 5_001, 140_003])
def test_routing_and_class_counts_match_row_wise_reference(n_rows):
    block = make_random_block(5, n_rows)
    bagging = Bagging(0, 5, (1, 1))
    tree = Tree.root()
    keys = np.random.default_rng(1).integers(2**32, size=n_rows, dtype=np.uint32)
    rows, weights = bagging.sample(0, keys, poisson_quantiles())
    labels = (keys[rows] % 2).astype(np.uint8)
    node_ids = np.zeros(n_rows, int)
    while len(tree.open) and tree.depth < 14:
        candidate_features = bagging.tried(0, tree)
        leaf_indices = tree.places(tree.open)[node_ids[rows]]
        expected = np.zeros((2, len(candidate_features), 2, N_BINS))
        is_active = leaf_indices < len(candidate_features)
        for counts, features in zip(expected, candidate_features.T, strict=True):
            np.add.at(
                counts,
                (
                    leaf_indices[is_active],
                    labels[is_active],
                    block.bins[features[leaf_indices[is_active]], rows[is_active]],
                ),
                weights[is_active],
            )
        np.testing.assert_equal(
            class_counts(
                block, rows, leaf_indices, labels, weights, candidate_features
            ),
            expected,
        )
        tree = bagging.split(tree, expected, candidate_features)
        node_ids = tree.left[node_ids] + (
            block.bins[tree.feature[node_ids], np.arange(n_rows)] > tree.cut[node_ids]
        )
        np.testing.assert_equal(
            (tree.route(block), tree.route(block, rows)), (node_ids, node_ids[rows])
        )


@pytest.mark.parametrize("n_features, n_places", [(1, 1), (4, 63), (5, 64), (3, 300)])
def test_pairwise_aggregation_returns_per_feature_histograms(n_features, n_places):
    block = make_random_block(n_features, 6000)
    rows = np.arange(0, 6000, 2)
    rng = np.random.default_rng(1)
    leaf_indices = rng.integers(n_places, size=3000)
    targets = rng.integers(-(2**30), 2**30, size=3000)
    expected = np.zeros((2, n_places, n_features, N_BINS), np.int64)
    for feature, bins in enumerate(block.bins):
        np.add.at(expected[0], (leaf_indices, feature, bins[rows]), 1)
        np.add.at(expected[1], (leaf_indices, feature, bins[rows]), targets)
    np.testing.assert_equal(
        tree_arrays.target_sums(block, rows, leaf_indices, targets * 1.0, n_places),
        expected,
    )


@pytest.mark.parametrize("n_rows", [500, 5_001, 140_003])
def test_members_returns_rows_routed_to_selected_leaves(n_rows):
    block = make_random_block(5, n_rows)
    tree = Tree.root()
    rng = np.random.default_rng(2)
    for _ in range(11):
        leaves = tree.open[::3]
        shape = (len(tree.open), 1, N_BINS)
        leaf_indices = tree.places(leaves)[tree.route(block)]
        rows = np.flatnonzero(leaf_indices < len(leaves))
        np.testing.assert_equal(tree.members(leaves, block), (rows, leaf_indices[rows]))
        tree = tree.split(
            np.ones(shape), rng.random(shape), rng.integers(5, size=shape[:2])
        )
