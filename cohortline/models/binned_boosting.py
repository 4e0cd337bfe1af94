"""MLlib's gradient boosting algorithm for log loss, implemented on blocks of binned rows.

The first tree is fitted to labels encoded as -1 and 1, and later trees to the gradient of the loss. The
probability is the sigmoid of twice their summed predictions. Each level is one Spark job with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from cohortline.models.binned import sum_leaf_predictions
from cohortline.models.training import with_prediction
from cohortline.models.tree_arrays import (
    N_BINS,
    Block,
    Tree,
    add_leaves,
    look_up,
    paired_sums,
    chunk_slices,
    target_sums,
)
from cohortline.operators.calibration import sigmoid

# Gradients are quantized to integer multiples of this unit, so sums do not depend on aggregation order.
GRADIENT_UNIT = 2.0**-28

# Caching updated margins copies every block, which costs more than reapplying a few trees in each pass.
ROUNDS_PER_COPY = 4

# Margins are recomputed from all trees at this interval to keep the RDD lineage short.
ROUNDS_PER_LINEAGE = 40

# A task holds one block at a time and does little work on each, so it needs many rows to amortize its startup cost.
TASK_ROWS = 4_000_000


@dataclass(frozen=True)
class BinnedBoosting:
    """Fitted gradient-boosted trees, with leaf values already scaled by the learning rate."""

    trees: list[Tree]
    features: tuple[str, ...]
    cuts: list[np.ndarray]

    def score(self, rows: DataFrame) -> DataFrame:
        scored_df = with_prediction(
            rows,
            sigmoid(2 * sum_leaf_predictions(self.trees, self.features, self.cuts)),
        )
        return scored_df.select(*rows.columns, "pred", "proba")


def fit_boosted_trees(
    blocks: RDD, n_trees: int, depth: int, learning_rate: float
) -> list[Tree]:
    """Fit trees sequentially, each on all rows in ``blocks``."""
    rows = initial_rows = blocks.map(
        lambda block: (block[0], block[1], np.zeros(len(block[1])))
    )
    trees = []
    cached_rdds = []
    n_applied = 0
    bin_sizes = _count_rows_per_bin(blocks)
    try:
        for round_no in range(n_trees):
            reset_lineage = trees and not round_no % ROUNDS_PER_LINEAGE
            if reset_lineage or round_no - n_applied == ROUNDS_PER_COPY:
                rows = (
                    _update_margins(initial_rows, list(trees))
                    if reset_lineage
                    else _update_margins(rows, trees[n_applied:])
                )
                cached_rdds.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
                n_applied = round_no
            tree = _fit_tree(
                partial(
                    _compute_histograms, rows, bin_sizes, trees[n_applied:], not trees
                ),
                depth,
            )
            trees.append(
                replace(
                    tree,
                    total=tree.total * GRADIENT_UNIT * (learning_rate if trees else 1),
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _update_margins(rows: RDD, added: Sequence[Tree]) -> RDD:
    """Add the predictions of the ``added`` trees to the margins of each (bins, labels, margins) block."""

    def update_block(block: tuple) -> tuple:
        bins, labels, margins = block
        return bins, labels, add_leaves(margins.copy(), added, Block(bins))

    return rows.map(update_block)


def _count_rows_per_bin(blocks: RDD) -> np.ndarray:
    """Count rows by feature and bin. These counts are the same at the root of every tree."""
    return blocks.map(
        lambda block: np.array(
            [np.bincount(bins, minlength=N_BINS) for bins in block[0]]
        )
    ).reduce(np.add)


def _compute_histograms(
    rows: RDD,
    bin_sizes: np.ndarray,
    added: Sequence[Tree],
    is_first: bool,
    tree: Tree,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute row counts and target sums by leaf, feature and bin, with the ``added`` trees applied to the margins."""

    def compute_targets(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        signed_labels = 2.0 * labels - 1
        return np.rint(
            (signed_labels if is_first else 2 * (signed_labels - np.tanh(margins)))
            / GRADIENT_UNIT
        )

    def aggregate_root(block: tuple) -> np.ndarray:
        bins, labels, margins = block
        features = Block(bins)
        root = np.zeros(1, np.uint8)
        margins = add_leaves(margins.copy(), added, features)
        return sum(
            paired_sums(
                features,
                chunk,
                root,
                [compute_targets(labels[chunk], margins[chunk])],
                1,
            )
            for chunk in chunk_slices(len(labels))
        )

    def aggregate_leaves(block: tuple) -> np.ndarray:
        bins, labels, margins = block
        features = Block(bins)
        row_idx, leaf_idx = tree.members(leaves, features)
        margins = add_leaves(look_up(margins, row_idx), added, features, row_idx)
        histograms = np.zeros((2, len(leaves), len(bins), N_BINS), np.int64)
        for chunk in chunk_slices(len(row_idx), len(leaves) * N_BINS**2):
            idx = row_idx[chunk]
            histograms += target_sums(
                features,
                idx,
                leaf_idx[chunk],
                compute_targets(look_up(labels, idx), margins[chunk]),
                len(leaves),
            )
        return histograms

    if tree.depth:
        return rows.map(aggregate_leaves).reduce(np.add)
    return np.concatenate(
        [bin_sizes[None, None], rows.map(aggregate_root).reduce(np.add)]
    )


def _fit_tree(
    histogram_func: Callable[[Tree, np.ndarray], np.ndarray], depth: int
) -> Tree:
    """Fit a regression tree, deriving each larger sibling's histogram as its parent's minus the smaller sibling's."""
    tree = Tree.root()
    histograms = histogram_func(tree, tree.open)
    while True:
        parents = tree.open
        tree = tree.split(
            *histograms.astype(float),
            np.tile(np.arange(histograms.shape[2]), (len(parents), 1)),
        )
        if tree.depth == depth or not len(tree.open):
            return tree
        smaller_idx = np.arange(0, len(tree.open), 2) + tree.weight[tree.open].reshape(
            -1, 2
        ).argmin(axis=1)
        smaller_histograms = histogram_func(tree, tree.open[smaller_idx])
        histograms = (
            histograms[:, tree.is_inner[parents]] - smaller_histograms
        ).repeat(2, axis=1)
        histograms[:, smaller_idx] = smaller_histograms
