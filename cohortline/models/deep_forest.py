"""Held-out predictions for random forests that are too large to fit on a single machine.

A fully grown tree has a node for every few training rows, so only the top tree (the nodes with many
rows) is built from histograms and replicated. The training and test rows in each of its leaves are
then shuffled to a task that fits the subtree (branch), scores the test rows, and discards the subtree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import Features
from cohortline.models.binned import (
    binned_blocks,
    sample_for_binning,
    find_bin_edges,
    grow_forest,
)
from cohortline.models.budget import BUDGET, get_budget_rows
from cohortline.models.training import (
    ClassCounts,
    partition_and_sort_by_id,
    with_prediction,
)
from cohortline.models.tree_arrays import (
    Bagging,
    Block,
    Tree,
    class_counts,
    poisson_quantiles,
)
from cohortline.models.trees import MAX_BINNED_DEPTH, Forest
from cohortline.operators.evaluation import is_labelled
from cohortline.runtime import materialize

# Up to this many training rows, an entire deep forest fits in memory.
MAX_HELD_ROWS = 25_000

BRANCH_ROWS = 65_536
MIN_BRANCHES = 4
BRANCHES_PER_TASK = 32

# Each tree shuffles its own bootstrap sample, so trees are processed in small batches.
TREES_PER_SHUFFLE = 10

# Votes are quantized to integer multiples of this unit, so sums do not depend on aggregation order.
VOTE_UNIT = 2.0**-30


def held_out_predictions(
    forest: Forest, train_df: DataFrame, test_df: DataFrame, features: Features
) -> DataFrame:
    """Fit a forest on all training rows and return ``target``, ``pred`` and ``proba`` for each labelled test row."""
    train_counts = ClassCounts.of(train_df)
    names = features.names
    test_df = test_df.filter(is_labelled())
    if train_counts.n_rows <= MAX_HELD_ROWS or forest.depth <= MAX_BINNED_DEPTH:
        return (
            forest.fit(train_df, features, train_counts)
            .score(test_df)
            .select("target", "pred", "proba")
        )
    test_counts = ClassCounts.of(test_df)
    bagging = forest.bagging(names, train_counts)
    train_df = partition_and_sort_by_id(
        train_df, train_counts.partitions(forest.n_groves, forest.partition_rows)
    )
    test_df = partition_and_sort_by_id(
        test_df, test_counts.partitions(forest.n_groves, forest.partition_rows)
    )
    bin_edges = find_bin_edges(
        sample_for_binning(train_df, train_counts.n_rows, forest.seed),
        names,
        bagging.class_weights,
    )
    branch_rows = min(BRANCH_ROWS, math.ceil(train_counts.n_rows / MIN_BRANCHES))
    with (
        BUDGET.admit(get_budget_rows(train_counts.n_rows)),
        binned_blocks(
            train_df, names, bin_edges, train_counts.n_rows, forest.seed
        ) as train_rdd,
        binned_blocks(
            test_df, names, bin_edges, test_counts.n_rows, forest.seed
        ) as test_rdd,
    ):
        top_trees = list(
            enumerate(
                grow_forest(train_rdd, bagging, forest.trees, forest.depth, branch_rows)
            )
        )
        train_rdd, test_rdd, vote_rdds = (
            _merge_blocks(train_rdd),
            _merge_blocks(test_rdd),
            [],
        )
        try:
            for start in range(0, forest.trees, TREES_PER_SHUFFLE):
                tree_batch = dict(top_trees[start : start + TREES_PER_SHUFFLE])
                vote_rdds.append(
                    _sum_tree_votes(
                        train_rdd,
                        test_rdd,
                        tree_batch,
                        bagging,
                        forest.depth,
                        branch_rows,
                    )
                )
                vote_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK).count()
                vote_rdds[-1].cleanShuffleDependencies()
            votes = test_rdd.context.union(vote_rdds).reduceByKey(
                np.add, test_rdd.getNumPartitions()
            )
            labels_and_votes = (
                test_rdd.mapValues(lambda block: block[1])
                .join(votes, votes.getNumPartitions())
                .values()
            )
            rows = labels_and_votes.flatMap(
                lambda pair: zip(pair[0].tolist(), pair[1].tolist(), strict=True)
            )
            votes_df = train_df.sparkSession.createDataFrame(
                rows, "target int, votes bigint", verifySchema=False
            )
            scored_df = with_prediction(
                votes_df, F.col("votes") * VOTE_UNIT / forest.trees
            )
            return materialize(scored_df.select("target", "pred", "proba"))
        finally:
            for rdd in vote_rdds:
                rdd.unpersist()


def _merge_blocks(blocks: RDD) -> RDD:
    """Concatenate each partition's blocks in a deterministic order and key the result by partition id."""

    def concat_blocks(
        partition_id: int, partition: Iterator[tuple]
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        if sorted_blocks := sorted(partition, key=lambda block: block[2].tobytes()):
            yield partition_id, [
                np.hstack(arrays) for arrays in zip(*sorted_blocks, strict=True)
            ]

    return blocks.mapPartitionsWithIndex(concat_blocks)


def _sum_tree_votes(
    train_rdd: RDD,
    test_rdd: RDD,
    top_trees: dict[int, Tree],
    bagging: Bagging,
    depth: int,
    branch_rows: int,
) -> RDD:
    """Fit the subtrees below ``top_trees`` and return partial vote sums for the test rows, keyed by partition id."""
    # Group small leaves into branches of about ``branch_rows`` rows to amortize the shuffle overhead.
    leaf_to_branch, is_splittable = {}, {}
    for tree_no, top_tree in top_trees.items():
        leaf_to_branch[tree_no] = (
            np.cumsum(bagging.sizes(top_tree) * ~top_tree.is_inner) // branch_rows
        ).astype(int)
        is_splittable[tree_no] = (
            ~top_tree.is_inner & (top_tree.means % 1 > 0) & (top_tree.levels() < depth)
        )

    def group_by_branch(
        tree_no: int, leaves: np.ndarray
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        active_idx = np.flatnonzero(is_splittable[tree_no][leaves])
        branch_ids = leaf_to_branch[tree_no].astype(
            np.min_scalar_type(leaf_to_branch[tree_no][-1])
        )[leaves[active_idx]]
        groups = np.split(
            active_idx[np.argsort(branch_ids, kind="stable")],
            np.bincount(branch_ids).cumsum(),
        )
        return (
            ((tree_no, branch_id), idx)
            for branch_id, idx in enumerate(groups)
            if len(idx)
        )

    def route_train_rows(keyed_block: tuple[int, list[np.ndarray]]) -> Iterator[tuple]:
        _, (bins, labels, keys) = keyed_block
        block = Block(bins)
        quantiles = poisson_quantiles()
        for tree_no, top_tree in top_trees.items():
            row_idx, weights = bagging.sample(tree_no, keys, quantiles)
            for branch_key, idx in group_by_branch(
                tree_no, top_tree.route(block, row_idx)
            ):
                yield branch_key, (
                    bins.take(row_idx[idx], axis=1),
                    labels[row_idx[idx]],
                    weights[idx],
                )

    def route_test_rows(keyed_block: tuple[int, list[np.ndarray]]) -> Iterator[tuple]:
        partition_id, (bins, _, _) = keyed_block
        block = Block(bins)
        for tree_no, top_tree in top_trees.items():
            for branch_key, idx in group_by_branch(tree_no, top_tree.route(block)):
                yield branch_key, (
                    partition_id,
                    idx.astype(np.int32),
                    bins.take(idx, axis=1),
                )

    def quantize_votes(tree: Tree) -> np.ndarray:
        return np.rint(tree.means / VOTE_UNIT).astype(np.int32)

    def fit_and_score_branch(
        branch: tuple[tuple[int, int], tuple[Iterable, Iterable]],
    ) -> Iterator[tuple]:
        (tree_no, branch_id), (train_rows, test_rows) = branch
        bins, labels, weights = map(np.hstack, zip(*train_rows, strict=True))
        block, row_idx, top_tree = (
            Block(bins),
            np.arange(len(labels)),
            top_trees[tree_no],
        )
        tree = replace(
            top_tree,
            open=np.flatnonzero(
                is_splittable[tree_no] & (leaf_to_branch[tree_no] == branch_id)
            ),
        )
        nodes, levels = top_tree.route(block), top_tree.levels()
        while len(parents := tree.open):
            leaf_idx, candidate_features = tree.places(parents).take(
                nodes
            ), bagging.tried(tree_no, tree)
            active_idx = np.flatnonzero(leaf_idx < len(parents))
            row_idx, nodes, leaf_idx, labels, weights = (
                array.take(active_idx)
                for array in (row_idx, nodes, leaf_idx, labels, weights)
            )
            tree = bagging.split(
                tree,
                class_counts(
                    block, row_idx, leaf_idx, labels, weights, candidate_features
                ),
                candidate_features,
            )
            levels = np.append(
                levels, levels[parents[tree.is_inner[parents]]].repeat(2) + 1
            )
            tree, nodes = replace(
                tree, open=tree.open[levels[tree.open] < depth]
            ), tree.step(block, row_idx, nodes)
        tree = replace(tree, depth=int(levels.max())).pruned(first=len(top_tree.left))
        votes = quantize_votes(tree)
        for partition_id, idx, test_bins in test_rows:
            yield partition_id, (idx, votes.take(tree.route(Block(test_bins))))

    def sum_top_tree_votes(arrays: list[np.ndarray]) -> np.ndarray:
        block = Block(arrays[0])
        votes = np.zeros(len(arrays[1]), np.int64)
        for tree_no, top_tree in top_trees.items():
            votes += (quantize_votes(top_tree) * ~is_splittable[tree_no]).take(
                top_tree.route(block)
            )
        return votes

    def sum_branch_votes(
        partition_id: int, branch_votes: Iterator[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        if partition_id in n_test_rows:
            totals = np.zeros(n_test_rows[partition_id], np.int64)
            for _, (idx, votes) in branch_votes:
                totals[idx] += votes
            yield partition_id, totals

    n_test_rows = test_rdd.mapValues(lambda arrays: len(arrays[1])).collectAsMap()
    n_branches = sum(int(branch_ids[-1]) + 1 for branch_ids in leaf_to_branch.values())
    n_tasks = max(
        train_rdd.context.defaultParallelism, math.ceil(n_branches / BRANCHES_PER_TASK)
    )
    branch_votes = (
        train_rdd.flatMap(route_train_rows)
        .cogroup(test_rdd.flatMap(route_test_rows), n_tasks)
        .flatMap(fit_and_score_branch)
    )
    branch_vote_sums = branch_votes.partitionBy(
        test_rdd.getNumPartitions(), int
    ).mapPartitionsWithIndex(sum_branch_votes)
    return branch_vote_sums.union(test_rdd.mapValues(sum_top_tree_votes))
