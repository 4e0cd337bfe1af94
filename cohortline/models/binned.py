"""Histogram-based tree training for large tables, using partitions that store one byte per row and feature.

Each tree level is one Spark job over all training rows: tasks build partial histograms, a shuffle sums
them per tree, and only the chosen splits are collected. Counts are integers, so the trees do not depend
on how the rows are partitioned. For the upper levels the histograms are collected too, so the larger
sibling's histogram can be derived by subtraction without counting its rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.draws import random_bits, random_fraction
from cohortline.models.training import example_columns, feature_values, with_prediction
from cohortline.models.tree_arrays import (
    N_BINS,
    Bagging,
    Block,
    Level,
    SiblingLevel,
    Tree,
    add_leaves,
    poisson_quantiles,
    to_bins,
)
from cohortline.operators.frames import BatchStep, create_local_frame

# Matches the sample size MLlib uses to compute bin edges.
BINNING_SAMPLE_ROWS = 10_000

BLOCK_ROWS = 50_000
MIN_TASK_ROWS, MAX_TASK_ROWS = 100_000, 1_000_000

# Small blocks balance well across tasks, but each needs a histogram per tree and level, so tasks concatenate them.
JOINED_ROWS = 300_000

# Histogram subtraction is used while a tree has few enough open leaves to benefit, and while the counts that the
# driver retains for the whole forest stay within a fixed limit, independent of the number of rows.
MAX_PARENTS = 32
MAX_KEPT_COUNTS = 2**22

# A single Arrow batch is too small for fast bitmask-based row routing, so batches are concatenated for scoring.
SCORED_ROWS = 140_000

# Generates rows of ``target`` and doubles with no missing values in Python, and applies the given step, if any.
RowFactory = Callable[[BatchStep | None], DataFrame]

_TREE_SCHEMA = (
    "tree_no int, feature array<int>, cut array<int>, left array<int>, "
    "weight array<double>, total array<double>, open array<int>, depth int"
)


def sample_for_binning(
    rows: DataFrame, n_rows: int, seed: int, key: Column | None = None
) -> DataFrame:
    """Sample rows for computing bin edges, by ``key`` or else by row order, which must be deterministic."""
    key = F.monotonically_increasing_id() if key is None else key
    return rows.filter(
        random_fraction(key, seed, "cuts") < BINNING_SAMPLE_ROWS / n_rows
    )


def find_bin_edges(
    sample: DataFrame, names: Sequence[str], class_weights: Sequence[float] = (1, 1)
) -> list[np.ndarray]:
    """Return per-feature midpoints that split a :func:`sample_for_binning` sample into roughly equal-weight bins."""

    def find_column_edges(column: pa.ChunkedArray) -> np.ndarray:
        values, inverse = np.unique(column.to_numpy(), return_inverse=True)
        midpoints = (values[:-1] + values[1:]) / 2
        cum_weights = np.bincount(inverse, weights).cumsum()
        edge_idx = []
        if len(values) <= N_BINS:
            return midpoints
        for i, midpoint_weight in enumerate(
            ((cum_weights[:-1] + cum_weights[1:]) / 2).tolist()
        ):
            if midpoint_weight * N_BINS > (len(edge_idx) + 1) * cum_weights[-1]:
                edge_idx.append(i)
        return midpoints[edge_idx]

    labels, *columns = (
        sample.select(F.col("target").cast("int"), *feature_values(names))
        .toArrow()
        .columns
    )
    weights = np.take(class_weights, labels.to_numpy())
    return [find_column_edges(column) for column in columns]


@contextmanager
def binned_blocks(
    rows: DataFrame | RowFactory,
    names: Sequence[str],
    cuts: list[np.ndarray],
    n_rows: int,
    seed: int,
    task_rows: int = MAX_TASK_ROWS,
) -> Iterator[RDD]:
    """Persist labelled rows as blocks of bins, labels and bootstrap keys. The row order must be deterministic."""
    n_features = len(names)
    columns = ["target", "_bootstrap_key", *names]

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        labels, keys, *values = (
            column.to_numpy()
            for column in pa.Table.from_batches(batches).select(columns)
        )
        if not all(np.isfinite(column).all() for column in values):
            raise ValueError("feature values must not be NaN or infinite")
        arrays = to_bins(values, cuts), labels.astype(np.uint8), keys.astype(np.uint32)
        return pa.record_batch(
            [[array.tobytes()] for array in arrays], ["bins", "labels", "keys"]
        )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > BLOCK_ROWS:
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    def deserialize_partition(
        partition_id: int, blocks: Iterator[tuple[bytes, bytes, bytes]]
    ) -> Iterator[tuple[int, tuple]]:
        for partition_key, (bins, labels, keys) in enumerate(
            blocks, start=partition_id
        ):
            bins = np.frombuffer(bins, np.uint8).reshape(n_features, -1)
            yield partition_key, (
                bins,
                np.frombuffer(labels, np.uint8),
                np.frombuffer(keys, np.uint32),
            )

    def concat_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
        sorted_blocks = sorted(blocks, key=lambda block: block[2].tobytes())
        n_merged = min(
            len(sorted_blocks),
            math.ceil(sum(len(labels) for _, labels, _ in sorted_blocks) / JOINED_ROWS),
        )
        for offset in range(n_merged):
            yield tuple(
                map(np.hstack, zip(*sorted_blocks[offset::n_merged], strict=True))
            )

    key = random_bits(F.monotonically_increasing_id(), seed, "bootstrap")
    serialize_step = BatchStep(
        {"_bootstrap_key": key},
        serialize_partition,
        "bins binary, labels binary, keys binary",
    )
    serialized_df = (
        rows(serialize_step)
        if callable(rows)
        else serialize_step.apply(rows.select(example_columns(names)))
    )
    n_cores = serialized_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        2,
        min(
            math.ceil(n_rows / MIN_TASK_ROWS),
            n_cores * math.ceil(n_rows / (n_cores * task_rows)),
        ),
    )
    keyed_rdd = serialized_df.rdd.mapPartitionsWithIndex(deserialize_partition)
    blocks = (
        keyed_rdd.partitionBy(n_tasks, int)
        .values()
        .mapPartitions(concat_blocks)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield blocks
    finally:
        blocks.unpersist().cleanShuffleDependencies()


def grow_forest(
    blocks: RDD, bagging: Bagging, n_trees: int, depth: int, leaf_size: int = 0
) -> list[Tree]:
    """Grow all trees level by level up to ``depth``, expanding only leaves with more than ``leaf_size`` rows."""
    trees = [Tree.root()] * n_trees
    parents = dict.fromkeys(range(n_trees))
    for _ in range(depth):
        if active_trees := {
            tree_no: tree for tree_no, tree in enumerate(trees) if len(tree.open)
        }:
            updated_trees, parents = _grow_next_level(
                blocks, bagging, active_trees, parents
            )
            for tree_no, tree in updated_trees.items():
                trees[tree_no] = replace(
                    tree, open=tree.open[bagging.sizes(tree)[tree.open] > leaf_size]
                )
    return trees


def _grow_next_level(
    blocks: RDD,
    bagging: Bagging,
    trees: dict[int, Tree],
    parents: dict[int, np.ndarray | None],
) -> tuple[dict[int, Tree], dict[int, np.ndarray]]:
    """Return the trees grown by one level, and parent histograms for those that use a :class:`SiblingLevel` next."""
    tree_nos = list(trees)
    n_open = [len(tree.open) for tree in trees.values()]
    keep_histograms = (
        max(n_open) <= MAX_PARENTS
        and sum(n_open) * 2 * bagging.n_features * N_BINS <= MAX_KEPT_COUNTS
    )

    def build_level(tree_no: int) -> Level:
        fields, parent_histograms = broadcast_state.value
        tree = Tree(*fields[tree_no])
        if tree_no in parent_histograms:
            return SiblingLevel(bagging, tree_no, tree, parent_histograms[tree_no])
        return Level(bagging, tree_no, tree)

    def downcast(counts: np.ndarray) -> np.ndarray:
        return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))

    def build_histograms(
        partition: Iterator[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_blocks = [(Block(bins), labels, keys) for bins, labels, keys in partition]
        quantiles = poisson_quantiles()
        for level in map(build_level, tree_nos) if local_blocks else ():
            yield level.tree_no, downcast(
                sum(level.count(*block, quantiles) for block in local_blocks)
            )

    def split_leaves(
        tree_counts: tuple[int, np.ndarray],
    ) -> tuple[int, tuple, np.ndarray | None]:
        tree_no, counts = tree_counts
        tree, parent_counts = build_level(tree_no).grow(counts.astype(float))
        return (
            tree_no,
            astuple(tree),
            (
                downcast(parent_counts)
                if keep_histograms and parent_counts is not None
                else None
            ),
        )

    # Broadcast the trees: capturing them in closures would keep two copies per level until garbage collection.
    broadcast_state = blocks.context.broadcast(
        ({tree_no: astuple(tree) for tree_no, tree in trees.items()}, parents)
    )
    try:
        histograms_rdd = blocks.mapPartitions(build_histograms).reduceByKey(
            partial(np.add, dtype=float),
            min(len(trees), blocks.getNumPartitions()),
            int,
        )
        results = histograms_rdd.map(split_leaves).collect()
    finally:
        broadcast_state.destroy()
    histograms_rdd.cleanShuffleDependencies()
    next_parents = {
        tree_no: counts for tree_no, _, counts in results if counts is not None
    }
    return {tree_no: Tree(*fields) for tree_no, fields, _ in results}, next_parents


def sum_leaf_predictions(
    trees: Sequence[Tree], names: Sequence[str], cuts: list[np.ndarray]
) -> Column:
    """Return a column that sums each row's leaf prediction (the leaf's mean target) across all trees."""

    def score_batches(batches: list[np.ndarray]) -> Iterator[pa.Array]:
        block = Block(np.hstack(batches))
        end_offsets = np.cumsum([bins.shape[1] for bins in batches])
        return map(
            pa.array,
            np.split(
                add_leaves(np.zeros(block.n_rows), trees, block), end_offsets[:-1]
            ),
        )

    @F.arrow_udf("double")
    def sum_predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer, n_buffered_rows = [], 0
        for values in batches:
            buffer.append(
                to_bins(values.flatten().to_numpy().reshape(-1, len(cuts)).T, cuts)
            )
            n_buffered_rows += len(values)
            if n_buffered_rows >= SCORED_ROWS:
                yield from score_batches(buffer)
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield from score_batches(buffer)

    return sum_predictions(F.array(*feature_values(names)))


@dataclass(frozen=True)
class BinnedForest:
    """A fitted random forest with its feature columns and their bin edges."""

    trees: list[Tree]
    features: tuple[str, ...]
    cuts: list[np.ndarray]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease, or all zeros if no tree has a split."""
        gains = sum(tree.importances(len(self.features)) for tree in self.trees)
        return dict(
            zip(self.features, (gains / (gains.sum() or 1)).tolist(), strict=True)
        )

    def score(self, rows: DataFrame) -> DataFrame:
        scored_df = with_prediction(
            rows,
            sum_leaf_predictions(self.trees, self.features, self.cuts)
            / len(self.trees),
        )
        return scored_df.select(*rows.columns, "pred", "proba")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees and bin edges as two Parquet tables in a new directory."""
        tree_rows = [
            (tree_no, *astuple(tree)) for tree_no, tree in enumerate(self.trees)
        ]
        create_local_frame(spark, tree_rows, _TREE_SCHEMA).write.parquet(
            f"{folder}/trees"
        )
        create_local_frame(
            spark, enumerate(self.cuts), "feature int, cuts array<double>"
        ).write.parquet(f"{folder}/cuts")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...]
    ) -> BinnedForest:
        tree_rows, edge_rows = (
            sorted(spark.read.parquet(f"{folder}/{name}").collect())
            for name in ("trees", "cuts")
        )
        trees = [Tree(*map(np.array, arrays), depth) for _, *arrays, depth in tree_rows]
        return cls(trees, features, [np.array(row.cuts) for row in edge_rows])
