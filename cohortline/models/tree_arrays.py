"""NumPy routines for tree-training tasks: routing binned rows, building histograms, and finding splits."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark import cloudpickle

# Pickle this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32

# Routing with one bitmask per node is faster than one lookup per row for up to MASK_LEVELS levels,
# provided there are at least MASK_ROWS rows per node in the level.
MASK_LEVELS = 8
MASK_ROWS = 1_024

# Chunk size that keeps the working arrays in the CPU cache.
CHUNK_ROWS = 32_768


def look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without bounds checking, which costs more than the copy itself."""
    return table.take(indices, mode="wrap")


def chunk_slices(n_rows: int, n_cells: int = 0) -> list[slice]:
    """Split the rows into slices large enough to amortise the cost of a histogram with ``n_cells`` cells."""
    chunk_size = max(CHUNK_ROWS, 2 * n_cells)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def to_bins(columns: list[np.ndarray], bin_edges: list[np.ndarray]) -> np.ndarray:
    """Return bin indices by feature and row: the number of the feature's bin edges below each value."""
    bins = np.empty((len(bin_edges), len(columns[0])), np.uint8)
    for feature_bins, edges, values in zip(
        bins, bin_edges, map(np.ascontiguousarray, columns), strict=True
    ):
        feature_bins[:] = len(edges)
        for edge in edges:
            feature_bins -= (values <= edge).view(np.uint8)
    return bins


class Block:
    """Binned rows in columnar layout, with cached bitmasks for the splits evaluated so far."""

    def __init__(self, bins: np.ndarray):
        self.bins = np.ascontiguousarray(bins)
        self.n_rows = bins.shape[1]
        self._masks = {}
        self.mask_levels = min(MASK_LEVELS, (self.n_rows // MASK_ROWS).bit_length())

    @cached_property
    def pairs(self) -> np.ndarray:
        """The bin indices of each feature pair packed into one integer. An odd last feature is padded with zeros."""
        pairs = np.multiply(self.bins[::2], N_BINS, dtype=np.uint16)
        pairs[: len(self.bins) // 2] += self.bins[1::2]
        return pairs

    def above(
        self, features: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a bitmask of the rows that go right at each split. Masks are shared and must not be mutated."""
        for feature, threshold in zip(
            features.tolist(), thresholds.tolist(), strict=True
        ):
            if (feature, threshold) not in self._masks:
                self._masks[feature, threshold] = np.packbits(
                    self.bins[feature] > threshold
                )
            yield self._masks[feature, threshold]

    def values(
        self, rows: np.ndarray, features: np.ndarray, selector: np.ndarray
    ) -> np.ndarray:
        """Return each row's bin index for its feature in ``features[selector]``."""
        if len(features) == 1:
            return look_up(self.bins[features[0]], rows)
        flat_indices = look_up(features.astype(np.intp) * self.n_rows, selector)
        flat_indices += rows
        return look_up(self.bins.ravel(), flat_indices)


def _select_node_bits(
    node_masks: Iterator[np.ndarray], branch_masks: list[np.ndarray]
) -> np.ndarray:
    """Select each row's bit at the node its ``branch_masks`` lead to, given a level's masks from left to right."""
    if not branch_masks:
        return next(node_masks)
    left_bits = _select_node_bits(node_masks, branch_masks[1:])
    selected = left_bits ^ _select_node_bits(node_masks, branch_masks[1:])
    selected &= branch_masks[0]
    selected ^= left_bits
    return selected


@dataclass(frozen=True)
class Tree:
    """A decision tree over binned features, grown level by level at its ``open`` leaves. Node 0 is the root.

    Rows above a node's threshold ``cut`` go to ``left + 1``, the others to ``left``; a leaf's ``left`` is itself.
    ``weight`` and ``total`` are the weight of a node's rows and the weighted sum of their targets.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    open: np.ndarray
    depth: int

    @classmethod
    def root(cls) -> Tree:
        nodes = np.zeros(1, np.intp)
        return cls(
            np.zeros(1, np.int32),
            np.full(1, N_BINS - 1, np.uint8),
            nodes,
            np.zeros(1),
            np.zeros(1),
            nodes,
            0,
        )

    @property
    def is_inner(self) -> np.ndarray:
        return self.cut < N_BINS - 1

    @property
    def means(self) -> np.ndarray:
        return self.total / np.where(self.weight > 0, self.weight, 1)

    def levels(self) -> np.ndarray:
        """Return the depth of each node."""
        levels = np.zeros(len(self.left), int)
        is_inner = self.is_inner
        for _ in range(self.depth):
            levels[self.left[is_inner]] = levels[self.left[is_inner] + 1] = (
                levels[is_inner] + 1
            )
        return levels

    def step(self, block: Block, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Route each row from its current node to the matching child."""
        child = look_up(self.left, node)
        child += block.values(rows, self.feature, node) > look_up(self.cut, node)
        return child

    def route(self, block: Block, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index for each of ``rows`` (default: all rows)."""
        return self.at_leaves(np.arange(len(self.left)), block, rows)

    def _masked_paths(
        self, block: Block
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Traverse the bitmask-routed levels; return each row's path, each path's end node, and the branch masks."""
        nodes = np.zeros(1, np.intp)
        path = np.zeros(block.n_rows, np.uint8)
        branch_masks = []
        for _ in range(min(self.depth, block.mask_levels)):
            thresholds = self.cut[nodes]
            left = self.left[nodes]
            branch_masks.append(
                _select_node_bits(
                    block.above(self.feature[nodes], thresholds), branch_masks
                )
            )
            path += path
            path += np.unpackbits(branch_masks[-1], count=block.n_rows)
            nodes = np.column_stack([left, left + (thresholds < N_BINS - 1)]).ravel()
        return path, nodes, branch_masks

    def at_leaves(
        self, node_values: np.ndarray, block: Block, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up ``node_values`` at the leaf reached by each of ``rows`` (default: all rows)."""
        path, nodes, branch_masks = self._masked_paths(block)
        n_masked_levels = len(branch_masks)
        path = path if rows is None else look_up(path, rows)
        leaf_values = np.empty(len(path), node_values.dtype)
        for chunk in chunk_slices(len(path), len(self.left)):
            if n_masked_levels == self.depth:
                leaf_values[chunk] = look_up(node_values[nodes], path[chunk])
            else:
                node = look_up(nodes, path[chunk])
                chunk_rows = (
                    np.arange(*chunk.indices(len(path)))
                    if rows is None
                    else rows[chunk]
                )
                for _ in range(n_masked_levels, self.depth):
                    node = self.step(block, chunk_rows, node)
                leaf_values[chunk] = look_up(node_values, node)
        return leaf_values

    def members(
        self, leaves: np.ndarray, block: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows routed to ``leaves`` and, for each row, the position of its leaf in ``leaves``."""
        positions = self.places(leaves).astype(np.min_scalar_type(len(leaves)))
        if not 0 < self.depth <= block.mask_levels:
            leaf_pos = self.at_leaves(positions, block)
            rows = np.flatnonzero(leaf_pos < len(leaves))
            return rows, look_up(leaf_pos, rows)
        path, nodes, branch_masks = self._masked_paths(block)
        member_mask = _select_node_bits(
            iter(np.uint8(255) * (positions[nodes] < len(leaves))), branch_masks
        )
        rows = np.flatnonzero(np.unpackbits(member_mask, count=block.n_rows).view(bool))
        return rows, look_up(positions[nodes], look_up(path, rows))

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Map every tree node to its position in ``nodes``, or to ``len(nodes)`` if it is absent."""
        positions = np.full(len(self.left), len(nodes))
        positions[nodes] = np.arange(len(nodes))
        return positions

    def split(
        self, weights: np.ndarray, totals: np.ndarray, candidates: np.ndarray
    ) -> Tree:
        """Split the open leaves and open their children, given histograms by leaf, candidate feature and bin.

        The best split maximises variance reduction. For binary targets, variance is half the Gini impurity.
        """
        weights = weights.cumsum(axis=2)
        totals = totals.cumsum(axis=2)
        node_weight = weights[:, :, -1:]
        node_total = totals[:, :, -1:]
        weight_product = np.maximum(
            weights * (node_weight - weights), sys.float_info.min
        )
        gains = (
            (totals * node_weight - node_total * weights) ** 2 / weight_product
        ).reshape(len(weights), -1)
        splittable = np.flatnonzero(gains.max(axis=1) > 0)
        best_candidate, best_bin = np.divmod(gains.argmax(axis=1)[splittable], N_BINS)
        parents = self.open[splittable]
        children = len(self.left) + np.arange(2 * len(splittable))

        def append_child_sums(
            node_sums: np.ndarray, cumulative: np.ndarray
        ) -> np.ndarray:
            left_sums = cumulative[splittable, best_candidate, best_bin]
            sums = np.append(
                node_sums,
                np.column_stack(
                    [left_sums, cumulative[splittable, best_candidate, -1] - left_sums]
                ),
            )
            sums[self.open] = cumulative[:, 0, -1]
            return sums

        features = np.append(self.feature, np.zeros(len(children), np.int32))
        thresholds = np.append(self.cut, np.full(len(children), N_BINS - 1, np.uint8))
        left = np.append(self.left, children)
        features[parents], thresholds[parents], left[parents] = (
            candidates[splittable, best_candidate],
            best_bin,
            children[::2],
        )
        sums = append_child_sums(self.weight, weights), append_child_sums(
            self.total, totals
        )
        return Tree(features, thresholds, left, *sums, children, self.depth + 1)

    def pruned(self, first: int = 0) -> Tree:
        """Merge sibling leaves that predict the same class, as MLlib does, from node index ``first`` onwards."""
        tree = replace(self, cut=self.cut.copy(), left=self.left.copy())
        predictions = self.means > 0.5
        while True:
            is_inner = tree.is_inner
            parents = np.flatnonzero(is_inner & (tree.left >= first))
            left = tree.left[parents]
            prunable = parents[
                ~is_inner[left]
                & ~is_inner[left + 1]
                & (predictions[left] == predictions[left + 1])
            ]
            if not len(prunable):
                return tree
            tree.cut[prunable], tree.left[prunable] = N_BINS - 1, prunable

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's share of the impurity decrease, or all zeros if the tree has no splits."""
        is_inner, means = self.is_inner, self.means
        left = self.left[is_inner]
        gains = (
            self.weight[left]
            * self.weight[left + 1]
            / self.weight[is_inner]
            * (means[left] - means[left + 1]) ** 2
        )
        return np.bincount(self.feature[is_inner], gains, n_features) / (
            gains.sum() or 1
        )


def poisson_quantiles() -> np.ndarray:
    """Build a lookup table from each of 2**16 uniform draws to a Poisson(1) bootstrap count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


@dataclass(frozen=True)
class Bagging:
    """Row sampling, feature sampling and binary class weights for a forest. Sampling is deterministic across tasks."""

    seed: int
    n_features: int
    class_weights: tuple[float, float]

    def _generator(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=spawn_key)
        )

    def sample(
        self, tree_no: int, keys: np.ndarray, quantiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's sampled row indices and their bootstrap counts, derived from random 32-bit row keys."""
        draws = keys * (self._generator(tree_no).integers(2**32, dtype=np.uint32) | 1)
        draws = np.right_shift(draws, 16, out=draws).astype(np.uint16)
        min_draw, *repeat_thresholds = quantiles.searchsorted(
            np.arange(quantiles[-1], dtype=np.uint8), "right"
        ).tolist()
        rows = np.flatnonzero(draws >= min_draw)
        draws = look_up(draws, rows)
        sample_counts = np.ones(len(rows), np.uint8)
        for threshold in repeat_thresholds:
            sample_counts += (draws >= threshold).view(np.uint8)
        return rows, sample_counts

    def tried(self, tree_no: int, tree: Tree) -> np.ndarray:
        """Sample ``isqrt(n_features)`` candidate split features for each open leaf."""
        draws = self._generator(tree_no, tree.depth, int(tree.open[0])).random(
            (len(tree.open), self.n_features)
        )
        return draws.argsort(axis=1)[:, : math.isqrt(self.n_features)]

    def split(self, tree: Tree, counts: np.ndarray, candidates: np.ndarray) -> Tree:
        """Grow one level from its :func:`class_counts`. Pure leaves are not split further."""
        negatives, positives = (
            counts[:, :, label].swapaxes(0, 1) * self.class_weights[label]
            for label in (0, 1)
        )
        tree = tree.split(negatives + positives, positives, candidates)
        return replace(tree, open=tree.open[tree.means[tree.open] % 1 > 0])

    def sizes(self, tree: Tree) -> np.ndarray:
        """Return the number of sampled rows in each node."""
        return (tree.weight - tree.total) / self.class_weights[
            0
        ] + tree.total / self.class_weights[1]


def class_counts(
    block: Block,
    rows: np.ndarray,
    place: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Sum the rows' bootstrap counts by candidate feature, open leaf position (``place``), class and bin."""
    n_cells = len(candidates) * 2 * N_BINS
    counts = np.zeros((candidates.shape[1], n_cells))
    for chunk in chunk_slices(len(rows), n_cells):
        offsets = place[chunk].astype(np.min_scalar_type(n_cells + 2 * N_BINS))
        weights = sample_counts[chunk].astype(float)
        offsets *= 2 * N_BINS
        offsets += labels[chunk] * N_BINS
        for histogram, features in zip(counts, candidates.T, strict=True):
            cells = offsets + block.values(rows[chunk], features, place[chunk])
            histogram += np.bincount(cells, weights, n_cells)[:n_cells]
    return counts.reshape(-1, len(candidates), 2, N_BINS)


def paired_sums(
    block: Block,
    rows: np.ndarray | slice,
    place: np.ndarray,
    values: Sequence[np.ndarray | None],
    n_places: int,
) -> np.ndarray:
    """Sum each integer-valued array in ``values`` by group (``place``), feature and bin. A None entry counts rows.

    Features are processed in pairs, using a joint histogram whose marginals are the per-feature histograms.
    """
    n_cells = n_places * N_BINS**2
    offsets = place.astype(np.min_scalar_type(n_cells - 1)) * N_BINS**2
    sums = np.empty((len(values), n_places, len(block.pairs), 2, N_BINS), np.int64)
    for pair_no, pair in enumerate(block.pairs):
        cells = (
            offsets + (pair[rows] if isinstance(rows, slice) else look_up(pair, rows))
        ).astype(np.intp)
        for histogram, weights in zip(sums, values, strict=True):
            joint = np.bincount(cells, weights, n_cells).reshape(
                n_places, N_BINS, N_BINS
            )
            histogram[:, pair_no, 0], histogram[:, pair_no, 1] = np.einsum(
                "pij->pi", joint
            ), np.einsum("pij->pj", joint)
    return sums.reshape(len(values), n_places, -1, N_BINS)[:, :, : len(block.bins)]


def target_sums(
    block: Block,
    rows: np.ndarray,
    place: np.ndarray,
    targets: np.ndarray,
    n_places: int,
) -> np.ndarray:
    """Count the rows and sum their integer-valued targets by group (``place``), feature and bin."""
    return paired_sums(block, rows, place, (None, targets), n_places)


@dataclass(frozen=True)
class Level:
    """The next level of one tree in a forest, grown from histograms of each open leaf's candidate features."""

    bagging: Bagging
    tree_no: int
    tree: Tree

    @cached_property
    def tried(self) -> np.ndarray:
        return self.bagging.tried(self.tree_no, self.tree)

    def count(
        self, block: Block, labels: np.ndarray, keys: np.ndarray, quantiles: np.ndarray
    ) -> np.ndarray:
        """Compute one block's partial histograms for :meth:`grow`."""
        rows, sample_counts = self.bagging.sample(self.tree_no, keys, quantiles)
        leaf_pos = self.tree.at_leaves(self.tree.places(self.tree.open), block, rows)
        return class_counts(
            block, rows, leaf_pos, look_up(labels, rows), sample_counts, self.tried
        )

    def grow(self, counts: np.ndarray) -> tuple[Tree, np.ndarray | None]:
        """Return the tree with this level added and, if available, the split leaves' histograms for all features."""
        return self.bagging.split(self.tree, counts, self.tried), None


@dataclass(frozen=True)
class SiblingLevel(Level):
    """A level that counts the smaller sibling over all features and derives the other by histogram subtraction.

    ``parents`` holds the histograms of the most recently split nodes, by node, class, feature and bin.
    The root has no parent, so it is counted in full.
    """

    parents: np.ndarray | None

    @cached_property
    def counted(self) -> np.ndarray:
        """The leaves whose histograms are computed directly from their rows."""
        if self.parents is None:
            return self.tree.open
        left = np.arange(len(self.tree.left))[-2 * len(self.parents) :: 2]
        sizes = self.bagging.sizes(self.tree)
        return left + (sizes[left + 1] < sizes[left])

    def count(
        self, block: Block, labels: np.ndarray, keys: np.ndarray, quantiles: np.ndarray
    ) -> np.ndarray:
        if self.parents is None:
            rows, sample_counts = self.bagging.sample(self.tree_no, keys, quantiles)
            leaf_pos = np.zeros_like(sample_counts)
        else:
            rows, leaf_pos = self.tree.members(self.counted, block)
            sampled, sample_counts = self.bagging.sample(
                self.tree_no, look_up(keys, rows), quantiles
            )
            rows = look_up(rows, sampled)
            leaf_pos = look_up(leaf_pos, sampled)
        n_groups = 2 * len(self.counted)
        group_ids = 2 * leaf_pos.astype(np.min_scalar_type(n_groups)) + look_up(
            labels, rows
        )
        counts = np.zeros((n_groups, len(block.bins), N_BINS), np.int64)
        for chunk in chunk_slices(len(rows), n_groups * N_BINS**2):
            counts += paired_sums(
                block,
                rows[chunk],
                group_ids[chunk],
                [sample_counts[chunk].astype(float)],
                n_groups,
            )[0]
        return counts.reshape(-1, 2, *counts.shape[1:])

    def grow(self, counts: np.ndarray) -> tuple[Tree, np.ndarray]:
        if self.parents is not None:
            child_counts = (self.parents - counts).repeat(2, axis=0)
            first_child = len(self.tree.left) - 2 * len(counts)
            child_counts[self.counted - first_child] = counts
            counts = child_counts[self.tree.open - first_child]
        tree, _ = super().grow(counts[np.arange(len(counts)), :, self.tried.T])
        return tree, counts[tree.is_inner[self.tree.open]]


def add_leaves(
    sums: np.ndarray,
    trees: Sequence[Tree],
    block: Block,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Add each tree's prediction (leaf mean) for ``rows`` (default: all rows) to ``sums`` in place, in tree order."""
    for tree in trees:
        sums += tree.at_leaves(tree.means, block, rows)
    return sums
