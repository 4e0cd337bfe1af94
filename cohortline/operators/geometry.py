"""NumPy routines for distance computations on executors: metrics, kernels and k-d tree bounding-box pruning."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Serialise this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDING_MARGIN = 1e-11
BATCH_PAIRS = 2**18
BATCH_POINTS = 2**14
LANES_PER_NEIGHBOUR = 16
LEAF_SITES = 1_024


def rbf_kernel(points: np.ndarray, centres: np.ndarray, gamma: float) -> np.ndarray:
    """Compute exp(-gamma * squared Euclidean distance) between each point and each centre."""
    # Unlike a BLAS product, einsum rounds a row the same way regardless of its position in the batch.
    sq_distances = np.einsum("ij,jk->ik", points, np.ascontiguousarray(-2 * centres.T))
    sq_distances += (points**2).sum(axis=1, keepdims=True)
    sq_distances += (centres**2).sum(axis=1)
    sq_distances *= -gamma
    return np.exp(sq_distances, out=sq_distances)


class NeighbourPairs(NamedTuple):
    """Parallel arrays of query indices (``point``), candidate indices (``site``) and their squared distances."""

    point: np.ndarray
    site: np.ndarray
    squared: np.ndarray

    @classmethod
    def concatenate(cls, parts: list[NeighbourPairs]) -> NeighbourPairs:
        empty = cls(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def take(self, selection: np.ndarray) -> NeighbourPairs:
        return NeighbourPairs(
            self.point[selection], self.site[selection], self.squared[selection]
        )

    def places(self) -> np.ndarray:
        """Return each pair's zero-based rank within its query. The pairs must be sorted by query."""
        return np.arange(len(self.point)) - np.searchsorted(self.point, self.point)

    def best(self, k: int) -> NeighbourPairs:
        """Return the ``k`` nearest pairs per query, sorted by query, distance and candidate."""
        ranked = self.take(np.lexsort((self.site, self.squared, self.point)))
        return ranked.take(ranked.places() < k)


@dataclass(frozen=True)
class DistanceMetric:
    """A weighted squared distance: a weight times the squared difference per numeric column, plus a fixed
    weight for each categorical mismatch."""

    numeric: dict[str, float]
    categorical: dict[str, float]

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def costs(self, diffs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each column's contribution to the squared distances, given the coordinate differences."""
        for name, diff in zip(self.columns, diffs.T, strict=True):
            yield (
                diff**2 * self.numeric[name]
                if name in self.numeric
                else (diff != 0) * self.categorical[name]
            )

    def squared(self, diffs: np.ndarray) -> np.ndarray:
        """Compute squared distances, summing strictly in column order so rounding is identical across tasks."""
        return sum(self.costs(diffs))

    def nearest(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        k: int,
        bounds: np.ndarray | float = np.inf,
    ) -> NeighbourPairs:
        """Find each query's ``k`` nearest candidates within its squared distance bound by brute force."""
        bounds = np.broadcast_to(bounds, len(queries))
        results = []
        for query_idx, candidate_idx in (
            self._shortlists(queries, candidates, k, bounds) if len(candidates) else ()
        ):
            pairs = NeighbourPairs(
                query_idx,
                candidate_idx,
                self.squared(queries[query_idx] - candidates[candidate_idx]),
            )
            results.append(pairs.take(pairs.squared <= bounds[query_idx]).best(k))
        return NeighbourPairs.concatenate(results)

    def _shortlists(
        self, queries: np.ndarray, candidates: np.ndarray, k: int, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, candidate) indices, prefiltered with a fast but inexact matrix product."""
        n_numeric = len(self.numeric)
        scale = np.sqrt(list(self.numeric.values()))
        centre = candidates[:, :n_numeric].mean(axis=0)
        x = (queries[:, :n_numeric] - centre) * scale
        y = (candidates[:, :n_numeric] - centre) * scale
        x_norms = (x**2).sum(axis=1) + sum(self.categorical.values())
        y_norms = (y**2).sum(axis=1)
        margins = ROUNDING_MARGIN * (x_norms + y_norms.max())

        # Count every categorical column as a mismatch, then subtract its weight where query and candidate match.
        weights = dict(enumerate(self.categorical.values(), start=n_numeric))
        categories = [
            (column, value)
            for column in weights
            for value in np.unique(candidates[:, column])
        ]
        columns = [column for column, _ in categories]
        values = [value for _, value in categories]
        match_offsets = (candidates[:, columns] == values) * np.array(
            [-weights[column] for column in columns]
        )
        x = np.column_stack([x, x_norms, np.ones(len(x))])
        y = np.column_stack([-2 * y, np.ones(len(y)), y_norms, match_offsets]).T

        # Split the candidates into lanes: the k-th smallest lane minimum is an upper bound on the k-th distance.
        n_lanes = min(len(candidates), LANES_PER_NEIGHBOUR * k)
        n_aligned = len(candidates) - len(candidates) % n_lanes
        kth = min(k, n_lanes) - 1
        batch_size = math.ceil(BATCH_PAIRS / len(candidates))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            estimates = np.hstack([x[batch], queries[batch, columns] == values]) @ y
            minima = (
                estimates[:, :n_aligned]
                .reshape(len(estimates), -1, n_lanes)
                .min(axis=1)
            )
            limits = (
                np.minimum(np.partition(minima, kth, axis=1)[:, kth], bounds[batch])
                + margins[batch]
            )
            query_idx, candidate_idx = np.divmod(
                np.flatnonzero(~(estimates > limits[:, None])), len(candidates)
            )
            yield start + query_idx, candidate_idx


@dataclass(frozen=True)
class KdTree:
    """A k-d tree that partitions space into cells, one per leaf. Node 0 is the root.

    The children of a node are ``child`` and ``child + 1``; a leaf has ``child`` 0. ``low`` and
    ``high`` are the corners of the minimum bounding box of the candidates in each node's subtree.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        metric: DistanceMetric,
        max_points: float,
        min_points: int,
    ) -> KdTree:
        """Build a tree by splitting nodes larger than ``max_points`` along their widest axis, where possible."""
        nodes, splits = [sample], []
        for node, points in enumerate(nodes):
            nodes[node] = None
            split = (
                _widest_split(points, metric, min_points)
                if len(points) > max_points
                else None
            )
            splits.append((*split, len(nodes)) if split else (0, 0.0, 0))
            if split:
                right_mask = points[:, split[0]] > split[1]
                nodes += [points[~right_mask], points[right_mask]]
        return cls(*map(np.array, zip(*splits, strict=True)))

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell containing each point."""
        node = np.zeros(len(points), dtype=np.int32)
        while len(active_idx := np.flatnonzero(self.child[node])):
            parent = node[active_idx]
            node[active_idx] = self.child[parent] + (
                points[active_idx, self.axis[parent]] > self.cut[parent]
            )
        return node

    def with_boxes(
        self, cells: np.ndarray, cell_low: np.ndarray, cell_high: np.ndarray
    ) -> KdTree:
        """Return a copy with the given cell bounding boxes, propagated up to the internal nodes."""
        low = np.full((len(self.child), cell_low.shape[1]), np.inf)
        high = -low
        low[cells], high[cells] = cell_low, cell_high
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def cells_within(
        self, points: np.ndarray, reach: np.ndarray, metric: DistanceMetric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs whose bounding box is within squared radius ``reach``, sorted by index."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int32)
        results = []
        while len(point_idx):
            coords = points[point_idx]
            in_range = (
                metric.squared(
                    coords - np.clip(coords, self.low[node], self.high[node])
                )
                <= reach[point_idx]
            )
            point_idx = point_idx[in_range]
            node = node[in_range]
            is_leaf = self.child[node] == 0
            results.append(np.stack([point_idx[is_leaf], node[is_leaf]]))
            point_idx = np.repeat(point_idx[~is_leaf], 2)
            node = (self.child[node[~is_leaf], None] + [0, 1]).ravel()
        pairs = np.hstack(results)
        return tuple(pairs[:, np.argsort(pairs[0], kind="stable")])


def _widest_split(
    points: np.ndarray, metric: DistanceMetric, min_points: int
) -> tuple[int, float] | None:
    """Return the most balanced (axis, threshold) split on the widest axis allowing ``min_points`` per side, if any."""
    sorted_coords = np.sort(points, axis=0)
    spread = np.array(
        [cost.mean() for cost in metric.costs(points - sorted_coords[len(points) // 2])]
    )
    for axis in np.argsort(-spread, kind="stable"):
        left_sizes = np.flatnonzero(np.diff(sorted_coords[:, axis])) + 1
        left_sizes = left_sizes[
            (left_sizes >= min_points) & (left_sizes <= len(points) - min_points)
        ]
        if len(left_sizes):
            return (
                axis,
                sorted_coords[
                    left_sizes[np.abs(2 * left_sizes - len(points)).argmin()] - 1, axis
                ],
            )
    return None


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, preserving input order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys, np.split(values[order], offsets)[1:], strict=True))


def search_block(
    queries: np.ndarray,
    candidates: np.ndarray,
    metric: DistanceMetric,
    k: int,
    bounds: np.ndarray,
    reach: float,
) -> NeighbourPairs:
    """Run :meth:`DistanceMetric.nearest` on a block of any size, pruning large blocks with a local k-d tree."""
    if len(candidates) <= 2 * LEAF_SITES:
        return metric.nearest(queries, candidates, k, bounds)
    tree = KdTree.fit(candidates[::8], metric, LEAF_SITES / 8, min_points=1)
    members = _group_by_key(tree.cells(candidates), np.arange(len(candidates)))
    low, high = (
        np.array([agg(candidates[idx], axis=0) for idx in members.values()])
        for agg in (np.min, np.max)
    )
    tree, primary_leaves, bounds = (
        tree.with_boxes(np.array(list(members)), low, high),
        tree.cells(queries),
        bounds.copy(),
    )

    def search_leaves(
        query_indices: np.ndarray, leaves: np.ndarray
    ) -> Iterator[NeighbourPairs]:
        for leaf, idx in _group_by_key(leaves, query_indices).items():
            query_idx, candidate_idx, sq_distances = metric.nearest(
                queries[idx], candidates[members[leaf]], k, bounds[idx]
            )
            yield NeighbourPairs(
                idx[query_idx], members[leaf][candidate_idx], sq_distances
            )

    results = []
    query_order = np.argsort(primary_leaves)
    for start in range(0, len(queries), BATCH_POINTS):
        batch = query_order[start : start + BATCH_POINTS]
        primary_pairs = NeighbourPairs.concatenate(
            [*search_leaves(batch, primary_leaves[batch])]
        ).best(k)
        kth_pairs = primary_pairs.take(primary_pairs.places() == k - 1)
        bounds[kth_pairs.point] = kth_pairs.squared
        idx, leaves = tree.cells_within(
            queries[batch], bounds[batch] * reach**2, metric
        )
        unvisited = leaves != primary_leaves[batch[idx]]
        results.append(
            NeighbourPairs.concatenate(
                [
                    primary_pairs,
                    *search_leaves(batch[idx[unvisited]], leaves[unvisited]),
                ]
            ).best(k)
        )
    return NeighbourPairs.concatenate(results).best(k)
