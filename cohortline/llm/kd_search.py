"""Exact top-k search by integer inner product, with one KD-tree per shard."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cohortline.llm.vector_search import (
    BLOCK_ROWS,
    SHARD_ROWS,
    TopKBuffer,
    ShardedSearch,
    Vectors,
)

SCALE = 1024
LEAF_ROWS = 128

_LONG = np.iinfo(np.int64)


def _quantise(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(
        np.clip(vectors, -(2.0**62) / scale, 2.0**62 / scale) * scale
    ).astype(np.int64)


def _choose_exact_dtype(queries: np.ndarray, points: np.ndarray) -> type:
    """Return the fastest dtype in which every inner product of a query with a point or bounding box corner is exact."""
    max_product = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(points).max(initial=0))
        * queries.shape[1]
    )
    return (
        np.float64
        if max_product < 2**53
        else np.int64 if max_product < 2**63 else object
    )


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right
    return (
        products.clip(_LONG.min + 1, _LONG.max)
        if products.dtype == object
        else products
    ).astype(np.int64)


@dataclass
class KdTree:
    """A balanced KD-tree with points stored in leaf order. The children of node i are 2i + 1 and 2i + 2.

    For each node, ``spans`` holds the index range of its points, ``boxes`` their bounding box (maximum
    coordinates, then minimum), and ``least_ids`` their minimum id, used for pruning when scores tie.
    """

    scale: np.ndarray
    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    boxes: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        scale: float,
        leaf_rows: int = LEAF_ROWS,
    ) -> KdTree:
        """Build the tree by median splits on the widest dimension until each leaf has at most ``leaf_rows`` points."""
        points = _quantise(vectors, scale)
        order = np.arange(len(ids))
        points = points.astype(np.min_scalar_type(-int(np.abs(points).max()) - 1))
        n_internal = 2 ** ((len(ids) - 1) // max(leaf_rows, 2)).bit_length() - 1
        spans, boxes, min_ids = [(0, len(ids))], [], []
        for node in range(2 * n_internal + 1):
            start, stop = spans[node]
            indices = order[start:stop]
            high = points[indices].max(axis=0)
            low = points[indices].min(axis=0)
            boxes.append(np.concatenate([high, low]))
            min_ids.append(ids[indices].min())
            if node < n_internal:
                split_dim = np.argmax(high.astype(float) - low)
                mid = len(indices) // 2
                order[start:stop] = indices[
                    np.lexsort((ids[indices], points[indices, split_dim]))
                ]
                spans += [(start, start + mid), (start + mid, stop)]
        return cls(
            np.array(scale),
            ids[order],
            points[order],
            np.array(spans),
            np.array(boxes),
            np.array(min_ids),
        )

    def search(self, vectors: np.ndarray, top_k: TopKBuffer) -> int:
        """Run a best-first search and return the number of pairs scored.

        A node's upper bound is the score of the bounding box corner selected by the query's signs. Queries
        traverse the tree as a batch, and each prunes a branch once that bound cannot beat its k-th result.
        """
        queries = _quantise(vectors, self.scale)
        dtype = _choose_exact_dtype(queries, self.points)
        signed_parts = np.hstack([queries.clip(min=0), queries.clip(max=0)]).astype(
            dtype
        )
        queries = queries.astype(dtype)
        points = self.points.astype(dtype)
        boxes = self.boxes.astype(dtype)
        frontier = [
            (
                0,
                self.least_ids[0],
                0,
                np.arange(len(queries)),
                _compute_inner_products(signed_parts, boxes[0]),
            )
        ]
        n_scored = 0
        while frontier:
            _, min_id, node, query_indices, bounds = heapq.heappop(frontier)
            query_indices = query_indices[
                top_k.would_enter(query_indices, bounds, min_id)
            ]
            if not len(query_indices):
                continue
            if (children := [2 * node + 1, 2 * node + 2])[0] < len(boxes):
                for child, bounds in zip(
                    children,
                    _compute_inner_products(
                        boxes[children], signed_parts[query_indices].T
                    ),
                ):
                    heapq.heappush(
                        frontier,
                        (
                            -int(bounds.max()),
                            self.least_ids[child],
                            child,
                            query_indices,
                            bounds,
                        ),
                    )
            else:
                leaf = slice(*self.spans[node])
                scores = _compute_inner_products(queries[query_indices], points[leaf].T)
                rows, columns = np.nonzero(scores >= top_k.scores[query_indices, -1:])
                top_k.offer(
                    query_indices[rows], scores[rows, columns], self.ids[leaf][columns]
                )
                n_scored += scores.size
        return n_scored


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = SCALE,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product of ``floor(scale * x)``, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the integer ``score``. Ties go to the smaller
    id, and a query with fewer than ``k`` candidates gets them all. Components are clipped to a magnitude
    of 2^62 and scores to the 64-bit range.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded, and other columns
    are ignored. The result is empty if there are no queries or no candidates.
    """
    search = ShardedSearch(
        partial(KdTree.build, scale=scale), KdTree, "long", k, shard_rows, block_rows
    )
    return search.run(
        *[
            Vectors.of(df, id_column, vector_column, keep_zero=True)
            for df in (queries, candidates)
        ]
    )
