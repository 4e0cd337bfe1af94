"""Approximate top-k inner product search using random rotation and binary quantisation (Gao and Long, 2024)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame

from cohortline.llm.vector_search import (
    BLOCK_ROWS,
    SHARD_ROWS,
    TopKBuffer,
    ShardedSearch,
    Vectors,
)

CODE_BITS = 256
CONFIDENCE = 2.0

_CODES_PER_BATCH = 2048
_QUERIES_PER_BATCH = 256
_COMPONENTS_PER_RERANK = 1 << 18


@lru_cache(maxsize=1)
def _build_random_rotation(width: int, n_bits: int, seed: int) -> np.ndarray:
    """Build a random linear map from ``width`` to ``n_bits`` dimensions that preserves norms and angles."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_bits, width)))
    return (q * np.sign(r.diagonal())).T


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


@dataclass
class BinaryCodeIndex:
    """An index of each vector's residual from the shard centroid, rotated and quantised to sign bits.

    For a unit query, its inner product with the signs, scaled by the vector's entry in ``corrections``, is
    an unbiased estimate of its inner product with the residual. The error rarely exceeds the entry in ``errors``.
    """

    seed: np.ndarray
    centre: np.ndarray
    ids: np.ndarray
    codes: np.ndarray
    corrections: np.ndarray
    errors: np.ndarray
    originals: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        code_bits: int,
        confidence: float,
        seed: int,
    ) -> BinaryCodeIndex:
        n_bits = 64 * math.ceil(max(code_bits, vectors.shape[1]) / 64)
        centroid = vectors.mean(axis=0)
        norms, unit_residuals = _normalise_vectors(vectors - centroid)
        rotated = unit_residuals @ _build_random_rotation(
            vectors.shape[1], n_bits, seed
        )
        # Cosine similarity between each rotated residual and its binary code.
        cosines = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1
        ).clip(max=1)
        corrections = norms / (cosines * math.sqrt(n_bits))
        rounding_margin = 1e-6 * (norms + np.abs(centroid).sum())
        errors = (
            confidence * norms * np.sqrt((1 / cosines**2 - 1) / (n_bits - 1))
            + rounding_margin
        )
        with np.errstate(over="ignore"):
            vectors_f32 = vectors.astype(np.float32)
        originals = vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors
        return cls(
            np.array(seed),
            centroid,
            ids,
            np.packbits(rotated > 0, axis=1),
            corrections,
            errors,
            originals,
        )

    def search(self, queries: np.ndarray, top_k: TopKBuffer) -> int:
        """Rerank by exact score the vectors whose upper bound reaches a query's k-th score.

        Until a query has k results, the k-th largest lower bound of the other vectors is used as the
        threshold. Returns the number of reranked pairs.
        """
        norms, unit_queries = _normalise_vectors(queries)
        rotated = (
            unit_queries
            @ _build_random_rotation(
                queries.shape[1], 8 * self.codes.shape[1], int(self.seed)
            )
        ).astype(np.float32)
        centroid_scores = unit_queries @ self.centre
        n_reranked = 0
        for code_start in range(0, len(self.ids), _CODES_PER_BATCH):
            code_slice = slice(code_start, code_start + _CODES_PER_BATCH)
            signs = (
                2 * np.unpackbits(self.codes[code_slice], axis=1).astype(np.float32) - 1
            )
            errors = self.errors[code_slice]
            for query_start in range(0, len(queries), _QUERIES_PER_BATCH):
                query_slice = slice(query_start, query_start + _QUERIES_PER_BATCH)
                estimates = (rotated[query_slice] @ signs.T) * self.corrections[
                    code_slice
                ]
                thresholds = (
                    top_k.scores[query_slice, -1] / norms[query_slice]
                    - centroid_scores[query_slice]
                )
                if len(errors) > top_k.k:
                    is_unset = np.isneginf(thresholds)
                    kth = -top_k.k - 1
                    thresholds[is_unset] = np.partition(
                        estimates[is_unset] - errors, kth, axis=1
                    )[:, kth]
                rows, columns = np.nonzero(estimates + errors >= thresholds[:, None])
                self._rerank(queries, query_start + rows, code_start + columns, top_k)
                n_reranked += len(rows)
        return n_reranked

    def _rerank(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        top_k: TopKBuffer,
    ) -> None:
        scores = np.empty(len(rows))
        batch_size = math.ceil(_COMPONENTS_PER_RERANK / queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (queries[rows[batch]] * self.originals[columns[batch]]).sum(
                axis=1
            )
        top_k.offer(rows, scores, self.ids[columns])


def approximate_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    code_bits: int = CODE_BITS,
    confidence: float = CONFIDENCE,
    seed: int = 0,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` candidates by inner product, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties
    go to the smaller id, and a query with fewer than ``k`` candidates gets them all. Each candidate is encoded
    with ``code_bits`` bits, or one bit per dimension if that is more. The error bounds are ``confidence``
    standard errors wide; at 2, the worst-case probability of missing a neighbour is about 2%.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded, and other
    columns are ignored. The result is empty if there are no queries or no candidates.
    """
    build_index = partial(
        BinaryCodeIndex.build, code_bits=code_bits, confidence=confidence, seed=seed
    )
    search = ShardedSearch(
        build_index, BinaryCodeIndex, "double", k, shard_rows, block_rows
    )
    return search.run(
        *[
            Vectors.of(df, id_column, vector_column, keep_zero=False)
            for df in (queries, candidates)
        ]
    )
