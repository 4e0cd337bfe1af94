"""Tests that exact search matches brute force and approximate search has high recall while scoring far fewer vectors."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from cohortline.llm import vector_search
from cohortline.llm.bit_search import (
    CODE_BITS,
    CONFIDENCE,
    BinaryCodeIndex,
    approximate_top_k,
)
from cohortline.llm.kd_search import KdTree, exact_top_k
from cohortline.llm.queries import approximate_neighbours, exact_neighbours
from cohortline.llm.queries_sql import EXACT_NEIGHBOURS_SQL
from cohortline.llm.vector_search import (
    BLOCK_ROWS,
    SHARD_ROWS,
    TILE_BYTES,
    TopKBuffer,
    ShardedSearch,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.samples import make_vectors_df

RNG = np.random.default_rng(0)
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf, 1.0]),
    (None, [9.0, 9.0, 9.0]),
]


def brute_force_top_k(queries, candidates, k):
    """Yield each query's top k as (query_id, rank, id, score) from vectors keyed by ID, using exact Python arithmetic."""
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


def quantised(vectors):
    return {i: [math.floor(1024 * x) for x in vector] for i, vector in vectors.items()}


def search(index, vectors, n_queries, k, sentinel_score):
    top_k_buffer = TopKBuffer(
        k,
        np.arange(n_queries),
        np.full(n_queries, sentinel_score),
        np.full(n_queries, 2**63 - 1),
    )
    return top_k_buffer, index.search(vectors[:n_queries], top_k_buffer) / (
        n_queries * len(vectors)
    )


def make_tied_vectors():
    """Generate low-precision vectors with many tied scores (a third are duplicates), plus two of other dimensions."""
    vectors = {
        i: (RNG.integers(-4, 5, 3) / 4).tolist() if i % 3 else [0.5, -1.0, 0.25]
        for i in range(-20, 130)
    }
    return {i: vector for i, vector in vectors.items() if any(vector)} | {
        200: [1.0],
        201: [0.0, 0.0, 1.0, 2.0],
    }


def test_kd_tree_prunes_most_points_in_low_dimensions():
    vectors = RNG.normal(size=(20_000, 3))
    top_k_buffer, scored_fraction = search(
        KdTree.build(np.arange(20_000), vectors, 1024), vectors, 5, 10, -(2**63)
    )
    points = quantised(dict(enumerate(vectors)))
    expected = [
        i
        for _, _, i, _ in brute_force_top_k(
            {i: points[i] for i in range(5)}, points, 10
        )
    ]
    assert top_k_buffer.ids.ravel().tolist() == expected and scored_fraction < 0.25


def test_kd_tree_prunes_duplicates_with_tied_scores():
    vectors = np.ones((20_000, 4))
    top_k_buffer, scored_fraction = search(
        KdTree.build(np.arange(20_000), vectors, 1024), vectors, 1, 3, -(2**63)
    )
    assert top_k_buffer.ids.tolist() == [[1, 2, 3]] and scored_fraction < 0.1


@pytest.mark.parametrize("magnitude", [1e-3, 1e5, 1e9])
def test_scores_are_exact_beyond_double_precision(magnitude):
    vectors = (
        RNG.normal(size=(60, 5))
        * np.where(np.arange(60) == 0, magnitude, min(magnitude, 100))[:, None]
    )
    top_k_buffer, _ = search(
        KdTree.build(np.arange(60), vectors, 1024, leaf_rows=2),
        vectors,
        60,
        4,
        -(2**63),
    )
    points = quantised(dict(enumerate(vectors)))
    expected = [(i, score) for _, _, i, score in brute_force_top_k(points, points, 4)]
    assert (
        list(
            zip(top_k_buffer.ids.ravel().tolist(), top_k_buffer.scores.ravel().tolist())
        )
        == expected
    )


@pytest.mark.parametrize("offset, spread", [(0, 0), (3, 0), (0, 1)])
def test_binary_code_index_has_high_recall_and_reranks_few_vectors(offset, spread):
    vectors = (RNG.normal(size=(16_000, 64)) + offset) * np.exp(
        spread * RNG.normal(size=(16_000, 1))
    )
    index = BinaryCodeIndex.build(
        np.arange(16_000), vectors, CODE_BITS, CONFIDENCE, seed=0
    )
    top_k_buffer, reranked_fraction = search(index, vectors, 100, 20, -math.inf)
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -math.inf)
    recall = np.mean(
        [
            np.isin(expected, actual).mean()
            for expected, actual in zip(np.argsort(-scores)[:, :20], top_k_buffer.ids)
        ]
    )
    assert (
        index.codes.shape == (16_000, 32) and recall > 0.97 and reranked_fraction < 0.1
    )


def test_exact_search_handles_ties_and_edge_cases_across_shards_and_blocks(spark):
    vectors = make_tied_vectors() | {300: [0.0, 0.0, 0.0], 301: []}
    vectors_df = make_vectors_df(
        spark, [*vectors.items(), *INVALID_VECTORS, (3, vectors[3]), (200, [5.0])]
    )
    result_df = exact_top_k(vectors_df, vectors_df, k=7, shard_rows=12, block_rows=100)
    assert_rows_equal(
        result_df, list(brute_force_top_k(quantised(vectors), quantised(vectors), 7))
    )


def test_approximate_search_with_wide_bounds_handles_ties_and_edge_cases_across_shards(
    spark,
):
    vectors = make_tied_vectors()
    vectors_df = make_vectors_df(
        spark,
        [
            *vectors.items(),
            *INVALID_VECTORS,
            (300, [0.0, -0.0]),
            (301, []),
            (3, vectors[3]),
        ],
    )
    result_df = approximate_top_k(
        vectors_df, vectors_df, k=7, confidence=10, shard_rows=50, block_rows=100
    )
    assert_rows_equal(result_df, list(brute_force_top_k(vectors, vectors, 7)))


@pytest.mark.parametrize("width", [3, 64, 4096])
def test_large_search_tiles_fill_memory_budget_without_exceeding_it(width):
    sharded_search = ShardedSearch(
        KdTree.build, KdTree, "long", 10, SHARD_ROWS, BLOCK_ROWS
    )
    n_queries = 10**7
    n_shards = 60_000
    n_query_groups, n_shard_groups = sharded_search.tiling(n_queries, n_shards, width)
    query_group_bytes = n_queries / n_query_groups * (8 * width + 24 * sharded_search.k)
    shard_group_bytes = (
        math.ceil(n_shards / n_shard_groups)
        * sharded_search.rows_per_shard(width)
        * 8
        * width
    )
    assert (
        TILE_BYTES / 2 < query_group_bytes <= TILE_BYTES
        and TILE_BYTES / 2 < shard_group_bytes <= TILE_BYTES
    )


@pytest.mark.parametrize(
    "top_k, scored",
    [(exact_top_k, quantised), (partial(approximate_top_k, confidence=10), dict)],
    ids=["tree", "bits"],
)
def test_tiles_with_multiple_shards_and_blocks_match_brute_force(
    spark, monkeypatch, top_k, scored
):
    monkeypatch.setattr(vector_search, "TILE_BYTES", 2500)
    monkeypatch.setattr(vector_search, "MIN_TILES", 1)
    vectors = make_tied_vectors()
    vectors_df = make_vectors_df(spark, vectors.items())
    result_df = top_k(vectors_df, vectors_df, k=2, shard_rows=20, block_rows=10)
    assert_rows_equal(
        result_df, list(brute_force_top_k(scored(vectors), scored(vectors), 2))
    )


@pytest.mark.parametrize("top_k", [exact_top_k, approximate_top_k])
def test_search_handles_tiles_without_queries_or_shards(spark, top_k):
    vectors_df = make_vectors_df(spark, [(i, [float(i)]) for i in range(1, 6)])
    result_df = top_k(vectors_df, vectors_df, k=1, shard_rows=1, block_rows=1)
    assert_rows_equal(
        result_df.select("query_id", "vec_id"), [(1, 5), (2, 5), (3, 5), (4, 5), (5, 4)]
    )


@pytest.mark.parametrize("top_k", [exact_top_k, approximate_top_k])
def test_search_handles_few_or_no_candidates(spark, top_k):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [-1.0]), (3, [2.0])])
    empty_df = make_vectors_df(spark, [])
    assert_rows_equal(
        top_k(vectors_df.where("vec_id = 1"), vectors_df, k=5).drop("score"),
        [(1, 1, 3), (1, 2, 2)],
    )
    assert (
        top_k(vectors_df, empty_df, k=5).collect()
        == top_k(make_vectors_df(spark, INVALID_VECTORS), vectors_df, k=5).collect()
        == []
    )


def test_exact_neighbours_match_sql(spark, small_dir):
    assert_matches_sql(
        exact_neighbours(spark, small_dir), EXACT_NEIGHBOURS_SQL, small_dir
    )


def test_approximate_neighbours_have_high_recall_and_exact_scores(spark, small_dir):
    vectors = (
        pd.read_parquet(f"{small_dir}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.map(np.ndarray.tolist)
    )
    expected = {
        (q, i)
        for q, _, i, _ in brute_force_top_k(
            vectors[vectors.index % 20 == 0], vectors, 20
        )
    }
    actual = approximate_neighbours(spark, small_dir).collect()
    assert len(actual) == len(expected) and sum(
        (r.query_id, r.vec_id) in expected for r in actual
    ) > 0.97 * len(actual)
    assert all(
        math.isclose(
            r.score, np.dot(vectors[r.query_id], vectors[r.vec_id]), rel_tol=1e-12
        )
        for r in actual
    )
