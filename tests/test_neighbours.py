"""Tests for the k-nearest-neighbour join against a brute-force search."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cohortline.operators import geometry, neighbours
from cohortline.operators.geometry import DistanceMetric
from cohortline.plans import balancing, models
from cohortline.plans.balancing_sql import MINORITY_NEIGHBOURS_SQL
from tests.comparison import run_sql
from tests.samples import make_df

METRIC = DistanceMetric(numeric={"x": 1.0, "y": 0.25}, categorical={"kind": 2.0})


def squared_distances(queries, candidates):
    diffs = queries[:, None] - candidates
    return diffs[..., 0] ** 2 + 0.25 * diffs[..., 1] ** 2 + 2.0 * (diffs[..., 2] != 0)


def make_point_cloud(n_rows, seed):
    """Return equal parts duplicate points, grid points with tied distances and random points, with one outlier."""
    rng = np.random.default_rng(seed)
    third = n_rows // 3
    points = np.column_stack(
        [rng.normal(0, 6, (n_rows, 2)), rng.integers(0, 4, n_rows)]
    )
    points[:third], points[third : 2 * third] = [1.0, 1.0, 0.0], points[
        third : 2 * third
    ].round()
    points[-1] = [1e9, -1e9, 7.0]
    return pd.DataFrame(points, columns=METRIC.columns).assign(
        row_id=rng.permutation(n_rows) * 3 - 50
    )


def brute_force_knn(queries, candidates, k, exclude_self=False):
    candidates = candidates.sort_values("row_id")
    ids = candidates.row_id.to_numpy()
    order = squared_distances(
        queries[METRIC.columns].values, candidates[METRIC.columns].values
    ).argsort(kind="stable")
    return {
        row_id: [
            other_id
            for other_id in ids[ranked[: k + 1]]
            if not (exclude_self and other_id == row_id)
        ][:k]
        for row_id, ranked in zip(queries.row_id, order, strict=True)
    }


def neighbour_ids(knn_df):
    return dict(knn_df.select("row_id", "neighbours.neighbour_id").collect())


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the minimum cell size so that a few hundred candidates span multiple cells."""
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 150)


shapes = st.tuples(st.integers(1, 200), st.just(3))
coordinates = arrays(float, shapes, elements=st.sampled_from([0, 1, 2, 0.1, -3, 1e8]))


@settings(deadline=None)
@given(coordinates, coordinates)
def test_block_search_matches_brute_force(queries, candidates):
    _, indices, sq_dists = (
        pairs.reshape(len(queries), -1)
        for pairs in METRIC.nearest(queries, candidates, 4)
    )
    expected = squared_distances(queries, candidates)
    assert (indices == expected.argsort(kind="stable")[:, :4]).all() and (
        sq_dists == np.sort(expected)[:, :4]
    ).all()


@pytest.mark.parametrize("bound", [np.inf, 3.0, 0.0])
def test_block_search_with_leaf_pruning_matches_brute_force(monkeypatch, bound):
    for name, limit in {
        "LEAF_SITES": 10,
        "BATCH_POINTS": 170,
        "BATCH_PAIRS": 100,
    }.items():
        monkeypatch.setattr(geometry, name, limit)
    queries, candidates = (
        make_point_cloud(n_rows, seed=n_rows)[METRIC.columns].to_numpy()
        for n_rows in (500, 1500)
    )
    sq_dists = squared_distances(queries, candidates)
    nearest = enumerate(sq_dists.argsort(kind="stable")[:, :5])
    expected = [
        (i, j) for i, ranked in nearest for j in ranked if sq_dists[i, j] <= bound
    ]
    actual = geometry.search_block(
        queries, candidates, METRIC, 5, np.full(len(queries), bound), reach=1.0
    )
    assert list(zip(actual.point, actual.site, strict=True)) == expected


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MIN_CELL_ROWS": 1000},
        {"MIN_CELL_ROWS": 16, "BLOCK_ROWS": 32},
        {"MIN_CELL_ROWS": 1000, "MAX_CELLS": 8, "BLOCK_ROWS": 40, "MIN_SHARD_ROWS": 10},
    ],
    ids=["one cell", "few cells", "many cells", "sliced and sharded cells"],
)
def test_knn_join_matches_brute_force(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, name, limit)
    queries = make_point_cloud(600, seed=1)
    candidates = make_point_cloud(1500, seed=2)
    knn_df = neighbours.nearest_neighbours(
        make_df(spark, queries), make_df(spark, candidates), METRIC
    )
    assert neighbour_ids(knn_df) == brute_force_knn(queries, candidates, 5)


@pytest.mark.parametrize("n_rows", [1, 4, 900])
def test_nearest_others_excludes_self_but_includes_duplicates(
    spark, small_cells, n_rows
):
    points = make_point_cloud(n_rows, seed=3)
    knn_df = neighbours.nearest_others(make_df(spark, points), METRIC)
    assert neighbour_ids(knn_df) == brute_force_knn(
        points, points, 5, exclude_self=True
    )


def test_knn_join_handles_empty_queries_or_candidates(spark, small_cells):
    df = make_df(spark, make_point_cloud(3, seed=4))
    assert list(
        neighbour_ids(neighbours.nearest_neighbours(df, df.limit(0), METRIC)).values()
    ) == [[], [], []]
    for candidates in (df, make_df(spark, make_point_cloud(300, seed=5))):
        assert (
            neighbour_ids(
                neighbours.nearest_neighbours(df.limit(0), candidates, METRIC)
            )
            == {}
        )


def test_approx_minority_neighbours_has_high_recall(spark, small_cells, medium_dir):
    columns, rows = run_sql(MINORITY_NEIGHBOURS_SQL, medium_dir)
    kth_distances = pd.DataFrame(rows, columns=columns).groupby("row_id").distance.max()
    actual = balancing.approx_minority_neighbours(spark, medium_dir).toPandas()
    assert actual.groupby("row_id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        kth_distances.index, 5
    )
    assert (actual.distance <= actual.row_id.map(kth_distances) + 1e-9).mean() >= 0.9


def test_approx_knn_scores_are_deterministic_across_sessions(
    spark, small_cells, medium_dir
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "2")
    expected, actual = (
        sorted(models.approx_knn_scores(session, medium_dir).collect())
        for session in (spark, other_session)
    )
    assert expected == actual


def test_approx_knn_scores_use_mostly_exact_neighbours(spark, small_cells, medium_dir):
    pdf = pd.read_parquet(f"{medium_dir}/feature_rows.parquet").set_index("row_id")
    is_train = pdf.anio < 2025
    numeric = pdf.drop(columns=["anio", "target", "v501"])
    encoded = (
        (numeric - numeric[is_train].mean()) / numeric[is_train].std(ddof=0)
    ).join(pd.get_dummies(pdf.v501, dtype=float)[pdf.v501[is_train].unique()])
    candidates, in_top_k = encoded[is_train], []
    scores = models.approx_knn_scores(spark, medium_dir).collect()
    for score in scores:
        sq_dists = ((candidates - encoded.loc[score.row_id]) ** 2).sum(axis=1)
        in_top_k += list(
            sq_dists[score.neighbour_ids] <= sq_dists.nsmallest(5).max() + 1e-9
        )
        assert (
            score.proba == pdf.target[score.neighbour_ids].mean()
            and len(set(score.neighbour_ids)) == 5
        )
    assert len(scores) == (~is_train).sum() and np.mean(in_top_k) >= 0.9
