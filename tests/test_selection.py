"""Tests for shadow features, the decision rule, and feature selection on data with known relevant features."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortline.catalog import MODEL_FEATURES, SEED
from cohortline.functions.draws import random_bits, random_index
from cohortline.models import budget, selection
from cohortline.models.trees import Forest
from cohortline.models.verdicts import ShadowTestState, benjamini_hochberg
from cohortline.operators.frames import BatchStep
from cohortline.operators.shadows import with_shadows
from cohortline.plans.selection import shadow_features
from tests.comparison import assert_rows_equal
from tests.samples import make_df, make_toy_rows

ALPHA = Fraction(5, 100)
SHORT_TEST = selection.ShadowTest(max_rounds=9, depth=3)


def test_shadows_preserve_values_and_remove_correlations(spark, medium_dir):
    features_pdf = pd.read_parquet(f"{medium_dir}/feature_rows.parquet")
    merged_pdf = features_pdf.merge(
        shadow_features(spark, medium_dir).toPandas(),
        on=["row_id", "target"],
        validate="1:1",
    )
    correlations = merged_pdf.rank().corr().abs()
    for name in MODEL_FEATURES.names:
        assert sorted(merged_pdf[f"shadow_{name}"]) == sorted(features_pdf[name])
        assert correlations[f"shadow_{name}"].drop(
            f"shadow_{name}"
        ).max() <= 5 / np.sqrt(len(features_pdf))


def test_shadows_depend_on_round_and_feature_but_not_partitioning(spark):
    df = spark.range(1000).selectExpr("id AS row_id", "id AS a", "id AS b")
    first_round = with_shadows(df, ["a", "b"]).collect()
    assert_rows_equal(
        with_shadows(df.repartition(3), ["a", "b"], partitions=5), first_round
    )
    assert not any(row.shadow_a == row.shadow_b for row in first_round)
    assert (
        len(set(first_round) & set(with_shadows(df, ["a", "b"], round_no=2).collect()))
        < 5
    )
    assert_rows_equal(with_shadows(df.limit(1), ["a", "b"]), [(0, 0, 0, 0, 0)])


def test_shadows_handle_blocks_spanning_arrow_batches(spark, capsys):
    session = spark.newSession()
    df = session.range(700).selectExpr(
        "id AS row_id", "IF(id % 9 = 0, null, id) AS a", "string(id) AS b"
    )
    expected = with_shadows(df, ["a", "b"], partitions=2).collect()
    assert Counter(row.shadow_a for row in expected) == Counter(
        row.a for row in df.collect()
    )
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    shadow_df = with_shadows(df, ["a", "b"], partitions=2)
    assert shadow_df.collect() == expected
    shadow_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert with_shadows(df.where("row_id < 0"), ["a", "b"]).collect() == []


def test_chained_step_receives_rows_ordered_by_block_and_random_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    df = session.range(700).selectExpr("id AS row_id", "nullif(id % 9, 0) AS draw")
    schema = "row_id long, draw long, shadow_draw long, position long"
    numbering_step = BatchStep(
        {"position": F.monotonically_increasing_id()}, iter, schema
    )
    numbered_rows = with_shadows(
        df, ["draw"], partitions=1, then=numbering_step
    ).collect()
    assert numbered_rows == [
        (*row, i)
        for i, row in enumerate(with_shadows(df, ["draw"], partitions=1).collect())
    ]
    sort_keys = random_index(df.row_id, 3, SEED, "shadow block 1"), random_bits(
        df.row_id, SEED, "shadow order 1"
    )
    assert [row[:2] for row in numbered_rows] == df.orderBy(*sort_keys).collect()


def test_benjamini_hochberg_includes_p_values_below_largest_significant_one():
    p_values = {"a": Fraction(2, 100), "b": Fraction(3, 100), "c": Fraction(9, 10)}
    assert benjamini_hochberg(p_values, ALPHA) == {"a", "b"}
    assert benjamini_hochberg(p_values | {"b": Fraction(4, 100)}, ALPHA) == set()


def test_decides_after_eight_unanimous_rounds_and_stops_after_fifteen_unchanged():
    state = ShadowTestState(
        ["always", "never", "half"], ALPHA, max_rounds=50, patience=15
    )
    for round_no in itertools.count(1):
        state.record({"always", "half"} if round_no % 2 else {"always"})
        expected_verdicts = (
            ["confirmed", "rejected"] if round_no >= 8 else ["tentative"] * 2
        )
        assert list(state.verdicts.values()) == [*expected_verdicts, "tentative"]
        if not state.certain_rounds():
            break
    assert state.round_no == 23


@settings(deadline=None)
@given(st.lists(st.floats(0, 1), min_size=1, max_size=12), st.integers())
def test_guaranteed_rounds_all_run_with_same_active_features(hit_probs, seed):
    rng = random.Random(seed)
    state = ShadowTestState(
        list(range(len(hit_probs))), ALPHA, max_rounds=50, patience=15
    )
    while rounds := state.certain_rounds():
        active_features = state.in_play
        for round_no in rounds:
            assert (
                state.certain_rounds()[0] == round_no
                and state.in_play == active_features
            )
            state.record(
                {
                    feature
                    for feature in active_features
                    if rng.random() < hit_probs[feature]
                }
            )
    assert 8 <= state.round_no <= 50


def test_concurrent_rounds_match_sequential_rounds(spark, monkeypatch):
    hit_probs = {"signal": 0.8, "ring": 0.5, "noise": 0.3, "group": 0.2}

    def fake_importances(_test, _train, _sizes, names, round_no):
        rng = random.Random(f"{names} {round_no}")
        return {name: hit_probs[name] + rng.random() for name in names} | {
            f"shadow_{name}": 1.0 for name in names
        }

    monkeypatch.setattr(selection.ShadowTest, "_importances", fake_importances)
    concurrent_results = (
        selection.ShadowTest()
        .run(make_df(spark, make_toy_rows(50)), list(hit_probs))
        .collect()
    )
    monkeypatch.setattr(budget, "MAX_CONCURRENT_FITS", 1)
    assert (
        selection.ShadowTest()
        .run(make_df(spark, make_toy_rows(50)), list(hit_probs))
        .collect()
        == concurrent_results
    )
    assert any(
        row.verdict == "rejected" and row.round_no > 8 for row in concurrent_results
    )


def test_shadow_test_separates_signal_from_noise_per_year(spark):
    toy_pdf = make_toy_rows(1200).assign(constant=1.0)
    toy_pdf.loc[toy_pdf.anio == 2023, "target"] = 0
    verdicts_df = selection.verdicts_by_year(
        make_df(spark, toy_pdf), ["signal", "ring", "group", "constant"], SHORT_TEST
    )
    assert_rows_equal(
        verdicts_df.select(
            "anio", "feature", "verdict", "n_rounds", "hits", "years_confirmed"
        ),
        [(2022, name, "confirmed", 8, 8, 1) for name in ("signal", "ring")]
        + [(2022, name, "rejected", 8, 0, 0) for name in ("group", "constant")]
        + [(2023, name, "tentative", 0, 0, 1) for name in ("signal", "ring")]
        + [(2023, name, "tentative", 0, 0, 0) for name in ("group", "constant")],
    )


def test_importance_table_rounds_half_to_even_and_breaks_ties_by_name(spark):
    ranking_df = selection.importance_table(
        spark, {"d": 0.0625, "c": 0.0625, "b": 0.3125, "a": 0.5625}
    )
    assert_rows_equal(
        ranking_df.drop("importance"),
        [("a", 1, 56.2), ("b", 2, 87.5), ("c", 3, 93.8), ("d", 4, 100.0)],
    )
    assert selection.top_features(ranking_df, 2) == (["a", "b"], 87.5)


def test_cumulative_percentages_match_reference_values(spark):
    importances = [
        0.164721,
        0.145556,
        0.120773,
        0.096090,
        0.087086,
        0.072347,
        0.047330,
        0.044308,
        0.043546,
        0.039938,
    ]
    importances += [
        0.027621,
        0.023075,
        0.021100,
        0.018873,
        0.017043,
        0.013275,
        0.009087,
        0.006071,
        0.001126,
        0.001034,
    ]
    percentages = [16.5, 31.0, 43.1, 52.7, 61.4, 68.7, 73.4, 77.8, 82.2, 86.2]
    percentages += [88.9, 91.2, 93.3, 95.2, 96.9, 98.3, 99.2, 99.8, 99.9, 100.0]
    ranking_df = selection.importance_table(
        spark, {str(importance): importance for importance in sorted(importances)}
    )
    assert_rows_equal(
        ranking_df.select("place", "cumulative_pct"),
        list(enumerate(percentages, start=1)),
    )


def test_importances_are_deterministic_and_zero_for_constant_features(spark):
    df = make_df(spark, make_toy_rows(600)).selectExpr(
        "*", "1d AS constant", "double(null) AS empty"
    )
    features = ["noise", "signal", "ring", "constant", "empty"]
    forest = Forest(20, 4, balance_classes=True)
    ranking = (
        selection.rank_by_importance(df, features, forest).orderBy("place").collect()
    )
    assert [row.feature for row in ranking[2:]] == ["noise", "constant", "empty"]
    assert (
        sum(row.importance for row in ranking[:3]) == pytest.approx(1)
        and ranking[3].importance == 0
    )
    assert (
        selection.rank_by_importance(df.repartition(7), features, forest)
        .orderBy("place")
        .collect()
        == ranking
    )
