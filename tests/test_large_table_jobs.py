"""Tests for experiments and jobs on the large-table code path, which must not fit trees with MLlib."""

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from cohortline.catalog import SEED, Features
from cohortline.jobs import feature_selection
from cohortline.models import budget, deep_forest, experiments, risk, selection, trees
from cohortline.models.training import ClassCounts
from cohortline.operators import shadows
from tests.samples import TOY_FEATURES, make_df, make_toy_rows

FOREST = trees.Forest(trees=10, depth=3)
SHORT_TEST = selection.ShadowTest(max_rounds=2, depth=2)


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(budget, "MAX_UNBINNED_ROWS", 0)
    monkeypatch.setattr(deep_forest, "MAX_HELD_ROWS", 0)
    for estimator in (RandomForestClassifier, GBTClassifier):
        monkeypatch.setattr(estimator, "fit", None)


def cohort():
    """Return synthetic survey responses in which age and altitude determine the label."""
    return (
        make_toy_rows(900)
        .rename(columns={"signal": "v012", "ring": "v040"})
        .assign(v025=1.0)
    )


def test_selection_validates_both_feature_sets_at_full_depth(spark, tmp_path):
    cohort().to_parquet(tmp_path / "cohort.parquet")
    settings = feature_selection.SelectionSettings(
        2, selection.ShadowTest(depth=2), FOREST, trees.Forest(5, 30)
    )
    report = feature_selection.select_features(
        spark, f"{tmp_path}/cohort.parquet", f"{tmp_path}/output", settings
    )
    assert (
        sorted(report["confirmed"])
        == sorted(report["top_features"])
        == ["v012", "v040"]
    )
    assert [
        (row["test_rows"], row["accuracy"] > 0.85) for row in report["validation"]
    ] == [(270, True)] * 2


def test_tree_learners_are_compared_on_same_test_set(spark):
    learners = {"forest": FOREST, "boosting": trees.Boosting(3, 3, 0.3)}
    train_df = make_df(spark, make_toy_rows(900))
    test_df = make_df(spark, make_toy_rows(300, seed=1))
    results = experiments.compare_models(
        train_df, test_df, TOY_FEATURES, learners
    ).toPandas()
    assert list(results.test_rows) == [300, 300] and (results.auc > 0.9).all()


def test_cross_validation_holds_out_each_year(spark):
    results = experiments.cross_validate_by_year(
        make_df(spark, make_toy_rows(900)), TOY_FEATURES, FOREST
    ).toPandas()
    assert list(results.test_rows) == [450, 450] and (results.auc > 0.9).all()


def test_reduce_to_confirmed_keeps_all_rows_and_only_confirmed_features(
    spark, tmp_path
):
    cohort().to_parquet(path := f"{tmp_path}/cohort.parquet")
    settings = feature_selection.SelectionSettings(
        2, selection.ShadowTest(depth=2), FOREST
    )
    reduced_df, _ = feature_selection.reduce_to_confirmed(
        spark, path, f"{tmp_path}/output", settings
    )
    assert (reduced_df.count(), sorted(reduced_df.columns)) == (
        900,
        ["row_id", "target", "v012", "v040"],
    )


def test_shadow_test_runs_separately_per_year(spark):
    pdf = make_toy_rows(900)
    pdf.loc[pdf.anio == 2023, "signal"] = 0.0
    verdicts_df = selection.verdicts_by_year(
        make_df(spark, pdf), ["signal"], SHORT_TEST
    )
    assert dict(verdicts_df.select("anio", "hits").collect()) == {2022: 2, 2023: 0}


def test_class_weights_and_oversampling_improve_recall(spark):
    train_df = make_df(spark, make_toy_rows(900))
    test_df = make_df(spark, make_toy_rows(500, seed=1))
    results = experiments.compare_balancing(
        train_df, test_df, TOY_FEATURES, trees.Forest(15, 2)
    )
    recalls = dict(results.select("strategy", "recall_1").collect())
    assert min(recalls["class_weights"], recalls["oversampled"]) > recalls["none"]


def test_only_informative_features_outrank_shadow_features(spark):
    df = make_df(spark, make_toy_rows(900)).selectExpr(
        "*", "1d AS constant", "double(null) AS empty"
    )
    results = SHORT_TEST.run(df, ["signal", "ring", "constant", "empty"]).where(
        "round_no = 2"
    )
    assert dict(results.select("feature", "hits").collect()) == {
        "signal": 2,
        "ring": 2,
        "constant": 0,
        "empty": 0,
    }


def test_forest_save_and_load_preserves_scores(spark, tmp_path):
    df = make_df(spark, cohort())
    fitted = risk.RiskModel.fit(
        df, Features.of(["v012", "v040", "v025"]), trees.Forest(4, 9)
    )
    fitted.save(spark, f"{tmp_path}/model")
    loaded = risk.RiskModel.load(spark, f"{tmp_path}/model")
    assert loaded.score(df).collect() == fitted.score(df).collect()
    assert loaded.forest.importances() == fitted.forest.importances()


@pytest.mark.parametrize("large_types", [False, True])
def test_single_pass_shadow_generation_and_binning_matches_separate_passes(
    spark, monkeypatch, large_types
):
    session = spark.newSession()
    names = ["signal", "ring", "gappy"]
    session.conf.set("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    df = make_df(session, make_toy_rows(900)).selectExpr(
        "*", "nullif(row_id % 5, 2) AS gappy"
    )
    shadow_df = shadows.with_shadows(df, names, partitions=2)
    forest = trees.Forest(24, 2, balance_classes=True, seed=SEED + 1)
    shadow_cols = {shadows.shadow_name(name): df[name] for name in names}
    expected = forest.fit_ordered(
        shadow_df,
        [*names, *shadow_cols],
        ClassCounts.of(df),
        sample=df.withColumns(shadow_cols),
    )
    calls, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda *args: calls.append(args) or map_in_arrow(*args)
    )
    results = selection.ShadowTest(max_rounds=1, depth=2).run(df, names)
    assert dict(results.select("feature", "importance").collect()) == {
        n: expected.importances()[n] for n in names
    }
    assert len(calls) == 1
