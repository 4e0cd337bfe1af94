"""Tests for classifiers and experiments, evaluated on held-out data with a known nonlinear decision boundary."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from cohortline.catalog import Features
from cohortline.errors import MissingInputError, UnusableInputError
from cohortline.jobs.comparison import rank_models
from cohortline.jobs.scoring import score_cohort, train_risk_model
from cohortline.models.experiments import (
    balance_training_set,
    compare_balancing,
    cross_validate_by_year,
    tune_depth,
)
from cohortline.models.kernel_svm import KernelMap, KernelSvm
from cohortline.models.neighbour_vote import KnnClassifier
from cohortline.models.risk import RiskModel
from cohortline.models.trees import Boosting, Forest
from cohortline.runtime import materialize_with_count
from tests.comparison import assert_rows_equal
from tests.samples import TOY_FEATURES, make_df, pairwise_auc, make_toy_rows

SMALL_FOREST = Forest(trees=15, depth=5)
LEARNERS = [
    SMALL_FOREST,
    Boosting(trees=8, depth=3, learning_rate=0.3),
    KnnClassifier(),
    KernelSvm(max_iterations=20),
]


@pytest.fixture(scope="module")
def train(spark):
    return balance_training_set(make_df(spark, make_toy_rows(800)), TOY_FEATURES)


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
def test_learner_fits_decision_boundary_and_is_deterministic(spark, train, learner):
    unseen = make_toy_rows(400, seed=1)
    unseen.loc[0, "group"] = 9.0
    duplicated_df = make_df(
        spark,
        pd.concat(
            [unseen, unseen.assign(row_id=unseen.row_id + 400)], ignore_index=True
        ),
    )
    scored, rescored = (
        learner.fit(df, TOY_FEATURES).score(duplicated_df).orderBy("row_id").toPandas()
        for df in (train, train.repartition(5))
    )
    assert (
        len(scored) == 800
        and scored.proba.between(0, 1).all()
        and pairwise_auc(scored) > 0.9
    )
    assert (
        scored.pred == (scored.margin > 0 if "margin" in scored else scored.proba > 0.5)
    ).all()
    assert list(scored.proba[:400]) == list(scored.proba[400:])
    assert list(rescored.proba) == pytest.approx(list(scored.proba), abs=1e-9)


def test_forest_with_multiple_subforests_scores_in_session_with_observed_metrics(
    spark, train
):
    materialize_with_count(spark.range(1))
    fitted = Forest(trees=77, depth=4).fit(train, TOY_FEATURES)
    assert [subforest.getNumTrees for subforest in fitted.model.stages] == [26, 26, 25]
    assert (
        len({tuple(subforest.featureImportances) for subforest in fitted.model.stages})
        == 3
    )
    assert sum(fitted.importances().values()) == pytest.approx(1)
    assert (
        pairwise_auc(
            fitted.score(make_df(spark, make_toy_rows(400, seed=1))).toPandas()
        )
        > 0.9
    )


def test_kernel_map_reproduces_rbf_kernel(spark):
    pdf = make_toy_rows(60)
    numeric = pdf[list(TOY_FEATURES.ordered)]
    encoded = np.hstack(
        [
            (numeric - numeric.mean()) / numeric.std(ddof=0),
            pd.get_dummies(pdf.group, dtype=float),
        ]
    )
    kernel_map = KernelMap.fit(
        make_df(spark, pdf), TOY_FEATURES, n_landmarks=60, seed=1
    )
    assert kernel_map.gamma == pytest.approx(1 / (encoded.shape[1] * encoded.var()))
    mapped_df = (
        make_df(spark, pdf).select("row_id", kernel_map.vector()).orderBy("row_id")
    )
    points = np.array(
        [row[0] for row in mapped_df.select(vector_to_array("features")).collect()]
    )
    kernel = np.exp(-kernel_map.gamma * ((encoded[:, None] - encoded) ** 2).sum(axis=2))
    assert np.abs(points @ points.T - kernel).max() < 1e-6


def test_svm_logs_non_convergence_and_fits_on_bounded_sample(spark, train, caplog):
    fitted = KernelSvm(max_iterations=2, max_fit_rows=300).fit(train, TOY_FEATURES)
    assert "not converged after 2 iterations" in caplog.text
    assert (
        pairwise_auc(
            fitted.score(make_df(spark, make_toy_rows(400, seed=1))).toPandas()
        )
        > 0.8
    )


def test_tune_depth_stratifies_folds_and_refits_best_depth(spark):
    pdf = make_toy_rows(602)
    test_df = make_df(spark, make_toy_rows(300, seed=1))
    results = tune_depth(
        make_df(spark, pdf), test_df, TOY_FEATURES, [6, 1], 3, SMALL_FOREST
    ).toPandas()
    folds = results[results.fold_no > 0].sort_values(["max_depth", "fold_no"])
    n_pos, n_neg = (
        np.bincount(np.arange((pdf.target == label).sum()) % 3) for label in (1, 0)
    )
    assert list(folds.n_positive) == [*n_pos, *n_pos] and list(
        folds.n_rows - folds.n_positive
    ) == [*n_neg, *n_neg]
    assert (
        folds.groupby("max_depth").f1_1.mean().idxmax() == 6
        and (results.chosen == (results.max_depth == 6)).all()
    )
    assert results[results.fold_no == 0][["max_depth", "n_rows"]].values.tolist() == [
        [6, 300]
    ]

    two_positives_df = make_df(
        spark, pdf.drop(pdf[pdf.target == 1].index[2:]).reset_index(drop=True)
    )
    assert tune_depth(two_positives_df, test_df, TOY_FEATURES, [1], 3).collect() == []


def test_class_weights_and_oversampling_improve_minority_recall(spark):
    pdf = make_toy_rows(600)
    results = compare_balancing(
        make_df(spark, pdf),
        make_df(spark, make_toy_rows(500, 1)),
        TOY_FEATURES,
        Forest(15, 2),
    )
    results = results.toPandas().set_index("strategy")
    assert dict(results.train_rows) == {
        "none": 600,
        "class_weights": 600,
        "oversampled": 2 * (pdf.target == 0).sum(),
    }
    assert (results.test_rows == 500).all() and (results.auc > 0.85).all()
    assert (results.recall_1.drop("none") > results.recall_1["none"]).all()


def test_year_is_evaluated_only_if_training_years_have_both_classes(spark):
    pdf = make_toy_rows(400)
    pdf.loc[pdf.anio == 2023, "target"] = 0
    two_class, one_class = (
        cross_validate_by_year(make_df(spark, pdf), TOY_FEATURES, SMALL_FOREST)
        .orderBy("anio")
        .collect()
    )
    assert two_class == (2022, 200, 200, pdf.target.sum(), *[None] * 10)
    assert (
        one_class[:5] == (2023, 200, 200, 0, 0) and one_class.fp + one_class.tn == 200
    )
    assert one_class.auc is None and one_class.balanced_accuracy == one_class.accuracy


def test_saved_model_preprocesses_and_scores_raw_records_like_in_memory_model(
    spark, tmp_path
):
    toy = make_toy_rows(300)
    pdf = toy[["row_id", "target"]].assign(
        imc=25 + 4 * toy.signal, v012=30 + 5 * toy.ring
    )
    pdf.to_parquet(tmp_path / "features.parquet")
    answers = {
        "v012": [30, None, 30],
        "qs900": ["50", "999.9", "100,5"],
        "qs901": ["160"] * 3,
    }
    cohort = pd.DataFrame({"row_id": [1, 2, 3], "anio": [2025, 2025, 2026], **answers})
    cohort.to_parquet(tmp_path / "cohort.parquet")
    with pytest.raises(MissingInputError, match="no complete model"):
        RiskModel.load(spark, f"{tmp_path}/model")

    train_risk_model(
        spark, f"{tmp_path}/features.parquet", f"{tmp_path}/model", SMALL_FOREST
    )
    scores, _ = score_cohort(
        spark, f"{tmp_path}/model", f"{tmp_path}/cohort.parquet", f"{tmp_path}/scores"
    )
    low_bmi, imputed, high_bmi = scores.orderBy("row_id").collect()
    assert (low_bmi.pred, high_bmi.pred, imputed.n_filled, imputed.imc) == (
        0,
        1,
        2,
        pdf.imc.median(),
    )
    assert (tmp_path / "scores" / "anio=2026").is_dir()
    fitted = RiskModel.fit(
        make_df(spark, pdf), Features.of(["imc", "v012"]), SMALL_FOREST
    )
    assert_rows_equal(
        fitted.score(make_df(spark, cohort)).select(scores.columns),
        [low_bmi, imputed, high_bmi],
    )


def test_rank_models_requires_both_datasets_and_both_classes(spark, tmp_path):
    path = f"{tmp_path}/one_class.parquet"
    make_toy_rows(20).assign(target=0).to_parquet(path)
    with pytest.raises(MissingInputError, match="absent"):
        rank_models(spark, path, f"{tmp_path}/absent", f"{tmp_path}/results")
    with pytest.raises(UnusableInputError, match="lacks a class"):
        rank_models(spark, path, path, f"{tmp_path}/results")
