"""Tests for the hyperparameters passed to MLlib regardless of data size, and for the limit on concurrent fits."""

import time
from threading import Lock

import pytest
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier

from cohortline.catalog import MODEL_FEATURES
from cohortline.jobs.feature_selection import SelectionSettings
from cohortline.models import budget
from cohortline.models.experiments import STUDY_LEARNERS
from cohortline.models.trees import Forest
from cohortline.runtime import map_concurrently

SETTINGS = SelectionSettings()
FULLY_GROWN_TREE_PARAMS = {
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
    "minWeightFractionPerNode": 0.0,
    "subsamplingRate": 1.0,
}


class FitIntercepted(Exception):
    """Raised by the stubbed ``fit`` to abort training after recording its parameters."""


def make_training_df(spark, n_rows):
    feature_exprs = [
        f"double(hash(id, '{name}') % 5) AS {name}" for name in MODEL_FEATURES.names
    ]
    return spark.range(n_rows).selectExpr(
        "id AS row_id", "int(id % 4 = 0) AS target", *feature_exprs
    )


@pytest.fixture
def settings_of(monkeypatch):
    """Return a helper that captures the parameters and distinct row ``weights`` of each MLlib fit a callable starts."""

    def capture_fit_params(train_fn):
        captured = []

        def fake_fit(estimator, df):
            weights = (
                sorted(set(df.select("weight").toPandas().weight))
                if "weight" in df.columns
                else []
            )
            captured.append(
                {key.name: value for key, value in estimator.extractParamMap().items()}
                | {"weights": weights}
            )
            raise FitIntercepted

        for estimator in (RandomForestClassifier, GBTClassifier, LinearSVC):
            monkeypatch.setattr(estimator, "fit", fake_fit)
        with pytest.raises(FitIntercepted):
            train_fn()
        return sorted(captured, key=lambda params: params.get("seed"))

    return capture_fit_params


@pytest.mark.parametrize(
    "forest, n_trees, depth, weights",
    [
        (STUDY_LEARNERS["random_forest"], 200, 10, [1]),
        (SETTINGS.importance_forest, 200, 10, [2 / 3, 2]),
        (SETTINGS.validation_forest, 100, 30, [2 / 3, 2]),
    ],
    ids=["scoring", "importance", "validation"],
)
def test_forest_params_are_independent_of_row_count(
    spark, settings_of, forest, n_trees, depth, weights
):
    small_fits, large_fits = (
        settings_of(lambda: forest.fit(make_training_df(spark, n), MODEL_FEATURES))
        for n in (100, 70_000)
    )
    assert (
        small_fits == large_fits
        and sum(params["numTrees"] for params in small_fits) == n_trees
    )
    for params in small_fits:
        assert (
            params.items()
            >= (
                FULLY_GROWN_TREE_PARAMS
                | {"maxDepth": depth, "featureSubsetStrategy": "3"}
            ).items()
        )
        assert params["weights"] == pytest.approx(weights)


@pytest.mark.parametrize(
    "name, depth, rate", [("gradient_boosting", 3, 0.1), ("deep_boosting", 6, 0.3)]
)
def test_boosting_uses_200_iterations(spark, settings_of, name, depth, rate):
    (params,) = settings_of(
        lambda: STUDY_LEARNERS[name].fit(make_training_df(spark, 100), MODEL_FEATURES)
    )
    expected = {
        "maxIter": 200,
        "maxDepth": depth,
        "stepSize": rate,
        "lossType": "logistic",
        "seed": 2023,
    }
    assert params.items() >= (FULLY_GROWN_TREE_PARAMS | expected).items()


def test_svm_reg_param_corresponds_to_unit_cost(spark, settings_of):
    (params,) = settings_of(
        lambda: STUDY_LEARNERS["svm"].fit(make_training_df(spark, 100), MODEL_FEATURES)
    )
    assert (params["regParam"], params["standardization"]) == (1 / 100, False)


def test_shadow_round_tree_count_is_ten_times_sqrt_of_column_count(spark, settings_of):
    rounds = settings_of(
        lambda: SETTINGS.shadow_test.run(
            make_training_df(spark, 100), MODEL_FEATURES.names
        )
    )
    assert {
        (params["numTrees"], params["maxDepth"], len(params["weights"]))
        for params in rounds
    } == {(44, 10, 2)}
    assert (SETTINGS.shadow_test.max_rounds, SETTINGS.shadow_test.patience) == (50, 15)


@pytest.mark.parametrize("max_rows, most_at_once", [(10**6, 8), (250, 2), (50, 1)])
def test_nested_fits_share_concurrency_limit(
    spark, monkeypatch, max_rows, most_at_once
):
    lock = Lock()
    active_counts = [0]
    df = make_training_df(spark, 100)

    def slow_fit(estimator, _):
        for delta in (1, -1):
            with lock:
                active_counts.append(active_counts[-1] + delta)
            time.sleep(0.1 * most_at_once * (delta > 0))
        return estimator

    def fit_two_forests(_):
        return map_concurrently(
            spark, lambda seed: Forest(seed=seed).fit(df, MODEL_FEATURES), range(2)
        )

    monkeypatch.setattr(budget, "MAX_CONCURRENT_ROWS", max_rows)
    monkeypatch.setattr(RandomForestClassifier, "fit", slow_fit)
    map_concurrently(spark, fit_two_forests, range(2))
    assert (
        len(active_counts) == 1 + 2 * 16
        and most_at_once / 2 <= max(active_counts) <= most_at_once
    )
