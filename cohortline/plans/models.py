"""Queries that train classifiers and score unseen data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import COHORT_MODULES, MODEL_FEATURES
from cohortline.jobs.balancing import balance_training
from cohortline.jobs.comparison import rank_models
from cohortline.jobs.scoring import score_cohort, train_risk_model
from cohortline.jobs.study import Study
from cohortline.jobs.tuning import tune_forest
from cohortline.models.experiments import (
    STUDY_LEARNERS,
    balance_training_set,
    compare_balancing,
    cross_validate_by_year,
)
from cohortline.models.neighbour_vote import KnnClassifier
from cohortline.operators.neighbours import APPROXIMATE_REACH
from cohortline.operators.splitting import TEST, TRAIN
from cohortline.plans.deliveries import unpack_delivery
from cohortline.plans.features import training_and_holdout
from cohortline.runtime import releases_intermediates, create_scratch_dir
from cohortline.sources.datasets import read_dataset
from cohortline.sources.tables import read_table, get_table_path


def _holdout_scores(
    spark: SparkSession, data_dir: str, model_name: str, *details: str
) -> DataFrame:
    """Fit one of the study's models on the balanced training years and score the holdout year."""
    train_df, holdout_df = training_and_holdout(spark, data_dir)
    model = STUDY_LEARNERS[model_name].fit(
        balance_training_set(train_df, MODEL_FEATURES), MODEL_FEATURES
    )
    return model.score(holdout_df).select("row_id", "target", "pred", *details, "proba")


def _holdout_votes(
    spark: SparkSession, data_dir: str, vote: KnnClassifier, detail: str
) -> DataFrame:
    train_df, holdout_df = training_and_holdout(spark, data_dir)
    return (
        vote.fit(train_df, MODEL_FEATURES)
        .score(holdout_df)
        .select("row_id", "target", "pred", "proba", detail)
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pregnancy loss risk for each holdout record with a random forest."""
    return _holdout_scores(spark, data_dir, "random_forest")


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pregnancy loss risk for each holdout record with shallow gradient-boosted trees."""
    return _holdout_scores(spark, data_dir, "gradient_boosting")


def deep_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pregnancy loss risk for each holdout record with deeper boosted trees and a higher learning rate.

    MLlib's first-order boosting is used in place of second-order boosting with leaf regularisation.
    """
    return _holdout_scores(spark, data_dir, "deep_boosting")


def rbf_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout record's margin and pregnancy loss risk using an SVM with an approximate RBF kernel."""
    return _holdout_scores(spark, data_dir, "svm", "margin")


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each holdout record by its five exact nearest neighbours in the training set."""
    return _holdout_votes(spark, data_dir, KnnClassifier(), "farthest")


def approx_knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each holdout record by five approximate nearest training neighbours, probing fewer cells."""
    return _holdout_votes(
        spark, data_dir, KnnClassifier(reach=APPROXIMATE_REACH), "neighbour_ids"
    )


def balancing_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare oversampling, class weights and no balancing on the holdout year."""
    return compare_balancing(*training_and_holdout(spark, data_dir), MODEL_FEATURES)


def leave_one_year_out_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-year-out cross-validation to check that the random forest generalises across years."""
    return cross_validate_by_year(
        read_table(spark, data_dir, "feature_rows"), MODEL_FEATURES
    )


def forest_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-fold cross-validation metrics for three forest depths, and holdout metrics for the best depth."""
    metrics_df, _ = tune_forest(
        spark,
        get_table_path(data_dir, "feature_rows"),
        create_scratch_dir(spark, "tuning"),
    )
    return metrics_df


def score_new_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on a separate sample, then reload it to score a raw cohort."""
    scratch_dir = create_scratch_dir(spark, "scoring")
    train_risk_model(
        spark, get_table_path(data_dir, "feature_rows"), f"{scratch_dir}/model"
    )
    scores_df, _ = score_cohort(
        spark,
        f"{scratch_dir}/model",
        get_table_path(data_dir, "cohort_rows"),
        f"{scratch_dir}/scores",
    )
    return scores_df


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five classifiers on the balanced training set and rank them by F1 on the unmodified test set."""
    scratch_dir = create_scratch_dir(spark, "comparison")
    balance_training(spark, get_table_path(data_dir, "feature_rows"), scratch_dir)
    rank_models(
        spark,
        f"{scratch_dir}/{TRAIN}",
        f"{scratch_dir}/{TEST}",
        f"{scratch_dir}/results",
    )
    return read_dataset(spark, f"{scratch_dir}/results")


@releases_intermediates
def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end from the delivered CSV files, storing each stage, and return the model ranking."""
    study = Study(
        spark,
        unpack_delivery(spark, data_dir, *COHORT_MODULES),
        create_scratch_dir(spark, "study"),
    )
    study.run()
    return study.results()
