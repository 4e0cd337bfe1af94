"""Queries that evaluate the models in the prediction log ``holdout_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators import diagnostics, evaluation, ranks
from cohortline.operators.calibration import fit_sigmoids
from cohortline.sources.tables import read_table

BY_MODEL = ("model_name",)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and five classification metrics for each model."""
    return evaluation.confusion_metrics(_read_prediction_log(spark, data_dir), BY_MODEL)


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return evaluation.roc_auc(_read_prediction_log(spark, data_dir), BY_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC with guaranteed bounds, for logs too large to rank."""
    return evaluation.bounded_roc_auc(_read_prediction_log(spark, data_dir), BY_MODEL)


def paired_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant ROC AUC difference on the cases that both scored."""
    return ranks.paired_auc_tests(_read_prediction_log(spark, data_dir))


def yearly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by F1 within each year and flag the best one."""
    metrics_df = evaluation.with_test_sizes(
        evaluation.evaluate_predictions(
            _read_prediction_log(spark, data_dir), ["anio", *BY_MODEL]
        )
    )
    return evaluation.with_rank(
        metrics_df, "f1_1", "model_name", within=["anio"]
    ).select(
        "anio",
        "model_name",
        "place",
        (F.col("place") == 1).alias("best"),
        F.col("test_rows").alias("n_rows"),
        "precision_1",
        "recall_1",
        "f1_1",
        "auc",
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves at every score and flag the best threshold."""
    return evaluation.threshold_curve(_read_prediction_log(spark, data_dir), BY_MODEL)


def probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted risk with the observed loss rate in ten probability bins."""
    return diagnostics.reliability_curve(
        _read_prediction_log(spark, data_dir), BY_MODEL
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that calibrates each model's scores to the observed loss rate."""
    return fit_sigmoids(_read_prediction_log(spark, data_dir), BY_MODEL)


def bootstrap_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each model's F1, to show whether closely ranked models differ."""
    return evaluation.f1_intervals(_read_prediction_log(spark, data_dir), BY_MODEL)
