"""Feature selection queries that identify predictors of pregnancy loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import MODEL_FEATURES
from cohortline.jobs.feature_selection import (
    RANKING,
    TOP_FEATURES,
    PreparedCohort,
    SelectionSettings,
    reduce_to_confirmed,
    select_features,
)
from cohortline.models.selection import (
    ShadowTest,
    rank_by_importance,
    top_features,
    verdicts_by_year,
)
from cohortline.operators.shadows import shadow_name, with_shadows
from cohortline.plans.features import training_and_holdout
from cohortline.report import Report
from cohortline.runtime import create_scratch_dir
from cohortline.sources.datasets import read_dataset
from cohortline.sources.tables import read_table, get_table_path

SETTINGS = SelectionSettings()


def _prepare_cohort(spark: SparkSession, data_dir: str, folder: str) -> PreparedCohort:
    return PreparedCohort.of(
        read_table(spark, data_dir, "cohort_rows"),
        folder,
        Report("preparation"),
        SETTINGS,
    )


def shadow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shadow copy of each feature by permuting its values across all rows."""
    features_df = read_table(spark, data_dir, "feature_rows").select(
        "row_id", "target", *MODEL_FEATURES.names
    )
    return with_shadows(features_df, MODEL_FEATURES.names).select(
        "row_id", "target", *map(shadow_name, MODEL_FEATURES.names)
    )


def forest_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance on the training years, with cumulative importance."""
    train_df, _ = training_and_holdout(spark, data_dir)
    return rank_by_importance(train_df, MODEL_FEATURES.names)


def shadow_test_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-round results of testing each feature against the best shadow feature."""
    train_df, _ = training_and_holdout(spark, data_dir)
    return ShadowTest().run(train_df, MODEL_FEATURES.names)


def selection_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shadow test within each year to check which risk factors are stable over time."""
    return verdicts_by_year(
        read_table(spark, data_dir, "feature_rows"), MODEL_FEATURES.names
    )


def feature_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all twenty candidate features of the consolidated cohort, with their shadow test decisions."""
    output_dir = create_scratch_dir(spark, "selection")
    select_features(
        spark, get_table_path(data_dir, "cohort_rows"), output_dir, SETTINGS
    )
    return read_dataset(spark, f"{output_dir}/{RANKING}")


def all_versus_confirmed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout performance of the confirmed features with that of all twenty."""
    _, validation_df = _prepare_cohort(
        spark, data_dir, create_scratch_dir(spark, "validation")
    ).test_and_validate(SETTINGS)
    return validation_df


def top_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the prepared cohort to its ten most important features, returned as name and value arrays."""
    output_dir = create_scratch_dir(spark, "reduction")
    cohort = _prepare_cohort(spark, data_dir, output_dir)
    feature_names, cumulative_pct = top_features(
        cohort.rank(SETTINGS.importance_forest), SETTINGS.top_n
    )
    return cohort.store_reduced(
        feature_names, f"{output_dir}/{TOP_FEATURES}", Report("reduction")
    ).select(
        "row_id",
        F.lit(feature_names).alias("feature_names"),
        F.array(*feature_names).alias("feature_values"),
        F.lit(cumulative_pct).alias("cumulative_pct"),
        "target",
    )


def confirmed_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the prepared cohort to the features the shadow test confirms, returned as name and value arrays."""
    output_dir = create_scratch_dir(spark, "reduction")
    reduced_df, _ = reduce_to_confirmed(
        spark, get_table_path(data_dir, "cohort_rows"), output_dir, SETTINGS
    )
    feature_names = reduced_df.drop("row_id", "target").columns
    return reduced_df.select(
        "row_id",
        F.lit(feature_names).cast("array<string>").alias("feature_names"),
        F.array(*feature_names).cast("array<double>").alias("feature_values"),
        "target",
    )
