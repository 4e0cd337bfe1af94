"""Profiling and feature preparation queries for the consolidated cohort and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import (
    ANSWER_SCHEMA,
    CANDIDATE_FEATURES,
    RAW_CANDIDATE_FEATURES,
    CODED_FEATURES,
    HOLDOUT_YEAR,
    LEAKAGE_COLUMNS,
    MODEL_FEATURES,
)
from cohortline.jobs import preparation
from cohortline.operators import diagnostics, imputation, logistic, profiling, ranks
from cohortline.operators.encoding import Encoder
from cohortline.operators.evaluation import roc_auc
from cohortline.operators.frames import create_local_frame
from cohortline.operators.splitting import split_at_year, split_rows
from cohortline.report import Report
from cohortline.runtime import releases_intermediates, create_scratch_dir
from cohortline.sources.spreadsheets import write_spreadsheet, read_raw_records
from cohortline.sources.tables import read_table


def training_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feature table into training rows (before ``HOLDOUT_YEAR``) and holdout rows (that year onward)."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return features_df.filter(F.col("anio") < HOLDOUT_YEAR), features_df.filter(
        F.col("anio") >= HOLDOUT_YEAR
    )


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation.candidate_table(read_table(spark, data_dir, "cohort_rows"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count losses and non-losses in the cohort, per year and overall."""
    return profiling.class_distribution(read_table(spark, data_dir, "cohort_rows"))


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and loss rate for each value of each coded answer."""
    return profiling.answer_frequencies(
        read_table(spark, data_dir, "cohort_rows"),
        RAW_CANDIDATE_FEATURES + LEAKAGE_COLUMNS,
    )


def answer_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratio of a loss for each categorical answer, with 95% confidence intervals."""
    return profiling.odds_ratios(
        read_table(spark, data_dir, "cohort_rows"), CODED_FEATURES
    )


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk factor's odds ratio of a loss, adjusted for all other features, with 95% CIs."""
    return logistic.adjusted_odds_ratios(
        read_table(spark, data_dir, "feature_rows"), MODEL_FEATURES
    )


def spreadsheet_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the consolidated cohort as spreadsheet-compatible CSV and return each record's raw text."""
    cohort_df = read_table(spark, data_dir, "cohort_rows")
    output_dir = create_scratch_dir(spark, "spreadsheet")
    write_spreadsheet(
        cohort_df.select("caseid", "anio", *ANSWER_SCHEMA, "target", "row_id"),
        output_dir,
    )
    row_id = F.substring_index("record_text", ",", -1).cast("bigint").alias("row_id")
    return read_raw_records(spark, output_dir).select(row_id, "*")


def missing_answer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and percentage for each model variable that has missing values."""
    return profiling.missing_profile(
        _load_candidates(spark, data_dir), [*CANDIDATE_FEATURES, "target"]
    )


def label_leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag variables whose missingness alone leaks the label."""
    cohort_df = imputation.with_body_mass_index(
        read_table(spark, data_dir, "cohort_rows")
    )
    return profiling.leakage_scan(cohort_df, list(ANSWER_SCHEMA))


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's baseline table of summary statistics for each model feature by target class."""
    return profiling.summary_by_class(
        read_table(spark, data_dir, "feature_rows"), MODEL_FEATURES.names
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC and its direction-independent strength."""
    features_df = read_table(spark, data_dir, "feature_rows")
    auc_df = roc_auc(
        features_df.unpivot("target", list(MODEL_FEATURES.names), "feature", "proba"),
        ["feature"],
    )
    auc_df = create_local_frame(
        spark, zip(MODEL_FEATURES.names), "feature string"
    ).join(auc_df, "feature", "left")
    return auc_df.fillna(0, ["n_positive", "n_negative"]).select(
        "feature",
        F.col("n_positive").alias("n_loss"),
        F.col("n_negative").alias("n_no_loss"),
        "auc",
        F.greatest("auc", 1 - F.col("auc")).alias("strength"),
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training years and the holdout year."""
    train_df, holdout_df = training_and_holdout(spark, data_dir)
    return diagnostics.compare_distributions(
        {"training": train_df, "holdout": holdout_df}, MODEL_FEATURES.names
    )


def body_mass_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort record's cleaned weight and height, and its body mass index where plausible."""
    bmi_df = imputation.with_body_mass_index(read_table(spark, data_dir, "cohort_rows"))
    preparation.report_body_mass_index(Report("body_measures"), bmi_df)
    renamed_df = bmi_df.withColumnsRenamed({"qs900": "weight_kg", "qs901": "height_cm"})
    return renamed_df.select("row_id", "weight_kg", "height_cm", "imc", "imc_status")


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median and mode for imputation. Body mass index has no useful mode."""
    stats_df = imputation.compute_medians_and_modes(
        _load_candidates(spark, data_dir), CANDIDATE_FEATURES
    )
    return stats_df.withColumn(
        "mode_value", F.when(F.col("feature") != "imc", F.col("mode_value"))
    )


def prepare_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled cohort as twenty numeric features, imputing nulls with medians over all rows."""
    candidates_df = _load_candidates(spark, data_dir)
    imputed_df = imputation.impute_nulls(
        candidates_df, imputation.learn_fill_values(candidates_df, CANDIDATE_FEATURES)
    )
    return imputed_df.dropna(subset="target").select(
        "row_id", *CANDIDATE_FEATURES, "target"
    )


@releases_intermediates
def feature_redundancy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations of the prepared features. Strongly correlated features share importance."""
    return ranks.rank_correlations(
        prepare_feature_table(spark, data_dir), CANDIDATE_FEATURES
    )


def impute_from_training_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the cohort's nulls from the training years only, to avoid leakage from the holdout year."""
    candidates_df = _load_candidates(spark, data_dir)
    path = f"{create_scratch_dir(spark, 'imputation')}/fill_values.json"
    preparation.fit_and_save_fill_values(
        candidates_df.filter(F.col("anio") < HOLDOUT_YEAR), path
    )
    imputed_df = imputation.impute_nulls(
        candidates_df, preparation.load_fill_values(spark, path)
    )
    return imputed_df.select(
        "row_id", "anio", *CANDIDATE_FEATURES, "n_filled", "target"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 70/30 split of the labelled cohort, stratified by class."""
    labels_df = read_table(spark, data_dir, "cohort_rows").select("row_id", "target")
    return preparation.store_split(
        labels_df, create_scratch_dir(spark, "split"), Report("split")
    )


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count women who appear in both subsets of the stratified split, which inflates the test metrics."""
    return diagnostics.split_overlap(
        split_rows(read_table(spark, data_dir, "cohort_rows"))
    )


def scale_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and one-hot encode the feature table with an encoder fitted on the training years."""
    train_df, _ = training_and_holdout(spark, data_dir)
    encoder = Encoder.fit(train_df, MODEL_FEATURES)
    split_df = split_at_year(
        read_table(spark, data_dir, "feature_rows"), HOLDOUT_YEAR
    ).filter(F.lit(encoder.n_rows > 0))
    return encoder.transform(split_df).select(
        "row_id", "subset", *MODEL_FEATURES.ordered, "v501_onehot", "target"
    )
