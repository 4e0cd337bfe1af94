"""Queries that join the questionnaire modules into the cohort and report attrition at each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import COHORT_MODULES, WOMAN_KEY
from cohortline.jobs.cohort_table import CohortTable, filter_received_before
from cohortline.jobs.enrichment import ENRICHMENT_MODULES, build_wide_file
from cohortline.jobs.unique_cohort import build_unique_cohort
from cohortline.jobs.yearly_cohort import build_cohorts_from_tables, get_quarantine_path
from cohortline.operators import attrition, cohort, eligibility
from cohortline.runtime import create_scratch_dir
from cohortline.sources.tables import read_modules, read_tables

# Health questions considered as candidate predictors: insurance, hypertension and diabetes.
PROFILED_QUESTIONS = ("qs26", "qs102", "qs109")

FIRST_BUILD_AT = "2025-03-01 00:00"
REFRESHED_YEAR = 2024


def eligibility_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cohort filter that each interviewed woman fails, or her label if she is eligible."""
    return eligibility.outcomes(**read_modules(spark, data_dir, ["histories", "women"]))


def filter_attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped and retained by each of the five ordered cohort filters, per year."""
    return attrition.filter_attrition(
        **read_modules(spark, data_dir, ["histories", "women"])
    )


def linked_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five module tables into the labelled cohort for all years."""
    return cohort.link_cohort(read_modules(spark, data_dir, COHORT_MODULES))


def join_attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the women and rows dropped or added by each module join in the cohort, per year."""
    return attrition.join_attrition(read_modules(spark, data_dir, COHORT_MODULES))


def strict_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort, rejecting years in which any join is not one-to-one, and return the quarantined keys."""
    output_dir = create_scratch_dir(spark, "cohorts")
    build_cohorts_from_tables(
        spark, read_modules(spark, data_dir, COHORT_MODULES), output_dir, strict=True
    )
    return spark.read.parquet(get_quarantine_path(output_dir))


def one_row_per_woman_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cohort to one row per woman, quarantining women with conflicting duplicates."""
    women_df, _ = build_unique_cohort(
        read_modules(spark, data_dir, COHORT_MODULES),
        create_scratch_dir(spark, "women"),
    )
    return women_df


def cohort_pregnancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recorded pregnancies of eligible women, without join fan-out."""
    modules = read_modules(spark, data_dir, ["histories", "women", "pregnancies"])
    pregnancies_df = modules.pop("pregnancies").select(*WOMAN_KEY, "midx", "m14")
    return cohort.filter_to_eligible_women(pregnancies_df, **modules)


def household_person_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join interviewed women to their health examinations, ignoring padding differences in household IDs."""
    answer_cols = (*PROFILED_QUESTIONS, "qs200", "qs206", "qs900", "qs901")
    joined_df = cohort.link_examinations(
        **read_modules(spark, data_dir, ["women", "health"]), answers=answer_cols
    )
    return joined_df.withColumnsRenamed({"qs900": "weight_kg", "qs901": "height_cm"})


def null_key_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false household matches that would result if null join keys matched each other."""
    return attrition.null_key_links(
        **read_modules(spark, data_dir, ["women", "health"])
    )


def enrichment_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fan-out that each module would cause in a chain of left joins onto the histories table."""
    modules = read_tables(spark, data_dir, ["histories", "women", *ENRICHMENT_MODULES])
    return attrition.left_join_fanout(modules.pop("histories"), modules)


def candidate_variable_vetting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile insurance, hypertension and diabetes as candidate predictors by coverage and yes rate per class."""
    return attrition.profile_health_questions(
        read_modules(spark, data_dir, COHORT_MODULES), PROFILED_QUESTIONS
    )


def subsample_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eligible women inside and outside the health subsample to check for selection bias."""
    return attrition.subsample_bias(
        **read_modules(spark, data_dir, ["histories", "women", "health"])
    )


def wide_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide research file of all eligible women, enriched with pregnancies, marital status and siblings."""
    modules = read_modules(spark, data_dir, ["histories", "women", *ENRICHMENT_MODULES])
    input_dfs = {
        name: module_df.drop("received_at") for name, module_df in modules.items()
    }
    wide_df, _ = build_wide_file(input_dfs, create_scratch_dir(spark, "wide"))
    return wide_df


def refresh_cohort_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort table as of March 2025, refresh only 2024 with late-arriving rows, and return the table."""
    modules = read_modules(spark, data_dir, COHORT_MODULES)
    table = CohortTable(spark, create_scratch_dir(spark, "cohort"))
    table.build(filter_received_before(modules, FIRST_BUILD_AT))
    table.refresh(modules, REFRESHED_YEAR)
    return table.read()
