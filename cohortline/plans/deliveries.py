"""Queries on the delivered CSV files, stored in the ``survey_files`` and ``survey_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import COHORT_MODULES, MODULE_SCHEMAS, PROGRAMMES
from cohortline.jobs import full_file, ingest, yearly_cohort
from cohortline.operators import file_audits, programmes
from cohortline.runtime import (
    releases_intermediates,
    create_scratch_dir,
    create_scoped_temp_dir,
)
from cohortline.sources.datasets import store
from cohortline.sources.deliveries import (
    list_delivery_years,
    write_delivery_files,
    read_delivery_tables,
)
from cohortline.sources.layouts import filter_files_by_module
from cohortline.sources.records import parse_records


def unpack_delivery(spark: SparkSession, data_dir: str, *modules: str) -> str:
    """Write the given modules' files to a temporary directory in the layout the file-based jobs expect."""
    files_df, lines_df = read_delivery_tables(spark, data_dir)
    delivery_dir = create_scoped_temp_dir(spark)
    write_delivery_files(
        filter_files_by_module(files_df, *modules), lines_df, delivery_dir
    )
    return delivery_dir


@releases_intermediates
def yearly_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled cohort for each complete year from its CSV files and read back the CSV output."""
    delivery_dir = unpack_delivery(spark, data_dir, *COHORT_MODULES)
    output_dir = create_scratch_dir(spark, "cohorts")
    yearly_cohort.build_cohorts(
        spark, list_delivery_years(spark, delivery_dir), delivery_dir, output_dir
    )
    return yearly_cohort.read_cohorts(spark, output_dir)


@releases_intermediates
def load_module_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five modules from their CSV files into typed tables and return the health table."""
    delivery_dir = unpack_delivery(spark, data_dir, *COHORT_MODULES)
    tables, _ = ingest.load_modules(
        spark, delivery_dir, create_scratch_dir(spark, "modules")
    )
    return tables["health"].select(
        "anio", *["household" if c == "hhid" else c for c in MODULE_SCHEMAS["health"]]
    )


@releases_intermediates
def all_columns_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each eligible woman's record with all columns from that year's joinable files, returned as arrays."""
    files = write_delivery_files(
        *read_delivery_tables(spark, data_dir), create_scoped_temp_dir(spark)
    )
    enriched_df, _ = full_file.build_full_files(
        spark, files, create_scratch_dir(spark, "full")
    )
    return enriched_df


def file_layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's separator, columns and size, and the columns missing relative to other years."""
    return file_audits.layout_inventory(*read_delivery_tables(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each delivered file from all of its values."""
    return file_audits.column_types(*read_delivery_tables(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines whose field count differs from the header's so they can be corrected upstream."""
    malformed_df = file_audits.malformed_lines(*read_delivery_tables(spark, data_dir))
    return store(malformed_df, create_scratch_dir(spark, "quarantine"))


@releases_intermediates
def programme_members_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the members of all three social programmes for all years from CSV files into one table."""
    delivery_dir = unpack_delivery(spark, data_dir, *PROGRAMMES)
    records_df, _ = ingest.load_members(
        spark, delivery_dir, create_scratch_dir(spark, "members")
    )
    return programmes.as_members(records_df)


def programme_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise enrolment counts and durations in months by social programme and year."""
    files_df, lines_df = read_delivery_tables(spark, data_dir)
    return programmes.duration_summary(
        programmes.as_members(parse_records(lines_df, files_df, *PROGRAMMES))
    )


def programme_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's pregnancy loss rates by household enrolment status in each social programme."""
    files_df, lines_df = read_delivery_tables(spark, data_dir)
    modules = {name: parse_records(lines_df, files_df, name) for name in COHORT_MODULES}
    return programmes.loss_rates(
        modules,
        programmes.as_members(parse_records(lines_df, files_df, *PROGRAMMES)),
        files_df,
    )
