"""Ingest delivered CSV files into typed Parquet tables and report line counts for each file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import COHORT_MODULES, PROGRAMMES
from cohortline.operators.programmes import repeated_members
from cohortline.report import Report
from cohortline.runtime import map_concurrently, observe_metrics
from cohortline.sources.datasets import store
from cohortline.sources.deliveries import list_delivery_years, find_files, read_lines
from cohortline.sources.layouts import DeliveredFile, filter_files_by_module
from cohortline.sources.records import has_status, extract_typed_records, split_lines

LineCounts = dict[DeliveredFile, list[int]]


def _ingest_files(
    spark: SparkSession,
    files: Sequence[DeliveredFile],
    modules: Sequence[str],
    path: str,
) -> tuple[DataFrame, LineCounts]:
    """Write the modules' records, counting loaded, rejected and wrong-year lines per file in the same pass."""
    files = filter_files_by_module(files, *modules)
    conditions = (has_status("loaded"), has_status("rejected"), F.col("wrong_year"))
    count_exprs = [
        F.array(
            *[
                F.count_if((F.col("file_id") == file.file_id) & cond)
                for cond in conditions
            ]
        )
        for file in files
    ]
    parsed_df = split_lines(read_lines(spark, files), files)
    if not files:
        return store(extract_typed_records(parsed_df, *modules), path, by_year=True), {}
    parsed_df, observation = observe_metrics(
        parsed_df, {"lines": F.array(*count_exprs)}
    )
    records_df = store(extract_typed_records(parsed_df, *modules), path, by_year=True)
    return records_df, dict(zip(files, observation.get["lines"], strict=True))


def _report_files(report: Report, line_counts: LineCounts) -> None:
    file_stats = []
    for file, (n_loaded, n_rejected, n_wrong_year) in line_counts.items():
        file_label = f"{file.module} {file.year} ({file.path})"
        if not n_loaded:
            report.warn(f"{file_label} has no records")
        if n_wrong_year:
            report.warn(
                f"{file_label}: ID1 is not {file.year} in {n_wrong_year} of {n_loaded} records"
            )
        if file.missing_columns:
            report.warn(
                f"{file_label} lacks the columns {', '.join(file.missing_columns)}"
            )
        file_stats.append(
            {
                "anio": file.year,
                "module_name": file.module,
                "path": file.path,
                "n_loaded": n_loaded,
                "n_rejected": n_rejected,
                "n_wrong_year": n_wrong_year,
                "missing_columns": file.missing_columns,
            }
        )
    report.add("files", file_stats)


def find_missing_modules(
    files: Sequence[DeliveredFile], years: Iterable[int], modules: Sequence[str]
) -> dict[int, list[str]]:
    """Return the modules with no delivered file for each incomplete year."""
    delivered = {(file.year, file.module) for file in files}
    missing_by_year = {
        year: [module for module in modules if (year, module) not in delivered]
        for year in years
    }
    return {year: names for year, names in missing_by_year.items() if names}


def _inspect_delivery(
    spark: SparkSession,
    folder: str,
    modules: Sequence[str],
    file_names: Mapping[str, str] | None,
    report: Report,
) -> list[DeliveredFile]:
    years = list_delivery_years(spark, folder)
    files = find_files(spark, folder, years, modules, file_names)
    for year, missing_modules in find_missing_modules(files, years, modules).items():
        report.warn(f"{year} has no file of {', '.join(missing_modules)}")
    return files


def load_files(
    spark: SparkSession,
    files: Sequence[DeliveredFile],
    output_folder: str,
    report: Report,
) -> dict[str, DataFrame]:
    """Write the five cohort modules in ``files`` to ``<output_folder>/<module>`` and return their DataFrames."""
    results = map_concurrently(
        spark,
        lambda name: _ingest_files(spark, files, [name], f"{output_folder}/{name}"),
        COHORT_MODULES,
    )
    _report_files(
        report,
        {
            file: counts
            for _, line_counts in results
            for file, counts in line_counts.items()
        },
    )
    return {name: df for name, (df, _) in zip(COHORT_MODULES, results, strict=True)}


def load_modules(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    file_names: Mapping[str, str] | None = None,
) -> tuple[dict[str, DataFrame], Report]:
    """Load all years of a delivery into five typed module tables, each partitioned by year."""
    report = Report("load_modules")
    files = _inspect_delivery(spark, input_folder, COHORT_MODULES, file_names, report)
    return load_files(spark, files, output_folder, report), report.save(
        spark, output_folder
    )


def load_members(
    spark: SparkSession,
    input_folder: str,
    output: str,
    file_names: Mapping[str, str] | None = None,
) -> tuple[DataFrame, Report]:
    """Load a delivery's social programme files into one member table, partitioned by year."""
    report = Report("load_members")
    files = _inspect_delivery(spark, input_folder, list(PROGRAMMES), file_names, report)
    members_df, line_counts = _ingest_files(spark, files, list(PROGRAMMES), output)
    _report_files(report, line_counts)
    report.add("listed_twice", repeated_members(members_df))
    return members_df, report.save(spark, output)
