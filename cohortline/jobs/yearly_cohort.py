"""Build each year's labelled cohort from its five modules, read from CSV files or tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import COHORT_MODULES, COHORT_SCHEMA
from cohortline.errors import UnusableInputError
from cohortline.jobs.ingest import find_missing_modules, load_files
from cohortline.operators import attrition
from cohortline.operators.cohort import Modules, link_cohort, get_cohort_years
from cohortline.operators.frames import empty_frame
from cohortline.report import Report, add_class_percentages, class_count_array
from cohortline.runtime import (
    cached,
    observe_metrics,
    releases_intermediates,
    run_concurrently,
    create_scoped_temp_dir,
)
from cohortline.sources.datasets import has_data, read_csv, store, write_csv
from cohortline.sources.deliveries import find_files
from cohortline.sources.outputs import claim_output_dir, mark_withdrawn
from cohortline.sources.spreadsheets import write_spreadsheet

Failures = dict[int, str]


def get_cohort_path(output_folder: str, year: int) -> str:
    """Return the partition path of a year's cohort."""
    return f"{output_folder}/anio={year}"


def get_quarantine_path(output_folder: str) -> str:
    """Return the path where a strict build writes duplicate join keys."""
    return f"{output_folder}/_quarantine/keys"


def _validate_join_cardinality(
    modules: Modules, years: Sequence[int], output_folder: str, report: Report
) -> Failures:
    """Quarantine keys that violate a one-to-one join and return a failure reason for each affected year."""
    violations_df = store(
        attrition.join_violations(modules), get_quarantine_path(output_folder)
    )
    failed_steps = sorted(
        violations_df.select("anio", "step_no", "module_name").distinct().collect()
    )
    failed_joins = {
        year: [step.module_name for step in failed_steps if step.anio == year]
        for year in years
    }
    report.add(
        "checks",
        [
            {"anio": year, "passed": not names, "failed_joins": names}
            for year, names in failed_joins.items()
        ],
    )
    return {
        year: f"repeated keys in the join with {', '.join(names)}"
        for year, names in failed_joins.items()
        if names
    }


def _report_attrition(modules: Modules, report: Report) -> None:
    with cached(attrition.count_rows_per_woman(modules)) as row_counts_df:
        report.add("filters", attrition.filter_steps(row_counts_df))
        report.add("joins", attrition.join_steps(row_counts_df))


def _write_cohorts(
    modules: Modules, years: Sequence[int], output_folder: str, spreadsheet: bool
) -> list[dict]:
    if not years:
        return []
    cohort_df = link_cohort(
        {name: df.filter(F.col("anio").isin(years)) for name, df in modules.items()}
    )
    metrics = {
        str(year): class_count_array(F.col("target"), F.col("anio") == year)
        for year in years
    }
    cohort_df, observation = observe_metrics(cohort_df, metrics)
    (write_spreadsheet if spreadsheet else write_csv)(
        cohort_df, output_folder, only_its_years=True
    )
    return [
        {"anio": int(year), **add_class_percentages(counts)}
        for year, counts in observation.get.items()
    ]


def _build_years(
    modules: Modules,
    years: Sequence[int],
    output_folder: str,
    report: Report,
    strict: bool,
    spreadsheet: bool,
) -> Failures:
    failures = (
        _validate_join_cardinality(modules, years, output_folder, report)
        if strict
        else {}
    )
    class_stats, _ = run_concurrently(
        modules["women"].sparkSession,
        lambda: _write_cohorts(
            modules,
            [year for year in years if year not in failures],
            output_folder,
            spreadsheet,
        ),
        lambda: _report_attrition(modules, report),
    )
    report.add("classes", class_stats)
    empty_years = {
        row["anio"]: "no eligible woman is in all five modules"
        for row in class_stats
        if not row["n_rows"]
    }
    for step in report["filters"]:
        if (
            step["anio"] in empty_years
            and step["rows_before"]
            and not step["rows_after"]
        ):
            empty_years[step["anio"]] = (
                f"the filter {step['step_name']} leaves no woman"
            )
    return failures | empty_years


def _finish(
    spark: SparkSession, output_folder: str, report: Report, failures: Failures
) -> Report:
    for year, reason in failures.items():
        mark_withdrawn(spark, get_cohort_path(output_folder, year), reason)
        report.warn(f"{year} failed: {reason}")
    report.add("failed_years", sorted(failures))
    return report.save(spark, output_folder)


@releases_intermediates
def build_cohorts(
    spark: SparkSession,
    years: Sequence[int],
    input_folder: str,
    output_folder: str,
    file_names: Mapping[str, str] | None = None,
    strict: bool = False,
    spreadsheet: bool = False,
) -> Report:
    """Build all years in one query plan and write each cohort as UTF-8 CSV, overwriting its previous output.

    A year with a missing module or an empty cohort fails without affecting the others: nothing is
    written for it, its previous output is no longer read, and the report lists it under ``failed_years``.
    With ``strict``, a year also fails if any join is not one-to-one, and the duplicate join keys are
    written to :func:`get_quarantine_path`.
    """
    report = Report("yearly_cohort")
    files = find_files(spark, input_folder, years, COHORT_MODULES, file_names)
    claim_output_dir(spark, output_folder, *[file.path for file in files])
    missing_modules = find_missing_modules(files, years, COHORT_MODULES)
    failures = {
        year: f"no file of {', '.join(names)}"
        for year, names in missing_modules.items()
    }
    if complete_years := [year for year in years if year not in failures]:
        modules = load_files(
            spark,
            [file for file in files if file.year in complete_years],
            create_scoped_temp_dir(spark),
            report,
        )
        failures |= _build_years(
            modules, complete_years, output_folder, report, strict, spreadsheet
        )
    return _finish(spark, output_folder, report, failures)


@releases_intermediates
def build_cohorts_from_tables(
    spark: SparkSession,
    modules: Modules,
    output_folder: str,
    strict: bool = False,
    spreadsheet: bool = False,
) -> Report:
    """Build cohorts like :func:`build_cohorts`, for every year in the typed module tables."""
    report = Report("yearly_cohort")
    claim_output_dir(spark, output_folder, *modules.values())
    failures = _build_years(
        modules, get_cohort_years(modules), output_folder, report, strict, spreadsheet
    )
    return _finish(spark, output_folder, report, failures)


def build_cohort(
    spark: SparkSession,
    year: int,
    input_folder: str,
    output_folder: str,
    file_names: Mapping[str, str] | None = None,
    strict: bool = False,
    spreadsheet: bool = False,
) -> Report:
    """Run :func:`build_cohorts` for one year and raise ``UnusableInputError`` if that year fails."""
    report = build_cohorts(
        spark, [year], input_folder, output_folder, file_names, strict, spreadsheet
    )
    if report["failed_years"]:
        raise UnusableInputError(report.warnings[-1])
    return report


def read_cohorts(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the cohorts of all years whose latest build succeeded into one typed DataFrame."""
    if not has_data(spark, output_folder):
        return empty_frame(spark, COHORT_SCHEMA)
    return read_csv(spark, output_folder, COHORT_SCHEMA)
