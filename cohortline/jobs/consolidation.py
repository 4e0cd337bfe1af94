"""Union the yearly cohorts into one dataset with a year column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.errors import MissingInputError
from cohortline.operators.columns import cast_column
from cohortline.operators.frames import union_by_name
from cohortline.report import Report, add_class_percentages, class_count_array
from cohortline.runtime import observe_metrics
from cohortline.sources.datasets import has_data, read_dataset, write_csv
from cohortline.sources.spreadsheets import write_spreadsheet


def union_cohorts(cohorts: Mapping[int, DataFrame]) -> DataFrame:
    """Union cohorts by column name, placing ``anio`` after ``caseid``. Missing columns are filled with nulls."""
    combined_df = union_by_name(
        df.withColumn("anio", F.lit(year)) for year, df in cohorts.items()
    )
    key_cols = [name for name in ("caseid", "anio") if name in combined_df.columns]
    return combined_df.select(
        *key_cols, *[name for name in combined_df.columns if name not in key_cols]
    )


def consolidate_years(
    spark: SparkSession,
    cohort_paths: Mapping[int, str],
    output: str,
    spreadsheet: bool = False,
) -> Report:
    """Write the yearly cohorts in ``cohort_paths`` as one UTF-8 CSV dataset, overwriting previous output.

    Years with no data, or whose latest build failed, are skipped with a warning. No rows are dropped,
    and values pass through unchanged unless ``spreadsheet`` is set.
    """
    report = Report("consolidation")
    cohorts = {}
    for year, path in cohort_paths.items():
        if has_data(spark, path):
            cohorts[year] = read_dataset(spark, path)
        else:
            report.warn(f"{year} is skipped: no data at {path}")
    if not cohorts:
        raise MissingInputError(
            f"none of the years {', '.join(map(str, cohort_paths))} has a cohort"
        )

    combined_df = union_cohorts(cohorts)
    target = cast_column("target", dict(combined_df.dtypes).get("target"), "double")
    row_counts = F.array(*[F.count_if(F.col("anio") == year) for year in cohorts])
    combined_df, observation = observe_metrics(
        combined_df, {"sizes": row_counts, "classes": class_count_array(target)}
    )
    (write_spreadsheet if spreadsheet else write_csv)(combined_df, output)

    cohort_counts = zip(cohorts.items(), observation.get["sizes"], strict=True)
    report.add(
        "years",
        [
            {"anio": year, "n_rows": n, "n_columns": len(df.columns)}
            for (year, df), n in cohort_counts
        ],
    )
    report.add("classes", add_class_percentages(observation.get["classes"]))
    return report.save(spark, output)
