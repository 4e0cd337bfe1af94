"""Preprocessing for downstream stages: BMI reporting, imputation values and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import CANDIDATE_FEATURES, CODED_FEATURES, SEED
from cohortline.errors import MissingInputError
from cohortline.operators.columns import conform_schema, require_columns
from cohortline.operators.imputation import learn_fill_values
from cohortline.operators.ordering import assign_row_ids
from cohortline.operators.profiling import class_counts
from cohortline.operators.splitting import split_rows
from cohortline.report import Report
from cohortline.runtime import materialize
from cohortline.sources import filesystem
from cohortline.sources.datasets import read_dataset, store


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with a ``target`` column, assigning a content-based ``row_id`` if that column is missing."""
    df = read_dataset(spark, path)
    require_columns(df, ["target"], path)
    if "row_id" not in df.columns:
        df = materialize(assign_row_ids(df))
    return conform_schema(df, {"row_id": "bigint", "target": "int"})


def report_body_mass_index(report: Report, bmi_df: DataFrame) -> None:
    """Report the counts of valid, out-of-range and missing BMI values."""
    count_exprs = [
        F.count_if(F.col("imc_status") == name).alias(name)
        for name in ("valid", "out_of_range", "missing")
    ]
    report.add("body_mass_index", bmi_df.agg(*count_exprs).first().asDict())


def store_split(
    df: DataFrame, path: str, report: Report, seed: int = SEED
) -> DataFrame:
    """Split the labelled rows, write the train/test assignment per ``row_id``, and return the rows with ``subset``."""
    split_df = split_rows(df, seed=seed)
    report.add(
        "split",
        class_counts(
            store(split_df.select("row_id", "target", "subset"), path), "subset"
        ),
    )
    return split_df


def fit_and_save_fill_values(train_df: DataFrame, path: str) -> None:
    """Save the medians of numeric candidate features and the modes of categorical ones for imputing later years."""
    features = [name for name in CANDIDATE_FEATURES if name in train_df.columns]
    filesystem.write_json(
        train_df.sparkSession,
        path,
        learn_fill_values(train_df, features, by_mode=CODED_FEATURES),
    )


def load_fill_values(spark: SparkSession, path: str) -> dict[str, float]:
    fill_values = filesystem.read_json(spark, path)
    if fill_values is None:
        raise MissingInputError(f"no fill values at {path}")
    return fill_values
