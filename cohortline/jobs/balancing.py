"""Split a feature table and oversample the minority class in the training set only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import LEAKAGE_COLUMNS, SEED, Features
from cohortline.errors import MissingInputError, UnusableInputError
from cohortline.jobs.preparation import read_labelled
from cohortline.operators.columns import conform_schema
from cohortline.operators.frames import union_by_name
from cohortline.operators.oversampling import balance_summary, oversample
from cohortline.operators.profiling import missing_profile
from cohortline.operators.splitting import TEST, TRAIN, split_rows, train_and_test
from cohortline.report import Report
from cohortline.runtime import materialize, releases_intermediates, run_concurrently
from cohortline.sources.datasets import read_dataset
from cohortline.sources.outputs import require_replaceable
from cohortline.sources.spreadsheets import write_result

# Columns that identify or describe a row, as opposed to features.
METADATA_COLUMNS = (
    "row_id",
    "caseid",
    "anio",
    "target",
    "subset",
    "synthetic",
    "synthetic_no",
    "base_id",
    "neighbour_id",
)


def read_model_input(
    spark: SparkSession, path: str, report: Report
) -> tuple[DataFrame, Features]:
    """Read an imputed feature table and identify its feature columns.

    An entirely missing feature is set to 0 so it has no effect; a partially missing one raises an error.
    """
    df = read_labelled(spark, path)
    features = Features.of(
        name for name in df.columns if name not in METADATA_COLUMNS + LEAKAGE_COLUMNS
    )
    if not features.names:
        raise MissingInputError(f"{path} has no feature columns")
    synthetic_no_schema = (
        {"synthetic_no": "bigint"} if "synthetic_no" in df.columns else {}
    )
    df = conform_schema(
        df, dict.fromkeys(features.names, "double") | synthetic_no_schema
    )
    for stats in missing_profile(df, features.names).collect():
        if stats.n_missing < stats.n_rows:
            raise UnusableInputError(
                f"{stats.variable_name} has {stats.n_missing} gaps in {path}; fill them first"
            )
        report.warn(f"{stats.variable_name} has no values in {path}")
        df = df.withColumn(stats.variable_name, F.lit(0.0))
    return df, features


def _apply_split(df: DataFrame, assignment_df: DataFrame) -> DataFrame:
    split_df = materialize(
        df.dropna(subset="target").join(
            assignment_df.select("row_id", "subset"), "row_id", "left"
        )
    )
    if unmatched_row := split_df.filter(F.col("subset").isNull()).first():
        raise UnusableInputError(
            f"the stored split does not cover the row_id {unmatched_row.row_id}"
        )
    return split_df


def _union_subsets(subset_dfs: Sequence[DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.withColumn("subset", F.lit(name))
        for name, df in zip((TRAIN, TEST), subset_dfs, strict=True)
    ]
    return union_by_name(tagged_dfs).fillna({"synthetic": False})


@releases_intermediates
def balance_training(
    spark: SparkSession,
    features_path: str,
    output_folder: str,
    split_path: str | None = None,
    seed: int = SEED,
    standardise: bool = False,
    spreadsheet: bool = False,
) -> Report:
    """Write the balanced ``train`` set and the unmodified ``test`` set to ``output_folder``.

    Use the saved train/test assignment at ``split_path`` if given; otherwise compute a new split.
    """
    report = Report("balancing")
    df, features = read_model_input(spark, features_path, report)
    for name in (TRAIN, TEST):
        require_replaceable(
            spark, f"{output_folder}/{name}", *filter(None, [features_path, split_path])
        )
    df = df.select("row_id", *features.names, "target")
    split_df = (
        _apply_split(df, read_dataset(spark, split_path))
        if split_path
        else split_rows(df, seed=seed)
    )
    train_df, test_df = train_and_test(split_df)
    written_dfs = run_concurrently(
        spark,
        lambda: write_result(
            oversample(train_df, features, seed, standardise),
            f"{output_folder}/{TRAIN}",
            spreadsheet,
        ),
        lambda: write_result(
            test_df.drop("subset"), f"{output_folder}/{TEST}", spreadsheet
        ),
    )
    report.add("classes", balance_summary(_union_subsets(written_dfs)))
    report.add(
        "synthetic_rows", sum(row["synthetic_rows"] for row in report["classes"])
    )
    return report.save(spark, output_folder)


def read_balanced(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the train and test sets as one DataFrame with ``subset`` and ``synthetic`` indicator columns."""
    return _union_subsets(
        [read_dataset(spark, f"{output_folder}/{name}") for name in (TRAIN, TEST)]
    )
