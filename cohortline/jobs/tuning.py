"""Tune the forest's depth with cross-validation and evaluate the best depth once on the holdout years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import HOLDOUT_YEAR
from cohortline.jobs.balancing import read_model_input
from cohortline.models.experiments import tune_depth
from cohortline.models.trees import Forest
from cohortline.operators.columns import conform_schema, require_columns
from cohortline.operators.splitting import split_at_year, train_and_test
from cohortline.report import Report
from cohortline.runtime import releases_intermediates
from cohortline.sources.datasets import store
from cohortline.sources.outputs import require_replaceable

DEPTHS = (3, 6, 10)
N_FOLDS = 3


@releases_intermediates
def tune_forest(
    spark: SparkSession,
    features_path: str,
    output: str,
    depths: Sequence[int] = DEPTHS,
    n_folds: int = N_FOLDS,
    first_test_year: int = HOLDOUT_YEAR,
    forest: Forest = Forest(),
) -> tuple[DataFrame, Report]:
    """Write metrics for each depth and fold, with the best depth's holdout metrics recorded as fold 0."""
    report = Report("tuning")
    df, features = read_model_input(spark, features_path, report)
    require_columns(df, ["anio"], features_path)
    require_replaceable(spark, output, features_path)
    train_df, test_df = train_and_test(
        split_at_year(conform_schema(df, {"anio": "int"}), first_test_year)
    )
    metrics_df = store(
        tune_depth(train_df, test_df, features, depths, n_folds, forest), output
    )
    report.add("folds", metrics_df.orderBy("max_depth", "fold_no"))
    report.add(
        "chosen_depth",
        next((fold["max_depth"] for fold in report["folds"] if fold["chosen"]), None),
    )
    if report["chosen_depth"] is None:
        report.warn(f"each class needs at least {n_folds} training rows")
    return metrics_df, report.save(spark, output)
