"""Queries that backfill a streaming job from stored tables and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import WOMAN_KEY
from cohortline.operators.eligibility import HISTORY_ANSWERS
from cohortline.runtime import create_scratch_dir, create_scoped_temp_dir
from cohortline.sources.deliveries import read_delivery_tables
from cohortline.sources.tables import read_table, read_tables
from cohortline.streaming.eligibility import PAIR_TYPES, EligiblePairs
from cohortline.streaming.ingest import LineIngest
from cohortline.streaming.monitors import Monitor, monthly_quality, quarterly_metrics
from cohortline.streaming.runner import backfill


def _run_monitor(
    df: DataFrame, arrival_col: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    spark = df.sparkSession
    monitor = Monitor(spark, create_scratch_dir(spark, "monitor"), aggregate, df.schema)
    backfill([df], arrival_col, create_scoped_temp_dir(spark), monitor.job)
    return monitor.read()


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered lines into typed tables and return the load counts per year and module."""
    files, lines_df = read_delivery_tables(spark, data_dir)
    ingest = LineIngest(files, create_scratch_dir(spark, "ingest"))
    backfill([lines_df], "line_id", create_scoped_temp_dir(spark), ingest.job)
    return ingest.load_counts(spark)


def stream_eligible_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled eligible women, each emitted once her interview and history have both arrived."""
    histories_df, women_df = read_tables(
        spark, data_dir, ["histories", "women"]
    ).values()
    histories_df = histories_df.select(*WOMAN_KEY, *HISTORY_ANSWERS, "received_at")
    women_df = women_df.select(
        *[name for name in women_df.columns if name in PAIR_TYPES], "received_at"
    )
    pairs = EligiblePairs(spark, create_scratch_dir(spark, "eligible"))
    backfill(
        [histories_df, women_df],
        "received_at",
        create_scoped_temp_dir(spark),
        pairs.job,
        pairs.spread_hot_keys,
    )
    return pairs.read()


def stream_monthly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise null keys, late rows and valid BMI values for the examinations received each month."""
    health_df = read_table(spark, data_dir, "health").select(
        "anio", "hhid", "qsnumero", "qs900", "qs901", "received_at"
    )
    return _run_monitor(health_df, "received_at", monthly_quality)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix and F1 per quarter, updated as predictions are logged."""
    predictions_df = read_table(spark, data_dir, "holdout_scores").select(
        "model_name", "target", "pred", "scored_at"
    )
    return _run_monitor(predictions_df, "scored_at", quarterly_metrics)
