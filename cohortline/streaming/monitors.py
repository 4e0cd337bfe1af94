"""Streaming aggregations over incoming examinations and predictions.

Late rows always count towards their own period, so there is no watermark. State stays small
because it holds one row per period rather than one per record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortline.operators.columns import with_household
from cohortline.operators.evaluation import (
    confusion_counts,
    has_label_and_prediction,
    with_confusion_metrics,
)
from cohortline.operators.frames import create_local_frame
from cohortline.operators.imputation import with_body_mass_index
from cohortline.sources.snapshots import MAX_RETAINED_SNAPSHOTS, SnapshotTable


def monthly_quality(health: DataFrame) -> DataFrame:
    """Compute mean BMI and counts of rows, null keys, late rows (by year) and valid BMIs per month received."""
    received_date = F.to_date("received_at")
    return (
        with_body_mass_index(with_household(health))
        .groupBy(F.date_format(received_date, "yyyy-MM").alias("received_month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("household").isNull() | F.col("qsnumero").isNull()).alias(
                "n_null_key"
            ),
            F.count_if(F.year(received_date) > F.col("anio")).alias("n_late"),
            F.count("imc").alias("n_valid_imc"),
            F.avg("imc").alias("mean_imc"),
        )
    )


def quarterly_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 per model and scoring quarter."""
    quarter_start = F.trunc(F.to_date("scored_at"), "quarter").alias("quarter_start")
    counts_df = (
        predictions.filter(has_label_and_prediction())
        .groupBy("model_name", quarter_start)
        .agg(*confusion_counts())
    )
    return with_confusion_metrics(counts_df).drop("accuracy", "balanced_accuracy")


class Monitor:
    """Maintains a streaming aggregate in ``<folder>/current``, publishing a full snapshot after each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        summarise: Callable[[DataFrame], DataFrame],
        input_schema: StructType,
        keep_snapshots: int = MAX_RETAINED_SNAPSHOTS,
    ):
        self.folder, self.summarise = folder, summarise
        schema = summarise(create_local_frame(spark, [], input_schema)).schema
        self.table = SnapshotTable(
            spark, f"{folder}/current", schema, keep=keep_snapshots
        )

    def job(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.summarise(stream_df).writeStream.outputMode("complete")
        writer = writer.foreachBatch(
            lambda summary_df, _: self.table.publish(summary_df)
        )
        return writer.option("checkpointLocation", f"{self.folder}/_progress")

    def read(self) -> DataFrame:
        return self.table.read()
