"""Run streaming jobs on incoming files, or replay stored tables to backfill their output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 256 * 2**30


def read_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a landing directory in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(inbox_dir)
    )


def run_continuously(writer: DataStreamWriter, interval_seconds: int) -> None:
    """Run a job from its checkpoint with a processing-time trigger, blocking until it is stopped."""
    writer.trigger(
        processingTime=f"{interval_seconds} seconds"
    ).start().awaitTermination()


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a job from its checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    tables: Sequence[DataFrame],
    arrival_col: str,
    inbox_dir: str,
    build_writer: Callable[..., DataStreamWriter],
    prepare: Callable[..., None] | None = None,
) -> None:
    """Replay stored tables through a streaming job via a new ``inbox_dir``, with one stream per table.

    Rows up to the approximate median of ``arrival_col`` are processed first, and ``prepare`` receives only those.
    The job then stops and resumes from its checkpoint for the remaining rows, as the next scheduled run would.
    """
    spark = tables[0].sparkSession
    first_df = tables[0]
    median = first_df.agg(
        F.percentile_approx(arrival_col, 0.5, 100).cast("string")
    ).first()[0]
    is_early = (
        F.col(arrival_col) <= F.lit(median).cast(first_df.schema[arrival_col].dataType)
    ).eqNullSafe(True)
    if prepare:
        prepare(*[table.filter(is_early) for table in tables])
    for run_filter in (is_early, ~is_early):
        streams = []
        for i, table in enumerate(tables):
            table.filter(run_filter).write.mode("append").parquet(f"{inbox_dir}/{i}")
            streams.append(read_inbox(spark, f"{inbox_dir}/{i}", table.schema))
        run_available_now(build_writer(*streams))
