"""Ingest a stream of raw lines into one typed table per module."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortline.catalog import RECORD_SCHEMAS
from cohortline.operators.frames import create_local_frame, sum_counters_by_key
from cohortline.runtime import cached, map_concurrently
from cohortline.sources import filesystem
from cohortline.sources.layouts import DeliveredFile
from cohortline.sources.records import has_status, extract_typed_records, split_lines

QUARANTINE = "quarantine"
LOAD_COUNTS = "load_counts"

_GROUP_COLUMNS = ("anio", "module_name")
_COUNT_COLUMNS = ("n_loaded", "n_rejected", "n_blank", "n_wrong_year")
_COUNTS_SCHEMA = ", ".join(
    ["anio int", "module_name string", *[f"{name} bigint" for name in _COUNT_COLUMNS]]
)


def _prune_for_cache(split_df: DataFrame) -> DataFrame:
    """Prune split lines to the columns the output tables need, since every table write rescans them.

    Spark caches arrays uncompressed, and only the quarantine table needs the raw line text.
    """
    rejected_text = F.when(has_status("rejected"), F.col("line_text"))
    return split_df.withColumn("line_text", rejected_text).drop(
        "fields", "positions", "separator", "n_columns"
    )


@dataclass(frozen=True)
class LineIngest:
    """Appends records to ``<folder>/<module>`` and lines with extra fields to ``<folder>/quarantine``.

    Each micro-batch writes its own ``batch=<id>`` partition of every table. A retried batch overwrites that
    partition, so writes are idempotent and no rows are lost or duplicated. Lines from unlisted files are ignored.
    """

    files: Sequence[DeliveredFile]
    folder: str

    def job(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self.load_batch).option(
            "checkpointLocation", f"{self.folder}/_progress"
        )

    def load_batch(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession

        def write_partition(table: str, df: DataFrame) -> None:
            df.write.mode("overwrite").parquet(
                f"{self.folder}/{table}/batch={batch_id}"
            )

        conditions = (
            has_status("loaded"),
            has_status("rejected"),
            has_status("blank"),
            F.col("wrong_year"),
        )
        with cached(_prune_for_cache(split_lines(lines, self.files))) as split_df:
            counts = sum_counters_by_key(
                _GROUP_COLUMNS,
                (split_df, dict(zip(_COUNT_COLUMNS, conditions, strict=True))),
            ).collect()
            modules = {row.module_name for row in counts if row.n_loaded}.intersection(
                RECORD_SCHEMAS
            )
            tables = {
                module: extract_typed_records(split_df, module) for module in modules
            }
            tables[QUARANTINE] = split_df.filter(has_status("rejected")).select(
                *lines.columns, *_GROUP_COLUMNS
            )
            map_concurrently(
                spark, lambda table: write_partition(table, tables[table]), tables
            )
        write_partition(
            LOAD_COUNTS, create_local_frame(spark, counts, _COUNTS_SCHEMA).coalesce(1)
        )

    def load_counts(self, spark: SparkSession) -> DataFrame:
        """Return cumulative counts of loaded, rejected, blank and wrong-year lines per year and module."""
        path = f"{self.folder}/{LOAD_COUNTS}"
        if not filesystem.exists(spark, path):
            return create_local_frame(spark, [], _COUNTS_SCHEMA)
        batch_counts_df = spark.read.schema(_COUNTS_SCHEMA).parquet(path)
        return batch_counts_df.groupBy(*_GROUP_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
