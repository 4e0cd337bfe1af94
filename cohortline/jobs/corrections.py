"""Upsert re-sent and corrected history rows into a table holding the latest record for each woman."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline.catalog import WOMAN_KEY
from cohortline.operators.frames import union_by_name
from cohortline.report import Report
from cohortline.runtime import collect_summary, observe_metrics, run_concurrently
from cohortline.sources.datasets import store
from cohortline.sources.snapshots import SnapshotTable

# For each woman, keep the entire row that sorts highest by these columns. Taking the maximum makes
# the merge idempotent and independent of batch order.
PRECEDENCE_COLUMNS = (
    "received_at",
    "v201",
    "v213",
    "v222",
    "v228",
    "v233",
    "v234",
    "v302",
    "v313",
    "id1",
)


class CurrentHistories:
    """Store each woman's latest history in ``<folder>/current`` and null-``caseid`` rows in ``<folder>/quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, history_schema: StructType):
        self.spark, self.folder = spark, folder
        schema = StructType(
            [history_schema[name] for name in (*WOMAN_KEY, *PRECEDENCE_COLUMNS)]
        )
        self.table = SnapshotTable(spark, f"{folder}/current", schema, by_year=True)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        """Upsert one batch and return the number of ``inserted`` and ``updated`` keys.

        Only the affected year partitions are rewritten, and the changes are published atomically.
        """
        valid_df = batch_df.filter(F.col("caseid").isNotNull())
        counts, _ = run_concurrently(
            self.spark,
            lambda: self._merge_keyed(valid_df),
            lambda: store(
                batch_df.filter(F.col("caseid").isNull()),
                f"{self.folder}/quarantine/batch={batch_id}",
            ),
        )
        return counts

    def _merge_keyed(self, valid_df: DataFrame) -> dict[str, int]:
        years = [
            year
            for (year,) in collect_summary(valid_df.select("anio").distinct(), "years")
        ]
        if not years:
            return {"inserted": 0, "updated": 0}
        version = F.struct(*PRECEDENCE_COLUMNS)
        existing = F.col("stored")
        incoming = F.col("sent")
        versions_df = union_by_name(
            [
                self.read()
                .filter(F.col("anio").isin(years))
                .select(*WOMAN_KEY, version.alias("stored")),
                valid_df.select(*WOMAN_KEY, version.alias("sent")),
            ]
        )
        merged_df = versions_df.groupBy(*WOMAN_KEY).agg(
            F.max(existing).alias("stored"), F.max(incoming).alias("sent")
        )
        metrics = {
            "inserted": F.count_if(existing.isNull()),
            "updated": F.count_if(incoming > existing),
        }
        merged_df, observation = observe_metrics(merged_df, metrics)
        self.table.publish(
            merged_df.withColumn("winner", F.greatest(existing, incoming)).select(
                *WOMAN_KEY, "winner.*"
            )
        )
        return observation.get


def merge_by_year_received(df: DataFrame, folder: str) -> tuple[DataFrame, Report]:
    """Upsert history rows into the table at ``folder``, one batch per calendar year of ``received_at``."""
    report = Report("corrections")
    spark = df.sparkSession
    table = CurrentHistories(spark, folder, df.schema)
    received_year = F.year("received_at")
    years = sorted(
        year
        for (year,) in collect_summary(df.select(received_year).distinct(), "years")
    )
    report.add(
        "batches",
        [
            {"batch": year, **table.merge(df.filter(received_year == year), year)}
            for year in years
        ],
    )
    return table.read(), report.save(spark, folder)
