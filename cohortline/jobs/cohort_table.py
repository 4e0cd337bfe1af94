"""Persisted table of the joined cohort, with resumable builds and per-year partition refreshes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import COHORT_SCHEMA
from cohortline.operators.cohort import Modules, link_cohort, get_cohort_years
from cohortline.operators.frames import (
    empty_frame,
    to_schema_string,
    create_local_frame,
)
from cohortline.report import Report
from cohortline.runtime import observe_metrics
from cohortline.sources import filesystem
from cohortline.sources.datasets import write_parquet_years


def filter_received_before(modules: Modules, cutoff: str) -> Modules:
    """Filter each module to rows received before ``cutoff``, given as ``yyyy-mm-dd hh:mm``."""
    return {
        name: df.filter(F.col("received_at") < cutoff) for name, df in modules.items()
    }


@dataclass(frozen=True)
class CohortTable:
    """A Parquet table partitioned by year, with a ledger of committed partitions.

    A year is committed to the ledger only after its rows are written, and only committed years are read.
    """

    spark: SparkSession
    folder: str

    def build(self, modules: Modules) -> None:
        """Build all years present in the histories module in a single query plan."""
        years = get_cohort_years(modules)
        run_no = self._next_run_no()
        for year, n_rows in self._write(modules, years).items():
            self._finish(year, n_rows, run_no)

    def resume(self, modules: Modules, max_years: int | None = None) -> list[int]:
        """Build up to ``max_years`` pending years sequentially, earliest first, and return them."""
        committed = self.ledger()
        run_no = self._next_run_no()
        pending_years = [
            year for year in get_cohort_years(modules) if year not in committed
        ][:max_years]
        for year in pending_years:
            self._finish(year, self._write(modules, [year])[year], run_no)
        return pending_years

    def refresh(self, modules: Modules, year: int) -> Report:
        """Rebuild and overwrite only the given year's partition. An empty result overwrites nothing."""
        report = Report("refresh")
        rows_before = self.ledger().get(year, {}).get("n_rows", 0)
        if rows_after := self._write(modules, [year])[year]:
            self._finish(year, rows_after, self._next_run_no())
        else:
            report.warn(
                f"the rebuilt cohort of {year} is empty, so nothing was replaced"
            )
        report.add(
            "rows",
            {
                "anio": year,
                "rows_before": rows_before,
                "rows_after": rows_after or rows_before,
            },
        )
        return report.save(self.spark, self.folder)

    def ledger(self) -> dict[int, dict[str, int]]:
        """Return each committed year's ``n_rows`` and the ``run_no`` of the run that committed it."""
        paths = filesystem.glob(self.spark, f"{self.folder}/_ledger/*.json")
        return {
            entry["anio"]: entry
            for path in paths
            if (entry := filesystem.read_json(self.spark, path))
        }

    def read(self) -> DataFrame:
        """Read the committed partitions."""
        paths = [
            f"{self.folder}/anio={year}"
            for year, entry in self.ledger().items()
            if entry["n_rows"]
        ]
        if not paths:
            return empty_frame(self.spark, COHORT_SCHEMA)
        reader = self.spark.read.schema(to_schema_string(COHORT_SCHEMA)).option(
            "basePath", self.folder
        )
        return reader.parquet(*paths).select(*COHORT_SCHEMA)

    def status(self) -> DataFrame:
        """Return each committed year's ``run_no`` and counts of rows, women and losses in the stored table."""
        runs = [(year, entry["run_no"]) for year, entry in self.ledger().items()]
        count_exprs = {
            "n_rows": F.count("*"),
            "n_women": F.count_distinct("caseid"),
            "n_loss": F.count_if(F.col("target") == 1),
        }
        counts_df = (
            self.read()
            .groupBy("anio")
            .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        )
        committed_df = create_local_frame(self.spark, runs, "anio int, run_no int")
        return (
            committed_df.join(counts_df, "anio", "left")
            .fillna(0)
            .select("anio", *count_exprs, "run_no")
        )

    def _next_run_no(self) -> int:
        return 1 + max((entry["run_no"] for entry in self.ledger().values()), default=0)

    def _write(self, modules: Modules, years: Iterable[int]) -> dict[int, int]:
        """Write the cohort partitions for ``years`` and return the row count per year."""
        if not (years := list(years)):
            return {}
        cohort_df = link_cohort(
            {name: df.filter(F.col("anio").isin(years)) for name, df in modules.items()}
        )
        cohort_df, observation = observe_metrics(
            cohort_df, {str(year): F.count_if(F.col("anio") == year) for year in years}
        )
        write_parquet_years(cohort_df, self.folder)
        return {int(year): n_rows for year, n_rows in observation.get.items()}

    def _finish(self, year: int, n_rows: int, run_no: int) -> None:
        entry = {"anio": year, "n_rows": n_rows, "run_no": run_no}
        filesystem.write_json(self.spark, f"{self.folder}/_ledger/{year}.json", entry)
