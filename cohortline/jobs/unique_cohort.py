"""Deduplicate the cohort to one row per woman, for analyses that must avoid double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import WOMAN_KEY
from cohortline.operators.cohort import Modules, deduplicate_women
from cohortline.operators.linkage import require_unique
from cohortline.report import Report
from cohortline.runtime import intermediates, materialize
from cohortline.sources.datasets import store
from cohortline.sources.outputs import require_replaceable

COHORT, QUARANTINE = "cohort", "quarantine"


def build_unique_cohort(
    modules: Modules, output_folder: str
) -> tuple[DataFrame, Report]:
    """Write deduplicated rows to ``cohort``, routing women with conflicting rows to ``quarantine``."""
    report = Report("unique_cohort")
    spark = modules["women"].sparkSession
    for name in (COHORT, QUARANTINE):
        require_replaceable(spark, f"{output_folder}/{name}", *modules.values())
    with intermediates(spark):
        deduplicated_df = materialize(deduplicate_women(modules))
        require_unique(deduplicated_df, WOMAN_KEY, "the cohort")
        conflicts_df = deduplicated_df.filter(~F.col("agree")).select(
            *WOMAN_KEY, F.col("n_copies").alias("n_rows")
        )
        report.add(
            "set_aside", store(conflicts_df, f"{output_folder}/{QUARANTINE}").count()
        )
        cohort_df = store(
            deduplicated_df.filter("agree").drop("agree"),
            f"{output_folder}/{COHORT}",
            by_year=True,
        )
    return cohort_df, report.save(spark, output_folder)
