"""End-to-end study pipeline, from delivered files to the model ranking, in five persisted stages.

A stage is complete only once its completion marker has been written, after its output. Starting a stage
first invalidates its own marker and those of all downstream stages, so partial or stale output
is never treated as a valid result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import STUDY_YEARS
from cohortline.errors import MissingInputError, UnusableInputError
from cohortline.jobs.balancing import balance_training
from cohortline.jobs.comparison import rank_models
from cohortline.jobs.consolidation import consolidate_years
from cohortline.jobs.feature_selection import (
    SPLIT,
    TOP_FEATURES,
    SelectionSettings,
    select_features,
)
from cohortline.jobs.yearly_cohort import build_cohorts, get_cohort_path
from cohortline.models.experiments import STUDY_LEARNERS
from cohortline.models.training import Learner
from cohortline.operators.columns import conform_schema
from cohortline.operators.evaluation import CONFUSION_COUNTS, EVALUATION_METRICS
from cohortline.operators.splitting import TEST, TRAIN
from cohortline.report import Report
from cohortline.sources import filesystem
from cohortline.sources.datasets import read_dataset

STAGES = ("cohorts", "consolidation", "selection", "balancing", "comparison")


@dataclass(frozen=True)
class Study:
    """Study pipeline for the delivery in ``input_folder``. Each stage writes to ``<output_folder>/<stage>``."""

    spark: SparkSession
    input_folder: str
    output_folder: str
    years: Sequence[int] = STUDY_YEARS
    selection: SelectionSettings = SelectionSettings()
    learners: Mapping[str, Learner] = field(default_factory=lambda: STUDY_LEARNERS)
    file_names: Mapping[str, str] | None = None
    strict: bool = False
    spreadsheet: bool = False

    def run(
        self, start_at: str | None = None, stop_after: str = STAGES[-1]
    ) -> list[str]:
        """Run from the first pending stage, or ``start_at``, through ``stop_after`` and return the stage names.

        A stage that was completed with different settings is treated as pending.
        """
        first_pending = next(
            (i for i, stage in enumerate(STAGES) if self._figures(stage) is None),
            len(STAGES),
        )
        start_index = first_pending if start_at is None else STAGES.index(start_at)
        if start_index > first_pending:
            raise MissingInputError(
                f"the stage {start_at} needs the stage {STAGES[first_pending]} to finish first"
            )
        for stage in reversed(STAGES[start_index:]):
            filesystem.write_json(self.spark, self._marker(stage), {})
        stages = list(STAGES[start_index : STAGES.index(stop_after) + 1])
        for stage in stages:
            metrics = self._run_stage(stage).figures
            filesystem.write_json(
                self.spark,
                self._marker(stage),
                {"settings": self._settings(stage), **metrics},
            )
        return stages

    def results(self) -> DataFrame:
        """Return the model ranking of a completed study, with cohort counts and the selected features."""
        stage_metrics = {stage: self._figures(stage) for stage in STAGES}
        if pending_stages := [
            stage for stage in STAGES if stage_metrics[stage] is None
        ]:
            raise MissingInputError(f"the stage {pending_stages[0]} has not finished")
        class_counts = stage_metrics["consolidation"]["classes"]
        count_types = dict.fromkeys(("test_rows", *CONFUSION_COUNTS), "bigint")
        column_types = (
            dict.fromkeys(EVALUATION_METRICS, "double") | count_types | {"place": "int"}
        )
        return conform_schema(
            read_dataset(self.spark, self.path("comparison")), column_types
        ).select(
            "model_name",
            "place",
            F.lit(class_counts["n_rows"]).cast("bigint").alias("cohort_size"),
            F.lit(class_counts["n_loss"]).cast("bigint").alias("cohort_positives"),
            "test_rows",
            F.lit(stage_metrics["selection"]["top_features"]).alias("features"),
            *EVALUATION_METRICS,
        )

    def path(self, stage: str, *parts: str) -> str:
        """Return the output path of a stage or one of its datasets."""
        return "/".join([self.output_folder, stage, *parts])

    def _marker(self, stage: str) -> str:
        return f"{self.output_folder}/_stages/{stage}.json"

    def _settings(self, stage: str) -> str:
        settings_by_stage = {
            "cohorts": (
                self.input_folder,
                list(self.years),
                dict(self.file_names or {}),
                self.strict,
            ),
            "selection": self.selection,
            "comparison": dict(self.learners),
        }
        return repr((settings_by_stage.get(stage), self.spreadsheet))

    def _figures(self, stage: str) -> dict | None:
        """Return the metrics reported by a completed stage, or ``None`` if it is pending."""
        marker = filesystem.read_json(self.spark, self._marker(stage)) or {}
        is_complete = marker.get("settings") == self._settings(
            stage
        ) and filesystem.exists(self.spark, self.path(stage))
        return marker if is_complete else None

    def _run_stage(self, stage: str) -> Report:
        spark = self.spark
        path = self.path
        output = self.path(stage)
        spreadsheet = self.spreadsheet
        if stage == "cohorts":
            options = self.file_names, self.strict, spreadsheet
            report = build_cohorts(
                spark, self.years, self.input_folder, output, *options
            )
            if len(report["failed_years"]) == len(self.years):
                raise UnusableInputError(
                    f"no year of {self.input_folder} gives a cohort"
                )
            return report
        if stage == "consolidation":
            failed_years = self._figures("cohorts")["failed_years"]
            cohort_paths = {
                year: get_cohort_path(path("cohorts"), year)
                for year in self.years
                if year not in failed_years
            }
            return consolidate_years(spark, cohort_paths, output, spreadsheet)
        if stage == "selection":
            return select_features(
                spark, path("consolidation"), output, self.selection, spreadsheet
            )
        if stage == "balancing":
            features_path = path("selection", TOP_FEATURES)
            split_path = path("selection", SPLIT)
            return balance_training(
                spark,
                features_path,
                output,
                split_path,
                self.selection.seed,
                spreadsheet=spreadsheet,
            )
        return rank_models(
            spark,
            path("balancing", TRAIN),
            path("balancing", TEST),
            output,
            self.learners,
            spreadsheet,
        )
