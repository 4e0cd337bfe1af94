"""Identify features that predict a loss better than noise, rank them, and write the top-N dataset."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import (
    BODY_MEASURES,
    CANDIDATE_FEATURES,
    RAW_CANDIDATE_FEATURES,
    SEED,
)
from cohortline.errors import MissingInputError
from cohortline.jobs.preparation import (
    read_labelled,
    report_body_mass_index,
    store_split,
)
from cohortline.models import selection
from cohortline.models.trees import Forest
from cohortline.models.verdicts import CONFIRMED
from cohortline.operators.columns import missing_columns
from cohortline.operators.frames import union_by_name
from cohortline.operators.imputation import (
    candidate_table,
    impute_nulls,
    learn_fill_values,
)
from cohortline.operators.profiling import missing_profile
from cohortline.operators.splitting import train_and_test
from cohortline.report import Report
from cohortline.runtime import materialize, releases_intermediates, run_concurrently
from cohortline.sources.datasets import store
from cohortline.sources.outputs import require_replaceable
from cohortline.sources.spreadsheets import write_result

TOP_N = 10

# Dataset names under the job's output folder.
SPLIT = "split"
EVIDENCE = "evidence"
RANKING = "ranking"
TOP_FEATURES = "top_features"
CONFIRMED_FEATURES = "confirmed_features"


@dataclass(frozen=True)
class SelectionSettings:
    """Feature selection settings. With ``fill_from_train``, imputation medians use only the training set."""

    top_n: int = TOP_N
    shadow_test: selection.ShadowTest = selection.ShadowTest()
    importance_forest: Forest = selection.IMPORTANCE_FOREST
    validation_forest: Forest = selection.VALIDATION_FOREST
    fill_from_train: bool = False
    seed: int = SEED


@dataclass(frozen=True)
class PreparedCohort:
    """Labelled rows with imputed ``features`` and their train/test assignment in ``subset``."""

    rows: DataFrame
    features: list[str]

    @classmethod
    def of(
        cls,
        cohort_df: DataFrame,
        output_folder: str,
        report: Report,
        settings: SelectionSettings,
    ) -> PreparedCohort:
        """Derive the available candidate features, write the split to ``output_folder`` and impute nulls."""
        if missing := missing_columns(
            cohort_df, RAW_CANDIDATE_FEATURES + BODY_MEASURES
        ):
            report.warn(f"going on without the missing columns {', '.join(missing)}")
        candidates_df = candidate_table(cohort_df)
        features = [
            name for name in CANDIDATE_FEATURES if name in candidates_df.columns
        ]
        if not features:
            raise MissingInputError("the cohort has none of the candidate columns")
        columns = [
            name
            for name in ("row_id", *features, "imc_status", "target")
            if name in candidates_df.columns
        ]
        candidates_df = materialize(candidates_df.select(columns))
        if "imc_status" in columns:
            report_body_mass_index(report, candidates_df)
        report.add("nulls", missing_profile(candidates_df, [*features, "target"]))

        split_df = store_split(
            candidates_df, f"{output_folder}/{SPLIT}", report, settings.seed
        )
        fill_values = learn_fill_values(
            train_and_test(split_df)[0] if settings.fill_from_train else candidates_df,
            features,
        )
        return cls(
            impute_nulls(split_df, fill_values).select(
                "row_id", *features, "target", "subset"
            ),
            features,
        )

    def rank(self, forest: Forest) -> DataFrame:
        """Rank the features by importance on the training set."""
        return selection.rank_by_importance(
            train_and_test(self.rows)[0], self.features, forest
        )

    def test_and_validate(
        self, settings: SelectionSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Return the shadow test evidence and holdout metrics for the ``all`` and ``confirmed`` feature sets."""
        train_df, test_df = train_and_test(self.rows)

        def validate(name: str, features: list[str]) -> list[DataFrame]:
            if not features:
                return []
            return [
                selection.validate_features(
                    train_df, test_df, name, features, settings.validation_forest
                )
            ]

        def run_shadow_test_and_validate() -> tuple[DataFrame, list[DataFrame]]:
            evidence_df = settings.shadow_test.run(train_df, self.features)
            return evidence_df, validate(
                "confirmed", selection.confirmed_features(evidence_df)
            )

        baseline_metrics, (evidence_df, confirmed_metrics) = run_concurrently(
            train_df.sparkSession,
            lambda: validate("all", self.features),
            run_shadow_test_and_validate,
        )
        return evidence_df, union_by_name(baseline_metrics + confirmed_metrics)

    def store_reduced(
        self, features: list[str], path: str, report: Report, spreadsheet: bool = False
    ) -> DataFrame:
        """Write all training and test rows with only the row ID, the given features and the label."""
        reduced_df = write_result(
            self.rows.select("row_id", *features, "target"), path, spreadsheet
        )
        summary = {
            "n_rows": reduced_df.count(),
            "n_columns": len(reduced_df.columns),
            "features": features,
        }
        report.add(f"{posixpath.basename(path)}_table", summary)
        return reduced_df


@releases_intermediates
def reduce_to_confirmed(
    spark: SparkSession,
    cohort_path: str,
    output_folder: str,
    settings: SelectionSettings = SelectionSettings(),
) -> tuple[DataFrame, Report]:
    """Write only the ``split`` and ``confirmed_features`` outputs of :func:`select_features`, skipping validation."""
    report = Report("confirmed_features")
    cohort_df = read_labelled(spark, cohort_path)
    for name in (SPLIT, CONFIRMED_FEATURES):
        require_replaceable(spark, f"{output_folder}/{name}", cohort_path)
    prepared = PreparedCohort.of(cohort_df, output_folder, report, settings)
    importances_df, evidence_df = run_concurrently(
        spark,
        lambda: prepared.rank(settings.importance_forest),
        lambda: settings.shadow_test.run(
            train_and_test(prepared.rows)[0], prepared.features
        ),
    )
    ranked_features, _ = selection.top_features(importances_df, len(prepared.features))
    confirmed_features = sorted(
        selection.confirmed_features(evidence_df), key=ranked_features.index
    )
    reduced_df = prepared.store_reduced(
        confirmed_features, f"{output_folder}/{CONFIRMED_FEATURES}", report
    )
    return reduced_df, report.save(spark, output_folder)


@releases_intermediates
def select_features(
    spark: SparkSession,
    cohort_path: str,
    output_folder: str,
    settings: SelectionSettings = SelectionSettings(),
    spreadsheet: bool = False,
) -> Report:
    """Run feature selection on a consolidated cohort.

    Writes the ``split``, the shadow test's ``evidence``, the ``ranking``, and two projections of all
    prepared rows: ``top_features`` and ``confirmed_features``. With ``spreadsheet``, the
    last three are written as CSV instead of Parquet.
    """
    report = Report("feature_selection")
    cohort_df = read_labelled(spark, cohort_path)
    for name in (SPLIT, EVIDENCE, RANKING, TOP_FEATURES, CONFIRMED_FEATURES):
        require_replaceable(spark, f"{output_folder}/{name}", cohort_path)
    prepared = PreparedCohort.of(cohort_df, output_folder, report, settings)
    importances_df, (evidence_df, validation_df) = run_concurrently(
        spark,
        lambda: prepared.rank(settings.importance_forest),
        lambda: prepared.test_and_validate(settings),
    )
    verdicts_df = selection.final_verdicts(
        store(evidence_df, f"{output_folder}/{EVIDENCE}"), prepared.features
    )
    ranking_df = importances_df.join(verdicts_df, "feature").withColumn(
        "selected", F.col("verdict") == CONFIRMED
    )
    ranking_df = ranking_df.select(
        "feature",
        "place",
        "selected",
        "ranking",
        "importance",
        "cumulative_pct",
        "train_rows",
    )
    ranking_df = write_result(
        ranking_df.coalesce(1).sortWithinPartitions("place"),
        f"{output_folder}/{RANKING}",
        spreadsheet,
    )
    top_features, cumulative_pct = selection.top_features(ranking_df, settings.top_n)
    ranked_rows = sorted(ranking_df.collect(), key=lambda row: row.place)
    confirmed_features = [row.feature for row in ranked_rows if row.selected]
    run_concurrently(
        spark,
        lambda: prepared.store_reduced(
            top_features, f"{output_folder}/{TOP_FEATURES}", report, spreadsheet
        ),
        lambda: prepared.store_reduced(
            confirmed_features,
            f"{output_folder}/{CONFIRMED_FEATURES}",
            report,
            spreadsheet,
        ),
        lambda: report.add("validation", validation_df),
    )
    report.add("confirmed", confirmed_features)
    report.add("unconfirmed", [row.feature for row in ranked_rows if not row.selected])
    report.add("top_features", top_features)
    report.add("cumulative_pct", cumulative_pct)
    return report.save(spark, output_folder)
