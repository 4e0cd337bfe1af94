"""Train the study's classifiers on the stored training set and rank them on the stored test set."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cohortline.errors import UnusableInputError
from cohortline.jobs.balancing import read_model_input
from cohortline.models.experiments import STUDY_LEARNERS, compare_models
from cohortline.models.training import ClassCounts, Learner
from cohortline.operators.columns import require_columns
from cohortline.operators.evaluation import is_labelled
from cohortline.report import Report, add_class_percentages
from cohortline.runtime import releases_intermediates
from cohortline.sources.outputs import require_replaceable
from cohortline.sources.spreadsheets import write_result


@releases_intermediates
def rank_models(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    learners: Mapping[str, Learner] = STUDY_LEARNERS,
    spreadsheet: bool = False,
) -> Report:
    """Write one row of test metrics per model, ranked by F1, and report the best model."""
    report = Report("model_comparison")
    train_df, features = read_model_input(spark, train_path, report)
    test_df, _ = read_model_input(spark, test_path, report)
    require_columns(test_df, features.names, test_path)
    require_replaceable(spark, output, train_path, test_path)

    train_counts = ClassCounts.of(train_df)
    test_counts = ClassCounts.of(test_df)
    for name, counts in (
        ("train_classes", train_counts),
        ("test_classes", test_counts),
    ):
        report.add(
            name,
            add_class_percentages([counts.n_rows, counts.negatives, counts.positives]),
        )
    if not train_counts.has_both:
        raise UnusableInputError(f"the training set at {train_path} lacks a class")
    if not test_counts.n_rows:
        raise UnusableInputError(f"the test set at {test_path} has no labelled rows")

    results_df = compare_models(
        train_df.filter(is_labelled()), test_df, features, learners
    )
    results_df = write_result(
        results_df.coalesce(1).sortWithinPartitions("place"), output, spreadsheet
    )
    report.add("models", results_df.orderBy("place"))
    report.add(
        "best",
        {name: report["models"][0][name] for name in ("model_name", "f1_1", "auc")},
    )
    return report.save(spark, output)
