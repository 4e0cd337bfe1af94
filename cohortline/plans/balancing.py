"""Minority class queries: nearest neighbours, synthetic rows and the balanced training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import MODEL_FEATURES
from cohortline.jobs.balancing import balance_training, read_balanced
from cohortline.operators.diagnostics import compare_distributions
from cohortline.operators.neighbours import (
    APPROXIMATE_REACH,
    nearest_others,
    neighbour_pairs,
)
from cohortline.operators.oversampling import (
    MinorityClass,
    balance_summary,
    category_votes,
    synthetic_rows,
)
from cohortline.plans.features import training_and_holdout
from cohortline.runtime import create_scratch_dir
from cohortline.sources.tables import get_table_path


def _load_minority_class(spark: SparkSession, data_dir: str) -> MinorityClass:
    train_df, _ = training_and_holdout(spark, data_dir)
    return MinorityClass.of(train_df, MODEL_FEATURES)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority training row within its class."""
    minority = _load_minority_class(spark, data_dir)
    return neighbour_pairs(nearest_others(minority.rows, minority.metric))


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority row within its class by searching fewer cells."""
    minority = _load_minority_class(spark, data_dir)
    return neighbour_pairs(
        nearest_others(minority.rows, minority.metric, reach=APPROXIMATE_REACH)
    )


def neighbour_category_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical modes of each minority row's neighbours, as assigned to its synthetic rows."""
    return category_votes(_load_minority_class(spark, data_dir))


def synthetic_minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic minority rows that balance the classes in the training years."""
    return synthetic_rows(_load_minority_class(spark, data_dir))


def synthetic_fidelity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution between the synthetic and real minority rows."""
    minority = _load_minority_class(spark, data_dir)
    return compare_distributions(
        {"real": minority.rows, "synthetic": synthetic_rows(minority)},
        MODEL_FEATURES.names,
    )


def balance_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balancing job and read back the oversampled training set and the unchanged test set."""
    output_dir = create_scratch_dir(spark, "balanced")
    balance_training(spark, get_table_path(data_dir, "feature_rows"), output_dir)
    return read_balanced(spark, output_dir).select(
        "row_id",
        "subset",
        "synthetic",
        "base_id",
        "neighbour_id",
        *MODEL_FEATURES.names,
        "target",
    )


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class sizes before and after oversampling, counted from the written training and test sets."""
    return balance_summary(balance_training_job(spark, data_dir))
