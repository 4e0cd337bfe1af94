"""Diagnostics for the study's train/test split, oversampling and score calibration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import WOMAN_KEY
from cohortline.functions.arithmetic import total
from cohortline.operators.evaluation import is_labelled
from cohortline.operators.frames import sum_counters_by_key
from cohortline.operators.ordering import running_totals
from cohortline.operators.splitting import TEST, TRAIN

PROBABILITY_BINS = 10


def compare_distributions(
    samples: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Compute the per-feature count and mean of two named samples and the exact ``ks_distance`` between them.

    The Kolmogorov-Smirnov distance is the maximum difference between the samples' empirical CDFs:
    0 for identical distributions, 1 for non-overlapping ranges, and null if either sample is empty.
    """
    unpivoted = {
        name: df.unpivot([], list(features), "feature", "value").dropna()
        for name, df in samples.items()
    }
    counts = sum_counters_by_key(
        ["feature", "value"], *[(df, {name: 1}) for name, df in unpivoted.items()]
    )
    first_cdf, second_cdf = (
        F.try_divide(f"{name}_before", f"{name}_total") for name in samples
    )
    return (
        running_totals(counts, ["feature"], ["value"], list(samples))
        .groupBy("feature")
        .agg(
            *[F.sum(name).alias(f"n_{name}") for name in samples],
            *[
                F.try_divide(F.sum(F.col(name) * F.col("value")), F.sum(name)).alias(
                    f"mean_{name}"
                )
                for name in samples
            ],
            F.max(F.abs(first_cdf - second_cdf)).alias("ks_distance"),
        )
    )


def split_overlap(split_df: DataFrame) -> DataFrame:
    """Measure data leakage per year by counting the women in both train and test sets and their test rows."""
    subset_counters = {name: F.col("subset") == name for name in (TRAIN, TEST)}
    n_train = F.col(TRAIN)
    n_test = F.col(TEST)
    has_caseid = F.col("caseid").isNotNull()
    in_both_subsets = has_caseid & (n_train > 0) & (n_test > 0)
    overlap = (
        sum_counters_by_key(WOMAN_KEY, (split_df, subset_counters))
        .groupBy("anio")
        .agg(
            F.count_if(has_caseid).alias("n_women"),
            F.count_if(has_caseid & (n_train + n_test > 1)).alias("repeated_women"),
            F.count_if(in_both_subsets).alias("women_on_both_sides"),
            total(n_test).alias("test_rows"),
            total(F.when(in_both_subsets, n_test)).alias("seen_test_rows"),
        )
    )
    return overlap.withColumn("seen_share", F.try_divide("seen_test_rows", "test_rows"))


def reliability_curve(
    predictions: DataFrame, group_cols: Sequence[str], n_bins: int = PROBABILITY_BINS
) -> DataFrame:
    """Compute predicted and observed loss rates per group and equal-width probability bin (``band``, 1-based).

    A model fitted on balanced classes overestimates risk; ``excess`` measures by how much. Scores
    outside [0, 1] are not valid probabilities and are excluded.
    """
    bin_index = F.least(F.floor(F.col("proba") * n_bins) + 1, F.lit(n_bins)).cast("int")
    return (
        predictions.filter(is_labelled() & F.col("proba").between(0, 1))
        .groupBy(*group_cols, bin_index.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("proba").alias("mean_proba"),
            F.avg("target").alias("loss_rate"),
        )
        .withColumn("excess", F.col("mean_proba") - F.col("loss_rate"))
    )
