"""Evaluate predictions for any number of models at once. Class 1 is the positive class.

The input has a true label ``target``, a prediction ``pred`` and a score ``proba``; ``group_cols`` names
the columns that identify a model, year or feature. Rows are pre-aggregated to counts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.catalog import SEED
from cohortline.functions.arithmetic import constant_array, ratio_or_zero
from cohortline.functions.cells import is_finite
from cohortline.operators.linkage import join_group_summary
from cohortline.operators.ordering import running_totals
from cohortline.runtime import materialize

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
CONFUSION_METRICS = ("accuracy", "balanced_accuracy", "precision_1", "recall_1", "f1_1")
TEST_SIZES = ("test_rows", "test_positives")
EVALUATION_METRICS = (*CONFUSION_COUNTS, *CONFUSION_METRICS, "auc")

AUC_EDGES = 255
BOOTSTRAP_RESAMPLES = 20_000


def is_labelled() -> Column:
    return F.col("target").isin(0, 1)


def has_label_and_prediction() -> Column:
    """Check whether a row has both a true and a predicted class."""
    return is_labelled() & F.col("pred").isin(0, 1)


def is_scored() -> Column:
    """Check whether a row has both a true class and a finite score."""
    return is_labelled() & is_finite("proba")


def class_counters() -> list[Column]:
    """Return aggregate expressions for the ``positives`` and ``negatives`` counts."""
    return [
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    ]


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    cells = zip(CONFUSION_COUNTS, [(1, 1), (0, 1), (1, 0), (0, 0)], strict=True)
    return [
        F.count_if((F.col("target") == label) & (F.col("pred") == pred)).alias(name)
        for name, (label, pred) in cells
    ]


def with_confusion_metrics(counts: DataFrame) -> DataFrame:
    """Add the five metrics derived from confusion counts.

    Balanced accuracy is the mean recall of the classes present. Precision, recall and F1 are 0
    where they are undefined.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    recall_1 = F.try_divide(tp, tp + fn)
    recall_0 = F.try_divide(tn, tn + fp)
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "balanced_accuracy": F.coalesce(
                (recall_1 + recall_0) / 2, recall_1, recall_0
            ),
            "precision_1": ratio_or_zero(tp, tp + fp),
            "recall_1": ratio_or_zero(tp, tp + fn),
            "f1_1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group; ``n_skipped`` counts rows lacking a valid label or prediction."""
    n_skipped = (F.count("*") - F.count_if(has_label_and_prediction())).alias(
        "n_skipped"
    )
    return with_confusion_metrics(
        predictions.groupBy(*group_cols).agg(n_skipped, *confusion_counts())
    )


def score_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group and distinct score."""
    return (
        predictions.filter(is_scored())
        .groupBy(*group_cols, "proba")
        .agg(*class_counters())
    )


def cumulative_score_counts(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return :func:`score_counts` with each class's cumulative count below the score and its group total."""
    return running_totals(
        score_counts(predictions, group_cols),
        group_cols,
        ["proba"],
        ["positives", "negatives"],
    )


def _concordant_pair_share(doubled_concordant: Column) -> Column:
    """Return an aggregate expression for the fraction of positive-negative pairs that are concordant.

    ``doubled_concordant`` is twice the number of negatives ranked below each positive. The products
    overflow 64 bits at a few billion rows. Decimals keep them exact, and therefore independent of
    summation order.
    """
    doubled_pairs = F.sum(
        F.col("positives").cast("decimal(18,0)")
        * doubled_concordant.cast("decimal(19,0)")
    )
    return F.try_divide(
        doubled_pairs.cast("double"), 2.0 * F.sum("positives") * F.sum("negatives")
    )


def roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half; null if either class is absent."""
    return (
        cumulative_score_counts(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.count("*").alias("n_scores"),
            _concordant_pair_share(
                2 * F.col("negatives_before") + F.col("negatives")
            ).alias("auc"),
        )
    )


def _with_bucket(
    df: DataFrame, value: Column, edges: Column, n_edges: int
) -> DataFrame:
    """Add ``bucket``, the number of the row's sorted ``edges`` below ``value``, using an unrolled binary search."""
    bucket = F.col("bucket")
    df = df.withColumn("bucket", F.lit(0))
    for bit in reversed(range(n_edges.bit_length())):
        candidate = bucket + (1 << bit)
        df = df.withColumn(
            "bucket",
            F.when(F.get(edges, candidate - 1) < value, candidate).otherwise(bucket),
        )
    return df


def bounded_roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate AUC per group with guaranteed bounds less than 0.005 apart, without ranking the rows.

    Scores are binned at approximate quantiles of the positives, with a separate bin for each edge
    value. Only pairs within the same bin between edges have an unknown order, and each such bin
    holds at most about 1/256 of the positives.
    """
    scored = predictions.filter(is_scored()).select(*group_cols, "target", "proba")
    fractions = constant_array(
        (step / (AUC_EDGES + 1) for step in range(1, AUC_EDGES + 1)), "double"
    )
    quantiles = F.percentile_approx(
        F.when(F.col("target") == 1, F.col("proba")), fractions, 10 * AUC_EDGES
    )
    with_edges = join_group_summary(
        scored, scored.groupBy(*group_cols).agg(quantiles.alias("edges")), group_cols
    )
    on_edge = (
        F.get("edges", F.col("bucket")).eqNullSafe(F.col("proba")).alias("on_edge")
    )
    bins = _with_bucket(with_edges, F.col("proba"), F.col("edges"), AUC_EDGES).groupBy(
        *group_cols, "bucket", on_edge
    )

    negatives = F.col("negatives")
    cumulative_negatives = F.sum(negatives).over(
        Window.partitionBy(*group_cols).orderBy("bucket", "on_edge")
    )
    doubled_concordant = F.col("doubled_wins")
    error_bound = F.when(F.col("on_edge"), 0).otherwise(negatives)
    return (
        bins.agg(*class_counters())
        .withColumn("doubled_wins", 2 * cumulative_negatives - negatives)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            _concordant_pair_share(doubled_concordant).alias("auc"),
            _concordant_pair_share(doubled_concordant - error_bound).alias("auc_low"),
            _concordant_pair_share(doubled_concordant + error_bound).alias("auc_high"),
        )
    )


def threshold_curve(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points per distinct score; ``best`` flags the highest threshold with max F1."""
    positives, negatives, tp, fp = map(
        F.col, ("positives_total", "negatives_total", "tp", "fp")
    )
    curve = materialize(
        cumulative_score_counts(predictions, group_cols)
        .withColumns(
            {
                "tp": positives - F.col("positives_before"),
                "fp": negatives - F.col("negatives_before"),
            }
        )
        .select(
            *group_cols,
            F.col("proba").alias("threshold"),
            tp,
            fp,
            ratio_or_zero(tp, positives).alias("recall_1"),
            ratio_or_zero(fp, negatives).alias("false_positive_rate"),
            ratio_or_zero(tp, tp + fp).alias("precision_1"),
            ratio_or_zero(2 * tp, tp + fp + positives).alias("f1_1"),
        )
    )
    best_thresholds = curve.groupBy(*group_cols).agg(
        F.max(F.struct("f1_1", "threshold"))["threshold"].alias("peak")
    )
    return (
        join_group_summary(curve, best_thresholds, group_cols)
        .withColumn("best", F.col("threshold") == F.col("peak"))
        .drop("peak")
    )


def evaluate_predictions(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, their five metrics and the exact ``auc`` per group, skipping incomplete rows."""
    valid_df = predictions.filter(has_label_and_prediction() & is_scored())
    auc_df = roc_auc(valid_df, group_cols).select(*group_cols, "auc")
    return (
        confusion_metrics(valid_df, group_cols)
        .drop("n_skipped")
        .join(auc_df, list(group_cols))
    )


def with_rank(
    results: DataFrame, score_col: str, name_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based rank ``place`` by descending score, then name. Expects one row per model or feature."""
    return results.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(*within).orderBy(F.desc(score_col), name_col)
        ),
    )


def with_test_sizes(counts: DataFrame) -> DataFrame:
    """Add ``test_rows`` and ``test_positives`` to confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    return counts.withColumns(
        {"test_rows": tp + fp + fn + tn, "test_positives": tp + fn}
    )


def f1_intervals(
    predictions: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute F1 with a 95% bootstrap confidence interval per group.

    F1 depends only on the four confusion counts, which are multinomial when rows are resampled with
    replacement. Aggregating once and resampling the counts is therefore equivalent to resampling rows.
    """

    @F.arrow_udf("array<double>")
    def bootstrap_interval(confusion_matrices: pa.Array) -> pa.Array:
        bounds = []
        for counts in confusion_matrices.to_pylist():
            rng = np.random.default_rng([seed, *counts])
            tp, fp, fn, _ = rng.multinomial(
                sum(counts), np.divide(counts, sum(counts)), n_resamples
            ).T
            bounds.append(
                np.quantile(2 * tp / np.maximum(2 * tp + fp + fn, 1), [0.025, 0.975])
            )
        return pa.array(bounds, pa.list_(pa.float64()))

    counts = (
        predictions.filter(has_label_and_prediction())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), *confusion_counts())
    )
    intervals = with_confusion_metrics(counts).withColumn(
        "ends", bootstrap_interval(F.array(*CONFUSION_COUNTS))
    )
    return intervals.select(
        *group_cols,
        "n_rows",
        "f1_1",
        F.col("ends")[0].alias("f1_low"),
        F.col("ends")[1].alias("f1_high"),
    )
