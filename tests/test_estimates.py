"""Tests comparing approximate and fitted results with exact values computed from the full dataset."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortline.functions.draws import random_fraction
from cohortline.operators import evaluation
from cohortline.operators.calibration import fit_sigmoids
from cohortline.operators.frames import create_local_frame, union_by_name
from cohortline.plans import predictions
from cohortline.plans.predictions_sql import ROC_AUC_SQL
from tests.comparison import run_sql


def test_computes_metrics_from_confusion_counts(spark):
    rows = [(375, 2960, 416, 5084), (0, 0, 0, 9), (0, 0, 0, 0)]
    counts_df = create_local_frame(spark, rows, "tp long, fp long, fn long, tn long")
    imbalanced, no_positives, empty = (
        row[4:] for row in evaluation.with_confusion_metrics(counts_df).collect()
    )
    assert imbalanced == pytest.approx(
        (0.617883, 0.553054, 0.112444, 0.474083, 0.181774), abs=1e-6
    )
    assert no_positives == (1.0, 1.0, 0.0, 0.0, 0.0) and empty == (
        None,
        None,
        0.0,
        0.0,
        0.0,
    )


def test_auc_bounds_hold_for_edge_case_models(spark, odd_dir):
    exact = {
        name: (n_pos, n_neg, auc)
        for name, n_pos, n_neg, _, auc in run_sql(ROC_AUC_SQL, odd_dir)[1]
    }
    for name, n_pos, n_neg, auc, low, high in predictions.approx_roc_auc(
        spark, odd_dir
    ).collect():
        assert (n_pos, n_neg, auc) == pytest.approx(
            exact.pop(name)
        ) and low == auc == high
    assert not exact


def test_auc_bounds_stay_tight_for_skewed_and_tied_scores(spark):
    target = (random_fraction(F.col("id"), 1, "target") < 0.1).cast("int")
    score = random_fraction(F.col("id"), 1, "score") + 0.3 * target
    distributions = {
        "even": score,
        "crowded": F.pow(score, 60),
        "half tied": F.greatest(score, F.lit(0.6)),
    }
    scores_df = union_by_name(
        spark.range(100_000).select(
            F.lit(name).alias("model"), target.alias("target"), proba.alias("proba")
        )
        for name, proba in distributions.items()
    )
    exact = dict(
        evaluation.roc_auc(scores_df, ["model"]).select("model", "auc").collect()
    )
    assert exact["even"] == exact["crowded"]
    for row in evaluation.bounded_roc_auc(scores_df, ["model"]).collect():
        assert row.auc_low <= exact[row.model] <= row.auc_high < row.auc_low + 0.005
        assert row.auc_low < row.auc < row.auc_high


def test_calibration_minimizes_log_loss(spark, odd_dir):
    separable_df = spark.range(2000).selectExpr(
        "'separable' AS model_name", "int(id >= 1990) AS target", "id / 1e6 AS proba"
    )
    scores_df = union_by_name(
        [spark.read.parquet(f"{odd_dir}/holdout_scores.parquet"), separable_df]
    )
    valid_pdf = scores_df.where(evaluation.is_scored()).toPandas()
    fits = fit_sigmoids(scores_df, ["model_name"]).collect()
    assert sorted(fit.model_name for fit in fits) == sorted(set(valid_pdf.model_name))
    for fit in fits:
        pdf = valid_pdf[valid_pdf.model_name == fit.model_name]
        n_pos = (pdf.target == 1).sum()
        n_neg = (pdf.target == 0).sum()
        soft_labels = np.where(
            pdf.target == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)
        )
        logit = fit.slope * pdf.proba + fit.intercept
        residual = np.exp(-np.logaddexp(0, -logit)) - soft_labels
        assert (fit.n_positive, fit.n_negative) == (n_pos, n_neg) and abs(
            residual.mean()
        ) < 1e-9
        assert fit.log_loss == pytest.approx(
            (np.logaddexp(0, logit) - soft_labels * logit).mean(), abs=1e-10
        )
        if pdf.proba.nunique() == 1:
            assert fit.slope == 0
        else:
            assert (
                abs(
                    (residual * (pdf.proba - pdf.proba.mean()) / pdf.proba.std()).mean()
                )
                < 1e-9
            )


def test_f1_intervals_match_row_level_bootstrap(spark, medium_dir):
    scores_pdf = pd.read_parquet(f"{medium_dir}/holdout_scores.parquet").query(
        "target in (0, 1) and pred in (0, 1)"
    )
    intervals = predictions.bootstrap_f1_intervals(spark, medium_dir).collect()
    assert len(intervals) == scores_pdf.model_name.nunique()
    for row in intervals:
        pairs = scores_pdf.loc[
            scores_pdf.model_name == row.model_name, ["target", "pred"]
        ].to_numpy(dtype="int8")
        resamples = pairs[
            np.random.default_rng(0).integers(len(pairs), size=(3000, len(pairs)))
        ]
        low, high = np.quantile(
            2 * resamples.min(axis=2).sum(axis=1) / resamples.sum(axis=(1, 2)),
            [0.025, 0.975],
        )
        assert (row.n_rows, row.f1_low, row.f1_high) == pytest.approx(
            (len(pairs), low, high), abs=(high - low) / 15
        )
