"""Logistic regression using Newton's method, for models with few terms that also need standard errors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import Features
from cohortline.errors import UnusableInputError
from cohortline.operators.encoding import Encoder
from cohortline.operators.evaluation import class_counters, is_labelled
from cohortline.operators.frames import create_local_frame
from cohortline.operators.profiling import Z_SCORE_95
from cohortline.runtime import cached, collect_summary

MAX_TERMS = 500
MAX_STEPS = 100
# The fit has converged once the predicted gain of a full Newton step is below this fraction of the loss.
MIN_GAIN = 1e-16

_ODDS_SCHEMA = "term_no int, feature string, answer double, odds_ratio double, std_error double, ci_low double, ci_high double"


def _loss_and_derivatives(
    train_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, gradient and Hessian by merging per-partition sums in a shuffle."""
    n_terms = len(coefficients)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_terms + n_terms**2)
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, n_terms)
            labels = batch["label"].to_numpy()
            logits = terms @ coefficients
            softplus = np.logaddexp(0, logits)
            probs = np.exp(logits - softplus)
            hessian = (terms.T * (probs * (1 - probs))) @ terms
            sums += np.concatenate(
                [
                    [np.sum(softplus - labels * logits)],
                    (probs - labels) @ terms,
                    hessian.ravel(),
                ]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    totals = (
        train_df.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    values = totals.sort_by("place").column(1).to_numpy()
    return (
        values[0],
        values[1 : 1 + n_terms],
        values[1 + n_terms :].reshape(n_terms, n_terms),
    )


def fit_logistic(
    df: DataFrame,
    terms: Sequence[Column],
    label: Column,
    penalties: Sequence[float],
    start: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients minimising log loss plus L2 terms ``penalty * coefficient**2 / 2``, and their covariance.

    Each iteration scans the data once; a step that increases the loss is halved. Soft labels in [0, 1] are allowed.
    """
    coefficients = np.array(start, float)
    step = np.zeros(len(terms))
    best_loss = math.inf
    columns = F.array(*terms).cast("array<double>").alias("terms"), label.cast(
        "double"
    ).alias("label")
    with cached(df.select(*columns)) as train_df:
        for _ in range(MAX_STEPS):
            trial = coefficients + step
            loss, gradient, hessian = _loss_and_derivatives(train_df, trial)
            loss, gradient = (
                loss + trial**2 @ penalties / 2,
                gradient + trial * penalties,
            )
            if loss > best_loss * (1 + 1e-12):
                step /= 2
                continue
            covariance = np.linalg.pinv(
                hessian + np.diag(penalties), rcond=1e-14, hermitian=True
            )
            coefficients, step, best_loss = trial, -covariance @ gradient, loss
            if abs(gradient @ step) <= MIN_GAIN * loss:
                return coefficients + step, covariance
    raise UnusableInputError(
        f"the logistic fit did not settle within {MAX_STEPS} steps"
    )


def adjusted_odds_ratios(
    df: DataFrame, features: Features, penalty: float = 1.0
) -> DataFrame:
    """Return each term's adjusted odds ratio for class 1 and its 95% CI, or no rows if either class is missing.

    Continuous ratios are per standard deviation. A categorical feature's reference level is its mode (the smallest
    on ties). The L2 ``penalty`` excludes the intercept and keeps estimates finite for levels seen in only one class.
    """
    spark = df.sparkSession
    df = df.filter(is_labelled())
    n_positive, n_negative = df.agg(*class_counters()).first()
    if not n_positive or not n_negative:
        return create_local_frame(spark, [], _ODDS_SCHEMA)
    encoder = Encoder.fit(df, Features(features.continuous))
    terms = {(name, None): encoder.standardised(name) for name in features.continuous}
    terms["intercept", None] = F.lit(1.0)
    if features.categorical:
        levels = (
            df.unpivot([], list(features.categorical), "feature", "answer")
            .groupBy("feature", "answer")
            .count()
        )
        levels = sorted(
            collect_summary(levels, "values of categorical features", MAX_TERMS),
            key=lambda r: (-r[2], r[1]),
        )
        for name in features.categorical:
            _, *dummy_levels = [row.answer for row in levels if row.feature == name]
            terms |= {
                (name, float(level)): (F.col(name) == level).cast("double")
                for level in dummy_levels
            }

    names = sorted(terms)
    is_intercept = np.array([name == "intercept" for name, _ in names])
    initial_coefs = is_intercept * math.log(n_positive / n_negative)
    coefs, covariance = fit_logistic(
        df,
        [terms[n] for n in names],
        F.col("target"),
        ~is_intercept * penalty,
        initial_coefs,
    )
    std_errors = np.sqrt(covariance.diagonal())
    ci_low = coefs - Z_SCORE_95 * std_errors
    ci_high = coefs + Z_SCORE_95 * std_errors
    stats = np.column_stack(
        [np.exp(coefs), std_errors, np.exp(ci_low), np.exp(ci_high)]
    )
    return create_local_frame(
        spark, [(i + 1, *name, *stats[i]) for i, name in enumerate(names)], _ODDS_SCHEMA
    )
