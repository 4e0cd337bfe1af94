"""Platt scaling: fit a sigmoid that maps scores to calibrated probabilities (Platt, 1999).

All groups are fitted together by Newton's method. Each iteration is one aggregation over the distinct
scores, and the parameters stay in a DataFrame, so the fit scales to any number of groups.

In that state DataFrame, the logit is ``a * x + b`` for the score ``x`` scaled to [-1, 1], ``loss`` is the
mean log loss at those parameters, and ``da`` and ``db`` are the next trial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.errors import UnusableInputError
from cohortline.operators.evaluation import score_counts
from cohortline.operators.linkage import join_group_summary
from cohortline.runtime import materialize, materialize_with_count, observe_metrics

MAX_STEPS = 100

# A fit has converged once the predicted decrease in mean log loss from a full step is below this tolerance.
MIN_GAIN = 1e-13
ROUNDING_MARGIN = 1e-13

_CONSTANTS = ("n_positive", "n_negative", "centre", "radius")


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _smoothed_label_share(positives_col: str, negatives_col: str) -> str:
    """Build SQL for the sum of smoothed labels over the given class counts, divided by the group's row count."""
    label_sum = f"{positives_col} * ((n_positive + 1) / (n_positive + 2)) + {negatives_col} / (n_negative + 2)"
    return f"({label_sum}) / (n_positive + n_negative)"


def _init_trials(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Initialise each group's state with its constants and a zero-slope sigmoid at its base rate."""
    group_stats = counts.groupBy(*group_cols).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.expr("max(proba) / 2 + min(proba) / 2 AS centre"),
        F.expr("max(proba) / 2 - min(proba) / 2 AS radius"),
    )
    base_rate = _smoothed_label_share("n_positive", "n_negative")
    initial_params = ("0d AS a", f"ln({base_rate}) - ln(1 - {base_rate}) AS b")
    return group_stats.selectExpr(
        "*",
        *initial_params,
        "0d AS da",
        "0d AS db",
        "double('infinity') AS loss",
        "false AS done",
    )


def _evaluate(scores: DataFrame, trial_columns: Sequence[str]) -> DataFrame:
    """Compute the loss, gradient and Hessian after each trial step, from scores joined to their group's state."""
    terms = {
        "trial_loss": "weight * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - soft * logit",
        "ga": "residual * x",
        "gb": "residual",
        "haa": "curvature * x * x",
        "hab": "curvature * x",
        "hbb": "curvature",
    }
    per_score = scores.selectExpr(
        *trial_columns,
        "(positives + negatives) / (n_positive + n_negative) AS weight",
        f"{_smoothed_label_share('positives', 'negatives')} AS soft",
        "coalesce(try_divide(proba - centre, radius), 0) AS x",
        "(a + da) * x + (b + db) AS logit",
        "weight / (1 + exp(-logit)) - soft AS residual",
        "weight / (1 + exp(-logit)) / (1 + exp(logit)) AS curvature",
    )
    return per_score.groupBy(*trial_columns).agg(
        *[F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    )


def _update_trials(evaluated: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Accept each step that did not increase the loss and compute the next Newton step; halve rejected steps."""
    newton_steps = evaluated.selectExpr(
        "*",
        f"trial_loss <= loss + {ROUNDING_MARGIN} AS accepted",
        "coalesce(try_divide(hab * gb - hbb * ga, haa * hbb - hab * hab), 0) AS newton_a",
        "coalesce(try_divide(-gb - hab * newton_a, hbb), 0) AS newton_b",
    )
    return newton_steps.selectExpr(
        *group_cols,
        *_CONSTANTS,
        "if(accepted, a + da, a) AS a",
        "if(accepted, b + db, b) AS b",
        "if(accepted, newton_a, da / 2) AS da",
        "if(accepted, newton_b, db / 2) AS db",
        "if(accepted, trial_loss, loss) AS loss",
        f"accepted AND abs(ga * newton_a + gb * newton_b) < {MIN_GAIN} AS done",
    )


def fit_sigmoids(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` on ``proba`` that minimise each group's mean ``log_loss``.

    Labels are smoothed to (P+1)/(P+2) and 1/(N+2), which keeps the optimum finite even when the
    scores perfectly separate the classes. A group with a single distinct score gets a slope of 0.
    """
    counts = materialize(
        score_counts(predictions.dropna(subset=list(group_cols)), group_cols)
    )
    trials, n_groups = materialize_with_count(_init_trials(counts, group_cols))
    for _ in range(MAX_STEPS):
        evaluated = _evaluate(
            join_group_summary(counts, trials, group_cols, n_groups), trials.columns
        )
        trials, observation = observe_metrics(
            _update_trials(evaluated, group_cols), {"done": F.count_if("done")}
        )
        trials = materialize(trials)
        if observation.get["done"] == n_groups:
            coefficients = (
                "coalesce(try_divide(a + da, radius), 0) AS slope",
                "b + db - slope * centre AS intercept",
            )
            return trials.selectExpr(
                *group_cols,
                "n_positive",
                "n_negative",
                *coefficients,
                "loss AS log_loss",
            )
    raise UnusableInputError(f"the calibration did not settle within {MAX_STEPS} steps")
