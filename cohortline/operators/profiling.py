"""Descriptive statistics for a labelled dataset. Each function profiles all its columns in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.arithmetic import deviation, percent, total
from cohortline.operators.frames import (
    explode_records,
    create_local_frame,
    union_by_name,
)
from cohortline.operators.linkage import join_group_summary
from cohortline.operators.ordering import median, cumulative_value_counts
from cohortline.runtime import materialize

LEAK_THRESHOLD = 0.9

# Critical z-value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96

# The rank error of an approximate quantile is at most the number of values divided by this.
QUANTILE_ACCURACY = 2_500


def class_distribution(df: DataFrame) -> DataFrame:
    """Return class counts and percentages per year and for ``all`` years. Denominators include unlabelled rows."""
    target = F.col("target")
    counts = {
        "n_rows": F.count("*"),
        "n_no_loss": F.count_if(target == 0),
        "n_loss": F.count_if(target == 1),
    }
    yearly_df = df.groupBy("anio").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    overall_df = yearly_df.agg(
        F.lit("all").alias("survey_year"), *[total(name).alias(name) for name in counts]
    )
    counts_df = union_by_name(
        [
            yearly_df.select(
                F.col("anio").cast("string").alias("survey_year"), *counts
            ),
            overall_df,
        ]
    )
    return counts_df.withColumns(
        {
            "n_unlabelled": F.col("n_rows") - F.col("n_no_loss") - F.col("n_loss"),
            "pct_no_loss": percent(F.col("n_no_loss"), F.col("n_rows")),
            "pct_loss": percent(F.col("n_loss"), F.col("n_rows")),
        }
    )


def class_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count and percentage of each class within each group."""
    counts_df = df.groupBy(*group_cols, "target").agg(F.count("*").alias("n_rows"))
    pct = percent(
        F.col("n_rows"), F.sum("n_rows").over(Window.partitionBy(*group_cols))
    )
    return counts_df.withColumn("pct", F.bround(pct, 2)).orderBy(*group_cols, "target")


def answer_frequencies(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the count, share, frequency rank and loss rate for each value of each categorical variable."""
    counts_df = (
        df.unpivot("target", list(variables), "variable_name", "answer")
        .filter(F.col("answer").isNotNull())
        .groupBy("variable_name", "answer")
        .agg(F.count("*").alias("n_rows"), F.avg("target").alias("loss_rate"))
    )
    variable_window = Window.partitionBy("variable_name")
    return counts_df.select(
        "variable_name",
        "answer",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(variable_window)).alias("share"),
        F.row_number()
        .over(variable_window.orderBy(F.desc("n_rows"), "answer"))
        .alias("place"),
        "loss_rate",
    )


def odds_ratios(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each answer's odds ratio of a loss, using the variable's most frequent answer as the baseline.

    Adding 0.5 to every count (Haldane-Anscombe correction) keeps the ratio and its 95% confidence
    interval finite for rare answers. The baseline has a ratio of 1 and null interval bounds.
    """
    target, answer = F.col("target"), F.col("answer")
    counts_df = materialize(
        df.unpivot("target", list(variables), "variable_name", "answer")
        .filter(target.isin(0, 1) & answer.isNotNull())
        .groupBy("variable_name", "answer")
        .agg(
            F.count_if(target == 1).alias("n_loss"),
            F.count_if(target == 0).alias("n_no_loss"),
        )
    )
    n_loss_adj = F.col("n_loss") + 0.5
    n_no_loss_adj = F.col("n_no_loss") + 0.5
    odds = n_loss_adj / n_no_loss_adj
    variance = 1 / n_loss_adj + 1 / n_no_loss_adj
    answer_stats = F.struct(answer, odds.alias("odds"), variance.alias("variance"))
    baseline = F.min_by(
        answer_stats, F.struct(-(n_loss_adj + n_no_loss_adj), answer)
    ).alias("baseline")
    joined_df = join_group_summary(
        counts_df, counts_df.groupBy("variable_name").agg(baseline), ["variable_name"]
    )

    ratio = odds / F.col("baseline.odds")
    std_error = F.sqrt(variance + F.col("baseline.variance"))
    ci_factor = F.when(
        answer != F.col("baseline.answer"), F.exp(Z_SCORE_95 * std_error)
    )
    return joined_df.select(
        *counts_df.columns,
        F.col("baseline.answer").alias("baseline_answer"),
        ratio.alias("odds_ratio"),
        (ratio / ci_factor).alias("ratio_low"),
        (ratio * ci_factor).alias("ratio_high"),
    )


def missing_profile(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the null count and percentage for each variable that contains nulls."""
    n_rows = F.count("*")
    profile_df = df.select(
        explode_records(
            {
                "variable_name": name,
                "n_missing": n_rows - F.count(name),
                "n_rows": n_rows,
            }
            for name in variables
        )
    )
    missing_df = profile_df.filter(F.col("n_missing") > 0)
    return missing_df.withColumn(
        "pct_missing", percent(F.col("n_missing"), F.col("n_rows"))
    )


def leakage_scan(
    df: DataFrame, variables: Sequence[str], threshold: float = LEAK_THRESHOLD
) -> DataFrame:
    """Cross-tabulate missingness by label and flag leakage where non-null rates differ by at least ``threshold``."""
    per_class_df = df.groupBy("target").agg(
        explode_records(
            {"variable_name": name, "answered": F.count(name), "size": F.count("*")}
            for name in variables
        )
    )
    status_counts = {
        "answered": F.col("answered"),
        "unanswered": F.col("size") - F.col("answered"),
    }
    # Include every variable in the result even if the input is empty.
    variables_df = create_local_frame(
        df.sparkSession, [(name,) for name in variables], "variable_name string"
    )
    by_variable = union_by_name([per_class_df, variables_df]).groupBy("variable_name")
    crosstab_df = by_variable.agg(
        *[
            total(F.when(F.col("target") == label, count)).alias(
                f"{status}_{class_name}"
            )
            for status, count in status_counts.items()
            for class_name, label in (("loss", 1), ("no_loss", 0))
        ]
    )
    answer_rate_loss, answer_rate_no_loss = (
        F.try_divide(
            f"answered_{class_name}",
            F.col(f"answered_{class_name}") + F.col(f"unanswered_{class_name}"),
        )
        for class_name in ("loss", "no_loss")
    )
    gaps_df = crosstab_df.withColumn(
        "answer_gap", F.abs(answer_rate_loss - answer_rate_no_loss)
    )
    return gaps_df.withColumn(
        "leaks", (F.col("answer_gap") >= threshold).eqNullSafe(True)
    )


def summary_by_class(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count, mean, population standard deviation, min, exact median and max per feature and class."""
    group_cols = ["feature", "target"]
    moments_df = df.groupBy("target").agg(
        explode_records(
            {
                "feature": name,
                "n_rows": F.count("*"),
                "mean_value": F.avg(name),
                "std_value": deviation(name),
            }
            for name in features
        )
    )
    cumulative_df = cumulative_value_counts(
        df.unpivot("target", list(features), "feature", "value"), group_cols
    )
    order_stats_df = cumulative_df.groupBy(group_cols).agg(
        F.min("value").alias("min_value"),
        median().alias("median_value"),
        F.max("value").alias("max_value"),
    )
    return moments_df.join(order_stats_df, group_cols, "left")


def yearly_quantiles(
    df: DataFrame, variables: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles per variable and year, using mergeable sketches to avoid a sort."""
    fractions = [pct / 100 for pct in percentiles]
    yearly_df = df.groupBy("anio").agg(
        explode_records(
            {
                "variable_name": name,
                "n_values": F.count(name),
                "estimates": F.percentile_approx(name, fractions, QUANTILE_ACCURACY),
            }
            for name in variables
        )
    )
    estimates = explode_records(
        {"pct": pct, "estimate": F.col("estimates")[i]}
        for i, pct in enumerate(percentiles)
    )
    quantiles_df = yearly_df.filter(F.col("n_values") > 0).select("*", estimates)
    return quantiles_df.select("anio", "variable_name", "pct", "n_values", "estimate")
