"""Rank-based statistics: DeLong's test for comparing AUCs and Spearman correlation between features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.evaluation import is_scored, cumulative_score_counts
from cohortline.operators.frames import explode_records, create_local_frame
from cohortline.operators.linkage import join_group_summary, look_up
from cohortline.operators.ordering import cumulative_value_counts
from cohortline.operators.profiling import Z_SCORE_95
from cohortline.runtime import collect_summary, materialize, materialize_with_count

MAX_COMPARED_MODELS = 200
CORRELATION_DIGITS = 10

_PAIR = ["model_a", "model_b"]


def paired_auc_tests(predictions_df: DataFrame) -> DataFrame:
    """Run DeLong's test for each pair of models, on the cases that both scored with a matching ``target``.

    Only the latest score per model and case is used. A case's placement value is the fraction of the
    opposite class ranked correctly relative to it, with ties counting as half. It is looked up from
    cumulative counts over the distinct scores, which avoids a cross join of positives and negatives.
    """
    latest = F.max(F.struct("scored_at", "proba", "target")).alias("latest")
    cases_df = (
        predictions_df.filter(is_scored()).groupBy("case_id", "model_name").agg(latest)
    )
    cases_df = materialize(
        cases_df.select("case_id", "latest.target", "model_name", "latest.proba")
    )
    models = sorted(
        n
        for (n,) in collect_summary(
            cases_df.select("model_name").distinct(), "models", MAX_COMPARED_MODELS
        )
    )
    left_df, right_df = (
        cases_df.toDF("case_id", "target", f"model_{side}", f"proba_{side}")
        for side in "ab"
    )
    paired_df = left_df.join(right_df, ["case_id", "target"]).filter(
        F.col("model_a") < F.col("model_b")
    )
    paired_df = materialize(paired_df.drop("case_id"))

    scores_df = paired_df.select(
        *_PAIR,
        "target",
        explode_records(
            {"side": side, "proba": F.col(f"proba_{side}")} for side in "ab"
        ),
    )
    cumulative_df = materialize(cumulative_score_counts(scores_df, [*_PAIR, "side"]))
    is_positive = F.col("target") == 1
    # Count concordant pairs per case, doubled so the result stays an integer when ties count as half.
    doubled_wins = F.struct(
        (2 * F.col("negatives_before") + F.col("negatives")).alias("if_positive"),
        (
            2 * (F.col("positives_total") - F.col("positives_before"))
            - F.col("positives")
        ).alias("if_negative"),
    )
    wins_df = paired_df
    for side in "ab":
        join_keys = [*_PAIR, f"proba_{side}"]
        wins_col = f"wins_{side}"
        lookup_df = (
            cumulative_df.filter(F.col("side") == side)
            .select(*_PAIR, "proba", doubled_wins)
            .toDF(*join_keys, wins_col)
        )
        wins_df = look_up(wins_df, lookup_df, join_keys, source=paired_df)
        wins_df = wins_df.withColumn(
            wins_col,
            F.when(is_positive, wins_df[wins_col].if_positive).otherwise(
                wins_df[wins_col].if_negative
            ),
        )

    n_positive = F.count_if(is_positive)
    n_negative = F.count_if(~is_positive)

    def compute_auc(side: str) -> Column:
        total_wins = F.sum(
            F.when(is_positive, F.col(f"wins_{side}").cast("decimal(19,0)"))
        )
        return F.try_divide(
            total_wins.cast("double"), 2.0 * n_positive * n_negative
        ).alias(f"auc_{side}")

    def variance_of_mean(
        in_class: Column, n_cases: Column, n_other_class: Column
    ) -> Column:
        sample_variance = F.var_samp(
            F.when(in_class, F.col("wins_a") - F.col("wins_b"))
        )
        return F.try_divide(
            sample_variance, 4.0 * n_other_class * n_other_class * n_cases
        )

    variance = variance_of_mean(is_positive, n_positive, n_negative) + variance_of_mean(
        ~is_positive, n_negative, n_positive
    )
    count_cols = n_positive.alias("n_positive"), n_negative.alias("n_negative")
    results_df = wins_df.groupBy(_PAIR).agg(
        *count_cols,
        compute_auc("a"),
        compute_auc("b"),
        F.sqrt(variance).alias("std_error"),
    )
    model_pairs_df = create_local_frame(
        cases_df.sparkSession, combinations(models, 2), "model_a string, model_b string"
    )
    results_df = model_pairs_df.join(results_df, _PAIR, "left").fillna(
        0, ["n_positive", "n_negative"]
    )
    is_significant = (
        F.abs(results_df.auc_a - results_df.auc_b) > Z_SCORE_95 * results_df.std_error
    )
    return results_df.withColumn("differs", is_significant.eqNullSafe(True))


def rank_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation of each feature pair, ranked by absolute value.

    Features must have no missing values. The correlation is null if either feature is constant.
    Ranks come from cumulative counts over each feature's distinct values, so the rows are never sorted.
    """
    df, n_rows = materialize_with_count(df.select(*features))
    mean_rank = ((F.col("n_before") + F.col("n") / 2) / F.col("n_total") - 0.5).alias(
        "rank"
    )
    ranks_df = cumulative_value_counts(
        df.unpivot([], list(features), "feature", "value"), ["feature"]
    )
    ranks_df = materialize(ranks_df.select("feature", "value", mean_rank))
    cardinalities = dict(
        sorted(ranks_df.groupBy("feature").count().filter(F.col("count") > 1).collect())
    )
    for name, n_values in cardinalities.items():
        lookup_df = (
            ranks_df.filter(F.col("feature") == name)
            .select("value", "rank")
            .toDF(name, f"{name}_rank")
        )
        df = join_group_summary(df, lookup_df, [name], n_values)

    correlations = {}
    if len(cardinalities) > 1:
        vectors_df = df.select(
            array_to_vector(F.array(*[f"{name}_rank" for name in cardinalities])).alias(
                "ranks"
            )
        )
        # Round so that equal correlations stay tied regardless of the order in which partitions are summed.
        matrix = (
            Correlation.corr(vectors_df, "ranks")
            .first()[0]
            .toArray()
            .round(CORRELATION_DIGITS)
        )
        correlations = {
            (a, b): matrix[i, j]
            for (i, a), (j, b) in combinations(enumerate(cardinalities), 2)
        }
    pairs = sorted(
        combinations(sorted(features), 2),
        key=lambda pair: -abs(correlations[pair]) if pair in correlations else 1,
    )
    result_rows = [
        (*pair, n_rows, correlations.get(pair), rank)
        for rank, pair in enumerate(pairs, start=1)
    ]
    schema = "feature_a string, feature_b string, n_rows bigint, correlation double, place int"
    return create_local_frame(df.sparkSession, result_rows, schema)
