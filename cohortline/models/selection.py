"""Boruta-style all-relevant feature selection, and ranking by random forest feature importance."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.catalog import SEED, Features
from cohortline.functions.arithmetic import ratio_or_zero
from cohortline.models.binned import sample_for_binning
from cohortline.models.budget import get_fit_parallelism, get_budget_rows
from cohortline.models.deep_forest import held_out_predictions
from cohortline.models.training import ClassCounts, example_columns
from cohortline.models.trees import MAX_DEPTH, MAX_GROVES, Forest
from cohortline.models.verdicts import CONFIRMED, REJECTED, TENTATIVE, ShadowTestState
from cohortline.operators import evaluation
from cohortline.operators.frames import create_local_frame, union_by_name
from cohortline.operators.shadows import shadow_name, with_shadows
from cohortline.runtime import collect_summary, map_concurrently, materialize

IMPORTANCE_FOREST = Forest(trees=200, depth=10, balance_classes=True)
VALIDATION_FOREST = Forest(trees=100, depth=MAX_DEPTH, balance_classes=True)

_EVIDENCE_SCHEMA = "round_no int, feature string, importance double, best_shadow double, hit boolean, hits int, verdict string"


@dataclass(frozen=True)
class ShadowTest:
    """Tests whether each feature's importance exceeds that of the best shadow feature (a shuffled copy).

    The test stops when every feature is decided, after ``patience`` rounds without a new verdict, or
    after ``max_rounds``.
    """

    alpha: Fraction = Fraction(5, 100)
    max_rounds: int = 50
    patience: int = 15
    depth: int = 10
    seed: int = SEED

    def run(self, train: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return one evidence row per round and active feature, or no rows if either class is missing."""
        spark = train.sparkSession
        train = materialize(
            train.filter(evaluation.is_labelled()).select("row_id", "target", *features)
        )
        counts = ClassCounts.of(train)
        state = ShadowTestState(features, self.alpha, self.max_rounds, self.patience)
        evidence = []
        parallelism = get_fit_parallelism(get_budget_rows(counts.n_rows))
        # Use idle cores to fit later rounds speculatively, assuming no feature is eliminated before then.
        lookahead = min(
            parallelism,
            spark.sparkContext.defaultParallelism // counts.partitions(MAX_GROVES),
        )
        while counts.has_both and (required := state.certain_rounds()):
            active = state.in_play
            rounds = range(
                required.start,
                max(
                    required.stop, min(required.start + lookahead, state.last_round + 1)
                ),
            )
            for scores in map_concurrently(
                spark,
                partial(self._importances, train, counts, active),
                rounds,
                parallelism,
            ):
                if state.in_play != active or not state.certain_rounds():
                    break
                best_shadow = max(scores[shadow_name(name)] for name in active)
                hit_features = {name for name in active if scores[name] > best_shadow}
                state.record(hit_features)
                evidence += [
                    (
                        state.round_no,
                        n,
                        scores[n],
                        best_shadow,
                        n in hit_features,
                        state.hits[n],
                        state.verdicts[n],
                    )
                    for n in active
                ]
        return create_local_frame(spark, evidence, _EVIDENCE_SCHEMA)

    def _importances(
        self, train: DataFrame, counts: ClassCounts, names: list[str], round_no: int
    ) -> dict[str, float]:
        df = train.select("row_id", *example_columns(names))
        columns = [*names, *map(shadow_name, names)]
        forest = Forest(
            math.isqrt(100 * len(columns)),
            self.depth,
            balance_classes=True,
            seed=self.seed + round_no,
        )
        n_partitions = counts.partitions(forest.n_groves)
        build_shadow_df = partial(
            with_shadows, df, names, round_no, self.seed, counts.n_rows, n_partitions
        )
        # A shadow has the same values as its source feature, so its bins can be computed without a second shuffle.
        sample = sample_for_binning(df, counts.n_rows, forest.seed, F.col("row_id"))
        sample = sample.withColumns({shadow_name(name): F.col(name) for name in names})
        return forest.fit_ordered(
            build_shadow_df, columns, counts, sample
        ).importances()


def final_verdicts(evidence: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's final ``verdict``, the ``n_rounds`` and ``hits`` that led to it, and its ``ranking``.

    Confirmed features rank 1, followed by tentative and then rejected features. The last two groups are
    each ordered by hit rate, then by the median ratio of feature importance to best shadow importance.
    """
    status = F.struct(F.col("round_no").alias("n_rounds"), "hits", "verdict")
    untested = F.struct(
        F.lit(0).alias("n_rounds"),
        F.lit(0).alias("hits"),
        F.lit(TENTATIVE).alias("verdict"),
    )
    first_decided = F.min(F.when(F.col("verdict") != TENTATIVE, status))
    last_tentative = F.max(F.when(F.col("verdict") == TENTATIVE, status))
    all_features = create_local_frame(
        evidence.sparkSession, [(name,) for name in features], "feature string"
    )
    verdicts = (
        union_by_name([evidence, all_features])
        .groupBy("feature")
        .agg(
            F.coalesce(first_decided, last_tentative, untested).alias("final"),
            F.median(F.try_divide("importance", "best_shadow")).alias("closeness"),
        )
        .select("feature", "final.*", "closeness")
    )
    is_confirmed = F.col("verdict") == CONFIRMED
    rank_window = Window.partitionBy(is_confirmed).orderBy(
        F.col("verdict") == REJECTED,
        F.try_divide("hits", "n_rounds").desc(),
        F.desc("closeness"),
    )
    ranking = F.when(is_confirmed, 1).otherwise(1 + F.dense_rank().over(rank_window))
    return verdicts.select(
        "feature", "verdict", "n_rounds", "hits", ranking.alias("ranking")
    )


def confirmed_features(evidence: DataFrame) -> list[str]:
    """Return the sorted names of the features confirmed by a shadow test."""
    return sorted(
        {
            row.feature
            for row in evidence.filter(F.col("verdict") == CONFIRMED).collect()
        }
    )


def verdicts_by_year(
    df: DataFrame, features: Sequence[str], shadow_test: ShadowTest = ShadowTest()
) -> DataFrame:
    """Run a shadow test per year and return the verdicts with the number of years each feature is confirmed in."""
    spark = df.sparkSession
    counts = df.groupBy("anio").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("target") == 1).alias("n_loss")
    )
    year_counts = collect_summary(counts, "years")

    def run_year(year: int) -> DataFrame:
        evidence = shadow_test.run(df.filter(F.col("anio") == year), features)
        return final_verdicts(evidence, features).withColumn("anio", F.lit(year))

    empty_df = create_local_frame(
        spark, [], "anio int, feature string, verdict string, n_rounds int, hits int"
    )
    parallelism = get_fit_parallelism(
        sum(get_budget_rows(row.n_rows) for row in year_counts)
    )
    verdicts = union_by_name(
        [
            empty_df,
            *map_concurrently(
                spark, run_year, [row.anio for row in year_counts], parallelism
            ),
        ]
    )
    years_confirmed = (
        F.count_if(F.col("verdict") == CONFIRMED)
        .over(Window.partitionBy("feature"))
        .cast("int")
    )
    return verdicts.join(
        create_local_frame(spark, year_counts, counts.schema), "anio"
    ).select(
        "anio",
        "feature",
        "n_rows",
        "n_loss",
        "verdict",
        "n_rounds",
        "hits",
        years_confirmed.alias("years_confirmed"),
    )


def importance_table(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank features by descending importance (``place``) and add the cumulative percentage, to one decimal."""
    importance_df = create_local_frame(
        spark, importances.items(), "feature string, importance double"
    )
    running_total = F.sum("importance").over(Window.orderBy("place"))
    total = F.sum("importance").over(Window.partitionBy())
    cumulative_pct = F.bround(100 * ratio_or_zero(running_total, total), 1).alias(
        "cumulative_pct"
    )
    ranked = evaluation.with_rank(importance_df, "importance", "feature")
    return ranked.select("feature", "place", "importance", cumulative_pct)


def rank_by_importance(
    train: DataFrame, features: Sequence[str], forest: Forest = IMPORTANCE_FOREST
) -> DataFrame:
    """Fit a forest and return its importance table, with the labelled row count as ``train_rows``."""
    counts = ClassCounts.of(train)
    ranking = importance_table(
        train.sparkSession,
        forest.fit(train, Features.of(features), counts).importances(),
    )
    return ranking.withColumn("train_rows", F.lit(counts.n_rows).cast("bigint"))


def top_features(ranking: DataFrame, top_n: int) -> tuple[list[str], float]:
    """Return the ``top_n`` feature names in rank order and their cumulative importance percentage."""
    top_rows = ranking.filter(F.col("place") <= top_n).orderBy("place").collect()
    return [row.feature for row in top_rows], top_rows[-1].cumulative_pct


def validate_features(
    train: DataFrame,
    test: DataFrame,
    name: str,
    features: Sequence[str],
    forest: Forest = VALIDATION_FOREST,
) -> DataFrame:
    """Fit a forest on a named feature set and return its test metrics as a single row."""
    scored = held_out_predictions(forest, train, test, Features.of(features))
    metrics = evaluation.with_confusion_metrics(
        materialize(scored.agg(*evaluation.confusion_counts()))
    )
    return evaluation.with_test_sizes(metrics).select(
        F.lit(name).alias("feature_set"),
        F.lit(sorted(features)).alias("features"),
        *evaluation.TEST_SIZES,
        *evaluation.CONFUSION_COUNTS,
        *evaluation.CONFUSION_METRICS,
    )
