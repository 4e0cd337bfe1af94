"""Experiments comparing classifiers, class balancing strategies and years on held-out data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import SEED, Features
from cohortline.errors import UnusableInputError
from cohortline.models.budget import get_fit_parallelism, get_budget_rows
from cohortline.models.kernel_svm import KernelSvm
from cohortline.models.neighbour_vote import KnnClassifier
from cohortline.models.training import ClassCounts, Learner
from cohortline.models.trees import Boosting, Forest
from cohortline.operators.evaluation import (
    EVALUATION_METRICS,
    TEST_SIZES,
    class_counters,
    evaluate_predictions,
    with_rank,
    with_test_sizes,
)
from cohortline.operators.frames import (
    empty_frame,
    alias_columns,
    create_local_frame,
    union_by_name,
)
from cohortline.operators.oversampling import oversample
from cohortline.operators.splitting import with_folds
from cohortline.runtime import collect_summary, map_concurrently, materialize

STUDY_LEARNERS: Mapping[str, Learner] = {
    "random_forest": Forest(trees=200, depth=10),
    "gradient_boosting": Boosting(trees=200, depth=3, learning_rate=0.1),
    "deep_boosting": Boosting(trees=200, depth=6, learning_rate=0.3),
    "knn": KnnClassifier(),
    "svm": KernelSvm(),
}

_FOLD_COUNTS = ("n_rows", "n_positive", "tp", "fp", "fn", "tn")
_FOLD_TYPES = {
    "max_depth": "int",
    "fold_no": "int",
    "chosen": "boolean",
    **dict.fromkeys(_FOLD_COUNTS, "bigint"),
}
_FOLD_TYPES |= {"f1_1": "double", "auc": "double"}


def balance_training_set(
    train: DataFrame, features: Features, seed: int = SEED
) -> DataFrame:
    """Oversample the training set and materialize it, since fitting reads it many times."""
    return materialize(oversample(train, features, seed))


def _fit_and_predict(
    learner: Learner,
    train: DataFrame,
    test: DataFrame,
    features: Features,
    **tags: object,
) -> DataFrame:
    scored = learner.fit(train, features).score(
        test.select("row_id", "target", *features.names)
    )
    return materialize(scored.select(*alias_columns(tags), "target", "pred", "proba"))


def compare_models(
    train: DataFrame,
    test: DataFrame,
    features: Features,
    learners: Mapping[str, Learner] = STUDY_LEARNERS,
) -> DataFrame:
    """Fit every learner on the same training set and rank them by F1 on the same test set."""

    def run_model(name: str) -> DataFrame:
        return _fit_and_predict(learners[name], train, test, features, model_name=name)

    parallelism = get_fit_parallelism(get_budget_rows(train.count()))
    predictions = union_by_name(
        map_concurrently(train.sparkSession, run_model, learners, parallelism)
    )
    ranked = with_rank(
        with_test_sizes(evaluate_predictions(predictions, ["model_name"])),
        "f1_1",
        "model_name",
    )
    return ranked.select("model_name", "place", *TEST_SIZES, *EVALUATION_METRICS)


def compare_balancing(
    train: DataFrame, test: DataFrame, features: Features, forest: Forest = Forest()
) -> DataFrame:
    """Compare a forest's test metrics with no class balancing, class weights and oversampling."""

    def run_strategy(strategy: str) -> DataFrame:
        fit_df = (
            balance_training_set(train, features, forest.seed)
            if strategy == "oversampled"
            else train
        )
        learner = replace(forest, balance_classes=strategy == "class_weights")
        train_rows = F.lit(fit_df.count()).cast("bigint")
        return _fit_and_predict(
            learner, fit_df, test, features, strategy=strategy, train_rows=train_rows
        )

    strategies = ("none", "class_weights", "oversampled")
    parallelism = get_fit_parallelism(get_budget_rows(train.count()))
    predictions = union_by_name(
        map_concurrently(train.sparkSession, run_strategy, strategies, parallelism)
    )
    metrics = with_test_sizes(
        evaluate_predictions(predictions, ["strategy", "train_rows"])
    )
    return metrics.select("strategy", "train_rows", *TEST_SIZES, *EVALUATION_METRICS)


def cross_validate_by_year(
    df: DataFrame, features: Features, learner: Learner = Forest(), seed: int = SEED
) -> DataFrame:
    """Run leave-one-year-out cross-validation, oversampling each training set.

    Return one row per held-out year. Its metrics are null if the remaining years lack either class.
    """
    spark = df.sparkSession
    year_column = F.col("anio")
    year_counts = collect_summary(df.groupBy("anio").agg(*class_counters()), "years")
    total_pos = sum(row.positives for row in year_counts)
    total_neg = sum(row.negatives for row in year_counts)
    fold_sizes = [
        (year, total_pos + total_neg - pos - neg, pos + neg, pos)
        for year, pos, neg in year_counts
    ]
    trainable_years = [
        year for year, pos, neg in year_counts if pos < total_pos and neg < total_neg
    ]

    def run_fold(year: int) -> DataFrame:
        train = balance_training_set(df.filter(year_column != year), features, seed)
        return _fit_and_predict(
            learner, train, df.filter(year_column == year), features, anio=year
        )

    empty_df = create_local_frame(
        spark, [], "anio int, target int, pred int, proba double"
    )
    parallelism = get_fit_parallelism(get_budget_rows(total_pos + total_neg))
    predictions = union_by_name(
        [empty_df, *map_concurrently(spark, run_fold, trainable_years, parallelism)]
    )
    folds = create_local_frame(
        spark,
        fold_sizes,
        "anio int, train_rows bigint, test_rows bigint, test_positives bigint",
    )
    return folds.join(evaluate_predictions(predictions, ["anio"]), "anio", "left")


def tune_depth(
    train: DataFrame,
    test: DataFrame,
    features: Features,
    depths: Sequence[int],
    n_folds: int,
    forest: Forest = Forest(),
) -> DataFrame:
    """Tune forest depth by k-fold cross-validation and return metrics per depth and ``fold_no``.

    Training folds are oversampled. The depth with the highest mean F1 (the smallest on ties) is marked
    ``chosen``. Only that depth is refitted on the full training set and evaluated on ``test``, reported
    as fold 0. The result is empty if either class has fewer than ``n_folds`` rows.
    """
    if n_folds < 2 or not depths:
        raise UnusableInputError("tuning needs a depth to try and at least two folds")
    spark = train.sparkSession
    counts = ClassCounts.of(train)
    fold_nos = range(1, n_folds + 1)
    if min(counts.positives, counts.negatives) < n_folds:
        return empty_frame(spark, _FOLD_TYPES)
    folds = materialize(with_folds(train.dropna(subset="target"), n_folds, forest.seed))
    parallelism = get_fit_parallelism(get_budget_rows(counts.n_rows))

    def build_training_set(fold_no: int) -> DataFrame:
        return balance_training_set(
            folds.filter(F.col("fold_no") != fold_no), features, forest.seed
        )

    def evaluate_trials(trials: list[tuple[int, int]]) -> DataFrame:
        def run_trial(trial: tuple[int, int]) -> DataFrame:
            depth, fold_no = trial
            holdout = folds.filter(F.col("fold_no") == fold_no) if fold_no else test
            learner = replace(forest, depth=depth)
            return _fit_and_predict(
                learner,
                train_sets[fold_no],
                holdout,
                features,
                max_depth=depth,
                fold_no=fold_no,
            )

        keys = create_local_frame(spark, trials, "max_depth int, fold_no int")
        results = evaluate_predictions(
            union_by_name(map_concurrently(spark, run_trial, trials, parallelism)),
            keys.columns,
        )
        results = with_test_sizes(results).withColumnsRenamed(
            dict(zip(TEST_SIZES, _FOLD_COUNTS))
        )
        return materialize(
            keys.join(results, keys.columns, "left").fillna(0, [*_FOLD_COUNTS, "f1_1"])
        )

    train_sets = map_concurrently(
        spark, build_training_set, [0, *fold_nos], parallelism
    )
    f1_sum_by_depth = dict.fromkeys(sorted(depths), Fraction(0))
    fold_metrics = evaluate_trials(list(product(f1_sum_by_depth, fold_nos)))
    for fold in fold_metrics.collect():
        f1_sum_by_depth[fold.max_depth] += Fraction(
            2 * fold.tp, 2 * fold.tp + fold.fp + fold.fn
        )
    best_depth = max(f1_sum_by_depth, key=f1_sum_by_depth.get)
    results = fold_metrics.unionByName(evaluate_trials([(best_depth, 0)]))
    return results.withColumn("chosen", F.col("max_depth") == best_depth).select(
        *_FOLD_TYPES
    )
