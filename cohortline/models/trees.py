"""Random forests and boosted trees, fitted on all training rows.

Small datasets use MLlib. Its per-row overhead is too high for large datasets, so these run the same
algorithm with the same hyperparameters on blocks of binned rows, with different random draws.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import SEED, Features
from cohortline.models.binned import (
    BinnedForest,
    RowFactory,
    binned_blocks,
    sample_for_binning,
    find_bin_edges,
    grow_forest,
)
from cohortline.models.binned_boosting import (
    TASK_ROWS,
    BinnedBoosting,
    fit_boosted_trees,
)
from cohortline.models.budget import BUDGET, is_large, get_budget_rows
from cohortline.models.training import (
    PARTITION_ROWS,
    ClassCounts,
    feature_vector,
    partition_and_sort_by_id,
    label_column,
    with_prediction,
)
from cohortline.models.tree_arrays import Bagging
from cohortline.runtime import cached, materialize_preserving_layout, map_concurrently

MAX_DEPTH = 30
MAX_GROVES = 4
MIN_SUBFOREST_TREES = 25

# Exceeds the depth of the study's typical forests, where a checkpoint would come too late to help.
LEVELS_PER_CHECKPOINT = 12

# Histogram memory doubles with each level, and a task holds the histograms of all trees.
MAX_BINNED_DEPTH = 12


@dataclass(frozen=True)
class TreeEnsemble:
    """The subforests of a fitted forest, or a single boosted model, with the input feature names."""

    model: PipelineModel
    features: tuple[str, ...]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the impurity decrease, or all zeros if no tree has a split."""
        gains = sum(
            stage.getNumTrees * stage.featureImportances.toArray()
            for stage in self.model.stages
        )
        return dict(
            zip(self.features, (gains / (gains.sum() or 1)).tolist(), strict=True)
        )

    def score(self, df: DataFrame) -> DataFrame:
        stages = self.model.stages
        weighted_sum = sum(
            stage.getNumTrees * vector_to_array(stage.getProbabilityCol())[1]
            for stage in stages
        )
        scored = self.model.transform(df.select("*", feature_vector(self.features)))
        scored = with_prediction(
            scored, weighted_sum / sum(stage.getNumTrees for stage in stages)
        )
        return scored.select(*df.columns, "pred", "proba")

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.write().session(spark).save(folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...]
    ) -> TreeEnsemble:
        return cls(PipelineModel.read().session(spark).load(folder), features)


FittedForest = TreeEnsemble | BinnedForest


@dataclass(frozen=True)
class Forest:
    """A random forest that considers ``sqrt(n_features)`` candidate features at each split.

    The trees are independent, so MLlib fits them as a few subforests, concurrently where the training
    budget allows. This uses the same number of cores with fewer partitions, each of which adds one
    histogram per node to merge. Trees are grown the same way regardless of row count.
    """

    trees: int = 200
    depth: int = 10
    balance_classes: bool = False
    seed: int = SEED
    partition_rows: int = PARTITION_ROWS

    @property
    def n_groves(self) -> int:
        return max(1, min(MAX_GROVES, self.trees // MIN_SUBFOREST_TREES))

    def fit(
        self, train: DataFrame, features: Features, sizes: ClassCounts | None = None
    ) -> FittedForest:
        sizes = (sizes or ClassCounts.of(train)).require_rows()
        sorted_df = partition_and_sort_by_id(
            train, sizes.partitions(self.n_groves, self.partition_rows)
        )
        return self.fit_ordered(sorted_df, features.names, sizes)

    def fit_ordered(
        self,
        train: DataFrame | RowFactory,
        feature_names: Sequence[str],
        sizes: ClassCounts,
        sample: DataFrame | None = None,
    ) -> FittedForest:
        """Fit on already counted, deterministically ordered rows. Supplying a binning ``sample`` saves a scan."""

        def get_train_df() -> DataFrame:
            return train(None) if callable(train) else train

        if not is_large(sizes.n_rows) or not 0 < self.depth <= MAX_BINNED_DEPTH:
            return self._fit_groves(get_train_df(), feature_names, sizes)
        sample = (
            sample_for_binning(get_train_df(), sizes.n_rows, self.seed)
            if sample is None
            else sample
        )
        bagging = self.bagging(feature_names, sizes)
        bin_edges = find_bin_edges(sample, feature_names, bagging.class_weights)
        with BUDGET.admit(get_budget_rows(sizes.n_rows)), binned_blocks(
            train, feature_names, bin_edges, sizes.n_rows, self.seed
        ) as blocks:
            trees = grow_forest(blocks, bagging, self.trees, self.depth)
        return BinnedForest(
            [tree.pruned() for tree in trees], tuple(feature_names), bin_edges
        )

    def bagging(self, feature_names: Sequence[str], sizes: ClassCounts) -> Bagging:
        return Bagging(
            self.seed,
            len(feature_names),
            sizes.class_weights() if self.balance_classes else (1.0, 1.0),
        )

    def _fit_groves(
        self, train: DataFrame, feature_names: Sequence[str], sizes: ClassCounts
    ) -> TreeEnsemble:
        def fit_subforest(index: int) -> RandomForestClassificationModel:
            subforest = RandomForestClassifier(
                numTrees=len(range(index, self.trees, self.n_groves)),
                maxDepth=self.depth,
                featureSubsetStrategy=str(math.isqrt(len(feature_names))),
                weightCol="weight",
                # MLlib adds the partition index to the seed, so subforest seeds must be far apart.
                seed=(self.seed * MAX_GROVES + index) << 24,
                # Avoid sending all trees grown so far to every task at every level.
                cacheNodeIds=True,
                checkpointInterval=LEVELS_PER_CHECKPOINT,
                probabilityCol=f"grove_{index}",
                rawPredictionCol="",
                predictionCol="",
            ).fit(examples)
            # Copy the model to drop its training summary. The summary references the session, which
            # cannot be serialised for scoring tasks once it has observed any metric.
            return subforest.copy()

        weight = sizes.balanced_weight() if self.balance_classes else F.lit(1.0)
        examples = train.select(
            feature_vector(feature_names), label_column(), weight.alias("weight")
        )
        with BUDGET.admit(sizes.n_rows, self.n_groves) as parallelism, cached(examples):
            subforests = map_concurrently(
                train.sparkSession, fit_subforest, range(self.n_groves), parallelism
            )
        return TreeEnsemble(PipelineModel(subforests), tuple(feature_names))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees for log loss, with first-order steps and no leaf regularisation."""

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = SEED
    partition_rows: int = PARTITION_ROWS

    def fit(
        self, train: DataFrame, features: Features
    ) -> TreeEnsemble | BinnedBoosting:
        sizes = ClassCounts.of(train).require_rows()
        sorted_df = partition_and_sort_by_id(
            train, sizes.partitions(partition_rows=self.partition_rows)
        )
        if is_large(sizes.n_rows) and 0 < self.depth <= MAX_BINNED_DEPTH:
            return self._fit_binned(sorted_df, features.names, sizes.n_rows)
        examples = materialize_preserving_layout(
            sorted_df.select(feature_vector(features.names), label_column())
        )
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )
        with BUDGET.admit(sizes.n_rows):
            return TreeEnsemble(
                PipelineModel([estimator.fit(examples)]), features.names
            )

    def _fit_binned(
        self, train: DataFrame, feature_names: tuple[str, ...], n_rows: int
    ) -> BinnedBoosting:
        bin_edges = find_bin_edges(
            sample_for_binning(train, n_rows, self.seed), feature_names
        )
        with BUDGET.admit(get_budget_rows(n_rows)), binned_blocks(
            train, feature_names, bin_edges, n_rows, self.seed, TASK_ROWS
        ) as blocks:
            return BinnedBoosting(
                fit_boosted_trees(blocks, self.trees, self.depth, self.learning_rate),
                feature_names,
                bin_edges,
            )
