"""A random forest bundled with its preprocessing so that it can be saved and applied to raw cohorts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import Features
from cohortline.errors import MissingInputError
from cohortline.models.binned import BinnedForest
from cohortline.models.experiments import balance_training_set
from cohortline.models.trees import FittedForest, Forest, TreeEnsemble
from cohortline.operators.columns import conform_schema
from cohortline.operators.imputation import (
    candidate_table,
    impute_nulls,
    learn_fill_values,
)
from cohortline.sources import filesystem


@dataclass(frozen=True)
class RiskModel:
    """A fitted forest and the training medians used to impute missing values."""

    forest: FittedForest
    fill_values: Mapping[str, float]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Features, forest: Forest = Forest()
    ) -> RiskModel:
        """Fit on all the given rows, oversampling the minority class."""
        fitted = forest.fit(
            balance_training_set(train, features, forest.seed), features
        )
        return cls(fitted, learn_fill_values(train, features.names))

    def score(self, cohort: DataFrame) -> DataFrame:
        """Preprocess each cohort record independently and add ``n_filled``, ``pred`` and ``proba``."""
        candidates = conform_schema(
            candidate_table(cohort), dict.fromkeys(self.forest.features, "double")
        )
        return self.forest.score(impute_nulls(candidates, self.fill_values))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The metadata file is written last as a completion marker."""
        self.forest.save(spark, f"{path}/forest")
        metadata = {"features": self.forest.features, "fill_values": self.fill_values}
        metadata["binned"] = isinstance(self.forest, BinnedForest)
        filesystem.write_json(spark, f"{path}/preparation.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        metadata = filesystem.read_json(spark, f"{path}/preparation.json")
        if metadata is None:
            raise MissingInputError(f"no complete model at {path}")
        forest_cls = BinnedForest if metadata.get("binned") else TreeEnsemble
        return cls(
            forest_cls.load(spark, f"{path}/forest", tuple(metadata["features"])),
            metadata["fill_values"],
        )
