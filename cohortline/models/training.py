"""Shared classifier interfaces and helpers that prepare training data for reproducible fits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import Features
from cohortline.errors import UnusableInputError
from cohortline.operators.evaluation import class_counters, is_labelled

PARTITION_ROWS = 50_000

# Declaring two classes in the label metadata saves MLlib a pass over the data to infer the count.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Classifier(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``proba``, the probability of class 1, and ``pred``, the predicted class."""


class Learner(Protocol):
    def fit(self, train: DataFrame, features: Features) -> Classifier:
        """Fit a classifier that predicts ``target`` from the given features."""


@dataclass(frozen=True)
class ClassCounts:
    """The number of training rows in each class."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls(*df.agg(*class_counters()).first())

    @property
    def n_rows(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    def partitions(self, n_fits: int = 1, partition_rows: int = PARTITION_ROWS) -> int:
        """Return the partition count for ``n_fits`` concurrent fits, targeting at most ``partition_rows`` per partition.

        MLlib draws bootstrap samples per partition, so the count depends on the data rather than the cluster
        size. Each partition adds a set of histograms to merge, hence the square-root scaling.
        """
        return max(
            2,
            math.isqrt(self.n_rows) // (32 * n_fits),
            math.ceil(self.n_rows / partition_rows),
        )

    def class_weights(self) -> tuple[float, float]:
        """Return balanced weights for classes 0 and 1, computed as n_rows / (2 * class count).

        Weights are rounded to single precision so that they sum exactly. Ties between splits then
        break the same way regardless of partition merge order.
        """
        return tuple(
            float(np.float32(self.n_rows / (2 * max(c, 1))))
            for c in (self.negatives, self.positives)
        )

    def balanced_weight(self) -> Column:
        """Return a column with each row's weight from :meth:`class_weights`."""
        neg_weight, pos_weight = self.class_weights()
        return F.when(F.col("target") == 1, pos_weight).otherwise(neg_weight)

    def require_rows(self) -> ClassCounts:
        if not self.n_rows:
            raise UnusableInputError("there are no labelled rows to train on")
        return self


def get_row_id_columns(train: DataFrame) -> list[str]:
    """Return the ID columns for real and synthetic training rows, falling back to all columns."""
    return [
        name for name in ("row_id", "synthetic_no") if name in train.columns
    ] or train.columns


def partition_and_sort_by_id(train: DataFrame, n_partitions: int) -> DataFrame:
    """Filter to labelled rows, then repartition and sort within partitions by the ID columns."""
    id_columns = get_row_id_columns(train)
    return (
        train.filter(is_labelled())
        .repartition(n_partitions, *id_columns)
        .sortWithinPartitions(*id_columns)
    )


def as_vector(values: Column, size: int) -> Column:
    """Convert an array of doubles to the MLlib ``features`` vector column."""
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": size}}
    )


def feature_values(names: Sequence[str]) -> list[Column]:
    """Cast the named columns to double and replace nulls with 0.

    Only all-null features still contain nulls after imputation, so those become constants.
    """
    return [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in names]


def example_columns(names: Sequence[str]) -> list[Column]:
    """Return ``target`` as an integer and the :func:`feature_values`, deduplicated and under their original names."""
    columns = {"target": F.col("target").cast("int")} | dict(
        zip(names, feature_values(names), strict=True)
    )
    return [column.alias(name) for name, column in columns.items()]


def feature_vector(names: Sequence[str]) -> Column:
    """Assemble the named columns into the MLlib ``features`` vector column."""
    return as_vector(F.array(*feature_values(names)), len(names))


def label_column() -> Column:
    """Return ``target`` as the MLlib ``label`` column."""
    return F.col("target").cast("double").alias("label", metadata=_BINARY_LABEL)


def with_prediction(df: DataFrame, proba: Column) -> DataFrame:
    """Add ``proba`` and the predicted class ``pred``, which is 1 when ``proba`` exceeds 0.5."""
    return df.withColumn("proba", proba).withColumn(
        "pred", (F.col("proba") > 0.5).cast("int")
    )
