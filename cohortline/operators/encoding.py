"""Standardisation and one-hot encoding for distance-based models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import Features
from cohortline.functions.arithmetic import deviation
from cohortline.runtime import collect_summary

MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class Encoder:
    """Means, population standard deviations and categories fitted on ``n_rows`` training rows.

    Implemented with column expressions because MLlib's scaler divides by the sample standard deviation.
    """

    n_rows: int
    means: Mapping[str, float]
    scales: Mapping[str, float]
    categories: Mapping[str, list[float]]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Features) -> Encoder:
        """Fit the encoder on training rows only. Constant features get a scale of 1."""
        moments = [F.struct(F.avg(name), deviation(name)) for name in features.ordered]
        n_rows, *stats = train_df.agg(F.count("*"), *moments).first()
        means = {
            name: mean or 0.0
            for name, (mean, _) in zip(features.ordered, stats, strict=True)
        }
        scales = {
            name: stddev or 1.0
            for name, (_, stddev) in zip(features.ordered, stats, strict=True)
        }
        categories = {}
        for name in features.nominal:
            rows = collect_summary(
                train_df.select(name).dropna().distinct(),
                f"categories of {name}",
                MAX_CATEGORIES,
            )
            categories[name] = sorted(value for (value,) in rows)
        return cls(n_rows, means, scales, categories)

    def standardised(self, name: str) -> Column:
        return (F.col(name) - self.means[name]) / self.scales[name]

    def indicators(self, name: str) -> list[Column]:
        """Return one 0/1 column per category in ascending order; all are 0 for a value unseen in training."""
        return [
            F.col(name).eqNullSafe(category).cast("int")
            for category in self.categories[name]
        ]

    def columns(self) -> list[Column]:
        """Return all encoded feature columns as doubles."""
        indicators = [
            column.cast("double")
            for name in self.categories
            for column in self.indicators(name)
        ]
        return [*map(self.standardised, self.means), *indicators]

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise the ordered features in place and replace each nominal feature with ``<name>_onehot``."""
        encoded = {name: self.standardised(name) for name in self.means}
        encoded |= {
            f"{name}_onehot": F.array(*self.indicators(name)).cast("array<int>")
            for name in self.categories
        }
        return df.withColumns(encoded).drop(*self.categories)
