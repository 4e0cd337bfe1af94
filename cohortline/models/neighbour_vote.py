"""k-nearest neighbours classification by majority vote."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import Features
from cohortline.models.training import with_prediction
from cohortline.operators.encoding import Encoder
from cohortline.operators.geometry import DistanceMetric
from cohortline.operators.neighbours import NEIGHBOURS, nearest_neighbours


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier using Euclidean distance over standardised and one-hot encoded features.

    A ``reach`` below 1 makes the search approximate.
    """

    k: int = NEIGHBOURS
    reach: float = 1.0

    def fit(self, train: DataFrame, features: Features) -> FittedKnn:
        if "synthetic_no" in train.columns:
            max_row_id = train.agg(F.max("row_id")).first()[0] or 0
            train = train.withColumn(
                "row_id", F.coalesce("row_id", F.col("synthetic_no") + max_row_id)
            )
        return FittedKnn(self, train, Encoder.fit(train, features))


@dataclass(frozen=True)
class FittedKnn:
    """A fitted k-NN model holding the training set and the encoder used to scale distances."""

    settings: KnnClassifier
    train: DataFrame
    encoder: Encoder

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred``, ``proba``, ``neighbour_ids`` and the distance to the ``farthest`` neighbour.

        The result is empty if the training set is empty.
        """
        # Scale after subtracting so that equal differences tie exactly. Mismatched one-hot vectors
        # differ in two positions, or in one if the scored row's category was not seen in training.
        metric = DistanceMetric(
            numeric={name: scale**-2 for name, scale in self.encoder.scales.items()},
            categorical=dict.fromkeys(self.encoder.categories, 2.0),
        )
        n_unseen = sum(
            (~F.col(name).isin(seen)).cast("int")
            for name, seen in self.encoder.categories.items()
        )
        neighbours = nearest_neighbours(
            df, self.train, metric, self.settings.k, ["target"], self.settings.reach
        )
        votes = F.col("neighbours.target")
        scored = with_prediction(
            neighbours, F.try_divide(F.size(F.array_remove(votes, 0)), F.size(votes))
        )
        return scored.filter(F.lit(self.encoder.n_rows > 0)).select(
            *df.columns,
            "pred",
            "proba",
            F.sqrt(F.array_max("neighbours.squared_distance") - n_unseen).alias(
                "farthest"
            ),
            F.col("neighbours.neighbour_id").alias("neighbour_ids"),
        )
