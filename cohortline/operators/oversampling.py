"""SMOTE-NC: minority class oversampling for mixed numeric and categorical data (Chawla et al., 2002).

Continuous features of a synthetic row are interpolated between a minority row and one of its nearest
minority neighbours. Categorical features are set to the mode among those neighbours.
"""

from __future__ import annotations

import statistics
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.catalog import SEED, Features
from cohortline.functions.arithmetic import deviation, percent
from cohortline.functions.draws import random_fraction, random_index
from cohortline.operators.frames import explode_records, union_by_name
from cohortline.operators.geometry import DistanceMetric
from cohortline.operators.neighbours import NEIGHBOURS, nearest_others
from cohortline.operators.ordering import running_totals
from cohortline.operators.splitting import TEST, TRAIN
from cohortline.runtime import get_shuffle_partitions


@dataclass(frozen=True)
class MinorityClass:
    """The minority class of a training set, with its row shortfall and distance metric."""

    rows: DataFrame
    features: Features
    label: int
    size: int
    shortfall: int
    metric: DistanceMetric

    @classmethod
    def of(
        cls, train_df: DataFrame, features: Features, standardise: bool = False
    ) -> MinorityClass:
        """Identify the minority class, choosing label 1 on a tie.

        Unless ``standardise`` is set, continuous features are unscaled, so the one with the highest
        variance dominates the distance. A categorical mismatch is weighted like a difference of one
        median standard deviation of the continuous features.
        """
        by_class = train_df.filter(F.col("target").isin(0, 1)).groupBy("target")
        stats_df = by_class.agg(F.count("*"), *map(deviation, features.continuous))
        class_stats = {row[0]: row[1:] for row in stats_df.collect()}
        empty_stats = (0, *[0.0] * len(features.continuous))
        label = (
            0
            if class_stats.get(0, empty_stats)[0] < class_stats.get(1, empty_stats)[0]
            else 1
        )
        size, *stddevs = class_stats.get(label, empty_stats)
        scales = [std if standardise and std else 1.0 for std in stddevs]
        penalty = (
            statistics.median(std / scale for std, scale in zip(stddevs, scales)) ** 2
            if stddevs
            else 1.0
        )
        metric = DistanceMetric(
            numeric={
                name: scale**-2
                for name, scale in zip(features.continuous, scales, strict=True)
            },
            categorical=dict.fromkeys(features.categorical, penalty),
        )
        minority_df = train_df.filter(F.col("target") == label).select(
            "row_id", *features.names
        )
        return cls(
            minority_df,
            features,
            label,
            size,
            class_stats.get(1 - label, empty_stats)[0] - size,
            metric,
        )


def _neighbour_mode(feature: str) -> Column:
    """Return the mode of ``feature`` among a row's neighbours, breaking ties by smallest value."""
    votes = F.col("neighbours")[feature]
    vote_counts = F.transform(
        votes,
        lambda vote: F.struct(
            -F.size(F.filter(votes, lambda x: x == vote)), vote.alias("vote")
        ),
    )
    return F.array_min(vote_counts)["vote"]


def category_votes(minority: MinorityClass, k: int = NEIGHBOURS) -> DataFrame:
    """Return the categorical modes of each minority row's neighbours and how many differ from its own values."""
    names = minority.features.categorical
    knn_df = nearest_others(minority.rows, minority.metric, k, carry=names).filter(
        F.lit(minority.size > 1)
    )
    votes_df = knn_df.withColumn(
        "votes", F.struct(*[_neighbour_mode(name).alias(name) for name in names])
    )
    n_changed = sum(
        ((F.col("votes")[name] != F.col(name)).cast("int") for name in names), F.lit(0)
    )
    return votes_df.select("row_id", "votes.*", n_changed.alias("n_changed"))


def synthetic_rows(
    minority: MinorityClass, k: int = NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Generate the rows needed to balance the classes, or none if the minority has fewer than two rows.

    Each row is identified by ``synthetic_no`` and records the ``base_id``, ``neighbour_id`` and
    ``fraction`` used to interpolate it. Sampling is deterministic given ``synthetic_no`` and the seed.
    """
    features = minority.features
    spark = minority.rows.sparkSession
    knn_df = nearest_others(minority.rows, minority.metric, k, carry=features.names)
    base_df = knn_df.withColumns(
        {name: _neighbour_mode(name) for name in features.categorical}
        | {"bases": F.lit(1)}
    )
    base_df = running_totals(base_df, [], ["row_id"], ["bases"]).withColumnRenamed(
        "bases_before", "base_no"
    )

    synthetic_no = F.col("synthetic_no")
    n_synthetic = minority.shortfall if minority.size > 1 else 0
    samples_df = spark.range(
        1, n_synthetic + 1, numPartitions=get_shuffle_partitions(spark)
    ).toDF("synthetic_no")
    samples_df = samples_df.withColumn(
        "base_no", random_index(synthetic_no, max(minority.size, 1), seed, "base")
    )
    neighbour = F.col("neighbours")[
        random_index(synthetic_no, F.size("neighbours"), seed, "neighbour").cast("int")
    ]
    pairs_df = samples_df.join(base_df, "base_no").withColumns(
        {
            "neighbour": neighbour,
            "fraction": random_fraction(synthetic_no, seed, "fraction"),
        }
    )
    interpolated = {
        n: F.col(n) + F.col("fraction") * (F.col("neighbour")[n] - F.col(n))
        for n in features.continuous
    }
    return pairs_df.withColumns(interpolated).select(
        "synthetic_no",
        F.col("row_id").alias("base_id"),
        "neighbour.neighbour_id",
        "fraction",
        *features.names,
        F.lit(minority.label).alias("target"),
    )


def oversample(
    train_df: DataFrame, features: Features, seed: int = SEED, standardise: bool = False
) -> DataFrame:
    """Balance the training set by appending generated minority rows, flagged as ``synthetic``."""
    synthetic_df = synthetic_rows(
        MinorityClass.of(train_df, features, standardise), seed=seed
    ).drop("fraction")
    real_df = train_df.select(
        "row_id", *features.names, "target", F.lit(False).alias("synthetic")
    )
    return union_by_name([real_df, synthetic_df.withColumn("synthetic", F.lit(True))])


def balance_summary(df: DataFrame) -> DataFrame:
    """Count real and synthetic rows per ``subset`` and class, with class percentages before and after oversampling."""
    is_synthetic = F.col("synthetic")
    counts_df = df.groupBy("target").agg(
        explode_records(
            {
                "subset": subset,
                "real_rows": F.count_if((F.col("subset") == subset) & ~is_synthetic),
                "synthetic_rows": F.count_if(
                    (F.col("subset") == subset) & is_synthetic
                ),
                "total_rows": F.count_if(F.col("subset") == subset),
            }
            for subset in (TRAIN, TEST)
        )
    )
    pct_cols = [
        percent(
            F.col(count_col), F.sum(count_col).over(Window.partitionBy("subset"))
        ).alias(name)
        for name, count_col in (
            ("pct_before", "real_rows"),
            ("pct_after", "total_rows"),
        )
    ]
    return counts_df.select(
        "subset", "target", "real_rows", "synthetic_rows", "total_rows", *pct_cols
    )
