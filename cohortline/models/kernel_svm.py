"""An RBF-kernel support vector classifier that scales linearly with the number of rows.

An exact solver needs the full pairwise kernel matrix. The Nystroem method (Williams and Seeger, 2001)
instead uses each row's kernel values against a fixed number of landmark rows to build features whose
inner products approximate the kernel. MLlib's linear SVM is fitted on these features for all training
rows. MLlib caches them, which takes too much space for large tables, so in that case the same
objective is minimised in a few passes that recompute the kernel.
"""

from __future__ import annotations

import statistics
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import SEED, Features
from cohortline.models.budget import BUDGET, is_large, get_budget_rows
from cohortline.models.hinge import fit_hyperplane, signed_blocks
from cohortline.models.training import (
    PARTITION_ROWS,
    ClassCounts,
    as_vector,
    partition_and_sort_by_id,
    label_column,
    get_row_id_columns,
)
from cohortline.operators.calibration import sigmoid
from cohortline.operators.encoding import Encoder
from cohortline.operators.evaluation import is_labelled
from cohortline.operators.geometry import rbf_kernel
from cohortline.operators.logistic import fit_logistic
from cohortline.report import log
from cohortline.runtime import materialize_preserving_layout, materialize

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are numerical noise.
MIN_EIGENVALUE_SHARE = 1e-8


def _sample_rows(train: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return a deterministic pseudorandom sample of up to ``n_rows`` rows."""
    return train.orderBy(
        F.xxhash64(F.lit(seed), *get_row_id_columns(train)), *get_row_id_columns(train)
    ).limit(n_rows)


@dataclass(frozen=True)
class KernelMap:
    """A feature map whose inner products approximate the RBF kernel, exp(-gamma * squared distance)."""

    encoder: Encoder
    gamma: float
    landmarks: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls, train: DataFrame, features: Features, n_landmarks: int, seed: int
    ) -> KernelMap:
        """Set gamma to 1 / (number of encoded columns * variance of all encoded values) and sample the landmarks."""
        encoder = Encoder.fit(train, features)
        encoded = encoder.columns()
        means, mean_squares = train.agg(
            F.array(*map(F.avg, encoded)), F.array(*[F.avg(x * x) for x in encoded])
        ).first()
        variance = statistics.fmean(mean_squares) - statistics.fmean(means) ** 2
        gamma = 1 / (len(encoded) * variance) if variance > 0 else 1.0

        landmarks = np.array(
            _sample_rows(train, n_landmarks, seed).select(*encoded).collect()
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            rbf_kernel(landmarks, landmarks, gamma)
        )
        mask = eigenvalues > MIN_EIGENVALUE_SHARE * eigenvalues.max()
        return cls(
            encoder,
            gamma,
            landmarks,
            eigenvectors[:, mask] / np.sqrt(eigenvalues[mask]),
        )

    def vector(self) -> Column:
        """Return the mapped features as the MLlib ``features`` column."""
        landmarks = self.landmarks
        gamma = self.gamma
        basis = self.basis

        @F.arrow_udf("array<double>")
        def map_features(encoded: pa.Array) -> pa.Array:
            mapped = (
                rbf_kernel(
                    encoded.flatten().to_numpy().reshape(len(encoded), -1),
                    landmarks,
                    gamma,
                )
                @ basis
            )
            offsets = np.arange(len(mapped) + 1, dtype=np.int32) * mapped.shape[1]
            return pa.ListArray.from_arrays(offsets, mapped.ravel())

        return as_vector(map_features(F.array(*self.encoder.columns())), basis.shape[1])

    def dot(self, weights: np.ndarray) -> Column:
        """Return the dot product of the mapped features and ``weights`` without building the feature vector."""
        landmarks = self.landmarks
        gamma = self.gamma
        landmark_weights = self.basis @ weights

        @F.arrow_udf("double")
        def weighted_sum(encoded: pa.Array) -> pa.Array:
            kernel = rbf_kernel(
                encoded.flatten().to_numpy().reshape(len(encoded), -1), landmarks, gamma
            )
            return pa.array((kernel * landmark_weights).sum(axis=1))

        return weighted_sum(F.array(*self.encoder.columns()))


@dataclass(frozen=True)
class KernelSvm:
    """A kernel SVM learner, configured by the hinge-loss ``cost`` C, landmark count and stopping criteria.

    Training time grows with the number of landmarks and rows. To limit it, set ``max_fit_rows`` to fit
    on a random sample of that many labelled rows. By default all labelled rows are used.
    """

    cost: float = 1.0
    n_landmarks: int = 256
    tolerance: float = 1e-3
    max_iterations: int = 100
    seed: int = SEED
    max_fit_rows: int | None = None
    partition_rows: int = PARTITION_ROWS

    def fit(self, train: DataFrame, features: Features) -> FittedSvm:
        if self.max_fit_rows is not None:
            train = materialize(
                _sample_rows(train.filter(is_labelled()), self.max_fit_rows, self.seed)
            )
        counts = ClassCounts.of(train).require_rows()
        # The basis amplifies rounding errors in the means, so they must also be summed in a deterministic order.
        train = materialize_preserving_layout(
            partition_and_sort_by_id(
                train, counts.partitions(partition_rows=self.partition_rows)
            )
        )
        kernel_map = KernelMap.fit(train, features, self.n_landmarks, self.seed)
        weights, intercept, converged = self._fit_plane(
            train, kernel_map, counts.n_rows
        )
        if not converged:
            log.warning(
                "the SVM has not converged after %d iterations; raise max_iterations",
                self.max_iterations,
            )

        margin = kernel_map.dot(weights) + intercept
        # Platt's label smoothing keeps the sigmoid coefficients finite even if the classes are perfectly separated.
        pos_label = (counts.positives + 1) / (counts.positives + 2)
        neg_label = 1 / (counts.negatives + 2)
        label = F.when(F.col("target") == 1, pos_label).otherwise(neg_label)
        platt_params, _ = fit_logistic(
            train, [margin, F.lit(1.0)], label, penalties=[0, 0], start=[1, 0]
        )
        return FittedSvm(margin, *platt_params.tolist())

    def _fit_plane(
        self, train: DataFrame, kernel_map: KernelMap, n_rows: int
    ) -> tuple[np.ndarray, float, bool]:
        """Fit a linear SVM on the mapped features and return ``(weights, intercept, converged)``."""
        if is_large(n_rows):
            kernel_params = kernel_map.landmarks, kernel_map.gamma, kernel_map.basis
            with BUDGET.admit(get_budget_rows(n_rows)), signed_blocks(
                train, kernel_map.encoder.columns()
            ) as blocks:
                return fit_hyperplane(
                    blocks,
                    *kernel_params,
                    self.cost,
                    self.tolerance,
                    self.max_iterations,
                )
        penalty = 1 / (self.cost * n_rows)
        estimator = LinearSVC(
            regParam=penalty,
            tol=self.tolerance,
            maxIter=self.max_iterations,
            standardization=False,
        )
        with BUDGET.admit(n_rows):
            model = estimator.fit(train.select(kernel_map.vector(), label_column()))
        return (
            model.coefficients.toArray(),
            model.intercept,
            model.summary().totalIterations < self.max_iterations,
        )


@dataclass(frozen=True)
class FittedSvm:
    """An SVM decision function with Platt scaling parameters fitted on the training margins."""

    margin: Column
    slope: float
    intercept: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``pred`` (from its sign) and ``proba``, which may disagree with ``pred`` near 0.5."""
        margin = F.col("margin")
        return df.withColumn("margin", self.margin).withColumns(
            {
                "pred": (margin > 0).cast("int"),
                "proba": sigmoid(self.slope * margin + self.intercept),
            }
        )
