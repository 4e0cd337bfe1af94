"""Distributed kernel SVM solver for large tables that avoids storing per-row kernel values.

The objective matches MLlib's linear SVM. The hinge loss is smoothed near the margin so that Newton's
method applies (Chapelle, 2007), and the smoothing width is reduced until its effect is negligible.
Each iteration is one Spark job over all rows, with tasks computing the kernel in small batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per batch, sized so that the kernel values fit in the CPU cache.
KERNEL_ROWS = 256

# Every row starts inside the smoothed region, which makes the first step a least-squares fit.
INITIAL_SMOOTHING_WIDTH = 2.0
WIDTH_REDUCTION_FACTOR = 4


@contextmanager
def signed_blocks(train: DataFrame, encoded: Sequence[Column]) -> Iterator[RDD]:
    """Yield a persisted RDD of matrices whose rows hold the label (-1 or 1) and the encoded features."""
    n_columns = 1 + len(encoded)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            if not np.isfinite(matrix).all():
                raise ValueError("feature values must not be null, NaN or infinite")
            yield pa.record_batch(
                {
                    "block": pa.array(
                        [matrix.tobytes()],
                        pa.large_binary() if large_types else pa.binary(),
                    )
                }
            )

    large_types = (
        train.sparkSession.conf.get(
            "spark.sql.execution.arrow.useLargeVarTypes"
        ).lower()
        == "true"
    )
    examples = train.select(2 * F.col("target").cast("double") - 1, *encoded)
    packed = (
        examples.toDF(*[f"column_{i}" for i in range(n_columns)])
        .mapInArrow(pack_batches, "block binary")
        .rdd
    )
    blocks = packed.map(lambda row: np.frombuffer(row.block).reshape(-1, n_columns))
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _loss_and_derivatives(
    blocks: RDD, landmarks: np.ndarray, gamma: float, weights: np.ndarray, width: float
) -> list:
    """Return the smoothed hinge loss, duality gap to the exact loss, gradient and Hessian, summed over all rows.

    ``weights`` holds one weight per landmark, followed by the intercept.
    """
    # One matrix product gives all kernel exponents. The last is 0, which yields the intercept's constant 1.
    exponents = gamma * np.vstack(
        [2 * landmarks.T, -np.ones(len(landmarks)), -(landmarks**2).sum(axis=1)]
    )
    exponents = np.pad(exponents, [(0, 0), (0, 1)])
    n_groups = math.isqrt(blocks.getNumPartitions())

    def aggregate_partition(
        partition_id: int, partition: Iterator[np.ndarray]
    ) -> Iterator[tuple]:
        loss = 0.0
        gap = 0.0
        gradient = np.zeros(len(weights))
        gram_matrix = np.zeros((len(weights),) * 2)
        for block in partition:
            points = np.column_stack(
                [block[:, 1:], (block[:, 1:] ** 2).sum(axis=1), np.ones(len(block))]
            )
            buffer = []
            for start in range(0, len(block), KERNEL_ROWS):
                labels = block[start : start + KERNEL_ROWS, 0]
                kernel = points[start : start + KERNEL_ROWS] @ exponents
                violations = 1 - labels * (np.exp(kernel, out=kernel) @ weights)
                slopes = np.clip(0.5 + violations / (2 * width), 0, 1)
                loss += slopes @ (violations + width * (1 - slopes))
                gap += ((violations > 0) - slopes) @ violations
                gradient -= (labels * slopes) @ kernel
                buffer.append(kernel[np.abs(violations) < width])
                if sum(map(len, buffer)) >= KERNEL_ROWS or start + KERNEL_ROWS >= len(
                    block
                ):
                    near_margin, buffer = np.concatenate(buffer), []
                    gram_matrix += near_margin.T @ near_margin
        yield partition_id % n_groups, (
            partition_id,
            [loss, gap, gradient, gram_matrix / (2 * width)],
        )

    def sum_in_order(partial_sums: Iterator[tuple[int, list]]) -> list:
        """Sum in index order rather than arrival order so that floating-point rounding is deterministic."""
        return [
            sum(parts)
            for parts in zip(*(sums for _, sums in sorted(partial_sums)), strict=True)
        ]

    grouped = (
        blocks.mapPartitionsWithIndex(aggregate_partition)
        .groupByKey(n_groups, int)
        .mapValues(sum_in_order)
    )
    totals = sum_in_order(grouped.collect())
    grouped.cleanShuffleDependencies()
    return totals


def fit_hyperplane(
    blocks: RDD,
    landmarks: np.ndarray,
    gamma: float,
    basis: np.ndarray,
    cost: float,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, float, bool]:
    """Minimise ``cost`` times the hinge loss plus half the squared L2 norm of the weights. Return the weights
    in ``basis`` coordinates, the intercept, and whether the objective converged within the relative ``tolerance``.
    """
    transform = np.pad(basis, (0, 1))
    transform[-1, -1] = 1
    l2_mask = np.append(np.ones(basis.shape[1]), 0)
    params = np.zeros(len(l2_mask))
    step = 0.0
    best_objective = math.inf
    width = INITIAL_SMOOTHING_WIDTH
    for _ in range(max_steps):
        trial = params + step
        loss, gap, gradient, hessian = _loss_and_derivatives(
            blocks, landmarks, gamma, transform @ trial, width
        )
        objective = cost * loss + trial**2 @ l2_mask / 2
        gradient = cost * gradient @ transform + trial * l2_mask
        if objective > best_objective:
            step /= 2
            continue
        # Apply the L2 curvature to the intercept too, so the step is defined even if no row is near the margin.
        eigenvalues, eigenvectors = np.linalg.eigh(
            cost * transform.T @ hessian @ transform
        )
        params, best_objective = trial, objective
        step = -eigenvectors @ (
            gradient @ eigenvectors / (np.maximum(eigenvalues, 0) + 1)
        )
        expected_decrease = -gradient @ step
        if expected_decrease + cost * gap <= tolerance * objective:
            return params[:-1], float(params[-1]), True
        if expected_decrease <= cost * gap:
            step = 0.0
            best_objective = math.inf
            width = width / WIDTH_REDUCTION_FACTOR
    return params[:-1], float(params[-1]), False
