"""Tests that the large-table SVM minimises MLlib's objective without materialising the kernel matrix."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from cohortline.models import budget, hinge
from cohortline.models.kernel_svm import KernelMap, KernelSvm
from cohortline.models.training import label_column
from cohortline.operators.geometry import rbf_kernel
from tests.samples import TOY_FEATURES, make_df, pairwise_auc, make_toy_rows


def test_large_table_fit_does_not_materialize_kernel(spark, monkeypatch):
    monkeypatch.setattr(KernelMap, "vector", None)
    fitted = KernelSvm().fit(make_df(spark, make_toy_rows(101_000)), TOY_FEATURES)
    scored = fitted.score(make_df(spark, make_toy_rows(500, seed=1))).toPandas()
    assert pairwise_auc(scored) > 0.98 and (scored.pred == scored.target).mean() > 0.93


def test_fit_hyperplane_matches_mllib_objective_and_is_deterministic(spark):
    toy = make_toy_rows(1500).assign(
        target=lambda pdf: pdf.target.mask(pdf.row_id % 7 == 0, 1)
    )
    df = make_df(spark, toy).repartition(4, "row_id").sortWithinPartitions("row_id")
    kernel_map = KernelMap.fit(df, TOY_FEATURES, 24, 0)
    values = np.array(df.select("target", *kernel_map.encoder.columns()).collect())
    kernel_features = (
        rbf_kernel(values[:, 1:], kernel_map.landmarks, kernel_map.gamma)
        @ kernel_map.basis
    )

    def objective(weights, intercept):
        margin_violations = 1 - (2 * values[:, 0] - 1) * (
            kernel_features @ weights + intercept
        )
        return 0.5 * np.maximum(margin_violations, 0).sum() + weights @ weights / 2

    estimator = LinearSVC(regParam=1 / (0.5 * 1500), tol=1e-5, standardization=False)
    mllib_model = estimator.fit(df.select(kernel_map.vector(), label_column()))
    with hinge.signed_blocks(df, kernel_map.encoder.columns()) as blocks:
        fit_args = (
            blocks,
            kernel_map.landmarks,
            kernel_map.gamma,
            kernel_map.basis,
            0.5,
            1e-3,
        )
        weights, intercept, converged = hinge.fit_hyperplane(*fit_args, 100)
        truncated_fit = hinge.fit_hyperplane(*fit_args, 2)
        repeated_fit = hinge.fit_hyperplane(*fit_args, 2)
    mllib_objective = objective(
        mllib_model.coefficients.toArray(), mllib_model.intercept
    )
    assert converged and objective(weights, intercept) == pytest.approx(
        mllib_objective, rel=1e-3
    )
    assert not truncated_fit[2]
    np.testing.assert_equal(truncated_fit, repeated_fit)


def test_large_single_class_table_predicts_that_class(spark, monkeypatch):
    monkeypatch.setattr(budget, "MAX_UNBINNED_ROWS", 0)
    df = make_df(spark, make_toy_rows(200).assign(target=1))
    scored = (
        KernelSvm(n_landmarks=8, max_iterations=10)
        .fit(df, TOY_FEATURES)
        .score(df)
        .toPandas()
    )
    assert (scored.pred == 1).all() and (scored.proba > 0.9).all()
