"""Tests for train/test split and oversampling diagnostics against in-memory reference computations."""

import numpy as np
import pandas as pd
import pytest

from cohortline.operators.diagnostics import compare_distributions, split_overlap
from cohortline.operators.frames import create_local_frame
from cohortline.plans import balancing, features
from tests.comparison import assert_rows_equal


def test_compares_identical_disjoint_and_empty_distributions(spark):
    schema = "same double, apart double, empty double"
    first_df = create_local_frame(spark, [(1.0, 1.0, 1.0), (2.0, 2.0, None)], schema)
    second_df = create_local_frame(
        spark, [(1.0, 3.0, None), (2.0, 5.0, None)] * 2, schema
    )
    assert_rows_equal(
        compare_distributions(
            {"first": first_df, "second": second_df}, first_df.columns
        ),
        [
            ("same", 2, 4, 1.5, 1.5, 0.0),
            ("apart", 2, 4, 1.5, 4.0, 1.0),
            ("empty", 1, 0, 1.0, None, None),
        ],
    )


def test_fidelity_report_matches_reference_statistics(spark, odd_dir):
    synthetic = balancing.synthetic_minority_rows(spark, odd_dir).toPandas()
    pdf = pd.read_parquet(f"{odd_dir}/feature_rows.parquet")
    real = pdf[(pdf.anio < 2025) & (pdf.target == synthetic.target[0])]
    report = balancing.synthetic_fidelity_report(spark, odd_dir).collect()
    assert len(report) == 10
    for feature, *actual in report:
        first, second = real[feature].to_numpy(), synthetic[feature].to_numpy()
        cdf_diffs = [
            np.mean(first <= value) - np.mean(second <= value)
            for value in (*first, *second)
        ]
        assert actual == pytest.approx(
            [
                len(first),
                len(second),
                first.mean(),
                second.mean(),
                np.abs(cdf_diffs).max(),
            ]
        )


def test_split_overlap_requires_same_caseid_and_year(spark):
    subsets_by_key = {
        (2024, "both"): ["train", "test", "test"],
        (2024, "one side"): ["test", "test"],
        (2024, None): ["train", "test"],
        (2025, "one side"): ["train"],
    }
    rows = [
        (*key, subset) for key, subsets in subsets_by_key.items() for subset in subsets
    ]
    overlap_df = split_overlap(
        create_local_frame(spark, rows, "anio int, caseid string, subset string")
    )
    assert_rows_equal(
        overlap_df, [(2024, 2, 2, 1, 5, 2, 0.4), (2025, 1, 0, 0, 0, 0, None)]
    )


def test_overlap_audit_matches_stratified_split(spark, medium_dir):
    split_pdf = features.stratified_split(spark, medium_dir).toPandas()
    cohort_pdf = pd.read_parquet(f"{medium_dir}/cohort_rows.parquet").merge(
        split_pdf, on="row_id"
    )
    expected = (
        (cohort_pdf.groupby(["anio", "caseid"]).subset.nunique() == 2)
        .groupby("anio")
        .sum()
        .to_dict()
    )
    audit_df = features.split_overlap_audit(spark, medium_dir)
    assert dict(audit_df.select("anio", "women_on_both_sides").collect()) == expected
