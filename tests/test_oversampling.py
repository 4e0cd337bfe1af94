"""Tests for synthetic minority oversampling against brute-force neighbours and category votes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortline.catalog import MODEL_FEATURES
from cohortline.errors import MissingInputError, UnusableInputError
from cohortline.jobs.balancing import balance_training, read_balanced
from cohortline.operators.oversampling import MinorityClass, oversample
from cohortline.plans.balancing import synthetic_minority_rows
from cohortline.plans.balancing_sql import CATEGORY_VOTES_SQL, MINORITY_NEIGHBOURS_SQL
from tests.comparison import assert_rows_equal, run_sql
from tests.samples import TOY_FEATURES, make_df, make_toy_rows

CONTINUOUS = list(MODEL_FEATURES.continuous)
CATEGORICAL = list(MODEL_FEATURES.categorical)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_synthetic_rows_interpolate_exact_neighbours_and_use_majority_categories(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train = (
        pd.read_parquet(f"{data_dir}/feature_rows.parquet")
        .query("anio < 2025")
        .set_index("row_id")
    )
    class_counts = train.target.value_counts()
    synthetic = synthetic_minority_rows(spark, data_dir).toPandas()
    assert sorted(synthetic.synthetic_no) == list(
        range(1, class_counts.max() - class_counts.min() + 1)
    )
    assert set(synthetic.target) == {class_counts.idxmin()}

    ranks = {
        (row_id, other_id): rank
        for row_id, rank, other_id, _ in run_sql(MINORITY_NEIGHBOURS_SQL, data_dir)[1]
    }
    assert {
        ranks[pair]
        for pair in zip(synthetic.base_id, synthetic.neighbour_id, strict=True)
    } == {1, 2, 3, 4, 5}
    base, neighbour = (
        train.loc[ids, CONTINUOUS].values
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    assert np.array_equal(
        synthetic[CONTINUOUS].values,
        base + synthetic[["fraction"]].values * (neighbour - base),
    )
    assert synthetic.fraction.between(
        0, 1, inclusive="left"
    ).all() and synthetic.fraction.mean() == pytest.approx(0.5, abs=0.1)
    votes = {
        row[0]: list(row[1:-1]) for row in run_sql(CATEGORY_VOTES_SQL, data_dir)[1]
    }
    assert synthetic[CATEGORICAL].values.tolist() == [
        votes[base_id] for base_id in synthetic.base_id
    ]


@pytest.mark.parametrize("n_rare, n_added", [(0, 0), (1, 0), (2, 16), (10, 0)])
def test_oversample_handles_tiny_minority_and_balanced_classes(spark, n_rare, n_added):
    df = make_df(spark, make_toy_rows(20)).withColumn(
        "target", (F.col("row_id") < n_rare).cast("int")
    )
    assert (
        sorted(row.synthetic for row in oversample(df, TOY_FEATURES).collect())
        == [False] * 20 + [True] * n_added
    )


def test_standardise_weights_numeric_features_by_inverse_variance(spark):
    pdf = make_toy_rows(200).assign(noise=lambda toy: 1000 * toy.noise)
    metric = MinorityClass.of(
        make_df(spark, pdf), TOY_FEATURES, standardise=True
    ).metric
    assert metric.numeric == pytest.approx(
        dict(1 / pdf[pdf.target == 1][list(TOY_FEATURES.continuous)].var(ddof=0))
    )
    assert metric.categorical == {"group": 1.0}


def test_held_out_rows_are_unchanged_and_do_not_leak_into_synthetic_rows(
    spark, tmp_path
):
    pdf = make_toy_rows(300).drop(columns="anio")
    pdf.to_parquet(tmp_path / "first.parquet")
    report = balance_training(spark, f"{tmp_path}/first.parquet", f"{tmp_path}/first")
    balanced_df = read_balanced(spark, f"{tmp_path}/first")
    assert_rows_equal(
        balanced_df.where("NOT synthetic").select(*pdf.columns),
        make_df(spark, pdf).collect(),
    )
    assert {
        row["pct_after"] for row in report["classes"] if row["subset"] == "train"
    } == {50.0}

    split = balanced_df.where("NOT synthetic").select("row_id", "subset").toPandas()
    split.to_parquet(tmp_path / "split.parquet")
    pdf.loc[pdf.row_id.isin(split.row_id[split.subset == "test"]), "signal"] = 99.0
    pdf[::-1].to_csv(tmp_path / "second.csv", index=False)
    balance_training(
        spark,
        f"{tmp_path}/second.csv",
        f"{tmp_path}/second",
        f"{tmp_path}/split.parquet",
    )
    synthetic = balanced_df.where("synthetic").collect()
    assert len(synthetic) == report["synthetic_rows"] > 0
    assert_rows_equal(
        read_balanced(spark, f"{tmp_path}/second").where("synthetic"), synthetic
    )


def test_missing_input_or_null_values_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no data set"):
        balance_training(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    make_toy_rows(9).assign(noise=[None, *range(8)]).to_parquet(
        tmp_path / "gappy.parquet"
    )
    with pytest.raises(UnusableInputError, match="noise has 1 gaps"):
        balance_training(spark, f"{tmp_path}/gappy.parquet", f"{tmp_path}/out")
