"""Tests for bucketed running totals, medians and row numbers against their single-partition equivalents."""

import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortline.operators import ordering
from cohortline.operators.frames import create_local_frame
from tests.comparison import assert_rows_equal
from tests.samples import make_df


@pytest.fixture(
    autouse=True, params=[3, ordering.BUCKET_ROWS], ids=["many buckets", "one bucket"]
)
def bucket_rows(request, monkeypatch):
    monkeypatch.setattr(ordering, "BUCKET_ROWS", request.param)


def test_running_totals_match_window_aggregation(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=900), rng.normal(size=100) * 1e-200])
    groups = rng.choice(["a", "a", "b", None], 1000)
    df = make_df(
        spark, {"group": groups, "value": values, "n": rng.integers(0, 9, 1000)}
    )
    window = Window.partitionBy("group")
    expected = df.select(
        "*",
        F.sum("n").over(window.orderBy("value")) - F.col("n"),
        F.sum("n").over(window),
    )
    assert_rows_equal(
        ordering.running_totals(df, ["group"], ["value"], ["n"]), expected.collect()
    )


def test_medians_and_modes_are_exact(spark):
    samples = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "odd": [5.0, -1.0, 2.0],
        "single": [7.0],
        "tied modes": [3.0, 3.0, 1.0, 1.0, 2.0, 9.0],
        "two halves": [0.0] * 50 + [1.0] * 50,
        "signed zeros": [-0.0, 0.0, 4.0],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    counts_df = ordering.cumulative_value_counts(
        create_local_frame(spark, rows, "name string, value double"), ["name"]
    )
    expected = [
        (name, statistics.median(values), min(statistics.multimode(values)))
        for name, values in samples.items()
    ]
    assert_rows_equal(
        counts_df.groupBy("name").agg(ordering.median(), ordering.mode()), expected
    )


def test_row_ids_are_consecutive_and_depend_only_on_content(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COPIES_PER_RUN", 7)
    rows = (
        [("copy", "copy")] * 50
        + [("x", None), (None, "x"), (None, None)]
        + [(str(n), "") for n in range(100)]
    )
    numbered = ordering.assign_row_ids(
        create_local_frame(spark, rows, "a string, b string")
    ).collect()
    assert sorted(row.row_id for row in numbered) == list(range(1, len(rows) + 1))
    assert Counter(row[1:] for row in numbered) == Counter(rows)
    assert_rows_equal(
        ordering.assign_row_ids(
            create_local_frame(spark, rows[::-1], "a string, b string").repartition(3)
        ),
        numbered,
    )
