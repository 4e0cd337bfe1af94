"""Assertion helpers that compare a DataFrame with expected rows or with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        round(value, 7) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        actual, sorted(map(tuple, expected), key=_sort_key), strict=True
    ):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_rows_equal(df, rows)
