"""Read Parquet tables from a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import RECORD_SCHEMAS
from cohortline.operators.columns import cast_records
from cohortline.runtime import map_concurrently
from cohortline.sources import filesystem
from cohortline.sources.outputs import OWNER_MARKER


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables with their stored schemas and return them keyed by name."""
    names = list(names)
    tables = map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )
    return dict(zip(names, tables, strict=True))


def read_modules(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read questionnaire modules, cast their string answers to numeric types and return them keyed by name.

    Tables written by ``load-modules`` are already typed, and tables with no known schema are returned unchanged.
    """

    def read_module(name: str) -> DataFrame:
        if filesystem.exists(spark, f"{data_dir}/{name}/{OWNER_MARKER}"):
            return spark.read.parquet(f"{data_dir}/{name}")
        df = read_table(spark, data_dir, name)
        return cast_records(df, name) if name in RECORD_SCHEMAS else df

    names = list(names)
    return dict(zip(names, map_concurrently(spark, read_module, names), strict=True))
