"""Readers and writers for the CSV and Parquet datasets passed between jobs."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.errors import MissingInputError
from cohortline.operators.columns import conform_schema
from cohortline.operators.frames import to_schema_string, union_by_name
from cohortline.runtime import map_concurrently
from cohortline.sources import filesystem
from cohortline.sources.outputs import WITHDRAWN_MARKER, replacing

# Well below the row limit of a spreadsheet worksheet.
CSV_ROWS_PER_FILE = 500_000
MAX_UNSPLIT_BYTES = 256 << 20

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Quotes are doubled inside quoted fields, and leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    frame: DataFrame,
    path: str,
    byte_order_mark: bool = False,
    only_its_years: bool = False,
) -> None:
    """Write a directory of UTF-8 CSV part files, each with a header, overwriting existing output.

    A ``byte_order_mark`` lets spreadsheet programs recognise the encoding. With ``only_its_years``,
    the output is partitioned as ``anio=<year>`` and only the partitions present in ``frame`` are overwritten.
    """
    if byte_order_mark:
        frame = frame.toDF(BYTE_ORDER_MARK + frame.columns[0], *frame.columns[1:])
    with replacing(frame, path, only_its_years) as writer:
        # A comment character at the start of a line forces quoting, so use one that needs quoting anyway.
        writer.options(
            **_CSV_DIALECT,
            emptyValue="",
            comment="\r",
            maxRecordsPerFile=CSV_ROWS_PER_FILE,
        ).csv(path)


def write_parquet_years(frame: DataFrame, path: str) -> None:
    """Write a Parquet table partitioned by year, overwriting only the partitions present in ``frame``."""
    with replacing(frame, path, only_its_years=True) as writer:
        writer.parquet(path)


def store(frame: DataFrame, path: str, by_year: bool = False) -> DataFrame:
    """Write a Parquet table, overwriting existing output, and read it back."""
    with replacing(frame, path) as writer:
        (writer.partitionBy("anio") if by_year else writer).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, path) and (
        filesystem.find_first_data_file(spark, path) or ""
    ).endswith(".parquet")


def _list_csv_parts(spark: SparkSession, path: str) -> dict[str, int]:
    parts = (
        filesystem.list_data_files(spark, path, unless=WITHDRAWN_MARKER)
        if filesystem.exists(spark, path)
        else {}
    )
    return {part: size for part, size in parts.items() if size}


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a data file, or a directory containing one that has not been withdrawn."""
    return _is_parquet(spark, path) or bool(_list_csv_parts(spark, path))


def _needs_splitting(spark: SparkSession, parts: Mapping[str, int]) -> bool:
    """Return whether a part file is too large for one task and no multiline quoted value prevents splitting."""
    if max(parts.values()) <= MAX_UNSPLIT_BYTES:
        return False
    return (
        spark.read.text(list(parts))
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a file or directory of UTF-8 CSV with headers, with or without byte order marks.

    Part files are unioned by column name, with nulls for missing columns. Columns are read as strings
    unless ``types`` maps the lowercase names of the columns to select to their original types.
    """
    if not (parts := _list_csv_parts(spark, path)):
        raise MissingInputError(
            f"no data set at {path}; run the job that writes it first"
        )
    headers = map_concurrently(
        spark, lambda part: filesystem.read_first_line(spark, part, "UTF-8"), parts
    )
    parts_by_header = defaultdict(list)
    for part, header in zip(parts, headers, strict=True):
        parts_by_header[header.removeprefix(BYTE_ORDER_MARK)].append(part)
    options = _CSV_DIALECT | {"multiLine": not _needs_splitting(spark, parts)}
    if filesystem.is_dir(spark, path):
        options["basePath"] = path

    def read_parts(header: str) -> DataFrame:
        col_names = next(csv.reader([header if types is None else header.lower()]))
        schema = to_schema_string(
            {name: (types or {}).get(name, "string") for name in col_names}
        )
        return spark.read.options(**options).csv(parts_by_header[header], schema)

    df = union_by_name(map(read_parts, parts_by_header))
    return df if types is None else conform_schema(df, types).select(*types)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV dataset and lowercase its column names."""
    df = spark.read.parquet(path) if _is_parquet(spark, path) else read_csv(spark, path)
    return df.toDF(*[name.lower() for name in df.columns])
