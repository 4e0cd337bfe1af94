"""Cast DataFrame columns to their declared types, regardless of the input schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import BODY_MEASURES, RECORD_SCHEMAS
from cohortline.errors import MissingInputError
from cohortline.functions.cells import (
    parse_household_id,
    parse_integer,
    is_finite,
    parse_double,
    quoted,
)


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given column names that are missing from the DataFrame."""
    existing_cols = set(df.columns)
    return [name for name in columns if name not in existing_cols]


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    if missing := missing_columns(df, columns):
        raise MissingInputError(f"{input_name} lacks the columns {', '.join(missing)}")


def cast_column(
    name: str, source_type: str | None, target_type: str, decimal_comma: bool = False
) -> Column:
    """Cast a column from ``source_type`` to ``target_type``; ``source_type`` is ``None`` for a missing column."""
    if source_type is None:
        return F.lit(None).cast(target_type)
    if source_type == "string" and target_type == "double":
        return parse_double(name, decimal_comma)
    if source_type == "string" and target_type in ("int", "bigint"):
        return parse_integer(name, target_type)
    value = F.expr(f"try_cast({quoted(name)} AS {target_type})")
    return (
        F.when(is_finite(name), value) if source_type in ("float", "double") else value
    )


def conform_schema(
    df: DataFrame,
    types: Mapping[str, str],
    decimal_commas: Collection[str] = BODY_MEASURES,
) -> DataFrame:
    """Cast the given columns to their declared types, leaving other columns unchanged.

    Strings are parsed. Invalid values, NaN and infinities become null, and missing columns are added as null.
    """
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: cast_column(
                name, source_types.get(name), target_type, name in decimal_commas
            )
            for name, target_type in types.items()
            if source_types.get(name) != target_type or target_type == "double"
        }
    )


def with_household(records: DataFrame) -> DataFrame:
    """Add the numeric join key ``household`` if the DataFrame has an ``hhid`` column."""
    return (
        records.withColumn("household", parse_household_id("hhid"))
        if "hhid" in records.columns
        else records
    )


def cast_records(records: DataFrame, module: str) -> DataFrame:
    """Cast module or programme records to their declared schema and add the household number."""
    return with_household(conform_schema(records, RECORD_SCHEMAS[module]))
