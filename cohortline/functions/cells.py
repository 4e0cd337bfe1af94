"""Parse values from string columns. Each function takes a column name.

Spark's built-in casts accept ``nan``, ``inf`` and ``3d``, and reject other malformed input by
throwing an exception, which is expensive even when ``try_cast`` suppresses it. These parsers accept
only finite ASCII decimal numbers and validate each value before casting it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = r"^\s*+\z"
_DIGITS = r"^\s*+\d++\s*+\z"
_SIGNED_DIGITS = r"^\s*+[+-]?\d++\s*+\z"
_NUMERAL = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_EXACT_DOUBLE_LIMIT = 2**53


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(name: str) -> Column:
    """Check whether the string is empty or contains only ASCII whitespace."""
    return F.col(name).rlike(_BLANK)


def is_integer_text(name: str) -> Column:
    """Check whether the string is an integer literal: digits with an optional sign."""
    return F.col(name).rlike(_SIGNED_DIGITS)


def is_finite(name: str) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(name) < math.inf


def _parse_cell(col_sql: str, condition_sql: str, value_sql: str) -> Column:
    """Parse a cell, skipping the regex for single-byte values since most answers are one digit or space."""
    digit_sql = (
        f"try_cast(if({col_sql} >= '0' AND {col_sql} <= '9', {col_sql}, NULL) AS int)"
    )
    return F.expr(
        f"CASE WHEN octet_length({col_sql}) < 2 THEN {digit_sql} WHEN {condition_sql} THEN {value_sql} END"
    )


def parse_double(name: str, decimal_comma: bool = False) -> Column:
    """Parse a string column as a double, optionally treating commas as decimal points."""
    col_sql = quoted(name)
    text_sql = f"replace({col_sql}, ',', '.')" if decimal_comma else col_sql
    double_sql = f"try_cast({text_sql} AS double)"
    return _parse_cell(
        col_sql,
        f"{text_sql} RLIKE r'{_NUMERAL}' AND abs({double_sql}) < double('infinity')",
        double_sql,
    )


def parse_integer(name: str, integer_type: str = "int") -> Column:
    """Parse a string column as ``int`` or ``bigint``, returning null for fractional values or on overflow."""
    col_sql = quoted(name)
    double_sql = f"try_cast({col_sql} AS double)"
    integer_sql = f"try_cast({double_sql} AS {integer_type})"
    if integer_type == "bigint":
        decimal_sql = f"try_cast({col_sql} AS decimal(38, 18))"
        bigint_sql = (
            f"if({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS bigint), NULL)"
        )
        integer_sql = f"if(abs({double_sql}) < {_EXACT_DOUBLE_LIMIT}, {integer_sql}, {bigint_sql})"
    return _parse_cell(
        col_sql, f"{col_sql} RLIKE r'{_NUMERAL}' AND {double_sql} % 1 = 0", integer_sql
    )


def parse_household_id(name: str) -> Column:
    """Parse a household ID as ``bigint`` to normalise padding and leading zeros."""
    return F.expr(
        f"if({quoted(name)} RLIKE r'{_DIGITS}', try_cast({quoted(name)} AS bigint), NULL)"
    )
