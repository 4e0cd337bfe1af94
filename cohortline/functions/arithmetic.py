"""Safe division and other small numeric helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is zero or null."""
    return F.try_divide(numerator * 100.0, denominator)


def total(value: Column | str) -> Column:
    """Return the sum of ``value``, or 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def deviation(value: Column | str) -> Column:
    """Return the population standard deviation, forced to 0 for constant input to avoid rounding error."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal, passing all values to Spark in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
