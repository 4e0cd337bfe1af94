"""Split delimited lines into fields.

Spark's CSV reader coerces every line to one schema and hides the original field count. Each source
file has its own layout and lines with extra fields must be rejected, so the fields are kept as an
array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def _split_on(line: Column, separator: str) -> Column:
    pattern = rf'{separator}((?:"{_QUOTED_TEXT})?+[^{separator}]*+)'
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(pattern)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, separator)
    )


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line on ``;`` or ``,``, preserving quotes.

    A field is quoted only if its first character is a quote, and an unterminated quoted field runs
    to the end of the line. Empty fields are preserved, including trailing ones.
    """
    return F.when(separator == ";", _split_on(line, ";")).otherwise(
        _split_on(line, ",")
    )


def field_text(field: Column) -> Column:
    """Unquote a field, preserving whitespace. Return null if it is empty."""
    pattern = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.when(
        ~field.isin('"', '""'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    )
    return F.when(field.startswith('"'), unquoted).when(
        F.octet_length(field) > 0, field
    )
