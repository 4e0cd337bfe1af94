"""DuckDB SQL fragments for parsing text cells, shared by the other ``*_sql`` modules."""

from __future__ import annotations


def trimmed(cell: str) -> str:
    return f"regexp_replace({cell}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def number(cell: str) -> str:
    value = f"try_cast({trimmed(cell)} AS DOUBLE)"
    is_numeric = f"regexp_full_match({trimmed(cell)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END)"


def measure(cell: str) -> str:
    return number(f"replace({cell}, ',', '.')")


def integer(cell: str, integer_type: str = "INTEGER") -> str:
    return f"(CASE WHEN {number(cell)} % 1 = 0 THEN try_cast({number(cell)} AS {integer_type}) END)"


def household(cell: str) -> str:
    return f"(CASE WHEN regexp_full_match({trimmed(cell)}, '[0-9]+') THEN try_cast({trimmed(cell)} AS BIGINT) END)"


def body_mass_index() -> str:
    bmi = f"{measure('qs900')} / nullif(pow({measure('qs901')} / 100, 2), 0)"
    return f"(CASE WHEN {bmi} BETWEEN 10 AND 70 THEN {bmi} END)"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
