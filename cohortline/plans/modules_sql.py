"""DuckDB SQL versions of the data quality checks on received modules."""

from cohortline.catalog import BODY_MEASURES, FOLLOW_UP_DEPENDENCIES, MODULE_KEYS
from cohortline.plans.cells_sql import household, measure, number, trimmed, union_all
from cohortline.plans.modules import HEALTH_ANSWERS

YEAR_CHECK_SQL = union_all(
    f"""SELECT '{module}' AS module_name, anio, count(*) AS n_rows, count(*) FILTER (id1 <> anio) AS n_wrong,
           count(*) FILTER (id1 IS NULL) AS n_null, list_sort(list_distinct(list(id1))) AS id1_values,
           bool_and(id1 IS NOT DISTINCT FROM anio) AS ok
        FROM {module} GROUP BY anio"""
    for module in MODULE_KEYS
)

YEAR_OVERLAP_SQL = """
WITH year_pairs AS (
    SELECT history_year, unnest((SELECT list(DISTINCT anio) FROM women)) AS women_year
    FROM (SELECT DISTINCT anio AS history_year FROM histories)),
counted AS (
    SELECT *, (SELECT count(DISTINCT caseid) FROM histories WHERE anio = history_year) AS history_cases,
           (SELECT count(DISTINCT caseid) FROM women WHERE anio = women_year) AS women_cases,
           (SELECT count(DISTINCT caseid) FROM histories h JOIN women w USING (caseid)
            WHERE h.anio = history_year AND w.anio = women_year) AS shared_cases
    FROM year_pairs)
SELECT *, shared_cases / nullif(history_cases, 0) AS match_share,
       row_number() OVER (PARTITION BY history_year ORDER BY shared_cases DESC, women_year) = 1 AS best_match
FROM counted
"""

_TEXT_ANSWERS = {
    "women": ["v012"],
    "histories": ["v201", "v213", "v228", "v233"],
    "health": BODY_MEASURES,
}
COERCION_AUDIT_SQL = union_all(
    f"""SELECT '{name}' AS variable_name, anio, count(*) FILTER (cell IS NULL) AS n_null,
           count(*) FILTER (cell = '') AS n_blank, count(parsed) AS n_number,
           count(*) FILTER (cell <> '' AND parsed IS NULL) AS n_junk,
           count(parsed) FILTER (contains(cell, ',')) AS n_comma, min(parsed) AS min_value, max(parsed) AS max_value
        FROM (SELECT anio, {trimmed(name)} AS cell, {(measure if name in BODY_MEASURES else number)(name)} AS parsed
              FROM {module})
        GROUP BY anio"""
    for module, column_names in _TEXT_ANSWERS.items()
    for name in column_names
)

_HEALTH_BY_NUMBER = (
    f"(SELECT * EXCLUDE (hhid), {household('hhid')} AS household FROM health)"
)
KEY_AUDIT_SQL = union_all(f"""WITH variants AS (
            SELECT * EXCLUDE (received_at), count(*) AS n
            FROM {_HEALTH_BY_NUMBER if module == "health" else module} GROUP BY ALL),
        per_key AS (
            SELECT anio, {" AND ".join(f"{key} IS NOT NULL" for key in keys)} AS keyed,
                   sum(n)::BIGINT AS n, count(*) AS n_variants
            FROM variants GROUP BY anio, {", ".join(keys)})
        SELECT '{module}' AS module_name, anio, sum(n)::BIGINT AS n_rows,
               coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
               count(*) FILTER (keyed) AS distinct_keys, count(*) FILTER (keyed AND n > 1) AS repeated_keys,
               count(*) FILTER (keyed AND n_variants > 1) AS conflicting_keys,
               coalesce(max(n) FILTER (keyed), 0) AS max_rows_per_key
        FROM per_key GROUP BY anio""" for module, keys in MODULE_KEYS.items())

DEAD_COLUMNS_SQL = union_all(
    f"""SELECT '{name}' AS variable_name, coalesce(sum(n), 0)::BIGINT AS n_filled,
           (count(*) FILTER (n > 0))::INTEGER AS n_years_filled,
           coalesce(list(anio ORDER BY anio) FILTER (n = 0), []) AS empty_years, coalesce(sum(n), 0) = 0 AS dead
        FROM (SELECT anio, count(*) FILTER ({trimmed(f"{name}::VARCHAR")} <> '') AS n FROM health GROUP BY anio)"""
    for name in HEALTH_ANSWERS
)

SKIP_PATTERNS_SQL = union_all(
    f"""SELECT anio, '{question}' AS question, count(*) FILTER (due AND answered) AS n_answered,
           count(*) FILTER (due AND NOT answered) AS n_missing,
           count(*) FILTER (NOT due AND NOT answered) AS n_skipped,
           count(*) FILTER (NOT due AND answered) AS n_unexpected,
           avg((NOT answered)::INTEGER) FILTER (due) AS missing_rate
        FROM (SELECT anio, {filter_question} IS NOT DISTINCT FROM 1 AS due, {question} IS NOT NULL AS answered FROM health)
        GROUP BY anio"""
    for question, filter_question in FOLLOW_UP_DEPENDENCIES.items()
)

LATEST_PREGNANCIES_SQL = """
SELECT anio, caseid, midx, m14, count(DISTINCT midx) OVER (PARTITION BY anio, caseid) AS n_pregnancies,
       count(*) OVER (PARTITION BY anio, caseid, midx) AS n_tied
FROM pregnancies WHERE caseid IS NOT NULL AND midx IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY anio, caseid ORDER BY midx, received_at DESC, m14 DESC NULLS LAST) = 1
"""

CURRENT_HISTORIES_SQL = """
SELECT anio, caseid, id1, v201, v213, v222, v228, v233, v234, v302, v313
FROM histories WHERE caseid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY anio, caseid
    ORDER BY received_at DESC, v201 DESC NULLS LAST, v213 DESC NULLS LAST, v222 DESC NULLS LAST, v228 DESC NULLS LAST,
             v233 DESC NULLS LAST, v234 DESC NULLS LAST, v302 DESC NULLS LAST, v313 DESC NULLS LAST,
             id1 DESC NULLS LAST) = 1
"""
