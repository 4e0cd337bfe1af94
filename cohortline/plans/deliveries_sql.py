"""DuckDB SQL versions of the delivery queries, reading directly from the file and line tables."""

from cohortline.catalog import (
    BODY_MEASURES,
    PROGRAMMES,
    RECORD_SCHEMAS,
    get_header_mapping,
)
from cohortline.plans.cells_sql import (
    household,
    integer,
    measure,
    number,
    trimmed,
    union_all,
)
from cohortline.plans.cohorts_sql import COHORT_COLUMNS, LINKAGE_STEPS


def _split_fields(line: str) -> str:
    """Build a SQL expression that splits a CSV line into unquoted fields, with empty fields as null."""
    when_clauses = " ".join(
        f"""WHEN '{sep}' THEN regexp_extract_all('{sep}' || {line}, '{sep}("(?:[^"]|"")*"?[^{sep}]*|[^{sep}]*)', 1)"""
        for sep in ",;"
    )
    quoted_text, suffix = (
        f"""regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)', {group})""" for group in (1, 2)
    )
    field_expr = f"""CASE WHEN f[1] = '"' THEN replace({quoted_text}, '""', '"') || {suffix} ELSE f END"""
    return f"list_transform(CASE separator {when_clauses} END, lambda f: nullif({field_expr}, ''))"


_LINES = f"""
layouts AS (
    SELECT *, ['ID1'] || list_transform({_split_fields("header_line")}[2:], lambda n: coalesce(n, '')) AS column_names
    FROM (SELECT *, CASE WHEN len(replace(header_line, ';', '')) < len(replace(header_line, ',', ''))
                         THEN ';' ELSE ',' END AS separator FROM survey_files)),
lines AS (
    SELECT *, {trimmed("line_text")} = '' AS blank, {_split_fields("line_text")} AS cells
    FROM survey_lines JOIN layouts USING (file_id)),
accepted AS (SELECT * FROM lines WHERE NOT blank AND len(cells) <= len(column_names))"""


def _select_records(module: str) -> str:
    """Build a query that selects the typed records of one module or programme."""
    parsers = {
        "string": str,
        "double": number,
        "int": integer,
        "bigint": lambda expr: integer(expr, "BIGINT"),
    }
    schema = RECORD_SCHEMAS[module]
    headers = get_header_mapping(module)
    raw_columns = [
        f"cells[list_position(column_names, '{header}')] AS {name}"
        for name, header in headers.items()
    ]
    typed_columns = [
        f"{(measure if name in BODY_MEASURES else parsers[dtype])(name)} AS {name}"
        for name, dtype in schema.items()
    ]
    typed_columns += [f"{household('hhid')} AS household"] if "hhid" in schema else []
    return f"""SELECT anio, {", ".join(typed_columns)}
    FROM (SELECT anio, {", ".join(raw_columns)} FROM accepted WHERE module_name = '{module}')"""


_COHORT = f"""w AS ({_select_records("women")}), h AS ({_select_records("histories")}), m AS ({_select_records("marital")}),
p AS ({_select_records("pregnancies")}), x AS ({_select_records("health")}), {LINKAGE_STEPS}"""

_MEMBER_RECORDS = union_all(
    f"SELECT *, '{name}' AS programme FROM ({_select_records(name)})"
    for name in PROGRAMMES
)
_MEMBERS = f"members AS ({_MEMBER_RECORDS})"

YEARLY_COHORTS_SQL = f"WITH {_LINES}, {_COHORT} SELECT {COHORT_COLUMNS} FROM cohort"

HEALTH_RECORDS_SQL = f"""WITH {_LINES}
SELECT anio, id1, household, * EXCLUDE (anio, id1, household, hhid) FROM ({_select_records("health")})
"""

FILE_LAYOUTS_SQL = f"""WITH {_LINES},
module_columns AS (SELECT module_name, list_distinct(flatten(list(column_names))) AS known FROM layouts GROUP BY ALL)
SELECT file_id, anio, module_name, separator, starts_with(header_line, 'ï»¿') AS has_bom,
       len(column_names)::INTEGER AS n_columns, column_names,
       list_sort(list_filter(known, lambda n: NOT list_contains(column_names, n))) AS missing_columns,
       (SELECT count(*) FROM lines WHERE lines.file_id = layouts.file_id AND NOT blank) AS n_records,
       (SELECT count(*) FROM lines WHERE lines.file_id = layouts.file_id AND blank) AS n_blank
FROM layouts JOIN module_columns USING (module_name)
"""

COLUMN_TYPES_SQL = f"""WITH {_LINES},
filled AS (
    SELECT * FROM (SELECT file_id, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell FROM accepted)
    WHERE {trimmed("cell")} <> ''),
header AS (
    SELECT file_id, generate_subscripts(column_names, 1) AS column_no, unnest(column_names) AS column_name FROM layouts)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN count(cell) > count({number("cell")}) THEN 'text'
            WHEN bool_and(regexp_full_match({trimmed("cell")}, '[+-]?[0-9]+')) THEN 'integer'
            ELSE 'decimal' END AS inferred_type,
       count(cell) AS n_filled, count(cell) - count({number("cell")}) AS n_text
FROM header LEFT JOIN filled USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
"""

MALFORMED_LINES_SQL = f"""WITH {_LINES}
SELECT line_id, file_id, CASE WHEN len(cells) < len(column_names) THEN 'too_few' ELSE 'too_many' END AS problem,
       len(column_names)::INTEGER AS expected_fields, len(cells)::INTEGER AS found_fields, line_text
FROM lines WHERE NOT blank AND len(cells) <> len(column_names)
UNION ALL
SELECT line_id, file_id, 'unknown_file', NULL, NULL, line_text
FROM survey_lines ANTI JOIN survey_files USING (file_id) WHERE {trimmed("line_text")} <> ''
"""

LOAD_COUNTS_SQL = f"""WITH {_LINES}
SELECT anio, module_name, count(*) FILTER (loaded) AS n_loaded,
       count(*) FILTER (NOT loaded AND NOT blank) AS n_rejected, count(*) FILTER (blank) AS n_blank,
       count(*) FILTER (loaded AND {number("cells[1]")} IS DISTINCT FROM anio) AS n_wrong_year
FROM (SELECT *, NOT blank AND len(cells) <= len(column_names) AS loaded FROM lines)
GROUP BY ALL
"""

PROGRAMME_MEMBERS_SQL = f"""WITH {_LINES}, {_MEMBERS}
SELECT anio, programme, household, hvidx, cluster_no, dwelling_no, home_no, n_years, n_months, status_code, member_code
FROM members
"""

PROGRAMME_DURATIONS_SQL = f"""WITH {_LINES}, {_MEMBERS}
SELECT anio, programme, count(*) AS n_records, count(DISTINCT household) AS n_households,
       count(*) - count(duration) AS n_unknown, avg(duration) AS mean_months, median(duration) AS median_months
FROM (SELECT *, 12 * nullif(n_years, 98)::DOUBLE + nullif(n_months, 98) AS duration FROM members)
GROUP BY ALL
"""

PROGRAMME_LOSS_RATES_SQL = f"""WITH {_LINES}, {_COHORT}, {_MEMBERS},
delivered AS (SELECT DISTINCT anio, module_name AS programme FROM survey_files WHERE module_name IN {tuple(PROGRAMMES)})
SELECT anio, programme, enrolled, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_loss, avg(target) AS loss_rate
FROM (SELECT c.anio, d.programme, target,
             EXISTS (SELECT 1 FROM members s WHERE s.anio = c.anio AND s.household = c.household
                                               AND s.programme = d.programme) AS enrolled
      FROM cohort c JOIN delivered d ON c.anio = d.anio)
GROUP BY ALL
"""
