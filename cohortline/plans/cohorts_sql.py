"""DuckDB SQL versions of the cohort queries, using explicit row-level joins."""

from cohortline.plans.cells_sql import household, measure, number, union_all


def _typed_module_ctes(condition: str = "true") -> str:
    """Build the module CTEs ``w``, ``h``, ``m``, ``p`` and ``x``, parsing numeric text columns."""
    numeric_columns = ", ".join(
        f"{number(name)} AS {name}" for name in ("v201", "v213", "v228", "v233")
    )
    return f"""
w AS (SELECT * REPLACE ({number("v012")} AS v012), {household("hhid")} AS household FROM women WHERE {condition}),
h AS (SELECT * REPLACE ({numeric_columns}) FROM histories WHERE {condition}),
m AS (SELECT * FROM marital WHERE {condition}),
p AS (SELECT * FROM pregnancies WHERE {condition}),
x AS (SELECT * REPLACE ({measure("qs900")} AS qs900, {measure("qs901")} AS qs901), {household("hhid")} AS household
      FROM health WHERE {condition})"""


LINKAGE_STEPS = """
pairs AS (SELECT h.*, hhid, household, v003, v012, v106, v025, v190, v040 FROM h JOIN w USING (anio, caseid)),
eligible AS (
    SELECT *, v228::INTEGER AS target FROM pairs
    WHERE v012 BETWEEN 15 AND 49 AND v213 IS DISTINCT FROM 1
      AND (v228 = 1 AND v233 IN (1, 2, 3, 4, 5) OR v228 = 0 AND v201 > 0)),
with_marital AS (SELECT e.*, v501 FROM eligible e JOIN m USING (anio, caseid)),
with_pregnancy AS (SELECT e.*, m14 FROM with_marital e JOIN p USING (anio, caseid) WHERE midx = 1),
cohort AS (
    SELECT e.*, qs26, qs102, qs109, qs200, qs202, qs205c, qs206, qs208, qs209, qs210, qs900, qs901
    FROM with_pregnancy e JOIN x ON e.anio = x.anio AND e.household = x.household AND e.v003 = x.qsnumero)"""

COHORT_COLUMNS = """caseid, anio, v012, v106, v025, v190, v040, v501, v302, v313, v234, v222, v201,
    qs200, qs202, qs205c, qs206, qs208, qs209, qs210, qs900, qs901, qs109, m14, target"""

_LINKED = f"WITH {_typed_module_ctes()}, {LINKAGE_STEPS}"

LINKED_COHORT_SQL = f"{_LINKED} SELECT {COHORT_COLUMNS} FROM cohort"

ELIGIBLE_PAIRS_SQL = f"{_LINKED} SELECT anio, caseid, hhid, v003, v012, v201, v025, v190, target FROM eligible"

ELIGIBILITY_OUTCOMES_SQL = f"""{_LINKED}
SELECT anio, caseid, v012, v201, v213, v228, v233,
       CASE WHEN (v012 BETWEEN 15 AND 49) IS NOT TRUE THEN 'age'
            WHEN (v201 > 0 OR v228 = 1) IS NOT TRUE THEN 'never_pregnant'
            WHEN v213 = 1 THEN 'pregnant_now'
            WHEN v228 = 1 AND (v233 IS NULL OR v233 IN (97, 98)) THEN 'unknown_duration'
            WHEN (v228 = 0 OR v228 = 1 AND v233 IN (1, 2, 3, 4, 5)) IS NOT TRUE THEN 'no_label'
            ELSE 'kept' END AS outcome,
       CASE WHEN outcome = 'kept' THEN v228::INTEGER END AS target
FROM pairs
"""

FILTER_ATTRITION_SQL = f"""
WITH steps(step_no, step_name) AS (
    VALUES (1, 'age'), (2, 'never_pregnant'), (3, 'pregnant_now'), (4, 'unknown_duration'), (5, 'no_label')),
judged AS (
    SELECT anio, coalesce(step_no, 6) AS failed_at
    FROM ({ELIGIBILITY_OUTCOMES_SQL}) LEFT JOIN steps ON outcome = step_name)
SELECT anio, step_no, step_name, count(*) FILTER (failed_at >= step_no) AS rows_before,
       count(*) FILTER (failed_at = step_no) AS n_excluded, count(*) FILTER (failed_at > step_no) AS rows_after
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no FROM judged) JOIN steps USING (step_no)
GROUP BY ALL
"""

JOIN_ATTRITION_SQL = _LINKED + union_all(
    f"""SELECT anio, {step_no} AS step_no, '{module}' AS module_name,
           (SELECT count(*) FROM {input_cte} t WHERE t.anio = y.anio) AS rows_before,
           (SELECT count(*) FROM {output_cte} t WHERE t.anio = y.anio) AS rows_after,
           (SELECT count(DISTINCT caseid) FROM {input_cte} t WHERE t.anio = y.anio) AS cases_before,
           (SELECT count(DISTINCT caseid) FROM {output_cte} t WHERE t.anio = y.anio) AS cases_after
        FROM (SELECT DISTINCT anio FROM histories) y"""
    for step_no, module, input_cte, output_cte in [
        (1, "women", "h", "pairs"),
        (2, "marital", "eligible", "with_marital"),
        (3, "pregnancies", "with_marital", "with_pregnancy"),
        (4, "health", "with_pregnancy", "cohort"),
    ]
)

UNIQUE_COHORT_SQL = f"""
SELECT * FROM (SELECT *, count(*) AS n_copies FROM ({LINKED_COHORT_SQL}) GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY anio, caseid) = 1
"""

COHORT_PREGNANCIES_SQL = f"{_LINKED} SELECT anio, caseid, midx, m14 FROM p SEMI JOIN eligible USING (anio, caseid)"

PERSON_LINK_SQL = f"""{_LINKED}
SELECT w.anio, caseid, w.household, v003 AS line_no, qs26, qs102, qs109, qs200, qs206,
       qs900 AS weight_kg, qs901 AS height_cm
FROM w JOIN x ON w.anio = x.anio AND w.household = x.household AND v003 = qsnumero
"""

NULL_KEY_LINKS_SQL = f"""{_LINKED},
links AS (
    SELECT w.anio, w.household, v003 FROM w JOIN x
    ON w.anio = x.anio AND w.household IS NOT DISTINCT FROM x.household AND v003 IS NOT DISTINCT FROM qsnumero)
SELECT anio,
       (SELECT count(*) FROM w WHERE w.anio = y.anio AND (household IS NULL OR v003 IS NULL)) AS women_null_keys,
       (SELECT count(*) FROM x WHERE x.anio = y.anio AND (household IS NULL OR qsnumero IS NULL)) AS health_null_keys,
       (SELECT count(household) FILTER (v003 IS NOT NULL) FROM links WHERE links.anio = y.anio) AS strict_pairs,
       (SELECT count(*) FROM links WHERE links.anio = y.anio) AS null_safe_pairs,
       (SELECT count(*) FROM links WHERE links.anio = y.anio AND (household IS NULL OR v003 IS NULL)) AS false_pairs
FROM (SELECT anio FROM women UNION SELECT anio FROM health) y
"""

_FANOUT_MODULES = ("women", "pregnancies", "marital", "siblings")
LEFT_JOIN_FANOUT_SQL = union_all(
    f"""WITH found AS (SELECT anio, count(*) AS n FROM {module} SEMI JOIN histories USING (anio, caseid)
                       GROUP BY anio, caseid),
        unmatched AS (SELECT anio FROM histories ANTI JOIN {module} USING (anio, caseid)),
        earlier AS (SELECT anio, caseid FROM histories
                    {" ".join(f"LEFT JOIN {name} USING (anio, caseid)" for name in _FANOUT_MODULES[:position])}),
        later AS (SELECT anio FROM earlier LEFT JOIN {module} USING (anio, caseid))
        SELECT *, max_matches > 1 AS fans_out FROM (
            SELECT anio, {position + 1} AS step_no, '{module}' AS module_name,
                   (SELECT coalesce(sum(n), 0)::BIGINT FROM found t WHERE t.anio = y.anio) AS found_rows,
                   (SELECT count(*) FROM unmatched t WHERE t.anio = y.anio) AS unmatched_base_rows,
                   (SELECT count(*) FROM earlier t WHERE t.anio = y.anio) AS rows_before,
                   (SELECT count(*) FROM later t WHERE t.anio = y.anio) AS rows_after,
                   (SELECT coalesce(max(n), 0) FROM found t WHERE t.anio = y.anio) AS max_matches
            FROM (SELECT DISTINCT anio FROM histories) y)"""
    for position, module in enumerate(_FANOUT_MODULES)
)

PROFILED_QUESTIONS_SQL = _LINKED + union_all(
    f"""SELECT '{name}' AS variable_name, count(*) AS n_rows,
           100 * avg(({name} IS NOT NULL)::INTEGER) AS coverage_pct,
           100 * avg(({name} IS NOT NULL)::INTEGER) FILTER (target = 1) AS coverage_loss_pct,
           100 * avg(({name} IS NOT NULL)::INTEGER) FILTER (target = 0) AS coverage_no_loss_pct,
           100 * avg(({name} = 1)::INTEGER) FILTER (target = 1) AS yes_loss_pct,
           100 * avg(({name} = 1)::INTEGER) FILTER (target = 0) AS yes_no_loss_pct,
           yes_loss_pct - yes_no_loss_pct AS difference_pct
        FROM cohort""" for name in ("qs26", "qs102", "qs109")
)

SUBSAMPLE_BIAS_SQL = f"""{_LINKED}
SELECT anio, examined, count(*) AS n_rows, avg(target) AS loss_rate, avg(v012) AS mean_age,
       avg(v190) AS mean_wealth, avg((v025 = 2)::INTEGER) AS rural_share
FROM (SELECT *, EXISTS (SELECT 1 FROM x WHERE x.anio = e.anio AND x.household = e.household AND qsnumero = v003)
                AS examined FROM eligible e)
GROUP BY ALL
"""

WIDE_FILE_SQL = f"""{_LINKED}
SELECT caseid, anio, e.id1, hhid, v003, v012, v201, v213, v228, v233, v222, v234, v302, v313,
       v106, v025, v190, v040, midx, m14, v501, mmidx, mm1, mm2, target
FROM eligible e LEFT JOIN p USING (anio, caseid) LEFT JOIN m USING (anio, caseid)
     LEFT JOIN siblings USING (anio, caseid)
"""

_FIRST_BUILD = _typed_module_ctes("received_at < TIMESTAMP '2025-03-01'")
REFRESHED_COHORT_SQL = f"""
WITH first_build AS (WITH {_FIRST_BUILD}, {LINKAGE_STEPS} SELECT {COHORT_COLUMNS} FROM cohort),
rebuilt AS (SELECT * FROM ({LINKED_COHORT_SQL}) WHERE anio = 2024)
SELECT * FROM first_build ANTI JOIN rebuilt USING (anio) UNION ALL SELECT * FROM rebuilt
"""

JOIN_VIOLATIONS_SQL = _LINKED + union_all(
    f"""SELECT anio, {step_no} AS step_no, '{module}' AS module_name, join_key, left_rows, right_rows,
           left_rows * right_rows AS joined_rows
        FROM (SELECT anio, {left_key} AS join_key, count(*) AS left_rows FROM {left} GROUP BY ALL)
        JOIN (SELECT anio, {right_key} AS join_key, count(*) AS right_rows FROM {right} GROUP BY ALL)
            USING (anio, join_key)
        WHERE left_rows > 1 OR right_rows > 1"""
    for step_no, module, left, left_key, right, right_key in [
        (1, "women", "h", "caseid", "w", "caseid"),
        (2, "marital", "eligible", "caseid", "m", "caseid"),
        (3, "pregnancies", "with_marital", "caseid", "p WHERE midx = 1", "caseid"),
        (
            4,
            "health",
            "with_pregnancy",
            "household || ':' || v003",
            "x",
            "household || ':' || qsnumero",
        ),
    ]
)
