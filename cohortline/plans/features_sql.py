"""DuckDB SQL versions of the profiling and feature preparation queries."""

from cohortline.catalog import (
    ANSWER_SCHEMA,
    BODY_MEASURES,
    CANDIDATE_FEATURES,
    RAW_CANDIDATE_FEATURES,
    CODED_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)
from cohortline.plans.cells_sql import body_mass_index, measure, trimmed, union_all

_COHORT = f"""WITH cohort AS (
    SELECT * REPLACE ({measure("qs900")} AS qs900, {measure("qs901")} AS qs901), {body_mass_index()} AS imc
    FROM cohort_rows)
"""


def _mode(name: str, table: str) -> str:
    return f"(SELECT {name}::DOUBLE FROM {table} WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _median(name: str, table: str) -> str:
    return f"(SELECT median({name}::DOUBLE) FROM {table})"


CLASS_DISTRIBUTION_SQL = """
SELECT *, 100 * n_no_loss / nullif(n_rows, 0) AS pct_no_loss, 100 * n_loss / nullif(n_rows, 0) AS pct_loss
FROM (SELECT coalesce(anio::VARCHAR, 'all') AS survey_year, count(*) AS n_rows,
             count(*) FILTER (target = 0) AS n_no_loss, count(*) FILTER (target = 1) AS n_loss,
             count(*) FILTER (target IS NULL) AS n_unlabelled
      FROM cohort_rows GROUP BY ROLLUP (anio))
"""

ANSWER_FREQUENCIES_SQL = union_all(
    f"""SELECT '{name}' AS variable_name, {name} AS answer, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER () AS share,
           (row_number() OVER (ORDER BY count(*) DESC, {name}))::INTEGER AS place, avg(target) AS loss_rate
        FROM cohort_rows WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in (*RAW_CANDIDATE_FEATURES, "v234")
)

MISSING_ANSWERS_SQL = _COHORT + union_all(
    f"""SELECT '{name}' AS variable_name, count(*) - count({name}) AS n_missing, count(*) AS n_rows,
           100 * avg(({name} IS NULL)::INTEGER) AS pct_missing
        FROM cohort HAVING count({name}) < count(*)"""
    for name in (*CANDIDATE_FEATURES, "target")
)

LABEL_LEAKAGE_SQL = _COHORT + union_all(
    f"""SELECT '{name}' AS variable_name, count(*) FILTER (answered = 1 AND target = 1) AS answered_loss,
           count(*) FILTER (answered = 1 AND target = 0) AS answered_no_loss,
           count(*) FILTER (answered = 0 AND target = 1) AS unanswered_loss,
           count(*) FILTER (answered = 0 AND target = 0) AS unanswered_no_loss,
           abs(avg(answered) FILTER (target = 1) - avg(answered) FILTER (target = 0)) AS answer_gap,
           coalesce(answer_gap >= 0.9, false) AS leaks
        FROM (SELECT target, ({name} IS NOT NULL)::INTEGER AS answered FROM cohort)"""
    for name in ANSWER_SCHEMA
)

CLASS_SUMMARY_SQL = union_all(
    f"""SELECT '{name}' AS feature, target, count(*) AS n_rows, avg({name}) AS mean_value,
           stddev_pop({name}) AS std_value, min({name}) AS min_value, median({name}) AS median_value,
           max({name}) AS max_value
        FROM feature_rows GROUP BY target"""
    for name in MODEL_FEATURES.names
)

FEATURE_AUC_SQL = union_all(
    f"""SELECT '{name}' AS feature, count(*) FILTER (target = 1) AS n_loss, count(*) FILTER (target = 0) AS n_no_loss,
           (sum(mid_rank) FILTER (target = 1) - n_loss * (n_loss + 1) / 2) / nullif(n_loss * n_no_loss, 0) AS auc,
           greatest(auc, 1 - auc) AS strength
        FROM (SELECT target, (rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS mid_rank
              FROM feature_rows)"""
    for name in MODEL_FEATURES.names
)

BODY_MASS_INDEX_SQL = f"""{_COHORT}
SELECT row_id, qs900 AS weight_kg, qs901 AS height_cm, imc,
       CASE WHEN qs900 IS NULL OR qs901 IS NULL OR qs900 = 0 AND qs901 = 0 THEN 'missing'
            WHEN imc IS NULL THEN 'out_of_range' ELSE 'valid' END AS imc_status
FROM cohort
"""

CENTRAL_VALUES_SQL = _COHORT + union_all(
    f"""SELECT '{name}' AS feature, count({name}) AS n_values, median({name}::DOUBLE) AS median_value,
           {"NULL" if name == "imc" else _mode(name, "cohort")} AS mode_value
        FROM cohort"""
    for name in CANDIDATE_FEATURES
)

PREPARED_FEATURES_SQL = f"""{_COHORT}
SELECT row_id, {", ".join(f"coalesce({name}, {_median(name, 'cohort')}) AS {name}" for name in CANDIDATE_FEATURES)}, target
FROM cohort WHERE target IS NOT NULL
"""

_TRAINING_FILLS = {
    name: (_median if name in NUMERIC_FEATURES else _mode)(name, "training")
    for name in CANDIDATE_FEATURES
}
FILLED_FROM_TRAINING_SQL = f"""{_COHORT}, training AS (SELECT * FROM cohort WHERE anio < 2025)
SELECT row_id, anio, {", ".join(f"coalesce(c.{name}, {fill_expr}) AS {name}" for name, fill_expr in _TRAINING_FILLS.items())},
       {" + ".join(f"(c.{name} IS NULL AND {fill_expr} IS NOT NULL)::INTEGER" for name, fill_expr in _TRAINING_FILLS.items())}
       AS n_filled, target
FROM cohort c
"""

_STANDARDISED = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM training))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM training) AS {name}"""
    for name in MODEL_FEATURES.ordered
)
ENCODED_FEATURES_SQL = f"""
WITH training AS (SELECT * FROM feature_rows WHERE anio < 2025)
SELECT row_id, CASE WHEN anio < 2025 THEN 'train' ELSE 'test' END AS subset, {_STANDARDISED},
       list_transform(categories, lambda c: (c = v501)::INTEGER) AS v501_onehot, target
FROM (SELECT *, (SELECT list(DISTINCT v501 ORDER BY v501) FROM training) AS categories FROM feature_rows)
WHERE categories IS NOT NULL
"""

_ANSWER_COUNTS = union_all(
    f"""SELECT '{name}' AS variable_name, {name} AS answer,
           count(*) FILTER (target = 1) AS n_loss, count(*) FILTER (target = 0) AS n_no_loss
        FROM cohort_rows WHERE target IN (0, 1) AND {name} IS NOT NULL GROUP BY {name}"""
    for name in CODED_FEATURES
)
ODDS_RATIOS_SQL = f"""
WITH cells AS (
    SELECT *, first(answer) OVER by_size AS baseline_answer, n_loss + 0.5::DOUBLE AS a, n_no_loss + 0.5::DOUBLE AS b,
           first(n_loss) OVER by_size + 0.5::DOUBLE AS c, first(n_no_loss) OVER by_size + 0.5::DOUBLE AS d
    FROM ({_ANSWER_COUNTS}) WINDOW by_size AS (PARTITION BY variable_name ORDER BY n_loss + n_no_loss DESC, answer))
SELECT variable_name, answer, n_loss, n_no_loss, baseline_answer, a * d / (b * c) AS odds_ratio,
       exp(ln(odds_ratio) - margin) AS ratio_low, exp(ln(odds_ratio) + margin) AS ratio_high
FROM (SELECT *, CASE WHEN answer <> baseline_answer THEN 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d) END AS margin
      FROM cells)
"""

FEATURE_DRIFT_SQL = union_all(
    f"""SELECT '{name}' AS feature, count(*) FILTER (early) AS n_training, count(*) FILTER (NOT early) AS n_holdout,
           avg({name}) FILTER (early) AS mean_training, avg({name}) FILTER (NOT early) AS mean_holdout,
           max(abs(training_share - holdout_share)) AS ks_distance
        FROM (SELECT {name}, anio < 2025 AS early,
                     count_if(early) OVER rising / nullif(count_if(early) OVER (), 0) AS training_share,
                     count_if(NOT early) OVER rising / nullif(count_if(NOT early) OVER (), 0) AS holdout_share
              FROM feature_rows WINDOW rising AS (ORDER BY {name}))"""
    for name in MODEL_FEATURES.names
)

RANK_CORRELATIONS_SQL = f"""
WITH prepared AS ({PREPARED_FEATURES_SQL}),
ranks AS (
    SELECT row_id, feature, rank() OVER by_value + count(*) OVER by_value AS doubled_rank
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, target))::DOUBLE FROM prepared)
        UNPIVOT (value FOR feature IN ({", ".join(CANDIDATE_FEATURES)}))
    WINDOW by_value AS (PARTITION BY feature ORDER BY value)),
found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           round(nullif(corr(a.doubled_rank, b.doubled_rank), 'nan'), 10) AS correlation
    FROM ranks a JOIN ranks b USING (row_id) GROUP BY ALL),
names AS (SELECT unnest({list(CANDIDATE_FEATURES)}) AS name)
SELECT feature_a, feature_b, (SELECT count(*) FROM prepared) AS n_rows, correlation,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature_a, feature_b)::INTEGER AS place
FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN found USING (feature_a, feature_b)
"""

_CSV_FIELD_EXPRS = {
    "CASEID": """if(regexp_matches(caseid, '[,"\\r\\n]'), '"' || replace(caseid, '"', '""') || '"', caseid)""",
    "anio": "anio",
    **{name.upper(): name for name in ANSWER_SCHEMA},
    **{
        name.upper(): f"if({measure(name)} IS NULL, NULL, replace({trimmed(name)}, ',', '.'))"
        for name in BODY_MEASURES
    },
    "target": "target",
    "row_id": "row_id",
}
SPREADSHEET_RECORDS_SQL = f"""
SELECT row_id, true AS has_bom, '{",".join(_CSV_FIELD_EXPRS)}' AS header_line,
       concat({", ',', ".join(_CSV_FIELD_EXPRS.values())}) AS record_text
FROM cohort_rows
"""
