"""Batch queries in DuckDB SQL that define the expected final output of the streaming monitors."""

from cohortline.plans.cells_sql import body_mass_index, household
from cohortline.plans.predictions_sql import CONFUSION_COUNTS, POSITIVE_CLASS_METRICS

MONTHLY_QUALITY_SQL = f"""
SELECT strftime(received_at, '%Y-%m') AS received_month, count(*) AS n_rows,
       count(*) FILTER ({household("hhid")} IS NULL OR qsnumero IS NULL) AS n_null_key,
       count(*) FILTER (year(received_at) > anio) AS n_late, count(imc) AS n_valid_imc, avg(imc) AS mean_imc
FROM (SELECT *, {body_mass_index()} AS imc FROM health)
GROUP BY ALL
"""

QUARTERLY_METRICS_SQL = f"""
SELECT *, {POSITIVE_CLASS_METRICS}
FROM (SELECT model_name, date_trunc('quarter', scored_at)::DATE AS quarter_start, {CONFUSION_COUNTS}
      FROM holdout_scores WHERE target IN (0, 1) AND pred IN (0, 1) GROUP BY ALL)
"""
