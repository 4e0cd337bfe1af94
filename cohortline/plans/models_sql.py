"""Brute-force k-nearest-neighbour classification in DuckDB SQL, comparing every holdout row with every training row."""

from cohortline.catalog import MODEL_FEATURES

_SCALED_SQUARED_DIFFS = " + ".join(
    f"pow((q.{name} - t.{name}) / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM training), 2)"
    for name in MODEL_FEATURES.ordered
)

NEIGHBOUR_VOTES_SQL = f"""
WITH training AS (SELECT * FROM feature_rows WHERE anio < 2025),
held_out AS (SELECT *, v501 IN (SELECT v501 FROM training) AS seen FROM feature_rows WHERE anio >= 2025),
nearest AS (
    SELECT q.row_id, q.target, t.target AS vote,
           {_SCALED_SQUARED_DIFFS} + (q.v501 <> t.v501)::INTEGER * (1 + seen::INTEGER) AS squared
    FROM held_out q JOIN training t ON q.anio > t.anio
    QUALIFY row_number() OVER (PARTITION BY q.row_id ORDER BY squared, t.row_id) <= 5)
SELECT row_id, target, (avg(vote) > 0.5)::INTEGER AS pred, avg(vote) AS proba, sqrt(max(squared)) AS farthest
FROM nearest GROUP BY ALL
"""
