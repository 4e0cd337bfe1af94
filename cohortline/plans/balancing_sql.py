"""DuckDB reference SQL for the minority class queries, using brute-force nearest neighbour search."""

from cohortline.catalog import MODEL_FEATURES

_CONTINUOUS = MODEL_FEATURES.continuous
_CATEGORICAL = MODEL_FEATURES.categorical

_NEIGHBOURS = f"""
WITH training AS (SELECT * FROM feature_rows WHERE anio < 2025),
minority AS (SELECT * FROM training WHERE target = (SELECT (2 * sum(target) <= count(*))::INTEGER FROM training)),
penalty AS (SELECT pow(list_median([{", ".join(f"stddev_pop({n})" for n in _CONTINUOUS)}]), 2) AS size FROM minority),
distances AS (
    SELECT a.row_id, b.row_id AS neighbour_id,
           {" + ".join(f"pow(a.{name} - b.{name}, 2)" for name in _CONTINUOUS)}
           + (SELECT size FROM penalty) * ({" + ".join(f"(a.{n} <> b.{n})::INTEGER" for n in _CATEGORICAL)}) AS squared
    FROM minority a JOIN minority b ON a.row_id <> b.row_id),
neighbours AS (
    SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY squared, neighbour_id))::INTEGER AS place,
           neighbour_id, sqrt(squared) AS distance
    FROM distances QUALIFY place <= 5)
"""

MINORITY_NEIGHBOURS_SQL = f"{_NEIGHBOURS} SELECT * FROM neighbours"

_VOTES = ", ".join(
    f"""(SELECT b.{name} FROM neighbours n JOIN minority b ON n.neighbour_id = b.row_id WHERE n.row_id = a.row_id
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"""
    for name in _CATEGORICAL
)
CATEGORY_VOTES_SQL = f"""{_NEIGHBOURS},
votes AS (SELECT row_id, {_VOTES} FROM minority a SEMI JOIN neighbours USING (row_id))
SELECT votes.*, {" + ".join(f"(votes.{name} <> own.{name})::INTEGER" for name in _CATEGORICAL)} AS n_changed
FROM votes JOIN minority own USING (row_id)
"""

CLASS_BALANCE_SQL = """
WITH classes AS (
    SELECT target, count(*) AS c, sum(count(*)) OVER () AS n, (3 * sum(count(*)) OVER () + 9) // 10 AS t
    FROM feature_rows GROUP BY target),
quotas AS (
    SELECT target, c, t * c // n + (row_number() OVER (ORDER BY t * c % n DESC, target)
                                    <= t - sum(t * c // n) OVER ())::INTEGER AS held_out
    FROM classes),
sizes AS (
    SELECT 'test' AS subset, target, held_out::BIGINT AS real_rows, 0::BIGINT AS synthetic_rows FROM quotas
    UNION ALL
    SELECT 'train', target, (c - held_out)::BIGINT,
           (CASE WHEN c - held_out >= 2 THEN max(c - held_out) OVER () - (c - held_out) ELSE 0 END)::BIGINT
    FROM quotas)
SELECT *, 100 * real_rows / nullif(sum(real_rows) OVER (PARTITION BY subset), 0) AS pct_before,
       100 * total_rows / nullif(sum(total_rows) OVER (PARTITION BY subset), 0) AS pct_after
FROM (SELECT *, real_rows + synthetic_rows AS total_rows FROM sizes)
"""
