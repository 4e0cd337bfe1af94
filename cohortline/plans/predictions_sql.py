"""The evaluation queries in DuckDB SQL, with the AUC computed from the rank sum of the positives."""

CONFUSION_COUNTS = """count(*) FILTER (target = 1 AND pred = 1) AS tp, count(*) FILTER (target = 0 AND pred = 1) AS fp,
    count(*) FILTER (target = 1 AND pred = 0) AS fn, count(*) FILTER (target = 0 AND pred = 0) AS tn"""

POSITIVE_CLASS_METRICS = """coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_1, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_1"""

_AUC = """(sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0)"""


def _ranked(partition_by: str, condition: str = "true") -> str:
    return f"""(SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM holdout_scores WHERE target IN (0, 1) AND isfinite(proba) AND {condition}
    WINDOW by_score AS (PARTITION BY {partition_by} ORDER BY proba))"""


CONFUSION_METRICS_SQL = f"""
SELECT model_name, n - tp - fp - fn - tn AS n_skipped, tp, fp, fn, tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy, {POSITIVE_CLASS_METRICS}
FROM (SELECT model_name, count(*) AS n, {CONFUSION_COUNTS} FROM holdout_scores GROUP BY model_name)
"""

ROC_AUC_SQL = f"""
SELECT model_name, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       count(DISTINCT proba) AS n_scores, {_AUC} AS auc
FROM {_ranked("model_name")} GROUP BY model_name
"""

YEARLY_LEADERBOARD_SQL = f"""
WITH counted AS (
    SELECT anio, model_name, count(*) AS n_rows, {CONFUSION_COUNTS}, {_AUC} AS auc
    FROM {_ranked("anio, model_name", "pred IN (0, 1)")} GROUP BY anio, model_name),
measured AS (SELECT *, {POSITIVE_CLASS_METRICS} FROM counted)
SELECT anio, model_name, (row_number() OVER by_f1)::INTEGER AS place, row_number() OVER by_f1 = 1 AS best,
       n_rows, precision_1, recall_1, f1_1, auc
FROM measured WINDOW by_f1 AS (PARTITION BY anio ORDER BY f1_1 DESC, model_name)
"""

THRESHOLD_CURVE_SQL = """
WITH counted AS (
    SELECT DISTINCT model_name, proba AS threshold,
           (sum(target) OVER at_or_above)::BIGINT AS tp, (sum(1 - target) OVER at_or_above)::BIGINT AS fp,
           sum(target) OVER whole AS p, sum(1 - target) OVER whole AS n
    FROM holdout_scores WHERE target IN (0, 1) AND isfinite(proba)
    WINDOW at_or_above AS (PARTITION BY model_name ORDER BY proba DESC), whole AS (PARTITION BY model_name)),
curve AS (
    SELECT model_name, threshold, tp, fp, coalesce(tp / nullif(p, 0), 0) AS recall_1,
           coalesce(fp / nullif(n, 0), 0) AS false_positive_rate, tp / (tp + fp) AS precision_1,
           2 * tp / (tp + fp + p) AS f1_1
    FROM counted)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1_1 DESC, threshold DESC) = 1 AS best FROM curve
"""

RELIABILITY_SQL = """
SELECT model_name, least(floor(10 * proba) + 1, 10)::INTEGER AS band, count(*) AS n_rows,
       avg(proba) AS mean_proba, avg(target) AS loss_rate, avg(proba - target) AS excess
FROM holdout_scores WHERE target IN (0, 1) AND isfinite(proba) AND proba BETWEEN 0 AND 1 GROUP BY ALL
"""


def _placement(model_suffix: str) -> str:
    """Build the SQL for a case's DeLong placement value, from its overall rank minus its within-class rank."""
    order_by = f"ORDER BY proba_{model_suffix}"
    overall, by_class = (
        f"(PARTITION BY model_a, model_b{class_key} {order_by})"
        for class_key in ("", ", target")
    )
    twice_rank_diff = f"rank() OVER {overall} + count(*) OVER {overall} - rank() OVER {by_class} - count(*) OVER {by_class}"
    return f"abs(1 - target - ({twice_rank_diff}) / nullif(2 * n_opponents, 0))"


PAIRED_AUC_TESTS_SQL = f"""
WITH cases AS (
    SELECT * FROM holdout_scores WHERE target IN (0, 1) AND isfinite(proba)
    QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY scored_at DESC, proba DESC, target DESC) = 1),
models AS (SELECT DISTINCT model_name FROM cases),
shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, target, a.proba AS proba_a, b.proba AS proba_b,
           count(*) OVER (PARTITION BY model_a, model_b) - count(*) OVER (PARTITION BY model_a, model_b, target)
           AS n_opponents
    FROM cases a JOIN cases b USING (case_id, target) WHERE a.model_name < b.model_name),
placed AS (SELECT *, {_placement("a")} AS place_a, {_placement("b")} AS place_b FROM shared)
SELECT model_a, model_b, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       avg(place_a) FILTER (target = 1) AS auc_a, avg(place_b) FILTER (target = 1) AS auc_b,
       sqrt(var_samp(place_a - place_b) FILTER (target = 1) / n_positive
            + var_samp(place_a - place_b) FILTER (target = 0) / n_negative) AS std_error,
       coalesce(abs(auc_a - auc_b) > 1.96 * std_error, false) AS differs
FROM (SELECT a.model_name AS model_a, b.model_name AS model_b FROM models a, models b WHERE model_a < model_b)
LEFT JOIN placed USING (model_a, model_b)
GROUP BY model_a, model_b
"""
