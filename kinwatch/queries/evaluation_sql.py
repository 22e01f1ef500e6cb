"""DuckDB reference queries for ``evaluation``."""

CONFUSION_MATRIX = """
WITH used AS (SELECT * FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1)),
cells AS (
    SELECT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (SELECT DISTINCT run_id FROM used)
)
SELECT run_id, label, prediction::INT AS prediction, count(node_id) AS n_rows,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY run_id, label), 0) AS label_share
FROM cells LEFT JOIN used USING (run_id, label, prediction) GROUP BY 1, 2, 3
"""

RUN_METRICS = """
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mean_rank
    FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1) AND isfinite(score)
),
runs AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (label = 1) AS p,
           count(*) FILTER (prediction = 1) AS flagged,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           sum(mean_rank * label) AS rank_sum
    FROM ranked GROUP BY 1
)
SELECT run_id, n AS n_rows, p AS n_fraud, (tp + tn) / n AS accuracy,
       (p * if(tp = 0, 0, 2 * tp / (p + flagged))
        + (n - p) * if(tn = 0, 0, 2 * tn / (2 * n - p - flagged))) / n AS f1,
       (rank_sum - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS auc
FROM runs
"""

ROC_CURVE = """
WITH points AS (
    SELECT DISTINCT run_id, score AS threshold,
           (sum(label) OVER down)::BIGINT AS tp, (sum(1 - label) OVER down)::BIGINT AS fp,
           sum(label) OVER run AS frauds, sum(1 - label) OVER run AS normals
    FROM model_scores WHERE label IN (0, 1) AND isfinite(score)
    WINDOW run AS (PARTITION BY run_id), down AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, threshold, tp, fp, tp / nullif(frauds, 0) AS recall,
       fp / nullif(normals, 0) AS false_positive_rate, tp / (tp + fp) AS flag_precision
FROM points
"""

BEST_THRESHOLDS = f"""
WITH points AS (
    SELECT *, max(tp) OVER (PARTITION BY run_id) AS frauds,
           recall - lag(recall, 1, 0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS gained
    FROM ({ROC_CURVE})
)
SELECT run_id, threshold, tp + fp AS n_flagged, recall, flag_precision,
       2 * tp / (n_flagged + frauds) AS fraud_f1,
       sum(gained * flag_precision) OVER (PARTITION BY run_id) AS average_precision
FROM points WHERE frauds > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fraud_f1 DESC, threshold DESC) = 1
"""

SCORE_CALIBRATION = """
SELECT run_id, least(floor(score * 10), 9)::INT AS band, count(*) AS n_rows,
       sum(label)::BIGINT AS n_fraud, avg(score) AS mean_score, n_fraud / n_rows AS fraud_rate
FROM model_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1 GROUP BY 1, 2
"""

SCORE_DECILES = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, node_id, label) - 1 AS p,
           count(*) OVER run AS n, nullif(sum(label) OVER run, 0) AS frauds
    FROM model_scores WHERE label IN (0, 1) AND isfinite(score) WINDOW run AS (PARTITION BY run_id)
),
deciles AS (
    SELECT run_id, n, frauds, (10 * p // n + 1)::INT AS decile, count(*) AS n_rows,
           sum(label)::BIGINT AS n_fraud, min(score) AS min_score
    FROM placed GROUP BY ALL
)
SELECT run_id, decile, n_rows, n_fraud, min_score,
       sum(n_fraud) OVER (PARTITION BY run_id ORDER BY decile) / frauds AS caught,
       n_fraud / n_rows / (frauds / n) AS lift
FROM deciles
"""
