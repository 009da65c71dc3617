"""DuckDB reference SQL for the ``evaluation`` queries."""

from alarmsieve.plans.extraction_sql import TRAINING_ROWS
from alarmsieve.plans.scoring_sql import (
    FINDING_SCORES,
    SAVED_THRESHOLD,
    SCORES,
    leaf_values_sql,
)

_SCORED_EXPORT = f"SELECT label, probability, prediction FROM ({SCORES}) JOIN training_data USING (row_id)"

_SCORED_VERDICTS = f"""
SELECT tool, label, probability, prediction
FROM ({TRAINING_ROWS}) JOIN ({FINDING_SCORES}) USING (finding_id)
"""

_CONFUSION_COUNTS = """
count(*) FILTER (label = 1 AND prediction = 1) AS tp,
count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 1 AND prediction = 0) AS fn,
count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""
_ACCURACY = "(tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy"
_F1 = "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"
_PRECISION_RECALL_F1 = f"tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall, {_F1}"
_LOG_LOSS = (
    "avg(-ln(greatest(if(label = 1, probability, 1 - probability), 1e-16))) AS log_loss"
)


def _threshold_sweep_sql(scored_sql: str) -> str:
    return f"""
    SELECT "percent"::INT AS "percent", "percent" / 100 AS threshold, {_CONFUSION_COUNTS}, {_PRECISION_RECALL_F1}
    FROM range(10, 90) AS grid("percent")
    LEFT JOIN (SELECT label, "percent", (probability > "percent" / 100)::INT AS prediction
               FROM (SELECT *, unnest(range(10, 90)) AS "percent" FROM ({scored_sql})))
        USING ("percent")
    GROUP BY "percent"
    """


def _best_threshold_sql(scored_sql: str) -> str:
    return f"""
    SELECT * FROM ({_threshold_sweep_sql(scored_sql)}) WHERE f1 > 0 OR threshold = 0.5
    ORDER BY f1 DESC, threshold LIMIT 1
    """


QUALITY = f"""
SELECT count(*) AS n_rows, {_CONFUSION_COUNTS}, {_ACCURACY}, {_PRECISION_RECALL_F1}, {_LOG_LOSS},
       {SAVED_THRESHOLD} AS threshold
FROM ({_SCORED_EXPORT})
"""

QUALITY_BY_TOOL = f"""
SELECT tool, count(*) AS n_rows, {_CONFUSION_COUNTS}, {_ACCURACY}, {_F1}, {_LOG_LOSS}
FROM ({_SCORED_VERDICTS}) GROUP BY tool
"""

RELEASE_CHECK = f"""
SELECT count(*) AS input_rows, count(probability) AS scored_rows,
       min(probability) AS min_probability, max(probability) AS max_probability,
       avg(probability) AS mean_probability,
       count(*) FILTER (probability NOT BETWEEN 0 AND 1) AS out_of_range,
       count(*) FILTER (prediction = 1) AS flagged, count(*) FILTER (prediction = 0) AS cleared,
       scored_rows = input_rows AND out_of_range = 0 AND flagged + cleared = input_rows
           AND input_rows > 0 AND mean_probability > 0.01 AND mean_probability < 0.99 AS passed
FROM training_data LEFT JOIN ({SCORES}) USING (row_id)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT class::TEXT AS line, {_CONFUSION_COUNTS}, {_PRECISION_RECALL_F1}, tp + fn AS support
    FROM (SELECT class, (label = class)::INT AS label, (prediction = class)::INT AS prediction
          FROM (SELECT *, unnest([0, 1]) AS class FROM ({_SCORED_EXPORT})))
    GROUP BY class HAVING tp + fp + fn > 0)
SELECT line, precision, recall, f1, support FROM classes
UNION ALL
SELECT average, ifnull(weighted_avg(precision, weight), 0), ifnull(weighted_avg(recall, weight), 0),
       ifnull(weighted_avg(f1, weight), 0), ifnull(sum(support), 0)::BIGINT
FROM (VALUES ('macro avg'), ('weighted avg')) AS averages(average)
LEFT JOIN (SELECT *, unnest(['macro avg', 'weighted avg']) AS average,
                  unnest([1, support]) AS weight FROM classes) USING (average)
GROUP BY average
"""

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(label) AS n_rows, avg(probability) AS mean_probability
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN ({_SCORED_EXPORT}) ON label = actual AND prediction = predicted
GROUP BY actual, predicted
"""

CONFUSION_TOTALS = f"""
SELECT ifnull(cells.actual::TEXT, 'total') AS actual,
       ifnull(cells.predicted::TEXT, 'total') AS predicted, sum(n_rows)::BIGINT AS n_rows
FROM ({CONFUSION_MATRIX}) AS cells GROUP BY CUBE (cells.actual, cells.predicted)
"""

THRESHOLD_SWEEP = _threshold_sweep_sql(_SCORED_EXPORT)

BEST_THRESHOLD = f"SELECT threshold, f1, tp + fp AS flagged FROM ({_best_threshold_sql(_SCORED_EXPORT)})"

RETUNED_THRESHOLD = f"""
WITH scored AS MATERIALIZED ({_SCORED_VERDICTS})
SELECT 'saved' AS setting, {SAVED_THRESHOLD} AS threshold, {_CONFUSION_COUNTS}, {_F1}, {_ACCURACY} FROM scored
UNION ALL
SELECT 'tuned', threshold, tp, fp, fn, tn, f1, {_ACCURACY} FROM ({_best_threshold_sql("SELECT * FROM scored")})
"""

STAGED_LOG_LOSS = f"""
SELECT (tree + 1)::INT AS round, count(*) AS n_rows, {_LOG_LOSS}
FROM (SELECT row_id, tree,
             1 / (1 + exp(-sum(value) OVER (PARTITION BY row_id ORDER BY tree))) AS probability
      FROM ({leaf_values_sql("SELECT * FROM training_data", "row_id")}))
JOIN training_data USING (row_id) GROUP BY tree
"""
