"""DuckDB SQL equivalent of the only ``streams`` query without a batch counterpart."""

DAILY_CLASS_COUNTS = """
SELECT labeled_at::DATE AS day, count(*) FILTER (is_false_positive) AS false_alarms,
       count(*) FILTER (NOT is_false_positive) AS real_findings,
       count(*) FILTER (is_false_positive IS NULL) AS undecided,
       avg(is_false_positive::INT) AS false_alarm_share
FROM fp_labels GROUP BY day
"""
