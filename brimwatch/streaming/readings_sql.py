"""DuckDB reference SQL for the alert stream's final result, regardless of how the reports are batched."""

from brimwatch.plans.inputs_sql import HISTORY

THRESHOLD_ALERTS = f"""
WITH days AS (
    SELECT cluster_name, date, utilization_pct, lead(date) OVER by_date AS next_date, row_number() OVER by_date AS place
    FROM ({HISTORY}) WHERE utilization_pct IS NOT NULL
    WINDOW by_date AS (PARTITION BY cluster_name ORDER BY date)),
above AS (
    SELECT *, place - row_number() OVER (PARTITION BY cluster_name, threshold_pct ORDER BY date) AS run
    FROM days JOIN (VALUES (80), (85), (90)) AS levels (threshold_pct) ON utilization_pct >= threshold_pct)
SELECT cluster_name, threshold_pct, min(date) AS opened_date, last(next_date ORDER BY date) AS cleared_date,
       count(*) AS days_observed, max(utilization_pct) AS peak_utilization_pct
FROM above GROUP BY cluster_name, threshold_pct, run
"""
