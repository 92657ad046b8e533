"""DuckDB reference queries for the forecasting jobs that require no model fitting."""

from brimwatch.plans.inputs_sql import HISTORY

HISTORY_COVERAGE = f"""
SELECT cluster_name, min(date) AS first_date, max(date) AS last_date, count(*) AS observed_days,
       max(date) - min(date) + 1 - count(*) AS missing_days, coalesce(max(gap), 0) AS longest_gap_days,
       max(max(date)) OVER () - max(date) AS days_stale, count(*) < 30 AS limited_history
FROM (SELECT *, date - lag(date) OVER (PARTITION BY cluster_name ORDER BY date) - 1 AS gap FROM ({HISTORY}))
GROUP BY cluster_name
"""

BASELINE_ERRORS = f"""
WITH split AS (SELECT *, used_capacity_tb AS actual, greatest(1, day_count * 4 // 5) AS train_count FROM ({HISTORY})),
models AS (
    SELECT cluster_name, 'naive' AS model_name, actual AS prediction FROM split WHERE day_no = train_count
    UNION ALL
    SELECT cluster_name, 'moving_average_7d', avg(actual) FROM split
    WHERE day_count >= 30 AND day_no BETWEEN train_count - 6 AND train_count GROUP BY cluster_name)
SELECT cluster_name, model_name, train_count, count(*) AS test_count, min(date) AS first_test_date,
       day_count < 30 AS limited_history, prediction, avg(abs(actual - prediction)) AS mae,
       sqrt(avg(pow(actual - prediction, 2))) AS rmse, avg(abs((actual - prediction) / nullif(actual, 0))) * 100 AS mape
FROM split JOIN models USING (cluster_name) WHERE day_no > train_count OR day_count = 1 GROUP BY ALL
"""
