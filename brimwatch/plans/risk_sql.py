"""DuckDB reference queries for the expected output of the risk and planning jobs, given the demand plans."""

from brimwatch.plans.inputs_sql import HISTORY, PLANS, SPECS

_LATEST_DAYS = f"SELECT * FROM ({HISTORY}) WHERE day_no = day_count"

RECENT_GROWTH = f"""
SELECT *, monthly_growth_tb >= growth_p75_tb AS is_fast
FROM (
    SELECT *, quantile_cont(monthly_growth_tb, 0.75) OVER () AS growth_p75_tb
    FROM (
        SELECT cluster_name, count(*) AS days_used, min(date) AS from_date,
               sum(coalesce(net_new_storage_tb, 0)) AS monthly_growth_tb
        FROM ({HISTORY}) WHERE day_no > day_count - 30 GROUP BY cluster_name))
"""

PLANNED_DAYS = f"""
SELECT cluster_name, plan_date AS forecast_date, plan_date - date AS days_ahead,
       if(planned_used_tb < 0, 0, planned_used_tb) AS forecast_used_tb,
       forecast_used_tb / nullif(usable_capacity_tb, 0) * 100 AS forecast_utilization_pct,
       usable_capacity_tb - forecast_used_tb AS forecast_free_capacity_tb,
       coalesce(forecast_utilization_pct >= 80, false) AS breach_80_flag,
       coalesce(forecast_utilization_pct >= 85, false) AS breach_85_flag,
       coalesce(forecast_utilization_pct >= 90, false) AS breach_90_flag
FROM ({_LATEST_DAYS}) JOIN ({PLANS}) USING (cluster_name) WHERE plan_date > date
"""

RISK_SUMMARY = f"""
WITH ahead AS (
    SELECT cluster_name, list(forecast_utilization_pct ORDER BY forecast_date) AS path,
           min(days_ahead) FILTER (breach_80_flag) AS to_80, min(days_ahead) FILTER (breach_85_flag) AS to_85,
           min(days_ahead) FILTER (breach_90_flag) AS to_90
    FROM ({PLANNED_DAYS}) GROUP BY cluster_name)
SELECT cluster_name, datacenter, business_unit, storage_platform, used_capacity_tb AS current_used_tb,
       usable_capacity_tb, utilization_pct AS current_utilization_pct, path[30] AS forecast_30d_utilization_pct,
       path[90] AS forecast_90d_utilization_pct, path[180] AS forecast_180d_utilization_pct,
       if(utilization_pct >= 80, 0, to_80) AS days_until_80_pct,
       if(utilization_pct >= 85, 0, to_85) AS days_until_85_pct,
       if(utilization_pct >= 90, 0, to_90) AS days_until_90_pct,
       (days_until_80_pct + 29) // 30 AS months_until_80_pct,
       (days_until_85_pct + 29) // 30 AS months_until_85_pct,
       (days_until_90_pct + 29) // 30 AS months_until_90_pct,
       monthly_growth_tb,
       CASE WHEN utilization_pct >= 90 OR days_until_90_pct <= 90 THEN 'Critical'
            WHEN utilization_pct >= 85 OR days_until_85_pct <= 180 THEN 'High'
            WHEN utilization_pct >= 75 OR is_fast THEN 'Medium' ELSE 'Low' END AS risk_level,
       CASE risk_level WHEN 'Critical' THEN 'Expand capacity immediately and validate workload drivers.'
                       WHEN 'High' THEN 'Plan capacity expansion within the next planning cycle.'
                       WHEN 'Medium' THEN 'Monitor weekly and optimize storage overhead.'
                       ELSE 'No immediate action required.' END AS recommended_action
FROM ({_LATEST_DAYS}) JOIN ({RECENT_GROWTH}) USING (cluster_name)
LEFT JOIN ahead USING (cluster_name) LEFT JOIN cluster_specs USING (cluster_name)
"""

PLANNING_WINDOWS = f"""
SELECT cluster_name, window_days, count(*) AS forecast_days, avg(forecast_utilization_pct) AS avg_utilization_pct,
       max(forecast_utilization_pct) AS peak_utilization_pct, min(forecast_free_capacity_tb) AS min_free_tb,
       count(*) FILTER (breach_80_flag) AS days_at_80, count(*) FILTER (breach_85_flag) AS days_at_85,
       count(*) FILTER (breach_90_flag) AS days_at_90
FROM ({PLANNED_DAYS}) JOIN (VALUES (30), (90), (180)) AS windows (window_days) ON days_ahead <= window_days
WHERE forecast_utilization_pct IS NOT NULL GROUP BY ALL
"""

DATACENTER_OUTLOOK = " UNION ALL ".join(f"""
    SELECT datacenter, {days} AS horizon_days, count(*) AS cluster_count, sum(usable_capacity_tb) AS usable_tb,
           sum(current_used_tb) AS current_used_tb,
           sum(usable_capacity_tb * forecast_{days}d_utilization_pct / 100) AS forecast_used_tb,
           forecast_used_tb / nullif(usable_tb, 0) * 100 AS forecast_utilization_pct,
           count(*) FILTER (forecast_{days}d_utilization_pct >= 85) AS clusters_at_85
    FROM ({RISK_SUMMARY}) WHERE forecast_{days}d_utilization_pct IS NOT NULL GROUP BY datacenter
    """ for days in (30, 90, 180))

EXPANSION_SIZES = f"""
WITH peaks AS (
    SELECT cluster_name, max(forecast_used_tb) AS peak FROM ({PLANNED_DAYS}) WHERE days_ahead <= 180 GROUP BY ALL)
SELECT cluster_name, risk_level, usable_capacity_tb, greatest(current_used_tb, peak) AS peak_used_tb,
       greatest(0, 1.25 * peak_used_tb - usable_capacity_tb) AS extra_usable_tb,
       CASE WHEN usable_ratio > 0 THEN extra_usable_tb / usable_ratio END AS extra_raw_tb,
       CASE WHEN extra_usable_tb > 0 THEN days_until_80_pct END AS needed_in_days
FROM ({RISK_SUMMARY}) LEFT JOIN peaks USING (cluster_name) LEFT JOIN ({SPECS}) USING (cluster_name)
WHERE usable_capacity_tb > 0
"""

RETIREMENTS = f"""
SELECT * EXCLUDE (group_peak), group_peak / nullif(remaining_usable_tb, 0) * 100 AS utilization_after_pct,
       coalesce(utilization_after_pct <= 80, false) AS can_retire
FROM (
    SELECT cluster_name, datacenter, storage_platform, risk_level, usable_capacity_tb, peak_used_tb,
           row_number() OVER emptiest_first AS retire_order,
           coalesce(sum(usable_capacity_tb) OVER (emptiest_first ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
               AS remaining_usable_tb,
           sum(greatest(peak_used_tb, 0)) OVER (PARTITION BY datacenter, storage_platform) AS group_peak
    FROM ({EXPANSION_SIZES}) JOIN cluster_specs USING (cluster_name)
    WHERE datacenter IS NOT NULL AND storage_platform IS NOT NULL
    WINDOW emptiest_first AS (PARTITION BY datacenter, storage_platform ORDER BY peak_used_tb, cluster_name))
"""
