"""DuckDB reference queries defining the expected output of the dashboard jobs."""

from brimwatch.plans.clusters_sql import CLUSTER_DAYS
from brimwatch.plans.inputs_sql import HISTORY, VALID_PLACEMENTS, SPECS
from brimwatch.plans.risk_sql import PLANNED_DAYS, RISK_SUMMARY
from brimwatch.plans.workload_sql import USABLE_SAMPLES

_SEVERITY = "list_position(['Critical', 'High', 'Medium', 'Low'], risk_level)"

PORTFOLIO_KPIS = f"""
SELECT count(*) AS total_clusters, count(*) FILTER (risk_level = 'Critical') AS critical_clusters,
       count(*) FILTER (risk_level = 'High') AS high_risk_clusters, sum(usable_capacity_tb) AS total_usable_tb,
       sum(current_used_tb) AS total_current_used_tb,
       total_current_used_tb / nullif(total_usable_tb, 0) * 100 AS portfolio_utilization_pct
FROM ({RISK_SUMMARY})
"""

RISK_DISTRIBUTION = f"""
SELECT risk_level, {_SEVERITY} AS severity, count(*) AS cluster_count,
       count(*) / sum(count(*)) OVER () * 100 AS share_pct
FROM ({RISK_SUMMARY}) GROUP BY risk_level
"""

RISK_RANKING = f"""
SELECT row_number() OVER (ORDER BY {_SEVERITY}, forecast_180d_utilization_pct DESC NULLS LAST, cluster_name)
           AS risk_rank,
       cluster_name, datacenter, business_unit, storage_platform, current_utilization_pct,
       forecast_30d_utilization_pct, forecast_90d_utilization_pct, forecast_180d_utilization_pct,
       days_until_85_pct, risk_level, recommended_action
FROM ({RISK_SUMMARY})
"""

UTILIZATION_TIMELINE = f"""
SELECT *, CASE WHEN utilization_pct >= 90 THEN 90 WHEN utilization_pct >= 85 THEN 85
               WHEN utilization_pct >= 80 THEN 80 END AS threshold_reached
FROM (
    SELECT cluster_name, date, 'actual' AS series, utilization_pct FROM ({HISTORY})
    UNION ALL SELECT cluster_name, forecast_date, 'forecast', forecast_utilization_pct FROM ({PLANNED_DAYS}))
"""

_MATCHES_VIEW_FILTERS = " AND ".join(
    f"(coalesce(len({column}s), 0) = 0 OR coalesce(list_contains({column}s, {column}), false))"
    for column in ("datacenter", "business_unit", "storage_platform", "risk_level")
)

PORTFOLIO_SLICES = f"""
WITH lengths AS (
    SELECT cluster_name, count(*) FILTER (series = 'actual') AS actual, count(*) FILTER (series = 'forecast') AS planned
    FROM ({UTILIZATION_TIMELINE}) GROUP BY cluster_name),
clusters AS (SELECT * FROM ({RISK_SUMMARY}) JOIN lengths USING (cluster_name))
SELECT view_name, count(cluster_name) AS cluster_count, count(*) FILTER (risk_level = 'Critical') AS critical_clusters,
       sum(usable_capacity_tb) AS total_usable_tb, sum(current_used_tb) AS total_current_used_tb,
       CAST(coalesce(sum(actual), 0) AS BIGINT) AS history_rows,
       CAST(coalesce(sum(planned), 0) AS BIGINT) AS forecast_rows
FROM saved_views LEFT JOIN clusters ON {_MATCHES_VIEW_FILTERS}
GROUP BY view_name
"""

MONTHLY_FREE_CAPACITY = f"""
SELECT cluster_name, CAST(date_trunc('month', forecast_date) AS DATE) AS month,
       max(forecast_date) AS last_forecast_date, arg_max(forecast_free_capacity_tb, forecast_date) AS month_end_free_tb,
       min(forecast_free_capacity_tb) AS min_free_tb
FROM ({PLANNED_DAYS}) WHERE forecast_free_capacity_tb IS NOT NULL GROUP BY ALL
"""

WORKLOAD_TREND = f"""
SELECT cluster_name, date, avg_disk_total_kbps, high_disk_spike_count,
       CAST(sum(high_disk_spike_count) OVER (PARTITION BY cluster_name) AS BIGINT) AS cluster_spike_count
FROM ({CLUSTER_DAYS})
"""

WORKLOAD_MATRIX = f"""
SELECT CAST(3 - grouping(datacenter) - grouping(business_unit) - grouping(cluster_name) AS INTEGER) AS depth,
       datacenter, business_unit, cluster_name, count(*) AS cluster_days,
       avg(avg_disk_write_kbps) AS avg_disk_write_kbps, avg(p95_disk_total_kbps) AS p95_disk_total_kbps,
       CAST(sum(high_disk_spike_count) AS BIGINT) AS high_disk_spike_count
FROM ({CLUSTER_DAYS}) GROUP BY ROLLUP (datacenter, business_unit, cluster_name) HAVING count(*) > 0
"""

PRESSURE_VS_UTILIZATION = f"""
SELECT cluster_name, count(*) AS day_count, avg(avg_disk_write_kbps) AS avg_disk_write_kbps,
       avg(utilization_pct) AS avg_utilization_pct, max(vm_count) AS vm_count, risk_level
FROM ({CLUSTER_DAYS}) JOIN ({HISTORY}) USING (cluster_name, date) JOIN ({RISK_SUMMARY}) USING (cluster_name)
GROUP BY cluster_name, risk_level
"""

TOP_WRITERS = f"""
WITH vms AS (
    SELECT cluster_name, vm_id, avg(disk_write_kbps) AS rate
    FROM ({USABLE_SAMPLES}) JOIN ({VALID_PLACEMENTS}) USING (vm_id, trace_type)
    WHERE disk_write_kbps IS NOT NULL GROUP BY ALL)
SELECT cluster_name,
       CAST(row_number() OVER (PARTITION BY cluster_name ORDER BY rate DESC, vm_id) AS INTEGER) AS driver_rank,
       vm_id, risk_level, rate AS avg_disk_write_kbps,
       rate / nullif(sum(rate) OVER (PARTITION BY cluster_name), 0) * 100 AS write_share_pct
FROM vms JOIN ({RISK_SUMMARY}) USING (cluster_name)
WHERE risk_level IN ('Critical', 'High') QUALIFY driver_rank <= 5
"""

INVENTORY_VIEW = f"""
SELECT cluster_name, datacenter, business_unit, storage_platform, raw_capacity_tb,
       raw_capacity_tb * usable_ratio AS usable_capacity_tb,
       raw_capacity_tb - usable_capacity_tb AS unusable_capacity_tb,
       protection_overhead_pct, metadata_overhead_pct, reserved_capacity_pct, inventory_type
FROM ({SPECS})
"""
