"""DuckDB reference queries for the inventory and capacity estimation jobs."""

from brimwatch.plans.clusters_sql import CLUSTER_DAYS
from brimwatch.plans.inputs_sql import HISTORY, SPECS, LATEST_REPORTS

INVENTORY = f"""
SELECT p.cluster_name, datacenter, business_unit, storage_platform, raw_capacity_tb,
       raw_capacity_tb * usable_ratio AS usable_capacity_tb, protection_overhead_pct, metadata_overhead_pct,
       reserved_capacity_pct, inventory_type,
       CASE WHEN s.cluster_name IS NULL THEN 'no_spec'
            WHEN inventory_type IS DISTINCT FROM 'Simulated' THEN 'bad_label'
            WHEN coalesce(usable_capacity_tb < 0 OR usable_capacity_tb >= raw_capacity_tb, true) THEN 'bad_usable'
            WHEN NOT coalesce(raw_capacity_tb BETWEEN 800 AND 2500 AND protection_overhead_pct BETWEEN 12 AND 22
                AND metadata_overhead_pct BETWEEN 3 AND 6 AND reserved_capacity_pct BETWEEN 5 AND 10, false)
            THEN 'out_of_range' END AS problem
FROM (SELECT DISTINCT cluster_name FROM vm_placements WHERE cluster_name <> '') p
LEFT JOIN ({SPECS}) s ON s.cluster_name = p.cluster_name
"""

TIER_QUOTAS = f"""
WITH tiers (first_slot, last_slot, tier, low_fraction, high_fraction) AS (
    VALUES (0, 7, 'Low', 35e-2, 60e-2), (8, 12, 'Watchlist', 60e-2, 72e-2),
           (13, 17, 'Medium', 72e-2, 82e-2), (18, 19, 'High', 82e-2, 88e-2))
SELECT cluster_name, name_rank, tier, low_fraction, high_fraction,
       coalesce(starting_fraction BETWEEN low_fraction AND high_fraction, false) AS in_band
FROM (SELECT *, row_number() OVER (ORDER BY cluster_name) AS name_rank FROM ({SPECS}))
JOIN tiers ON (name_rank - 1) % 20 BETWEEN first_slot AND last_slot
"""


def _daily_usage_sql(retention_pct: int) -> str:
    return f"""
    WITH grown AS (
        SELECT date, cluster_name, d.datacenter, d.business_unit, d.storage_platform,
               raw_capacity_tb * usable_ratio AS usable_capacity_tb, raw_capacity_tb,
               avg_disk_write_kbps * 86400 / pow(1024, 3) AS daily_write_tb_estimate,
               daily_write_tb_estimate * ({retention_pct} / 100) AS net_new_storage_tb,
               starting_fraction * usable_capacity_tb AS starting_used_tb,
               CASE WHEN starting_fraction < 0.60 THEN 'Low' WHEN starting_fraction < 0.72 THEN 'Watchlist'
                    WHEN starting_fraction < 0.82 THEN 'Medium' WHEN starting_fraction >= 0.82 THEN 'High'
               END AS starting_utilization_tier
        FROM ({CLUSTER_DAYS}) d LEFT JOIN ({SPECS}) USING (cluster_name)),
    used AS (
        SELECT *, CASE WHEN net_new_storage_tb IS NOT NULL THEN starting_used_tb
                  + sum(net_new_storage_tb) OVER (PARTITION BY cluster_name ORDER BY date) END AS used_capacity_tb
        FROM grown)
    SELECT *, usable_capacity_tb - used_capacity_tb AS free_capacity_tb,
           used_capacity_tb / nullif(usable_capacity_tb, 0) * 100 AS capacity_utilization_pct
    FROM used
    """


DAILY_USAGE = _daily_usage_sql(8)

MONTHLY_USAGE = f"""
SELECT *, usable_capacity_tb - used_capacity_tb AS free_capacity_tb,
       used_capacity_tb / nullif(usable_capacity_tb, 0) * 100 AS capacity_utilization_pct
FROM (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cluster_name, datacenter, business_unit,
           storage_platform, usable_capacity_tb, raw_capacity_tb,
           coalesce(sum(daily_write_tb_estimate), 0) AS monthly_write_tb_estimate,
           coalesce(sum(net_new_storage_tb), 0) AS monthly_net_new_storage_tb,
           starting_used_tb, starting_utilization_tier,
           arg_max(used_capacity_tb, date) FILTER (used_capacity_tb IS NOT NULL) AS used_capacity_tb
    FROM ({DAILY_USAGE}) GROUP BY ALL)
"""

RETENTION_SCENARIOS = " UNION ALL ".join(f"""
    SELECT cluster_name, {retention_pct} AS retention_pct, max(date) AS last_date,
           arg_max(used_capacity_tb, date) AS used_capacity_tb,
           arg_max(capacity_utilization_pct, date) AS capacity_utilization_pct,
           min(date) FILTER (capacity_utilization_pct >= 80) AS first_date_at_80,
           min(date) FILTER (capacity_utilization_pct >= 85) AS first_date_at_85,
           min(date) FILTER (capacity_utilization_pct >= 90) AS first_date_at_90
    FROM ({_daily_usage_sql(retention_pct)}) WHERE capacity_utilization_pct IS NOT NULL GROUP BY cluster_name
    """ for retention_pct in (4, 8, 16, 32))

FITTED_RETENTION = f"""
WITH pairs AS (
    SELECT cluster_name, avg_disk_write_kbps * 86400 / pow(1024, 3) AS x, net_new_storage_tb AS y
    FROM ({CLUSTER_DAYS}) JOIN ({LATEST_REPORTS}) USING (cluster_name)
    WHERE date = reading_date AND x IS NOT NULL AND y IS NOT NULL),
slopes AS (SELECT cluster_name, sum(x * y) / nullif(sum(x * x), 0) AS retention_factor FROM pairs GROUP BY ALL),
errors AS (
    SELECT cluster_name, count(*) AS day_count, retention_factor,
           sqrt(avg(pow(y - retention_factor * x, 2))) AS fitted, sqrt(avg(pow(y - 0.08 * x, 2))) AS assumed
    FROM pairs JOIN slopes USING (cluster_name) GROUP BY ALL)
SELECT cluster_name, day_count, retention_factor, if(fitted < 1e-6, 0, fitted) AS rmse_fitted,
       if(assumed < 1e-6, 0, assumed) AS rmse_assumed
FROM errors
"""

ESTIMATE_ERRORS = f"""
SELECT cluster_name, count(measured) AS matched_days, count(*) - count(measured) AS unmeasured_days,
       avg(miss) AS bias_tb, avg(abs(miss)) AS mae_tb, avg(abs(miss / nullif(measured, 0))) * 100 AS mape,
       count(*) FILTER (abs(miss) > 0.01 * abs(measured)) AS days_off
FROM (
    SELECT cluster_name, h.used_capacity_tb AS measured, e.used_capacity_tb - h.used_capacity_tb AS miss
    FROM ({DAILY_USAGE}) e LEFT JOIN ({HISTORY}) h USING (cluster_name, date)
    WHERE e.used_capacity_tb IS NOT NULL)
GROUP BY cluster_name
"""
