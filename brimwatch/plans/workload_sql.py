"""DuckDB reference queries for the expected output of the VM workload jobs."""

from brimwatch.plans.inputs_sql import SAMPLES

USABLE_SAMPLES = f"""
SELECT *, CAST(sample_time AS DATE) AS date, CAST(date_trunc('month', sample_time) AS DATE) AS month,
       CASE WHEN memory_capacity_kb > 0 THEN memory_usage_kb / memory_capacity_kb * 100 END AS memory_utilization_pct,
       disk_read_kbps + disk_write_kbps AS disk_total_kbps, network_rx_kbps + network_tx_kbps AS network_total_kbps
FROM ({SAMPLES})
WHERE coalesce(disk_read_kbps, 0) >= 0 AND coalesce(disk_write_kbps, 0) >= 0
"""

FLAGGED_SAMPLES = f"""
SELECT *, coalesce(disk_total_kbps > quantile_cont(disk_total_kbps, 0.95) OVER (PARTITION BY vm_id), false)
              AS is_high_disk_spike
FROM ({USABLE_SAMPLES})
"""

SAMPLE_FEATURES = f"""
SELECT sample_id, vm_id, date, CAST(hour(sample_time) AS INTEGER) AS hour, memory_utilization_pct, disk_total_kbps,
       network_total_kbps,
       CASE WHEN disk_total_kbps > 0 THEN disk_write_kbps / disk_total_kbps END AS disk_write_ratio,
       CASE WHEN disk_total_kbps > 0 THEN disk_read_kbps / disk_total_kbps END AS disk_read_ratio,
       is_high_disk_spike
FROM ({FLAGGED_SAMPLES})
"""

VM_DAYS_WITH_ARRIVAL = f"""
SELECT vm_id, trace_type, date,
       avg(memory_utilization_pct) AS avg_memory_utilization_pct,
       quantile_cont(memory_utilization_pct, 0.95) AS p95_memory_utilization_pct,
       avg(disk_read_kbps) AS avg_disk_read_kbps, avg(disk_write_kbps) AS avg_disk_write_kbps,
       avg(disk_total_kbps) AS avg_disk_total_kbps, quantile_cont(disk_total_kbps, 0.95) AS p95_disk_total_kbps,
       avg(network_total_kbps) AS avg_network_total_kbps,
       count(*) FILTER (is_high_disk_spike) AS high_disk_spike_count, max(received_at) AS last_received_at
FROM ({FLAGGED_SAMPLES}) GROUP BY ALL
"""

VM_DAYS = f"SELECT * EXCLUDE (last_received_at) FROM ({VM_DAYS_WITH_ARRIVAL})"

VM_DAILY_CPU_NETWORK = f"""
SELECT vm_id, trace_type, date, count(*) AS sample_count, avg(cpu_usage_mhz) AS avg_cpu_usage_mhz,
       avg(cpu_usage_pct) AS avg_cpu_usage_pct, avg(memory_usage_kb) AS avg_memory_usage_kb,
       avg(network_rx_kbps) AS avg_network_rx_kbps, avg(network_tx_kbps) AS avg_network_tx_kbps
FROM ({USABLE_SAMPLES}) GROUP BY ALL
"""

FEATURE_SUMMARY = f"""
WITH samples AS (
    SELECT count(*) AS input_row_count,
           count(*) FILTER (disk_read_kbps < 0) + count(*) FILTER (disk_write_kbps < 0) AS negative_disk_count,
           count(*) FILTER (memory_capacity_kb > 0 AND (memory_usage_kb < 0 OR memory_usage_kb > memory_capacity_kb))
               AS memory_anomaly_count
    FROM ({SAMPLES})),
vm_days AS (
    SELECT count(*) AS output_row_count, count(DISTINCT vm_id) AS unique_vm_count, min(date) AS first_date,
           max(date) AS last_date, count(*) - count(DISTINCT (vm_id, date)) AS duplicate_vm_date_rows,
           CAST(coalesce(sum(high_disk_spike_count), 0) AS BIGINT) AS total_spike_count
    FROM ({VM_DAYS}))
SELECT *, negative_disk_count = 0 AND duplicate_vm_date_rows = 0 AND total_spike_count > 0 AS passed
FROM samples POSITIONAL JOIN vm_days
"""

SPIKE_EPISODES = f"""
WITH once AS (
    SELECT DISTINCT vm_id, sample_id, sample_time, disk_total_kbps, is_high_disk_spike FROM ({FLAGGED_SAMPLES})),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY vm_id ORDER BY sample_time, sample_id) AS place,
           row_number() OVER (PARTITION BY vm_id, is_high_disk_spike ORDER BY sample_time, sample_id) AS own_place
    FROM once)
SELECT vm_id, arg_min(sample_id, place) AS first_sample_id, min(sample_time) AS start_time,
       max(sample_time) AS end_time, count(*) AS spike_count, max(disk_total_kbps) AS peak_disk_total_kbps
FROM runs WHERE is_high_disk_spike GROUP BY vm_id, place - own_place
"""

REPORTING_COVERAGE = f"""
WITH spans AS (
    SELECT vm_id, CAST(min(sample_time) AS DATE) AS first_date, CAST(max(sample_time) AS DATE) AS last_date
    FROM vm_samples GROUP BY vm_id),
observed AS (SELECT DISTINCT vm_id, date FROM ({USABLE_SAMPLES}) WHERE disk_write_kbps IS NOT NULL),
fences AS (
    FROM observed UNION ALL SELECT vm_id, first_date - 1 FROM spans UNION ALL SELECT vm_id, last_date + 1 FROM spans),
gaps AS (SELECT vm_id, date - lag(date) OVER (PARTITION BY vm_id ORDER BY date) - 1 AS gap FROM fences)
SELECT vm_id, first_date, last_date, count(*) - 2 AS observed_days, CAST(sum(gap) AS BIGINT) AS missing_days,
       max(gap) AS longest_gap_days, max(last_date) OVER () - last_date AS days_stale,
       count(*) - 2 < 30 AS limited_history
FROM spans JOIN gaps USING (vm_id) GROUP BY vm_id, first_date, last_date
"""
