"""DuckDB reference queries for the final output of the sample streams, independent of micro-batch boundaries."""

from brimwatch.plans.clusters_sql import CLUSTER_DAYS
from brimwatch.plans.inputs_sql import SAMPLES
from brimwatch.plans.workload_sql import USABLE_SAMPLES

UNIQUE_SAMPLES = f"""
SELECT DISTINCT *, CAST(received_at AS DATE) > CAST(sample_time AS DATE) AS missed_its_day FROM ({SAMPLES})
"""

VM_DAILY_LOAD = f"""
SELECT vm_id, trace_type, date, count(*) AS sample_count, avg(memory_utilization_pct) AS avg_memory_utilization_pct,
       avg(disk_read_kbps) AS avg_disk_read_kbps, avg(disk_write_kbps) AS avg_disk_write_kbps,
       avg(disk_total_kbps) AS avg_disk_total_kbps, avg(network_total_kbps) AS avg_network_total_kbps,
       max(disk_total_kbps) AS max_disk_total_kbps
FROM ({USABLE_SAMPLES}) GROUP BY ALL
"""

CLUSTER_GROWTH = f"""
SELECT cluster_name, date, vm_count, avg_disk_write_kbps,
       avg_disk_write_kbps * 86400 / pow(1024, 3) * 0.08 AS net_new_storage_tb
FROM ({CLUSTER_DAYS})
"""

SPIKE_ALERTS = f"""
WITH samples AS ({USABLE_SAMPLES}),
thresholds AS (
    SELECT vm_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month,
           quantile_cont(disk_total_kbps, 0.95) AS threshold_kbps
    FROM samples GROUP BY ALL)
SELECT DISTINCT sample_id, vm_id, sample_time, disk_total_kbps, threshold_kbps
FROM samples JOIN thresholds USING (vm_id, month) WHERE disk_total_kbps > threshold_kbps
"""
