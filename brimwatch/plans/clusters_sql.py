"""DuckDB reference queries for the placement and cluster rollup jobs."""

from brimwatch.plans.inputs_sql import SAMPLES, VALID_PLACEMENTS
from brimwatch.plans.workload_sql import FLAGGED_SAMPLES, USABLE_SAMPLES, VM_DAYS

_ROLLUP_AGGREGATES = "avg(COLUMNS('^(avg|p95)_')), CAST(sum(high_disk_spike_count) AS BIGINT) AS high_disk_spike_count"

ASSIGNED_CLUSTERS = """
WITH vms AS (
    SELECT vm_id, min(trace_type) AS trace_type FROM vm_samples GROUP BY vm_id
    HAVING count(DISTINCT trace_type) = 1 AND min(trace_type) IN ('fastStorage', 'Rnd')),
dealt AS (
    SELECT *, (row_number() OVER (PARTITION BY trace_type ORDER BY md5('42|' || vm_id), vm_id) - 1)
              % least(20, greatest(1, count(*) OVER (PARTITION BY trace_type) // 2)) AS slot
    FROM vms)
SELECT vm_id, trace_type,
       printf('%s-CLUSTER-%02d', if(trace_type = 'Rnd', 'RND', 'FS'), slot + 1) AS cluster_name,
       ['Memphis', 'Indianapolis', 'Dallas', 'Atlanta'][slot % 4 + 1] AS datacenter,
       ['Logistics', 'Operations', 'Finance', 'Customer Systems', 'Analytics'][slot % 5 + 1] AS business_unit,
       if(trace_type = 'Rnd', 'Mixed SAN/NAS-style storage', 'Fast SAN-style storage') AS storage_platform
FROM dealt
"""

PLACEMENT_DISTRIBUTION = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {name} AS label, count(DISTINCT vm_id) AS vm_count,
           count(DISTINCT cluster_name) AS cluster_count
    FROM vm_placements LEFT JOIN cluster_specs USING (cluster_name) WHERE cluster_name <> '' GROUP BY {name}
    """
    for name in (
        "cluster_name",
        "trace_type",
        "datacenter",
        "business_unit",
        "storage_platform",
    )
)

UNPLACED_VMS = f"""
WITH entries AS (
    SELECT vm_id, count(*) AS entries, min(cluster_name) AS cluster_name, min(trace_type) AS registered_type
    FROM (SELECT DISTINCT * FROM vm_placements) GROUP BY vm_id)
SELECT vm_id, trace_type,
       CASE WHEN entries IS NULL THEN 'missing' WHEN entries > 1 THEN 'conflicting'
            WHEN cluster_name IS NULL OR cluster_name = '' THEN 'no_cluster'
            WHEN registered_type IS DISTINCT FROM trace_type THEN 'type_mismatch' END AS reason,
       count(DISTINCT date) AS vm_day_rows, count(*) AS sample_rows, max(date) AS last_date
FROM ({USABLE_SAMPLES}) LEFT JOIN entries USING (vm_id) WHERE reason IS NOT NULL GROUP BY ALL
"""

CLUSTER_DAYS = f"""
SELECT date, cluster_name, datacenter, business_unit, storage_platform, count(DISTINCT vm_id) AS vm_count, {_ROLLUP_AGGREGATES}
FROM ({VM_DAYS}) JOIN ({VALID_PLACEMENTS}) USING (vm_id, trace_type) LEFT JOIN cluster_specs USING (cluster_name)
GROUP BY ALL
"""

CLUSTER_MONTHS = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, cluster_name, datacenter, business_unit, storage_platform,
       max(vm_count) AS vm_count, {_ROLLUP_AGGREGATES}
FROM ({CLUSTER_DAYS}) GROUP BY ALL
"""

ROLLUP_SUMMARY = f"""
WITH register AS (SELECT count(*) AS entries, count(*) - count(DISTINCT vm_id) AS repeats FROM vm_placements),
vm_days AS (SELECT count(*) AS total FROM ({VM_DAYS})),
clusters AS (
    SELECT CAST(coalesce(sum(vm_count), 0) AS BIGINT) AS placed, count(*) AS daily_rows,
           count(DISTINCT (cluster_name, date_trunc('month', date))) AS monthly_rows,
           count(DISTINCT cluster_name) AS cluster_count, min(date) AS first_date, max(date) AS last_date,
           min(vm_count) AS min_vm_count, max(vm_count) AS max_vm_count
    FROM ({CLUSTER_DAYS}))
SELECT total AS vm_day_rows, total - placed AS unplaced_vm_day_rows, entries AS placement_rows,
       repeats AS duplicate_placement_rows, clusters.* EXCLUDE (placed), total = placed AND repeats = 0 AS passed
FROM register POSITIONAL JOIN vm_days POSITIONAL JOIN clusters
"""

CLUSTER_HOURS = f"""
WITH vm_hours AS (
    SELECT cluster_name, vm_id, CAST(hour(sample_time) AS INTEGER) AS hour, avg(disk_read_kbps) AS avg_disk_read_kbps,
           avg(disk_write_kbps) AS avg_disk_write_kbps, avg(disk_total_kbps) AS avg_disk_total_kbps,
           count(*) FILTER (is_high_disk_spike) AS high_disk_spike_count
    FROM ({FLAGGED_SAMPLES}) JOIN ({VALID_PLACEMENTS}) USING (vm_id, trace_type) GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY cluster_name ORDER BY cluster_disk_kbps NULLS LAST, hour) AS INTEGER)
              AS quiet_rank
FROM (SELECT cluster_name, hour, count(*) AS vm_count, sum(avg_disk_total_kbps) AS cluster_disk_kbps, {_ROLLUP_AGGREGATES}
      FROM vm_hours GROUP BY ALL)
"""

CLUSTER_PEAKS = f"""
WITH loads AS (
    SELECT cluster_name, vm_id, sample_time AS start, arg_max(disk_read_kbps + disk_write_kbps, sample_id) AS kbps
    FROM ({SAMPLES}) JOIN ({VALID_PLACEMENTS}) USING (vm_id, trace_type)
    WHERE disk_read_kbps >= 0 AND disk_write_kbps >= 0 GROUP BY ALL),
holds AS (
    SELECT *, least(lead(start) OVER (PARTITION BY vm_id ORDER BY start), start + INTERVAL 12 HOUR) AS stop FROM loads),
days AS (SELECT DISTINCT cluster_name, CAST(start AS DATE) AS date, date_trunc('day', start) AS midnight FROM loads),
instants AS (SELECT cluster_name, start AS instant FROM loads UNION SELECT cluster_name, midnight FROM days),
levels AS (
    SELECT i.cluster_name, CAST(instant AS DATE) AS date, instant, coalesce(sum(kbps), 0) AS level
    FROM instants i LEFT JOIN holds h ON i.cluster_name = h.cluster_name AND start <= instant AND instant < stop
    GROUP BY ALL),
peaks AS (
    SELECT cluster_name, date, peak AS peak_load_kbps, min(instant) FILTER (level >= peak - 0.001) AS peak_time
    FROM (SELECT *, max(level) OVER (PARTITION BY cluster_name, date) AS peak FROM levels) GROUP BY ALL),
means AS (
    SELECT cluster_name, date,
           sum(kbps * epoch(least(stop, midnight + INTERVAL 1 DAY) - greatest(start, midnight))) / 86400
               AS mean_load_kbps
    FROM days JOIN holds USING (cluster_name) WHERE start < midnight + INTERVAL 1 DAY AND stop > midnight GROUP BY ALL)
FROM peaks JOIN means USING (cluster_name, date)
"""
