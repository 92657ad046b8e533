"""DuckDB reference queries for the final output of the incremental ingestion jobs, regardless of batch boundaries."""

from brimwatch.plans.ingestion_sql import ERROR_SUMMARY, INGESTED_SAMPLES, TRACES
from brimwatch.plans.inputs_sql import SAMPLES

FINAL_LEDGER = f"""
SELECT source_file, delivered_at, count(datetime) AS stored_rows, failed_rows,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM ({TRACES}) JOIN ({ERROR_SUMMARY}) USING (source_file) LEFT JOIN ({INGESTED_SAMPLES}) USING (source_file)
GROUP BY ALL
"""

SAMPLE_STORE_CONTENTS = f"""
SELECT trace_type, CAST(date_trunc('month', sample_time) AS DATE) AS month,
       count(*) FILTER (NOT appended) AS earlier_rows, count(*) FILTER (appended) AS appended_rows,
       count(DISTINCT vm_id) AS vm_count, min(sample_time) AS first_sample_time, max(sample_time) AS last_sample_time,
       avg(disk_write_kbps) AS avg_disk_write_kbps
FROM (
    SELECT vm_id, trace_type, sample_time, disk_write_kbps, false AS appended FROM ({SAMPLES})
    UNION ALL SELECT vm_id, trace_type, datetime, disk_write_kbps, true FROM ({INGESTED_SAMPLES}))
GROUP BY ALL
"""
