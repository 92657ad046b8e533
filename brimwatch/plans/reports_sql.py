"""DuckDB reference queries that define the expected output of the legacy CSV report jobs."""

from brimwatch.plans.ingestion_sql import parse_finite_number
from brimwatch.plans.inputs_sql import HISTORY

_REQUIRED_COLUMNS = "['month', 'cluster_name', 'business_unit', 'usable_capacity_tb', 'used_capacity_tb']"

_CELLS = f"""
WITH split AS (
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda f:
               replace(CASE WHEN f LIKE '"%"' THEN f[2:-2] ELSE f END, '""', '"')) AS fields
    FROM report_lines),
named AS (
    SELECT *, line_no <> 1 AND line_text <> '' AS is_data,
           coalesce(max(fields) FILTER (line_no = 1) OVER (PARTITION BY report_file), []) AS header
    FROM split)
SELECT report_file, line_no, is_data, header,
       nullif(fields[list_position(header, 'month')], '') AS month_text,
       nullif(fields[list_position(header, 'cluster_name')], '') AS cluster_name,
       nullif(fields[list_position(header, 'business_unit')], '') AS business_unit,
       nullif(fields[list_position(header, 'usable_capacity_tb')], '') AS usable_text,
       nullif(fields[list_position(header, 'used_capacity_tb')], '') AS used_text,
       {parse_finite_number("usable_text")} AS usable_capacity_tb,
       {parse_finite_number("used_text")} AS used_capacity_tb,
       CASE WHEN regexp_replace(month_text, '[0-9]', '9', 'g') IN ('9999-99', '9999-99-99', '9999-99-99 99:99:99')
                 AND month_text >= '0001'
            THEN try_strptime(month_text, ['%Y-%m', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS moment
FROM named
"""

NORMALIZED_REPORTS = f"""
SELECT report_file, line_no, strftime(moment, '%Y-%m-01') AS month, cluster_name, business_unit,
       usable_capacity_tb, used_capacity_tb
FROM ({_CELLS}) WHERE is_data
"""

SCHEMA_FINDINGS = f"""
SELECT report_file,
       coalesce(array_to_string(list_filter({_REQUIRED_COLUMNS}, lambda n: NOT list_contains(header, n)), ','), '')
           AS missing_columns,
       len(list_filter(header, lambda n: n ILIKE 'unnamed:%')) AS index_columns,
       header = {_REQUIRED_COLUMNS} AS exact_order, non_numeric_cells, exact_order AND non_numeric_cells = 0 AS passed
FROM (
    SELECT report_file, header,
           count(usable_text) FILTER (is_data AND usable_capacity_tb IS NULL)
           + count(used_text) FILTER (is_data AND used_capacity_tb IS NULL) AS non_numeric_cells
    FROM ({_CELLS}) GROUP BY ALL)
"""

DATE_FINDINGS = f"""
SELECT report_file, count(*) FILTER (is_data) AS data_rows,
       count(*) FILTER (is_data AND month_text IS NULL) AS missing_months,
       count(month_text) FILTER (is_data AND moment IS NULL) AS invalid_months,
       count(*) FILTER (is_data AND day(moment) <> 1) AS mid_month_rows,
       missing_months = 0 AND invalid_months = 0 AND mid_month_rows = 0 AS passed
FROM ({_CELLS}) GROUP BY report_file
"""

YEARLY_GROWTH = f"""
WITH measured AS (
    SELECT cluster_name, CAST(date_trunc('month', date) AS DATE) AS month, 'readings' AS source, used_capacity_tb,
           usable_capacity_tb
    FROM ({HISTORY}) QUALIFY row_number() OVER (PARTITION BY cluster_name, month ORDER BY date DESC) = 1),
reported AS (
    SELECT cluster_name, CAST(month AS DATE) AS month, 'reports' AS source, used_capacity_tb, usable_capacity_tb
    FROM ({NORMALIZED_REPORTS}) WHERE cluster_name IS NOT NULL AND month IS NOT NULL AND used_capacity_tb IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_name, month ORDER BY report_file DESC, line_no DESC) = 1),
months AS (FROM measured UNION ALL FROM reported ANTI JOIN measured USING (cluster_name, month))
SELECT now.*, now.used_capacity_tb / nullif(now.usable_capacity_tb, 0) * 100 AS utilization_pct,
       past.used_capacity_tb AS year_ago_used_tb, now.used_capacity_tb - year_ago_used_tb AS yearly_growth_tb,
       yearly_growth_tb / nullif(year_ago_used_tb, 0) * 100 AS yearly_growth_pct
FROM months now
LEFT JOIN months past ON past.cluster_name = now.cluster_name AND past.month + INTERVAL 1 YEAR = now.month
"""
