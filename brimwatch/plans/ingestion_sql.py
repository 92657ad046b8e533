"""DuckDB reference queries that define the expected output of the profiling and ingestion jobs."""

from brimwatch.vocabulary import MEASURES

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_finite_number(expr: str) -> str:
    """Return SQL that casts `expr` to DOUBLE if it is a finite ASCII decimal and yields null otherwise."""
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


TRACES = """
SELECT source_file, delivered_at,
       coalesce(list_filter(segments, lambda s: s IN ('fastStorage', 'Rnd'))[1], 'Unknown') AS trace_type,
       coalesce(list_filter(segments, lambda s: regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}'))[1], 'Unknown')
           AS source_month_folder,
       array_to_string(list_transform(string_split(source_file[:-5], '/'), lambda s:
           coalesce(nullif(trim(regexp_replace(s, '[^A-Za-z0-9_-]+', '_', 'g'), '_'), ''), 'unknown')), '_') AS vm_id
FROM (SELECT *, string_split(source_file, '/') AS segments FROM trace_files WHERE ends_with(source_file, '.csv'))
"""

TRACE_FILE_CATALOG = f"""
SELECT source_file, trace_type, source_month_folder, vm_id,
       count(*) OVER (PARTITION BY vm_id) AS files_with_vm_id,
       (SELECT count(*) FROM trace_lines l WHERE l.source_file = t.source_file) AS line_count
FROM ({TRACES}) t
"""

TRACE_FILE_COUNTS = f"""
WITH traces AS ({TRACES})
SELECT 'trace_type' AS dimension, trace_type AS label, count(*) AS file_count FROM traces GROUP BY ALL
UNION ALL SELECT 'source_month_folder', source_month_folder, count(*) FROM traces GROUP BY ALL
UNION ALL SELECT 'total', 'all', count(*) FROM traces
"""

_PARSED_LINES = f"""
WITH trimmed AS (SELECT *, {_strip_whitespace("line_text")} AS trimmed FROM trace_lines JOIN ({TRACES}) USING (source_file)),
bare AS (SELECT *, CASE WHEN trimmed LIKE '"%"' THEN trimmed[2:-2] ELSE trimmed END AS bare FROM trimmed),
split AS (
    SELECT *, CASE WHEN bare = '' THEN []
                   ELSE list_transform(string_split(bare, ';'), lambda f: {_strip_whitespace("f")}) END AS fields
    FROM bare),
numbers AS (
    SELECT *, len(fields) AS field_count, list_transform(fields[2:], lambda f: {parse_finite_number("f")}) AS measures,
           CASE WHEN regexp_full_match(fields[1], '{_DECIMAL_PATTERN}|[+-]?(?i:nan|inf|infinity)')
                THEN CAST(fields[1] AS DOUBLE) END AS timestamp_raw
    FROM split),
units AS (
    SELECT *, CASE WHEN timestamp_raw BETWEEN 1e9 AND 2e9 THEN 'seconds'
                   WHEN timestamp_raw >= 1e12 AND NOT isnan(timestamp_raw) THEN 'milliseconds'
                   ELSE 'unknown' END AS unit,
           CASE unit WHEN 'seconds' THEN 1000000 WHEN 'milliseconds' THEN 1000 END AS micros_per_unit
    FROM numbers),
times AS (
    SELECT *, CASE WHEN unit <> 'unknown' AND timestamp_raw < 253402300800000 THEN make_timestamp(
                  CAST(floor(timestamp_raw) AS BIGINT) * micros_per_unit
                  + CAST((timestamp_raw - floor(timestamp_raw)) * micros_per_unit AS BIGINT)) END AS datetime
    FROM units)
SELECT *, CASE WHEN field_count = 0 THEN 'blank'
               WHEN line_no = 1 AND contains(fields[1], 'Timestamp') THEN 'header'
               WHEN field_count = 1 THEN 'one_column'
               WHEN field_count <> 11 THEN 'wrong_width'
               WHEN timestamp_raw IS NULL THEN 'nonnumeric_timestamp'
               WHEN unit = 'unknown' THEN 'unknown_timestamp_unit'
               WHEN datetime IS NULL THEN 'timestamp_conversion_error'
               ELSE 'accepted' END AS status
FROM times
"""

CLASSIFIED_LINES = f"""
SELECT source_file, line_no, status, field_count,
       CASE WHEN status = 'accepted' THEN 10 - list_count(measures) ELSE 0 END AS coerced_cells
FROM ({_PARSED_LINES})
"""

NUMBERED_SAMPLES = f"""
SELECT line_no, source_file, source_month_folder, trace_type, vm_id, timestamp_raw, unit AS timestamp_unit_detected,
       datetime, CAST(datetime AS DATE) AS date, CAST(date_trunc('month', datetime) AS DATE) AS month,
       CAST(hour(datetime) AS INTEGER) AS hour,
       {", ".join(f"measures[{index}] AS {name}" for index, name in enumerate(MEASURES, start=1))}
FROM ({_PARSED_LINES})
WHERE status = 'accepted'
"""

INGESTED_SAMPLES = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_SAMPLES})"

SAMPLE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY source_file, line_no) AS position, * FROM ({NUMBERED_SAMPLES})
ORDER BY 1 LIMIT 1000
"""

ERROR_SUMMARY = f"""
WITH counted AS (
    SELECT source_file, trace_type, source_month_folder, vm_id,
           count(*) FILTER (status = 'accepted') AS accepted_rows,
           count(*) FILTER (status NOT IN ('accepted', 'blank', 'header')) AS failed_rows,
           count(*) FILTER (status = 'blank') AS blank_rows,
           count(*) FILTER (status IN ('one_column', 'wrong_width')) AS malformed_rows,
           count(*) FILTER (status = 'one_column') AS one_column_rows,
           count(*) FILTER (status = 'nonnumeric_timestamp') AS nonnumeric_timestamp_rows,
           count(*) FILTER (status = 'unknown_timestamp_unit') AS unknown_timestamp_unit_rows,
           count(*) FILTER (status = 'timestamp_conversion_error') AS timestamp_conversion_error_rows,
           CAST(coalesce(sum(coerced_cells), 0) AS BIGINT) AS numeric_coerced_cells
    FROM ({TRACES}) LEFT JOIN ({CLASSIFIED_LINES}) USING (source_file)
    GROUP BY ALL)
SELECT source_file, trace_type, source_month_folder, vm_id, accepted_rows + failed_rows AS data_rows_seen,
       * EXCLUDE (source_file, trace_type, source_month_folder, vm_id)
FROM counted
"""

INGESTION_TOTALS = f"""
WITH files AS (
    SELECT count(*) AS file_count,
           CAST(coalesce(sum(data_rows_seen), 0) AS BIGINT) AS data_rows_seen,
           CAST(coalesce(sum(accepted_rows), 0) AS BIGINT) AS accepted_rows,
           CAST(coalesce(sum(failed_rows), 0) AS BIGINT) AS failed_rows,
           coalesce(sum(failed_rows) / nullif(sum(data_rows_seen), 0), 1) AS failed_parse_rate
    FROM ({ERROR_SUMMARY})),
samples AS (
    SELECT min(datetime) AS first_datetime, max(datetime) AS last_datetime,
           coalesce(string_agg(DISTINCT trace_type, ', ' ORDER BY trace_type), '') AS trace_types,
           coalesce(string_agg(DISTINCT source_month_folder, ', ' ORDER BY source_month_folder), '') AS month_folders,
           count(*) FILTER ('Unknown' IN (trace_type, source_month_folder)) AS unknown_metadata_rows
    FROM ({INGESTED_SAMPLES}))
SELECT *, accepted_rows > 0 AND unknown_metadata_rows = 0 AND failed_parse_rate <= 0.05 AS passed
FROM files POSITIONAL JOIN samples
"""

FILE_PROFILES = f"""
WITH opening AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS place
    FROM ({_PARSED_LINES}) WHERE trimmed <> '' QUALIFY place <= 20),
marked AS (SELECT *, coalesce(place = 1 AND contains(fields[1], 'Timestamp'), false) AS is_header FROM opening),
overall AS (
    SELECT source_file, count(*) AS lines, bool_or(trimmed LIKE '"%' AND trimmed LIKE '%"') AS quoted,
           bool_and(contains(line_text, ';')) AS delimited, max(field_count) FILTER (is_header) AS header_width,
           bool_and(field_count = 11) FILTER (field_count > 0) AS eleven
    FROM marked GROUP BY source_file),
first_row AS (
    SELECT source_file, field_count, unit, datetime FROM marked WHERE field_count > 0 AND NOT is_header
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY place) = 1)
SELECT source_file, coalesce(lines, 0) AS sampled_line_count, coalesce(quoted, false) AS any_quoted,
       coalesce(delimited, false) AS all_delimited, header_width IS NOT NULL AS header_exists,
       coalesce(header_width, 0) AS header_columns, coalesce(field_count, 0) AS sample_columns,
       coalesce(eleven, false) AS all_eleven, coalesce(unit, 'unknown') AS timestamp_unit,
       datetime AS sample_datetime, coalesce(eleven AND year(datetime) = 2013, false) AS passed
FROM ({TRACES}) LEFT JOIN overall USING (source_file) LEFT JOIN first_row USING (source_file)
"""

DELIVERY_PROFILE = f"""
SELECT * EXCLUDE (passed), (SELECT count(*) FROM ({TRACES})) AS total_trace_files, bool_and(passed) OVER () AS passed
FROM (SELECT * FROM ({FILE_PROFILES}) ORDER BY source_file LIMIT 2)
"""

FORMAT_SUMMARY = f"""
SELECT any_quoted, header_exists, sample_columns, timestamp_unit, count(*) AS file_count,
       count(*) FILTER (NOT passed) AS failed_files, min(source_file) AS example_file,
       min(sample_datetime) AS first_sample_datetime, max(sample_datetime) AS last_sample_datetime
FROM ({FILE_PROFILES}) GROUP BY ALL
"""
