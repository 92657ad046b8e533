"""DuckDB reference queries that define the expected output of the data quality jobs."""

from brimwatch.plans.ingestion_sql import TRACES
from brimwatch.plans.inputs_sql import PLANS, READINGS, SAMPLES, SPECS

_CLEANED_TABLES = {
    "vm_samples": f"({SAMPLES})",
    "vm_placements": "vm_placements",
    "cluster_specs": f"({SPECS})",
    "capacity_readings": f"({READINGS})",
    "demand_plans": f"({PLANS})",
}


def _check_suite_sql(checks: list[tuple[str, str, str]]) -> str:
    """Return SQL with one result row per check, given as (table, check name, query for the violating rows)."""
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS violations, count(*) = 0 AS passed
        FROM ({violations_sql})"""
        for table, name, violations_sql in checks
    )


def _row_checks_sql(rules: dict[str, dict[str, str]]) -> str:
    return _check_suite_sql(
        [
            (table, name, f"SELECT 1 FROM {_CLEANED_TABLES[table]} WHERE {condition}")
            for table, conditions in rules.items()
            for name, condition in conditions.items()
        ]
    )


def _missing_value_conditions(*columns: str) -> dict[str, str]:
    placeholders = {"trace_type": "'', 'Unknown'"}
    return {
        name: f"coalesce(CAST({name} AS VARCHAR), '') IN ({placeholders.get(name, repr(''))})"
        for name in columns
    }


MISSING_VALUES = _row_checks_sql(
    {
        "vm_samples": _missing_value_conditions(
            "vm_id", "trace_type", "disk_write_kbps"
        ),
        "vm_placements": _missing_value_conditions(
            "vm_id", "trace_type", "cluster_name"
        ),
        "cluster_specs": _missing_value_conditions(
            "datacenter", "business_unit", "storage_platform", "inventory_type"
        )
        | _missing_value_conditions(
            "raw_capacity_tb", "usable_ratio", "starting_fraction"
        ),
        "capacity_readings": _missing_value_conditions(
            "used_capacity_tb", "usable_capacity_tb"
        ),
        "demand_plans": _missing_value_conditions("planned_used_tb"),
    }
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) FILTER (turn > 1) AS violations,
           violations = 0 AS passed, count(*) FILTER (turn = 2) AS repeated_keys
    FROM (SELECT row_number() OVER (PARTITION BY {key_columns}) AS turn FROM {table})
    """
    for table, name, key_columns in [
        ("vm_samples", "id", "sample_id"),
        ("vm_samples", "vm_time", "vm_id, sample_time"),
        ("vm_placements", "vm", "vm_id"),
        ("cluster_specs", "cluster", "cluster_name"),
        ("capacity_readings", "id", "reading_id"),
        ("capacity_readings", "cluster_day", "cluster_name, reading_date"),
        ("demand_plans", "cluster_day", "cluster_name, plan_date"),
    ]
)

RANGE_VIOLATIONS = _row_checks_sql(
    {
        "vm_samples": {
            "negative_read": "disk_read_kbps < 0",
            "negative_write": "disk_write_kbps < 0",
            "memory_utilization": (
                "memory_capacity_kb > 0 AND (memory_usage_kb < 0 OR memory_usage_kb > memory_capacity_kb)"
            ),
        },
        "cluster_specs": {
            "usable_ratio": "usable_ratio < 0 OR usable_ratio >= 1",
            "raw_capacity_tb": "raw_capacity_tb < 800 OR raw_capacity_tb > 2500",
            "protection_overhead_pct": "protection_overhead_pct < 12 OR protection_overhead_pct > 22",
            "metadata_overhead_pct": "metadata_overhead_pct < 3 OR metadata_overhead_pct > 6",
            "reserved_capacity_pct": "reserved_capacity_pct < 5 OR reserved_capacity_pct > 10",
            "starting_fraction": "starting_fraction < 0.35 OR starting_fraction > 0.88",
        },
        "capacity_readings": {
            "negative_used": "used_capacity_tb < 0",
            "used_above_usable": "used_capacity_tb > usable_capacity_tb",
        },
    }
)

INVALID_LABELS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS check_name, count(*) AS violations, count(*) = 0 AS passed,
           string_agg(DISTINCT {column}, '|' ORDER BY {column}) AS bad_labels
    FROM {table} ANTI JOIN allowed_labels ON label_kind = '{column}' AND label_text = {column}
    """
    for table, columns in {
        "vm_samples": ["trace_type"],
        "vm_placements": ["trace_type"],
        "cluster_specs": [
            "datacenter",
            "business_unit",
            "storage_platform",
            "inventory_type",
        ],
    }.items()
    for column in columns
)


def _dependency_violations_sql(table: str, key: str, attribute: str) -> str:
    return f"SELECT 1 FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT {attribute}) > 1"


DEPENDENCY_VIOLATIONS = _check_suite_sql(
    [
        (
            "trace_files",
            "one_file_per_vm",
            _dependency_violations_sql(f"({TRACES})", "vm_id", "source_file"),
        ),
        (
            "vm_samples",
            "one_type_per_vm",
            _dependency_violations_sql("vm_samples", "vm_id", "trace_type"),
        ),
        (
            "vm_placements",
            "one_cluster_per_vm",
            _dependency_violations_sql("vm_placements", "vm_id", "cluster_name"),
        ),
        (
            "vm_placements",
            "one_type_per_cluster",
            _dependency_violations_sql("vm_placements", "cluster_name", "trace_type"),
        ),
        (
            "vm_placements",
            "type_matches_samples",
            """SELECT DISTINCT vm_id FROM vm_placements p
        JOIN (SELECT DISTINCT vm_id, trace_type FROM vm_samples) s USING (vm_id) WHERE p.trace_type <> s.trace_type""",
        ),
    ]
)

CARDINALITY_VIOLATIONS = _check_suite_sql(
    [
        ("vm_samples", "has_rows", "SELECT 1 WHERE NOT EXISTS (FROM vm_samples)"),
        (
            "vm_placements",
            "two_vms_per_cluster",
            """WITH named AS (FROM vm_placements WHERE cluster_name <> '')
        SELECT 1 FROM named WHERE (SELECT count(DISTINCT vm_id) >= 2 * count(DISTINCT cluster_name) FROM named)
        GROUP BY cluster_name HAVING count(DISTINCT vm_id) = 1""",
        ),
        (
            "capacity_readings",
            "thirty_days",
            "SELECT 1 FROM capacity_readings GROUP BY cluster_name HAVING count(DISTINCT reading_date) < 30",
        ),
        (
            "capacity_readings",
            "some_cluster_changes",
            f"SELECT 1 WHERE NOT EXISTS ({_dependency_violations_sql(_CLEANED_TABLES['capacity_readings'], 'cluster_name', 'used_capacity_tb')})",
        ),
        (
            "demand_plans",
            "full_horizon",
            "SELECT 1 FROM demand_plans GROUP BY cluster_name HAVING count(*) <> 180",
        ),
    ]
)

_ALL_CHECKS = " UNION ALL ".join(
    f"SELECT table_name, '{suite}:' || check_name AS failure, check_name, passed AS holds FROM ({sql})"
    for suite, sql in {
        "check_populated": MISSING_VALUES,
        "check_unique_keys": DUPLICATE_KEYS,
        "check_ranges": RANGE_VIOLATIONS,
        "check_labels": INVALID_LABELS,
        "check_dependencies": DEPENDENCY_VIOLATIONS,
        "check_cardinality": CARDINALITY_VIOLATIONS,
    }.items()
)

TABLE_CHECK_SUMMARY = f"""
SELECT table_name, count(*) AS checks_run, count(*) FILTER (NOT holds) AS checks_failed,
       count(*) FILTER (NOT holds AND check_name NOT IN ('id', 'vm_time', 'disk_write_kbps', 'memory_utilization',
           'used_above_usable', 'one_file_per_vm', 'thirty_days')) AS blocking_failures,
       coalesce(string_agg(failure, ', ' ORDER BY failure) FILTER (NOT holds), '') AS failures,
       blocking_failures = 0 AS passed
FROM ({_ALL_CHECKS}) GROUP BY table_name
"""

MISSING_CLUSTERS = " UNION ALL ".join(f"""
    SELECT cluster_name, '{table}' AS missing_from,
           EXISTS (FROM vm_placements p WHERE p.cluster_name = expected.cluster_name) AS hosts_vms
    FROM (SELECT cluster_name FROM vm_placements UNION SELECT cluster_name FROM cluster_specs
          UNION SELECT cluster_name FROM capacity_readings UNION SELECT cluster_name FROM demand_plans) expected
    ANTI JOIN {table} USING (cluster_name) WHERE cluster_name <> ''
    """ for table in ("cluster_specs", "capacity_readings", "demand_plans"))

PLACEMENT_DIFFERENCES = " UNION ALL ".join(
    f"""
    SELECT vm_id, trace_type, '{left}' AS only_in, count(*) AS row_count
    FROM {left} a ANTI JOIN {right} b ON a.vm_id = b.vm_id AND a.trace_type IS NOT DISTINCT FROM b.trace_type
    GROUP BY ALL
    """
    for left, right in [
        ("vm_samples", "vm_placements"),
        ("vm_placements", "vm_samples"),
    ]
)
