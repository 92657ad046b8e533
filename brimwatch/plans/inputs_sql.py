"""DuckDB SQL for the cleaned input views that the other reference queries build on."""

from brimwatch import tables


def nan_as_null(table: tables.Table) -> str:
    """Return SQL that selects an input table with NaN and infinite values replaced by null.

    Avoid `isnan` here: DuckDB evaluates it against Parquet min/max statistics, which exclude NaN.
    """
    select_exprs = (
        (
            f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
            if data_type == "double"
            else name
        )
        for name, data_type in table.types.items()
    )
    return f"SELECT {', '.join(select_exprs)} FROM {table.name}"


SAMPLES = nan_as_null(tables.VM_SAMPLES)
SPECS = nan_as_null(tables.CLUSTER_SPECS)
READINGS = nan_as_null(tables.CAPACITY_READINGS)
PLANS = nan_as_null(tables.DEMAND_PLANS)

LATEST_REPORTS = f"""
SELECT cluster_name, reading_date, reading_id, used_capacity_tb, usable_capacity_tb, net_new_storage_tb, reported_at
FROM ({READINGS})
QUALIFY row_number() OVER (PARTITION BY cluster_name, reading_date ORDER BY reading_id DESC) = 1
"""

HISTORY = f"""
SELECT cluster_name, reading_date AS date, used_capacity_tb, usable_capacity_tb, net_new_storage_tb,
       used_capacity_tb / nullif(usable_capacity_tb, 0) * 100 AS utilization_pct,
       row_number() OVER (PARTITION BY cluster_name ORDER BY reading_date) AS day_no,
       count(*) OVER (PARTITION BY cluster_name) AS day_count
FROM ({LATEST_REPORTS})
WHERE used_capacity_tb IS NOT NULL
"""

VALID_PLACEMENTS = """
SELECT * FROM (SELECT DISTINCT vm_id, trace_type, cluster_name FROM vm_placements)
QUALIFY count(*) OVER (PARTITION BY vm_id) = 1 AND cluster_name <> ''
"""
