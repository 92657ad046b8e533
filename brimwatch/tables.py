"""Table definitions for the pipeline inputs and stage outputs."""

from dataclasses import dataclass

from brimwatch.vocabulary import (
    CLUSTER_ATTRIBUTES,
    MEASURES,
    SPIKE_COUNT,
    WORKLOAD_METRICS,
)


@dataclass(frozen=True)
class Table:
    """Schema and storage layout of a table. Reads always use `schema`; types are never inferred.

    Attributes:
        name: the table name, also used as the base name of its file or directory.
        schema: column names and types as a DDL string.
        order: the columns that stored rows are sorted by.
        partitions: the partition columns.
        bucket_key: the column hashed to assign the rows of each partition to buckets.
        buckets: the number of buckets; 0 for no bucketing.
        key: the upsert key of an incremental table. A batch replaces the rows with a matching key.
        period: the SQL expression for a row's date partition in an incremental table. Rows with the same key
            must fall in the same partition.
        file_format: `parquet`, or `csv` for tables opened directly by users and dashboard tools.
    """

    name: str
    schema: str
    order: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    bucket_key: str | None = None
    buckets: int = 0
    key: tuple[str, ...] = ()
    period: str | None = None
    file_format: str = "parquet"

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)
_ATTRIBUTE_FIELDS = ", ".join(f"{name} string" for name in CLUSTER_ATTRIBUTES)
_METRIC_FIELDS = ", ".join(
    f"{name} {'bigint' if name == SPIKE_COUNT else 'double'}"
    for name in WORKLOAD_METRICS
)
_OVERHEAD_FIELDS = "protection_overhead_pct double, metadata_overhead_pct double, reserved_capacity_pct double"
_UTILIZATION_FIELDS = """starting_used_tb double, starting_utilization_tier string, used_capacity_tb double,
    free_capacity_tb double, capacity_utilization_pct double"""

# Inputs

TRACE_FILES = Table("trace_files", "source_file string, delivered_at timestamp_ntz")
TRACE_LINES = Table(
    "trace_lines", "source_file string, line_no bigint, line_text string"
)
VM_SAMPLES = Table(
    "vm_samples",
    f"""sample_id bigint, vm_id string, trace_type string, sample_time timestamp_ntz,
    received_at timestamp_ntz, {MEASURE_FIELDS}""",
)
VM_PLACEMENTS = Table(
    "vm_placements", "vm_id string, trace_type string, cluster_name string"
)
CLUSTER_SPECS = Table(
    "cluster_specs",
    f"""cluster_name string, {_ATTRIBUTE_FIELDS}, raw_capacity_tb double, usable_ratio double, {_OVERHEAD_FIELDS},
    starting_fraction double, inventory_type string""",
)
CAPACITY_READINGS = Table(
    "capacity_readings",
    """reading_id bigint, cluster_name string, reading_date date, used_capacity_tb double,
    usable_capacity_tb double, net_new_storage_tb double, reported_at timestamp_ntz""",
)
DEMAND_PLANS = Table(
    "demand_plans", "cluster_name string, plan_date date, planned_used_tb double"
)
REPORT_LINES = Table(
    "report_lines", "report_file string, line_no bigint, line_text string"
)
ALLOWED_LABELS = Table("allowed_labels", "label_kind string, label_text string")
SAVED_VIEWS = Table(
    "saved_views",
    """view_name string, datacenters array<string>, business_units array<string>,
    storage_platforms array<string>, risk_levels array<string>""",
)

# Profiling and ingestion

RAW_DATA_PROFILE = Table(
    "raw_data_profile",
    """source_file string, trace_type string, source_month_folder string, sampled_line_count bigint,
    any_quoted boolean, all_delimited boolean, header_exists boolean, header_columns bigint,
    sample_columns bigint, all_eleven boolean, timestamp_unit string, sample_datetime timestamp_ntz,
    header_fields_json string, sample_fields_json string, opening_lines_json string,
    total_trace_files bigint, passed boolean, failure_reasons string""",
    order=("source_file",),
    file_format="csv",
)
RAW_FILE_COUNTS = Table(
    "raw_file_counts",
    "dimension string, label string, file_count bigint",
    file_format="csv",
)
VM_METRICS_CLEANED = Table(
    "vm_metrics_cleaned",
    f"""source_file string, source_month_folder string, trace_type string, vm_id string,
    timestamp_raw double, timestamp_unit_detected string, datetime timestamp_ntz, date date, month date,
    hour int, {MEASURE_FIELDS}""",
    bucket_key="vm_id",
)
VM_METRICS_SAMPLE = Table(
    "vm_metrics_sample",
    f"position bigint, line_no bigint, {VM_METRICS_CLEANED.schema}",
    order=("position",),
    file_format="csv",
)
INGESTION_ERROR_SUMMARY = Table(
    "ingestion_error_summary",
    """source_file string, trace_type string, source_month_folder string, vm_id string,
    data_rows_seen bigint, accepted_rows bigint, failed_rows bigint, blank_rows bigint,
    malformed_rows bigint, one_column_rows bigint, nonnumeric_timestamp_rows bigint,
    unknown_timestamp_unit_rows bigint, timestamp_conversion_error_rows bigint,
    numeric_coerced_cells bigint""",
    file_format="csv",
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    "source_file string, line_no bigint, status string, line_text string",
)

# Workload

VM_DAILY_METRICS = Table(
    "vm_daily_metrics",
    f"vm_id string, trace_type string, date date, {_METRIC_FIELDS}",
    order=("vm_id", "date", "trace_type"),
)
QUARANTINED_SAMPLES = Table(
    "quarantined_samples",
    f"vm_id string, trace_type string, sample_time timestamp_ntz, {MEASURE_FIELDS}",
)
VM_CLUSTER_MAPPING = Table(
    "vm_cluster_mapping",
    f"{VM_PLACEMENTS.schema}, {_ATTRIBUTE_FIELDS}",
    order=("cluster_name", "vm_id"),
)
QUARANTINED_VMS = Table("quarantined_vms", "vm_id string, reason string")
CLUSTER_DAILY_METRICS = Table(
    "cluster_daily_metrics",
    f"date date, cluster_name string, {_ATTRIBUTE_FIELDS}, vm_count bigint, {_METRIC_FIELDS}",
    order=("date", "cluster_name"),
)
CLUSTER_MONTHLY_METRICS = Table(
    "cluster_monthly_metrics",
    f"month date, cluster_name string, {_ATTRIBUTE_FIELDS}, vm_count bigint, {_METRIC_FIELDS}",
    order=("month", "cluster_name"),
)
QUARANTINED_VM_DAYS = Table(
    "quarantined_vm_days", f"{VM_DAILY_METRICS.schema}, reason string"
)

# Capacity

CAPACITY_INVENTORY = Table(
    "capacity_inventory",
    f"""cluster_name string, {_ATTRIBUTE_FIELDS}, raw_capacity_tb double, usable_capacity_tb double,
    {_OVERHEAD_FIELDS}, inventory_type string""",
    order=("cluster_name",),
)
CLUSTER_CAPACITY_DAILY = Table(
    "cluster_capacity_daily",
    f"""date date, cluster_name string, {_ATTRIBUTE_FIELDS}, usable_capacity_tb double, raw_capacity_tb double,
    daily_write_tb_estimate double, net_new_storage_tb double, {_UTILIZATION_FIELDS}""",
    order=("cluster_name", "date"),
)
CLUSTER_CAPACITY_MONTHLY = Table(
    "cluster_capacity_monthly",
    f"""month date, cluster_name string, {_ATTRIBUTE_FIELDS}, usable_capacity_tb double, raw_capacity_tb double,
    monthly_write_tb_estimate double, monthly_net_new_storage_tb double, {_UTILIZATION_FIELDS}""",
    order=("month", "cluster_name"),
)

# Forecast and risk

MODEL_BACKTEST_RESULTS = Table(
    "model_backtest_results",
    """cluster_name string, model_name string, mae double, rmse double, mape double,
    selected_model_flag boolean""",
    order=("cluster_name", "model_name"),
)
FORECAST_RESULTS = Table(
    "forecast_results",
    """cluster_name string, forecast_date date, selected_model string, forecast_used_tb double,
    forecast_utilization_pct double, forecast_free_capacity_tb double, breach_80_flag boolean,
    breach_85_flag boolean, breach_90_flag boolean""",
    order=("cluster_name", "forecast_date"),
)
CAPACITY_RISK_SUMMARY = Table(
    "capacity_risk_summary",
    f"""cluster_name string, {_ATTRIBUTE_FIELDS}, current_used_tb double, usable_capacity_tb double,
    current_utilization_pct double, forecast_30d_utilization_pct double,
    forecast_90d_utilization_pct double, forecast_180d_utilization_pct double,
    days_until_80_pct bigint, days_until_85_pct bigint, days_until_90_pct bigint,
    months_until_80_pct bigint, months_until_85_pct bigint, months_until_90_pct bigint,
    monthly_growth_tb double, risk_level string, recommended_action string""",
    order=("cluster_name",),
)

# The dashboard's source tables. All of them share the join key cluster_name.
DASHBOARD_TABLES = (
    CLUSTER_DAILY_METRICS,
    CLUSTER_MONTHLY_METRICS,
    CAPACITY_INVENTORY,
    CLUSTER_CAPACITY_DAILY,
    CLUSTER_CAPACITY_MONTHLY,
    MODEL_BACKTEST_RESULTS,
    FORECAST_RESULTS,
    CAPACITY_RISK_SUMMARY,
)
