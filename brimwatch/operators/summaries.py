"""Summary statistics for stage inputs and outputs, and completeness metrics for daily histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.operators.checks import count_duplicates, side_by_side
from brimwatch.operators.placement import with_placement
from brimwatch.operators.workload import HAS_MEMORY_ANOMALY, HAS_NEGATIVE_DISK_RATE
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint
from brimwatch.vocabulary import SPIKE_COUNT


def summarize_features(samples: DataFrame, vm_days: DataFrame) -> DataFrame:
    """Return a one-row summary of `samples` and the derived `vm_days`. Memory anomalies do not affect `passed`."""
    sample_summary = samples.selectExpr(
        "count(*) AS input_row_count",
        "count_if(disk_read_kbps < 0) + count_if(disk_write_kbps < 0) AS negative_disk_count",
        f"count_if({HAS_MEMORY_ANOMALY}) AS memory_anomaly_count",
    )
    vm_stats = vm_days.groupBy("vm_id").agg(
        F.expr("count(*) AS days"),
        F.expr("count(DISTINCT date) AS dates"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr(f"sum({SPIKE_COUNT}) AS spikes"),
    )
    vm_day_summary = vm_stats.selectExpr(
        "coalesce(sum(days), 0) AS output_row_count",
        "count(*) AS unique_vm_count",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "coalesce(sum(days - dates), 0) AS duplicate_vm_date_rows",
        "coalesce(sum(spikes), 0) AS total_spike_count",
    )
    pass_condition = "negative_disk_count = 0 AND duplicate_vm_date_rows = 0 AND total_spike_count > 0"
    return side_by_side(sample_summary, vm_day_summary).withColumn(
        "passed", F.expr(pass_condition)
    )


def summarize_rollups(vm_days: DataFrame, placements: DataFrame) -> DataFrame:
    """Return a one-row summary of the cluster rollups of `vm_days`, including rows with no match in `placements`."""
    # Unplaced VM-days are grouped under a null cluster name.
    cluster_days = (
        with_placement(vm_days, placements).groupBy("cluster_name", "date").count()
    )
    cluster_stats = cluster_days.groupBy("cluster_name").agg(
        F.expr("sum(count) AS vm_days"),
        F.expr("count(*) AS days"),
        F.expr("size(collect_set(trunc(date, 'month'))) AS months"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("min(count) AS least_vms"),
        F.expr("max(count) AS most_vms"),
    )
    placed_filter = "FILTER (WHERE cluster_name IS NOT NULL)"
    cluster_summary = cluster_stats.selectExpr(
        "coalesce(sum(vm_days), 0) AS vm_day_rows",
        "coalesce(sum(vm_days) FILTER (WHERE cluster_name IS NULL), 0) AS unplaced_vm_day_rows",
        f"coalesce(sum(days) {placed_filter}, 0) AS daily_rows",
        f"coalesce(sum(months) {placed_filter}, 0) AS monthly_rows",
        "count(cluster_name) AS cluster_count",
        f"min(first_date) {placed_filter} AS first_date",
        f"max(last_date) {placed_filter} AS last_date",
        f"min(least_vms) {placed_filter} AS min_vm_count",
        f"max(most_vms) {placed_filter} AS max_vm_count",
    )
    placement_summary = placements.select(
        F.count("*").alias("placement_rows"),
        count_duplicates("vm_id").alias("duplicate_placement_rows"),
    )
    return side_by_side(cluster_summary, placement_summary).selectExpr(
        *cluster_summary.columns[:2],
        *placement_summary.columns,
        *cluster_summary.columns[2:],
        "unplaced_vm_day_rows = 0 AND duplicate_placement_rows = 0 AS passed",
    )


def compute_coverage(
    daily: DataFrame, key: str, policy: Policy = DEFAULT_POLICY, observed: str = "true"
) -> DataFrame:
    """Compute history length, gaps and staleness per `key`. Staleness is relative to the latest date across all keys.

    `daily` must have at most one row per key and `date`. Rows that fail the SQL predicate `observed` count as missing.
    """
    window_sql = f"PARTITION BY {key} ORDER BY date"
    previous_date_sql = f"max(if({observed}, date, NULL)) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap_sql = f"datediff(date, coalesce({previous_date_sql}, min(date) OVER ({window_sql}) - 1)) - int({observed})"
    coverage = checkpoint(
        daily.withColumn("gap", F.expr(gap_sql))
        .groupBy(key)
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr(f"count_if({observed}) AS observed_days"),
            F.expr(
                f"datediff(max(date), min(date)) + 1 - count_if({observed}) AS missing_days"
            ),
            F.expr("bigint(max(gap)) AS longest_gap_days"),
        )
    )
    latest_date = coverage.agg(F.max("last_date")).scalar()
    return coverage.withColumns(
        {
            "days_stale": F.datediff(latest_date, "last_date").cast("bigint"),
            "limited_history": F.col("observed_days") < policy.min_history,
        }
    )


def compute_reporting_coverage(
    samples: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run `compute_coverage` per VM, counting only days with a valid write rate as observed.

    A VM's date range runs from its first to its last sample, valid or not, so gaps can also occur at either end.
    """
    has_valid_rate = F.expr(
        f"bool_or(disk_write_kbps IS NOT NULL AND ({HAS_NEGATIVE_DISK_RATE}) IS NOT TRUE)"
    )
    vm_days = samples.groupBy("vm_id", F.to_date("sample_time").alias("date")).agg(
        has_valid_rate.alias("has_rate")
    )
    return compute_coverage(vm_days, "vm_id", policy, observed="has_rate")
