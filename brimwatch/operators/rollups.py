"""Roll up workload metrics from VMs to clusters and from days to months.

VMs, and then days, are weighted equally regardless of sample count, so a `p95_` column is
a mean of percentiles. Each rollup includes the workload metrics present in its input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.vocabulary import CLUSTER_ATTRIBUTES, SPIKE_COUNT, WORKLOAD_METRICS


def _build_rollup_aggregates(df: DataFrame) -> list[Column]:
    metric_columns = [name for name in WORKLOAD_METRICS if name in df.columns]
    return [
        F.expr(f"{'sum' if name == SPIKE_COUNT else 'avg'}({name}) AS {name}")
        for name in metric_columns
    ]


def aggregate_cluster_daily(placed_vm_days: DataFrame) -> DataFrame:
    """Aggregate by date and cluster. Each placed VM has one row per date, so the row count is the VM count."""
    vm_count = F.count("*").alias("vm_count")
    return placed_vm_days.groupBy("date", "cluster_name").agg(
        vm_count, *_build_rollup_aggregates(placed_vm_days)
    )


def aggregate_cluster_monthly(cluster_days: DataFrame) -> DataFrame:
    """Aggregate by calendar month and cluster. `vm_count` is the month's maximum daily VM count."""
    grouped = cluster_days.groupBy(
        F.trunc("date", "month").alias("month"), "cluster_name", *CLUSTER_ATTRIBUTES
    )
    return grouped.agg(
        F.max("vm_count").alias("vm_count"), *_build_rollup_aggregates(cluster_days)
    )


def aggregate_cluster_hourly(placed_vm_hours: DataFrame) -> DataFrame:
    """Aggregate by cluster and hour of day. `quiet_rank` is 1 for the hour with the lowest `cluster_disk_kbps`.

    `cluster_disk_kbps` sums the per-VM means. Averaging them would understate the load in hours with more active VMs.
    """
    totals = [
        F.count("*").alias("vm_count"),
        F.sum("avg_disk_total_kbps").alias("cluster_disk_kbps"),
    ]
    hourly = placed_vm_hours.groupBy("cluster_name", "hour").agg(
        *totals, *_build_rollup_aggregates(placed_vm_hours)
    )
    load_window = Window.partitionBy("cluster_name").orderBy(
        F.asc_nulls_last("cluster_disk_kbps"), "hour"
    )
    return hourly.withColumn("quiet_rank", F.row_number().over(load_window))


def build_workload_trend(cluster_days: DataFrame) -> DataFrame:
    """Return daily disk throughput and spike counts, with each cluster's total spike count across all dates."""
    total_spikes = (
        F.sum(SPIKE_COUNT)
        .over(Window.partitionBy("cluster_name"))
        .alias("cluster_spike_count")
    )
    return cluster_days.select(
        "cluster_name", "date", "avg_disk_total_kbps", SPIKE_COUNT, total_spikes
    )


def build_workload_matrix(cluster_days: DataFrame) -> DataFrame:
    """Roll up load by datacenter, business unit and cluster. `depth` is the number of levels a row is grouped by."""
    levels = ("datacenter", "business_unit", "cluster_name")
    measures = cluster_days.select(
        *levels, "avg_disk_write_kbps", "p95_disk_total_kbps", SPIKE_COUNT
    )
    depth = F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    matrix = measures.rollup(*levels).agg(
        depth, F.count("*").alias("cluster_days"), *_build_rollup_aggregates(measures)
    )
    return matrix.selectExpr("depth", "* EXCEPT (depth)")
