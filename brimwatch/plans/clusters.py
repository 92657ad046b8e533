"""Jobs that assign VMs to clusters and aggregate their workload by cluster."""

from pyspark.sql import DataFrame, SparkSession

from brimwatch import tables
from brimwatch.operators import (
    balancing,
    peaks,
    placement,
    rollups,
    summaries,
    workload,
)
from brimwatch.plans import stages
from brimwatch.plans.inputs import Inputs
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.vocabulary import WORKLOAD_METRICS


def assign_vm_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate placements for a fleet that has none: one row per VM, with its cluster and cluster attributes.

    Cluster sizes within a trace type differ by at most one VM, and assignment is deterministic for a given seed.
    VMs with multiple trace types or an unsupported one are quarantined.
    """
    return stages.assign_clusters(
        PipelineRun(spark, output_dir, policy),
        Inputs(spark, data_dir, verify=True).samples,
    )


def balance_vms_by_load(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign VMs to balance write load across clusters, using the same VMs and clusters as `assign_vm_clusters`.

    Write load is often skewed toward a few VMs, so clusters with equal VM counts can fill at very different rates.
    """
    return balancing.balance_by_load(Inputs(spark, data_dir).samples, policy)


def placement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct VMs and clusters in the placement table for each value of five dimensions.

    The dimensions are cluster, trace type, datacenter, business unit and storage platform.
    """
    inputs = Inputs(spark, data_dir)
    return placement.compute_placement_distribution(inputs.placements, inputs.specs)


def unplaced_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the VMs whose load is not attributed to any cluster, with the reason for each.

    The counts of excluded days and samples help prioritize fixes to the placement table.
    """
    inputs = Inputs(spark, data_dir)
    return placement.find_unplaced_vms(
        workload.compute_vm_daily_metrics(inputs.samples, ["sample_count"]),
        inputs.placements,
    )


def build_cluster_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per cluster and day, averaging its VMs' daily metrics and summing their spike counts.

    Writes both the daily and monthly tables. VM-days without a valid placement are quarantined.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    vm_days = workload.compute_vm_daily_metrics(inputs.samples, policy=policy)
    return stages.roll_up_clusters(
        PipelineRun(spark, output_dir, policy), vm_days, inputs.placements, inputs.specs
    )


def cluster_monthly_metrics(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate daily cluster metrics by calendar month. Days are weighted equally, and `vm_count` is the maximum."""
    inputs = Inputs(spark, data_dir, policy)
    cluster_days = placement.with_cluster_attributes(
        inputs.cluster_days(WORKLOAD_METRICS), inputs.specs
    )
    return rollups.aggregate_cluster_monthly(cluster_days).select(
        *tables.CLUSTER_MONTHLY_METRICS.columns
    )


def cluster_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cluster rollup in one row: row counts, date range and VM-days without a valid placement.

    `passed` is true if every VM-day is placed and the placement table has no duplicate VMs.
    """
    inputs = Inputs(spark, data_dir)
    return summaries.summarize_rollups(
        workload.compute_vm_daily_metrics(inputs.samples, []), inputs.placements
    )


def hourly_load_profile(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each cluster's disk load and spikes by hour of day, to find off-peak hours for data migration."""
    inputs = Inputs(spark, data_dir)
    vm_hours = workload.compute_vm_hourly_load(
        workload.flag_spikes(inputs.samples, policy)
    )
    return rollups.aggregate_cluster_hourly(
        placement.join_placements(vm_hours, inputs.placements)
    )


def cluster_peak_load(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the peak concurrent disk load across VMs, its timestamp and the mean load per cluster and day.

    Storage must be sized for this peak. Each sample is forward-filled until its VM's next one, for up to 12 hours.
    """
    inputs = Inputs(spark, data_dir)
    return peaks.compute_cluster_peaks(
        placement.join_sample_placements(inputs.samples, inputs.placements, policy),
        policy,
    )
