"""Approximate aggregation jobs that run in a single pass with bounded memory and bounded error."""

from pyspark.sql import DataFrame, SparkSession

from brimwatch.operators import placement, sketches, workload
from brimwatch.plans.inputs import Inputs
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.sources.folders import OutputFolder
from brimwatch.tables import Table

DAILY_VM_SKETCHES = Table(
    "daily_vm_sketches",
    "trace_type string, date date, sample_count bigint, vm_sketch binary",
)


def approx_vm_spike_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each VM's p95 disk load in a single pass over the samples, with at most 0.1% rank error."""
    return sketches.estimate_vm_spike_thresholds(
        workload.compute_sample_features(Inputs(spark, data_dir).samples)
    )


def approx_cluster_percentiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the median, p95 and p99 disk load per cluster and month, with at most 0.1% rank error.

    The percentiles are computed over the pooled samples, whereas the rollups' `p95_` columns only average per-VM values.
    """
    inputs = Inputs(spark, data_dir)
    cluster_samples = placement.join_sample_placements(
        inputs.samples, inputs.placements, policy
    )
    return sketches.estimate_cluster_percentiles(
        workload.compute_sample_features(cluster_samples)
    )


def approx_active_vms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of active VMs per trace type by day, week and month, typically to within 1%.

    The daily sketches are stored, so any other period can be queried later without rescanning the samples.
    """
    output = OutputFolder(spark, output_dir)
    output.write(
        DAILY_VM_SKETCHES,
        sketches.build_daily_vm_sketches(Inputs(spark, data_dir).samples),
    )
    return sketches.active_vms(output.read(DAILY_VM_SKETCHES))
