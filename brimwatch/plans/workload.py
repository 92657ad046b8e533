"""Jobs that compute per-VM workload metrics."""

from pyspark.sql import DataFrame, SparkSession

from brimwatch.operators import summaries, workload
from brimwatch.plans import stages
from brimwatch.plans.inputs import Inputs
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.vocabulary import SPIKE_COUNT


def workload_features(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each sample's memory utilization percentage, disk and network totals, and disk spike flag.

    Spike thresholds are per VM, so a consistently busy VM is not flagged all the time. Samples with a negative
    disk rate are excluded from these features and from everything downstream of them.
    """
    return workload.flag_spikes(Inputs(spark, data_dir).samples, policy).select(
        "sample_id",
        "vm_id",
        "date",
        "hour",
        "memory_utilization_pct",
        "disk_total_kbps",
        "network_total_kbps",
        "disk_write_ratio",
        "disk_read_ratio",
        "is_high_disk_spike",
    )


def build_vm_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute mean loads, exact 95th percentiles and spike counts per VM, trace type and day.

    All cluster metrics are derived from this table. Samples with a negative disk rate are quarantined.
    """
    return stages.summarize_vms(
        PipelineRun(spark, output_dir, policy),
        Inputs(spark, data_dir, verify=True).samples,
    )


def vm_daily_cpu_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CPU, memory and network receive/transmit load at the same grain as the daily VM metrics."""
    measures = (
        "cpu_usage_mhz",
        "cpu_usage_pct",
        "memory_usage_kb",
        "network_rx_kbps",
        "network_tx_kbps",
    )
    metrics = ["sample_count", *(f"avg_{name}" for name in measures)]
    return workload.compute_vm_daily_metrics(Inputs(spark, data_dir).samples, metrics)


def feature_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the daily VM metrics in one row: input and output statistics, and whether strict validation passes."""
    samples = Inputs(spark, data_dir).samples
    return summaries.summarize_features(
        samples, workload.compute_vm_daily_metrics(samples, [SPIKE_COUNT], policy)
    )


def vm_reporting_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count each VM's days without a valid write rate, since those days add nothing to the usage estimate."""
    return summaries.compute_reporting_coverage(Inputs(spark, data_dir).samples, policy)


def spike_episodes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per run of consecutive disk spikes on a VM, with its start, end, length and peak.

    Unlike a daily spike count, this distinguishes one sustained overload from many short bursts.
    """
    return workload.find_spike_episodes(Inputs(spark, data_dir).samples, policy)
