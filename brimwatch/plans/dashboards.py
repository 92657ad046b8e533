"""Jobs that build the dataset for each dashboard visual from measured history and demand plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.operators import (
    dashboards,
    inventory,
    placement,
    risk,
    rollups,
    workload,
)
from brimwatch.plans.inputs import Inputs
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint
from brimwatch.vocabulary import SPIKE_COUNT, THRESHOLDS


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of headline KPIs: total and at-risk cluster counts, total TB and overall utilization."""
    return dashboards.compute_portfolio_kpis(
        risk.with_urgent_risk(Inputs(spark, data_dir).outlook)
    )


def risk_distribution(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the count and share of clusters for each risk level present in the data."""
    return dashboards.risk_distribution(
        risk.with_risk(Inputs(spark, data_dir, policy).outlook, policy)
    )


def risk_ranking(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank all clusters for triage by risk level, then by forecast utilization in 180 days."""
    return dashboards.rank_by_risk(
        risk.with_risk(Inputs(spark, data_dir, policy).described_outlook, policy)
    )


def slice_portfolio(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per saved view, with the totals and timeline row counts of its matching clusters.

    A view that matches no clusters, for example after a label change, is returned with counts of 0.
    """
    inputs = Inputs(spark, data_dir, policy)
    return dashboards.slice_portfolio(
        risk.with_risk(inputs.described_outlook, policy), inputs[tables.SAVED_VIEWS]
    )


def breach_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's daily demand plan from its latest reading onward, with headroom and breach flags."""
    return Inputs(spark, data_dir).planned_days.select(
        "cluster_name",
        "forecast_date",
        "days_ahead",
        "forecast_used_tb",
        "forecast_utilization_pct",
        "forecast_free_capacity_tb",
        *(f"breach_{threshold}_flag" for threshold in THRESHOLDS),
    )


def utilization_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured utilization followed by planned utilization per cluster and date, for the line chart."""
    inputs = Inputs(spark, data_dir)
    return dashboards.build_utilization_timeline(inputs.history, inputs.planned_days)


def free_capacity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ending and minimum free TB for each cluster and month of its demand plan."""
    return dashboards.aggregate_monthly_free_capacity(
        Inputs(spark, data_dir).planned_days
    )


def workload_trend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return disk throughput and spikes per cluster and day, with the cluster's total spike count on each row."""
    return rollups.build_workload_trend(
        Inputs(spark, data_dir, policy).cluster_days(
            ["avg_disk_total_kbps", SPIKE_COUNT]
        )
    )


def workload_matrix(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up disk load and spikes at each drill-down level: total, datacenter, business unit and cluster."""
    inputs = Inputs(spark, data_dir, policy)
    cluster_days = inputs.cluster_days(
        ["avg_disk_write_kbps", "p95_disk_total_kbps", SPIKE_COUNT]
    )
    return rollups.build_workload_matrix(
        placement.with_cluster_attributes(cluster_days, inputs.specs)
    )


def pressure_vs_utilization(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return mean write rate, mean utilization, VM count and risk level per cluster, for the scatter plot.

    Clusters with both high utilization and high write load need attention first.
    """
    inputs = Inputs(spark, data_dir, policy)
    cluster_risk = risk.with_risk(inputs.outlook, policy)
    return dashboards.compare_write_load_to_utilization(
        inputs.cluster_days(), inputs.history, cluster_risk
    )


def top_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five VMs by write rate in each Critical or High risk cluster, with their share of its writes."""
    inputs = Inputs(spark, data_dir)
    write_samples = workload.compute_sample_features(inputs.samples).filter(
        "disk_write_kbps IS NOT NULL"
    )
    vm_rates = write_samples.groupBy("vm_id", "trace_type").agg(
        F.avg("disk_write_kbps").alias("avg_disk_write_kbps")
    )
    placed_vm_rates = checkpoint(placement.join_placements(vm_rates, inputs.placements))
    return dashboards.get_top_writers(
        placed_vm_rates, risk.with_urgent_risk(inputs.outlook)
    )


def inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, unfiltered asset inventory with each cluster's usable and unusable capacity in TB."""
    return inventory.build_inventory_view(Inputs(spark, data_dir).capacities)
