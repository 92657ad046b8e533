"""Cluster capacity jobs: inventory, usage estimation from write load, and validation of the estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brimwatch.operators import capacity, inventory, readings
from brimwatch.plans import stages
from brimwatch.plans.inputs import Inputs
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import DEFAULT_POLICY, Policy


def build_capacity_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return raw and usable capacity for each cluster that hosts a VM, with the first `problem` in its spec.

    Clusters that fail validation stay in the inventory, so they are not silently dropped from capacity planning.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    return stages.take_inventory(
        PipelineRun(spark, output_dir, policy), inputs.placements, inputs.specs
    )


def utilization_tier_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cluster a what-if starting tier and flag whether its actual starting utilization is in that band.

    Tiers are assigned in cluster name order, using fixed quotas per twenty clusters.
    """
    starting_fractions = Inputs(spark, data_dir).specs.select(
        "cluster_name", "starting_fraction"
    )
    return inventory.with_quota_tier(starting_fractions).selectExpr(
        "* EXCEPT (starting_fraction)",
        "(starting_fraction BETWEEN low_fraction AND high_fraction) IS TRUE AS in_band",
    )


def estimate_capacity_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate usage for clusters without readings as the spec's starting usage plus cumulative retained writes.

    Returns one row per cluster and day, and also writes the monthly table.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    return stages.estimate_usage(
        PipelineRun(spark, output_dir, policy), inputs.cluster_days(), inputs.capacities
    )


def cluster_capacity_monthly(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate the capacity estimate by calendar month: TB written, TB retained and last known utilization."""
    inputs = Inputs(spark, data_dir)
    return capacity.aggregate_monthly_usage(
        capacity.estimate_daily_usage(inputs.cluster_days(), inputs.capacities, policy)
    )


def retention_scenarios(
    spark: SparkSession, data_dir: str, percentages: Sequence[int] = (4, 8, 16, 32)
) -> DataFrame:
    """Estimate capacity usage under several retention `percentages`, since the actual retention is unknown.

    Returns one row per cluster and percentage, with final utilization and the date each threshold is first reached.
    """
    inputs = Inputs(spark, data_dir)
    return capacity.simulate_retention_scenarios(
        inputs.cluster_days(), inputs.capacities, percentages
    )


def fit_retention_factor(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit each cluster's retention factor by regressing its reported growth on its VMs' writes.

    Errors are reported for both the fitted and assumed factors, to show the benefit of updating the policy.
    """
    inputs = Inputs(spark, data_dir)
    return capacity.fit_retention(
        inputs.cluster_days(), readings.get_latest_reports(inputs.readings), policy
    )


def estimate_vs_measured(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each cluster's capacity estimate with its readings: bias, error metrics and days out of tolerance.

    Where they agree, the estimate can be trusted for similar clusters without readings.
    """
    inputs = Inputs(spark, data_dir)
    return capacity.reconcile(
        capacity.estimate_daily_usage(inputs.cluster_days(), inputs.capacities, policy),
        inputs.history,
    )
