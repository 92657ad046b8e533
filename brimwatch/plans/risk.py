"""Jobs that identify which clusters will run out of capacity and when, and recommend mitigations."""

from pyspark.sql import DataFrame, SparkSession

from brimwatch.operators import planning, risk
from brimwatch.plans import stages
from brimwatch.plans.inputs import Inputs
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint


def score_capacity_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    forecast: DataFrame | None = None,
) -> DataFrame:
    """Return one row per cluster with its utilization, days to each threshold, risk level and recommended action.

    Scoring uses the measured history. `forecast` can be any DataFrame with `cluster_name`, `forecast_date` and
    `forecast_used_tb` columns, and defaults to the demand plans.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    forecast = (
        inputs.plans
        if forecast is None
        else forecast.replace(float("nan"), None, "forecast_used_tb")
    )
    return stages.score_risk(
        PipelineRun(spark, output_dir, policy), inputs.history, forecast, inputs.specs
    )


def forecast_risk_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score risk as in `score_capacity_risk` using the model forecast, which is saved along with its backtest.

    Schedule this job in environments where the storage systems report their utilization.
    """
    run = PipelineRun(spark, output_dir, policy)
    inputs = Inputs(spark, data_dir, verify=True)
    history_df = checkpoint(inputs.history)
    return stages.score_risk(
        run, history_df, stages.forecast(run, history_df), inputs.specs
    )


def fast_growing_clusters(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each cluster's recent growth with the portfolio-wide threshold for fast growth.

    The result explains why a cluster with low utilization can be rated Medium.
    """
    state_df = risk.get_current_state(Inputs(spark, data_dir).history, policy)
    growth_df = state_df.select(
        "cluster_name", "days_used", "from_date", "monthly_growth_tb"
    )
    return risk.with_growth_threshold(growth_df, policy)


def planning_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the next 30, 90 and 180 days of each cluster's demand plan.

    Each window has mean and peak utilization and the number of days at each threshold. Unlike the
    point-in-time values at each horizon, this captures peaks that fall between horizons.
    """
    return planning.summarize_planning_windows(Inputs(spark, data_dir).planned_days)


def datacenter_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand plans by datacenter and horizon to distinguish site-wide from cluster-level shortages."""
    return planning.aggregate_datacenter_outlook(
        Inputs(spark, data_dir).described_outlook
    )


def expansion_sizing(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the extra usable and raw TB each cluster needs to keep its planned peak within target utilization.

    `needed_in_days` is the time until the cluster reaches 80% utilization, i.e. how long procurement can wait.
    """
    inputs = Inputs(spark, data_dir, policy)
    return planning.compute_required_expansion(
        risk.with_risk(inputs.outlook, policy), inputs.specs, policy
    )


def migration_plan(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Plan migrations that use spare capacity before more is purchased, one row per source and destination cluster.

    Data stays within its datacenter and storage platform, and no destination's peak exceeds target utilization.
    """
    return planning.plan_migrations(
        Inputs(spark, data_dir, policy).described_outlook, policy
    )


def decommission_plan(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find clusters to decommission whose peers can absorb all planned peaks within target utilization.

    Peers share a datacenter and storage platform. The least-used clusters are decommissioned first, and at
    least one cluster per group is retained.
    """
    outlook_df = Inputs(spark, data_dir, policy).described_outlook
    return planning.plan_decommissioning(risk.with_risk(outlook_df, policy), policy)
