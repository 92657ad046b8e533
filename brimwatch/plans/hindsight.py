"""Jobs that evaluate forecast reliability and report changes since the last planning review."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.operators import hindsight, readings
from brimwatch.plans.inputs import Inputs
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint, run_concurrently
from brimwatch.vocabulary import THRESHOLDS


def plan_vs_forecast(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each owner's demand plan with the model forecast, reporting the gap in TB and which breaches first."""
    inputs = Inputs(spark, data_dir)
    comparison = hindsight.compare_forecasts(
        checkpoint(inputs.history), inputs.plans, policy
    )
    return comparison.withColumnsRenamed(
        {f"other_days_to_{level}": f"plan_days_to_{level}" for level in THRESHOLDS}
    )


def breach_warning_accuracy(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    held_out_days: int = 90,
) -> DataFrame:
    """Count correctly predicted threshold breaches, missed breaches and false alarms in the holdout period."""
    return hindsight.evaluate_warning_accuracy(
        Inputs(spark, data_dir).history, held_out_days, policy
    )


def risk_level_changes(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    days_back: int = 30,
) -> DataFrame:
    """Compare each cluster's current risk level with its level as of `days_back` days before the latest report.

    The earlier snapshot is filtered by arrival time, so it excludes corrections reported after the cutoff.
    """
    reports = Inputs(spark, data_dir).readings
    cutoff = reports.select(
        F.expr(f"max(reported_at) - INTERVAL {days_back} DAYS")
    ).scalar()
    snapshots = (reports.filter(F.col("reported_at") <= cutoff), reports)
    scoring_tasks = [
        partial(hindsight.model_risk, readings.build_measured_history(df), policy)
        for df in snapshots
    ]
    return hindsight.compare_risk_levels(*run_concurrently(spark, scoring_tasks))
