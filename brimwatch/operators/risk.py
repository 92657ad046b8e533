"""Derive a risk level and recommended action per cluster from a capacity history and a forecast.

A *forecast* has one row per `cluster_name` and `forecast_date`, with `forecast_used_tb`. It may come from
this library or an external source. Histories and forecasts have at most one row per cluster and day, so
window sizes are bounded by the number of days, and all windows share the same partitioning by cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.capacity import (
    forecast_headroom_columns,
    days_to_months,
    risk_level,
    urgent_risk_level,
)
from brimwatch.functions.columns import floor_at_zero, percent, translate
from brimwatch.operators.quantiles import compute_global_quantile
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint, run_with_metrics
from brimwatch.vocabulary import HORIZONS, RISK_ACTIONS, THRESHOLDS


def demand_plans_to_forecast(demand_plans: DataFrame) -> DataFrame:
    """Rename the columns of owner-supplied demand plans to match the forecast schema."""
    return demand_plans.withColumnsRenamed(
        {"plan_date": "forecast_date", "planned_used_tb": "forecast_used_tb"}
    )


def get_current_state(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per cluster with its utilization on its latest date (`as_of`) and its recent growth.

    Growth is summed over the latest observed days, regardless of gaps. Short histories are not extrapolated.
    """
    recency_window = Window.partitionBy("cluster_name").orderBy(F.desc("date"))
    flagged_history = history.withColumn(
        "is_recent", F.row_number().over(recency_window) <= policy.growth_days
    )
    return (
        flagged_history.groupBy("cluster_name")
        .agg(
            F.expr("max(date) AS as_of"),
            F.expr("max_by(used_capacity_tb, date) AS current_used_tb"),
            F.expr("max_by(usable_capacity_tb, date) AS usable_capacity_tb"),
            F.expr("count(*) AS history_rows"),
            F.expr("count_if(is_recent) AS days_used"),
            F.expr("min(date) FILTER (WHERE is_recent) AS from_date"),
            F.expr(
                "coalesce(sum(net_new_storage_tb) FILTER (WHERE is_recent), 0d) AS monthly_growth_tb"
            ),
        )
        .withColumn(
            "current_utilization_pct", percent("current_used_tb", "usable_capacity_tb")
        )
    )


def join_forecast_to_state(
    state: DataFrame, forecast: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each cluster to its forecast rows after `as_of` and compute headroom against its current usable capacity."""
    clamped_forecast = forecast.select(
        F.col("cluster_name").alias("forecast_cluster"),
        "forecast_date",
        floor_at_zero(F.col("forecast_used_tb")).alias("forecast_used_tb"),
    )
    # Force a sort-merge join: forecasts compress so well that Spark would otherwise broadcast millions of rows.
    return (
        state.join(
            clamped_forecast.hint("merge"),
            F.expr("forecast_cluster = cluster_name AND forecast_date > as_of"),
            how,
        )
        .withColumns(
            {
                "days_ahead": F.expr("bigint(datediff(forecast_date, as_of))"),
                **forecast_headroom_columns(),
            }
        )
        .drop("forecast_cluster")
    )


def build_cluster_outlook(
    history: DataFrame, forecast: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Extend `get_current_state` with utilization at each horizon, time to each threshold and peak usage.

    An N-day horizon uses the Nth forecast row. The time to a threshold is 0 if the cluster has already
    reached it, and null if the forecast never does.
    """
    state = get_current_state(history, policy)
    step = F.row_number().over(
        Window.partitionBy("cluster_name").orderBy("forecast_date")
    )
    aggregates = {
        "forecast_rows": "count(forecast_date)",
        "peak_used_tb": f"""greatest(current_used_tb,
            max(forecast_used_tb) FILTER (WHERE days_ahead <= {policy.horizon_days}))""",
        **{
            f"forecast_{days}d_utilization_pct": f"max(forecast_utilization_pct) FILTER (WHERE step = {days})"
            for days in HORIZONS
        },
        **{
            f"days_until_{threshold}_pct": f"""if(current_utilization_pct >= {threshold}, 0,
                min(days_ahead) FILTER (WHERE breach_{threshold}_flag))"""
            for threshold in THRESHOLDS
        },
    }
    return (
        join_forecast_to_state(state, forecast, "left")
        .withColumn("step", step)
        .groupBy(*state.columns)
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
        .withColumns(
            {
                f"months_until_{threshold}_pct": days_to_months(
                    F.col(f"days_until_{threshold}_pct")
                )
                for threshold in THRESHOLDS
            }
        )
    )


def with_growth_threshold(
    clusters: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the exact growth quantile across all clusters and an `is_fast` flag.

    The threshold is inclusive, so the fastest-growing cluster is always flagged.
    """
    clusters, metrics = run_with_metrics(clusters, checkpoint, row_count=F.count("*"))
    threshold = compute_global_quantile(
        clusters,
        "monthly_growth_tb",
        policy.growth_quantile,
        policy.max_group_rows,
        **metrics,
    )
    threshold_col = F.lit(threshold).cast("double")
    return clusters.withColumns(
        {
            "growth_p75_tb": threshold_col,
            "is_fast": F.col("monthly_growth_tb") >= threshold_col,
        }
    )


def with_risk(outlook: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add `risk_level` and `recommended_action` to every cluster's outlook."""
    scored = with_growth_threshold(outlook, policy).withColumn(
        "risk_level", risk_level()
    )
    return scored.withColumn(
        "recommended_action", translate("risk_level", RISK_ACTIONS)
    )


def with_urgent_risk(outlook: DataFrame) -> DataFrame:
    """Add `risk_level` for the Critical and High levels only, which need no cross-cluster comparison."""
    return outlook.withColumn("risk_level", urgent_risk_level())
