"""Estimate used capacity from write load and evaluate the estimates against measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.capacity import initial_utilization_tier, written_tb_per_day
from brimwatch.functions.columns import percent
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.tables import CLUSTER_CAPACITY_DAILY, CLUSTER_CAPACITY_MONTHLY
from brimwatch.vocabulary import CLUSTER_ATTRIBUTES, THRESHOLDS

# Residuals below this many TB are rounding noise.
_TOLERANCE_TB = 1e-6
# An estimate whose relative error against the measured value exceeds this counts toward `days_off`.
_RELATIVE_ERROR_TOLERANCE = 0.01


def with_growth(cluster_days: DataFrame, retention: Column | float) -> DataFrame:
    """Add the daily TB written by the cluster's average VM and the portion retained as net new storage."""
    written_tb = written_tb_per_day(F.col("avg_disk_write_kbps"))
    return cluster_days.withColumns(
        {
            "daily_write_tb_estimate": written_tb,
            "net_new_storage_tb": written_tb * retention,
        }
    )


def _with_initial_usage(cluster_days: DataFrame, capacities: DataFrame) -> DataFrame:
    initial_usage = capacities.select(
        "cluster_name",
        *CLUSTER_ATTRIBUTES,
        "raw_capacity_tb",
        "usable_capacity_tb",
        F.expr("starting_fraction * usable_capacity_tb AS starting_used_tb"),
        initial_utilization_tier(F.col("starting_fraction")).alias(
            "starting_utilization_tier"
        ),
    )
    return cluster_days.select("cluster_name", "date", "avg_disk_write_kbps").join(
        initial_usage, "cluster_name", "left"
    )


def _with_cumulative_usage(growth: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    used_tb = F.col("starting_used_tb") + F.sum("net_new_storage_tb").over(
        cumulative_window
    )
    has_growth_estimate = F.col("net_new_storage_tb").isNotNull()
    return _with_headroom(
        growth.withColumn("used_capacity_tb", F.when(has_growth_estimate, used_tb))
    )


def _with_headroom(usage: DataFrame) -> DataFrame:
    return usage.withColumns(
        {
            "free_capacity_tb": F.expr("usable_capacity_tb - used_capacity_tb"),
            "capacity_utilization_pct": percent(
                "used_capacity_tb", "usable_capacity_tb"
            ),
        }
    )


def estimate_daily_usage(
    cluster_days: DataFrame, capacities: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each cluster's daily used TB, free TB and utilization from initial usage plus cumulative growth.

    `capacities` holds each cluster's attributes, raw and usable TB and `starting_fraction`. Usage is null
    on days without a write rate, then resumes from the last known value. Estimates are not capped.
    """
    growth = with_growth(
        _with_initial_usage(cluster_days, capacities), policy.retention_factor
    )
    return _with_cumulative_usage(growth, ["cluster_name"]).select(
        *CLUSTER_CAPACITY_DAILY.columns
    )


def aggregate_monthly_usage(daily_usage: DataFrame) -> DataFrame:
    """Sum writes and growth per cluster and calendar month, keeping the month's last non-null usage."""
    monthly_usage = daily_usage.groupBy(
        F.trunc("date", "month").alias("month"),
        "cluster_name",
        *CLUSTER_ATTRIBUTES,
        "usable_capacity_tb",
        "raw_capacity_tb",
        "starting_used_tb",
        "starting_utilization_tier",
    ).agg(
        F.expr(
            "coalesce(sum(daily_write_tb_estimate), 0d) AS monthly_write_tb_estimate"
        ),
        F.expr("coalesce(sum(net_new_storage_tb), 0d) AS monthly_net_new_storage_tb"),
        F.expr(
            "max_by(used_capacity_tb, date) FILTER (WHERE used_capacity_tb IS NOT NULL) AS used_capacity_tb"
        ),
    )
    return _with_headroom(monthly_usage).select(*CLUSTER_CAPACITY_MONTHLY.columns)


def simulate_retention_scenarios(
    cluster_days: DataFrame, capacities: DataFrame, percentages: Sequence[int]
) -> DataFrame:
    """Return the final usage estimate and the first date at each threshold, per cluster and retention rate."""
    scenarios = (
        _with_initial_usage(cluster_days, capacities)
        .repartition("cluster_name")
        .withColumn("retention_pct", F.explode(F.lit(list(percentages))))
    )
    keys = ["cluster_name", "retention_pct"]
    usage = _with_cumulative_usage(
        with_growth(scenarios, F.col("retention_pct") / 100), keys
    )
    return (
        usage.filter("capacity_utilization_pct IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.max("date").alias("last_date"),
            F.max_by("used_capacity_tb", "date").alias("used_capacity_tb"),
            F.max_by("capacity_utilization_pct", "date").alias(
                "capacity_utilization_pct"
            ),
            *(
                F.expr(
                    f"min(date) FILTER (WHERE capacity_utilization_pct >= {threshold}) AS first_date_at_{threshold}"
                )
                for threshold in THRESHOLDS
            ),
        )
    )


def fit_retention(
    cluster_days: DataFrame, reports: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit each cluster's retention factor by least squares, regressing reported growth on written TB.

    Residuals are computed per day, because deriving them from sums of squares loses precision for a close fit.
    """
    daily_writes = cluster_days.select(
        "cluster_name",
        "date",
        written_tb_per_day(F.col("avg_disk_write_kbps")).alias("written"),
    )
    reported_growth = reports.selectExpr(
        "cluster_name", "reading_date AS date", "net_new_storage_tb AS grown"
    )
    matched_days = daily_writes.join(reported_growth, ["cluster_name", "date"]).dropna(
        subset=["written", "grown"]
    )
    cluster_window = Window.partitionBy("cluster_name")
    slope = F.try_divide(
        F.expr("sum(written * grown)").over(cluster_window),
        F.expr("sum(written * written)").over(cluster_window),
    )

    def rmse(retention: Column | float) -> Column:
        error = F.sqrt(F.avg((F.col("grown") - F.col("written") * retention) ** 2))
        return F.when(error < _TOLERANCE_TB, 0.0).otherwise(error)

    rmse_fitted = rmse(F.col("slope"))
    rmse_assumed = rmse(policy.retention_factor)
    return (
        matched_days.withColumn("slope", slope)
        .groupBy("cluster_name")
        .agg(
            F.count("*").alias("day_count"),
            F.max("slope").alias("retention_factor"),
            F.when(rmse_fitted > rmse_assumed, rmse_assumed)
            .otherwise(rmse_fitted)
            .alias("rmse_fitted"),
            rmse_assumed.alias("rmse_assumed"),
        )
    )


def reconcile(daily_usage: DataFrame, history: DataFrame) -> DataFrame:
    """Compute per-cluster error metrics for estimated versus measured usage on days that have both."""
    measured_usage = history.selectExpr(
        "cluster_name", "date", "used_capacity_tb AS measured"
    )
    joined = daily_usage.filter("used_capacity_tb IS NOT NULL").join(
        measured_usage, ["cluster_name", "date"], "left"
    )
    return (
        joined.withColumn("error", F.expr("used_capacity_tb - measured"))
        .groupBy("cluster_name")
        .agg(
            F.expr("count(error) AS matched_days"),
            F.expr("count_if(error IS NULL) AS unmeasured_days"),
            F.expr("avg(error) AS bias_tb"),
            F.expr("avg(abs(error)) AS mae_tb"),
            F.expr("avg(abs(try_divide(error, measured))) * 100 AS mape"),
            F.expr(
                f"count_if(abs(error) > {_RELATIVE_ERROR_TOLERANCE} * abs(measured)) AS days_off"
            ),
        )
    )
