"""Capacity planning from forecasts: planning windows, expansions, migrations and decommissioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import is_true, percent
from brimwatch.operators.running import with_running_aggregates
from brimwatch.operators.skew import lookup_join
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint
from brimwatch.vocabulary import HORIZONS, THRESHOLDS

# Data can be migrated between clusters that share these attributes.
_MIGRATION_GROUP_KEY = ("datacenter", "storage_platform")

# Decimal sums are exact, so a plan does not depend on how its running totals are partitioned.
_TB_DECIMAL_TYPE = "decimal(27, 9)"


def summarize_planning_windows(daily_forecast: DataFrame) -> DataFrame:
    """Summarize each cluster's forecast over the first 30, 90 and 180 calendar days."""
    days_by_window = (
        daily_forecast.filter("forecast_utilization_pct IS NOT NULL")
        .withColumn("window_days", F.explode(F.lit(list(HORIZONS))))
        .filter("days_ahead <= window_days")
    )
    return days_by_window.groupBy("cluster_name", "window_days").agg(
        F.expr("count(*) AS forecast_days"),
        F.expr("avg(forecast_utilization_pct) AS avg_utilization_pct"),
        F.expr("max(forecast_utilization_pct) AS peak_utilization_pct"),
        F.expr("min(forecast_free_capacity_tb) AS min_free_tb"),
        *(
            F.expr(f"count_if(breach_{threshold}_flag) AS days_at_{threshold}")
            for threshold in THRESHOLDS
        ),
    )


def aggregate_datacenter_outlook(outlook: DataFrame) -> DataFrame:
    """Aggregate capacity by datacenter and horizon, over the clusters whose forecast reaches that horizon."""
    stack_args = ", ".join(
        f"{days}, forecast_{days}d_utilization_pct" for days in HORIZONS
    )
    unpivoted = outlook.selectExpr(
        "*", f"stack({len(HORIZONS)}, {stack_args}) AS (horizon_days, utilization)"
    )
    usable_tb = F.sum("usable_capacity_tb")
    forecast_used_tb = F.expr("sum(usable_capacity_tb * utilization / 100)")
    return (
        unpivoted.filter("utilization IS NOT NULL")
        .groupBy("datacenter", "horizon_days")
        .agg(
            F.count("*").alias("cluster_count"),
            usable_tb.alias("usable_tb"),
            F.sum("current_used_tb").alias("current_used_tb"),
            forecast_used_tb.alias("forecast_used_tb"),
            percent(forecast_used_tb, usable_tb).alias("forecast_utilization_pct"),
            F.expr("count_if(utilization >= 85) AS clusters_at_85"),
        )
    )


def compute_required_expansion(
    risk: DataFrame, specs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the extra usable and raw TB each cluster needs to keep peak utilization within the target."""
    shortfall = F.col("peak_used_tb") * (1 / policy.target_fraction) - F.col(
        "usable_capacity_tb"
    )
    return (
        risk.filter("usable_capacity_tb > 0")
        .join(specs.select("cluster_name", "usable_ratio"), "cluster_name", "left")
        .withColumn("extra_usable_tb", F.greatest(shortfall, F.lit(0.0)))
        .selectExpr(
            "cluster_name",
            "risk_level",
            "usable_capacity_tb",
            "peak_used_tb",
            "extra_usable_tb",
            "if(usable_ratio > 0, extra_usable_tb / usable_ratio, NULL) AS extra_raw_tb",
            "if(extra_usable_tb > 0, days_until_80_pct, NULL) AS needed_in_days",
        )
    )


def plan_migrations(outlook: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plan migrations from clusters that peak above the target to clusters with headroom in the same group.

    Within a migration group, a running sum maps each source's excess to a consecutive interval, largest first,
    and likewise each destination's headroom. The overlap of a source and a destination interval is the amount
    to migrate. Every overlap begins at the start of one of its two intervals, so a single sweep over the start
    points finds them all without a cross join.
    """
    excess_tb = (
        F.col("peak_used_tb") - F.col("usable_capacity_tb") * policy.target_fraction
    ).cast(_TB_DECIMAL_TYPE)
    candidates = checkpoint(
        outlook.filter("usable_capacity_tb > 0")
        .dropna(subset=_MIGRATION_GROUP_KEY)
        .withColumn("balance", excess_tb)
        .filter("balance != 0")
        .selectExpr(
            *_MIGRATION_GROUP_KEY,
            "cluster_name",
            "balance > 0 AS gives",
            "abs(balance) AS tb",
            "abs(balance) AS stop",
        )
    )
    intervals = with_running_aggregates(
        candidates,
        [*_MIGRATION_GROUP_KEY, "gives"],
        [F.desc("tb"), "cluster_name"],
        {"stop": F.sum},
    )
    interval_starts = (
        intervals.withColumn("stop", F.col("stop").cast(_TB_DECIMAL_TYPE))
        .groupBy(*_MIGRATION_GROUP_KEY, F.expr("stop - tb AS start"))
        .agg(
            F.expr("max((stop, cluster_name)) FILTER (WHERE gives) AS giver"),
            F.expr("max((stop, cluster_name)) FILTER (WHERE NOT gives) AS taker"),
        )
    )
    return (
        with_running_aggregates(
            interval_starts,
            _MIGRATION_GROUP_KEY,
            ["start"],
            {"giver": F.max, "taker": F.max},
        )
        .filter("giver.stop > start AND taker.stop > start")
        .selectExpr(
            "giver.cluster_name AS from_cluster",
            "taker.cluster_name AS to_cluster",
            *_MIGRATION_GROUP_KEY,
            "double(least(giver.stop, taker.stop) - start) AS moved_tb",
        )
    )


def plan_decommissioning(risk: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each cluster, compute its migration group's peak utilization after retiring it and all earlier clusters.

    Clusters are retired in ascending order of peak usage, so the smallest migrations come first. The capacity
    remaining after each step is derived from a running sum in reverse order.
    """
    clusters = checkpoint(
        risk.filter("usable_capacity_tb > 0")
        .dropna(subset=_MIGRATION_GROUP_KEY)
        .select(
            "cluster_name",
            *_MIGRATION_GROUP_KEY,
            "risk_level",
            "usable_capacity_tb",
            "peak_used_tb",
        )
    )
    group_totals = clusters.groupBy(*_MIGRATION_GROUP_KEY).agg(
        F.expr("count(*) AS group_size"),
        F.expr("sum(greatest(peak_used_tb, 0d)) AS group_peak_tb"),
    )
    usable_tb = F.col("usable_capacity_tb").cast(_TB_DECIMAL_TYPE)
    reverse_running_totals = with_running_aggregates(
        clusters.withColumns({"place": F.lit(1), "tb": usable_tb}),
        _MIGRATION_GROUP_KEY,
        [F.desc("peak_used_tb"), F.desc("cluster_name")],
        {"place": F.sum, "tb": F.sum},
    )
    remaining_tb = (F.col("tb").cast(_TB_DECIMAL_TYPE) - usable_tb).cast("double")
    utilization = percent("group_peak_tb", remaining_tb)
    return lookup_join(
        reverse_running_totals, group_totals, _MIGRATION_GROUP_KEY, policy=policy
    ).select(
        *clusters.columns,
        F.expr("group_size - place + 1 AS retire_order"),
        remaining_tb.alias("remaining_usable_tb"),
        utilization.alias("utilization_after_pct"),
        is_true(utilization <= policy.target_fraction * 100).alias("can_retire"),
    )
