"""Compute exact spike thresholds from the upper tail of each VM's disk load, without reading its full history.

A high quantile depends only on the value count and the largest values. A VM's *tail* holds per-VM-day counts of each
`disk_total_kbps` value at or above a floor. A value may appear in several rows, and a negative `count` is a
retraction, so only the net counts matter. Rows below the floor are obsolete and are ignored.

A VM's *limits* are its `value_count`, its `floor_kbps`, the `tail_count` of values at or above the floor, and its
`threshold_kbps`. Loads are never negative, so with a floor of 0 the tail covers the full history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.operators.running import with_running_aggregates
from brimwatch.operators.skew import lookup_join, split_skewed_keys
from brimwatch.operators.workload import VM_DAY_KEY
from brimwatch.policy import Policy
from brimwatch.vocabulary import SPIKE_COUNT

_LOAD_COLUMN = "disk_total_kbps"
# A new VM's history doubles within days, so every tail retains this many values in addition to its reserve.
_RESERVE_VALUE_COUNT = 32


def _quantile_position_sql(value_count_sql: str, policy: Policy) -> str:
    """Return SQL for the zero-based position of the spike quantile among `value_count_sql` ascending values."""
    return f"(({value_count_sql}) - 1) * {policy.spike_quantile}d"


def _required_tail_size_sql(value_count_sql: str, policy: Policy) -> str:
    """Return SQL for the number of top values needed to compute the spike quantile."""
    return f"(({value_count_sql}) - floor({_quantile_position_sql(value_count_sql, policy)}))"


def has_sufficient_tail(value_count_sql: str, policy: Policy) -> Column:
    """Test whether a VM's limits guarantee a threshold at `value_count_sql` values, even if no new value is in the tail."""
    return F.expr(
        f"floor_kbps = 0 OR tail_count >= {_required_tail_size_sql(value_count_sql, policy)}"
    )


def compute_tail_deltas(features: DataFrame, stored_tail: DataFrame) -> DataFrame:
    """Return the count deltas to append to `stored_tail` so that it matches `features` for the same VM-days.

    Both inputs must include each VM's `floor_kbps`. Samples that are already counted produce no delta.
    """
    signed_counts = features.selectExpr(
        *VM_DAY_KEY, _LOAD_COLUMN, "floor_kbps", "1L AS count"
    ).unionByName(
        stored_tail.selectExpr(
            *VM_DAY_KEY, _LOAD_COLUMN, "floor_kbps", "-count AS count"
        )
    )
    net_counts = (
        signed_counts.filter(f"{_LOAD_COLUMN} >= floor_kbps")
        .groupBy(*VM_DAY_KEY, _LOAD_COLUMN)
        .agg(F.sum("count").alias("count"))
    )
    return net_counts.filter("count != 0")


def filter_tail_by_floor(
    tail: DataFrame, limits: DataFrame, policy: Policy, limits_bytes: int | None = None
) -> DataFrame:
    """Join `tail` to the checkpointed `limits`, of size `limits_bytes`, and keep rows at or above each VM's floor."""
    return lookup_join(
        tail, limits, ["vm_id"], policy=policy, size=limits_bytes
    ).filter(f"{_LOAD_COLUMN} >= floor_kbps")


def _rank_tail_values(tail: DataFrame, vms: DataFrame, policy: Policy) -> DataFrame:
    """Return each VM's tail values with `reached`, the cumulative count of values greater than or equal to each."""
    tail_values = filter_tail_by_floor(tail, vms, policy).select(
        "vm_id", "value_count", _LOAD_COLUMN, F.col("count").alias("reached")
    )
    value_counts = vms.withColumnRenamed("value_count", "count")
    unskewed_rows, skewed_rows = split_skewed_keys(
        tail_values, "vm_id", policy.max_group_values, value_counts
    )
    ranked = unskewed_rows.withColumn(
        "reached",
        F.sum("reached").over(
            Window.partitionBy("vm_id").orderBy(F.desc(_LOAD_COLUMN))
        ),
    )
    if skewed_rows is None:
        return ranked
    skewed_counts = skewed_rows.groupBy("vm_id", "value_count", _LOAD_COLUMN).agg(
        F.sum("reached").alias("reached")
    )
    return ranked.unionByName(
        with_running_aggregates(
            skewed_counts, ["vm_id"], [F.desc(_LOAD_COLUMN)], {"reached": F.sum}
        )
    )


def compute_tail_limits(tail: DataFrame, vms: DataFrame, policy: Policy) -> DataFrame:
    """Compute limits for the checkpointed `vms`, given their `value_count` and the `floor_kbps` from which `tail` is exact.

    The floor is raised as far as the reserve allows. The threshold is null if a VM's tail is too short for its value count.
    """
    position_sql = _quantile_position_sql("value_count", policy)
    required_size_sql = _required_tail_size_sql("value_count", policy)
    retained_size_sql = (
        f"{required_size_sql} * {policy.spike_reserve}d + {_RESERVE_VALUE_COUNT}"
    )
    tail_stats = (
        _rank_tail_values(tail, vms, policy)
        .groupBy("vm_id")
        .agg(
            F.expr(
                f"max({_LOAD_COLUMN}) FILTER (WHERE reached >= {required_size_sql}) AS lower"
            ),
            F.expr(
                f"max({_LOAD_COLUMN}) FILTER (WHERE reached >= value_count - ceil({position_sql})) AS upper"
            ),
            F.expr(
                f"max({_LOAD_COLUMN}) FILTER (WHERE reached >= {retained_size_sql}) AS new_floor"
            ),
            F.expr(
                f"coalesce(min(reached) FILTER (WHERE reached >= {retained_size_sql}), max(reached)) AS tail_count"
            ),
        )
    )
    return vms.join(tail_stats, "vm_id", "left").selectExpr(
        "vm_id",
        "value_count",
        "coalesce(new_floor, floor_kbps) AS floor_kbps",
        "coalesce(tail_count, 0) AS tail_count",
        f"lower + (upper - lower) * ({position_sql} - floor({position_sql})) AS threshold_kbps",
    )


def count_daily_spikes(
    tail: DataFrame, limits: DataFrame, policy: Policy, limits_bytes: int | None = None
) -> DataFrame:
    """Count spikes per VM-day, omitting VM-days with no spikes."""
    spikes = filter_tail_by_floor(tail, limits, policy, limits_bytes).filter(
        f"{_LOAD_COLUMN} > threshold_kbps"
    )
    return spikes.groupBy(*VM_DAY_KEY).agg(F.sum("count").alias(SPIKE_COUNT))
