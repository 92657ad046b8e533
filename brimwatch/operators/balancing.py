"""Assign VMs to clusters so that write load is balanced.

Only large VMs need individual placement. They are assigned greedily, largest first, to the least-loaded
cluster (Graham, 1969), and their number is bounded regardless of fleet size. The remaining VMs are then
assigned in bulk: a distributed cumulative sum of their load is split into ranges that fill the clusters
to a common target load.
"""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.operators.placement import (
    cluster_count,
    cluster_labels,
    shuffle_key,
    build_vm_roster,
)
from brimwatch.operators.running import with_running_aggregates
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint

# A VM above this fraction of the mean cluster load is large, so there are fewer than 2,500 per cluster.
# Range assignment leaves each cluster within one small VM of the target load, so two differ by at most 0.08%.
_LARGE_VM_LOAD_FRACTION = 0.0004

# Decimal sums are exact, so the assignment does not depend on summation order.
_LOAD_DECIMAL_TYPE = "decimal(38, 12)"
_DECIMAL_LOAD_SQL = f"CAST(write_load_kbps AS {_LOAD_DECIMAL_TYPE})"


def balance_by_load(samples: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per assignable VM, with its mean `write_load_kbps` and assigned `cluster_name`.

    Uses the same clusters as `assign_clusters`. Every cluster gets at least one VM, and moving a single VM
    cannot narrow the gap between two clusters by more than 0.1% of the mean cluster load.
    """
    vms = checkpoint(_compute_write_loads(samples))
    # Small enough to broadcast: one row per supported trace type.
    fleet_stats = F.broadcast(
        vms.groupBy("trace_type").agg(
            cluster_count(F.count("*"), policy).alias("clusters"),
            F.expr(f"double(sum({_DECIMAL_LOAD_SQL})) AS fleet_load"),
        )
    )
    large_vms = checkpoint(
        _select_large_vms(vms, fleet_stats, policy)
        .groupBy("trace_type", "clusters")
        .applyInArrow(
            _assign_largest_first,
            "vm_id string, trace_type string, write_load_kbps double, slot long",
        )
    )
    small_vms = _assign_small_vms(
        vms.join(large_vms, "vm_id", "left_anti"),
        _compute_fill_ranges(large_vms, fleet_stats),
        policy,
    )
    cluster_name = cluster_labels(F.col("slot"))["cluster_name"]
    return (
        large_vms.unionByName(small_vms)
        .withColumn("cluster_name", cluster_name)
        .drop("slot")
    )


def _compute_write_loads(samples: DataFrame) -> DataFrame:
    """Average each assignable VM's non-null, non-negative write rates, defaulting to 0 if it has none."""
    rate = F.expr("if(disk_write_kbps >= 0, disk_write_kbps, NULL)")
    roster = build_vm_roster(
        samples,
        written=rate.cast(_LOAD_DECIMAL_TYPE),
        rates=rate.isNotNull().cast("int"),
    )
    load_sql = "coalesce(try_divide(double(written), rates), 0d) AS write_load_kbps"
    return roster.filter("reason IS NULL").selectExpr("vm_id", "trace_type", load_sql)


def _select_large_vms(
    vms: DataFrame, fleet_stats: DataFrame, policy: Policy
) -> DataFrame:
    """Select the large VMs, plus enough of the next largest to seed every cluster with one VM."""
    load_window = Window.partitionBy("trace_type").orderBy(
        F.desc("write_load_kbps"), "vm_id"
    )
    top_vms = vms.withColumn("place", F.row_number().over(load_window)).filter(
        f"place <= {policy.clusters_per_type}"
    )
    is_large = f"write_load_kbps > fleet_load / clusters * {_LARGE_VM_LOAD_FRACTION}"
    seed_vms = (
        top_vms.drop("place")
        .join(fleet_stats, "trace_type")
        .filter(f"NOT ({is_large})")
    )
    return vms.join(fleet_stats, "trace_type").filter(is_large).unionByName(seed_vms)


def _assign_largest_first(key: tuple[pa.Scalar, ...], vms: pa.Table) -> pa.Table:
    """Assign each large VM of one trace type to the currently least-loaded `slot` (cluster number)."""
    vms = vms.sort_by([("write_load_kbps", "descending"), ("vm_id", "ascending")])
    cluster_heap = [(0.0, 0, slot) for slot in range(key[1].as_py())]
    slots = []
    for load in vms["write_load_kbps"].to_pylist():
        total_load, vm_count, slot = cluster_heap[0]
        heapq.heapreplace(cluster_heap, (total_load + load, vm_count + 1, slot))
        slots.append(slot)
    return vms.select(["vm_id", "trace_type", "write_load_kbps"]).append_column(
        "slot", pa.array(slots)
    )


def _compute_fill_ranges(large_vms: DataFrame, fleet_stats: DataFrame) -> DataFrame:
    """Return one row per trace type, listing each cluster's start offset in the cumulative small-VM load.

    Spreading the small-VM load over only the i least-loaded clusters gives a candidate load level.
    The target load is the minimum of these levels over all i (water-filling).
    """
    fleet_window = Window.partitionBy("trace_type")
    load_window = fleet_window.orderBy("load", "slot")
    preceding_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    small_vm_load = F.greatest(
        F.col("fleet_load") - F.sum("exact_load").over(fleet_window), F.lit(0.0)
    )
    return (
        large_vms.groupBy("trace_type", "slot")
        .agg(F.expr(f"sum({_DECIMAL_LOAD_SQL}) AS exact_load"))
        .withColumn("load", F.col("exact_load").cast("double"))
        .join(fleet_stats, "trace_type")
        .withColumn(
            "level",
            (small_vm_load + F.sum("load").over(load_window))
            / F.row_number().over(load_window),
        )
        .withColumn("room", F.min("level").over(fleet_window) - F.col("load"))
        .withColumn("start", F.sum("room").over(preceding_window))
        .filter("room > 0 OR start IS NULL")
        .groupBy("trace_type", "clusters")
        .agg(
            F.expr(
                "sort_array(collect_list((coalesce(start, 0d) AS start, slot))) AS pieces"
            )
        )
    )


def _assign_small_vms(
    small_vms: DataFrame, fill_ranges: DataFrame, policy: Policy
) -> DataFrame:
    """Assign each small VM to the `slot` whose range contains its load midpoint. Idle VMs are assigned by hash."""
    keyed_vms = small_vms.withColumns(
        {"poured": F.expr(_DECIMAL_LOAD_SQL), "shuffled": shuffle_key(policy)}
    )
    cumulative_loads = with_running_aggregates(
        keyed_vms, ["trace_type"], ["shuffled", "vm_id"], {"poured": F.sum}
    )
    midpoint_sql = "greatest(poured - write_load_kbps / 2, 0)"
    return cumulative_loads.join(F.broadcast(fill_ranges), "trace_type").selectExpr(
        "vm_id",
        "trace_type",
        "write_load_kbps",
        f"""CASE WHEN write_load_kbps = 0 THEN pmod(xxhash64(shuffled), clusters)
            ELSE element_at(filter(pieces, piece -> piece.start <= {midpoint_sql}), -1).slot
        END AS slot""",
    )
