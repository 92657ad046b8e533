"""Map VMs to storage clusters using the manually maintained placement table, or round-robin without one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import first_match, round_robin, translate
from brimwatch.operators.running import with_row_number
from brimwatch.operators.skew import lookup_join
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint
from brimwatch.vocabulary import (
    BUSINESS_UNITS,
    CLUSTER_ATTRIBUTES,
    DATACENTERS,
    TRACE_TYPES,
)

HAS_CLUSTER_NAME = "cluster_name != ''"


def with_placement(df: DataFrame, placements: DataFrame) -> DataFrame:
    """Add `cluster_name` to rows keyed by VM and trace type, or a `reason` if there is no valid placement.

    Exact duplicate placements are harmless, but conflicting ones leave a VM unplaced, since picking one
    could attribute its load to the wrong cluster.
    """
    reason = first_match(
        {
            "missing": "entry IS NULL",
            "conflicting": "conflicting",
            "no_cluster": "coalesce(entry.cluster_name, '') = ''",
            "type_mismatch": "entry.trace_type IS DISTINCT FROM trace_type",
        }
    )
    return (
        df.join(_aggregate_placements_by_vm(placements), "vm_id", "left")
        .withColumn("reason", reason)
        .withColumn(
            "cluster_name", F.expr("if(reason IS NULL, entry.cluster_name, NULL)")
        )
        .drop("entry", "conflicting")
    )


def get_valid_placements(placements: DataFrame) -> DataFrame:
    """Return one row per VM with a single distinct placement that names a cluster. Join on VM and trace type."""
    return (
        _aggregate_placements_by_vm(placements)
        .filter("NOT conflicting")
        .select("vm_id", "entry.*")
        .filter(HAS_CLUSTER_NAME)
    )


def join_placements(df: DataFrame, placements: DataFrame) -> DataFrame:
    """Inner join `df` to the valid placements. Intended for inputs with few rows per VM."""
    return df.join(get_valid_placements(placements), ["vm_id", "trace_type"])


def join_sample_placements(
    samples: DataFrame, placements: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Inner join samples to the valid placements. Unlike `join_placements`, this suits any number of rows per VM."""
    return lookup_join(
        samples,
        checkpoint(get_valid_placements(placements)),
        ["vm_id", "trace_type"],
        policy=policy,
    )


def _aggregate_placements_by_vm(placements: DataFrame) -> DataFrame:
    entry = F.struct("trace_type", "cluster_name")
    return placements.groupBy("vm_id").agg(
        F.min(entry).alias("entry"), (F.min(entry) != F.max(entry)).alias("conflicting")
    )


def get_distinct_clusters(placements: DataFrame) -> DataFrame:
    """Return the distinct non-empty cluster names in the placement table."""
    return placements.filter(HAS_CLUSTER_NAME).select("cluster_name").distinct()


def with_cluster_attributes(df: DataFrame, specs: DataFrame) -> DataFrame:
    """Add datacenter, business unit and platform, which are null for clusters missing from `specs`."""
    return df.join(
        specs.select("cluster_name", *CLUSTER_ATTRIBUTES), "cluster_name", "left"
    )


def find_unplaced_vms(vm_days: DataFrame, placements: DataFrame) -> DataFrame:
    """Return VMs without a valid placement, with the reason and the amount of telemetry excluded."""
    unplaced = with_placement(vm_days, placements).filter("reason IS NOT NULL")
    return unplaced.groupBy("vm_id", "trace_type", "reason").agg(
        F.count("*").alias("vm_day_rows"),
        F.sum("sample_count").alias("sample_rows"),
        F.max("date").alias("last_date"),
    )


def compute_placement_distribution(
    placements: DataFrame, specs: DataFrame
) -> DataFrame:
    """Count distinct VMs and clusters by cluster, by trace type and by each cluster attribute."""
    attributes = specs.select("cluster_name", *CLUSTER_ATTRIBUTES)
    enriched = lookup_join(
        placements.filter(HAS_CLUSTER_NAME), attributes, ["cluster_name"], "left"
    )
    dimensions = ["cluster_name", "trace_type", *CLUSTER_ATTRIBUTES]
    unpivoted = enriched.unpivot(
        ["vm_id", F.col("cluster_name").alias("host")], dimensions, "dimension", "label"
    )
    return unpivoted.groupBy("dimension", "label").agg(
        F.count_distinct("vm_id").alias("vm_count"),
        F.count_distinct("host").alias("cluster_count"),
    )


def build_vm_roster(samples: DataFrame, **sum_exprs: Column) -> DataFrame:
    """Return one row per VM with its trace type and, if it cannot be assigned to a cluster, the `reason`.

    Each expression in `sum_exprs` is summed over the VM's samples into a column named after its keyword.
    """
    totals_by_type = samples.groupBy("vm_id", "trace_type").agg(
        F.lit(1).alias("types"),
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
    )
    vms = totals_by_type.groupBy("vm_id").agg(
        F.min("trace_type").alias("trace_type"),
        *(F.sum(name).alias(name) for name in ("types", *sum_exprs)),
    )
    reasons = {
        "several_types": "types > 1",
        "unsupported_type": ~F.col("trace_type").isin(*TRACE_TYPES),
    }
    return vms.withColumn("reason", first_match(reasons)).drop("types")


def cluster_count(vm_count: Column, policy: Policy) -> Column:
    """Return a trace type's cluster count: one per two VMs, at least one, and capped by the policy."""
    return F.least(
        F.lit(policy.clusters_per_type), F.greatest(F.lit(1), F.floor(vm_count / 2))
    )


def shuffle_key(policy: Policy) -> Column:
    """Return a pseudo-random sort key that, unlike `rand`, depends only on the seed and the VM id."""
    return F.md5(F.concat(F.lit(f"{policy.seed}|"), "vm_id"))


def cluster_labels(cluster_index: Column) -> dict[str, Column]:
    """Return the name and attribute columns for the zero-based `cluster_index` within the row's trace type."""
    prefix = translate(
        "trace_type",
        {name: trace_type.cluster_prefix for name, trace_type in TRACE_TYPES.items()},
    )
    platform = translate(
        "trace_type",
        {name: trace_type.platform for name, trace_type in TRACE_TYPES.items()},
    )
    return {
        "cluster_name": F.format_string("%s-CLUSTER-%02d", prefix, cluster_index + 1),
        "datacenter": round_robin(DATACENTERS, cluster_index),
        "business_unit": round_robin(BUSINESS_UNITS, cluster_index),
        "storage_platform": platform,
    }


def assign_clusters(roster: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assign each trace type's eligible VMs to clusters round-robin, in pseudo-random order.

    Cluster sizes within a trace type differ by at most one.
    """
    vms = roster.filter("reason IS NULL").select(
        "vm_id", "trace_type", shuffle_key(policy).alias("shuffled")
    )
    # One row per supported trace type, so this is small enough to broadcast.
    cluster_counts = vms.groupBy("trace_type").agg(
        cluster_count(F.count("*"), policy).alias("clusters")
    )
    return (
        with_row_number(vms, "turn", ["shuffled", "vm_id"], keys=["trace_type"])
        .join(F.broadcast(cluster_counts), "trace_type")
        .withColumns(cluster_labels(F.expr("(turn - 1) % clusters")))
        .select("vm_id", "trace_type", "cluster_name", *CLUSTER_ATTRIBUTES)
    )
