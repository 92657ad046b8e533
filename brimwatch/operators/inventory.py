"""Build the validated cluster capacity inventory and assign tiers for planning scenarios."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import first_match, translate
from brimwatch.operators.placement import get_distinct_clusters
from brimwatch.operators.running import with_row_number
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.tables import CAPACITY_INVENTORY
from brimwatch.vocabulary import CLUSTER_ATTRIBUTES, INVENTORY_RANGES, TIERS


def with_usable_capacity(specs: DataFrame) -> DataFrame:
    """Add `usable_capacity_tb`. Overheads are not subtracted because the usable ratio already accounts for them."""
    return specs.withColumn(
        "usable_capacity_tb", F.expr("raw_capacity_tb * usable_ratio")
    )


def build_capacity_inventory(
    placements: DataFrame, specs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per cluster that hosts VMs, with its first validation failure, if any, in `problem`.

    Missing values fail validation.
    """
    in_range = " AND ".join(
        f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in INVENTORY_RANGES.items()
    )
    failure_reason = first_match(
        {
            "no_spec": "registered IS NULL",
            "bad_label": ~F.col("inventory_type").eqNullSafe(policy.inventory_type),
            "bad_usable": "(usable_capacity_tb >= 0 AND usable_capacity_tb < raw_capacity_tb) IS NOT TRUE",
            "out_of_range": f"({in_range}) IS NOT TRUE",
        }
    )
    registered_specs = with_usable_capacity(specs).withColumn("registered", F.lit(True))
    inventory = get_distinct_clusters(placements).join(
        registered_specs, "cluster_name", "left"
    )
    return inventory.select(
        *CAPACITY_INVENTORY.columns, failure_reason.alias("problem")
    )


def build_inventory_view(inventory: DataFrame) -> DataFrame:
    """Return raw and usable capacity per cluster, with overheads and the `inventory_type` source label."""
    return inventory.selectExpr(
        "cluster_name",
        *CLUSTER_ATTRIBUTES,
        "raw_capacity_tb",
        "usable_capacity_tb",
        "raw_capacity_tb - usable_capacity_tb AS unusable_capacity_tb",
        "protection_overhead_pct",
        "metadata_overhead_pct",
        "reserved_capacity_pct",
        "inventory_type",
    )


def with_quota_tier(clusters: DataFrame) -> DataFrame:
    """Rank clusters by name and assign tiers by quota in that order, cycling once all quotas are filled."""
    cumulative_quotas = list(accumulate(tier.quota for tier in TIERS))
    cycle_index = f"(name_rank - 1) % {cumulative_quotas[-1]}"
    return (
        with_row_number(clusters, "name_rank", ["cluster_name"])
        .withColumn(
            "tier",
            first_match(
                {
                    tier.label: f"{cycle_index} < {end}"
                    for tier, end in zip(TIERS, cumulative_quotas)
                }
            ),
        )
        .withColumns(
            {
                "low_fraction": translate(
                    "tier", {tier.label: tier.low_fraction for tier in TIERS}
                ),
                "high_fraction": translate(
                    "tier", {tier.label: tier.high_fraction for tier in TIERS}
                ),
            }
        )
    )
