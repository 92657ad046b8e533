"""Single-pass, bounded-memory approximate aggregations using sketches that merge on the map side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1_000
_CLUSTER_PERCENTILES = (50, 95, 99)

# HyperLogLog with 2^15 registers has a standard error of 0.6%.
_LOG2_REGISTERS = 15


def estimate_vm_spike_thresholds(features: DataFrame) -> DataFrame:
    """Estimate the 95th percentile of disk load for each VM."""
    return (
        features.filter("disk_total_kbps IS NOT NULL")
        .groupBy("vm_id")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("disk_total_kbps", 0.95, _PERCENTILE_ACCURACY).alias(
                "p95_disk_total_kbps"
            ),
        )
    )


def estimate_cluster_percentiles(placed_features: DataFrame) -> DataFrame:
    """Estimate disk load percentiles over all samples for each cluster and month."""
    quantiles = [percentile / 100 for percentile in _CLUSTER_PERCENTILES]
    monthly = (
        placed_features.filter("disk_total_kbps IS NOT NULL")
        .groupBy("cluster_name", "month")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "disk_total_kbps", quantiles, _PERCENTILE_ACCURACY
            ).alias("found"),
        )
    )
    percentile_exprs = (
        f"found[{index}] AS p{percentile}_disk_total_kbps"
        for index, percentile in enumerate(_CLUSTER_PERCENTILES)
    )
    return monthly.selectExpr("* EXCEPT (found)", *percentile_exprs)


def build_daily_vm_sketches(samples: DataFrame) -> DataFrame:
    """Return the sample count and a mergeable HyperLogLog sketch of VM IDs for each trace type and date."""
    return samples.groupBy("trace_type", F.to_date("sample_time").alias("date")).agg(
        F.count("*").alias("sample_count"),
        F.hll_sketch_agg(F.xxhash64("vm_id"), _LOG2_REGISTERS).alias("vm_sketch"),
    )


def active_vms(sketches: DataFrame) -> DataFrame:
    """Estimate distinct VM counts per day, week and month using only the daily sketches."""
    periods = sketches.selectExpr(
        "*",
        """stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'))
            AS (period, period_start)""",
    )
    merged_sketch = F.hll_union_agg("vm_sketch")
    # The estimate of an unmerged sketch depends on input order. Union the sketch with itself so that
    # the estimate depends only on the set of VMs.
    return periods.groupBy("trace_type", "period", "period_start").agg(
        F.sum("sample_count").alias("sample_count"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "active_vms"
        ),
    )
