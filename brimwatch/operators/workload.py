"""Sample-level workload features and their daily aggregates per VM.

A VM's spike threshold depends on all of its values, so the required columns are shuffled once, by VM, and
reused for both the daily and full-history aggregations. A skewed VM with too many samples to sort in one task,
such as an id shared by all clones of a template, is processed separately and never collected into a single
partition. Both paths produce the same results.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.columns import sorted_quantile
from brimwatch.operators.quantiles import compute_group_quantile, large_group_quantiles
from brimwatch.operators.running import with_running_aggregates
from brimwatch.operators.skew import lookup_join, split_skewed_keys, salted_join
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint, run_concurrently
from brimwatch.vocabulary import MEASURES, SPIKE_COUNT, WORKLOAD_METRICS

VM_DAY_KEY = ("vm_id", "trace_type", "date")
HAS_NEGATIVE_DISK_RATE = "disk_read_kbps < 0 OR disk_write_kbps < 0"
HAS_MEMORY_ANOMALY = (
    "memory_capacity_kb > 0 AND memory_usage_kb NOT BETWEEN 0 AND memory_capacity_kb"
)

_FEATURES = {
    "date": "to_date(sample_time)",
    "month": "trunc(to_date(sample_time), 'month')",
    "hour": "hour(sample_time)",
    "memory_utilization_pct": "if(memory_capacity_kb > 0, memory_usage_kb / memory_capacity_kb * 100, NULL)",
    "disk_total_kbps": "disk_read_kbps + disk_write_kbps",
    "network_total_kbps": "network_rx_kbps + network_tx_kbps",
    "disk_write_ratio": "try_divide(disk_write_kbps, disk_read_kbps + disk_write_kbps)",
    "disk_read_ratio": "try_divide(disk_read_kbps, disk_read_kbps + disk_write_kbps)",
}
_IS_SPIKE = "(disk_total_kbps > threshold_kbps) IS TRUE"

_AVERAGED_COLUMNS = (
    *MEASURES,
    "memory_utilization_pct",
    "disk_total_kbps",
    "network_total_kbps",
)
_DAILY_AGGREGATES = {
    **{f"avg_{name}": f"avg({name})" for name in _AVERAGED_COLUMNS},
    "max_disk_total_kbps": "max(disk_total_kbps)",
    "disk_total_count": "count(disk_total_kbps)",
    "last_received_at": "max(received_at)",
    "first_changed_at": "min(changed_at)",
    "last_changed_at": "max(changed_at)",
}
_DAILY_P95_COLUMNS = {
    f"p95_{name}": name for name in ("memory_utilization_pct", "disk_total_kbps")
}
_PEAK_QUANTILE = 0.95


def compute_sample_features(samples: DataFrame) -> DataFrame:
    """Drop samples with a negative disk rate and add calendar, memory, disk and network features."""
    valid_samples = samples.filter(f"({HAS_NEGATIVE_DISK_RATE}) IS NOT TRUE")
    return valid_samples.withColumns(
        {name: F.expr(sql) for name, sql in _FEATURES.items()}
    )


def compute_spike_thresholds(
    samples: DataFrame, policy: Policy = DEFAULT_POLICY, per: Sequence[str] = ()
) -> DataFrame:
    """Compute `threshold_kbps`, each VM's spike quantile of disk load, over its full history or `per` period."""
    quantiles = compute_group_quantile(
        compute_sample_features(samples),
        ["vm_id", *per],
        "disk_total_kbps",
        policy.spike_quantile,
        policy.max_group_values,
    )
    return quantiles.withColumnRenamed("disk_total_kbps", "threshold_kbps")


def flag_spikes(samples: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute sample features and set `is_high_disk_spike` where disk load is strictly above the VM's threshold."""
    return _with_spike_flag(
        samples, checkpoint(compute_spike_thresholds(samples, policy)), policy
    )


def _with_spike_flag(
    samples: DataFrame, thresholds: DataFrame, policy: Policy
) -> DataFrame:
    joined = lookup_join(
        compute_sample_features(samples), thresholds, ["vm_id"], "left", policy
    )
    return joined.withColumn("is_high_disk_spike", F.expr(_IS_SPIKE))


def filter_above_prior_month_threshold(
    features: DataFrame, monthly_thresholds: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Keep `compute_sample_features` rows whose disk load is strictly above their VM's prior-month threshold."""
    effective_thresholds = monthly_thresholds.withColumn(
        "month", F.add_months("month", 1)
    )
    return lookup_join(
        features, effective_thresholds, ["vm_id", "month"], policy=policy
    ).filter(_IS_SPIKE)


def count_samples_by_vm(samples: DataFrame) -> DataFrame:
    """Return each VM's sample `count` and how many samples have a negative disk rate or out-of-range memory usage."""
    return samples.groupBy("vm_id").agg(
        F.expr("count(*) AS count"),
        F.expr(f"count_if({HAS_NEGATIVE_DISK_RATE}) AS negative_disk_rate"),
        F.expr(f"count_if({HAS_MEMORY_ANOMALY}) AS memory_utilization"),
    )


def compute_vm_daily_metrics(
    samples: DataFrame,
    metrics: Sequence[str] = WORKLOAD_METRICS,
    policy: Policy = DEFAULT_POLICY,
    census: DataFrame | None = None,
) -> DataFrame:
    """Aggregate samples to one row per VM, trace type and date with the requested `metrics`.

    Supports `WORKLOAD_METRICS`, `avg_` of any measure, `sample_count`, `max_disk_total_kbps`,
    `disk_total_count` and the arrival timestamps. Without percentiles or spike counts, this is a single
    aggregation. With them, passing checkpointed `count_samples_by_vm` output as `census` skips the scan for
    skewed VMs. If no VM is skewed, `disk_total_kbps` can be requested alongside a percentile and holds the
    sorted array of the day's disk loads.
    """
    if not _select_p95_metrics(metrics) and SPIKE_COUNT not in metrics:
        return _aggregate_by_vm_day(compute_sample_features(samples), metrics).select(
            *VM_DAY_KEY, *metrics
        )
    unskewed, skewed = split_skewed_keys(
        samples, "vm_id", policy.max_group_values, census
    )
    features = compute_sample_features(unskewed)
    vm_days = _aggregate_unskewed_vm_days(
        features.repartition("vm_id") if SPIKE_COUNT in metrics else features,
        metrics,
        policy,
    )
    return (
        vm_days
        if skewed is None
        else vm_days.unionByName(
            _aggregate_skewed_vm_days(compute_sample_features(skewed), metrics, policy)
        )
    )


def aggregate_prepartitioned_vm_days(
    samples: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute daily VM metrics without a shuffle. Samples must be partitioned by VM and contain no skewed VMs."""
    return _aggregate_unskewed_vm_days(
        compute_sample_features(samples), WORKLOAD_METRICS, policy
    )


def _select_p95_metrics(metrics: Sequence[str]) -> dict[str, str]:
    return {
        name: source for name, source in _DAILY_P95_COLUMNS.items() if name in metrics
    }


def _aggregate_by_vm_day(
    features: DataFrame, metrics: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    base_aggs = [
        F.expr(f"{sql} AS {name}")
        for name, sql in _DAILY_AGGREGATES.items()
        if name in metrics
    ]
    return features.groupBy(*VM_DAY_KEY).agg(
        F.count("*").alias("sample_count"), *base_aggs, *extra_aggs
    )


def _aggregate_unskewed_vm_days(
    features: DataFrame, metrics: Sequence[str], policy: Policy
) -> DataFrame:
    """Aggregate unskewed VMs by day in one scan, deriving each VM's threshold from its daily value arrays."""
    array_aggs = [
        F.sort_array(F.collect_list(source)).alias(source)
        for source in _DAILY_P95_COLUMNS.values()
    ]
    p95_exprs = {
        name: sorted_quantile(source, _PEAK_QUANTILE)
        for name, source in _DAILY_P95_COLUMNS.items()
    }
    vm_days = _aggregate_by_vm_day(features, metrics, *array_aggs).withColumns(
        p95_exprs
    )
    if SPIKE_COUNT in metrics:
        day_struct = F.struct(
            "trace_type",
            "date",
            "disk_total_kbps",
            *(name for name in metrics if name != SPIKE_COUNT),
        )
        vm_days = (
            vm_days.groupBy("vm_id")
            .agg(F.collect_list(day_struct).alias("days"))
            .withColumn("history", F.sort_array(F.flatten("days.disk_total_kbps")))
            .withColumn(
                "threshold_kbps", sorted_quantile("history", policy.spike_quantile)
            )
            .select("vm_id", "threshold_kbps", F.inline_outer("days"))
            .withColumn(
                SPIKE_COUNT,
                F.expr(
                    "bigint(size(filter(disk_total_kbps, total -> total > threshold_kbps)))"
                ),
            )
        )
    return vm_days.select(*VM_DAY_KEY, *metrics)


def _aggregate_skewed_vm_days(
    features: DataFrame, metrics: Sequence[str], policy: Policy
) -> DataFrame:
    """Aggregate skewed VMs by day, computing spike thresholds and daily p95 values concurrently."""
    compute_quantiles = partial(
        large_group_quantiles, features, max_values=policy.max_group_values
    )

    def compute_daily_aggregates() -> DataFrame:
        if SPIKE_COUNT not in metrics:
            return _aggregate_by_vm_day(features, metrics)
        thresholds = compute_quantiles(
            ["vm_id"], {"threshold_kbps": "disk_total_kbps"}, policy.spike_quantile
        )
        spike_count = F.expr(f"count_if({_IS_SPIKE}) AS {SPIKE_COUNT}")
        return _aggregate_by_vm_day(
            salted_join(features, thresholds, ["vm_id"], "left"), metrics, spike_count
        )

    if not _select_p95_metrics(metrics):
        return compute_daily_aggregates().select(*VM_DAY_KEY, *metrics)
    compute_daily_p95 = partial(
        compute_quantiles, VM_DAY_KEY, _select_p95_metrics(metrics), _PEAK_QUANTILE
    )
    vm_days, daily_p95 = run_concurrently(
        features.sparkSession, [compute_daily_aggregates, compute_daily_p95]
    )
    return vm_days.join(daily_p95, list(VM_DAY_KEY), "left").select(
        *VM_DAY_KEY, *metrics
    )


def find_spike_episodes(
    samples: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per run of consecutive spikes for each VM, in event time. Redelivered samples count once.

    Uses gaps-and-islands: spikes preceded by the same number of non-spike samples belong to the same episode.
    """
    order_columns = ("sample_time", "sample_id")
    thresholds = checkpoint(compute_spike_thresholds(samples, policy))

    def flag_samples(df: DataFrame) -> DataFrame:
        return _with_spike_flag(df, thresholds, policy).selectExpr(
            "vm_id",
            *order_columns,
            "disk_total_kbps",
            "is_high_disk_spike",
            "int(NOT is_high_disk_spike) AS calm",
        )

    unskewed, skewed = split_skewed_keys(samples, "vm_id", policy.max_group_rows)
    running_window = (
        Window.partitionBy("vm_id")
        .orderBy(*order_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    episodes = _aggregate_episodes(
        flag_samples(unskewed).withColumn("calm", F.sum("calm").over(running_window))
    )
    if skewed is None:
        return episodes
    # Use the source partition id as a tiebreaker, so duplicates of a sample can also span range partitions.
    skewed_flagged = flag_samples(skewed).withColumn("origin", F.spark_partition_id())
    running_counts = with_running_aggregates(
        skewed_flagged, ["vm_id"], [*order_columns, "origin"], {"calm": F.sum}
    )
    return episodes.unionByName(_aggregate_episodes(running_counts.drop("origin")))


def _aggregate_episodes(running_counts: DataFrame) -> DataFrame:
    spikes = running_counts.filter("is_high_disk_spike").distinct()
    episodes = spikes.groupBy("vm_id", "calm").agg(
        F.expr("min((sample_time, sample_id)).sample_id AS first_sample_id"),
        F.min("sample_time").alias("start_time"),
        F.max("sample_time").alias("end_time"),
        F.count("*").alias("spike_count"),
        F.max("disk_total_kbps").alias("peak_disk_total_kbps"),
    )
    return episodes.drop("calm")


def compute_daily_write_rates(samples: DataFrame) -> DataFrame:
    """Compute mean `write_kbps` per VM and date across trace types, omitting dates with no write rate."""
    write_samples = compute_sample_features(samples).filter(
        "disk_write_kbps IS NOT NULL"
    )
    return write_samples.groupBy("vm_id", "date").agg(
        F.avg("disk_write_kbps").alias("write_kbps")
    )


def compute_vm_hourly_load(flagged_samples: DataFrame) -> DataFrame:
    """Aggregate `flag_spikes` output to mean disk rates and spike counts per VM, trace type and hour of day."""
    return flagged_samples.groupBy("vm_id", "trace_type", "hour").agg(
        *(
            F.avg(f"disk_{kind}_kbps").alias(f"avg_disk_{kind}_kbps")
            for kind in ("read", "write", "total")
        ),
        F.count_if("is_high_disk_spike").alias(SPIKE_COUNT),
    )
