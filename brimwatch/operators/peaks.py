"""Compute the peak concurrent disk load of each cluster's VMs, which daily means hide.

VMs report at different times, so each sample's load is forward-filled until the VM's next sample, for at most
twelve hours. Samples are shuffled once, by cluster and day, and all later steps reuse that partitioning.
Skewed cluster-days, with too many samples to sort in one task, are processed separately: their samples, and then
their load deltas, are pre-aggregated by instant on the map side. Both paths produce the same results.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.operators.skew import split_skewed_keys
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint, run_with_metrics

_CLUSTER_DAY_KEY = ("cluster_name", "date")
_SECONDS_DECIMAL_TYPE = "decimal(12, 6)"
_SECONDS_PER_DAY = 24 * 3600
_MAX_HOLD_SECONDS = 12 * 3600
# Loads within this tolerance count as reaching the peak, so rounding errors do not affect the peak time.
_PEAK_TOLERANCE_KBPS = 0.001
# Each task sorts its samples and then twice as many load deltas, so it gets fewer rows than a single-sort task.
_SAMPLES_PER_TASK = 100_000


def _extract_sample_loads(samples: DataFrame) -> DataFrame:
    """Return the `load` and `second` offset of each sample with valid disk rates, for every `date` it may cover."""
    second_of_day = F.expr(
        "sample_time - CAST(date(sample_time) AS timestamp_ntz)"
    ).cast(_SECONDS_DECIMAL_TYPE)
    # A sample that may be forward-filled past midnight is also emitted for the next day, with a negative offset.
    day_offsets_sql = f"explode(if(second + {_MAX_HOLD_SECONDS} > {_SECONDS_PER_DAY}, array(0, 1), array(0)))"
    return (
        samples.filter("disk_read_kbps >= 0 AND disk_write_kbps >= 0")
        .withColumn("second", second_of_day)
        .withColumn("days_later", F.expr(day_offsets_sql))
        .selectExpr(
            "cluster_name",
            "date(sample_time) + days_later AS date",
            "vm_id",
            f"CAST(second - days_later * {_SECONDS_PER_DAY} AS {_SECONDS_DECIMAL_TYPE}) AS second",
            "sample_id",
            "if(sample_id IS NULL, NULL, disk_read_kbps + disk_write_kbps) AS load",
        )
    )


def _build_load_intervals(loads: DataFrame) -> DataFrame:
    """Deduplicate loads by VM and instant, and add each one's [`start`, `stop`) interval in seconds of its `date`."""
    vm_day_window = Window.partitionBy("vm_id", *_CLUSTER_DAY_KEY).orderBy(
        "second", "sample_id"
    )
    return (
        loads.withColumn(
            "next_second",
            F.lead("second", default=_SECONDS_PER_DAY).over(vm_day_window),
        )
        .filter("second IS DISTINCT FROM next_second")
        .withColumns(
            {
                "start": F.expr("greatest(second, 0)").cast(_SECONDS_DECIMAL_TYPE),
                "stop": F.least(
                    "next_second", F.col("second") + _MAX_HOLD_SECONDS
                ).cast(_SECONDS_DECIMAL_TYPE),
            }
        )
        .filter("start < stop")
    )


def _compute_load_deltas(loads: DataFrame) -> DataFrame:
    """Emit a load delta (`change`) at each interval's start and stop. The start row carries the `volume`."""
    endpoints_sql = """stack(2, start, load, load * double(stop - start), (second < 0) IS NOT TRUE, stop, -load, 0d, false)
        AS (second, change, volume, is_sampled)"""
    return (
        _build_load_intervals(loads)
        .selectExpr(*_CLUSTER_DAY_KEY, endpoints_sql)
        .filter(f"second < {_SECONDS_PER_DAY}")
    )


def _compute_load_deltas_by_instant(loads: DataFrame) -> DataFrame:
    """Compute load deltas aggregated to one row per instant, for cluster-days too large for a single task."""
    deduplicated = loads.groupBy(*_CLUSTER_DAY_KEY, "vm_id", "second").agg(
        F.max_by("load", "sample_id").alias("load"),
        F.max("sample_id").alias("sample_id"),
    )
    return (
        _compute_load_deltas(deduplicated)
        .groupBy(*_CLUSTER_DAY_KEY, "second")
        .agg(
            *(F.sum(name).alias(name) for name in ("change", "volume")),
            F.bool_or("is_sampled").alias("is_sampled"),
        )
    )


def compute_cluster_peaks(
    samples: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the peak total load, the time it is first reached and the mean load per cluster-day with samples.

    `samples` must already be joined to their clusters. Samples with a null or negative disk rate are ignored,
    and duplicates for a VM and timestamp resolve to the highest id. The mean is time-weighted over all 24 hours.
    An initial pass counts the samples in each cluster-day.
    """
    loads = _extract_sample_loads(samples).withColumn(
        "day_key", F.xxhash64(*_CLUSTER_DAY_KEY)
    )
    non_skewed_count = F.expr(
        f"coalesce(sum(if(count <= {policy.max_group_rows}, count, 0)), 0)"
    )
    key_counts, metrics = run_with_metrics(
        loads.groupBy("day_key").count(), checkpoint, light_count=non_skewed_count
    )
    non_skewed, skewed = split_skewed_keys(
        loads, "day_key", policy.max_group_rows, key_counts
    )
    num_partitions = max(
        math.ceil(metrics["light_count"] / _SAMPLES_PER_TASK),
        loads.sparkSession.sparkContext.defaultParallelism,
    )
    daily_peaks = _aggregate_daily_peaks(
        _compute_load_deltas(
            non_skewed.drop("day_key").repartition(num_partitions, *_CLUSTER_DAY_KEY)
        )
    )
    return (
        daily_peaks
        if skewed is None
        else daily_peaks.unionByName(
            _aggregate_daily_peaks(_compute_load_deltas_by_instant(skewed))
        )
    )


def _aggregate_daily_peaks(deltas: DataFrame) -> DataFrame:
    """Aggregate load deltas into the output of `compute_cluster_peaks`.

    The running sum applies all `deltas` at the same instant together.
    """
    cluster_day_window = Window.partitionBy(*_CLUSTER_DAY_KEY)
    daily_peaks = (
        deltas.withColumn(
            "load", F.sum("change").over(cluster_day_window.orderBy("second"))
        )
        .withColumn("peak", F.max("load").over(cluster_day_window))
        .groupBy(*_CLUSTER_DAY_KEY, "peak")
        .agg(
            F.expr(
                f"min(second) FILTER (WHERE load >= peak - {_PEAK_TOLERANCE_KBPS}d) AS second"
            ),
            F.expr("sum(volume) AS volume"),
            F.expr("bool_or(is_sampled) AS is_sampled"),
        )
    )
    # Load is zero before the day's first delta, so a peak within tolerance of zero is reached at midnight.
    peak_second_sql = f"if(peak <= {_PEAK_TOLERANCE_KBPS}d, 0, second)"
    return daily_peaks.filter("is_sampled").selectExpr(
        "cluster_name",
        "date",
        "peak AS peak_load_kbps",
        f"CAST(date AS timestamp_ntz) + make_dt_interval(0, 0, 0, {peak_second_sql}) AS peak_time",
        f"least(volume / {_SECONDS_PER_DAY}, peak) AS mean_load_kbps",
    )
