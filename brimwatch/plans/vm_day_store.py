"""Incremental updates of the daily VM metrics, at a cost that scales with the batch rather than the full history.

A day's means and percentiles are recomputed from that day's samples. Each stored day records the modification time
range of its source files, so all other files are skipped. However, one sample can shift its VM's spike threshold,
and therefore the spike counts of every day. These counts are derived from a stored upper tail of the VM's disk loads
(see `operators.tails`). A VM's full history is reread only when its tail becomes too short and must be rebuilt.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.operators import tails, workload
from brimwatch.operators.skew import lookup_join, split_skewed_keys, total_bytes
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import (
    checkpoint,
    run_concurrently,
    run_with_metrics,
    materialize,
    temporary_stages,
)
from brimwatch.sources.arrivals import checkpoint_incoming
from brimwatch.sources.backlog import changed_within
from brimwatch.sources.batches import Batch
from brimwatch.tables import VM_DAILY_METRICS, Table
from brimwatch.vocabulary import SPIKE_COUNT

BOOKKEEPING_COLUMNS = (
    "sample_count",
    "disk_total_count",
    "first_changed_at",
    "last_changed_at",
)

CURRENT_VM_DAYS = Table(
    "current_vm_days",
    ", ".join(
        [
            VM_DAILY_METRICS.schema,
            "last_received_at timestamp_ntz",
            *(f"{name} bigint" for name in BOOKKEEPING_COLUMNS),
        ]
    ),
    key=workload.VM_DAY_KEY,
)
DISK_TAILS = Table(
    "disk_tails",
    "vm_id string, trace_type string, date date, disk_total_kbps double, count bigint",
)
SPIKE_THRESHOLD_STATE = Table(
    "spike_limits",
    "vm_id string, value_count bigint, floor_kbps double, tail_count bigint, threshold_kbps double",
    key=("vm_id",),
)

_KEY = list(workload.VM_DAY_KEY)
_PER_DAY_METRICS = [
    name for name in CURRENT_VM_DAYS.columns if name not in (*_KEY, SPIKE_COUNT)
]
_FILE_TIME_RANGE_AGGS = (
    "min(first_changed_at) AS first_changed_at",
    "max(last_changed_at) AS last_changed_at",
)
# Fall back to the disk load count for days that were stored without a `sample_count`.
_SAMPLE_COUNT = "sum(coalesce(sample_count, disk_total_count)) AS count"
_LOAD_COLUMN = "disk_total_kbps"
_IS_TAIL_TOO_SHORT = "value_count > 0 AND threshold_kbps IS NULL"


class _RecomputeResult(NamedTuple):
    """Results for the batch's VMs: all their days, tail deltas, threshold state and the count of insufficient tails.

    `limit_bytes` is the size of `limits` as measured by `total_bytes`.
    """

    days: DataFrame
    additions: DataFrame
    limits: DataFrame
    short_tails: int
    limit_bytes: int


def refresh_vm_days(
    batch: Batch, new: DataFrame, samples: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Upsert the `CURRENT_VM_DAYS` rows affected by the `new` samples, given the full history in `samples`.

    Both inputs must include the `changed_at` of their source files. Reprocessing a sample is idempotent.
    """
    incoming = checkpoint_incoming(
        workload.compute_vm_daily_metrics(new, BOOKKEEPING_COLUMNS), ["vm_id"]
    )
    affected_days = incoming.rows
    stored_days, floors = run_concurrently(
        new.sparkSession,
        [
            lambda: checkpoint(incoming.stored(batch, CURRENT_VM_DAYS)),
            lambda: _get_reusable_floors(
                incoming.stored(batch, SPIKE_THRESHOLD_STATE), affected_days, policy
            ),
        ],
    )
    # A reused tail can only turn out too short if a replaced input file removed some of its high values.
    while (
        result := _recompute_vm_days(
            batch, samples, affected_days, stored_days, floors, policy
        )
    ).short_tails:
        if floors.join(
            result.limits.filter(_IS_TAIL_TOO_SHORT), "vm_id", "left_semi"
        ).isEmpty():
            raise RuntimeError(
                "The samples changed while they were being read; run the job again."
            )
        floors = floors.join(
            result.limits.filter(_IS_TAIL_TOO_SHORT), "vm_id", "left_anti"
        )

    updated_tails = batch.read(DISK_TAILS).unionByName(result.additions)
    spike_counts = tails.count_daily_spikes(
        updated_tails, result.limits, policy, result.limit_bytes
    )
    vm_days = result.days.join(spike_counts, _KEY, "left").fillna({SPIKE_COUNT: 0})
    batch.write_all(
        {
            CURRENT_VM_DAYS: vm_days.filter(
                f"stored_spikes IS DISTINCT FROM {SPIKE_COUNT}"
            ),
            DISK_TAILS: tails.filter_tail_by_floor(
                result.additions, result.limits, policy, result.limit_bytes
            ),
            SPIKE_THRESHOLD_STATE: result.limits,
        }
    )


def _get_reusable_floors(
    threshold_state: DataFrame, affected_days: DataFrame, policy: Policy
) -> DataFrame:
    """Return `floor_kbps` for the VMs whose tails need no rebuild after adding the values in `affected_days`.

    If any VM requires rereading old files, all VMs that have used half their reserve are rebuilt too. This groups
    the rebuilds of a large fleet together, so most batches need none.
    """
    incoming_counts = affected_days.groupBy("vm_id").agg(
        F.sum("disk_total_count").alias("arrived")
    )
    is_reusable = tails.has_sufficient_tail("value_count + arrived", policy)
    vms, metrics = run_with_metrics(
        threshold_state.join(incoming_counts, "vm_id"),
        checkpoint,
        refills=F.count_if(~is_reusable),
    )
    if metrics["refills"]:
        is_reusable = tails.has_sufficient_tail(
            f"(value_count + arrived) * {(1 + policy.spike_reserve) / 2}d", policy
        )
    return vms.filter(is_reusable).select("vm_id", "floor_kbps")


def _get_days_to_reread(
    affected_days: DataFrame, stored_days: DataFrame, floors: DataFrame
) -> DataFrame:
    """Return `affected_days` and all days of VMs missing from `floors`, with file time ranges and sample counts.

    `count` is an overestimate for days that were redelivered in a replaced file.
    """
    existing_days = stored_days.select(
        *affected_days.columns, F.lit(False).alias("is_touched")
    )
    combined_days = affected_days.withColumn("is_touched", F.lit(True)).unionByName(
        existing_days
    )
    vm_days = combined_days.groupBy(*_KEY).agg(
        *map(
            F.expr,
            (
                *_FILE_TIME_RANGE_AGGS,
                _SAMPLE_COUNT,
                "bool_or(is_touched) AS is_touched",
            ),
        )
    )
    required_days = vm_days.join(floors, "vm_id", "left").filter(
        "is_touched OR floor_kbps IS NULL"
    )
    return required_days.drop("is_touched").fillna({"floor_kbps": 0.0})


def _stage_days_and_loads(
    reread_samples: DataFrame,
    sample_counts: DataFrame,
    with_floors: Callable[[DataFrame], DataFrame],
    policy: Policy,
) -> tuple[DataFrame, DataFrame]:
    """Return the daily metrics of `reread_samples` and each disk load with its floor, both from materialized tables.

    Samples of unskewed VMs are read once, by reusing the loads already sorted for the daily percentile.
    Skewed VMs take several passes, so their samples are materialized first.
    """
    unskewed_samples, skewed_samples = split_skewed_keys(
        reread_samples, "vm_id", policy.max_group_values, sample_counts
    )
    empty_counts = sample_counts.limit(0)
    aggregated = materialize(
        workload.compute_vm_daily_metrics(
            unskewed_samples, [*_PER_DAY_METRICS, _LOAD_COLUMN], policy, empty_counts
        )
    )
    vm_days = aggregated.drop(_LOAD_COLUMN)
    loads = with_floors(aggregated).select(
        *_KEY, "floor_kbps", F.explode(_LOAD_COLUMN).alias(_LOAD_COLUMN)
    )
    if skewed_samples is None:
        return vm_days, loads
    skewed_samples = materialize(skewed_samples)
    return (
        vm_days.unionByName(
            workload.compute_vm_daily_metrics(
                skewed_samples, _PER_DAY_METRICS, policy, sample_counts
            )
        ),
        loads.unionByName(
            workload.compute_sample_features(skewed_samples).select(*loads.columns)
        ),
    )


def _recompute_vm_days(
    batch: Batch,
    samples: DataFrame,
    affected_days: DataFrame,
    stored_days: DataFrame,
    floors: DataFrame,
    policy: Policy,
) -> _RecomputeResult:
    """Recompute `affected_days`, and all days of VMs missing from `floors`, by rereading their samples."""
    required_days = _get_days_to_reread(affected_days, stored_days, floors)
    reread_days, size_metrics = run_with_metrics(
        required_days,
        checkpoint,
        size=total_bytes(required_days.select(*_KEY, "floor_kbps")),
    )
    sample_counts = (
        reread_days.filter("vm_id IS NOT NULL")
        .groupBy("vm_id")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to collect: one row per calendar day.
    file_time_ranges = (
        reread_days.groupBy("date").agg(*map(F.expr, _FILE_TIME_RANGE_AGGS)).collect()
    )
    pruned_samples = samples.filter(
        changed_within(
            (row.first_changed_at, row.last_changed_at) for row in file_time_ranges
        )
    )
    stored_tails = batch.read(DISK_TAILS)

    def join_reread_days(df: DataFrame) -> DataFrame:
        filtered = df.filter(F.col("date").isin([row.date for row in file_time_ranges]))
        return lookup_join(
            filtered,
            reread_days.select(*_KEY, "floor_kbps"),
            _KEY,
            policy=policy,
            size=size_metrics["size"],
        )

    with temporary_stages(samples.sparkSession):
        unused_columns = [
            name
            for name in samples.columns
            if name.startswith("cpu_") or name == "sample_id"
        ]
        reread_samples = join_reread_days(
            pruned_samples.drop(*unused_columns).withColumn(
                "date", F.to_date("sample_time")
            )
        )
        staged_days, loads = _stage_days_and_loads(
            reread_samples, sample_counts, join_reread_days, policy
        )
        recomputed_days, tail_deltas = run_concurrently(
            samples.sparkSession,
            [
                lambda: checkpoint(staged_days),
                lambda: checkpoint(
                    tails.compute_tail_deltas(loads, join_reread_days(stored_tails))
                ),
            ],
        )
    reused_days = stored_days.join(reread_days, _KEY, "left_anti").withColumnRenamed(
        SPIKE_COUNT, "stored_spikes"
    )
    vm_days = recomputed_days.unionByName(reused_days, allowMissingColumns=True)

    value_counts = vm_days.groupBy("vm_id").agg(
        F.sum("disk_total_count").alias("value_count")
    )
    vms = checkpoint(
        value_counts.join(floors, "vm_id", "left").fillna({"floor_kbps": 0.0})
    )
    tail_limits = tails.compute_tail_limits(
        stored_tails.unionByName(tail_deltas), vms, policy
    )
    threshold_state, metrics = run_with_metrics(
        tail_limits,
        checkpoint,
        short_tails=F.count_if(F.expr(_IS_TAIL_TOO_SHORT)),
        limit_bytes=total_bytes(tail_limits),
    )
    return _RecomputeResult(vm_days, tail_deltas, threshold_state, **metrics)
