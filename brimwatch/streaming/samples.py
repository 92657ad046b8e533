"""Streaming queries over raw trace lines and VM samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brimwatch import tables
from brimwatch.operators import capacity, placement, rollups, traces, workload
from brimwatch.operators.skew import deduplicate, lookup_join
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint
from brimwatch.sources.arrivals import join_stored_values
from brimwatch.sources.batches import Batch, BatchStore, empty_dataframe, iter_periods
from brimwatch.sources.deliveries import TableDelivery
from brimwatch.sources.folders import read_input, stream_input
from brimwatch.streaming.sink import start
from brimwatch.tables import Table

_LOAD_COLUMNS = (
    "memory_utilization_pct",
    "disk_read_kbps",
    "disk_write_kbps",
    "disk_total_kbps",
    "network_total_kbps",
)
_SAMPLES_PER_TASK = 500_000

PARSED_SAMPLES = Table(
    "parsed_samples", f"line_no bigint, {tables.VM_METRICS_CLEANED.schema}"
)
UNIQUE_SAMPLES = Table(
    "unique_samples",
    f"{tables.VM_SAMPLES.schema}, missed_its_day boolean",
    period="date(sample_time)",
)
# Each mean is stored with its count so that it can be updated incrementally.
VM_DAILY_LOAD = Table(
    "vm_daily_load",
    f"""vm_id string, trace_type string, date date, sample_count bigint,
    {", ".join(f"avg_{name} double, {name}_count bigint" for name in _LOAD_COLUMNS)}, max_disk_total_kbps double""",
    key=workload.VM_DAY_KEY,
    period="date",
)
VM_DAILY_WRITES = Table(
    "vm_daily_writes",
    "vm_id string, trace_type string, date date, avg_disk_write_kbps double, disk_write_kbps_count bigint",
    key=workload.VM_DAY_KEY,
    period="date",
)
CLUSTER_GROWTH = Table(
    "cluster_growth",
    "cluster_name string, date date, vm_count bigint, avg_disk_write_kbps double, net_new_storage_tb double",
    key=("cluster_name", "date"),
)
SPIKE_THRESHOLDS = Table(
    "spike_thresholds",
    "vm_id string, month date, threshold_kbps double",
    key=("vm_id", "month"),
)
# Retracted alerts are soft-deleted: the row remains, with a null threshold.
SPIKE_ALERTS = Table(
    "spike_alerts",
    "sample_id bigint, vm_id string, sample_time timestamp_ntz, disk_total_kbps double, threshold_kbps double",
    key=("sample_id",),
    period="date(sample_time)",
)

_MERGED_COUNT_TEMPLATE = "{0}_count + coalesce(stored_{0}_count, 0)"
_MERGED_SUM_TEMPLATE = (
    "coalesce(avg_{0} * {0}_count, 0) + coalesce(stored_avg_{0} * stored_{0}_count, 0)"
)
# Maps each VM-day running aggregate to (SQL to aggregate new samples, SQL to merge with the stored value).
_RUNNING_AGGREGATES = {
    "sample_count": ("count(*)", _MERGED_COUNT_TEMPLATE.format("sample")),
    "max_disk_total_kbps": (
        "max(disk_total_kbps)",
        "greatest(max_disk_total_kbps, stored_max_disk_total_kbps)",
    ),
    **{
        f"{name}_count": (f"count({name})", _MERGED_COUNT_TEMPLATE.format(name))
        for name in _LOAD_COLUMNS
    },
    **{
        f"avg_{name}": (
            f"avg({name})",
            f"try_divide({_MERGED_SUM_TEMPLATE}, {_MERGED_COUNT_TEMPLATE})".format(
                name
            ),
        )
        for name in _LOAD_COLUMNS
    },
}


def start_trace_line_stream(
    lines: DataFrame, files: DataFrame, store: BatchStore, every: str | None = None
) -> StreamingQuery:
    """Append accepted lines to `PARSED_SAMPLES` and failed lines to the quarantine table in a single commit."""

    def parse_batch(batch: Batch, batch_df: DataFrame) -> None:
        classified = TableDelivery(files, batch_df).classified()
        batch.write_all(
            {
                PARSED_SAMPLES: traces.to_samples(traces.parse_lines(classified)),
                tables.QUARANTINED_LINES: traces.filter_failed_lines(classified),
            }
        )

    return start(lines, store, parse_batch, every)


def _deduplicate_samples(table: Table, rows: DataFrame) -> DataFrame:
    # Duplicates match on every column. Adding the string columns to the key allows hash aggregation of hot keys.
    string_columns = [
        name for name, data_type in table.types.items() if data_type == "string"
    ]
    return deduplicate(
        rows.select(*table.columns), ["sample_id", *string_columns], _SAMPLES_PER_TASK
    )


def _append_new_samples(table: Table, batch: Batch, rows: DataFrame) -> None:
    """Deduplicate `rows` and append those whose `sample_id` is not already in `table`.

    The stored table serves as the deduplication state. Streaming `dropDuplicates` would keep every id in
    state indefinitely and shuffle all duplicates of a sample to one task. Here the task count scales with
    the batch size, keeping tasks bounded, and only the date partitions present in the batch are read.
    """
    existing = batch.read(table, iter_periods(table, rows))
    batch.write(
        table,
        _deduplicate_samples(table, rows).join(existing, "sample_id", "left_anti"),
    )


def start_unique_sample_stream(
    samples: DataFrame, store: BatchStore, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated samples to `UNIQUE_SAMPLES`, flagging those received after their sample date."""
    flagged = samples.withColumn(
        "missed_its_day", F.expr("date(received_at) > date(sample_time)")
    )
    return start(flagged, store, partial(_append_new_samples, UNIQUE_SAMPLES), every)


def _merge_into_vm_days(table: Table, batch: Batch, features: DataFrame) -> None:
    """Merge new samples into the running aggregates in `table`."""

    def build_exprs(phase: int) -> list[str]:
        return [
            f"{_RUNNING_AGGREGATES[name][phase]} AS {name}"
            for name in table.columns
            if name not in table.key
        ]

    batch_aggregates = features.groupBy(*table.key).agg(*map(F.expr, build_exprs(0)))
    batch.write(
        table,
        join_stored_values(batch, table, batch_aggregates).selectExpr(
            *table.key, *build_exprs(1)
        ),
    )


def start_vm_daily_load_stream(
    samples: DataFrame, store: BatchStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the changed VM-days into `VM_DAILY_LOAD`. That table is the only state, so no day ever expires."""
    loads = workload.compute_sample_features(samples).select(
        *workload.VM_DAY_KEY, *_LOAD_COLUMNS
    )
    return start(loads, store, partial(_merge_into_vm_days, VM_DAILY_LOAD), every)


def start_cluster_growth_stream(
    samples: DataFrame,
    placements: DataFrame,
    store: BatchStore,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into `CLUSTER_GROWTH` the cluster-days on which any VM's mean write rate has changed.

    A mean of means cannot be updated in place, so per-VM means are stored and the affected days are recomputed.
    """
    cluster_day_key = list(CLUSTER_GROWTH.key)

    def recompute_growth(batch: Batch, batch_df: DataFrame) -> None:
        _merge_into_vm_days(VM_DAILY_WRITES, batch, batch_df)
        changed_vm_days = batch.changes(VM_DAILY_WRITES)
        affected_keys = (
            placement.join_placements(changed_vm_days, placements)
            .select(*cluster_day_key)
            .distinct()
        )
        vm_days = batch.read(
            VM_DAILY_WRITES, iter_periods(VM_DAILY_WRITES, changed_vm_days)
        )
        cluster_days = rollups.aggregate_cluster_daily(
            placement.join_placements(vm_days, placements)
        ).join(affected_keys, cluster_day_key)
        batch.write(
            CLUSTER_GROWTH, capacity.with_growth(cluster_days, policy.retention_factor)
        )

    write_rates = workload.compute_sample_features(samples).select(
        *workload.VM_DAY_KEY, "disk_write_kbps"
    )
    return start(write_rates, store, recompute_growth, every)


def _select_disk_loads(samples: DataFrame) -> DataFrame:
    return workload.compute_sample_features(samples).select(
        "sample_id", "vm_id", "sample_time", "month", "disk_total_kbps"
    )


def update_spike_thresholds(
    history: DataFrame, store: BatchStore, policy: Policy = DEFAULT_POLICY
) -> None:
    """Recompute the stored monthly thresholds from all samples and reconcile the existing alerts.

    If late samples change a threshold, the VM's alerts for the following month are re-evaluated in the same commit.
    """
    thresholds = workload.compute_spike_thresholds(history, policy, per=["month"])
    changed_thresholds = checkpoint(thresholds.subtract(store.read(SPIKE_THRESHOLDS)))
    if changed_thresholds.isEmpty():
        return
    alert_updates = empty_dataframe(store.spark, SPIKE_ALERTS)
    if store.batch_count():
        spikes = checkpoint(
            workload.filter_above_prior_month_threshold(
                _select_disk_loads(history), changed_thresholds, policy
            )
        )
        recomputed_alerts = checkpoint(_deduplicate_samples(SPIKE_ALERTS, spikes))
        prior_month = F.expr("add_months(trunc(date(sample_time), 'month'), -1)")
        active_alerts = read_current_spike_alerts(store).withColumn(
            "month", prior_month
        )
        affected_alerts = lookup_join(
            active_alerts, changed_thresholds, SPIKE_THRESHOLDS.key, "left_semi", policy
        )
        retracted_alerts = affected_alerts.join(
            recomputed_alerts, "sample_id", "left_anti"
        ).drop("month", "threshold_kbps")
        alert_updates = recomputed_alerts.unionByName(
            retracted_alerts, allowMissingColumns=True
        )
    with store.batch() as batch:
        batch.write_all(
            {SPIKE_THRESHOLDS: changed_thresholds, SPIKE_ALERTS: alert_updates}
        )


def start_spike_alert_stream(
    samples: DataFrame,
    store: BatchStore,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert to `SPIKE_ALERTS` per sample that exceeds its VM's stored threshold for the prior month."""
    thresholds = checkpoint(store.read(SPIKE_THRESHOLDS))

    def write_alerts(batch: Batch, batch_df: DataFrame) -> None:
        _append_new_samples(
            SPIKE_ALERTS,
            batch,
            checkpoint(
                workload.filter_above_prior_month_threshold(
                    batch_df, thresholds, policy
                )
            ),
        )
        batch.write(SPIKE_THRESHOLDS, empty_dataframe(store.spark, SPIKE_THRESHOLDS))

    return start(_select_disk_loads(samples), store, write_alerts, every)


def read_current_spike_alerts(store: BatchStore) -> DataFrame:
    """Return the alerts that have not been retracted."""
    return store.read(SPIKE_ALERTS).filter("threshold_kbps IS NOT NULL")


def stream_ingest_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the streaming version of `ingest_traces`. Lines may arrive out of order; failed lines are quarantined."""
    store = BatchStore(spark, output_dir)
    files = read_input(spark, data_dir, tables.TRACE_FILES)
    start_trace_line_stream(
        stream_input(spark, data_dir, tables.TRACE_LINES), files, store
    ).awaitTermination()
    return store.read(PARSED_SAMPLES)


def stream_dedupe_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the sample stream by `sample_id`, regardless of how late a duplicate arrives.

    `missed_its_day` flags late-arriving samples, which were received after their sample date.
    """
    store = BatchStore(spark, output_dir)
    start_unique_sample_stream(
        stream_input(spark, data_dir, tables.VM_SAMPLES), store
    ).awaitTermination()
    return store.read(UNIQUE_SAMPLES)


def stream_vm_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running means of memory, disk and network load per VM and day, for intraday reporting."""
    store = BatchStore(spark, output_dir)
    start_vm_daily_load_stream(
        stream_input(spark, data_dir, tables.VM_SAMPLES), store
    ).awaitTermination()
    return store.read(VM_DAILY_LOAD).drop(*(f"{name}_count" for name in _LOAD_COLUMNS))


def stream_cluster_growth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate net new storage in TB per cluster-day, updating it whenever a sample arrives for that cluster-day."""
    store = BatchStore(spark, output_dir)
    samples = stream_input(spark, data_dir, tables.VM_SAMPLES)
    start_cluster_growth_stream(
        samples, read_input(spark, data_dir, tables.VM_PLACEMENTS), store, policy
    ).awaitTermination()
    return store.read(CLUSTER_GROWTH)


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one alert per sample whose disk load exceeds its VM's spike threshold for the prior month.

    Each run first refreshes the stored monthly thresholds from the full table, which can raise or
    retract alerts for previously processed samples.
    """
    store = BatchStore(spark, output_dir)
    update_spike_thresholds(
        read_input(spark, data_dir, tables.VM_SAMPLES), store, policy
    )
    start_spike_alert_stream(
        stream_input(spark, data_dir, tables.VM_SAMPLES), store, policy
    ).awaitTermination()
    return read_current_spike_alerts(store)
