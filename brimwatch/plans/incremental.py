"""Incremental jobs that update stored tables using only the data received since their last run.

When rerun with the same `output_dir`, each job resumes from its last committed batch.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brimwatch.errors import QualityError
from brimwatch.operators import readings, traces
from brimwatch.operators.skew import lookup_join
from brimwatch.plans.inputs import Inputs
from brimwatch.plans.vm_day_store import (
    BOOKKEEPING_COLUMNS,
    CURRENT_VM_DAYS,
    refresh_vm_days,
)
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint, new_staging_path, temporary_stages
from brimwatch.sources.arrivals import join_stored_values
from brimwatch.sources.backlog import split_by_arrival_time, process_backlog
from brimwatch.sources.batches import Batch, BatchStore
from brimwatch.sources.deliveries import Delivery, open_delivery
from brimwatch.sources.folders import conform_to_schema
from brimwatch.tables import CAPACITY_READINGS, VM_METRICS_CLEANED, VM_SAMPLES, Table

log = logging.getLogger(__name__)

FILE_LEDGER = Table(
    "file_ledger",
    "source_file string, delivered_at timestamp_ntz, data_rows_seen bigint, failed_rows bigint",
)
SAMPLE_STORE = Table(
    "sample_store", f"{VM_SAMPLES.schema}, source_file string, line_no bigint"
)
APPENDED_FILES = Table("appended_files", "source_file string")
DAILY_READINGS = Table(
    "daily_readings",
    """cluster_name string, reading_date date, reading_id bigint, used_capacity_tb double,
    usable_capacity_tb double, net_new_storage_tb double, reported_at timestamp_ntz""",
    key=readings.REPORT_DAY_KEY,
    period="trunc(reading_date, 'month')",
)

_STAGED_LINES = Table(
    "drafted_lines",
    f"{VM_METRICS_CLEANED.schema}, span int, is_sample boolean",
    partitions=("span", "is_sample"),
)
_LINE_COUNT_COLUMNS = ["data_rows_seen", "failed_rows"]


def _filter_new_files(ledger: DataFrame, delivery: Delivery) -> Delivery:
    return delivery.limited_to(
        checkpoint(delivery.catalog.join(ledger, "source_file", "left_anti"))
    )


def _check_failure_rate(totals: Row, policy: Policy) -> float:
    """Log and return a batch's parse failure rate. In strict mode, raise if it exceeds the limit."""
    failure_rate = totals.failed_rows / max(totals.data_rows_seen, 1)
    exceeds_limit = failure_rate > policy.max_failure_rate
    message = (
        f"{failure_rate:.2%} of the lines of {totals.file_count} new files failed to parse;"
        f" the limit is {policy.max_failure_rate:.2%}"
    )
    log.log(logging.WARNING if exceeds_limit else logging.INFO, message)
    if exceeds_limit and policy.strict:
        raise QualityError("ingest", [message])
    return failure_rate


def _parse_to_staging(
    staging_path: str, delivery: Delivery, new_files: DataFrame, policy: Policy
) -> DataFrame:
    """Stage all data lines, partitioned by `span` and `is_sample`, and return `new_files` with line counts.

    Each span's sample partition contains exactly the data the samples table needs. Counting reads only the
    `source_file` column from the staged files.
    """
    lines = delivery.parsed_for(VM_METRICS_CLEANED).filter(
        F.col("status").isin("accepted", *traces.FAILURE_STATUSES)
    )
    tagged_lines = lookup_join(
        lines, new_files.select("source_file", "span"), ["source_file"], policy=policy
    )
    tagged_lines = tagged_lines.withColumn("is_sample", F.expr(traces.IS_ACCEPTED))
    conform_to_schema(tagged_lines, _STAGED_LINES).write.parquet(
        staging_path, partitionBy=list(_STAGED_LINES.partitions)
    )

    staged_lines = new_files.sparkSession.read.schema(_STAGED_LINES.schema).parquet(
        staging_path
    )
    line_counts = staged_lines.groupBy("source_file").agg(
        F.expr("count(*) AS data_rows_seen"),
        F.expr("count_if(NOT is_sample) AS failed_rows"),
    )
    return checkpoint(
        new_files.join(line_counts, "source_file", "left").fillna(
            0, _LINE_COUNT_COLUMNS
        )
    )


def load_new_files(
    store: BatchStore,
    delivery: Delivery,
    policy: Policy = DEFAULT_POLICY,
    batches: int = 1,
) -> list[float]:
    """Ingest trace files not yet in the ledger, oldest first, and return the failure rate of each batch.

    The raw text is read once and the samples are written once, to a staging directory partitioned by batch. Each batch
    moves its partition into place with a rename and commits it with its ledger entries. In strict mode, a failure rate
    above the limit raises; earlier batches stay committed and the remaining staged data is discarded.
    """
    spark = store.spark
    pending = _filter_new_files(store.read(FILE_LEDGER), delivery)
    failure_rates = []
    spans = list(split_by_arrival_time(pending.catalog, "delivered_at", batches))
    if not spans:
        return failure_rates
    span_index = F.coalesce(
        *(F.when(span.is_new, index) for index, span in enumerate(spans))
    )
    new_files = pending.catalog.select(
        "source_file", "delivered_at", span_index.alias("span")
    )
    with temporary_stages(spark, below=store.root):
        staging_path = new_staging_path(spark)
        ledger_entries = _parse_to_staging(staging_path, pending, new_files, policy)
        sums = (F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS)
        for totals in sorted(
            ledger_entries.groupBy("span")
            .agg(F.count("*").alias("file_count"), *sums)
            .collect()
        ):
            failure_rates.append(_check_failure_rate(totals, policy))
            with store.batch() as batch:
                batch.write(
                    FILE_LEDGER, ledger_entries.filter(F.col("span") == totals.span)
                )
                batch.adopt(
                    VM_METRICS_CLEANED,
                    f"{staging_path}/span={totals.span}/is_sample=true",
                )
    return failure_rates


def ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    batches: int = 3,
) -> DataFrame:
    """Ingest trace files not yet in the ledger, oldest first, and return the ledger.

    Each file is loaded once; later changes to it are ignored. The backlog is committed in `batches` parts.
    """
    store = BatchStore(spark, output_dir)
    load_new_files(store, open_delivery(spark, data_dir), policy, batches)
    file_stats = (
        store.read(VM_METRICS_CLEANED)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )
    ledger = (
        store.read(FILE_LEDGER)
        .join(file_stats, "source_file", "left")
        .fillna({"stored_rows": 0})
    )
    return ledger.select(
        "source_file",
        "delivered_at",
        "stored_rows",
        "failed_rows",
        "first_datetime",
        "last_datetime",
    )


def append_to_sample_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append a delivery's samples to the sample store and summarize the store by trace type and month.

    A new store is seeded from `vm_samples`.
    """
    store = BatchStore(spark, output_dir)
    delivery = open_delivery(spark, data_dir)

    def append_batch(samples: DataFrame, files: DataFrame) -> None:
        missing_columns = {
            name: F.lit(None)
            for name in SAMPLE_STORE.columns
            if name not in samples.columns
        }
        with store.batch() as batch:
            batch.write_all(
                {
                    SAMPLE_STORE: samples.withColumns(missing_columns),
                    APPENDED_FILES: files,
                }
            )

    if not store.batch_count():
        append_batch(Inputs(spark, data_dir).samples, store.read(APPENDED_FILES))
    pending = _filter_new_files(store.read(APPENDED_FILES), delivery)
    if not pending.files.isEmpty():
        new_samples = traces.to_samples(pending.parsed())
        append_batch(
            new_samples.withColumnRenamed("datetime", "sample_time"), pending.catalog
        )
    return (
        store.read(SAMPLE_STORE)
        .groupBy("trace_type", F.expr("trunc(date(sample_time), 'month') AS month"))
        .agg(
            F.expr("count_if(source_file IS NULL) AS earlier_rows"),
            F.expr("count(source_file) AS appended_rows"),
            F.expr("count(DISTINCT vm_id) AS vm_count"),
            F.expr("min(sample_time) AS first_sample_time"),
            F.expr("max(sample_time) AS last_sample_time"),
            F.expr("avg(disk_write_kbps) AS avg_disk_write_kbps"),
        )
    )


def merge_reports(batch: Batch, reports: DataFrame) -> None:
    """Upsert new or corrected readings into `DAILY_READINGS` by cluster and day, scanning `reports` once."""
    incoming = join_stored_values(
        batch, DAILY_READINGS, readings.get_latest_reports(reports)
    )
    batch.write(
        DAILY_READINGS,
        incoming.filter("stored_reading_id IS NULL OR reading_id > stored_reading_id"),
    )


def merge_capacity_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert capacity readings, keeping the highest `reading_id` per cluster and day, and return the merged table.

    A late-arriving report never overwrites a newer one. Files not processed by earlier runs are committed in
    `batches` parts, regardless of the age of their reports.
    """
    store = BatchStore(spark, output_dir)
    process_backlog(
        store,
        data_dir,
        CAPACITY_READINGS,
        "reported_at",
        batches,
        lambda batch, df, _: merge_reports(batch, df),
    )
    return store.read(DAILY_READINGS)


def upsert_vm_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update and return the `build_vm_daily_metrics` table, recomputing only VMs with new samples.

    A typical batch reads only the files with samples for its VM-days; spike thresholds come from the stored upper
    tail of each VM's disk loads. `vm_samples` is not copied, so it must retain the rows processed by earlier runs.
    """
    store = BatchStore(spark, output_dir)
    process_backlog(
        store,
        data_dir,
        VM_SAMPLES,
        "received_at",
        batches,
        partial(refresh_vm_days, policy=policy),
    )
    return store.read(CURRENT_VM_DAYS).drop(*BOOKKEEPING_COLUMNS)
