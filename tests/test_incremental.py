"""Tests that incremental and streaming jobs match the batch result regardless of arrival order or failure point."""

import logging
import random
import re
from contextlib import contextmanager
from functools import partial
from unittest.mock import Mock

import pytest

from brimwatch import tables
from brimwatch.errors import ConcurrentWriteError, QualityError
from brimwatch.plans import (
    forecasting,
    incremental,
    incremental_sql,
    ingestion_sql,
    inputs_sql,
    workload_sql,
)
from brimwatch.policy import Policy
from brimwatch.sources import batches, files
from brimwatch.sources.backlog import process_backlog
from brimwatch.sources.batches import BatchStore
from brimwatch.sources.deliveries import open_delivery
from brimwatch.sources.folders import read_input, stream_input
from brimwatch.streaming import readings as reading_streams
from brimwatch.streaming import readings_sql, samples, samples_sql
from brimwatch.vocabulary import HORIZONS
from tests import brute_force
from tests.support import (
    DAY,
    INPUT_TABLES,
    START,
    add_part_file,
    assert_same_rows,
    collect_by_key,
    nth_day,
    collect_dicts,
    make_df,
    make_trace_line,
    make_reading,
    readings,
    record_scans,
    collect_records,
    run_sql,
    sample,
    read_stored_rows,
    write_files,
    write_tables,
)

LOG = tables.Table("log", "name string, amount bigint")
LATEST = tables.Table("latest", LOG.schema, key=("name",))
STORES_TO_FAIL = set()


@pytest.fixture(autouse=True)
def stoppable_stores(monkeypatch):
    def write_or_fail(spark, path, text="", original_write=files.write_text):
        if path.rpartition("/commits/")[0] in STORES_TO_FAIL:
            raise ConnectionError("stopped before the commit")
        original_write(spark, path, text)

    monkeypatch.setattr(files, "write_text", write_or_fail)


@contextmanager
def stopped_before_commit(root):
    """Inject and expect a failure after a batch's data is written to `root` but before it is committed."""
    STORES_TO_FAIL.add(root)
    with pytest.raises(Exception, match="stopped before the commit"):
        yield
    STORES_TO_FAIL.remove(root)


def run_incrementally(spark, job, source_dir, table, parts, tmp_path):
    """Append each of `parts` to the input table and run `job` after each, injecting one pre-commit failure."""
    input_dir = str(tmp_path / "arriving")
    output_dir = str(tmp_path / "output")
    for other_table in set(INPUT_TABLES) - {table}:
        add_part_file(input_dir, other_table, read_stored_rows(source_dir, other_table))
    for index, part in enumerate(parts):
        add_part_file(input_dir, table, part)
        if index == 1:
            with stopped_before_commit(output_dir):
                job(spark, input_dir, output_dir)
        job(spark, input_dir, output_dir)
    commits = BatchStore(spark, output_dir).commits()
    result = collect_dicts(job(spark, input_dir, output_dir))
    assert BatchStore(spark, output_dir).commits() == commits
    return result


def shuffle_into_parts(rows):
    shuffled = random.Random(11).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def get_last_commit_rows(store, table):
    return collect_records(store.versions(table, store.commits()[-1:]))


def test_store_commits_atomically_and_rejects_duplicate_batch_ids(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 3)
    store = BatchStore(spark, output_dir)

    def write_batch(batch_id, *rows):
        with store.batch(batch_id) as batch:
            for table in (LOG, LATEST):
                batch.write(table, make_df(spark, table, rows))
                assert sorted(map(tuple, batch.changes(table).collect())) == sorted(
                    rows
                )

    assert store.read(LATEST).count() == 0
    write_batch(3, ("a", 1), ("a", 2), ("b", 1), ("c", 1))
    write_batch(5, ("a", 3))
    with stopped_before_commit(output_dir):
        write_batch(8, ("a", 99))
    assert store.read(LOG).count() == 5
    write_batch(8, ("b", 4), ("b", 5))
    write_batch(9, ("d", 6))
    with pytest.raises(ValueError, match="already"):
        write_batch(9, ("d", 7))
    assert sorted(map(tuple, store.read(LATEST).collect())) == [
        ("a", 3),
        ("b", 4),
        ("b", 5),
        ("c", 1),
        ("d", 6),
    ]
    assert store.read(LOG).count() == 8
    for table in (LOG, LATEST):
        assert (
            len({path.rpartition("/")[0] for path in store.read(table).inputFiles()})
            == 2
        )


def test_store_reads_compacted_batches_without_listing_commits(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 2)
    daily_table = tables.Table(
        "by_day", "date date, amount bigint", key=("date",), period="date"
    )
    store = BatchStore(spark, output_dir)
    for index in range(11):
        with store.batch() as batch:
            batch.write(
                daily_table, make_df(spark, daily_table, [(nth_day(index % 4), index)])
            )
    monkeypatch.setattr(files, "names_in", Mock(wraps=files.names_in))
    assert [commit.position for commit in store.commits()] == [8, 10, 11]
    assert sorted(row.amount for row in collect_records(store.read(daily_table))) == [
        7,
        8,
        9,
        10,
    ]
    assert f"{output_dir}/commits" not in [
        call.args[1] for call in files.names_in.call_args_list
    ]


def test_key_filter_is_applied_before_version_ranking(spark, output_dir, capsys):
    store = BatchStore(spark, output_dir)
    for amount in (1, 2):
        with store.batch() as batch:
            batch.write(LATEST, make_df(spark, LATEST, [("a", amount), ("b", amount)]))
    filtered_df = store.read(LATEST, only=make_df(spark, LATEST, [("b", 7)] * 2))
    assert collect_dicts(filtered_df) == [{"name": "b", "amount": 2}]
    filtered_df.explain()
    above_join, _, below_join = (
        capsys.readouterr().out.partition("== Initial Plan ==")[2].partition("LeftSemi")
    )
    assert (
        "Window" in above_join
        and "FileScan" in below_join
        and "Window" not in below_join
    )


def test_commit_fails_if_concurrent_writer_commits_first(spark, output_dir):
    store = BatchStore(spark, output_dir)
    with pytest.raises(ConcurrentWriteError), store.batch() as slow_batch:
        slow_batch.write(LOG, make_df(spark, LOG, [("slow", 1)]))
        with BatchStore(spark, output_dir).batch() as quick_batch:
            quick_batch.write(LOG, make_df(spark, LOG, [("quick", 1)]))
    assert [row.name for row in collect_records(store.read(LOG))] == ["quick"]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            incremental.append_to_sample_store,
            tables.TRACE_FILES,
            incremental_sql.SAMPLE_STORE_CONTENTS,
        ),
        (
            incremental.ingest_new_files,
            tables.TRACE_FILES,
            incremental_sql.FINAL_LEDGER,
        ),
        (
            incremental.merge_capacity_readings,
            tables.CAPACITY_READINGS,
            inputs_sql.LATEST_REPORTS,
        ),
        (
            incremental.upsert_vm_daily_metrics,
            tables.VM_SAMPLES,
            workload_sql.VM_DAYS_WITH_ARRIVAL,
        ),
        (samples.stream_dedupe_samples, tables.VM_SAMPLES, samples_sql.UNIQUE_SAMPLES),
        (samples.stream_spike_alerts, tables.VM_SAMPLES, samples_sql.SPIKE_ALERTS),
        (samples.stream_vm_daily_load, tables.VM_SAMPLES, samples_sql.VM_DAILY_LOAD),
        (samples.stream_cluster_growth, tables.VM_SAMPLES, samples_sql.CLUSTER_GROWTH),
        (
            reading_streams.stream_threshold_alerts,
            tables.CAPACITY_READINGS,
            readings_sql.THRESHOLD_ALERTS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_independent_of_arrival_order(
    spark, awkward, tmp_path, job, table, sql
):
    parts = shuffle_into_parts(read_stored_rows(awkward, table))
    assert_same_rows(
        run_incrementally(spark, job, awkward, table, parts, tmp_path / job.__name__),
        run_sql(awkward, sql),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "table", "arrival", "sql"),
    [
        (
            incremental.ingest_new_files,
            tables.TRACE_FILES,
            "delivered_at",
            incremental_sql.FINAL_LEDGER,
        ),
        (
            incremental.merge_capacity_readings,
            tables.CAPACITY_READINGS,
            "reported_at",
            inputs_sql.LATEST_REPORTS,
        ),
        (
            incremental.upsert_vm_daily_metrics,
            tables.VM_SAMPLES,
            "received_at",
            workload_sql.VM_DAYS_WITH_ARRIVAL,
        ),
    ],
    ids=["files", "readings", "vm_days"],
)
def test_next_run_resumes_from_last_commit(
    spark, awkward, tmp_path, job, table, arrival, sql
):
    rows = read_stored_rows(awkward, table)
    cutoff = sorted(row[arrival] for row in rows)[len(rows) // 2]
    parts = [
        [row for row in rows if row[arrival] <= cutoff],
        [row for row in rows if row[arrival] > cutoff],
    ]
    result = run_incrementally(
        spark, partial(job, batches=1), awkward, table, parts, tmp_path / job.__name__
    )
    assert_same_rows(result, run_sql(awkward, sql))


def test_every_streamed_line_is_accepted_quarantined_or_skipped(
    spark, awkward, tmp_path, output_dir
):
    parts = shuffle_into_parts(read_stored_rows(awkward, tables.TRACE_LINES))
    result = run_incrementally(
        spark,
        samples.stream_ingest_traces,
        awkward,
        tables.TRACE_LINES,
        parts,
        tmp_path,
    )
    assert_same_rows(result, run_sql(awkward, ingestion_sql.NUMBERED_SAMPLES))
    failures_sql = f"""SELECT source_file, line_no, status FROM ({ingestion_sql.CLASSIFIED_LINES})
        WHERE status NOT IN ('accepted', 'blank', 'header')"""
    quarantine_df = BatchStore(spark, output_dir).read(tables.QUARANTINED_LINES)
    assert_same_rows(
        collect_dicts(quarantine_df.drop("line_text")), run_sql(awkward, failures_sql)
    )


def test_spike_alerts_are_deduplicated_across_micro_batches(
    spark, awkward, tmp_path, output_dir
):
    for part in shuffle_into_parts(read_stored_rows(awkward, tables.VM_SAMPLES) * 2):
        add_part_file(tmp_path, tables.VM_SAMPLES, part)
    store = BatchStore(spark, output_dir)
    samples.update_spike_thresholds(
        read_input(spark, awkward, tables.VM_SAMPLES), store
    )
    stream_df = stream_input(spark, str(tmp_path), tables.VM_SAMPLES, files_per_batch=1)
    query = samples.start_spike_alert_stream(stream_df, store, every="10 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert store.has(2) and not store.has(3)
    appended_df = store.versions(samples.SPIKE_ALERTS, store.commits()).drop("version")
    assert_same_rows(
        collect_dicts(appended_df), run_sql(awkward, samples_sql.SPIKE_ALERTS)
    )


def test_late_samples_for_previous_month_retract_and_raise_alerts(
    spark, tmp_path, output_dir
):
    def ingest_and_get_alerts(loads):
        rows = [
            sample(vm_id, timestamp, disk_read_kbps=0.0, disk_write_kbps=load)
            for vm_id, timestamp, load in loads
        ]
        add_part_file(tmp_path, tables.VM_SAMPLES, rows)
        alerts = collect_by_key(
            samples.stream_spike_alerts(spark, str(tmp_path), output_dir), "vm_id"
        )
        return {vm_id: row.threshold_kbps for vm_id, row in alerts.items()}

    next_month_loads = [(vm_id, START + 30 * DAY, 50.0) for vm_id in "abcd"]
    initial_loads = [
        ("a", START, 10.0),
        ("c", START, 10.0),
        ("d", START, 1.0),
        *next_month_loads,
    ]
    assert ingest_and_get_alerts(initial_loads) == {"a": 10, "c": 10, "d": 1}
    assert ingest_and_get_alerts(
        [("a", START, 110.0), ("b", START, 20.0), ("c", START, 30.0)]
    ) == {"b": 20, "c": 29, "d": 1}
    assert ingest_and_get_alerts([("a", START, 10.0)] * 19) == {
        "a": 10,
        "b": 20,
        "c": 29,
        "d": 1,
    }


def test_deduplicating_late_sample_scans_only_its_date_partition(
    spark, tmp_path, output_dir
):
    initial_samples = [sample(at=START + day * DAY) for day in range(10)]
    add_part_file(tmp_path, tables.VM_SAMPLES, initial_samples)
    samples.stream_dedupe_samples(spark, str(tmp_path), output_dir)
    add_part_file(
        tmp_path, tables.VM_SAMPLES, [initial_samples[2], sample(at=START + 20 * DAY)]
    )
    with record_scans(spark) as scans:
        result = samples.stream_dedupe_samples(spark, str(tmp_path), output_dir)
    assert set(re.findall(r"period=([\d-]+)", " ".join(scans))) == {str(nth_day(2))}
    assert result.count() == 11


def test_late_reports_with_old_arrival_times_are_merged(spark, tmp_path, output_dir):
    def run_merge():
        merged_df = incremental.merge_capacity_readings(
            spark, str(tmp_path), output_dir
        )
        rows_by_key = collect_by_key(merged_df, "cluster_name", "reading_date")
        return {key: row.used_capacity_tb for key, row in rows_by_key.items()}

    initial_reports = readings("a", [10.0, 11.0])
    write_tables(tmp_path, capacity_readings=initial_reports)
    assert run_merge() == {("a", nth_day(0)): 10, ("a", nth_day(1)): 11}
    write_tables(
        tmp_path,
        capacity_readings=[
            *initial_reports,
            make_reading("a", 1, 99.0),
            make_reading("b", 0, 5.0),
        ],
    )
    assert run_merge() == {
        ("a", nth_day(0)): 10,
        ("a", nth_day(1)): 99,
        ("b", nth_day(0)): 5,
    }


def test_empty_input_folder_commits_nothing(spark, tmp_path, output_dir):
    (tmp_path / "capacity_readings.parquet").mkdir()
    assert incremental.merge_capacity_readings(
        spark, str(tmp_path), output_dir
    ).isEmpty()
    assert BatchStore(spark, output_dir).commits() == []


def test_interrupted_backlog_resumes_with_only_unprocessed_rows(
    spark, tmp_path, output_dir
):
    calls = []

    def process_batch(batch, new_df, cumulative_df):
        if len(calls) == 1:
            calls.append("stopped")
            raise ConnectionError("stopped in the second batch")
        calls.append(
            tuple(
                sorted(row.used_capacity_tb for row in collect_records(df))
                for df in (new_df, cumulative_df)
            )
        )

    def run(num_batches):
        process_backlog(
            BatchStore(spark, output_dir),
            str(tmp_path),
            tables.CAPACITY_READINGS,
            "reported_at",
            num_batches,
            process_batch,
        )

    add_part_file(
        tmp_path, tables.CAPACITY_READINGS, readings("a", [0.0, 1.0, 2.0, 3.0])
    )
    with pytest.raises(ConnectionError):
        run(2)
    add_part_file(
        tmp_path,
        tables.CAPACITY_READINGS,
        [make_reading("b", 0, 4.0), make_reading("b", 1, 5.0, reported_at=None)],
    )
    run(2)
    run(2)
    assert calls == [
        ([0, 1], [0, 1]),
        "stopped",
        ([4], [0, 1, 4]),
        ([2, 3, 5], [0, 1, 2, 3, 4, 5]),
    ]


def test_replaying_committed_micro_batch_is_idempotent(
    spark, tmp_path, output_dir, monkeypatch
):
    def commit_then_fail(*args, original_write=files.write_text):
        original_write(*args)
        raise ConnectionError("stopped after the commit")

    add_part_file(tmp_path, tables.VM_SAMPLES, [sample(), sample()])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after the commit"
    ):
        patch.setattr(files, "write_text", commit_then_fail)
        samples.stream_vm_daily_load(spark, str(tmp_path), output_dir)
    add_part_file(tmp_path, tables.VM_SAMPLES, [sample()])
    [row] = collect_records(
        samples.stream_vm_daily_load(spark, str(tmp_path), output_dir)
    )
    assert row.sample_count == 3


def test_streaming_forecast_refresh_matches_batch_forecast(spark, awkward, tmp_path):
    reports = read_stored_rows(awkward, tables.CAPACITY_READINGS)
    parts = shuffle_into_parts(reports)
    result = run_incrementally(
        spark,
        reading_streams.stream_forecast_refresh,
        awkward,
        tables.CAPACITY_READINGS,
        parts,
        tmp_path,
    )
    forecast = collect_by_key(
        forecasting.forecast_capacity(spark, awkward), "cluster_name", "forecast_date"
    )
    expected = [
        {
            "cluster_name": name,
            "value_count": len(history),
            "last_date": (last_date := history[-1]["reading_date"]),
            "current_used_tb": history[-1]["used_capacity_tb"],
            "selected_model": forecast[name, last_date + DAY].selected_model,
            **{
                f"forecast_{horizon}d_tb": forecast[
                    name, last_date + horizon * DAY
                ].forecast_used_tb
                for horizon in HORIZONS
            },
        }
        for name, history in brute_force.build_histories(reports).items()
    ]
    assert_same_rows(result, expected)


def test_restated_reading_retracts_alert_without_rewriting_other_clusters(
    spark, tmp_path, output_dir
):
    def ingest_and_get_alerts(reports):
        add_part_file(tmp_path, tables.CAPACITY_READINGS, reports)
        alerts = collect_records(
            reading_streams.stream_threshold_alerts(spark, str(tmp_path), output_dir)
        )
        return sorted(
            (row.cluster_name, row.threshold_pct, row.opened_date, row.cleared_date)
            for row in alerts
        )

    stale_report = make_reading("b", 0, 10.0)
    initial_reports = readings("a", [70.0, 81.0, 70.0]) + readings("b", [82.0])
    assert ingest_and_get_alerts(initial_reports) == [
        ("a", 80, nth_day(1), nth_day(2)),
        ("b", 80, nth_day(0), None),
    ]
    assert ingest_and_get_alerts([make_reading("a", 1, None), stale_report]) == [
        ("b", 80, nth_day(0), None)
    ]
    rewritten = get_last_commit_rows(
        BatchStore(spark, output_dir), reading_streams.THRESHOLD_ALERTS
    )
    assert {row.cluster_name for row in rewritten} == {"a"}


@pytest.mark.parametrize("limit", [1, 1000])
def test_late_sample_rewrites_its_day_and_days_with_changed_spike_counts(
    spark, output_dir, limit
):
    store = BatchStore(spark, output_dir)
    policy = Policy(max_group_rows=limit, max_group_values=limit)
    initial_samples = [
        sample(vm_id, START + day * DAY, disk_write_kbps=float(day))
        for vm_id in "ab"
        for day in range(3)
    ]
    late_samples = [sample("a", START, disk_write_kbps=50.0)]
    for new_and_cumulative in (
        (initial_samples, initial_samples),
        (late_samples, initial_samples + late_samples),
    ):
        with store.batch() as batch:
            dfs = (
                make_df(spark, tables.VM_SAMPLES, rows) for rows in new_and_cumulative
            )
            incremental.refresh_vm_days(
                batch, *(df.selectExpr("*", "0L AS changed_at") for df in dfs), policy
            )
    rewritten = get_last_commit_rows(store, incremental.CURRENT_VM_DAYS)
    spike_counts = {
        (row.vm_id, row.date): row.high_disk_spike_count for row in rewritten
    }
    assert spike_counts == {("a", nth_day(0)): 1, ("a", nth_day(2)): 0}
    assert store.read(incremental.CURRENT_VM_DAYS).count() == 6


def test_load_parses_only_new_files_and_reports_failure_rate(
    spark, tmp_path, output_dir, caplog
):
    store = BatchStore(spark, output_dir)

    def load(traces, policy=Policy()):
        return incremental.load_new_files(
            store, open_delivery(spark, write_files(tmp_path / "raw", traces)), policy
        )

    assert load({"a.csv": [make_trace_line()] * 2, "empty.csv": []}) == [0]
    # The malformed lines are synthetic. Those in the already loaded file must be ignored.
    with pytest.raises(QualityError, match="25.00%"):
        load(
            {"a.csv": ["junk"], "b.csv": [make_trace_line()] * 3 + ["junk"]},
            Policy(strict=True),
        )
    assert load({}) == [0.25]
    assert caplog.record_tuples[-1][1] == logging.WARNING
    assert load({}) == []
    assert store.read(tables.VM_METRICS_CLEANED).count() == 5
    assert collect_by_key(
        store.read(incremental.FILE_LEDGER), "source_file"
    ).keys() == {"a.csv", "b.csv", "empty.csv"}
