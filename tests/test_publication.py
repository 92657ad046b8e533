"""Tests that tables are published atomically by rename, regardless of where a run is interrupted."""

from pathlib import Path

import pytest

from brimwatch import tables
from brimwatch.errors import QualityError
from brimwatch.plans import full_run, incremental, ingestion, ingestion_sql, workload
from brimwatch.policy import Policy
from brimwatch.session import get_shared_folder
from brimwatch.sources import batches, files
from brimwatch.sources.folders import OutputFolder
from brimwatch.sources.publication import Publication
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    make_delivery,
    collect_dicts,
    make_df,
    make_trace_line,
    recorded_steps,
    collect_records,
    run_sql,
    sample,
    read_stored_rows,
)

TABLE_PAIR = (
    tables.Table("first", "version bigint"),
    tables.Table("second", "version bigint"),
)
TRACE_PATH = "Rnd/2013-8/1.csv"


def publish(output, version):
    output.write_all(
        dict.fromkeys(TABLE_PAIR, make_df(output.spark, TABLE_PAIR[0], [(version,)]))
    )


def versions(output):
    return [
        row.version
        for table in TABLE_PAIR
        for row in collect_records(output.read(table))
    ]


def list_parquet_files(*folders):
    return {
        path
        for folder in folders
        for path in Path(folder.removeprefix("file:")).rglob("part-*.parquet")
    }


@pytest.mark.parametrize("moves", range(6))
def test_interrupted_publish_is_atomic_and_next_writer_recovers(
    spark, output_dir, monkeypatch, moves
):
    output = OutputFolder(spark, output_dir)
    completed_moves = []

    def move_or_fail(*args, original_move=files.move):
        if len(completed_moves) == moves:
            raise ConnectionError("stopped between two renames")
        completed_moves.append(original_move(*args))

    publish(output, 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", move_or_fail)
        publish(output, 2)
    assert versions(output) == ([2, 2] if moves else [1, 1])

    publish(output, 3)
    assert [read_stored_rows(output_dir, table) for table in TABLE_PAIR] == [
        [{"version": 3}]
    ] * 2
    archived_versions = [
        versions(OutputFolder(spark, str(folder)))
        for folder in Path(output_dir, "_replaced").iterdir()
    ]
    assert sorted(archived_versions) == ([[1, 1], [2, 2]] if moves else [[1, 1]])
    assert not list(Path(output_dir, "_publishing").iterdir())


def test_initial_publish_recovers_from_interruption(spark, output_dir, monkeypatch):
    output = OutputFolder(spark, f"{output_dir}/")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Publication, "move_into_place", lambda _: 1 / 0)
        publish(output, 1)
    assert versions(output) == [1, 1]
    output.write(TABLE_PAIR[0], make_df(spark, TABLE_PAIR[0], [(2,)]))
    assert [read_stored_rows(output_dir, table) for table in TABLE_PAIR] == [
        [{"version": 2}],
        [{"version": 1}],
    ]


def test_strict_mode_failure_leaves_no_output(spark, data, output_dir):
    input_dir = data(vm_samples=[sample(disk_read_kbps=-1.0), sample()])
    with pytest.raises(QualityError, match="negative_disk_rate.*some_spike"):
        workload.build_vm_daily_metrics(
            spark, input_dir, output_dir, Policy(strict=True)
        )
    assert not list(Path(output_dir).parent.iterdir())


def test_ingestion_writes_samples_once_and_leaves_no_temporary_copies(
    spark, data, output_dir
):
    input_dir = data(
        **make_delivery(
            {
                TRACE_PATH: [
                    make_trace_line(),
                    make_trace_line(read="?"),
                    "",
                    *[make_trace_line(1378000000)] * 30,
                    "junk",
                ]
            }
        )
    )
    ingestion.profile_raw_traces(spark, input_dir, output_dir)
    files_before = list_parquet_files(get_shared_folder(spark))
    with recorded_steps(spark, "Execute InsertIntoHadoopFsRelationCommand") as writes:
        ingestion.ingest_traces(spark, input_dir, output_dir)
    assert sum(", Parquet, " in write for write in writes) == 1
    published_files = list_parquet_files(f"{output_dir}/vm_metrics_cleaned.parquet")
    assert (
        list_parquet_files(get_shared_folder(spark), output_dir) - files_before
        == published_files
    )
    stored_rows = read_stored_rows(output_dir, tables.VM_METRICS_CLEANED)
    assert_same_rows(stored_rows, run_sql(input_dir, ingestion_sql.INGESTED_SAMPLES))
    assert spark.catalog.listTables() == []


def test_failed_quality_gate_preserves_previously_published_samples(
    spark, data, output_dir
):
    valid_dir, invalid_dir = (
        data(**make_delivery({TRACE_PATH: lines}))
        for lines in ([make_trace_line(write=1)], [make_trace_line(write=2), "junk"])
    )
    ingestion.profile_raw_traces(spark, valid_dir, output_dir)
    ingestion.ingest_traces(spark, valid_dir, output_dir)
    files_before = list_parquet_files(get_shared_folder(spark), output_dir)
    preview = read_csv_lines(output_dir, "vm_metrics_sample")
    with pytest.raises(QualityError, match="failure_rate"):
        ingestion.ingest_traces(spark, invalid_dir, output_dir, Policy(strict=True))
    assert list_parquet_files(get_shared_folder(spark), output_dir) == files_before

    assert [
        row.disk_write_kbps
        for row in collect_records(
            ingestion.ingest_traces(spark, invalid_dir, output_dir)
        )
    ] == [2]
    assert [
        row["disk_write_kbps"]
        for row in read_stored_rows(output_dir, tables.VM_METRICS_CLEANED)
    ] == [1]
    assert read_csv_lines(output_dir, "vm_metrics_sample") == preview


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["fleet", "awkward", "empty"])
def test_single_pass_ingestion_produces_error_summary_and_preview(spark, folders, name):
    run = full_run.create_run_from_tables(
        spark, folders[name], policy=Policy(sample_bucket_bytes=300_000)
    )
    run.execute(stop_after="ingest")
    summary_df = run.output.read(tables.INGESTION_ERROR_SUMMARY)
    assert_same_rows(
        collect_dicts(summary_df), run_sql(folders[name], ingestion_sql.ERROR_SUMMARY)
    )
    preview_df = run.output.read(tables.VM_METRICS_SAMPLE)
    assert_same_rows(
        collect_dicts(preview_df), run_sql(folders[name], ingestion_sql.SAMPLE_PREVIEW)
    )


def test_incremental_ingestion_cleans_up_staging_tables(spark, data, output_dir):
    files_before = list_parquet_files(get_shared_folder(spark))
    incremental.ingest_new_files(
        spark, data(**make_delivery({TRACE_PATH: [make_trace_line()]})), output_dir
    )
    assert list_parquet_files(get_shared_folder(spark)) == files_before


def test_new_samples_are_written_once_and_moved_into_batch_directories(
    spark, data, output_dir
):
    input_dir = data(
        **make_delivery(
            {
                "a.csv": [make_trace_line(), "", make_trace_line(read="?")],
                "b.csv": [make_trace_line(), "junk"],
                "c.csv": [make_trace_line()],
            }
        )
    )
    with recorded_steps(spark, "Execute InsertIntoHadoopFsRelationCommand") as writes:
        incremental.ingest_new_files(spark, input_dir, output_dir)
    assert sum(incremental.FILE_LEDGER.name not in write for write in writes) == 1
    store = batches.BatchStore(spark, output_dir)
    assert store.batch_count() == 3
    assert_same_rows(
        collect_dicts(store.read(tables.VM_METRICS_CLEANED)),
        run_sql(input_dir, ingestion_sql.INGESTED_SAMPLES),
    )
    assert files.names_in(spark, output_dir) == [
        "commits",
        "file_ledger",
        "vm_metrics_cleaned",
    ]


def test_batch_failing_quality_gate_leaves_only_earlier_batches(
    spark, data, output_dir, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 3)
    input_dir = data(
        **make_delivery(
            {
                "a.csv": [make_trace_line(write=1)],
                "b.csv": ["junk"],
                "c.csv": [make_trace_line(write=3)],
            }
        )
    )
    store = batches.BatchStore(spark, output_dir)
    with pytest.raises(QualityError, match="100.00%"):
        incremental.ingest_new_files(spark, input_dir, output_dir, Policy(strict=True))
    [commit] = store.commits()
    committed_dirs = [
        store.folder(table, commit)
        for table in (tables.VM_METRICS_CLEANED, incremental.FILE_LEDGER)
    ]
    assert list_parquet_files(output_dir) == list_parquet_files(*committed_dirs)

    # The second batch has no samples, and the first two batches are compacted into the third.
    ledger_df = incremental.ingest_new_files(spark, input_dir, output_dir)
    assert {row.source_file: row.failed_rows for row in collect_records(ledger_df)} == {
        "a.csv": 0,
        "b.csv": 1,
        "c.csv": 0,
    }
    assert [commit.position for commit in store.commits()] == [3]
    assert sorted(
        row.disk_write_kbps
        for row in collect_records(store.read(tables.VM_METRICS_CLEANED))
    ) == [1, 3]
