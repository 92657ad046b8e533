"""Tests for reading raw trace folders. The unusual file names and invalid bytes are synthetic."""

import os
import random
from collections import Counter
from datetime import datetime

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from brimwatch.plans import ingestion
from brimwatch.sources import trace_folder
from brimwatch.sources.deliveries import open_delivery, read_trace_folder
from brimwatch.sources.paging import PAGE_ENTRIES
from tests.stores import FakeS3FileSystem, logged_numbers
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_by_key,
    make_delivery,
    collect_dicts,
    make_trace_line,
    to_numbered_lines,
    collect_records,
    write_files,
)


def collect_line_tuples(lines_df):
    return sorted(
        (row.source_file, row.line_no, row.line_text)
        for row in collect_records(lines_df)
    )


def test_reads_all_traces_and_preserves_file_names(spark, tmp_path):
    traces = {
        "top.csv": ["a", "", "a"],
        "Rnd/2013-8/a+b%20c [1] {x}*?.csv": [" padded\t"],
        "Rnd/2013-8/deep/deeper/12:30 größe.csv": ["容量"],
        "_staging/.hidden/_1.csv": [""],
        "folder.csv/inner.csv": ["b"],
    }
    other_files = {
        "Rnd/empty.csv": [],
        "Rnd/1.CSV": ["x"],
        "Rnd/1.csv.bak": ["x"],
        "notes.txt": [],
    }
    root = write_files(tmp_path / "raw 100%+", traces | other_files)
    (tmp_path / "raw 100%+" / "nothing here").mkdir()
    assert collect_line_tuples(read_trace_folder(spark, f"{root}/")) == sorted(
        [*to_numbered_lines(traces), ("Rnd/empty.csv", 0, None)]
    )


def test_handles_mixed_line_endings_and_replaces_invalid_bytes(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": b"one\r\n\r\nt\xffo\nold\r\rlast"})
    expected = to_numbered_lines(
        {"a.csv": ["one", "", f"t{chr(0xFFFD)}o", "old", "", "last"]}
    )
    assert collect_line_tuples(read_trace_folder(spark, f"file://{root}")) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [1, 7, 64, 100_000])
def test_line_numbers_are_independent_of_block_size(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    traces = {
        f"{name}.csv": ["é容" * rng.choice([0, 0, 1, 3, 40]) for _ in range(30)]
        + ["end"]
        for name in "abcd"
    }
    traces["long.csv"] = ["x" * 3 * block_bytes, "", "y" * block_bytes]
    line_ending_variants = {
        "b.csv": "\r\n".join([*traces["b.csv"], ""]).encode(),
        "c.csv": "\n".join(traces["c.csv"]).encode(),
    }
    line_ending_variants["d.csv"] = "\r".join([*traces["d.csv"], ""]).encode()
    root = write_files(tmp_path / str(block_bytes), traces | line_ending_variants)
    lines_df = trace_folder.read_lines(
        trace_folder.list_folder(spark, root), root, block_bytes
    )
    assert collect_line_tuples(lines_df) == sorted(to_numbered_lines(traces))


@pytest.mark.parametrize("is_mounted", [True, False], ids=["mounted", "remote"])
def test_large_folder_listing_is_balanced_across_partitions(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        fake_remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            trace_folder, "file_system", lambda *_: (fake_remote_fs, "raw")
        )
    traces = {f"Rnd/2013-8/{i}.csv": b"x" * i for i in range(2 * PAGE_ENTRIES + 1)}
    listing_df = trace_folder.list_folder(spark, write_files(tmp_path / "raw", traces))
    files_by_path = collect_by_key(
        listing_df.withColumn("task", F.spark_partition_id()), "source_file"
    )
    assert {
        path: b"x" * row.size_bytes for path, row in files_by_path.items()
    } == traces
    avg_files_per_partition = len(traces) / spark.sparkContext.defaultParallelism
    assert (
        max(Counter(row.task for row in files_by_path.values()).values())
        < 2 * avg_files_per_partition
    )


def test_bucket_listing_buffers_at_most_one_page(spark, tmp_path, monkeypatch):
    traces = {
        f"Rnd/2013-8/{i}.csv": b"x" * (i % 9) for i in range(3 * PAGE_ENTRIES + 5)
    }
    root = write_files(tmp_path / "bucket", traces := traces | {"top.csv": b"top"})
    os.utime(tmp_path / "bucket" / "top.csv", (0, 1376314846))
    store = FakeS3FileSystem(tmp_path, tmp_path / "held")
    monkeypatch.setattr(trace_folder, "file_system", lambda *_: (store, "bucket"))
    files_by_path = collect_by_key(trace_folder.list_folder(spark, root), "source_file")
    assert {path: row.size_bytes for path, row in files_by_path.items()} == {
        path: len(content) for path, content in traces.items()
    }
    assert files_by_path["top.csv"].delivered_at == datetime(2013, 8, 12, 13, 40, 46)
    page_sizes = logged_numbers(tmp_path / "held")
    assert len(page_sizes) == 2 + 4 and max(page_sizes) == PAGE_ENTRIES


def test_large_bucket_listing_is_split_into_key_ranges(spark, tmp_path, monkeypatch):
    paths = [f"Rnd/{i}.csv" for i in range(2 * PAGE_ENTRIES)] + [
        "Rnd/5/inner.csv",
        "Rnd/6",
        "Rnd/容量.csv",
    ]
    root = write_files(tmp_path / "bucket", dict.fromkeys(paths, b""))
    store = FakeS3FileSystem(tmp_path, tmp_path / "held")
    monkeypatch.setattr(trace_folder, "file_system", lambda *_: (store, "bucket"))
    listing_df = trace_folder.list_folder(spark, root, pages_per_range=1)
    assert listing_df.columns == ["source_file", "size_bytes", "delivered_at"]
    assert sorted(row.source_file for row in collect_records(listing_df)) == sorted(
        paths
    )
    page_sizes = logged_numbers(tmp_path / "held")
    assert len(page_sizes) > 2 + 3 and max(page_sizes) == PAGE_ENTRIES


def test_delivery_ignores_data_added_after_opening(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": ["first"]})
    os.utime(tmp_path / "a.csv", (0, 1376314846))
    delivery = open_delivery(spark, root)
    write_files(tmp_path, {"a.csv": ["first", "appended later"], "b.csv": ["new"]})
    assert collect_line_tuples(delivery.lines()) == [("a.csv", 1, "first")]
    assert collect_by_key(delivery.files, "source_file")[
        "a.csv"
    ].delivered_at == datetime(2013, 8, 12, 13, 40, 46)


def test_empty_folder_returns_no_lines_and_missing_folder_raises(spark, tmp_path):
    assert read_trace_folder(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_trace_folder(spark, str(tmp_path / "absent"))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job",
    [
        ingestion.trace_file_counts,
        ingestion.profile_every_trace,
        ingestion.ingest_summary,
    ],
)
def test_raw_folder_and_table_inputs_produce_same_result(spark, data, tmp_path, job):
    traces = {
        "Rnd/2013-8/1.csv": [HEADER, make_trace_line(), "", "junk"],
        "Rnd/2013-8/empty.csv": [],
        "notes.txt": [make_trace_line()],
    }
    raw_dir = write_files(tmp_path / job.__name__, traces)
    assert_same_rows(
        collect_dicts(job(spark, raw_dir)),
        collect_dicts(job(spark, data(**make_delivery(traces)))),
    )
