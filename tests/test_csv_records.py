"""Tests for multiline CSV parsing on synthetic edge cases, using Python's csv reader as the reference."""

import codecs
import csv
import gzip
import io
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.plans.incremental import merge_capacity_readings
from brimwatch.sources import blocks
from brimwatch.sources.csv_records import (
    inspect_block,
    find_record_starts,
    read_csv_in_splits,
)
from brimwatch.sources.folders import CSV_OPTIONS, FILE_COLUMNS, read_csv
from tests.stores import MeteredFileSystem, logged_numbers
from tests.support import write_files

NOTES = tables.Table("notes", "name string, remarks string")
HEADER = ["skipped", "remarks", "name"]
TEXT_STRATEGY = st.text('a,""\n\n\r', max_size=40)


def parse(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@settings(max_examples=1_000, deadline=None)
@given(TEXT_STRATEGY)
def test_record_starts_split_text_into_single_records(text):
    starts = [start - 1 for start in find_record_starts(f"\n{text}".encode(), False)[0]]
    segments = [text[start:stop] for start, stop in zip(starts, [*starts[1:], None])]
    assert list(map(parse, segments)) == [[record] for record in parse(text)]


@settings(max_examples=500, deadline=None)
@given(TEXT_STRATEGY, st.integers(1, 6), st.sampled_from([b"", codecs.BOM_UTF8]))
def test_per_block_record_starts_match_full_scan(text, block_bytes, bom):
    content, is_quoted = bom + text.encode(), False
    starts = find_record_starts(f"\n{text}".encode(), False)[0] - 1 + len(bom)
    for start in range(0, len(content), block_bytes):
        stop = min(start + block_bytes, len(content))
        block_info = inspect_block(pa.BufferReader(content), start, stop)
        assert block_info["first_record"][is_quoted] == next(
            (offset for offset in starts if start <= offset < stop), None
        )
        is_quoted = block_info["ends_quoted"][is_quoted]


def make_edge_case_csv(seed, line_end):
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = [
        "plain",
        "",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        '\n"a","b","c"\n',
        " 容量 ",
        "\\",
        "long\n" * 60,
    ]
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(HEADER)
    for index in range(300):
        writer.writerow(
            ["".join(rng.choices(fragments, k=rng.randrange(3))) for _ in HEADER[1:]]
            + [index]
        )
        buffer.write(
            rng.choice(
                ["", "", line_end, f'x,5" disk,stray{line_end}', f"short,row{line_end}"]
            )
        )
    return buffer.getvalue().removesuffix(line_end)


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [17, 500, 1 << 20])
def test_split_read_returns_same_rows_for_any_block_size(spark, tmp_path, block_bytes):
    texts = [
        make_edge_case_csv(1, "\n"),
        make_edge_case_csv(2, "\r\n"),
        ",".join(HEADER),
        "",
    ]
    parts = {f"100% {index}.csv": text.encode() for index, text in enumerate(texts)}
    parts["100% 1.csv"] = texts[1].encode("utf-8-sig")
    path = write_files(
        tmp_path / f"by {block_bytes}" / "notes.csv", parts | {"_SUCCESS": b""}
    )
    rows = read_csv_in_splits(
        spark, path, HEADER, NOTES.columns, CSV_OPTIONS, block_bytes
    ).collect()
    expected = [[*record, ""] for text in texts for record in parse(text)[1:]]
    assert Counter(map(tuple, rows)) == Counter(
        (record[2] or None, record[1] or None) for record in expected
    )


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    path = write_files(
        tmp_path,
        {"a.csv": ["name,remarks", 'a,"two\nlines"'], "b.csv": ["remarks,name", "x,b"]},
    )
    with pytest.raises(Exception, match="another header"):
        read_csv(spark, path, NOTES).collect()


def test_reads_compressed_file_without_splitting(spark, tmp_path):
    path = write_files(
        tmp_path, {"a.csv.gz": gzip.compress(b'name,remarks\na,"two\nlines"\n')}
    )
    assert list(map(tuple, read_csv(spark, path, NOTES).collect())) == [
        ("a", "two\nlines")
    ]


def test_incremental_load_handles_multiline_records(spark, tmp_path):
    lines = [
        ",".join(tables.CAPACITY_READINGS.columns),
        '1,"two\nlines",2013-08-12,1,2,0,2013-08-13 00:00:00',
    ]
    merged_df = merge_capacity_readings(
        spark, write_files(tmp_path, {"capacity_readings.csv": lines})
    )
    assert [row.cluster_name for row in merged_df.collect()] == ["two\nlines"]


def test_read_with_file_metadata_supports_splits_and_file_pruning(
    spark, tmp_path, monkeypatch
):
    texts = {
        "old.csv": make_edge_case_csv(1, "\n"),
        "100% new.csv": make_edge_case_csv(2, "\r\n"),
    }
    path = write_files(
        tmp_path / "notes.csv", {name: text.encode() for name, text in texts.items()}
    )
    os.utime(f"{path}/old.csv", (0, 1))
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
    rows = (
        read_csv(spark, path, NOTES, with_files=True)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(*FILE_COLUMNS)
        .orderBy("changed_at")
        .collect()
    )
    expected = {
        tuple(file): len(parse(text)) - 1 for file, text in zip(files, texts.values())
    }
    assert Counter((row.input_file, row.changed_at) for row in rows) == expected
    assert len({row.task for row in rows if row.changed_at == 1_000}) > 1

    metered_fs = MeteredFileSystem(tmp_path / "reads")
    monkeypatch.setattr(blocks, "file_system", lambda *_: (metered_fs, str(tmp_path)))
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 20)
    new_rows = (
        read_csv(spark, path, NOTES, with_files=True)
        .filter("changed_at > 1000")
        .collect()
    )
    assert len(new_rows) == expected[tuple(files[1])]
    assert sum(logged_numbers(tmp_path / "reads")) == pytest.approx(
        2 * len(texts["100% new.csv"].encode()), abs=8
    )


@pytest.mark.parametrize("ending", ["csv", "csv.gz"])
def test_incremental_load_merges_new_csv_without_rereading_old_file(
    spark, tmp_path, monkeypatch, ending
):
    def write_and_merge(name, *reports):
        text = "\n".join(
            [",".join(tables.CAPACITY_READINGS.columns), *reports]
        ).encode()
        content = gzip.compress(text) if ending.endswith("gz") else text
        folder = write_files(
            tmp_path, {f"capacity_readings.csv/{name}.{ending}": content}
        )
        merged_df = merge_capacity_readings(spark, folder, f"{folder}/store", batches=1)
        return {row.cluster_name: row.used_capacity_tb for row in merged_df.collect()}

    format_report = '{0},"{1}",2013-08-12,{0},9,0,2013-08-13 00:00:00'.format
    assert write_and_merge(
        "first", *[format_report(1, "a\nb")] * 1_000, format_report(2, "c")
    ) == {"a\nb": 1, "c": 2}
    metered_fs = MeteredFileSystem(tmp_path / "reads")
    monkeypatch.setattr(blocks, "file_system", lambda *_: (metered_fs, str(tmp_path)))
    assert write_and_merge("second", format_report(3, "a\nb")) == {"a\nb": 3, "c": 2}
    assert max(logged_numbers(tmp_path / "reads"), default=0) < 1_000
