"""Tests for profiling and parsing trace lines. All malformed lines are synthetic."""

import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from brimwatch import tables
from brimwatch.errors import MissingTableError, QualityError
from brimwatch.plans import ingestion, ingestion_sql
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import Policy
from brimwatch.sources.folders import OutputFolder
from brimwatch.streaming import samples
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_by_key,
    read_csv_lines,
    make_delivery,
    collect_dicts,
    make_trace_line,
    collect_records,
    run_sql,
    violations,
)

TRACE_PATH = "fastStorage/2013-8/1.csv"
STRICT_POLICY = Policy(strict=True)


def test_seconds_and_quoted_milliseconds_parse_to_same_sample(spark, data):
    files = {
        TRACE_PATH: [HEADER, make_trace_line(1376314846)],
        "Rnd/2013-10/vm.alpha.csv": [f'"{make_trace_line(1376314846000)}"'],
    }
    actual = collect_by_key(
        ingestion.ingest_traces(spark, data(**make_delivery(files))), "vm_id"
    )
    source_metadata = {
        (vm_id, row.trace_type, row.source_month_folder, row.timestamp_unit_detected)
        for vm_id, row in actual.items()
    }
    assert source_metadata == {
        ("fastStorage_2013-8_1", "fastStorage", "2013-8", "seconds"),
        ("Rnd_2013-10_vm_alpha", "Rnd", "2013-10", "milliseconds"),
    }
    for row in actual.values():
        assert (row.datetime, row.month, row.hour) == (
            datetime(2013, 8, 12, 13, 40, 46),
            date(2013, 8, 1),
            13,
        )
        assert (row.memory_capacity_kb, row.disk_write_kbps, row.network_tx_kbps) == (
            8388608,
            7,
            1.5,
        )


def test_lines_get_first_matching_status_and_failures_are_quarantined(
    spark, data, output_dir
):
    cases = [
        (HEADER, "header", 0),
        ("", "blank", 0),
        ('""', "blank", 0),
        (HEADER, "nonnumeric_timestamp", 0),
        (make_trace_line(separator=","), "one_column", 0),
        (make_trace_line() + ";", "wrong_width", 0),
        (make_trace_line("1e9"), "accepted", 0),
        (make_trace_line("2e9"), "accepted", 0),
        (make_trace_line(2_000_000_001), "unknown_timestamp_unit", 0),
        (make_trace_line("nan"), "unknown_timestamp_unit", 0),
        (make_trace_line("1e12"), "accepted", 0),
        (make_trace_line("1e18"), "timestamp_conversion_error", 0),
        (make_trace_line("Infinity"), "timestamp_conversion_error", 0),
        (make_trace_line(read="1d", write=""), "accepted", 2),
        (make_trace_line(read=".5", write="1e999"), "accepted", 1),
    ]
    folder = data(**make_delivery({TRACE_PATH: [line for line, _, _ in cases]}))
    actual = collect_records(
        ingestion.classify_trace_lines(spark, folder, output_dir).orderBy("line_no")
    )
    assert [(row.status, row.coerced_cells) for row in actual] == [
        case[1:] for case in cases
    ]
    quarantined_rows = collect_records(
        OutputFolder(spark, output_dir)
        .read(tables.QUARANTINED_LINES)
        .orderBy("line_no")
    )
    expected_failures = [
        case[:2] for case in cases if case[1] not in ("header", "blank", "accepted")
    ]
    assert [
        (row.line_text, row.status) for row in quarantined_rows
    ] == expected_failures


@pytest.mark.parametrize(
    ("good", "bad", "rate", "passed"),
    [(19, 1, 0.05, True), (18, 1, 1 / 19, False), (0, 0, 1, False)],
)
def test_parse_failure_rate_of_at_most_five_percent_passes(
    spark, data, good, bad, rate, passed
):
    folder = data(
        **make_delivery(
            {TRACE_PATH: [HEADER, "", *[make_trace_line()] * good, *["junk"] * bad]}
        )
    )
    [summary] = collect_records(ingestion.ingest_summary(spark, folder))
    assert (summary.data_rows_seen, summary.failed_parse_rate, summary.passed) == (
        good + bad,
        rate,
        passed,
    )


def test_ingestion_requires_stored_profile(spark, data, output_dir):
    with pytest.raises(MissingTableError, match="raw_data_profile"):
        ingestion.ingest_traces(
            spark, data(**make_delivery({TRACE_PATH: [make_trace_line()]})), output_dir
        )


def test_successful_ingestion_overwrites_samples_and_preview(spark, data, output_dir):
    def make_trace(*write_rates):
        return ["", *(make_trace_line(write=rate) for rate in write_rates)]

    initial_folder = data(**make_delivery({TRACE_PATH: make_trace(99)}))
    files = {
        "Rnd/2013-8/2.csv": make_trace(3, 4, 5),
        "Rnd/2013-8/10.csv": make_trace(1, 2),
        "Rnd/2013-8/0.csv": [],
        TRACE_PATH: make_trace(6),
    }
    ingestion.profile_raw_traces(spark, initial_folder, output_dir)
    ingestion.ingest_traces(spark, initial_folder, output_dir)
    result_df = ingestion.ingest_traces(
        spark, data(**make_delivery(files)), output_dir, Policy(preview_rows=4)
    )
    output = OutputFolder(spark, output_dir)
    assert_same_rows(
        collect_dicts(output.read(tables.VM_METRICS_CLEANED)), collect_dicts(result_df)
    )
    assert sorted(row.disk_write_kbps for row in collect_records(result_df)) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    header, preview = read_csv_lines(output_dir, "vm_metrics_sample")
    assert header.split(",") == tables.VM_METRICS_SAMPLE.columns
    assert [line.split(",")[-3] for line in preview] == ["1.0", "2.0", "3.0", "4.0"]


def test_failed_ingestion_reports_all_failures_and_writes_only_error_summary(
    spark, data, output_dir
):
    folder = data(**make_delivery({"inbox/1.csv": [make_trace_line(), "junk"]}))
    ingestion.profile_raw_traces(spark, folder, output_dir)
    assert ingestion.ingest_traces(spark, folder, output_dir).count() == 1
    with pytest.raises(QualityError) as exc_info:
        ingestion.ingest_traces(spark, folder, output_dir, STRICT_POLICY)
    assert len(exc_info.value.failures) == 2
    run = PipelineRun(spark, output_dir)
    assert violations(run.check_report().filter("stage = 'ingest'")) == {
        "known_type_and_folder": 1,
        "failure_rate": 1,
    }
    assert not run.output.has(tables.VM_METRICS_CLEANED) and not run.output.has(
        tables.VM_METRICS_SAMPLE
    )
    [summary] = collect_records(run.output.read(tables.INGESTION_ERROR_SUMMARY))
    assert (summary.accepted_rows, summary.failed_rows, summary.one_column_rows) == (
        1,
        1,
        1,
    )


def test_failed_profile_is_written_with_reasons_and_excerpts(spark, data, output_dir):
    files = {
        "Rnd/2013-8/a.csv": ["", HEADER, make_trace_line()],
        "Rnd/2013-9/b.csv": [make_trace_line(1_100_000_000), "cut;off"],
        TRACE_PATH: [],
    }
    with pytest.raises(QualityError, match="line_width.*sample_year"):
        ingestion.profile_raw_traces(
            spark, data(**make_delivery(files)), output_dir, STRICT_POLICY
        )
    output = OutputFolder(spark, output_dir)
    valid_file, invalid_file = collect_records(
        output.read(tables.RAW_DATA_PROFILE).orderBy("source_file")
    )
    assert (valid_file.failure_reasons, invalid_file.failure_reasons) == (
        None,
        "line_width, sample_year",
    )
    assert (valid_file.passed, valid_file.total_trace_files) == (False, 3)
    assert valid_file.sample_datetime == datetime(2013, 8, 12, 13, 40, 46)
    assert json.loads(valid_file.header_fields_json) == HEADER.split(";\t")
    assert json.loads(valid_file.opening_lines_json) == [HEADER, make_trace_line()]
    counts = {
        row.label: row.file_count
        for row in collect_records(output.read(tables.RAW_FILE_COUNTS))
    }
    assert counts == {"all": 3, "Rnd": 2, "fastStorage": 1, "2013-8": 2, "2013-9": 1}


def test_profile_fails_for_delivery_without_traces(spark, data, output_dir):
    assert (
        ingestion.profile_raw_traces(
            spark, data(**make_delivery({"a.CSV": [make_trace_line()]})), output_dir
        ).count()
        == 0
    )
    assert violations(PipelineRun(spark, output_dir).check_report()) == {
        "traces_found": 1
    }


def test_preview_skips_any_number_of_files_without_samples(spark, data):
    files = {f"Rnd/2013-8/{index:03d}.csv": ["junk"] for index in range(128)}
    folder = data(
        **make_delivery(
            {
                **files,
                "Rnd/2013-8/003.csv": [make_trace_line(write=1)],
                TRACE_PATH: [make_trace_line(write=2), make_trace_line(write=3)],
            }
        )
    )
    actual = collect_by_key(
        ingestion.sample_preview(spark, folder, policy=Policy(preview_rows=2)),
        "position",
    )
    assert {position: row.disk_write_kbps for position, row in actual.items()} == {
        1: 1,
        2: 2,
    }


def test_parsing_fuzzed_lines_matches_reference_sql(spark, data):
    rng = random.Random(12)
    fuzz_tokens = ["", *'0019.;;eE+- \t",d', chr(0xA0), "E7", "9" * 310]

    def corrupt_line(line):
        for _ in range(rng.randrange(3)):
            position = rng.choice(
                [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
            )
            line = (
                line[:position]
                + rng.choice(fuzz_tokens)
                + line[position + rng.randrange(2) :]
            )
        return line

    valid_lines = [
        make_trace_line(),
        make_trace_line(separator=";"),
        f'"{make_trace_line(1376314846000, separator="; ")}"',
    ]
    folder = data(
        **make_delivery(
            {TRACE_PATH: [corrupt_line(rng.choice(valid_lines)) for _ in range(20_000)]}
        )
    )
    for job, sql in (
        (ingestion.classify_trace_lines, ingestion_sql.CLASSIFIED_LINES),
        (samples.stream_ingest_traces, ingestion_sql.NUMBERED_SAMPLES),
    ):
        assert_same_rows(collect_dicts(job(spark, folder)), run_sql(folder, sql))


def test_samples_are_partitioned_by_configured_columns(spark, data, output_dir):
    folder = data(
        **make_delivery(
            {
                TRACE_PATH: [make_trace_line(), make_trace_line(1378000000)],
                "Rnd/2013-8/1.csv": [make_trace_line()],
            }
        )
    )
    ingestion.profile_raw_traces(spark, folder, output_dir)
    result_df = ingestion.ingest_traces(
        spark, folder, output_dir, Policy(sample_partitions=("trace_type", "month"))
    )
    assert_same_rows(
        collect_dicts(result_df), run_sql(folder, ingestion_sql.INGESTED_SAMPLES)
    )
    assert (
        len(
            list(
                Path(output_dir, "vm_metrics_cleaned.parquet").glob(
                    "trace_type=*/month=*"
                )
            )
        )
        == 3
    )
