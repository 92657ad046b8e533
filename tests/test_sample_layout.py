"""Tests that ingestion reads each raw byte once and stores samples so that VM-day aggregation needs no shuffle."""

import random
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brimwatch import tables
from brimwatch.operators import workload
from brimwatch.plans import ingestion_sql, stages, workload_sql
from brimwatch.plans.full_run import FullRun
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import Policy
from brimwatch.sources import blocks, trace_folder
from brimwatch.sources.deliveries import open_delivery
from tests.stores import MeteredFileSystem, logged_numbers
from tests.support import (
    HEADER,
    assert_same_rows,
    make_delivery,
    collect_dicts,
    make_df,
    make_trace_line,
    recorded_steps,
    run_sql,
    read_stored_rows,
    write_files,
    write_tables,
)

SAMPLES_TABLE = tables.VM_METRICS_CLEANED
FOUR_BUCKET_POLICY = Policy(sample_bucket_bytes=1_000_000)


def make_trace(seed, num_lines, interval_seconds=3_600):
    """Generate trace lines from late August into September, mixed with synthetic malformed lines."""
    rng = random.Random(seed)
    lines = (
        make_trace_line(1377820800 + i * interval_seconds, write=rng.randrange(1_000))
        for i in range(num_lines)
    )
    return [
        HEADER,
        *(
            rng.choice(["", "junk", HEADER]) if rng.random() < 0.02 else line
            for line in lines
        ),
    ]


TRACES = {
    "Rnd/2013-8/0.csv": make_trace(0, 4_000, 60),
    **{f"Rnd/2013-8/{vm}.csv": make_trace(vm, 90) for vm in range(1, 24)},
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), TRACES)


@pytest.fixture(scope="module")
def loaded(tmp_path_factory):
    """Write the same delivery as tables, along with the samples that ingestion should produce."""
    lines_dir = write_tables(tmp_path_factory.mktemp("lines"), **make_delivery(TRACES))
    samples = [
        row | {"sample_time": row["datetime"]}
        for row in run_sql(lines_dir, ingestion_sql.INGESTED_SAMPLES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("loaded"), **make_delivery(TRACES), vm_samples=samples
    )


def run_ingestion(spark, input_dir, output_dir, policy):
    run = FullRun(
        spark, input_dir, make_df(spark, tables.CLUSTER_SPECS, []), output_dir, policy
    )
    run.execute(stop_after="ingest")
    return run


@pytest.mark.parametrize(
    "policy",
    [FOUR_BUCKET_POLICY, Policy(sample_bucket_bytes=0)],
    ids=["buckets", "no buckets"],
)
def test_ingestion_reads_each_byte_once_without_shuffling_lines(
    spark, raw_dir, loaded, tmp_path, monkeypatch, policy
):
    run = PipelineRun(spark, policy=policy)
    delivery = replace(open_delivery(spark, raw_dir), block_bytes=30_000)
    stages.profile_delivery(run, delivery)
    monkeypatch.setattr(
        trace_folder,
        "file_system",
        lambda *_: (MeteredFileSystem(tmp_path / "reads"), raw_dir),
    )
    with recorded_steps(spark, "Exchange") as shuffles:
        samples_df = stages.ingest(run, delivery)
    total_bytes = sum(path.stat().st_size for path in Path(raw_dir).rglob("*.csv"))
    assert total_bytes <= sum(logged_numbers(tmp_path / "reads")) < 1.02 * total_bytes
    assert not any("REBALANCE" in shuffle for shuffle in shuffles)

    assert_same_rows(
        collect_dicts(samples_df), run_sql(loaded, ingestion_sql.INGESTED_SAMPLES)
    )
    summary_df = run.output.read(tables.INGESTION_ERROR_SUMMARY)
    assert_same_rows(
        collect_dicts(summary_df), run_sql(loaded, ingestion_sql.ERROR_SUMMARY)
    )
    # The preview extends into the first file's third block, where line numbers must still be file-relative.
    assert_same_rows(
        collect_dicts(run.output.read(tables.VM_METRICS_SAMPLE)),
        run_sql(loaded, ingestion_sql.SAMPLE_PREVIEW),
    )


def test_no_shuffle_after_blocks_are_fetched(spark, raw_dir, capsys):
    open_delivery(spark, raw_dir).parsed_for(
        replace(SAMPLES_TABLE, buckets=4)
    ).explain()
    downstream_plan, fetch_node, _ = capsys.readouterr().out.partition("MapInArrow")
    assert fetch_node and "Exchange" not in downstream_plan


def test_tasks_write_few_buckets_and_large_file_is_split_across_tasks(
    spark, raw_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(blocks, "_OPEN_COST_BYTES", 0)
    run = PipelineRun(spark, output_dir, Policy(sample_bucket_bytes=70_000))
    delivery = replace(open_delivery(spark, raw_dir), block_bytes=10_000)
    stages.profile_delivery(run, delivery)
    total_rows = stages.ingest(run, delivery).count()
    rows_per_task = Counter()
    task_buckets = set()
    for path in Path(output_dir, "vm_metrics_cleaned.parquet").rglob("part-*"):
        task, bucket = re.fullmatch(r"part-(\d+)-.*_(\d+)\.c000.*", path.name).groups()
        rows_per_task[task] += pq.read_metadata(path).num_rows
        task_buckets.add((task, bucket))
    assert (
        max(rows_per_task.values()) < total_rows / 3
        and max(Counter(task for task, _ in task_buckets).values()) <= 2
    )


@pytest.mark.parametrize("source", ["raw_dir", "loaded"])
def test_vm_day_aggregation_avoids_sample_shuffle_and_prunes_month_partitions(
    spark, request, loaded, output_dir, source
):
    run = run_ingestion(
        spark,
        request.getfixturevalue(source),
        output_dir,
        Policy(sample_bucket_bytes=99_000),
    )
    with run.output.by_buckets(SAMPLES_TABLE) as bucketed:
        assert bucketed.table.buckets > 1
        samples_df = bucketed.rows.withColumnRenamed("datetime", "sample_time")
        with recorded_steps(spark, ("Exchange", "FileScan")) as plan_nodes:
            vm_days = collect_dicts(
                workload.aggregate_prepartitioned_vm_days(
                    samples_df.filter("month = '2013-09-01'")
                )
            )
    [scan] = plan_nodes
    assert "Bucketed: true" in scan and re.findall(r"month=([\d-]+)", scan) == [
        "2013-09-01"
    ]
    assert {row["date"].month for row in vm_days} == {9}

    with recorded_steps(spark, "Exchange") as shuffles:
        run.execute(resume=True, stop_after="vm_days")
    assert not any(
        re.match(r"Exchange hashpartitioning.*REPARTITION", shuffle)
        for shuffle in shuffles
    )
    assert_same_rows(
        read_stored_rows(output_dir, tables.VM_DAILY_METRICS),
        run_sql(loaded, workload_sql.VM_DAYS),
    )


def test_skewed_vm_bucket_is_excluded_from_bucketed_scan(
    spark, raw_dir, loaded, output_dir
):
    run = run_ingestion(
        spark, raw_dir, output_dir, replace(FOUR_BUCKET_POLICY, max_group_values=1_000)
    )
    with recorded_steps(spark, "FileScan") as scans:
        run.execute(resume=True, stop_after="vm_days")
    [bucketed_scan] = (scan for scan in scans if "Bucketed: true" in scan)
    assert re.search(r"DataFilters: \[.*NOT .*file_name", bucketed_scan)
    assert_same_rows(
        read_stored_rows(output_dir, tables.VM_DAILY_METRICS),
        run_sql(loaded, workload_sql.VM_DAYS),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("partitions", "bucket_bytes"),
    [((), 0), ((), 900_000), (("trace_type", "date"), 900_000)],
)
def test_vm_days_are_independent_of_partitioning_and_bucketing(
    spark, raw_dir, loaded, partitions, bucket_bytes
):
    run = run_ingestion(
        spark,
        raw_dir,
        None,
        Policy(sample_partitions=partitions, sample_bucket_bytes=bucket_bytes),
    )
    run.execute(resume=True, stop_after="vm_days")
    assert_same_rows(
        collect_dicts(run.output.read(tables.VM_DAILY_METRICS)),
        run_sql(loaded, workload_sql.VM_DAYS),
    )
