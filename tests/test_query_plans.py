"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest

from brimwatch import tables
from brimwatch.operators import skew, traces
from brimwatch.operators.workload import compute_vm_daily_metrics
from brimwatch.plans import (
    dashboards,
    forecasting,
    incremental,
    ingestion,
    quality,
    workload,
)
from brimwatch.plans.inputs import Inputs
from brimwatch.sources.deliveries import open_delivery
from tests.support import record_scans, settings


@pytest.fixture
def plan(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def get_physical_plan(df):
        no_broadcast_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings(spark, no_broadcast_conf):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def parse_scanned_columns(plan_text):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [skew.MAX_BROADCAST_BYTES, 1_000],
    ids=["small catalog", "large catalog"],
)
def test_raw_text_is_parsed_in_jvm_without_shuffle(
    spark, fleet, plan, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    plan_text = plan(traces.to_samples(open_delivery(spark, fleet).parsed()))
    assert "Exchange hashpartitioning" not in plan_text and "Python" not in plan_text


def test_preview_pushes_down_file_filter_and_avoids_global_sort(spark, fleet, plan):
    plan_text = plan(
        traces.get_first_samples(open_delivery(spark, fleet).leading(2).parsed(), 10)
    )
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text
    assert plan_text.count("LessThanOrEqual(source_file") == 2


def test_profiling_limits_rows_per_file_before_shuffle(spark, fleet, plan):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial",
        plan(ingestion.profile_every_trace(spark, fleet)),
    )


def test_spikes_are_flagged_without_shuffling_samples(spark, fleet, plan):
    assert "Exchange hashpartitioning" not in plan(
        workload.workload_features(spark, fleet)
    )


def test_daily_metrics_with_spikes_use_one_scan_and_one_shuffle(spark, fleet, plan):
    plan_text = plan(compute_vm_daily_metrics(Inputs(spark, fleet).samples))
    assert (
        plan_text.count("vm_samples.parquet") == plan_text.count("Exchange") == 1
        and "Window" not in plan_text
    )


def test_daily_metrics_without_spikes_use_partial_aggregation_before_shuffle(
    spark, fleet, plan
):
    plan_text = plan(
        compute_vm_daily_metrics(Inputs(spark, fleet).samples, ["p95_disk_total_kbps"])
    )
    assert "partial_collect_list" in plan_text.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("job", "table", "most_scans"),
    [
        (ingestion.ingest_traces, tables.TRACE_LINES, 1),
        (incremental.ingest_new_files, tables.TRACE_LINES, 1),
        (workload.build_vm_daily_metrics, tables.VM_SAMPLES, 3),
        (quality.quality_gate, tables.VM_SAMPLES, 4),
    ],
    ids=["ingest", "new files", "vm days", "quality gate"],
)
def test_job_stays_within_scan_limit_for_largest_table(
    spark, fleet, output_dir, job, table, most_scans
):
    ingestion.profile_raw_traces(spark, fleet, output_dir)
    with record_scans(spark) as scans:
        job(spark, fleet, output_dir).write.format("noop").mode("append").save()
    assert 1 <= sum(f"{table.name}.parquet" in scan for scan in scans) <= most_scans


def test_workload_trend_prunes_unused_columns(spark, fleet, plan):
    required_columns = {
        "vm_id",
        "trace_type",
        "sample_time",
        "disk_read_kbps",
        "disk_write_kbps",
    }
    assert required_columns in parse_scanned_columns(
        plan(dashboards.workload_trend(spark, fleet))
    )


def test_backtest_fits_all_models_in_one_arrow_udf_evaluation(spark, fleet, plan):
    plan_text = plan(forecasting.rolling_origin_backtest(spark, fleet))
    assert (
        plan_text.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan_text
    )


def test_outlook_shuffles_each_join_side_by_cluster_once(spark, fleet, plan):
    raw_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        plan(dashboards.portfolio_kpis(spark, fleet)),
    )
    shuffle_keys = sorted(re.sub(r"#\d+", "", key) for key in raw_keys)
    assert shuffle_keys == [
        "cluster_name",
        "cluster_name, reading_date",
        "forecast_cluster",
    ]
