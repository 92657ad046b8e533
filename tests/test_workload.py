"""Tests for VM-day metrics and cluster rollups: hand-computed cases, stage outputs and validation failures."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brimwatch import tables
from brimwatch.errors import QualityError
from brimwatch.operators import workload as operators
from brimwatch.plans import clusters, stages, workload
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import Policy
from brimwatch.vocabulary import MEASURES, WORKLOAD_METRICS
from tests.support import (
    DAY,
    NAN,
    START,
    collect_by_key,
    nth_day,
    make_df,
    collect_records,
    sample,
    settings,
    make_cluster_spec,
    read_stored_rows,
    violations,
)


def make_sample_with_measures(vm_id, timestamp, *values):
    return sample(vm_id, timestamp, **dict(zip(MEASURES[4:], map(float, values))))


def make_four_samples():
    """Build four samples with values ordered as memory capacity/usage, disk read/write, network in/out."""
    return [
        make_sample_with_measures("a", START, 100, 50, 4, 6, 1, 2),
        make_sample_with_measures("a", START, 100, 120, 10, 90, 3, 4),
        make_sample_with_measures("a", START + DAY, 100, 70, 10, 20, 5, 6),
        make_sample_with_measures("b", START, 0, 30, 0, 0, 7, 8),
    ]


def metrics(row):
    return [getattr(row, name) for name in WORKLOAD_METRICS]


def test_sample_features(spark, data):
    rows = collect_records(
        workload.workload_features(spark, data(vm_samples=make_four_samples())).orderBy(
            "sample_id"
        )
    )
    assert [row.is_high_disk_spike for row in rows] == [False, True, False, False]
    assert [row.memory_utilization_pct for row in rows] == [50, 120, 70, None]
    assert [(row.disk_write_ratio, row.disk_read_ratio) for row in rows[1::2]] == [
        (0.9, 0.1),
        (None, None),
    ]


def test_daily_metrics_pass_strict_mode_despite_a_memory_anomaly(
    spark, data, output_dir
):
    result = workload.build_vm_daily_metrics(
        spark, data(vm_samples=make_four_samples()), output_dir, Policy(strict=True)
    )
    rows_by_vm_day = collect_by_key(result, "vm_id", "date")
    assert metrics(rows_by_vm_day["a", nth_day(0)]) == pytest.approx(
        [85, 116.5, 7, 48, 55, 95.5, 5, 1]
    )
    assert metrics(rows_by_vm_day["b", nth_day(0)]) == [None, None, 0, 0, 0, 0, 15, 0]
    stored_keys = [
        (row["vm_id"], row["date"])
        for row in read_stored_rows(output_dir, tables.VM_DAILY_METRICS)
    ]
    assert stored_keys == [("a", nth_day(0)), ("a", nth_day(1)), ("b", nth_day(0))]
    assert violations(PipelineRun(spark, output_dir).check_report()) == {
        "memory_utilization": 1
    }


def test_failures_are_reported_together_and_strict_mode_writes_nothing(
    spark, data, output_dir
):
    input_dir = data(
        vm_samples=[
            sample(),
            sample(trace_type="Rnd"),
            sample("bad", disk_write_kbps=-1.0),
            sample(""),
        ]
    )
    with pytest.raises(QualityError) as exc_info:
        workload.build_vm_daily_metrics(
            spark, input_dir, output_dir, Policy(strict=True)
        )
    assert len(exc_info.value.failures) == 4
    assert not Path(output_dir).exists()

    assert workload.build_vm_daily_metrics(spark, input_dir, output_dir).count() == 3
    expected_violations = {
        "negative_disk_rate": 1,
        "keys_populated": 1,
        "one_row_per_vm_and_date": 1,
        "some_spike": 1,
    }
    assert (
        violations(PipelineRun(spark, output_dir).check_report()) == expected_violations
    )
    assert [
        row["vm_id"] for row in read_stored_rows(output_dir, tables.QUARANTINED_SAMPLES)
    ] == ["bad"]


def test_idle_fleet_passes_when_spike_check_is_advisory(spark, data):
    policy = Policy(strict=True, advisory_checks=("some_spike",))
    assert (
        workload.build_vm_daily_metrics(
            spark, data(vm_samples=[sample()]), policy=policy
        ).count()
        == 1
    )


def test_rejects_missing_and_non_numeric_input_columns(spark, data):
    path = f"{data(vm_samples=[sample()])}/vm_samples.parquet"
    invalid_table = pq.read_table(path).drop_columns(["vm_id", "disk_read_kbps"])
    pq.write_table(invalid_table.append_column("disk_read_kbps", pa.array(["1"])), path)
    with pytest.raises(
        QualityError, match="lacks the column vm_id.*disk_read_kbps is not numeric"
    ):
        workload.build_vm_daily_metrics(spark, str(Path(path).parent))


@pytest.mark.side_by_side
@pytest.mark.parametrize("limit", [1, 1000])
@pytest.mark.parametrize(
    ("metric", "expected"),
    [("sample_count", [2, 1, 1]), ("p95_disk_total_kbps", [95.5, 30, 0])],
)
def test_returns_only_requested_metric(spark, metric, expected, limit):
    samples_df = make_df(spark, tables.VM_SAMPLES, make_four_samples())
    result = operators.compute_vm_daily_metrics(
        samples_df, [metric], Policy(max_group_values=limit)
    )
    assert result.columns == ["vm_id", "trace_type", "date", metric]
    assert [
        row[metric] for row in result.orderBy("vm_id", "date").collect()
    ] == pytest.approx(expected)


def test_rollups_weight_vms_and_days_equally(spark, output_dir):
    vm_days = [
        ("1", "Rnd", nth_day(0), 40, 50, 1, 3, 4, 5, 10, 1),
        ("2", "Rnd", nth_day(0), 80, 90, 5, 7, 12, 20, 14, 2),
        ("1", "Rnd", nth_day(1), 90, 95, 9, 1, 10, 30, 20, 0),
        ("3", "Rnd", nth_day(0), 55, 65, 2, 6, 8, 12, 11, 4),
        ("stray", "Rnd", nth_day(0), 1, 1, 1, 1, 1, 1, 1, 1),
    ]
    inputs = (
        make_df(spark, tables.VM_DAILY_METRICS, vm_days),
        make_df(
            spark,
            tables.VM_PLACEMENTS,
            [("1", "Rnd", "x")] * 2 + [("2", "Rnd", "x"), ("3", "Rnd", "y")],
        ),
        make_df(spark, tables.CLUSTER_SPECS, [make_cluster_spec("x")]),
    )
    with pytest.raises(QualityError, match="all_vm_days_placed"):
        stages.roll_up_clusters(
            PipelineRun(spark, output_dir, Policy(strict=True)), *inputs
        )

    run = PipelineRun(spark, output_dir)
    daily = collect_by_key(
        stages.roll_up_clusters(run, *inputs), "cluster_name", "date"
    )
    assert (daily["x", nth_day(0)].vm_count, metrics(daily["x", nth_day(0)])) == (
        2,
        [60, 70, 3, 5, 8, 12.5, 12, 3],
    )
    monthly = collect_by_key(
        run.output.read(tables.CLUSTER_MONTHLY_METRICS), "cluster_name"
    )
    assert (monthly["x"].vm_count, metrics(monthly["x"])) == (
        2,
        [75, 82.5, 6, 3, 9, 21.25, 16, 3],
    )
    assert (monthly["x"].datacenter, monthly["y"].datacenter) == ("North", None)
    [quarantined_row] = collect_records(run.output.read(tables.QUARANTINED_VM_DAYS))
    assert (quarantined_row.vm_id, quarantined_row.reason) == ("stray", "missing")


def test_spike_episodes_for_skewed_vm_handle_duplicates_across_partitions(spark):
    unique_samples = [
        sample(at=START + day_offset * DAY, disk_write_kbps=rate)
        for day_offset, rate in enumerate([9.0, 8.0, 1.0, 7.0])
    ]
    duplicated_samples = [
        row
        for row, count in zip(unique_samples, [40, 40, 4000, 40])
        for _ in range(count)
    ]
    samples_df = make_df(spark, tables.VM_SAMPLES, duplicated_samples).repartition(16)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        episodes = collect_by_key(
            operators.find_spike_episodes(samples_df, Policy(max_group_rows=100)),
            "first_sample_id",
        )
    assert {
        first_sample_id: row.spike_count for first_sample_id, row in episodes.items()
    } == {unique_samples[0]["sample_id"]: 2, unique_samples[3]["sample_id"]: 1}


def test_day_without_valid_write_rate_counts_as_missing(spark, data):
    write_rates_by_vm = {
        "patchy": {0: None, 1: 5.0, 2: NAN, 4: -1.0, 5: 0.0, 6: None},
        "silent": {3: None, 4: NAN},
        "sound": {6: 1.0},
    }
    samples = [
        sample(vm_id, START + day_offset * DAY, disk_write_kbps=rate)
        for vm_id, daily_rates in write_rates_by_vm.items()
        for day_offset, rate in daily_rates.items()
    ]
    coverage_by_vm = collect_by_key(
        workload.vm_reporting_coverage(spark, data(vm_samples=samples)), "vm_id"
    )
    assert {
        vm_id: tuple(vars(row).values())[1:-1] for vm_id, row in coverage_by_vm.items()
    } == {
        "patchy": (nth_day(0), nth_day(6), 2, 5, 3, 0),
        "silent": (nth_day(3), nth_day(4), 0, 2, 2, 2),
        "sound": (nth_day(6), nth_day(6), 1, 0, 0, 0),
    }


def test_quiet_rank_orders_hours_by_total_cluster_load(spark, data):
    loads = [
        ("a", 1, 90.0),
        ("a", 1, 110.0),
        ("a", 2, 100.0),
        ("b", 2, 60.0),
        ("b", 3, None),
    ]
    input_dir = data(
        vm_samples=[
            sample(
                vm_id,
                START.replace(hour=hour),
                disk_read_kbps=0.0,
                disk_write_kbps=load,
            )
            for vm_id, hour, load in loads
        ],
        vm_placements=[("a", "fastStorage", "c"), ("b", "fastStorage", "c")],
    )
    profile_by_hour = collect_by_key(
        clusters.hourly_load_profile(spark, input_dir), "hour"
    )
    assert {
        hour: (row.cluster_disk_kbps, row.avg_disk_total_kbps, row.quiet_rank)
        for hour, row in profile_by_hour.items()
    } == {
        1: (100, 100, 1),
        2: (160, 80, 2),
        3: (None, None, 3),
    }
