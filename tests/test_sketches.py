"""Tests that compare the sketch-based approximate jobs with exact results."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from brimwatch import tables
from brimwatch.operators import sketches as operators
from brimwatch.plans import inputs_sql, sketches, workload_sql
from tests.support import (
    DAY,
    START,
    collect_by_key,
    run_sql,
    sample,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset with groups large enough that the sketches are no longer exact."""
    rng = random.Random(8)
    samples = [
        sample("hot", disk_write_kbps=rng.lognormvariate(5, 2)) for _ in range(70_000)
    ]
    samples += [
        sample(f"vm {rng.randrange(30_000)}", START + rng.randrange(3) * DAY)
        for _ in range(40_000)
    ]
    placements = [("hot", "fastStorage", "x")]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), vm_samples=samples, vm_placements=placements
    )


@pytest.fixture(params=["fleet", "awkward", "crowded", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_within_one_percent_in_rank(estimate, sorted_totals, percentile):
    min_rank = max(1, math.floor(Fraction(percentile - 1, 100) * len(sorted_totals)))
    max_rank = math.ceil(Fraction(percentile + 1, 100) * len(sorted_totals))
    assert sorted_totals[min_rank - 1] <= estimate <= sorted_totals[max_rank - 1]


def collect_sorted_totals(input_dir, group_columns, join_clause=""):
    rows = run_sql(
        input_dir,
        f"""SELECT {group_columns}, list(disk_total_kbps ORDER BY disk_total_kbps) FROM ({workload_sql.USABLE_SAMPLES}) {join_clause}
        WHERE disk_total_kbps IS NOT NULL GROUP BY ALL""",
    )
    return [tuple(row.values()) for row in rows]


def test_approx_vm_thresholds_are_within_rank_tolerance(spark, folder):
    approx = collect_by_key(sketches.approx_vm_spike_thresholds(spark, folder), "vm_id")
    exact = collect_sorted_totals(folder, "vm_id")
    assert len(approx) == len(exact)
    for vm_id, totals in exact:
        assert approx[vm_id].value_count == len(totals)
        assert_within_one_percent_in_rank(approx[vm_id].p95_disk_total_kbps, totals, 95)


def test_approx_cluster_percentiles_are_within_rank_tolerance(spark, folder):
    approx = collect_by_key(
        sketches.approx_cluster_percentiles(spark, folder), "cluster_name", "month"
    )
    placement_join = f"JOIN ({inputs_sql.VALID_PLACEMENTS}) USING (vm_id, trace_type)"
    exact = collect_sorted_totals(folder, "cluster_name, month", placement_join)
    assert len(approx) == len(exact)
    for cluster, month, totals in exact:
        row = approx[cluster, month]
        assert row.value_count == len(totals)
        for percentile in (50, 95, 99):
            assert_within_one_percent_in_rank(
                getattr(row, f"p{percentile}_disk_total_kbps"), totals, percentile
            )


def test_approx_active_vm_counts_are_within_tolerance(spark, folder, output_dir):
    vm_ids_by_period = defaultdict(list)
    for row in read_stored_rows(folder, tables.VM_SAMPLES):
        date = row["sample_time"].date()
        period_starts = {
            "day": date,
            "week": date - timedelta(date.weekday()),
            "month": date.replace(day=1),
        }
        for period, start in period_starts.items():
            vm_ids_by_period[row["trace_type"], period, start].append(row["vm_id"])
    approx = collect_by_key(
        sketches.approx_active_vms(spark, folder, output_dir),
        "trace_type",
        "period",
        "period_start",
    )
    assert approx.keys() == vm_ids_by_period.keys()
    for key, vm_ids in vm_ids_by_period.items():
        assert approx[key].sample_count == len(vm_ids)
        assert approx[key].active_vms == pytest.approx(
            len(set(vm_ids)), rel=0.05, abs=2
        )
    assert len(read_stored_rows(output_dir, sketches.DAILY_VM_SKETCHES)) == sum(
        period == "day" for _, period, _ in vm_ids_by_period
    )


def test_active_vm_estimate_ignores_duplicates_and_row_order(spark):
    def collect_estimates(df, vm_id_expr):
        samples_df = df.selectExpr(
            f"string({vm_id_expr}) AS vm_id",
            "'Rnd' AS trace_type",
            "DATE '2013-08-12' AS sample_time",
        )
        return {
            row.active_vms
            for row in operators.active_vms(
                operators.build_daily_vm_sketches(samples_df)
            ).collect()
        }

    baseline = collect_estimates(spark.range(50_000, numPartitions=1), "id")
    assert (
        baseline
        == collect_estimates(
            spark.range(150_000, numPartitions=7), "49999 - id % 50000"
        )
        and len(baseline) == 1
    )
