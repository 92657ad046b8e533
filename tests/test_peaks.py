"""Tests that cluster peaks shuffle the samples once and that the fallback for oversized days gives the same result."""

import re

import pytest

from brimwatch.operators.peaks import compute_cluster_peaks
from brimwatch.plans import clusters, clusters_sql
from brimwatch.policy import DEFAULT_POLICY, Policy
from tests.support import (
    DAY,
    START,
    assert_same_rows,
    collect_by_key,
    nth_day,
    collect_dicts,
    make_df,
    run_sql,
)

HOUR = DAY / 24
PLACED_SAMPLES_SCHEMA = """cluster_name string, vm_id string, sample_id bigint, sample_time timestamp_ntz,
    disk_read_kbps double, disk_write_kbps double"""


def test_samples_are_shuffled_once(spark, fleet, capsys):
    clusters.cluster_peak_load(spark, fleet).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out
    )
    assert [re.sub(r"#\d+", "", key) for key in shuffle_keys] == ["cluster_name, date"]


def test_peaks_match_reference_sql_for_mixed_skewed_and_normal_days(spark, fleet):
    peaks_df = clusters.cluster_peak_load(spark, fleet, Policy(max_group_rows=60))
    assert "Union" in peaks_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        collect_dicts(peaks_df), run_sql(fleet, clusters_sql.CLUSTER_PEAKS)
    )


@pytest.mark.parametrize(
    "policy", [DEFAULT_POLICY, Policy(max_group_rows=1)], ids=["gathered", "spread"]
)
def test_peaks_handle_duplicates_nulls_and_empty_input(spark, policy):
    rows = [
        *[("copies", "a", 2, START + 18 * HOUR, 1.0, 3.0)] * 3,
        ("copies", "a", 1, START + 18 * HOUR, 0.0, 99.0),
        ("copies", "a", None, START + 18 * HOUR, 0.0, 99.0),
        ("copies", "a", 3, START + 20 * HOUR, None, 99.0),
        ("no id", "b", 4, START, 0.0, 8.0),
        ("no id", "b", None, START + 6 * HOUR, 0.0, 99.0),
        ("no time", "c", 5, None, 0.0, 99.0),
        ("no time", "c", 6, None, 0.0, 5.0),
    ]
    actual = collect_by_key(
        compute_cluster_peaks(make_df(spark, PLACED_SAMPLES_SCHEMA, rows), policy),
        "cluster_name",
        "date",
    )
    assert {
        key: (row.peak_load_kbps, row.peak_time, row.mean_load_kbps)
        for key, row in actual.items()
    } == {
        ("copies", nth_day(0)): (4.0, START + 18 * HOUR, 1.0),
        ("no id", nth_day(0)): (8.0, START, 2.0),
        ("no time", None): (5.0, None, 5.0),
    }
    assert compute_cluster_peaks(
        make_df(spark, PLACED_SAMPLES_SCHEMA, []), policy
    ).isEmpty()
