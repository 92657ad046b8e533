"""Tests for assigning VMs to clusters by count and by load."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from brimwatch import tables
from brimwatch.errors import QualityError
from brimwatch.operators import placement
from brimwatch.operators.balancing import balance_by_load
from brimwatch.plans import clusters, clusters_sql
from brimwatch.policy import Policy
from tests.brute_force import is_present
from tests.support import (
    collect_by_key,
    make_df,
    collect_records,
    run_sql,
    sample,
    read_stored_rows,
)


def get_cluster_assignments(spark, samples, policy=Policy()):
    roster_df = placement.build_vm_roster(make_df(spark, tables.VM_SAMPLES, samples))
    return {
        row.vm_id: row.cluster_name
        for row in collect_records(placement.assign_clusters(roster_df, policy))
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("vms", "sizes"),
    [(1, [1]), (3, [3]), (5, [3, 2]), (39, [3] + [2] * 18), (43, [3] * 3 + [2] * 17)],
)
def test_cluster_sizes_are_balanced_with_at_least_two_vms_where_possible(
    spark, vms, sizes
):
    vm_counts = Counter(
        get_cluster_assignments(spark, [sample(f"vm-{i}") for i in range(vms)]).values()
    )
    assert vm_counts == {
        f"FS-CLUSTER-{i:02d}": size for i, size in enumerate(sizes, start=1)
    }


def test_assignment_depends_only_on_seed_and_distinct_vms(spark):
    samples = [sample(f"vm-{i}", trace_type="Rnd") for i in range(240)]
    policy = Policy(clusters_per_type=120)
    baseline = get_cluster_assignments(spark, samples, policy)
    assert baseline == get_cluster_assignments(
        spark, samples[::-1] + samples[:9], policy
    )
    assert baseline != get_cluster_assignments(
        spark, samples, Policy(seed=1, clusters_per_type=120)
    )
    assert "RND-CLUSTER-120" in baseline.values()


def test_quarantines_vms_with_multiple_or_unsupported_trace_types(
    spark, data, output_dir
):
    invalid_samples = [
        sample("two"),
        sample("two", trace_type="Rnd"),
        sample("odd", trace_type="rnd"),
    ]
    input_dir = data(vm_samples=[sample("fit"), *invalid_samples])
    with pytest.raises(QualityError, match=r"every_vm_mapped_once \(2\)"):
        clusters.assign_vm_clusters(spark, input_dir, output_dir, Policy(strict=True))
    clusters.assign_vm_clusters(spark, input_dir, output_dir)
    assert [
        row["vm_id"] for row in read_stored_rows(output_dir, tables.VM_CLUSTER_MAPPING)
    ] == ["fit"]
    reasons = {
        row["vm_id"]: row["reason"]
        for row in read_stored_rows(output_dir, tables.QUARANTINED_VMS)
    }
    assert reasons == {"two": "several_types", "odd": "unsupported_type"}


def assert_no_single_move_improves_balance(rows):
    for trace_type in {row.trace_type for row in rows}:
        vms, cluster_loads = [
            row for row in rows if row.trace_type == trace_type
        ], Counter()
        for row in vms:
            cluster_loads[row.cluster_name] += row.write_load_kbps
        assert len(cluster_loads) == min(20, max(1, len(vms) // 2))
        threshold = min(cluster_loads.values()) + 0.001 * fmean(cluster_loads.values())
        assert all(
            cluster_loads[row.cluster_name] - row.write_load_kbps <= threshold
            for row in vms
            if row.write_load_kbps
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["fleet", "awkward", "empty"])
def test_load_balancing_covers_same_vms_and_clusters_as_count_based_assignment(
    spark, folders, name
):
    input_dir = folders[name]
    actual = collect_by_key(clusters.balance_vms_by_load(spark, input_dir), "vm_id")
    count_based_rows = run_sql(input_dir, clusters_sql.ASSIGNED_CLUSTERS)
    assert actual.keys() == {row["vm_id"] for row in count_based_rows}
    assert {(row.trace_type, row.cluster_name) for row in actual.values()} == {
        (row["trace_type"], row["cluster_name"]) for row in count_based_rows
    }
    write_rates = defaultdict(list)
    for row in read_stored_rows(input_dir, tables.VM_SAMPLES):
        if is_present(row["disk_write_kbps"]) and row["disk_write_kbps"] >= 0:
            write_rates[row["vm_id"]].append(row["disk_write_kbps"])
    assert all(
        row.write_load_kbps == pytest.approx(fmean(write_rates[vm_id] or [0]))
        for vm_id, row in actual.items()
    )
    assert_no_single_move_improves_balance(actual.values())


def _load_distributions():
    rng = random.Random(4)
    return {
        "many small and equal": ([0.1] * 60_000, [0.0] * 50),
        "a giant among dwarfs": (
            [1e9] + [rng.random() for _ in range(300)],
            [5.0] + [0.0] * 45,
        ),
        "heavy tail": (
            [rng.paretovariate(1.2) for _ in range(30_000)],
            [rng.paretovariate(0.5) for _ in range(500)],
        ),
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("mix", _load_distributions())
def test_load_balancing_handles_varied_distributions_and_ignores_row_order(spark, mix):
    samples = [
        sample(f"{trace_type} {i}", trace_type=trace_type, disk_write_kbps=load)
        for trace_type, loads in zip(("fastStorage", "Rnd"), _load_distributions()[mix])
        for i, load in enumerate(loads)
    ]
    actual = collect_by_key(
        balance_by_load(make_df(spark, tables.VM_SAMPLES, samples)), "vm_id"
    )
    assert len(actual) == len(samples)
    assert_no_single_move_improves_balance(actual.values())
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        collect_by_key(
            balance_by_load(
                make_df(no_coalesce_spark, tables.VM_SAMPLES, samples[::-1])
            ),
            "vm_id",
        )
        == actual
    )
