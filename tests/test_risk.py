"""Tests for capacity estimation, risk rule boundaries and migration planning."""

import random
from collections import Counter

import pytest

from brimwatch import tables
from brimwatch.errors import QualityError
from brimwatch.operators import planning
from brimwatch.plans import capacity, risk, risk_sql
from brimwatch.policy import Policy
from brimwatch.vocabulary import RISK_ACTIONS
from tests.support import (
    DAY,
    NAN,
    START,
    assert_same_rows,
    collect_by_key,
    nth_day,
    collect_dicts,
    make_df,
    make_reading,
    collect_records,
    run_sql,
    sample,
    settings,
    make_cluster_spec,
    read_stored_rows,
)

TB_PER_DAY = 1024**3 / 86400


def test_usage_accumulates_across_months_and_skips_days_with_null_rate(
    spark, data, output_dir
):
    rates_by_day = {
        17: 100 * TB_PER_DAY,
        18: 50 * TB_PER_DAY,
        19: None,
        21: 25 * TB_PER_DAY,
    }
    input_dir = data(
        vm_samples=[
            sample(at=START + day * DAY, disk_write_kbps=rate)
            for day, rate in rates_by_day.items()
        ],
        vm_placements=[("vm", "fastStorage", "x")],
        cluster_specs=[make_cluster_spec("x")],
    )
    daily_rows = collect_records(
        capacity.estimate_capacity_usage(
            spark, input_dir, output_dir, Policy(strict=True)
        ).orderBy("date")
    )
    assert [row.used_capacity_tb for row in daily_rows] == pytest.approx(
        [383, 387, None, 389]
    )
    monthly_rows = read_stored_rows(output_dir, tables.CLUSTER_CAPACITY_MONTHLY)
    assert [row["used_capacity_tb"] for row in monthly_rows] == pytest.approx(
        [387, 389]
    )
    assert [row["monthly_net_new_storage_tb"] for row in monthly_rows] == pytest.approx(
        [12, 2]
    )


def test_invalid_inventory_fails_strict_mode_or_is_stored_without_problem_column(
    spark, awkward, output_dir
):
    with pytest.raises(
        QualityError, match="no_spec.*bad_label.*bad_usable.*out_of_range"
    ):
        capacity.build_capacity_inventory(
            spark, awkward, output_dir, Policy(strict=True)
        )
    inventory_df = capacity.build_capacity_inventory(spark, awkward, output_dir)
    assert_same_rows(
        read_stored_rows(output_dir, tables.CAPACITY_INVENTORY),
        collect_dicts(inventory_df.drop("problem")),
    )


def test_risk_levels_at_threshold_boundaries(spark, data, output_dir):
    # Each case is (current usage, growth, forecast day, forecast usage, expected risk level).
    cases = {
        "at 90": (90, 0, 1, 0, "Critical"),
        "90 on day 90": (10, 0, 90, 90, "Critical"),
        "90 on day 91": (10, 0, 91, 90, "High"),
        "at 85": (85, 0, 1, 0, "High"),
        "85 on day 180": (10, 0, 180, 85, "High"),
        "85 on day 181": (10, 0, 181, 85, "Low"),
        "at 75": (75, 0, 1, 0, "Medium"),
        "below 75": (74.9, 0, 31, 80, "Low"),
        "unknown forecast": (10, 0, 1, NAN, "Low"),
        "forecast for today": (10, 0, 0, 99, "Low"),
        **{f"fast {i}": (10, 1, 1, 0, "Medium") for i in range(4)},
    }
    input_dir = data(
        capacity_readings=[
            make_reading(name, 0, case[0], growth=case[1])
            for name, case in cases.items()
        ]
    )
    forecast_df = make_df(
        spark,
        "cluster_name string, forecast_date date, forecast_used_tb double",
        [(name, nth_day(case[2]), case[3]) for name, case in cases.items()],
    )
    actual = collect_by_key(
        risk.score_capacity_risk(
            spark, input_dir, output_dir, Policy(strict=True), forecast_df
        ),
        "cluster_name",
    )
    assert {name: row.risk_level for name, row in actual.items()} == {
        name: case[4] for name, case in cases.items()
    }
    assert all(
        row.recommended_action == RISK_ACTIONS[row.risk_level]
        for row in actual.values()
    )
    times_to_80_pct = [
        (actual[name].days_until_80_pct, actual[name].months_until_80_pct)
        for name in cases
    ]
    assert times_to_80_pct[:3] + times_to_80_pct[7:9] == [
        (0, 0),
        (90, 3),
        (91, 4),
        (31, 2),
        (None, None),
    ]
    assert [
        row["cluster_name"]
        for row in read_stored_rows(output_dir, tables.CAPACITY_RISK_SUMMARY)
    ] == sorted(cases)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["fleet", "awkward", "empty"])
def test_generated_and_supplied_forecasts_use_same_risk_rules(
    spark, folders, data, tmp_path, name
):
    input_dir = folders[name]
    output_dir = str(tmp_path / name)
    actual = collect_dicts(
        risk.forecast_risk_summary(spark, input_dir, output_dir, Policy(strict=True))
    )
    forecast_rows = read_stored_rows(output_dir, tables.FORECAST_RESULTS)
    supplied_forecast_dir = data(
        capacity_readings=read_stored_rows(input_dir, tables.CAPACITY_READINGS),
        cluster_specs=read_stored_rows(input_dir, tables.CLUSTER_SPECS),
        demand_plans=[
            (row["cluster_name"], row["forecast_date"], row["forecast_used_tb"])
            for row in forecast_rows
        ],
    )
    assert_same_rows(actual, run_sql(supplied_forecast_dir, risk_sql.RISK_SUMMARY))


def assert_valid_moves(moves, balances):
    """Assert that migrations move as much excess as fits within each (datacenter, storage platform) group.

    `balances` maps each cluster to its group and its excess in TB. A negative excess is headroom.
    """
    sent_tb, received_tb = Counter(), Counter()
    for move in moves:
        group = (move.datacenter, move.storage_platform)
        assert (
            move.moved_tb > 0
            and balances[move.from_cluster][0] == balances[move.to_cluster][0] == group
        )
        sent_tb[move.from_cluster] += move.moved_tb
        received_tb[move.to_cluster] += move.moved_tb
    assert all(amount <= balances[name][1] + 1e-8 for name, amount in sent_tb.items())
    assert all(
        amount <= -balances[name][1] + 1e-8 for name, amount in received_tb.items()
    )
    for group in {group for group, _ in balances.values()}:
        excesses = [
            excess
            for cluster_group, excess in balances.values()
            if cluster_group == group
        ]
        moved_amounts = [
            move.moved_tb
            for move in moves
            if (move.datacenter, move.storage_platform) == group
        ]
        movable_tb = min(
            sum(max(excess, 0) for excess in excesses),
            sum(max(-excess, 0) for excess in excesses),
        )
        assert sum(moved_amounts) == pytest.approx(movable_tb, abs=1e-6) and len(
            moved_amounts
        ) < len(excesses)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["fleet", "awkward", "empty"])
def test_migrations_move_all_excess_that_fits_within_datacenter_and_platform(
    spark, folders, name
):
    input_dir = folders[name]
    clusters = run_sql(
        input_dir,
        f"""SELECT cluster_name, datacenter, storage_platform, peak_used_tb - 0.8 * usable_capacity_tb AS excess
        FROM ({risk_sql.EXPANSION_SIZES}) JOIN cluster_specs USING (cluster_name)
        WHERE datacenter IS NOT NULL AND storage_platform IS NOT NULL""",
    )
    balances = {
        row["cluster_name"]: (
            (row["datacenter"], row["storage_platform"]),
            row["excess"],
        )
        for row in clusters
    }
    assert_valid_moves(
        collect_by_key(
            risk.migration_plan(spark, input_dir), "from_cluster", "to_cluster"
        ).values(),
        balances,
    )


def test_migrations_in_large_group_are_independent_of_partitioning(spark):
    rng = random.Random(6)
    peaks = [rng.choice([70, 80, 90, rng.uniform(0, 170)]) for _ in range(900)]
    rows = [
        (f"c{i}", rng.choice("AAAAB"), "SAN", 100, peak) for i, peak in enumerate(peaks)
    ]
    rows += [("only giver", "C", "SAN", 100, 99), ("only taker", "D", "SAN", 100, 1)]

    def collect_migrations(input_rows):
        base_schema = "cluster_name string, datacenter string, storage_platform string, usable_capacity_tb double"
        outlook_df = make_df(spark, f"{base_schema}, peak_used_tb double", input_rows)
        return collect_by_key(
            planning.plan_migrations(outlook_df), "from_cluster", "to_cluster"
        )

    moves = collect_migrations(rows)
    assert_valid_moves(
        moves.values(),
        {
            name: ((datacenter, platform), peak - 80)
            for name, datacenter, platform, _, peak in rows
        },
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_migrations(rows[::-1]) == moves
