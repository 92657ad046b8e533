"""Tests that compare forecasts with demand plans, actuals and earlier risk assessments."""

from collections import Counter, defaultdict

import pytest

from brimwatch import tables
from brimwatch.plans import forecasting, hindsight, risk
from brimwatch.vocabulary import THRESHOLDS
from tests import brute_force
from tests.support import (
    DAY,
    NAN,
    START,
    collect_by_key,
    nth_day,
    make_reading,
    readings,
    collect_records,
    read_stored_rows,
)


def make_linear_growth_readings(name, start, days):
    """Build readings that grow by 0.5 TB a day on 100 usable TB, which the trend model extrapolates exactly."""
    return readings(name, [start + day / 2 for day in range(days)])


def test_plan_is_compared_only_within_forecast_horizon(spark, data):
    planned_tb_by_day = {
        29: 99.0,
        49: 70.0,
        50: None,
        51: NAN,
        59: -5.0,
        69: 86.0,
        210: 99.0,
    }
    folder = data(
        capacity_readings=[
            *make_linear_growth_readings("line", 55.5, 30),
            *make_linear_growth_readings("unplanned", 10, 30),
            make_reading("void", 0, 1.0, 0.0),
        ],
        demand_plans=[
            *(("line", nth_day(day), tb) for day, tb in planned_tb_by_day.items()),
            ("void", nth_day(1), 3.0),
        ],
    )
    actual = collect_by_key(hindsight.plan_vs_forecast(spark, folder), "cluster_name")
    assert {name: tuple(vars(row).values())[1:] for name, row in actual.items()} == {
        "line": (70, 3, -33, -4, 20, 40, 30, 40, 40, 181),
        "void": (None, 1, 2, 2, *[None] * 6),
    }


def test_short_weekly_plan_does_not_hide_forecast_breaches(spark, data):
    weekly_plan = [
        ("line", nth_day(29 + 7 * week), tb)
        for week, tb in enumerate([72.0, 76.0, 81.0, 83.0], start=1)
    ]
    folder = data(
        capacity_readings=make_linear_growth_readings("line", 55.5, 30),
        demand_plans=weekly_plan,
    )
    [row] = collect_records(hindsight.plan_vs_forecast(spark, folder))
    assert tuple(vars(row).values()) == (
        "line",
        70,
        4,
        -0.75,
        -1,
        20,
        21,
        30,
        None,
        40,
        None,
    )


def test_breach_accuracy_counts_hits_misses_and_false_alarms(spark, data):
    def make_history(name, start, slope, holdout_values):
        return readings(
            name, [start + slope * day for day in range(30)] + holdout_values
        )

    folder = data(
        capacity_readings=[
            *make_history("two days late", 63.0, 0.5, [78.0] * 6 + [80.0] * 4),
            *make_history("sudden", 50.0, 0, [50.0] * 9 + [86.0]),
            *make_history("purged", 63.0, 0.5, [10.0] * 10),
            *make_history("calm", 50.0, 0, [50.0] * 10),
            *make_history("full already", 95.0, 0, [95.0] * 10),
            *readings("too young", [10.0, 99.0]),
        ]
    )
    actual = collect_by_key(
        hindsight.breach_warning_accuracy(spark, folder, held_out_days=10),
        "threshold_pct",
    )
    assert {
        threshold: tuple(vars(row).values())[1:] for threshold, row in actual.items()
    } == {
        80: (4, 1, 1, 1, 2, 50, 50),
        85: (4, 0, 1, 0, None, None, 0),
        90: (4, 0, 0, 0, None, None, None),
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("name", "held_out"), [("fleet", 90), ("awkward", 9), ("empty", 90)]
)
def test_breach_warnings_match_forecast_trained_without_holdout(
    spark, folders, data, name, held_out
):
    folder = folders[name]
    train = defaultdict(list)
    holdout = defaultdict(list)
    for cluster, history in brute_force.build_histories(
        read_stored_rows(folder, tables.CAPACITY_READINGS)
    ).items():
        for row in history:
            (
                train
                if row["reading_date"] <= history[-1]["reading_date"] - held_out * DAY
                else holdout
            )[cluster].append(row)
    train_folder = data(
        capacity_readings=[row for history in train.values() for row in history]
    )
    forecast = collect_by_key(
        forecasting.forecast_capacity(spark, train_folder),
        "cluster_name",
        "forecast_date",
    )

    confusion_matrices = defaultdict(Counter)
    for cluster, history in train.items():
        used, usable = (
            history[-1]["used_capacity_tb"],
            history[-1]["usable_capacity_tb"],
        )
        predicted = [
            forecast[cluster, row["reading_date"]].forecast_used_tb
            for row in holdout[cluster]
        ]
        observed = [max(row["used_capacity_tb"], 0) for row in holdout[cluster]]
        for threshold in THRESHOLDS:
            if (
                brute_force.is_present(usable)
                and usable
                and used / usable * 100 < threshold
            ):
                breached = tuple(
                    any(tb / usable * 100 >= threshold for tb in series)
                    for series in (predicted, observed)
                )
                confusion_matrices[threshold][breached] += 1

    actual = collect_by_key(
        hindsight.breach_warning_accuracy(spark, folder, held_out_days=held_out),
        "threshold_pct",
    )
    assert {
        threshold: (row.cluster_count, row.foreseen, row.missed, row.false_alarms)
        for threshold, row in actual.items()
    } == {
        threshold: (
            counts.total(),
            counts[True, True],
            counts[False, True],
            counts[True, False],
        )
        for threshold, counts in confusion_matrices.items()
    }


def test_earlier_risk_level_ignores_later_reports(spark, data):
    late_arrival = {"reported_at": START + 60 * DAY}
    folder = data(
        capacity_readings=[
            *readings("filled up", [10.0] * 40 + [95.0]),
            *readings("corrected", [95.0]),
            make_reading("corrected", 0, 86.0, **late_arrival),
            *readings("withdrawn", [95.0]),
            make_reading("withdrawn", 0, None, **late_arrival),
            *readings("steady", [86.0] * 50),
            make_reading("first report", 0, 95.0, **late_arrival),
        ]
    )
    actual = collect_by_key(hindsight.risk_level_changes(spark, folder), "cluster_name")
    assert {
        name: (row.earlier_risk_level, row.risk_level, row.change)
        for name, row in actual.items()
    } == {
        "filled up": ("Medium", "Critical", "worse"),
        "corrected": ("Critical", "High", "better"),
        "withdrawn": ("Critical", None, "gone"),
        "steady": ("High", "High", "same"),
        "first report": (None, "Critical", "new"),
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_current_risk_level_matches_risk_summary(spark, folders, name):
    def collect_risk_levels(job):
        rows_by_cluster = collect_by_key(
            job(spark, folders[name]).filter("risk_level IS NOT NULL"), "cluster_name"
        )
        return {
            cluster: (row.risk_level, row.days_until_85_pct)
            for cluster, row in rows_by_cluster.items()
        }

    assert collect_risk_levels(hindsight.risk_level_changes) == collect_risk_levels(
        risk.forecast_risk_summary
    )
