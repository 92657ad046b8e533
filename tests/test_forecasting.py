"""Tests for the forecasting models against a brute-force reference and on series with known forecasts."""

import math
import random
from collections import Counter, defaultdict
from statistics import NormalDist, fmean

import pytest
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.functions.smoothing import smoothing_fits
from brimwatch.plans import forecasting
from brimwatch.policy import Policy
from brimwatch.sources.folders import OutputFolder
from brimwatch.vocabulary import HORIZONS, MODELS
from tests import brute_force
from tests.support import (
    DAY,
    collect_by_key,
    nth_day,
    collect_dicts,
    make_df,
    readings,
    collect_records,
    read_stored_rows,
)


def close(expected):
    if isinstance(expected, list | tuple):
        return type(expected)(map(close, expected))
    return None if expected is None else pytest.approx(expected, rel=1e-8, abs=1e-9)


@pytest.fixture(scope="module", params=["fleet", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def histories(folder):
    return brute_force.build_histories(
        read_stored_rows(folder, tables.CAPACITY_READINGS)
    )


@pytest.fixture(scope="module")
def series(folder):
    return brute_force.series(read_stored_rows(folder, tables.CAPACITY_READINGS))


@pytest.fixture(scope="module")
def simple_fits(spark, folder):
    return collect_by_key(forecasting.fit_exp_smoothing(spark, folder), "cluster_name")


@pytest.fixture(scope="module")
def holt_fits(spark, folder):
    return collect_by_key(forecasting.fit_holt_linear(spark, folder), "cluster_name")


@pytest.fixture(scope="module")
def backtests(spark, folder):
    return group_backtest_results(
        forecasting.backtest_models(spark, folder), "cluster_name"
    )


def group_backtest_results(df, *key):
    groups = defaultdict(list)
    for row in collect_records(df):
        groups[
            (
                tuple(getattr(row, name) for name in key)
                if key[1:]
                else getattr(row, key[0])
            )
        ].append(row)
    return {
        name: sorted(rows, key=lambda row: MODELS.index(row.model_name))
        for name, rows in groups.items()
    }


def assert_valid_model_selection(rows, value_count, actuals, predict):
    assert [row.model_name for row in rows] == list(
        MODELS if value_count >= 30 else MODELS[:1]
    )
    for row in rows:
        assert (row.mae, row.rmse, row.mape) == close(
            brute_force.compute_error_metrics(actuals, predict(row))
        )
        assert (row.alpha is None, row.initial_level is None) == (
            row.model_name in MODELS[:2],
        ) * 2
        assert (row.beta is None, row.initial_trend is None) == (
            row.model_name != "holt_linear",
        ) * 2
    best = min(rows, key=lambda row: row.rmse if row.mape is None else row.mape)
    assert [row for row in rows if row.selected_model_flag] == [best]


def assert_holdout_backtests(results, series):
    assert results.keys() == series.keys()
    for name, values in series.items():
        train, test = brute_force.split(values)
        assert_valid_model_selection(
            results[name],
            len(values),
            test,
            lambda row: brute_force.predict(row, train, len(test)),
        )


def assert_best_fit(values, alpha, beta, level, trend):
    predictions, _, _ = brute_force.smooth(values, alpha, beta, level, trend)
    assert 0 <= alpha <= 1 and 0 <= (beta or 0) <= 1
    min_sse = brute_force.least_squared_error(values, trended=beta is not None)
    assert brute_force.squared_error(values, predictions) <= min_sse * (1 + 1e-6) + 1e-9


def test_exp_smoothing_fit_minimizes_sse_and_matches_reference(simple_fits, series):
    assert simple_fits.keys() == {
        name for name, values in series.items() if len(values) >= 30
    }
    for name, fit in simple_fits.items():
        predictions, level, _ = brute_force.smooth(
            series[name], fit.alpha, None, fit.initial_level, None
        )
        sse = brute_force.squared_error(series[name], predictions)
        assert (fit.value_count, fit.final_level, fit.sse) == close(
            (len(series[name]), level, sse)
        )
        assert_best_fit(series[name], fit.alpha, None, fit.initial_level, None)


def test_holt_linear_fit_minimizes_sse_and_matches_reference(holt_fits, series):
    assert holt_fits.keys() == {
        name for name, values in series.items() if len(values) >= 30
    }
    for name, fit in holt_fits.items():
        parameters = (fit.alpha, fit.beta, fit.initial_level, fit.initial_trend)
        predictions, level, trend = brute_force.smooth(series[name], *parameters)
        sse = brute_force.squared_error(series[name], predictions)
        assert (fit.final_level, fit.final_trend, fit.sse) == close((level, trend, sse))
        assert_best_fit(series[name], *parameters)


def test_backtest_fits_models_on_training_data_only(backtests, series):
    assert_holdout_backtests(backtests, series)
    for name, rows in backtests.items():
        train, _ = brute_force.split(series[name])
        for row in rows[2:]:
            assert_best_fit(
                train, row.alpha, row.beta, row.initial_level, row.initial_trend
            )


def test_one_step_backtest_uses_walk_forward_predictions(
    spark, folder, series, backtests
):
    results = group_backtest_results(
        forecasting.one_step_backtest(spark, folder), "cluster_name"
    )
    assert results.keys() == series.keys()
    for name, values in series.items():
        train, test = brute_force.split(values)

        def predict_walk_forward(row):
            return [
                brute_force.predict(row, values[: len(train) + step], 1)[0]
                for step in range(len(test))
            ]

        assert_valid_model_selection(
            results[name], len(values), test, predict_walk_forward
        )
        assert {row.test_count for row in results[name]} == {len(test)}
        assert [row.initial_level for row in results[name]] == [
            row.initial_level for row in backtests[name]
        ]


def test_rolling_origin_backtest_does_not_leak_future_data(
    spark, folder, series, histories
):
    results = group_backtest_results(
        forecasting.rolling_origin_backtest(spark, folder),
        "cluster_name",
        "train_count",
    )
    assert results.keys() == {
        (name, cutoff)
        for name, values in series.items()
        for cutoff in range(30, len(values) - 29, 30)
    }
    for (name, cutoff), rows in results.items():
        train, test = series[name][:cutoff], series[name][cutoff : cutoff + 30]
        assert_valid_model_selection(
            rows, cutoff, test, lambda row: brute_force.predict(row, train, 30)
        )
        assert {row.origin_date for row in rows} == {
            histories[name][cutoff - 1]["reading_date"]
        }
        if cutoff <= 60:
            for row in rows[2:]:
                assert_best_fit(
                    train, row.alpha, row.beta, row.initial_level, row.initial_trend
                )


def test_write_load_backtest_selects_best_model_per_vm(spark, folder):
    rates = defaultdict(lambda: defaultdict(list))
    for row in read_stored_rows(folder, tables.VM_SAMPLES):
        read = row["disk_read_kbps"]
        write = row["disk_write_kbps"]
        if (
            brute_force.is_present(write)
            and write >= 0
            and not (brute_force.is_present(read) and read < 0)
        ):
            rates[row["vm_id"]][row["sample_time"].date()].append(write)
    series = {
        vm_id: [fmean(days[date]) for date in sorted(days)]
        for vm_id, days in rates.items()
    }
    results = group_backtest_results(
        forecasting.backtest_vm_write_load(spark, folder), "vm_id"
    )
    assert_holdout_backtests(results, series)
    assert all(
        row.value_count == len(series[vm_id])
        for vm_id, rows in results.items()
        for row in rows
    )


def expected_forecasts(name, horizon, series, simple_fits, holt_fits):
    levels = [series[name][-1], fmean(series[name][-7:]), None, None]
    if name in holt_fits:
        levels[2:] = (
            simple_fits[name].final_level,
            holt_fits[name].final_level + horizon * holt_fits[name].final_trend,
        )
    return {model: level and max(level, 0.0) for model, level in zip(MODELS, levels)}


def test_forecast_refits_selected_model_on_full_series(
    spark, folder, histories, series, backtests, simple_fits, holt_fits
):
    results = collect_by_key(
        forecasting.forecast_capacity(spark, folder), "cluster_name", "forecast_date"
    )
    assert len(results) == 180 * len(series)
    for name, history in histories.items():
        best_model = next(
            row.model_name for row in backtests[name] if row.selected_model_flag
        )
        usable = next(
            (
                row["usable_capacity_tb"]
                for row in history
                if brute_force.is_present(row["usable_capacity_tb"])
            ),
            None,
        )
        for horizon in range(1, 181):
            row = results[name, history[-1]["reading_date"] + horizon * DAY]
            used = expected_forecasts(name, horizon, series, simple_fits, holt_fits)[
                best_model
            ]
            assert (row.selected_model, row.forecast_used_tb) == (
                best_model,
                close(used),
            )
            assert row.forecast_utilization_pct == close(
                used / usable * 100 if usable else None
            )
            assert row.forecast_free_capacity_tb == close(
                None if usable is None else usable - used
            )
            flags = [
                (row.forecast_utilization_pct or 0) >= threshold
                for threshold in (80, 85, 90)
            ]
            assert [row.breach_80_flag, row.breach_85_flag, row.breach_90_flag] == flags


def test_model_comparison_includes_all_four_forecasts(
    spark, folder, histories, series, simple_fits, holt_fits
):
    results = collect_by_key(
        forecasting.compare_model_forecasts(spark, folder),
        "cluster_name",
        "horizon_days",
    )
    assert results.keys() == {
        (name, horizon) for name in series for horizon in HORIZONS
    }
    for (name, horizon), row in results.items():
        expected = list(
            expected_forecasts(name, horizon, series, simple_fits, holt_fits).values()
        )
        non_null = [level for level in expected if level is not None]
        assert [
            row.naive_tb,
            row.moving_average_tb,
            row.exp_smoothing_tb,
            row.holt_linear_tb,
        ] == close(expected)
        assert row.spread_tb == close(max(non_null) - min(non_null))
        assert row.forecast_date == histories[name][-1]["reading_date"] + horizon * DAY


def test_breach_probability_matches_normal_tail_of_holt_forecast(
    spark, folder, histories, holt_fits
):
    results = collect_by_key(
        forecasting.breach_probability(spark, folder), "cluster_name", "horizon_days"
    )
    assert results.keys() == {
        (name, horizon) for name in holt_fits for horizon in HORIZONS
    }
    for (name, horizon), row in results.items():
        fit, usable = holt_fits[name], histories[name][-1]["usable_capacity_tb"]
        mean = fit.final_level + horizon * fit.final_trend
        variance_factor = 1 + sum(
            (fit.alpha + fit.alpha * fit.beta * step) ** 2 for step in range(1, horizon)
        )
        std = math.sqrt(fit.sse / fit.value_count * variance_factor)
        interval = [max(0, mean - 1.96 * std), max(0, mean + 1.96 * std)]
        assert [row.expected_tb, row.std_tb, row.lower_tb, row.upper_tb] == close(
            [mean, std, *interval]
        )
        if brute_force.is_present(usable) and usable > 0:
            probability = (
                1 - NormalDist(mean, std).cdf(0.9 * usable)
                if std
                else float(mean >= 0.9 * usable)
            )
            assert row.probability_90 == pytest.approx(probability, abs=1e-7)
        else:
            assert row.probability_90 is None


def test_model_performance_counts_selections_per_model(
    spark, folder, series, backtests
):
    best_models = {
        name: next(row for row in rows if row.selected_model_flag)
        for name, rows in backtests.items()
    }
    wins = Counter(row.model_name for row in best_models.values())
    results = collect_by_key(
        forecasting.model_performance(spark, folder), "cluster_name"
    )
    assert {
        name: (row.model_name, row.mape, row.model_wins, row.limited_history)
        for name, row in results.items()
    } == {
        name: (row.model_name, row.mape, wins[row.model_name], len(series[name]) < 30)
        for name, row in best_models.items()
    }


def test_simple_series_produce_known_forecasts(spark, data, output_dir):
    folder = data(
        capacity_readings=[
            *readings("constant", [0.1] * 30),
            *readings("line", [10 + 0.5 * day for day in range(30)]),
            *readings("too short for a trend", [10 + 0.5 * day for day in range(29)]),
            *readings("falling", [100.0 - 2 * day for day in range(30)]),
            *readings("step after training", [0.1] * 24 + [0.7] * 6),
            *readings("zeros", [0.0] * 30),
            *readings("lone", [7.0]),
        ]
    )
    results = collect_by_key(
        forecasting.forecast_capacity(spark, folder, output_dir),
        "cluster_name",
        "forecast_date",
    )
    day_140 = {
        name: (row.selected_model, row.forecast_used_tb)
        for (name, date), row in results.items()
        if date == nth_day(140)
    }
    assert day_140 == {
        "constant": ("naive", 0.1),
        "line": ("holt_linear", 80.0),
        "too short for a trend": ("naive", 24.0),
        "falling": ("holt_linear", 0.0),
        "step after training": ("naive", 0.7),
        "zeros": ("naive", 0.0),
        "lone": ("naive", 7.0),
    }
    assert [results["line", nth_day(day)].breach_80_flag for day in (139, 140)] == [
        False,
        True,
    ]
    assert results["line", nth_day(209)].forecast_utilization_pct > 100
    assert (
        OutputFolder(spark, output_dir).read(tables.MODEL_BACKTEST_RESULTS).count()
        == 5 * 4 + 2
    )


def test_policy_sets_horizon_minimum_history_and_grid(spark, data):
    rng = random.Random(3)
    noisy_series = [50 + math.sin(day / 3) + rng.random() for day in range(12)]
    folder = data(
        capacity_readings=readings("line", map(float, range(12)))
        + readings("walk", noisy_series)
    )
    policy = Policy(horizon_days=7, min_history=10)
    line_rows = collect_records(
        forecasting.forecast_capacity(spark, folder, policy=policy).filter(
            "cluster_name = 'line'"
        )
    )
    assert sorted(row.forecast_used_tb for row in line_rows) == list(range(12, 19))
    coarse, fine = (
        collect_by_key(
            forecasting.fit_exp_smoothing(
                spark, folder, Policy(min_history=10, weight_steps=steps)
            ),
            "cluster_name",
        )
        for steps in (10, 100)
    )
    assert fine["walk"].sse < coarse["walk"].sse


def test_fit_is_independent_of_other_series_in_batch(spark):
    rng = random.Random(5)
    rows = [
        (series_id, [str(rng.gauss(step, 3)) for step in range(rng.randrange(2, 60))])
        for series_id in range(700)
    ]

    def fit_batch(batch_rows):
        df = make_df(spark, "id bigint, texts array<string>", batch_rows).coalesce(1)
        values = F.col("texts").cast("array<double>")
        lengths = F.expr("if(id % 7 = 0, array(), array(2, size(texts)))")
        return {
            row["id"]: row
            for row in collect_dicts(
                df.select("id", smoothing_fits(values, lengths, True, 10))
            )
        }

    all_fits = fit_batch(rows)
    subset_fits = fit_batch(rows[::-50])
    assert subset_fits == {series_id: all_fits[series_id] for series_id in subset_fits}


@pytest.mark.parametrize(
    "job",
    [
        forecasting.fit_holt_linear,
        forecasting.backtest_models,
        forecasting.rolling_origin_backtest,
        forecasting.model_performance,
        forecasting.forecast_capacity,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_tuned_weights_match_or_beat_fine_grid_search(
    spark, folder, series, simple_fits, holt_fits
):
    results = collect_by_key(
        forecasting.tune_smoothing_weights(spark, folder), "cluster_name", "model_name"
    )
    assert results.keys() == {
        (name, model) for name in holt_fits for model in MODELS[2:]
    }
    for (name, model), row in results.items():
        values = series[name]
        has_trend = model == "holt_linear"
        parameters = row.alpha, row.beta, row.initial_level, row.initial_trend
        predictions, level, trend = brute_force.smooth(values, *parameters)
        assert (row.beta is not None, row.initial_trend is not None) == (
            has_trend,
            has_trend,
        )
        assert 0 <= row.alpha <= 1 and 0 <= (row.beta or 0) <= 1
        assert row.sse == close(brute_force.squared_error(values, predictions))
        assert row.forecast_180d_tb == close(max(level + 180 * trend, 0))
        assert (
            row.sse
            <= brute_force.least_squared_error_in_hundredths(values, has_trend)
            * (1 + 1e-6)
            + 1e-9
        )
        coarse_sse = (holt_fits if has_trend else simple_fits)[name].sse
        assert row.coarse_sse == (0 if coarse_sse < 1e-6 else coarse_sse)
    assert any(round(row.alpha, 2) != row.alpha for row in results.values())


def test_backtest_supports_weight_refinement(spark, folder, fleet, series, backtests):
    def compute_training_sse(row):
        train, _ = brute_force.split(series[row.cluster_name])
        predictions, _, _ = brute_force.smooth(
            train, row.alpha, row.beta, row.initial_level, row.initial_trend
        )
        return brute_force.squared_error(train, predictions)

    refined = group_backtest_results(
        forecasting.backtest_models(spark, folder, policy=Policy(weight_refinements=4)),
        "cluster_name",
    )
    assert_holdout_backtests(refined, series)
    sse_reductions = [
        compute_training_sse(coarse) - compute_training_sse(fine)
        for name in refined
        for coarse, fine in zip(backtests[name][2:], refined[name][2:])
    ]
    assert min(sse_reductions) > -1e-6
    assert max(sse_reductions) > 1e-3 or folder != fleet
