"""Backtest, select and forecast with four models across a large number of daily time series.

A *series* row holds one key's `values` and `dates` as arrays in date order. There is at most one element per
calendar day, so rows stay small at any data volume. Models use array positions only, ignoring gaps between
dates. Every model reduces to a level and a trend, so all four share the same scoring and forecasting
expressions. Model selection reshuffles only the scores, not the arrays.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.capacity import forecast_headroom_columns
from brimwatch.functions.columns import floor_at_zero, normal_tail
from brimwatch.functions.smoothing import smoothing_fits
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.tables import FORECAST_RESULTS
from brimwatch.vocabulary import HORIZONS, MODELS, MOVING_AVERAGE_DAYS, THRESHOLDS

NAIVE, MOVING_AVERAGE, EXP_SMOOTHING, HOLT_LINEAR = MODELS
ERROR_METRICS = ("mae", "rmse", "mape")
MODEL_PARAMETERS = ("alpha", "beta", "initial_level", "initial_trend")
SCORECARD_COLUMNS = (
    "model_name",
    *ERROR_METRICS,
    "selected_model_flag",
    *MODEL_PARAMETERS,
)

# Half-width of a 95% prediction interval, in standard deviations.
_Z_SCORE_95 = 1.96

# (steps, refinements) for the two grid searches that `tune_smoothing` compares.
_COARSE_SEARCH = (10, 0)
_FINE_SEARCH = (100, 6)
# A sum of squared errors below this is rounding noise.
_SSE_TOLERANCE = 1e-6


def to_series(
    points: DataFrame, key: str, value_column: str, **aggregates: Column
) -> DataFrame:
    """Build one series row per `key` from one row per key and `date` with a non-null `value_column`."""
    grouped = points.groupBy(key).agg(
        F.expr(f"sort_array(collect_list((date, {value_column}))) AS points"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return grouped.selectExpr(
        key,
        f"points.{value_column} AS values",
        "points.date AS dates",
        "bigint(size(points)) AS value_count",
        *aggregates,
    )


def build_capacity_series(history: DataFrame) -> DataFrame:
    """Build each cluster's series of used TB, with its first non-null and its latest usable capacity."""
    return to_series(
        history,
        "cluster_name",
        "used_capacity_tb",
        last_date=F.max("date"),
        usable_capacity_tb=F.expr(
            "min_by(usable_capacity_tb, date) FILTER (WHERE usable_capacity_tb IS NOT NULL)"
        ),
        latest_usable_tb=F.max_by("usable_capacity_tb", "date"),
    )


def fit_smoothing(
    series: DataFrame, has_trend: bool, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the series with enough history, adding their fitted smoothing parameters, states and `sse`."""
    fits = smoothing_fits(
        "values",
        F.array("value_count"),
        has_trend,
        policy.weight_steps,
        policy.weight_refinements,
    )
    return series.filter(f"value_count >= {policy.min_history}").select(
        "*", F.inline(fits)
    )


def tune_smoothing(
    series: DataFrame, key: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the fine grid search fit and the `coarse_sse` for each smoothing model and series with enough history.

    The error can have several local minima, so the fine search covers the whole range before refining.
    """

    def fit_model(name: str) -> Column:
        fit = partial(
            smoothing_fits, "values", F.array("value_count"), name == HOLT_LINEAR
        )
        fine_fit = fit(*_FINE_SEARCH)[0]
        coarse_fit = fit(*_COARSE_SEARCH)[0]
        return F.struct(
            F.lit(name).alias("model_name"),
            fine_fit.alias("fit"),
            coarse_fit.alias("coarse"),
        )

    # The fine search is CPU-heavy for its input size, so Spark would otherwise create too few tasks.
    num_partitions = series.sparkSession.sparkContext.defaultParallelism
    eligible_series = series.filter(f"value_count >= {policy.min_history}").repartition(
        num_partitions, F.xxhash64(key)
    )
    fits = eligible_series.select(
        key,
        "value_count",
        F.inline(F.array(fit_model(EXP_SMOOTHING), fit_model(HOLT_LINEAR))),
    )
    has_trend = F.col("model_name") == HOLT_LINEAR
    return fits.select("*", "fit.*").select(
        key,
        "model_name",
        "value_count",
        "alpha",
        F.when(has_trend, F.col("beta")).alias("beta"),
        "initial_level",
        F.when(has_trend, F.col("initial_trend")).alias("initial_trend"),
        "sse",
        F.expr(f"if(coarse.sse < {_SSE_TOLERANCE}, 0d, coarse.sse) AS coarse_sse"),
        _project_usage(HORIZONS[-1]).alias(f"forecast_{HORIZONS[-1]}d_tb"),
    )


def _moving_average_sql(count: str) -> str:
    """Return SQL for the moving average after `count` values. It is exact for constant values, preserving ties."""
    last_value = f"element_at(values, int({count}))"
    window_size = f"int(least({count}, {MOVING_AVERAGE_DAYS}))"
    window = f"slice(values, int({count}) - {window_size} + 1, {window_size})"
    return f"{last_value} + aggregate({window}, 0d, (total, value) -> total + (value - {last_value})) / {window_size}"


def _model_struct_sql(
    name: str, level: str, trend: str = "0d", **parameters: str
) -> str:
    fields = ", ".join(
        f"{parameters.get(field, 'double(NULL)')} AS {field}"
        for field in MODEL_PARAMETERS
    )
    return (
        f"struct('{name}' AS model_name, {level} AS level, {trend} AS trend, {fields})"
    )


def _baseline_models_sql(count: str) -> str:
    naive_model = _model_struct_sql(NAIVE, f"element_at(values, int({count}))")
    return f"array({naive_model}, {_model_struct_sql(MOVING_AVERAGE, _moving_average_sql(count))})"


def _with_fitted_models(series: DataFrame, origins: str, policy: Policy) -> DataFrame:
    """Add `fitted`, an array of the models fitted at each training length in the SQL array `origins`.

    Each element holds `train_count` and the array `models`, in the order of `MODELS`. Smoothing models
    are not fitted for series with too little history and have a null level.
    """
    simple_fit = "get(simple_fits, i)"
    holt_fit = "get(holt_fits, i)"
    simple_model = _model_struct_sql(
        EXP_SMOOTHING,
        f"{simple_fit}.final_level",
        alpha=f"{simple_fit}.alpha",
        initial_level=f"{simple_fit}.initial_level",
    )
    holt_model = _model_struct_sql(
        HOLT_LINEAR,
        f"{holt_fit}.final_level",
        f"{holt_fit}.final_trend",
        **{name: f"{holt_fit}.{name}" for name in MODEL_PARAMETERS},
    )
    models = f"concat({_baseline_models_sql('n')}, array({simple_model}, {holt_model}))"
    train_counts = F.expr(
        f"if(value_count >= {policy.min_history}, {origins}, array())"
    )
    return (
        series.withColumns(
            {
                "simple_fits": smoothing_fits(
                    "values",
                    train_counts,
                    False,
                    policy.weight_steps,
                    policy.weight_refinements,
                ),
                "holt_fits": smoothing_fits(
                    "values",
                    train_counts,
                    True,
                    policy.weight_steps,
                    policy.weight_refinements,
                ),
            }
        )
        .withColumn(
            "fitted",
            F.expr(
                f"transform({origins}, (n, i) -> (n AS train_count, {models} AS models))"
            ),
        )
        .drop("simple_fits", "holt_fits")
    )


def _train_count_sql(policy: Policy) -> str:
    return f"greatest(1, bigint(value_count * {policy.train_share}))"


def _explode_candidate_models(
    splits: DataFrame, test_count: str, policy: Policy
) -> DataFrame:
    """Explode rows with `train_count` and `models` into one row per candidate model, with the test `actuals`.

    Series with too little history get only the naive model. A single-value series is tested on that same value.
    """
    return splits.selectExpr(
        "* EXCEPT (models)",
        f"value_count < {policy.min_history} AS limited_history",
        f"slice(values, int(least(train_count + 1, value_count)), int({test_count})) AS actuals",
        f"inline(if(value_count < {policy.min_history}, slice(models, 1, 1), models))",
    )


def _with_error_metrics(
    candidates: DataFrame, prediction_sql: str = "level + (past.seen + 1) * trend"
) -> DataFrame:
    """Add `test_count` and `ERROR_METRICS` in a single pass over `actuals`. MAPE skips actuals of 0.

    `prediction_sql` predicts the next value, by default from the training values only. It may reference
    `past.seen`, the number of test values so far, and `past.level` and `past.trend`, which update after each one.
    """
    error = f"(actual - ({prediction_sql}))"
    one_step_error = "(actual - (past.level + past.trend))"
    totals_sql = f"""aggregate(
        actuals,
        (0 AS seen, level, trend, 0d AS absolute, 0d AS squared, 0d AS relative),
        (past, actual) -> (
            past.seen + 1 AS seen,
            actual - (1 - alpha) * {one_step_error} AS level,
            past.trend + alpha * coalesce(beta, 0) * {one_step_error} AS trend,
            past.absolute + abs({error}) AS absolute,
            past.squared + pow({error}, 2) AS squared,
            past.relative + if(actual = 0, 0, abs({error} / actual)) AS relative))"""
    return candidates.withColumn("totals", F.expr(totals_sql)).selectExpr(
        "* EXCEPT (totals)",
        "bigint(totals.seen) AS test_count",
        "totals.absolute / totals.seen AS mae",
        "sqrt(totals.squared / totals.seen) AS rmse",
        "try_divide(totals.relative, size(array_remove(actuals, 0d))) * 100 AS mape",
    )


def _flag_best_model(scored: DataFrame, *group_keys: str) -> DataFrame:
    """Flag the model with the lowest MAPE in each group, or the lowest RMSE if all actuals are 0."""
    complexity_rank = F.array_position(F.lit(list(MODELS)), F.col("model_name"))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.coalesce("mape", "rmse").asc_nulls_last(), complexity_rank
    )
    return scored.withColumn(
        "selected_model_flag", F.row_number().over(rank_window) == 1
    )


def _build_holdout_candidates(
    series: DataFrame, policy: Policy, refit: bool = False
) -> DataFrame:
    origins = f"array({_train_count_sql(policy)}{', value_count' if refit else ''})"
    splits = _with_fitted_models(series, origins, policy).selectExpr(
        "*", "fitted[0].train_count AS train_count", "fitted[0].models AS models"
    )
    return _explode_candidate_models(splits, "value_count", policy)


def backtest(series: DataFrame, key: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return `SCORECARD_COLUMNS` per series and model, training on the earliest values and testing on the rest."""
    return _flag_best_model(
        _with_error_metrics(_build_holdout_candidates(series, policy)), key
    )


def backtest_and_refit(
    series: DataFrame, key: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the `backtest` results with each model's `final_level` and `final_trend` refitted on the full series.

    Both fits are computed in one pass over the values, and the result contains no arrays.
    """
    refit = "filter(fitted[1].models, model -> model.model_name = model_name)[0]"
    scored = _with_error_metrics(
        _build_holdout_candidates(series, policy, refit=True)
    ).selectExpr(
        "* EXCEPT (values, dates, fitted, actuals)",
        "element_at(values, -1) AS last_value",
        f"{refit}.level AS final_level",
        f"{refit}.trend AS final_trend",
    )
    return _flag_best_model(scored, key)


def baseline_backtest(series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Backtest only the two baseline models, which need no fitting, and add `first_test_date`."""
    splits = series.selectExpr(
        "*", f"{_train_count_sql(policy)} AS train_count"
    ).selectExpr(
        "*",
        f"{_baseline_models_sql('train_count')} AS models",
        "element_at(dates, int(least(train_count + 1, value_count))) AS first_test_date",
    )
    return _with_error_metrics(_explode_candidate_models(splits, "value_count", policy))


def one_step_backtest(
    series: DataFrame, key: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest one step ahead, updating model state after each test value. Smoothing parameters stay fixed."""
    prediction_sql = f"""CASE model_name
        WHEN '{NAIVE}' THEN element_at(values, int(train_count + past.seen))
        WHEN '{MOVING_AVERAGE}' THEN {_moving_average_sql("train_count + past.seen")}
        ELSE past.level + past.trend
    END"""
    return _flag_best_model(
        _with_error_metrics(_build_holdout_candidates(series, policy), prediction_sql),
        key,
    )


def rolling_origin_backtest(
    series: DataFrame, key: str, policy: Policy = DEFAULT_POLICY, step: int = 30
) -> DataFrame:
    """Repeat the model selection of `backtest` every `step` values, scoring on the next `step` values."""
    eligible_series = series.filter(f"value_count >= {policy.min_history + step}")
    origins = f"sequence({policy.min_history}L, value_count - {step}, {step})"
    splits = _with_fitted_models(eligible_series, origins, policy).selectExpr(
        "* EXCEPT (fitted)", "inline_outer(fitted)"
    )
    dated_splits = splits.selectExpr(
        "*", "element_at(dates, int(train_count)) AS origin_date"
    )
    return _flag_best_model(
        _with_error_metrics(_explode_candidate_models(dated_splits, str(step), policy)),
        key,
        "train_count",
    )


def _project_usage(days_ahead: int | str) -> Column:
    return floor_at_zero(F.expr(f"final_level + {days_ahead} * final_trend"))


def build_daily_forecast(
    backtests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast uncapped daily usage with the models that `backtest_and_refit` selected for `build_capacity_series`."""
    forecast_days = backtests.filter("selected_model_flag").selectExpr(
        "*",
        "model_name AS selected_model",
        f"explode(sequence(1, {policy.horizon_days})) AS days_ahead",
    )
    projected = forecast_days.withColumns(
        {
            "forecast_date": F.date_add("last_date", "days_ahead"),
            "forecast_used_tb": _project_usage("days_ahead"),
        }
    )
    return projected.withColumns(forecast_headroom_columns()).select(
        *FORECAST_RESULTS.columns
    )


def build_horizon_forecast(backtests: DataFrame) -> DataFrame:
    """Return one row per cluster with the values of `build_daily_forecast` at the planning horizons."""
    return backtests.filter("selected_model_flag").select(
        "cluster_name",
        "value_count",
        "last_date",
        F.col("last_value").alias("current_used_tb"),
        F.col("model_name").alias("selected_model"),
        *(_project_usage(days).alias(f"forecast_{days}d_tb") for days in HORIZONS),
    )


def _explode_horizons(rows: DataFrame) -> DataFrame:
    return rows.withColumn("horizon_days", F.explode(F.lit(list(HORIZONS))))


def compare_models(series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each model's forecast and the spread across models, per cluster and planning horizon."""
    forecast_columns = (
        "naive_tb",
        "moving_average_tb",
        "exp_smoothing_tb",
        "holt_linear_tb",
    )
    fitted = _with_fitted_models(series, "array(value_count)", policy).selectExpr(
        "*", "fitted[0].models AS models"
    )
    projected = _explode_horizons(fitted).withColumns(
        {
            name: floor_at_zero(
                F.expr(f"models[{index}].level + horizon_days * models[{index}].trend")
            )
            for index, name in enumerate(forecast_columns)
        }
    )
    return projected.select(
        "cluster_name",
        "horizon_days",
        F.date_add("last_date", "horizon_days").alias("forecast_date"),
        *forecast_columns,
        (F.greatest(*forecast_columns) - F.least(*forecast_columns)).alias("spread_tb"),
    )


def estimate_breach_probability(
    series: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the 95% prediction interval and probability of reaching the top threshold, per cluster and horizon.

    Uses the Holt linear model with additive-error variance (Hyndman et al., Forecasting with Exponential
    Smoothing, 2008). The sum over forecast steps is computed in closed form.
    """
    variance_factor = """1 + alpha * alpha * (horizon_days - 1)
        * (1 + beta * horizon_days + beta * beta * horizon_days * (2 * horizon_days - 1) / 6)"""
    moments = _explode_horizons(fit_smoothing(series, True, policy)).selectExpr(
        "cluster_name",
        "horizon_days",
        "latest_usable_tb AS usable_capacity_tb",
        "final_level + horizon_days * final_trend AS expected_tb",
        f"sqrt(sse / value_count * ({variance_factor})) AS std_tb",
    )
    usable_tb = F.col("usable_capacity_tb")
    expected_tb = F.col("expected_tb")
    std_tb = F.col("std_tb")
    threshold_tb = usable_tb * (THRESHOLDS[-1] / 100)
    zero_variance_probability = (expected_tb >= threshold_tb).cast("double")
    probability = F.coalesce(
        normal_tail(F.try_divide(threshold_tb - expected_tb, std_tb)),
        zero_variance_probability,
    )
    return moments.withColumns(
        {
            "lower_tb": floor_at_zero(expected_tb - _Z_SCORE_95 * std_tb),
            "upper_tb": floor_at_zero(expected_tb + _Z_SCORE_95 * std_tb),
            f"probability_{THRESHOLDS[-1]}": F.when(usable_tb > 0, probability),
        }
    )


def summarize_model_performance(backtests: DataFrame) -> DataFrame:
    """Return the selected rows of a stored or checkpointed backtest, with how often each model was selected."""
    selected_models = backtests.filter("selected_model_flag").drop(
        "selected_model_flag"
    )
    # Small enough to broadcast: one row per model.
    selection_counts = F.broadcast(
        selected_models.groupBy("model_name").agg(F.count("*").alias("model_wins"))
    )
    return selected_models.join(selection_counts, "model_name")
