"""Jobs that fit and evaluate models of each cluster's measured capacity and generate forecasts."""

from pyspark.sql import DataFrame, SparkSession

from brimwatch.operators import forecasting, summaries, workload
from brimwatch.operators.forecasting import (
    ERROR_METRICS,
    MODEL_PARAMETERS,
    SCORECARD_COLUMNS,
)
from brimwatch.plans import stages
from brimwatch.plans.inputs import Inputs
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint


def history_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the observed days, gaps and staleness of each cluster's history.

    The models assume daily observations, so gaps cause them to overestimate the slope of a trend.
    """
    return summaries.compute_coverage(
        Inputs(spark, data_dir).history, "cluster_name", policy
    )


def fit_exp_smoothing(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit simple exponential smoothing to each cluster with enough history.

    Returns alpha, the initial and final levels, and the SSE. The forecast for any horizon is `final_level`.
    """
    fits = forecasting.fit_smoothing(Inputs(spark, data_dir).series, False, policy)
    return fits.select(
        "cluster_name", "value_count", "alpha", "initial_level", "final_level", "sse"
    )


def fit_holt_linear(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit Holt's linear trend model to each cluster with enough history.

    Returns the smoothing weights, the initial and final states, and the SSE. The forecast h days ahead is
    `final_level + h * final_trend`.
    """
    fits = forecasting.fit_smoothing(Inputs(spark, data_dir).series, True, policy)
    return fits.select(
        "cluster_name",
        "value_count",
        *MODEL_PARAMETERS,
        "final_level",
        "final_trend",
        "sse",
    )


def tune_smoothing_weights(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Tune the weights of both smoothing models and compare the error with a grid search in steps of 0.1.

    If the improvement justifies roughly 100x the compute, use the same search for backtests and forecasts by setting
    `weight_steps=100` and `weight_refinements=6`. Refinements alone are cheap and often give most of the improvement.
    """
    return forecasting.tune_smoothing(
        Inputs(spark, data_dir).series, "cluster_name", policy
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each cluster's train/test split and the error metrics of the two baseline models.

    The baselines are the benchmark for the smoothing models. They need no fitting and are much cheaper to compute.
    """
    return forecasting.baseline_backtest(
        Inputs(spark, data_dir).series, policy
    ).selectExpr(
        "cluster_name",
        "model_name",
        "train_count",
        "test_count",
        "first_test_date",
        "limited_history",
        "level AS prediction",
        *ERROR_METRICS,
    )


def backtest_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest the models on the held-out end of each history and return error metrics per cluster and model.

    The model with the lowest MAPE is flagged, with ties going to the simpler model. Only `naive` is evaluated for
    short histories.
    """
    return stages.backtest(
        PipelineRun(spark, output_dir, policy),
        Inputs(spark, data_dir, verify=True).history,
    )


def one_step_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest daily one-step-ahead forecasts, updating the models with each test value after predicting it."""
    scores = forecasting.one_step_backtest(
        Inputs(spark, data_dir).series, "cluster_name", policy
    )
    return scores.select("cluster_name", *SCORECARD_COLUMNS, "test_count")


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the models from a new origin every 30 observations, evaluating on the next 30.

    If the best model changes between origins, its selection is likely due to noise.
    """
    scores = forecasting.rolling_origin_backtest(
        Inputs(spark, data_dir).series, "cluster_name", policy
    )
    return scores.select(
        "cluster_name", "train_count", "origin_date", *SCORECARD_COLUMNS
    )


def backtest_vm_write_load(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the models on each VM's mean daily write rate to measure how predictable this growth driver is."""
    series = forecasting.to_series(
        workload.compute_daily_write_rates(Inputs(spark, data_dir).samples),
        "vm_id",
        "write_kbps",
    )
    return forecasting.backtest(series, "vm_id", policy).select(
        "vm_id", *SCORECARD_COLUMNS, "value_count"
    )


def model_performance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each cluster's best backtest result, with the number of clusters that selected the same model."""
    scores = forecasting.backtest(
        Inputs(spark, data_dir).series, "cluster_name", policy
    )
    scorecard = checkpoint(
        scores.select("cluster_name", *SCORECARD_COLUMNS, "limited_history")
    )
    best_models = forecasting.summarize_model_performance(scorecard)
    return best_models.select(
        "cluster_name", "model_name", *ERROR_METRICS, "model_wins", "limited_history"
    )


def forecast_capacity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast used and free TB, utilization and threshold flags per cluster and day.

    The best backtest model is refitted on the full history. Forecast usage may exceed capacity but is never
    negative.
    """
    return stages.forecast(
        PipelineRun(spark, output_dir, policy),
        Inputs(spark, data_dir, verify=True).history,
    )


def compare_model_forecasts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the forecasts of all four models per cluster and planning horizon.

    A large `spread_tb` means that the forecast is sensitive to the choice of model.
    """
    return forecasting.compare_models(Inputs(spark, data_dir).series, policy)


def breach_probability(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the probability of reaching 90% utilization per cluster and planning horizon.

    Includes a 95% prediction interval for the trend forecast. This distinguishes stable clusters from volatile
    ones with the same expected usage.
    """
    return forecasting.estimate_breach_probability(
        Inputs(spark, data_dir).series, policy
    )
