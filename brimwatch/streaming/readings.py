"""Streaming jobs for storage system capacity reports.

A late or restated report can change any result derived from its cluster's history. Each micro-batch
therefore upserts its reports into the stored daily readings and recomputes results only for the
clusters whose data actually changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brimwatch.operators import forecasting, readings
from brimwatch.plans.incremental import DAILY_READINGS, merge_reports
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.sources.arrivals import checkpoint_incoming
from brimwatch.sources.batches import Batch, BatchStore
from brimwatch.sources.folders import stream_input
from brimwatch.streaming.sink import start
from brimwatch.tables import CAPACITY_READINGS, Table

# A batch replaces all rows for a cluster. A cluster with no results gets a tombstone row with only its name set.
THRESHOLD_ALERTS = Table(
    "threshold_alerts",
    """cluster_name string, threshold_pct int, opened_date date, cleared_date date, days_observed bigint,
    peak_utilization_pct double""",
    key=("cluster_name",),
)
FORECAST_OUTLOOK = Table(
    "forecast_outlook",
    """cluster_name string, value_count bigint, last_date date, current_used_tb double, selected_model string,
    forecast_30d_tb double, forecast_90d_tb double, forecast_180d_tb double""",
    key=("cluster_name",),
)


def _start_history_stream(
    reports_df: DataFrame,
    store: BatchStore,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch: Batch, incoming_df: DataFrame) -> None:
        merge_reports(batch, incoming_df)
        changed = checkpoint_incoming(
            batch.changes(DAILY_READINGS).select("cluster_name").distinct(),
            ["cluster_name"],
        )
        history_df = readings.to_history(
            changed.stored(batch, DAILY_READINGS), "reading_date"
        )
        batch.write(
            table, changed.rows.join(transform(history_df), "cluster_name", "left")
        )

    return start(reports_df, store, process_batch, every)


def start_threshold_alert_stream(
    reports_df: DataFrame, store: BatchStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that opens, updates, clears and retracts the alerts returned by `read_current_alerts`."""
    return _start_history_stream(
        reports_df, store, THRESHOLD_ALERTS, readings.threshold_alerts, every
    )


def read_current_alerts(store: BatchStore) -> DataFrame:
    """Return all open and cleared alerts that have not been retracted."""
    return store.read(THRESHOLD_ALERTS).filter("threshold_pct IS NOT NULL")


def start_forecast_stream(
    reports_df: DataFrame,
    store: BatchStore,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that reselects and refits models to update the forecasts returned by `read_current_outlook`."""

    def build_outlook(history_df: DataFrame) -> DataFrame:
        series_df = forecasting.build_capacity_series(history_df)
        return forecasting.build_horizon_forecast(
            forecasting.backtest_and_refit(series_df, "cluster_name", policy)
        )

    return _start_history_stream(
        reports_df, store, FORECAST_OUTLOOK, build_outlook, every
    )


def read_current_outlook(store: BatchStore) -> DataFrame:
    """Return the latest forecast for each cluster that has historical readings."""
    return store.read(FORECAST_OUTLOOK).filter("value_count IS NOT NULL")


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one alert per continuous period in which a cluster is at or above a threshold, with its cleared date.

    A late or restated report can shift, split or retract an alert.
    """
    store = BatchStore(spark, output_dir)
    start_threshold_alert_stream(
        stream_input(spark, data_dir, CAPACITY_READINGS), store
    ).awaitTermination()
    return read_current_alerts(store)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each cluster's best model and its forecast at the planning horizons, refreshed with each new report."""
    store = BatchStore(spark, output_dir)
    start_forecast_stream(
        stream_input(spark, data_dir, CAPACITY_READINGS), store, policy
    ).awaitTermination()
    return read_current_outlook(store)
