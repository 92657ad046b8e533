"""Build a capacity history for each cluster from the storage systems' daily reports.

A *history* has one row per `cluster_name` and `date`, with a non-null `used_capacity_tb` as well as
`usable_capacity_tb` and `net_new_storage_tb`. Reports are first pre-aggregated by day on the map side. This
leaves at most one row per cluster and calendar day regardless of reporting frequency, so a cluster fits in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import percent
from brimwatch.vocabulary import THRESHOLDS

REPORT_DAY_KEY = ("cluster_name", "reading_date")
_MEASURE_COLUMNS = ("used_capacity_tb", "usable_capacity_tb", "net_new_storage_tb")


def get_latest_reports(readings: DataFrame) -> DataFrame:
    """Return the report with the highest id per cluster-day. It fully replaces earlier ones, even with nulls."""
    latest_values = [
        F.expr(f"max_by({name}, reading_id) AS {name}")
        for name in (*_MEASURE_COLUMNS, "reported_at")
    ]
    return readings.groupBy(*REPORT_DAY_KEY).agg(
        F.expr("max(reading_id) AS reading_id"), *latest_values
    )


def to_history(cluster_days: DataFrame, date_column: str = "date") -> DataFrame:
    """Convert measured or estimated capacity, with one row per cluster and `date_column`, to a history."""
    return cluster_days.filter("used_capacity_tb IS NOT NULL").selectExpr(
        "cluster_name", f"{date_column} AS date", *_MEASURE_COLUMNS
    )


def build_measured_history(readings: DataFrame) -> DataFrame:
    """Build a history from validated readings, using the latest report for each cluster-day."""
    return to_history(get_latest_reports(readings), "reading_date")


def with_utilization(history: DataFrame) -> DataFrame:
    """Add `utilization_pct`, relative to each day's usable capacity."""
    return history.withColumn(
        "utilization_pct", percent("used_capacity_tb", "usable_capacity_tb")
    )


def threshold_alerts(history: DataFrame) -> DataFrame:
    """Return one alert per cluster, threshold and run of consecutive observed days at or above that threshold.

    Uses gaps-and-islands grouping: the days in a run and the day that clears it all have the same count of
    preceding days below the threshold.
    """
    preceding_days_window = "PARTITION BY cluster_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    days_with_run_ids = (
        with_utilization(history)
        .filter("utilization_pct IS NOT NULL")
        .withColumns(
            {
                f"run_{threshold}": F.expr(
                    f"count_if(utilization_pct < {threshold}) OVER ({preceding_days_window})"
                )
                for threshold in THRESHOLDS
            }
        )
    )
    stack_args = ", ".join(f"{threshold}, run_{threshold}" for threshold in THRESHOLDS)
    unpivoted = days_with_run_ids.selectExpr(
        "*", f"stack({len(THRESHOLDS)}, {stack_args}) AS (threshold_pct, run)"
    )
    alerts = unpivoted.groupBy("cluster_name", "threshold_pct", "run").agg(
        F.expr("min(date) AS opened_date"),
        F.expr(
            "max(date) FILTER (WHERE utilization_pct < threshold_pct) AS cleared_date"
        ),
        F.expr("count_if(utilization_pct >= threshold_pct) AS days_observed"),
        F.expr("max(utilization_pct) AS peak_utilization_pct"),
    )
    return alerts.filter("days_observed > 0").drop("run")
