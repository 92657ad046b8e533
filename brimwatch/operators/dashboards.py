"""Build the tables for the dashboard pages. `risk` is a table with one scored row per cluster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.capacity import severity, threshold_reached
from brimwatch.functions.columns import percent
from brimwatch.operators.readings import with_utilization
from brimwatch.operators.running import with_row_number
from brimwatch.vocabulary import CLUSTER_ATTRIBUTES, HORIZONS

# Maps each filterable column to the saved-view column that lists its selected values.
_VIEW_FILTER_COLUMNS = {
    "datacenter": "datacenters",
    "business_unit": "business_units",
    "storage_platform": "storage_platforms",
    "risk_level": "risk_levels",
}


def compute_portfolio_kpis(risk: DataFrame) -> DataFrame:
    """Return one row of executive KPIs. Utilization is a ratio of sums, so it is weighted by cluster capacity."""
    return risk.selectExpr(
        "count(*) AS total_clusters",
        "count_if(risk_level = 'Critical') AS critical_clusters",
        "count_if(risk_level = 'High') AS high_risk_clusters",
        "sum(usable_capacity_tb) AS total_usable_tb",
        "sum(current_used_tb) AS total_current_used_tb",
    ).withColumn(
        "portfolio_utilization_pct", percent("total_current_used_tb", "total_usable_tb")
    )


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Return the count and percentage of clusters at each risk level present in the data."""
    return (
        risk.groupBy("risk_level")
        .count()
        .select(
            "risk_level",
            severity("risk_level").alias("severity"),
            F.col("count").alias("cluster_count"),
            percent("count", risk.select(F.count("*")).scalar()).alias("share_pct"),
        )
    )


def rank_by_risk(risk: DataFrame) -> DataFrame:
    """Rank all clusters by risk level, then by forecast utilization at the last horizon."""
    forecast_columns = [f"forecast_{days}d_utilization_pct" for days in HORIZONS]
    output_columns = [
        "cluster_name",
        *CLUSTER_ATTRIBUTES,
        "current_utilization_pct",
        *forecast_columns,
        "days_until_85_pct",
        "risk_level",
        "recommended_action",
    ]
    rows = risk.select(*output_columns, severity("risk_level").alias("severity"))
    sort_order = ["severity", F.desc_nulls_last(forecast_columns[-1]), "cluster_name"]
    return with_row_number(rows, "risk_rank", sort_order).select(
        "risk_rank", *output_columns
    )


def slice_portfolio(risk: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per saved view, with totals over the clusters that match its filters.

    To avoid a cross join of views and clusters, clusters are aggregated into a cube over the four filter
    columns, and each view is joined to the cells it selects. A null or empty filter list selects the "all" cell.
    """
    count_exprs = {
        "cluster_count": "count(*)",
        "critical_clusters": "count_if(risk_level = 'Critical')",
        "history_rows": "sum(history_rows)",
        "forecast_rows": "sum(forecast_rows)",
    }
    metric_exprs = {
        **count_exprs,
        "total_usable_tb": "sum(usable_capacity_tb)",
        "total_current_used_tb": "sum(current_used_tb)",
    }
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in metric_exprs]
    # Null labels never match a filter value, so their cells are dropped and null can represent "all".
    is_addressable = " AND ".join(
        f"({column} IS NOT NULL OR grouping({column}) = 1)"
        for column in _VIEW_FILTER_COLUMNS
    )
    cube_cells = (
        risk.groupBy(*_VIEW_FILTER_COLUMNS)
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()))
        .cube(*_VIEW_FILTER_COLUMNS)
        .agg(F.expr(f"{is_addressable} AS addressable"), *sum_exprs)
        .filter("addressable")
        .select(F.struct(*_VIEW_FILTER_COLUMNS).alias("cell"), *metric_exprs)
    )
    exploded_views = views
    for column, list_column in _VIEW_FILTER_COLUMNS.items():
        values_sql = f"if(size({list_column}) > 0, array_distinct(array_compact({list_column})), array(NULL))"
        exploded_views = exploded_views.selectExpr(
            "*", f"explode({values_sql}) AS {column}"
        )
    matched_cells = exploded_views.select(
        "view_name", F.struct(*_VIEW_FILTER_COLUMNS).alias("cell")
    ).join(cube_cells, "cell")
    all_views = views.select("view_name").unionByName(
        matched_cells, allowMissingColumns=True
    )
    return (
        all_views.groupBy("view_name")
        .agg(*sum_exprs)
        .fillna(0, list(count_exprs))
        .select(
            "view_name",
            "cluster_count",
            "critical_clusters",
            "total_usable_tb",
            "total_current_used_tb",
            "history_rows",
            "forecast_rows",
        )
    )


def build_utilization_timeline(
    history: DataFrame, daily_forecast: DataFrame
) -> DataFrame:
    """Union actual and forecast utilization into one timeline, with the highest threshold reached on each date."""
    actual = with_utilization(history).selectExpr(
        "cluster_name", "date", "'actual' AS series", "utilization_pct"
    )
    forecast = daily_forecast.selectExpr(
        "cluster_name",
        "forecast_date AS date",
        "'forecast' AS series",
        "forecast_utilization_pct AS utilization_pct",
    )
    return actual.unionByName(forecast).withColumn(
        "threshold_reached", threshold_reached(F.col("utilization_pct"))
    )


def aggregate_monthly_free_capacity(daily_forecast: DataFrame) -> DataFrame:
    """Return the free TB on the last forecast day and the minimum free TB, per cluster and month."""
    non_null_days = daily_forecast.filter("forecast_free_capacity_tb IS NOT NULL")
    return non_null_days.groupBy(
        "cluster_name", F.trunc("forecast_date", "month").alias("month")
    ).agg(
        F.max("forecast_date").alias("last_forecast_date"),
        F.max_by("forecast_free_capacity_tb", "forecast_date").alias(
            "month_end_free_tb"
        ),
        F.min("forecast_free_capacity_tb").alias("min_free_tb"),
    )


def compare_write_load_to_utilization(
    cluster_days: DataFrame, history: DataFrame, risk: DataFrame
) -> DataFrame:
    """Return each cluster's mean write rate and mean utilization over the days present in both inputs."""
    matched_days = cluster_days.join(
        with_utilization(history), ["cluster_name", "date"]
    )
    return (
        matched_days.groupBy("cluster_name")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("avg_disk_write_kbps").alias("avg_disk_write_kbps"),
            F.avg("utilization_pct").alias("avg_utilization_pct"),
            F.max("vm_count").alias("vm_count"),
        )
        .join(risk.select("cluster_name", "risk_level"), "cluster_name")
    )


def get_top_writers(vm_rates: DataFrame, risk: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` VMs by `avg_disk_write_kbps` for each Critical or High cluster.

    The rank limit is applied map-side and cluster totals are aggregated separately, so a skewed cluster
    that hosts much of the fleet is never shuffled whole into one partition.
    """
    at_risk_clusters = risk.filter("risk_level IN ('Critical', 'High')").select(
        "cluster_name", "risk_level"
    )
    cluster_totals = vm_rates.groupBy("cluster_name").agg(
        F.sum("avg_disk_write_kbps").alias("cluster_total")
    )
    rank_window = Window.partitionBy("cluster_name").orderBy(
        F.desc("avg_disk_write_kbps"), "vm_id"
    )
    top_vms = vm_rates.withColumn(
        "driver_rank", F.row_number().over(rank_window)
    ).filter(f"driver_rank <= {top_n}")
    return (
        top_vms.join(cluster_totals, "cluster_name")
        .join(at_risk_clusters, "cluster_name")
        .select(
            "cluster_name",
            "driver_rank",
            "vm_id",
            "risk_level",
            "avg_disk_write_kbps",
            percent("avg_disk_write_kbps", "cluster_total").alias("write_share_pct"),
        )
    )
