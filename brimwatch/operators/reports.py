"""Normalize legacy monthly CSV reports with varying layouts to a common schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.columns import percent
from brimwatch.functions.text import (
    split_csv_line,
    parse_csv_field,
    parse_finite_number,
    parse_month_or_date,
)
from brimwatch.operators.skew import lookup_join
from brimwatch.session import checkpoint
from brimwatch.vocabulary import INDEX_COLUMN_PREFIX

_AMOUNT_COLUMNS = ("usable_capacity_tb", "used_capacity_tb")
REPORT_COLUMNS = ("month", "cluster_name", "business_unit", *_AMOUNT_COLUMNS)


def _parse_headers(lines: DataFrame) -> DataFrame:
    column_names = F.transform(
        split_csv_line(F.col("line_text")),
        lambda field: F.coalesce(parse_csv_field(field), F.lit("")),
    )
    return lines.filter("line_no = 1").select(
        "report_file", column_names.alias("names")
    )


def _parse_cells(lines: DataFrame) -> DataFrame:
    """Add an `is_data` flag to every line and extract `REPORT_COLUMNS` from data lines as strings."""
    index_exprs = [
        f"int(array_position(names, '{name}')) - 1 AS {name}_place"
        for name in REPORT_COLUMNS
    ]
    layouts = checkpoint(_parse_headers(lines).selectExpr("report_file", *index_exprs))
    return (
        lookup_join(lines, layouts, ["report_file"], "left")
        .withColumn("is_data", F.expr("line_no != 1 AND line_text != ''"))
        .withColumn(
            "fields", F.when(F.col("is_data"), split_csv_line(F.col("line_text")))
        )
        .withColumns(
            {
                name: parse_csv_field(F.get("fields", f"{name}_place"))
                for name in REPORT_COLUMNS
            }
        )
    )


def normalize_reports(lines: DataFrame) -> DataFrame:
    """Return one typed row per data line, with the month as `YYYY-MM-01`. Unparseable values become null."""
    typed = (
        _parse_cells(lines)
        .filter("is_data")
        .withColumns(
            {
                "month": F.trunc(parse_month_or_date(F.col("month")), "month").cast(
                    "string"
                ),
                **{name: parse_finite_number(F.col(name)) for name in _AMOUNT_COLUMNS},
            }
        )
    )
    return typed.select("report_file", "line_no", *REPORT_COLUMNS)


def check_schemas(lines: DataFrame) -> DataFrame:
    """Check each report for missing columns, extra index columns, column order and non-numeric amounts."""
    non_numeric_counts = [
        F.count(name) - F.count(parse_finite_number(F.col(name)))
        for name in _AMOUNT_COLUMNS
    ]
    counts_by_report = (
        _parse_cells(lines)
        .groupBy("report_file")
        .agg(sum(non_numeric_counts).alias("non_numeric_cells"))
    )
    required_columns_sql = f"array({', '.join(map(repr, REPORT_COLUMNS))})"
    return (
        counts_by_report.join(_parse_headers(lines), "report_file", "left")
        .withColumn("names", F.expr("coalesce(names, array())"))
        .selectExpr(
            "report_file",
            f"array_join(array_except({required_columns_sql}, names), ',') AS missing_columns",
            f"bigint(size(filter(names, name -> startswith(lower(name), '{INDEX_COLUMN_PREFIX}')))) AS index_columns",
            f"names = {required_columns_sql} AS exact_order",
            "non_numeric_cells",
            f"names = {required_columns_sql} AND non_numeric_cells = 0 AS passed",
        )
    )


def check_dates(lines: DataFrame) -> DataFrame:
    """Count each report's month values that are missing, invalid or not the first day of a month."""
    counts = (
        _parse_cells(lines)
        .withColumn("day", parse_month_or_date(F.col("month")))
        .groupBy("report_file")
        .agg(
            F.expr("count_if(is_data) AS data_rows"),
            F.expr("count_if(is_data) - count(month) AS missing_months"),
            F.expr("count(month) - count(day) AS invalid_months"),
            F.expr("count_if(dayofmonth(day) != 1) AS mid_month_rows"),
        )
    )
    return counts.withColumn(
        "passed", F.expr("missing_months + invalid_months + mid_month_rows = 0")
    )


def compute_yoy_growth(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Compute year-over-year growth for each cluster and month in the normalized `reports` or daily `history`.

    Each month uses its latest day in the history, falling back to its last report row by file and line number.
    """
    amounts_sql = "struct(used_capacity_tb, usable_capacity_tb) AS amounts"
    measured = history.selectExpr(
        "cluster_name", "trunc(date, 'month') AS month", "date", amounts_sql
    )
    legacy = reports.dropna(
        subset=["cluster_name", "month", "used_capacity_tb"]
    ).selectExpr(
        "cluster_name", "date(month) AS month", "report_file", "line_no", amounts_sql
    )
    # Report rows have a null date, which sorts first, so measured rows take precedence.
    latest = F.max(F.struct("date", "report_file", "line_no", "amounts")).alias(
        "latest"
    )
    monthly = (
        measured.unionByName(legacy, allowMissingColumns=True)
        .groupBy("cluster_name", "month")
        .agg(latest)
    )
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = (
        Window.partitionBy("cluster_name").orderBy(month_index).rangeBetween(-12, -12)
    )
    source_sql = "nvl2(latest.date, 'readings', 'reports') AS source"
    return (
        monthly.selectExpr("cluster_name", "month", source_sql, "latest.amounts.*")
        .withColumn(
            "utilization_pct", percent("used_capacity_tb", "usable_capacity_tb")
        )
        .withColumn(
            "year_ago_used_tb", F.max("used_capacity_tb").over(prior_year_window)
        )
        .withColumn("yearly_growth_tb", F.expr("used_capacity_tb - year_ago_used_tb"))
        .withColumn(
            "yearly_growth_pct", percent("yearly_growth_tb", "year_ago_used_tb")
        )
    )
