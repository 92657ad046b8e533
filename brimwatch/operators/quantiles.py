"""Compute exact, linearly interpolated quantiles for groups of any size. Nulls are ignored.

Small groups are collected into an array and sorted. Larger groups use iterative histogram refinement:
each pass finds the bin containing the target rank, and the next pass subdivides only that bin, until it
holds a single distinct value. Histograms are pre-aggregated on the map side and have a bounded number
of bins. Two passes usually suffice; more are needed only when very many values are close together.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.columns import sorted_quantile
from brimwatch.operators.skew import split_skewed_keys, salted_join
from brimwatch.session import checkpoint

# The first pass uses log-scale bins about 1.6% wide, fewer than 100,000 over the whole range of a double.
_MAGNITUDE_BIN = "floor(signum(value) * log1p(abs(value)) * 64)"
_NUM_EQUAL_WIDTH_BINS = 4_096


def compute_group_quantile(
    rows: DataFrame, keys: Sequence[str], column: str, quantile: float, max_values: int
) -> DataFrame:
    """Compute the `quantile` of `column` for each group with a non-null value, keeping the column name.

    No task sorts more than `max_values` values per group. Skew is detected on the first of `keys`.
    """
    non_skewed, skewed = split_skewed_keys(
        rows.filter(f"{column} IS NOT NULL"), keys[0], max_values
    )
    quantiles = _compute_quantile_by_sorting(non_skewed, keys, column, quantile)
    if skewed is None:
        return quantiles
    return quantiles.unionByName(
        large_group_quantiles(skewed, keys, {column: column}, quantile, max_values)
    )


def compute_global_quantile(
    rows: DataFrame,
    column: str,
    quantile: float,
    max_values: int,
    row_count: int | None = None,
) -> float | None:
    """Compute the `quantile` of `column` over an entire stored or checkpointed table.

    Pass `row_count`, if known, to avoid an extra scan.
    """
    if (rows.count() if row_count is None else row_count) > max_values:
        return large_group_quantiles(
            rows, [], {column: column}, quantile, max_values
        ).first()[0]
    return _compute_quantile_by_sorting(rows, [], column, quantile).first()[0]


def _compute_quantile_by_sorting(
    rows: DataFrame, keys: Sequence[str], column: str, quantile: float
) -> DataFrame:
    sorted_values = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias(column)
    )
    return sorted_values.withColumn(column, sorted_quantile(column, quantile))


def large_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, str],
    quantile: float,
    max_values: int,
) -> DataFrame:
    """Compute the `quantile` of several columns by histogram refinement, for each group with a non-null value.

    `wanted` maps each output column to its source column. The passes over `rows` run eagerly.
    """
    group_keys = [*keys, "measure"]
    source_columns = [F.col(source).alias(name) for name, source in wanted.items()]
    values = rows.unpivot(list(keys), source_columns, "measure", "value").filter(
        "value IS NOT NULL"
    )

    group_size = F.sum("size").over(Window.partitionBy(*group_keys))
    histogram = _build_histogram(
        values, group_keys, F.expr(_MAGNITUDE_BIN)
    ).withColumns(
        {
            "position": (group_size - 1) * float(quantile),
            "next_value": F.lit(None).cast("double"),
        }
    )
    target_bins = checkpoint(_find_bin_at_rank(histogram, group_keys))

    refined_bin = F.expr(
        f"if(size <= {max_values}, value, floor((value - low) / (high - low) * {_NUM_EQUAL_WIDTH_BINS}))"
    )
    while (
        max_bin_size := target_bins.filter("low < high").agg(F.max("size")).first()[0]
    ):
        values_in_bin = salted_join(
            values, target_bins.filter("low < high"), group_keys
        ).filter("value BETWEEN low AND high")
        histogram = _build_histogram(
            values_in_bin, [*group_keys, "position", "next_value"], refined_bin
        )
        target_bins = checkpoint(
            target_bins.filter("low = high").unionByName(
                _find_bin_at_rank(histogram, group_keys)
            )
        )
        if max_bin_size <= max_values:
            break

    interpolation_sql = "if(position <= size - 1, low, low + (next_value - low) * (position - floor(position)))"
    quantile_columns = [
        F.expr(f"max({interpolation_sql}) FILTER (WHERE measure = '{name}') AS {name}")
        for name in wanted
    ]
    return target_bins.groupBy(*keys).agg(*quantile_columns)


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return values.groupBy(*keys, bin_expr.alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_bin_at_rank(histogram: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's bin containing the zero-based rank `position`, with `position` made relative to that bin.

    `next_value` is the smallest value above the bin, used to interpolate when the quantile falls between two bins.
    """
    bin_window = Window.partitionBy(*group_keys).orderBy("bin")
    preceding_count = F.sum("size").over(bin_window) - F.col("size")
    return histogram.select(
        *group_keys,
        "size",
        "low",
        "high",
        (F.col("position") - preceding_count).alias("position"),
        F.coalesce(F.lead("low").over(bin_window), "next_value").alias("next_value"),
    ).filter("position >= 0 AND position < size")
