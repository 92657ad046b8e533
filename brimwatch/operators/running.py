"""Running aggregates and row numbers over groups of any size, up to a whole table.

A window function sorts each group in a single task, so this module range-partitions the rows instead.
Each group gets a leading offset row per partition that aggregates its preceding partitions. A regular
window within the partition then gives the same result as a window over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.session import checkpoint


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in `aggregates` with its running `F.sum`, `F.min` or `F.max`, including the current row.

    `order_by` must be unique within a group, except for exact duplicates. Without `keys`, the whole table is one
    group. Range partitioning takes an extra pass, so checkpoint `df` first if it is expensive to compute.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_is_row": F.lit(True),
            }
        )
    )

    def build_window_aggregates(window: Window) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window) for name, aggregate in aggregates.items()
        }

    frame_start = Window.unboundedPreceding
    offset_window = (
        Window.partitionBy("_group").orderBy("_slice").rowsBetween(frame_start, -1)
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_is_row", *order_by)
        .rowsBetween(frame_start, 0)
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {**build_window_aggregates(offset_window), "_is_row": F.lit(False)}
        )
    )
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns(build_window_aggregates(running_window))
        .filter("_is_row")
        .drop("_group", "_slice", "_is_row")
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`, a 1-based bigint row number within each group, ordered by `order_by`."""
    return with_running_aggregates(
        df.withColumn(output_column, F.lit(1)), keys, order_by, {output_column: F.sum}
    )
