"""Incrementally process the rows of an input table that a store has not yet ingested.

New data is detected by file rather than by a global watermark, because rows can be arbitrarily late. The
store records each input file's progress in the same commit as the resulting changes. A replaced file is
treated as new, so applying a row must be idempotent.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brimwatch.operators.skew import lookup_join, total_bytes
from brimwatch.session import checkpoint, run_concurrently, run_with_metrics
from brimwatch.sources.batches import Batch, BatchStore
from brimwatch.sources.folders import FILE_COLUMNS, input_path, read_input
from brimwatch.tables import Table

# `consumed_until` is a file's inclusive arrival-time watermark, or null once the file is fully consumed.
CONSUMED_INPUT = Table(
    "consumed_input",
    "input_file string, consumed_until timestamp_ntz",
    key=("input_file",),
)


class ArrivalInterval(NamedTuple):
    """An arrival-time interval: its `end`, and predicates for the rows within it and for all rows up to its end.

    The last interval is open-ended. It matches all remaining rows, including those with a null arrival time.
    """

    end: Column | None
    is_new: Column
    has_arrived: Column


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, max_intervals: int
) -> Iterator[ArrivalInterval]:
    """Split the range of `arrival_column` in `df` into at most `max_intervals` equal-length intervals."""
    row_count, min_ts, max_ts = df.select(
        F.count("*"), F.min(arrival_column), F.max(arrival_column)
    ).first()
    cutoffs: set[datetime] = {
        min_ts + (max_ts - min_ts) * i / max_intervals
        for i in range(1, max_intervals)
        if min_ts != max_ts
    }
    arrived_earlier = F.lit(False)
    for cutoff in sorted(cutoffs):
        end = F.expr(f"TIMESTAMP_NTZ '{cutoff}'")
        has_arrived = (F.col(arrival_column) <= end).eqNullSafe(True)
        yield ArrivalInterval(end, has_arrived & ~arrived_earlier, has_arrived)
        arrived_earlier = has_arrived
    if row_count:
        yield ArrivalInterval(None, ~arrived_earlier, F.lit(True))


def changed_within(intervals: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate matching rows whose `changed_at` falls in any of the inclusive `intervals`."""
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    # A long chain of ORs would nest too deeply for Spark's analyzer.
    cases = " ".join(
        f"WHEN changed_at >= {start} AND changed_at <= {end} THEN true"
        for start, end in merged
    )
    return F.expr(f"CASE {cases} ELSE false END" if merged else "false")


def process_backlog(
    store: BatchStore,
    data_dir: str,
    table: Table,
    arrival_column: str,
    batches: int,
    apply_batch: Callable[[Batch, DataFrame, DataFrame], object],
) -> None:
    """Run and commit `apply_batch(batch, new_df, cumulative_df)` for up to `batches` intervals of unconsumed rows.

    Rows also include `changed_at`, their file's modification time. Filtering on it prunes non-matching files.
    """
    spark = store.spark
    files_df = (
        spark.read.format("binaryFile")
        .load(input_path(spark, data_dir, table))
        .selectExpr(*FILE_COLUMNS)
    )
    consumed_df = store.read(CONSUMED_INPUT).withColumn(
        "finished", F.isnull("consumed_until")
    )
    unfinished_df = files_df.join(consumed_df, "input_file", "left").filter(
        "finished IS NOT TRUE"
    )
    pending_df, metrics = run_with_metrics(
        unfinished_df,
        checkpoint,
        oldest_change=F.min("changed_at"),
        size=total_bytes(unfinished_df),
    )
    if (oldest_change := metrics["oldest_change"]) is None:
        return

    progress_df = pending_df.selectExpr(
        "input_file", "consumed_until", "true AS is_pending"
    )
    input_df = read_input(spark, data_dir, table, with_files=True)
    joined_df = lookup_join(
        input_df, progress_df, ["input_file"], "left", size=metrics["size"]
    )
    is_unconsumed = F.expr(
        f"is_pending IS TRUE AND ({arrival_column} <= consumed_until) IS NOT TRUE"
    )
    # The first filter does not affect the result. It lets Spark skip older, fully consumed files.
    backlog_df = joined_df.filter(f"changed_at >= {oldest_change}").filter(
        is_unconsumed
    )
    for interval in split_by_arrival_time(backlog_df, arrival_column, batches):
        new_df, cumulative_df = backlog_df.filter(interval.is_new), joined_df.filter(
            ~is_unconsumed | interval.has_arrived
        )
        watermark = (
            F.lit(None)
            if interval.end is None
            else F.greatest("consumed_until", interval.end)
        )
        with store.batch() as batch:
            apply_changes = partial(
                apply_batch,
                batch,
                *(
                    df.select(*table.columns, "changed_at")
                    for df in (new_df, cumulative_df)
                ),
            )
            record_progress = partial(
                batch.write,
                CONSUMED_INPUT,
                pending_df.withColumn("consumed_until", watermark),
            )
            run_concurrently(spark, [apply_changes, record_progress])
