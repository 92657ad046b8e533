"""Look up the stored rows that match the keys of an incoming batch.

A store is far larger than a batch, so non-matching rows must be filtered out during the scan. On its own, Spark would
estimate the batch size from its source files and shuffle both sides of the join. To avoid this, the batch is
checkpointed, and its key size and affected periods are collected as observed metrics, without an extra job.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from brimwatch.operators.skew import with_join_hint, total_bytes
from brimwatch.session import checkpoint, run_with_metrics
from brimwatch.sources.batches import Batch, collect_periods
from brimwatch.tables import Table


class IncomingBatch(NamedTuple):
    """A batch's checkpointed `rows`, its `keys` (broadcast if small enough) and its `periods`, if any."""

    rows: DataFrame
    keys: DataFrame
    periods: list[str] | None

    def stored(self, batch: Batch, table: Table) -> DataFrame:
        """Return the current rows of `table` that match the incoming keys."""
        return batch.read(table, self.periods, self.keys)


def checkpoint_incoming(
    df: DataFrame, key_columns: Sequence[str], period_table: Table | None = None
) -> IncomingBatch:
    """Checkpoint `df`, which must contain `key_columns` and the columns that define the period of `period_table`."""
    metric_exprs = {"key_bytes": total_bytes(df.select(*key_columns))}
    if period_table and period_table.period:
        metric_exprs["periods"] = collect_periods(period_table)
    df, metrics = run_with_metrics(df, checkpoint, **metric_exprs)
    return IncomingBatch(
        df,
        with_join_hint(df.select(*key_columns), metrics["key_bytes"]),
        metrics.get("periods"),
    )


def join_stored_values(batch: Batch, table: Table, df: DataFrame) -> DataFrame:
    """Left join `df` to `table` on its key, adding the stored values as `stored_<column>` (null for new keys).

    Both sides must have at most one row per key.
    """
    incoming = checkpoint_incoming(df, table.key, table)
    value_exprs = (
        f"{name} AS stored_{name}" for name in table.columns if name not in table.key
    )
    return incoming.rows.join(
        incoming.stored(batch, table).selectExpr(*table.key, *value_exprs),
        list(table.key),
        "left",
    )
