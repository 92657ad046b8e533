"""Exactly-once streaming sink that writes to a `BatchStore`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brimwatch.sources.batches import Batch, BatchStore


def start(
    stream: DataFrame,
    store: BatchStore,
    process_batch: Callable[[Batch, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch, batch_df)` on each micro-batch and commits its writes.

    `every` is the trigger interval, e.g. "5 minutes". If None, the query processes the available data and stops.
    The checkpoint is kept in the store's directory. After a restart, Spark may replay a micro-batch with the same
    id, so committed ids are skipped. Spark does not prune columns for `process_batch`, so select them on `stream`.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has(batch_id):
            with store.batch(batch_id) as batch:
                process_batch(batch, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/stream").start()
