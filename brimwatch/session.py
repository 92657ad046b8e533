"""Spark session configuration and helpers for checkpointing, staging and running actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from brimwatch.sources import files

T = TypeVar("T")

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid a sort in tasks that write to only a few partitions or buckets.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One run generates several hundred classes, which exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Results do not depend on them."""
    return SparkSession.builder.appName("brimwatch").config(map=_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="brimwatch-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs with no output directory configured."""
    return f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path for a staging table. Inside `temporary_stages`, it is deleted on exit."""
    return (
        f"{_staging_folder.get() or get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet table, by default in the shared directory, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = path or new_staging_path(spark)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession, below: str | None = None) -> Iterator[None]:
    """On exit, delete tables that `materialize` wrote to a default path. Checkpoint any result needed afterwards.

    Tables are staged in a new subdirectory of the shared directory, or of `below` if some will be moved there.
    """
    staging_dir = (
        f"{below}/_draft-{uuid.uuid4().hex}" if below else new_output_path(spark)
    )
    token = _staging_folder.set(staging_dir)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        files.remove(spark, staging_dir)


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], T], /, **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Return the result of `action(rows)` and the aggregate `metrics`, observed without an extra Spark job.

    `action` must read all rows exactly once and must not shuffle them, because Spark only avoids double-counting
    retried tasks in a job's final stage.
    """
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not leave executors idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
