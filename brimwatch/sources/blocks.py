"""Split files into byte-range blocks and distribute them across tasks that read them with Arrow."""

import math
import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brimwatch.sources import files

BLOCK_BYTES = 8 << 20

# Target read size per task. Each file also incurs an open cost, which spreads many small files across tasks.
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 128 << 10
# A group can reach this multiple of the average task size before it overflows into the next task.
_TASK_SIZE_TOLERANCE = 1.25


def file_system(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark directory path to an Arrow file system and path."""
    scheme, _, location = files.qualify_path(spark, root).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}:{location}")


def estimate_read_cost(files_df: DataFrame) -> int:
    """Estimate the cost in bytes of reading all listed files: their `size_bytes` plus a per-file open cost."""
    return files_df.agg(F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0


def get_task_count(spark: SparkSession, cost: int) -> int:
    return max(spark.sparkContext.defaultParallelism, cost // _BYTES_PER_TASK)


def split_into_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode `files_df` into one row per file block, with a 0-based `block` index."""
    block_indices = F.expr(f"explode(sequence(0, (size_bytes - 1) div {block_bytes}))")
    return files_df.filter("size_bytes > 0").withColumn("block", block_indices)


def repartition_blocks(blocks: DataFrame, cost: int) -> DataFrame:
    """Repartition blocks evenly across tasks, given their total `cost` from `estimate_read_cost`."""
    return blocks.repartition(
        get_task_count(blocks.sparkSession, cost), "source_file", "block"
    )


def repartition_blocks_by_group(
    blocks: DataFrame, cost: int, block_bytes: int, group_id: Column, num_groups: int
) -> DataFrame:
    """Like `repartition_blocks`, but colocate blocks with the same `group_id`, an integer in `[0, num_groups)`.

    A group that is too large for one task overflows into subsequent tasks.
    """
    tasks_per_group = math.ceil(cost / _BYTES_PER_TASK / num_groups) or 1
    num_tasks = num_groups * tasks_per_group
    block_cost = F.expr(
        f"least({block_bytes}, size_bytes - block * {block_bytes}) + if(block = 0, {_OPEN_COST_BYTES}, 0)"
    )
    window = (
        Window.partitionBy(group_id)
        .orderBy("source_file", "block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    task_offset = F.floor(
        (F.sum(block_cost).over(window) - block_cost)
        / max(1.0, _TASK_SIZE_TOLERANCE * cost / num_tasks)
    )
    assigned_df = blocks.withColumn(
        "task", ((group_id * tasks_per_group + task_offset) % num_tasks).cast("int")
    )
    return assigned_df.repartitionById(num_tasks, "task").drop("task")
