"""A two-pass external shuffle that randomly permutes a corpus of any size and splits it into equal shards.

The first pass distributes records by a seeded hash into buckets that fit in memory. The second shuffles
each bucket with Fisher-Yates and writes it. Concatenating the buckets gives a uniformly random permutation of
the corpus (Rao 1961, Sandelius 1962) without a global sort.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.columns import zero_if_null
from brimwatch.llm.arrays import random_uint64
from brimwatch.llm.corpus import get_shuffle_partitions
from brimwatch.operators.skew import split_skewed_keys
from brimwatch.session import checkpoint

_BUCKETS_PER_TASK = 16
# Per-row memory overhead, excluding column values.
_ROW_BYTES = 64
# An id with more rows than this would skew its bucket, so its rows are salted individually.
_MAX_ROWS_PER_ID = 16


def assign_random_buckets(
    docs: DataFrame, seed: int, bucket_bytes: int, min_buckets: int = 1
) -> DataFrame:
    """Return each row as a `record` struct, with its seeded hash `draw` and the `bucket` derived from that hash.

    The number of buckets is chosen so that each holds about `bucket_bytes`.
    """
    seeded_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    records_df = docs.select(F.struct("*").alias("record"), seeded_hash.alias("draw"))
    column_bytes = (
        zero_if_null(F.octet_length(F.col("record")[name].cast("string")))
        for name in docs.columns
    )
    total_bytes = records_df.agg(
        zero_if_null(F.sum(sum(column_bytes, F.lit(_ROW_BYTES).cast("long"))))
    ).first()[0]
    n_buckets = max(min_buckets, math.ceil(total_bytes / bucket_bytes))

    hashed_df, skewed_df = split_skewed_keys(records_df, "draw", _MAX_ROWS_PER_ID)
    if skewed_df is not None:
        # Generated row ids can change on task retry, so checkpoint the salted hashes to compute them only once.
        salted_df = skewed_df.withColumn(
            "draw", F.xxhash64("draw", F.monotonically_increasing_id())
        )
        hashed_df = hashed_df.unionByName(checkpoint(salted_df))
    return hashed_df.withColumn("bucket", F.pmod("draw", F.lit(n_buckets)))


def fisher_yates(size: int, seed: str) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    permutation = list(range(size))
    swap_indices = (
        random_uint64(seed, size) % np.arange(1, size + 1, dtype=np.uint64)
    ).tolist()
    for i in range(size - 1, 0, -1):
        permutation[i], permutation[swap_indices[i]] = (
            permutation[swap_indices[i]],
            permutation[i],
        )
    return permutation


def _shuffled_position(
    seed: int, bucket: Column, size: Column, index: Column
) -> Column:
    """Map a row's `index` in its bucket to its shuffled index. Only these three columns are serialized to Python."""

    @F.arrow_udf("bigint")
    def shuffle_indices(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_permutation = lru_cache(maxsize=1)(
            lambda bucket, size: fisher_yates(size, f"{seed}/{bucket}")
        )
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            yield pa.array(
                [get_permutation(bucket, size)[index] for bucket, size, index in rows],
                pa.int64(),
            )

    return shuffle_indices(bucket, size, index)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Assign each row of `docs` a random position, returning `record`, `bucket`, `shard` and `slot`.

    Shard row counts differ by at most one, and slots are numbered consecutively from 0 within each shard. The
    order depends on the rows, the seed and the bucket size, not on the input partitioning. Identical texts
    with different ids are placed independently.

    `record` holds the original row, preserving its nulls and column names. Duplicate rows and rows with a null
    id each get their own slot; only the order among rows with the same id may depend on the partitioning.
    A record larger than a bucket is not split. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    bucketed_df = assign_random_buckets(docs, seed, bucket_bytes, min_buckets=shards)
    bucket_sizes_df = checkpoint(bucketed_df.groupBy("bucket").count())
    n_buckets = (bucket_sizes_df.agg(F.max("bucket")).first()[0] or 0) + 1
    # Each task handles consecutive buckets, so it writes a contiguous range of the global order.
    n_tasks = min(
        n_buckets,
        max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(n_buckets / _BUCKETS_PER_TASK),
        ),
    )
    task_id = F.expr(f"int(bucket * {n_tasks} div {n_buckets})")
    rows_per_task = dict(bucket_sizes_df.groupBy(task_id).sum("count").collect())
    *offsets, total_rows = accumulate(
        (rows_per_task.get(i, 0) for i in range(n_tasks)), initial=0
    )
    task_offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        F.col("task")
    ]

    # Rows arrive in nondeterministic order. Sort them first so that a retried task writes the same buckets.
    row_window = Window.partitionBy("task").orderBy("bucket", "draw", "text_key")
    bucket_window = Window.partitionBy("task").orderBy("bucket")
    partitioned_df = bucketed_df.withColumns(
        {"task": task_id, "text_key": F.xxhash64("record.text")}
    ).repartitionById(n_tasks, "task")
    numbered_df = partitioned_df.withColumn(
        "number", F.row_number().over(row_window) - 1
    ).withColumns(
        {
            "start": F.rank().over(bucket_window) - 1,
            "size": F.count("*").over(bucket_window.rangeBetween(0, 0)),
        }
    )
    shuffled_index = _shuffled_position(
        seed, F.col("bucket"), F.col("size"), F.col("number") - F.col("start")
    )
    shuffled_df = numbered_df.withColumn(
        "position", task_offset + F.col("start") + shuffled_index
    )

    shard_offset = F.expr(f"(shard * {total_rows}L + {shards - 1}) div {shards}")
    return shuffled_df.withColumn(
        "shard", F.expr(f"int(position * {shards} div {total_rows or 1})")
    ).select(
        "record", "bucket", "shard", (F.col("position") - shard_offset).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `shuffle_into_shards` as Parquet to the new directory `path`, and read it back.

    Each shard is a partition directory `shard=<n>`. Reading its files by part number yields its records in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return (
        sharded_df.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .select(*sharded_df.columns)
    )
