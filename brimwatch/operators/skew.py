"""Skew-aware joins and deduplication that prevent a hot key from overloading a single task.

These operators do not rely on adaptive query execution, which may be disabled, or on Spark's size
estimates, which can be far too low for compressed files. Keys must not be null.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from brimwatch.functions.columns import first_match, zero_if_null
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
MAX_LISTED_KEYS = 1_000

# Bytes per field in a broadcast hash table, including its share of row overhead but not variable-length data.
_FIELD_OVERHEAD_BYTES = 24
# Number of hash buckets used to count rows when cardinality is too high to count per key.
_NUM_SLOTS = 4_096


def _estimate_field_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case ArrayType():
            zero = F.lit(0).cast("long")
            payload_bytes = F.aggregate(
                value,
                zero,
                lambda acc, item: acc + _estimate_field_bytes(item, kind.elementType),
            )
        case _:
            return F.lit(_FIELD_OVERHEAD_BYTES)
    return zero_if_null(payload_bytes) + _FIELD_OVERHEAD_BYTES


def total_bytes(lookup: DataFrame) -> Column:
    """Return the aggregate used by `broadcast_bytes`, for use as an observed metric while materializing `lookup`."""
    return zero_if_null(
        F.sum(
            sum(
                _estimate_field_bytes(F.col(field.name), field.dataType)
                for field in lookup.schema
            )
        )
    )


def broadcast_bytes(lookup: DataFrame) -> int:
    """Scan `lookup` to estimate its broadcast size in bytes per executor. Map columns are not supported."""
    return lookup.agg(total_bytes(lookup)).first()[0]


def fits_broadcast(lookup: DataFrame, size: int | None = None) -> bool:
    """Return whether `lookup` is small enough to broadcast, scanning it unless `size` from `total_bytes` is given."""
    return (broadcast_bytes(lookup) if size is None else size) <= MAX_BROADCAST_BYTES


def with_join_hint(lookup: DataFrame, size: int) -> DataFrame:
    """Add a broadcast or merge hint to `lookup` based on its measured `size`. Assumes the other side is not skewed."""
    return lookup.hint("broadcast" if fits_broadcast(lookup, size) else "merge")


def split_skewed_keys(
    rows: DataFrame, key: str, max_rows: int, sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into unskewed rows (at most `max_rows` per key) and skewed rows (None if there are none).

    Runs one pre-aggregated count over the key column, unless `sizes` already provides each key's `count`. A
    short list of skewed keys becomes a filter that is pushed down to the scan; a long list is joined instead.
    """
    sizes = rows.groupBy(key).count() if sizes is None else sizes
    skewed_keys = sizes.filter(f"count > {max_rows}").select(key)
    collected_keys = [
        row[key] for row in skewed_keys.orderBy(key).take(MAX_LISTED_KEYS + 1)
    ]
    if not collected_keys:
        return rows, None
    if len(collected_keys) <= MAX_LISTED_KEYS:
        is_skewed = F.col(key).isin(collected_keys)
        return rows.filter(~is_skewed), rows.filter(is_skewed)
    skewed_keys = checkpoint(skewed_keys)
    return salted_join(rows, skewed_keys, [key], "left_anti"), salted_join(
        rows, skewed_keys, [key], "left_semi"
    )


def deduplicate(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Deduplicate mostly unique `rows` by `keys`, with about `max_rows` rows per task regardless of input size.

    `dropDuplicates` holds all of a task's distinct rows in a hash table many times their size on disk. This function
    instead counts the rows in one pass, repartitions them by key and deduplicates by sorting. Only hash buckets
    skewed by a heavily duplicated key use map-side aggregation, so those duplicates are not shuffled to one task.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_SLOTS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_counts.values()) / _NUM_SLOTS + max_rows
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    unskewed_rows = (
        rows.filter(~bucket.isin(skewed_buckets)) if skewed_buckets else rows
    )
    unskewed_count = sum(
        count for count in bucket_counts.values() if count <= skew_threshold
    )
    num_partitions = max(
        math.ceil(unskewed_count / max_rows),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    deduplicated = (
        unskewed_rows.repartition(num_partitions, *keys)
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy")
    )
    return (
        deduplicated.unionByName(
            rows.filter(bucket.isin(skewed_buckets)).dropDuplicates(list(keys))
        )
        if skewed_buckets
        else deduplicated
    )


def compute_salt_count(rows: DataFrame, keys: Sequence[str], max_rows: int) -> Column:
    """Return the number of salts for each row's key: a power of two that gives about `max_rows` rows per salt.

    Only the most frequent keys are collected. All other keys use the smallest salt count among those.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    top_key_counts = (
        rows.groupBy(key_hash).count().orderBy(F.desc("count")).take(MAX_LISTED_KEYS)
    )
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in top_key_counts:
        hashes_by_salt_count[1 << ((count - 1) // max_rows).bit_length()].append(
            hash_value
        )
    if not hashes_by_salt_count:
        return F.lit(1)
    return first_match(
        {
            salt_count: key_hash.isin(hashes)
            for salt_count, hashes in hashes_by_salt_count.items()
        },
        min(hashes_by_salt_count),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join `rows` to a stored or checkpointed `lookup` of skewed keys without concentrating a key in one task.

    If the lookup is too large to broadcast, each of its rows is replicated once per salt of its key. Salts are
    derived from the source partition ID, so even exact duplicates are distributed across tasks.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salt_count = compute_salt_count(rows, keys, policy.max_group_rows)
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % salt_count)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    policy: Policy = DEFAULT_POLICY,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may be heavily skewed on the first join key, to a large `lookup`.

    Unskewed rows use a sort-merge join, and skewed rows are joined to their few matching lookup rows with
    `salted_join`. `sizes` is passed to `split_skewed_keys`.
    """
    unskewed_rows, skewed_rows = split_skewed_keys(
        rows, keys[0], policy.max_group_rows, sizes
    )
    joined = unskewed_rows.join(lookup.hint("merge"), list(keys), how)
    if skewed_rows is None:
        return joined
    skewed_lookup = checkpoint(
        lookup.join(skewed_rows.select(keys[0]).distinct(), keys[0], "left_semi")
    )
    return joined.unionByName(
        salted_join(skewed_rows, skewed_lookup, keys, how, policy)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    policy: Policy = DEFAULT_POLICY,
    size: int | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` of any `size`: broadcast a small one to avoid a shuffle, else use `skew_aware_join`."""
    if fits_broadcast(lookup, size):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return skew_aware_join(rows, lookup, keys, how, policy)
