"""Read and write bucketed Parquet tables, which can be grouped by their bucket key without a shuffle.

Spark only supports bucketing for catalog tables, so a directory is registered as an external table for the
duration of a bucketed read or write. Dropping the table does not delete its files.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.sources import files
from brimwatch.tables import Table

# Small tables get one bucket per core, subject to this minimum bucket size.
_MIN_BUCKET_BYTES = 8 << 20
# Spark appends the bucket ID to the file name, as in `part-00007-<job>_00003.c000.snappy.parquet`.
_FILE_BUCKET_ID_EXPR = (
    r"int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]c[0-9]+'))"
)


class BucketedTable(NamedTuple):
    """The `rows` of a bucketed `table`. When grouping by the bucket key, each task reads one bucket."""

    table: Table
    rows: DataFrame

    def files_with(self, keys_df: DataFrame) -> Column | None:
        """Build a predicate matching the bucket files for the keys in `keys_df`, or return None if it is empty.

        Spark pushes the predicate down to the file listing, so other files are not opened.
        """
        bucket_ids = [
            str(row[0])
            for row in keys_df.select(bucket_id_expr(self.table)).distinct().collect()
        ]
        return (
            F.expr(f"{_FILE_BUCKET_ID_EXPR} IN ({', '.join(bucket_ids)})")
            if bucket_ids
            else None
        )


def choose_bucket_count(
    spark: SparkSession, total_bytes: int, bucket_bytes: int
) -> int:
    """Choose a bucket count for `total_bytes`. Each bucket is a task, so large counts round up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = math.ceil(total_bytes / bucket_bytes)
    if num_buckets > num_cores:
        num_buckets += -num_buckets % num_cores
    else:
        num_buckets = max(
            1, num_buckets, min(num_cores, total_bytes // _MIN_BUCKET_BYTES)
        )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def bucket_id_expr(table: Table) -> Column:
    """Build an expression for the bucket ID that Spark assigns to a row of `table`."""
    return F.pmod(F.hash(table.bucket_key), F.lit(table.buckets))


@contextmanager
def _temporary_table_name(spark: SparkSession, table: Table) -> Iterator[str]:
    table_name = f"{table.name}_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame, table: Table, path: str, partition_columns: Sequence[str]
) -> None:
    """Write `df` to the new directory `path`. Each task writes one file per bucket for which it has rows."""
    spark = df.sparkSession
    with _temporary_table_name(spark, table) as table_name:
        writer = df.write.partitionBy(*partition_columns).bucketBy(
            table.buckets, table.bucket_key
        )
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))


@contextmanager
def read_buckets(
    spark: SparkSession, table: Table, path: str
) -> Iterator[BucketedTable]:
    """Open the bucketed `table` at `path`. Its DataFrame is only valid inside the context."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partitions)})" if table.partitions else ""
    )
    with _temporary_table_name(spark, table) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({table.schema}) USING parquet {partition_clause}
            CLUSTERED BY ({table.bucket_key}) INTO {table.buckets} BUCKETS LOCATION :path""",
            {"path": files.qualify_path(spark, path)},
        )
        if table.partitions:
            spark.catalog.recoverPartitions(table_name)
        yield BucketedTable(table, spark.table(table_name).select(*table.columns))
