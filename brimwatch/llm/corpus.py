"""Document table conventions and helpers shared by all operators in this package.

A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty. Neither column has to
be unique, and null ids sort last. Extra columns may have any name: operators work on their own projection and
pass the original row through in a single struct.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.operators.skew import lookup_join, skew_aware_join
from brimwatch.policy import Policy
from brimwatch.session import new_staging_path

# Join key for matching results back to input rows. The columns are never null, and they distinguish rows
# that have the same id but different text.
KEY = ["id_key", "text_key"]

_MAX_ID = 2**63 - 1
# Rows may contain full documents, so the skew threshold is much lower than for a numeric table.
_WIDE_ROWS = Policy(max_group_rows=20_000)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def add_document_keys(docs: DataFrame) -> DataFrame:
    """Return the `KEY` columns, `doc_id`, a non-null `text`, and the original row as a `record` struct."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id_key"),
        F.xxhash64(text).alias("text_key"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct("*").alias("record"),
    )


def to_utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, the representation that Python tasks operate on."""
    return F.col(name).cast("binary").alias(name)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized `lookup`, broadcasting it only if it is small. Handles skew in the first key."""
    return lookup_join(rows, lookup, keys, how, _WIDE_ROWS)


def merge(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like `join_lookup`, but never broadcast. Use for lookups that grow to a large fraction of the corpus."""
    return skew_aware_join(rows, lookup, keys, how, _WIDE_ROWS, sizes)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` to the materialized table `rejected` on `KEY`, preserving all original columns."""
    return join_lookup(
        add_document_keys(docs), rejected.select(*KEY), KEY, "left_anti"
    ).select("record.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition narrow but compute-heavy rows, which Spark would otherwise coalesce into a few tasks by size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def stage_bucketed_by_key(rows: DataFrame) -> DataFrame:
    """Stage rows from `add_document_keys` as a bucketed table, so later joins on `KEY` do not shuffle them.

    `text_key` is salted with the source partition id, so duplicate rows do not create a hot key.
    """
    spark = rows.sparkSession
    table_name = f"rows_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    salted = rows.withColumn(
        "text_key", F.col("text_key").bitwiseXOR(F.spark_partition_id())
    )
    try:
        writer = salted.repartition(num_buckets, *KEY).write.bucketBy(num_buckets, *KEY)
        writer.saveAsTable(
            table_name, "parquet", path=new_staging_path(spark), compression="zstd"
        )
        return spark.table(table_name)
    finally:
        # The DataFrame has already resolved its files and bucket spec. Dropping an external table keeps the files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
