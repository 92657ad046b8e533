"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema. See each
operator's docstring for how it handles null, empty and very long texts, duplicate rows, extra columns and
empty tables. The first stage drops documents that contain no words.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.llm.corpus import read_table
from brimwatch.llm.decontamination import drop_contaminated
from brimwatch.llm.jobs import write_training_sequences
from brimwatch.llm.near_duplicates import drop_near_duplicates
from brimwatch.llm.quality_rules import drop_low_quality
from brimwatch.llm.substring_dedup import cut_repeated_passages
from brimwatch.session import (
    new_output_path,
    session_builder,
    materialize,
    temporary_stages,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (at least 80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but their first document, and recompute `n_chars`."""
    deduplicated = cut_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack documents into the `sequences` (token ids) and `steps` tables, and return one row per document chunk."""
    return write_training_sequences(docs, output_dir)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each output is materialized as a new Parquet table `<output_dir>/<stage>` and read back as the next input.
    The `sequences` and `steps` tables are also written to `output_dir`, which defaults to a path in the session's
    shared directory. A stage's intermediate tables are deleted once its output is written.
    """
    output_root = output_dir or new_output_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_stages(spark):
            result = (
                pack(spark, docs, sf_dir, output_root)
                if stage is pack
                else stage(spark, docs, sf_dir)
            )
            docs = materialize(result, f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data_dir, arguments.output_dir)
