"""Read and write declared tables, stored at `<folder>/<name>.<format>` as a single file or as part files."""

import csv
import json
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brimwatch.errors import MissingTableError, QualityError
from brimwatch.operators.checks import (
    find_missing_columns,
    find_schema_errors,
    find_cast_errors,
)
from brimwatch.session import run_concurrently, new_output_path
from brimwatch.sources import blocks, csv_records, files
from brimwatch.sources.buckets import BucketedTable, read_buckets, write_buckets
from brimwatch.sources.publication import Publication, resolve_committed_path
from brimwatch.tables import Table

_SUCCESS_MARKER = "_SUCCESS"
_LAYOUT_FILE = "_layout.json"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# RFC 4180, as expected by dashboard tools: header row, doubled quotes, no trimming, nulls as empty fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}

# Metadata columns that identify the version of a row's source file and its modification time.
_CHANGED_AT = "unix_millis(_metadata.file_modification_time)"
FILE_COLUMNS = (
    f"concat_ws(' ', _metadata.file_path, _metadata.file_size, {_CHANGED_AT}) AS input_file",
    f"{_CHANGED_AT} AS changed_at",
)

# Cap the micro-batch size so that a stream interrupted during a large backlog loses at most this much work.
_BYTES_PER_BATCH = 256 << 30


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.{table.file_format}"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select only the declared columns of `table`, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in table.types.items())
    )


def nan_to_null(df: DataFrame, table: Table) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as greater than any number, which would falsely exceed thresholds."""
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in table.types.items()
        )
    )


def _input_paths(folder: str, table: Table) -> list[str]:
    return [
        table_path(folder, replace(table, file_format=file_format))
        for file_format in ("parquet", "csv")
    ]


def has_input(spark: SparkSession, folder: str, table: Table) -> bool:
    return any(files.exists(spark, path) for path in _input_paths(folder, table))


def input_path(spark: SparkSession, folder: str, table: Table) -> str:
    candidates = _input_paths(folder, table)
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise MissingTableError(f"Neither {' nor '.join(candidates)} exists")


def _with_file_fields(table: Table) -> Table:
    return replace(
        table, schema=f"{table.schema}, input_file string, changed_at bigint"
    )


def read_input(
    spark: SparkSession,
    folder: str,
    table: Table,
    verify: bool = False,
    with_files: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN with null.

    Reads `<name>.parquet`, falling back to `<name>.csv`, which is common for manually maintained reference data.
    `verify` fails fast on missing columns or type mismatches. `with_files` adds `FILE_COLUMNS`; filtering on
    those columns prunes the other files from the scan.
    """
    path = input_path(spark, folder, table)
    if path.endswith(".csv"):
        return read_csv(spark, path, table, verify, with_files)
    if verify and (
        errors := find_schema_errors(spark.read.parquet(path).schema, table)
    ):
        raise QualityError(table.name, errors)
    df = nan_to_null(spark.read.schema(table.schema).parquet(path), table)
    return df.selectExpr("*", *FILE_COLUMNS) if with_files else df


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    verify: bool = False,
    with_files: bool = False,
) -> DataFrame:
    """Read an externally produced CSV as `table`. Columns are matched by name and extra columns are ignored.

    Spark can split a file across tasks only if it has no multiline quoted fields, so a quick scan checks for them
    first. If there may be any, `csv_records` splits the file instead. With `with_files`, `csv_records` is used
    without the scan, which would read files that the caller is going to filter out.
    """
    lines_df = spark.read.text(path)
    file_columns = FILE_COLUMNS if with_files else ()
    can_split = csv_records.can_split(lines_df, path)
    unbalanced_quotes_df = lines_df.filter(
        """contains(value, '"') AND regexp_count(value, '"') % 2 = 1"""
    )
    may_span_lines = (with_files and can_split) or not unbalanced_quotes_df.isEmpty()
    raw_df = spark.read.options(
        **CSV_OPTIONS | {"multiLine": may_span_lines, "enforceSchema": False}
    ).csv(path)
    if errors := find_missing_columns(raw_df.columns, table):
        raise QualityError(table.name, errors)
    if may_span_lines and can_split:
        raw_df = csv_records.read_csv_in_splits(
            spark,
            path,
            raw_df.columns,
            table.columns,
            CSV_OPTIONS,
            blocks.BLOCK_BYTES,
            file_columns,
        )
    else:
        raw_df = raw_df.selectExpr(*table.columns, *file_columns)
    if verify and (errors := find_cast_errors(raw_df, table)):
        raise QualityError(table.name, errors)
    target_table = _with_file_fields(table) if with_files else table
    return nan_to_null(conform_to_schema(raw_df, target_table), target_table)


def stream_input(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive, replacing NaN with null."""
    limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", _BYTES_PER_BATCH)
    )
    # The braces turn the path into a glob pattern, which can match either a single file or a folder.
    pattern = f"{folder}/{{{table.name}.{table.file_format}}}"
    return nan_to_null(
        spark.readStream.schema(table.schema).option(*limit).parquet(pattern), table
    )


class TableFolder:
    """Read access to the fully written tables under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def path(self, table: Table) -> str:
        return table_path(self.root, table)

    def has(self, table: Table) -> bool:
        """Return whether `table` is complete. Spark writes `_SUCCESS` only after the last task has committed."""
        return files.exists(self.spark, f"{self.path(table)}/{_SUCCESS_MARKER}")

    def written_at(self, table: Table) -> int:
        """Return the modification time of the table's success marker, which identifies the table version."""
        return files.changed_at(self.spark, f"{self.path(table)}/{_SUCCESS_MARKER}")

    def require(self, table: Table) -> str:
        """Return the path of `table`, raising `MissingTableError` if it is missing or incomplete."""
        if not self.has(table):
            raise MissingTableError(f"{self.path(table)} is missing or incomplete")
        return self.path(table)

    def read(self, table: Table) -> DataFrame:
        """Read a complete table with its declared schema and column order, including partition columns."""
        df = self.spark.read.load(
            self.require(table),
            table.file_format,
            table.schema,
            **_format_options(table),
        )
        return df.selectExpr(*table.columns)

    def read_as_text(self, table: Table) -> DataFrame:
        """Read a CSV table as an external tool would: column names from the header and all values as strings.

        The read fails if any part file's header differs from the first one.
        """
        path = self.require(table)
        first_part = next(
            name
            for name in files.names_in(self.spark, path)
            if name.startswith("part-")
        )
        header = next(
            csv.reader(files.read_text(self.spark, f"{path}/{first_part}").splitlines())
        )
        string_schema = StructType([StructField(name, StringType()) for name in header])
        return self.spark.read.options(**CSV_OPTIONS).csv(
            path, string_schema, enforceSchema=False
        )

    def by_buckets(self, table: Table) -> AbstractContextManager[BucketedTable | None]:
        """Return a context manager that yields a complete table as a `BucketedTable`, or None if not bucketed."""
        path = self.require(table)
        if not files.exists(self.spark, f"{path}/{_LAYOUT_FILE}"):
            return nullcontext()
        layout = json.loads(files.read_text(self.spark, f"{path}/{_LAYOUT_FILE}"))
        return read_buckets(
            self.spark,
            replace(table, **layout | {"partitions": tuple(layout["partitions"])}),
            path,
        )


class StagedOutput(TableFolder):
    """Staged versions of tables in an `OutputFolder`, invisible to other readers until published."""

    def __init__(self, spark: SparkSession, publication: Publication) -> None:
        super().__init__(spark, publication.draft)
        self._publication = publication
        self._paths: list[str] = []

    def write(self, table: Table, df: DataFrame) -> None:
        """Write the declared columns of `df`. Reading the part files in name order gives the declared sort order."""
        df = conform_to_schema(df, table)
        self._save(table, df.orderBy(*table.order) if table.order else df)

    def write_ranges(self, table: Table, df: DataFrame) -> None:
        """Like `write`, but without a shuffle. `df` must already be range-partitioned by the declared sort order."""
        df = conform_to_schema(df, table)
        self._save(table, df.sortWithinPartitions(*table.order) if table.order else df)

    def write_all(self, results: Mapping[Table, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write, table, df) for table, df in results.items()],
        )

    def write_with_notes(
        self, table: Table, df: DataFrame, row_filter: Column
    ) -> DataFrame:
        """Write the rows matching `row_filter` to `table`, and return all non-null `note` structs in `df`.

        Both outputs come from a single pass, so `df` is computed once and nothing is copied. A write has only one
        schema, so notes are serialized as JSON in the first non-partition column and written to a separate
        partition. The returned notes are readable only while the staging folder exists.
        """
        has_note = F.col("note").isNotNull()
        is_data_row = F.col("part") == "rows"
        parts = F.when(row_filter & has_note, F.lit(["rows", "notes"])).when(
            row_filter, F.lit(["rows"])
        )
        combined_df = df.withColumn(
            "part", F.explode(parts.when(has_note, F.lit(["notes"])))
        )
        columns = {
            name: F.when(is_data_row, F.col(name).cast(dtype))
            for name, dtype in table.types.items()
        }
        json_col = next(name for name in table.columns if name not in table.partitions)
        columns[json_col] = columns[json_col].otherwise(
            F.to_json("note", _TIMESTAMP_OPTIONS)
        )
        combined_df = combined_df.select(
            "part", *(column.alias(name) for name, column in columns.items())
        )

        folder = f"{self.root}/{table.name}_parts"
        path = self.path(table)
        partitions = ["part", *table.partitions]
        if table.buckets:
            write_buckets(combined_df, table, folder, partitions)
            layout = {
                name: getattr(table, name)
                for name in ("partitions", "bucket_key", "buckets")
            }
            files.write_text(
                self.spark, f"{folder}/part=rows/{_LAYOUT_FILE}", json.dumps(layout)
            )
        else:
            combined_df.write.parquet(folder, partitionBy=partitions)
        for part in ("rows", "notes"):
            files.write_text(self.spark, f"{folder}/part={part}/{_SUCCESS_MARKER}")
        files.move(self.spark, f"{folder}/part=rows", path)
        self._paths.append(path)

        notes_df = self.spark.read.schema(f"{json_col} string").parquet(
            f"{folder}/part=notes", recursiveFileLookup=True
        )
        return notes_df.select(
            F.inline(
                F.array(
                    F.from_json(
                        json_col, df.schema["note"].dataType, _TIMESTAMP_OPTIONS
                    )
                )
            )
        )

    def write_text(self, name: str, text: str) -> None:
        """Stage a small file, such as a report, to be published with the tables."""
        files.write_text(self.spark, f"{self.root}/{name}", text)
        self._paths.append(f"{self.root}/{name}")

    def withhold(self, table: Table) -> None:
        """Exclude a staged table from the commit."""
        self._paths.remove(self.path(table))

    def set_aside(self, table: Table, folder: str) -> TableFolder:
        """Move an excluded table to a new subfolder of `folder` so it is not deleted with the staging folder."""
        destination = TableFolder(self.spark, f"{folder}/{self._publication.name}")
        files.move(self.spark, self.path(table), destination.path(table))
        return destination

    def publish(self) -> None:
        """Replace the previous versions with the staged output in a single commit."""
        self._publication.commit(
            sorted(path.removeprefix(f"{self.root}/") for path in self._paths)
        )

    def _save(self, table: Table, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            self.path(table),
            table.file_format,
            partitionBy=list(table.partitions),
            **_format_options(table),
        )
        self._paths.append(self.path(table))


class OutputFolder(TableFolder):
    """Tables published by jobs. A new version replaces the previous one only after it is fully written.

    `root` defaults to a new folder under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root or new_output_path(spark))

    def path(self, table: Table) -> str:
        return resolve_committed_path(
            self.spark, self.root, f"{table.name}.{table.file_format}"
        )

    @contextmanager
    def draft(self) -> Iterator[StagedOutput]:
        """Yield a staging area for writing and validating new versions. Unpublished output is deleted on exit."""
        publication = Publication(self.spark, self.root)
        try:
            yield StagedOutput(self.spark, publication)
        finally:
            if not publication.is_under_way:
                files.remove(self.spark, publication.draft)

    def write(self, table: Table, df: DataFrame) -> None:
        """Publish the declared columns of `df` in the declared sort order."""
        self.write_all({table: df})

    def write_all(self, results: Mapping[Table, DataFrame]) -> None:
        """Publish multiple tables atomically."""
        with self.draft() as staging:
            staging.write_all(results)
            staging.publish()


def _format_options(table: Table) -> dict[str, object]:
    return CSV_OPTIONS if table.file_format == "csv" else {}
