"""Read CSV files with multiline quoted fields in parallel.

Spark reads such a file in a single task, because whether a newline is quoted depends on the preceding text. However,
a block can only start in one of two states: quoted or unquoted. The first pass computes each block's end state and
first record offset for both cases. A running parity over these results then resolves the actual record boundaries,
and the second pass reads the byte ranges between them. No text is shuffled, and Spark's CSV parser splits the fields.
"""

import codecs
import csv
import io
import posixpath
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brimwatch.session import checkpoint
from brimwatch.sources import blocks, files

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'

_BLOCK_SCAN_TYPE = pa.struct(
    {"ends_quoted": pa.list_(pa.bool_()), "first_record": pa.list_(pa.int64())}
)


def find_record_starts(content: bytes, starts_quoted: bool) -> tuple[np.ndarray, bool]:
    """Return the record start offsets in `content` and whether it ends inside quotes. The first byte is lookbehind only.

    Doubled quotes do not change the state. An odd-length run of quotes closes a quoted field, but only opens one at
    the start of a field. An unescaped quote, as in `5" disk`, therefore does not affect the rest of the file.
    """
    byte_values = np.frombuffer(content, np.uint8)
    quote_offsets = np.flatnonzero(byte_values[1:] == _QUOTE) + 1
    run_start_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-1) != 1)
    odd_run_offsets = quote_offsets[
        run_start_indices[
            np.diff(run_start_indices, append=len(quote_offsets)) % 2 == 1
        ]
    ]

    # A run that cannot open a field always leaves the state unquoted, so it resets the parity.
    run_numbers = np.arange(1, len(odd_run_offsets) + 1)
    can_open = np.isin(byte_values[odd_run_offsets - 1], (_COMMA, _CR, _LF))
    last_reset = np.maximum.accumulate(np.where(can_open, -starts_quoted, run_numbers))
    is_quoted = np.concatenate([[starts_quoted], (run_numbers - last_reset) % 2 == 1])

    is_newline = (byte_values == _LF) | (byte_values == _CR)
    line_starts = np.flatnonzero(is_newline[:-1] & ~is_newline[1:]) + 1
    return line_starts[~is_quoted[odd_run_offsets.searchsorted(line_starts)]], bool(
        is_quoted[-1]
    )


def inspect_block(source: pa.NativeFile, start: int, stop: int) -> dict[str, list]:
    """Return a block's `ends_quoted` state and `first_record` offset for both initial states: unquoted, then quoted.

    A run of quotes belongs entirely to the block in which it starts.
    """
    bom = codecs.BOM_UTF8
    # Treat everything before the start of the text, including any BOM, as newlines.
    text_start = (
        len(bom) if start <= len(bom) and source.read_at(len(bom), 0) == bom else 0
    )
    read_start = min(max(start - 1, text_start), stop)
    content = b"\n" * (read_start - start + 1) + source.read_at(
        stop - read_start, read_start
    )
    content = content.lstrip(b'"').rjust(len(content))
    if content.endswith(b'"'):
        while (lookahead := source.read_at(4_096, stop)) and (
            run_length := len(lookahead) - len(lookahead.lstrip(b'"'))
        ):
            content, stop = content + lookahead[:run_length], stop + run_length

    results = [
        find_record_starts(content, starts_quoted) for starts_quoted in (False, True)
    ]
    return {
        "ends_quoted": [ends_quoted for _, ends_quoted in results],
        "first_record": [
            start - 1 + int(offsets[0]) if len(offsets) else None
            for offsets, _ in results
        ],
    }


def _iter_rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple]:
    for columns in batches:
        yield from zip(*(column.to_pylist() for column in columns))


def _inspect_blocks(
    blocks_df: DataFrame, filesystem: fs.FileSystem, base_path: str, block_bytes: int
) -> DataFrame:
    """Run `inspect_block` on each block and append the results as columns."""

    @F.arrow_udf("struct<ends_quoted: array<boolean>, first_record: array<bigint>>")
    def scan_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for source_file, block, size_bytes in _iter_rows(batches):
            start = block * block_bytes
            with filesystem.open_input_file(f"{base_path}/{source_file}") as source:
                yield pa.array(
                    [
                        inspect_block(
                            source, start, min(start + block_bytes, size_bytes)
                        )
                    ],
                    _BLOCK_SCAN_TYPE,
                )

    return blocks_df.withColumn(
        "found", scan_blocks("source_file", "block", "size_bytes")
    ).select(*blocks_df.columns, "found.*")


def _get_record_ranges(
    inspected_df: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Compute the byte range of the complete records starting in each block, and whether the first is a header.

    The windows are partitioned by all `file_columns` so that Spark can push filters on them down to the file listing.
    """
    file_window = Window.partitionBy(*file_columns).orderBy("block")
    # A block whose end state is independent of its start state resets the parity. Others flip or preserve it.
    reset_count = F.count_if(F.expr("ends_quoted[0] = ends_quoted[1]")).over(
        file_window
    )
    flip_count = F.count_if(F.expr("ends_quoted[0]")).over(
        Window.partitionBy(*file_columns, "settled").orderBy("block")
    )
    return (
        inspected_df.withColumn("settled", reset_count)
        .withColumn("parity", (flip_count % 2).cast("int"))
        .withColumn(
            "start", F.get("first_record", F.lag("parity", 1, 0).over(file_window))
        )
        .filter("start IS NOT NULL")
        .select(
            *file_columns,
            "block",
            "start",
            F.coalesce(F.lead("start").over(file_window), "size_bytes").alias("stop"),
            (F.row_number().over(file_window) == 1).alias("has_header"),
        )
    )


def _read_records(
    filesystem: fs.FileSystem, base_path: str, required_columns: Mapping[int, str]
) -> Column:
    """Read the records in a byte range, with line endings. Headers must match `required_columns` by position and name.

    Only one range is held in memory at a time.
    """

    @F.arrow_udf("array<binary>")
    def read_ranges(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for source_file, start, stop, has_header in _iter_rows(batches):
            with filesystem.open_input_file(f"{base_path}/{source_file}") as source:
                content = b"\n" + source.read_at(stop - start, start)
            offsets = np.append(
                find_record_starts(content, False)[0], len(content)
            ).astype(np.int32)
            if has_header:
                header = io.StringIO(
                    content[offsets[0] : offsets[1]].decode(errors="replace"),
                    newline="",
                )
                if (
                    not required_columns.items()
                    <= dict(enumerate(next(csv.reader(header)))).items()
                ):
                    raise ValueError(
                        f"{source_file} has another header than the table's other files"
                    )
                offsets = offsets[1:]
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
            records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            yield pa.ListArray.from_arrays([0, len(records)], records)

    return read_ranges("source_file", "start", "stop", "has_header")


def can_split(csv_df: DataFrame, path: str) -> bool:
    """Return whether `read_csv_in_splits` can replace `csv_df`, Spark's native read of `path`.

    The files must be accessible to Arrow, uncompressed and not in partition directories.
    """
    try:
        blocks.file_system(csv_df.sparkSession, path)
    except (pa.ArrowException, OSError):
        return False
    return all(
        file_path.endswith(".csv") and "=" not in file_path.split("/")[-2]
        for file_path in csv_df.inputFiles()
    )


def read_csv_in_splits(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    selected_columns: Sequence[str],
    options: Mapping[str, object],
    block_bytes: int,
    file_columns: Sequence[str] = (),
) -> DataFrame:
    """Read `selected_columns` as strings from a CSV file or directory, skipping empty lines.

    `file_columns` are aliased SQL expressions over the file's `_metadata`, appended to the output. Filtering on them
    prunes files in both passes. If there are none, the first pass runs eagerly and its results are checkpointed.
    """
    root = posixpath.dirname(files.qualify_path(spark, path))
    name_and_size = (
        f"substring(path, {len(root) + 2}) AS source_file",
        "length AS size_bytes",
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(*name_and_size, *file_columns)
    )
    fs_and_path = blocks.file_system(spark, root)
    cost = blocks.estimate_read_cost(files_df)
    metadata_columns = files_df.columns[2:]

    blocks_df = blocks.repartition_blocks(
        blocks.split_into_blocks(files_df, block_bytes), cost
    )
    ranges_df = _get_record_ranges(
        _inspect_blocks(blocks_df, *fs_and_path, block_bytes), files_df.columns
    )
    ranges_df = blocks.repartition_blocks(
        ranges_df if file_columns else checkpoint(ranges_df), cost
    )
    required_columns = {header.index(name): name for name in selected_columns}
    records_df = ranges_df.select(
        F.explode(_read_records(*fs_and_path, required_columns)).alias("record"),
        *metadata_columns,
    )

    schema = ", ".join(f"field_{index} string" for index in range(len(header)))
    parser_options = {
        name: str(value)
        for name, value in options.items()
        if name not in ("header", "multiLine")
    }
    parsed = F.from_csv(
        F.rtrim(F.col("record").cast("string"), F.lit("\r\n")), schema, parser_options
    )
    columns = (
        F.col(f"field_{index}").alias(name) for index, name in required_columns.items()
    )
    return records_df.select(F.inline(F.array(parsed)), *metadata_columns).select(
        *columns, *metadata_columns
    )
