"""List a folder of raw trace files and read them as numbered lines.

Spark's text source is unsuitable here: it provides no line numbers, skips empty files and names starting
with `_` or `.`, and holds the entire listing on the driver, while a delivery has one file per VM.
Instead, the listing is a DataFrame, and tasks fetch blocks of the listed files through Arrow's
file systems. Line splitting and all parsing happen in Spark.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brimwatch.session import checkpoint
from brimwatch.sources import files
from brimwatch.sources.blocks import (
    BLOCK_BYTES,
    repartition_blocks,
    file_system,
    estimate_read_cost,
    split_into_blocks,
)
from brimwatch.sources.paging import PAGES_PER_RANGE, NameRange, Page, iter_folder_pages

# A row for a folder awaiting listing may cover only a range of its entry names.
_PENDING_RANGE_COLUMNS = ("source_file", *NameRange._fields)
_LISTING_SCHEMA = """source_file string, is_folder boolean, size_bytes bigint, delivered_at timestamp_ntz,
    after string, until string"""
_ENTRY_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "delivered_at": pa.timestamp("us"),
        **dict.fromkeys(NameRange._fields, pa.string()),
    }
)
# Initial read-ahead size for finding the end of a block's last line. It doubles on each attempt.
_TAIL_BYTES = 512
_ADDRESSES_PER_BLOCK = 1 << 32
_POSITION_IN_BLOCK = f"line_no % {_ADDRESSES_PER_BLOCK}"


def list_folder(
    spark: SparkSession, root: str, pages_per_range: int = PAGES_PER_RANGE
) -> DataFrame:
    """Recursively list the files under `root` with their relative path, size and modification time.

    The traversal is breadth-first, with each level's folders and each folder's entries distributed across all tasks.
    Where the file system supports it, entries beyond `pages_per_range` pages are deferred to the next level as
    name ranges. The listing is checkpointed, so files that arrive during a run do not change it.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"There is no folder {root}")
    location = file_system(spark, root)
    num_tasks = spark.sparkContext.defaultParallelism
    list_entries = partial(_list_folder_entries, *location, pages_per_range)
    fetch_metadata = partial(_fetch_entry_metadata, *location)
    root_range_exprs = ("'' AS source_file", "'' AS after", "string(NULL) AS until")
    pending_df = spark.range(1, numPartitions=1).selectExpr(*root_range_exprs)
    levels = []
    while not levels or not pending_df.isEmpty():
        entries_df = pending_df.repartition(
            num_tasks, *_PENDING_RANGE_COLUMNS
        ).mapInArrow(list_entries, _LISTING_SCHEMA)
        levels.append(
            checkpoint(
                entries_df.repartition(num_tasks, "source_file").mapInArrow(
                    fetch_metadata, _LISTING_SCHEMA
                )
            )
        )
        pending_df = levels[-1].filter("is_folder").select(*_PENDING_RANGE_COLUMNS)
    return (
        reduce(DataFrame.unionByName, levels)
        .filter("NOT is_folder")
        .drop("is_folder", *NameRange._fields)
    )


def _to_listing_entry(base: str, info: fs.FileInfo) -> dict:
    is_folder = {fs.FileType.Directory: True, fs.FileType.File: False}.get(info.type)
    return dict(
        zip(
            _ENTRY_SCHEMA.names,
            (info.path[len(base) + 1 :], is_folder, info.size, info.mtime),
        )
    )


def _list_folder_entries(
    system: fs.FileSystem, base: str, max_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each folder's entries and remaining name ranges, emitting each page before requesting the next."""

    def to_batch(folder: str, page: Page) -> pa.RecordBatch:
        pending = [
            {"source_file": folder, "is_folder": True, **name_range._asdict()}
            for name_range in page.rest
        ]
        return pa.RecordBatch.from_pylist(
            [_to_listing_entry(base, info) for info in page.entries] + pending,
            _ENTRY_SCHEMA,
        )

    for batch in batches:
        for folder, after, until in zip(
            *(batch[name].to_pylist() for name in _PENDING_RANGE_COLUMNS)
        ):
            path, name_range = f"{base}/{folder}" if folder else base, NameRange(
                after or "", until
            )
            yield from map(
                partial(to_batch, folder),
                iter_folder_pages(system, path, name_range, max_pages),
            )


def _fetch_entry_metadata(
    system: fs.FileSystem, base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the type, size and modification time of entries that were listed by name only."""
    for batch in batches:
        yield batch.filter(batch["is_folder"].is_valid())
        names = batch["source_file"].filter(batch["is_folder"].is_null()).to_pylist()
        file_infos = system.get_file_info([f"{base}/{name}" for name in names])
        yield pa.RecordBatch.from_pylist(
            [_to_listing_entry(base, info) for info in file_infos], _ENTRY_SCHEMA
        )


def read_block_lines(
    blocks: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per line of the already partitioned `blocks`, with their columns plus `line_no` and `line_text`.

    Each block is read once, independently, so `line_no` is an address: the block index in the high bits and the
    position within the block in the low bits. Addresses increase monotonically within a file and equal the line
    numbers in its first block.

    No text is shuffled. Invalid UTF-8 bytes are replaced. Lines may end with LF, CRLF or CR.
    """
    fetch = partial(_fetch_blocks, *file_system(blocks.sparkSession, root), block_bytes)
    block_text_df = blocks.mapInArrow(
        fetch, blocks.withColumn("text", F.lit("")).schema
    )
    lines_df = block_text_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("index", "line_text")
    )
    return lines_df.selectExpr(
        *blocks.columns,
        f"block * {_ADDRESSES_PER_BLOCK} + index + 1 AS line_no",
        "line_text",
    )


def read_lines(
    listing_df: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read all files in `listing_df` like `read_block_lines`, but with `line_no` as the 1-based line number per file.

    Multi-block files are read a second time to count the line endings before each block.
    """
    system, base = file_system(listing_df.sparkSession, root)

    @F.arrow_udf("bigint")
    def count_line_endings(paths: pa.Array, block_indices: pa.Array) -> pa.Array:
        counts = []
        for path, block_index in zip(paths.to_pylist(), block_indices.to_pylist()):
            with system.open_input_file(f"{base}/{path}") as source:
                counts.append(
                    _read_range(source, block_index * block_bytes, block_bytes).count(
                        b"\n"
                    )
                )
        return pa.array(counts, pa.int64())

    blocks = split_into_blocks(listing_df, block_bytes)
    read_cost = estimate_read_cost(listing_df)
    later_blocks_df = (
        repartition_blocks(blocks.filter("block > 0"), read_cost)
        .withColumn(
            "lines_before", count_line_endings("source_file", F.col("block") - 1)
        )
        .withColumn(
            "lines_before",
            1
            + F.sum("lines_before").over(
                Window.partitionBy("source_file").orderBy("block")
            ),
        )
    )
    block_offsets_df = (
        blocks.filter("block = 0")
        .withColumn("lines_before", F.lit(0))
        .unionByName(later_blocks_df)
    )
    lines_df = read_block_lines(
        repartition_blocks(block_offsets_df, read_cost), root, block_bytes
    )
    return lines_df.selectExpr(
        *listing_df.columns,
        f"lines_before + {_POSITION_IN_BLOCK} AS line_no",
        "line_text",
    )


def renumbered(subset_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Convert the line addresses in the small `subset_df` to line numbers without rereading any files.

    `addresses_df` must contain the `source_file` and address of those lines and of all preceding lines in their files.
    """
    block = F.expr(f"line_no div {_ADDRESSES_PER_BLOCK}")
    counts_df = addresses_df.groupBy("source_file", block.alias("block")).agg(
        F.expr(f"max({_POSITION_IN_BLOCK}) AS lines")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block")
    ) - F.col("lines")
    joined_df = subset_df.withColumn("block", block).join(
        counts_df.withColumn("before", offset), ["source_file", "block"]
    )
    return joined_df.withColumn(
        "line_no", F.expr(f"before + {_POSITION_IN_BLOCK}")
    ).select(*subset_df.columns)


def _fetch_blocks(
    system: fs.FileSystem,
    base: str,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a `text` column to each block in which a line starts. Only one block is in memory at a time."""
    for batch in batches:
        for index, block in enumerate(
            batch.select(["source_file", "block", "size_bytes"]).to_pylist()
        ):
            with system.open_input_file(f"{base}/{block['source_file']}") as source:
                content = _read_complete_lines(
                    source,
                    block["block"] * block_bytes,
                    block_bytes,
                    block["size_bytes"],
                )
            if content:
                text = (
                    content.replace(b"\r\n", b"\n")
                    .removesuffix(b"\n")
                    .decode(errors="replace")
                )
                yield batch.slice(index, 1).append_column("text", pa.array([text]))


def _read_range(source: pa.NativeFile, start: int, length: int) -> bytes:
    """Read a byte range, normalizing bare CR line endings to LF."""
    return re.sub(rb"\r(?!\n)", b"\n", source.read_at(length + 1, start))[:length]


def _read_complete_lines(
    source: pa.NativeFile, start: int, block_bytes: int, size: int
) -> bytes:
    """Read every line that follows a line ending in the block. The first block also includes the file's first line."""
    position = min(start + block_bytes, size)
    content = _read_range(source, start, position - start)
    if start > 0:
        _, newline, content = content.partition(b"\n")
        if not newline:
            return b""
    chunks, read_size = [content], _TAIL_BYTES
    while position < size:
        tail, newline, _ = _read_range(
            source, position, min(read_size, size - position)
        ).partition(b"\n")
        chunks += [tail, newline]
        position = size if newline else position + read_size
        read_size = 2 * read_size
    return b"".join(chunks)
