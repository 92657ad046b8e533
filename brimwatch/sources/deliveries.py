"""Read a delivery of trace files from a raw directory or from two preloaded tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.operators.skew import fits_broadcast, lookup_join
from brimwatch.operators.traces import (
    classify_lines,
    compute_file_statistics,
    parse_lines,
    build_trace_catalog,
)
from brimwatch.session import checkpoint
from brimwatch.sources import blocks, trace_folder
from brimwatch.sources.buckets import bucket_id_expr
from brimwatch.sources.files import size
from brimwatch.sources.folders import has_input, input_path, read_input
from brimwatch.tables import TRACE_FILES, TRACE_LINES, Table
from brimwatch.vocabulary import TRACE_SUFFIX

# Approximate ratio of raw trace text size to stored table size.
_COMPRESSION_RATIO = 3


@dataclass
class Delivery(ABC):
    """Base class for trace deliveries. `files` lists `source_file` and `delivered_at`, and may include non-trace files."""

    files: DataFrame

    @cached_property
    def catalog(self) -> DataFrame:
        """The trace files, with metadata parsed from their paths."""
        return build_trace_catalog(self.files)

    @property
    @abstractmethod
    def text_bytes(self) -> int:
        """The size of the raw text in bytes, estimated without reading it."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return lines for per-file aggregation, possibly including lines from files outside the catalog.

        `line_no` starts at 1 and preserves line order, but may have gaps.
        """

    @abstractmethod
    def catalogued_lines(self) -> DataFrame:
        """Return the numbered lines of catalogued traces only, with their trace type, month folder and VM."""

    @abstractmethod
    def parsed_for(self, table: Table) -> DataFrame:
        """Like `parsed`, but in a single pass, so `line_no` may have gaps. Each task covers only a few buckets of `table`."""

    @abstractmethod
    def renumbered(self, subset_df: DataFrame, context_df: DataFrame) -> DataFrame:
        """Renumber a small subset of `parsed_for` to match `parsed`. `context_df` must hold those and all preceding lines."""

    def statistics(self) -> DataFrame:
        """Return the catalog with each trace's line counts by parse status."""
        return compute_file_statistics(self.catalog, classify_lines(self.lines()))

    def classified(self) -> DataFrame:
        """Return the catalogued lines with their parse status."""
        return classify_lines(self.catalogued_lines())

    def parsed(self) -> DataFrame:
        """Return the parse status and parsed sample of each catalogued line."""
        return parse_lines(self.classified())

    def limited_to(self, files_df: DataFrame) -> Self:
        """Return a copy of the delivery restricted to `files_df`, a subset of its file listing."""
        return replace(self, files=files_df.select(*self.files.columns))

    def leading(self, count: int) -> Self:
        """Return a delivery of the first `count` traces in path order. Other files are not read."""
        first_traces = (
            self.catalog.select("source_file").orderBy("source_file").take(count)
        )
        return self._where(
            F.col("source_file") <= first_traces[-1].source_file
            if first_traces
            else F.lit(False)
        )

    def _where(self, path_filter: Column) -> Self:
        return self.limited_to(self.files.filter(path_filter))


@dataclass
class TableDelivery(Delivery):
    """A delivery backed by a table of numbered lines."""

    trace_lines: DataFrame
    stored_bytes: int = 0

    @property
    def text_bytes(self) -> int:
        return self.stored_bytes * _COMPRESSION_RATIO

    def lines(self) -> DataFrame:
        return self.trace_lines.filter(F.col("source_file").endswith(TRACE_SUFFIX))

    def catalogued_lines(self) -> DataFrame:
        if fits_broadcast(self.catalog):
            return self.lines().join(F.broadcast(self.catalog), "source_file")
        # Joining to a large catalog would shuffle all the text. It is cheaper to parse each line's source path
        # and anti join against the files missing from the listing, of which there are normally none.
        unlisted_df = (
            self.lines()
            .select("source_file")
            .distinct()
            .join(self.files, "source_file", "left_anti")
        )
        return build_trace_catalog(
            lookup_join(
                self.lines(), checkpoint(unlisted_df), ["source_file"], "left_anti"
            )
        )

    def parsed_for(self, table: Table) -> DataFrame:
        # The lines are unordered. Rebalancing colocates each bucket's rows and splits oversized partitions.
        return (
            self.parsed().hint("rebalance", table.buckets, table.bucket_key)
            if table.buckets
            else self.parsed()
        )

    def renumbered(self, subset_df: DataFrame, context_df: DataFrame) -> DataFrame:
        return subset_df

    def _where(self, path_filter: Column) -> Self:
        return replace(
            self,
            files=self.files.filter(path_filter),
            trace_lines=self.trace_lines.filter(path_filter),
        )


@dataclass
class FolderDelivery(Delivery):
    """A delivery backed by raw files under `root`."""

    root: str
    block_bytes: int = blocks.BLOCK_BYTES

    @cached_property
    def text_bytes(self) -> int:
        return blocks.estimate_read_cost(self.catalog)

    def lines(self) -> DataFrame:
        return self._addressed(
            blocks.repartition_blocks(self._blocks, self.text_bytes)
        ).select(*TRACE_LINES.columns)

    def catalogued_lines(self) -> DataFrame:
        return trace_folder.read_lines(self.catalog, self.root, self.block_bytes)

    def parsed_for(self, table: Table) -> DataFrame:
        if table.buckets:
            # The VM is derived from the file path, so blocks can be partitioned by bucket before they are read.
            blocks_df = blocks.repartition_blocks_by_group(
                self._blocks,
                self.text_bytes,
                self.block_bytes,
                bucket_id_expr(table),
                table.buckets,
            )
        else:
            blocks_df = blocks.repartition_blocks(self._blocks, self.text_bytes)
        return parse_lines(classify_lines(self._addressed(blocks_df)))

    def renumbered(self, subset_df: DataFrame, context_df: DataFrame) -> DataFrame:
        return trace_folder.renumbered(subset_df, context_df)

    @property
    def _blocks(self) -> DataFrame:
        return blocks.split_into_blocks(self.catalog, self.block_bytes)

    def _addressed(self, blocks_df: DataFrame) -> DataFrame:
        return trace_folder.read_block_lines(blocks_df, self.root, self.block_bytes)


def list_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `trace_files` input table if `folder` has one; otherwise list the files currently under `folder`."""
    if has_input(spark, folder, TRACE_FILES):
        return read_input(spark, folder, TRACE_FILES)
    return trace_folder.list_folder(spark, folder)


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Open a delivery from a directory of input tables or raw traces."""
    files_df = list_delivery(spark, folder)
    if has_input(spark, folder, TRACE_FILES):
        stored_bytes = size(spark, input_path(spark, folder, TRACE_LINES))
        return TableDelivery(
            files_df, read_input(spark, folder, TRACE_LINES), stored_bytes
        )
    return FolderDelivery(files_df, folder)


def read_trace_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read a directory of raw traces into numbered lines. An empty file produces line 0 with null text."""
    delivery = FolderDelivery(trace_folder.list_folder(spark, raw_dir), raw_dir)
    empty_files_df = delivery.catalog.filter("size_bytes = 0").selectExpr(
        "source_file", "0L AS line_no", "NULL AS line_text"
    )
    return (
        delivery.catalogued_lines()
        .select(*TRACE_LINES.columns)
        .unionByName(empty_files_df)
    )
