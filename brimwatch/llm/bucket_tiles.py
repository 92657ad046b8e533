"""Find the remaining near-duplicate links within MinHash buckets without materializing all pairs.

Members of a bucket's largest component do not need to be compared with each other. Only the nodes outside it
("outsiders") are compared with every member, so a bucket with one huge component and a few outsiders takes linear
time. Both stages operate on tiles of bounded size. The first compares signatures and emits only candidate pairs of
text blocks. The second verifies each block pair and emits just enough links to connect the matching components.

A passage or template shared by many unrelated documents fills a bucket with outsiders. These oversized buckets are
first split using prefix filtering (Chaudhuri, Ganti and Kaushik 2006) and an upper bound on each node's overlap (Xiao
et al. 2008). Neither filter introduces false negatives.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.llm.arrays import to_list_array, split_batches
from brimwatch.llm.corpus import join_lookup, merge
from brimwatch.llm.minhash import MinHashScheme
from brimwatch.session import materialize

# Target number of nodes per side of a signature tile, and target bytes of text per block.
_TILE_NODES = 256
_BLOCK_BYTES = 256 << 10
# Outsider counts above which a bucket is split. The lower limit applies when outsiders are the majority: prefix
# filtering quickly separates unrelated nodes, but is wasted on one large component, whose members stay together.
_MAX_OUTSIDERS = 2_048
_MAX_STRANGERS = 64


def _to_signature_matrix(signatures: pa.ListArray) -> np.ndarray:
    return signatures.flatten().to_numpy().reshape(len(signatures), -1)


def _node_partition(count_col: str) -> Column:
    """Return the node's hash partition, reading the number of partitions from `count_col`."""
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain a new link, with `is_outsider` and the tile grid dimensions.

    Every new link has an endpoint outside the bucket's largest component, and an endpoint flagged `may_be_smaller`.
    The smaller of these two sets of nodes is used as the outsiders.
    """
    components = members.groupBy("band", "component").agg(
        F.count("*").alias("count"), F.count_if("may_be_smaller").alias("smaller")
    )
    buckets = components.groupBy("band").agg(
        F.sum("count").alias("size"),
        F.expr(
            "if(sum(count) - max(count) <= sum(smaller), max_by(component, count), NULL) AS largest"
        ),
        F.expr("least(sum(count) - max(count), sum(smaller)) AS outsiders"),
    )
    unresolved = join_lookup(
        members, materialize(buckets.filter("outsiders > 0")), ["band"]
    ).withColumns(
        {
            "is_outsider": F.coalesce(
                F.col("component") != F.col("largest"), "may_be_smaller"
            ),
            "rows": F.ceil(F.col("outsiders") / _TILE_NODES),
            "columns": F.ceil(F.col("size") / _TILE_NODES),
        }
    )
    return unresolved.drop("largest", "may_be_smaller")


def _shingle_batches(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = [
            scheme.shingle_hashes(text).view(np.int64)
            for text in batch["text"].to_pylist()
        ]
        yield batch.select(["node", "component"]).append_column(
            "shingles", to_list_array(shingle_sets, np.int64)
        )


def _rebucket_by_rare_shingles(
    members: DataFrame, contents: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Rebucket the nodes in `members` by their rarest shared shingles (prefix filtering).

    A node shares at least `min_percent` of its shingles with any match. With its shingles ranked by descending
    frequency, the rarest shared one therefore ranks at or beyond that percentage. A node with enough unique text
    is not assigned to any bucket.

    That rank also bounds the overlap: at similarity t, the smaller of two nodes must share 2t / (1 + t) of its
    shingles. `may_be_smaller` is set only from that rank on, which excludes templated pages just below the threshold.
    """
    texts = (
        members.select("node", "component")
        .distinct()
        .join(contents.select("node", "text").hint("merge"), "node")
    )
    shingle_sets = materialize(
        texts.mapInArrow(
            partial(_shingle_batches, scheme),
            "node bigint, component bigint, shingles array<bigint>",
        )
    )
    postings = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("band"),
    )
    shared_counts = materialize(postings.groupBy("band").count().filter("count > 1"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "band")
    )
    ranked = merge(postings, shared_counts, ["band"], sizes=shared_counts).withColumn(
        "place", frequency_rank
    )
    rare_shingles = ranked.filter(f"100L * place >= {scheme.min_percent}L * size")
    may_be_smaller = f"{100 + scheme.min_percent}L * place >= {2 * scheme.min_percent}L * size AS may_be_smaller"
    return materialize(
        rare_shingles.selectExpr("band", "node", "component", may_be_smaller)
    )


def _assign_blocks(unsettled: DataFrame, contents: DataFrame) -> DataFrame:
    """Return each node's `component`, `signature` and `block`. Nodes in a block have the same largest bucket."""
    primary_bucket = F.max_by(
        F.xxhash64("band", "is_outsider"), F.struct("size", "band")
    ).alias("home")
    node_metadata = contents.select("node", "signature", "text_bytes")
    nodes = materialize(
        unsettled.groupBy("node", "component")
        .agg(primary_bucket)
        .join(node_metadata, "node")
    )
    num_blocks = F.greatest(
        F.sum("text_bytes") / _BLOCK_BYTES, F.count("*") / _TILE_NODES
    )
    with_block_counts = join_lookup(
        nodes, nodes.groupBy("home").agg(F.ceil(num_blocks).alias("blocks")), ["home"]
    )
    return with_block_counts.select(
        "node",
        "component",
        "signature",
        F.xxhash64("home", _node_partition("blocks")).alias("block"),
    )


def _find_candidate_block_pairs(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the block pairs that contain similar signatures from different components."""
    for batch in batches:
        nodes, block_pairs = batch["nodes"].flatten(), set()
        signatures = _to_signature_matrix(nodes.field("signature"))
        component, block, in_row = (
            nodes.field(name).to_numpy(zero_copy_only=False)
            for name in ("component", "block", "in_row")
        )
        for tile in np.split(
            np.arange(len(nodes)), np.cumsum(batch["nodes"].value_lengths())[:-1]
        ):
            row = tile[in_row[tile]]
            column = tile[~in_row[tile]]
            if len(row) and len(column):
                is_similar = scheme.may_link(signatures[row], signatures[column])
                row_idx, column_idx = np.nonzero(
                    is_similar & (component[row, None] != component[column])
                )
                block_pairs.update(
                    zip(
                        *np.sort(
                            [block[row[row_idx]], block[column[column_idx]]], axis=0
                        ).tolist()
                    )
                )
        low, high = np.array(list(block_pairs), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"low": low, "high": high})


def _suspect_blocks(
    unsettled: DataFrame, nodes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    def explode_partitions(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    with_signatures = unsettled.join(nodes.drop("component").hint("merge"), "node")
    rows = with_signatures.filter("is_outsider").withColumns(
        {"in_row": F.lit(True), "row": _node_partition("rows")}
    )
    columns = with_signatures.withColumns(
        {"in_row": F.lit(False), "column": _node_partition("columns")}
    )
    tiles = (
        rows.withColumn("column", explode_partitions("columns"))
        .unionByName(columns.withColumn("row", explode_partitions("rows")))
        .groupBy("band", "row", "column")
        .agg(
            F.collect_list(F.struct("in_row", "component", "block", "signature")).alias(
                "nodes"
            )
        )
    )
    return (
        tiles.select("nodes")
        .mapInArrow(
            partial(_find_candidate_block_pairs, scheme), "low bigint, high bigint"
        )
        .distinct()
    )


def _link_blocks(scheme: MinHashScheme, nodes: pa.Table) -> pa.Table:
    """Verify the candidate pairs between two blocks, skipping those whose components are already connected."""
    signatures = _to_signature_matrix(nodes["signature"].combine_chunks())
    components = nodes["component"].to_numpy()
    low, high = (
        np.flatnonzero(nodes["block"].to_numpy() == nodes[side].to_numpy())
        for side in ("low", "high")
    )
    shingle_ids: dict[tuple, int] = {}

    @cache
    def get_shingle_ids(node: int) -> set[int]:
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in scheme.shingles(nodes["text"][node].as_py())
        }

    is_candidate = scheme.may_link(signatures[low], signatures[high]) & (
        components[low, None] != components[high]
    )
    low_idx, high_idx = np.nonzero(
        np.triu(is_candidate) if low[0] == high[0] else is_candidate
    )
    labels, links = components.copy(), []
    for left, right in zip(low[low_idx].tolist(), high[high_idx].tolist()):
        if labels[left] != labels[right] and scheme.are_linked(
            get_shingle_ids(left), get_shingle_ids(right)
        ):
            labels[labels == labels[right]] = labels[left]
            links.append({"a": components[left], "b": components[right]})
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def find_links_within_buckets(
    members: DataFrame, contents: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return links between components `a` and `b` that connect all matching nodes sharing a bucket.

    `members` has `band`, `node` and the node's current `component`. `contents` is a materialized table of each
    `node` with its `signature`, `text` and `text_bytes`.
    """
    unsettled = materialize(
        _find_unresolved_members(members.withColumn("may_be_smaller", F.lit(True)))
    )
    is_oversized = F.expr(
        f"outsiders > if(2 * outsiders > size, {_MAX_STRANGERS}, {_MAX_OUTSIDERS})"
    )
    if not unsettled.filter(is_oversized).isEmpty():
        rebucketed = _find_unresolved_members(
            _rebucket_by_rare_shingles(unsettled.filter(is_oversized), contents, scheme)
        )
        unsettled = unsettled.filter(~is_oversized).unionByName(materialize(rebucketed))
    nodes = materialize(_assign_blocks(unsettled, contents))
    candidate_pairs = materialize(_suspect_blocks(unsettled, nodes, scheme))
    candidate_blocks = candidate_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )

    def link_block_pair(block_pair: pa.Table) -> pa.Table:
        return _link_blocks(scheme, block_pair)

    tiles = candidate_blocks.join(nodes, "block").join(
        contents.select("node", "text").hint("merge"), "node"
    )
    return tiles.groupBy("low", "high").applyInArrow(
        link_block_pair, "a bigint, b bigint"
    )
