"""Connected components of a graph of any size, by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.llm.corpus import join_lookup
from brimwatch.session import materialize

# Approximate number of edges a task reduces at a time, and the equivalent number of default-size Arrow batches.
_LINKS_PER_TASK = 1_000_000
_BATCHES_PER_MERGE = 100


def relabel(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its `component` from the materialized `labels`, if it has one."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    return (
        join_lookup(rows, lookup, [column], "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each group of edge batches to star graphs, linking every node to the smallest node reachable from it."""
    for batch_group in batched(batches, _BATCHES_PER_MERGE):
        nodes, endpoints = np.unique(
            np.stack(pa.Table.from_batches(batch_group).columns), return_inverse=True
        )
        parents = np.arange(len(nodes))
        while np.any((roots := parents[endpoints])[0] != roots[1]):
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while np.any(parents != parents[parents]):
                parents = parents[parents]
        yield pa.record_batch({"a": nodes[parents], "b": nodes})


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` in the integer edge list (`a`, `b`) with its `component`, identified by one member's id.

    Each task first reduces its own edges to star graphs. On each pass, every node is then labelled with the minimum
    of itself and its neighbours, and nodes with the same label are contracted. The first pass orders by node id, which
    collapses a star immediately. Later passes use random orderings, so even a long chain shrinks by a constant factor
    per pass.
    """
    input_edges = materialize(links.select("a", "b"))
    star_edges = input_edges.coalesce(
        1 + input_edges.count() // _LINKS_PER_TASK
    ).mapInArrow(_to_star_edges, "a bigint, b bigint")
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    # A checkpoint would propagate its plan's size estimate, whose digit count multiplies with every pass.
    edges = materialize(star_edges.select(F.inline(both_directions)))
    label_history = []
    while not label_history or not edges.isEmpty():
        node = F.col("candidate")
        sort_key = (
            F.xxhash64(node, F.lit(len(label_history))) if label_history else node
        )
        candidates = edges.select(
            F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("candidate")
        )
        pass_labels = materialize(
            candidates.groupBy("node").agg(F.min_by(node, sort_key).alias("component"))
        )
        label_history.append(pass_labels)
        edges = materialize(
            relabel(relabel(edges, pass_labels, "a"), pass_labels, "b")
            .filter("a != b")
            .distinct()
        )

    labels = label_history.pop()
    while label_history:
        labels = materialize(relabel(label_history.pop(), labels, "component"))
    return labels.select("node", "component")
