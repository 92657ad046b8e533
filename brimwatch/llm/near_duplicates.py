"""Near-duplicate detection and deduplication using b-bit MinHash.

1. Compute each text's signature, LSH band keys and shingle set digest in a single pass. Documents with
   identical shingle sets collapse into one node, so extra copies add no comparisons.
2. Bucket nodes by band key and compare each only with its bucket's leader (the minimum node id). This takes
   linear time and connects nearly every group, regardless of size.
3. Within each bucket, compare nodes that are still in different groups, using tiles of bounded size (see
   `bucket_tiles`). No bucket is capped or skipped, so recall matches an all-pairs comparison within each bucket.

Each comparison first estimates similarity from the signatures' bit counts. The few candidate pairs that pass are
verified against their full shingle sets, so there are no false positives.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from brimwatch.llm.arrays import to_list_array, split_batches
from brimwatch.llm.bucket_tiles import find_links_within_buckets
from brimwatch.llm.components import connected_components, relabel
from brimwatch.llm.corpus import (
    KEY,
    join_lookup,
    add_document_keys,
    merge,
    to_utf8_bytes,
    exclude_documents,
)
from brimwatch.llm.minhash import MinHashScheme
from brimwatch.session import checkpoint, materialize, temporary_stages

_SKETCH_SCHEMA = """id_key bigint, text_key bigint, doc_id bigint, n_shingles bigint, digest binary,
    signature array<bigint>, bands array<bigint>"""


def _compute_sketches(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = list(map(scheme.shingle_hashes, batch["text"].to_pylist()))
        minhashes = np.stack(list(map(scheme.minima, shingle_sets)))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*KEY, "doc_id")},
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxh3_128_digest, shingle_sets)),
                "signature": to_list_array(scheme.signatures(minhashes), np.int64),
                "bands": to_list_array(scheme.band_keys(minhashes), np.int64),
            }
        )


def _verify_candidate_pairs(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=8)(scheme.shingles)
    for batch in batches:
        pairs = zip(batch["text_a"], batch["text_b"])
        is_match = [
            scheme.are_linked(get_shingles(left.as_py()), get_shingles(right.as_py()))
            for left, right in pairs
        ]
        yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join `column` from `nodes` for bucket leader `a` and member `b`. Only join key `a` can be heavily skewed."""
    leaders, members = (
        nodes.selectExpr(f"node AS {side}", f"{column} AS {column}_{side}")
        for side in "ab"
    )
    return merge(checkpoint(pairs.select("a", "b")), leaders, ["a"]).join(
        members.hint("merge"), "b"
    )


def _assign_components(
    texts: DataFrame, nodes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Add a `component` column to `nodes` that identifies each node's connected component."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("count")
    )
    candidate_buckets = materialize(buckets.filter("count > 1"))
    members = materialize(
        merge(node_bands, candidate_buckets, ["band"], sizes=candidate_buckets)
    )
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "signature", *KEY
        )
    )
    node_texts = (
        join_lookup(texts, candidates.drop("signature"), KEY)
        .groupBy("node")
        .agg(F.any_value("text").alias("text"))
    )
    node_attributes = materialize(
        node_texts.join(candidates.drop(*KEY), "node").withColumn(
            "text_bytes", F.length("text")
        )
    )

    non_leaders = members.filter("node != leader")
    leader_pairs = _join_pair_attributes(
        non_leaders.selectExpr("leader AS a", "node AS b").distinct(),
        node_attributes,
        "signature",
    )
    candidate_pairs = leader_pairs.filter(
        scheme.estimate(F.col("signature_a"), F.col("signature_b"))
        >= scheme.least_estimate
    )
    verified_pairs = _join_pair_attributes(
        candidate_pairs, node_attributes, "text"
    ).mapInArrow(partial(_verify_candidate_pairs, scheme), "a bigint, b bigint")
    initial_components = connected_components(verified_pairs)

    remaining_members = relabel(
        non_leaders.filter("count > 2").selectExpr("band", "node", "node AS component"),
        initial_components,
        "component",
    )
    merged_components = connected_components(
        find_links_within_buckets(remaining_members, node_attributes, scheme)
    )
    return relabel(
        relabel(
            nodes.withColumn("component", F.col("node")),
            initial_components,
            "component",
        ),
        merged_components,
        "component",
    )


def _assign_duplicate_groups(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return one row per input row, with `first` set to the canonical document for groups of two or more rows."""
    texts = add_document_keys(docs).select(*KEY, "doc_id", to_utf8_bytes())
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, scheme), _SKETCH_SCHEMA)
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*KEY, "doc_id")).alias("first"),
            F.count("*").alias("rows"),
            *(F.any_value(name).alias(name) for name in ("signature", "bands")),
        )
    )
    with temporary_stages(docs.sparkSession):
        # Node ids only need to be unique. Materializing the nodes keeps these nondeterministic ids stable.
        nodes = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        ).select("*", "first.*")
        labelled_nodes = checkpoint(
            _assign_components(texts, nodes, scheme).select(
                "digest", "component", "first", "rows"
            )
        )
    groups = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    duplicate_nodes = join_lookup(
        labelled_nodes.select("digest", "component"),
        checkpoint(groups.filter("rows > 1")),
        ["component"],
    )
    return join_lookup(
        sketches,
        checkpoint(duplicate_nodes.select("digest", "first")),
        ["digest"],
        "left",
    )


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Group near duplicates and return `doc_id`, `n_shingles` and `component_id` for each input row.

    `component_id` is the minimum id in the document's connected component, including its own. Texts are split
    on ASCII whitespace, with A-Z lowercased, and are never truncated.

    Null texts and texts without words have no shingles and match nothing. Rows that share an id are grouped only
    if their texts match. A row with a null id gets the minimum id of its group, if any. Extra columns are
    ignored. Empty input returns no rows.
    """
    component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return _assign_duplicate_groups(docs, scheme).select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Ties on both id and text are broken arbitrarily. Rows without words are always kept.
    """
    group_members = _assign_duplicate_groups(docs, scheme).filter("first IS NOT NULL")
    is_canonical = F.struct(*KEY) == F.struct(*(f"first.{name}" for name in KEY))
    key_counts = group_members.groupBy(*KEY, is_canonical.alias("is_first")).count()
    duplicate_keys = checkpoint(key_counts.filter("NOT is_first OR count > 1"))
    canonical_copies = join_lookup(
        add_document_keys(docs),
        duplicate_keys.filter("is_first").select(*KEY),
        KEY,
        "left_semi",
    )
    return exclude_documents(docs, duplicate_keys).union(
        canonical_copies.dropDuplicates(KEY).select("record.*")
    )
