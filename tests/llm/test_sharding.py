"""Test that the external shuffle is balanced, uniform, deterministic and lossless."""

import struct
import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from brimwatch.llm import jobs
from brimwatch.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    read_stored_texts,
    collect_tuples,
)
from tests.support import collect_by_key

SPARK_HASH_SEED = 42


def assert_balanced(sharded_df, n_shards):
    assignments = sorted(collect_tuples(sharded_df, "shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1


def test_written_shards_contain_each_document_once(spark, corpus_dir, output_dir):
    result_df = jobs.shuffled_shards(spark, corpus_dir, output_dir)
    assert_balanced(result_df, 16)
    contents = {
        key: text.encode() for key, text in read_stored_texts(corpus_dir).items()
    }
    expected = {
        key: (len(content) + 1, zlib.crc32(content))
        for key, content in contents.items()
    }
    assert {
        key: (row.size, row.text_crc32)
        for key, row in collect_by_key(result_df, "doc_id").items()
    } == expected


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(tuple(fisher_yates(4, str(seed))) for seed in range(12_000))
    assert counts.keys() == set(permutations(range(4)))
    assert 400 < min(counts.values()) and max(counts.values()) < 600
    assert (fisher_yates(0, "seed"), fisher_yates(1, "seed")) == ([], [0])


def test_shuffle_depends_on_seed_not_input_order(spark):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(1003)])

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 7, seed, bucket_bytes=2_000).select(
            "shard", "slot", "record.doc_id"
        )
        return [doc_id for _, _, doc_id in sorted(collect_tuples(sharded_df))]

    shuffled_ids = get_shuffled_ids(docs, 1)
    assert sorted(shuffled_ids) == list(range(1003))
    assert (
        shuffled_ids
        == get_shuffled_ids(docs.repartition(3), 1)
        != get_shuffled_ids(docs, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(1003))[0, 1]) < 0.1


def test_shard_files_are_sorted_by_slot(spark, output_dir):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(300)])
    write_shards(shuffle_into_shards(docs, 2, bucket_bytes=1_500), output_dir)
    assert {path.name for path in Path(output_dir).rglob("*") if path.is_dir()} == {
        "shard=0",
        "shard=1",
    }
    parts = [
        pq.read_table(path)
        for path in sorted(Path(output_dir, "shard=1").glob("part-*"))
    ]
    assert (
        3
        < len(parts)
        < len({bucket for part in parts for bucket in part["bucket"].to_pylist()})
    )
    assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
        range(150)
    )


def test_order_matches_reference_bucketed_shuffle(spark):
    seed, n_docs, n_buckets = 3, 5_000, 300
    seed_hash = xxh64_intdigest(struct.pack("<i", seed), SPARK_HASH_SEED)
    buckets = [[] for _ in range(n_buckets)]
    expected = []
    for doc_id in range(n_docs):
        [doc_hash] = struct.unpack(
            "q", struct.pack("Q", xxh64_intdigest(struct.pack("<q", doc_id), seed_hash))
        )
        buckets[doc_hash % n_buckets].append((doc_hash, doc_id))
    for bucket_id, bucket in enumerate(buckets):
        positions = fisher_yates(len(bucket), f"{seed}/{bucket_id}")
        expected += [
            doc_id for _, (_, doc_id) in sorted(zip(positions, sorted(bucket)))
        ]

    sharded_df = shuffle_into_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(n_docs)]),
        n_buckets,
        seed,
    )
    assert [
        doc_id
        for *_, doc_id in sorted(
            collect_tuples(sharded_df.select("shard", "slot", "record.doc_id"))
        )
    ] == expected


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    rows = [(None if i % 3 == 0 else i, "text") for i in range(3000)]
    sharded_df = shuffle_into_shards(documents(spark, rows), 4, bucket_bytes=8_000)
    assert_balanced(sharded_df, 4)
    assert max(Counter(collect_tuples(sharded_df, "bucket")).values()) < 200


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("rows", "shards"),
    [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS[:2], 5), ([], 2)],
    ids=["odd", "few", "none"],
)
def test_round_trip_preserves_rows(spark, tmp_path, rows, shards):
    sharded_df = shuffle_into_shards(
        documents(spark, rows, clashing=True), shards, bucket_bytes=100_000
    )
    stored_df = write_shards(sharded_df, str(tmp_path / str(shards)))
    assert_balanced(stored_df, shards)
    assert_rows_preserved(stored_df.select("record.*"), rows)
