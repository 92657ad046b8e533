"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brimwatch.llm import bucket_tiles, components, jobs, jobs_sql
from brimwatch.llm.arrays import random_uint64
from brimwatch.llm.minhash import MinHashScheme
from brimwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    prose,
    run_sql,
    collect_tuples,
)
from tests.support import assert_same_rows, collect_dicts, make_df


def brute_force_clusters(rows, min_percent):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if (
            labels[a] != labels[b]
            and set_a
            and 100 * len(set_a & set_b) >= min_percent * len(set_a | set_b)
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


def numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_near_duplicate_corpus():
    """Build a large near-duplicate cluster, texts near the threshold, and non-duplicates sharing a long passage."""
    rng = random.Random(4)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [
        *(replace_random_words(prose("popular", 200), 1) for _ in range(70)),
        *(
            replace_random_words(
                prose("borderline", 150), rng.choice([1, 2, 2, 3, 3, 4])
            )
            for _ in range(60)
        ),
        *(
            f"{prose('common', 150)} {prose(seed, rng.choice([10, 30, 45]))}"
            for seed in range(60)
        ),
        *(numbered_words(8 * step, 8 * step + 100) for step in range(25)),
        *[prose("copied")] * 40,
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        collect_dicts(jobs.duplicate_groups(spark, corpus_dir)),
        run_sql(corpus_dir, jobs_sql.DUPLICATE_GROUPS),
    )


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    texts = [
        numbered_words(0, 104),
        numbered_words(0, 89),
        numbered_words(0, 104, "v"),
        numbered_words(0, 88, "v"),
        "One  two\tTHREE",
        "one two\nthree",
        "one two",
        "École",
        "école",
        "a a a a a a a a",
    ]
    groups = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts))), MinHashScheme(min_percent=85)
    )
    expected = [
        (100, 0),
        (85, 0),
        (100, 2),
        (84, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
        (1, 8),
        (1, 9),
    ]
    assert [row[1:] for row in sorted(collect_tuples(groups))] == expected


@pytest.mark.parametrize("max_outsiders", [8, 1_000], ids=["broken up", "tiled"])
def test_oversized_buckets_miss_no_duplicates(spark, monkeypatch, max_outsiders):
    monkeypatch.setattr(bucket_tiles, "_TILE_NODES", 8)
    monkeypatch.setattr(bucket_tiles, "_MAX_OUTSIDERS", max_outsiders)
    monkeypatch.setattr(bucket_tiles, "_MAX_STRANGERS", max_outsiders)
    rows = make_near_duplicate_corpus()
    assert sorted(
        collect_tuples(find_near_duplicate_groups(documents(spark, rows)))
    ) == brute_force_clusters(rows, 80)


def test_rebucketing_prunes_boilerplate_matches_and_keeps_pair_at_threshold(spark):
    boilerplate = numbered_words(0, 64)
    texts = [
        f"{boilerplate} {numbered_words(0, 40, f'own{node}')}" for node in range(100)
    ]
    texts.append(f"{boilerplate} {numbered_words(0, 20, 'own7')}")
    contents = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id AS node", "binary(text) AS text"
    )
    members = contents.selectExpr("node", "node AS component")
    rebucketed = bucket_tiles._rebucket_by_rare_shingles(
        members, contents, MinHashScheme()
    )
    assert set(collect_tuples(rebucketed, "node")) == {(7,), (100,)}


def test_templated_pages_just_below_threshold_skip_pairwise_comparison(
    spark, monkeypatch
):
    def count_comparisons(unresolved, *args, original=bucket_tiles._suspect_blocks):
        comparisons.append(
            unresolved.filter("is_outsider").agg(F.sum("size")).first()[0] or 0
        )
        return original(unresolved, *args)

    comparisons, n_pages = [], 3_000
    monkeypatch.setattr(bucket_tiles, "_suspect_blocks", count_comparisons)
    texts = [
        f"{numbered_words(0, 171)} {numbered_words(0, 18, f'own{page}_')}"
        for page in range(n_pages)
    ]
    # Any two pages share 167 of their 185 shingles. This one shares 170 with page 1234: exactly 85% Jaccard similarity.
    texts.append(
        f"{numbered_words(0, 171)} {numbered_words(0, 3, 'own1234_')} {numbered_words(0, 15, 'new')}"
    )
    docs = documents(spark, list(enumerate(texts)))
    scheme = MinHashScheme(min_percent=85)
    assert collect_tuples(
        find_near_duplicate_groups(docs, scheme).filter("doc_id != component_id")
    ) == [(n_pages, 185, 1234)]
    assert comparisons[0] < n_pages

    members = docs.selectExpr(
        "doc_id AS node", "doc_id AS component", "binary(text) AS text"
    )
    unresolved_members = bucket_tiles._find_unresolved_members(
        bucket_tiles._rebucket_by_rare_shingles(members, members, scheme)
    )
    assert set(collect_tuples(unresolved_members, "node")) == {(1234,), (n_pages,)}


@pytest.mark.usefixtures("as_if_huge")
def test_groups_match_brute_force_without_broadcasts(spark):
    rows = [
        (doc_id, f"{prose(doc_id % 3 or 'popular')} tail{doc_id}")
        for doc_id in range(120)
    ]
    assert sorted(
        collect_tuples(find_near_duplicate_groups(documents(spark, rows)))
    ) == brute_force_clusters(rows, 80)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_is_corrected_for_random_collisions(spark, bits):
    scheme, rows = MinHashScheme(bits=bits), []
    for n_shared in (0, 100, 160, 200):
        for trial in range(50):
            union = random_uint64(f"{n_shared} {trial}", 200)
            n_exclusive = (200 - n_shared) // 2
            minima = np.stack(
                [
                    scheme.minima(union[n_exclusive:]),
                    scheme.minima(union[: 200 - n_exclusive]),
                ]
            )
            rows.append((n_shared / 200, *scheme.signatures(minima).tolist()))
    assert len(rows[0][1]) * 64 == 256 * bits
    pairs = spark.createDataFrame(
        rows, "truth double, one array<bigint>, other array<bigint>"
    )
    estimate = scheme.estimate(F.col("one"), F.col("other"))
    for true_jaccard, mean_estimate, min_estimate in collect_tuples(
        pairs.groupBy("truth").agg(F.avg(estimate), F.min(estimate))
    ):
        assert mean_estimate == pytest.approx(true_jaccard, abs=0.025)
        assert true_jaccard < 0.8 or min_estimate >= scheme.least_estimate


@pytest.mark.parametrize("links_per_task", [10, 1_000])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", links_per_task)
    chain = [(node, node + 1) for node in range(200)]
    star = [(900, node) for node in range(500, 600)]
    edges = [*chain, *star, (7777, 7777)]
    labels = dict(
        collect_tuples(
            components.connected_components(
                make_df(spark, "a bigint, b bigint", edges).repartition(8)
            )
        )
    )
    assert sorted(Counter(labels.values()).values()) == [1, 101, 201]
    assert labels[0] == labels[200] != labels[500] == labels[900]
    assert all(labels[label] == label for label in labels.values())


EDGE_CASE_DUPLICATES = [
    *EDGE_CASE_ROWS,
    (8, f"{LONG_TEXT} and more"),
    (None, prose(5)),
    (9, prose("nameless")),
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", ["groups", "survivors", "no groups", "no survivors"])
def test_edge_case_rows_and_empty_inputs(spark, case):
    docs = documents(
        spark, [] if case.startswith("no") else EDGE_CASE_DUPLICATES, clashing=True
    )
    if case == "groups":
        linked = [(8, 4), (None, 5), (None, 9)]
        self_labeled = [
            (doc_id, doc_id) for doc_id in (1, 2, 3, 4, 5, 5, 6, 6, None, -7, 9)
        ]
        assert Counter(
            collect_tuples(find_near_duplicate_groups(docs), "doc_id", "component_id")
        ) == Counter(linked + self_labeled)
    elif case == "survivors":
        expected_rows = {*EDGE_CASE_ROWS, (9, prose("nameless"))} - {
            (None, prose("nameless"))
        }
        assert_rows_preserved(drop_near_duplicates(docs), expected_rows)
    elif case == "no groups":
        assert find_near_duplicate_groups(docs).isEmpty()
    else:
        assert_rows_preserved(drop_near_duplicates(docs), [])
