"""Test content-defined chunking and that substring deduplication removes exactly the injected duplicates."""

import random
import re
import textwrap
from collections import Counter
from itertools import batched

import numpy as np
import pytest

from brimwatch.llm import jobs, jobs_sql, substring_dedup
from brimwatch.llm.arrays import hash_words
from brimwatch.llm.chunking import (
    GEAR_SHIFT,
    chunk_bounds,
    chunk_digests,
    gear_hashes,
    build_chunk_spans,
)
from brimwatch.llm.substring_dedup import (
    LOOSE_WORDS,
    cut_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    prose,
    run_sql,
    read_stored_texts,
    collect_tuples,
)
from tests.support import assert_same_rows, collect_by_key, collect_dicts, record_scans

RADIUS = 5


def test_gear_hashes_and_chunk_bounds_match_reference():
    word_hashes = hash_words(prose(1, 400).encode())
    rolling_hashes = []
    state = 0
    for word_hash in word_hashes.tolist():
        state = ((state << GEAR_SHIFT) + word_hash) % 2**64
        rolling_hashes.append(state)
    assert gear_hashes(word_hashes).tolist() == rolling_hashes
    boundaries = [
        pos + 1
        for pos in range(RADIUS, len(word_hashes) - RADIUS)
        if np.argmin(
            np.array(rolling_hashes[pos - RADIUS : pos + RADIUS + 1], np.uint64)
        )
        == RADIUS
    ]
    assert chunk_bounds(word_hashes, RADIUS).tolist() == [
        0,
        *boundaries,
        len(word_hashes),
    ]
    for text in (b"too short", b"a " * 9_999):
        assert chunk_bounds(hash_words(text), RADIUS).tolist() == [0, len(text.split())]


def test_insertion_changes_only_nearby_chunks():
    def compute_digests(text):
        word_hashes = hash_words(text)
        return set(
            chunk_digests(word_hashes, chunk_bounds(word_hashes, RADIUS)).tolist()
        )

    text = prose(2, 1_500).encode()
    assert len(compute_digests(text)) > 100
    for pos in (0, 1_000, 3_333):
        assert (
            1
            <= len(
                compute_digests(text)
                - compute_digests(text[:pos] + b"some new words " + text[pos:])
            )
            <= 3
        )


def make_overlapping_texts(seed, count, vocabulary):
    """Generate texts by concatenating random words and slices of previously generated texts."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(count):
        texts.append([])
        for source in rng.choices(texts, k=4):
            start = rng.randrange(len(source) + 1)
            texts[-1] += source[start : start + rng.randrange(120)] + rng.choices(
                vocabulary, k=rng.choice([0, 1, 30])
            )
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize("width", [1, 7, 20, 50])
def test_equal_ngrams_share_chunk_digest_and_run_digests_do_not_collide(width):
    digest_by_ngram, words_by_run = {}, {}
    for text in make_overlapping_texts(width, 80, "ab") + make_overlapping_texts(
        width, 80, prose(1).lower().split()
    ):
        words, starts = text.split(), []
        for digest, run_digest, start, stop in zip(
            *build_chunk_spans(hash_words(text.encode()), width)
        ):
            assert (
                words_by_run.setdefault(run_digest, words[start:stop])
                == words[start:stop]
            )
            starts += range(start, stop - width + 1)
            for pos in range(start, stop - width + 1):
                assert (
                    digest_by_ngram.setdefault(tuple(words[pos : pos + width]), digest)
                    == digest
                )
        assert starts == list(range(len(words) - width + 1))


def make_shared_passage_corpus():
    """Return rows mixing unique text with shared passages, and each one's expected words after deduplication."""
    rng = random.Random(10)
    rows = []
    expected = {}
    seen = set()
    passages = [
        prose(f"passage {i}", rng.choice([20, 45, 51, 52, 60, 300])) for i in range(40)
    ]
    for doc_id in range(200):
        parts, expected_parts = [], []
        for passage in {
            rng.choice(passages),
            rng.choice([rng.choice(passages), prose("everywhere", 70)]),
        }:
            unique_text = (
                f"{doc_id}{prose((doc_id, passage), rng.randint(1, 80))}{doc_id}"
            )
            parts += [
                rng.choice([passage, textwrap.fill(passage, 40 + doc_id)]),
                unique_text,
            ]
            expected_parts += (
                [unique_text]
                if passage in seen and len(passage.split()) >= 50
                else [passage, unique_text]
            )
            seen.add(passage)
        rows.append((doc_id, rng.choice(" \n").join(parts)))
        expected[doc_id] = " ".join(expected_parts).split()
    return rows, expected


def assert_shared_passages_removed(spark):
    rows, expected = make_shared_passage_corpus()
    actual = collect_by_key(find_repeated_passages(documents(spark, rows)), "doc_id")
    assert {doc_id: row.text.split() for doc_id, row in actual.items()} == expected
    for doc_id, text in rows:
        remaining = bytearray(text.encode())
        for span in reversed(actual[doc_id].removed_spans):
            del remaining[span["start"] : span["stop"]]
        assert remaining.decode() == actual[doc_id].text
        assert len(text.encode()) - len(remaining) == actual[doc_id].removed_bytes


def test_removes_only_later_occurrences_of_long_passages(spark):
    assert_shared_passages_removed(spark)


@pytest.mark.usefixtures("as_if_huge")
def test_removes_same_passages_without_broadcast_joins(spark):
    assert_shared_passages_removed(spark)


def test_deduplicated_documents_share_no_50_grams(spark, corpus_dir):
    def find_overlapping_doc_ids(texts, width=50):
        """Return the IDs of documents that share `width` consecutive words with an earlier document."""
        first_doc_ids, overlapping_ids = {}, set()
        for doc_id, text in sorted(texts.items()):
            words = text.split()
            for start in range(len(words) - width + 1):
                if (
                    first_doc_ids.setdefault(
                        hash(tuple(words[start : start + width])), doc_id
                    )
                    != doc_id
                ):
                    overlapping_ids.add(doc_id)
        return overlapping_ids

    before = read_stored_texts(corpus_dir)
    result = collect_dicts(jobs.deduplicated_texts(spark, corpus_dir))
    assert_same_rows(result, run_sql(corpus_dir, jobs_sql.DEDUPLICATED_TEXTS))
    after = {row["doc_id"]: row["text"] for row in result}
    assert not find_overlapping_doc_ids(after)
    changed_ids = {doc_id for doc_id in before if after[doc_id] != before[doc_id]}
    assert set() < find_overlapping_doc_ids(before) == changed_ids


def expected_remaining_words(rows, width=50):
    """Return each document's words not covered by any n-gram from an earlier document, using brute force."""
    first_doc_ids, remaining = {}, {}
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + width]), doc_id)
                != doc_id
            ):
                removed_positions.update(range(start, start + width))
        remaining[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return remaining


def actual_remaining_words(spark, rows, width=50):
    result = collect_tuples(
        find_repeated_passages(documents(spark, rows), width), "doc_id", "text"
    )
    return {doc_id: text.split() for doc_id, text in result}


def test_removes_entire_passage_despite_earlier_partial_matches(spark):
    texts = []
    for i in range(60):
        words = prose(f"passage {i}", 49 + i % 12).split()
        head, middle, tail, passage = map(
            " ".join, (words[:25], words[5:-5], words[-25:], words)
        )
        for part in (head, tail, middle, passage, passage):
            unique_text = f"{len(texts)}{prose(len(texts), 30)}{len(texts)}"
            texts.append(f"{unique_text}\n{part}\n{unique_text}")
    rows = list(enumerate(texts))
    actual = actual_remaining_words(spark, rows)
    assert actual == expected_remaining_words(rows)
    assert Counter(len(actual[doc_id]) for doc_id, _ in rows[4::5]) == {
        2 * 30: 55,
        2 * 30 + 49: 5,
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("width", "vocabulary"),
    [(50, "ab"), (50, "abcdefghijklmnop"), (20, "abcdef"), (3, "abcdef")],
)
def test_dedup_of_overlapping_texts_matches_brute_force(spark, width, vocabulary):
    rows = list(enumerate(make_overlapping_texts(vocabulary, 300, vocabulary)))
    assert actual_remaining_words(spark, rows, width) == expected_remaining_words(
        rows, width
    )


def test_chunk_matching_alone_removes_exact_duplicate_and_passage_interior(
    spark, monkeypatch
):
    def skip_window_matching(
        texts_df, spans_df, *args, original_fn=substring_dedup._repeated_windows
    ):
        candidate_spans.extend(collect_tuples(spans_df, "start", "stop"))
        return original_fn(texts_df, spans_df.limit(0), *args)

    candidate_spans = []
    passage = prose("passage", 2_000)
    monkeypatch.setattr(substring_dedup, "_repeated_windows", skip_window_matching)
    texts = [
        prose(0, 2_000),
        prose(0, 2_000),
        *(f"{prose(seed)} {passage} {prose(-seed)}" for seed in (2, 3)),
    ]
    removed = dict(
        collect_tuples(
            find_repeated_passages(documents(spark, list(enumerate(texts)))),
            "doc_id",
            "removed_words",
        )
    )
    assert (removed[0], removed[1], removed[2]) == (0, 2_000, 0) and 1_900 < removed[
        3
    ] < 2_000
    assert 0 < sum(stop - start - 49 for start, stop in candidate_spans) < 300


def test_second_pass_matches_only_chunks_with_multiple_runs(spark, monkeypatch):
    def record_row_count(
        df, digest, *args, original_fn=substring_dedup._with_owners, **kwargs
    ):
        row_counts.setdefault(digest, df.count())
        return original_fn(df, digest, *args, **kwargs)

    row_counts, text = {}, prose("copied", 2_000)
    monkeypatch.setattr(substring_dedup, "_with_owners", record_row_count)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, None),
        (4, ""),
        (None, text),
        (5, f"{prose(5)} {text} {prose(-5)}"),
    ]
    with record_scans(spark) as scans:
        actual = Counter(
            collect_tuples(
                find_repeated_passages(documents(spark, rows)),
                "doc_id",
                "removed_words",
            )
        )
    assert actual == {
        (1, 0): 2,
        (2, 2_000): 1,
        (3, 0): 1,
        (4, 0): 1,
        (None, 2_000): 1,
        (5, 2_000): 1,
    }
    assert 0 < row_counts["run"] < row_counts["digest"] / 10
    # Both scans of the classified spans use partition pruning to read only the partition they need.
    assert (
        sum(
            bool(re.search(r"PartitionFilters: \[[^\]]*is_duplicate", scan))
            for scan in scans
        )
        == 2
    )


def test_length_threshold_ignores_word_length_and_whitespace(spark):
    passage = prose("wrapped", 200)
    links = " ".join(f"https://example.org/{'x' * 80}/{i}" for i in range(49))
    wrapped = "\r\n".join("  ".join(line) for line in batched(passage.split(), 12))
    unchanged_texts = [
        f"{marker} {shared} {marker}"
        for shared in ("y" * 2_000, links)
        for marker in "ab"
    ] + [passage, passage.upper()]
    result_df = find_repeated_passages(
        documents(spark, list(enumerate([*unchanged_texts, f"\t{wrapped}\r\n"])))
    )
    expected = [*((text, 0) for text in unchanged_texts), ("\t\r\n", 200)]
    assert (
        collect_tuples(result_df.orderBy("doc_id"), "text", "removed_words") == expected
    )


def test_bucketed_join_avoids_shuffling_texts(spark, capsys):
    cut_repeated_passages(documents(spark, [(1, "text")])).explain()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in plan.partition("Bucketed: true")[0]
    )


def test_loose_words_removes_duplicates_of_quoted_passages(spark):
    first = prose("first", 50)
    second = prose("second", 50)
    rows = [
        (1, f'One "{first}", and “{second}” too'),
        (2, f"Two {first} three {second} four"),
    ]
    result_df = find_repeated_passages(documents(spark, rows), words=LOOSE_WORDS)
    assert dict(collect_tuples(result_df, "doc_id", "text")) == {
        1: rows[0][1],
        2: "Two  three  four",
    }


EDGE_CASE_PASSAGES = {
    "periodic": ["click here now " * 40, "a " * 50],
    "periodic ends": [
        f"{'click here now ' * 40}{prose('between', 60)} {'buy it ' * 100}"
    ],
    "short words": [
        " ".join(random.Random(seed).choices("0123456789", k=50)) for seed in range(20)
    ],
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", EDGE_CASE_PASSAGES)
def test_removes_entire_passage_with_few_or_no_chunk_boundaries(spark, kind):
    passages = EDGE_CASE_PASSAGES[kind]
    rows = [
        (doc_id, f"Before{doc_id} {text.strip()} after{doc_id}")
        for doc_id, text in enumerate(passages * 2)
    ]
    remaining = {
        doc_id: [f"Before{doc_id}", f"after{doc_id}"]
        for doc_id, _ in rows[len(passages) :]
    }
    assert (
        actual_remaining_words(spark, rows)
        == {doc_id: text.split() for doc_id, text in rows} | remaining
    )


def test_loose_words_deduplicates_cjk_text_at_character_boundaries(spark):
    rng = random.Random(5)
    passage = "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(900))
    rows = [(1, f"甲丁{passage}丂乙"), (2, f"丙币{passage}七戊")]
    result_df = find_repeated_passages(documents(spark, rows), words=LOOSE_WORDS)
    assert dict(collect_tuples(result_df, "doc_id", "text")) == {
        1: rows[0][1],
        2: "丙币七戊",
    }


EDGE_CASE_DUPLICATES = [
    *EDGE_CASE_ROWS,
    (8, f"{LONG_TEXT} and more"),
    (None, prose(5)),
    (9, f"{prose(9)} {prose(9)}"),
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", ["report", "rest", "no report", "no rest"])
def test_handles_edge_case_rows_and_empty_input(spark, case):
    docs = documents(
        spark, [] if case.startswith("no") else EDGE_CASE_DUPLICATES, clashing=True
    )
    expected = (
        []
        if case.startswith("no")
        else [*EDGE_CASE_ROWS, (8, " and more"), EDGE_CASE_DUPLICATES[-1]]
    )
    if case.endswith("rest"):
        assert_rows_preserved(cut_repeated_passages(docs), expected)
    else:
        emptied_rows = [(None, "")] if expected else []
        assert Counter(
            collect_tuples(find_repeated_passages(docs), "doc_id", "text")
        ) == Counter(expected + emptied_rows)
