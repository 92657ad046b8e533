"""Test longest common extensions and periodic run detection against brute-force reference implementations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from brimwatch.llm import jobs
from brimwatch.llm.difference_cover import COVER, MODULUS, ExtensionIndex
from brimwatch.llm.periodic_runs import collapse_runs, find_runs, find_periodic_runs
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    read_stored_texts,
    collect_tuples,
)
from tests.support import collect_by_key


def reference_runs(words, min_words=12):
    """Return every maximal periodic run as (start, length, period) by trying all possible periods."""
    word_ids = np.unique(words, return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts, stops = edges[::2], edges[1::2] + period
        is_long = stops - starts >= max(min_words, 2 * period)
        for start, stop in zip(starts[is_long].tolist(), stops[is_long].tolist()):
            span = words[start:stop]
            if not any(span[shift:] == span[:-shift] for shift in range(1, period)):
                runs.append((start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_summary(words):
    """Return the expected `summarize_periodic_runs` row for the given words, excluding the document ID."""
    runs = reference_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        len(words),
        len(dropped),
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def make_repetitive_sequence(rng, size):
    """Generate a random sequence over a small alphabet with both short and long repeats."""
    symbols = []
    while len(symbols) < size:
        symbols += rng.choices(range(3), k=rng.randint(1, 6))
        symbols += symbols[-rng.choice([1, 2, 3, 7, 31, 40, 100]) :] * rng.randrange(4)
    return symbols[:size]


def make_fibonacci_word(size):
    previous, current = [0], [0, 1]
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@pytest.mark.parametrize("size", [0, 1, 2, 30, 31, 32, 63, 400])
def test_extensions_match_brute_force_for_all_pairs(size):
    for symbols in (
        [0] * size,
        make_fibonacci_word(size),
        make_repetitive_sequence(random.Random(size), size),
    ):
        sequence = np.array([*symbols, -1])
        expected = np.zeros((size + 2, size + 2), int)
        for pos in reversed(range(size + 1)):
            expected[pos, :-1] = (sequence == sequence[pos]) * (
                expected[pos + 1, 1:] + 1
            )
        index, (left, right) = ExtensionIndex(sequence), np.nonzero(
            1 - np.eye(size + 1)
        )
        assert index.extensions(left, right).tolist() == expected[left, right].tolist()
        assert index.sample_count <= size / 5 + 3


@pytest.mark.parametrize("min_words", [2, 5, 12, 40])
def test_runs_match_reference_and_respect_document_boundaries(min_words):
    rng = random.Random(min_words)
    texts = [
        make_repetitive_sequence(rng, rng.choice([0, 1, 11, 12, 13, 60, 300]))
        for _ in range(150)
    ]
    texts += [
        make_fibonacci_word(700),
        [0] * 11,
        [0] * 11,
        [0] * 12,
        [bin(pos).count("1") % 2 for pos in range(512)],
    ]
    offsets = np.cumsum([0, *map(len, texts)]).tolist()
    expected = [
        [offset + start, *rest]
        for offset, text in zip(offsets, texts)
        for start, *rest in reference_runs(text, min_words)
    ]
    assert (
        find_runs(np.array(sum(texts, [])), np.diff(offsets), min_words).tolist()
        == expected
        != []
    )


def test_long_single_word_repetition_yields_one_run():
    assert find_runs(np.zeros(200_000, int), np.array([200_000])).tolist() == [
        [0, 200_000, 1]
    ]


def test_collapse_preserves_first_period_and_surrounding_whitespace(spark):
    rows = [
        (1, f" Intro:\n\n{'buy it\tnow ' * 4}buy\r\nEnd. "),
        (2, "a A " * 5 + "a"),
        (3, "é\xa0é " * 12),
    ]
    actual = collect_by_key(find_periodic_runs(documents(spark, rows)), "doc_id")
    assert (actual[1].text, actual[1].n_words, actual[1].n_dropped) == (
        " Intro:\n\nbuy it\tnow\r\nEnd. ",
        15,
        10,
    )
    assert actual[1].runs == [{"start": 1, "length": 13, "period": 3}]
    assert (actual[2].runs, actual[2].text, actual[3].text) == (
        [],
        rows[1][1],
        "é\xa0é ",
    )


def test_summaries_match_reference_for_corpus_and_repetitive_texts(spark, corpus_dir):
    rng = random.Random(13)
    texts = read_stored_texts(corpus_dir)
    repetitive_texts = {
        doc_id: "".join(
            f"{rng.choice([' ', '\n', ' \v\f'])}w{word}"
            for word in make_repetitive_sequence(rng, rng.randrange(200))
        )
        for doc_id in range(-200, 0)
    }
    result_df = jobs.repetition_report(spark, corpus_dir).union(
        jobs.summarize_periodic_runs(documents(spark, repetitive_texts.items()))
    )
    expected = {
        doc_id: reference_summary(split_words(text))
        for doc_id, text in (texts | repetitive_texts).items()
    }
    assert {row[0]: row[1:] for row in collect_tuples(result_df)} == expected


def test_nested_runs_are_fully_collapsed(spark, capsys):
    def reference_collapse(words):
        while runs := reference_runs(words):
            dropped = {
                pos
                for start, length, period in runs
                for pos in range(start + period, start + length)
            }
            words = [word for pos, word in enumerate(words) if pos not in dropped]
        return words

    rng, phrase = random.Random(17), "it is very good"
    nested_text = " ".join(
        phrase.replace(word, " ".join([word] * 12)) for word in phrase.split()
    )
    texts = [
        nested_text,
        *(" ".join(map(str, make_repetitive_sequence(rng, 300))) for _ in range(60)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    single_pass_df = collapse_runs(docs)
    fully_collapsed_df = collapse_runs(docs, nested=True)
    assert collect_by_key(single_pass_df, "doc_id")[0].text == " ".join([phrase] * 4)
    actual = [
        text for _, text in sorted(collect_tuples(fully_collapsed_df, "doc_id", "text"))
    ]
    assert (
        actual == [" ".join(reference_collapse(text.split())) for text in texts]
        and actual[0] == phrase
    )
    fully_collapsed_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("examine(") == 1 and "Exchange" not in plan


def test_plan_has_one_udf_call_and_no_shuffle(spark, corpus_dir, capsys):
    jobs.repetition_report(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("examine(") == 1 and "Exchange" not in plan


@pytest.mark.side_by_side
@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows_and_empty_input(spark, is_empty):
    repetitive_rows = [
        (8, f"{LONG_TEXT} {LONG_TEXT}"),
        (None, "ha " * 50),
        (None, "ha " * 50),
    ]
    rows, expected = (
        ([], [])
        if is_empty
        else (
            EDGE_CASE_ROWS + repetitive_rows,
            [*EDGE_CASE_ROWS, (8, LONG_TEXT), *[(None, "ha ")] * 2],
        )
    )
    docs = documents(spark, rows, clashing=True)
    assert_rows_preserved(collapse_runs(docs), expected)
    assert_rows_preserved(collapse_runs(docs, nested=True), expected)
    blank_summaries = [
        row[1:]
        for row in collect_tuples(
            jobs.summarize_periodic_runs(docs.filter("doc_id IN (1, 2, 3)"))
        )
    ]
    assert Counter(blank_summaries) == Counter(
        [reference_summary([])] * (0 if is_empty else 3)
    )
