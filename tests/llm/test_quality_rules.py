"""Test text signals against pure Python, the label model against known accuracies, and verdicts against labels."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brimwatch.llm import jobs
from brimwatch.llm.quality_rules import (
    BASE_SIGNALS,
    Rule,
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
    compute_text_signals,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    prose,
    read_stored_texts,
    collect_tuples,
)
from tests.support import collect_by_key


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def assert_counts_match_reference(verdicts_df, rows):
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        Counter(collect_tuples(verdicts_df, "doc_id", *BASE_SIGNALS, "base_failed"))
        == expected
    )


def test_job_counts_match_reference_and_verdicts_match_labels(spark, corpus_dir):
    verdicts_df = jobs.rule_verdicts(spark, corpus_dir)
    assert_counts_match_reference(verdicts_df, read_stored_texts(corpus_dir).items())
    verdicts = collect_by_key(verdicts_df, "doc_id")
    assert not any(row.kept for row in verdicts.values() if row.base_failed)
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    labeled_verdicts = [(row["quality"], verdicts[row["doc_id"]]) for row in labels]
    confusion = Counter(
        (quality, verdict.kept)
        for quality, verdict in labeled_verdicts
        if not verdict.base_failed
    )
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )


def test_counts_match_reference_for_random_and_edge_case_rows(spark):
    rng = random.Random(8)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "😀",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#<",
    ]
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for i in range(400)
    ]
    rows += [*EDGE_CASE_ROWS, (99, "again " * 100_000)]
    assert_counts_match_reference(
        evaluate_quality(documents(spark, rows, clashing=True))[0], rows
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about ten pairs collide on 32 bits of their hashes.
    text = " ".join(map(str, [*range(300_000), *range(7)]))
    repeats_df = compute_text_signals(documents(spark, [(1, text)])).filter(
        "n_repeat_words > 0"
    )
    assert collect_tuples(repeats_df, "n_repeat_words") == [(14,)]


def test_letter_and_uppercase_counts_are_unicode_aware(spark):
    signals_df = compute_text_signals(
        documents(spark, [(1, "Добрый день, καλή μέρα 42 Été 容量.")])
    )
    assert collect_tuples(
        signals_df, "n_letters", "n_capitals", "n_letterless_words", "n_sentence_lines"
    ) == [(23, 2, 1, 1)]


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.55)

    def sample_votes():
        label = 1 if rng.random() < 0.7 else -1
        return tuple(
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes() for _ in range(50_000)), len(accuracies)
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    assert model.evidence((-1, 0, 0, 1, 1)) < 0


def test_keeps_documents_failing_one_rule_and_drops_those_failing_several(spark):
    # The low-quality texts are synthetic test data.
    low_quality_texts = {
        "unfinished": prose("unfinished").replace("\n", " ").rstrip("."),
        "shouting": prose("shouting").upper().replace(" ", "!! ") + "!!",
        "spam": prose("spam").replace(" ", "$$$ "),
        "menu": " | ".join(word for word in prose("menu").split() if len(word) > 5),
    }
    rows = list(enumerate([*low_quality_texts.values(), *map(prose, range(30))]))
    verdicts = collect_by_key(evaluate_quality(documents(spark, rows))[0], "doc_id")
    assert verdicts[0].objections == "sentences"
    assert [doc_id for doc_id, row in sorted(verdicts.items()) if not row.kept] == [
        1,
        2,
        3,
    ]
    assert not any(row.base_failed for row in verdicts.values())


def test_supports_custom_rules(spark):
    docs = documents(spark, [(1, prose(1, 30)), (2, prose(2, 300))])
    rules = [Rule(name, bad="n_words < 100", good="n_words > 200") for name in "abc"]
    assert collect_tuples(drop_low_quality(docs, rules), "doc_id") == [(2,)]
    with pytest.raises(ValueError, match="rules"):
        evaluate_quality(docs, rules * 5)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_filter_preserves_clean_rows(spark, rows):
    clean_rows = [(doc_id, text) for doc_id, text in rows if len(text or "") > 100]
    assert_rows_preserved(
        drop_low_quality(documents(spark, rows, clashing=True)), clean_rows
    )
