"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from brimwatch.llm import jobs, jobs_sql
from brimwatch.llm.decontamination import (
    contamination_report,
    remove_contaminated_spans,
    drop_contaminated,
)
from brimwatch.operators import skew
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    prose,
    run_sql,
    collect_tuples,
)
from tests.support import assert_same_rows, collect_dicts, make_df, recorded_steps

NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, NUMBER_WORDS_TEXT),
    (10, NUMBER_WORDS_TEXT),
    (9, "three four five six seven eight nine ten eleven twelve"),
    (2, "Été, chaud!"),
    (None, "nameless item"),
    (3, "?!"),
    (4, None),
]
CASES = {
    f"Before: {NUMBER_WORDS_TEXT.upper().replace(' ', '_-')}... after.": (
        14,
        12,
        ["10", "9"],
        "Before: after.",
    ),
    "one two three four five six seven eight nine ten": (10, 10, ["10"], ""),
    "one two three four five six seven eight nine": (9, 0, [], None),
    "one two three four five six seven 8 nine ten eleven twelve": (12, 0, [], None),
    "(Été CHAUD) et Été\nchaud": (5, 4, ["2"], "(et "),
    "été chaud, Été chaude, Été": (5, 0, [], None),
    "a nameless item": (3, 2, [], "a "),
}


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id bigint, text string", items).selectExpr(
        "*", "'extra' AS window", "0 AS start"
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, jobs_sql.BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(collect_dicts(jobs.benchmark_overlap(spark, corpus_dir)), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 50], ids=["one broadcast", "several"]
)
def test_ngram_matching_ignores_case_and_punctuation_and_rejects_near_misses(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    report = contamination_report(
        documents(spark, list(enumerate(CASES))), make_benchmark(spark)
    )
    assert [row[1:] for row in sorted(collect_tuples(report))] == [
        expected[:3] for expected in CASES.values()
    ]


def test_span_removal_preserves_surrounding_text(spark):
    cleaned = remove_contaminated_spans(
        documents(spark, list(enumerate(CASES))), make_benchmark(spark)
    )
    expected = [
        text if remaining is None else remaining
        for text, (*_, remaining) in CASES.items()
    ]
    assert [text for _, text in sorted(collect_tuples(cleaned))] == expected


def test_span_removal_leaves_no_newly_formed_match(spark):
    first = "one two three four five"
    second = "six seven eight nine ten"
    docs = documents(spark, [(1, f"Keep {first} {first} {second} {second} this.")])
    assert collect_tuples(remove_contaminated_spans(docs, make_benchmark(spark))) == [
        (1, "Keep this.")
    ]


def test_report_matches_brute_force_ngram_search(spark):
    rng = random.Random(7)

    def split_words(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()))

    def generate_text(word_limit):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "\n"])
            for _ in range(rng.randrange(word_limit))
        )

    items = [(i, f"b a {generate_text(9)}") for i in range(15)]
    texts = [generate_text(40) for _ in range(300)]
    item_ids_by_ngram, expected = defaultdict(set), []
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 4, 1)):
            item_ids_by_ngram[words[start : start + 5]].add(str(item_id))
    for doc_id, words in enumerate(map(split_words, texts)):
        spans = [
            span
            for span in combinations(range(len(words) + 1), 2)
            if words[slice(*span)] in item_ids_by_ngram
        ]
        matched_positions = {position for span in spans for position in range(*span)}
        matched_item_ids = {
            item_id
            for start, stop in spans
            for item_id in item_ids_by_ngram[words[start:stop]]
        }
        expected.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    report = contamination_report(
        documents(spark, list(enumerate(texts))),
        make_benchmark(spark, items),
        window_words=5,
    )
    assert sorted(collect_tuples(report)) == expected


def test_two_million_ngrams_need_one_corpus_scan_and_no_python_udfs(spark, tmp_path):
    words_expr = "transform(sequence(0, 1008), place -> hex(id * 1009 + place))"
    items = spark.range(2_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    rows = [
        (1, " ".join(f"{number:x}" for number in range(1_500_000, 1_500_010))),
        (2, "1 2 3 4 5 6 7 8 9"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "corpus"))
    with recorded_steps(spark, "") as plan_nodes:
        cleaned = drop_contaminated(spark.read.parquet(str(tmp_path / "corpus")), items)
    assert (
        sum(node.startswith("FileScan") and "/corpus" in node for node in plan_nodes)
        == 1
    )
    assert not any(re.match(r"\w*(Python|Arrow|Pandas)", node) for node in plan_nodes)
    assert collect_tuples(cleaned) == rows[1:]


def test_only_non_alphanumeric_ascii_separates_words(spark):
    code_points = [*range(300), 0x2003, 0x3002, 0xFFFF, 0x1F600]
    docs = documents(spark, [(code, f"a{chr(code)}b") for code in code_points])
    report = contamination_report(docs, make_benchmark(spark, [(1, "a b")]))
    expected = [
        (code, 2, 2) if code < 128 and not chr(code).isalnum() else (code, 1, 0)
        for code in code_points
    ]
    assert sorted(collect_tuples(report, "doc_id", "n_words", "n_hit")) == expected


def test_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split(" ")[-15:])
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    items = make_benchmark(spark, [(1, suffix), (2, prose("six"))])
    hit_counts = {LONG_TEXT: len(suffix.split()), prose("six"): 120}
    expected = Counter(
        (doc_id, hit_counts.get(text, 0)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(collect_tuples(contamination_report(docs, items), "doc_id", "n_hit"))
        == expected
    )
    clean_rows = [row for row in EDGE_CASE_ROWS if row[1] not in hit_counts]
    assert_rows_preserved(drop_contaminated(docs, items), clean_rows)
    assert_rows_preserved(
        remove_contaminated_spans(docs, items),
        [*clean_rows, (4, LONG_TEXT.removesuffix(suffix)), (6, "")],
    )


def test_empty_inputs(spark):
    assert contamination_report(documents(spark, []), make_benchmark(spark)).isEmpty()
    assert collect_tuples(
        contamination_report(
            documents(spark, [(1, NUMBER_WORDS_TEXT)]), make_benchmark(spark, [])
        )
    ) == [(1, 12, 0, [])]
