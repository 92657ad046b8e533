"""Test that each stage of the corpus pipeline removes exactly the content it targets."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from brimwatch.llm.jobs import BYTE_TOKENIZER
from brimwatch.llm.tokenization import TOKEN_ID_DTYPE
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    reference_token_ids,
    prose,
    collect_tuples,
)
from tests.support import make_df, collect_records

QUESTION = prose("question", 20)


def run_pipeline(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(0, QUESTION)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(folder), f"{folder}/output")


def planted_cases(spark, folder):
    # The spam, duplicates and leaked benchmark question are synthetic test data.
    passage = prose("passage", 80)
    texts = {
        **{doc_id: prose(doc_id, 200) for doc_id in range(20)},
        20: prose(20).replace(" ", "### "),
        21: "Too short.",
        22: prose(3, 200),
        23: f"{prose(4, 200)} One more sentence.",
        24: f"{prose(24)}\n{passage}",
        25: f"{passage}\nZero {prose(25)}",
        26: f"{prose(26)}\n{QUESTION}",
    }
    docs = documents(spark, list(texts.items())).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    segments_df = run_pipeline(spark, docs, folder)

    changes_by_stage = {
        "quality_rules": {20: None, 21: None},
        "near_dedup": {22: None, 23: None},
        "substring_dedup": {25: f"\nZero {prose(25)}"},
        "decontamination": {26: None},
    }
    assert [stage for stage, _ in corpus_pipeline.STAGES] == [
        *changes_by_stage,
        "packing",
    ]
    for stage, changes in changes_by_stage.items():
        texts = {doc_id: text for doc_id, text in (texts | changes).items() if text}
        stage_df = spark.read.parquet(f"{folder}/output/{stage}")
        assert stage_df.dtypes == docs.dtypes
        assert sorted(collect_tuples(stage_df)) == [
            (doc_id, text, "en", len(text)) for doc_id, text in texts.items()
        ]

    token_ids = defaultdict(list)
    sequences = dict(
        collect_tuples(
            spark.read.parquet(f"{folder}/output/sequences"), "sequence_id", "token_ids"
        )
    )
    for segment in collect_records(segments_df.orderBy("start")):
        sequence = np.frombuffer(sequences[segment.sequence_id], TOKEN_ID_DTYPE)
        token_ids[segment.doc_id] += sequence[
            segment.offset : segment.offset + segment.length
        ].tolist()
    assert token_ids == dict(
        zip(texts, reference_token_ids(BYTE_TOKENIZER, texts.values()))
    )


def odd_rows(spark, folder):
    segments_df = run_pipeline(
        spark, documents(spark, EDGE_CASE_ROWS, clashing=True), folder
    )
    expected = {
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if len(text or "") > 100
    }
    assert_rows_preserved(
        spark.read.parquet(f"{folder}/output/decontamination"), expected
    )
    assert Counter(
        collect_tuples(segments_df.filter("start = 0"), "doc_id")
    ) == Counter((doc_id,) for doc_id, _ in expected)


def no_rows(spark, folder):
    assert run_pipeline(spark, documents(spark, []), folder).isEmpty()


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", [planted_cases, odd_rows, no_rows])
def test_pipeline_end_to_end(spark, tmp_path, case):
    case(spark, tmp_path / case.__name__)
