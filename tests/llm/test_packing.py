"""Tests that sequence packing preserves every token, leaves no gaps and balances load across ranks."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brimwatch.llm import jobs
from brimwatch.llm.packing import (
    balance_steps,
    explode_pieces,
    pack_sequences,
    plan_windows,
)
from brimwatch.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    read_stored_texts,
    collect_tuples,
)
from tests.support import make_df, collect_records


def pack(docs, **options):
    return pack_sequences(
        docs, resolve_tokenizer_path(jobs.BYTE_TOKENIZER), 1, **options
    )


def plan_layout(lengths, tiers):
    return [
        (
            window.size,
            [(piece.document, piece.start, piece.length) for piece in window.pieces],
        )
        for window in plan_windows(lengths, tiers)
    ]


def test_documents_are_assigned_to_tiers_and_shorter_ones_fill_gaps():
    assert plan_layout([1000, 300, 100, 150, 50, 60, 40, 30], [100, 200, 400]) == [
        (400, [(0, 0, 400)]),
        (400, [(0, 400, 400)]),
        (400, [(1, 0, 300), (2, 0, 100)]),
        (200, [(0, 800, 200)]),
        (200, [(3, 0, 150), (4, 0, 50)]),
        (100, [(5, 0, 60), (6, 0, 40)]),
        (100, [(7, 0, 30)]),
    ]


def test_document_is_split_to_fill_gap_when_none_fits():
    assert plan_layout([350, 150], [100, 200, 400]) == [
        (400, [(0, 0, 350), (1, 0, 50)]),
        (100, [(1, 50, 100)]),
    ]
    assert plan_layout([300, 250], [400]) == [
        (400, [(0, 0, 300), (1, 0, 100)]),
        (400, [(1, 100, 150)]),
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 900)),
    st.sets(st.integers(1, 400), min_size=1, max_size=4).map(sorted),
)
def test_every_token_is_packed_once_and_only_last_window_has_a_gap(lengths, tiers):
    windows = plan_windows(lengths, tiers)
    assert all(window.gap == 0 for window in windows[:-1]) and all(
        window.gap >= 0 for window in windows
    )
    packed_positions = [
        (document, start + offset)
        for window in windows
        for length, document, start in window.pieces
        for offset in range(length)
    ]
    assert sorted(packed_positions) == [
        (document, position)
        for document, length in enumerate(lengths)
        for position in range(length)
    ]


def test_stored_sequences_contain_all_corpus_tokens(spark, corpus_dir, output_dir):
    texts = read_stored_texts(corpus_dir)
    tokens_by_doc = dict(
        zip(texts, reference_token_ids(jobs.BYTE_TOKENIZER, texts.values()))
    )
    pieces = collect_records(jobs.packed_sequences(spark, corpus_dir, output_dir))
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            TOKEN_ID_DTYPE,
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.tier]
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert {tier for _, tier in sequence_lengths} == {512, 1024, 2048}
    assert sum(length != tier for (_, tier), length in sequence_lengths.items()) <= 1


def test_sequences_are_independent_of_partitioning(spark):
    docs = documents(
        spark, [(doc_id, prose(doc_id, 5 * doc_id)) for doc_id in range(60)]
    )
    packed = sorted(
        collect_tuples(
            pack(docs, tiers=(64, 256), bucket_bytes=10_000), "sequence_id", "token_ids"
        )
    )
    assert len({sequence_id >> 32 for sequence_id, _ in packed}) > 3
    repacked = pack(docs.repartition(5), tiers=(256, 64), bucket_bytes=10_000)
    assert packed == sorted(collect_tuples(repacked, "sequence_id", "token_ids"))


def test_each_step_has_one_tier_and_balances_cost_across_ranks(spark):
    rng = np.random.default_rng(3)
    rows = [
        (sequence_id, tier, int(rng.integers(tier, tier**2)))
        for sequence_id, tier in enumerate([64, 256] * 805)
    ]
    costs = {sequence_id: cost for sequence_id, _, cost in rows}
    sequences = make_df(
        spark, "sequence_id bigint, tier int, attention_cost bigint", rows
    )
    steps = defaultdict(lambda: defaultdict(list))
    for row in collect_records(balance_steps(sequences, ranks=4, tokens_per_rank=512)):
        steps[row.tier, row.step, row.step_order][row.rank].append(
            costs.pop(row.sequence_id)
        )
    full_steps = {
        key: ranks
        for key, ranks in steps.items()
        if list(map(len, ranks.values())) == [512 // key[0]] * 4
    }
    assert not costs and sorted(
        key[:2] for key in steps.keys() - full_steps.keys()
    ) == [(64, 25), (256, 100)]
    assert all(
        np.ptp(list(map(sum, ranks.values()))) < 0.02 * tier**2
        for (tier, _, _), ranks in full_steps.items()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_edge_case_rows_and_empty_input_are_packed_without_token_loss(spark, rows):
    sequences = pack(documents(spark, rows, clashing=True))
    actual = Counter(
        (doc_id, token_id)
        for doc_id, token_bytes in collect_tuples(
            explode_pieces(sequences), "doc_id", "token_ids"
        )
        for token_id in np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist()
    )
    expected_ids = reference_token_ids(jobs.BYTE_TOKENIZER, [text for _, text in rows])
    assert actual == Counter(
        (doc_id, token_id)
        for (doc_id, _), token_ids in zip(rows, expected_ids)
        for token_id in token_ids
    )


def test_step_assignment_does_not_shuffle_token_ids(spark, capsys):
    jobs.write_training_sequences(documents(spark, [(1, "text")])).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(exchange_inputs) == 2 and not any(
        "token_ids" in columns for columns in exchange_inputs
    )
