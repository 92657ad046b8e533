"""Test the wavelet matrix against NumPy arrays and verify that the token store round-trips losslessly."""

import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pytest
import zstandard

from brimwatch.llm import jobs
from brimwatch.llm.token_store import Shard, TokenStore, write_token_store
from brimwatch.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from brimwatch.llm.wavelet import BitPlane, WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    read_stored_texts,
    collect_tuples,
)

TEXTS = [prose(seed, 10 * seed) for seed in range(40)]


def write(docs, path, **options):
    return write_token_store(
        docs, str(path), resolve_tokenizer_path(jobs.WORD_TOKENIZER), 1, **options
    )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 511, 512, 513, 5_000])
@pytest.mark.parametrize("density", [0, 0.001, 0.5, 1])
def test_rank_and_select_match_numpy(size, density):
    bits = np.random.default_rng(size).random(size) < density
    plane = BitPlane.from_bits(bits)
    assert plane.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in (False, True):
        positions = np.flatnonzero(bits == bit)
        assert np.array_equal(plane.select(bit, np.arange(len(positions))), positions)


@pytest.mark.parametrize(
    ("size", "limit"), [(0, 5), (1, 1), (700, 2), (3_000, 300), (2_048, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(size, limit):
    ids = (np.random.default_rng(size).random(size) ** 4 * limit).astype(np.uint32)
    matrix = WaveletMatrix.from_ids(ids)
    assert np.array_equal(matrix.to_ids(), ids) and np.array_equal(
        matrix.access(np.arange(size)), ids
    )
    for token_id in [-1, 0, 1, limit, 2**40, *ids[:20].tolist()]:
        is_match = ids.astype(np.int64) == token_id
        assert np.array_equal(matrix.find(token_id), np.flatnonzero(is_match))
        assert (
            matrix.count(token_id, size // 3, size // 2)
            == is_match[size // 3 : size // 2].sum()
        )


def test_token_files_round_trip_corpus_in_doc_id_order(spark, corpus_dir, output_dir):
    doc_ids, texts = zip(*sorted(read_stored_texts(corpus_dir).items()))
    ids = reference_token_ids(jobs.WORD_TOKENIZER, texts)
    checksums = (zlib.crc32(np.array(doc_tokens, TOKEN_ID_DTYPE)) for doc_tokens in ids)
    expected = list(
        zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    )
    assert (
        sorted(collect_tuples(jobs.token_files(spark, corpus_dir, output_dir)))
        == expected
    )
    assert sum(
        path.stat().st_size for path in Path(output_dir).rglob("*.wmx")
    ) < 2 * sum(map(len, ids))


@pytest.fixture(scope="module")
def store_path(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    write(documents(spark, list(enumerate(TEXTS))[::-1]), path, shard_tokens=1_000)
    return path


def test_range_count_and_phrase_queries_work_across_shards(spark, store_path):
    store = TokenStore(spark, str(store_path))
    ids = reference_token_ids(jobs.WORD_TOKENIZER, TEXTS)
    stream = list(chain(*ids))
    starts = list(accumulate(map(len, ids), initial=0))
    assert (
        store.manifest.count() > 10
        and store.manifest.filter("n_tokens > 1000 AND n_documents > 1").isEmpty()
    )
    assert (
        sorted(collect_tuples(store.tokens(900, 3_100)))
        == list(enumerate(stream))[900:3_100]
    )
    assert dict(collect_tuples(store.counts([1, stream[9], 49_407]))) == {
        1: 40,
        stream[9]: stream.count(stream[9]),
        49_407: 0,
    }
    for phrase in (ids[7][3:4], ids[30][11:14], [1, ids[2][0]]):
        expected = [
            (doc_id, offset, starts[doc_id] + offset)
            for doc_id, doc_tokens in enumerate(ids)
            for offset in range(len(doc_tokens))
            if doc_tokens[offset : offset + len(phrase)] == phrase
        ]
        assert sorted(collect_tuples(store.occurrences(phrase))) == expected


def test_rejects_corrupt_shard_and_store_overwrite(spark, store_path):
    # Simulate corruption by flipping one bit in an in-memory copy of the file.
    content = bytearray(min(store_path.glob("*.wmx")).read_bytes())
    content[len(content) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))
    with pytest.raises(FileExistsError):
        write(documents(spark, []), store_path)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_stores_rows_losslessly_in_doc_id_order(spark, tmp_path, rows):
    store = write(
        documents(spark, rows, clashing=True), tmp_path / "tokens", shard_tokens=10_000
    )
    actual = sorted(collect_tuples(store.documents(), "start", "doc_id", "token_ids"))
    ids = reference_token_ids(jobs.WORD_TOKENIZER, [text for _, text in rows])
    expected = [
        (doc_id, np.array(doc_tokens, TOKEN_ID_DTYPE).tobytes())
        for (doc_id, _), doc_tokens in zip(rows, ids)
    ]
    assert Counter(row[1:] for row in actual) == Counter(expected)
    assert [doc_id for _, doc_id, _ in actual] == [
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        None,
        None,
    ][: len(rows)]
