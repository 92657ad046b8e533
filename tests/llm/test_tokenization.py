"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

import json
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brimwatch.llm import tokenization
from brimwatch.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from brimwatch.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.support import reference_token_ids, prose

# Synthetic text fragments where splitting at the wrong boundary would change the token IDs.
TEXT_FRAGMENTS = [
    *" \n\t\r.,'aBéÉß×1Σ日😀\x00\x1c\x85\xa0 　́",
    "'s",
    " the",
    "x" * 23,
    "<|endoftext|>",
]


def read_tokenizer_spec(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def encoder(name):
    return Encoder(read_tokenizer_spec(name))


def assert_same_ids(text_encoder, texts):
    expected = [
        text_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids.tolist() for ids in text_encoder.encode([text.encode() for text in texts])
    ] == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text())
)
def test_token_ids_match_library_for_arbitrary_text(name, texts):
    assert encoder(name).by_words
    assert_same_ids(encoder(name), texts)


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization._WordCache, "SLOT_BITS", 4)
    monkeypatch.setattr(tokenization._WordCache, "POOL_BYTES", 3_000)
    small_cache_encoder = Encoder(read_tokenizer_spec(BYTE_TOKENIZER))
    texts = [prose(seed % 5) for seed in range(12)]
    assert [
        small_cache_encoder.encode([text.encode()], 1)[0].tolist() for text in texts
    ] == reference_token_ids(BYTE_TOKENIZER, texts)


def test_add_prefix_space_falls_back_to_full_text_encoding():
    spec = json.loads(read_tokenizer_spec(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_encoder = Encoder(json.dumps(spec))
    assert not prefix_space_encoder.by_words
    assert_same_ids(prefix_space_encoder, [prose(1), ""])


def test_replaces_invalid_utf8_bytes():
    [ids] = encoder(BYTE_TOKENIZER).encode([b"a \xff b"])
    assert encoder(BYTE_TOKENIZER).tokenizer.decode(ids.tolist()) == "a � b"
