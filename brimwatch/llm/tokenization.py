"""Tokenize text into token IDs using a Hugging Face `tokenizers` file.

Most tokenizers never merge tokens across word boundaries, and most words in a corpus are repeats. Texts are
therefore split into words and looked up in a per-worker cache: only cache misses go to the tokenizer, and NumPy
gathers the IDs for cache hits. This yields the same IDs as encoding the full text, at a fraction of the cost.
"""

import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from brimwatch.llm.arrays import sizes_to_offsets, random_uint64

# Binary format used wherever token IDs are serialized.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Fall back to full-text encoding if word-level encoding of this text differs, e.g. due to an added prefix space.
_PROBE_TEXT = "It's one of the CamelCase TESTS.\n\nIn  two \t parts:\r\n    12 345, été \xa0(x),\nÄrger.net y... \n".encode()
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of unambiguous word boundaries in UTF-8 text.

    A boundary occurs before a space or line feed that follows non-whitespace, before a letter that follows
    such a line feed, and before a period or comma that follows a letter.
    """

    def get_bytes(offsets: np.ndarray) -> np.ndarray:
        return data.take(offsets, mode="clip")

    def is_letter(byte: np.ndarray) -> np.ndarray:
        return (byte | 0x20) - np.uint8(ord("a")) < 26

    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # Non-ASCII whitespace is a two-byte sequence starting with C2 or a three-byte sequence starting with E1 to E3.
    separators = separators[
        (get_bytes(separators - 1) > ord(" "))
        & (get_bytes(separators - 2) != 0xC2)
        & (get_bytes(separators - 3) - np.uint8(0xE1) > 2)
    ]
    line_starts = separators[data[separators] == ord("\n")] + 1
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    return np.concatenate(
        [
            separators,
            line_starts[is_letter(get_bytes(line_starts))],
            punctuation[is_letter(get_bytes(punctuation - 1))],
        ]
    )


class _WordCache:
    """Direct-mapped cache from the exact bytes of short words to their token IDs. Uses up to 100 MB.

    Each slot holds four 64-bit integers: three for the word and its length, and one that packs the pool
    offset and count of its token IDs.
    """

    SLOT_BITS = 21
    KEY_BYTES = 24
    POOL_BYTES = 32 << 20

    def __init__(self) -> None:
        self.slots = np.zeros((1 << self.SLOT_BITS, 4), np.uint64)
        self.pool = bytearray()
        self._masks = (np.tri(self.KEY_BYTES, k=-1, dtype=np.uint8) * 0xFF).view(
            np.uint64
        )
        self._factors = random_uint64("word cache", 3) | 1

    def keys(
        self, data: bytes, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache key and slot index of each word. Keys of oversized words are never stored."""
        lengths = np.minimum(np.diff(word_offsets), self.KEY_BYTES)
        padded = np.frombuffer(data + bytes(self.KEY_BYTES), np.uint8)
        keys = sliding_window_view(padded, self.KEY_BYTES)[word_offsets[:-1]].view(
            np.uint64
        )
        keys &= self._masks.take(lengths, axis=0, mode="clip")
        keys.view(np.uint8)[:, -1] = lengths
        return keys, (keys @ self._factors >> 64 - self.SLOT_BITS).view(np.int64)

    def add(self, token_ids: list[list[int]]) -> np.ndarray:
        """Append the token IDs of new words to the pool and return their packed (offset, count) extents."""
        counts = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
        starts = (
            len(self.pool) // TOKEN_ID_DTYPE.itemsize + sizes_to_offsets(counts)[:-1]
        )
        self.pool += np.fromiter(
            chain.from_iterable(token_ids), TOKEN_ID_DTYPE
        ).tobytes()
        return starts << 32 | counts

    def ids(self, extents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs for `extents` and the offsets that delimit each word."""
        counts = extents & 0xFFFFFFFF
        offsets = sizes_to_offsets(counts)
        pool_indices = np.repeat((extents >> 32) - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return np.frombuffer(self.pool, TOKEN_ID_DTYPE).take(pool_indices), offsets


class Encoder:
    """Tokenizer wrapper with a word-level cache. Never adds special tokens or truncates."""

    def __init__(self, specification: str) -> None:
        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = _WordCache()
        self._spellings = [self._spelling(chr(code_point)) for code_point in range(256)]
        self.by_words = np.array_equal(
            self._encode_by_words([_PROBE_TEXT])[0],
            self._encode_whole([_PROBE_TEXT])[0],
        )

    def encode(
        self, texts: Sequence[bytes], eos_id: int | None = None
    ) -> list[np.ndarray]:
        """Encode each UTF-8 text to token IDs, appending `eos_id` if provided."""
        suffix = np.array([] if eos_id is None else [eos_id], TOKEN_ID_DTYPE)
        encoded = (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )
        return [
            np.concatenate([np.asarray(token_ids, TOKEN_ID_DTYPE), suffix])
            for token_ids in encoded
        ]

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token IDs to text. Byte-level decoders work per character, so their tokens can be joined first."""
        if isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            return self.tokenizer.decoder.decode(
                ["".join(self._vocabulary[token_ids].tolist())]
            )
        return self.tokenizer.decode(token_ids.tolist(), skip_special_tokens=False)

    @cached_property
    def _vocabulary(self) -> np.ndarray:
        return np.array(
            list(
                map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
            ),
            object,
        )

    def _encode_whole(self, texts: Sequence[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _spelling(self, character: str) -> str:
        """Return the normalized, pre-tokenized form a character takes within a word."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Encode each word. Plain words need no pre-tokenization and go directly to the model (3x as fast)."""
        tokenize = self.tokenizer.model.tokenize
        plain_matches = [
            _PLAIN_WORD.fullmatch(word.decode(errors="replace")) for word in words
        ]
        fallback_ids = iter(
            self._encode_whole(
                [word for word, match in zip(words, plain_matches) if not match]
            )
        )
        return [
            (
                [
                    token.id
                    for token in tokenize(match.string.translate(self._spellings))
                ]
                if match
                else next(fallback_ids)
            )
            for match in plain_matches
        ]

    def _encode_by_words(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            _word_starts(np.frombuffer(data, np.uint8))
        ] = True
        word_offsets = np.flatnonzero(is_boundary)

        if len(self._cache.pool) > _WordCache.POOL_BYTES:
            self._cache = _WordCache()
        keys, slots = self._cache.keys(data, word_offsets)
        entries = self._cache.slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0])
            | (entries[:, 1] != keys[:, 1])
            | (entries[:, 2] != keys[:, 2])
        )

        new_words: dict[bytes, int] = {}
        spans = zip(word_offsets[misses].tolist(), word_offsets[misses + 1].tolist())
        new_word_indices = [
            new_words.setdefault(data[start:stop], len(new_words))
            for start, stop in spans
        ]
        entries[misses, :3] = keys[misses]
        entries[misses, 3] = self._cache.add(self._encode_words(list(new_words)))[
            new_word_indices
        ]
        cacheable = misses[
            word_offsets[misses + 1] - word_offsets[misses] < _WordCache.KEY_BYTES
        ]
        self._cache.slots[slots[cacheable]] = entries[cacheable]

        token_ids, token_offsets = self._cache.ids(entries[:, 3].astype(np.int64))
        return [
            token_ids[start:stop]
            for start, stop in pairwise(
                token_offsets[np.searchsorted(word_offsets, text_offsets)]
            )
        ]


class SharedEncoder:
    """Broadcasts a tokenizer file so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"specification": Path(path).read_text(encoding="utf-8")}
        )

    def get(self) -> Encoder:
        """Return this Python worker's encoder, cached in its copy of the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["encoder"] = Encoder(worker_state["specification"])
        return worker_state["encoder"]
