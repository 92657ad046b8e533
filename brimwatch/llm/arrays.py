"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BATCH_BYTES = 1 << 20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about 1 MB of `text`, which bounds the arrays that a task derives from them."""
    for batch in batches:
        ends = np.cumsum(
            compute.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // _BATCH_BYTES)) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def span_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` items lie in any of some spans."""
    changes = np.zeros(size + 1, np.int32)
    np.add.at(changes, starts, 1)
    np.add.at(changes, stops, -1)
    return np.cumsum(changes, dtype=np.int32)[:-1] > 0


def to_list_array(parts: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """An Arrow array with one list per part."""
    values = np.concatenate(parts).astype(dtype, copy=False)
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(part) for part in parts]), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that every bit depends on all the others."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def random_uint64(seed: str, count: int) -> np.ndarray:
    """Pseudo-random unsigned 64-bit numbers that depend on `seed` alone, not on a library's version."""
    start = np.uint64(xxh3_64_intdigest(seed.encode()))
    return mix64(np.arange(count, dtype=np.uint64) * _GOLDEN_GAMMA + start)


def split_words(text: bytes) -> list[bytes]:
    """The runs between ASCII white space, with A to Z in lower case."""
    return text.lower().split()


def hash_words(text: bytes) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined = combined * _GOLDEN_GAMMA + hashes[offset : offset + count]
    return mix64(combined)
