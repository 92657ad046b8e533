"""Word-level content-defined chunking with a gear rolling hash.

The gear hash (Xia et al. 2014) shifts left for each symbol and adds that symbol's random gear value, so it depends only
on the last few symbols. Here a symbol is a word, and its gear value is its 64-bit hash. A chunk ends at a local minimum
of the gear hash (Bjørner, Blass and Gurevich 2010). Each boundary depends only on the surrounding words, so an
insertion just shifts later boundaries, and identical passages are chunked the same way at any offset. Unlike testing
the hash against a mask, this also gives nearly uniform chunk sizes, so even a short passage contains complete chunks.
"""

from typing import NamedTuple

import numpy as np

from brimwatch.llm.arrays import mix64

GEAR_SHIFT = 16
# Sentinel digest for a span with no complete chunk, such as a short phrase repeated many times.
NO_CHUNK = 0

_GEAR_WORDS = 64 // GEAR_SHIFT
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class ChunkSpans(NamedTuple):
    """Overlapping spans of a text. Each covers all fixed-length passages that have the same first complete chunk.

    Attributes:
        digests: Digest of each span's chunk. A passage has the same first complete chunk at any offset.
        runs: Digest of the run of chunks containing each span. Spans with equal run digests have identical words.
        starts: Index of each span's first word.
        stops: Index one past each span's last word.
    """

    digests: np.ndarray
    runs: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def gear_hashes(words: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << GEAR_SHIFT) + word` at each hashed word, doubling the span on each pass."""
    hashes, span = words.copy(), 1
    while span < _GEAR_WORDS:
        hashes[span:] += hashes[:-span] << (GEAR_SHIFT * span)
        span *= 2
    return hashes


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def chunk_bounds(words: np.ndarray, radius: int) -> np.ndarray:
    """Return the start offset of each chunk of the non-empty `words`, followed by the end offset of the last chunk.

    A chunk's last word has the lowest gear hash within `radius` words on either side. Chunks average 2 * radius words.
    """
    if len(words) <= 2 * radius:
        return np.array([0, len(words)])
    hashes = gear_hashes(words)
    minima = _rolling_min(hashes, radius)
    centers = hashes[radius:-radius]
    cut_points = (
        np.flatnonzero(
            (centers < minima[: len(centers)]) & (centers <= minima[radius + 1 :])
        )
        + radius
        + 1
    )
    return np.concatenate([[0], cut_points, [len(words)]])


def chunk_digests(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each chunk's digest by summing its word hashes, each mixed with its offset in the chunk."""
    offsets = np.arange(len(words)) - np.repeat(bounds[:-1], bounds[1:] - bounds[:-1])
    return np.add.reduceat(mix64(words + offsets.view(np.uint64) * _BASE), bounds[:-1])


def _run_digests(
    digests: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent digest of the chunks in each range `[start, stop)`."""
    prefix_sums = np.zeros(len(digests) + 1, np.uint64)
    prefix_sums[1:] = (digests * np.full(len(digests), _BASE).cumprod()).cumsum()
    return (prefix_sums[stops] - prefix_sums[starts]) * np.full(
        len(digests), _INVERSE_BASE
    ).cumprod()[starts]


def build_chunk_spans(words: np.ndarray, min_words: int) -> ChunkSpans:
    """Assign each passage of `min_words` words to one span. Identical passages map to spans with the same digest."""
    if len(words) < min_words:
        return ChunkSpans(*[np.zeros(0, np.int64)] * 4)
    radius = max(1, min_words // 10)
    bounds = chunk_bounds(words, radius)
    digests = chunk_digests(words, bounds)

    # A chunk counts as complete only if the passage also contains every word that determines its two boundaries.
    passage_starts = np.arange(len(words) - min_words + 1)
    padded_bounds = np.concatenate(
        [bounds, [2 * len(words) + _GEAR_WORDS + radius] * 2]
    )
    leading_chunks = padded_bounds.searchsorted(passage_starts + radius + _GEAR_WORDS)
    leading_chunks[
        padded_bounds[leading_chunks + 1] > passage_starts + min_words - radius
    ] = -1

    changes = np.flatnonzero(leading_chunks[1:] != leading_chunks[:-1]) + 1
    starts = np.concatenate([[0], changes])
    stops = np.concatenate([changes, [len(passage_starts)]]) + min_words - 1
    run_starts = bounds.searchsorted(starts, "right") - 1
    span_chunks = leading_chunks[starts]
    extents = ((starts - bounds[run_starts]) << 32 | (stops - starts)).view(np.uint64)
    runs = _run_digests(digests, run_starts, bounds.searchsorted(stops)) + mix64(
        extents
    )
    return ChunkSpans(
        np.where(span_chunks < 0, NO_CHUNK, digests.view(np.int64)[span_chunks]),
        runs.view(np.int64),
        starts,
        stops,
    )
