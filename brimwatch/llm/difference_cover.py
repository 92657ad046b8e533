"""Longest common extension (LCE) queries using sampled suffixes (Burkhardt and Kärkkäinen 2003).

A difference cover is a set of residues whose pairwise differences produce every residue. For any two positions, some
common offset smaller than the modulus therefore moves both into the cover. Only the suffixes at covered positions are
sorted. A query compares symbols up to that offset, then gets the remaining length from a range minimum query over the
longest common prefix (LCP) array of the sorted suffixes. Results are exact; no hashing is used.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: each nonzero residue is the difference of exactly one pair. Samples about 1 in 5 positions.
MODULUS = 31
COVER = (0, 1, 3, 8, 12, 18)

_IN_COVER = np.isin(np.arange(MODULUS), COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
# For each gap between two positions, a residue of the first position at which both are sampled.
_COVER_RESIDUE_BY_GAP = np.array(
    [
        next(residue for residue in COVER if _IN_COVER[(residue + gap) % MODULUS])
        for gap in range(MODULUS)
    ]
)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods, residues = np.divmod(positions, MODULUS)
    return periods * len(COVER) + _COVER_INDEX[residues]


class ExtensionIndex:
    """Index for vectorized longest common extension queries over `symbols`. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols = np.ascontiguousarray(symbols, np.int32)
        samples = np.flatnonzero(np.resize(_IN_COVER, len(symbols)))
        levels = self._rank_prefixes(samples)
        self._rank = levels[-1]

        # Build the LCP array. Equal ranks at a level mean adjacent suffixes match for `MODULUS << level` more symbols.
        suffix_array = samples[np.argsort(self._rank)]
        left = suffix_array[:-1].copy()
        right = suffix_array[1:].copy()
        for level in reversed(range(len(levels) - 1)):
            advance = (
                levels[level][_sample_index(left)]
                == levels[level][_sample_index(right)]
            ) * MODULUS << level
            left += advance
            right += advance
        lcp = (
            left
            - suffix_array[:-1]
            + self._compare(left, right, np.full(len(left), MODULUS))
        )

        # Sparse table: row k holds the minimum of every 2**k consecutive LCP values.
        self._minima = np.tile(lcp.astype(np.int32), (len(lcp).bit_length(), 1))
        for row in range(1, len(self._minima)):
            half = 1 << (row - 1)
            self._minima[row, :-half] = np.minimum(
                self._minima[row - 1, :-half], self._minima[row - 1, half:]
            )

    @property
    def sample_count(self) -> int:
        """Number of sampled suffixes."""
        return len(self._rank)

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of the suffixes at each pair of distinct positions."""
        offsets = (_COVER_RESIDUE_BY_GAP[(right - left) % MODULUS] - left) % MODULUS
        lengths = self._compare(left, right, offsets)
        matched = np.flatnonzero(lengths == offsets)
        ranks = [
            self._rank[_sample_index(positions[matched] + offsets[matched])]
            for positions in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        rows = np.frexp(high - low)[1] - 1
        lengths[matched] += np.minimum(
            self._minima[rows, low], self._minima[rows, high - (1 << rows)]
        )
        return lengths

    def _rank_prefixes(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank sampled suffixes by their first `MODULUS << level` symbols, adding levels until all ranks are unique."""
        prefixes = sliding_window_view(np.pad(self._symbols, (0, MODULUS)), MODULUS)[
            samples
        ]
        # Any consistent symbol ordering works, so the prefixes are sorted as raw bytes.
        levels = [_dense_ranks(prefixes.view(f"V{prefixes.strides[0]}").ravel())]
        while levels[-1].max() < len(samples) - 1:
            ranks = levels[-1].astype(np.int64)
            shift = len(COVER) << (len(levels) - 1)
            keys = ranks * (len(samples) + 1)
            keys[:-shift] += ranks[shift:] + 1
            levels.append(_dense_ranks(keys))
        return levels

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return common prefix lengths, capped at `limits`, by comparing one symbol at a time."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            active = active[
                self._symbols[left[active] + offset]
                == self._symbols[right[active] + offset]
            ]
            offset += 1
            lengths[active] = offset
            active = active[limits[active] > offset]
        return lengths
