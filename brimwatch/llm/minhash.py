"""b-bit MinHash (Li and König 2010): compact signatures for estimating Jaccard similarity.

The probability that two sets have the same minimum under a random permutation equals their Jaccard similarity.
Keeping only the low b bits of each MinHash value makes a signature 16 times smaller, but introduces random
collisions, which the estimator corrects for.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from brimwatch.llm.arrays import (
    mix64,
    random_uint64,
    split_words,
    hash_windows,
    hash_words,
)

# Permute shingles in chunks of this size so the working set fits in the CPU cache.
_SHINGLES_PER_STEP = 128


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        min_percent: minimum Jaccard similarity of two shingle sets, in percent, to count as near duplicates.
        shingle_words: number of words per shingle. A shorter text produces a single shingle.
        permutations: number of MinHash values per document.
        bits: number of low bits of each MinHash value kept in the signature.
        miss_chance: maximum false negative probability for a pair exactly at the threshold, applied separately
            to LSH banding and the similarity estimate. The probability drops sharply for more similar pairs.
    """

    min_percent: int = 80
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must lie between 1 and 100, and shingle_words be at least 1"
            )
        if self.bits < 1 or self.permutations < 64 or self.permutations % 64:
            raise ValueError(
                "bits must be at least 1, and permutations a multiple of 64"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies `miss_chance`, to minimize false positives."""

        def false_negative_rate(rows: int) -> float:
            return (1 - (self.min_percent / 100) ** rows) ** (self.permutations // rows)

        return max(
            (
                rows
                for rows in range(1, self.permutations + 1)
                if false_negative_rate(rows) <= self.miss_chance
            ),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that rejects a pair at the threshold with probability at most `miss_chance`."""
        total = self.permutations
        p_collision = 0.5**self.bits
        p_match = p_collision + (1 - p_collision) * self.min_percent / 100
        cdf = accumulate(
            math.comb(total, n) * p_match**n * (1 - p_match) ** (total - n)
            for n in range(total + 1)
        )
        return self._corrected(
            next(n for n, tail in enumerate(cdf) if tail > self.miss_chance) - 0.5
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in `text`."""
        word_hashes = hash_words(text)
        hashes = np.sort(
            hash_windows(word_hashes, max(1, min(len(word_hashes), self.shingle_words)))
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles in `text` as tuples of words."""
        words = split_words(text)
        return set(
            zip(
                *(words[start:] for start in range(min(len(words), self.shingle_words)))
            )
        )

    def are_linked(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash per permutation. Multiplying by an odd factor permutes the odd 32-bit integers."""
        odd_hashes = hashes.astype(np.uint32) | 1
        minhashes = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
            np.minimum(
                minhashes,
                (
                    odd_hashes[start : start + _SHINGLES_PER_STEP, None] * self._factors
                ).min(axis=0),
                out=minhashes,
            )
        return minhashes

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of `minhashes` into 64-bit words, lowest bit plane first."""
        # The low bits of a product depend only on the low bits of its factors, so mix the values first.
        mixed = self._scrambled(minhashes)
        bit_planes = np.hstack(
            [(mixed >> bit & 1).astype(bool) for bit in range(self.bits)]
        )
        return np.packbits(bit_planes, axis=1).view("<i8")

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one key per LSH band for each row of `minhashes`. Documents sharing a key are candidate pairs."""
        n_bands = self.permutations // self.band_rows
        band_hashes = self._scrambled(minhashes)[:, : n_bands * self.band_rows]
        return (
            band_hashes.reshape(len(minhashes), n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures. MinHash values match only if all their stored bits do."""
        n_words = self.permutations // 64

        def count_mismatches(word_index: int) -> Column:
            mismatch_mask = F.lit(0).cast("long")
            for index in range(word_index, self.bits * n_words, n_words):
                mismatch_mask = mismatch_mask.bitwiseOR(
                    left[index].bitwiseXOR(right[index])
                )
            return F.bit_count(mismatch_mask)

        return self._corrected(
            self.permutations - sum(map(count_mismatches, range(n_words)))
        )

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the `left` and `right` signatures whose `estimate` is at least `least_estimate`."""
        differences = (
            (left[:, None] ^ right)
            .view(np.uint64)
            .reshape(len(left), len(right), self.bits, -1)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(differences, axis=2)).sum(
            axis=2
        )
        return self._corrected(self.permutations - n_mismatches) >= self.least_estimate

    def _corrected(self, n_matches):
        p_collision = 0.5**self.bits
        return (n_matches / self.permutations - p_collision) / (1 - p_collision)

    def _scrambled(self, minhashes: np.ndarray) -> np.ndarray:
        return mix64(
            minhashes.astype(np.uint64) << 32
            | np.arange(self.permutations, dtype=np.uint64)
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        return random_uint64("permutations", self.permutations).astype(np.uint32) | 1
