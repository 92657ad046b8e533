"""Wavelet matrix (Claude, Navarro and Ordonez 2015): a self-indexing sequence of ids.

There is one bit plane per bit of an id. The first plane stores the most significant bits. The ids are then stably
sorted by that bit, the next plane stores their next bits, and so on. Rank (counting the ones before a position)
maps to the same id in the next plane; select (finding the n-th one) maps back to the previous plane.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BitPlane:
    """A bit vector of little-endian words, zero-padded to whole blocks, with a precomputed rank for each block."""

    def __init__(self, words: np.ndarray, size: int) -> None:
        self.blocks = words.reshape(-1, _WORDS_PER_BLOCK)
        self.size = size
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        padded_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.pad(packed, (0, padded_bytes - len(packed))).view("<u8"), len(bits)
        )

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.ravel()[positions >> 6] >> (positions & 63).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64, ~np.uint64(0), (np.uint64(1) << mask_widths % 64) - 1
        )
        return self._ones_before[block] + np.bitwise_count(
            self.blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        block_ranks = self._ones_before if bit else self._zeros_before
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        # Unpack only the blocks that contain a requested bit, once each.
        unique_blocks, row = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self.blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        row_starts = np.searchsorted(matches, row * BLOCK_BITS)
        return (
            block * BLOCK_BITS
            + matches[row_starts + ranks - block_ranks[block]] % BLOCK_BITS
        )

    def descend(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map each position to the next plane, given the id's `bit` in this plane."""
        ranks = self.rank(positions)
        return np.where(bit, self.zeros + ranks, positions - ranks)

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return np.arange(len(self.blocks)) * BLOCK_BITS - self._ones_before


class WaveletMatrix:
    """An indexed sequence of ids. Accessing an id, counting it or locating one occurrence takes one step per plane."""

    def __init__(self, planes: Sequence[BitPlane]) -> None:
        self.planes = list(planes)
        self.size = planes[0].size

    @classmethod
    def from_ids(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.from_bits(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def to_ids(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts, which is much faster than accessing every position."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, unsorted = plane.bits(), np.empty_like(ids)
            unsorted[np.flatnonzero(~bits)] = ids[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = unsorted
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `token_id` in `[start, stop)`."""
        return len(
            self._final_places(token_id, start, self.size if stop is None else stop)
        )

    def find(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        final_range = self._final_places(token_id, 0, self.size)
        positions = np.arange(final_range.start, final_range.stop)
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _path(self, token_id: int) -> list[tuple[BitPlane, bool]]:
        shifts = reversed(range(len(self.planes)))
        return [
            (plane, bool(token_id >> shift & 1))
            for plane, shift in zip(self.planes, shifts)
        ]

    def _final_places(self, token_id: int, start: int, stop: int) -> range:
        """Return the contiguous range that occurrences of `token_id` in `[start, stop)` occupy after the last sort."""
        if not 0 <= token_id < 1 << len(self.planes):
            return range(0)
        bounds = np.array([start, stop])
        for plane, bit in self._path(token_id):
            bounds = plane.descend(bit, bounds)
        return range(*bounds)
