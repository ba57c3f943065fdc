"""A minimal perfect hash of 128-bit keys, built from levels of bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

from fundtide.llm.arrays import sizes_to_offsets, mix64

# Bits allocated at each level per remaining key. The total across all levels is about 3.3 bits per key.
_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to unique slots from 0 to n - 1 without storing them. Each key is a row of two uint64 values.

    A key sets its bit in the first level where it has no collision. Its slot is the rank of that bit, i.e.
    the number of set bits before it. ``level_bounds`` holds the level offsets in 64-bit words.
    """

    words: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, np.uint64), *levels]),
            sizes_to_offsets(list(map(len, levels))),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending_rows = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.level_bounds.tolist())):
            positions = _bit_positions(keys[pending_rows], level, 64 * (stop - start))
            word_indices = start + (positions >> 6)
            bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.words[word_indices] & bit_masks > 0
            ranks = self._set_before[word_indices] + np.bitwise_count(
                self.words[word_indices] & bit_masks - 1
            )
            slots[pending_rows[is_set]] = ranks[is_set]
            pending_rows = pending_rows[~is_set]
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % n_bits).astype(np.int64)
