"""Length-limited canonical Huffman coding with independently decodable blocks."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from fundtide.llm.arrays import sizes_to_offsets, run_bounds

# A code and its offset within a byte must fit into one 32-bit read.
MAX_CODE_LENGTH = 24
_IDS_PER_PASS = 1 << 16


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by its code lengths: one byte per id, zero for an id without a code.

    Codes are assigned in order of length and then id, and are written most significant bit first.
    """

    lengths: bytes

    @classmethod
    def for_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build the optimal code with lengths of at most ``max_bits`` using the package-merge algorithm."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        lengths = np.zeros(len(counts), np.uint8)

        packages, leaf_masks = np.empty(0, np.int64), []
        for _ in range(max_bits):
            weights = np.concatenate([counts[used_ids], packages])
            order = np.argsort(weights, kind="stable")
            leaf_masks.append(order < len(used_ids))
            packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        num_selected = max(2 * len(used_ids) - 2, 1)
        for is_leaf in reversed(leaf_masks):
            num_leaves = int(is_leaf[:num_selected].sum())
            lengths[used_ids[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths.tobytes())

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode the ids and return the bitstream and the starting bit offset of each block."""
        lengths = self._sizes[ids]
        if not lengths.all():
            raise ValueError(f"Id {ids[lengths.argmin()]} has no code")
        words = np.zeros(int(lengths.sum(dtype=np.int64)) // 32 + 2, np.uint32)
        block_offsets, end = [np.empty(0, np.int64)], 0
        chunk_size = block_ids * max(1, _IDS_PER_PASS // block_ids)
        for i in range(0, len(ids), chunk_size):
            chunk_lengths = lengths[i : i + chunk_size]
            bounds = end + sizes_to_offsets(chunk_lengths)
            starts, end = bounds[:-1], int(bounds[-1])
            block_offsets.append(starts[::block_ids].copy())
            # Shift each code into the 64-bit window that starts at its 32-bit word; codes never overlap.
            shifted_codes = self._codes[ids[i : i + chunk_size]] << (
                64 - (starts & 31) - chunk_lengths
            ).astype(np.uint64)
            run_starts = run_bounds(starts >> 5)[:-1]
            packed = np.add.reduceat(shifted_codes, run_starts)
            word_idx = starts[run_starts] >> 5
            words[word_idx] |= (packed >> 32).astype(np.uint32)
            words[word_idx + 1] |= packed.astype(np.uint32)
        return words.astype(">u4").tobytes()[: (end + 7) // 8], np.concatenate(
            block_offsets
        )

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode consecutive blocks in lockstep, with one table lookup per block at each step.

        A partial block is padded with arbitrary ids.
        """
        max_length, table = self._table
        first_byte = block_offsets[0] >> 3
        last_byte = (block_offsets[-1] + block_ids * max_length) >> 3
        padded = bytes(stream[first_byte : last_byte + 4]).ljust(
            last_byte + 4 - first_byte, b"\0"
        )
        windows = np.ndarray(
            last_byte + 1 - first_byte, ">u4", padded, strides=1
        ).astype(np.uint32)
        bit_pos = block_offsets - 8 * first_byte
        entries = np.empty((block_ids, len(bit_pos)), np.int32)
        for entry in entries:
            np.take(
                table,
                windows[bit_pos >> 3]
                << (bit_pos & 7).astype(np.uint32)
                >> 32 - max_length,
                out=entry,
                mode="clip",
            )
            bit_pos += entry & 31
        return entries.T.ravel() >> 5

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.frombuffer(self.lengths, np.uint8)

    @cached_property
    def _layout(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The maximum code length, the ids in canonical order, and the bits needed to pad each code to that length."""
        used_ids = np.flatnonzero(self._sizes)
        ids = used_ids[np.argsort(self._sizes[used_ids], kind="stable")]
        max_length = int(self._sizes.max(initial=1))
        return max_length, ids, max_length - self._sizes[ids].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        _, ids, pad_bits = self._layout
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = sizes_to_offsets(1 << pad_bits)[:-1] >> pad_bits
        return codes

    @cached_property
    def _table(self) -> tuple[int, np.ndarray]:
        """The maximum code length and the decoding lookup table.

        The table maps each bit pattern of that length to ``id << 5 | length`` for the code it starts with.
        """
        max_length, ids, pad_bits = self._layout
        entries = np.repeat(
            (ids << 5 | self._sizes[ids]).astype(np.int32), 1 << pad_bits
        )
        return max_length, np.pad(entries, (0, (1 << max_length) - len(entries)))
