"""NumPy helpers for vectorized processing of Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: ArrayLike) -> Self:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence], dtype: DTypeLike) -> Self:
        return cls.of_sizes(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8) -> Self:
        sizes = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
        )
        return cls.of_sizes(np.frombuffer(b"".join(rows), dtype), sizes)

    @classmethod
    def from_list_array(cls, array: pa.Array) -> Self:
        """Convert an Arrow list array, treating null lists as empty."""
        sizes = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls.of_sizes(array.flatten().to_numpy(zero_copy_only=False), sizes)

    @classmethod
    def from_binary_array(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """Return a view of the bytes of an Arrow string or binary array, which must not contain nulls."""
        _, offsets, data = (large_array := array.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def slice(self, start: int, stop: int) -> Self:
        bounds = self.bounds[start : stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, indices: np.ndarray) -> Self:
        return RaggedArray.from_binary_array(
            self.to_binary_array().take(indices), self.values.dtype
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def join_rows(self, bounds: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive row indices in ``bounds``."""
        return RaggedArray(self.values, self.bounds[bounds])

    def sums(self) -> np.ndarray:
        """Sum each row independently of the other rows."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(self), np.result_type(self.values.dtype, np.int64))
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def to_list_array(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.bounds, self.values)

    def to_binary_array(self) -> pa.Array:
        buffers = self.bounds.astype(
            np.int64
        ) * self.values.itemsize, np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the positions 0 to ``size - 1`` within each segment, concatenated."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of the ``num_nodes`` nodes with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
