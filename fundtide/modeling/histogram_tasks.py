"""Executor-side functions that process partitions of the training data during boosting.

These functions are pickled by value and import nothing else from this package, so executors do not need
it installed.
"""

import gc
import mmap
import os
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The immutable part of a block: bin indices of shape (features, rows), and each row's sampling hash.
Rows = tuple[np.ndarray, np.ndarray]

# (path, bins shape, bins dtype) of a file that holds the sampling hashes followed by the bin indices.
RowFile = tuple[str, tuple[int, int], np.dtype]

# A block of rows and their quantized residuals, of shape (models, rows).
Block = tuple[Rows | RowFile, np.ndarray]

# (node ID, feature index, last bin of the left child, left child ID). The right child has the next ID.
Split = tuple[int, int, int, int]

# (multiplier, offset, limit). A row is sampled if hash * multiplier + offset <= limit in uint32 arithmetic.
SamplingParams = tuple[np.uint32, np.uint32, np.uint32]

# A model index, the sampling parameters and splits of its current tree, and the nodes that need histograms.
HistogramRequest = tuple[int, SamplingParams, list[Split], list[int]]

# Residual sums and row counts, indexed by node and then by the concatenated bins of all features.
HistogramTotals = tuple[np.ndarray, np.ndarray]

# Enough Arrow batches to amortize NumPy call overhead, but few enough to fit in the CPU cache.
_BATCHES_PER_BLOCK = 12

# Each row is packed into one integer, with the residual above this many count bits, so one pass sums and counts.
_COUNT_BITS = 18
_MAX_LOAD = (1 << (63 - _COUNT_BITS)) - 1

# Small fits use a finer quantization step. Packing is not worthwhile if fewer rows than this fit between flushes.
_MIN_PACKED_ROWS = 4096

# Importing pandas creates more objects than this, while a task creates far fewer.
_LIBRARY_OBJECTS = 10_000


def bin_rows(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, edges: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and pack each batch into one row of bin indices, targets and sampling hashes."""
    for batch in batches:
        *features, targets, hashes = (column.to_numpy() for column in batch.columns)
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features, strict=True)],
            _bin_dtype(edges),
        )
        yield pa.record_batch(
            [[array.tobytes()] for array in (bins, targets, hashes.astype(np.uint32))],
            schema=schema,
        )


def open_blocks(
    packed: Iterable[Sequence[bytes]], edges: list[np.ndarray], unit: float, models: int
) -> Iterator[Block]:
    """Concatenate the output of :func:`bin_rows` into blocks, initializing the residuals to the targets."""
    packed = iter(packed)
    while chunk := list(islice(packed, _BATCHES_PER_BLOCK)):
        bin_buffers, targets, hashes = zip(*chunk, strict=True)
        bins = np.hstack(
            [
                np.frombuffer(buffer, _bin_dtype(edges)).reshape(len(edges), -1)
                for buffer in bin_buffers
            ]
        )
        residuals = np.tile(
            _quantize(np.frombuffer(b"".join(targets)), unit), (models, 1)
        )
        yield (bins, np.frombuffer(b"".join(hashes), np.uint32)), _downcast_to_int32(
            residuals
        )


def store_rows(block: Block, folder: str) -> Block:
    """Write the rows to a file unique to this task attempt and return a block that references it."""
    (bins, hashes), residuals = block
    with open(os.path.join(folder, uuid.uuid4().hex), "xb") as file:
        file.writelines([hashes.tobytes(), bins.tobytes()])
    return (file.name, bins.shape, bins.dtype), residuals


def histograms(
    blocks: Iterable[Block], requests: list[HistogramRequest], widths: list[int]
) -> Iterator[HistogramTotals]:
    """Compute histograms of the sampled rows for each requested node, concatenated in request order."""
    _freeze_gc()
    feature_count, max_bins = len(widths), max(widths)
    accumulators = [
        np.zeros((3, feature_count, len(nodes) * max_bins), np.int64)
        for *_, nodes in requests
    ]
    loads = [0] * len(requests)
    for (bins, hashes), residuals in map(_memory_map_block, blocks):
        for i, (model_idx, (multiplier, offset, limit), splits, nodes) in enumerate(
            requests
        ):
            sample_mask = hashes * multiplier + offset <= limit
            if splits:
                slots = _assign_leaf_labels(
                    bins,
                    splits,
                    {node: slot for slot, node in enumerate(nodes, start=1)},
                )
                row_indices = np.flatnonzero((slots != 0) & sample_mask)
                starts = (np.arange(-1, len(nodes)) * max_bins).astype(
                    np.min_scalar_type(len(nodes) * max_bins - 1)
                )
                # All indices are in range, but take is twice as fast with mode="wrap" as with mode="raise".
                bin_indices = bins.take(row_indices, axis=1, mode="wrap") + starts.take(
                    slots.take(row_indices)
                )
                values = residuals[model_idx].take(row_indices)
                sample_mask = np.ones(len(row_indices), bool)
            else:
                bin_indices, values = bins, residuals[model_idx]
            loads[i] = _accumulate_histogram(
                accumulators[i], loads[i], bin_indices, values, sample_mask
            )
    for totals in accumulators:
        _flush_packed_totals(totals)
    by_node = np.concatenate([totals[:2] for totals in accumulators], axis=2).reshape(
        2, feature_count, -1, max_bins
    )
    sums, counts = np.concatenate(
        [by_node[:, feature, :, :size] for feature, size in enumerate(widths)], axis=2
    )
    yield sums, _downcast_to_int32(counts)


def add_totals(some: HistogramTotals, others: HistogramTotals) -> HistogramTotals:
    return some[0] + others[0], np.add(some[1], others[1], dtype=np.int64)


def subtract_trees(
    block: Block, trees: list[tuple[list[Split], np.ndarray]], unit: float
) -> np.ndarray:
    """Subtract each model's new tree, given as (splits, outputs), from the residuals of all rows, sampled or not."""
    (bins, _), residuals = _memory_map_block(block)
    residuals = residuals.astype(np.int64)
    for model_residuals, (splits, outputs) in zip(residuals, trees, strict=True):
        leaf_ids = _assign_leaf_labels(
            bins, splits, {node: node for node in range(len(outputs))}
        )
        model_residuals -= _quantize(outputs, unit).take(leaf_ids, mode="wrap")
    return _downcast_to_int32(residuals)


def _memory_map_block(block: Block) -> tuple[Rows, np.ndarray]:
    """Return the block with its rows as arrays. File-backed rows are zero-copy views of the page cache."""
    rows, residuals = block
    if not isinstance(rows[0], str):
        return rows, residuals
    path, shape, dtype = rows
    with open(path, "rb") as file:
        buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    hashes = np.frombuffer(buffer, np.uint32, shape[1])
    return (
        np.frombuffer(buffer, dtype, offset=hashes.nbytes).reshape(shape),
        hashes,
    ), residuals


def _freeze_gc() -> None:
    """Exclude library objects from the worker's per-task GC, since scanning them takes longer than the task."""
    if len(gc.get_objects()) > _LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()


def _accumulate_histogram(
    totals: np.ndarray,
    load: int,
    bin_indices: np.ndarray,
    residuals: np.ndarray,
    sample_mask: np.ndarray,
) -> int:
    """Add the sampled rows to ``totals`` (sums, counts, packed accumulator) and return the updated load.

    The load is an upper bound on the packed sums. Each row adds the largest absolute residual to it, with a floor
    that keeps counts within their bits. To prevent overflow, the packed accumulator is flushed into the sums and
    counts before the load exceeds ``_MAX_LOAD``.
    """
    load_per_row = max(
        int(residuals.max(initial=0)),
        -int(residuals.min(initial=0)),
        (_MAX_LOAD + 1) >> _COUNT_BITS,
    )
    weights = residuals.astype(np.int64)
    chunk_size = _MAX_LOAD // load_per_row
    if chunk_size < _MIN_PACKED_ROWS:
        weights = weights[sample_mask]
        for sums, counts, feature_bins in zip(
            *totals[:2], bin_indices.compress(sample_mask, axis=1), strict=True
        ):
            np.add.at(sums, feature_bins, weights)
            counts += np.bincount(feature_bins, minlength=len(counts))
        return load
    weights = ((weights << _COUNT_BITS) + 1) * sample_mask
    for start in range(0, len(weights), chunk_size):
        chunk = weights[start : start + chunk_size]
        if load + len(chunk) * load_per_row > _MAX_LOAD:
            _flush_packed_totals(totals)
            load = 0
        for packed, feature_bins in zip(
            totals[2], bin_indices[:, start : start + chunk_size], strict=True
        ):
            np.add.at(packed, feature_bins.astype(np.intp), chunk)
        load += len(chunk) * load_per_row
    return load


def _flush_packed_totals(totals: np.ndarray) -> None:
    sums, counts, packed = totals
    sums += packed >> _COUNT_BITS
    counts += packed & ((1 << _COUNT_BITS) - 1)
    packed.fill(0)


def _assign_leaf_labels(
    bins: np.ndarray, splits: list[Split], labels: dict[int, int]
) -> np.ndarray:
    """Return the label of each row's leaf (0 if unlabeled), or a single label for all rows if there are no splits."""
    node_labels = np.zeros(
        (2 * len(splits) + 1, 1), np.min_scalar_type(max(labels.values()))
    )
    node_labels[list(labels), 0] = list(labels.values())
    return _assign_subtree_labels(
        0, bins, {split[0]: split for split in splits}, node_labels
    )


def _assign_subtree_labels(
    node: int, bins: np.ndarray, splits: dict[int, Split], node_labels: np.ndarray
) -> np.ndarray:
    """Label rows depth-first, holding one array per level rather than per leaf so they stay in the CPU cache."""
    if node not in splits:
        return node_labels[node]
    _, feature, last_bin, child = splits[node]
    left = _assign_subtree_labels(child, bins, splits, node_labels)
    right = _assign_subtree_labels(child + 1, bins, splits, node_labels)
    # Branchless select: unlike np.where, the arithmetic processes many bytes at a time (SIMD).
    row_labels = (bins[feature] > last_bin).view(np.uint8) * (left ^ right)
    row_labels ^= left
    return row_labels


def _bin_dtype(edges: list[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _quantize(values: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(values / unit).astype(np.int64)


def _downcast_to_int32(values: np.ndarray) -> np.ndarray:
    return (
        values.astype(np.int32)
        if np.abs(values).max(initial=0) <= np.iinfo(np.int32).max
        else values
    )
