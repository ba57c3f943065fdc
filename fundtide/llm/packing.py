"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned into
shards of bounded size regardless of source or content, so token IDs are shuffled once and each task packs
one shard. Sharding depends only on the data, so the result is deterministic.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    segment_positions,
    run_bounds,
)
from fundtide.llm.tasks import Columns, map_batches, map_shards, sanitize_text
from fundtide.llm.tokenizing import Vocabulary, append_end_token

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, "
    "doc_ids array<long>, piece_starts array<long>, piece_lengths array<int>, input_ids array<int>"
)
_IDS_PER_BATCH = 1 << 20


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    lengths: Sequence[int] | Mapping[int, float] = SEQUENCE_LENGTHS,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence. Every token appears exactly once.

    ``lengths`` lists the allowed capacities, or maps each capacity to its training cost per sequence. The
    cost defaults to the sequence length. Each shard holds about ``shard_bytes`` of text.

    The output columns are ``sequence_id`` (unique but not consecutive), ``capacity``, ``n_tokens``,
    ``input_ids`` (unpadded), and three parallel arrays that describe the pieces in order: ``doc_ids``,
    ``piece_starts`` (token offsets within the source documents) and ``piece_lengths``.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Each row is a
    document, even if it is a duplicate or its ``doc_id`` is null. Pieces of equal length are packed in
    ``doc_id`` order. Other columns are ignored, and empty input produces empty output.
    """
    costs = (
        dict(lengths)
        if isinstance(lengths, Mapping)
        else {length: length for length in lengths}
    )
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Packing needs at least one sequence length, and positive lengths and costs"
        )
    max_length = max(costs)
    id_type = np.min_scalar_type(max(vocabulary.size - 1, end_id))

    def tokenize_and_split(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        token_ids = append_end_token(vocabulary.encode(texts), end_id)
        piece_counts = -(-token_ids.sizes // max_length)
        rows = np.repeat(np.arange(len(token_ids)), piece_counts)
        starts = segment_positions(piece_counts) * max_length
        pieces = RaggedArray(
            token_ids.values.astype(id_type),
            np.append(token_ids.bounds[rows] + starts, token_ids.bounds[-1]),
        )
        return doc_ids.take(rows), starts, pieces.to_binary_array()

    total_bytes = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
            0
        ]
        or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    pieces = map_batches(
        texts, tokenize_and_split, "doc_id long, start long, ids binary"
    )
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_shards))
    )
    pack_shard = partial(_fill_sequences, costs=costs, id_type=id_type)
    return map_shards(
        sharded,
        n_shards,
        ["shard"],
        ["doc_id", "start", "ids"],
        pack_shard,
        _SEQUENCE_SCHEMA,
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return each item's bin and each bin's capacity. ``sizes`` must be sorted in descending order.

    Each item is assigned to the open bin with the tightest fit. If none fits, a new bin is opened with the
    capacity that has the lowest cost per token, counting the pending items that could also fit. Finally,
    each bin is resized to the cheapest capacity that holds its actual load.
    """
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    pending = _PendingSizes(sizes)
    bin_ids, loads = [], []
    # Bit n of ``space_bitset`` is set if some bin has exactly n tokens of free space.
    space_bitset, bins_by_space = 0, defaultdict(list)
    for size in sizes:
        pending.remove(size)
        if fit_bitset := space_bitset >> size:
            free_space = size + (fit_bitset & -fit_bitset).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_bitset ^= 1 << free_space
        else:
            cost_per_token = {
                c: costs[c] / (size + pending.fill(c - size))
                for c in capacities_by_cost
                if c >= size
            }
            free_space = min(cost_per_token, key=cost_per_token.get)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        loads[bin_id] += size
        bins_by_space[free_space - size].append(bin_id)
        space_bitset |= 1 << free_space - size
    return bin_ids, [
        next(capacity for capacity in capacities_by_cost if capacity >= load)
        for load in loads
    ]


class _PendingSizes:
    """A multiset of the sizes of items not yet assigned to a bin."""

    def __init__(self, sizes: Sequence[int]) -> None:
        self._counts = Counter(sizes)
        self._present = sum(1 << size for size in self._counts)

    def remove(self, size: int) -> None:
        self._counts[size] -= 1
        if not self._counts[size]:
            self._present ^= 1 << size

    def fill(self, free_space: int) -> int:
        """Return how much of ``free_space`` the pending items would use if packed greedily, largest first."""
        remaining = max_size = free_space
        while (size := (self._present & (2 << max_size) - 1).bit_length() - 1) > 0:
            remaining -= size * min(self._counts[size], remaining // size)
            max_size = min(remaining, size - 1)
        return free_space - remaining


def _fill_sequences(
    shard: pa.RecordBatch, costs: Mapping[int, float], id_type: np.dtype
) -> Iterator[Columns]:
    token_ids = RaggedArray.from_binary_array(shard["ids"], id_type)
    largest_first = np.argsort(-token_ids.sizes, kind="stable")
    bin_ids, capacities = pack_best_fit(token_ids.sizes[largest_first].tolist(), costs)
    rows_by_bin = RaggedArray.of_sizes(
        largest_first[np.argsort(bin_ids, kind="stable")], np.bincount(bin_ids)
    )
    for start, stop in pairwise(
        run_bounds(sizes_to_offsets(capacities)[:-1] // _IDS_PER_BATCH)
    ):
        batch_rows = rows_by_bin.slice(start, stop)
        pieces = token_ids.take(batch_rows.values)
        sequences = pieces.join_rows(batch_rows.bounds)
        piece_columns = (
            shard["doc_id"].take(batch_rows.values),
            shard["start"].take(batch_rows.values),
            pieces.sizes,
        )
        yield (
            shard["shard"][0].as_py() << 32 | np.arange(start, stop),
            capacities[start:stop],
            sequences.sizes,
            *(
                pa.LargeListArray.from_arrays(batch_rows.bounds, values)
                for values in piece_columns
            ),
            sequences.to_list_array(),
        )
