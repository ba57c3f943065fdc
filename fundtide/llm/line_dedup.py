"""Corpus-level line deduplication using index lookups instead of a join on the lines.

Document frequencies are computed per line hash over the whole corpus, and the hashes are partitioned into
shards. Each shard is a minimal perfect hash that indexes three arrays: the line's fingerprint, its document
frequency, and the ID of the document that retains it. Lines that appear in only one document need no entry,
because the fingerprint check rejects them.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.llm.arrays import RaggedArray, sizes_to_offsets, mix64, run_bounds
from fundtide.llm.perfect_hash import PerfectHash
from fundtide.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    numpy_columns,
    probe_shards,
    sanitize_text,
    with_arrow_columns,
)
from fundtide.settings import BROADCAST_BYTES
from fundtide.sources.scratch import materialize, materialize_scoped
from fundtide.sources.tables import create_small_dataframe

# Storage dtypes of a shard's arrays. Counts saturate at the maximum value of their dtype.
_ARRAY_DTYPES = {
    "words": "<u8",
    "level_bounds": "<i8",
    "fingerprints": "<u8",
    "counts": "<u2",
    "keepers": "<i8",
}
MAX_COUNT = np.iinfo(_ARRAY_DTYPES["counts"]).max

_SHARD_SCHEMA = "shard long, n_shards long, occurrences long, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_NULL_DOC_ID = np.iinfo(np.int64).min
# Caps the size of the broadcast routing table. Past this limit, the shards get larger instead.
_MAX_SHARDS = 1 << 18


@dataclass(frozen=True)
class LineBatch:
    """A batch of texts split into lines. ``keyed`` holds the indices of the lines long enough to be hashed."""

    content: pa.Array
    bounds: np.ndarray
    keyed: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> Self:
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        lines = line_lists.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(line_lists).to_numpy())
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        key_indices = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        keys = (
            normalized.take(key_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8"
        ).reshape(-1, 2)
        return cls(
            lines,
            offsets,
            key_indices,
            np.searchsorted(offsets, key_indices, side="right") - 1,
            hashes,
        )

    def without(self, drop_mask: np.ndarray, texts: pa.Array) -> Columns:
        """Remove the hashed lines flagged in ``drop_mask``; return the texts, original line counts and drop counts."""
        keep_mask = np.ones(len(self.content), bool)
        keep_mask[self.keyed[drop_mask]] = False
        n_dropped = np.bincount(self.rows[drop_mask], minlength=len(texts))
        retained = pa.LargeListArray.from_arrays(
            self.bounds - sizes_to_offsets(n_dropped), self.content.filter(keep_mask)
        )
        joined = pc.binary_join(retained, pa.scalar("\n", self.content.type))
        return (
            pc.if_else(texts.is_valid(), joined, None),
            np.diff(self.bounds),
            n_dropped,
        )


@dataclass(frozen=True)
class IndexShard:
    """A deserialized index shard, ready for lookups."""

    slot_of: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def parse(cls, row: Mapping[str, bytes]) -> Self:
        words, level_bounds, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(PerfectHash(words, level_bounds), *arrays)

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the (line hash, document) pairs to drop."""
        slots = self.slot_of.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """A materialized, sharded index of a corpus's duplicate lines, using about 19 bytes per line.

    Lines are split on ``\\n`` and normalized by trimming ASCII whitespace and lowercasing A-Z. Lines with
    fewer than ``min_chars`` code points after normalization are ignored.
    """

    shards: DataFrame
    min_chars: int
    shard_lines: int

    @classmethod
    def build(
        cls, documents: DataFrame, min_chars: int = 40, shard_lines: int = 1 << 18
    ) -> Self:
        """Build the index from per-line document counts. Only hashes are shuffled, after map-side aggregation."""

        def build_shards() -> DataFrame:
            grouped = _extract_line_hashes(documents, min_chars).groupBy("high", "low")
            line_counts = grouped.agg(
                F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
            )
            duplicates = materialize(
                line_counts.where(F.col("documents") > 1), "repeated-lines"
            )
            n_shards = min(
                max(1, math.ceil(duplicates.count() / shard_lines)), _MAX_SHARDS
            )
            sharded = duplicates.withColumn("shard", F.pmod("high", F.lit(n_shards)))
            return map_shards(
                sharded,
                n_shards,
                ["shard"],
                [],
                lambda lines: _build_shard(lines, n_shards),
                _SHARD_SCHEMA,
            )

        return cls(
            materialize_scoped(documents.sparkSession, "line-index", build_shards),
            min_chars,
            shard_lines,
        )

    def drop_lines(self, documents: DataFrame, min_documents: int = 5) -> DataFrame:
        """Remove lines found in at least ``min_documents`` documents from all but the one with the largest ``doc_id``.

        Replaces ``text`` and adds or replaces ``n_lines`` and ``n_dropped``. Every row is preserved, even if
        its text becomes empty. A null or empty text counts as one empty line and is left unchanged. Each row
        counts as a document; rows that share the largest ID all retain the line, and null IDs sort lowest.

        An index within the broadcast limit is broadcast, which avoids shuffling the documents. Otherwise, the
        line hashes are shuffled to the index shards.
        """
        if not 2 <= min_documents <= MAX_COUNT:
            raise ValueError(f"min_documents must lie between 2 and {MAX_COUNT}")
        index_bytes = self.shards.agg(
            F.sum(sum(F.length(name).cast("long") for name in _ARRAY_DTYPES))
        ).first()[0]
        if index_bytes is None or index_bytes <= BROADCAST_BYTES.of(
            documents.sparkSession
        ):
            return self._probe_in_place(documents, min_documents)
        return self._probe_at_shards(documents, min_documents)

    def _probe_in_place(self, documents: DataFrame, min_documents: int) -> DataFrame:
        shard_rows = self.shards.toArrow().to_pylist()
        min_chars = self.min_chars
        n_shards = shard_rows[0]["n_shards"] if shard_rows else 1
        index = documents.sparkSession.sparkContext.broadcast(
            {row["shard"]: IndexShard.parse(row) for row in shard_rows}
        )

        def clean_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
            lines = LineBatch.of(texts, min_chars)
            line_doc_ids = doc_ids.to_numpy()[lines.rows]
            shard_ids = lines.hashes[:, 0].view(np.int64) % n_shards
            order = np.argsort(shard_ids)
            drop_mask = np.zeros(len(shard_ids), bool)
            for start, stop in pairwise(run_bounds(shard_ids[order])):
                indices = order[start:stop]
                if shard := index.value.get(shard_ids[indices[0]]):
                    drop_mask[indices] = shard.drops(
                        lines.hashes[indices], line_doc_ids[indices], min_documents
                    )
            return lines.without(drop_mask, texts)

        return with_arrow_columns(
            documents,
            clean_batch,
            [_doc_id(), F.make_valid_utf8("text")],
            _CLEANED_SCHEMA,
        )

    def _probe_at_shards(self, documents: DataFrame, min_documents: int) -> DataFrame:
        min_chars = self.min_chars

        def clean_batch(texts: pa.Array, fingerprint_lists: pa.Array) -> Columns:
            lines = LineBatch.of(texts, min_chars)
            drop_fingerprints = RaggedArray.from_list_array(fingerprint_lists)
            drop_keys = drop_fingerprints.values.view(np.uint64) ^ mix64(
                drop_fingerprints.owners()
            )
            return lines.without(
                np.isin(lines.hashes[:, 1] ^ mix64(lines.rows), drop_keys), texts
            )

        to_drop = self._losses(documents, min_documents)
        joined = documents.join(to_drop, _doc_id() == to_drop["loser"], "left")
        cleaned = with_arrow_columns(
            joined,
            clean_batch,
            [F.make_valid_utf8("text"), to_drop["lost"]],
            _CLEANED_SCHEMA,
        )
        return cleaned.drop(to_drop["loser"], to_drop["lost"])

    def _losses(self, documents: DataFrame, min_documents: int) -> DataFrame:
        """Return the fingerprints to drop per document. Shards are replicated by occurrence count to handle skew."""
        shard_stats = self.shards.select("shard", "n_shards", "occurrences").toArrow()
        replica_counts = np.ones(shard_stats["n_shards"][0].as_py(), np.int64)
        replica_counts[shard_stats["shard"].to_numpy()] = -(
            -shard_stats["occurrences"].to_numpy() // (8 * self.shard_lines)
        )
        task_offsets = sizes_to_offsets(replica_counts)
        routes = zip(
            range(len(replica_counts)),
            task_offsets[:-1].tolist(),
            replica_counts.tolist(),
            strict=True,
        )
        routes = F.broadcast(
            create_small_dataframe(
                documents.sparkSession, routes, "shard long, first long, copies long"
            )
        )

        replica_tasks = F.explode(
            F.sequence("first", F.col("first") + F.col("copies") - 1)
        )
        salted_task = F.col("first") + F.pmod(F.xxhash64("doc_id"), "copies")
        index = self.shards.join(routes, "shard").select(
            replica_tasks.alias("task"), *_ARRAY_DTYPES
        )
        probes = _extract_line_hashes(documents, self.min_chars).withColumn(
            "shard", F.pmod("high", F.lit(len(replica_counts)))
        )
        probes = probes.join(routes, "shard").select(
            salted_task.alias("task"), "doc_id", "high", "low"
        )

        def load_shard(row: pa.StructScalar) -> Callable[..., Columns]:
            shard = IndexShard.parse(row.as_py())

            def probe_batch(
                doc_ids: pa.Array, high: pa.Array, low: pa.Array
            ) -> Columns:
                hashes = np.column_stack([high.to_numpy(), low.to_numpy()]).view(
                    np.uint64
                )
                drop_mask = shard.drops(hashes, doc_ids.to_numpy(), min_documents)
                return doc_ids.filter(drop_mask), low.filter(drop_mask)

            return probe_batch

        matches = probe_shards(
            index,
            probes,
            int(task_offsets[-1]),
            ["task"],
            load_shard,
            "loser long, low long",
        )
        return matches.groupBy("loser").agg(F.collect_set("low").alias("lost"))


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Index the documents' lines and apply :meth:`LineIndex.drop_lines` to the same documents."""
    return LineIndex.build(documents, min_chars).drop_lines(documents, min_documents)


def _doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_DOC_ID))


def _extract_line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct line hash."""

    def hash_lines(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        lines = LineBatch.of(texts, min_chars)
        high, low = lines.hashes.view(np.int64).T
        line_hashes = pa.table({"row": lines.rows, "high": high, "low": low})
        distinct = line_hashes.group_by(
            line_hashes.column_names, use_threads=False
        ).aggregate([])
        rows, high, low = (column.to_numpy() for column in distinct.columns)
        return doc_ids.take(rows), high, low

    texts = documents.select(_doc_id().alias("doc_id"), sanitize_text().alias("text"))
    return map_batches(texts, hash_lines, "doc_id long, high long, low long")


def _build_shard(lines: pa.RecordBatch, n_shards: int) -> Iterator[Columns]:
    high, low, doc_counts, max_doc_ids = numpy_columns(
        lines, "high", "low", "documents", "keeper"
    )
    hashes = np.column_stack([high, low]).view(np.uint64)
    perfect_hash = PerfectHash.build(hashes)
    order = np.argsort(perfect_hash.slots(hashes))
    capped_counts = np.minimum(doc_counts, MAX_COUNT)
    arrays = (
        perfect_hash.words,
        perfect_hash.level_bounds,
        hashes[order, 1],
        capped_counts[order],
        max_doc_ids[order],
    )
    serialized = (
        [array.astype(dtype).tobytes()]
        for array, dtype in zip(arrays, _ARRAY_DTYPES.values(), strict=True)
    )
    yield lines["shard"][:1], [n_shards], [doc_counts.sum()], *serialized
