"""Near-duplicate document detection with MinHash LSH.

1. Compute a MinHash signature of each document's shingle set using universal hash functions. Among documents
   with identical sets, only the one with the smallest ID goes through the next two steps.
2. Bucket documents that match on an entire band, and compare signatures within each bucket. Matching pairs
   form candidate clusters. No text has been shuffled at this point.
3. Colocate the texts of each cluster and verify the edges against the full shingle sets.
4. Compute connected components from the verified edges with the large-star/small-star algorithm.

:mod:`fundtide.llm.spanning` searches buckets and clusters of any size in bounded blocks. Boilerplate shared
by many dissimilar documents can make a bucket too sparse for that search. Its documents are then regrouped
by their rarest shingles (prefix filtering), which loses no edges.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtide.llm.arrays import RaggedArray, mix64, run_bounds
from fundtide.llm.components import connected_components
from fundtide.llm.groups import with_key_totals
from fundtide.llm.odds import max_hash_mismatches
from fundtide.llm.spanning import PairPredicate, build_spanning_edges
from fundtide.llm.tasks import Columns, map_batches, sanitize_text
from fundtide.llm.words import shingle_sets
from fundtide.operators.joins import lookup_join
from fundtide.sources.scratch import materialize, materialize_scoped

_SKETCH_SCHEMA = (
    "node long, n_shingles long, digest binary, signature binary, buckets array<long>"
)
# Sized so that a chunk of shingle hashes stays in the CPU cache while all hash functions are applied.
_SHINGLES_PER_PASS = 1 << 15
# Minimum weight of a document, in shingles, when sizing a block of texts.
_DOCUMENT_SHINGLES = 256


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose ``shingle_words``-word shingle sets have Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    Pairs below the threshold never match. With the default ``bands`` and ``band_rows``, the false negative
    rate at a similarity of exactly 0.8 is about one in ten million. ``block_documents`` is the approximate
    number of signatures or short texts per block and does not affect the result.

    A text shorter than ``shingle_words`` words yields one shingle. Null texts and texts without words yield
    none and never match, nor do rows with a null ``doc_id``. Rows that share a ``doc_id`` count as one document.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 4
    block_documents: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.block_documents)
            < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all counts must be positive"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable ID) and ``kept`` for each row."""
        return materialize_scoped(
            documents.sparkSession,
            "near-duplicates",
            lambda: self._components(documents),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the rows with the smallest ``doc_id`` in each component, preserving all columns."""
        duplicate_ids = (
            self.components(documents).where(~F.col("kept")).select("doc_id")
        )
        return lookup_join(
            documents, duplicate_ids, ["doc_id"], "left_anti", ["doc_id"]
        ).to(documents.schema)

    @property
    def _share(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def _components(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(
            F.col("doc_id").cast("long").alias("node"), sanitize_text().alias("payload")
        )
        sketches = materialize(
            map_batches(texts, self._sketch, _SKETCH_SCHEMA), "sketches"
        )
        valid_sketches = sketches.where(
            F.col("node").isNotNull() & (F.col("n_shingles") > 0)
        )
        with_roots = with_key_totals(
            valid_sketches.select("digest", "node"),
            ["digest"],
            "node",
            {"root": F.min("node")},
        )
        duplicates = materialize(
            with_roots.where(F.col("node") != F.col("root")), "copies"
        )
        unique_sketches = lookup_join(
            valid_sketches,
            duplicates.drop("root"),
            ["node", "digest"],
            "left_anti",
            ["node"],
        )

        def regroup(members: DataFrame) -> DataFrame:
            return self._confirmed_links(
                self._rare_shingle_links(members),
                valid_sketches,
                members.select("node", "payload"),
            )

        verified_edges = self._confirmed_links(
            self._candidate_links(unique_sketches), valid_sketches, texts, regroup
        )
        edges = verified_edges.union(duplicates.select("node", "root"))
        with_components = sketches.select("node", "n_shingles").join(
            connected_components(edges), "node", "left"
        )
        return with_components.select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
            F.isnull("component").alias("kept"),
        )

    def _candidate_links(self, sketches: DataFrame) -> DataFrame:
        bucketed = sketches.select(F.explode("buckets").alias("group"), "node")
        collisions = with_key_totals(
            bucketed,
            ["group"],
            "node",
            {"total": F.count("*")},
            having=F.col("total") > 1,
        )
        signatures = sketches.select(
            "node", F.col("signature").alias("payload"), F.lit(1).alias("weight")
        )
        return build_spanning_edges(
            collisions.join(signatures, "node"),
            self._signature_test,
            self.block_documents,
            _link_group_members,
        )

    def _rare_shingle_links(self, members: DataFrame) -> DataFrame:
        """Generate candidate edges by prefix filtering (Chaudhuri et al., 2006).

        With shingles sorted rarest first, sufficiently similar sets must have overlapping prefixes.
        Boilerplate falls outside the prefix unless it makes up nearly the whole document.
        """
        threshold = self._share

        def explode_shingles(
            nodes: pa.Array, text_hashes: pa.Array, texts: pa.Array
        ) -> Columns:
            sets = shingle_sets(texts, self.shingle_words)
            rows = sets.owners()
            prefix_lengths = (
                sets.sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
                + 1
            )
            return (
                nodes.take(rows),
                text_hashes.take(rows),
                prefix_lengths[rows],
                sets.values.view(np.int64),
            )

        texts = members.select("node", F.xxhash64("payload"), "payload").distinct()
        shingles = map_batches(
            texts,
            explode_shingles,
            "node long, version long, rarest long, shingle long",
        )
        aggregates = {"holders": F.count("*"), "root": F.min("node")}
        with_counts = with_key_totals(
            materialize(shingles, "shingles"), ["shingle"], "node", aggregates
        )
        rank = F.row_number().over(
            Window.partitionBy("node", "version").orderBy("holders", "shingle")
        )
        return (
            with_counts.withColumn("rank", rank)
            .where(F.col("rank") <= F.col("rarest"))
            .select("node", "root")
        )

    def _confirmed_links(
        self,
        candidates: DataFrame,
        sketches: DataFrame,
        texts: DataFrame,
        fallback: Callable | None = None,
    ) -> DataFrame:
        clusters = connected_components(candidates)
        members = clusters.union(
            clusters.select("component", "component").distinct()
        ).toDF("node", "group")
        weights = sketches.groupBy("node").agg(
            F.sum(F.greatest("n_shingles", F.lit(_DOCUMENT_SHINGLES)))
        )
        weighted = members.join(weights.toDF("node", "weight"), "node")
        assignments = materialize(
            with_key_totals(weighted, ["group"], "node", {"total": F.sum("weight")}),
            "clusters",
        )
        cluster_texts = lookup_join(texts, assignments, ["node"], "inner", ["payload"])
        return build_spanning_edges(
            cluster_texts,
            self._set_test,
            self.block_documents * _DOCUMENT_SHINGLES,
            fallback,
        )

    def _sketch(self, doc_ids: pa.Array, texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, self.shingle_words)
        minhashes = self._minima(sets)
        buckets = np.broadcast_to(np.arange(1, self.bands + 1), (len(sets), self.bands))
        for row in minhashes.reshape(self.band_rows, self.bands, len(sets)):
            buckets = mix64(buckets) + row.T
        # One byte per MinHash value is enough to compare signatures: collisions only add candidate pairs.
        signatures = RaggedArray(
            minhashes.T.astype(np.uint8).ravel(),
            np.arange(len(sets) + 1) * len(minhashes),
        )
        buckets = RaggedArray(
            mix64(buckets).view(np.int64).ravel(), np.arange(len(sets) + 1) * self.bands
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            doc_ids,
            sets.sizes,
            digests,
            signatures.to_binary_array(),
            buckets.to_list_array(),
        )

    def _minima(self, sets: RaggedArray) -> np.ndarray:
        """Return the minimum of ``(a * x + b) >> 32`` over 32-bit shingle keys ``x``, per hash function and set."""
        n_hashes = self.bands * self.band_rows
        coefficients = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (n_hashes, 2), np.uint64
        )
        minhashes = np.zeros((n_hashes, len(sets)), np.uint64)
        nonempty_rows = np.flatnonzero(sets.sizes)
        for start, stop in pairwise(
            run_bounds(sets.bounds[nonempty_rows] // _SHINGLES_PER_PASS)
        ):
            rows = nonempty_rows[start:stop]
            keys = sets.values[sets.bounds[rows[0]] : sets.bounds[rows[-1] + 1]] >> 32
            row_starts = sets.bounds[rows] - sets.bounds[rows[0]]
            hashes = np.empty_like(keys)
            for (multiplier, offset), min_values in zip(
                coefficients, minhashes, strict=True
            ):
                np.multiply(keys, multiplier, out=hashes)
                hashes += offset
                min_values[rows] = np.minimum.reduceat(hashes, row_starts)
        return minhashes >> 32

    def _signature_test(
        self, signatures: pa.Array, groups: np.ndarray
    ) -> PairPredicate:
        matrix = RaggedArray.from_binary_array(signatures).values.reshape(
            len(groups), -1
        )
        max_mismatches = max_hash_mismatches(matrix.shape[1], 1 - self.threshold)
        return (
            lambda left, right: (matrix[left] != matrix[right]).sum(
                axis=1, dtype=np.uint16
            )
            <= max_mismatches
        )

    def _set_test(self, texts: pa.Array, groups: np.ndarray) -> PairPredicate:
        sets = shingle_sets(texts, self.shingle_words)
        sizes, threshold = sets.sizes, self._share
        # Dictionary-encode shingles per group. A shingle unique to one member cannot be in any intersection.
        shingle_ids = (
            pa.array(sets.values ^ np.repeat(mix64(groups), sizes))
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_counts = np.bincount(shingle_ids)
        shared = RaggedArray(shingle_ids, sets.bounds).where(
            doc_counts[shingle_ids] > 1
        )
        shared_sizes = shared.sizes
        in_left = np.zeros(len(doc_counts), bool)

        def meets_threshold(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
            )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = meets_threshold(
                np.minimum(shared_sizes[left], shared_sizes[right]), left, right
            )
            if mask.any():
                left, right = left[mask], right[mask]
                left_shingles = shared.take(left[run_bounds(left)[:-1]]).values
                right_sets = shared.take(right)
                in_left[left_shingles] = True
                mask[mask] = meets_threshold(
                    RaggedArray(in_left[right_sets.values], right_sets.bounds).sums(),
                    left,
                    right,
                )
                in_left[left_shingles] = False
            return mask

        return is_match


def _link_group_members(members: DataFrame) -> DataFrame:
    """Connect every member to the smallest node in its group, forming one candidate cluster per group."""
    with_roots = with_key_totals(
        members.select("group", "node"), ["group"], "node", {"root": F.min("node")}
    )
    return with_roots.select("node", "root")
