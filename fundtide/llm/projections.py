"""Near-duplicate detection for embeddings using sorted random projections.

1. Identical vectors are deduplicated, keeping a count of the copies.
2. Each pass sorts the vectors of a label by a key made of 64 random-projection sign bits. Each vector is
   compared with a sliding window of its predecessors using a 256-bit sketch, so the sort carries no embeddings.
3. The candidate pairs from all passes are unioned, and each is verified once by cosine similarity.
4. A window in which at least half the rows are candidates may miss further matches. Such vectors are merged
   into dense clusters, whose links are counted exactly, tile by tile, without emitting every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.functions.parsing import with_optimizer_barrier
from fundtide.llm.arrays import RaggedArray, label_components
from fundtide.llm.components import connected_components
from fundtide.llm.groups import TILE_KEYS, assign_tiles, with_key_totals
from fundtide.llm.odds import FALSE_NEGATIVE_RATE, max_hash_mismatches
from fundtide.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    numpy_columns,
    with_arrow_columns,
)
from fundtide.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from fundtide.operators.joins import lookup_join, salted_join
from fundtide.operators.ranking import with_global_row_number
from fundtide.sources.scratch import materialize, materialize_scoped

_KEY_BITS, _SKETCH_BITS = 64, 256
_WINDOWS_PER_BLOCK = 64
# The "lane" column identifies one pass over one label.
_SORT_COLUMNS = ("lane", "key", "sketch", "node")
_PAIR_SCHEMA = "node long, other long, crowded boolean"


@dataclass(frozen=True)
class SortedProjections:
    """Links (vec_id, embedding, label) rows with the same label and a cosine similarity of at least ``threshold``.

    Pairs below the threshold are never linked. By default, ``passes`` is derived from the size of the
    largest label, so the false negative rate for uniformly distributed vectors is the same at any scale.
    Each tile compares two blocks of about ``block_rows`` rows; this setting does not affect the results.

    A row has no links if its id or label is null, or if its vector is null, zero, or contains a null or
    non-finite component. Vectors of different dimensions are never linked. Each row counts as a separate
    vector, so duplicate rows are linked to each other. Other columns are ignored.
    """

    threshold: float = 0.98
    window: int = 64
    passes: int | None = None
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.window < 2:
            raise ValueError(
                "The threshold must lie in (0, 1], and the window must hold two vectors at least"
            )

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` for each row."""
        return materialize_scoped(
            vectors.sparkSession, "near-vectors", lambda: self._components(vectors)
        )

    def passes_for(self, num_rows: int) -> int:
        """Return the number of passes to run for a label with ``num_rows`` vectors.

        Assumes two vectors are compared if they share a key prefix long enough to narrow the rows to half a window.
        """
        prefix_bits = max(1.0, math.log2(max(1, 2 * num_rows) / self.window))
        collision_prob = min((1 - self._bit_difference) ** prefix_bits, 0.5)
        return self.passes or math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob)
        )

    @property
    def _bit_difference(self) -> float:
        return math.acos(self.threshold) / math.pi

    def _components(self, vectors: DataFrame) -> DataFrame:
        is_valid = (
            F.col("vec_id").isNotNull()
            & F.col("label").isNotNull()
            & is_valid_vector(F.col("embedding"))
        )
        digest = F.struct(
            *(
                F.xxhash64(F.lit(half), "label", "embedding").alias(half)
                for half in ("high", "low")
            )
        )
        # Without the barrier, Spark inlines the predicate at every use and the generated code is too large to compile.
        df = vectors.select(
            "vec_id",
            "label",
            "embedding",
            with_optimizer_barrier(is_valid).alias("usable"),
        ).select(
            F.col("vec_id").cast("long"),
            F.when(F.col("usable"), digest).alias("digest"),
            F.xxhash64("label", F.size("embedding")).alias("scope"),
            "embedding",
        )
        by_digest = df.dropna(subset="digest").groupBy("digest", "scope")
        deduplicated = by_digest.agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        nodes = materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id()),
            "distinct-vectors",
        )

        links = materialize(self._links(nodes), "links")
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        assignments = nodes.drop("embedding").join(link_counts, "node", "left")
        assignments = assignments.join(
            connected_components(links.select("node", "other")), "node", "left"
        )
        assignments = materialize(
            assignments.withColumn("component", F.coalesce("component", "node")),
            "placed",
        )
        node_results = with_key_totals(
            assignments, ["component"], "node", {"smallest_id": F.min("first_id")}
        )

        ids = materialize(df.select("vec_id", "digest"), "ids")
        valid_rows = salted_join(
            ids.dropna(subset="digest"), node_results, ["digest"], "inner", ["vec_id"]
        )
        all_rows = valid_rows.unionByName(
            ids.where(F.isnull("digest")), allowMissingColumns=True
        )
        component_id = F.coalesce("smallest_id", "vec_id")
        return all_rows.select(
            "vec_id",
            (
                F.coalesce("partners", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
            ).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def _links(self, nodes: DataFrame) -> DataFrame:
        """Return (node, other, partners) edges, where ``partners`` is the amount to add to the node's link count."""
        pairs = materialize(self._window_pairs(nodes).distinct(), "window-pairs")
        cluster_labels = connected_components(
            pairs.where("crowded").select("node", "other")
        )
        clusters = cluster_labels.union(
            cluster_labels.select("component", "component").distinct()
        ).toDF("node", "group")
        left_nodes = nodes.select("node", "copies", "embedding").join(
            clusters, "node", "left"
        )
        right_nodes = left_nodes.toDF(
            "other", "other_copies", "other_embedding", "other_group"
        )

        candidates = (
            pairs.where(~F.col("crowded"))
            .join(left_nodes, "node")
            .join(right_nodes, "other")
        )
        cross_cluster = candidates.where(
            F.coalesce(F.col("group") != F.col("other_group"), F.lit(True))
        )
        verified = _with_cosine(cross_cluster, "other_embedding").where(
            F.col("cosine") >= self.threshold
        )
        links = verified.select(
            F.stack(
                F.lit(2), "node", "other", "other_copies", "other", "node", "copies"
            )
        ).toDF("node", "other", "partners")
        return (
            links
            if cluster_labels.isEmpty()
            else links.union(self._crowd_links(left_nodes.dropna(subset="group")))
        )

    def _window_pairs(self, nodes: DataFrame) -> DataFrame:
        num_passes = self.passes_for(
            nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
        hashed = map_batches(
            nodes.select("node", "scope", "embedding"),
            lambda ids, scopes, vectors: (
                ids,
                scopes,
                *self._hashes(vectors, num_passes),
            ),
            "node long, scope long, sketch binary, keys array<long>",
        )
        entries = materialize(hashed, "hashes").select(
            "*", F.posexplode("keys").alias("pass", "key")
        )
        entries = entries.select(
            F.xxhash64("scope", "pass").alias("lane"), "key", "sketch", "node"
        )
        sorted_entries = entries.repartitionByRange(
            *_SORT_COLUMNS
        ).sortWithinPartitions(*_SORT_COLUMNS)
        schema = f"{_PAIR_SCHEMA}, lane long, key long, sketch binary, is_head boolean"
        scanned = materialize(
            map_partitions(sorted_entries, self._scan_range, schema), "ranges"
        )

        # Re-sort the partition boundary rows and split them into blocks, each overlapping the previous by one window.
        boundary_rows = with_global_row_number(
            scanned.where(F.isnull("other")).select(*_SORT_COLUMNS, "is_head"),
            _SORT_COLUMNS,
        )
        block_size = _WINDOWS_PER_BLOCK * self.window
        own_block, last_block = (
            F.floor((F.col("row_no") + offset) / block_size)
            for offset in (0, self.window)
        )
        blocks = boundary_rows.withColumn(
            "block", F.explode(F.sequence(own_block, last_block))
        )
        blocks = blocks.withColumn(
            "is_head", F.col("is_head") & (F.col("block") == own_block)
        )
        boundary_pairs = map_groups(
            blocks,
            ["block"],
            ["row_no"],
            lambda rows, _: self._compare(rows, *numpy_columns(rows, "is_head")),
            _PAIR_SCHEMA,
        )
        return (
            scanned.dropna(subset="other")
            .select(*boundary_pairs.columns)
            .union(boundary_pairs)
        )

    def _hashes(self, vectors: pa.Array, num_passes: int) -> Columns:
        points = normalize_rows(as_matrix(vectors))
        planes = np.random.default_rng(self.seed).standard_normal(
            (points.shape[1], _SKETCH_BITS + num_passes * _KEY_BITS)
        )
        signs = [
            points @ part > 0
            for part in np.split(planes, planes.shape[1] // _KEY_BITS, axis=1)
        ]
        packed = (
            np.hstack([np.packbits(bits, axis=1) for bits in signs])
            .view(">i8")
            .astype(np.int64)
        )
        sketches, keys = (
            RaggedArray(part.ravel(), np.arange(len(points) + 1) * part.shape[1])
            for part in np.split(packed, [_SKETCH_BITS // _KEY_BITS], axis=1)
        )
        return sketches.to_binary_array(), keys.to_list_array()

    def _scan_range(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the pairs within one sorted partition, then its boundary rows, whose windows span partitions."""
        head, tail, row_count = None, None, 0
        for batch in batches:
            rows = batch if tail is None else pa.concat_batches([tail, batch])
            pairs = self._compare(rows, np.arange(len(rows)) >= self.window)
            yield *pairs, *[pa.nulls(len(pairs[0]))] * 4
            head = rows[: self.window] if row_count < self.window else head
            tail = rows[-self.window :]
            row_count = row_count + len(batch)
        if row_count:
            boundary = pa.concat_batches(
                [head, tail[max(0, len(head) + len(tail) - row_count) :]]
            )
            null_columns = [pa.nulls(len(boundary))] * 2
            is_head = np.arange(len(boundary)) < len(head)
            yield boundary["node"], *null_columns, boundary["lane"], boundary[
                "key"
            ], boundary["sketch"], is_head

    def _compare(self, rows: pa.RecordBatch, probe_mask: np.ndarray) -> Columns:
        """Return candidate pairs between each row selected by ``probe_mask`` and its preceding window.

        For dense windows, return only enough pairs to keep the rows connected.
        """
        nodes, lanes = numpy_columns(rows, "node", "lane")
        sketches = (
            RaggedArray.from_binary_array(rows["sketch"], np.uint64)
            .values.reshape(len(rows), -1)
            .T.copy()
        )
        max_distance = max_hash_mismatches(_SKETCH_BITS, self._bit_difference)
        is_candidate = np.zeros((self.window + 1, len(rows)), bool)
        for lag in range(1, self.window + 1):
            hamming_distances = np.bitwise_count(
                sketches[:, lag:] ^ sketches[:, :-lag]
            ).sum(axis=0, dtype=np.uint16)
            is_candidate[lag, lag:] = (hamming_distances <= max_distance) & (
                lanes[lag:] == lanes[:-lag]
            )
        is_candidate &= probe_mask

        lags, probe_idx = np.nonzero(is_candidate)
        match_idx = probe_idx - lags
        is_dense = 2 * is_candidate.sum(axis=0)[probe_idx] >= self.window
        roots = label_components(len(rows), match_idx[is_dense], probe_idx[is_dense])
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        member_idx = np.flatnonzero(min_nodes[roots] != nodes)
        left = np.concatenate([nodes[probe_idx[~is_dense]], nodes[member_idx]])
        right = np.concatenate(
            [nodes[match_idx[~is_dense]], min_nodes[roots[member_idx]]]
        )
        return (
            np.maximum(left, right),
            np.minimum(left, right),
            np.arange(len(left)) >= len(left) - len(member_idx),
        )

    def _crowd_links(self, members: DataFrame) -> DataFrame:
        """Count all links within each dense cluster.

        Members within half the threshold angle of the centroid form the cluster's core. By the triangle
        inequality they are all linked to each other, so a cluster of near-identical vectors needs no comparisons.
        """
        members = materialize(members, "crowds")
        means = (
            members.select("group", F.posexplode("embedding"))
            .groupBy("group", "pos")
            .agg(F.avg("col").alias("x"))
        )
        centroids = means.groupBy("group").agg(
            F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("centre")
        )
        with_centroid = lookup_join(
            members, materialize(centroids, "centres"), ["group"], "inner", ["node"]
        )
        in_core = (
            F.nanvl("cosine", F.lit(0.0)) > math.sqrt((1 + self.threshold) / 2) + 1e-12
        )
        flagged = _with_cosine(with_centroid, "centre").select(
            *members.columns, in_core.alias("in_core")
        )
        aggregations = {
            "rest_rows": F.count_if(~F.col("in_core")),
            "core_rows": F.count_if("in_core"),
            "core_copies": F.sum(F.when(F.col("in_core"), F.col("copies"))),
            "core_node": F.min(F.when(F.col("in_core"), F.col("node"))),
        }
        with_totals = with_key_totals(
            materialize(flagged, "sided"), ["group"], "node", aggregations
        )

        core_links = with_totals.where("in_core").select(
            "node", "core_node", F.col("core_copies") - F.col("copies")
        )
        tiles = assign_tiles(
            with_totals,
            *(
                F.ceil(F.col(name) / self.block_rows)
                for name in ("rest_rows", "core_rows")
            ),
        )
        tiles = tiles.select(*TILE_KEYS, "block", "node", "copies", "embedding")
        tile_links = map_groups(
            tiles,
            TILE_KEYS,
            ["node"],
            self._count_tiles,
            "node long, other long, partners long",
        )
        return tile_links.union(core_links)

    def _count_tiles(self, rows: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        nodes, copies, blocks, *tile_blocks = numpy_columns(
            rows, "node", "copies", "block", "low_block", "high_block"
        )
        points = normalize_rows(as_matrix(rows["embedding"]))
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for start, stop in pairwise(bounds):
            low, high = (
                np.flatnonzero(blocks[start:stop] == block_ids[start])
                for block_ids in tile_blocks
            )
            adjacency = points[start + low] @ points[start + high].T >= self.threshold
            if tile_blocks[0][start] == tile_blocks[1][start]:
                adjacency = np.triu(adjacency, 1)
            link_counts[start + low] += adjacency @ copies[start + high]
            link_counts[start + high] += copies[start + low] @ adjacency
            left, right = np.nonzero(adjacency)
            roots[start:stop] = start + label_components(
                stop - start, low[left], high[right]
            )
        return [
            column[link_counts > 0] for column in (nodes, nodes[roots], link_counts)
        ]


def _with_cosine(df: DataFrame, other_col: str) -> DataFrame:
    """Add the ``cosine`` similarity of ``embedding`` and ``other_col``. It is NaN if the latter is a zero vector."""

    def compute_cosine(left: pa.Array, right: pa.Array) -> Columns:
        with np.errstate(invalid="ignore"):
            return [
                (
                    normalize_rows(as_matrix(left)) * normalize_rows(as_matrix(right))
                ).sum(axis=1)
            ]

    return with_arrow_columns(
        df, compute_cosine, [F.col("embedding"), F.col(other_col)], "cosine double"
    )
