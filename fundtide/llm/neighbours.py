"""Approximate nearest neighbour search by inner product, merging results from one small-world graph per shard.

Vectors are hash-partitioned by ID, so labels and duplicate vectors cannot skew the shards. Every query is
run against every shard, with the work split into tiles: each task searches a bounded bundle of graphs for a
bounded block of queries and merges the results before the shuffle. Nothing is broadcast.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtide.llm.arrays import RaggedArray, segment_positions, run_bounds
from fundtide.llm.small_world import NO_NODE, SmallWorldGraph
from fundtide.llm.tasks import Columns, map_shards, probe_shards
from fundtide.llm.vectors import as_matrix, is_valid_vector
from fundtide.sources.scratch import scratch_path

_SHARD_KEYS = ("shard", "dimensions")
_GRAPH_SCHEMA = (
    "shard int, dimensions int, degree int, neighbours array<int>, vectors binary, component string, "
    "vec_ids array<long>, copies array<int>"
)
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class TilingConfig:
    """Controls how a search is partitioned into tasks.

    Each task loads graphs totalling about ``bundle_components`` vector components, or a single graph if that
    is larger, and processes about ``block_queries`` queries. Bundles are made smaller if there would be fewer
    than ``min_tasks`` tasks, which defaults to Spark's default parallelism.
    """

    bundle_components: int = 1 << 23
    block_queries: int = 1 << 15
    min_tasks: int | None = None

    def shape(self, graphs: DataFrame, queries: DataFrame) -> tuple[int, int]:
        """Return the number of graph bundles and the number of query blocks."""
        aggregates = F.max("shard") + 1, F.sum(
            F.size("copies").cast("long") * F.col("dimensions")
        )
        n_shards, n_components = (size or 1 for size in graphs.agg(*aggregates).first())
        n_blocks = max(1, math.ceil(queries.count() / self.block_queries))
        min_tasks = (
            self.min_tasks or graphs.sparkSession.sparkContext.defaultParallelism
        )
        return (
            min(
                n_shards,
                math.ceil(
                    max(n_components / self.bundle_components, min_tasks / n_blocks)
                ),
            ),
            n_blocks,
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """A vector index with one graph per row, stored as a flat ``neighbours`` array and the nodes' ``vectors``.

    Identical vectors share a node, because duplicates would otherwise fill each other's neighbour lists.
    ``copies`` holds the number of ``vec_ids`` that belong to each node.

    Indexed vectors and queries both have the schema (vec_id, embedding); other columns are ignored. A row is
    skipped if its ID is null, or if its vector is null, zero, or has a null or non-finite component. Only
    vectors of the same dimension are compared. Rows that share an ID are deduplicated, keeping the best score.
    """

    graphs: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        shard_rows: int = 8192,
        degree: int = 16,
        width: int = 64,
    ) -> Self:
        """Build the index and write it to a new ``path``, or to application-scoped scratch storage by default.

        Each inserted node connects to ``degree`` of its ``width`` nearest candidates. Larger shards take
        longer to build but make searches cheaper.
        """
        if degree < 2 or width < degree:
            raise ValueError(
                "The degree must be at least 2, and the width at least the degree"
            )
        valid_vectors = _filter_valid_vectors(vectors)
        n_shards = max(1, math.ceil(vectors.count() / shard_rows))
        sharded = valid_vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
        )
        graphs = map_shards(
            sharded,
            n_shards,
            _SHARD_KEYS,
            ["vec_id"],
            partial(_build_shard_graph, degree=degree, width=width),
            _GRAPH_SCHEMA,
        )
        path = path or scratch_path(vectors.sparkSession, "graphs")
        graphs.write.parquet(path)
        return cls.load(vectors.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(_GRAPH_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        width: int = 160,
        exclude_self: bool = True,
        tiling: TilingConfig = TilingConfig(),
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``width`` is the beam width for each graph; larger values improve recall. Scores are exact inner
        products in double precision, and ties are broken by ascending ID.
        """
        n_bundles, n_blocks = tiling.shape(self.graphs, queries)
        n_tiles = n_bundles * n_blocks
        # The tile ID is block * n_bundles + bundle.
        bundle = F.col("shard") % n_bundles
        block_start = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) * n_bundles
        graphs = self.graphs.withColumn(
            "tile", F.explode(F.sequence(bundle, F.lit(n_tiles - 1), F.lit(n_bundles)))
        )
        probes = _filter_valid_vectors(queries).withColumn(
            "tile", F.explode(F.sequence(block_start, block_start + n_bundles - 1))
        )

        make_searcher = partial(
            _make_searcher, k=k, width=max(width, k + 1), exclude_self=exclude_self
        )
        candidates = probe_shards(
            graphs,
            probes,
            n_tiles,
            ["tile", "dimensions"],
            make_searcher,
            _SEARCH_RESULT_SCHEMA,
            partial(_merged, k=k),
        )
        pairs = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )
    return df.where(F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")))


def _build_shard_graph(
    shard: pa.RecordBatch, degree: int, width: int
) -> Iterator[Columns]:
    vectors, inverse_indices = np.unique(
        as_matrix(shard["embedding"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    nodes, vec_ids = np.unique(
        np.stack([np.argsort(order)[inverse_indices], shard["vec_id"].to_numpy()]),
        axis=1,
    )
    graph = SmallWorldGraph.build(vectors[order], degree, width)
    dtype = "<f4" if shard["embedding"].type.value_type == pa.float32() else "<f8"
    vector_bytes = vectors[order].astype(dtype).tobytes()
    graph_fields = (
        graph.flat(),
        vector_bytes,
        dtype,
        vec_ids,
        np.bincount(nodes).astype(np.int32),
    )
    yield shard["shard"][:1], shard["dimensions"][:1], [degree], *(
        [value] for value in graph_fields
    )


def _make_searcher(
    row: pa.StructScalar, k: int, width: int, exclude_self: bool
) -> Callable[..., Columns]:
    neighbours, vec_ids, id_counts = (
        row[name].values.to_numpy() for name in ("neighbours", "vec_ids", "copies")
    )
    vectors = (
        np.frombuffer(row["vectors"].as_py(), row["component"].as_py())
        .reshape(len(id_counts), -1)
        .astype(float)
    )
    graph = SmallWorldGraph.from_flat(vectors, row["degree"].as_py(), neighbours)
    # Duplicates tie, so only a node's first k IDs can reach the top k. Keep one extra in case of a self-match.
    ids_by_node = RaggedArray.of_sizes(vec_ids, id_counts).where(
        segment_positions(id_counts) <= k
    )

    def find_nearest(query_ids: np.ndarray, queries: np.ndarray) -> Columns:
        beams = graph.search(queries, width)
        is_valid = beams != NO_NODE
        scores = (vectors[beams] * queries[:, None, :]).sum(axis=2)[is_valid]
        candidates = ids_by_node.take(beams[is_valid])
        pair_query_ids, scores = (
            np.repeat(values, candidates.sizes)
            for values in (query_ids[np.nonzero(is_valid)[0]], scores)
        )
        keep_mask = (candidates.values != pair_query_ids) | (not exclude_self)
        return _merged(
            [
                (
                    pair_query_ids[keep_mask],
                    candidates.values[keep_mask],
                    scores[keep_mask],
                )
            ],
            k,
        )

    def search_batch(query_ids: pa.Array, embeddings: pa.Array) -> Columns:
        split_points = range(graph.batch_size, len(query_ids), graph.batch_size)
        parts = map(
            find_nearest,
            np.split(query_ids.to_numpy(), split_points),
            np.split(as_matrix(embeddings), split_points),
        )
        return [np.concatenate(column) for column in zip(*parts, strict=True)]

    return search_batch


def _merged(parts: Sequence[Columns], k: int) -> Columns:
    """Merge partial (query ID, vector ID, score) results into the top ``k`` distinct vectors per query."""
    candidates = pa.table(
        [np.concatenate(column) for column in zip(*parts, strict=True)],
        ["query", "vector", "score"],
    )
    pairs = candidates.group_by(["query", "vector"], use_threads=False).aggregate(
        [("score", "max")]
    )
    query_ids, vec_ids, scores = (column.to_numpy() for column in pairs.columns)
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[segment_positions(np.diff(run_bounds(query_ids[order]))) < k]
    return query_ids[order], vec_ids[order], scores[order]
