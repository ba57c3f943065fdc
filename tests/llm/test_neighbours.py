"""Tests for approximate nearest-neighbour search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundtide.llm.neighbours import NeighbourIndex, TilingConfig
from fundtide.llm.small_world import NO_NODE, SmallWorldGraph
from tests.comparing import collect_sorted_rows
from tests.llm import making


def generate_vectors(kind: str, count: int = 4000) -> np.ndarray:
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(count, 48))
    if kind == "of very different lengths":
        vectors *= rng.lognormal(size=(count, 1))
    if kind == "in tight clusters":
        vectors = vectors[rng.integers(25, size=count)] + vectors / 20
    if kind == "a third of them equal":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize(
    "kind",
    [
        "spread",
        "of very different lengths",
        "in tight clusters",
        "a third of them equal",
    ],
)
def test_recall_is_high_and_scores_are_exact(spark, kind):
    vectors = generate_vectors(kind)
    embeddings_df = making.create_embeddings_df(
        spark, [(i, row, 0) for i, row in enumerate(vectors.tolist())], "float"
    )
    index = NeighbourIndex.build(embeddings_df, shard_rows=2000)
    actual = np.array(
        collect_sorted_rows(index.search(embeddings_df.where("vec_id % 20 = 0")))
    ).reshape(-1, 20, 4)
    assert index.graphs.agg(F.count("*"), F.sum(F.size("vec_ids"))).first() == (
        2,
        len(vectors),
    )

    hits = 0
    for query_id, rows in zip(range(0, len(vectors), 20), actual, strict=True):
        query_ids, ranks, vec_ids, scores = rows.T
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert (query_ids == query_id).all() and ranks.tolist() == list(range(1, 21))
        assert scores.tolist() == exact_scores[vec_ids.astype(int)].tolist()
        assert np.lexsort((vec_ids, -scores)).tolist() == list(range(20))
        hits += np.isin(vec_ids, np.argsort(-exact_scores, kind="stable")[:20]).sum()
    assert hits >= 0.95 * 20 * len(actual)


def test_tiling_respects_size_limits_and_preserves_results(spark, tiny_batches):
    vectors = generate_vectors("a third of them equal", 300)
    embeddings_df = making.create_embeddings_df(
        spark, [(i, row, 0) for i, row in enumerate(vectors.tolist())], "float"
    )
    index = NeighbourIndex.build(embeddings_df, shard_rows=30)
    queries_df = embeddings_df.where("vec_id % 10 = 0")
    expected = []
    for query_id in range(0, len(vectors), 10):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]

    for tiling, shape in {
        TilingConfig(min_tasks=1): (1, 1),
        TilingConfig(4000, 15, min_tasks=1): (3, 2),
    }.items():
        assert tiling.shape(index.graphs, queries_df) == shape
        assert (
            collect_sorted_rows(index.search(queries_df, k=5, tiling=tiling))
            == expected
        )


def test_search_deduplicates_neighbours_by_vec_id(spark):
    rows = [
        (1, [1.0], 0),
        *((2, [float(magnitude)], 0) for magnitude in range(5, 10)),
        (3, [2.0], 0),
    ]
    embeddings_df = making.create_embeddings_df(spark, rows)
    assert collect_sorted_rows(
        NeighbourIndex.build(embeddings_df).search(
            embeddings_df.where("vec_id = 1"), k=2
        )
    ) == [(1, 1, 2, 9), (1, 2, 3, 2)]


def test_graph_has_bounded_degree_and_round_trips_through_flat_format():
    vectors = generate_vectors("spread", 1000)
    graph = SmallWorldGraph.build(vectors, degree=8, width=32)
    assert [layer.shape for layer in graph.layers] == [
        (1000, 16),
        (125, 8),
        (15, 8),
        (1, 8),
    ]
    for layer in graph.layers[:-1]:
        adjacency = [
            [node for node in row if node != NO_NODE] for row in layer.tolist()
        ]
        assert all(
            0 < len(row) == len(set(row) - {i}) and max(row) < len(layer)
            for i, row in enumerate(adjacency)
        )
    restored = SmallWorldGraph.from_flat(vectors, 8, graph.flat())
    assert (restored.search(vectors[:50], 10) == graph.search(vectors[:50], 10)).all()


def test_search_handles_edge_case_rows(spark, tmp_path, tiny_batches):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (4, [-1e-200, 0.0]),
        (5, [9.0]),
    ]
    rows += [(None, [7.0, 7.0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = making.create_embeddings_df(spark, [(*row, None) for row in rows])
    NeighbourIndex.build(embeddings_df, f"{tmp_path}/index", shard_rows=5)
    index = NeighbourIndex.load(spark, f"{tmp_path}/index")

    actual = collect_sorted_rows(index.search(embeddings_df))
    assert actual[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e-200)]
    assert [row[0] for row in actual] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    including_self_df = index.search(
        embeddings_df.where("vec_id IN (2, 5)"), k=1, exclude_self=False
    )
    assert collect_sorted_rows(including_self_df) == [(2, 1, 2, 29), (5, 1, 5, 81)]
    assert (
        index.search(embeddings_df.limit(0)).collect()
        == NeighbourIndex.build(embeddings_df.limit(0)).search(embeddings_df).collect()
        == []
    )
