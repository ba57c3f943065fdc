"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

import numpy as np
import pytest

from fundtide.llm.projections import SortedProjections
from tests.building import configured
from tests.comparing import collect_sorted_rows
from tests.llm import making


def generate_clustered_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Generate near-threshold pairs, duplicates, a chain, and tight, loose and barely connected clusters."""
    rng = np.random.default_rng(12)

    def sample_near_centres(
        centres: np.ndarray, count: int, noise: float
    ) -> np.ndarray:
        centres = centres / np.linalg.norm(centres, axis=-1, keepdims=True)
        return centres + rng.normal(size=(count, 32)) * noise / np.sqrt(32)

    base_vectors = rng.normal(size=(1500, 32))
    chain = np.zeros((25, 32))
    chain[:, 0], chain[:, 1] = np.cos(0.19 * np.arange(25)), np.sin(
        0.19 * np.arange(25)
    )
    clusters = [
        sample_near_centres(base_vectors[-1 - i], 300, noise)
        for i, noise in enumerate((0.01, 0.11, 0.2))
    ]
    parts = [
        base_vectors,
        sample_near_centres(base_vectors[:300], 300, 0.2),
        base_vectors[:20],
        base_vectors[:20] * 3,
        chain,
        *clusters,
    ]
    vectors = np.concatenate([*parts, np.repeat(clusters[1][:2], 100, axis=0)])
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    return rng.permutation(vectors), labels


@pytest.mark.parametrize("settings", [{}, {"window": 8, "block_rows": 50}])
def test_degrees_and_components_match_brute_force(spark, settings, as_if_huge):
    vectors, labels = generate_clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = making.find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = making.create_embeddings_df(
        spark,
        zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist(), strict=True),
    )
    actual = collect_sorted_rows(
        SortedProjections(**settings).components(embeddings_df)
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_windows_span_range_partition_boundaries(spark, tiny_batches):
    # In a single pass each vector sorts next to its 2x copy, and such small range partitions split many of these pairs.
    base_vectors = np.random.default_rng(15).normal(size=(40, 16))
    embeddings_df = making.create_embeddings_df(
        spark,
        ((i, (base_vectors[i % 40] * (1 + i // 40)).tolist(), 0) for i in range(80)),
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = collect_sorted_rows(
            SortedProjections(window=16, passes=1).components(
                embeddings_df.where("vec_id < 75")
            )
        )
    assert actual == [(i, int(i % 40 < 35), i % 40, i < 40) for i in range(75)]


def test_components_handles_edge_case_rows(spark, tiny_batches):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ] * 2
    rows = [
        (5, [1e200, 0.0], 1),
        (4, [1e-200, 1e-202], 1),
        (4, [1e-200, 1e-202], 1),
        (6, [-1.0, 0.0], 1),
    ]
    rows += [
        (7, [1.0, 0.0], 2),
        (8, [1.0, 0.0, 0.0], 1),
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
    ]
    rows += [
        (None, [1.0, 0.0], 1),
        *(
            (vec_id, vector, 1)
            for vec_id, vector in enumerate(invalid_vectors, start=9)
        ),
    ]
    assert collect_sorted_rows(
        SortedProjections().components(making.create_embeddings_df(spark, rows))
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in (None, 1, 2)),
        *[(4, 2, 4, True), (4, 2, 4, True), (5, 2, 4, False)],
        *((vec_id, 0, vec_id, True) for vec_id in range(6, 21)),
    ]


def test_empty_input_returns_no_components(spark):
    assert (
        SortedProjections().components(making.create_embeddings_df(spark, [])).collect()
        == []
    )


def test_pass_count_grows_sublinearly_with_row_count():
    small_table_passes, large_table_passes = (
        SortedProjections().passes_for(num_rows) for num_rows in (10**4, 10**10)
    )
    assert (
        small_table_passes < large_table_passes < 5 * small_table_passes
        and SortedProjections(passes=3).passes_for(10**10) == 3
    )
