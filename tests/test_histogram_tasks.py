"""Compare the model training tasks with a NumPy reference implementation on synthetic data."""

import tracemalloc

import numpy as np
import pytest

from fundtide.modeling.histogram_tasks import histograms, subtract_trees

NUM_ROWS = 150_000


def build_full_tree(depth: int, num_features: int) -> list[tuple[int, int, int, int]]:
    return [
        (node, (node + 1).bit_length() % num_features, 100 + node % 50, 2 * node + 1)
        for node in range(2**depth - 1)
    ]


def assign_leaves(bins: np.ndarray, splits: list) -> np.ndarray:
    leaves = np.zeros(bins.shape[1], int)
    for node, feature, threshold_bin, left_child in splits:
        mask = leaves == node
        leaves[mask] = left_child + (bins[feature, mask] > threshold_bin)
    return leaves


def test_subtract_trees_avoids_per_leaf_arrays_for_deep_tree():
    bins = np.random.default_rng(1).integers(0, 256, (9, NUM_ROWS), np.uint8)
    block = (bins, np.zeros(NUM_ROWS, np.uint32)), np.zeros((1, NUM_ROWS), np.int32)
    splits = build_full_tree(9, 9)
    tracemalloc.start()
    try:
        (residuals,) = subtract_trees(
            block, [(splits, np.arange(2.0**10 - 1))], unit=1.0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(-residuals, assign_leaves(bins, splits))
    assert peak_bytes < 64 * NUM_ROWS


@pytest.mark.parametrize("depth", [0, 1, 4])
@pytest.mark.parametrize(
    "largest", [1, 2**27, 2**31 - 1, -(2**31) + 1, -(2**32), 2**43]
)
def test_histograms_are_exact_for_skewed_bins_and_large_residuals(depth, largest):
    rng = np.random.default_rng(2)
    bins = np.vstack(
        [rng.integers(0, 256, (4, NUM_ROWS), np.uint8), np.zeros(NUM_ROWS, np.uint8)]
    )
    sampling_keys = rng.integers(0, 10, NUM_ROWS, np.uint32)
    residuals = largest - rng.integers(0, 2, NUM_ROWS)
    splits = build_full_tree(depth, 4)
    nodes = list(range(2**depth - 1, 2 ** (depth + 1) - 1, 2))
    request = 0, tuple(np.array([1, 0, 8], np.uint32)), splits, nodes
    ((sums, counts),) = histograms(
        [((bins, sampling_keys), residuals[None])] * 6,
        [request],
        [256, 256, 256, 256, 1],
    )

    leaves = assign_leaves(bins, splits)
    for node, actual in zip(nodes, np.stack([sums, counts], axis=1), strict=True):
        expected = np.zeros_like(actual)
        mask = (leaves == node) & (sampling_keys <= 8)
        for bin_indices in bins[:, mask] + 256 * np.arange(5)[:, None]:
            np.add.at(expected[0], bin_indices, 6 * residuals[mask])
            np.add.at(expected[1], bin_indices, 6)
        assert np.array_equal(actual, expected)
