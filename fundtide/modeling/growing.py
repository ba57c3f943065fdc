"""Histogram-based gradient boosting, with one Spark job per tree level to aggregate over all training rows.

Rows are binned and cached once in columnar form, one byte per value; only the residuals change between trees.
Histograms are built only for the smaller of two siblings, and the other is derived by subtraction from the
parent. Rows are sampled by a hash of their ID and residuals are quantized so that every sum is exact, which
makes the trees independent of partitioning.

Transferring cached rows to a Python worker takes longer than aggregating them. When the shared folder is
mounted, large fits therefore write the binned rows to files that tasks memory-map, and cache only the paths.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.modeling import histogram_tasks
from fundtide.modeling.histogram_tasks import SamplingParams, Split
from fundtide.operators.tasks import map_batches
from fundtide.settings import CACHED_FIT_ROWS
from fundtide.sources import files
from fundtide.sources.scratch import application_folder, enable_checkpoints

# A fit runs one job per tree level, so partitions must be large enough to amortize the task overhead.
_MIN_PARTITION_ROWS = 100_000
_MAX_PARTITION_ROWS = 4_000_000
_HISTOGRAMS_PER_SUM = 32
_TREES_PER_CHECKPOINT = 30
_SAMPLING_HASH_RANGE = 1 << 32


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for squared-error gradient boosting (Friedman, 2001). Leaf values are not regularized."""

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        rates = self.learning_rate, self.row_share, self.feature_share
        if (
            self.trees < 1
            or self.depth < 0
            or self.bins < 2
            or not all(0 < rate <= 1 for rate in rates)
        ):
            raise ValueError(f"No trees can be grown with {self}")


@dataclass
class Node:
    """A tree node with its row count, mean residual and, for internal nodes, its split.

    Values up to and including ``threshold`` go to node ``left``, and the rest to node ``left + 1``. ``gain`` is
    the reduction in squared error from the split.
    """

    rows: int
    mean: float
    left: int = -1
    feature: int = -1
    threshold: float = 0.0
    gain: float = 0.0

    @classmethod
    def of(cls, total: complex) -> "Node":
        return cls(int(total.imag), float(total.real / max(total.imag, 1)))


class _GrowingTree:
    """Level-wise tree builder. Each call to ``grow`` takes the histograms of the ``wanted`` nodes and adds a level."""

    def __init__(
        self, edges: list[np.ndarray], params: BoostingParams, rng: np.random.Generator
    ) -> None:
        self.edges = edges
        self.params = params
        self.random = rng
        self.draw = _draw_sampling_params(rng, params.row_share)
        self.nodes: list[Node] = []
        self.splits: list[Split] = []
        self.wanted = [0]
        self._parents: dict[int, tuple[int, np.ndarray]] = {}
        self._levels_left = params.depth

    def grow(self, histograms: Sequence[np.ndarray]) -> None:
        level = dict(zip(self.wanted, histograms, strict=True))
        level |= {
            larger: histogram - level[smaller]
            for smaller, (larger, histogram) in self._parents.items()
        }
        self.nodes, self._parents = self.nodes or [Node.of(level[0][0].sum())], {}
        if self._levels_left:
            self._levels_left -= 1
            for node_id, histogram in level.items():
                self._split(node_id, histogram)
        self.wanted = list(self._parents) if self._levels_left else []

    def outputs(self, is_first: bool) -> np.ndarray:
        return np.array([node.mean for node in self.nodes]) * (
            1.0 if is_first else self.params.learning_rate
        )

    def _split(self, node_id: int, histogram: np.ndarray) -> None:
        edges, nodes = self.edges, self.nodes
        candidates = np.sort(
            self.random.permutation(len(edges))[
                : math.ceil(self.params.feature_share * len(edges))
            ]
        )
        best_idx, last_bin, gain = _find_best_split(histogram[candidates])
        if gain > 0:
            node = nodes[node_id]
            feature = int(candidates[best_idx])
            left = len(nodes)
            node.left, node.feature, node.threshold, node.gain = (
                left,
                feature,
                edges[feature][last_bin],
                gain,
            )
            nodes += (
                Node.of(child_bins.sum())
                for child_bins in np.split(histogram[feature], [last_bin + 1])
            )
            self.splits.append((node_id, feature, last_bin, left))
            smaller, larger = sorted(
                (left, left + 1), key=lambda child: nodes[child].rows
            )
            self._parents[smaller] = larger, histogram


def grow_trees(
    train_df: DataFrame,
    features: Sequence[str],
    row_id: Sequence[str],
    params: BoostingParams,
) -> list[list[Node]]:
    """Fit boosted trees to the ``target`` column of a materialized DataFrame with no nulls.

    The first tree has weight 1, and later trees are scaled by the learning rate.
    """
    return grow_models(train_df, features, row_id, [params])[0]


def grow_models(
    train_df: DataFrame,
    features: Sequence[str],
    row_id: Sequence[str],
    param_grid: Sequence[BoostingParams],
) -> list[list[list[Node]]]:
    """Fit one model per parameter set as in :func:`grow_trees`, sharing the cached rows and the Spark jobs."""
    if len({(params.trees, params.bins, params.seed) for params in param_grid}) != 1:
        raise ValueError(
            "Models that are grown together need the same trees, bins and seed"
        )
    params = param_grid[0]
    size, max_abs_target = train_df.agg(F.count("*"), F.max(F.abs("target"))).first()
    if size == 0:
        raise InputError("There is no row to train on")
    if not math.isfinite(max_abs_target):
        raise InputError("A label to train on is not finite")
    # This quantization step keeps residual sums below 2 ** 53 units, so a double represents them exactly.
    unit = math.ulp(4.0 * size * (max_abs_target or 1.0))
    sampling_hash = F.pmod(
        F.xxhash64(F.lit(params.seed), *row_id), F.lit(_SAMPLING_HASH_RANGE)
    )
    train_df = train_df.select(*features, "target", sampling_hash.alias("_lot"))
    edges = _compute_bin_edges(train_df, features, size, params.bins)

    enable_checkpoints(train_df.sparkSession)
    packed_df = map_batches(
        train_df,
        histogram_tasks.bin_rows,
        "bins binary, targets binary, lots binary",
        edges=edges,
    )
    repartitioned_df = packed_df.repartition(
        _partition_count(size, train_df.sparkSession.sparkContext.defaultParallelism)
    )
    blocks = repartitioned_df.rdd.mapPartitions(
        partial(
            histogram_tasks.open_blocks, edges=edges, unit=unit, models=len(param_grid)
        )
    )
    with _checkpoint_blocks(train_df.sparkSession, blocks, size) as checkpointed_blocks:
        return _boost(checkpointed_blocks, edges, param_grid, unit)


@contextmanager
def _checkpoint_blocks(spark: SparkSession, blocks: RDD, size: int) -> Iterator[RDD]:
    """Checkpoint the blocks to fix their order before caching, since rows and residuals are matched by position."""
    with files.temporary_folder(spark, application_folder(spark)) as folder:
        if size > CACHED_FIT_ROWS.of(spark) and (
            mount_path := files.mounted_path(spark, folder)
        ):
            # Without the cache, the checkpoint would write every file a second time.
            blocks = _cache_serialized(
                blocks.map(partial(histogram_tasks.store_rows, folder=mount_path))
            )
        try:
            blocks.checkpoint()
            blocks.count()
        finally:
            if blocks.is_cached:
                blocks.unpersist()
        yield blocks


def _boost(
    blocks: RDD,
    edges: list[np.ndarray],
    param_grid: Sequence[BoostingParams],
    unit: float,
) -> list[list[list[Node]]]:
    params = param_grid[0]
    widths = [len(thresholds) + 1 for thresholds in edges]
    rows, residuals = (_cache_serialized(blocks.map(itemgetter(i))) for i in range(2))
    rngs = [
        np.random.default_rng(params.seed % _SAMPLING_HASH_RANGE) for _ in param_grid
    ]
    models = [[] for _ in param_grid]
    cached_rdds = [rows, residuals]
    try:
        for tree_id in range(params.trees):
            if tree_id and tree_id % _TREES_PER_CHECKPOINT == 0:
                residuals.checkpoint()
            blocks = rows.zip(residuals)
            trees = [
                _GrowingTree(edges, *args)
                for args in zip(param_grid, rngs, strict=True)
            ]
            while any(tree.wanted for tree in trees):
                _grow_level(trees, blocks, widths, unit)
            for model, tree in zip(models, trees, strict=True):
                model.append(tree.nodes)
            if tree_id:
                cached_rdds.pop(1).unpersist()
            fitted = [
                (tree.splits, tree.outputs(is_first=tree_id == 0)) for tree in trees
            ]
            residuals = _cache_serialized(
                blocks.map(
                    partial(histogram_tasks.subtract_trees, trees=fitted, unit=unit)
                )
            )
            cached_rdds.append(residuals)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return models


def _cache_serialized(rdd: RDD) -> RDD:
    """Persist the RDD as the pickled bytes sent to tasks, unbatched so that ``zip`` needs no extra pass."""
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _grow_level(
    trees: list[_GrowingTree], blocks: RDD, widths: list[int], unit: float
) -> None:
    requests = [
        (model_idx, tree.draw, tree.splits, tree.wanted)
        for model_idx, tree in enumerate(trees)
        if tree.wanted
    ]
    task = partial(histogram_tasks.histograms, requests=requests, widths=widths)
    reduce_depth = math.ceil(
        math.log(blocks.getNumPartitions() + 1, _HISTOGRAMS_PER_SUM)
    )
    sums, counts = blocks.mapPartitions(task).treeReduce(
        histogram_tasks.add_totals, reduce_depth
    )
    padded = np.zeros((len(sums), len(widths), max(widths)), complex)
    for feature, totals in enumerate(
        np.hsplit(sums * unit + 1j * counts, np.cumsum(widths[:-1], dtype=int))
    ):
        padded[:, feature, : widths[feature]] = totals
    histograms = iter(padded)
    for model_idx, *_, nodes in requests:
        trees[model_idx].grow(list(islice(histograms, len(nodes))))


def _find_best_split(histogram: np.ndarray) -> tuple[int, int, float]:
    """Return the best split as (histogram row index, last bin of the left child, reduction in squared error)."""
    left = histogram.cumsum(axis=1)
    total = left[0, -1]
    right = total - left
    gains = (left.real * right.imag - right.real * left.imag) ** 2 / np.maximum(
        left.imag * right.imag * total.imag, 1
    )
    best_idx, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    return best_idx, last_bin, float(gains[best_idx, last_bin])


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], size: int, bins: int
) -> list[np.ndarray]:
    """Compute candidate thresholds per feature from the quantiles of about ``bins ** 2`` sampled rows, as in MLlib."""
    sample = (
        df.where(F.col("_lot") < _SAMPLING_HASH_RANGE * max(bins**2, 10_000) / size)
        .select(*features)
        .toArrow()
    )

    def compute_edges(values: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
        midpoints = distinct[:-1] / 2 + distinct[1:] / 2
        if len(midpoints) < bins:
            return midpoints
        quantile_indices = np.searchsorted(
            counts.cumsum(), counts.sum() * np.arange(1, bins) / bins
        )
        return np.unique(midpoints.take(quantile_indices, mode="clip"))

    return [compute_edges(column.to_numpy()) for column in sample.columns]


def _draw_sampling_params(rng: np.random.Generator, fraction: float) -> SamplingParams:
    multiplier, offset = rng.integers(_SAMPLING_HASH_RANGE, size=2)
    return (
        np.uint32(multiplier | 1),
        np.uint32(offset),
        np.uint32(math.ceil(fraction * _SAMPLING_HASH_RANGE) - 1),
    )


def _partition_count(rows: int, cores: int) -> int:
    """Choose a partition count that favors full waves of tasks, since each tree level waits for its last task."""
    return min(
        math.ceil(rows / _MIN_PARTITION_ROWS),
        cores * math.ceil(rows / cores / _MAX_PARTITION_ROWS),
    )
