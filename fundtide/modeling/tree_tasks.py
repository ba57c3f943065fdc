"""Vectorized tree traversal for outputs that MLlib scoring does not expose or would need many passes to compute.

The public functions run as ``mapInArrow`` tasks. They are pickled by value and import nothing
else from this package, so executors do not need it installed.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_WORD_BITS = 64

# Multiplying by this De Bruijn constant gives zero and each power of two a unique value in the top seven bits.
_DE_BRUIJN = np.uint64(0x03F79D71B4CB0A89)
_SLOT_BITS = 7

# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_WORDS_PER_STEP = 16_384


@dataclass(frozen=True)
class Tree:
    """A tree stored as node-indexed arrays, root first. Leaves point to themselves; values include the tree weight."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def leaf(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row of the feature matrix."""
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        children = np.column_stack([self.right, self.left])
        nodes = np.zeros_like(row_offsets)
        for _ in range(self.depth):
            values = matrix.take(
                row_offsets + self.feature.take(nodes, mode="wrap"), mode="wrap"
            )
            nodes = children.take(
                2 * nodes + (values <= self.threshold.take(nodes, mode="wrap")),
                mode="wrap",
            )
        return nodes

    def credits(self, num_features: int) -> np.ndarray:
        """Return contributions by node and feature: the summed value changes at its splits from root to node."""
        contributions = np.zeros((len(self.value), num_features))
        parents = np.zeros(1, np.intp)
        for _ in range(self.depth):
            parents = parents[self.left[parents] != parents]
            parents, children = np.tile(parents, 2), np.concatenate(
                [self.left[parents], self.right[parents]]
            )
            contributions[children] = contributions[parents]
            contributions[children, self.feature[parents]] += (
                self.value[children] - self.value[parents]
            )
            parents = children
        return contributions

    def leaves(
        self, num_features: int
    ) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Yield each leaf's value with its per-feature lower (exclusive) and upper (inclusive) bounds."""
        stack = [(0, np.full(num_features, -np.inf), np.full(num_features, np.inf))]
        while stack:
            node, lower, upper = stack.pop()
            if self.left[node] == node:
                yield self.value[node], lower, upper
            else:
                split = np.where(
                    np.arange(num_features) == self.feature[node],
                    self.threshold[node],
                    np.nan,
                )
                stack.append((self.left[node], lower, np.fmin(upper, split)))
                stack.append((self.right[node], np.fmax(lower, split), upper))


@dataclass(frozen=True)
class LeafSets:
    """Bitmasks of the leaves reachable for each feature value (Lucchese et al., 2015). Trees never share a word.

    ``allowed`` is indexed by feature, bin between its ``cuts``, and word. ``values`` is indexed by word and slot.
    """

    cuts: list[np.ndarray]
    allowed: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(cls, trees: list[Tree], num_features: int) -> "LeafSets":
        leaves = []
        padding_leaf = (
            0.0,
            np.full(num_features, np.inf),
            np.full(num_features, -np.inf),
        )
        for tree in trees:
            leaves += tree.leaves(num_features)
            leaves += [padding_leaf] * (-len(leaves) % _WORD_BITS)
        outputs, lower_bounds, upper_bounds = map(np.array, zip(*leaves, strict=True))
        cuts, masks = [], []
        for lower, upper in zip(
            lower_bounds.T.copy(), upper_bounds.T.copy(), strict=True
        ):
            edges = np.unique(np.r_[-np.inf, upper, np.inf])[1:, None]
            cuts.append(edges[:-1, 0])
            masks.append(
                np.packbits(
                    (lower < edges) & (edges <= upper), axis=1, bitorder="little"
                ).view("<u8")
            )
        values = np.zeros((len(leaves) // _WORD_BITS, 1 << _SLOT_BITS))
        values[
            :, _de_bruijn_slots(np.uint64(1) << np.arange(_WORD_BITS, dtype=np.uint64))
        ] = outputs.reshape(-1, _WORD_BITS)
        return cls(cuts, masks, values)

    def output(self, leaf_masks: np.ndarray) -> np.ndarray:
        """Sum the leaf values for each row, given bitmasks with exactly one bit set per tree."""
        indices = _de_bruijn_slots(leaf_masks) + (
            np.arange(len(self.values)) << _SLOT_BITS
        )
        return self.values.take(indices, mode="wrap").sum(axis=1)


def add_changed_outputs(
    batches: Batches, schema: pa.Schema, leaves: LeafSets, changed: list[int]
) -> Batches:
    """Append the baseline output, then the output with each ``changed`` feature in turn set to its extra input."""
    num_features = len(leaves.cuts)
    chunk_size = max(1, _WORDS_PER_STEP // len(leaves.values))

    def score_chunk(bins: np.ndarray) -> np.ndarray:
        masks = [
            table.take(bin_ids, axis=0)
            for table, bin_ids in zip(leaves.allowed, bins[:num_features], strict=True)
        ]
        match_all = match_all_but_one = ~np.zeros_like(masks[0])
        for mask in masks:
            match_all, match_all_but_one = match_all & mask, match_all | (
                match_all_but_one & mask
            )
        outputs = [leaves.output(match_all)]
        prev_feature = None
        for feature, bin_ids in zip(changed, bins[num_features:], strict=True):
            if feature != prev_feature:
                match_others = match_all | (match_all_but_one & ~masks[feature])
                prev_feature = feature
            outputs.append(
                leaves.output(
                    match_others & leaves.allowed[feature].take(bin_ids, axis=0)
                )
            )
        return np.column_stack(outputs)

    for batch in batches:
        inputs = zip(
            [*range(num_features), *changed], _input_matrix(batch).T, strict=True
        )
        bins = np.array(
            [
                np.searchsorted(leaves.cuts[feature], values)
                for feature, values in inputs
            ]
        )
        chunks = [
            score_chunk(bins[:, start : start + chunk_size])
            for start in range(0, batch.num_rows, chunk_size)
        ]
        yield _append_list_column(batch, np.vstack(chunks), schema)


def add_staged_outputs(
    batches: Batches, schema: pa.Schema, trees: list[Tree], stages: list[int]
) -> Batches:
    """Append the output of the first n trees, for every n in ``stages``."""
    for batch in batches:
        matrix = _input_matrix(batch)
        output, staged_outputs = np.zeros(len(matrix)), []
        for num_trees, tree in enumerate(trees, start=1):
            output = output + tree.value[tree.leaf(matrix)]
            if num_trees in stages:
                staged_outputs.append(output)
        yield _append_list_column(batch, np.column_stack(staged_outputs), schema)


def add_contributions(
    batches: Batches, schema: pa.Schema, trees: list[Tree]
) -> Batches:
    """Append each feature's contribution: the sum of the changes in node value at splits on that feature."""
    tree_contributions = []
    for batch in batches:
        matrix = _input_matrix(batch)
        tree_contributions = tree_contributions or [
            tree.credits(matrix.shape[1]) for tree in trees
        ]
        contributions = np.zeros_like(matrix)
        for tree, node_contributions in zip(trees, tree_contributions, strict=True):
            contributions += node_contributions.take(tree.leaf(matrix), axis=0)
        yield _append_list_column(batch, contributions, schema)


def _de_bruijn_slots(words: np.ndarray) -> np.ndarray:
    return ((words * _DE_BRUIJN) >> np.uint64(_WORD_BITS - _SLOT_BITS)).view(np.int64)


def _input_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _append_list_column(
    batch: pa.RecordBatch, matrix: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.record_batch(
        [*batch.columns, pa.ListArray.from_arrays(offsets, matrix.ravel())],
        schema=schema,
    )
