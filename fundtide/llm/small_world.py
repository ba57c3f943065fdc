"""Per-shard hierarchical navigable small-world (HNSW) graph for inner product search (Malkov and Yashunin, 2018).

Searches and insertions are batched so that the inner loops are vectorised in NumPy.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from fundtide.llm.arrays import segment_positions, run_bounds

# Padding value for unused slots in node lists.
NO_NODE = -1

# Each beam entry is packed into one integer: the negated score in the high 32 bits, then the node id, then a low bit
# that is set once expanded. A plain sort puts the best entry first, several times faster than sorting three arrays.
_EXPANDED, _VACANT = 1, np.iinfo(np.int64).max

_EXPANSIONS_PER_STEP = 4
# Number of vector components per search batch, which bounds its working memory.
_BATCH_COMPONENTS = 1 << 14
# Limits an insert batch to a fraction of the current graph size, since nodes in one batch cannot find each other.
_GROWTH_DIVISOR = 8


@dataclass(frozen=True)
class SmallWorldGraph:
    """HNSW graph where ``layers[level][node]`` lists a node's neighbours. A layer of n rows holds the first n nodes."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, width: int) -> Self:
        """Build a graph, finding neighbours with a beam of size ``width``. The vectors must be in random order."""
        graph = cls.from_flat(vectors, degree)
        num_inserted = 1
        for level in reversed(range(len(graph.layers))):
            while num_inserted < len(graph.layers[level]):
                batch_size = min(
                    graph.batch_size, max(1, num_inserted // _GROWTH_DIVISOR)
                )
                nodes = np.arange(
                    num_inserted,
                    min(num_inserted + batch_size, len(graph.layers[level])),
                )
                graph._insert(nodes, level, degree, width)
                num_inserted += len(nodes)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ) -> Self:
        """Restore a graph from its :meth:`flat` form, or create one with no edges if ``neighbours`` is None.

        Each layer has 1/``degree`` as many nodes as the one below. Bottom-layer nodes have twice the neighbour slots.
        """
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((shapes[-1][0] // degree, degree))
        end_offsets = np.cumsum(
            [num_nodes * max_degree for num_nodes, max_degree in shapes]
        )
        flat = (
            np.full(end_offsets[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        layers = [
            part.reshape(shape)
            for part, shape in zip(
                np.split(flat, end_offsets[:-1]), shapes, strict=True
            )
        ]
        return cls((vectors / np.abs(vectors).max()).astype(np.float32), layers)

    @property
    def batch_size(self) -> int:
        return int(np.clip(_BATCH_COMPONENTS // self.points.shape[1], 16, 256))

    def flat(self) -> np.ndarray:
        """Flatten all adjacency lists into one array, bottom layer first."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Search the layers top-down and return the best ``width`` nodes found for each query in the batch."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        candidates = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            candidates = self._beam(
                self.layers[level],
                queries,
                candidates,
                _EXPANSIONS_PER_STEP if level else width,
            )
        return candidates

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, width: int
    ) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            layer = self.layers[level]
            candidates = self._beam(
                layer,
                self.points[nodes],
                candidates,
                width if level <= top_level else 1,
            )
            if level <= top_level:
                neighbours = self._diverse(nodes, candidates, degree)
                layer[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, nodes, neighbours)

    def _beam(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run a best-first beam search on one layer until each query's top ``width`` nodes are all expanded."""
        result = np.full((len(queries), width), _VACANT)
        result[:, : entry_points.shape[1]] = self._ranked(
            queries, entry_points[:, :width]
        )
        # Each query has one flag per node, preceded by a sentinel flag for NO_NODE.
        unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
        active = np.arange(len(queries))
        offsets = (active * (len(layer) + 1) + 1)[:, None]
        unvisited[offsets + NO_NODE] = unvisited[offsets + _beam_node_ids(result)] = (
            False
        )

        beam, pending = result, result != _VACANT
        while len(active):
            rows, discovered = np.arange(len(active)), []
            for _ in range(min(width, _EXPANSIONS_PER_STEP)):
                # A query with no pending nodes re-expands its best node, which is a no-op.
                best_idx = rows, pending.argmax(axis=1)
                pending[best_idx] = False
                beam[best_idx] |= _EXPANDED
                neighbours = layer.take(_beam_node_ids(beam[best_idx]), axis=0)
                flag_idx = offsets[active] + neighbours
                discovered.append(
                    (neighbours - NO_NODE) * unvisited.take(flag_idx) + NO_NODE
                )
                unvisited[flag_idx] = False
            new_nodes = np.sort(np.hstack(discovered), axis=1)
            new_nodes = new_nodes[
                :, np.count_nonzero(new_nodes.max(axis=0) == NO_NODE) :
            ]

            beam = np.sort(
                np.hstack([beam, self._ranked(queries[active], new_nodes)]), axis=1
            )[:, :width]
            pending = beam.astype(np.int8) & _EXPANDED == 0
            if not (has_pending := pending.any(axis=1)).all():
                result[active[~has_pending]] = beam[~has_pending]
                active = active[has_pending]
                beam = beam[has_pending]
                pending = pending[has_pending]
        return _beam_node_ids(result)

    def _ranked(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Score each query's nodes and pack them into unexpanded beam entries."""
        bits = (self.points.take(nodes, axis=0) @ -queries[:, :, None])[:, :, 0].view(
            np.int32
        )
        # Flip all but the sign bit of negative floats so that they sort correctly as integers.
        bits ^= bits >> 31 & np.iinfo(np.int32).max
        entries = bits.astype(np.int64) << 32 | nodes << 1
        entries[nodes == NO_NODE] = _VACANT
        return entries

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` neighbours per node, preferring those closer to it than to any already selected.

        This heuristic adds edges that lead out of dense clusters. Remaining slots go to the nearest pruned candidates.
        """
        scores = self._scores(self.points[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(array, order, axis=1) for array in (candidates, scores)
        )
        points = self.points.take(candidates, axis=0)
        dominates = points @ points.swapaxes(1, 2).copy() > scores[:, None, :]
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :limit], axis=1
        )

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from the neighbours to the new nodes, and prune adjacency lists that overflow."""
        sources = np.repeat(nodes, (neighbours != NO_NODE).sum(axis=1))
        targets = neighbours[neighbours != NO_NODE]
        order = np.argsort(targets, kind="stable")
        bounds = run_bounds(targets[order])
        target_ids = targets[order[bounds[:-1]]]
        num_added = np.diff(bounds)
        max_degree = layer.shape[1]
        degrees = (layer[target_ids] != NO_NODE).sum(axis=1)
        adjacency = np.pad(
            layer[target_ids], ((0, 0), (0, num_added.max())), constant_values=NO_NODE
        )
        adjacency[
            np.repeat(np.arange(len(target_ids)), num_added),
            np.repeat(degrees, num_added) + segment_positions(num_added),
        ] = sources[order]
        layer[target_ids] = adjacency[:, :max_degree]

        new_degrees = degrees + num_added
        overflowing = np.argsort(new_degrees, kind="stable")[
            np.count_nonzero(new_degrees <= max_degree) :
        ]
        for start in range(0, len(overflowing), self.batch_size):
            rows = overflowing[start : start + self.batch_size]
            layer[target_ids[rows]] = self._diverse(
                target_ids[rows], adjacency[rows, : new_degrees[rows[-1]]], max_degree
            )


def _beam_node_ids(entries: np.ndarray) -> np.ndarray:
    """Unpack the node id from each beam entry, returning NO_NODE for empty slots."""
    return entries.astype(np.int32) >> 1
