"""Find connected components within each group from a pairwise predicate, without enumerating all pairs.

Only enough edges to span each component are kept, and members already known to be connected are not
compared. A group of duplicates therefore costs one comparison per member, regardless of its size.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.llm.arrays import run_bounds
from fundtide.llm.groups import TILE_KEYS, assign_tiles
from fundtide.llm.tasks import Columns, map_groups, numpy_columns
from fundtide.operators.joins import lookup_join
from fundtide.sources.scratch import materialize

# Takes two arrays of row indices and returns a mask of the matching pairs. Each call has one left row per group.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate for a batch from each row's payload and its group index within the batch.
TestMaker = Callable[[pa.Array, np.ndarray], PairPredicate]

# A group's anchors total about 1 / _ANCHOR_SHARE of a block's weight.
_ANCHOR_SHARE = 8
# A group is diffuse if the weight outside its core exceeds this many blocks.
_DIFFUSE_BLOCKS = 8


def build_spanning_edges(
    members: DataFrame,
    make_test: TestMaker,
    block_weight: int,
    diffuse_fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (node, root) edges with the same connected components as the matching pairs within each group.

    ``members`` has ``group``, ``node``, ``payload``, ``weight`` and the group's ``total`` weight. A group
    exceeding ``block_weight`` is hash-partitioned into blocks, with a few anchor members replicated to each.
    The heaviest resulting component is the group's core. Only members outside the core are then compared
    across blocks, so connectivity is preserved and no task holds more than two blocks of a group at once.

    For a diffuse group, this would degrade to an all-pairs comparison. If ``diffuse_fallback`` is given, it
    receives the members of such groups instead, and its edges are added to the result.
    """
    num_blocks = F.ceil(F.col("total") / block_weight)
    node_hash = F.xxhash64("group", "node")
    primary_block = F.pmod(node_hash, num_blocks)
    is_anchor = (num_blocks > 1) & (
        F.pmod(F.xxhash64(node_hash), num_blocks * _ANCHOR_SHARE) == 0
    )
    target_blocks = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(primary_block)
    )
    blocked = members.withColumn("block", F.explode(target_blocks)).withColumns(
        {
            "is_anchor": is_anchor,
            "unsettled": (num_blocks > 1) & (F.col("block") == primary_block),
        }
    )
    ddl = f"group long, node long, root long, weight long, payload {dict(members.dtypes)['payload']}"
    search = partial(_search_blocks, make_test=make_test)
    labeled = materialize(
        map_groups(
            blocked, ["group", "block"], [F.desc("is_anchor"), "node"], search, ddl
        ),
        "blocks",
    )

    unresolved = labeled.where(F.col("payload").isNotNull())
    components = unresolved.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    cores = components.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        F.max("weight").alias("core_weight"),
        (F.sum("weight") - F.max("weight")).alias("rest_weight"),
    )
    cores = materialize(cores.where(F.col("rest_weight") > 0), "cores")
    is_diffuse = (F.col("rest_weight") > _DIFFUSE_BLOCKS * block_weight) & F.lit(
        diffuse_fallback is not None
    )
    any_diffuse, any_compact = cores.agg(
        F.bool_or(is_diffuse), F.bool_or(~is_diffuse)
    ).first()

    def select_members(condition: Column) -> DataFrame:
        return lookup_join(
            unresolved, cores.where(condition), ["group"], "inner", ["node"]
        )

    edges = labeled.select("node", "root")
    if any_compact:
        edges = edges.union(
            _find_cross_block_edges(
                select_members(~is_diffuse), make_test, block_weight
            )
        )
    return (
        edges.union(diffuse_fallback(select_members(is_diffuse)))
        if any_diffuse
        else edges
    )


def _find_cross_block_edges(
    members: DataFrame, make_test: TestMaker, block_weight: int
) -> DataFrame:
    flagged = members.withColumn("in_core", F.col("root") == F.col("core"))
    tiles = assign_tiles(
        flagged,
        *(
            F.ceil(F.col(name) / block_weight)
            for name in ("rest_weight", "core_weight")
        ),
    )
    search = partial(_search_tiles, make_test=make_test)
    return map_groups(
        tiles.select(*TILE_KEYS, "root", "payload"),
        TILE_KEYS,
        ["root"],
        search,
        "node long, root long",
    )


def _search_blocks(
    rows: pa.RecordBatch, bounds: np.ndarray, make_test: TestMaker
) -> Columns:
    nodes, is_unresolved = numpy_columns(rows, "node", "unsettled")
    roots = nodes[_find_component_roots(rows["payload"], bounds, nodes, make_test)]
    payload = pc.if_else(is_unresolved, rows["payload"], None)
    columns = rows["group"], rows["node"], pa.array(roots), rows["weight"], payload
    return [column.filter(is_unresolved | (roots != nodes)) for column in columns]


def _search_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, make_test: TestMaker
) -> Columns:
    old_roots = rows["root"].to_numpy()
    new_roots = old_roots[
        _find_component_roots(rows["payload"], bounds, old_roots, make_test)
    ]
    return list(
        np.unique(np.stack([old_roots, new_roots])[:, old_roots != new_roots], axis=1)
    )


def _find_component_roots(
    payload: pa.Array, bounds: np.ndarray, labels: np.ndarray, make_test: TestMaker
) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component within its group.

    Adjacent rows with the same label start out connected. The traversal is vectorised across groups: each
    iteration compares one pivot row per group with that group's unvisited rows.
    """
    group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    predicate = make_test(payload, group_ids)
    label_bounds = np.union1d(bounds, run_bounds(labels))
    run_starts = np.repeat(label_bounds[:-1], np.diff(label_bounds))
    roots = np.full(len(labels), -1)

    pending = np.arange(len(labels))
    while len(pending):
        visited = roots[run_starts[pending]] >= 0
        offsets = run_bounds(group_ids[pending])
        # Prefer a visited row as the pivot. If there is none, the group's first pending row starts a new component.
        pivot_pos = np.minimum.reduceat(
            np.arange(len(pending)) + ~visited * len(pending), offsets[:-1]
        ) % len(pending)
        new_roots = pending[pivot_pos[~visited[pivot_pos]]]
        roots[run_starts[new_roots]] = new_roots

        unvisited = roots[run_starts[pending]] < 0
        pivots = np.repeat(pending[pivot_pos], np.diff(offsets))[unvisited]
        candidates = pending[unvisited]
        matches = predicate(pivots, candidates)
        roots[run_starts[candidates[matches]]] = roots[run_starts[pivots[matches]]]

        active = np.repeat(
            np.logical_or.reduceat(roots[run_starts[pending]] < 0, offsets[:-1]),
            np.diff(offsets),
        )
        active[pivot_pos] = False
        pending = pending[active]
    return roots[run_starts]
