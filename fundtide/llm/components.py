"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.llm.groups import with_key_totals
from fundtide.sources.scratch import materialize, materialize_scoped


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for a two-column edge list, where component is the smallest reachable node id.

    Component roots and isolated nodes are omitted from the result. Self-loops, duplicate edges and edges
    with a null endpoint are ignored.

    Iterates until every component is a star centred on its smallest node. The edge count never grows, no
    single task collects all of a node's neighbours, and the edges are materialized after every step.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("large"),
        F.least(src_col, dst_col).alias("small"),
    )

    def run_until_converged() -> DataFrame:
        current_edges = materialize(
            oriented_edges.where(F.col("large") != F.col("small")).distinct(), "edges"
        )
        while not _is_star_forest(current_edges):
            current_edges = materialize(
                _small_star(materialize(_large_star(current_edges), "large-star")),
                "small-star",
            )
        return current_edges.toDF("node", "component")

    return materialize_scoped(edges.sparkSession, "components", run_until_converged)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("node", "neighbour").union(
        edges.select("small", "large")
    )
    edges_with_min = with_key_totals(
        symmetric_edges, ["node"], "neighbour", {"least": F.min("neighbour")}
    )
    larger_neighbours = edges_with_min.where(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select(
        F.col("neighbour").alias("large"), F.least("node", "least").alias("small")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_key_totals(
        edges, ["large"], "small", {"least": F.min("small")}
    )
    source_node = F.when(F.col("small") == F.col("least"), F.col("large")).otherwise(
        F.col("small")
    )
    return edges_with_min.select(
        source_node.alias("large"), F.col("least").alias("small")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = (
        edges.select("large", F.lit(True))
        .union(edges.select("small", F.lit(False)))
        .toDF("node", "is_leaf")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return nodes.where(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
