"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.llm.columns import join_lookup
from sunwake.sources.storage import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reverse_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return join_lookup(edges, min_neighbours, ["node"])


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star links each node's larger neighbours to the minimum of its neighbourhood. Small-star
    does the same for the node itself and its smaller neighbours.
    """
    large_star_edges = (
        _with_min_neighbour(_symmetrize_edges(edges))
        .where("other > node")
        .selectExpr("other AS node", "least AS other")
    )
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    edges_with_min = _with_min_neighbour(large_star_edges)
    return edges_with_min.select(
        source.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has only that neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    is_unconverged = (F.min("other") < F.col("node")) & (
        F.min("other") < F.max("other")
    )
    return (
        by_node.agg(is_unconverged.alias("unsettled")).where("unsettled").count() == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its connected ``component``.

    ``edges`` holds ``(node, other)`` pairs; self-loops are ignored. The number of iterations is
    logarithmic in component size, and the edge count never grows. Each iteration is materialised
    to shared storage, so losing an executor only requires recomputing part of one iteration.
    """
    edges = edges.where("node != other").select("node", "other")
    n_edges = edges.count()
    edges = materialize(_contract_edges(edges), n_edges)
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges), n_edges)
    members = F.explode(F.array("node", "other")).alias("node")
    return edges.select(members, F.col("other").alias("component")).distinct()
