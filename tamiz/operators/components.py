"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import skew_aware_join
from tamiz.runtime import checkpoint, scratch_tables

# Broadcast the minimum-neighbour table up to this edge count. It holds at most two longs per edge.
MAX_BROADCAST_EDGES = 500_000


def connected_components(
    input_edges: DataFrame, broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` (its minimum reachable id) for every node connected to a smaller one.

    ``input_edges`` has two columns of integer ids. Edges are undirected; duplicates, self-loops and edges with a null
    endpoint are ignored. Each step aggregates a minimum per node and joins it back, so adjacency lists are never
    collected and node degree is unbounded. Each iteration is materialized in the shared directory, and the number of
    iterations is polylogarithmic in the node count.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a != b")
    with scratch_tables(input_edges.sparkSession) as materialize:
        edges = materialize(
            valid_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        )
        n_edges = n_changed = edges.count()
        while n_changed:
            use_broadcast = n_edges <= broadcast_edges
            updated_edges = _small_star(
                _large_star(edges, use_broadcast), use_broadcast
            )
            edges = materialize(
                updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
            )
            n_edges, n_changed = edges.selectExpr("count(*)", "count_if(moved)").first()
        return checkpoint(edges.selectExpr("high AS node", "low AS component"))


def _min_neighbours(edges: DataFrame, node_col: str, use_broadcast: bool) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
    return F.broadcast(min_neighbours) if use_broadcast else min_neighbours


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "low", use_broadcast), ["low"]
    )
    return joined.selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "high", use_broadcast), ["high"]
    )
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
