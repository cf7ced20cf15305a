"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup
from yardmark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node id in its ``component``, omitting the minimum nodes themselves.

    ``edges`` has two columns of node ids. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Long
    chains take a logarithmic number of iterations, and none adds edges or collects a node's neighbours.
    """
    pairs = edges.toDF("one", "other").filter("one <> other")
    current_edges = materialize(
        pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges)), superseding=current_edges
        )
    return current_edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = lookup(
        edges, _min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return with_min_neighbour.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = lookup(edges, _min_neighbours(edges), "high")
    return with_min_neighbour.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (a single edge, to a smaller node) or a root (only larger neighbours)."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, leads_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(leads_down) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
