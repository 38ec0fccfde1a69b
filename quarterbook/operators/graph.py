"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and long chains converge in a roughly logarithmic number of iterations. Neighbourhoods
are only aggregated to their minimum, so a high-degree node's edges are not collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quarterbook.operators.joins import lookup_join
from quarterbook.storage import scratch, stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges (``high``, ``low``) with high > low.

    The root is the smallest node in a component and has no output row of its own.
    """
    # Checkpoints would propagate size estimates, which multiply with every join; tables have accurate sizes.
    with scratch(edges.sparkSession) as workspace:
        edges = workspace.stash(edges.select("high", "low").distinct())
        while not _is_star_forest(edges):
            edges = workspace.stash(_small_star(workspace.stash(_large_star(edges))))
        return stash(edges.selectExpr("high AS node", "low AS root"))


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )
