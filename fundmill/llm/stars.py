"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge is a row `high`, `low` with `high > low`. Each step is an aggregation and a join, so a high-degree vertex's
neighbours are never collected in one place. Neither step increases the edge count. A path graph converges in a
logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.frames import aggregate_by_key
from fundmill.workspace import stage


def _find_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "high", F.min("low").alias("parent"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    parents = _find_parents(edges).withColumnRenamed("high", "low")
    return edges.join(parents, "low", "left").selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    linked = edges.join(_find_parents(edges), "high").selectExpr(
        "IF(low = parent, high, low) AS high", "parent AS low"
    )
    return linked.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has exactly one edge."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (vertex, is_high)")
    return (
        ends.groupBy("vertex")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS moves"))
        .where("moves")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root vertex `high` to `low`, the smallest vertex in its component, materializing every iteration."""
    edges = stage(edges)
    while not _has_converged(edges):
        edges = stage(small_star(large_star(edges)))
    return edges
