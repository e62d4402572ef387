"""Distributed connected components for undirected graphs.

Each task finds the components of a bounded-size shard, then large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014) merge the results. Even a long chain converges in a
logarithmic number of iterations, and no step collects all neighbours of a high-degree vertex in one task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.workspace import stage

EDGES_PER_TASK = 500_000


def merge_component_labels(
    labels: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Merge the components joined by edges (`a`, `b`), labelling each vertex with its component's minimum index."""
    labels = labels.copy()
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _label_shards(edges: DataFrame, by: Sequence[str], num_shards: int) -> DataFrame:
    """Map each vertex (`high`) to the smallest vertex reachable within its shard (`low`), possibly itself."""

    def label_shard(shard: pa.Table) -> pa.Table:
        vertices = pc.unique(
            pa.chunked_array(shard["high"].chunks + shard["low"].chunks)
        ).sort()
        high, low = (
            np.asarray(pc.index_in(shard[end], vertices)) for end in ("high", "low")
        )
        labels = merge_component_labels(np.arange(len(vertices)), high, low)
        group_columns = {name: pa.repeat(shard[name][0], len(vertices)) for name in by}
        return pa.table(
            {**group_columns, "high": vertices, "low": vertices.take(labels)}
        )

    sharded = edges.withColumn("shard", F.pmod(F.xxhash64("high", "low"), num_shards))
    return sharded.groupBy(*by, "shard").applyInArrow(
        label_shard, edges.schema.toNullable()
    )


def _find_parents(edges: DataFrame, by: Sequence[str], end: str) -> DataFrame:
    """Return each vertex's smallest lower neighbour as `parent`, with `end` as the join key."""
    return edges.groupBy(*by, F.col("high").alias(end)).agg(
        F.min("low").alias("parent")
    )


def _star_steps(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach each vertex's higher neighbours (large-star), then lower ones (small-star), to its smallest neighbour."""
    large_star = edges.join(
        _find_parents(edges, by, "low"), [*by, "low"], "left"
    ).selectExpr(*by, "high", "coalesce(parent, low) AS low")
    small_star = large_star.join(
        _find_parents(large_star, by, "high"), [*by, "high"]
    ).selectExpr(*by, "IF(low = parent, high, low) AS high", "parent AS low")
    return small_star.distinct()


def _is_star_forest(edges: DataFrame, by: Sequence[str]) -> bool:
    """Check whether every vertex with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        *by, "stack(2, high, true, low, false) AS (vertex, is_high)"
    )
    vertex_status = endpoints.groupBy(*by, "vertex").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return vertex_status.where("unsettled").isEmpty()


def connected_components(
    edges: DataFrame, by: Sequence[str] = (), edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `vertex` of the edges (`first`, `second`) with its component's smallest vertex as `group_id`.

    Each group of the `by` columns, which must be non-null, is a separate graph. Self-loops are ignored.
    """
    non_loop_edges = edges.where("first != second")
    edges = stage(
        non_loop_edges.selectExpr(
            *by, "greatest(first, second) AS high", "least(first, second) AS low"
        )
    )
    while (num_shards := math.ceil(edges.count() / edges_per_task)) > 1:
        contracted = stage(_label_shards(edges, by, num_shards).where("high != low"))
        edges = stage(_star_steps(contracted, by))
        if _is_star_forest(edges, by):
            roots = edges.selectExpr(*by, "low AS high", "low").distinct()
            return edges.unionByName(roots).toDF(*by, "vertex", "group_id")
    return stage(_label_shards(edges, by, 1)).toDF(*by, "vertex", "group_id")


def with_group_size(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each component's `group_size`. Uses a join because a window would send a large component to one task."""
    sizes = members.groupBy(*by, "group_id").agg(F.count("*").alias("group_size"))
    return members.join(sizes, [*by, "group_id"]).select(*members.columns, "group_size")
