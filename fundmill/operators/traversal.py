"""Graph traversals per connected component: BFS distances from the centre, and a greedy independent set.

The input is the output of `build_adjacency_lists`: rows of a `vertex`, a short list of its `neighbours`, and a
`root` to which it is known to be connected. This avoids storing or shuffling dense components as one row per edge.

A traversal needs one iteration per hop, so a component whose edge count fits in a single task is traversed
in memory. Larger components are traversed with one join and one aggregation per iteration.
"""

from collections import defaultdict, deque
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.operators.components import EDGES_PER_TASK, connected_components
from fundmill.tasks import column_type_ddl
from fundmill.workspace import scratch_folder, stage


class _TraversalLog:
    """Append-only log of traversal results. Each iteration writes a new Parquet directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark)
        self._count = 0

    def add(self, df: DataFrame) -> DataFrame:
        self._count += 1
        df.write.parquet(f"{self._folder}/{self._count}")
        return self._spark.read.schema(df.schema).parquet(
            f"{self._folder}/{self._count}"
        )

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._folder, recursiveFileLookup=True)


class _PendingAdjacencyLists:
    """Adjacency lists that a traversal still needs, compacted whenever half of the vertices have been processed."""

    def __init__(self, lists: DataFrame):
        self.rows = lists.select("vertex", "neighbours")
        self.vertices = lists.select("vertex").distinct().count()

    def shrink(
        self,
        remaining_count: int,
        get_vertices: Callable[[], DataFrame],
        join_type: str,
    ) -> None:
        if 2 * remaining_count <= self.vertices:
            self.rows, self.vertices = (
                stage(self.rows.join(get_vertices(), "vertex", join_type)),
                remaining_count,
            )


def _with_components(lists: DataFrame, edges_per_task: int) -> DataFrame:
    components = connected_components(
        lists.selectExpr("vertex AS first", "root AS second"), (), edges_per_task
    )
    return lists.drop("root").join(components, "vertex")


def _traverse_components(
    lists: DataFrame,
    local_fn: Callable[[pa.Table], pa.Table],
    distributed_fn: Callable[[DataFrame], DataFrame],
    schema: str,
    edges_per_task: int,
) -> DataFrame:
    """Traverse small components with `local_fn`, each in a single task, and large ones with `distributed_fn`."""
    sizes = lists.groupBy("group_id").agg(
        F.sum(F.size("neighbours")).alias("edge_ends")
    )
    oversized = sizes.where(F.col("edge_ends") > 2 * edges_per_task)
    if oversized.isEmpty():
        return lists.groupBy("group_id").applyInArrow(local_fn, schema)
    oversized = stage(oversized)
    local_results = (
        lists.join(oversized, "group_id", "left_anti")
        .groupBy("group_id")
        .applyInArrow(local_fn, schema)
    )
    return local_results.unionByName(
        distributed_fn(stage(lists.join(oversized, "group_id", "left_semi")))
    )


def _propagate_min_to_neighbours(
    lists: DataFrame, sources: DataFrame, column: str
) -> DataFrame:
    """For each `vertex` adjacent to any of `sources`, return the minimum of `column` over its adjacent sources."""
    messages = lists.select("vertex", "neighbours").join(sources, "vertex")
    return (
        messages.select(F.explode("neighbours").alias("vertex"), column)
        .groupBy("vertex")
        .agg(F.min(column).alias(column))
    )


def _hops_in_task(component: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for row in component.select(["vertex", "neighbours"]).to_pylist():
        neighbours[row["vertex"]] += row["neighbours"]
    hops = {component["centre"][0].as_py(): 0}
    queue = deque(hops)
    while queue:
        vertex = queue.popleft()
        for neighbour in neighbours[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return pa.table(
        {
            "vertex": pa.array(list(hops), component["vertex"].type),
            "hops": list(hops.values()),
        }
    )


def _hops_by_joins(lists: DataFrame) -> DataFrame:
    """Run a distributed breadth-first search, writing only the new frontier in each iteration.

    A frontier's neighbours lie in the previous, current or next frontier, so only the first two need excluding.
    """
    visited = _TraversalLog(lists.sparkSession)
    pending = _PendingAdjacencyLists(lists)
    previous = frontier = visited.add(
        lists.selectExpr("centre AS vertex", "0L AS hops").distinct()
    )
    unvisited_count = pending.vertices
    while unvisited_count := unvisited_count - frontier.count():
        neighbours = _propagate_min_to_neighbours(
            pending.rows, frontier.selectExpr("vertex", "hops + 1 AS hops"), "hops"
        )
        pending.shrink(unvisited_count, visited.read, "left_anti")
        previous, frontier = frontier, visited.add(
            neighbours.join(previous.union(frontier), "vertex", "left_anti")
        )
    return visited.read()


def hops_from_centre(
    lists: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `vertex` with its degree (`links`) and its distance (`hops`) from its component's `centre`.

    The centre is the vertex with the highest degree, with ties broken by the smallest vertex ID.
    """
    lists = _with_components(stage(lists), edges_per_task)
    degrees = stage(
        lists.groupBy("group_id", "vertex").agg(
            F.sum(F.size("neighbours")).alias("links")
        )
    )
    centres = degrees.groupBy("group_id").agg(
        F.expr("min_by(vertex, struct(-links, vertex)) AS centre")
    )
    schema = f"vertex {column_type_ddl(lists, 'vertex')}, hops bigint"
    hops = _traverse_components(
        lists.join(centres, "group_id"),
        _hops_in_task,
        _hops_by_joins,
        schema,
        edges_per_task,
    )
    return (
        degrees.join(centres, "group_id")
        .join(hops, "vertex")
        .select("vertex", "centre", "links", "hops")
    )


def _substitutes_in_task(component: pa.Table) -> pa.Table:
    substitutes = {}
    for row in component.sort_by(
        [("weight", "descending"), ("vertex", "ascending")]
    ).to_pylist():
        if row["vertex"] not in substitutes:
            for neighbour in row["neighbours"]:
                substitutes.setdefault(neighbour, row["vertex"])
    columns = {"vertex": substitutes.keys(), "substitute": substitutes.values()}
    return pa.table(
        {
            name: pa.array(list(ids), component["vertex"].type)
            for name, ids in columns.items()
        }
    )


def _substitutes_by_joins(lists: DataFrame) -> DataFrame:
    """Iteratively select the vertices that outrank all their undecided neighbours, and exclude those neighbours."""
    undecided = stage(
        lists.selectExpr(
            "vertex", "struct(-weight AS lightness, vertex) AS place"
        ).distinct()
    )
    selected = _TraversalLog(lists.sparkSession)
    pending = _PendingAdjacencyLists(lists)
    while remaining_count := undecided.count():
        pending.shrink(remaining_count, lambda: undecided, "left_semi")
        best_neighbours = _propagate_min_to_neighbours(
            pending.rows, undecided, "place"
        ).toDF("vertex", "rival")
        candidates = undecided.join(best_neighbours, "vertex", "left")
        newly_selected = selected.add(
            candidates.where("rival IS NULL OR place < rival").drop("rival")
        )
        excluded = _propagate_min_to_neighbours(pending.rows, newly_selected, "place")
        undecided = stage(
            undecided.join(newly_selected.unionByName(excluded), "vertex", "left_anti")
        )
    return _propagate_min_to_neighbours(lists, selected.read(), "place").selectExpr(
        "vertex", "place.vertex AS substitute"
    )


def greedy_substitutes(
    vertices: DataFrame, lists: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Select a greedy maximal independent set, in order of descending `weight`, then ascending vertex ID.

    A `vertex` is selected unless one of its neighbours already is. Adds `substitute` to `vertices`: the
    vertex itself if it is selected, and otherwise its first selected neighbour.
    """
    lists = _with_components(stage(lists), edges_per_task).join(
        vertices.select("vertex", "weight"), "vertex"
    )
    vertex_type = column_type_ddl(vertices, "vertex")
    schema = f"vertex {vertex_type}, substitute {vertex_type}"
    substitutes = _traverse_components(
        lists, _substitutes_in_task, _substitutes_by_joins, schema, edges_per_task
    )
    return vertices.join(substitutes, "vertex", "left").withColumn(
        "substitute", F.coalesce("substitute", "vertex")
    )
