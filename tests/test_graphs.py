"""Tests for graph operators, covering the task-local path and the join-based path forced by a low edges-per-task limit."""

import itertools
import random

import pytest

from fundmill.operators import components
from fundmill.operators.components import connected_components, with_group_size
from fundmill.operators.traversal import greedy_substitutes, hops_from_centre
from tests.comparison import assert_same_rows

# Four components: a star with an attached path and a shortcut edge, a clique, a short chain and a single edge.
EDGES = [(9, spoke) for spoke in range(3, 9)] + [
    (3, 2),
    (2, 1),
    (1, 0),
    (0, 10),
    (4, 2),
]
EDGES += [
    *itertools.combinations(range(20, 25), 2),
    (30, 31),
    (31, 32),
    (32, 33),
    (41, 40),
]


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "first long, second long")


def build_adjacency_map(edges):
    neighbours = {}
    for a, b in edges:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    return neighbours


def create_adjacency_df(spark, edges):
    """Create an adjacency list DataFrame, splitting the neighbours of high-degree vertices across rows."""
    rows = [
        (vertex, list(chunk), min(bfs_distances(vertex, build_adjacency_map(edges))))
        for vertex, neighbours in build_adjacency_map(edges).items()
        for chunk in (sorted(neighbours)[:2], sorted(neighbours)[2:])
        if chunk
    ]
    return spark.createDataFrame(rows, "vertex long, neighbours array<long>, root long")


def bfs_distances(start, neighbours):
    distances, frontier = {}, {start}
    for hops in itertools.count():
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)
        frontier = (
            set().union(*(neighbours[vertex] for vertex in frontier)) - distances.keys()
        )


@pytest.mark.parametrize("edges_per_task", [10_000, 15])
def test_connected_components_match_bfs_reference(spark, edges_per_task):
    rng = random.Random(1)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(80)] + [
        (500, 500),
        (7, 8),
        (8, 7),
    ]
    edges += [(300, spoke) for spoke in range(260, 340)]
    neighbours = build_adjacency_map(edges)
    groups = {vertex: bfs_distances(vertex, neighbours) for vertex in neighbours}
    actual = with_group_size(
        connected_components(
            create_edges_df(spark, edges), edges_per_task=edges_per_task
        )
    )
    assert_same_rows(
        actual, [(vertex, min(group), len(group)) for vertex, group in groups.items()]
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_star_steps = components._star_steps
    monkeypatch.setattr(
        components,
        "_star_steps",
        lambda *args: calls.append(1) or original_star_steps(*args),
    )
    chain = create_edges_df(spark, list(itertools.pairwise(range(1000))))
    assert_same_rows(
        connected_components(chain, edges_per_task=100),
        [(vertex, 0) for vertex in range(1000)],
    )
    assert 1 < len(calls) <= 12


@pytest.mark.parametrize("edges_per_task", [10_000, 2])
def test_connected_components_are_computed_per_grouping_key(spark, edges_per_task):
    rows = [(1, "a", "b"), (1, "b", "c"), (2, "b", "c"), (2, "😀", "Ａ")]
    edges = spark.createDataFrame(rows, "level int, first string, second string")
    expected = [
        (1, "a", "a"),
        (1, "b", "a"),
        (1, "c", "a"),
        (2, "b", "b"),
        (2, "c", "b"),
        (2, "Ａ", "Ａ"),
        (2, "😀", "Ａ"),
    ]
    assert_same_rows(connected_components(edges, ["level"], edges_per_task), expected)


@pytest.mark.parametrize("edges_per_task", [10_000, 9])
def test_hops_are_shortest_path_lengths_from_highest_degree_vertex(
    spark, edges_per_task
):
    neighbours = build_adjacency_map(EDGES)
    expected = []
    for vertex in neighbours:
        hops = bfs_distances(vertex, neighbours)
        centre = min(hops, key=lambda member: (-len(neighbours[member]), member))
        expected.append((vertex, centre, len(neighbours[vertex]), hops[centre]))
    assert_same_rows(
        hops_from_centre(create_adjacency_df(spark, EDGES), edges_per_task), expected
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 9])
def test_greedy_substitutes_match_sequential_reference(spark, edges_per_task):
    neighbours = build_adjacency_map(EDGES) | {99: set()}
    weights = {vertex: vertex % 3 // 2 for vertex in neighbours}
    selected, expected = [], []
    for vertex in sorted(weights, key=lambda vertex: (-weights[vertex], vertex)):
        substitute = next(
            (candidate for candidate in selected if candidate in neighbours[vertex]),
            vertex,
        )
        selected += [vertex] if substitute == vertex else []
        expected.append((vertex, weights[vertex], substitute))
    vertices = spark.createDataFrame(weights.items(), "vertex long, weight long")
    assert_same_rows(
        greedy_substitutes(vertices, create_adjacency_df(spark, EDGES), edges_per_task),
        expected,
    )
