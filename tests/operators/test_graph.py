"""Test graph and nearest-neighbour searches against brute-force reference implementations."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from rooftree.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
    neighbourhood_totals,
)
from rooftree.operators.nearest import nearest_neighbours, build_grid_index
from tests.builders import frame
from tests.compare import assert_rows_equal

NODES = range(130)


def _make_edges():
    """Build a long shuffled path, two nearby hubs, random edges, a self-loop and a duplicate edge, leaving some nodes isolated."""
    rng = Random(7)
    path_edges = list(pairwise(rng.sample(range(45), 45)))
    hub_edges = [(50, leaf) for leaf in range(52, 75)] + [
        (51, leaf) for leaf in range(73, 90)
    ]
    random_edges = [(rng.randrange(60, 120), rng.randrange(60, 120)) for _ in range(30)]
    return [*path_edges, *hub_edges, *random_edges, (125, 125), path_edges[0]]


def _shortest_distances(origin):
    neighbours = defaultdict(set)
    for left, right in _make_edges():
        neighbours[left].add(right)
        neighbours[right].add(left)
    distances, frontier = {}, {origin}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - distances.keys()
    return distances


@pytest.fixture
def links(spark):
    return symmetrize_edges(frame(spark, "a bigint, b bigint", _make_edges()))


def _nodes(spark, nodes=NODES):
    return frame(spark, "node bigint", [(node,) for node in nodes])


def test_connected_components_match_reference(spark, links):
    expected = [
        (node, min(_shortest_distances(node)), len(_shortest_distances(node)))
        for node in NODES
    ]
    assert_rows_equal(connected_components(_nodes(spark), links), expected)


def test_isolated_nodes_form_singleton_components(spark, links):
    assert_rows_equal(
        connected_components(_nodes(spark, [1, 2]), links.limit(0)),
        [(1, 1, 1), (2, 2, 1)],
    )


def test_finds_nearest_sources_at_any_distance(spark, links):
    sources = [_make_edges()[0][0], 52, 53, 129]
    source_distances = {
        node: [
            (hops, other)
            for other, hops in _shortest_distances(node).items()
            if other in sources
        ]
        for node in NODES
    }
    assert_rows_equal(
        nearest_sources(_nodes(spark, sources), links),
        [
            (node, *min(candidates))
            for node, candidates in source_distances.items()
            if candidates
        ],
    )


@pytest.mark.parametrize("max_degree", [2, 10, 100])
def test_neighbourhood_totals_with_many_few_or_no_hubs(spark, links, max_degree):
    nodes_df = _nodes(spark).selectExpr(
        "node", "node * node as weight", "node as least"
    )
    expected = []
    for origin in NODES:
        for radius in range(4):
            neighbourhood = [
                node
                for node, hops in _shortest_distances(origin).items()
                if hops <= radius
            ]
            expected.append(
                (
                    origin,
                    radius,
                    sum(node * node for node in neighbourhood),
                    min(neighbourhood),
                )
            )
    assert_rows_equal(
        neighbourhood_totals(
            nodes_df, links, 3, {"weight": F.sum, "least": F.min}, max_degree
        ),
        expected,
    )


def test_nearest_neighbours_with_coincident_clustered_and_sparse_points(spark):
    rng = Random(9)
    coordinates = [
        *[(10.0, 10.0)] * 80,
        *((10 + rng.random() / 100, 10 + rng.random() / 100) for _ in range(150)),
        *(
            (125.0 * rng.randrange(-8, 8), 125.0 * rng.randrange(-8, 8))
            for _ in range(100)
        ),
        *((rng.uniform(-9000, 9000), rng.uniform(-9000, 9000)) for _ in range(100)),
    ]
    points = [
        (index, rng.randrange(2), x, y, -index)
        for index, (x, y) in enumerate(rng.sample(coordinates, len(coordinates)))
    ]
    points += [
        (900, 5, 0.0, 0.0, 0),
        (901, 5, 1200.0, 1600.0, 0),
        (902, 5, -2000.001, 0.0, 0),
        (903, 5, 1e150, 0.0, 0),
    ]
    expected = []
    for point_id, kind, x, y, _ in points:
        candidates = sorted(
            (
                math.sqrt(
                    (x - other_x) * (x - other_x) + (y - other_y) * (y - other_y)
                ),
                other_id,
                value,
            )
            for other_id, other_kind, other_x, other_y, value in points
            if other_kind == kind and other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, value, distance)
            for rank, (distance, other_id, value) in enumerate(candidates[:5], 1)
            if distance <= 2000
        ]
    actual_df = nearest_neighbours(
        frame(spark, "id int, kind int, x double, y double, value int", points),
        5,
        2000.0,
    )
    assert_rows_equal(
        actual_df.select("id", "rank_no", "neighbour", "neighbour_value", "distance"),
        expected,
    )


def test_grid_index_adds_levels_only_for_densely_clustered_points(spark):
    sparse_points = [(index, 1000.0 * index + 500, 0.0) for index in range(1, 200)]
    dense_points = [(-index, 1 + index * 1e-6, 1.0) for index in range(60)]
    points_df = frame(
        spark, "id int, x double, y double", [*sparse_points, *dense_points]
    ).withColumn("kind", F.lit(0))
    level_counts_df = (
        build_grid_index(points_df, 2000.0, limit=48).groupBy("id").count()
    )
    assert_rows_equal(
        level_counts_df.selectExpr("id > 0", "count").distinct(),
        [(True, 5), (False, 33)],
    )
