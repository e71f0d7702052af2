import random
from unittest import mock

import numpy as np
import pytest

from geoloom.operators import proximity
from geoloom.operators.clustering import density_clusters, k_means
from geoloom.operators.components import connected_components
from geoloom.operators.network import compute_shortest_distances, with_end_nodes
from geoloom.operators.proximity import distance_join, nearest_join, weight_within
from geoloom.runtime.staging import stage
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    get_physical_plan,
    collect_rows,
)
from tests.support.graphs import (
    find_connected_components,
    brute_force_dbscan,
    distances_of,
)
from tests.support.shapes import Shape, shapes_to_df, great_circle_metres

# A town, the antimeridian, a pole, and the point where the equator meets the prime meridian.
EDGE_CASE_POSITIONS = [(5, 52), (180, -17), (0, 90), (0, 0)]


def generate_positions(seed, count, stddev_degrees, centres=EDGE_CASE_POSITIONS):
    """Sample `count` positions around the centres, then duplicate the first to make up a quarter of the result."""
    rng = random.Random(seed)
    sampled_centres = (rng.choice(centres) for _ in range(count))
    jittered = [
        (rng.gauss(x, 99 if y == 90 else stddev_degrees), rng.gauss(y, stddev_degrees))
        for x, y in sampled_centres
    ]
    positions = [((x + 180) % 360 - 180, min(y, 180 - y)) for x, y in jittered]
    return positions + positions[:1] * (count // 3)


def table(spark, positions, *column_names):
    rows = [
        (row_id, *position)
        for row_id, position in enumerate([*positions, (None, None)])
    ]
    return spark.createDataFrame(
        rows, "{} int, {} double, {} double".format(*column_names)
    )


def test_distance_join_matches_brute_force_worldwide(spark, either_scale):
    left = generate_positions(1, 150, 0.01)
    right = generate_positions(2, 100, 0.01)
    result_df = distance_join(
        table(spark, left, *"axy"),
        table(spark, right, *"bpq"),
        ("x", "y"),
        ("p", "q"),
        900,
    )
    pairs = [
        (a, b, metres)
        for a, position in enumerate(left)
        for b, metres in enumerate(great_circle_metres(position, right).tolist())
    ]
    assert_same_rows(
        result_df.select("a", "b", "distance_m"),
        [pair for pair in pairs if pair[2] <= 900],
    )


def test_weight_within_expands_only_clusters_on_radius_boundary(spark, either_scale):
    left = generate_positions(9, 200, 0.0006, [(5, 52)])
    right = [
        *generate_positions(10, 600, 0.00003, [(5, 52)]),
        *generate_positions(11, 60, 0.001),
    ]
    weighted_df = table(spark, right, *"bpq").selectExpr(
        "p", "q", "b % 2 AS parity", "b AS weight"
    )
    result_df = weight_within(
        table(spark, left, *"axy"), weighted_df, ("x", "y"), ("p", "q"), 50
    )
    neighbour_pairs = (
        (a, b)
        for a, position in enumerate(left)
        for b in np.flatnonzero(great_circle_metres(position, right) <= 50).tolist()
    )
    assert "_clump" in get_physical_plan(result_df)
    assert_same_rows(
        result_df.drop("x", "y"),
        [
            (*key, sum(weights))
            for key, weights in group_by_key(
                ((a, b % 2), b) for a, b in neighbour_pairs
            ).items()
        ],
    )


def test_weight_within_splits_large_clusters_but_not_coincident_points(
    spark, either_scale
):
    cluster = [*generate_positions(12, 900, 0.000008, [(5, 52)]), (5.0, 52.0003)]
    query_points = generate_positions(
        13, 30, 0.000008, [(5, 52.00045), (5.00073, 52), (5, 51.99955)]
    )[:30]
    weighted_df = table(spark, cluster, *"bpq").selectExpr("p", "q", "b AS weight")
    with mock.patch.object(
        proximity, "cube_of", wraps=proximity.cube_of
    ) as cube_of_spy:
        result_df = weight_within(
            table(spark, query_points, *"axy"), weighted_df, ("x", "y"), ("p", "q"), 50
        )
    neighbour_weights = group_by_key(
        (a, b)
        for a, position in enumerate(query_points)
        for b in np.flatnonzero(great_circle_metres(position, cluster) <= 50).tolist()
    )
    assert (
        2 <= cube_of_spy.call_count <= 4
        and len({len(weights) for weights in neighbour_weights.values()}) > 20
    )
    assert_same_rows(
        result_df.drop("x", "y"),
        [(a, sum(weights)) for a, weights in neighbour_weights.items()],
    )


def test_nearest_join_has_no_distance_limit(spark, either_scale):
    query_points = generate_positions(3, 300, 0.5, [*EDGE_CASE_POSITIONS, (-175, -52)])
    targets = generate_positions(4, 400, 0.05)
    result_df = nearest_join(
        table(spark, query_points, *"axy"),
        table(spark, targets, *"bpq"),
        ("x", "y"),
        ("p", "q"),
        "b",
    )
    distances = [great_circle_metres(position, targets) for position in query_points]
    assert_same_rows(
        result_df.drop("x", "y"),
        [(a, int(d.argmin()), float(d.min())) for a, d in enumerate(distances)],
    )


def test_nearest_join_without_targets(spark):
    result_df = nearest_join(
        table(spark, [(1.0, 2.0)], *"axy"),
        table(spark, [], *"bpq"),
        ("x", "y"),
        ("p", "q"),
        "b",
    )
    assert_same_rows(result_df, [(0, 1.0, 2.0, None, None)])


def test_density_clusters(spark, either_scale):
    positions = generate_positions(5, 160, 0.0007)
    actual = collect_rows(
        density_clusters(table(spark, positions, "id", "x", "y").dropna(), 40, 4)
    )
    assert {row[2] for row in actual} == {"core", "border", "noise"}
    assert_same_rows(actual, brute_force_dbscan(dict(enumerate(positions)), 40, 4))


def test_connected_components_of_shuffled_chain_star_and_cycles(spark, either_scale):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1001, 1150)),
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
    ]
    random.Random(6).shuffle(edges)
    actual = collect_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    members = group_by_key((component, node) for node, component in actual)
    assert_same_rows(
        [(node, min(members[component])) for node, component in actual],
        find_connected_components(edges).items(),
    )


def test_shortest_paths_across_partitions(spark, either_scale):
    rng = random.Random(7)
    grid_nodes = [(float(x), float(y)) for x in range(8) for y in range(7)]
    edges = [
        ((x, y), (x + dx, y + 1 - dx), rng.uniform(0, 9))
        for x, y in grid_nodes
        for dx in (0, 1)
    ]
    edges += [((-0.0, 0.0), (0.0, -0.0), 0.0), edges[3]]
    lengths_df = spark.createDataFrame(
        [(n, edge[2]) for n, edge in enumerate(edges)], "id int, length double"
    )
    lines_df = with_end_nodes(
        shapes_to_df(spark, [*(Shape.line(edge[:2]) for edge in edges), None])
    ).join(lengths_df, "id")
    result_df = compute_shortest_distances(
        stage(lines_df),
        "length",
        spark.createDataFrame([["0.0 0.0"], ["nowhere"]], ["node"]),
        30,
    )
    expected = distances_of(edges, [(0.0, 0.0)], 30)
    assert 20 < len(expected) < len({node for edge in edges for node in edge[:2]})
    assert_same_rows(
        result_df, [(f"{x} {y}", distance) for (x, y), distance in expected.items()]
    )


@pytest.mark.parametrize("count", [0, 3, 200])
def test_k_means_with_few_sites_or_all_in_one_cell(spark, count):
    sites = np.random.default_rng(8).normal((5, 52), 0.1, (count, 2)).tolist()
    clusters = k_means(spark.createDataFrame(sites, "x double, y double"), 5).collect()
    assert sorted(row.cluster_no for row in clusters) == list(range(min(count, 5)))
    assert sum(row.n_sites for row in clusters) == count
