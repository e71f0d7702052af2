"""Tests for the road flood cut-off, motorway proximity and road density jobs."""

import numpy as np

from geoloom.plans import roads
from tests.support.cells import get_h3_boundaries, hexagons_around
from tests.support.compare import assert_same_rows, max_non_null, group_by_key
from tests.support.graphs import find_connected_components
from tests.support.shapes import Layer, Shape, great_circle_metres


def test_flood_cut_off_roads(run, sample):
    edges = {
        road.id: (road.shape.vertices[0], road.shape.vertices[-1])
        for road in sample.drawn("road")
    }
    services = [place.shape.vertices[0] for place in sample.emergency_places]
    sources = {
        key
        for key, edge in edges.items()
        if any(great_circle_metres(pt, services).min() <= 150 for pt in edge)
    }

    def find_reachable_roads(open_roads):
        component = find_connected_components([edges[key] for key in open_roads])
        source_components = {component[edges[key][0]] for key in sources & open_roads}
        return {
            key for key in open_roads if component[edges[key][0]] in source_components
        }

    expected = []
    baseline_reachable = find_reachable_roads(set(edges))
    for period in (10, 50, 100):
        rasters = Layer(
            (raster, raster.footprint)
            for raster in sample.sheets
            if raster.period == period
        )
        depths = {
            road.id: max_non_null(
                depth
                for raster, _ in rasters.near(road.shape)
                for depth in raster.along(road.shape)
            )
            for road in sample.drawn("road")
        }
        reachable = find_reachable_roads(
            {key for key, depth in depths.items() if depth is None}
        )
        for key, depth in depths.items():
            access_status = (
                "served"
                if key in reachable
                else "cut_off" if key in baseline_reachable else "never_served"
            )
            expected.append(
                (key, period, access_status if depth is None else "flooded", depth)
            )
    assert_same_rows(run(roads.flood_cut_off_roads), expected)


def metres_to_line(point, line):
    """Return the distance in metres from a point to a line, using ternary search on each edge."""
    low, high = np.array(line.edges).transpose(1, 0, 2)
    for _ in range(70):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        is_left_closer = (
            great_circle_metres(point, left) <= great_circle_metres(point, right)
        )[:, None]
        low = np.where(is_left_closer, low, left)
        high = np.where(is_left_closer, right, high)
    return float(great_circle_metres(point, low).min())


def test_motorway_corridor_homes(run, sample):
    motorways = Layer(
        (road.id, road.shape) for road in sample.drawn("road", ["motorway"])
    )
    expected = []
    for home in sample.homes:
        x, y = home.shape.centroid
        candidates = motorways.near(Shape.box(x - 0.03, y - 0.01, x + 0.03, y + 0.01))
        dists = {
            key: metres
            for key, line in candidates
            if (metres := metres_to_line((x, y), line)) <= 1000
        }
        if dists:
            min_dist = min(dists.values())
            expected.append(
                (
                    home.id,
                    min(key for key in dists if dists[key] <= min_dist + 0.001),
                    min_dist,
                    len(dists),
                )
            )
    assert expected
    assert_same_rows(run(roads.motorway_corridor_homes), expected, absolute=1e-6)


def metres_inside(line, hexagon):
    """Return the line's length in metres inside a convex, anticlockwise polygon, using half-plane clipping."""
    starts, ends = np.array(line.edges).transpose(1, 0, 2)
    t_min, t_max = np.zeros(len(starts)), np.ones(len(starts))
    for (x1, y1), (x2, y2) in hexagon.edges:
        start_side, end_side = (
            (x2 - x1) * (pts[:, 1] - y1) - (y2 - y1) * (pts[:, 0] - x1)
            for pts in (starts, ends)
        )
        t_cross = start_side / np.where(
            start_side == end_side, 1, start_side - end_side
        )
        t_min = np.where(
            start_side < 0, np.maximum(t_min, np.where(end_side < 0, 1, t_cross)), t_min
        )
        t_max = np.where(
            (end_side < 0) & (start_side >= 0), np.minimum(t_max, t_cross), t_max
        )
    clipped_starts, clipped_ends = (
        starts + t[:, None] * (ends - starts) for t in (t_min, t_max)
    )
    return float(great_circle_metres(clipped_starts, clipped_ends)[t_min < t_max].sum())


def test_road_density_sql(run, sample):
    segments = sample.drawn("road")
    hexagons = Layer(
        get_h3_boundaries(
            set().union(*(hexagons_around(road.shape) for road in segments))
        ).items()
    )
    measures = group_by_key(
        (
            (cell, road.kind),
            (relation == "contains", metres_inside(road.shape, boundary)),
        )
        for road in segments
        for cell, boundary in hexagons.near(road.shape)
        if (relation := boundary.relation(road.shape)) != "disjoint"
    )
    expected = [
        (*key, len(group), *map(sum, zip(*group))) for key, group in measures.items()
    ]
    assert_same_rows(run(roads.road_density_sql), expected, absolute=1e-5)
