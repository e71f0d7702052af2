import math

import numpy as np
import pytest

from geoloom.plans import inputs, layers, roads, routes
from tests.support.compare import assert_same_rows, group_by_key, least, collect_rows
from tests.support.graphs import (
    find_connected_components,
    brute_force_dbscan,
    distances_of,
)
from tests.support.sample import make_cached_point_lookup, valid_position_or_none
from tests.support.shapes import Layer, Shape, great_circle_metres


def ends(road):
    return road.shape.vertices[0], road.shape.vertices[-1]


@pytest.fixture(scope="module")
def stops(sample):
    return [
        stop
        for stop in {s.stop_id: s for s in sample.rows("city_stops")}.values()
        if valid_position_or_none(stop.longitude, stop.latitude)
    ]


@pytest.fixture(scope="module")
def ordered_routes(stops):
    valid_stops = [stop for stop in stops if None not in (stop.route_id, stop.stop_no)]
    stops_by_route = group_by_key(
        (stop.route_id, stop)
        for stop in sorted(valid_stops, key=lambda stop: (stop.stop_no, stop.stop_id))
    )
    return {
        route_id: (
            Shape.line([(s.longitude, s.latitude) for s in route_stops]),
            route_stops,
        )
        for route_id, route_stops in stops_by_route.items()
        if route_stops[1:]
    }


def test_city_buffers_and_emergency_service_counts(run, sample, stops):
    stops_by_id = {stop.stop_id: stop for stop in stops if abs(stop.latitude) <= 89}
    services = Layer((place.id, place.shape) for place in sample.emergency_places)
    expected = []
    for stop_id, city, buffer_wkt, n_vertices, *measures in collect_rows(
        run(routes.city_buffers)
    ):
        stop, buffer = stops_by_id.pop(stop_id), Shape.from_wkt(buffer_wkt)
        xmin, ymin, xmax, ymax = buffer.bounds
        assert (city, n_vertices, len(buffer.vertices)) == (stop.city, 33, 33)
        assert measures == pytest.approx([xmax - xmin, ymax - ymin, buffer.area])
        assert great_circle_metres(
            (stop.longitude, stop.latitude), buffer.vertices
        ) == pytest.approx(1000, abs=6)
        expected.append((stop_id, city, len(services.meeting(buffer))))
    assert not stops_by_id
    assert_same_rows(run(routes.places_in_city_buffers), expected)


def test_city_routes(run, ordered_routes):
    expected = [
        (
            route_id,
            len(route_stops),
            route_stops[0].city,
            route_stops[-1].city,
            sum(math.dist(*edge) for edge in line.edges),
            line.hex,
        )
        for route_id, (line, route_stops) in ordered_routes.items()
    ]
    assert_same_rows(run(routes.city_routes), expected)


def test_routes_through_counties(run, sample, ordered_routes):
    counties = sample.areas("county")
    get_counties = make_cached_point_lookup(counties.containing)
    expected = []
    for route_id, (line, _) in ordered_routes.items():
        legs = (
            Shape.point(*a) if a == b else Shape.line([a, b]) for a, b in line.edges
        )
        legs_by_county = group_by_key(
            (county, leg_no)
            for leg_no, leg in enumerate(legs, 1)
            for county in counties.meeting(leg)
        )
        expected += [
            (
                route_id,
                county,
                sum(county in get_counties(vertex) for vertex in line.vertices),
                legs_by_county[county][0],
            )
            for county in legs_by_county
        ]
    assert_same_rows(run(routes.routes_through_counties), expected)


def test_feature_centroids(run, sample):
    expected = [
        (layer, row.id, *(row.shape.centroid if row.shape else (None, None)))
        for layer in inputs.LAYERS
        for row in sample.layer(layer)
    ]
    assert_same_rows(run(layers.feature_centroids), expected, rel=1e-13, absolute=1e-13)


def test_features_within_window(run, sample):
    window = Shape.box(*layers.MAP_WINDOW)
    features = (
        (layer, row) for layer in inputs.FEATURE_LAYERS for row in sample.layer(layer)
    )
    expected = [
        (layer, row.id, window.contains(row.shape))
        for layer, row in features
        if window.intersects(row.shape)
    ]
    assert_same_rows(run(layers.features_within_window), expected)


def test_building_pair_relations(run, sample):
    footprints = Layer((row.id, row.shape) for row in sample.layer("building"))
    relations = [
        (id_a, id_b, a.relation(b))
        for id_a, a in footprints.items
        for id_b, b in footprints.near(a)
        if id_a < id_b
    ]
    assert_same_rows(
        run(layers.building_pair_relations),
        [row for row in relations if row[2] != "disjoint"],
    )


def test_places_in_buildings(run, sample):
    footprints = Layer(
        ((row.id, row.kind), row.shape) for row in sample.layer("building")
    )
    expected = [
        (place.id, building_id, place.kind, building_kind)
        for place in sample.layer("place")
        for building_id, building_kind in footprints.containing(place.shape)
        or [(None, None)]
    ]
    assert_same_rows(run(layers.places_in_buildings), expected)


def test_nearest_emergency_service(run, sample):
    service_ids, positions = zip(
        *sorted(
            (place.id, place.shape.vertices[0]) for place in sample.emergency_places
        )
    )
    distances = (
        (home.id, great_circle_metres(home.shape.centroid, positions))
        for home in sample.homes
    )
    expected = [
        (home_id, service_ids[distances_m.argmin()], float(distances_m.min()))
        for home_id, distances_m in distances
    ]
    assert_same_rows(run(layers.nearest_emergency_service), expected, absolute=1e-6)


def test_place_density_clusters(run, sample):
    positions = {place.id: place.shape.vertices[0] for place in sample.drawn("place")}
    assert_same_rows(
        run(layers.place_density_clusters), brute_force_dbscan(positions, 50, 5)
    )


def test_road_crossings(run, sample):
    non_motorways = Layer(
        (road, road.shape) for road in sample.layer("road") if road.kind != "motorway"
    )
    expected = [
        (motorway.id, road.id, road.kind)
        for motorway in sample.drawn("road", ["motorway"])
        for road in non_motorways.meeting(motorway.shape)
        if set(ends(motorway)).isdisjoint(ends(road))
    ]
    assert_same_rows(run(roads.road_crossings), expected)


def test_road_network_components(run, sample):
    component_by_node = find_connected_components(map(ends, sample.drawn("road")))
    expected = []
    for component in group_by_key(
        (component_by_node[ends(road)[0]], road) for road in sample.drawn("road")
    ).values():
        component_stats = (
            min(road.id for road in component),
            len(component),
            sum(road.kind == "motorway" for road in component),
        )
        expected += [(road.id, *component_stats) for road in component]
    assert_same_rows(run(roads.road_network_components), expected)


def test_emergency_road_distance(run, sample):
    def compute_length_m(road):
        return float(
            great_circle_metres(road.shape.vertices[:-1], road.shape.vertices[1:]).sum()
        )

    edges = {
        road.id: (*ends(road), compute_length_m(road)) for road in sample.drawn("road")
    }
    service_positions = np.array(
        [place.shape.vertices[0] for place in sample.emergency_places]
    )
    source_nodes = [
        node
        for edge in edges.values()
        for node in edge[:2]
        if great_circle_metres(node, service_positions).min() <= 150
    ]
    distance_by_node = distances_of(edges.values(), source_nodes, 3000)
    road_distances = [
        (road_id, least(map(distance_by_node.get, (a, b))), length_m)
        for road_id, (a, b, length_m) in edges.items()
    ]
    assert_same_rows(
        run(roads.emergency_road_distance),
        [row for row in road_distances if row[1] is not None],
        absolute=1e-5,
    )
