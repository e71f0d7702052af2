import math
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from geoloom.plans import regions
from geoloom.sources.geoparquet import file_extents, read_geoparquet
from tests.support.cells import get_h3_boundaries, hexagons_around
from tests.support.compare import (
    assert_same_rows,
    max_non_null,
    group_by_key,
    least,
    collect_rows,
)
from tests.support.sample import make_cached_point_lookup
from tests.support.shapes import Layer, Shape


def test_observations_per_country(spark, run, sample, tmp_path):
    countries = Layer(
        (attributes["NAME_EN"], shape)
        for _, attributes, shape in sample.boundaries("countries")
    )
    lookup_names = make_cached_point_lookup(countries.containing)
    counts = Counter(
        name
        for record in sample.good_records
        for name in lookup_names((record.x, record.y))
    )
    ranked_names = sorted(counts, key=lambda name: (-counts[name], name is None, name))
    actual = run(regions.observations_per_country, output=str(tmp_path))
    assert_same_rows(
        actual,
        [(name, counts[name], rank) for rank, name in enumerate(ranked_names, 1)],
    )

    written = collect_rows(read_geoparquet(spark, str(tmp_path)))
    assert [(name, count) for count, _, name in written] == [
        (name, counts[name]) for name in ranked_names
    ]
    assert all(
        (name, Shape.from_row(shape)) in countries.items for _, shape, name in written
    )
    assert file_extents(spark, str(tmp_path)).count() == 1


def test_observations_per_state(run, sample):
    records = [
        (number, attributes["iso_3166_2"], shape)
        for number, attributes, shape in sample.boundaries("states")
    ]
    lookup_codes = make_cached_point_lookup(
        Layer(record[1:] for record in records).meeting
    )
    counts = Counter(code for row in sample.located for code in lookup_codes(row.at))
    expected = [
        (n, code, counts[code], shape and shape.area, len(counts))
        for n, code, shape in records
        if code and counts[code]
    ]
    assert_same_rows(run(regions.observations_per_state), expected)


def test_observations_per_watershed(run, sample):
    basins = [
        (fields["huc6"], shape)
        for fields, shape in sample.watersheds
        if fields.get("huc6") is not None
    ]
    lookup_codes = make_cached_point_lookup(Layer(basins).containing)
    rows_by_basin = group_by_key(
        (code, row) for row in sample.located for code in set(lookup_codes(row.at))
    )
    expected = [
        (
            code,
            len(rows_by_basin[code]),
            len({r.at for r in rows_by_basin[code]}),
            len({r.common_name for r in rows_by_basin[code]} - {None}),
        )
        for code in dict(basins)
    ]
    assert_same_rows(run(regions.observations_per_watershed), expected)


def test_reverse_geocode(run, sample):
    lookups = [
        make_cached_point_lookup(sample.areas(subtype).meeting)
        for subtype in regions.SUBTYPES
    ]
    expected = {
        (
            row.observation_id,
            *(least(lookup(row.at)) for lookup in lookups),
            len(lookups[-1](row.at)),
        )
        for row in sample.observations
    }
    assert_same_rows(run(regions.observation_reverse_geocode), expected)


def test_top_species_per_region(run, sample):
    lookup_regions = make_cached_point_lookup(sample.areas("region").containing)
    named_rows = (row for row in sample.located if row.common_name is not None)
    expected = [
        (region, rank, name, count, count / len(names))
        for region, names in group_by_key(
            (region, row.common_name)
            for row in named_rows
            for region in lookup_regions(row.at)
        ).items()
        for rank, (name, count) in enumerate(
            sorted(Counter(names).items(), key=lambda pair: (-pair[1], pair[0]))[:20], 1
        )
    ]
    assert_same_rows(run(regions.top_species_per_region), expected)


def test_sampled_country_counts(run, sample):
    countries = sample.areas("country", tag="country")
    lookup_codes = make_cached_point_lookup(countries.containing)
    counts = Counter(
        code for row in sample.located for code in set(lookup_codes(row.at))
    )
    expected_unsampled = [
        (code, counts[code], counts[code]) for code in dict(countries.items)
    ]
    assert_same_rows(run(regions.sampled_country_counts, one_in=1), expected_unsampled)
    for code, sampled_count, estimate in collect_rows(
        run(regions.sampled_country_counts)
    ):
        assert estimate == 1000 * sampled_count
        assert (
            abs(sampled_count - counts[code] / 1000)
            <= 5 * math.sqrt(counts[code] / 1000) + 5
        )


def test_region_hex_cover_for_smallest_region_of_each_topology(spark, sample, tmp_path):
    def bbox_area(item):
        xmin, ymin, xmax, ymax = item[1].bounds
        return (xmax - xmin) * (ymax - ymin)

    regions_by_topology = group_by_key(
        ((len(shape.members) > 1, len(shape.rings) > len(shape.members)), (key, shape))
        for key, shape in sample.areas("region").items
    )
    smallest_regions = dict(
        min(group, key=bbox_area) for group in regions_by_topology.values()
    )
    relations = [
        (key, cell, shape.relation(boundary))
        for key, shape in smallest_regions.items()
        for cell, boundary in get_h3_boundaries(hexagons_around(shape)).items()
    ]
    areas = pq.read_table(f"{sample.folder}/division_areas.parquet")
    area_filter = pc.field("id").isin(list(smallest_regions)) | (
        pc.field("subtype") != "region"
    )
    pq.write_table(areas.filter(area_filter), tmp_path / "division_areas.parquet")
    actual = regions.region_hex_cover(spark, str(tmp_path))
    assert_same_rows(
        actual,
        [
            (key, cell, relation == "contains")
            for key, cell, relation in relations
            if relation != "disjoint"
        ],
    )


def test_county_road_profile(run, sample):
    counties = sample.areas("county")
    roads_by_county = group_by_key(
        (county, road)
        for road in sample.layer("road")
        for county in counties.meeting(road.shape)
    )
    contained_counts = Counter(
        county
        for road in sample.layer("road")
        for county in counties.containing(road.shape)
    )
    home_counts = Counter(
        county
        for home in sample.homes
        for county in counties.containing(Shape.point(*home.shape.centroid))
    )

    def expected_row(county):
        roads = roads_by_county[county.id]
        num_motorways = sum(road.kind == "motorway" for road in roads)
        max_speed = max_non_null(road.speed for road in roads)
        return (
            county.id,
            county.name,
            len(roads),
            contained_counts[county.id],
            num_motorways,
            max_speed,
            home_counts[county.id],
        )

    expected = [
        expected_row(area)
        for area in sample.layer("division")
        if area.subtype == "county"
    ]
    assert_same_rows(run(regions.county_road_profile), expected)
