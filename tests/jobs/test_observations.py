import math
from collections import Counter

import pytest

from geoloom.operators.grids import SquareGrid
from geoloom.plans import inputs, observations, species
from tests.support.cells import geohash_of, get_h3_cells
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    get_physical_plan,
    collect_rows,
)
from tests.support.shapes import Layer, Shape, compute_convex_hull


def test_species_extract(run, sample):
    chickadees = (
        row for row in sample.observations if row.common_name == "mountain chickadee"
    )
    expected = [
        (
            r.observation_id,
            r.observed_at,
            r.scientific_name,
            r.at and Shape.point(*r.at).hex,
        )
        for r in chickadees
    ]
    assert_same_rows(run(observations.species_extract), expected)


@pytest.mark.parametrize("fraction", [0.001, 0.2])
def test_sample_is_unbiased_and_independent_of_partitioning(
    run, sample, configure, fraction
):
    sampled = collect_rows(run(observations.observation_sample, fraction=fraction))
    assert not Counter(row[0] for row in sampled) - Counter(
        row.observation_id for row in sample.observations
    )
    sampled_counts = Counter(row[4] for row in sampled) + Counter({"all": len(sampled)})
    for name, count in [
        *Counter(row.common_name for row in sample.observations).items(),
        ("all", len(sample.observations)),
    ]:
        assert (
            abs(sampled_counts[name] - count * fraction)
            <= 5 * math.sqrt(count * fraction) + 5
        )
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    assert_same_rows(run(observations.observation_sample, fraction=fraction), sampled)


def test_proximity_filter_is_pushed_down(run):
    assert "GreaterThanOrEqual(anonymized_longitude,-74.21969)" in get_physical_plan(
        run(observations.observations_near_point)
    )


def test_hex_density(run, sample):
    names = group_by_key(
        zip(
            get_h3_cells([row.at for row in sample.located]),
            (row.common_name for row in sample.located),
        )
    )

    def expected_row(cell):
        counts = Counter(name for name in names[cell] if name is not None)
        return (
            cell,
            len(names[cell]),
            len(counts),
            min(counts, key=lambda name: (-counts[name], name), default=None),
        )

    assert_same_rows(
        run(observations.observation_hex_density), map(expected_row, names)
    )


def test_approx_site_counts_are_within_tolerance(run, sample):
    geohashes = {xy: geohash_of(*xy, 4) for xy in {row.at for row in sample.located}}
    rows_by_cell = group_by_key(
        (geohashes[row.at][:length], row)
        for row in sample.located
        for length in (1, 2, 3, 4)
    )
    actual = collect_rows(run(observations.approx_sites_per_geohash))
    assert_same_rows(
        [row[:3] for row in actual],
        [(cell, len(cell), len(rows)) for cell, rows in rows_by_cell.items()],
    )
    for cell, _, _, num_sites, num_species in actual:
        assert num_sites == pytest.approx(
            len({row.at for row in rows_by_cell[cell]}), rel=0.05, abs=1
        )
        assert num_species == pytest.approx(
            len({row.common_name for row in rows_by_cell[cell]} - {None}),
            rel=0.05,
            abs=1,
        )


def test_default_sql_query_uses_no_python_udfs(run):
    assert "EvalPython" not in get_physical_plan(run(observations.spatial_sql_report))


def test_sql_report_accepts_custom_query(run, sample):
    query = "SELECT count(*) FROM observation_points WHERE st_y(location) > 40"
    assert_same_rows(
        run(observations.spatial_sql_report, question=query),
        [[sum(r.at[1] > 40 for r in sample.located)]],
    )


def test_species_ranges(run, sample):
    positions_by_species = group_by_key(
        (row.common_name, row.at)
        for row in sample.observations
        if row.common_name in species.MAPPED_SPECIES
    )

    def expected_row(name):
        sites = set(positions_by_species[name]) - {None}
        hull = compute_convex_hull(sites)
        return (
            name,
            len(positions_by_species[name]),
            len(sites),
            *((hull.name, hull.area, hull.hex) if hull else [None] * 3),
        )

    actual = collect_rows(run(species.species_ranges))
    assert_same_rows(actual, map(expected_row, positions_by_species))
    assert actual == sorted(actual, key=lambda row: -row[1])


def test_species_range_overlaps(run, sample):
    positions_by_species = group_by_key(
        (row.scientific_name, row.at)
        for row in sample.located
        if row.scientific_name is not None
    )
    ranges = Layer(
        (name, hull)
        for name, positions in positions_by_species.items()
        if (hull := compute_convex_hull(set(positions))).area
    )
    relations = [
        (a, b, x.area, y.area, x.relation(y))
        for a, x in ranges.items
        for b, y in ranges.near(x)
        if a < b
    ]
    assert_same_rows(
        run(species.species_range_overlaps),
        [row for row in relations if row[-1] != "disjoint"],
    )


def test_species_sites(run, sample):
    occurrences = {
        (row.common_name, row.at)
        for row in sample.located
        if row.common_name is not None
    }
    tiles = group_by_key(((name, geohash_of(*xy, 5)), xy) for name, xy in occurrences)
    expected = [
        (*key, len(sites), Shape(4, [[[xy]] for xy in sorted(sites)]))
        for key, sites in tiles.items()
    ]
    assert_same_rows(
        [
            (*row[:3], Shape.from_wkt(row[3]))
            for row in collect_rows(run(species.species_sites))
        ],
        expected,
    )


def test_range_model_covers_at_least_95_percent_of_species_sites(run, sample):
    site_counts = Counter(
        name
        for name, _ in {(row.common_name, row.at) for row in sample.located}
        if name is not None
    )
    cells_by_species = group_by_key(
        (row.common_name, row) for row in run(species.species_range_model).collect()
    )
    assert {
        name: sum(cell.n_present for cell in cells)
        for name, cells in cells_by_species.items()
    } == site_counts
    for name, cells in cells_by_species.items():
        assert (
            sum(cell.n_present for cell in cells if cell.in_range)
            >= 0.95 * site_counts[name]
        )
        assert all(
            0 < cell.probability < 1 and cell.n_present <= cell.n_sites
            for cell in cells
        )


def test_range_model_beats_prevalence_baseline_on_held_out_sites(spark, sample):
    occurrences = {
        (row.common_name, *row.at)
        for row in sample.located
        if row.common_name is not None
    }
    sites = sorted({occurrence[1:] for occurrence in occurrences})
    held_out = set(sites[::5])
    training = [
        occurrence for occurrence in occurrences if occurrence[1:] not in held_out
    ]
    model = species.fit_occurrence_model(
        spark.createDataFrame(training, ["common_name", *inputs.POSITION_COLUMNS]),
        SquareGrid(1),
    )
    probabilities = {
        (row.common_name, row.cell_x, row.cell_y): row.probability
        for row in model.collect()
    }
    prevalence = {
        name: count / (len(sites) - len(held_out))
        for name, count in Counter(row[0] for row in training).items()
    }

    def squared_error(predict):
        return sum(
            (predict(name, x, y) - ((name, x, y) in occurrences)) ** 2
            for name in prevalence
            for x, y in held_out
        )

    model_error = squared_error(
        lambda name, x, y: probabilities.get((name, math.floor(x), math.floor(y)), 0)
    )
    assert model_error < squared_error(lambda name, x, y: prevalence[name])
