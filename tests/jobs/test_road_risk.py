import copy
import functools
import logging
import math
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from geoloom.plans import assets, corridor, risk_refresh, road_risk
from geoloom.sources.geoparquet import read_geoparquet
from tests.support.cells import get_h3_boundaries, hexagons_around
from tests.support.compare import (
    assert_same_rows,
    max_non_null,
    group_by_key,
    least,
    get_physical_plan,
    collect_rows,
)
from tests.support.shapes import Layer, Shape

PERIODS = road_risk.SCORED_PERIODS


class ExpectedCorridor:
    """Brute-force reference features for the grid cells that intersect the country's motorways."""

    def __init__(self, sample, grid, get_features):
        self.assets = {
            kind: {
                key: row
                for key, row in get_features(layer).items()
                if row.kind in classes and sample.country.meeting(row.shape)
            }
            for kind, (layer, classes) in assets.ASSETS.items()
        }
        self.speeds = {road.id: road.speed for road in sample.layer("road")}
        self.sheets = [
            raster
            for raster in sample.sheets
            if sample.country.meeting(raster.footprint)
        ]
        self.outlines = grid([road.shape for road in self.assets["motorway"].values()])
        candidates = Layer(self.outlines.items())
        motorways = sorted(self.assets["motorway"].items())
        self.cells = group_by_key(
            (cell, key)
            for key, road in motorways
            for cell in candidates.meeting(road.shape)
        )
        self._counts = Counter(
            (cell, kind)
            for kind in corridor.ASSET_COUNTS
            for row in self.assets[kind].values()
            for cell in candidates.containing(Shape.point(*row.shape.centroid))
        )

    def counts(self, cell):
        return [self._counts[cell, kind] for kind in ("repair", "emergency", "home")]

    def top_speed(self, cell):
        return max_non_null(map(self.speeds.get, self.cells[cell]))

    def flooded(self, cell, period):
        boundary = self.outlines[cell]
        rasters = [
            r
            for r in self.sheets
            if r.period == period and boundary.intersects(r.footprint)
        ]
        return (
            sum(len(raster.inside(boundary)) for raster in rasters) if rasters else None
        )

    def overlapping_tiles(self, cell, rasters):
        tiles = (tile for raster in rasters for _, _, tile in raster.tiles())
        return [
            tile
            for tile in tiles
            if self.outlines[cell].relation(tile.footprint) == "overlaps"
        ]

    def landslide(self, cell, overlapping=False):
        landslide_rasters = [
            raster for raster in self.sheets if raster.path.startswith("landslide/")
        ]
        rasters = (
            self.overlapping_tiles(cell, landslide_rasters)
            if overlapping
            else landslide_rasters
        )
        return max_non_null(
            int(value)
            for raster in rasters
            for value in raster.inside(self.outlines[cell])
            if value
        )

    def classic_row(self, cell):
        speed, (repair, emergency, homes) = self.speeds.get(
            self.cells[cell][0]
        ), self.counts(cell)
        flood_counts = [
            len(
                self.overlapping_tiles(
                    cell, [r for r in self.sheets if r.period == period]
                )
            )
            for period in PERIODS
        ]
        score = 2.6 + 0.3 * homes / 21042 - 0.5 * emergency / 113 - 0.5 * repair / 59
        score += (0 if speed is None else 0.3 * (speed - 30) / 100) + math.sumprod(
            (0.4, 0.09, 0.07), flood_counts
        ) / 4
        return (
            *cell,
            speed,
            repair,
            emergency,
            homes,
            *flood_counts,
            score,
            (score - 2.191) / (4.25 - 1.337),
        )


def hexagons(shapes):
    cells = set().union(*map(hexagons_around, shapes))
    return {(cell,): boundary for cell, boundary in get_h3_boundaries(cells).items()}


def squares(shapes):
    extents = ([math.floor(16 * bound) for bound in shape.bounds] for shape in shapes)
    cells = {
        (x, y)
        for x0, y0, x1, y1 in extents
        for x in range(x0 - 1, x1 + 1)
        for y in range(y0 - 1, y1 + 1)
    }
    return {
        (x, y): Shape.box(x / 16, y / 16, (x + 1) / 16, (y + 1) / 16) for x, y in cells
    }


def scaled(values):
    low, high = least(values), max_non_null(values)
    return [
        0.0 if value is None or low == high else (value - low) / (high - low)
        for value in values
    ]


@pytest.fixture(scope="module")
def expected(sample):
    return functools.cache(
        lambda grid: ExpectedCorridor(
            sample, grid, lambda layer: {row.id: row for row in sample.layer(layer)}
        )
    )


def test_country_asset_extract(spark, run, expected, caplog):
    extracts = expected(hexagons).assets
    with caplog.at_level(logging.INFO, "geoloom"):
        actual = run(assets.country_asset_extract)
    assert_same_rows(
        actual,
        [
            (kind, r.id, r.kind, *r.shape.bounds)
            for kind in extracts
            for r in extracts[kind].values()
        ],
    )
    for kind, rows in extracts.items():
        assert f"'{kind}': {len(rows)}" in caplog.text
        assert spark.table(f"{kind}_assets").select("geometry").count() == len(rows)


def test_motorway_hex_grid(run, expected):
    grid = expected(hexagons)
    actual = [
        (*row[:6], Shape.from_wkt(row[6]))
        for row in collect_rows(run(corridor.motorway_hex_grid))
    ]
    assert_same_rows(
        actual,
        [
            (*c, len(road_ids), *grid.outlines[c].bounds, grid.outlines[c])
            for c, road_ids in grid.cells.items()
        ],
    )


def test_hex_features(run, expected):
    grid = expected(hexagons)
    assert_same_rows(
        run(corridor.hex_features),
        [(*cell, grid.top_speed(cell), *grid.counts(cell)) for cell in grid.cells],
    )


def test_hex_landslide_class(run, expected):
    grid = expected(hexagons)
    rows = [
        (*cell, grid.landslide(cell), grid.landslide(cell, overlapping=True))
        for cell in grid.cells
    ]
    assert_same_rows(run(corridor.hex_landslide_class), rows)


def test_hex_flood_pivot(run, expected):
    grid = expected(hexagons)
    rows = [
        (*cell, *(grid.flooded(cell, period) for period in corridor.RETURN_PERIODS))
        for cell in grid.cells
    ]
    assert_same_rows(run(corridor.hex_flood_pivot), rows)


@pytest.mark.parametrize(
    "job, cells",
    [
        (road_risk.road_risk_index, hexagons),
        (road_risk.road_risk_index_squares, squares),
    ],
)
def test_classic_index(spark, run, expected, tmp_path, job, cells):
    grid = expected(cells)
    rows = {cell: grid.classic_row(cell) for cell in grid.cells}
    assert_same_rows(run(job, output=str(tmp_path)), rows.values())
    written_rows = collect_rows(
        read_geoparquet(spark, str(tmp_path)).select("geometry", "norm_risk_score")
    )
    actual = [(Shape.from_row(geometry), score) for geometry, score in written_rows]
    assert_same_rows(
        actual, [(grid.outlines[cell], row[-1]) for cell, row in rows.items()]
    )


def expected_corrected_rows(grid):
    rows = [
        (
            *cell,
            grid.top_speed(cell),
            *grid.counts(cell),
            *(grid.flooded(cell, period) or 0 for period in PERIODS),
            grid.landslide(cell),
        )
        for cell in grid.cells
    ]
    *features, landslide_classes = list(zip(*rows))[-8:]
    scores = [
        2
        + math.sumprod((0.3, -0.5, -0.5, 0.3, 0.4, 0.09, 0.07), values)
        + (0.6 * (hazard - 1) / 4 if hazard else 0)
        for *values, hazard in zip(*map(scaled, features), landslide_classes)
    ]
    return [
        (*row, *score_pair) for row, *score_pair in zip(rows, scores, scaled(scores))
    ]


def test_corrected_index(run, expected):
    assert_same_rows(
        run(road_risk.road_risk_index_corrected),
        expected_corrected_rows(expected(squares)),
        absolute=1e-12,
    )


def test_index_from_geotiffs(run, sample, expected):
    grid = copy.copy(expected(hexagons))
    rasters = (
        raster
        for raster, _, srid, _ in filter(None, sample.images.values())
        if srid == 4326
    )
    grid.sheets = [
        raster for raster in rasters if sample.country.meeting(raster.footprint)
    ]
    assert_same_rows(
        run(road_risk.road_risk_from_geotiffs),
        expected_corrected_rows(grid),
        absolute=1e-12,
    )


def test_feature_ranges(run, expected):
    grid = expected(squares)
    features = {
        "speed_limit": map(grid.top_speed, grid.cells),
        "landslide_class": map(grid.landslide, grid.cells),
        **dict(zip(corridor.ASSET_COUNTS.values(), zip(*map(grid.counts, grid.cells)))),
        **{
            f"rp{period}": [grid.flooded(cell, period) or 0 for cell in grid.cells]
            for period in corridor.RETURN_PERIODS
        },
    }
    non_null = {
        name: [float(value) for value in values if value is not None]
        for name, values in features.items()
    }
    assert_same_rows(
        run(road_risk.risk_feature_ranges),
        [(k, len(v), least(v), max_non_null(v)) for k, v in non_null.items()],
    )


def test_country_without_motorways_has_no_cells(run):
    assert run(road_risk.road_risk_index_corrected, country="??").count() == 0


def test_incremental_refresh_matches_full_recompute(spark, sample, tmp_path):
    for name in (
        "division_areas",
        "places",
        "road_segments",
        "buildings",
        "hazard_rasters",
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample.folder}/{name}.parquet")
    change_feed = pq.read_table(f"{sample.folder}/feature_changes.parquet")
    is_early = pc.field("changed_at") < datetime(2025, 3, 5, tzinfo=UTC)
    (tmp_path / "feature_changes.parquet").mkdir()

    def refresh():
        return collect_rows(
            risk_refresh.road_risk_incremental_refresh(
                spark, str(tmp_path), f"{tmp_path}/out"
            )
        )

    for name, batch_filter in (("first", ~is_early), ("late", is_early)):
        pq.write_table(
            change_feed.filter(batch_filter),
            tmp_path / "feature_changes.parquet" / f"{name}.parquet",
        )
        actual = refresh()
    grid = ExpectedCorridor(sample, hexagons, sample.edited)
    rows = [grid.classic_row(cell) for cell in grid.cells]
    assert_same_rows([row[:-1] for row in actual], rows)
    assert not all(row[-1] for row in actual)
    assert_same_rows(refresh(), [(*row, False) for row in rows])
    sizes = [
        sum(f.stat().st_size for f in v.glob("*.parquet"))
        for v in sorted(tmp_path.glob("out/features/v*"))
    ]
    assert sizes[-1] < sizes[-2] < sizes[0] / 2


def test_prunes_rasters_and_features_outside_country_bounds(
    spark, run, sample, tmp_path
):
    for name in ("division_areas", "places", "buildings"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample.folder}/{name}.parquet")
    # Synthetic out-of-bounds rows: a raster too large to tile, and a road whose bbox does not match its geometry.
    rasters, roads = (
        pq.read_table(f"{sample.folder}/{name}.parquet")
        for name in ("hazard_rasters", "road_segments")
    )
    oversized = {
        "path": "flood/far_RP10_a.tif",
        "x0": 100.0,
        "y0": -40.0,
        "dx": 1e-9,
        "dy": -1e-9,
        "pixels": [1.0],
    }
    oversized = pa.Table.from_pylist(
        [oversized | {"width": 2_000_000_000, "height": 2_000_000_000}], rasters.schema
    )
    pq.write_table(
        pa.concat_tables([rasters, oversized]), tmp_path / "hazard_rasters.parquet"
    )
    line = Shape.line(
        [sample.country.items[0][1].bounds[:2], sample.country.items[0][1].bounds[2:]]
    )
    road = pa.Table.from_pylist(
        [{"id": "far", "class": "motorway", "geometry": line.wkb()}], roads.schema
    )
    road = road.append_column(
        "bbox", [[{"xmin": 100.0, "ymin": -41.0, "xmax": 101.0, "ymax": -40.0}]]
    )
    pq.write_table(
        pa.concat_tables([roads, road], promote_options="default"),
        tmp_path / "road_segments.parquet",
    )

    actual = corridor.hex_flood_pivot(spark, str(tmp_path))
    assert "LessThanOrEqual(x0," in get_physical_plan(actual)
    assert_same_rows(actual, run(corridor.hex_flood_pivot))
