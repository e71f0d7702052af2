"""Per-task memory usage must stay bounded as the input tables grow."""

import weakref
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoloom.functions.geometry import rectangle
from geoloom.operators.area_index import AreaIndex
from geoloom.operators.patches import connected_patches
from geoloom.operators.tiling import overviews, stack_rasters
from geoloom.operators.zonal import match_tiles, tile_footprints, zonal_stats
from geoloom.plans import hazards, inputs, regions, road_risk
from geoloom.plans.corridor import Corridor
from geoloom.plans.hazard_maps import HazardMaps
from geoloom.sources.files import list_files
from geoloom.sources.geotiff import catalog_rasters
from geoloom.sources.tiff import TiffImage
from geoloom.sources.tile_table import store_tiles
from tests.support.compare import assert_same_rows
from tests.support.shapes import Shape, shapes_to_df
from tests.support.work import (
    get_max_python_batch_bytes,
    count_scan_batches,
    get_shuffle_partition_counts,
)
from tests.support.writers import encode_geotiff

NUM_SHEETS = 20


@pytest.fixture
def write_table(spark, tmp_path):
    """Provide a function that writes a list of dicts as an input table and returns the data folder."""

    def write(name, rows):
        schema = to_arrow_schema(StructType.fromDDL(inputs.SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def default_batches(spark):
    """Reset the Arrow batch size limit that earlier raster steps set on the session."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


@pytest.fixture
def square_area(spark):
    """Build an index of a single 64-degree square, for shapes up to one degree in size."""
    return AreaIndex(
        shapes_to_df(spark, [Shape.box(0, 0, 64, 64)]).select("geometry"),
        largest_shape=1,
    )


def make_adjacent_sheets(path_template, fill_value):
    """Build rows for one-degree, 32x32 constant-value sheets laid out eastwards along the equator."""
    fields = {
        "width": 32,
        "height": 32,
        "y0": 1.0,
        "dx": 1 / 32,
        "dy": -1 / 32,
        "pixels": [fill_value] * 1024,
    }
    return [
        {"path": path_template.format(n), "x0": float(n), **fields}
        for n in range(NUM_SHEETS)
    ]


def test_sheet_scan_uses_single_row_batches_without_affecting_other_scans(
    spark, write_table
):
    rows = make_adjacent_sheets("flood/{}_RP10_a.tif", 1.5)
    folder = write_table("hazard_rasters", rows)
    sheets = HazardMaps.stored(spark, folder).rasters
    assert count_scan_batches(sheets) == NUM_SHEETS
    assert count_scan_batches(inputs.table(spark, folder, "hazard_rasters")) == 1
    sheets.createOrReplaceTempView("stored_sheets")
    actual = spark.sql("SELECT path, raster.bands[0] FROM stored_sheets")
    assert_same_rows(actual, [(row["path"], row["pixels"]) for row in rows])


def test_stored_tile_scan_uses_single_row_batches(spark, write_table):
    folder = write_table(
        "hazard_rasters", make_adjacent_sheets("flood/{}_RP10_a.tif", 1.5)
    )
    assert (
        count_scan_batches(
            store_tiles(HazardMaps.stored(spark, folder).rasters, f"{folder}/tiles")
        )
        == NUM_SHEETS
    )


def test_stack_rasters_shuffles_once_with_partitions_sized_by_pixel_count(
    spark, write_table, configure
):
    rp100 = make_adjacent_sheets("flood/{}_RP100_a.tif", 2.0)
    rp10 = make_adjacent_sheets("flood/{}_RP10_a.tif", 0.5)
    folder = write_table("hazard_rasters", rp100 + rp10)
    configure({"spark.geoloom.pixelsPerTask": 2048})
    stacked = stack_rasters(
        *(
            HazardMaps.stored(spark, folder).floods([period]).rasters
            for period in (100, 10)
        )
    )
    assert (
        get_shuffle_partition_counts(stacked, "_block")
        == [max(NUM_SHEETS, spark.sparkContext.defaultParallelism)] * 2
    )
    assert_same_rows(
        hazards.flood_depth_difference(spark, folder),
        [(row["path"], 1024, 0, 1.5, 1.5) for row in rp100],
    )


def test_zonal_stats_repartitions_tiles_when_zones_exceed_broadcast_threshold(
    spark, write_table, configure
):
    maps = HazardMaps.stored(
        spark,
        write_table("hazard_rasters", make_adjacent_sheets("flood/{}_RP10_a.tif", 1.0)),
    )
    zones = shapes_to_df(
        spark, [Shape.box(0, 0, NUM_SHEETS, (n + 1) / 8) for n in range(8)]
    )
    matches = match_tiles(
        zones, "geometry", tile_footprints(maps.headers(), maps.tile_size)
    )
    configure(
        {
            "spark.geoloom.broadcastBytes": 10_000,
            "spark.geoloom.pixelsPerTask": 256 * 256,
        }
    )
    actual = zonal_stats(matches, "geometry", maps.tiles, ["id"])
    read_partition_counts = get_shuffle_partition_counts(maps.tiles(), "raster")
    assert get_shuffle_partition_counts(actual, "raster") == [
        *read_partition_counts,
        max(NUM_SHEETS, spark.sparkContext.defaultParallelism),
    ]
    assert_same_rows(
        actual.select("id", "n_pixels"),
        [(n, NUM_SHEETS * 128 * (n + 1)) for n in range(8)],
    )


def test_risk_scores_scan_flood_and_landslide_sheets_in_single_row_batches(
    spark, run, sample, tmp_path
):
    sheets = pq.read_table(f"{sample.folder}/hazard_rasters.parquet").combine_chunks()
    pq.write_table(sheets, tmp_path / "hazard_rasters.parquet")
    maps = HazardMaps.stored(spark, str(tmp_path))
    corridor = run(
        Corridor.of, code="NL", grid=road_risk.GRIDS["squares"], roads_only=True
    )
    assert count_scan_batches(
        corridor.flooded_pixels(maps, road_risk.SCORED_PERIODS, "f")
    ) == len(sheets)
    assert count_scan_batches(corridor.landslide_classes(maps)) == len(sheets)


def test_filter_shapes_does_not_buffer_entire_partition(spark, square_area, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    west = "IF(id < 4999, 30D, raise_error('The last shape was read before the first came out'))"
    df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "repeat(string(id % 10), 50000) AS name"
    )
    shapes = df.withColumn("geometry", rectangle(west, 30.0, 30.5, 30.5))
    assert square_area.filter_shapes(shapes, ["id"]).first().id == 0


def test_relate_shapes_preserves_passthrough_columns(spark, square_area, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    values = "timestamp_micros(id), binary(string(id)), decimal(id), map(id, array(id, NULL)), array(struct(id))"
    df = spark.range(6, numPartitions=1).selectExpr(
        "id", f"IF(id % 2 = 0, struct({values}), NULL) AS details"
    )
    west = "array(30D, 31D, 63.75D, 64D, 64.25D, 64.5D)[id]"
    shapes = df.withColumn("geometry", rectangle(west, 30.0, f"{west} + 0.5", 30.5))
    actual = square_area.relate_shapes(shapes).sort("id").collect()
    assert [row.relation for row in actual] == [
        "contains",
        "contains",
        "overlaps",
        "touches",
    ]
    assert [row[:-1] for row in actual] == [tuple(row) for row in shapes.take(4)]


def test_tiff_image_is_freed_immediately_when_unreferenced():
    image = TiffImage(pa.BufferReader(encode_geotiff(np.ones((1, 20, 20), "u1"))))
    assert image.read(0, 0, 20, 20, 1).sum() == 400
    image_ref = weakref.ref(image)
    del image
    assert image_ref() is None


def test_packed_geotiffs_use_small_arrow_batches(spark, tmp_path, default_batches):
    content = encode_geotiff(np.ones((1, 500, 1000), "u1"))
    files = pa.Table.from_pylist(
        [{"path": f"{n}.tif", "content": content} for n in range(40)]
    )
    pq.write_table(files, tmp_path / "files.parquet")
    catalog = catalog_rasters(list_files(spark, str(tmp_path / "files.parquet")))
    assert get_max_python_batch_bytes(catalog) < 5 << 20


def stats_of_one_zone(tiles):
    zone = shapes_to_df(tiles.sparkSession, [Shape.box(0, 0, 1, 1)])
    matches = match_tiles(
        zone, "geometry", tile_footprints(tiles.select("path", "raster"))
    )
    return zonal_stats(matches, "geometry", tiles, ["id"])


@pytest.mark.parametrize(
    "step",
    [
        stats_of_one_zone,
        lambda tiles: stack_rasters(tiles, tiles),
        partial(overviews, factor=64),
        connected_patches,
    ],
    ids=["zones", "stacking", "overviews", "patches"],
)
def test_tiles_use_small_arrow_batches(spark, write_table, default_batches, step):
    overrides = {
        "width": 256,
        "height": 256,
        "dx": 1 / 256,
        "dy": -1 / 256,
        "nodata": 0.0,
        "pixels": np.zeros(256 * 256),
    }
    folder = write_table(
        "hazard_rasters",
        [row | overrides for row in make_adjacent_sheets("flood/{}_RP10_a.tif", 0.0)],
    )
    tiles = HazardMaps.stored(spark, folder).tiles()
    step(tiles)
    assert get_max_python_batch_bytes(tiles) < 5 << 20


def test_reverse_geocode_partition_count_scales_with_observations(
    spark, write_table, configure
):
    county = {
        "id": "a",
        "country": "NL",
        "subtype": "county",
        "geometry": Shape.box(0, 0, 2, 2).wkb(),
    }
    write_table("division_areas", [county])
    configure({"spark.geoloom.pointsPerTask": 10})
    for num_partitions in (n * spark.sparkContext.defaultParallelism for n in (2, 4)):
        ids = range(5 * num_partitions)
        rows = [
            {
                "observation_id": n,
                "anonymized_longitude": 1.0,
                "anonymized_latitude": 1.0,
            }
            for n in ids
        ]
        actual = regions.observation_reverse_geocode(
            spark, write_table("observations", 2 * rows)
        )
        assert get_shuffle_partition_counts(actual, "observation_id") == [
            num_partitions
        ]
        assert_same_rows(actual, [(n, None, None, "a", 1) for n in ids])
