"""Ingestion and export jobs for vector formats: GeoParquet, GeoJSON, Shapefile and WKT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.functions.geometry import (
    get_bounds_columns,
    has_vertices,
    kind_name,
    num_vertices,
    rings,
)
from geoloom.functions.measures import area, signed_ring_area
from geoloom.functions.wkb import wkb_hex
from geoloom.functions.wkt import from_wkt, to_wkt
from geoloom.plans import inputs
from geoloom.runtime.staging import checkpoint, repartition_small_scan
from geoloom.runtime.storage import resolve_output_folder
from geoloom.runtime.tasks import with_column_once
from geoloom.sources import shapefile
from geoloom.sources.files import list_files
from geoloom.sources.geojson import read_geojson
from geoloom.sources.geoparquet import (
    audit_footers,
    read_geoparquet,
    read_geoparquet_files,
)
from geoloom.sources.geoparquet_writer import write_geoparquet

PARCEL_SCHEMA = "parcel_id bigint, land_use string, name string"

# Maps the extension of a delivery's main file to its format.
DELIVERY_FORMATS = {
    ".parquet": "geoparquet",
    ".geojson": "geojson",
    ".shp": "shapefile",
}


def watersheds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all watershed features as `(name, huc6, states, geometry)`."""
    files = inputs.files(spark, data_dir, "boundary_files", "watersheds", [".geojson"])
    return read_geojson(files, "name string, huc6 string, states string").select(
        "properties.*", "geometry"
    )


def read_boundary_records(
    spark: SparkSession, data_dir: str, folder: str, field: str, alias: str
) -> DataFrame:
    """Read the boundary Shapefile in `folder`, selecting the attribute `field` as a string column named `alias`."""
    files = inputs.files(spark, data_dir, "boundary_files", folder, shapefile.SUFFIXES)
    return (
        shapefile.read_shapefiles(files, [field])
        .filter(
            "assert_true(status = 'ok', path || ' is incomplete or cut off') IS NULL"
        )
        .select(
            "path",
            "record_no",
            F.col("properties")[field].cast("string").alias(alias),
            "geometry",
        )
    )


def read_geoparquet_parcels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read parcels and their source `path` from valid GeoParquet files in `folder`, defaulting to the deliveries."""
    if folder:
        files = list_files(spark, folder, suffixes=[".parquet"])
    else:
        files = inputs.files(
            spark, data_dir, "parcel_files", "geoparquet", [".parquet"]
        )
    return (
        read_geoparquet_files(files, PARCEL_SCHEMA)
        .filter("status = 'ok'")
        .select("path", "properties.*", "geometry")
    )


def watersheds_by_state(
    spark: SparkSession, data_dir: str, state: str = "CA"
) -> DataFrame:
    """Return the watersheds whose `states` column contains the given code, with geometry as hex WKB."""
    return (
        watersheds(spark, data_dir)
        .filter(F.col("states").contains(state))
        .select(
            "name",
            "huc6",
            kind_name("geometry").alias("kind"),
            num_vertices("geometry").alias("n_vertices"),
            wkb_hex("geometry").alias("wkb_hex"),
        )
    )


def geojson_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parcel in the GeoJSON deliveries, and one 'unreadable' row per corrupt file."""
    features = read_geojson(
        inputs.files(spark, data_dir, "parcel_files", "geojson", [".geojson"]),
        PARCEL_SCHEMA,
    )
    geometry_columns = kind_name("geometry").alias("kind"), wkb_hex("geometry").alias(
        "wkb_hex"
    )
    return features.select(
        "path", "feature_no", "status", "properties.*", *geometry_columns
    )


def shapefile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parcel in the Shapefile deliveries, with its ring and vertex counts, area and bounds."""
    records = _read_shapefile_parcels(
        inputs.files(spark, data_dir, "parcel_files", "shapefile", shapefile.SUFFIXES)
    )
    ring_areas_sql = f"transform({rings.sql('geometry')}, ring -> {signed_ring_area.sql('ring')}) AS ring_areas"
    return (
        records.filter("status = 'ok'")
        .selectExpr("*", ring_areas_sql)
        .select(
            "path",
            "record_no",
            "properties.*",
            F.expr("array_size(filter(ring_areas, area -> area < 0)) AS n_shells"),
            F.expr("array_size(filter(ring_areas, area -> area > 0)) AS n_holes"),
            num_vertices("geometry").alias("n_vertices"),
            area("geometry").alias("area_deg2"),
            *get_bounds_columns("geometry"),
        )
    )


def geoparquet_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parcels from GeoParquet files written by other tools and compute the centroid of each."""
    parcels = read_geoparquet_parcels(spark, data_dir).withColumn(
        "kind", kind_name("geometry")
    )
    return inputs.to_centroids(parcels).withColumnsRenamed(
        {"x": "centroid_x", "y": "centroid_y"}
    )


def geoparquet_metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the footer metadata of each GeoParquet delivery, flagging files that have none."""
    return audit_footers(
        inputs.files(spark, data_dir, "parcel_files", "geoparquet", [".parquet"])
    )


def parcel_delivery_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load GeoParquet, GeoJSON and Shapefile parcels into one GeoParquet dataset, and report on each delivery.

    A delivery that cannot be read in full is rejected, and none of its rows are loaded.
    """
    output = resolve_output_folder(spark, output, "parcels")

    def list_parcel_files(*suffixes: str) -> DataFrame:
        return inputs.files(spark, data_dir, "parcel_files", "", suffixes)

    source_dfs = (
        read_geoparquet_files(list_parcel_files(".parquet"), PARCEL_SCHEMA),
        read_geojson(list_parcel_files(".geojson"), PARCEL_SCHEMA),
        _read_shapefile_parcels(list_parcel_files(*shapefile.SUFFIXES)),
    )
    records = checkpoint(
        inputs.union(
            df.select("path", "status", "properties.*", "geometry") for df in source_dfs
        )
    )
    write_geoparquet(
        records.filter("status = 'ok'").drop("status").hint("rebalance"), output
    )

    metrics = {
        "n_parcels": F.count("*"),
        "n_ids": F.count_distinct("parcel_id"),
        "n_shapes": F.count("area"),
        "area_deg2": F.sum("area"),
    }
    loaded_parcels = read_geoparquet(spark, output).select(
        "path", "parcel_id", area("geometry").alias("area")
    )
    totals = loaded_parcels.groupBy("path").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    rejected = records.filter("status != 'ok'").selectExpr(
        "path", "'rejected' AS status"
    )
    format_cases = " ".join(
        f"WHEN endswith(path, '{suffix}') THEN '{name}'"
        for suffix, name in DELIVERY_FORMATS.items()
    )
    deliveries = list_parcel_files(*DELIVERY_FORMATS).selectExpr(
        "path", f"CASE {format_cases} END AS format"
    )
    report = deliveries.join(rejected, "path", "left").join(totals, "path", "left")
    return report.fillna({"status": "loaded", **dict.fromkeys(metrics, 0)})


def wkt_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the WKT of each upsert in the change feed, flagging 'missing' and 'malformed' values."""
    upserts = inputs.table(spark, data_dir, "feature_changes").filter("op = 'upsert'")
    edits = repartition_small_scan(
        upserts.select("change_id", "wkt"), "change_id"
    ).distinct()
    return with_column_once(edits, "geometry", from_wkt("wkt")).select(
        "change_id",
        F.expr(
            "CASE WHEN wkt IS NULL THEN 'missing' WHEN geometry IS NULL THEN 'malformed' ELSE 'ok' END AS status"
        ),
        F.upper(kind_name("geometry")).alias("kind"),
        num_vertices("geometry").alias("n_vertices"),
        F.when(has_vertices("geometry"), wkb_hex("geometry")).alias("wkb_hex"),
    )


def wkt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the geometries of every map layer as WKT that round-trips losslessly."""
    return inputs.decode_features(
        inputs.read_map_features(spark, data_dir, list(inputs.LAYERS))
    ).select(
        "layer",
        "id",
        F.upper(kind_name("geometry")).alias("kind"),
        num_vertices("geometry").alias("n_vertices"),
        to_wkt("geometry").alias("wkt"),
    )


def _read_shapefile_parcels(files: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(PARCEL_SCHEMA)
    properties = (
        F.col("properties")[field.name].try_cast(field.dataType).alias(field.name)
        for field in schema
    )
    return shapefile.read_shapefiles(files, schema.names).withColumn(
        "properties", F.struct(*properties)
    )
