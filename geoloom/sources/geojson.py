"""Reader for GeoJSON FeatureCollections (RFC 7946), using Spark's built-in JSON parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.functions.formula import formula, let
from geoloom.functions.geometry import KIND_NAMES, PARTS_TYPE, from_parts, vertex
from geoloom.runtime.staging import checkpoint, stage
from geoloom.runtime.tasks import with_column_once
from geoloom.sources.files import has_inline_content, read_file_content
from geoloom.sources.json_pieces import read_json_chunks

# Approximate maximum size of the text that a task parses as a single value.
BLOCK_BYTES = 8 << 20

# Coordinates are first read as strings, because their nesting depth depends on the geometry type.
_FEATURE_COLLECTION_SCHEMA = """_corrupt string,
    features array<struct<geometry: struct<type: string, coordinates: string>, properties: map<string, string>>>"""


def read_geojson(
    files: DataFrame, properties: str | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one `(path, feature_no, status, properties, geometry)` row per feature, numbered from 1 in each file.

    `properties` is a map of strings, or a struct if a DDL schema such as 'name string, height double' is given.
    A file that is not a complete FeatureCollection produces a single row with status 'unreadable' instead of 'ok'.
    Files in a directory tree that exceed `block_bytes` are split at feature boundaries and parsed in parallel.
    """
    is_large = (
        F.lit(False) if has_inline_content(files) else F.col("n_bytes") > block_bytes
    )
    unsplit_df = _parse_documents(
        with_column_once(files.filter(~is_large), "content", read_file_content(files))
    )
    chunks_df = unsplit_df.selectExpr("path", "0 AS before", "features")
    if not has_inline_content(files) and not files.filter(is_large).isEmpty():
        chunks_df = chunks_df.union(
            _parse_in_chunks(files.filter(is_large), block_bytes)
        )

    # Compute `ok` before the explode, or every feature row would carry a copy of its chunk's entire array.
    chunks_df = chunks_df.selectExpr(
        "path",
        "before",
        "features IS NOT NULL AS ok",
        "coalesce(features, array(NULL)) AS run",
    )
    properties_col = F.col("feature.properties")
    if properties is not None:
        schema = StructType.fromDDL(properties)
        properties_col = F.struct(
            *(
                properties_col[field.name].try_cast(field.dataType).alias(field.name)
                for field in schema
            )
        )
    return chunks_df.selectExpr(
        "path", "before", "ok", "posexplode(run) AS (place, feature)"
    ).select(
        "path",
        F.expr("IF(ok, before + place + 1, NULL) AS feature_no"),
        F.expr("IF(ok, 'ok', 'unreadable') AS status"),
        properties_col.alias("properties"),
        _geometry_sql("feature.geometry.type", "feature.geometry.coordinates").alias(
            "geometry"
        ),
    )


def _parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse `content` into a `features` column, which is null unless the document is a complete FeatureCollection."""
    text = F.expr(
        "string(IF(startswith(content, X'EFBBBF'), substr(content, 4), content))"
    )
    collection = F.from_json(
        text, _FEATURE_COLLECTION_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}
    )
    parsed_df = with_column_once(documents_df, "json", collection)
    return parsed_df.withColumn(
        "features", F.expr("IF(json._corrupt IS NULL, json.features, NULL)")
    )


def _parse_in_chunks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return each chunk's `features` and feature offset (`before`). A malformed file produces one null chunk."""
    chunks_df = checkpoint(
        _parse_documents(read_json_chunks(files, "features", block_bytes)).select(
            "path", "start", "features"
        )
    )
    file_window = Window.partitionBy("path")
    size = F.col("size")
    offsets_df = chunks_df.selectExpr(
        "path", "start", "array_size(features) AS size"
    ).select(
        "path",
        "start",
        (F.sum(size).over(file_window.orderBy("start")) - size)
        .cast("int")
        .alias("before"),
        F.every(size.isNotNull()).over(file_window).alias("is_whole"),
    )
    joined_df = chunks_df.join(
        stage(offsets_df.filter("is_whole OR start = 0")).join_side(), ["path", "start"]
    )
    return joined_df.selectExpr(
        "path", "before", "IF(is_whole, features, NULL) AS features"
    )


@formula
def _geometry_sql(kind: str, coordinates: str) -> str:
    def parse_coordinates(depth: int) -> str:
        return f"from_json({coordinates}, '{'array<' * depth}double{'>' * depth}')"

    nested_sql = rf"""CASE WHEN {coordinates} RLIKE r'\A\[\s*\]\z' THEN array()
        WHEN {kind} = 'Point' THEN array(array(array({parse_coordinates(1)})))
        WHEN {kind} = 'LineString' THEN array(array({parse_coordinates(2)}))
        WHEN {kind} = 'Polygon' THEN array({parse_coordinates(3)})
        WHEN {kind} = 'MultiPoint' THEN transform({parse_coordinates(2)}, _position -> array(array(_position)))
        WHEN {kind} = 'MultiLineString' THEN transform({parse_coordinates(3)}, _line -> array(_line))
        WHEN {kind} = 'MultiPolygon' THEN {parse_coordinates(4)} END"""
    parts_sql = f"""CAST(transform({nested_sql}, _member -> transform(_member, _ring -> transform(_ring, _position ->
        {vertex.sql("get(_position, 0)", "get(_position, 1)")}))) AS {PARTS_TYPE})"""
    return let(
        "_parts",
        parts_sql,
        from_parts.sql(f"find_in_set({kind}, '{','.join(KIND_NAMES)}')", "_parts"),
    )
