"""GeoParquet readers: a native Spark Parquet scan for datasets, and a per-file reader for heterogeneous files."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from geoloom.functions.geometry import BOUNDS, PARTS_TYPE, POINT, Box
from geoloom.functions.predicates import meets_box
from geoloom.functions.wkb import from_wkb, with_geometry
from geoloom.runtime.staging import checkpoint, repartition_for_compute, stage
from geoloom.runtime.tasks import Batches, batch_function, map_batches, with_column_once
from geoloom.sources.datasets import Dataset
from geoloom.sources.files import has_inline_content, open_file, open_uri
from geoloom.sources.geoparquet_writer import (
    POINTS_ONLY_METADATA,
    bounds_column,
    geometry_columns,
)

# If a bbox filter matches more files than this, scan the dataset root and rely on footer statistics to skip files.
_MAX_EXPLICIT_FILES = 10_000

_GEO_METADATA_SCHEMA = """version string, primary_column string, columns map<string, struct<
    encoding: string, geometry_types: array<string>, crs: string, orientation: string, edges: string, epoch: double,
    bbox: array<double>>>"""


class _RejectedFileError(Exception):
    """Raised when an input file cannot be used. The message is the file's status."""


def read_geoparquet(
    spark: SparkSession, path: str, bbox: Box | None = None, partitions: str = ""
) -> DataFrame:
    """Read a GeoParquet dataset with typed geometry columns.

    If `bbox` is given, return only the rows whose primary geometry's bounds intersect it.

    For datasets written by this library, filters on geometry bounds are pushed down to the scan, WKB is decoded only
    when vertices are needed, and files outside `bbox` are pruned before listing. For external partitioned datasets,
    pass the partition schema as `partitions`, e.g. 'geohash string', or Spark infers a value such as '9d' as a number.
    """
    dataset = Dataset(spark, path)
    folder, schema = dataset.root, dataset.schema()
    if schema is None:
        return _read_external_dataset(spark, folder, bbox, partitions)

    geometry_cols = geometry_columns(schema)
    storage_schema = StructType()
    for field in schema:
        storage_schema.add(
            field.name, BinaryType() if field.name in geometry_cols else field.dataType
        )
    for name in geometry_cols:
        storage_schema.add(
            bounds_column(name), StructType(schema[name].dataType.fields[: len(BOUNDS)])
        )
    paths = [folder]
    if bbox is not None:
        matches = (
            dataset.files()
            .alias("extent")
            .where(meets_box("extent", *bbox))
            .take(_MAX_EXPLICIT_FILES + 1)
        )
        paths = (
            paths
            if len(matches) > _MAX_EXPLICIT_FILES
            else [f"{folder}/{row.file}" for row in matches]
        )
    raw_df = (
        spark.read.schema(storage_schema)
        .option("basePath", folder)
        .parquet(*(paths or [folder]))
    )
    typed_df = raw_df.withColumns(
        {name: _stored_geometry(schema[name]) for name in geometry_cols}
    ).select(*schema.names)
    return (
        typed_df
        if bbox is None
        else typed_df.where(meets_box(geometry_cols[0], *bbox) & F.lit(bool(paths)))
    )


def file_extents(spark: SparkSession, path: str) -> DataFrame:
    """Return `(file, num, n_bytes, xmin, ymin, xmax, ymax)` for each file of a dataset written by this library."""
    return Dataset(spark, path).files()


def _stored_geometry(field: StructField) -> Column:
    """Build a geometry column from its stored bounds and WKB.

    Extending the bounds struct, rather than building a new one, preserves predicate pushdown.
    """
    bounds = F.col(bounds_column(field.name))
    if POINTS_ONLY_METADATA.items() <= field.metadata.items():
        # Plain literals are non-nullable, so SQL functions would add casts that hide them from the optimizer.
        constants = f"tinyint({POINT})", f"CAST(array() AS {PARTS_TYPE})"
        kind, parts = (
            F.when(bounds.isNotNull(), F.expr(constant)) for constant in constants
        )
    else:
        kind = F.expr(f"tinyint(ascii(string(substr(`{field.name}`, 2, 1))))")
        parts = from_wkb(field.name).parts
    return bounds.withField("kind", kind).withField("parts", parts)


def _read_external_dataset(
    spark: SparkSession, folder: str, bbox: Box | None, partitions: str
) -> DataFrame:
    raw_df = spark.read.parquet(folder)
    if partitions:
        key_schema = StructType.fromDDL(partitions)
        schema = StructType(
            [field for field in raw_df.schema if field.name not in key_schema.names]
            + key_schema.fields
        )
        raw_df = spark.read.schema(schema).parquet(folder)
    with open_uri(unquote(raw_df.inputFiles()[0])) as handle:
        geo_json = _get_geo_metadata(pq.ParquetFile(handle))
    if geo_json is None:
        raise ValueError(f"{folder} is Parquet without geo metadata")
    geo_metadata = json.loads(geo_json)
    primary_col = geo_metadata["primary_column"]
    if bbox is not None and (
        covering := geo_metadata["columns"][primary_col].get("covering")
    ):
        raw_df = raw_df.where(meets_box(f"`{covering['bbox']['xmin'][0]}`", *bbox))
    typed_df = functools.reduce(with_geometry, geo_metadata["columns"], raw_df)
    return (
        typed_df
        if bbox is None
        else typed_df.where(meets_box(f"`{primary_col}`", *bbox))
    )


def read_geoparquet_files(files: DataFrame, properties: str) -> DataFrame:
    """Read the listed files, whose schemas may differ, into one `(path, status, properties, geometry)` row per record.

    The geometry comes from the primary column named in each file's footer. `properties` is the DDL schema of the other
    columns to read, e.g. 'name string, height double'; columns missing from a file are null. A file that cannot be read
    in full yields a single row with status 'unreadable', or 'no_geo' for plain Parquet, instead of 'ok'. Files without
    inline content are split by row group, so large files are read in parallel.
    """
    schema = StructType.fromDDL(
        f"path string, status string, properties struct<{properties}>, geometry binary"
    )
    task = functools.partial(_read_splits, schema=to_arrow_schema(schema))
    if has_inline_content(files):
        return with_geometry(
            map_batches(
                files.selectExpr("path", "file", "int(NULL) AS row_group"), task, schema
            )
        )

    row_group_expr = "explode_outer(IF(footer.n_groups > 1, sequence(0, footer.n_groups - 1), NULL)) AS row_group"
    splits = with_column_once(files, "footer", _read_footer("file")).selectExpr(
        "path", "file", row_group_expr
    )
    splits = checkpoint(repartition_for_compute(splits, "path", "row_group"))
    errors = map_batches(
        splits.where("row_group IS NOT NULL"),
        functools.partial(task, faults_only=True),
        schema,
    )
    rejected_files = stage(errors.dropDuplicates(["path"]))
    valid_splits = splits.join(
        rejected_files.select("path").join_side(), "path", "anti"
    )
    return with_geometry(
        map_batches(valid_splits, task, schema).unionByName(rejected_files.frame)
    )


def audit_footers(files: DataFrame) -> DataFrame:
    """Return each listed file's footer metadata: one row per geometry column, or a single row if it has none.

    `status` is 'ok', 'no_geo' or 'unreadable'. No defaults are filled in. Only footers are read.
    """
    footers = with_column_once(files, "footer", _read_footer("file")).select(
        "path",
        "footer.status",
        "footer.n_rows",
        F.from_json("footer.geo", _GEO_METADATA_SCHEMA).alias("geo"),
    )
    xmax_idx = "int(array_size(declared.bbox) div 2)"
    return footers.selectExpr(
        "*", "explode_outer(geo.columns) AS (column_name, declared)"
    ).selectExpr(
        "path",
        "column_name",
        "status",
        "n_rows",
        "column_name = geo.primary_column AS is_primary",
        "geo.version",
        "declared.encoding",
        "array_join(sort_array(declared.geometry_types), ',') AS geometry_types",
        "get_json_object(declared.crs, '$.id.authority') || ':' || get_json_object(declared.crs, '$.id.code') AS crs",
        "declared.orientation",
        "declared.edges",
        "declared.epoch",
        *(
            f"get(declared.bbox, {idx}) AS {bound}"
            for bound, idx in zip(BOUNDS, (0, 1, xmax_idx, f"{xmax_idx} + 1"))
        ),
    )


def _get_geo_metadata(parquet: pq.ParquetFile) -> str | None:
    entry = (parquet.metadata.metadata or {}).get(b"geo")
    return None if entry is None else entry.decode("utf-8", "replace")


@contextmanager
def _open_delivered_file(file: pa.StructScalar) -> Iterator[pq.ParquetFile]:
    """Open a Parquet file, raising `_RejectedFileError` if it is corrupt.

    Storage errors propagate so that Spark fails and retries the task.
    """
    with open_file(file) as handle:
        try:
            yield pq.ParquetFile(handle)
        except (ValueError, KeyError, TypeError, pa.ArrowNotImplementedError) as exc:
            raise _RejectedFileError("unreadable") from exc
        except OSError as exc:
            if file["uri"].is_valid and not re.search(
                "thrift|page|corrupt|decompress", str(exc), re.IGNORECASE
            ):
                raise
            raise _RejectedFileError("unreadable") from exc


@batch_function("struct<status:string,n_rows:bigint,n_groups:int,geo:string>")
def _read_footer(files: pa.Array) -> pa.Array:
    def parse_footer(file: pa.StructScalar) -> tuple:
        try:
            with _open_delivered_file(file) as parquet:
                geo_json = _get_geo_metadata(parquet)
                return (
                    "no_geo" if geo_json is None else "ok",
                    parquet.metadata.num_rows,
                    parquet.num_row_groups,
                    geo_json,
                )
        except _RejectedFileError as exc:
            return str(exc), None, None, None

    fields = {
        "status": pa.string(),
        "n_rows": pa.int64(),
        "n_groups": pa.int32(),
        "geo": pa.string(),
    }
    return pa.array([parse_footer(file) for file in files], pa.struct(fields))


def _read_splits(
    batches: Batches, schema: pa.Schema, faults_only: bool = False
) -> Batches:
    """Read each split: a single row group, or the whole file if `row_group` is null."""
    for batch in batches:
        for path, file, row_group in zip(
            batch["path"], batch["file"], batch["row_group"].to_pylist()
        ):
            read_split = functools.partial(
                _read_rows,
                path,
                file,
                None if row_group is None else [row_group],
                schema,
            )
            if row_group is not None and not faults_only:
                yield from read_split()
                continue
            try:
                # Reads are all-or-nothing per file, so validate every batch before emitting any rows.
                split_batches = read_split()
                first_batch, is_multi_batch = (
                    next(split_batches, None),
                    sum(1 for _ in split_batches) > 0,
                )
            except _RejectedFileError as exc:
                yield pa.RecordBatch.from_pylist(
                    [{"path": path.as_py(), "status": str(exc)}], schema
                )
            else:
                yield from (
                    ()
                    if faults_only
                    else read_split() if is_multi_batch else filter(None, [first_batch])
                )


def _read_rows(
    path: pa.Scalar,
    file: pa.StructScalar,
    row_groups: list[int] | None,
    schema: pa.Schema,
) -> Batches:
    fields = list(schema.field("properties").type)
    with _open_delivered_file(file) as parquet:
        if (geo_json := _get_geo_metadata(parquet)) is None:
            raise _RejectedFileError("no_geo")
        primary_col = json.loads(geo_json)["primary_column"]
        present_cols = [
            field.name for field in fields if field.name in parquet.schema_arrow.names
        ]
        for batch in parquet.iter_batches(
            row_groups=row_groups,
            columns=[primary_col, *present_cols],
            use_threads=False,
        ):
            nulls = pa.nulls(len(batch))
            values = [
                (batch[field.name] if field.name in present_cols else nulls).cast(
                    field.type
                )
                for field in fields
            ]
            metadata_arrays = pa.repeat(path, len(batch)), pa.repeat("ok", len(batch))
            properties = pa.StructArray.from_arrays(values, fields=fields)
            yield pa.record_batch(
                [*metadata_arrays, properties, batch[primary_col].cast(pa.binary())],
                schema=schema,
            )
