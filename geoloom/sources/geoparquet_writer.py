"""GeoParquet 1.1 writer: stores WKB geometry with a bounding box column, and each file's extent in its footer.

Spark's Parquet writer cannot add footer metadata, so tasks write with PyArrow to a hidden staging directory and return
their file metadata. Spark keeps the output of one attempt per task, which becomes the dataset's manifest of extents.
Only files in the manifest are committed, so executor loss and task retries never produce duplicate rows.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from geoloom.functions import wkb
from geoloom.functions.arrays import GeometryArray
from geoloom.functions.batched import for_python
from geoloom.functions.geometry import BOUNDS, KIND_NAMES
from geoloom.runtime import storage
from geoloom.runtime.tasks import Batches, map_batches
from geoloom.sources.datasets import Dataset

# Column metadata declaring that a geometry column contains only points, which lets readers skip WKB decoding.
POINTS_ONLY_METADATA = {"only_points": True}

_EXTENT_SCHEMA = pa.schema(
    {
        "file": "string",
        "num": "int64",
        "n_bytes": "int64",
        **dict.fromkeys(BOUNDS, "double"),
    }.items()
)
_ROW_GROUP_BYTES = 64 << 20

# Storing the Arrow schema would stop Arrow readers from seeing the geo metadata, which is added to the footer last.
_PARQUET_OPTIONS = {"compression": "zstd", "store_schema": False}

# The directory name that Spark and Hive read as a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def geometry_columns(schema: StructType) -> list[str]:
    """Return the names of the geometry columns. The first is the primary geometry."""
    struct_fields = (
        field for field in schema if isinstance(field.dataType, StructType)
    )
    return [
        field.name
        for field in struct_fields
        if field.dataType.names == [*BOUNDS, "kind", "parts"]
    ]


def bounds_column(geometry: str) -> str:
    """Return the name of the bounding box column for a geometry column."""
    return f"{geometry}_bbox"


def write_geoparquet(
    df: DataFrame, root: str, partition_by: str | None = None, files: int | None = None
) -> None:
    """Overwrite the dataset at `root`.

    `partition_by` creates one `column=value` directory per value, splitting large partitions into several files.
    Otherwise `files` sets the number of files. The default is one per non-empty partition of `df`, preserving row order.
    """
    _publish(df if files is None else df.repartition(files), root, None, partition_by)


def append_geoparquet(
    df: DataFrame, root: str, batch: int, partition_by: str | None = None
) -> None:
    """Append rows to the dataset at `root`. Retrying a `batch` ID completes that batch without adding rows."""
    _publish(df, root, batch, partition_by)


def _publish(
    df: DataFrame, root: str, batch: int | None, partition_by: str | None
) -> None:
    geometry_cols = geometry_columns(df.schema)
    if not geometry_cols:
        raise ValueError("GeoParquet needs a geometry column")
    output_df = (
        df.hint("rebalance", partition_by).sortWithinPartitions(partition_by)
        if partition_by
        else df
    )
    output_df = output_df.withColumns(
        {name: for_python(f"`{name}`") for name in geometry_cols}
    )

    def write(folder: str) -> DataFrame:
        task = functools.partial(
            _write_files,
            folder=folder,
            geometries=geometry_cols,
            partition_by=partition_by,
        )
        return map_batches(output_df, task, from_arrow_schema(_EXTENT_SCHEMA))

    Dataset(df.sparkSession, root).publish(df, write, batch)


class _GeoParquetFileWriter:
    """Writer for a single GeoParquet file that tracks its extent and geometry types as batches are added."""

    def __init__(self, folder: str, partition_dir: str, geometries: Sequence[str]):
        filename = f"part-{TaskContext.get().partitionId():05d}-{storage.unique_token()}.parquet"
        self.partition = partition_dir
        self._name = partition_dir + filename
        self._filesystem, self._path = storage.get_arrow_filesystem(folder)
        self._filesystem.create_dir(f"{self._path}/{partition_dir}")
        self._path += f"/{self._name}"
        self._bounds = {geometry: np.full(4, np.nan) for geometry in geometries}
        self._kinds = {geometry: set() for geometry in geometries}
        self._writer = None
        self._held = []
        self._held_bytes = 0
        self._rows = 0

    def add(self, batch: pa.RecordBatch) -> None:
        columns = dict(zip(batch.column_names, batch.columns))
        for name, extent in self._bounds.items():
            geoms, bounds = (
                GeometryArray.from_arrow(batch[name]),
                batch[name].flatten()[: len(BOUNDS)],
            )
            columns[name] = wkb.encode(geoms)
            columns[bounds_column(name)] = pa.StructArray.from_arrays(
                bounds, BOUNDS, mask=pa.array(geoms.kind == 0)
            )
            self._kinds[name].update(
                KIND_NAMES[kind - 1] for kind in np.unique(geoms.kind) if kind
            )
            if len(geoms.x):
                extent[:2] = np.fmin(extent[:2], [geoms.x.min(), geoms.y.min()])
                extent[2:] = np.fmax(extent[2:], [geoms.x.max(), geoms.y.max()])
        self._held.append(pa.record_batch(columns))
        self._held_bytes += self._held[-1].nbytes
        self._rows += len(batch)
        if self._held_bytes >= _ROW_GROUP_BYTES:
            self._flush()

    def close(self) -> pa.RecordBatch:
        """Close the file and return its manifest entry."""
        self._flush()
        primary_col = next(iter(self._bounds))
        columns = {name: self._describe(name) for name in self._bounds}
        geo_metadata = {
            "version": "1.1.0",
            "primary_column": primary_col,
            "columns": columns,
        }
        self._writer.add_key_value_metadata({"geo": json.dumps(geo_metadata)})
        self._writer.close()
        size = self._filesystem.get_file_info(self._path).size
        extent = dict(zip(BOUNDS, columns[primary_col].get("bbox", ())))
        return pa.RecordBatch.from_pylist(
            [{"file": self._name, "num": self._rows, "n_bytes": size, **extent}],
            _EXTENT_SCHEMA,
        )

    def _describe(self, name: str) -> dict:
        covering = {"bbox": {bound: [bounds_column(name), bound] for bound in BOUNDS}}
        metadata = {
            "encoding": "WKB",
            "geometry_types": sorted(self._kinds[name]),
            "covering": covering,
        }
        return (
            metadata
            if np.isnan(self._bounds[name]).any()
            else {**metadata, "bbox": self._bounds[name].tolist()}
        )

    def _flush(self) -> None:
        if not self._held:
            return
        table = pa.Table.from_batches(self._held)
        if self._writer is None:
            self._writer = pq.ParquetWriter(
                self._path, table.schema, self._filesystem, **_PARQUET_OPTIONS
            )
        self._writer.write_table(table)
        self._held, self._held_bytes = [], 0


def _write_files(
    batches: Batches, folder: str, geometries: Sequence[str], partition_by: str | None
) -> Batches:
    writer = None
    for partition_dir, batch in _split_by_partition(batches, partition_by):
        if writer is None or writer.partition != partition_dir:
            if writer is not None:
                yield writer.close()
            writer = _GeoParquetFileWriter(folder, partition_dir, geometries)
        writer.add(batch)
    if writer is not None:
        yield writer.close()


def _split_by_partition(
    batches: Batches, partition_col: str | None
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches sorted by `partition_col` into `(partition_dir, batch)` pairs, dropping the partition column."""
    for batch in filter(len, batches):
        if partition_col is None:
            yield "", batch
            continue
        runs = pc.run_end_encode(batch[partition_col])
        ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            escaped_value = (
                _NULL_PARTITION
                if value in (None, "")
                else _escape_partition_value(str(value))
            )
            yield f"{partition_col}={escaped_value}/", batch.slice(
                start, end - start
            ).drop_columns(partition_col)


def _escape_partition_value(value: str) -> str:
    """Percent-encode a partition value. Spark only decodes single bytes, so non-ASCII characters are left unescaped."""
    return "".join(quote(char, safe="") if char.isascii() else char for char in value)
