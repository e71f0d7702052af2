"""Source file listings, the common input to every file reader.

Files are stored either in a directory tree or in a *file table*: Parquet with `path`, `modified_at` and `content`, a
common layout for large numbers of small files. A listing abstracts over both. Its columns are `path` (relative to the
root), `modified_at`, `n_bytes` and `file`, which a task can open with `open_file`.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.runtime import storage
from geoloom.runtime.staging import (
    repartition_for_compute,
    repartition_small_scan,
    stage,
)
from geoloom.runtime.tasks import Batches, batch_function, map_batches

FILE_TABLE_SCHEMA = "path string, modified_at timestamp, content binary"
TREE_ENTRY_SCHEMA = "path string, modified_at timestamp, n_bytes bigint"

# Matches the checksum sidecars Hadoop writes next to local files. They are storage metadata, not source data.
_CHECKSUM_FILE = re.compile(r"\..+\.crc")


def is_file_table(root: str) -> bool:
    return root.rstrip("/").endswith(".parquet")


def list_files(
    spark: SparkSession, root: str, folder: str = "", suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list the files under `folder` in a directory tree or file table, filtered by `suffixes`.

    Files in a directory tree are not read: `file` holds only their URI.
    """
    suffix_filter = F.expr(
        " OR ".join(f"endswith(path, '{suffix}')" for suffix in suffixes)
    )
    if is_file_table(root):
        folder_filter = F.col("path").startswith(f"{folder}/" if folder else "")
        return to_file_listing(
            repartition_small_scan(
                spark.read.schema(FILE_TABLE_SCHEMA)
                .parquet(root)
                .filter(folder_filter & suffix_filter),
                "path",
            )
        )
    return to_file_listing(
        repartition_for_compute(
            walk(spark, root, folder).filter(suffix_filter), "path"
        ),
        storage.qualify_path(spark, root),
    )


def to_file_listing(entries_df: DataFrame, root_uri: str | None = None) -> DataFrame:
    """Convert file table rows, or the output of `walk` under `root_uri`, to a file listing."""
    if root_uri is None:
        file = F.expr("struct(string(NULL) AS uri, content)").alias(
            "file", metadata={"packed": True}
        )
        return entries_df.select(
            "path", "modified_at", F.expr("bigint(length(content)) AS n_bytes"), file
        )
    file = F.struct(
        F.concat(F.lit(f"{root_uri}/"), "path").alias("uri"),
        F.expr("binary(NULL) AS content"),
    )
    return entries_df.select("path", "modified_at", "n_bytes", file.alias("file"))


def walk(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """List the files under `folder` breadth-first on the executors, returning `TREE_ENTRY_SCHEMA` rows.

    Unlike Spark's built-in listing, this includes empty files and names that begin with `_` or `.`.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"There is no folder {root}")
    task = functools.partial(_list_folders, root=storage.qualify_path(spark, root))
    folders_df = spark.range(1, numPartitions=1).select(F.lit(folder).alias("path"))
    file_dfs = []
    while True:
        entries = stage(
            map_batches(folders_df, task, TREE_ENTRY_SCHEMA), files=F.count("n_bytes")
        )
        file_dfs.append(entries.frame.filter("n_bytes IS NOT NULL"))
        if entries.metrics["files"] == entries.rows:
            return functools.reduce(DataFrame.union, file_dfs)
        folders_df = repartition_for_compute(
            entries.frame.filter("n_bytes IS NULL").select("path"), "path"
        )


def _list_folders(batches: Batches, root: str) -> Batches:
    filesystem, root = storage.get_arrow_filesystem(root)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
        )
        entries = [
            entry
            for entry in file_infos
            if not _CHECKSUM_FILE.fullmatch(entry.base_name)
        ]
        yield pa.record_batch(
            {
                "path": pa.array(
                    [
                        f"{folder}/{entry.base_name}".removeprefix("/")
                        for entry in entries
                    ],
                    pa.string(),
                ),
                "modified_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                ),
                "n_bytes": pa.array(
                    [entry.size if entry.is_file else None for entry in entries],
                    pa.int64(),
                ),
            }
        )


def has_inline_content(files: DataFrame) -> bool:
    """Return whether a listing stores file content inline, which makes its rows expensive to copy or shuffle."""
    return files.schema["file"].metadata.get("packed", False)


def read_file_content(files: DataFrame) -> Column:
    """Return a column with the full content of each listed file, for non-splittable formats."""
    return F.col("file.content") if has_inline_content(files) else _read_whole("file")


@batch_function("binary")
def _read_whole(files: pa.Array) -> pa.Array:
    def read(file: pa.StructScalar) -> bytes:
        with open_file(file) as handle:
            return handle.read()

    return pa.array(map(read, files), pa.binary())


def file_name(path: str) -> Column:
    """Extract the base name from a path column."""
    return F.substring_index(path, "/", -1)


def open_file(file: pa.StructScalar) -> pa.NativeFile:
    """Open a listed file for random access from within a task."""
    if file["content"].is_valid:
        return pa.BufferReader(file["content"].as_buffer())
    return open_uri(file["uri"].as_py())


def open_uri(uri: str) -> pa.NativeFile:
    filesystem, path = storage.get_arrow_filesystem(uri)
    return filesystem.open_input_file(path)


def read_exactly(handle: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes at `offset`, raising ValueError if the range is out of bounds."""
    if offset < 0 or size < 0 or offset + size > handle.size():
        raise ValueError("The file is cut off")
    return handle.read_at(size, offset)
