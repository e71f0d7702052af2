"""Path and file utilities for shared cluster storage. This module never deletes files."""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out, because executors elsewhere could not see a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="geoloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested: str | None, name: str) -> str:
    """Return `requested` as a fully qualified URI, defaulting to a unique path in the shared directory."""
    return (
        qualify_path(spark, requested)
        if requested
        else f"{get_shared_folder(spark)}/{name}-{unique_token()}"
    )


def unique_token() -> str:
    """Generate a random token that prevents file name collisions between attempts."""
    return uuid.uuid4().hex[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that Spark and Python tasks resolve it identically."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def get_file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the file's modification time and size, for change detection."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for Python tasks, which cannot call the Hadoop API."""
    match = re.fullmatch(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)", uri, re.DOTALL)
    scheme, authority, path = match.groups("") if match else ("file", "", uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Resolve a URI to a Hadoop file system and path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
