"""Streaming sources for tables and incoming files. Each job run reads all data that arrived since its last run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from geoloom.runtime import storage
from geoloom.runtime.settings import BATCH_BYTES
from geoloom.runtime.staging import get_shuffle_partitions, stage
from geoloom.sources.datasets import Dataset
from geoloom.sources.files import (
    FILE_TABLE_SCHEMA,
    TREE_ENTRY_SCHEMA,
    to_file_listing,
    is_file_table,
    walk,
)


def stream_table(
    spark: SparkSession, path: str, schema: str, inbox_path: str, num_batches: int
) -> DataFrame:
    """Stream a Parquet table in micro-batches of 1/`num_batches` of its size, capped at `BATCH_BYTES`.

    Spark tracks progress per file and ignores rewritten files. For a single-file table, the rows added by each new
    version of the file are therefore copied into multiple files in `inbox_path`, which the stream reads instead.
    """
    if storage.is_file(spark, path):
        marker_path = (
            f"{inbox_path}/_copied/{storage.get_file_fingerprint(spark, path)}"
        )
        if not storage.exists(spark, marker_path):
            new_rows_df = spark.read.schema(schema).parquet(path)
            if (existing_df := _read_inbox(spark, inbox_path)) is not None:
                new_rows_df = new_rows_df.exceptAll(existing_df)
            num_files = math.ceil(
                storage.get_size_bytes(spark, path)
                / _compute_batch_bytes(
                    spark, storage.get_size_bytes(spark, path), num_batches
                )
            )
            _append_to_inbox(
                new_rows_df.repartition(max(num_files, get_shuffle_partitions(spark))),
                inbox_path,
            )
            storage.write_bytes(spark, marker_path, b"")
        path = inbox_path
    max_bytes = _compute_batch_bytes(
        spark, storage.get_size_bytes(spark, path), num_batches
    )
    return (
        _create_stream_reader(spark, schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def stream_files(
    spark: SparkSession, root: str, inbox_path: str, num_batches: int
) -> DataFrame:
    """Stream the file listing of a directory tree or file table, with micro-batches sized as in `stream_table`.

    Spark's file discovery skips names starting with `_` or `.`, so the tree is listed explicitly and the new paths are
    written to `inbox_path`, one manifest per batch. The source files themselves are not copied.
    """
    if is_file_table(root):
        return to_file_listing(
            stream_table(spark, root, FILE_TABLE_SCHEMA, inbox_path, num_batches)
        )
    files_df = walk(spark, root)
    if (existing_df := _read_inbox(spark, inbox_path)) is not None:
        files_df = files_df.join(existing_df, "path", "anti")
    new_files = stage(files_df, n_bytes=F.coalesce(F.sum("n_bytes"), F.lit(0)))
    if new_files.rows or existing_df is None:
        num_manifests = math.ceil(
            new_files.metrics["n_bytes"]
            / _compute_batch_bytes(spark, new_files.metrics["n_bytes"], num_batches)
        )
        _append_to_inbox(new_files.frame.repartition(max(num_manifests, 1)), inbox_path)
    manifest_df = (
        _create_stream_reader(spark, TREE_ENTRY_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(inbox_path)
    )
    return to_file_listing(manifest_df, storage.qualify_path(spark, root))


def _compute_batch_bytes(
    spark: SparkSession, total_bytes: int, num_batches: int
) -> int:
    return min(total_bytes // num_batches + 1, BATCH_BYTES.value(spark))


def _create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a reader for arbitrarily late files. By default, Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def _read_inbox(spark: SparkSession, inbox_path: str) -> DataFrame | None:
    """Read all inbox rows, first completing the last batch in case a previous run was interrupted while writing it."""
    dataset = Dataset(spark, inbox_path)
    if not dataset.batches():
        return None
    return dataset.save(
        spark.createDataFrame([], dataset.schema()), dataset.batches()[-1]
    )


def _append_to_inbox(df: DataFrame, inbox_path: str) -> None:
    dataset = Dataset(df.sparkSession, inbox_path)
    dataset.save(df, len(dataset.batches()))
