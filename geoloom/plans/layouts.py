"""Partitioned and clustered file layouts for the observations, and their scan cost for a bounding-box query."""

from __future__ import annotations

import functools
import math
import statistics
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions.cells import geohash, grid_index, hilbert_key, s2_cell
from geoloom.functions.geometry import BOUNDS, point
from geoloom.functions.predicates import inside_box, meets_box
from geoloom.operators.partitioning import RectanglePartitioner, build_quadtree_leaves
from geoloom.plans import inputs, regions
from geoloom.plans.deliveries import ATTRIBUTES
from geoloom.plans.inputs import POSITION_COLUMNS, STUDY_WINDOW
from geoloom.runtime.settings import FILE_BYTES
from geoloom.runtime.staging import run_concurrently, stage
from geoloom.runtime.storage import resolve_output_folder, get_size_bytes
from geoloom.sources.datasets import Dataset
from geoloom.sources.geoparquet import file_extents, read_geoparquet
from geoloom.sources.geoparquet_writer import POINTS_ONLY_METADATA, write_geoparquet

GEOHASH_LENGTH = 2
S2_LEVEL = 2
HILBERT_ORDER = 10

# Ensures that even a small clustered layout has enough files to benefit from file skipping.
_MIN_CLUSTERED_FILES = 16

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def geohash_partitioned_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all observations as GeoParquet partitioned by geohash, then read back and summarise each partition."""
    written_df = _write_geohash_layout(
        inputs.observations(spark, data_dir),
        resolve_output_folder(spark, output, "by-geohash"),
    )
    return _compute_extents(written_df, "geohash")


def s2_partitioned_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all observations as GeoParquet partitioned by S2 cell, then read back and summarise each partition."""
    return _compute_extents(
        _write_s2_layout(
            inputs.observations(spark, data_dir),
            resolve_output_folder(spark, output, "by-s2"),
        ),
        "s2",
    )


def state_partitioned_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each observation to the partition of every state it intersects, then summarise the written partitions."""
    tagged_df = regions.tag_with_state(
        inputs.read_located_observations(spark, data_dir),
        regions.read_states(spark, data_dir),
    )
    return _compute_extents(
        _write_partitioned_layout(
            tagged_df,
            resolve_output_folder(spark, output, "by-state"),
            "state",
            F.col("state"),
        ),
        "state",
    )


def balanced_spatial_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None, side: int = 4
) -> DataFrame:
    """Split the globe into `side` by `side` rectangles with similar row counts, and write one partition for each."""
    observations = inputs.read_located_observations(spark, data_dir)
    partitioner = RectanglePartitioner.balanced(
        observations, *POSITION_COLUMNS, side, side
    )
    output = resolve_output_folder(spark, output, "by-rectangle")
    written_df = _write_partitioned_layout(
        observations, output, "partition_no", partitioner.number_of(*POSITION_COLUMNS)
    )
    counts = written_df.groupBy("partition_no").agg(F.count("*").alias("num"))
    return (
        partitioner.to_frame(spark, "partition_no")
        .join(counts, "partition_no", "left")
        .fillna(0)
    )


def quadtree_partitions(
    spark: SparkSession, data_dir: str, pieces: int = 64, max_depth: int = 16
) -> DataFrame:
    """Build quadtree partitions that adapt to observation density by recursively splitting dense cells."""
    return build_quadtree_leaves(
        inputs.read_located_observations(spark, data_dir),
        *POSITION_COLUMNS,
        pieces,
        max_depth,
    )


def hilbert_clustered_rewrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite all observations in Hilbert order to co-locate nearby rows, and return each key's row count and file."""
    output = resolve_output_folder(spark, output, "clustered")
    written_df = _write_clustered_layout(
        inputs.observations(spark, data_dir),
        output,
        _estimate_file_count(spark, data_dir),
        split_keys=False,
    )
    key_counts = written_df.groupBy("hilbert_key", "_metadata.file_name").agg(
        F.count("*").alias("num")
    )
    return key_counts.select("hilbert_key", "num", "file_name")


def file_extent_skipping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a clustered copy and count rows in the study window, skipping files whose stored extent is outside it."""
    output = resolve_output_folder(spark, output, "clustered")
    _write_clustered_layout(
        inputs.read_located_observations(spark, data_dir),
        output,
        _estimate_file_count(spark, data_dir),
    )
    in_window_df = read_geoparquet(spark, output, STUDY_WINDOW).filter(
        inside_box("location", *STUDY_WINDOW)
    )
    match_counts = in_window_df.groupBy("_metadata.file_name").agg(
        F.count("*").alias("matches")
    )
    is_scanned = meets_box("extent", *STUDY_WINDOW).alias("scanned")
    stored_extents = file_extents(spark, output).alias("extent")
    extents = stored_extents.select(
        F.col("file").alias("file_name"), "num", *BOUNDS, is_scanned
    )
    totals = {"total_rows": F.sum("num"), "total_matches": F.sum("matches")}
    file_stats = stage(
        extents.join(match_counts, "file_name", "left").fillna(0, "matches"), **totals
    )
    return file_stats.frame.withColumns(
        {name: F.lit(file_stats.metrics[name]).cast("bigint") for name in totals}
    )


def layout_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the observations in five layouts, and compare file statistics and the files a bounding-box query scans."""

    def compute_file_stats(layout: str, written_df: DataFrame) -> DataFrame:
        extents = _compute_extents(
            written_df, "_metadata.file_path", "_metadata.file_size"
        ).alias("extent")
        needs_scan = (
            F.lit(True) if layout == "csv" else meets_box("extent", *STUDY_WINDOW)
        )
        return extents.select(
            F.lit(layout).alias("layout"),
            "num",
            "in_window",
            "file_size",
            needs_scan.alias("needed"),
        )

    layout_dfs = _write_layouts(
        spark, data_dir, resolve_output_folder(spark, output, "layouts")
    )
    return (
        inputs.union(
            compute_file_stats(layout, written_df)
            for layout, written_df in layout_dfs.items()
        )
        .groupBy("layout")
        .agg(
            F.sum("num").alias("total_rows"),
            F.sum("in_window").alias("matches"),
            F.count("*").alias("n_files"),
            F.sum("file_size").alias("total_bytes"),
            F.max("num").alias("largest_file_rows"),
            F.count_if("needed").alias("files_needed"),
        )
    )


def layout_timing_report(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Write the observations in five layouts and benchmark the same bounding-box count on each to find the fastest."""
    timings = []
    for layout, written_df in _write_layouts(
        spark, data_dir, resolve_output_folder(spark, output, "layouts")
    ).items():
        durations = []
        for _ in range(runs):
            start_time = time.perf_counter()
            match_count = written_df.filter(
                inside_box("location", *STUDY_WINDOW)
            ).count()
            durations.append(time.perf_counter() - start_time)
        timings.append(
            (layout, match_count, runs, min(durations), statistics.median(durations))
        )
    fastest = min(timings, key=lambda timing: timing[-1])
    schema = "layout string, matches bigint, runs int, best_seconds double, median_seconds double, is_fastest boolean"
    return spark.createDataFrame(
        [(*timing, timing is fastest) for timing in timings], schema
    )


def _write_layouts(
    spark: SparkSession, data_dir: str, root: str
) -> dict[str, DataFrame]:
    """Write each layout to `root/<layout>` and return the DataFrames read back, keyed by layout name."""
    rows = inputs.read_located_observations(spark, data_dir)
    write_clustered = functools.partial(
        _write_clustered_layout, files=_estimate_file_count(spark, data_dir)
    )
    writers = {
        "csv": _write_csv_layout,
        "plain": _write_plain_layout,
        "geohash": _write_geohash_layout,
        "s2": _write_s2_layout,
        "clustered": write_clustered,
    }
    write_jobs = (
        functools.partial(writer, rows, f"{root}/{layout}")
        for layout, writer in writers.items()
    )
    return dict(zip(writers, run_concurrently(spark, *write_jobs)))


def _write_csv_layout(rows: DataFrame, root: str) -> DataFrame:
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return _with_location(
        Dataset(rows.sparkSession, root).save(
            rows, format="csv", **whitespace_options, **_CSV_OPTIONS
        )
    )


def _write_plain_layout(rows: DataFrame, root: str) -> DataFrame:
    return _write_and_read_back(_with_location(rows), root)


def _write_geohash_layout(rows: DataFrame, root: str) -> DataFrame:
    return _write_partitioned_layout(
        rows, root, "geohash", geohash(*POSITION_COLUMNS, GEOHASH_LENGTH)
    )


def _write_s2_layout(rows: DataFrame, root: str) -> DataFrame:
    return _write_partitioned_layout(
        rows, root, "s2", s2_cell(*POSITION_COLUMNS, S2_LEVEL)
    )


def _write_partitioned_layout(
    rows: DataFrame, root: str, partition_col: str, partition_expr: Column
) -> DataFrame:
    return _write_and_read_back(
        _with_location(rows, partition_expr.alias(partition_col)),
        root,
        partition_by=partition_col,
    )


def _estimate_file_count(spark: SparkSession, data_dir: str) -> int:
    n_bytes = get_size_bytes(spark, inputs.table_path(data_dir, "observations"))
    return max(math.ceil(n_bytes / FILE_BYTES.value(spark)), _MIN_CLUSTERED_FILES)


def _write_clustered_layout(
    rows: DataFrame, root: str, files: int, split_keys: bool = True
) -> DataFrame:
    """Write the rows to approximately `files` files, range-partitioned by Hilbert key.

    With `split_keys`, a skewed cell may span files, which balances file sizes; otherwise it gets its own file.
    Keys are computed once per non-empty cell, and the grid has at most 4 ** `HILBERT_ORDER` cells.
    """
    x, y = POSITION_COLUMNS
    grid_col = grid_index(x, 180, HILBERT_ORDER)
    grid_row = grid_index(y, 90, HILBERT_ORDER)
    rows = rows.withColumn(
        "cell",
        F.when(F.col(x).isNull(), -1).otherwise(
            F.shiftleft(grid_col, HILBERT_ORDER) + grid_row
        ),
    )
    cell_counts = rows.groupBy("cell").agg(
        F.count("*").alias("num"), F.min(x).alias(x), F.min(y).alias(y)
    )
    cell_counts = cell_counts.select(
        "cell", "num", hilbert_key(x, y, HILBERT_ORDER).alias("hilbert_key")
    )
    cells = stage(cell_counts, rows=F.sum("num"))
    if split_keys:
        keyed_df = rows.join(cells.join_side(), "cell")
        sort_cols = ["hilbert_key", x, y, "observation_id"]
        partitioned_df = keyed_df.repartitionByRange(
            files, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    else:
        rows_per_file = (cells.metrics["rows"] or 0) // files + 1
        running_window = Window.orderBy("hilbert_key")
        running_skewed_count = F.count_if(F.col("num") >= rows_per_file).over(
            running_window
        )
        file_index = (
            F.floor((F.sum("num").over(running_window) - F.col("num")) / rows_per_file)
            + running_skewed_count
        )
        keyed_df = rows.join(
            cells.derive(
                cells.frame.withColumn("file", file_index.cast("int")), 2
            ).join_side(),
            "cell",
        )
        partitioned_df = keyed_df.repartitionById(
            2 * files, "file"
        ).sortWithinPartitions("hilbert_key")
    return _write_and_read_back(_with_location(partitioned_df, "hilbert_key"), root)


def _with_location(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return rows.select(
        point(*POSITION_COLUMNS).alias("location", metadata=POINTS_ONLY_METADATA),
        *ATTRIBUTES,
        *extra_cols,
    )


def _write_and_read_back(
    df: DataFrame, root: str, partition_by: str | None = None
) -> DataFrame:
    write_geoparquet(df, root, partition_by)
    return read_geoparquet(df.sparkSession, root)


def _compute_extents(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's row count, bounding box and number of points strictly inside the study window."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("num"),
        *(F.expr(f"{bound[1:]}(location.{bound}) AS {bound}") for bound in BOUNDS),
        F.count_if(inside_box("location", *STUDY_WINDOW)).alias("in_window"),
    )
