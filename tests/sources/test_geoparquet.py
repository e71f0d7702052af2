import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoloom.functions.geometry import Box, point
from geoloom.functions.predicates import inside_box
from geoloom.sources.files import has_inline_content, list_files
from geoloom.sources.geoparquet import (
    audit_footers,
    file_extents,
    read_geoparquet,
    read_geoparquet_files,
)
from geoloom.sources.geoparquet_writer import append_geoparquet, write_geoparquet
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.faults import failing_commit
from tests.support.shapes import GEOMETRY_TYPE_NAMES, Shape, shapes_to_df, random_shapes


def make_diagonal_points(spark, num_rows, files=4):
    return spark.range(0, num_rows, 1, files).withColumn("geometry", point("id", "id"))


def make_external_geoparquet(
    shapes, column="geom", rows_per_group=None, **column_metadata
):
    geo = {
        "version": "1.0.0",
        "primary_column": column,
        "columns": {column: {"encoding": "WKB", **column_metadata}},
    }
    table = pa.table(
        {"n": range(len(shapes)), column: [shape.wkb(">") for shape in shapes]}
    )
    buffer = io.BytesIO()
    table = table.replace_schema_metadata(
        {"geo": json.dumps(geo)} if column != "plain" else None
    )
    pq.write_table(table, buffer, rows_per_group)
    return buffer.getvalue()


def test_round_trips_all_geometry_types(spark, tmp_path):
    shapes = [
        *random_shapes(random.Random(9), 60),
        *(Shape(type_code, []) for type_code in range(1, 7)),
        None,
    ]
    df = shapes_to_df(spark, shapes).withColumn("gate", point("id", -1))
    write_geoparquet(df, str(tmp_path), files=1)
    assert_same_rows(read_geoparquet(spark, str(tmp_path)), df)

    table = pq.read_table(*tmp_path.glob("part-*.parquet"))
    geo_metadata = json.loads(table.schema.metadata[b"geo"])
    assert table.sort_by("id")["geometry"].to_pylist() == [
        shape and shape.wkb() for shape in shapes
    ]
    assert (geo_metadata["version"], geo_metadata["primary_column"]) == (
        "1.1.0",
        "geometry",
    )
    column_metadata = {
        name: (column["encoding"], column["geometry_types"], column["bbox"])
        for name, column in geo_metadata["columns"].items()
    }
    assert column_metadata == {
        "geometry": ("WKB", sorted(GEOMETRY_TYPE_NAMES[1:]), [0, 0, 6, 6]),
        "gate": ("WKB", ["Point"], [0, -1, 66, -1]),
    }


def test_round_trips_partition_values(spark, tmp_path):
    keys = ["9d", "09", "a/b=c %41", "Zoë", "..", None]
    df = spark.createDataFrame(enumerate(keys), "id int, key string").withColumn(
        "geometry", point("id", 0)
    )
    write_geoparquet(df, str(tmp_path), partition_by="key")
    assert_same_rows(read_geoparquet(spark, str(tmp_path)), df)
    assert_same_rows(
        read_geoparquet(spark, str(tmp_path), Box(2.0, 0.0, 3.0, 0.0)),
        df.filter("id IN (2, 3)"),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    write_geoparquet(
        make_diagonal_points(spark, 40_000).withColumn("key", F.expr("least(id, 5)")),
        str(tmp_path),
        partition_by="key",
    )
    assert len(list(tmp_path.glob("key=5/*.parquet"))) > 1


def test_bbox_filter_prunes_files_and_is_pushed_down_without_python_udfs(
    spark, tmp_path
):
    write_geoparquet(make_diagonal_points(spark, 40), str(tmp_path))
    bbox = Box(11.0, 0.0, 14.0, 99.0)
    df = (
        read_geoparquet(spark, str(tmp_path), bbox)
        .filter(inside_box("geometry", *bbox))
        .select("id")
    )
    assert_same_rows(df, [[12], [13]])
    assert len(df.inputFiles()) == 1
    assert "GreaterThan(geometry_bbox.xmin,11.0)" in get_physical_plan(
        df
    ) and "EvalPython" not in get_physical_plan(df)
    assert read_geoparquet(spark, str(tmp_path), Box(-2.0, -2.0, -1.0, -1.0)).isEmpty()


def test_empty_dataset_overwrites_existing_data(spark, tmp_path):
    for num_rows in (8, 0):
        write_geoparquet(make_diagonal_points(spark, num_rows), str(tmp_path))
    assert (
        read_geoparquet(spark, str(tmp_path)).select("id", "geometry.parts").isEmpty()
    )
    assert file_extents(spark, str(tmp_path)).isEmpty()


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    append_geoparquet(make_diagonal_points(spark, 3), str(tmp_path), batch=0)
    with failing_commit(version=1), pytest.raises(InterruptedError):
        append_geoparquet(make_diagonal_points(spark, 5), str(tmp_path), batch=1)
    assert pq.read_table(tmp_path).num_rows == 3
    for _ in range(2):
        append_geoparquet(make_diagonal_points(spark, 5), str(tmp_path), batch=1)
    assert pq.read_table(tmp_path).num_rows == 8


def test_reads_externally_written_partitioned_dataset(spark, tmp_path):
    shapes = {"9d": Shape.point(1, 1), "09": Shape.box(5, 5, 6, 6)}
    for key, shape in shapes.items():
        (tmp_path / f"cell={key}").mkdir()
        (tmp_path / f"cell={key}" / "a.parquet").write_bytes(
            make_external_geoparquet([shape])
        )
    rows = collect_rows(
        read_geoparquet(spark, str(tmp_path), partitions="cell string").select(
            "cell", "geom"
        )
    )
    assert {key: Shape.from_row(geometry) for key, geometry in rows} == shapes
    assert read_geoparquet(spark, str(tmp_path), Box(0.0, 0.0, 2.0, 2.0)).count() == 1


def test_reports_status_of_valid_and_invalid_files(spark, deliver):
    points = [Shape.point(1, 2)] * 70_000
    files = {
        "long.parquet": make_external_geoparquet(
            points, "shape", bbox=[1, 2, 0, 3, 4, 9], crs="text"
        ),
        "plain.parquet": make_external_geoparquet(points[:1], "plain"),
        # Intentionally truncated file.
        "cut.parquet": make_external_geoparquet(points[:1])[:-5],
    }
    files_df = list_files(spark, deliver(files))
    grouped = read_geoparquet_files(files_df, "n int, absent string").groupBy(
        "path", "status", "geometry.ymin"
    )
    counts_df = grouped.agg(
        F.count_distinct("properties.n"), F.count("properties.absent")
    )
    rejected = [
        ("plain.parquet", "no_geo", None, 0, 0),
        ("cut.parquet", "unreadable", None, 0, 0),
    ]
    assert_same_rows(counts_df, [("long.parquet", "ok", 2.0, 70_000, 0), *rejected])
    audit_df = audit_footers(files_df).select("status", "n_rows", "crs", "ymax")
    assert_same_rows(
        audit_df,
        [
            ("ok", 70_000, None, 4.0),
            ("no_geo", 1, None, None),
            ("unreadable", None, None, None),
        ],
    )


def test_splits_row_groups_across_tasks_and_rejects_file_with_corrupt_row_group(
    spark, deliver
):
    valid_bytes = make_external_geoparquet(
        [Shape.point(n, n) for n in range(600)], rows_per_group=50
    )
    # Intentionally corrupt the last row group.
    offset = (
        pq.read_metadata(io.BytesIO(valid_bytes))
        .row_group(11)
        .column(1)
        .data_page_offset
    )
    corrupt_bytes = valid_bytes[:offset] + b"\xff" * 20 + valid_bytes[offset + 20 :]
    files_df = list_files(
        spark, deliver({"a.parquet": valid_bytes, "b.parquet": corrupt_bytes})
    )
    df = read_geoparquet_files(files_df, "n int").withColumn(
        "task", F.spark_partition_id()
    )
    counts_df = df.groupBy("path", "status").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    assert_same_rows(
        counts_df,
        [
            ("a.parquet", "ok", 600, not has_inline_content(files_df)),
            ("b.parquet", "unreadable", 1, False),
        ],
    )
