import json
import random
import re
from datetime import UTC, datetime

import pytest

from geoloom.plans.deliveries import HEADER_V1, HEADER_V2, parse_records
from geoloom.sources.csv_records import parse_finite_decimal, read_lines, read_point_csv
from geoloom.sources.files import list_files
from geoloom.sources.geojson import read_geojson
from geoloom.sources.json_pieces import read_json_chunks
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.shapes import Shape, random_shapes

NOON = "2025-03-30 12:00:00"


def test_validates_each_csv_line_independently(spark, deliver):
    # Synthetic lines, most of them intentionally invalid.
    status_by_line = {
        f"1,90,-180,{NOON},a,b": "ok",
        f"-2,1e-3,.5,{NOON}.123456789,,": "ok",
        f"14,5.2e+001,{'0' * 300}1,{NOON},a,b": "ok",
        f"15,1e999,0,{NOON},a,b": "bad_position",
        f'3,0,0,{NOON},"unclosed,b': "bad_shape",
        f"4,0,0,{NOON},a,b,": "bad_shape",
        f"5,0,0,{NOON},a": "bad_shape",
        " ": "bad_shape",
        ",,,,,": "bad_id",
        ",".join(HEADER_V1): "bad_id",
        f"#6,0,0,{NOON},a,b": "bad_id",
        f"7.0,0,0,{NOON},a,b": "bad_id",
        f"{2**63},0,0,{NOON},a,b": "bad_id",
        f"8,NaN,0,{NOON},a,b": "bad_position",
        f"9,1d,0,{NOON},a,b": "bad_position",
        "10,0,180.1,never,a,b": "bad_position",
        "11,0,0,2025-02-30 12:00:00,a,b": "bad_time",
        "12,0,0,2025-03-30T12:00:00,a,b": "bad_time",
        "13,0,0,2025-03-30 24:00:00,a,b": "bad_time",
    }
    files = {
        "v1/a b.csv": "\r\n".join([",".join(HEADER_V1), "", *status_by_line]).encode(),
        "v1/header_only.csv": ",".join(HEADER_V1).encode() + b"\n",
        "v9/other.csv": b"x,y\n1,2\n",
    }
    expected = [
        ("v9/other.csv", "1,2", "bad_header"),
        *(("v1/a b.csv", *item) for item in status_by_line.items()),
    ]
    assert_same_rows(
        parse_records(read_lines(spark, deliver(files))).select(
            "path", "line", "status"
        ),
        expected,
    )


def test_csv_parsing_handles_quoting_file_splits_and_session_time_zone(
    spark, deliver, configure
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.files.maxPartitionBytes": 4096,
        }
    )
    lines = [f'{i},52.5,5.25,{NOON}.5," wren, ""grey"" ","",0.5' for i in range(500)]
    records_df = parse_records(
        read_lines(
            spark,
            deliver(
                {
                    "v2/a.csv": "\n".join([",".join(HEADER_V2), *lines]).encode(
                        "utf-8-sig"
                    )
                }
            ),
        )
    )
    columns = (
        "observation_id",
        "location.xmin",
        "observed_at",
        "common_name",
        "scientific_name",
        "confidence",
    )
    values = (
        5.25,
        datetime(2025, 3, 30, 12, 0, 0, 500_000, UTC),
        ' wren, "grey" ',
        None,
        0.5,
    )
    assert collect_rows(records_df.orderBy("line_order").select(*columns)) == [
        (i, *values) for i in range(500)
    ]


def test_reads_all_files_and_lines_regardless_of_block_size(spark, deliver):
    data_lines = [f"{i},{'é' * (i % 40)}" for i in range(120)]
    files = {
        "a/empty.csv": [],
        "a/_resent.csv": ["n,t", *data_lines],
        ".b/.hidden.csv": ["n,t", "n,t", "1,2"],
        "c": ["n,t"],
    }
    root = deliver({path: "\r\n".join(lines).encode() for path, lines in files.items()})
    assert_same_rows(list_files(spark, root).select("path"), [[path] for path in files])
    expected = [
        (path, "n,t", line)
        for path, lines in sorted(files.items())
        for line in lines[1:]
    ]
    for block_bytes in (5, 64, 1 << 20):
        lines_df = (
            read_lines(spark, root, block_bytes)
            .filter("line != ''")
            .orderBy("path", "line_order")
        )
        assert collect_rows(lines_df.select("path", "header", "line")) == expected


def test_parses_decimals_of_any_length_and_returns_null_on_overflow(spark):
    expected = {
        "5.2e+001": 52.0,
        "1e100": 1e100,
        "1" + "0" * 250: 1e250,
        "1e-999": 0.0,
        "1e309": None,
        "Infinity": None,
    }
    df = spark.createDataFrame([[text] for text in expected], "text string")
    assert_same_rows(df.select("text", parse_finite_decimal("text")), expected.items())


def test_reads_points_from_plain_csv(spark, tmp_path):
    (tmp_path / "stops.csv").write_text("n;east;north\n1;5.5;52\n2;;53\n")
    for schema, expected_ids in (
        (None, [1, 2]),
        ("n string, east string, north string", ["1", "2"]),
    ):
        points_df = read_point_csv(
            spark, str(tmp_path), "east", "north", schema, sep=";"
        ).select("n", "location.ymin")
        assert_same_rows(points_df, zip(expected_ids, [52.0, None]))


def test_reads_all_geometry_types_from_geojson(spark, deliver):
    def to_geojson(shape):
        unwrap = {1: lambda member: member[0][0], 2: lambda member: member[0], 0: list}[
            shape.kind % 3
        ]
        members = list(map(unwrap, shape.members))
        return {
            "coordinates": members[0] if members and shape.kind <= 3 else members,
            "type": shape.name,
        }

    shapes = [
        *random_shapes(random.Random(7), 30),
        Shape.point(0.1 + 0.2, 1e-7),
        Shape(3, []),
        Shape(1, []),
        None,
    ]
    features = [
        {
            "geometry": shape and to_geojson(shape),
            "properties": {"n": n, "name": '"é\n'},
        }
        for n, shape in enumerate(shapes)
    ]
    text = json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    files = {
        "whole.geojson": text.encode("utf-8-sig"),
        "odd.geojson": b'{"features": [{"geometry": {"type": "Point", "coordinates": [1, 2, 3]}, '
        b'"properties": {"n": [1]}}]}',
        "none.geojson": b'{"features": []}',
        # Intentionally malformed files.
        "cut.geojson": text[:-1].encode(),
        "prose.geojson": b"no data today",
    }
    features_df = read_geojson(list_files(spark, deliver(files)), "n int, name string")
    expected = [
        ("whole.geojson", n + 1, "ok", {"n": n, "name": '"é\n'}, shape)
        for n, shape in enumerate(shapes)
    ]
    null_properties = {"n": None, "name": None}
    expected += [("odd.geojson", 1, "ok", null_properties, Shape.point(1, 2))]
    expected += [
        (f"{name}.geojson", None, "unreadable", null_properties, None)
        for name in ("cut", "prose")
    ]
    assert_same_rows(
        [(*row[:4], Shape.from_row(row[4])) for row in collect_rows(features_df)],
        expected,
    )


@pytest.mark.parametrize("block_bytes", [7, 300])
def test_splits_large_geojson_files_at_feature_boundaries(spark, tmp_path, block_bytes):
    # The synthetic names mimic the surrounding JSON syntax, and some files are intentionally malformed.
    names = ['"},{"', "\\", '\\"]}', "\\" * 301, '"features":[{},{', "é},{世"] * 5
    features = [
        {
            "properties": {"name": name, "features": [{}, {}]},
            "geometry": {"type": "Point", "coordinates": [n, 1]},
        }
        for n, name in enumerate(names)
    ]
    decoys = [{"geometry": None}] * 40
    text = json.dumps(
        {
            'my "features': decoys,
            "features": features,
            "links": decoys,
            "crs": {"features": decoys},
        }
    )
    valid_files = {
        "compact": text,
        "indented": "\ufeff"
        + json.dumps(json.loads(text), indent=1, ensure_ascii=False),
    }
    malformed_files = {
        "cut": text[: len(text) // 2],
        "garbled": text.replace("[17, 1]", "[17 1]"),
        "unbalanced": text.replace("[17, 1]", '[17, "1]'),
        "trailing_comma": json.dumps({"features": features})[:-2] + ",]}",
        "bare_array": json.dumps(features),
        "empty": "",
    }
    for path, content in (valid_files | malformed_files).items():
        (tmp_path / path).write_text(content, "utf-8")
    files_df = list_files(spark, str(tmp_path))

    features_df = read_geojson(files_df, "name string", block_bytes)
    expected = [
        (path, n + 1, "ok", name, float(n))
        for path in valid_files
        for n, name in enumerate(names)
    ]
    expected += [(path, None, "unreadable", None, None) for path in malformed_files]
    assert_same_rows(
        features_df.select(
            "path", "feature_no", "status", "properties.name", "geometry.xmin"
        ),
        expected,
    )
    assert re.search(
        r"posexplode\(run#\d+\), \[path#\d+, before#\d+, ok#\d+\]",
        get_physical_plan(features_df),
    )

    chunks = collect_rows(
        read_json_chunks(files_df.filter("path = 'compact'"), "features", block_bytes)
    )
    feature_batches = [
        json.loads(content)["features"] for _, _, content in sorted(chunks)
    ]
    assert (
        len(feature_batches) > 8
        and [feature for batch in feature_batches for feature in batch] == features
    )
