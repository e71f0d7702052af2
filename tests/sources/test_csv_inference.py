import csv
import re
from datetime import UTC, datetime

import pytest

from geoloom.plans.deliveries import csv_inferred_schema
from geoloom.sources.csv_inference import infer_csv_folder
from tests.support.compare import assert_same_rows, group_by_key


def test_infers_types_from_all_values_in_any_column_order(spark, deliver):
    files = {
        "a.csv": b'north,big,"when",east,padded,count,none\n52,1,2025-03-03 10:00:00.5,5,1,+7,\nshort,line\n',
        "b.csv": b'north,big,when,east,padded,count,none\r\nNaN,9223372036854775808,,1e1, 2,"8",""\r\n',
    }
    inferred = infer_csv_folder(spark, deliver(files), "east", "north")
    expected_types = [
        "double",
        "double",
        "timestamp",
        "double",
        "string",
        "bigint",
        "string",
    ]
    assert [column.inferred_type for column in inferred.columns] == expected_types
    assert [
        dtype for _, dtype in inferred.records.dtypes[:-1]
    ] == expected_types and inferred[2:] == (2, 1)
    expected = [(7, datetime(2025, 3, 3, 10, 0, 0, 500_000, UTC), 5.0), (8, None, None)]
    assert_same_rows(
        inferred.records.select("count", "when", "location.xmin"), expected
    )


def test_rejects_mismatched_headers(spark, deliver):
    with pytest.raises(ValueError, match="share a header"):
        infer_csv_folder(
            spark, deliver({"a.csv": b"x,y\n", "b.csv": b"y,x\n"}), "x", "y"
        )


def is_number(text):
    return bool(re.fullmatch(r"NaN|[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", text))


def is_time(text):
    try:
        return bool(
            re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", text)
            and datetime.fromisoformat(text)
        )
    except ValueError:
        return False


def test_inferred_schema_report_matches_sample_data(spark, run, sample):
    tables_by_folder = group_by_key(
        (
            path.split("/")[0],
            [
                next(csv.reader([line]))
                for line in re.split(r"\r?\n", content.decode())
                if line
            ],
        )
        for path, content in sample.files("observation_files").items()
    )
    expected = []
    for folder, tables in tables_by_folder.items():
        header = tables[0][0]
        records = [
            dict(zip(header, row))
            for table in tables
            for row in table[1:]
            if len(row) == len(header)
        ]
        coordinates = (
            (row["anonymized_longitude"], row["anonymized_latitude"]) for row in records
        )
        valid_point_count = sum(
            is_number(x)
            and is_number(y)
            and abs(float(x)) <= 180
            and abs(float(y)) <= 90
            for x, y in coordinates
        )
        for position, name in enumerate(header, 1):
            values = [row[name] for row in records if row[name]]
            bigint_count = sum(
                bool(re.fullmatch(r"[-+]?\d+", text)) and -(2**63) <= int(text) < 2**63
                for text in values
            )
            type_counts = {
                "bigint": bigint_count,
                "double": sum(map(is_number, values)),
                "timestamp": sum(map(is_time, values)),
            }
            inferred_type = next(
                (
                    dtype
                    for dtype in type_counts
                    if type_counts[dtype] == len(values) > 0
                ),
                "string",
            )
            stats = (
                len(values),
                type_counts["double"],
                type_counts["timestamp"],
                len(records),
                valid_point_count,
            )
            expected.append((folder, name, position, inferred_type, *stats))
    assert_same_rows(run(csv_inferred_schema), expected)
    assert "confidence" in spark.table("v2_records").columns
