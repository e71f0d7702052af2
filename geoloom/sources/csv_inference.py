"""CSV schema inference: column names come from the header, and types from a full scan of the values."""

from __future__ import annotations

import csv
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import is_position, point
from geoloom.sources.csv_records import (
    DECIMAL_PATTERN,
    parse_finite_decimal,
    read_file_lines,
    split_fields,
    utc_time,
    whole_number,
)
from geoloom.sources.files import list_files

# The same header can appear in several variants, with or without quotes and a byte order mark.
_MAX_HEADER_VARIANTS = 100


class ColumnProfile(NamedTuple):
    column_name: str
    position: int
    inferred_type: str
    n_values: int
    n_numbers: int
    n_times: int


class InferredCsv(NamedTuple):
    """Inference result. `records` has the typed columns and a point `location`, null for invalid coordinates."""

    records: DataFrame
    columns: list[ColumnProfile]
    n_records: int
    n_points: int


def infer_csv_folder(spark: SparkSession, folder: str, x: str, y: str) -> InferredCsv:
    """Run `infer_csv` on all files under a directory. `x` and `y` name the longitude and latitude columns."""
    return infer_csv(list_files(spark, folder), x, y)


def infer_csv(files: DataFrame, x: str, y: str) -> InferredCsv:
    """Read listed files that share a header, leaving out the lines that do not have as many fields as it.

    A column is a bigint, a double or a timestamp if every value of it is one, and otherwise a string. Unlike Spark's
    own inference, this trims nothing and is not swayed by the lines that are left out.
    """
    lines_df = read_file_lines(files)
    names = _parse_column_names(lines_df)
    fields = [f"fields.`{name}`" for name in names]
    valid_df = split_fields(
        lines_df.withColumn("header", F.lit(",".join(names))), [names]
    ).filter("fields._corrupt IS NULL")
    for axis, name in (("_x", x), ("_y", y)):
        valid_df = valid_df.withColumn(
            axis,
            parse_finite_decimal(
                fields[names.index(name)] if name in names else "string(NULL)"
            ),
        )
    location = F.when(is_position("_x", "_y"), point("_x", "_y")).alias("location")

    parsers = {
        "string": F.expr,
        "bigint": whole_number,
        "double": _number,
        "timestamp": utc_time,
    }
    counts = (
        F.struct(
            *(F.count(parse(field)).alias(dtype) for dtype, parse in parsers.items())
        )
        for field in fields
    )
    n_records, n_points, *counts = valid_df.agg(
        F.count("*"), F.count(location), *counts
    ).first()
    profiles = []
    for position, (name, type_counts) in enumerate(zip(names, counts), 1):
        matching_types = (
            dtype
            for dtype in ("bigint", "double", "timestamp")
            if type_counts[dtype] == type_counts.string > 0
        )
        profiles.append(
            ColumnProfile(
                name,
                position,
                next(matching_types, "string"),
                type_counts.string,
                type_counts.double,
                type_counts.timestamp,
            )
        )
    typed_columns = (
        parsers[profile.inferred_type](field).alias(profile.column_name)
        for profile, field in zip(profiles, fields)
    )
    return InferredCsv(
        valid_df.select(*typed_columns, location), profiles, n_records, n_points
    )


def _parse_column_names(lines_df: DataFrame) -> list[str]:
    header_variants = (
        lines_df.select("header")
        .filter("header != ''")
        .distinct()
        .take(_MAX_HEADER_VARIANTS + 1)
    )
    headers = {
        tuple(next(csv.reader([row.header.removeprefix("\ufeff")])))
        for row in header_variants
    }
    if len(headers) > 1 or len(header_variants) > _MAX_HEADER_VARIANTS:
        raise ValueError(f"The files do not share a header: {sorted(headers)}")
    return list(*headers)


def _number(text: str) -> Column:
    return F.expr(
        f"IF({text} RLIKE r'{DECIMAL_PATTERN}' OR {text} = 'NaN', try_cast({text} AS double), NULL)"
    )
