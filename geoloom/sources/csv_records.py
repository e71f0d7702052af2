"""Line-based CSV parsing, so that a malformed record can be quarantined without affecting other records.

Fields may be quoted, with quotes escaped by doubling, but cannot contain line breaks. Each file starts with a header.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import point
from geoloom.runtime.staging import repartition_for_compute
from geoloom.runtime.tasks import Batches, map_batches, with_column_once
from geoloom.sources.files import has_inline_content, list_files, open_file

# Files in a directory tree are split into blocks of this size and read in parallel.
BLOCK_BYTES = 8 << 20

_SEARCH_BYTES = 16 << 10
_BLOCK_SCHEMA = (
    "path string, modified_at timestamp, header binary, block bigint, content binary"
)

# A decimal number of any length, with an optional sign, fraction and exponent.
DECIMAL_PATTERN = r"\A[-+]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][-+]?\d++)?\z"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_corrupt"}


def read_point_csv(
    spark: SparkSession, path: str, x: str, y: str, schema: str | None = None, **options
) -> DataFrame:
    """Read well-formed CSV files and add a point `location`. Without a `schema`, Spark infers one in an extra pass."""
    df = spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, **options
    )
    return df.withColumn(
        "location", point(*(f"try_cast(`{axis}` AS double)" for axis in (x, y)))
    )


def read_lines(
    spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Run `read_file_lines` on all files in a directory tree or file table."""
    return read_file_lines(list_files(spark, root), block_bytes)


def read_file_lines(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per line of each listed file, with the header line replaced by an empty string.

    The columns are `path`, `modified_at`, `header`, `line` and `line_order`, the sort key within a file.
    """
    if has_inline_content(files):
        header_sql = "substring_index(string(file.content), '\\n', 1) AS header"
        blocks_df = files.selectExpr(
            "path", "modified_at", header_sql, "0L AS block", "file.content"
        )
    else:
        offsets = F.expr(
            f"explode(sequence(0, greatest(n_bytes - 1, 0), {block_bytes})) AS block"
        )
        splits_df = repartition_for_compute(
            files.select("path", "modified_at", "file", offsets), "path", "block"
        )
        blocks_df = map_batches(
            splits_df, functools.partial(_read_blocks, size=block_bytes), _BLOCK_SCHEMA
        )
    header_sql = r"regexp_replace(string(header), r'\r?\n?\z', '') AS header"
    return (
        blocks_df.selectExpr(
            "path",
            "modified_at",
            header_sql,
            "block",
            r"split(string(content), '\r?\n') AS lines",
        )
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (row, line)")
        .withColumn("line", F.expr("IF(block = 0 AND row = 0, '', line)"))
        .selectExpr(
            "* EXCEPT (block, row)", "struct(block, bigint(row) AS row) AS line_order"
        )
    )


def _read_blocks(batches: Batches, size: int) -> Batches:
    """Read blocks aligned to line boundaries. Each line belongs to the block in which it starts."""
    for batch in batches:
        for row_idx, (file, offset) in enumerate(
            zip(batch["file"], batch["block"].to_pylist())
        ):
            with open_file(file) as handle:
                start, end = _find_line_start(handle, offset), _find_line_start(
                    handle, offset + size
                )
                header, content = handle.read_at(
                    _find_line_start(handle, 1), 0
                ), handle.read_at(end - start, start)
            file_metadata = {
                name: batch[name][row_idx : row_idx + 1]
                for name in ("path", "modified_at")
            }
            yield pa.record_batch(
                {
                    **file_metadata,
                    "header": [header],
                    "block": [offset],
                    "content": [content],
                }
            )


def _find_line_start(handle: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line starting at or after `offset`, or the file size if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, handle.size(), _SEARCH_BYTES):
        if (newline_idx := handle.read_at(_SEARCH_BYTES, start).find(b"\n")) >= 0:
            return start + newline_idx + 1
    return handle.size()


def split_fields(lines_df: DataFrame, headers: Sequence[Sequence[str]]) -> DataFrame:
    """Parse each non-empty line into `fields`, a struct of strings with the union of the columns in `headers`.

    Empty or missing fields are null. `fields` is null if the file's header is not in `headers`, and `fields._corrupt`
    is set if the line's field count does not match its header.
    """
    all_names = [
        *dict.fromkeys(name for header in headers for name in header),
        "_corrupt",
    ]
    parsed_columns, when_clauses = [], []
    for version, header in enumerate(headers):
        names, version_field = (*header, "_corrupt"), f"fields.v{version}"
        values = F.from_csv(
            "line", ", ".join(f"`{name}` string" for name in names), _CSV_OPTIONS
        )
        parsed_columns.append(
            F.when(F.col("header").isin(_header_variants(header)), values).alias(
                f"v{version}"
            )
        )
        field_exprs = {
            name: (
                f"nullif({version_field}.`{name}`, '')"
                if name in names
                else "string(NULL)"
            )
            for name in all_names
        }
        when_clauses.append(
            f"WHEN {version_field} IS NOT NULL THEN struct({', '.join(f'{field_exprs[n]} AS `{n}`' for n in field_exprs)})"
        )
    parsed_df = with_column_once(
        lines_df.filter("line != ''"), "fields", F.struct(*parsed_columns)
    )
    return with_column_once(
        parsed_df, "fields", F.expr(f"CASE {' '.join(when_clauses)} END")
    )


def _header_variants(header: Sequence[str]) -> list[str]:
    """Return variants of a header line, with and without quotes and a byte order mark."""
    lines = ",".join(header), ",".join(f'"{name}"' for name in header)
    return [bom + line for bom in ("", "\ufeff") for line in lines]


def whole_number(text: str) -> Column:
    """Parse a field as a 64-bit integer, returning null unless it consists of digits with an optional sign."""
    return F.expr(
        rf"IF({text} RLIKE r'\A[-+]?\d+\z', try_cast({text} AS bigint), NULL)"
    )


def parse_finite_decimal(text: str) -> Column:
    """Parse a field as a double, returning null if it is not a decimal number or overflows."""
    cast_sql = f"try_cast({text} AS double)"
    return F.expr(
        f"IF({text} RLIKE r'{DECIMAL_PATTERN}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    )


def utc_time(text: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with optional fractional seconds as a UTC timestamp, returning null if invalid."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
    return F.expr(
        f"IF({text} RLIKE r'{pattern}', try_cast(concat({text}, 'Z') AS timestamp), NULL)"
    )
