"""The raster column type and its native functions.

A raster is a window onto a north-up image:

* `path`, `srid`, `num_bands`: the image's name, EPSG code and band count.
* `x0, y0, dx, dy`: the upper-left corner and pixel size of the *whole image*, so that a pixel's coordinates come out
  the same to the last bit however the image is cut.
* `col_off, row_off, width, height`: the window, in pixels.
* `nodata`: the fill values. A pixel is *valid* unless it is null, NaN or one of these.
* `bands`: the window's pixels, row by row for each band; null until they are loaded.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoloom.functions.formula import formula, let, struct_type, typed_struct
from geoloom.functions.geometry import rectangle

WGS84_SRID = 4326
TILE_SIZE = 256

_FIELDS = {
    "path": "string",
    "srid": "int",
    "num_bands": "int",
    "x0": "double",
    "y0": "double",
    "dx": "double",
    "dy": "double",
    "col_off": "int",
    "row_off": "int",
    "width": "int",
    "height": "int",
    "nodata": "array<double>",
    "bands": "array<array<double>>",
}
RASTER = struct_type(_FIELDS)


def build_raster_sql(like: str | None = None, **fields: str | int) -> str:
    """SQL for a raster with these fields, taking any others from the raster `like`."""
    return typed_struct(
        _FIELDS, (fields.get(name, f"{like}.{name}") for name in _FIELDS)
    )


@formula
def without_pixels(r: str) -> str:
    """The raster's georeferencing alone. A scan below it does not read the pixels."""
    return build_raster_sql(r, bands="NULL")


@formula
def footprint(r: str) -> str:
    """The rectangle along the outer edges of the pixels, in the raster's own coordinate system."""
    west = f"{r}.x0 + {r}.col_off * {r}.dx"
    east = f"{r}.x0 + ({r}.col_off + {r}.width) * {r}.dx"
    north = f"{r}.y0 + {r}.row_off * {r}.dy"
    south = f"{r}.y0 + ({r}.row_off + {r}.height) * {r}.dy"
    return rectangle.sql(west, south, east, north)


@formula
def lon_lat_footprint(r: str) -> str:
    """`footprint`, for comparing with geometry: it fails for a raster whose coordinates are not degrees."""
    complaint = f"raise_error(concat({r}.path, ' is not in EPSG:{WGS84_SRID}'))"
    return f"IF({r}.srid != {WGS84_SRID}, {complaint}, {footprint.sql(r)})"


@formula
def crop(r: str, column: str, row: str, width: str, height: str) -> str:
    """A window of a raster, counted from its own upper left."""
    line = f"slice(_band, _line * {r}.width + {column} + 1, {width})"
    lines = (
        f"flatten(transform(sequence({row}, {row} + {height} - 1), _line -> {line}))"
    )
    bands = f"IF({width} = {r}.width AND {height} = {r}.height, {r}.bands, transform({r}.bands, _band -> {lines}))"
    offsets = {"col_off": f"{r}.col_off + {column}", "row_off": f"{r}.row_off + {row}"}
    return build_raster_sql(r, width=width, height=height, bands=bands, **offsets)


@formula
def cut_tiles(
    r: str, width: str, height: str, skipped_columns: str = "0", skipped_rows: str = "0"
) -> str:
    """An array of `(tile_x, tile_y, tile)` from the upper left. Edge tiles are smaller, not padded.

    The tile grid begins `skipped_columns` and `skipped_rows` before the raster does.
    """

    def cuts(pixels: str, size: str, skipped: str) -> str:
        start = f"greatest(_index * {size} - {skipped}, 0)"
        length = f"least((_index + 1) * {size} - {skipped}, {pixels}) - {start}"
        return f"""transform(sequence(0, int(({pixels} + {skipped} - 1) div {size})),
            _index -> named_struct('index', _index, 'start', {start}, 'length', {length}))"""

    tile = crop.sql(r, "_across.start", "_down.start", "_across.length", "_down.length")
    return f"""flatten(transform({cuts(f"{r}.height", height, skipped_rows)}, _down ->
        transform({cuts(f"{r}.width", width, skipped_columns)}, _across ->
            named_struct('tile_x', _across.index, 'tile_y', _down.index, 'tile', {tile}))))"""


@formula
def grid_column(r: str) -> str:
    """The first column's number on the pixel grid shared by rasters whose corners are multiples of the pixel size."""
    return f"bigint(rint({r}.x0 / {r}.dx)) + {r}.col_off"


@formula
def grid_row(r: str) -> str:
    """The first row's number on the same grid; it grows southwards."""
    return f"bigint(rint({r}.y0 / {r}.dy)) + {r}.row_off"


@formula
def band_values(r: str, band: str) -> str:
    """The pixels of a band, counted from 0, with null for those that are not valid."""
    return f"transform({r}.bands[{band}], _pixel -> IF({_is_valid_pixel(r)}, _pixel, NULL))"


@formula
def band_summary(r: str, band: str) -> str:
    """`(n_pixels, min, max, sum)` of a band's valid pixels. The last three are null if there are none."""
    # Most fill goes in one quick pass, which leaves less to the slower lambda.
    mostly_valid = (
        f"array_remove({r}.bands[{band}], coalesce(get({r}.nodata, 0), double('nan')))"
    )
    valid = f"filter({mostly_valid}, _pixel -> {_is_valid_pixel(r)})"
    summary = """named_struct(
        'n_pixels', bigint(array_size(_valid)), 'min', array_min(_valid), 'max', array_max(_valid),
        'sum', IF(size(_valid) = 0, NULL, aggregate(_valid, 0D, (_sum, _pixel) -> _sum + _pixel)))"""
    return let("_valid", valid, summary)


def map_algebra(raster: str, *formulas: Callable[..., Column]) -> Column:
    """A raster in the same place with one band per formula, computed pixel by pixel.

    A formula takes one Column for each of the first bands, null where the pixel is not valid, for example
    `lambda red, green: F.try_divide(green - red, green + red)`.
    """

    def band(pixel: Callable[..., Column]) -> Column:
        names = list(inspect.signature(pixel).parameters)
        zipped = F.arrays_zip(
            *(
                band_values(raster, number).alias(name)
                for number, name in enumerate(names)
            )
        )
        return F.transform(
            zipped,
            lambda values: pixel(*(values[name] for name in names)).cast("double"),
        )

    header = F.expr(
        build_raster_sql(
            raster, num_bands=len(formulas), nodata="array()", bands="NULL"
        )
    )
    return header.withField("bands", F.array(*map(band, formulas)))


def _is_valid_pixel(r: str) -> str:
    return f"NOT (isnan(_pixel) OR array_contains({r}.nodata, _pixel))"
