"""Reference implementations of spatial index keys, used to compute expected results."""

import math

import numpy as np
import pyarrow as pa

from geoloom.functions import h3
from tests.support.shapes import Shape


def geohash_of(x, y, length):
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for step in range(5 * length):
        interval = intervals[step % 2]
        is_upper = (x, y)[step % 2] >= sum(interval) / 2
        interval[not is_upper] = sum(interval) / 2
        bits += "01"[is_upper]
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)]
        for i in range(0, len(bits), 5)
    )


def hilbert_of(longitude, latitude, order):
    grid_size = 2**order
    x = min(grid_size - 1, math.floor((longitude + 180) / 360 * grid_size))
    y = min(grid_size - 1, math.floor((latitude + 90) / 180 * grid_size))
    index = 0
    for quadrant_size in (2**level for level in reversed(range(order))):
        x_bit = int(x & quadrant_size > 0)
        y_bit = int(y & quadrant_size > 0)
        index += quadrant_size * quadrant_size * ((3 * x_bit) ^ y_bit)
        if not y_bit:
            x, y = (grid_size - 1 - y, grid_size - 1 - x) if x_bit else (y, x)
    return index


def s2_of(longitude, latitude, level):
    lon_rad = math.radians(longitude)
    lat_rad = math.radians(latitude)
    x = math.cos(lat_rad) * math.cos(lon_rad)
    y = math.cos(lat_rad) * math.sin(lon_rad)
    z = math.sin(lat_rad)
    major_axis = (
        (0 if abs(x) > abs(z) else 2)
        if abs(x) > abs(y)
        else (1 if abs(y) > abs(z) else 2)
    )
    major_component = (x, y, z)[major_axis]
    face = major_axis + 3 * (major_component < 0)
    uv = [
        value / major_component
        for value in [(y, z), (-x, z), (-x, -y), (z, y), (z, -x), (-y, -x)][face]
    ]
    st = [
        0.5 * math.sqrt(1 + 3 * u) if u >= 0 else 1 - 0.5 * math.sqrt(1 - 3 * u)
        for u in uv
    ]
    i, j = (min(2**30 - 1, int(s * 2**30)) for s in st)
    cell, orientation = face, face & 1
    for bit in range(29, 29 - level, -1):
        pos = [(0, 1, 3, 2), (0, 3, 1, 2), (2, 3, 1, 0), (2, 1, 3, 0)][orientation][
            2 * (i >> bit & 1) + (j >> bit & 1)
        ]
        cell = 4 * cell + pos
        orientation = orientation ^ (1, 0, 0, 3)[pos]
    unsigned_id = (2 * cell + 1) << (60 - 2 * level)
    return unsigned_id - 2**64 * (unsigned_id >= 2**63)


def get_h3_cells(positions, resolution=6):
    x, y = (pa.array(axis) for axis in np.array(positions, float).reshape(-1, 2).T)
    return h3.h3_cell.kernel(x, y, pa.repeat(resolution, len(x))).to_pylist()


def get_h3_boundaries(cells):
    cells = list(cells)
    return dict(
        zip(
            cells,
            map(
                Shape.from_row,
                h3.h3_outline.kernel(pa.array(cells, pa.int64())).to_pylist(),
            ),
        )
    )


def hexagons_around(shape, step=0.015, margin=0.1):
    """Return the resolution-6 H3 cells found by sampling a fine grid over the shape's padded bounding box."""
    xmin, ymin, xmax, ymax = shape.bounds
    grid = np.mgrid[
        xmin - margin : xmax + margin : step, ymin - margin : ymax + margin : step
    ]
    return set(get_h3_cells(grid.reshape(2, -1).T))
