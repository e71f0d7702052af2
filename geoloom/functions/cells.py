"""Locality-preserving spatial index keys: geohash, Hilbert curve and S2."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from geoloom.functions.arrays import to_numpy
from geoloom.functions.formula import formula
from geoloom.functions.geometry import is_position
from geoloom.runtime.tasks import batch_function

# The base-32 digits of a geohash.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_GEOHASH_LENGTH = 12
MAX_HILBERT_ORDER = 31
MAX_S2_LEVEL = 30


@formula
def grid_index(coordinate: str, limit: int, bits: int) -> str:
    """Return the coordinate's index among 2**bits equal bins over [-limit, limit]. `limit` falls in the last bin.

    Dividing before adding the offset keeps the result exact for coordinates near a bin boundary.
    """
    if bits == 0:
        return "0L"
    return f"least(floor({coordinate} / {2 * limit / 2**bits!r}D) + {2 ** (bits - 1)}, {2**bits - 1})"


@formula
def geohash(longitude: str, latitude: str, length: str | int) -> str:
    """Return a geohash of up to 12 characters, or null for invalid coordinates.

    Each cell includes its west and south edges.
    """
    characters = []
    for i in range(length if isinstance(length, int) else MAX_GEOHASH_LENGTH):
        bits = 5 * (i + 1)
        axes = grid_index.sql(longitude, 180, (bits + 1) // 2), grid_index.sql(
            latitude, 90, bits // 2
        )
        three_bit_axis, two_bit_axis = axes if i % 2 == 0 else reversed(axes)
        character = f"substr('{_geohash_grid()}', int(({three_bit_axis} & 7) * 4 + ({two_bit_axis} & 3)) + 1, 1)"
        characters.append(f"IF({length} > {i}, {character}, '')")
    return f"IF({is_position.sql(longitude, latitude)} AND {length} >= 0, concat({', '.join(characters)}), NULL)"


@batch_function("bigint")
def hilbert_key(
    longitudes: pa.Array, latitudes: pa.Array, orders: pa.Array
) -> pa.Array:
    """Return each point's cell index on a global Hilbert curve of order 0 to 31, or null for invalid coordinates.

    The grid has 2**order cells per axis, and the curve runs from the south-west cell to the south-east cell.
    """
    longitude = to_numpy(longitudes, np.nan)
    latitude = to_numpy(latitudes, np.nan)
    order = to_numpy(orders, -1)
    valid = (
        (np.abs(longitude) <= 180)
        & (np.abs(latitude) <= 90)
        & (order >= 0)
        & (order <= MAX_HILBERT_ORDER)
    )
    max_order = int(order[valid].max(initial=0))
    normalised = np.where(valid, [(longitude + 180) / 360, (latitude + 90) / 180], 0)
    x, y = np.minimum(np.floor(normalised * 2**max_order), 2**max_order - 1).astype(
        np.int64
    )
    curve_idx = _hilbert_curve_index(x, y, max_order, np.zeros_like(x))
    return pa.array(curve_idx >> (2 * (max_order - order) * valid), mask=~valid)


@batch_function("bigint")
def s2_cell(longitudes: pa.Array, latitudes: pa.Array, levels: pa.Array) -> pa.Array:
    """Return each point's standard S2 cell id (level 0 to 30) as a signed integer, or null for invalid coordinates."""
    level = to_numpy(levels, -1).astype(np.int64)
    vectors, valid_coords = to_unit_vectors(
        to_numpy(longitudes, np.nan), to_numpy(latitudes, np.nan)
    )
    x, y, z = vectors.T
    major_axis = 2 - np.argmax(np.abs(vectors[:, ::-1]), axis=1)
    major_coord = np.choose(major_axis, [x, y, z])
    face = major_axis + 3 * (major_coord < 0)
    u = np.choose(face, [y, -x, -x, z, z, -y]) / major_coord
    v = np.choose(face, [z, z, -y, y, -x, -x]) / major_coord

    valid = valid_coords & (level >= 0) & (level <= MAX_S2_LEVEL)
    max_level = level[valid].max(initial=0)
    i, j = (
        _s2_leaf_index(face_coord) >> (MAX_S2_LEVEL - max_level)
        for face_coord in (u, v)
    )
    curve_idx = _hilbert_curve_index(i, j, max_level, face & 1)
    cell_id = (face << 61) | (curve_idx << (61 - 2 * max_level))
    sentinel_bit = 1 << (60 - 2 * np.where(valid, level, 0))
    return pa.array((cell_id & -sentinel_bit) | sentinel_bit, mask=~valid)


def to_unit_vectors(
    longitude: np.ndarray, latitude: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 3-D unit vector for each point and a validity mask. Invalid coordinates are treated as (0, 0)."""
    valid = (np.abs(longitude) <= 180) & (np.abs(latitude) <= 90)
    lon_rad, lat_rad = (
        np.radians(np.where(valid, angle, 0)) for angle in (longitude, latitude)
    )
    cos_lat = np.cos(lat_rad)
    return (
        np.stack(
            [cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)],
            axis=-1,
        ),
        valid,
    )


def _s2_leaf_index(face_coord: np.ndarray) -> np.ndarray:
    """Convert a cube face coordinate to a leaf cell index with S2's quadratic transform, which evens out cell areas."""
    transformed = 0.5 * np.sqrt(1 + 3 * np.abs(face_coord))
    size = 2**MAX_S2_LEVEL
    return np.clip(
        np.floor(np.where(face_coord >= 0, transformed, 1 - transformed) * size),
        0,
        size - 1,
    ).astype(np.int64)


def _hilbert_curve_index(
    x: np.ndarray, y: np.ndarray, levels: int, orientation: np.ndarray
) -> np.ndarray:
    """Return the Hilbert curve index of cell (x, y). Bit 0 of `orientation` swaps the axes and bit 1 inverts both."""
    curve_idx = np.zeros_like(x)
    for level in reversed(range(levels)):
        x_bit = ((x >> level) & 1) ^ (orientation >> 1)
        y_bit = ((y >> level) & 1) ^ (orientation >> 1)
        quadrant = 2 * np.where(orientation & 1, y_bit, x_bit) + (x_bit ^ y_bit)
        curve_idx = 4 * curve_idx + quadrant
        orientation = orientation ^ np.array([1, 0, 0, 3])[quadrant]
    return curve_idx


@functools.cache
def _geohash_grid() -> str:
    """Return the geohash alphabet as a lookup table for a cell's 8x4 grid of subcells.

    Each character's five bits are interleaved between the two axes.
    """
    codes = sorted(range(32), key=lambda code: (code & 0b10101, code & 0b01010))
    return "".join(GEOHASH_ALPHABET[code] for code in codes)
