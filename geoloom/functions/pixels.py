"""Pixel access and geometry rasterisation for a single raster tile in a Python task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from geoloom.functions.arrays import (
    counts_to_offsets,
    orientation,
    expand_ranges,
    interpolate_edge_x,
)


@dataclass(frozen=True)
class Tile:
    """One band of a loaded raster. `values` has shape (height, width), with NaN for invalid pixels."""

    x0: float
    y0: float
    dx: float
    dy: float
    col_off: int
    row_off: int
    values: np.ndarray

    @classmethod
    def from_arrow(cls, raster: pa.StructScalar, band: int = 0) -> Tile:
        pixels = raster["bands"][band].values.to_numpy(zero_copy_only=False)
        values = np.where(np.isin(pixels, raster["nodata"].as_py()), np.nan, pixels)
        georeference = (
            raster[name].as_py()
            for name in ("x0", "y0", "dx", "dy", "col_off", "row_off")
        )
        return cls(
            *georeference,
            values.reshape(raster["height"].as_py(), raster["width"].as_py()),
        )

    @property
    def grid_origin(self) -> tuple[int, int]:
        """The row and column of the first pixel on the global grid shared by rasters aligned to their pixel size."""
        return (
            round(self.y0 / self.dy) + self.row_off,
            round(self.x0 / self.dx) + self.col_off,
        )

    def x_at(self, column: np.ndarray) -> np.ndarray:
        """Return the x coordinate of a column's west edge. Add 0.5 to the column for its centre."""
        return self.x0 + (self.col_off + column) * self.dx

    def y_at(self, row: np.ndarray) -> np.ndarray:
        """Return the y coordinate of a row's north edge. Add 0.5 to the row for its centre."""
        return self.y0 + (self.row_off + row) * self.dy

    def select(
        self, zone: np.ndarray, dimension: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rasterise zones into (zone, flat pixel index) pairs for valid pixels, given each edge's zone and dimension.

        A point selects the pixel containing it, a line the pixels whose closed rectangle it intersects, and a polygon
        the pixels whose centre is strictly inside it.
        """
        rasterisers = self._under_points, self._along_lines, self._inside_polygons
        keys = [
            rasterisers[dim](zone[dimension == dim], *edges[:, dimension == dim])
            for dim in np.unique(dimension)
        ]
        zone, pixel_idx = np.divmod(np.concatenate([zone[:0], *keys]), self.values.size)
        is_valid = ~np.isnan(self.values.ravel()[pixel_idx])
        return zone[is_valid], pixel_idx[is_valid]

    def _code(
        self, zone: np.ndarray, row: np.ndarray, column: np.ndarray
    ) -> np.ndarray:
        height, width = self.values.shape
        return (zone * height + row) * width + column

    def _under_points(self, zone, x, y, _x2, _y2) -> np.ndarray:
        height, width = self.values.shape
        column = np.floor((x - self.x0) / self.dx) - self.col_off
        row = np.floor((y - self.y0) / self.dy) - self.row_off
        in_bounds = (column >= 0) & (column < width) & (row >= 0) & (row < height)
        return np.unique(self._code(zone, row, column)[in_bounds].astype(np.int64))

    def _along_lines(self, zone, x1, y1, x2, y2) -> np.ndarray:
        height, width = self.values.shape
        xs = self.x_at(np.arange(width + 1))
        ys = self.y_at(np.arange(height + 1))
        first_row = np.searchsorted(-ys[1:], -np.maximum(y1, y2), "left")
        edge_idx, row = expand_ranges(
            first_row, np.searchsorted(-ys[:-1], -np.minimum(y1, y2), "right")
        )
        zone = zone[edge_idx]
        endpoints = np.stack([x1, y1, x2, y2])[:, edge_idx]

        # Overestimate the candidate columns from where the edge enters and leaves the row, then test each exactly.
        is_horizontal = endpoints[1] == endpoints[3]
        crossing_xs = np.where(
            is_horizontal,
            endpoints[[0, 2]],
            [
                interpolate_edge_x(*endpoints, ys[row]),
                interpolate_edge_x(*endpoints, ys[row + 1]),
            ],
        )
        west = np.maximum(
            crossing_xs.min(axis=0) - self.dx, endpoints[[0, 2]].min(axis=0)
        )
        east = np.minimum(
            crossing_xs.max(axis=0) + self.dx, endpoints[[0, 2]].max(axis=0)
        )
        span_idx, column = expand_ranges(
            np.searchsorted(xs[1:], west, "left"),
            np.searchsorted(xs[:-1], east, "right"),
        )
        row = row[span_idx]
        orientation_sum = sum(
            orientation(*endpoints[:, span_idx], xs[column + i], ys[row + j])
            for i in (0, 1)
            for j in (0, 1)
        )
        return np.unique(
            self._code(zone[span_idx], row, column)[np.abs(orientation_sum) < 4]
        )

    def _inside_polygons(self, zone, x1, y1, x2, y2) -> np.ndarray:
        height, width = self.values.shape
        xs = self.x_at(np.arange(width) + 0.5)
        ys = self.y_at(np.arange(height) + 0.5)
        first_row = np.searchsorted(-ys, -np.maximum(y1, y2), "left")
        edge_idx, row = expand_ranges(
            first_row, np.searchsorted(-ys, -np.minimum(y1, y2), "right")
        )
        x1 = x1[edge_idx]
        y1 = y1[edge_idx]
        x2 = x2[edge_idx]
        y2 = y2[edge_idx]
        y = ys[row]

        # In each scanline, pixel centres in [edge_start, edge_stop) lie on the edge; the rest lie to one side of it.
        nearest_col = np.clip(
            np.rint((interpolate_edge_x(x1, y1, x2, y2, y) - xs[0]) / self.dx),
            0,
            width - 1,
        ).astype(np.int64)
        west_sign = orientation(x1, y1, x2, y2, xs[nearest_col], y) * np.sign(y2 - y1)
        edge_start = np.where(
            y1 == y2,
            np.searchsorted(xs, np.minimum(x1, x2), "left"),
            nearest_col + (west_sign > 0),
        )
        edge_stop = np.where(
            y1 == y2,
            np.searchsorted(xs, np.maximum(x1, x2), "right"),
            nearest_col + (west_sign >= 0),
        )
        edge_start = self._code(zone[edge_idx], row, edge_start)
        edge_stop = self._code(zone[edge_idx], row, edge_stop)

        crossings = np.sort(edge_stop[(y1 > y) != (y2 > y)])
        enclosed = expand_ranges(crossings[0::2], crossings[1::2])[1]
        boundary = expand_ranges(edge_start, edge_stop)[1]
        return enclosed[~np.isin(enclosed, boundary)] if len(boundary) else enclosed


def bands_to_arrow(rasters: list[np.ndarray]) -> pa.Array:
    """Convert arrays of shape (band, row, column) to Arrow `bands` values, replacing NaN with null."""
    bands = [band.ravel() for raster in rasters for band in raster]
    pixels = pa.array(np.concatenate([np.empty(0), *bands]), from_pandas=True)
    pixels_by_band = pa.ListArray.from_arrays(
        pa.array(counts_to_offsets([len(band) for band in bands]), pa.int32()), pixels
    )
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets([len(raster) for raster in rasters]), pa.int32()),
        pixels_by_band,
    )
