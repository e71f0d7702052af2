"""Reference raster operations on in-memory NumPy arrays, used to compute expected results."""

import re
from dataclasses import dataclass, replace

import numpy as np

from geoloom.functions.raster import RASTER
from tests.support.shapes import Shape


@dataclass
class RasterTile:
    """A raster with pixels indexed by (band, row, column). Invalid pixels are NaN."""

    path: str
    x0: float
    y0: float
    dx: float
    dy: float
    bands: np.ndarray

    @property
    def values(self):
        return self.bands[0]

    @property
    def size(self):
        return self.values.shape[::-1]

    @property
    def valid(self):
        return self.values[~np.isnan(self.values)].tolist()

    @property
    def period(self):
        name_parts = self.path.split("/")[-1].split("_")
        has_period = (
            self.path.startswith("flood/")
            and len(name_parts) > 1
            and re.fullmatch(r"RP\d+", name_parts[1])
        )
        return int(name_parts[1][2:]) if has_period else None

    @property
    def footprint(self):
        width, height = self.size
        return Shape.box(
            self.x0, self.y0 + height * self.dy, self.x0 + width * self.dx, self.y0
        )

    def tiles(self, size=256):
        width, height = self.size
        for top in range(0, height, size):
            for left in range(0, width, size):
                origin = {"x0": self.x0 + left * self.dx, "y0": self.y0 + top * self.dy}
                pixels = self.bands[:, top : top + size, left : left + size]
                yield left // size, top // size, replace(self, bands=pixels, **origin)

    def inside(self, *polygons):
        """Return the values of valid pixels whose centres lie strictly inside any of the polygons."""
        width, height = self.size
        xs = self.x0 + (np.arange(width) + 0.5) * self.dx
        ys = self.y0 + (np.arange(height) + 0.5) * self.dy
        masks = [
            polygon.holds(xs, ys)
            for polygon in polygons
            if self.footprint.bounds_meet(polygon)
        ]
        return self.values[np.any(masks, axis=0) & ~np.isnan(self.values)].tolist()

    def along(self, line):
        """Return the values of valid pixels that the line intersects, including at their boundaries."""
        if not self.footprint.bounds_meet(line):
            return []
        width, height = self.size
        xs = self.x0 + np.arange(width + 1) * self.dx
        ys = self.y0 + np.arange(height + 1) * self.dy
        mask = np.zeros(self.values.shape, bool)
        for (x1, y1), (x2, y2) in np.array(line.edges, np.longdouble):
            rows = np.flatnonzero((ys[1:] <= max(y1, y2)) & (ys[:-1] >= min(y1, y2)))[
                :, None
            ]
            columns = np.flatnonzero((xs[:-1] <= max(x1, x2)) & (xs[1:] >= min(x1, x2)))
            cross_products = [
                (x2 - x1) * (ys[rows + j] - y1) - (y2 - y1) * (xs[columns + i] - x1)
                for i in (0, 1)
                for j in (0, 1)
            ]
            mask[rows, columns] |= (np.min(cross_products, axis=0) <= 0) & (
                np.max(cross_products, axis=0) >= 0
            )
        return self.values[mask & ~np.isnan(self.values)].tolist()

    def under(self, x, y):
        """Return the pixel value at a point as a one-element list, or an empty list if no valid pixel is there."""
        column = int(np.floor((x - self.x0) / self.dx))
        row = int(np.floor((y - self.y0) / self.dy))
        width, height = self.size
        is_valid = (
            0 <= column < width
            and 0 <= row < height
            and not np.isnan(self.values[row, column])
        )
        return [float(self.values[row, column])] if is_valid else []

    def on_grid(self):
        """Return valid pixel values keyed by (row, column) on the global grid for this pixel size."""
        rows, columns = np.nonzero(~np.isnan(self.values))
        indices = zip(
            (rows + round(self.y0 / self.dy)).tolist(),
            (columns + round(self.x0 / self.dx)).tolist(),
        )
        return dict(zip(indices, self.valid))

    def green_red_index(self):
        red, green = self.bands[:2]
        return replace(
            self,
            bands=((green - red) / np.where(green + red == 0, np.nan, green + red))[
                None
            ],
        )


def rasters_to_df(spark, tiles):
    """Convert raster tiles to a DataFrame with `path` and `raster` columns."""

    def to_struct(tile):
        grid_fields = tile.x0, tile.y0, tile.dx, tile.dy, 0, 0, *tile.size
        return (
            tile.path,
            4326,
            len(tile.bands),
            *grid_fields,
            [],
            [band.ravel().tolist() for band in tile.bands],
        )

    return spark.createDataFrame(
        [(tile.path, to_struct(tile)) for tile in tiles],
        f"path string, raster {RASTER}",
    )


def find_connected_patches(tiles):
    """Yield the expected `connected_patches` rows by flood-filling the valid pixels of tiles on a shared grid."""
    unvisited = {
        index: (value, tile.path)
        for tile in tiles
        for index, value in tile.on_grid().items()
    }
    while unvisited:
        patch = [unvisited.popitem()]
        for (row, column), _ in patch:
            neighbours = (
                (row - 1, column),
                (row + 1, column),
                (row, column - 1),
                (row, column + 1),
            )
            patch.extend(
                (index, unvisited.pop(index))
                for index in neighbours
                if index in unvisited
            )
        indices, pixel_data = zip(*patch)
        (rows, columns), (values, paths), (top, left) = (
            zip(*indices),
            zip(*pixel_data),
            min(indices),
        )
        dx, dy = tiles[0].dx, tiles[0].dy
        bounds = (
            min(columns) * dx,
            (max(rows) + 1) * dy,
            (max(columns) + 1) * dx,
            top * dy,
        )
        yield (left + 0.5) * dx, (top + 0.5) * dy, len(patch), len(set(paths)), max(
            values
        ), *bounds
