"""Sample tables loaded as plain Python objects, used to compute expected results in job tests."""

import functools
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from geoloom.plans.inputs import EMERGENCY_CATEGORIES, HOME_CLASSES
from tests.support import readers
from tests.support.compare import max_non_null
from tests.support.rasters import RasterTile
from tests.support.shapes import Layer, Shape


def valid_position_or_none(x, y):
    return (
        (x, y)
        if x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90
        else None
    )


def make_cached_point_lookup(lookup_fn):
    """Wrap a layer lookup that takes a shape in a cached lookup that takes an (x, y) position."""
    return functools.cache(
        lambda xy: lookup_fn(Shape.point(*xy)) if xy and xy[0] is not None else []
    )


class Sample:
    def __init__(self, folder):
        self.folder = folder
        self.rows, self.files, self.layer = map(
            functools.cache, (self._rows, self._files, self._layer)
        )

    def _rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def _files(self, name, prefix="", suffix=""):
        return {
            row.path: row.content
            for row in self.rows(name)
            if row.path.startswith(prefix) and row.path.endswith(suffix)
        }

    def _layer(self, name):
        """Load a layer's features, adding `shape` (geometry), `kind` (class) and `speed` (highest speed limit)."""
        rows = self.rows(
            {"place": "places", "road": "road_segments", "building": "buildings"}.get(
                name, "division_areas"
            )
        )
        for row in rows:
            fields = vars(row)
            row.shape = Shape.from_wkb(row.geometry)
            row.kind = (
                (row.categories or {}).get("primary")
                if name == "place"
                else fields.get("class")
            )
            row.speed = max_non_null(
                ((rule or {}).get("max_speed") or {}).get("value")
                for rule in fields.get("speed_limits") or ()
            )
        return rows

    def areas(self, subtype, tag="id"):
        return Layer(
            (getattr(row, tag), row.shape)
            for row in self.layer("division")
            if row.subtype == subtype
        )

    def drawn(self, name, classes=None):
        """Return the features with non-empty geometry, optionally filtered to the given classes."""
        return [
            row
            for row in self.layer(name)
            if row.shape and row.shape.vertices and (not classes or row.kind in classes)
        ]

    @property
    def homes(self):
        return self.drawn("building", HOME_CLASSES)

    @property
    def emergency_places(self):
        return self.drawn("place", EMERGENCY_CATEGORIES)

    @functools.cached_property
    def observations(self):
        """All observations, with `at` set to (longitude, latitude), or None if the coordinates are invalid."""
        for row in self.rows("observations"):
            row.at = valid_position_or_none(
                row.anonymized_longitude, row.anonymized_latitude
            )
        return self.rows("observations")

    @property
    def located(self):
        return [row for row in self.observations if row.at]

    @functools.cached_property
    def records(self):
        """Parsed CSV records, ordered by file modification time and path."""
        columns = "status observation_id x y observed_at common_name scientific_name confidence".split()
        return [
            SimpleNamespace(
                path=file.path, values=values[1:7], **dict(zip(columns, values))
            )
            for file in sorted(
                self.rows("observation_files"),
                key=lambda file: (file.modified_at, file.path),
            )
            for values in readers.read_csv_records(file.content)
        ]

    @property
    def good_records(self):
        return [record for record in self.records if record.status == "ok"]

    @functools.cached_property
    def changes(self):
        """Feature changes in chronological order, with `shape` parsed from WKT, or None if the WKT is invalid."""
        for row in self.rows("feature_changes"):
            row.shape, row.kind = readers.parse_wkt(row.wkt), vars(row)["class"]
        return sorted(
            self.rows("feature_changes"),
            key=lambda row: (row.changed_at, row.change_id),
        )

    def edited(self, name, cutoff=None):
        """Return a layer's features by ID after replaying its upserts and deletes in order, up to `cutoff` (exclusive)."""
        features = {row.id: row for row in self.layer(name)}
        for change in self.changes:
            if change.layer == name and (cutoff is None or change.changed_at < cutoff):
                if change.op == "delete":
                    features.pop(change.feature_id, None)
                elif change.shape:
                    features[change.feature_id] = change
        return features

    @functools.cached_property
    def sheets(self):
        def to_raster_tile(row):
            pixels = np.array(row.pixels, float).reshape(1, row.height, row.width)
            is_nodata = (pixels == row.nodata) | (
                (pixels == 0) & row.path.startswith("landslide/")
            )
            return RasterTile(
                row.path,
                row.x0,
                row.y0,
                row.dx,
                row.dy,
                np.where(is_nodata, np.nan, pixels),
            )

        return [to_raster_tile(row) for row in self._rows("hazard_rasters")]

    @property
    def landslide_sheets(self):
        return [tile for tile in self.sheets if tile.path.startswith("landslide/")]

    @functools.cached_property
    def images(self):
        return {
            path: readers.read_tiff_image(path, content)
            for path, content in self.files("raster_files", "", ".tif").items()
        }

    @functools.cached_property
    def watersheds(self):
        files = self.files("boundary_files", "watersheds/", ".geojson")
        return [
            feature
            for content in files.values()
            for feature in readers.read_geojson_features(content)
        ]

    def boundaries(self, name):
        return list(
            readers.read_shapefile_records(
                self.files("boundary_files"), f"{name}/{name}"
            )
        )

    @functools.cached_property
    def country(self):
        return Layer(
            (row.id, row.shape)
            for row in self.layer("division")
            if (row.country, row.subtype) == ("NL", "country")
        )
