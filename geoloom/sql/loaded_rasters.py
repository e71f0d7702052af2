"""Pixel loading for the SQL raster functions. With many zones per tile, `zonal_stats` transfers far fewer pixels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoloom.functions.arrays import GeometryArray, counts_to_offsets
from geoloom.functions.pixels import Tile, bands_to_arrow
from geoloom.functions.raster import RASTER
from geoloom.runtime.tasks import batch_function
from geoloom.sources.files import open_uri
from geoloom.sources.geotiff import read_window
from geoloom.sources.tiff import TiffImage

_WINDOW_FIELDS = ["path", "row_off", "col_off", "width", "height", "num_bands"]


@batch_function(RASTER)
def load_pixels(rasters: pa.Array) -> pa.Array:
    """Return each raster with its pixels, reading them from its path if they are not already loaded."""
    tiles = [rasters[:0]]
    tile_indices = np.full(len(rasters), -1)
    for tile_idx, (rows, tile) in enumerate(_load_distinct_tiles(rasters)):
        tile_indices[rows] = tile_idx
        tiles.append(tile)
    return pa.concat_arrays(tiles).take(pa.array(tile_indices, mask=tile_indices < 0))


@batch_function("array<double>")
def zone_values(rasters: pa.Array, zones: pa.Array) -> pa.Array:
    """Return the valid first-band pixel values in each zone. Zones that share a tile are processed together."""
    row_indices = [np.empty(0, np.int64)]
    values = [np.empty(0)]
    for rows, raster in _load_distinct_tiles(rasters):
        tile = Tile.from_arrow(raster[0])
        geoms = GeometryArray.from_arrow(zones.take(rows))
        geom_idx, edges = geoms.edges()
        zone_idx, pixel_idx = tile.select(
            geom_idx, (geoms.kind[geom_idx] - 1) % 3, edges
        )
        row_indices.append(rows[zone_idx])
        values.append(tile.values.ravel()[pixel_idx])
    row_indices = np.concatenate(row_indices)
    values = np.concatenate(values)
    offsets = pa.array(
        counts_to_offsets(np.bincount(row_indices, minlength=len(rasters))), pa.int32()
    )
    is_null = pc.or_(rasters.is_null(), zones.is_null())
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(row_indices, kind="stable")], mask=is_null
    )


def _load_distinct_tiles(rasters: pa.StructArray):
    """Yield (row indices, loaded raster as a one-element array) for each tile, opening each file once per batch."""
    raster_table = pa.Table.from_struct_array(rasters).append_column(
        "row", pa.array(np.arange(len(rasters)))
    )
    for row in np.flatnonzero(raster_table["bands"].is_valid()):
        yield np.array([row]), rasters.slice(row, 1)
    unloaded_pdf = (
        raster_table.filter(
            pc.and_(rasters.is_valid(), raster_table["bands"].is_null())
        )
        .select([*_WINDOW_FIELDS, "row"])
        .to_pandas()
    )
    for path, windows in unloaded_pdf.groupby("path"):
        with open_uri(path) as handle:
            image = TiffImage(handle)
            for _, rows in windows.groupby(_WINDOW_FIELDS)["row"]:
                raster = rasters.slice(rows.iloc[0], 1)
                bands = bands_to_arrow([read_window(image, raster[0])])
                loaded_raster = pa.StructArray.from_arrays(
                    [*raster.flatten()[:-1], bands], raster.type.names
                )
                yield rows.to_numpy(), loaded_raster.cast(raster.type)
