"""Task-side subdivision of polygon batches into the pieces that an `AreaIndex` joins on.

A *piece* represents one polygon within a *window* of 8 by 8 grid cells:

* `border` is a bitmask of the cells that the boundary may touch, and `inside` marks which of the other cells are in the
  interior. Bits are ordered west to east, then south to north.
* `edges` holds the edges that intersect the window, plus vertical proxy edges to its east that replace the rest of the
  boundary, so that ray casting from within the window gives the same result as for the full polygon.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geoloom.functions.arrays import (
    counts_to_offsets,
    expand_ranges,
    interpolate_edge_x,
)

WINDOW_SIZE = 8


def cut_pieces(
    polygon_idx: np.ndarray, edges: np.ndarray, cell_size: float, stride: int
) -> tuple[np.ndarray, dict]:
    """Return each piece's polygon index and columns. Windows start every `stride` cells; `cell_size` is a power of two."""
    x1, y1, x2, y2 = endpoints = edges / cell_size

    # Rasterise the edges: find the range of columns that each edge covers in each grid row.
    edge_idx, row = expand_ranges(
        _floor_to_int(np.minimum(y1, y2)), _floor_to_int(np.maximum(y1, y2)) + 1
    )
    south_x = interpolate_edge_x(*endpoints[:, edge_idx], row)
    x_range = np.where(
        (y1 == y2)[edge_idx],
        [x1[edge_idx], x2[edge_idx]],
        [south_x, interpolate_edge_x(*endpoints[:, edge_idx], row + 1)],
    )
    eps = 1e-13 * (np.abs(x1) + np.abs(x2))[edge_idx]
    border_spans = np.stack(
        [
            polygon_idx[edge_idx],
            row,
            _floor_to_int(x_range.min(axis=0) - eps),
            _floor_to_int(x_range.max(axis=0) + eps),
        ]
    )

    # Even-odd scanline fill: along a row's south side, the interior runs from each odd boundary crossing to the next.
    crossings = np.stack([polygon_idx[edge_idx], row, _floor_to_int(south_x)])[
        :, (y1[edge_idx] > row) != (y2[edge_idx] > row)
    ]
    crossings = crossings[:, np.lexsort(crossings[::-1])]
    inside_spans = np.concatenate([crossings[:, 0::2], crossings[2:, 1::2] - 1])

    spans = np.concatenate(
        [border_spans, inside_spans[:, inside_spans[2] <= inside_spans[3]]], axis=1
    )
    span_idx, windows, masks = _spans_to_window_masks(spans, stride)
    order = np.lexsort(windows[::-1])
    span_idx, windows, masks = span_idx[order], windows[:, order], masks[order]
    is_first = np.diff(windows, prepend=windows[:, :1] - 1).any(axis=0)
    is_border = span_idx < len(edge_idx)
    border, inside = (
        np.bitwise_or.reduceat(masks * selected, np.flatnonzero(is_first))
        for selected in (is_border, ~is_border)
    )
    piece_polygons, window_row, window_column = windows[:, is_first]

    piece_idx, piece_edge_idx = np.divmod(
        np.unique(
            (np.cumsum(is_first) - 1)[is_border] * len(x1)
            + edge_idx[span_idx[is_border]]
        ),
        len(x1),
    )
    south = window_row * stride
    east = window_column * stride + WINDOW_SIZE
    proxy_piece_idx, start_y = _build_proxy_edges(
        piece_idx,
        endpoints[:, piece_edge_idx],
        south,
        east,
        inside >> (WINDOW_SIZE - 1),
    )
    proxy_edges = np.stack(
        [
            east[proxy_piece_idx] + 1,
            start_y,
            east[proxy_piece_idx] + 1,
            south[proxy_piece_idx] + WINDOW_SIZE + 1,
        ]
    )
    piece_idx = np.concatenate([piece_idx, proxy_piece_idx])
    all_edges = np.concatenate(
        [edges[:, piece_edge_idx], proxy_edges * cell_size], axis=1
    )
    edge_structs = pa.StructArray.from_arrays(
        list(all_edges[:, np.argsort(piece_idx, kind="stable")]),
        ["x1", "y1", "x2", "y2"],
    )
    edge_lists = pa.ListArray.from_arrays(
        pa.array(
            counts_to_offsets(np.bincount(piece_idx, minlength=len(piece_polygons))),
            pa.int32(),
        ),
        edge_structs,
    )
    return piece_polygons, {
        "_column": window_column,
        "_row": window_row,
        "_border": border,
        "_inside": inside,
        "_edges": edge_lists,
    }


def _spans_to_window_masks(
    spans: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map spans `(polygon, row, first column, last column)` to the windows they overlap and their bitmask in each."""
    polygon_idx, row, first_col, last_col = spans
    span_idx, window_row = expand_ranges(
        (row - WINDOW_SIZE) // stride + 1, row // stride + 1
    )
    strip_idx, window_column = expand_ranges(
        (first_col[span_idx] - WINDOW_SIZE) // stride + 1,
        last_col[span_idx] // stride + 1,
    )
    span_idx, window_row = span_idx[strip_idx], window_row[strip_idx]
    low, high = (
        np.clip(col[span_idx] - window_column * stride, 0, WINDOW_SIZE - 1)
        for col in (first_col, last_col)
    )
    masks = ((2 << high) - (1 << low)) << (
        WINDOW_SIZE * (row[span_idx] - window_row * stride)
    )
    return span_idx, np.stack([polygon_idx[span_idx], window_row, window_column]), masks


def _build_proxy_edges(
    piece_idx, endpoints, south, east, east_crossings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and starting y of each vertical proxy edge that replaces the boundary east of a window.

    A proxy edge starts at the window's south side if an odd number of edges outside the piece cross that line to the
    east. Another starts wherever one of the piece's edges ends to the east, because the crossing parity flips there.
    """
    x1, y1, x2, y2 = endpoints
    south_y = south[piece_idx]
    east_x = east[piece_idx]
    crosses_east = ((y1 > south_y) != (y2 > south_y)) & (
        interpolate_edge_x(*endpoints, south_y) >= east_x
    )
    odd_parity_idx = np.flatnonzero(
        (east_crossings + np.bincount(piece_idx[crosses_east], minlength=len(south)))
        & 1
    )
    ends_east = [
        (x >= east_x) & (y > south_y) & (y < south_y + WINDOW_SIZE)
        for x, y in ((x1, y1), (x2, y2))
    ]
    start_y = np.concatenate(
        [south[odd_parity_idx], y1[ends_east[0]], y2[ends_east[1]]]
    )
    return (
        np.concatenate(
            [odd_parity_idx, piece_idx[ends_east[0]], piece_idx[ends_east[1]]]
        ),
        start_y,
    )


def _floor_to_int(values: np.ndarray) -> np.ndarray:
    return np.floor(values).astype(np.int64)
