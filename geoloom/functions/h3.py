"""Standard H3 cell ids and boundaries, computed from the geometry of the grid.

Each icosahedron face has a hexagonal lattice in its gnomonic projection. A position on a face is a complex number:
lattice points at resolution 0 are integer combinations of the six unit offsets, and the face is the triangle whose
vertices are two units from the origin. Each finer resolution multiplies by a number of squared modulus 7, so the
digits of a cell id are the remainders of dividing by those numbers. Converting to an adjacent face's coordinates is
a translation and a rotation.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from geoloom.functions.arrays import GeometryArray, expand_counts, to_numpy
from geoloom.functions.cells import to_unit_vectors
from geoloom.functions.geometry import GEOMETRY, POLYGON
from geoloom.runtime.tasks import batch_function

MAX_RESOLUTION = 15

# H3's icosahedron: latitude and longitude of each face's centre and the azimuth of its first axis, in radians.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Home face of each of the 122 base cells, which H3 numbers from north to south. Digits are relative to that face's axes.
_BASE_CELL_FACES = """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3 0 4 5 0 7 11 7 10 12 6
    7 4 3 3 4 6 11 8 5 14 5 12 10 4 12 7 11 10 13 10 11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15
    16 14 13 5 8 14 9 14 17 12 16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
"""

# Directions are multiples of 60 degrees counter-clockwise from a face's first axis; 6 is the centre (zero offset).
_CENTER_DIRECTION = 6
_DIRECTION_OFFSETS = np.append(np.exp(1j * np.pi / 3 * np.arange(6)), 0)
_DIRECTION_TO_DIGIT = np.array([4, 6, 2, 3, 1, 5, 0])
_DIGIT_TO_DIRECTION = np.append(np.argsort(_DIRECTION_TO_DIGIT), _CENTER_DIRECTION)
# The five directions in which a pentagon has children, counter-clockwise from its home face.
_PENTAGON_DIRECTIONS = np.array([3, 5, 0, 1, 2])

_CORNERS = 2 * _DIRECTION_OFFSETS[0:6:2]
_SIDE_MIDDLES = _DIRECTION_OFFSETS[1:6:2]
_BASE_SPACING = (3 - np.sqrt(5)) / 2
_REFINEMENTS = np.array(
    [
        1,
        *(
            3 + _DIRECTION_OFFSETS[4 if level % 2 else 2]
            for level in range(1, MAX_RESOLUTION + 1)
        ),
    ]
)
_SCALES = np.cumprod(_REFINEMENTS)
_TOLERANCE = 1e-12

# Cells covering a bounding box are found by sampling. Both lengths are in units of the distance between cell centres:
# even the smallest cell is wide enough to contain a sample, and even the largest has its centre within the margin.
_SAMPLE_STEP = 0.42
_SAMPLE_MARGIN = 0.6


@batch_function("bigint")
def h3_cell(
    longitudes: pa.Array, latitudes: pa.Array, resolutions: pa.Array
) -> pa.Array:
    """Return each point's H3 cell id, or null for invalid coordinates or a resolution outside 0 to 15."""
    vectors, is_valid = to_unit_vectors(
        to_numpy(longitudes, np.nan), to_numpy(latitudes, np.nan)
    )
    resolution = to_numpy(resolutions, -1)
    is_valid &= (resolution >= 0) & (resolution <= MAX_RESOLUTION)
    cells = np.zeros(len(is_valid), np.int64)
    for level in np.unique(resolution[is_valid]):
        cells[resolution == level] = vectors_to_cells(
            vectors[resolution == level], int(level)
        )
    return pa.array(cells, mask=~is_valid)


@batch_function(GEOMETRY)
def h3_outline(cells: pa.Array) -> pa.Array:
    """Return each cell's standard boundary polygon. Cells crossing the antimeridian extend past 180 degrees."""
    is_not_null = cells.is_valid().to_numpy(zero_copy_only=False)
    vertex_counts = np.zeros(len(cells), np.int64)
    vertex_counts[is_not_null], x, y = _get_cell_boundaries(
        cells.drop_null().to_numpy()
    )
    return GeometryArray.of_rings(POLYGON * is_not_null, vertex_counts, x, y).to_arrow()


def spacing_degrees(resolution: int) -> float:
    """Return the maximum angular distance between neighbouring cell centres. The minimum is 0.63 times this."""
    return float(np.degrees(_BASE_SPACING / abs(_SCALES[resolution])))


def get_covering_cells(
    xmin: np.ndarray,
    ymin: np.ndarray,
    xmax: np.ndarray,
    ymax: np.ndarray,
    resolution: int,
) -> np.ndarray:
    """Return the distinct ids of all cells intersecting any of the bounding boxes, plus some nearby cells."""
    return np.unique(sample_bbox_cells(xmin, ymin, xmax, ymax, resolution)[1])


def sample_bbox_cells(
    xmin, ymin, xmax, ymax, resolution: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (bbox index, cell id) pairs for cells intersecting or near each bounding box, with duplicates."""
    spacing = spacing_degrees(resolution)
    step = _SAMPLE_STEP * spacing
    margin = _SAMPLE_MARGIN * spacing

    def sample_intervals(
        low: np.ndarray, high: np.ndarray, arc: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_steps = np.ceil(arc / step).astype(np.int64)
        interval_idx, sample_idx = expand_counts(num_steps + 1)
        return (
            interval_idx,
            low[interval_idx]
            + (high - low)[interval_idx] * sample_idx / num_steps[interval_idx],
        )

    south = np.maximum(ymin - margin, -90)
    north = np.minimum(ymax + margin, 90)
    bbox_idx, y = sample_intervals(south, north, np.maximum(north - south, step))
    lon_margin = np.minimum(
        margin / np.cos(np.radians(np.minimum(np.abs(y) + spacing, 90))), 180
    )
    west = xmin[bbox_idx] - lon_margin
    east = xmax[bbox_idx] + lon_margin
    row_idx, x = sample_intervals(
        west, east, np.maximum((east - west) * np.cos(np.radians(y)), step)
    )
    vectors, is_valid = to_unit_vectors((x + 180) % 360 - 180, y[row_idx])
    return bbox_idx[row_idx][is_valid], vectors_to_cells(vectors[is_valid], resolution)


class _Icosahedron:
    """Face projections and lookup tables derived from face adjacency."""

    def __init__(self):
        latitude, longitude, azimuth = np.array(_FACES).T
        self.centres, _ = to_unit_vectors(np.degrees(longitude), np.degrees(latitude))
        east = np.stack([-np.sin(longitude), np.cos(longitude), np.zeros(20)], axis=-1)
        first_axis = (
            np.cos(azimuth)[:, None] * np.cross(self.centres, east)
            + np.sin(azimuth)[:, None] * east
        )
        self.axes = first_axis + 1j * np.cross(self.centres, first_axis)
        faces = np.arange(20)[:, None]

        midpoints = self.to_sphere(faces, _SIDE_MIDDLES).reshape(60, 3)
        shared_side = np.argmax(midpoints @ midpoints.T - np.eye(60), axis=1).reshape(
            20, 3
        )
        self.next_face = shared_side // 3
        self.next_side = shared_side % 3
        self.turn = (2 * (self.next_side - np.arange(3)) + 3) % 6

        lattice_points = np.concatenate([_DIRECTION_OFFSETS, _CORNERS])
        face_vectors = self.to_sphere(faces, lattice_points)
        flat_vectors = face_vectors.reshape(-1, 3)
        base_centres = flat_vectors[
            np.unique(np.argmax(flat_vectors @ flat_vectors.T > 0.999, axis=1))
        ]
        base_centres = base_centres[np.argsort(-base_centres[:, 2])]
        self.home_face = np.array(_BASE_CELL_FACES.split(), np.int64)
        self.home_spot = lattice_points[
            np.argmax(
                np.einsum("bsk,bk->bs", face_vectors[self.home_face], base_centres),
                axis=1,
            )
        ]
        self.is_pentagon = np.abs(self.home_spot) > 1.5

        # Lookup tables for the base cell at lattice point (a, b) of a face and the rotation to that cell's home face.
        a, b = np.indices((5, 5)).reshape(2, -1) - 2
        grid_vectors = self.to_sphere(
            *self.settle(*np.broadcast_arrays(faces, a + b * _DIRECTION_OFFSETS[1]))
        )
        self.base_at = np.argmax(grid_vectors @ base_centres.T, axis=-1).reshape(
            20, 5, 5
        )
        self.turn_between = np.zeros((20, 20), np.int64)
        self.turn_between[faces, self.next_face] = self.turn

        # The five faces counter-clockwise around each pentagon, and the pentagon's corner index on each face.
        ring = [(self.home_face, np.zeros(len(base_centres), np.int64))]
        while len(ring) < 5:
            face, corner = ring[-1]
            ring.append(
                (self.next_face[face, corner - 1], self.next_side[face, corner - 1])
            )
        self.ring_face, self.ring_corner = np.transpose(ring, (1, 2, 0))

    def to_face(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dot_products = np.einsum("nk,kf->nf", vectors, self.centres.T.copy())
        face = dot_products.argmax(axis=1)
        return face, np.einsum("nk,nk->n", vectors, self.axes[face]) / (
            dot_products.max(axis=1) * _BASE_SPACING
        )

    def to_sphere(self, face: np.ndarray, point: np.ndarray) -> np.ndarray:
        vectors = (
            self.centres[face]
            + _BASE_SPACING * (np.conj(point)[..., None] * self.axes[face]).real
        )
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

    def cross_side(
        self, face: np.ndarray, side: np.ndarray, point: np.ndarray
    ) -> np.ndarray:
        """Convert a point to the adjacent face's coordinates, with both faces unfolded into one plane."""
        return (point - _SIDE_MIDDLES[side]) * _DIRECTION_OFFSETS[
            self.turn[face, side]
        ] + _SIDE_MIDDLES[self.next_side[face, side]]

    def settle(
        self, face: np.ndarray, point: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reassign points that lie outside their face to the adjacent face."""
        face, point = face.copy(), point.copy()
        projections = (point[..., None] * np.conj(_SIDE_MIDDLES)).real
        is_outside = (projections > 1 + _TOLERANCE).any(axis=-1)
        source_face = face[is_outside]
        side = projections[is_outside].argmax(axis=-1)
        face[is_outside], point[is_outside] = self.next_face[
            source_face, side
        ], self.cross_side(source_face, side, point[is_outside])
        return face, point


_get_icosahedron = functools.cache(_Icosahedron)


def vectors_to_cells(vectors: np.ndarray, resolution: int) -> np.ndarray:
    """Return the id of the cell containing each unit vector."""
    icosahedron = _get_icosahedron()
    face, point = icosahedron.to_face(vectors)
    a, b = _nearest_lattice_point(point * _SCALES[resolution])
    directions = np.full((len(face), resolution), _CENTER_DIRECTION)
    for level in range(resolution, 0, -1):
        child = a + b * _DIRECTION_OFFSETS[1]
        a, b = _nearest_lattice_point(child / _REFINEMENTS[level])
        offset = child - (a + b * _DIRECTION_OFFSETS[1]) * _REFINEMENTS[level]
        directions[:, level - 1] = np.where(
            np.abs(offset) < 0.5,
            _CENTER_DIRECTION,
            np.rint(np.angle(offset) * 3 / np.pi) % 6,
        )

    base_cell = icosahedron.base_at[face, a + 2, b + 2]
    rotation = icosahedron.turn_between[face, icosahedron.home_face[base_cell]]
    rows = np.flatnonzero(icosahedron.is_pentagon[base_cell])
    leading_dir = _leading_direction(directions[rows])
    ring_idx = np.argmax(
        icosahedron.ring_face[base_cell[rows]] == face[rows, None], axis=1
    )
    face_offset = (
        leading_dir - 2 * icosahedron.ring_corner[base_cell[rows], ring_idx]
    ) % 6 - 3
    rotation[rows] = _PENTAGON_DIRECTIONS[(ring_idx + face_offset) % 5] - leading_dir

    digits = _DIRECTION_TO_DIGIT[
        np.where(
            directions == _CENTER_DIRECTION,
            _CENTER_DIRECTION,
            (directions + rotation[:, None]) % 6,
        )
    ]
    packed_digits = (digits << _digit_shifts(resolution)).sum(axis=1)
    unused_digits = 8 ** (MAX_RESOLUTION - resolution) - 1
    return (
        (1 << 59)
        | (resolution << 52)
        | (base_cell << 45)
        | packed_digits
        | unused_digits
    )


def _get_cell_boundaries(
    cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vertex counts, longitudes and latitudes of the cells' closed boundary rings."""
    icosahedron = _get_icosahedron()
    face, point, is_vertex = _get_cell_vertices(cells)

    # An edge bends where it crosses between faces, which requires an extra (distortion) vertex.
    next_face = np.roll(face, -1, axis=1)
    next_point = np.roll(point, -1, axis=1)
    has_crossing = face != next_face
    crossing = point.copy()
    start_face = face[has_crossing]
    end_face = next_face[has_crossing]
    start = point[has_crossing]
    side = np.argmax(icosahedron.next_face[start_face] == end_face[:, None], axis=1)
    end = icosahedron.cross_side(
        end_face, icosahedron.next_side[start_face, side], next_point[has_crossing]
    )
    start_dist, end_dist = (
        (endpoint * np.conj(_SIDE_MIDDLES[side])).real - 1 for endpoint in (start, end)
    )
    crossing[has_crossing] = start - (end - start) * start_dist / np.maximum(
        end_dist - start_dist, _TOLERANCE
    )
    has_crossing[face != next_face] = (start_dist < -_TOLERANCE) & (
        end_dist > _TOLERANCE
    )

    def interleave_ring(
        at_vertices: np.ndarray, at_crossings: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(
            [
                np.stack([at_vertices, at_crossings], axis=2).reshape(-1, 12),
                at_vertices[:, :1],
            ],
            axis=1,
        )

    mask = interleave_ring(is_vertex, has_crossing)
    counts = mask.sum(axis=1)
    x, y, z = icosahedron.to_sphere(
        interleave_ring(face, face)[mask], interleave_ring(point, crossing)[mask]
    ).T
    longitude = np.degrees(np.arctan2(y, x))
    first_lon = np.repeat(longitude[np.cumsum(counts) - counts], counts)
    return (
        counts,
        longitude - 360 * np.rint((longitude - first_lon) / 360),
        np.degrees(np.arctan2(z, np.hypot(x, y))),
    )


def _get_cell_vertices(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the face, position and validity mask of each cell's six vertices. A pentagon's sixth duplicates its fifth."""
    icosahedron = _get_icosahedron()
    resolution = (cells >> 52) & 15
    base_cell = (cells >> 45) & 127
    finest_resolution = resolution.max(initial=0)
    directions = _DIGIT_TO_DIRECTION[
        (cells[:, None] >> _digit_shifts(finest_resolution)) & 7
    ]
    offset = (_DIRECTION_OFFSETS[directions] / _SCALES[1 : finest_resolution + 1]).sum(
        axis=1
    )
    face = icosahedron.home_face[base_cell]
    centre = icosahedron.home_spot[base_cell] + offset

    leading_dir = _leading_direction(directions)
    rows = np.flatnonzero(
        icosahedron.is_pentagon[base_cell] & (leading_dir != _CENTER_DIRECTION)
    )
    ring_idx = np.argmax(_PENTAGON_DIRECTIONS == leading_dir[rows, None], axis=1)
    corner = _CORNERS[icosahedron.ring_corner[base_cell[rows], ring_idx]]
    face[rows], centre[rows] = (
        icosahedron.ring_face[base_cell[rows], ring_idx],
        corner - corner / 2 * offset[rows] / _DIRECTION_OFFSETS[leading_dir[rows]],
    )
    face, centre = icosahedron.settle(face, centre)

    vertex_offset = (np.exp(-1j * np.pi / 6) / np.sqrt(3) / _SCALES[resolution])[
        :, None
    ]
    face = np.repeat(face[:, None], 6, axis=1)
    point = centre[:, None] + vertex_offset * _DIRECTION_OFFSETS[:6]
    is_vertex = np.ones(face.shape, bool)
    rows = np.flatnonzero(
        icosahedron.is_pentagon[base_cell] & (leading_dir == _CENTER_DIRECTION)
    )
    ring_order = [0, 1, 2, 3, 4, 4]
    corners = _CORNERS[icosahedron.ring_corner[base_cell[rows]][:, ring_order]]
    face[rows], point[rows] = (
        icosahedron.ring_face[base_cell[rows]][:, ring_order],
        corners - corners / 2 * vertex_offset[rows],
    )
    is_vertex[rows, 5] = False
    return *icosahedron.settle(face, point), is_vertex


def _nearest_lattice_point(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the axial coordinates, along directions 0 and 1, of the hexagon containing each point."""
    scaled_y = np.sqrt(3) * point.imag
    east, north_east, north_west = (
        np.floor(coord)
        for coord in (2 * point.real, scaled_y + point.real, scaled_y - point.real)
    )
    return (east - north_west + 1).astype(np.int64) // 3, (
        north_east + north_west + 2
    ).astype(np.int64) // 3


def _leading_direction(directions: np.ndarray) -> np.ndarray:
    """Return each row's coarsest non-centre direction, or the centre direction if there is none."""
    leading_dir = np.full(len(directions), _CENTER_DIRECTION)
    for column in directions.T:
        leading_dir = np.where(leading_dir == _CENTER_DIRECTION, column, leading_dir)
    return leading_dir


def _digit_shifts(resolution: int) -> np.ndarray:
    return 3 * (MAX_RESOLUTION - np.arange(1, resolution + 1))
