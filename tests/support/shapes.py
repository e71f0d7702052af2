"""Reference geometry for expected results, built on plain lists, exact fractions and Spark's bundled JTS library."""

import functools
import math
import struct
from fractions import Fraction

import numpy as np
from pyspark.sql import SparkSession

from geoloom.functions.geometry import GEOMETRY

GEOMETRY_TYPE_NAMES = [
    None,
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
]


@functools.cache
def _jts():
    package = SparkSession.active()._jvm.org.locationtech.jts
    relate = package.operation.relateng.RelateNG.relate
    return (
        package.io.WKBReader(),
        package.io.WKTReader(),
        package.io.WKBWriter(),
        relate,
    )


class Shape:
    """A geometry stored as a WKB type code and a list of members, each a list of rings of (x, y) vertices."""

    def __init__(self, kind, members):
        self.kind = kind
        self.name = GEOMETRY_TYPE_NAMES[kind]
        self.members = [
            [[(float(x), float(y)) for x, y in ring] for ring in member]
            for member in members
        ]
        self.rings = [ring for member in self.members for ring in member]
        self.vertices = [vertex for ring in self.rings for vertex in ring]
        self.edges = [edge for ring in self.rings for edge in zip(ring, ring[1:])]
        axes = list(zip(*self.vertices))
        self.bounds = (*map(min, axes), *map(max, axes)) if axes else (None,) * 4

    @classmethod
    def point(cls, x, y):
        return cls(1, [[[(x, y)]]])

    @classmethod
    def line(cls, vertices):
        return cls(2, [[vertices]])

    @classmethod
    def box(cls, xmin, ymin, xmax, ymax):
        return cls(
            3,
            [[[(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]]],
        )

    @classmethod
    def from_wkt(cls, wkt):
        _, reader, writer, _ = _jts()
        return cls.from_wkb(bytes(writer.write(reader.read(wkt))))

    @classmethod
    def from_geojson(cls, geometry):
        if geometry is None:
            return None
        kind = GEOMETRY_TYPE_NAMES.index(geometry["type"])
        members = geometry["coordinates"] if kind > 3 else [geometry["coordinates"]]
        to_rings = {1: lambda point: [[point]], 2: lambda line: [line], 0: list}[
            kind % 3
        ]
        return cls(kind, [to_rings(member) for member in members if member])

    @classmethod
    def from_row(cls, row):
        """Build a shape from a collected geometry struct."""
        if row is None:
            return None
        if row["kind"] == 1:
            return (
                cls(1, [])
                if row["xmin"] is None
                else cls.point(row["xmin"], row["ymin"])
            )
        shape = cls(
            row["kind"],
            [
                [[(point["x"], point["y"]) for point in ring] for ring in rings]
                for rings in row["parts"]
            ],
        )
        assert shape.bounds == tuple(
            row[bound] for bound in ("xmin", "ymin", "xmax", "ymax")
        )
        return shape

    @classmethod
    def from_wkb(cls, data):
        if data is None:
            return None
        offset = 0

        def unpack(fmt):
            nonlocal offset
            offset += struct.calcsize(fmt)
            return struct.unpack_from(fmt, data, offset - struct.calcsize(fmt))

        def read_geometry():
            order = "<" if unpack("B")[0] else ">"
            (kind,) = unpack(order + "I")
            if kind > 3:
                return kind, [
                    (read_geometry()[1] or [[]])[0] for _ in range(*unpack(order + "I"))
                ]
            rings = [
                [
                    unpack(order + "dd")
                    for _ in range(1 if kind == 1 else unpack(order + "I")[0])
                ]
                for _ in range(unpack(order + "I")[0] if kind == 3 else 1)
            ]
            return kind, (
                [rings] if rings and rings[0] and not math.isnan(rings[0][0][0]) else []
            )

        return cls(*read_geometry())

    def wkb(self, order="<"):
        def prefix_count(items):
            return struct.pack(order + "I", len(items)) + b"".join(items)

        header = struct.pack(order + "BI", order == "<", self.kind)
        if self.kind > 3:
            return header + prefix_count(
                [Shape(self.kind - 3, [member]).wkb(order) for member in self.members]
            )
        rings = [
            [struct.pack(order + "dd", *vertex) for vertex in ring]
            for ring in self.rings
        ]
        if self.kind == 1:
            return header + (
                rings[0][0] if rings else struct.pack(order + "dd", math.nan, math.nan)
            )
        return header + prefix_count(
            rings[0] if self.kind == 2 and rings else list(map(prefix_count, rings))
        )

    @property
    def hex(self):
        return self.wkb().hex().upper()

    @property
    def value(self):
        """The shape as a tuple matching the geometry column schema."""
        return (*self.bounds, self.kind, [] if self.kind == 1 else self.members)

    @functools.cached_property
    def java(self):
        return _jts()[0].read(bytearray(self.wkb()))

    def bounds_meet(self, other):
        a = self.bounds
        b = other.bounds if other else (None,)
        return (
            a[0] is not None
            and b[0] is not None
            and a[0] <= b[2]
            and b[0] <= a[2]
            and a[1] <= b[3]
            and b[1] <= a[3]
        )

    def matrix(self, other):
        """Return the DE-9IM matrix as a nine-character string."""
        if not self.bounds_meet(other):
            return "FF2FF1212"
        # RelateNG in JTS 1.20 wrongly reports that a square overlaps a copy of itself with a hole touching the shell.
        has_hole = any(len(shape.rings) > len(shape.members) for shape in (self, other))
        if has_hole and self.kind % 3 == other.kind % 3:
            return self.java.relate(other.java).toString()
        return _jts()[3](self.java, other.java).toString()

    def intersects(self, other):
        matrix = self.matrix(other)
        return matrix[:2] + matrix[3:5] != "FFFF"

    def contains(self, other):
        return self.relation(other) in ("contains", "equals")

    def relation(self, other):
        matrix = self.matrix(other)
        covers = matrix[6:8] == "FF"
        covered_by = matrix[2] + matrix[5] == "FF"
        if matrix[0] == "F":
            return (
                "disjoint"
                if matrix[1] + matrix[3:5] == "FFF"
                else "borders" if covers else "touches"
            )
        if covers or covered_by:
            return (
                "equals"
                if covers and covered_by
                else "contains" if covers else "within"
            )
        return (
            "overlaps"
            if (self.kind - 1) % 3 == (other.kind - 1) % 3 == int(matrix[0])
            else "crosses"
        )

    @functools.cached_property
    def _moments(self):
        totals = [Fraction(0)] * 3
        for ring_index, ring in (
            indexed_ring
            for member in self.members
            for indexed_ring in enumerate(member)
        ):
            coords = [(Fraction(x), Fraction(y)) for x, y in ring]
            terms = [
                (a[0] * b[1] - b[0] * a[1], a[0] + b[0], a[1] + b[1])
                for a, b in zip(coords, coords[1:])
            ]
            moments = sum(t[0] for t in terms) / 2, *(
                sum(t[0] * t[axis] for t in terms) / 6 for axis in (1, 2)
            )
            sign = 1 if (moments[0] > 0) == (ring_index == 0) else -1
            totals = [total + sign * moment for total, moment in zip(totals, moments)]
        return totals

    @property
    def area(self):
        return float(self._moments[0]) if self.kind % 3 == 0 else 0.0

    @functools.cached_property
    def centroid(self):
        if not self.vertices:
            return None, None
        if self.kind % 3 == 0:
            return tuple(
                float(moment / self._moments[0]) for moment in self._moments[1:]
            )
        lengths = [math.dist(*edge) for edge in self.edges]
        if sum(lengths):
            return tuple(
                np.average(
                    np.mean(self.edges, axis=1), axis=0, weights=lengths
                ).tolist()
            )
        return tuple(np.mean(self.vertices, axis=0).tolist())

    def holds(self, xs, ys):
        """Return a mask of the grid points (columns `xs`, rows `ys`) strictly inside the shape, using ray casting."""
        xs = xs.astype(np.longdouble)
        ys = ys.astype(np.longdouble)
        inside, on_boundary = np.zeros((2, len(ys), len(xs)), bool)
        for (x1, y1), (x2, y2) in np.array(self.edges, np.longdouble).reshape(-1, 2, 2):
            row_mask = (ys >= min(y1, y2)) & (ys <= max(y1, y2))
            y = ys[row_mask, None]
            cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (xs - x1)
            on_boundary[row_mask] |= (
                (cross_product == 0) & (xs >= min(x1, x2)) & (xs <= max(x1, x2))
            )
            inside[row_mask] ^= ((y1 > y) != (y2 > y)) & (cross_product * (y2 - y1) > 0)
        return inside & ~on_boundary

    def __eq__(self, other):
        return isinstance(other, Shape) and (self.kind, self.members) == (
            other.kind,
            other.members,
        )

    def __hash__(self):
        return hash(self.bounds)

    def __repr__(self):
        return f"{self.name}{self.members}"


class Layer:
    """A collection of (key, shape) pairs, queried with a brute-force bounding box scan."""

    def __init__(self, keyed_shapes):
        self.items = [
            (key, shape) for key, shape in keyed_shapes if shape and shape.vertices
        ]
        self._bounds = np.array([shape.bounds for _, shape in self.items]).reshape(
            -1, 4
        )

    def near(self, shape):
        if not shape or not shape.vertices:
            return []
        axis_overlaps = (self._bounds[:, :2] <= shape.bounds[2:]) & (
            self._bounds[:, 2:] >= shape.bounds[:2]
        )
        return [
            self.items[index] for index in np.flatnonzero(axis_overlaps.all(axis=1))
        ]

    def meeting(self, shape):
        return [
            key for key, candidate in self.near(shape) if candidate.intersects(shape)
        ]

    def containing(self, shape):
        return [key for key, candidate in self.near(shape) if candidate.contains(shape)]


def compute_convex_hull(positions):
    """Compute the convex hull using Andrew's monotone chain algorithm with exact fractions."""
    points = sorted({(Fraction(x), Fraction(y)) for x, y in positions})

    def build_half_hull(sorted_points):
        chain = []
        for x, y in sorted_points:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y))
        return chain[:-1]

    vertices = build_half_hull(points) + build_half_hull(points[::-1]) or points
    return (
        Shape(min(len(vertices), 3), [[vertices + vertices[:1] * (len(vertices) > 2)]])
        if vertices
        else None
    )


def great_circle_metres(a, b):
    """Return the great-circle distance in metres between two (x, y) positions or arrays of positions."""
    (x1, y1), (x2, y2) = (np.radians(np.asarray(coords, float)).T for coords in (a, b))
    haversine = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def shapes_to_df(spark, shapes, id_column="id", geometry="geometry"):
    """Create a DataFrame of shapes with sequential IDs starting at 0."""
    rows = [(index, shape and shape.value) for index, shape in enumerate(shapes)]
    return spark.createDataFrame(rows, f"{id_column} int, {geometry} {GEOMETRY}")


def random_shapes(rng, count, side=6, kinds=range(1, 7), spread=0):
    """Generate valid shapes on a small integer grid, so that shared vertices and edges are common."""

    def make_points(num_points):
        return [
            (x0 + rng.randint(0, side), y0 + rng.randint(0, side))
            for _ in range(num_points)
        ]

    def make_ring():
        vertices = make_points(rng.randint(3, 6))
        if rng.random() < 0.4:
            return Shape.box(*vertices[0], *vertices[1]).rings[0]
        centroid = np.mean(vertices, axis=0)
        vertices.sort(
            key=lambda vertex: math.atan2(*(vertex - centroid)),
            reverse=rng.random() < 0.5,
        )
        return vertices + vertices[:1]

    def make_member(kind, with_hole):
        if kind % 3:
            return [make_points(1 if kind % 3 == 1 else rng.randint(2, 4))]
        return (
            [Shape.box(x0, y0, x0 + side, y0 + side).rings[0], make_ring()]
            if with_hole
            else [make_ring()]
        )

    shapes = []
    for _ in range(count):
        kind, x0, y0 = rng.choice(kinds), rng.randint(0, spread), rng.randint(0, spread)
        with_hole = kind == 3 and rng.random() < 0.3
        while not (
            shape := Shape(
                kind, [make_member(kind, with_hole) for _ in range(1 + (kind > 3))]
            )
        ).java.isValid():
            pass
        shapes.append(shape)
    return shapes
