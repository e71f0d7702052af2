import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoloom.functions import cells, h3
from tests.support.cells import (
    geohash_of,
    get_h3_boundaries,
    get_h3_cells,
    hilbert_of,
    s2_of,
)
from tests.support.compare import assert_same_rows

rng = random.Random(5)
POSITIONS = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(300)]
POSITIONS += [
    (0.0, 0.0),
    (180.0, 90.0),
    (-180.0, -90.0),
    (11.25, 5.625),
    (math.nextafter(11.25, 0), -1e-300),
]
INVALID_POSITIONS = [(None, 0.0), (0.0, math.nan), (999.0, 0.0), (0.0, -90.1)]


@pytest.mark.parametrize(
    "function, definition, depths",
    [
        (cells.geohash, geohash_of, (1, 2, 12)),
        (cells.hilbert_key, hilbert_of, (1, 10, 14)),
        (cells.s2_cell, s2_of, (0, 2, 30)),
    ],
)
def test_cell_keys_match_reference_implementations(spark, function, definition, depths):
    positions_df = spark.createDataFrame(
        POSITIONS + INVALID_POSITIONS, "x double, y double"
    )
    expected = [
        [definition(*position, depth) for depth in depths] for position in POSITIONS
    ] + [[None] * 3] * len(INVALID_POSITIONS)
    assert_same_rows(
        positions_df.select(
            *(function("x", "y", depth).alias(str(depth)) for depth in depths)
        ),
        expected,
    )


def test_geohash_and_s2_match_known_values(spark):
    cities_df = spark.createDataFrame(
        [(-122.4194, 37.7749), (-74.006, 40.7128)], ["x", "y"]
    )
    actual_df = cities_df.select(
        cells.geohash("x", "y", 5), F.hex(cells.s2_cell("x", "y", 10))
    )
    assert_same_rows(
        actual_df, [("9q8yy", "8085810000000000"), ("dr5re", "89C25B0000000000")]
    )


@pytest.mark.parametrize(
    "latitude, longitude, resolution, cell",
    [
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (20, 123, 2, "824b9ffffffffff"),
        (-33.8688, 151.2093, 3, "83be0efffffffff"),
        (-23.5505, -46.6333, 3, "83a810fffffffff"),
        (-33.9249, 18.4241, 3, "83ad36fffffffff"),
        (-34.6037, -58.3816, 3, "83c2e3fffffffff"),
        (-90, 0, 0, "80f3fffffffffff"),
        (0, 0, 0, "8075fffffffffff"),
        (0, 0, 15, "8f754e64992d6d8"),
    ],
)
def test_h3_ids_match_known_values(latitude, longitude, resolution, cell):
    assert get_h3_cells([(longitude, latitude)], resolution) == [int(cell, 16)]


def test_h3_boundary_matches_known_vertices():
    (boundary,) = get_h3_boundaries([0x85283473FFFFFFF]).values()
    expected_vertices = [
        (-121.91508032705622, 37.271355866731895),
        (-121.86222328902491, 37.353926450852256),
        (-121.9235499963016, 37.42834118609435),
        (-122.0377349642703, 37.42012867767778),
        (-122.09042892904395, 37.33755608435298),
        (-122.02910130919, 37.26319797461824),
    ]
    assert np.allclose(
        sorted(boundary.vertices[:-1]), sorted(expected_vertices), rtol=0, atol=1e-11
    )


@pytest.mark.parametrize("resolution", range(4))
def test_h3_id_changes_exactly_at_cell_boundary(resolution):
    directions = np.random.default_rng(6).normal(size=(1_200_000, 3))
    boundaries = get_h3_boundaries(
        np.unique(h3.vectors_to_cells(directions, resolution)).tolist()
    )
    assert len(boundaries) == 2 + 120 * 7**resolution

    cell_ids = np.repeat(
        list(boundaries), [len(boundary.edges) for boundary in boundaries.values()]
    )
    x, y = np.concatenate(
        [boundary.vertices[:-1] for boundary in boundaries.values()]
    ).T
    vertices, _ = cells.to_unit_vectors((x + 180) % 360 - 180, y)
    cell_index = np.unique(cell_ids, return_inverse=True)[1]
    to_centroid = (
        np.stack(
            [
                np.bincount(cell_index, axis) / np.bincount(cell_index)
                for axis in vertices.T
            ],
            axis=1,
        )[cell_index]
        - vertices
    )
    assert (
        h3.vectors_to_cells(vertices + 1e-6 * to_centroid, resolution) == cell_ids
    ).all()
    assert (
        h3.vectors_to_cells(vertices - 1e-6 * to_centroid, resolution) != cell_ids
    ).all()


def test_h3_returns_null_for_invalid_coordinates(spark):
    cells_df = spark.createDataFrame(INVALID_POSITIONS, "x double, y double").select(
        h3.h3_cell("x", "y", 6).alias("h3")
    )
    assert_same_rows(
        cells_df.select("h3", h3.h3_outline("h3")),
        [(None, None)] * len(INVALID_POSITIONS),
    )
