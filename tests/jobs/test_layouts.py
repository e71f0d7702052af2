import functools
import itertools
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geoloom.plans import layouts
from geoloom.plans.inputs import STUDY_WINDOW
from geoloom.runtime.settings import FILE_BYTES
from tests.support.cells import geohash_of, hilbert_of, s2_of
from tests.support.compare import assert_same_rows, group_by_key, collect_rows
from tests.support.sample import make_cached_point_lookup
from tests.support.shapes import Layer, Shape


def count_in_window(positions):
    west, south, east, north = STUDY_WINDOW
    return sum(west < x < east and south < y < north for x, y in positions)


def expected_extents(keyed_positions):
    for key, positions in group_by_key(keyed_positions).items():
        valid_positions = list(filter(None, positions))
        yield key, len(positions), *Shape.line(valid_positions).bounds, count_in_window(
            valid_positions
        )


def list_data_files(folder):
    return [
        path
        for path in folder.rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(folder)}"
    ]


def read_stored_positions(file):
    return [
        Shape.from_wkb(value).vertices[0]
        for value in pq.ParquetFile(file).read()["location"].drop_null().to_pylist()
    ]


@pytest.mark.parametrize(
    "job, column, key_of",
    [
        (layouts.geohash_partitioned_export, "geohash", geohash_of),
        (layouts.s2_partitioned_export, "s2", s2_of),
    ],
)
def test_cell_partitioned_exports(run, sample, tmp_path, job, column, key_of):
    get_cell = functools.cache(lambda position: position and key_of(*position, 2))
    for _ in range(2):
        assert_same_rows(
            run(job, output=str(tmp_path)),
            expected_extents((get_cell(r.at), r.at) for r in sample.observations),
            rel=0,
        )
    for file in list_data_files(tmp_path):
        geo_metadata = json.loads(pq.read_schema(file).metadata[b"geo"])["columns"][
            "location"
        ]
        assert file.parent.name.startswith(f"{column}=")
        assert (
            tuple(geo_metadata.get("bbox", [None] * 4))
            == Shape.line(read_stored_positions(file)).bounds
        )


def test_state_partitioned_export(run, sample):
    get_state_codes = make_cached_point_lookup(
        Layer(
            (fields["iso_3166_2"], shape)
            for _, fields, shape in sample.boundaries("states")
        ).meeting
    )
    expected = expected_extents(
        (code, row.at) for row in sample.located for code in get_state_codes(row.at)
    )
    assert_same_rows(run(layouts.state_partitioned_export), expected)


def test_balanced_partitions(run, sample, tmp_path):
    actual = sorted(
        collect_rows(run(layouts.balanced_spatial_partitions, output=str(tmp_path)))
    )
    position_counts = Counter(row.at for row in sample.located)
    boxes = [Shape.box(*row[1:5]) for row in actual]
    assert [row[0] for row in actual] == list(range(16))
    assert sum(box.area for box in boxes) == pytest.approx(360 * 180)
    assert {a.relation(b) for a, b in itertools.combinations(boxes, 2)} <= {
        "touches",
        "disjoint",
    }
    max_ties = max(
        max(Counter(row.at[axis] for row in sample.located).values()) for axis in (0, 1)
    )
    for _, west, south, east, north, row_count in actual:
        east, north = east + (east == 180), north + (north == 90)
        assert row_count == sum(
            count
            for (x, y), count in position_counts.items()
            if west <= x < east and south <= y < north
        )
        assert row_count <= 1.25 * position_counts.total() / 16 + 2 * max_ties
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        f"partition_no={row[0]}" for row in actual if row[5]
    }


def test_quadtree_partitions(run, sample):
    positions = [row.at for row in sample.located]

    def iter_leaves(quadkey, points, west, south, east, north):
        if len(points) <= len(positions) / 64 or len(quadkey) == 16:
            yield quadkey, len(quadkey), len(points), west, south, east, north
            return
        xs = (west, (west + east) / 2, east)
        ys = (south, (south + north) / 2, north)
        for (i, j), child_points in group_by_key(
            ((x >= xs[1], y >= ys[1]), (x, y)) for x, y in points
        ).items():
            yield from iter_leaves(
                quadkey + str(i + 2 * j),
                child_points,
                xs[i],
                ys[j],
                xs[i + 1],
                ys[j + 1],
            )

    assert_same_rows(
        run(layouts.quadtree_partitions),
        iter_leaves("", positions, -180.0, -90.0, 180.0, 90.0),
        rel=0,
    )


def test_hilbert_clustered_rewrite(run, sample, tmp_path):
    get_hilbert_key = functools.cache(
        lambda position: position and hilbert_of(*position, 10)
    )
    actual = collect_rows(run(layouts.hilbert_clustered_rewrite, output=str(tmp_path)))
    assert_same_rows(
        [row[:2] for row in actual],
        Counter(get_hilbert_key(row.at) for row in sample.observations).items(),
    )
    keys_by_file = {
        file.name: pq.read_table(file)["hilbert_key"].drop_null().to_pylist()
        for file in list_data_files(tmp_path)
    }
    keys_in_file_order = [
        key for file_keys in sorted(keys_by_file.values()) for key in file_keys
    ]
    assert len(keys_by_file) > 1 and keys_in_file_order == sorted(keys_in_file_order)
    assert all(key is None or key in keys_by_file[file] for key, _, file in actual)


def test_file_count_scales_with_size_and_hot_cells_get_dedicated_files(
    run, sample, configure
):
    configure(
        {FILE_BYTES.key: os.path.getsize(f"{sample.folder}/observations.parquet") // 60}
    )
    row_counts_by_file = group_by_key(
        (file, row_count)
        for _, row_count, file in collect_rows(run(layouts.hilbert_clustered_rewrite))
    )
    assert len(row_counts_by_file) > 30
    assert all(
        len(row_counts) == 1
        for row_counts in row_counts_by_file.values()
        if max(row_counts) > len(sample.observations) / 50
    )


def test_file_extent_skipping(run, sample, tmp_path):
    actual = collect_rows(run(layouts.file_extent_skipping, output=str(tmp_path)))
    totals = len(sample.located), count_in_window(row.at for row in sample.located)
    shapes_by_file = {
        file.name: Shape.line(read_stored_positions(file))
        for file in list_data_files(tmp_path)
    }
    expected = [
        (
            name,
            len(shape.vertices),
            *shape.bounds,
            shape.bounds_meet(Shape.box(*STUDY_WINDOW)),
            count_in_window(shape.vertices),
            *totals,
        )
        for name, shape in shapes_by_file.items()
    ]
    assert_same_rows(actual, expected, rel=0)
    assert len(actual) >= 8 and sum(row[6] for row in actual) < len(actual) / 2


def test_layout_comparison(run, sample, tmp_path):
    stats_by_layout = {
        row.layout: row
        for row in run(layouts.layout_comparison, output=str(tmp_path)).collect()
    }
    assert set(stats_by_layout) == {"csv", "plain", "geohash", "s2", "clustered"}
    for layout, row in stats_by_layout.items():
        files = list((tmp_path / layout).rglob("*.csv")) or list_data_files(
            tmp_path / layout
        )
        assert (row.total_rows, row.matches) == (
            len(sample.located),
            count_in_window(r.at for r in sample.located),
        )
        assert (row.n_files, row.total_bytes) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )
        assert (
            row.files_needed <= row.n_files
            and row.largest_file_rows * row.n_files >= row.total_rows
        )
    assert stats_by_layout["csv"].files_needed == stats_by_layout["csv"].n_files
    assert (
        stats_by_layout["clustered"].files_needed < stats_by_layout["clustered"].n_files
    )


def test_layout_timing_report(run, sample):
    actual = run(layouts.layout_timing_report, runs=1).collect()
    assert [row.matches for row in actual] == [
        count_in_window(row.at for row in sample.located)
    ] * 5
    assert [row for row in actual if row.is_fastest] == [
        min(actual, key=lambda row: row.median_seconds)
    ]
