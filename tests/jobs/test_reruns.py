"""Tests for rerunning jobs against an existing output, with unchanged or additional input."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geoloom.plans import JOBS, observations, regions
from tests.support import streams
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import failing_commit


def read_sample_table(sample, name):
    return pq.read_table(f"{sample.folder}/{name}.parquet")


def make_data_folder(sample, tmp_path, excluded_table):
    """Symlink the sample tables into a new data folder, except the one the test supplies itself."""
    (tmp_path / "data").mkdir()
    for table in Path(sample.folder).glob("*.parquet"):
        if table.stem != excluded_table:
            (tmp_path / "data" / table.name).symlink_to(table)
    return tmp_path / "data"


def as_single_file(folder, name, table, first, end):
    pq.write_table(table[:end], folder / f"{name}.parquet")


def as_parquet_folder(folder, name, table, first, end):
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    pq.write_table(table[first:end], folder / f"{name}.parquet/from-{first}.parquet")


def as_tree(folder, name, table, first, end):
    for i, file in enumerate(table[first:end].to_pylist()):
        path = folder / name / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.with_name(["", "_", "."][i % 3] + path.name).write_bytes(file["content"])


def stored_bytes(folder):
    return sum(
        file.stat().st_size
        for file in folder.rglob("*.parquet")
        if "ignored" not in file.parts
    )


@pytest.mark.parametrize(
    "job, name, deliver",
    [
        ("stream_csv_to_geoparquet", "observation_files", as_single_file),
        ("stream_csv_to_geoparquet", "observation_files", as_parquet_folder),
        ("stream_csv_to_geoparquet", "observation_files", as_tree),
        ("stream_region_daily_counts", "observations", as_single_file),
        ("stream_first_sightings", "observations", as_parquet_folder),
        ("stream_feeder_visits", "observations", as_parquet_folder),
        ("stream_species_ranges", "observations", as_single_file),
        ("stream_service_counts", "feature_changes", as_parquet_folder),
    ],
)
def test_stream_ingests_data_added_between_runs(
    spark, sample, tmp_path, job, name, deliver
):
    table = read_sample_table(sample, name)
    folder = make_data_folder(sample, tmp_path, name)
    for first, end in ((0, len(table) // 3), (len(table) // 3, len(table))):
        deliver(folder, name, table, first, end)
        actual = JOBS[job](spark, str(folder), output=f"{tmp_path}/out")
    assert_same_rows(actual, getattr(streams, job)(sample))


@pytest.mark.parametrize(
    "job",
    [
        "observation_geoparquet_etl",
        "geohash_partitioned_export",
        "s2_partitioned_export",
        "state_partitioned_export",
        "observations_per_country",
        "parcel_delivery_load",
        "raster_tile_table",
    ],
)
def test_rerun_does_not_duplicate_rows_for_external_readers(spark, run, tmp_path, job):
    counts, files = [], []
    for _ in range(2):
        run(JOBS[job], output=str(tmp_path))
        files.append(set(pq.ParquetDataset(tmp_path, partitioning=None).files))
        counts.append(sum(pq.read_metadata(file).num_rows for file in files[-1]))
        counts.append(spark.read.parquet(str(tmp_path)).count())
    assert counts == [counts[0]] * 4 and counts[0] > 0 and not files[0] & files[1]


def test_interrupted_overwrite_preserves_previous_output_and_unrelated_files(
    run, tmp_path
):
    (tmp_path / "_notes.txt").write_text("mine")
    run(JOBS["observation_geoparquet_etl"], output=str(tmp_path))
    files_before = pq.ParquetDataset(tmp_path).files
    with failing_commit(version=1), pytest.raises(InterruptedError):
        run(JOBS["observation_geoparquet_etl"], output=str(tmp_path))
    assert (
        pq.ParquetDataset(tmp_path).files == files_before
        and (tmp_path / "_notes.txt").exists()
    )


@pytest.mark.parametrize(
    "job, name",
    [
        ("observation_upsert", "observation_files"),
        ("feature_change_merge", "feature_changes"),
    ],
)
def test_incremental_upsert_has_low_write_amplification(
    spark, run, sample, tmp_path, job, name
):
    table = read_sample_table(sample, name)
    folder = make_data_folder(sample, tmp_path, name)
    output_sizes = []
    for end in (len(table) - 1, len(table)):
        as_single_file(folder, name, table, 0, end)
        actual = JOBS[job](spark, str(folder), output=f"{tmp_path}/out")
        output_sizes.append(stored_bytes(tmp_path / "out"))
    assert_same_rows(actual, run(JOBS[job]))
    assert output_sizes[1] - output_sizes[0] < output_sizes[0] / 10


def test_sample_is_unbiased_when_partitions_share_a_file_name(spark, sample, tmp_path):
    rows = pa.concat_tables([read_sample_table(sample, "observations")] * 100)[:250_000]
    folder = make_data_folder(sample, tmp_path, "observations")
    for part in range(500):
        (folder / f"observations.parquet/part={part}").mkdir(parents=True)
        pq.write_table(
            rows[500 * part : 500 * part + 500],
            folder / f"observations.parquet/part={part}/data.parquet",
        )
    expected = len(rows) / 1000
    assert (
        abs(observations.observation_sample(spark, str(folder)).count() - expected)
        <= 5 * math.sqrt(expected) + 5
    )
    country_total = sum(
        row[1]
        for row in collect_rows(regions.sampled_country_counts(spark, str(folder)))
    )
    assert expected / 2 < country_total <= expected + 5 * math.sqrt(expected) + 5
