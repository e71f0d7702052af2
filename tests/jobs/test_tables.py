from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from geoloom.plans import edits, inputs, observation_tables
from geoloom.streaming.sinks import UpsertTable
from tests.support.compare import assert_same_rows, max_non_null, group_by_key, least
from tests.support.faults import failing_commit


def test_incremental_append_loads_each_file_exactly_once_after_failure(
    run, sample, tmp_path
):
    sources = group_by_key(
        [
            *(("archive", row) for row in sample.observations),
            *((r.path, r) for r in sample.good_records),
        ]
    )

    def build_expected_row(source):
        ids, times = zip(
            *((row.observation_id, row.observed_at) for row in sources[source])
        )
        return source, len(ids), min(ids), max(ids), least(times), max_non_null(times)

    with failing_commit(version=1), pytest.raises(InterruptedError):
        run(observation_tables.observation_incremental_append, output=str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            run(
                observation_tables.observation_incremental_append, output=str(tmp_path)
            ),
            map(build_expected_row, sources),
        )


def test_upsert_is_idempotent_and_table_is_readable_after_failed_commit(
    spark, run, sample, tmp_path
):
    latest_by_id = {
        row.observation_id: (
            *(row.at or (None, None)),
            row.observed_at,
            row.common_name,
            row.scientific_name,
            "archive",
        )
        for row in sample.observations
    }
    latest_by_id |= {
        record.observation_id: (*record.values[1:], record.path)
        for record in sample.good_records
    }
    for _ in range(2):
        actual = run(observation_tables.observation_upsert, output=str(tmp_path))
        assert_same_rows(
            actual, [(key, *values) for key, values in latest_by_id.items()], rel=0
        )
    with failing_commit(version=3), pytest.raises(InterruptedError):
        run(observation_tables.observation_upsert, output=str(tmp_path))
    assert UpsertTable(spark, str(tmp_path), ["observation_id"]).read().count() == len(
        latest_by_id
    )


def test_table_load_overwrites_previous_run(run, sample, tmp_path):
    for _ in range(2):
        actual = run(
            observation_tables.observation_table_load, output=str(tmp_path)
        ).collect()
        assert sum(row.num for row in actual) == len(sample.observations) + 1


def test_schema_evolution(run, sample):
    def summarize(name, values):
        non_null = [value for value in values if value is not None]
        return name, len(values), len(non_null), fmean(non_null) if non_null else None

    confidences = group_by_key(
        (record.common_name, record.confidence) for record in sample.good_records
    )
    assert_same_rows(
        run(observation_tables.observation_schema_evolution),
        [summarize(*pair) for pair in confidences.items()],
    )


def test_feature_change_merge_is_idempotent(spark, run, sample, tmp_path):
    expected = [
        (
            layer,
            key,
            row.kind,
            vars(row).get("change_id"),
            *(
                (len(row.shape.vertices), *row.shape.bounds)
                if row.shape
                else [None] * 5
            ),
        )
        for layer in inputs.FEATURE_LAYERS
        for key, row in sample.edited(layer).items()
    ]
    for _ in range(2):
        assert_same_rows(
            run(edits.feature_change_merge, output=str(tmp_path)), expected, rel=0
        )
    ignored_df = spark.read.parquet(f"{tmp_path}/ignored").select("change_id")
    assert_same_rows(
        ignored_df,
        [
            [change.change_id]
            for change in sample.changes
            if change.op == "upsert" and not change.shape
        ],
    )


def test_place_time_travel(run, sample):
    cutoffs = (
        datetime(2025, 3, 3, tzinfo=UTC) + timedelta(days=14 * version)
        for version in range(1, 5)
    )
    versions = [
        {row.id: row for row in sample.layer("place")},
        *(sample.edited("place", cutoff) for cutoff in cutoffs),
    ]
    is_new_flags = group_by_key(
        ((version, row.kind), version > 0 and key not in versions[version - 1])
        for version, places in enumerate(versions)
        for key, row in places.items()
    )
    assert_same_rows(
        run(edits.place_time_travel),
        [(*key, len(is_new), sum(is_new)) for key, is_new in is_new_flags.items()],
    )


def test_road_speed_limit_merge(run, sample):
    latest_by_id = {road.id: (road.speed, None) for road in sample.layer("road")}
    for change in sorted(
        sample.rows("speed_limit_changes"),
        key=lambda row: (row.changed_at, row.change_id),
    ):
        limits = (
            ((rule or {}).get("max_speed") or {}).get("value")
            for rule in change.speed_limits or ()
        )
        latest_by_id[change.feature_id] = max_non_null(limits), change.change_id
    expected = [
        (key, *latest_by_id.get(key, (None, None))) for key in sample.edited("road")
    ]
    assert_same_rows(run(edits.road_speed_limit_merge), expected)
