from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from geoloom.runtime.staging import SHUFFLE_PARTITIONS, stage
from geoloom.streaming.sessions import sessionize_stream
from geoloom.streaming.sinks import UpsertTable, upsert_aggregate
from geoloom.streaming.sources import stream_table
from tests.support.compare import assert_same_rows


def at(seconds):
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def test_late_event_merges_two_sessions(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    (tmp_path / "events").mkdir()

    def ingest_events(*seconds):
        pq.write_table(
            pa.table({"key": [1] * len(seconds), "time": map(at, seconds)}),
            tmp_path / f"events/{seconds[0]}.parquet",
        )
        events = stream_table(
            spark,
            f"{tmp_path}/events",
            "key bigint, time timestamp",
            f"{tmp_path}/scratch",
            2,
        )
        return sessionize_stream(events, f"{tmp_path}/out", ["key"], "time", 300).drop(
            "key"
        )

    assert_same_rows(
        ingest_events(0, 600, 900.000001),
        [(at(s), at(s), 1) for s in (0, 600, 900.000001)],
    )
    assert_same_rows(
        ingest_events(300), [(at(0), at(600), 3), (at(900.000001), at(900.000001), 1)]
    )


def test_local_session_defaults_to_one_state_store_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS)
    pq.write_table(pa.table({"key": [1, 1, 2]}), tmp_path / "events.parquet")
    events = stream_table(
        session, f"{tmp_path}/events.parquet", "key bigint", f"{tmp_path}/scratch", 1
    )
    assert_same_rows(
        upsert_aggregate(events.groupBy("key").count(), f"{tmp_path}/out", ["key"]),
        [(1, 2), (2, 1)],
    )
    assert (
        len(list(tmp_path.glob("out/_progress/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get(SHUFFLE_PARTITIONS, None) is None


def test_upsert_table_preserves_history_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    snapshot = {}
    history = []
    for version, changes in enumerate(
        [{1: "a", None: "b"}, {1: "c", 2: "d"}, {}, {None: "e"}, {3: "f"}]
    ):
        table.upsert(
            spark.createDataFrame(
                list(changes.items()), "key int, value string"
            ).coalesce(1),
            version,
        )
        history.append(snapshot := snapshot | changes)
    table.upsert(spark.createDataFrame([(1, "repeated")], "key int, value string"), 4)
    for version, expected in enumerate(history):
        assert_same_rows(table.read(version), expected.items())
    assert_same_rows(table.read(only=stage(spark.range(2).toDF("key"))), [(1, "c")])
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 1
