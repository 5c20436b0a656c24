"""Jobs that keep tables current: zone-hour upkeep, the message archive and the complete refresh.

All readings and messages here are made up for the tests.
"""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from aerolake import schemas
from aerolake.plans import batch, refresh, streams, upkeep
from aerolake.sources.replay import message_source
from aerolake.sources.tables import fresh_lake, read_table
from aerolake.streaming import jobs
from compare import assert_same_rows, duckdb_result, rows_of_spark

D1, D2, D3 = (dt.date(2026, 3, d) for d in (2, 3, 4))


def _reading(msg_id, sent, arrived, co2):
    return (msg_id, "snr-1", sent, co2, 60.0, 20.0, 51.729, 5.362, 50.0, dt.datetime.combine(arrived, dt.time(12)))


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame([
        _reading(1, "2026-03-02T08:10:00Z", D1, 400.0), _reading(2, "2026-03-02T08:20:00Z", D1, 500.0),
        _reading(3, "2026-03-03T09:00:00Z", D2, 700.0), _reading(4, "2026-03-02T08:30:00Z", D3, 900.0),
        _reading(5, "2026-03-04T10:00:00Z", D3, 20000.0), _reading(6, "soon", D3, 800.0)], schemas.BRONZE)


def _files(lake, name):
    return {str(p): p.stat().st_mtime_ns for p in Path(lake.table(name)).rglob("*.parquet")}


def test_late_readings_change_only_the_days_they_touch(spark, bronze):
    lake = fresh_lake(spark, "upkeep")
    upkeep.fold_in(bronze, lake, [D1, D2])
    before = _files(lake, upkeep.HOURS)
    upkeep.fold_in(bronze, lake, [D3])
    after = _files(lake, upkeep.HOURS)
    assert {p.split("day_no=")[1][:5] for p in set(before) - set(after)} == {"20514"}  # 2 March 2026
    utc = dt.datetime
    assert sorted(map(tuple, upkeep.zone_hours(spark, lake).collect())) == [
        ("residential", utc(2026, 3, 2, 8), 600.0, 60.0, 3, D1, D3, 2),
        ("residential", utc(2026, 3, 3, 9), 700.0, 60.0, 1, D2, D2, 1)]
    upkeep.fold_in(bronze, lake, [D1, D3])
    assert _files(lake, upkeep.HOURS) == after


def test_a_run_that_stopped_before_its_end_is_repeated(spark, bronze):
    once, twice = fresh_lake(spark, "upkeep"), fresh_lake(spark, "upkeep")
    upkeep.fold_in(bronze, once, [D1, D2, D3])
    upkeep.fold_in(bronze, twice, [D1])
    # Without its note in the table of finished days, the first run counts as broken off.
    unfinished = fresh_lake(spark, "upkeep")
    for name in (upkeep.PARTS, upkeep.HOURS):
        Path(unfinished.table(name)).parent.mkdir(parents=True, exist_ok=True)
        Path(unfinished.table(name)).symlink_to(twice.table(name))
    upkeep.fold_in(bronze, unfinished, [D1, D2, D3])
    assert sorted(rows_of_spark(upkeep.zone_hours(spark, unfinished))) == sorted(rows_of_spark(upkeep.zone_hours(spark, once)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    for got, sql in ((upkeep.zone_hours_upkeep, batch.over_layers(upkeep.ZONE_HOURS_SQL)),
                     (refresh.fleet_layers_refresh, refresh.FLEET_LAYERS_REFRESH_SQL),
                     (streams.message_archive_stream, streams.MESSAGE_ARCHIVE_STREAM_SQL)):
        assert_same_rows(got(spark, path), duckdb_result(path, sql))


def test_no_readings_give_an_empty_summary(spark, tmp_path):
    spark.createDataFrame([], schemas.BRONZE).write.parquet(str(tmp_path / "bronze_readings.parquet"))
    assert upkeep.zone_hours_upkeep(spark, str(tmp_path)).count() == 0


def test_refresh_writes_all_layers_and_can_be_repeated(spark, data_dir):
    lake, messages = fresh_lake(spark, "refresh"), batch.messages(spark, f"{data_dir}/sf0.001")
    seen = []
    for _ in range(2):
        refresh.refresh_layers(messages, lake)
        seen.append([sorted(rows_of_spark(read_table(spark, lake, name)), key=str) for name in refresh.LAYERS])
    assert [len(rows) for rows in seen[0]] == [len(rows) for rows in seen[1]]
    assert seen[0][:3] == seen[1][:3]
    shapes = {r.shape for r in read_table(spark, lake, "bronze").select("shape").distinct().collect()}
    assert shapes == {"flat", "device", "batch"}


def test_archive_stores_copies_of_later_batches_once(spark, tmp_path):
    t0, landing, lake = dt.datetime(2026, 3, 2), str(tmp_path / "landing"), fresh_lake(spark, "archive")

    def land(*offsets, topic="t"):
        rows = [(i, topic, 0, o, t0, None if o == 7 else f"p{o}") for i, o in enumerate(offsets)]
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(landing)

    def run(topics=None):
        source = message_source(spark, schemas.MESSAGES, path=landing, max_messages_per_trigger=10, topics=topics)
        jobs.archive_messages(source, lake).awaitTermination()
        return sorted((r.topic, r.broker_offset, r.payload)
                      for r in read_table(spark, lake, "message_archive", jobs.ARCHIVE).collect())

    land(1, 2, 2, 7, 250_000)
    land(2, 3, 250_000)
    land(1, topic="T")
    expected = [("T", 1, "p1"), ("t", 1, "p1"), ("t", 2, "p2"), ("t", 3, "p3"), ("t", 7, None), ("t", 250_000, "p250000")]
    assert run() == expected
    land(1, 3, 4, 7)
    assert run() == sorted([*expected, ("t", 4, "p4")], key=lambda r: r[:2])


def test_archive_state_does_not_grow_by_a_group_for_each_topic(spark, tmp_path):
    t0, landing, lake = dt.datetime(2026, 3, 2), str(tmp_path / "landing"), fresh_lake(spark, "archive")
    # Topics, offsets and payloads made up for the test.
    rows = [(i, f"t{i % 400}", i % 3, i // 400 * 60_000, t0, f"p{i}") for i in range(1200)]
    for _ in range(2):
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        query = jobs.archive_messages(message_source(spark, schemas.MESSAGES, path=landing), lake)
        query.awaitTermination()
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= jobs.ARCHIVE_GROUPS
    got = read_table(spark, lake, "message_archive", jobs.ARCHIVE).collect()
    assert sorted((r.topic, r.broker_partition, r.broker_offset, r.payload) for r in got) == sorted(
        (topic, part, offset, payload) for _, topic, part, offset, _, payload in rows)


def test_seen_offsets_are_kept_as_ranges():
    starts, ends = jobs.join_ranges(np.array([1, 10]), np.array([4, 12]), np.array([5, 20, 9, 6]))
    assert (starts.tolist(), ends.tolist()) == ([1, 9, 20], [6, 12, 20])
    starts, ends = jobs.join_ranges(starts, ends, np.array([7, 8]))
    assert (starts.tolist(), ends.tolist()) == ([1, 20], [12, 20])
