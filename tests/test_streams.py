"""Streaming jobs equal their batch counterparts once drained."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.topics import topic_part
from aerolake.operators import health, ingest, quarantine, refine, summaries
from aerolake.plans import batch, streams
from aerolake.sources.tables import fresh_lake, read_table
from aerolake.streaming import jobs
from compare import row_sort_key, values_match, rows_of_spark


def same(a, b):
    """Both frames hold the same rows, in any order; floats compared with a tolerance."""
    ra, rb = sorted(rows_of_spark(a), key=row_sort_key), sorted(rows_of_spark(b), key=row_sort_key)
    assert list(a.columns) == list(b.columns)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(values_match(p, q) for p, q in zip(x, y)), f"{x} != {y}"


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The small tables, each stored as three files, as tables are on a cluster."""
    path = tmp_path_factory.mktemp("split")
    for name in ("sensor_messages", "bronze_readings"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartitionByRange(3, "arrival_ts").write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_a_table_in_one_file_is_streamed_too(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    same(streams.refine_silver_stream(spark, folder), batch.silver(spark, folder))


def test_ingest_bronze_stream(spark, folder):
    same(streams.ingest_bronze_stream(spark, folder), ingest.bronze_readings(batch.messages(spark, folder)))


def test_refine_silver_stream(spark, folder):
    same(streams.refine_silver_stream(spark, folder), batch.silver(spark, folder))


def test_gold_summary_stream(spark, folder):
    same(streams.gold_summary_stream(spark, folder), batch.gold(spark, folder))


def test_chained_layer_streams(spark, folder):
    bronze = ingest.bronze_readings(batch.messages(spark, folder))
    same(streams.chained_layer_streams(spark, folder), summaries.zone_hourly_summary(refine.silver_readings(bronze)))


def test_resume_after_stop_loses_and_repeats_nothing(spark, folder):
    got = streams.resume_after_stop(spark, folder, batches=5)
    same(got, batch.silver(spark, folder))
    assert got.select("msg_id").distinct().count() == got.count()


def test_throttled_ingest_caps_every_batch(spark, folder):
    same(streams.throttled_ingest(spark, folder, cap=300), ingest.bronze_readings(batch.messages(spark, folder)))


def test_large_micro_batches_are_landed_as_many_files_within_the_cap(spark, tmp_path):
    from aerolake.sources.replay import files_per_trigger, land_for_triggers

    landing, cap = str(tmp_path / "landing"), 45_000
    readings = spark.range(100_000).select(F.col("id").alias("msg_id"), F.timestamp_seconds("id").alias("arrival_ts"))
    assert land_for_triggers(readings, landing, cap) == 100_000
    sizes = sorted(r["count"] for r in spark.read.parquet(landing).groupBy(F.input_file_name()).count().collect())
    assert sum(sizes) == 100_000
    assert files_per_trigger(cap) == 4
    assert sum(sizes[-4:]) <= cap


def test_rebuild_layers(spark, folder):
    same(streams.rebuild_layers(spark, folder), batch.gold(spark, folder))


def test_rebuild_of_empty_bronze_gives_typed_empty_tables(spark, tmp_path):
    empty = tmp_path / "tables"
    empty.mkdir()
    spark.createDataFrame([], schemas.BRONZE).write.parquet(str(empty / "bronze_readings.parquet"))
    gold = streams.rebuild_layers(spark, str(empty))
    assert gold.count() == 0 and gold.schema == schemas.GOLD


def test_layer_reconciliation(spark, folder):
    row = streams.layer_reconciliation(spark, folder).first()
    bronze = batch.bronze(spark, folder)
    assert row.bronze_rows == bronze.count()
    assert row.silver_rows == batch.silver(spark, folder).count()
    assert row.rejected_rows == refine.rejected_readings(bronze).count()
    assert row.gold_records == row.silver_rows and row.consistent


def test_device_batch_and_quarantine_streams(spark, folder):
    msgs = batch.messages(spark, folder)
    same(streams.ingest_device_stream(spark, folder), ingest.device_readings(msgs))
    same(streams.ingest_batch_stream(spark, folder), ingest.batch_readings(msgs))
    same(streams.quarantine_stream(spark, folder), quarantine.rejected_messages(msgs))


def test_route_domain_streams(spark, folder):
    got = streams.route_domain_streams(spark, folder)
    msgs = batch.messages(spark, folder)
    expected = (msgs.select("msg_id", *[topic_part("topic", p).alias(p) for p in ("site", "domain", "sensor_id")],
                            "arrival_ts", "payload")
                .filter(F.col("domain").isNotNull()))
    same(got, expected)


def test_dedup_stream_in_one_batch_equals_batch_dedup(spark, folder):
    # Within one micro-batch every copy is judged in arrival order, so when no
    # copies lie more than the horizon apart the result is the batch one.
    got = streams.dedup_stream(spark, folder)
    same(got, health.deduplicate_readings(batch.bronze(spark, folder)))


def test_dedup_stream_keeps_copies_beyond_horizon_across_batches(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 6, 0)
    ddl = schemas.BRONZE

    def rows(mid, minutes):
        return (mid, "snr-1", "2026-03-02T06:00:00Z", 500.0, 60.0, 20.0, 51.7, 5.3, 50.0,
                base + dt.timedelta(minutes=minutes))

    landing = tmp_path / "bronze"
    # Made-up copies of one reading at 0, 5, 12 and 13 minutes, landed as three files in arrival order.
    for i, chunk in enumerate([[rows(1, 0), rows(2, 5)], [rows(3, 12)], [rows(4, 13), (5, None, "x", 1.0, 1.0,
                                                                                       1.0, 1.0, 1.0, 1.0, base)]]):
        spark.createDataFrame(chunk, ddl).coalesce(1).write.mode("append").parquet(str(landing))
    lake = fresh_lake(spark, "dedup-test")
    src = spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(str(landing))
    q = jobs.deduplicate_stream(src, lake)
    q.awaitTermination()
    kept = sorted(r.msg_id for r in read_table(spark, lake, "bronze_dedup", jobs.DEDUP_OUT).collect())
    assert kept == [1, 3, 5]


def test_dedup_stream_keeps_unique_readings_whatever_the_order_of_files(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 6, 0)
    landing = tmp_path / "bronze"
    # Made-up unique readings, half an hour apart, the newest landed first.
    for i in (2, 1, 0):
        row = (i, "snr-1", f"2026-03-02T06:0{i}:00Z", 500.0, 60.0, 20.0, 51.7, 5.3, 50.0, start + dt.timedelta(minutes=30 * i))
        spark.createDataFrame([row], schemas.BRONZE).coalesce(1).write.mode("append").parquet(str(landing))
    lake = fresh_lake(spark, "dedup-order")
    jobs.deduplicate_stream(spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", 1).parquet(str(landing)),
                            lake).awaitTermination()
    assert {r.msg_id for r in read_table(spark, lake, "bronze_dedup", jobs.DEDUP_OUT).collect()} == {0, 1, 2}


def test_late_first_reading_does_not_hide_later_ones(spark, tmp_path):
    landing = tmp_path / "bronze"
    # Made-up readings that arrive 300, 0 and 300 seconds late, one in each micro-batch.
    for i, late in enumerate((300, 0, 300)):
        sent = dt.datetime(2026, 3, 2, 6, 0, 10 * i)
        row = (i, "snr-1", f"{sent:%Y-%m-%dT%H:%M:%SZ}", 500.0 + i, 60.0, 20.0, 51.7, 5.3, 50.0, sent + dt.timedelta(seconds=late))
        spark.createDataFrame([row], schemas.BRONZE).coalesce(1).write.mode("append").parquet(str(landing))
    lake = fresh_lake(spark, "alerts")
    jobs.sensor_health_alerts(spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", 1).parquet(str(landing)),
                              lake).awaitTermination()
    alerts = read_table(spark, lake, "health_alerts", jobs.ALERT_OUT).collect()
    assert {r.msg_id for r in alerts if r.alert == "late"} == {0, 2}


def test_windowed_zone_stream_emits_only_final_windows(spark, folder):
    got = {(r.zone, r.window_start): r for r in streams.windowed_zone_stream(spark, folder).collect()}
    silver = batch.silver(spark, folder).filter(F.col("event_ts").isNotNull())
    full = {(r.zone, r.window_start): r for r in summaries.windowed_zone_summary(silver).collect()}
    latest = silver.agg(F.max("event_ts")).first()[0]
    assert got, "no window emitted"
    for k, r in got.items():
        assert k in full
        assert r.window_end <= latest - dt.timedelta(hours=1)
        assert r.record_count <= full[k].record_count


def test_latest_sensor_state(spark, folder):
    got = streams.latest_sensor_state(spark, folder)
    silver = batch.silver(spark, folder).filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    expected = (silver.groupBy("sensor_id")
                .agg(F.max(F.struct(*jobs.STATE_FIELDS)).alias("s"), F.count(F.lit(1)).alias("readings"))
                .select("sensor_id", *[F.col(f"s.{c}").alias(c) for c in jobs.STATE_FIELDS], "readings"))
    same(got, expected)


def test_sensor_health_stream_raises_alerts(spark, folder):
    alerts = streams.sensor_health_stream(spark, folder)
    kinds = {r.alert for r in alerts.select("alert").distinct().collect()}
    assert kinds <= {"stuck", "gap", "late"} and "gap" in kinds


def test_latest_sensor_state_matches_reference_sql(spark, data_dir):
    from compare import assert_same_rows, duckdb_result
    path = f"{data_dir}/odd"
    assert_same_rows(streams.latest_sensor_state(spark, path), duckdb_result(path, streams.LATEST_SENSOR_STATE_SQL))


@pytest.mark.parametrize("name", ["ingest_bronze_stream", "ingest_device_stream", "ingest_batch_stream",
                                  "chained_layer_streams", "quarantine_stream", "layer_reconciliation",
                                  "route_domain_streams", "dedup_stream"])
def test_stream_matches_reference_sql(spark, data_dir, name):
    from compare import assert_same_rows, duckdb_result
    path = f"{data_dir}/odd"
    assert_same_rows(getattr(streams, name)(spark, path), duckdb_result(path, getattr(streams, name.upper() + "_SQL")))


def test_gold_over_many_micro_batches_with_restart(spark, data_dir):
    from aerolake.sources.replay import land_as_files
    from aerolake.sources.tables import stream_table
    folder = f"{data_dir}/sf0.001"
    lake = fresh_lake(spark, "multi-batch")
    bronze = batch.bronze(spark, folder)
    land_as_files(bronze, lake.table("bronze"), rows_per_file=-(-bronze.count() // 4))
    src = spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", 1).parquet(lake.table("bronze"))
    q = jobs.refine_silver(src, lake)
    q.awaitTermination()
    assert sum(1 for p in q.recentProgress if p["numInputRows"] > 0) == 4

    def silver_stream():
        return stream_table(spark, lake, "silver", schemas.SILVER, max_files_per_trigger=1)

    first = jobs.summarize_gold(silver_stream(), lake, trigger={"processingTime": "1 hour"})
    streams._wait_first_commit(first)
    first.stop()
    partial = read_table(spark, lake, "gold", schemas.GOLD)
    assert partial.agg(F.sum("record_count")).first()[0] < batch.silver(spark, folder).count()
    again = jobs.summarize_gold(silver_stream(), lake)
    again.awaitTermination()
    same(read_table(spark, lake, "gold", schemas.GOLD), batch.gold(spark, folder))


def test_snapshot_layers_keep_only_recent_snapshots(spark, data_dir):
    from aerolake.sources.replay import land_as_files
    from aerolake.sources.tables import local_snapshot_count
    folder = f"{data_dir}/sf0.001"
    lake = fresh_lake(spark, "retention")
    bronze = batch.bronze(spark, folder)
    land_as_files(bronze, lake.table("bronze"), rows_per_file=-(-bronze.count() // 6))
    src = spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", 1).parquet(lake.table("bronze"))
    q = jobs.latest_sensor_state(src, lake)
    q.awaitTermination()
    assert sum(1 for p in q.recentProgress if p["numInputRows"] > 0) == 6
    assert local_snapshot_count(spark, lake, "sensor_state") <= 3
    same(read_table(spark, lake, "sensor_state", schemas.SENSOR_STATE), streams.latest_sensor_state(spark, folder))


def test_health_alerts_on_built_readings(spark, tmp_path):
    # Made-up readings of one sensor: a 10 s cadence, a 60 s hole, then six
    # identical readings, and one reading delivered five minutes late.
    base = dt.datetime(2026, 3, 2, 6, 0)
    rows, mid = [], 0

    def add(sec, co2, delay_s=1.0):
        nonlocal mid
        mid += 1
        ev = base + dt.timedelta(seconds=sec)
        rows.append((mid, "snr-1", ev.strftime("%Y-%m-%dT%H:%M:%SZ"), co2, 50.0, 20.0, 51.7, 5.3, 60.0,
                     ev + dt.timedelta(seconds=delay_s)))

    for i in range(60):
        add(10 * i, 500.0 + i)
    add(660, 400.0)                       # 60 s after the previous reading: a gap
    for i in range(6):
        add(670 + 10 * i, 777.0)          # frozen measures: a stuck run of six
    add(730, 401.0, delay_s=300.0)        # late delivery, on cadence
    spark.createDataFrame(rows, schemas.BRONZE).coalesce(1).write.parquet(str(tmp_path / "bronze"))
    lake = fresh_lake(spark, "alerts-test")
    src = spark.readStream.schema(schemas.BRONZE).parquet(str(tmp_path / "bronze"))
    q = jobs.sensor_health_alerts(src, lake)
    q.awaitTermination()
    alerts = sorted((r.alert, r.msg_id) for r in read_table(spark, lake, "health_alerts", jobs.ALERT_OUT).collect())
    assert alerts == [("gap", 61), ("late", 68), ("stuck", 66)]


def test_health_stream_gaps_equal_batch_gaps_in_one_batch(spark, data_dir):
    # One micro-batch holds every reading, sorted by event time inside each
    # sensor, so the stream sees each sensor's readings in order.
    folder = f"{data_dir}/sf0.001"
    alerts = streams.sensor_health_stream(spark, folder).filter(F.col("alert") == "gap")
    got = sorted((r.sensor_id, r.event_ts, round(r.value, 6)) for r in alerts.collect())
    gaps = batch.reporting_gaps(spark, folder)
    want = sorted((r.sensor_id, r.gap_end, round(r.gap_s, 6)) for r in gaps.collect())
    assert got == want


def test_health_stream_stuck_alerts_match_batch_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    alerts = [(r.sensor_id, r.event_ts) for r in
              streams.sensor_health_stream(spark, folder).filter(F.col("alert") == "stuck").collect()]
    runs = batch.stuck_runs(spark, folder).collect()
    assert len(alerts) == len(runs) > 0
    for sensor, ts in alerts:
        assert any(r.sensor_id == sensor and r.start_ts <= ts <= r.end_ts for r in runs)
