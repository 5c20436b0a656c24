"""Boundary cases of the refinement rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions.labels import assign_zone, pollution_category, time_of_day
from aerolake.functions.time import parse_event_time, utc_hour
from aerolake.operators import refine

UTC = dt.timezone.utc


def _ts(*args):
    return dt.datetime(*args, tzinfo=UTC).astimezone().replace(tzinfo=None)


@pytest.mark.parametrize("text, expected", [
    ("2026-03-02T05:42:10Z", (2026, 3, 2, 5, 42, 10)),
    ("  2026-03-02T05:42:10Z ", (2026, 3, 2, 5, 42, 10)),
    ("2026-03-02T05:42:10.5Z", (2026, 3, 2, 5, 42, 10, 500000)),
    ("2026-03-02T05:42:10+01:00", (2026, 3, 2, 4, 42, 10)),
    ("2026-03-02 05:42:10", (2026, 3, 2, 5, 42, 10)),
    ("2026-03-02 05:42", (2026, 3, 2, 5, 42)),
    ("2026-03-02T05:42Z", (2026, 3, 2, 5, 42)),
    ("2026-03-02", (2026, 3, 2)),
    ("2026-03-02Z", None),
    ("2024-01-01T05:00:00+02:00", (2024, 1, 1, 3)),
    ("2026-03-05T07:00:00 Z", None),
    ("2026-02-30T00:00:00Z", None),
    ("2026-03-02T24:00:00Z", None),
    ("2026-03-02T05:42:60Z", None),
    ("2026-3-2T05:42:10", None),
    ("04/03/2026 10:15", None),
    ("1772619307", None),
    ("2026", None),
    ("12:30:00", None),
    ("???", None),
    ("", None),
    ("—", None),
    (None, None),
])
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("ts")).first().ts
    assert got == (None if expected is None else _ts(*expected))


def test_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-02 05:42:10",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(F.unix_micros(parse_event_time("t")).alias("us"),
                        utc_hour(parse_event_time("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.us == int(dt.datetime(2026, 3, 2, 5, 42, 10, tzinfo=UTC).timestamp() * 1e6)
    assert row.h == 5


@pytest.mark.parametrize("hour, label", [(4, "night"), (5, "morning"), (11, "morning"), (12, "afternoon"),
                                         (16, "afternoon"), (17, "evening"), (20, "evening"), (21, "night"),
                                         (None, "night")])
def test_time_of_day(spark, hour, label):
    df = spark.createDataFrame([(hour,)], "h int")
    assert df.select(time_of_day("h").alias("x")).first().x == label


@pytest.mark.parametrize("co2, noise, label", [(399, 49.5, "Clean & Quiet"), (400, 49.5, "Moderate"),
                                               (399, 50, "Moderate"), (799, 69.5, "Moderate"),
                                               (800, 20, "High Impact"), (300, 70, "High Impact")])
def test_pollution_category(spark, co2, noise, label):
    df = spark.createDataFrame([(float(co2), float(noise))], "c double, n double")
    assert df.select(pollution_category("c", "n").alias("x")).first().x == label


@pytest.mark.parametrize("lat, lon, zone", [(51.728, 5.362, "residential"), (51.728, 5.365, "industrial"),
                                            (51.726, 5.360, "industrial"), (51.731, 5.368, "construction"),
                                            (51.7295, 5.3645, "unknown"), (51.73, 5.364, "residential")])
def test_assign_zone(spark, lat, lon, zone):
    df = spark.createDataFrame([(lat, lon)], "la double, lo double")
    assert df.select(assign_zone("la", "lo").alias("z")).first().z == zone


BRONZE_DDL = ("msg_id bigint, sensor_id string, timestamp string, co2_ppm double, noise_db double, "
              "temperature_c double, latitude double, longitude double, humidity double, arrival_ts timestamp")


def _bronze(spark, rows):
    # Readings made up for the test around each rule's boundaries.
    now = dt.datetime(2026, 3, 2, 6, 0)
    full = [(i, "snr-1", ts, c, n, t, 51.7, 5.3, 50.0, now) for i, (ts, c, n, t) in enumerate(rows)]
    return spark.createDataFrame(full, BRONZE_DDL)


def test_refine_keeps_and_drops(spark):
    nan = float("nan")
    rows = [
        ("2026-03-02T06:00:00Z", 500.0, 60.0, 20.0),   # kept
        ("???", 500.0, 60.0, 20.0),                    # kept, NULL hour, night
        (None, 0.5, 10.5, -500.0),                     # kept: just inside, temperature unbounded
        ("2026-03-02T06:00:00Z", 9999.5, 149.5, 1.0),  # kept
        ("2026-03-02T06:00:00Z", None, 60.0, 20.0),    # incomplete
        ("2026-03-02T06:00:00Z", nan, 60.0, 20.0),     # incomplete (NaN)
        ("2026-03-02T06:00:00Z", 0.0, 60.0, 20.0),     # co2 out of range
        ("2026-03-02T06:00:00Z", 10000.0, 60.0, 20.0), # co2 out of range
        ("2026-03-02T06:00:00Z", 500.0, 10.0, 20.0),   # noise out of range
        ("2026-03-02T06:00:00Z", 500.0, 150.0, nan),   # incomplete wins over noise
    ]
    df = _bronze(spark, rows)
    silver = refine.silver_readings(df).orderBy("msg_id").collect()
    assert [r.msg_id for r in silver] == [0, 1, 2, 3]
    assert silver[1].hour is None and silver[1].time_of_day == "night"
    rejected = {r.msg_id: r.reason for r in refine.rejected_readings(df).collect()}
    assert rejected == {4: "incomplete", 5: "incomplete", 6: "co2_out_of_range", 7: "co2_out_of_range",
                        8: "noise_out_of_range", 9: "incomplete"}


def test_refine_plan_pushes_filters_and_stays_in_jvm(spark, data_dir):
    from aerolake.plans import batch
    plan = batch.zone_hourly_summary(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(co2_ppm), IsNotNull(noise_db)" in plan
    assert "ReadSchema: struct<timestamp:string,co2_ppm:double,noise_db:double,temperature_c:double" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dashboard_panels_agree_with_their_queries(spark, data_dir):
    from aerolake.plans import batch
    folder = f"{data_dir}/sf0.001"
    panels = batch.dashboard_refresh(spark, folder)
    got = {r.panel: r for r in panels.groupBy("panel").count().collect()}
    gold_rows = batch.gold(spark, folder).count()
    assert got["kpis"]["count"] == 3
    assert got["summary"]["count"] == 3 * gold_rows
    assert got["map"]["count"] == 3 * batch.map_grid(spark, folder).count()
    total = panels.filter("panel = 'kpis' AND metric = 'total_records'").first().value
    assert total == batch.silver(spark, folder).count()


def test_layer_invariants(spark, data_dir):
    from aerolake.plans import batch
    folder = f"{data_dir}/odd"
    silver_rows = batch.silver(spark, folder).count()
    gold = batch.gold(spark, folder)
    assert gold.agg(F.sum("record_count")).first()[0] == silver_rows
    counts = {(r.zone, r.hour): r["count"] for r in batch.zone_hour_counts(spark, folder).collect()}
    assert counts == {(r.zone, r.hour): r.record_count for r in gold.collect()}
    by_zone = {r.zone: r["count"] for r in batch.zone_counts(spark, folder).collect()}
    assert by_zone == {r.zone: r.records for r in batch.records_by_zone(spark, folder).collect()}
    assert silver_rows + batch.rejected_readings(spark, folder).count() == batch.bronze(spark, folder).count()


def test_flagship_shuffles_once_on_a_split_table(spark, data_dir, tmp_path):
    from aerolake.plans import batch
    src = spark.read.parquet(f"{data_dir}/sf0.01/bronze_readings.parquet")
    src.repartition(16).write.parquet(str(tmp_path / "bronze_readings.parquet"))
    df = batch.zone_hourly_summary(spark, str(tmp_path))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "RoundRobinPartitioning" not in plan
    assert "PushedFilters: [IsNotNull(co2_ppm)" in plan
