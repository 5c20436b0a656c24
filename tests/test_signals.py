"""Spikes, minute series, lateness, surface and verdicts, on made-up readings with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.config import HealthRules
from aerolake.operators import areas, health, lateness, signals
from aerolake.operators.sequence import with_neighbours
from aerolake.plans import trusted
from aerolake.sources.tables import fresh_lake, read_table
from compare import assert_same_rows, duckdb_result

START = dt.datetime(2026, 3, 2, 8)


def _bronze(spark, rows):
    """Bronze from ``(sensor, second, co2)`` rows that arrive as they are sent; each has its own temperature."""
    return spark.createDataFrame([
        (i, sensor, f"{START + dt.timedelta(seconds=at):%Y-%m-%dT%H:%M:%SZ}", float(co2), 60.0, 20.0 + i / 100, 51.729, 5.362,
         50.0, START + dt.timedelta(seconds=at)) for i, (sensor, at, co2) in enumerate(rows)], schemas.BRONZE)


@pytest.mark.parametrize("bucket_seconds", [1, 20, 3600])
def test_neighbours_cross_bucket_borders(spark, bucket_seconds):
    at = [0, 1, 2, 25, 26, 61, 62, 63, 64, 65, 300]
    rows = spark.createDataFrame([("a", START + dt.timedelta(seconds=s), s) for s in at] + [("b", START, 7)], "k string, t timestamp, v int")
    got = {(r.k, r.v): [x.v for x in r.near] for r in with_neighbours(rows, "k", ["t"], ["v"], 3, bucket_seconds, "near").collect()}
    assert got == {("a", s): at[max(0, i - 3):i] + at[i + 1:i + 4] for i, s in enumerate(at)} | {("b", 7): []}


def test_readings_are_held_against_their_neighbours(spark):
    steady = [("a", 10 * i, 500 + i % 2) for i in range(12)]
    steady[5] = ("a", 50, 900)                                       # a glitch
    step = [("b", 10 * i, 500 if i < 6 else 900) for i in range(12)]  # a lasting step: both sides stand 200 from the middle
    few = [("c", 0, 500), ("c", 10, 5000), ("c", 20, 500)]           # too few to judge
    edge = [("d", 10 * i, 500) for i in range(5)] + [("d", 50, 506.01), ("e", 50, 506.02)] + [("e", 10 * i, 500) for i in range(5)]
    dedup = health.deduplicate_readings(_bronze(spark, steady + step + few + edge))
    got = {(r.sensor_id, r.value): (r.measure, r.expected, r.usual)
           for r in signals.spike_readings(dedup, rules=HealthRules(bucket_seconds=20)).collect()}
    assert got == {("a", 900.0): ("co2_ppm", 500.0, 1.0), ("e", 506.02): ("co2_ppm", 500.0, 1.0),
                   ("b", 500.0): ("co2_ppm", 700.0, 1.0), ("b", 900.0): ("co2_ppm", 700.0, 1.0)}


def test_minutes_lie_on_the_line_between_near_readings(spark):
    rows = [("a", 30, 400), ("a", 90, 500), ("a", 120, 560), ("a", 421, 900), ("a", 600, 700), ("b", 10, 400), ("b", 50, 500)]
    got = {(r.sensor_id, (r.minute - START).seconds): r.co2_ppm
           for r in signals.sensor_minute_series(health.deduplicate_readings(_bronze(spark, rows))).collect()}
    # From 120 s to 421 s the gap is a second too long; b never reaches a whole minute.
    assert got == {("a", 60): 450.0, ("a", 120): 560.0, ("a", 600): 700.0,
                   ("a", 480): pytest.approx(900 - 200 * 59 / 179), ("a", 540): pytest.approx(900 - 200 * 119 / 179)}


def test_lateness_counts_what_closed_hours_lose(spark):
    def row(i, zone, hours, co2):
        return (i, START + dt.timedelta(seconds=i), START + dt.timedelta(hours=hours), zone, co2)
    rows = [row(0, "x", 0, 400.0), row(1, "x", 1.2, 500.0), row(2, "x", 0.5, 600.0),  # 12 minutes after the hour's end
            row(3, "y", 0.5, 700.0), row(4, "x", 2.0, 500.0), row(5, "x", 0.9, 400.0)]  # exactly one hour after it
    silver = spark.createDataFrame(rows, "msg_id long, arrival_ts timestamp, event_ts timestamp, zone string, co2_ppm double")
    got = [tuple(r) for r in lateness.lateness_tradeoff(silver).collect()]
    assert got == [(600, 6, 3, 2, 1, pytest.approx(400 / 6)), (3600, 6, 1, 1, 0, pytest.approx(100 / 3)),
                   *[(a, 6, 0, 0, 0, 0.0) for a in (21600, 86400, 172800)]]
    nothing = lateness.lateness_tradeoff(silver.limit(0)).collect()
    assert [tuple(r) for r in nothing] == [(a, 0, 0, 0, 0, 0.0) for a in lateness.ALLOWANCES_S]


def test_surface_weighs_measured_cells_by_distance(spark):
    here = [(START, 51.7005, 5.3005, 400.0, 50.0), (START, 51.7005, 5.3035, 700.0, 80.0),
            (START + dt.timedelta(hours=1), 51.7005, 5.3005, 900.0, 90.0), (None, 51.7005, 5.3005, 1.0, 1.0), (START, 95.0, 5.3, 1.0, 1.0)]
    rows = spark.createDataFrame(here, "event_ts timestamp, latitude double, longitude double, co2_ppm double, noise_db double")
    surface = {(r.hour_start.hour, r.cell_lat, r.cell_lon): (r.measured, r.co2_ppm) for r in areas.pollution_surface(rows).collect()}
    assert surface[8, 51700, 5300] == (True, 400.0) and surface[8, 51700, 5303] == (True, 700.0)
    assert surface[8, 51700, 5301] == (False, pytest.approx((400 + 700 / 4) / (1 + 1 / 4)))  # one step and two steps away
    assert surface[8, 51700, 5293] == (False, 400.0)                                          # 483 m from one, 690 m from the other
    assert (8, 51700, 5292) not in surface and surface[9, 51700, 5303] == (False, 900.0)


def test_each_reading_gets_the_first_verdict_that_applies(spark):
    rows = [("a", 10 * i, 500 + i % 2) for i in range(12)]
    rows[5] = ("a", 50, 900)
    rows += [("a", 70, 501), ("a", 80, 99999), (None, 0, 500)] + [("f", 10 * i, 500) for i in range(6)]
    bronze = _bronze(spark, rows).withColumn("temperature_c", F.when(F.col("sensor_id") == "f", 20.0).otherwise(F.col("temperature_c")))
    lake = fresh_lake(spark, "verdicts")
    for _ in range(2):
        trusted.refresh_trusted(bronze, lake)
        kept, rest = read_table(spark, lake, trusted.TRUSTED), read_table(spark, lake, trusted.LEFT_OUT)
        assert {r.msg_id: r.verdict for r in rest.collect()} == {
            5: "spike", 12: "copy", 13: "rejected", 14: "unidentified", **{i: "frozen" for i in range(15, 21)}}
        assert sorted(r.msg_id for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11]
        assert rest.drop("verdict").exceptAll(bronze.filter("msg_id IN (5, 12) OR msg_id > 12")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_verdicts_match_reference_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert_same_rows(trusted.trusted_readings_refresh(spark, path), duckdb_result(path, trusted.TRUSTED_READINGS_REFRESH_SQL))
