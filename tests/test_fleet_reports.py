"""Uptime, bias, hotspots, payload fields and the CO2 forecast, on made-up readings with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import areas, fields, fleet, forecast, health
from aerolake.plans import batch

DEDUP = "sensor_id string, event_ts timestamp, msg_id long"


def test_three_silent_days_give_days_without_uptime(spark):
    # The last report before the silence comes 15 s before midnight, the next one three days later.
    times = [dt.datetime(2026, 3, 2, 23, 59, 35), dt.datetime(2026, 3, 2, 23, 59, 45), dt.datetime(2026, 3, 5, 23, 59, 55)]
    dedup = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)], DEDUP)
    rows = {r.day.day: (r.readings, r.missed, r.uptime) for r in fleet.sensor_uptime_daily(dedup).collect()}
    assert rows == {2: (2, 1, 2 / 3), 3: (0, 8640, 0.0), 4: (0, 8640, 0.0), 5: (1, 8639, 1 / 8640)}
    assert sum(missed for _, missed, _ in rows.values()) == health.reporting_gaps(dedup).first().missed


def test_a_sensor_is_compared_with_the_others_of_its_zone(spark):
    def reading(i, sensor, minute, co2, lat=51.729, hour=8):
        return (i, sensor, f"2026-03-02T{hour:02}:{minute:02}:00Z", co2, co2 / 10, 20.0, lat, 5.362, 50.0, dt.datetime(2026, 3, 3))
    bronze = spark.createDataFrame([
        reading(1, "a", 0, 400.0), reading(2, "a", 1, 600.0), reading(3, "b", 2, 700.0), reading(4, "c", 3, 900.0),
        reading(5, "a", 0, 999.0, hour=9),                                   # alone in this hour
        reading(6, "d", 0, 500.0, lat=51.0), reading(7, "e", 0, 510.0, lat=51.0)], schemas.BRONZE)  # in no zone
    got = {r.sensor_id: tuple(r)[1:] for r in fleet.sensor_bias(health.deduplicate_readings(bronze)).collect()}
    assert got == {"a": (1, 500.0, 800.0, 50.0, 80.0), "b": (1, 700.0, 700.0, 70.0, 70.0),
                   "c": (1, 900.0, 600.0, 90.0, 60.0), "d": (0, None, None, None, None), "e": (0, None, None, None, None)}


def test_a_winding_chain_of_cells_is_one_hotspot(spark):
    # Rows of cells joined at alternate ends: every cell has two neighbours, the ends one.
    chain = [(x, y) for y in range(0, 20, 2) for x in range(12)] + [(11 if y % 4 == 1 else 0, y) for y in range(1, 19, 2)]
    lone, quiet = [(14, 1), (15, 2)], [(12, 0)]  # corners touch, sides do not
    rows = [(51.7 + y / 1000 + 5e-4, 5.3 + x / 1000 + 5e-4, 900.0, 60.0) for x, y in chain + lone]
    rows += [(51.7 + y / 1000 + 5e-4, 5.3 + x / 1000 + 5e-4, c, 60.0) for x, y in quiet for c in (900.0, 500.0)]
    rows.append((float("inf"), 5.3, 900.0, 60.0))
    silver = spark.createDataFrame(rows, "latitude double, longitude double, co2_ppm double, noise_db double")
    got = sorted(tuple(r)[:4] for r in areas.pollution_hotspots(silver).collect())
    assert got == [(51700, 5300, len(chain), len(chain)), (51701, 5314, 1, 1), (51702, 5315, 1, 1)]


def test_fields_are_listed_with_their_types(spark):
    first, last = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    payloads = [("x", first, '{"température": 1.5, "a b": null, "ok": true, "at": {"lat": "NaN", "deep": {"er": 1}}, "list": [1]}'),
                ("x", last, '{"température": 2, "Ok": true}'), ("x", first, "{broken"), ("x", first, '{"k": 1} x'), ("x", first, None),
                ("readings.batch.v1", first, '[{"t": 1}, {"t": 2}, 5, [{"u": 1}], {"t": "warm"}]'),
                ("readings.flat.v1", first, '"text"')]
    messages = spark.createDataFrame(payloads, "topic string, arrival_ts timestamp, payload string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in fields.payload_field_report(messages).collect()}
    assert set(got) == {
        ("device", "température", "number", 2), ("device", "a b", "null", 1), ("device", "ok", "boolean", 1),
        ("device", "Ok", "boolean", 1), ("device", "at", "object", 1), ("device", "at.lat", "string", 1),
        ("device", "at.deep", "object", 1), ("device", "list", "array", 1),
        ("batch", "t", "number", 1), ("batch", "t", "string", 1)}
    assert got["device", "température", "number", 2] == (first, last)


@pytest.fixture(scope="module")
def hours(spark, data_dir):
    return batch.windowed_zone_summary(spark, f"{data_dir}/sf0.1").select("zone", "window_start", "avg_co2").cache()


def test_forecast_beats_the_zone_mean(hours):
    cut = F.lit(hours.agg(F.max("window_start")).first()[0] - dt.timedelta(days=7))
    plain = hours.filter(F.col("window_start") <= cut).groupBy("zone").agg(F.avg("avg_co2").alias("plain"))
    tested = forecast.zone_co2_forecast(hours).filter("actual_co2 IS NOT NULL").join(plain, "zone")
    n, ours, baseline = tested.agg(F.count("*"), F.avg(F.abs(F.col("predicted_co2") - F.col("actual_co2"))),
                                   F.avg(F.abs(F.col("plain") - F.col("actual_co2")))).first()
    assert n >= 100 and ours <= 0.9 * baseline


def test_forecast_does_not_see_the_future(hours):
    cut = hours.agg(F.max("window_start")).first()[0] - dt.timedelta(days=3)
    other = hours.withColumn("avg_co2", F.when(F.col("window_start") > F.lit(cut), 5.0).otherwise(F.col("avg_co2")))

    def early(frame):
        rows = forecast.zone_co2_forecast(frame).filter(F.col("window_start") <= F.lit(cut + dt.timedelta(days=1)))
        return {(r.zone, r.window_start): pytest.approx(r.predicted_co2) for r in rows.collect()}
    assert early(hours) == early(other) and len(early(hours)) > 50


def test_every_zone_gets_a_day_of_forecasts(spark):
    rows = [("old", dt.datetime(2026, 3, 1), 500.0), ("new", dt.datetime(2026, 3, 3), 900.0)]
    got = forecast.zone_co2_forecast(spark.createDataFrame(rows, "zone string, window_start timestamp, avg_co2 double"))
    ahead = [r for r in got.collect() if r.actual_co2 is None]
    assert len(ahead) == 48 and all(r.predicted_co2 > 0 for r in ahead)
    # The new zone's own first hour is known a day later; until then other zones stand in.
    assert {r.predicted_co2 for r in ahead if r.zone == "new" and r.window_start < dt.datetime(2026, 3, 4)} == {500.0}
