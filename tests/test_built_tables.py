"""Health and summary queries on a small built Bronze table full of odd rows.

The readings are made up for the test: copies with equal arrival times,
NULL sensors and times, NaN and NULL measures, gaps of exactly 25 s (a half
interval), a frozen run across a long history and late, bursty deliveries.
"""

import datetime as dt

import pytest

from aerolake import schemas
from aerolake.config import HealthRules
from aerolake.operators import health
from aerolake.plans import batch
from compare import assert_same_rows, duckdb_result

NAN = float("nan")
BASE = dt.datetime(2026, 3, 2, 6, 0)


def _rows():
    rows, mid = [], 0

    def add(sensor, sec, co2=500.0, noise=55.0, temp=20.0, lat=51.7285, lon=5.362, hum=60.0, delay=1.0, text=None):
        nonlocal mid
        mid += 1
        ev = BASE + dt.timedelta(seconds=sec)
        ts = text if text is not None else ev.strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((mid, sensor, ts, co2, noise, temp, lat, lon, hum, ev + dt.timedelta(seconds=delay)))
        return mid

    for i in range(40):                                  # steady sensor, one half-interval gap
        add("a", 10 * i + (25 if i >= 20 else 0), co2=400.0 + i)
    for i in range(12):                                  # frozen run with NaN and NULL measures
        add("b", 10 * i, co2=NAN, noise=None, temp=5.0)
    add("b", 130, co2=NAN, noise=None, temp=5.0, delay=400.0)   # late copy-free reading
    add("b", 135, co2=NAN, noise=None, temp=5.0, delay=395.5)   # arrives with it: a burst
    add("c", 0, co2=900.0, noise=80.0)                   # resent copies, one with equal arrival time
    add("c", 0, co2=900.0, noise=80.0)
    add("c", 0, co2=900.0, noise=80.0, delay=3.0)
    for i in range(1, 6):
        add("c", 10 * i, co2=900.0 + i, noise=80.0)      # high-impact episode
    add(None, 5)                                         # no sensor
    add("d", 0, text="???")                              # unparseable time
    add("d", 10, text=None)
    add("d", 20, text="  2026-03-02 06:00:20 ")          # padded local text
    add("d", 30, co2=0.0)                                # out of range
    return rows


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("built")
    spark.createDataFrame(_rows(), schemas.BRONZE).coalesce(1).write.parquet(str(path / "bronze_readings.parquet"))
    for t in ("sensor_messages", "device_payloads"):
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").write.parquet(str(path / f"{t}.parquet"))
    return str(path)


NAMES = ["deduplicate_readings", "stuck_runs", "reporting_gaps", "clock_skew", "skew_corrected_times",
         "late_arrivals", "arrival_delay_histogram", "reconnect_bursts", "high_impact_episodes",
         "sensor_health_report", "data_quality_daily", "zone_hourly_summary", "rejected_readings",
         "dedup_zone_hourly_summary", "busiest_sensors_top", "sensor_hourly_rollup"]


@pytest.mark.parametrize("name", NAMES)
def test_built_table_matches_reference_sql(spark, folder, name):
    assert_same_rows(getattr(batch, name)(spark, folder), duckdb_result(folder, getattr(batch, name.upper() + "_SQL")))


def test_built_table_with_tiny_buckets(spark, folder):
    tiny = HealthRules(bucket_seconds=20)
    dedup = health.deduplicate_readings(batch.bronze(spark, folder))
    assert_same_rows(health.stuck_runs(dedup, tiny), duckdb_result(folder, batch.STUCK_RUNS_SQL))
    assert_same_rows(health.reconnect_bursts(health.delivery_delays(dedup, tiny), tiny),
                     duckdb_result(folder, batch.RECONNECT_BURSTS_SQL))
    assert_same_rows(health.late_arrivals(dedup, tiny), duckdb_result(folder, batch.LATE_ARRIVALS_SQL))


def test_built_table_expected_findings(spark, folder):
    gaps = {(r.sensor_id, r.gap_s, r.missed) for r in batch.reporting_gaps(spark, folder).collect()}
    assert ("a", 35.0, 3) in gaps                        # round(3.5) - 1, halves away from zero
    stuck = {r.sensor_id: r.readings for r in batch.stuck_runs(spark, folder).collect()}
    assert stuck == {"b": 14}                            # NaN = NaN and NULL = NULL keep the run going
    copies = [r[0] for r in _rows() if r[1] == "c" and r[2] == "2026-03-02T06:00:00Z"]
    kept = {r.msg_id for r in batch.deduplicate_readings(spark, folder).collect()}
    assert copies[0] in kept and not (set(copies[1:]) & kept)   # equal arrival: the lower msg_id wins
    bursts = [(r.sensor_id, r.size) for r in batch.reconnect_bursts(spark, folder).collect()]
    assert bursts == [("b", 2)]
