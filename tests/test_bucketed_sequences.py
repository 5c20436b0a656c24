"""Sequence operators split into tiny buckets still equal one window per sensor.

With a handful of rows per bucket every sensor's history spans many buckets,
so runs, gaps and running maxima must be stitched across bucket boundaries.
"""

import re

import pytest

from aerolake.config import HealthRules
from aerolake.operators import health, landing
from aerolake.plans import batch
from compare import assert_same_rows, duckdb_result

TINY = HealthRules(bucket_seconds=30)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _dedup(spark, folder):
    return health.deduplicate_readings(batch.bronze(spark, folder))


def test_stuck_runs(spark, folder):
    got = health.stuck_runs(_dedup(spark, folder), TINY)
    assert_same_rows(got, duckdb_result(folder, batch.STUCK_RUNS_SQL))


def test_reporting_gaps(spark, folder):
    got = health.reporting_gaps(_dedup(spark, folder), TINY)
    assert_same_rows(got, duckdb_result(folder, batch.REPORTING_GAPS_SQL))


def test_late_arrivals(spark, folder):
    got = health.late_arrivals(_dedup(spark, folder), TINY)
    assert_same_rows(got, duckdb_result(folder, batch.LATE_ARRIVALS_SQL))


def test_reconnect_bursts(spark, folder):
    got = health.reconnect_bursts(health.late_arrivals(_dedup(spark, folder), TINY), TINY)
    assert_same_rows(got, duckdb_result(folder, batch.RECONNECT_BURSTS_SQL))


def test_high_impact_episodes(spark, folder):
    got = health.high_impact_episodes(_dedup(spark, folder), rules=TINY)
    assert_same_rows(got, duckdb_result(folder, batch.HIGH_IMPACT_EPISODES_SQL))


def test_offset_gaps_across_ranges(spark, folder):
    got = landing.offset_gaps(batch.messages(spark, folder), bucket_offsets=4)
    assert_same_rows(got, duckdb_result(folder, batch.OFFSET_GAPS_SQL))


def test_median_with_tiny_coarse_bins(spark, folder):
    values = health._offsets_us(_dedup(spark, folder))
    got = health.median_twice_us(values, "sensor_id", "_d", coarse_shift=2).select(
        "sensor_id", "_n", (health.F.col("_m2") / 2e6).alias("skew_s"))
    expected = duckdb_result(folder, batch.CLOCK_SKEW_SQL)
    assert_same_rows(got.toDF("sensor_id", "readings", "skew_s"), expected)


def test_offset_gaps_reports_missing_ranges(spark):
    rows = [("t", 0, o) for o in (3, 4, 5, 9, 10, 20)] + [("t", 1, 7), ("u", 0, 1), ("u", 0, 1), ("u", 0, 3)]
    df = spark.createDataFrame(rows, "topic string, broker_partition int, broker_offset bigint")
    got = sorted(tuple(r) for r in landing.offset_gaps(df, bucket_offsets=4).collect())
    assert got == [("t", 0, 6, 8, 3), ("t", 0, 11, 19, 9), ("u", 0, 2, 2, 1)]


def test_stuck_runs_nan_and_null_match(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 2, 0, 0)
    nan = float("nan")
    rows = []
    for i in range(7):  # seven identical readings with NaN and NULL measures
        rows.append((i, "s", base + dt.timedelta(seconds=10 * i), nan, None, 1.0, 2.0))
    rows.append((7, "s", base + dt.timedelta(seconds=70), 5.0, None, 1.0, 2.0))
    df = spark.createDataFrame(rows, "msg_id bigint, sensor_id string, event_ts timestamp, co2_ppm double, "
                                     "noise_db double, temperature_c double, humidity double")
    got = health.stuck_runs(df, HealthRules(bucket_seconds=20)).collect()
    assert [(r.sensor_id, r.readings) for r in got] == [("s", 7)]


def test_hot_sensor_is_dealt_by_time(spark):
    """A join by sensor before the window must not leave a sensor in one task."""
    from pyspark.sql import functions as F

    from aerolake.operators.sequence import BUCKET, add_time_buckets
    df = spark.range(5000).select(F.lit("s").alias("sensor_id"), F.when(F.col("id") == 0, F.timestamp_seconds(F.lit(0)))
                                  .otherwise(F.timestamp_seconds(F.col("id") * 60 + 1_770_000_000)).alias("event_ts"))
    dealt = add_time_buckets(df.repartition("sensor_id"), "sensor_id", "event_ts", 3600)
    assert dealt.groupBy(BUCKET).count().agg(F.max("count")).first()[0] <= 60
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\([^)]*_bucket#", plan)
