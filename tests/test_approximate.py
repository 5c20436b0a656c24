"""Sketch-based queries stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from aerolake.operators import health
from aerolake.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _sorted_values(df, keys, value):
    groups = {}
    for r in df.select(*keys, value).collect():
        groups.setdefault(tuple(r[k] for k in keys), []).append(r[value])
    return {k: sorted(v) for k, v in groups.items()}


def test_co2_quantiles_within_rank_error(spark, folder):
    values = _sorted_values(batch.silver(spark, folder), ["zone", "hour"], "co2_ppm")
    for r in batch.co2_quantiles_approx(spark, folder).collect():
        vs = values[(r.zone, r.hour)]
        n = len(vs)
        assert r.readings == n
        for q, got in ((0.5, r.p50_co2), (0.9, r.p90_co2), (0.99, r.p99_co2)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(p - target) for p in ranks) <= slack, (r, q)


def test_clock_skew_approx_within_rank_error(spark, folder):
    dedup = health.deduplicate_readings(batch.bronze(spark, folder))
    d = health._offsets_us(dedup).withColumn("d", F.col("_d") / 1e6)
    values = _sorted_values(d, ["sensor_id"], "d")
    for r in health.clock_skew_approx(dedup).collect():
        vs = values[(r.sensor_id,)]
        n = len(vs)
        assert r.readings == n
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.skew_s]
        assert ranks and min(abs(p - n / 2) for p in ranks) <= max(1, 0.01 * n)


def test_distinct_sensors_within_five_percent(spark, folder):
    silver = batch.silver(spark, folder).filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    exact = {(r.zone, r.day): (r.n, r.s) for r in silver.groupBy("zone", F.to_date("event_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("s")).collect()}
    got = batch.distinct_sensors_approx(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, s = exact[(r.zone, r.day)]
        assert r.readings == n
        assert r.sensors >= 1 and abs(r.sensors - s) <= 0.05 * s
