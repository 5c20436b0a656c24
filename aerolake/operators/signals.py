"""Readings as signals over time: single spikes and a common minute grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_HEALTH, DEFAULT_RULES, HealthRules, RefineRules
from aerolake.functions.time import MICROS_PER_SECOND, epoch_micros
from aerolake.operators import health, refine
from aerolake.operators.sequence import consecutive_pairs, with_neighbours
from aerolake.sources.tables import materialize

MEASURES = ("co2_ppm", "noise_db")
#: Deviations are compared in whole millionths of their unit.
PARTS = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _valid(dedup: DataFrame, rules: RefineRules) -> DataFrame:
    """De-duplicated readings that have a sensor and a time and pass refinement."""
    return dedup.filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull() & refine.is_valid(rules))


def _median(values: Column) -> Column:
    """Median of a short array; the mean of the two middle values of an even count."""
    s, n = F.array_sort(values), F.size(values)
    return (F.get(s, F.floor((n - 1) / 2).cast("int")) + F.get(s, F.floor(n / 2).cast("int"))) / 2


def spike_readings(dedup: DataFrame, refine_rules: RefineRules = DEFAULT_RULES,
                   rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """Readings that jump away from those around them, one row per reading and measure.

    A reading is held against ``expected``, the median of its sensor's
    ``spike_neighbours`` valid readings before it and as many after it, if it
    has that many in all.  It is a spike when it deviates by more than
    ``spike_factor`` times what is ``usual`` for the sensor, the median of its
    deviations (at least 1, to a millionth), plus ``spike_slack``.  A lasting
    step therefore marks the reading on either side of it.
    """
    near = with_neighbours(_valid(dedup, refine_rules).select("msg_id", "sensor_id", "event_ts", *MEASURES),
                           "sensor_id", ["event_ts", "msg_id"], MEASURES, rules.spike_neighbours,
                           rules.bucket_seconds, "near")
    judged = near.filter(F.size("near") >= rules.spike_neighbours).select(
        "msg_id", "sensor_id", "event_ts", F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), _median(F.col(f"near.{m}")).alias("expected"))
            for m in MEASURES])).alias("m")).select("msg_id", "sensor_id", "event_ts", "m.*")
    deviation = F.abs(F.col("value") - F.col("expected"))
    judged = materialize(judged.withColumn("deviation", deviation), "deviations")
    series = F.struct("sensor_id", "measure").alias("series")
    medians = health.median_twice_us(
        judged.select(series, F.round(F.col("deviation") * PARTS).cast("bigint").alias("parts")), "series", "parts")
    usual = medians.select("series.sensor_id", "series.measure",
                           F.greatest(F.col("_m2") / F.lit(2.0 * PARTS), F.lit(1.0)).alias("usual"))
    # No sensor has a lower bar than this, so most readings never reach the join.
    lowest = rules.spike_factor + rules.spike_slack
    return (judged.filter(F.col("deviation") > lowest).join(usual, ["sensor_id", "measure"])
            .filter(F.col("deviation") > rules.spike_factor * F.col("usual") + rules.spike_slack)
            .select("msg_id", "measure", "sensor_id", "event_ts", "value", "expected", "usual"))


def sensor_minute_series(dedup: DataFrame, refine_rules: RefineRules = DEFAULT_RULES,
                         rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """CO2 and noise of every sensor at whole UTC minutes of its corrected clock.

    A minute takes the values of a reading at exactly that time, else those on
    the straight line between the readings before and after it, if these are
    at most ``bridge_gap_s`` apart.  Nothing is estimated elsewhere.  ``dedup``
    is read several times, so it should be a stored table.
    """
    times = health.skew_corrected_times(dedup).select("msg_id", "corrected_ts")
    timed = materialize(_valid(dedup, refine_rules).select("msg_id", "sensor_id", *MEASURES).join(times, "msg_id"), "timed")
    at, before = epoch_micros("corrected_ts"), epoch_micros("prev_corrected_ts")
    exact = timed.filter(at % MICROS_PER_MINUTE == 0).select("sensor_id", F.col("corrected_ts").alias("minute"), *MEASURES)
    pairs = consecutive_pairs(timed, "sensor_id", ["corrected_ts", "msg_id"], ["corrected_ts", *MEASURES],
                              rules.bucket_seconds)
    first = F.floor(before / F.lit(MICROS_PER_MINUTE)) + 1
    last = F.ceil(at / F.lit(MICROS_PER_MINUTE)) - 1
    minutes = (pairs.filter((at - before <= int(rules.bridge_gap_s * MICROS_PER_SECOND)) & (first <= last))
               .withColumn("us", F.explode(F.sequence(first * MICROS_PER_MINUTE, last * MICROS_PER_MINUTE,
                                                      F.lit(MICROS_PER_MINUTE).cast("bigint")))))
    share = (F.col("us") - before) / (at - before)
    between = minutes.select("sensor_id", F.timestamp_micros("us").alias("minute"), *[
        (F.col(f"prev_{m}") + (F.col(m) - F.col(f"prev_{m}")) * share).alias(m) for m in MEASURES])
    return exact.unionByName(between)


# Reference statements in DuckDB; "dedup" holds de-duplicated readings and "dedup_silver" their valid part.
SPIKE_READINGS_SQL = """WITH v AS (
  SELECT msg_id, sensor_id, event_ts, unnest([{'measure': 'co2_ppm', 'value': co2_ppm},
    {'measure': 'noise_db', 'value': noise_db}], recursive := true)
  FROM dedup_silver WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL),
near AS (SELECT *, list(value) OVER (PARTITION BY sensor_id, measure ORDER BY event_ts
    ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW) AS others FROM v),
judged AS (SELECT * EXCLUDE (others), list_median(others) AS expected FROM near WHERE len(others) >= 3),
bar AS (SELECT sensor_id, measure, greatest(median(abs(value - expected)), 1) AS usual FROM judged GROUP BY ALL)
SELECT msg_id, measure, sensor_id, event_ts, value, expected, usual
FROM judged JOIN bar USING (sensor_id, measure) WHERE abs(value - expected) > 6 * usual + 0.01"""
# Every minute between a sensor's first and last reading looks up its neighbours.
SENSOR_MINUTE_SERIES_SQL = f"""WITH t AS (
  SELECT s.sensor_id, epoch_us(c.corrected_ts) AS us, s.co2_ppm, s.noise_db
  FROM dedup_silver s JOIN ({health.SKEW_CORRECTED_TIMES_SQL}) c USING (msg_id)),
m AS (SELECT sensor_id, unnest(range(-(-min(us) // 60000000), max(us) // 60000000 + 1)) * 60000000 AS us FROM t GROUP BY sensor_id),
b AS (SELECT m.sensor_id, m.us, t.us AS u0, t.co2_ppm AS c0, t.noise_db AS n0
  FROM m ASOF JOIN t ON m.sensor_id = t.sensor_id AND m.us >= t.us),
a AS (SELECT b.*, t.us AS u1, t.co2_ppm AS c1, t.noise_db AS n1
  FROM b ASOF JOIN t ON b.sensor_id = t.sensor_id AND b.us <= t.us)
SELECT sensor_id, make_timestamptz(us) AS minute,
  CASE WHEN u0 = us THEN c0 ELSE c0 + (c1 - c0) * ((us - u0) / (u1 - u0)) END AS co2_ppm,
  CASE WHEN u0 = us THEN n0 ELSE n0 + (n1 - n0) * ((us - u0) / (u1 - u0)) END AS noise_db
FROM a WHERE u0 = us OR u1 - u0 <= 300000000"""
