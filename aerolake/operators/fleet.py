"""Fleet reports over de-duplicated readings: uptime per day and bias against other sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_HEALTH, DEFAULT_RULES, HealthRules, RefineRules
from aerolake.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros, utc_day, utc_hour_start
from aerolake.operators import health, refine
from aerolake.sources.tables import materialize


def missed_reports_daily(gaps: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """``sensor_id, day, missed``: the missed reports of each gap on the days they were due.

    Report ``k`` of a gap was due ``k`` intervals after its start.  Which ``k``
    fall on a day follows from the day's bounds, so a gap costs one row per
    day it covers, however many reports it missed.
    """
    step = int(rules.interval_s * MICROS_PER_SECOND)
    start = epoch_micros("gap_start")

    def day_of(us):
        return F.floor(us / F.lit(MICROS_PER_DAY))

    def due_before(us):
        """Reports of the gap due before the moment ``us``."""
        return F.least("missed", F.greatest(F.lit(0), F.ceil((us - F.col("start")) / F.lit(step)) - 1))

    days = gaps.filter("missed > 0").select("sensor_id", start.alias("start"), "missed", F.explode(F.sequence(
        day_of(start + step), day_of(start + F.col("missed") * step))).alias("d"))
    missed = due_before((F.col("d") + 1) * MICROS_PER_DAY) - due_before(F.col("d") * MICROS_PER_DAY)
    return days.select("sensor_id", F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                       missed.cast("bigint").alias("missed")).filter("missed > 0")


def sensor_uptime_daily(dedup: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """Readings, missed reports and their share per sensor and UTC day, silent days included.

    ``dedup`` is read twice, so it should be a stored table.
    """
    present = (dedup.filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
               .groupBy("sensor_id", utc_day("event_ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("readings")).withColumn("missed", F.lit(0).cast("bigint")))
    absent = missed_reports_daily(health.reporting_gaps(dedup, rules), rules).withColumn("readings", F.lit(0).cast("bigint"))
    return (present.unionByName(absent).groupBy("sensor_id", "day")
            .agg(F.sum("readings").alias("readings"), F.sum("missed").alias("missed"))
            .withColumn("uptime", F.col("readings") / (F.col("readings") + F.col("missed"))))


def sensor_bias(dedup: DataFrame, rules: RefineRules = DEFAULT_RULES) -> DataFrame:
    """Each sensor's mean CO2 and noise beside those of the other sensors of its zone in the same hours.

    The others' mean of an hour is the zone's sum without the sensor's own
    share, so sensors are never paired.  Hours without another sensor and the
    unknown zone compare with nothing.  All hours weigh the same.
    """
    silver = refine.silver_readings(dedup, rules).filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    own = materialize(silver.groupBy("sensor_id", "zone", utc_hour_start("event_ts").alias("hour_start"))
                      .agg(F.avg("co2_ppm").alias("co2"), F.avg("noise_db").alias("noise")), "sensor-hours")
    placed = own.filter(F.col("zone") != rules.unknown_zone)
    zone_hours = (placed.groupBy("zone", "hour_start")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("co2").alias("all_co2"), F.sum("noise").alias("all_noise"))
                  .filter("n > 1"))
    compared = (placed.join(zone_hours, ["zone", "hour_start"]).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("co2").alias("own_co2"), F.avg((F.col("all_co2") - F.col("co2")) / (F.col("n") - 1)).alias("others_co2"),
        F.avg("noise").alias("own_noise"),
        F.avg((F.col("all_noise") - F.col("noise")) / (F.col("n") - 1)).alias("others_noise")))
    return (own.select("sensor_id").distinct().join(compared, "sensor_id", "left")
            .withColumn("hours", F.coalesce("hours", F.lit(0).cast("bigint")))
            .select("sensor_id", "hours", "own_co2", "others_co2", "own_noise", "others_noise"))


# Reference statements in DuckDB; "dedup" holds de-duplicated readings and "dedup_silver" their valid part.
# Here every missed report is a row of its own.
SENSOR_UPTIME_DAILY_SQL = f"""SELECT sensor_id, day, CAST(sum(r) AS BIGINT) AS readings,
  CAST(sum(m) AS BIGINT) AS missed, sum(r) / sum(r + m) AS uptime
FROM (SELECT sensor_id, CAST(timezone('UTC', event_ts) AS DATE) AS day, 1 AS r, 0 AS m
      FROM dedup WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
  UNION ALL
  SELECT sensor_id, CAST(timezone('UTC', gap_start + to_seconds(10 * k)) AS DATE), 0, 1
  FROM (SELECT sensor_id, gap_start, unnest(range(1, missed + 1)) AS k FROM ({health.REPORTING_GAPS_SQL})))
GROUP BY ALL"""
SENSOR_BIAS_SQL = """WITH own AS (
  SELECT sensor_id, zone, epoch_us(event_ts) // 3600000000 AS h, avg(co2_ppm) AS co2, avg(noise_db) AS noise
  FROM dedup_silver WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL),
paired AS (
  SELECT a.sensor_id, a.zone, a.h, a.co2, a.noise, avg(b.co2) AS others_co2, avg(b.noise) AS others_noise
  FROM own a JOIN own b ON a.zone = b.zone AND a.h = b.h AND a.sensor_id <> b.sensor_id
  WHERE a.zone <> 'unknown' GROUP BY ALL)
SELECT s.sensor_id, count(p.h) AS hours, avg(p.co2) AS own_co2, avg(p.others_co2) AS others_co2,
  avg(p.noise) AS own_noise, avg(p.others_noise) AS others_noise
FROM (SELECT DISTINCT sensor_id FROM own) s LEFT JOIN paired p USING (sensor_id) GROUP BY ALL"""
