"""Aggregates over Silver: the Gold zone-hour summary and its dated and sensor forms.

Every summary is a single hash aggregation with map-side partial aggregates,
so the only shuffle carries one partial row per group and task.  That also
absorbs skew: a hot zone (``unknown`` holds most rows) costs no more to
shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.time import utc_day, utc_hour_start

GOLD_KEYS = ("zone", "hour")


def _measures():
    return [F.avg("co2_ppm").alias("avg_co2"), F.avg("noise_db").alias("avg_noise"),
            F.count(F.lit(1)).alias("record_count")]


def zone_hourly_summary(silver: DataFrame) -> DataFrame:
    """Gold: mean CO2, mean noise and reading count per zone and hour of day, dates pooled.

    A NULL hour (unparseable event time) is a group of its own.
    """
    return silver.groupBy(*GOLD_KEYS).agg(*_measures())


def zone_hour_counts(silver: DataFrame) -> DataFrame:
    """Readings per zone and hour, sorted by zone then hour (NULL hour first)."""
    return silver.groupBy(*GOLD_KEYS).agg(F.count(F.lit(1)).alias("count")).orderBy(*GOLD_KEYS)


def zone_counts(silver: DataFrame) -> DataFrame:
    """Readings per zone."""
    return silver.groupBy("zone").agg(F.count(F.lit(1)).alias("count"))


def windowed_zone_summary(silver: DataFrame, size: str = "1 hour") -> DataFrame:
    """The Gold measures per zone and dated tumbling window of event time.

    Rows without an event time have no window and are left out.  Works on a
    stream too, where the caller adds a watermark first.
    """
    return (
        silver.filter(F.col("event_ts").isNotNull())
        .groupBy("zone", F.window("event_ts", size).alias("w"))
        .agg(*_measures())
        .select("zone", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "avg_co2", "avg_noise", "record_count")
    )


def zone_exceedance_hours(silver: DataFrame, co2_limit: float = 800.0, noise_limit: float = 70.0) -> DataFrame:
    """Dated UTC hours in which a zone's mean CO2 or mean noise reached a limit.

    Built on the dated zone windows, so one hour of high readings on average
    raises an alert where a single loud or stuffy reading would not.  The
    default limits are the bounds above which a reading is high impact.
    """
    windows = windowed_zone_summary(silver)
    return (windows.filter((F.col("avg_co2") >= co2_limit) | (F.col("avg_noise") >= noise_limit))
            .select("zone", "window_start", "window_end", "avg_co2", "avg_noise", "record_count",
                    (F.col("avg_co2") >= co2_limit).alias("co2_exceeded"),
                    (F.col("avg_noise") >= noise_limit).alias("noise_exceeded")))


def zone_daily_summary(silver: DataFrame) -> DataFrame:
    """The Gold measures per zone and UTC calendar day of event time."""
    return (silver.filter(F.col("event_ts").isNotNull())
            .groupBy("zone", utc_day("event_ts").alias("day")).agg(*_measures()))


def zone_time_of_day_summary(silver: DataFrame) -> DataFrame:
    """The Gold measures per zone and part of day; NULL hours count as night."""
    return silver.groupBy("zone", "time_of_day").agg(*_measures())


def pollution_mix_by_zone(silver: DataFrame) -> DataFrame:
    """Readings and share of each pollution category within each zone.

    The share's denominator is a window over the already aggregated table
    (at most zones x categories rows), never over readings.
    """
    counts = silver.groupBy("zone", "pollution_category").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("zone"))
    return counts.withColumn("share", F.col("readings") / total)


def sensor_hourly_rollup(silver: DataFrame) -> DataFrame:
    """Per-sensor statistics for each dated UTC hour of event time."""
    return (
        silver.filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("sensor_id", utc_hour_start("event_ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.avg("co2_ppm").alias("avg_co2"), F.min("co2_ppm").alias("min_co2"),
             F.max("co2_ppm").alias("max_co2"), F.avg("noise_db").alias("avg_noise"),
             F.max("noise_db").alias("max_noise"), F.avg("temperature_c").alias("avg_temperature"))
    )


def co2_quantiles_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of CO2 per zone and hour, from mergeable sketches.

    ``percentile_approx`` keeps a bounded-size summary per group that merges
    across tasks, so a hot group never gathers its values in one place.  Rank
    error is at most ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("co2_ppm", [0.5, 0.9, 0.99], accuracy)
    return (silver.groupBy(*GOLD_KEYS)
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select(*GOLD_KEYS, "readings", F.col("q")[0].alias("p50_co2"),
                    F.col("q")[1].alias("p90_co2"), F.col("q")[2].alias("p99_co2")))


def distinct_sensors_approx(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct sensors per zone and UTC day, by HyperLogLog sketches.

    ``precision`` is the base-2 logarithm of a sketch's size; 14 gives a standard
    error under 1%, and small groups are counted almost exactly.
    """
    return (
        silver.filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("zone", utc_day("event_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", precision)).alias("sensors"))
    )


# Reference statements in DuckDB over a relation named "silver".
ZONE_HOURLY_SUMMARY_SQL = """SELECT zone, hour, avg(co2_ppm) AS avg_co2, avg(noise_db) AS avg_noise,
  count(*) AS record_count FROM silver GROUP BY zone, hour"""
ZONE_HOUR_COUNTS_SQL = """SELECT zone, hour, count(*) AS count FROM silver GROUP BY zone, hour
  ORDER BY zone, hour NULLS FIRST"""
ZONE_COUNTS_SQL = "SELECT zone, count(*) AS count FROM silver GROUP BY zone"
WINDOWED_ZONE_SUMMARY_SQL = """SELECT zone, make_timestamptz(epoch_us(event_ts) // 3600000000 * 3600000000) AS window_start,
  make_timestamptz(epoch_us(event_ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
  avg(co2_ppm) AS avg_co2, avg(noise_db) AS avg_noise, count(*) AS record_count
  FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL"""
ZONE_DAILY_SUMMARY_SQL = """SELECT zone, CAST(timezone('UTC', event_ts) AS DATE) AS day,
  avg(co2_ppm) AS avg_co2, avg(noise_db) AS avg_noise, count(*) AS record_count
  FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL"""
ZONE_TIME_OF_DAY_SUMMARY_SQL = """SELECT zone, time_of_day, avg(co2_ppm) AS avg_co2,
  avg(noise_db) AS avg_noise, count(*) AS record_count FROM silver GROUP BY ALL"""
POLLUTION_MIX_BY_ZONE_SQL = """SELECT zone, pollution_category, count(*) AS readings,
  count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share FROM silver GROUP BY zone, pollution_category"""
SENSOR_HOURLY_ROLLUP_SQL = """SELECT sensor_id,
  make_timestamptz(epoch_us(event_ts) // 3600000000 * 3600000000) AS hour_start, count(*) AS readings,
  avg(co2_ppm) AS avg_co2, min(co2_ppm) AS min_co2, max(co2_ppm) AS max_co2,
  avg(noise_db) AS avg_noise, max(noise_db) AS max_noise, avg(temperature_c) AS avg_temperature
  FROM silver WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""
ZONE_EXCEEDANCE_HOURS_SQL = f"""SELECT *, avg_co2 >= 800 AS co2_exceeded, avg_noise >= 70 AS noise_exceeded
  FROM ({WINDOWED_ZONE_SUMMARY_SQL}) WHERE avg_co2 >= 800 OR avg_noise >= 70"""
