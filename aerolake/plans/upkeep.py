"""The dated zone summary, kept current by folding in newly arrived readings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_RULES, RefineRules
from aerolake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, utc_day
from aerolake.operators import refine
from aerolake.sources.tables import Lake, fresh_lake, load_table, read_table, replace_partitions

# Sums per zone, hour and arrival day (one partition per arrival day), the summary
# made from them (one partition per day of event time) and the arrival days folded in.
PARTS, HOURS, FINISHED = "zone_hour_parts", "zone_hours", "zone_hours_finished"
PARTS_SCHEMA = "zone string, hour_no long, co2 double, noise double, readings long, arrival_day date"
HOURS_SCHEMA = ("zone string, avg_co2 double, avg_noise double, record_count long, first_arrival date, "
                "last_arrival date, arrival_days long, hour_no long, day_no long")


def _arrived(bronze: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Readings that arrived from ``first`` to ``last``, as a range that reaches the scan."""
    def moment(day: dt.date):
        return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY))
    return bronze.filter((F.col("arrival_ts") >= moment(first))
                         & (F.col("arrival_ts") < moment(last + dt.timedelta(days=1))))


def fold_in(bronze: DataFrame, lake: Lake, days: Sequence[dt.date], rules: RefineRules = DEFAULT_RULES) -> None:
    """Add the readings that arrived on ``days`` (whole UTC days) to the summary in ``lake``.

    Days folded in before are skipped.  The day's sums are written first, as
    partitions of their own, and the days of event time that they touch are
    then made anew from the sums of all arrivals; readings that arrived earlier
    are not read again.  Every step replaces partitions by what they should
    hold, so a run that stopped half-way is simply repeated.
    """
    spark = bronze.sparkSession
    finished = {r.arrival_day for r in read_table(spark, lake, FINISHED, "arrival_day date").collect()}
    days = sorted(set(days) - finished)
    if not days:
        return
    arrival_day = utc_day("arrival_ts")
    silver = refine.silver_readings(_arrived(bronze, days[0], days[-1]).filter(arrival_day.isin(days)), rules)
    parts = (silver.filter(F.col("event_ts").isNotNull())
             .groupBy("zone", F.floor(epoch_micros("event_ts") / MICROS_PER_HOUR).alias("hour_no"),
                      arrival_day.alias("arrival_day"))
             .agg(F.sum("co2_ppm").alias("co2"), F.sum("noise_db").alias("noise"), F.count(F.lit(1)).alias("readings")))
    replace_partitions(parts, lake, PARTS, "arrival_day")

    known = read_table(spark, lake, PARTS, PARTS_SCHEMA).withColumn("day_no", F.floor(F.col("hour_no") / 24))
    touched = known.filter(F.col("arrival_day").isin(days)).select("day_no").distinct()
    hours = (known.join(touched, "day_no", "left_semi").groupBy("zone", "hour_no", "day_no")
             .agg((F.sum("co2") / F.sum("readings")).alias("avg_co2"),
                  (F.sum("noise") / F.sum("readings")).alias("avg_noise"), F.sum("readings").alias("record_count"),
                  F.min("arrival_day").alias("first_arrival"), F.max("arrival_day").alias("last_arrival"),
                  F.count(F.lit(1)).alias("arrival_days")))
    replace_partitions(hours, lake, HOURS, "day_no")
    (spark.createDataFrame([(d,) for d in days], "arrival_day date").coalesce(1)
     .write.format(lake.fmt).mode("append").save(lake.table(FINISHED)))


def zone_hours(spark: SparkSession, lake: Lake) -> DataFrame:
    """The summary as it stands: one row per zone and dated UTC hour."""
    return read_table(spark, lake, HOURS, HOURS_SCHEMA).select(
        "zone", F.timestamp_micros(F.col("hour_no") * MICROS_PER_HOUR).alias("window_start"), "avg_co2", "avg_noise",
        "record_count", "first_arrival", "last_arrival", "arrival_days")


def zone_hours_upkeep(spark: SparkSession, folder: str, days_per_run: int = 7) -> DataFrame:
    """The dated zone summary after folding in all Bronze readings, oldest arrivals first.

    Runs cover ``days_per_run`` arrival days, or fewer, so that there are at
    least two runs wherever there are two days.  The days present are the only
    values brought to the driver.
    """
    bronze, lake = load_table(spark, folder, "bronze_readings"), fresh_lake(spark, "zone-hours")
    days = sorted(r.d for r in bronze.select(utc_day("arrival_ts").alias("d")).distinct().collect())
    step = max(1, min(days_per_run, len(days) // 2))
    for i in range(0, len(days), step):
        fold_in(bronze, lake, days[i:i + step])
    return zone_hours(spark, lake)


# The summary from all readings at once, over a relation "silver", in DuckDB.
ZONE_HOURS_SQL = """SELECT zone, make_timestamptz(epoch_us(event_ts) // 3600000000 * 3600000000) AS window_start,
  avg(co2_ppm) AS avg_co2, avg(noise_db) AS avg_noise, count(*) AS record_count,
  min(CAST(timezone('UTC', arrival_ts) AS DATE)) AS first_arrival,
  max(CAST(timezone('UTC', arrival_ts) AS DATE)) AS last_arrival,
  count(DISTINCT CAST(timezone('UTC', arrival_ts) AS DATE)) AS arrival_days
FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL"""
