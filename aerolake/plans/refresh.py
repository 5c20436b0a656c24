"""One complete batch run over raw messages of every wire shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_RULES, RefineRules
from aerolake.functions.time import utc_hour_start
from aerolake.operators import health, ingest, quarantine, refine
from aerolake.sources.tables import (Lake, fresh_lake, load_table, materialize, newest_version, read_table,
                                     write_snapshot)

LAYERS = ("quarantine", "bronze", "silver", "zone_hours")


def _each_reading_once(bronze: DataFrame) -> DataFrame:
    """Readings with a place, resent device readings reduced to their first arrival."""
    readings = bronze.filter(F.col("shape") != "batch").drop("shape", "pos")
    resendable = F.col("sensor_id").isNotNull()
    once = health.deduplicate_readings(readings.filter(resendable)).drop("event_ts")
    return once.unionByName(readings.filter(~resendable))


def _dated_summary(silver: DataFrame) -> DataFrame:
    return (silver.filter(F.col("event_ts").isNotNull())
            .groupBy("zone", utc_hour_start("event_ts").alias("window_start"))
            .agg(F.avg("co2_ppm").alias("avg_co2"), F.avg("noise_db").alias("avg_noise"),
                 F.count(F.lit(1)).alias("record_count"), F.count_distinct("sensor_id").alias("sensors")))


def refresh_layers(messages: DataFrame, lake: Lake, rules: RefineRules = DEFAULT_RULES) -> None:
    """Write quarantine, Bronze, Silver and the dated zone summary from all ``messages``.

    Broker records that landed twice count once.  Each message is judged once;
    unusable ones go to quarantine with their reason and the rest to Bronze,
    in all three shapes.  Batch readings have no place and stop there.  Every
    layer is made from the table before it.  All four tables get one new
    version number, higher than any before, and the summary comes last: a run
    that failed leaves the last complete summary in place, and a repeated run
    gives the same rows.
    """
    spark = messages.sparkSession
    version = 1 + max(newest_version(spark, lake, name) for name in LAYERS)
    records = messages.dropDuplicates(["topic", "broker_partition", "broker_offset"])
    judged = materialize(quarantine.judge_messages(records), "judged")

    def store(df: DataFrame, name: str) -> DataFrame:
        write_snapshot(df, lake, name, version)
        return read_table(spark, lake, name)

    store(judged.filter("reason IS NOT NULL").select("msg_id", "topic", "arrival_ts", "payload", "reason"), "quarantine")
    bronze = store(ingest.unified_bronze(judged.filter("reason IS NULL").drop("reason")), "bronze")
    silver = store(refine.silver_readings(_each_reading_once(bronze), rules), "silver")
    store(_dated_summary(silver), "zone_hours")


def fleet_layers_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The dated zone summary of a complete run over the landed messages."""
    lake = fresh_lake(spark, "fleet-layers")
    refresh_layers(load_table(spark, folder, "sensor_messages"), lake)
    return read_table(spark, lake, "zone_hours")


# The summary straight from the messages, in DuckDB.
FLEET_LAYERS_REFRESH_SQL = f"""WITH sensor_messages AS (
  SELECT DISTINCT ON (topic, broker_partition, broker_offset) * FROM sensor_messages),
usable AS (SELECT msg_id FROM ({quarantine.QUARANTINE_PAYLOADS_SQL}) WHERE reason IS NULL),
readings AS (SELECT *, {refine.EVENT_TS_SQL} AS event_ts FROM ({ingest.UNIFIED_BRONZE_SQL})
  WHERE shape <> 'batch' AND msg_id IN (SELECT msg_id FROM usable)),
once AS (SELECT * FROM readings QUALIFY sensor_id IS NULL OR event_ts IS NULL
  OR row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY arrival_ts, msg_id) = 1)
SELECT zone, make_timestamptz(epoch_us(event_ts) // 3600000000 * 3600000000) AS window_start,
  avg(co2_ppm) AS avg_co2, avg(noise_db) AS avg_noise, count(*) AS record_count, count(DISTINCT sensor_id) AS sensors
FROM ({refine.silver_sql("once")}) WHERE event_ts IS NOT NULL GROUP BY ALL"""
