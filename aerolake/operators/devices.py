"""Device inventory: firmware versions and battery levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def firmware_inventory(devices: DataFrame) -> DataFrame:
    """Distinct sensors and messages per firmware version (text trimmed of white space).

    Case and inner characters are kept, so ``V2.5.0`` and ``2.5.0`` differ;
    a NULL firmware is its own group.
    """
    version = F.regexp_replace(F.col("fw"), r"^\s+|\s+$", "")
    return devices.groupBy(version.alias("fw_version")).agg(
        F.count_distinct("sensor_id").alias("sensors"), F.count(F.lit(1)).alias("messages"))


def battery_status(devices: DataFrame) -> DataFrame:
    """Last contact, latest and lowest battery level and message count per device sensor.

    The latest level is the one of the newest message (arrival time, then
    ``msg_id``) that reports a level, taken with ``max_by`` in one aggregation.
    """
    latest_key = F.when(F.col("battery").isNotNull(), F.struct("arrival_ts", "msg_id"))
    return (devices.filter(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id")
            .agg(F.max("arrival_ts").alias("last_seen"),
                 F.max_by("battery", latest_key).alias("last_battery"),
                 F.min("battery").alias("min_battery"),
                 F.count(F.lit(1)).alias("messages")))


# Reference statements in DuckDB over device_payloads.
FIRMWARE_INVENTORY_SQL = r"""SELECT regexp_replace(fw, '^\s+|\s+$', '', 'g') AS fw_version,
  count(DISTINCT sensor_id) AS sensors, count(*) AS messages FROM device_payloads GROUP BY ALL"""
BATTERY_STATUS_SQL = """SELECT sensor_id, max(arrival_ts) AS last_seen,
  arg_max(battery, (arrival_ts, msg_id)) FILTER (WHERE battery IS NOT NULL) AS last_battery,
  min(battery) AS min_battery, count(*) AS messages
FROM device_payloads WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""
