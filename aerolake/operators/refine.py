"""Bronze to Silver: validate, parse event time and label each reading.

The transform is a chain of narrow projections and filters that Catalyst
collapses into one whole-stage-codegen stage; the range filters are pushed
into the Parquet scan.  It is the same function for batch and for streaming.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_RULES, RefineRules
from aerolake.functions.labels import assign_zone, pollution_category, time_of_day
from aerolake.functions.time import EVENT_TIME_PATTERN, parse_event_time, utc_hour


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def drop_incomplete(df: DataFrame, required=DEFAULT_RULES.required) -> DataFrame:
    """Drop rows where any required measure is NULL or NaN (timestamp not required)."""
    return df.filter(reduce(lambda a, b: a & b, [_present(c) for c in required]))


def filter_ranges(df: DataFrame, ranges=DEFAULT_RULES.ranges) -> DataFrame:
    """Keep rows whose measures lie strictly inside their ranges."""
    for r in ranges:
        df = df.filter((F.col(r.column) > r.lo) & (F.col(r.column) < r.hi))
    return df


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts``, the device time text parsed by the event-time rule."""
    return df.withColumn("event_ts", parse_event_time(F.col("timestamp")))


def label_readings(df: DataFrame, rules: RefineRules = DEFAULT_RULES) -> DataFrame:
    """Add ``hour``, ``time_of_day``, ``pollution_category`` and ``zone``.

    Expects ``event_ts``; a NULL event time gives a NULL hour and ``night``.
    """
    return df.select(
        "*",
        utc_hour("event_ts").alias("hour"),
        time_of_day(utc_hour("event_ts"), rules.day_bands, rules.night_label).alias("time_of_day"),
        pollution_category("co2_ppm", "noise_db", rules.tiers, rules.top_tier).alias("pollution_category"),
        assign_zone("latitude", "longitude", rules.zones, rules.unknown_zone).alias("zone"),
    )


def is_valid(rules: RefineRules = DEFAULT_RULES) -> Column:
    """Predicate of a reading that refinement keeps."""
    conds = [_present(c) for c in rules.required]
    conds += [(F.col(r.column) > r.lo) & (F.col(r.column) < r.hi) for r in rules.ranges]
    return reduce(lambda a, b: a & b, conds)


def silver_readings(bronze: DataFrame, rules: RefineRules = DEFAULT_RULES) -> DataFrame:
    """The whole Bronze-to-Silver transform; every Bronze column is kept.

    Validation runs before the event time is parsed, so rows that are dropped
    never pay for the regular expressions.
    """
    kept = filter_ranges(drop_incomplete(bronze, rules.required), rules.ranges)
    return label_readings(with_event_time(kept), rules)


def rejection_reason(rules: RefineRules = DEFAULT_RULES) -> Column:
    """First refinement rule a row fails: incomplete, then each range in order; else NULL."""
    incomplete = ~reduce(lambda a, b: a & b, [_present(c) for c in rules.required])
    expr = F.when(incomplete, "incomplete")
    for r in rules.ranges:
        expr = expr.when(~((F.col(r.column) > r.lo) & (F.col(r.column) < r.hi)), r.reason)
    return expr


def rejected_readings(bronze: DataFrame, rules: RefineRules = DEFAULT_RULES) -> DataFrame:
    """Bronze rows that refinement drops, each with the first rule it fails.

    Flat-shape Bronze carries no sensor; its rejects have a NULL ``sensor_id``.
    """
    sensor = F.col("sensor_id") if "sensor_id" in bronze.columns else F.lit(None).cast("string")
    return (
        bronze.select("msg_id", sensor.alias("sensor_id"), "timestamp", "co2_ppm", "noise_db",
                      rejection_reason(rules).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def event_ts_sql(column: str = '"timestamp"') -> str:
    """DuckDB statement of the event-time rule, from the same pattern."""
    pat = EVENT_TIME_PATTERN.replace("'", "''")
    part = [f"regexp_extract({column}, '{pat}', {i})" for i in range(1, 5)]
    canonical = (f"{part[0]} || 'T' || coalesce(nullif({part[1]}, ''), '00:00')"
                 f" || coalesce(nullif({part[2]}, ''), ':00') || coalesce(nullif({part[3]}, ''), 'Z')")
    return f"CASE WHEN regexp_matches({column}, '{pat}') THEN try_cast({canonical} AS TIMESTAMPTZ) END"


# DuckDB statement of the event-time rule over a column named "timestamp".
EVENT_TS_SQL = event_ts_sql()

# Bronze rows with the parsed event time, in DuckDB.
BRONZE_WITH_EVENT_TS_SQL = f"SELECT *, {EVENT_TS_SQL} AS event_ts FROM bronze_readings"


def silver_sql(relation: str) -> str:
    """DuckDB statement of refinement over a relation of Bronze rows with ``event_ts``."""
    return f"""
SELECT *,
  CASE WHEN hour >= 5 AND hour < 12 THEN 'morning'
       WHEN hour >= 12 AND hour < 17 THEN 'afternoon'
       WHEN hour >= 17 AND hour < 21 THEN 'evening'
       ELSE 'night' END AS time_of_day,
  CASE WHEN co2_ppm < 400 AND noise_db < 50 THEN 'Clean & Quiet'
       WHEN co2_ppm < 800 AND noise_db < 70 THEN 'Moderate'
       ELSE 'High Impact' END AS pollution_category,
  CASE WHEN latitude BETWEEN 51.728e0 AND 51.730e0 AND longitude BETWEEN 5.360e0 AND 5.364e0 THEN 'residential'
       WHEN latitude BETWEEN 51.726e0 AND 51.728e0 AND longitude BETWEEN 5.360e0 AND 5.366e0 THEN 'industrial'
       WHEN latitude BETWEEN 51.729e0 AND 51.731e0 AND longitude BETWEEN 5.365e0 AND 5.368e0 THEN 'construction'
       ELSE 'unknown' END AS zone
FROM (
  SELECT *, CAST(((epoch_us(event_ts) // 3600000000) % 24 + 24) % 24 AS INTEGER) AS hour
  FROM {relation}
  WHERE co2_ppm IS NOT NULL AND NOT isnan(co2_ppm)
    AND noise_db IS NOT NULL AND NOT isnan(noise_db)
    AND temperature_c IS NOT NULL AND NOT isnan(temperature_c)
    AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND co2_ppm > 0 AND co2_ppm < 10000 AND noise_db > 10 AND noise_db < 150
)
"""


# Silver rows derived from bronze_readings: the refinement rules, in DuckDB.
SILVER_READINGS_SQL = silver_sql(f"({BRONZE_WITH_EVENT_TS_SQL})")

# Rejected Bronze rows with their first failing rule, in DuckDB.
REJECTED_READINGS_SQL = """
SELECT msg_id, sensor_id, "timestamp", co2_ppm, noise_db, reason FROM (
  SELECT *, CASE
    WHEN co2_ppm IS NULL OR isnan(co2_ppm) OR noise_db IS NULL OR isnan(noise_db)
      OR temperature_c IS NULL OR isnan(temperature_c) OR latitude IS NULL OR isnan(latitude)
      OR longitude IS NULL OR isnan(longitude) THEN 'incomplete'
    WHEN NOT (co2_ppm > 0 AND co2_ppm < 10000) THEN 'co2_out_of_range'
    WHEN NOT (noise_db > 10 AND noise_db < 150) THEN 'noise_out_of_range'
  END AS reason FROM bronze_readings) WHERE reason IS NOT NULL
"""
