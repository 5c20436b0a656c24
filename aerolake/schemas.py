"""Declared schemas of the wire shapes and the layers.

Schemas are fixed: they are declared once here and never inferred, so a stream
can start on an empty folder and a malformed message can never widen a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed broker records, one row per message.
MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("broker_partition", T.IntegerType()),
    T.StructField("broker_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Flat reading object, the shape the Bronze table is declared with.
FLAT_PAYLOAD = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("co2_ppm", T.DoubleType()),
    T.StructField("noise_db", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Nested device object.
DEVICE_PAYLOAD = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("co2_ppm", T.DoubleType()),
    T.StructField("noise_dba", T.DoubleType()),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("battery", T.IntegerType()),
    T.StructField("fw", T.StringType()),
])

# One element of a batch array.
BATCH_ELEMENT = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

# Bronze table as landed from the flat shape by the ingest stream.
BRONZE_INGEST = T.StructType(
    [MESSAGES["msg_id"], MESSAGES["topic"], MESSAGES["arrival_ts"]] + list(FLAT_PAYLOAD.fields)
)

# Bronze readings with sensor identity, as kept for fleet-health work.
BRONZE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("co2_ppm", T.DoubleType()),
    T.StructField("noise_db", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# Device payloads already parsed to columns.
DEVICE_COLUMNS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
] + list(DEVICE_PAYLOAD.fields))

# Columns that refinement adds to a Bronze row.
SILVER_EXTRA = T.StructType([
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("pollution_category", T.StringType()),
    T.StructField("zone", T.StringType()),
])

SILVER = T.StructType(list(BRONZE.fields) + list(SILVER_EXTRA.fields))

GOLD = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("avg_co2", T.DoubleType()),
    T.StructField("avg_noise", T.DoubleType()),
    T.StructField("record_count", T.LongType()),
])


def silver_schema_for(bronze: T.StructType) -> T.StructType:
    """Silver schema for a Bronze table of any column set."""
    return T.StructType(list(bronze.fields) + list(SILVER_EXTRA.fields))


def _struct(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in ddl])


_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()

# Layers written by the streaming jobs.
DEVICE_BRONZE = _struct([("msg_id", _L), ("arrival_ts", _TS), ("sensor_id", _S), ("timestamp", _S),
                         ("co2_ppm", _D), ("noise_db", _D), ("temperature_c", _D), ("latitude", _D),
                         ("longitude", _D), ("humidity", _D), ("battery", _I), ("fw", _S)])
BATCH_BRONZE = _struct([("msg_id", _L), ("arrival_ts", _TS), ("pos", _I), ("sensor_id", _S), ("timestamp", _S),
                        ("temperature_c", _D), ("humidity", _D), ("co2_ppm", _D), ("noise_db", _D),
                        ("latitude", _D), ("longitude", _D)])
QUARANTINE = _struct([("msg_id", _L), ("topic", _S), ("arrival_ts", _TS), ("payload", _S), ("reason", _S)])
DOMAIN = _struct([("msg_id", _L), ("site", _S), ("domain", _S), ("sensor_id", _S), ("arrival_ts", _TS),
                  ("payload", _S)])
ZONE_WINDOWS = _struct([("zone", _S), ("window_start", _TS), ("window_end", _TS), ("avg_co2", _D),
                        ("avg_noise", _D), ("record_count", _L)])
SENSOR_STATE = _struct([("sensor_id", _S), ("event_ts", _TS), ("msg_id", _L), ("co2_ppm", _D), ("noise_db", _D),
                        ("temperature_c", _D), ("latitude", _D), ("longitude", _D), ("zone", _S),
                        ("pollution_category", _S), ("readings", _L)])
REJECTS = _struct([("msg_id", _L), ("sensor_id", _S), ("timestamp", _S), ("co2_ppm", _D), ("noise_db", _D),
                   ("reason", _S)])
