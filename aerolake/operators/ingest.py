"""Messages to Bronze: decoding, parsing and mapping the three wire shapes.

All functions are ``DataFrame -> DataFrame`` and work unchanged on batch and
streaming frames.  They are narrow (no shuffle), so an ingest stage is a single
scan-parse-write pipeline per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.config import BATCH_TOPIC, FLAT_TOPIC
from aerolake.functions.json import array_elements, finite_or_nan, is_json_object, parse_struct


def decode_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Turn broker message bytes into text in ``payload``.

    A cast never throws on malformed UTF-8 (bad bytes become replacement
    characters), unlike ``decode``; text payloads are passed through.
    """
    if value_col not in df.columns:
        return df
    dtype = df.schema[value_col].dataType
    payload = F.col(value_col).cast("string") if isinstance(dtype, T.BinaryType) else F.col(value_col)
    return df.withColumn("payload", payload)


def parse_readings(df: DataFrame, schema: T.StructType = schemas.FLAT_PAYLOAD,
                   keep: tuple[str, ...] = ("msg_id", "topic", "arrival_ts")) -> DataFrame:
    """Parse each payload against the fixed flat reading schema and flatten it.

    One row per input row.  A payload that is not a JSON object gives NULL in
    every parsed field; an absent, null or mistyped field is NULL alone.
    Measures may also be named by the text "NaN", "Infinity" or "-INF".
    """
    parsed = F.when(is_json_object(F.col("payload")), parse_struct(F.col("payload"), schema))
    return df.select(*[F.col(c) for c in keep if c in df.columns],
                     *[parsed[f.name].alias(f.name) for f in schema.fields])


def bronze_readings(messages: DataFrame) -> DataFrame:
    """The whole message-to-Bronze transform: decode, then parse the flat shape."""
    return parse_readings(decode_messages(messages))


def normalize_device_payloads(df: DataFrame) -> DataFrame:
    """Map device-shape columns to Bronze names, keeping identity and device fields.

    ``noise_dba`` becomes ``noise_db`` unconverted, ``temperature`` becomes
    ``temperature_c`` and ``location`` is flattened; nothing is cleaned.
    """
    return df.select(
        "msg_id", "topic", "arrival_ts", "sensor_id", "timestamp", "co2_ppm",
        F.col("noise_dba").alias("noise_db"),
        F.col("temperature").alias("temperature_c"),
        F.col("location.lat").alias("latitude"),
        F.col("location.lon").alias("longitude"),
        "humidity", "battery", "fw",
    )


def _device_topic(topic: Column) -> Column:
    return ~topic.isin(FLAT_TOPIC, BATCH_TOPIC)


def device_readings(messages: DataFrame) -> DataFrame:
    """Device-topic messages whose payload is a JSON object, mapped to Bronze names.

    Fields are read by exact name; ``location`` that is absent, null or not an
    object leaves the position NULL, and ``battery`` must be a JSON integer.
    """
    msgs = decode_messages(messages).filter(_device_topic(F.col("topic")))
    p = parse_struct(F.col("payload"), schemas.DEVICE_PAYLOAD)
    loc = p["location"]
    return (
        msgs.filter(is_json_object(F.col("payload")))
        .select(
            "msg_id", "arrival_ts",
            p["sensor_id"].alias("sensor_id"),
            p["timestamp"].alias("timestamp"),
            finite_or_nan(p["co2_ppm"]).alias("co2_ppm"),
            finite_or_nan(p["noise_dba"]).alias("noise_db"),
            finite_or_nan(p["temperature"]).alias("temperature_c"),
            finite_or_nan(loc["lat"]).alias("latitude"),
            finite_or_nan(loc["lon"]).alias("longitude"),
            finite_or_nan(p["humidity"]).alias("humidity"),
            p["battery"].alias("battery"),
            p["fw"].alias("fw"),
        )
    )


def explode_batch_payloads(messages: DataFrame) -> DataFrame:
    """One reading per element of a batch-array message, with its 0-based ``pos``.

    A lone JSON object counts as an array of one; any other payload gives no
    rows, and an element that is not an object gives a row of NULL fields.
    Batch elements carry no CO2 or noise, so those are NULL.
    """
    msgs = decode_messages(messages).filter(F.col("topic") == BATCH_TOPIC)
    lone_object = F.when(is_json_object(F.col("payload")), F.array(F.col("payload")))
    elements = F.coalesce(array_elements(F.col("payload")), lone_object)
    exploded = msgs.select("msg_id", "arrival_ts", F.posexplode(elements).alias("pos", "element"))
    e = parse_struct(F.col("element"), schemas.BATCH_ELEMENT)
    null_double = F.lit(None).cast("double")
    return exploded.select(
        "msg_id", "arrival_ts", F.col("pos").cast("int").alias("pos"),
        e["sensor_id"].alias("sensor_id"),
        e["timestamp"].alias("timestamp"),
        finite_or_nan(e["temperature"]).alias("temperature"),
        finite_or_nan(e["humidity"]).alias("humidity"),
        null_double.alias("co2_ppm"),
        null_double.alias("noise_db"),
    )


def batch_readings(messages: DataFrame) -> DataFrame:
    """Batch elements under Bronze names (``temperature`` as ``temperature_c``), position NULL."""
    null_double = F.lit(None).cast("double")
    return explode_batch_payloads(messages).select(
        "msg_id", "arrival_ts", "pos", "sensor_id", "timestamp",
        F.col("temperature").alias("temperature_c"), "humidity",
        "co2_ppm", "noise_db", null_double.alias("latitude"), null_double.alias("longitude"),
    )


UNIFIED_COLUMNS = ("shape", "msg_id", "pos", "sensor_id", "timestamp", "co2_ppm", "noise_db",
                   "temperature_c", "latitude", "longitude", "humidity", "arrival_ts")


def unified_bronze(messages: DataFrame) -> DataFrame:
    """All three wire shapes in one Bronze-shaped table, tagged by ``shape``.

    The union is of three narrow branches over the same scan, so no shuffle is
    planned; each branch keeps its rows exactly as its own ingest defines them.
    """
    msgs = decode_messages(messages)
    null_s, null_d, null_i = (F.lit(None).cast(t) for t in ("string", "double", "int"))
    flat = (
        parse_readings(msgs.filter(F.col("topic") == FLAT_TOPIC)
                       .filter(is_json_object(F.col("payload"))))
        .select(F.lit("flat").alias("shape"), "msg_id", null_i.alias("pos"), null_s.alias("sensor_id"),
                "timestamp", "co2_ppm", "noise_db", "temperature_c", "latitude", "longitude",
                null_d.alias("humidity"), "arrival_ts")
    )
    device = device_readings(msgs).select(
        F.lit("device").alias("shape"), "msg_id", null_i.alias("pos"), "sensor_id", "timestamp",
        "co2_ppm", "noise_db", "temperature_c", "latitude", "longitude", "humidity", "arrival_ts")
    batch = batch_readings(msgs).select(F.lit("batch").alias("shape"), *UNIFIED_COLUMNS[1:])
    return flat.unionByName(device).unionByName(batch)


# Device payloads under Bronze names, in DuckDB.
NORMALIZE_DEVICE_PAYLOADS_SQL = """SELECT msg_id, topic, arrival_ts, sensor_id, "timestamp", co2_ppm,
  noise_dba AS noise_db, temperature AS temperature_c, location.lat AS latitude, location.lon AS longitude,
  humidity, battery, fw FROM device_payloads"""


def _duck_value(doc: str, path: str, kind: str) -> str:
    """DuckDB read of one JSON field with the landing rules of this module."""
    t = f"json_type({doc}, '{path}')"
    s = f"json_extract_string({doc}, '{path}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} WHEN {t} <> 'NULL' THEN CAST(json_extract({doc}, '{path}') AS VARCHAR) END"
    if kind == "named":  # infinities may be named too
        return (f"CASE WHEN {t} = 'VARCHAR' AND {s} IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) "
                f"WHEN {t} = 'VARCHAR' AND {s} IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) "
                f"ELSE {_duck_value(doc, path, 'double')} END")
    if kind == "double":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({s} AS DOUBLE) "
                f"WHEN {t} = 'VARCHAR' AND {s} = 'NaN' THEN CAST('NaN' AS DOUBLE) END")
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER) END"


def _duck_object(doc: str, fields: list[tuple[str, str, str]]) -> str:
    return ",\n  ".join(f"{_duck_value(doc, path, kind)} AS {name}" for name, path, kind in fields)


_VALID = "(SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM sensor_messages)"
_TS = '"timestamp"'
_FLAT_FIELDS = [(_TS, "$.timestamp", "string"), ("co2_ppm", "$.co2_ppm", "named"),
                ("noise_db", "$.noise_db", "named"), ("temperature_c", "$.temperature_c", "named"),
                ("latitude", "$.latitude", "named"), ("longitude", "$.longitude", "named")]
_DEVICE_FIELDS = [("sensor_id", "$.sensor_id", "string"), (_TS, "$.timestamp", "string"),
                  ("co2_ppm", "$.co2_ppm", "double"), ("noise_db", "$.noise_dba", "double"),
                  ("temperature_c", "$.temperature", "double"), ("latitude", "$.location.lat", "double"),
                  ("longitude", "$.location.lon", "double"), ("humidity", "$.humidity", "double"),
                  ("battery", "$.battery", "int"), ("fw", "$.fw", "string")]
_ELEMENT_FIELDS = [("sensor_id", "$.sensor_id", "string"), (_TS, "$.timestamp", "string"),
                   ("temperature", "$.temperature", "double"), ("humidity", "$.humidity", "double")]
_FLAT_DOC = "CASE WHEN json_type(doc) = 'OBJECT' THEN doc END"

def _flat_sql(where: str = "TRUE") -> str:
    return f"""SELECT msg_id, topic, arrival_ts,
  {_duck_object(_FLAT_DOC, _FLAT_FIELDS)}
FROM {_VALID} WHERE {where}"""


def _elements_sql(keep: str) -> str:
    return f"""SELECT {keep}, CAST(pos AS INTEGER) AS pos,
  {_duck_object("e", _ELEMENT_FIELDS)},
  CAST(NULL AS DOUBLE) AS co2_ppm, CAST(NULL AS DOUBLE) AS noise_db
FROM (SELECT {keep}, unnest(elems) AS e, unnest(range(len(elems))) AS pos FROM (
  SELECT {keep}, CASE WHEN json_type(doc) = 'ARRAY' THEN CAST(doc AS JSON[])
                      WHEN json_type(doc) = 'OBJECT' THEN [doc::JSON] END AS elems
  FROM {_VALID} WHERE topic = 'readings.batch.v1'))"""


# Flat-shape landing of every message, in DuckDB.
BRONZE_INGEST_SQL = _flat_sql()

# Device-topic object messages under Bronze names, in DuckDB.
DEVICE_READINGS_SQL = f"""SELECT msg_id, arrival_ts,
  {_duck_object("doc", _DEVICE_FIELDS)}
FROM {_VALID} WHERE topic NOT IN ('readings.flat.v1', 'readings.batch.v1') AND json_type(doc) = 'OBJECT'"""

# Batch-array elements, one row per element with its position, in DuckDB.
EXPLODE_BATCH_PAYLOADS_SQL = _elements_sql("msg_id")

# Batch elements under Bronze names, as the batch ingest stream lands them, in DuckDB.
BATCH_READINGS_SQL = f"""SELECT msg_id, arrival_ts, pos, sensor_id, "timestamp", temperature AS temperature_c,
  humidity, co2_ppm, noise_db, CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM ({_elements_sql("msg_id, arrival_ts")})"""

# All three shapes in one Bronze-shaped table, in DuckDB.
UNIFIED_BRONZE_SQL = f"""SELECT 'flat' AS shape, msg_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS sensor_id,
  "timestamp", co2_ppm, noise_db, temperature_c, latitude, longitude, CAST(NULL AS DOUBLE) AS humidity, arrival_ts
FROM ({_flat_sql("topic = 'readings.flat.v1' AND json_type(doc) = 'OBJECT'")})
UNION ALL
SELECT 'device', msg_id, CAST(NULL AS INTEGER), sensor_id, "timestamp", co2_ppm, noise_db, temperature_c,
  latitude, longitude, humidity, arrival_ts FROM ({DEVICE_READINGS_SQL})
UNION ALL
SELECT 'batch', msg_id, pos, sensor_id, "timestamp", co2_ppm, noise_db, temperature_c, latitude, longitude,
  humidity, arrival_ts FROM ({BATCH_READINGS_SQL})"""
