"""Judging raw messages: the first reason a message is unusable, or NULL.

The topic decides the expected wire shape: the flat topic expects a flat
object, the batch topic an array of element objects, and every other topic a
device object.  Reasons, in the order they are tested:

``invalid_json``   not JSON, or empty or blank text
``not_an_object``  other JSON (for a batch: not an array, or a non-object element)
``type_mismatch``  a numeric field holds anything but a number, null or "NaN",
                   or a device ``location`` is not an object
``bad_timestamp``  the timestamp is absent, null or not accepted by the
                   event-time rule
``missing_field``  a measure that refinement requires is absent or null

A batch takes the reason of its first failing element, in array order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.config import BATCH_TOPIC, FLAT_TOPIC
from aerolake.functions.json import FROM_JSON_OPTIONS, array_elements, is_json, is_json_array, is_json_object, finite_or_nan
from aerolake.functions.time import parse_event_time, utc_day

REASONS = ("invalid_json", "not_an_object", "type_mismatch", "bad_timestamp", "missing_field")

# Numeric fields and required measures of each shape, as JSON paths.
DEVICE_NUMERIC = ("$.temperature", "$.humidity", "$.co2_ppm", "$.noise_dba", "$.battery",
                  "$.location.lat", "$.location.lon")
DEVICE_REQUIRED = ("$.co2_ppm", "$.noise_dba", "$.temperature", "$.location.lat", "$.location.lon")
FLAT_NUMERIC = ("$.co2_ppm", "$.noise_db", "$.temperature_c", "$.latitude", "$.longitude")
FLAT_REQUIRED = FLAT_NUMERIC
BATCH_NUMERIC = ("$.temperature", "$.humidity")
BATCH_REQUIRED = ("$.temperature",)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _names(paths: tuple[str, ...]) -> list[str]:
    return [p[2:] for p in paths]


def _probe_schemas(fields: list[str], dtype: str) -> str:
    """DDL of a struct holding ``fields`` (``a.b`` nested one level) as ``dtype``."""
    top = [f for f in fields if "." not in f]
    nested: dict[str, list[str]] = {}
    for f in fields:
        if "." in f:
            parent, child = f.split(".", 1)
            nested.setdefault(parent, []).append(child)
    parts = [f"`{f}` {dtype}" for f in top]
    parts += [f"`{p}` struct<" + ", ".join(f"`{c}`: {dtype}" for c in cs) + ">" for p, cs in nested.items()]
    return ", ".join(parts)


def _get(struct: Column, name: str) -> Column:
    col = struct
    for part in name.split("."):
        col = col[part]
    return col


def _typed_reads(text: Column, numeric: tuple[str, ...], required: tuple[str, ...],
                 location_is_object: bool, when: Column, prefix: str) -> list[Column]:
    """Columns holding two typed reads of a JSON object (only where ``when`` holds).

    Read as text, a field is NULL exactly when absent or null; read as a
    number it is also NULL when it holds anything but a number or the string
    "NaN".  They are separate columns so each read runs once per row.
    """
    numeric_names = _names(numeric)
    text_names = sorted(set(numeric_names + _names(required) + ["timestamp"]))
    reads = [
        F.when(when, F.from_json(text, _probe_schemas(text_names, "string"), FROM_JSON_OPTIONS)).alias(prefix + "t"),
        F.when(when, F.from_json(text, _probe_schemas(numeric_names, "double"), FROM_JSON_OPTIONS)).alias(prefix + "n"),
    ]
    if location_is_object:
        reads.append(F.when(when, F.from_json(text, "`location` string", FROM_JSON_OPTIONS)["location"])
                     .alias(prefix + "loc"))
    return reads


def _shape_reason(numeric: tuple[str, ...], required: tuple[str, ...], location_is_object: bool,
                  prefix: str) -> Column:
    """Reason from the typed reads: a field is mistyped when read as text but not as a number."""
    as_text, as_number = F.col(prefix + "t"), F.col(prefix + "n")
    numeric_names = _names(numeric)
    bad = [_get(as_text, n).isNotNull() & finite_or_nan(_get(as_number, n)).isNull() for n in numeric_names]
    if location_is_object:
        # Any non-null location reads as text; read as a struct it is NULL unless an object.
        bad.append(F.col(prefix + "loc").isNotNull() & as_text["location"].isNull())
    missing = [_get(as_text, n).isNull() for n in _names(required)]
    ts_ok = parse_event_time(as_text["timestamp"]).isNotNull()
    return (F.when(_any(bad), "type_mismatch")
            .when(~ts_ok, "bad_timestamp")
            .when(_any(missing), "missing_field"))


def _not_object_reason(text: Column) -> Column:
    return F.when(~is_json(text), "invalid_json").otherwise("not_an_object")


def judge_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` to every message: the first reason it is unusable, else NULL.

    Flat and device messages are judged in place with native JSON readers:
    an object test, then two typed reads of the object.  The elements of batch
    arrays are judged the same way within their row, and the first failing one
    counts, so nothing is shuffled.  Validity of text that is not an object is
    only parsed for those rare rows.
    """
    cols = messages.columns
    payload = F.col("payload")
    single = (messages.filter(F.col("topic").isNull() | (F.col("topic") != BATCH_TOPIC))
              .withColumn("_obj", is_json_object(payload)))
    flat = F.col("_obj") & (F.col("topic") == FLAT_TOPIC)
    device = F.col("_obj") & ~(F.col("topic") == FLAT_TOPIC)
    staged = single.select("*", *_typed_reads(payload, FLAT_NUMERIC, FLAT_REQUIRED, False, flat, "_f"),
                           *_typed_reads(payload, DEVICE_NUMERIC, DEVICE_REQUIRED, True, device, "_d"))
    reason = (F.when(~F.col("_obj"), _not_object_reason(payload))
              .when(F.col("topic") == FLAT_TOPIC, _shape_reason(FLAT_NUMERIC, FLAT_REQUIRED, False, "_f"))
              .otherwise(_shape_reason(DEVICE_NUMERIC, DEVICE_REQUIRED, True, "_d")))
    judged_single = staged.select(*cols, reason.alias("reason"))

    batches = messages.filter(F.col("topic") == BATCH_TOPIC)
    judged_batch = batches.select(*cols, _inline_batch_reason(payload).alias("reason"))
    return _barrier(judged_single.unionByName(judged_batch))


def _read_element(e: Column) -> Column:
    """One batch element, given as JSON text, read as text and as numbers."""
    names = _names(BATCH_NUMERIC)
    text_names = sorted(set(names + _names(BATCH_REQUIRED) + ["timestamp"]))
    return F.struct(
        F.coalesce(e.startswith("{"), F.lit(False)).alias("object"),
        F.from_json(e, _probe_schemas(text_names, "string"), FROM_JSON_OPTIONS).alias("text"),
        F.from_json(e, _probe_schemas(names, "double"), FROM_JSON_OPTIONS).alias("number"))


def _element_reason(read: Column) -> Column:
    """Reason of one batch element from its typed reads (used inside ``transform``)."""
    as_text, as_number = read["text"], read["number"]
    bad = _any([as_text[n].isNotNull() & finite_or_nan(as_number[n]).isNull() for n in _names(BATCH_NUMERIC)])
    missing = _any([as_text[n].isNull() for n in _names(BATCH_REQUIRED)])
    return (F.when(~read["object"], "not_an_object")
            .when(bad, "type_mismatch")
            .when(parse_event_time(as_text["timestamp"]).isNull(), "bad_timestamp")
            .when(missing, "missing_field"))


def _inline_batch_reason(payload: Column) -> Column:
    """Reason of a batch array, computed within the row.

    Elements are read in a step of their own: within ``transform`` an
    expression is evaluated anew wherever it is used.
    """
    reads = F.transform(array_elements(payload), _read_element)
    first = F.get(F.filter(F.transform(reads, _element_reason), lambda r: r.isNotNull()), 0)
    return F.when(~is_json_array(payload), _not_object_reason(payload)).otherwise(first)


def _barrier(judged: DataFrame) -> DataFrame:
    """Pass ``reason`` through a generator.

    A filter on ``reason`` is never pushed below a generator's output, so it
    cannot copy the judging expressions into its condition and run them twice.
    """
    others = [c for c in judged.columns if c != "reason"]
    return judged.select(*others, F.inline(F.array(F.struct(F.col("reason").alias("reason")))))


def quarantine_payloads(messages: DataFrame) -> DataFrame:
    """Every message with the first reason it is unusable (NULL when it is usable)."""
    return judge_messages(messages).select("msg_id", "topic", "payload", "reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Unusable messages only, with arrival time, raw text and reason: the quarantine table."""
    return (judge_messages(messages).filter(F.col("reason").isNotNull())
            .select("msg_id", "topic", "arrival_ts", "payload", "reason"))


def quarantine_daily_counts(messages: DataFrame) -> DataFrame:
    """Rejected messages per UTC arrival day and reason."""
    return (
        rejected_messages(messages)
        .groupBy(utc_day("arrival_ts").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def _duck_reason(doc: str, numeric: tuple[str, ...], required: tuple[str, ...], location: bool) -> str:
    """DuckDB statement of the reason for a document known to be valid JSON."""
    from aerolake.operators.ingest import _duck_value
    from aerolake.operators.refine import event_ts_sql

    def t(p):
        return f"json_type({doc}, '{p}')"

    def ok(p):
        return (f"({t(p)} IS NULL OR {t(p)} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
                f"OR ({t(p)} = 'VARCHAR' AND json_extract_string({doc}, '{p}') = 'NaN'))")

    bad = [f"NOT {ok(p)}" for p in numeric]
    if location:
        bad.append(f"coalesce({t('$.location')} NOT IN ('NULL', 'OBJECT'), false)")
    missing = [f"coalesce({t(p)}, 'NULL') = 'NULL'" for p in required]
    ts = event_ts_sql(_duck_value(doc, "$.timestamp", "string"))
    return (f"CASE WHEN json_type({doc}) <> 'OBJECT' THEN 'not_an_object' WHEN {' OR '.join(bad)} THEN 'type_mismatch' "
            f"WHEN ({ts}) IS NULL THEN 'bad_timestamp' WHEN {' OR '.join(missing)} THEN 'missing_field' END")


# Every message with its reason, in DuckDB.
QUARANTINE_PAYLOADS_SQL = f"""WITH m AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM sensor_messages),
el AS (SELECT msg_id, topic, broker_partition, broker_offset, unnest(elems) AS e, unnest(range(len(elems))) AS pos
  FROM (SELECT *, CAST(doc AS JSON[]) AS elems FROM m WHERE topic = 'readings.batch.v1' AND json_type(doc) = 'ARRAY')),
er AS (SELECT msg_id, topic, broker_partition, broker_offset, arg_min(r, pos) FILTER (WHERE r IS NOT NULL) AS r
  FROM (SELECT *, {_duck_reason("e", BATCH_NUMERIC, BATCH_REQUIRED, False)} AS r FROM el)
  GROUP BY msg_id, topic, broker_partition, broker_offset)
SELECT m.msg_id, m.topic, m.payload, m.arrival_ts, CASE WHEN m.doc IS NULL THEN 'invalid_json'
  WHEN m.topic = 'readings.flat.v1' THEN {_duck_reason("m.doc", FLAT_NUMERIC, FLAT_REQUIRED, False)}
  WHEN m.topic = 'readings.batch.v1' THEN CASE WHEN json_type(m.doc) <> 'ARRAY' THEN 'not_an_object' ELSE er.r END
  ELSE {_duck_reason("m.doc", DEVICE_NUMERIC, DEVICE_REQUIRED, True)} END AS reason
FROM m LEFT JOIN er USING (msg_id, topic, broker_partition, broker_offset)"""
_JUDGED_SQL = QUARANTINE_PAYLOADS_SQL
QUARANTINE_PAYLOADS_SQL = f"SELECT msg_id, topic, payload, reason FROM ({_JUDGED_SQL})"

QUARANTINE_DAILY_COUNTS_SQL = f"""SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, reason, count(*) AS messages
FROM ({_JUDGED_SQL}) WHERE reason IS NOT NULL GROUP BY ALL"""

REJECTED_MESSAGES_SQL = f"""SELECT msg_id, topic, arrival_ts, payload, reason
FROM ({_JUDGED_SQL}) WHERE reason IS NOT NULL"""
