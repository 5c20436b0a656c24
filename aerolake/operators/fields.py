"""Which fields and value types the messages really carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.config import BATCH_TOPIC, FLAT_TOPIC
from aerolake.functions.json import is_json

# JSON type by the first word of a VARIANT's schema.
JSON_TYPES = {"STRING": "string", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number",
              "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def _members(value: Column) -> Column:
    """Entries (``key, value``) of a VARIANT object; empty for any other value."""
    return F.coalesce(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                      F.array().cast("array<struct<key:string,value:variant>>"))


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.element_at(F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair]), kind)


def _listed(prefix: Column | None, members: Column) -> Column:
    def one(member: Column) -> Column:
        name = member["key"] if prefix is None else F.concat(prefix, F.lit("."), member["key"])
        return F.struct(name.alias("field"), _json_type(member["value"]).alias("json_type"))
    return F.transform(members, one)


def _fields_of(value: Column) -> Column:
    """Fields of one object and, named ``parent.child``, of the objects directly inside it."""
    members = _members(value)
    nested = F.flatten(F.transform(members, lambda m: _listed(m["key"], _members(m["value"]))))
    return F.concat(_listed(None, members), nested)


def payload_field_report(messages: DataFrame) -> DataFrame:
    """Messages, first and last arrival per wire shape, field and JSON type.

    Nothing is declared ahead: a payload is parsed once to VARIANT and its
    members are listed as they are, names kept exactly.  Payloads that are an
    object are listed, and each object element of those that are an array.
    Repeats within one message are removed inside its row, so the only shuffle
    carries partial counts per field.  An object that repeats a name adds
    nothing, and so does text that is not JSON.
    """
    topic = F.col("topic")
    shape = F.when(topic == FLAT_TOPIC, "flat").when(topic == BATCH_TOPIC, "batch").otherwise("device")
    parsed = messages.select(shape.alias("shape"), "arrival_ts",
                             F.when(is_json(F.col("payload")), F.try_parse_json("payload")).alias("v"))
    objects = F.coalesce(F.try_variant_get("v", "$", "array<variant>"), F.array("v"))
    found = F.array_distinct(F.flatten(F.transform(objects, _fields_of)))
    return (parsed.filter(F.col("v").isNotNull())
            .select("shape", "arrival_ts", F.inline(found))
            .groupBy("shape", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_seen"),
                 F.max("arrival_ts").alias("last_seen")))
