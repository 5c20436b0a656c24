"""The continuously running pipeline: every layer job started together over one table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.config import DEFAULT_RULES, RefineRules
from aerolake.sources.tables import Lake, ensure_folder, stream_table
from aerolake.streaming import jobs


def start_pipeline(spark: SparkSession, lake: Lake, messages: DataFrame, trigger: dict | None = None,
                   rules: RefineRules = DEFAULT_RULES, with_quarantine: bool = True,
                   ingest_trigger: dict | None = None) -> list[StreamingQuery]:
    """Start ingest, refine (with rejects), Gold and optionally quarantine as concurrent queries.

    Each job reads the table the previous one writes and owns its own
    checkpoint, so any of them can be stopped, restarted or rebuilt alone.
    Returns the running queries, upstream first; a caller that runs the
    pipeline indefinitely waits with ``spark.streams.awaitAnyTermination()``.
    ``ingest_trigger`` lets the ingest job differ, for example
    ``{"availableNow": True}`` over a finite backlog of messages.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    for layer in ("bronze", "silver"):
        ensure_folder(spark, lake.table(layer))
    silver_schema = schemas.silver_schema_for(schemas.BRONZE_INGEST)
    queries = [jobs.ingest_bronze(messages, lake, ingest_trigger or trigger)]
    bronze = stream_table(spark, lake, "bronze", schemas.BRONZE_INGEST)
    queries.append(jobs.refine_silver(bronze, lake, rules, trigger))
    queries.append(jobs.quarantine_rejects(bronze, lake, rules, trigger))
    queries.append(jobs.summarize_gold(stream_table(spark, lake, "silver", silver_schema), lake, trigger))
    if with_quarantine:
        queries.append(jobs.quarantine_messages(messages, lake, ingest_trigger or trigger))
    return queries
