"""Streaming runs over a folder of source tables.

Each function starts the pipeline's streaming jobs over the source tables,
in a fresh table root under the cluster's shared checkpoint folder, runs them
until every layer has drained its input, and returns the resulting table as
a batch DataFrame.  Runs are finite (``availableNow``) unless a job has to
keep running while an upstream layer is still being written.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.config import DEFAULT_STREAM
from aerolake.functions.topics import topic_part
from aerolake.sources.replay import files_per_trigger, land_for_triggers, message_source
from aerolake.sources.tables import (Lake, ensure_table, fresh_lake, load_table, read_table,
                                     stream_source_table, stream_table)
from aerolake.operators import ingest, landing, quarantine, refine, summaries
from aerolake.plans.batch import over_layers
from aerolake.plans.pipeline import start_pipeline
from aerolake.streaming import jobs
from aerolake.streaming.sinks import drain

CONTINUOUS = {"processingTime": "1 second"}


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        exc = q.exception()
        if exc is not None:
            raise exc


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return stream_source_table(spark, folder, "sensor_messages", schemas.MESSAGES)


def _bronze_source(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return stream_source_table(spark, folder, "bronze_readings", schemas.BRONZE, max_files)


def ingest_bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages streamed into the Bronze layer under the flat reading schema."""
    lake = fresh_lake(spark, "ingest-bronze")
    _finish(jobs.ingest_bronze(_messages(spark, folder), lake))
    return read_table(spark, lake, "bronze", schemas.BRONZE_INGEST)


def refine_silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze streamed into the Silver layer."""
    lake = fresh_lake(spark, "refine-silver")
    _finish(jobs.refine_silver(_bronze_source(spark, folder), lake))
    return read_table(spark, lake, "silver", schemas.SILVER)


def _silver_and_gold(spark: SparkSession, bronze: DataFrame, lake: Lake) -> None:
    """Refine a Bronze stream into Silver (and its rejects), then Silver into Gold."""
    _finish(jobs.refine_silver(bronze, lake), jobs.quarantine_rejects(bronze, lake))
    ensure_table(spark, lake, "silver", schemas.SILVER)
    _finish(jobs.summarize_gold(stream_table(spark, lake, "silver", schemas.SILVER), lake))
    ensure_table(spark, lake, "gold", schemas.GOLD, snapshots=True)


def gold_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Gold maintained by a complete-mode aggregate over the Silver stream."""
    lake = fresh_lake(spark, "gold-summary")
    _silver_and_gold(spark, _bronze_source(spark, folder), lake)
    return read_table(spark, lake, "gold", schemas.GOLD)


def chained_layer_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Messages to Bronze to Silver to Gold as three concurrent queries chained by tables."""
    lake = fresh_lake(spark, "chained")
    # The source is finite: ingest runs to its end while the downstream jobs
    # keep polling, then each layer drains in turn.
    ingest_q, *downstream = start_pipeline(spark, lake, _messages(spark, folder), trigger=CONTINUOUS,
                                           with_quarantine=False, ingest_trigger={"availableNow": True})
    _finish(ingest_q)
    drain(*downstream)
    ensure_table(spark, lake, "gold", schemas.GOLD, snapshots=True)
    return read_table(spark, lake, "gold", schemas.GOLD)


def _wait_first_commit(q: StreamingQuery, timeout_s: float = 600.0) -> None:
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if q.exception() is not None:
            raise q.exception()
        if any(p.get("batchId", -1) >= 0 and p.get("numInputRows", 0) > 0 for p in q.recentProgress):
            return
        time.sleep(0.1)
    raise TimeoutError("no micro-batch committed")


def resume_after_stop(spark: SparkSession, folder: str, batches: int = 4,
                      cap: int = DEFAULT_STREAM.max_messages_per_trigger) -> DataFrame:
    """Silver refined in bounded micro-batches, stopped after the first and resumed from its checkpoint.

    Bronze is replayed in ``batches`` micro-batches, or more, so that none
    holds over ``cap`` readings.  The first run uses a long trigger interval,
    so it commits exactly one micro-batch before it is stopped; the second run
    drains the rest from the same checkpoint into the same table.
    """
    lake = fresh_lake(spark, "resume")
    landing = lake.table("bronze_landing")
    n = load_table(spark, folder, "bronze_readings").count()
    size = max(1, min(cap, -(-n // batches)))
    land_for_triggers(load_table(spark, folder, "bronze_readings"), landing, size)

    def source():
        return spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", files_per_trigger(size)).parquet(landing)

    first = jobs.refine_silver(source(), lake, trigger={"processingTime": "1 hour"})
    _wait_first_commit(first)
    first.stop()
    _finish(jobs.refine_silver(source(), lake))
    return read_table(spark, lake, "silver", schemas.SILVER)


def throttled_ingest(spark: SparkSession, folder: str,
                     cap: int = DEFAULT_STREAM.max_messages_per_trigger) -> DataFrame:
    """Messages ingested into Bronze with no micro-batch reading more than ``cap`` messages.

    The messages are landed as files of which each trigger reads as many as hold
    at most ``cap`` rows; every committed micro-batch is checked against the cap.
    """
    lake = fresh_lake(spark, "throttled")
    landing = lake.table("message_landing")
    land_for_triggers(load_table(spark, folder, "sensor_messages"), landing, cap)
    source = spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", files_per_trigger(cap)).parquet(landing)
    q = jobs.ingest_bronze(source, lake)
    _finish(q)
    largest = max((p.get("numInputRows", 0) for p in q.recentProgress), default=0)
    if largest > cap:
        raise RuntimeError(f"a micro-batch read {largest} messages, over the cap of {cap}")
    return read_table(spark, lake, "bronze", schemas.BRONZE_INGEST)


def rebuild_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and Gold recomputed from all of Bronze into a new root with new checkpoints.

    Existing tables and checkpoints are never touched: the rebuild writes only
    under its own fresh root.  Empty input still leaves typed, empty tables.
    """
    lake = fresh_lake(spark, "rebuild")
    _silver_and_gold(spark, _bronze_source(spark, folder), lake)
    return read_table(spark, lake, "gold", schemas.GOLD)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the written Bronze, Silver, reject and Gold tables, and whether they agree.

    Bronze is landed by a streaming copy of the Bronze readings; Silver, its
    rejects and Gold are then written by their own jobs.  The counts are read
    back from the tables, not recomputed.
    """
    lake = fresh_lake(spark, "reconcile")
    _finish(jobs.start_bronze_copy(_bronze_source(spark, folder), lake))
    _silver_and_gold(spark, stream_table(spark, lake, "bronze", schemas.BRONZE), lake)
    ensure_table(spark, lake, "silver_rejects", jobs.REJECTS_SCHEMA)

    def count(name, schema):
        return read_table(spark, lake, name, schema).agg(F.count(F.lit(1)).alias("n"))

    gold = read_table(spark, lake, "gold", schemas.GOLD).agg(
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("n"))
    parts = (count("bronze", schemas.BRONZE).withColumnRenamed("n", "bronze_rows")
             .crossJoin(count("silver", schemas.SILVER).withColumnRenamed("n", "silver_rows"))
             .crossJoin(count("silver_rejects", jobs.REJECTS_SCHEMA).withColumnRenamed("n", "rejected_rows"))
             .crossJoin(gold.withColumnRenamed("n", "gold_records")))
    return parts.withColumn("consistent",
                            (F.col("silver_rows") + F.col("rejected_rows") == F.col("bronze_rows"))
                            & (F.col("gold_records") == F.col("silver_rows")))


def ingest_device_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Device-shape messages streamed into their own Bronze layer."""
    lake = fresh_lake(spark, "ingest-device")
    _finish(jobs.ingest_devices(_messages(spark, folder), lake))
    return read_table(spark, lake, "bronze_device", jobs.DEVICE_BRONZE_SCHEMA)


def ingest_batch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-array messages streamed into Bronze, one row per element."""
    lake = fresh_lake(spark, "ingest-batch")
    _finish(jobs.ingest_batches(_messages(spark, folder), lake))
    return read_table(spark, lake, "bronze_batch", jobs.BATCH_BRONZE_SCHEMA)


def quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable messages routed to the quarantine layer while the stream runs."""
    lake = fresh_lake(spark, "quarantine")
    _finish(jobs.quarantine_messages(_messages(spark, folder), lake))
    return read_table(spark, lake, "quarantine", jobs.QUARANTINE_SCHEMA)


def route_domain_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Messages streamed into one table per sensor domain; returns their union.

    The domains to route are the distinct domains of the message topics (a
    list of a few names, the only value brought to the driver).
    """
    lake = fresh_lake(spark, "domains")
    topics = load_table(spark, folder, "sensor_messages").select(topic_part("topic", "domain").alias("d"))
    domains = sorted(r.d for r in topics.filter(F.col("d").isNotNull()).distinct().collect())
    queries = jobs.route_domains(_messages(spark, folder), lake, domains)
    _finish(*queries)
    frames = [read_table(spark, lake, f"domain_{d}", jobs.DOMAIN_SCHEMA) for d in domains]
    if not frames:
        return spark.createDataFrame([], jobs.DOMAIN_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze with resent copies dropped by a stream with horizon-bounded state."""
    lake = fresh_lake(spark, "dedup")
    _finish(jobs.deduplicate_stream(_bronze_source(spark, folder), lake))
    return read_table(spark, lake, "bronze_dedup", jobs.DEDUP_OUT)


def windowed_zone_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Dated zone windows from a watermarked stream, each appended once when final."""
    lake = fresh_lake(spark, "zone-windows")
    _finish(jobs.windowed_zones(_bronze_source(spark, folder), lake))
    return read_table(spark, lake, "zone_windows", jobs.WINDOWS_SCHEMA)


def latest_sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's newest valid reading and reading count, maintained by upsert."""
    lake = fresh_lake(spark, "sensor-state")
    _finish(jobs.latest_sensor_state(_bronze_source(spark, folder), lake))
    ensure_table(spark, lake, "sensor_state", jobs.SENSOR_STATE_SCHEMA, snapshots=True)
    return read_table(spark, lake, "sensor_state", jobs.SENSOR_STATE_SCHEMA)


def sensor_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stuck, gap and late alerts raised per sensor from the Bronze stream."""
    lake = fresh_lake(spark, "health-alerts")
    _finish(jobs.sensor_health_alerts(_bronze_source(spark, folder), lake))
    return read_table(spark, lake, "health_alerts", jobs.ALERT_OUT)


def message_archive_stream(spark: SparkSession, folder: str, topics: Sequence[str] | None = None,
                           cap: int = DEFAULT_STREAM.max_messages_per_trigger) -> DataFrame:
    """Every broker record of the chosen topics (default all) archived once, exactly as sent.

    The landed messages are replayed through the message source that also
    serves a live broker, at most ``cap`` in each micro-batch.
    """
    lake = fresh_lake(spark, "archive")
    landing = lake.table("message_landing")
    land_for_triggers(load_table(spark, folder, "sensor_messages"), landing, cap)
    _finish(jobs.archive_messages(message_source(spark, schemas.MESSAGES, path=landing, topics=topics,
                                                 max_messages_per_trigger=cap), lake))
    return read_table(spark, lake, "message_archive", jobs.ARCHIVE)


# Each broker record once, in DuckDB.
MESSAGE_ARCHIVE_STREAM_SQL = "SELECT DISTINCT topic, broker_partition, broker_offset, arrival_ts, payload FROM sensor_messages"

# The state table once drained: each sensor's newest valid reading and count, in DuckDB.
LATEST_SENSOR_STATE_SQL = over_layers("""SELECT sensor_id,
  max(event_ts) AS event_ts, arg_max(msg_id, (event_ts, msg_id)) AS msg_id,
  arg_max(co2_ppm, (event_ts, msg_id)) AS co2_ppm, arg_max(noise_db, (event_ts, msg_id)) AS noise_db,
  arg_max(temperature_c, (event_ts, msg_id)) AS temperature_c, arg_max(latitude, (event_ts, msg_id)) AS latitude,
  arg_max(longitude, (event_ts, msg_id)) AS longitude, arg_max(zone, (event_ts, msg_id)) AS zone,
  arg_max(pollution_category, (event_ts, msg_id)) AS pollution_category, count(*) AS readings
FROM silver WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY sensor_id""")


# Reference statements of the streaming runs once drained, in DuckDB.
INGEST_BRONZE_STREAM_SQL = ingest.BRONZE_INGEST_SQL
INGEST_DEVICE_STREAM_SQL = ingest.DEVICE_READINGS_SQL
INGEST_BATCH_STREAM_SQL = ingest.BATCH_READINGS_SQL
CHAINED_LAYER_STREAMS_SQL = over_layers(summaries.ZONE_HOURLY_SUMMARY_SQL.replace(
    "FROM silver", "FROM (" + refine.silver_sql(
        "(SELECT *, " + refine.EVENT_TS_SQL + " AS event_ts FROM (" + ingest.BRONZE_INGEST_SQL + "))") + ")"))
QUARANTINE_STREAM_SQL = quarantine.REJECTED_MESSAGES_SQL
LAYER_RECONCILIATION_SQL = over_layers(f"""SELECT b.n AS bronze_rows, s.n AS silver_rows, r.n AS rejected_rows,
  g.n AS gold_records, (s.n + r.n = b.n AND g.n = s.n) AS consistent
FROM (SELECT count(*) AS n FROM bronze_readings) b, (SELECT count(*) AS n FROM silver) s,
  (SELECT count(*) AS n FROM ({refine.REJECTED_READINGS_SQL})) r,
  (SELECT CAST(coalesce(sum(record_count), 0) AS BIGINT) AS n FROM gold) g""")
ROUTE_DOMAIN_STREAMS_SQL = f"""SELECT msg_id, site, domain, sensor_id, arrival_ts, payload
FROM ({landing.ROUTE_TOPICS_SQL.replace("SELECT msg_id, topic,", "SELECT msg_id, arrival_ts, payload,")})
WHERE domain IS NOT NULL"""

# Copies judged in arrival order, kept again once more than the 10-minute
# horizon has passed since the last kept copy: a recursive chain per reading.
DEDUP_STREAM_SQL = over_layers("""WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY arrival_ts, msg_id) AS rn
  FROM bronze_with_event_ts WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL),
chain(sensor_id, event_ts, rn, msg_id, last_kept, kept) AS (
  SELECT sensor_id, event_ts, rn, msg_id, arrival_ts, true FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.sensor_id, o.event_ts, o.rn, o.msg_id,
    CASE WHEN o.arrival_ts > c.last_kept + INTERVAL 10 MINUTE THEN o.arrival_ts ELSE c.last_kept END,
    o.arrival_ts > c.last_kept + INTERVAL 10 MINUTE
  FROM ordered o JOIN chain c ON o.sensor_id = c.sensor_id AND o.event_ts = c.event_ts AND o.rn = c.rn + 1)
SELECT b.* FROM bronze_with_event_ts b JOIN chain c USING (msg_id) WHERE c.kept
UNION ALL
SELECT * FROM bronze_with_event_ts WHERE sensor_id IS NULL OR event_ts IS NULL""")
