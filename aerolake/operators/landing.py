"""Checks on the landed broker records: topics, landing duplicates, offset gaps, volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.time import utc_hour_start
from aerolake.functions.topics import topic_part


def route_topics(messages: DataFrame) -> DataFrame:
    """Split ``site/sensors/domain/sensor_id`` topics into parts; other topics give NULLs."""
    t = F.col("topic")
    return messages.select("msg_id", "topic", topic_part(t, "site").alias("site"),
                           topic_part(t, "domain").alias("domain"),
                           topic_part(t, "sensor_id").alias("sensor_id"))


def landing_duplicates(messages: DataFrame) -> DataFrame:
    """Broker records (topic, partition, offset) present more than once.

    One aggregation with map-side partial counts; copies of a record are
    identical, so any of their ``msg_id`` values names the record.
    """
    return (
        messages.groupBy("topic", "broker_partition", "broker_offset")
        .agg(F.min("msg_id").alias("msg_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def offset_gaps(messages: DataFrame, bucket_offsets: int = 1 << 20) -> DataFrame:
    """Ranges of broker offsets missing between present offsets of each topic partition.

    A partition can hold a large share of all records, so offsets are split
    into fixed ranges of ``bucket_offsets``: gaps inside a range come from a
    ``lag`` window over (partition, range), and a gap that straddles ranges is
    found from each range's least and greatest offset, a table of one row per
    range.  No window ever holds more than one range of one partition.
    """
    keys = ["topic", "broker_partition"]
    # Hash-partitioning on (partition, range) serves both the de-duplication
    # and the window below, so the offsets are shuffled once.
    present = (messages.select(*keys, "broker_offset")
               .withColumn("_range", F.floor(F.col("broker_offset") / F.lit(bucket_offsets)))
               .repartition(*keys, "_range")
               .distinct())
    w = Window.partitionBy(*keys, "_range").orderBy("broker_offset")
    inner = (present.withColumn("_prev", F.lag("broker_offset").over(w))
             .filter(F.col("broker_offset") - F.col("_prev") > 1)
             .select(*keys, (F.col("_prev") + 1).alias("first_missing"),
                     (F.col("broker_offset") - 1).alias("last_missing")))
    ranges = present.groupBy(*keys, "_range").agg(F.min("broker_offset").alias("_lo"),
                                                  F.max("broker_offset").alias("_hi"))
    wr = Window.partitionBy(*keys).orderBy("_range")
    across = (ranges.withColumn("_prev_hi", F.lag("_hi").over(wr))
              .filter(F.col("_lo") - F.col("_prev_hi") > 1)
              .select(*keys, (F.col("_prev_hi") + 1).alias("first_missing"),
                      (F.col("_lo") - 1).alias("last_missing")))
    return (inner.unionByName(across)
            .withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1))


def topic_volume_hourly(messages: DataFrame) -> DataFrame:
    """Messages and distinct topic sensors per domain and UTC arrival hour.

    Distinct sensors are counted by first reducing to distinct (domain, hour,
    sensor) triples, which Spark plans as two partial aggregations instead of
    gathering sensor sets.
    """
    routed = messages.select(topic_part("topic", "domain").alias("domain"),
                             topic_part("topic", "sensor_id").alias("sensor_id"),
                             utc_hour_start("arrival_ts").alias("hour_start"))
    return routed.groupBy("domain", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sensor_id").alias("sensors"))


# Reference statements in DuckDB over sensor_messages.
ROUTE_TOPICS_SQL = r"""SELECT msg_id, topic,
  CASE WHEN regexp_matches(topic, '^([^/]+)/sensors/([^/]+)/([^/]+)$') THEN regexp_extract(topic, '^([^/]+)/sensors/([^/]+)/([^/]+)$', 1) END AS site,
  CASE WHEN regexp_matches(topic, '^([^/]+)/sensors/([^/]+)/([^/]+)$') THEN regexp_extract(topic, '^([^/]+)/sensors/([^/]+)/([^/]+)$', 2) END AS domain,
  CASE WHEN regexp_matches(topic, '^([^/]+)/sensors/([^/]+)/([^/]+)$') THEN regexp_extract(topic, '^([^/]+)/sensors/([^/]+)/([^/]+)$', 3) END AS sensor_id
FROM sensor_messages"""
LANDING_DUPLICATES_SQL = """SELECT topic, broker_partition, broker_offset, min(msg_id) AS msg_id, count(*) AS copies
FROM sensor_messages GROUP BY ALL HAVING count(*) > 1"""
OFFSET_GAPS_SQL = """SELECT topic, broker_partition, prev + 1 AS first_missing, broker_offset - 1 AS last_missing,
  broker_offset - prev - 1 AS missing FROM (
  SELECT topic, broker_partition, broker_offset,
    lag(broker_offset) OVER (PARTITION BY topic, broker_partition ORDER BY broker_offset) AS prev
  FROM (SELECT DISTINCT topic, broker_partition, broker_offset FROM sensor_messages))
WHERE broker_offset - prev > 1"""
TOPIC_VOLUME_HOURLY_SQL = f"""SELECT domain, make_timestamptz(epoch_us(arrival_ts) // 3600000000 * 3600000000) AS hour_start,
  count(*) AS messages, count(DISTINCT sensor_id) AS sensors
FROM ({ROUTE_TOPICS_SQL.replace("SELECT msg_id, topic,", "SELECT arrival_ts,")}) GROUP BY ALL"""
