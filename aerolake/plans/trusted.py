"""Readings fit for decisions, and a reason for every reading left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_HEALTH, DEFAULT_RULES, HealthRules, RefineRules
from aerolake.functions.labels import assign_zone
from aerolake.operators import health, refine, signals
from aerolake.operators.sequence import exclusive_prefix_max
from aerolake.plans import batch
from aerolake.sources.tables import Lake, fresh_lake, load_table, materialize, newest_version, read_table, write_snapshot

TRUSTED, LEFT_OUT = "trusted_readings", "left_out_readings"


def frozen_readings(dedup: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """``msg_id, frozen`` per reading with a sensor and a time: whether it lies within a stuck run.

    Runs of a sensor never overlap, so a reading is inside one exactly if the
    latest end of all runs that started before it is not yet past.  That is a
    running maximum, and no run is spread over the time it covers.
    """
    runs = health.stuck_runs(dedup, rules).select("sensor_id", F.col("start_ts").alias("event_ts"), "end_ts")
    begun = (dedup.filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
             .select("msg_id", "sensor_id", "event_ts").join(runs, ["sensor_id", "event_ts"], "left"))
    marked = exclusive_prefix_max(begun, "sensor_id", ["event_ts", "msg_id"], "end_ts", rules.bucket_seconds, "until")
    inside = F.col("end_ts").isNotNull() | F.coalesce(F.col("until") >= F.col("event_ts"), F.lit(False))
    return marked.select("msg_id", inside.alias("frozen"))


def judge_readings(bronze: DataFrame, refine_rules: RefineRules = DEFAULT_RULES,
                   rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """All rows and columns of ``bronze`` with ``verdict``, ``corrected_ts`` and ``zone``.

    The verdict is the first that applies: ``rejected`` by refinement,
    ``unidentified`` without sensor or time, ``copy`` of an earlier arrival,
    ``frozen`` within a stuck run, ``spike`` in either measure, else
    ``trusted``.  Each check sees all readings, not what another left over.
    Only trusted readings have a corrected time and a zone.  ``msg_id`` must
    be unique.
    """
    dedup = materialize(health.deduplicate_readings(bronze), "dedup")
    spikes = signals.spike_readings(dedup, refine_rules, rules).select("msg_id", F.lit(True).alias("spike")).distinct()
    facts = (frozen_readings(dedup, rules)
             .join(health.skew_corrected_times(dedup).select("msg_id", F.col("corrected_ts").alias("true_ts")), "msg_id")
             .join(spikes, "msg_id", "left"))
    verdict = (F.when(~refine.is_valid(refine_rules), "rejected")
               .when(F.col("sensor_id").isNull() | F.col("event_ts").isNull(), "unidentified")
               .when(F.col("frozen").isNull(), "copy").when(F.col("frozen"), "frozen")
               .when(F.col("spike"), "spike").otherwise("trusted"))
    trusted = F.col("verdict") == "trusted"
    zone = assign_zone("latitude", "longitude", refine_rules.zones, refine_rules.unknown_zone)
    return (refine.with_event_time(bronze).join(facts, "msg_id", "left").withColumn("verdict", verdict)
            .select(*bronze.columns, "verdict", F.when(trusted, F.col("true_ts")).alias("corrected_ts"),
                    F.when(trusted, zone).alias("zone")))


def refresh_trusted(bronze: DataFrame, lake: Lake) -> None:
    """Write the trusted readings to one table and all others, unchanged, with their verdict to a second.

    Both tables get one new version, the trusted readings last.  A run that
    failed leaves the last complete ones in place, and a repeated run gives
    the same rows.
    """
    spark = bronze.sparkSession
    version = 1 + max(newest_version(spark, lake, name) for name in (TRUSTED, LEFT_OUT))
    judged = materialize(judge_readings(bronze), "verdicts")
    write_snapshot(judged.filter("verdict <> 'trusted'").select(*bronze.columns, "verdict"), lake, LEFT_OUT, version)
    write_snapshot(judged.filter("verdict = 'trusted'").select(
        "msg_id", "sensor_id", "corrected_ts", "zone", "latitude", "longitude", "co2_ppm", "noise_db",
        "temperature_c", "humidity"), lake, TRUSTED, version)


def trusted_readings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every Bronze reading, read back from the two tables of a complete run."""
    lake = fresh_lake(spark, "trusted-readings")
    refresh_trusted(load_table(spark, folder, "bronze_readings"), lake)
    trusted = read_table(spark, lake, TRUSTED).select("msg_id", F.lit("trusted").alias("verdict"), "corrected_ts", "zone")
    return trusted.unionByName(read_table(spark, lake, LEFT_OUT).select("msg_id", "verdict"), allowMissingColumns=True)


# The verdicts straight from Bronze, in DuckDB.
TRUSTED_READINGS_REFRESH_SQL = batch.over_layers(f"""
WITH runs AS ({health.STUCK_RUNS_SQL}), spikes AS ({signals.SPIKE_READINGS_SQL}),
times AS ({health.SKEW_CORRECTED_TIMES_SQL}),
v AS (SELECT b.msg_id, t.corrected_ts, s.zone, CASE
    WHEN s.msg_id IS NULL THEN 'rejected'
    WHEN b.sensor_id IS NULL OR b.event_ts IS NULL THEN 'unidentified'
    WHEN b.msg_id NOT IN (SELECT msg_id FROM dedup) THEN 'copy'
    WHEN EXISTS (SELECT 1 FROM runs r WHERE r.sensor_id = b.sensor_id AND b.event_ts BETWEEN r.start_ts AND r.end_ts) THEN 'frozen'
    WHEN b.msg_id IN (SELECT msg_id FROM spikes) THEN 'spike'
    ELSE 'trusted' END AS verdict
  FROM bronze_with_event_ts b LEFT JOIN silver s USING (msg_id) LEFT JOIN times t USING (msg_id))
SELECT msg_id, verdict, CASE WHEN verdict = 'trusted' THEN corrected_ts END AS corrected_ts,
  CASE WHEN verdict = 'trusted' THEN zone END AS zone FROM v""")
