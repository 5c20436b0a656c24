"""What an allowance for late readings would lose from the dated zone summaries."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros

#: 10 minutes, 1 hour, 6 hours, 1 day and 2 days.
ALLOWANCES_S = (600, 3_600, 21_600, 86_400, 172_800)


def _closings(timed: DataFrame, allowances: Sequence[int]) -> DataFrame:
    """``h, closed``: per hour of event time, the arrival that closes it under each allowance.

    An hour closes with the first arrival whose event time reaches the hour's
    end plus the allowance.  First arrivals are kept per step of event time,
    so the only window that spans all time sees a row per step, not per reading.
    """
    step = gcd(MICROS_PER_HOUR, *[a * MICROS_PER_SECOND for a in allowances])
    firsts = timed.groupBy(F.floor(F.col("us") / F.lit(step)).alias("step")).agg(F.min("arrival").alias("first"))
    ends = (F.col("h") + 1) * MICROS_PER_HOUR
    probes = timed.select("h").distinct().select("h", F.posexplode(F.array(*[
        F.floor((ends + a * MICROS_PER_SECOND) / F.lit(step)) for a in allowances])).alias("nth", "step"))
    reached = Window.orderBy(F.desc("step")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (firsts.unionByName(probes, allowMissingColumns=True)
             .withColumn("closed", F.min("first").over(reached)).filter(F.col("h").isNotNull()))
    return found.groupBy("h").agg(*[F.max(F.when(F.col("nth") == i, F.col("closed"))).alias(f"closed_{i}")
                                    for i in range(len(allowances))])


def lateness_tradeoff(silver: DataFrame, allowances: Sequence[int] = ALLOWANCES_S) -> DataFrame:
    """One row per allowance (seconds, ascending): readings and zone hours it loses, and the worst shift of a CO2 mean.

    A stream's clock shows the latest event time that has arrived.  A reading
    is lost if its whole hour ended at least the allowance before the clock.
    ``emptied`` zone hours lose all readings; ``worst_co2_shift`` compares the
    means of the others with and without the lost ones.  ``silver`` is read
    several times, so it should be a stored table.
    """
    us = epoch_micros("event_ts")
    timed = silver.filter(F.col("event_ts").isNotNull()).select(
        "zone", "co2_ppm", us.alias("us"), F.floor(us / F.lit(MICROS_PER_HOUR)).alias("h"),
        F.struct("arrival_ts", "msg_id").alias("arrival"))
    # What a long allowance loses, every shorter one loses too; so a count of allowances says which.
    lost_under = sum((F.coalesce(F.col("arrival") > F.col(f"closed_{i}"), F.lit(False)).cast("int")
                      for i in range(len(allowances))), F.lit(0))
    parts = (timed.join(_closings(timed, allowances), "h").groupBy("zone", "h", lost_under.alias("lost_under"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("co2_ppm").alias("co2")))
    kept = [F.col("lost_under") <= i for i in range(len(allowances))]
    hours = parts.groupBy("zone", "h").agg(F.sum("n").alias("n"), F.sum("co2").alias("co2"), F.array(*[
        F.struct(F.lit(a).cast("bigint").alias("allowance_s"), F.sum(F.when(k, F.col("n")).otherwise(0)).alias("kept"),
                 F.sum(F.when(k, F.col("co2"))).alias("kept_co2")) for a, k in zip(allowances, kept)]).alias("each"))
    each = hours.select("n", "co2", F.explode("each").alias("e")).select("n", "co2", "e.*")
    shift = F.abs(F.col("kept_co2") / F.col("kept") - F.col("co2") / F.col("n"))
    some = F.col("kept") < F.col("n")
    totals = each.groupBy("allowance_s").agg(
        F.sum("n").alias("readings"), F.sum(F.col("n") - F.col("kept")).alias("lost"), F.count_if(some).alias("zone_hours"),
        F.count_if(F.col("kept") == 0).alias("emptied"),
        F.max(F.when(some & (F.col("kept") > 0), shift)).alias("worst_co2_shift"))
    frame = silver.sparkSession.createDataFrame([(a,) for a in allowances], "allowance_s bigint")
    return frame.join(totals, "allowance_s", "left").fillna(0).orderBy("allowance_s")


# Over a relation "silver", in DuckDB: the clock is kept reading by reading.
LATENESS_TRADEOFF_SQL = """WITH r AS (
  SELECT zone, co2_ppm, epoch_us(event_ts) // 3600000000 AS h,
    max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM silver WHERE event_ts IS NOT NULL),
a AS (SELECT unnest([600, 3600, 21600, 86400, 172800])::BIGINT AS allowance_s),
j AS (SELECT *, coalesce((h + 1) * 3600000000 <= clock - allowance_s * 1000000, false) AS gone FROM a CROSS JOIN r),
z AS (SELECT allowance_s, zone, h, count(*) AS n, count(*) FILTER (gone) AS lost,
    abs(avg(co2_ppm) FILTER (NOT gone) - avg(co2_ppm)) AS shift FROM j GROUP BY ALL)
SELECT allowance_s, CAST(coalesce(sum(n), 0) AS BIGINT) AS readings, CAST(coalesce(sum(lost), 0) AS BIGINT) AS lost,
  count(*) FILTER (lost > 0) AS zone_hours, count(*) FILTER (lost = n) AS emptied,
  coalesce(max(shift) FILTER (lost > 0 AND lost < n), 0) AS worst_co2_shift
FROM a LEFT JOIN z USING (allowance_s) GROUP BY allowance_s"""
