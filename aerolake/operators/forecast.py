"""Day-ahead forecast of each zone's hourly CO2, with its backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.time import MICROS_PER_HOUR, epoch_micros

AHEAD_HOURS = 24
# Weight, in hours seen, of the zone's overall mean within the mean of one hour of day.
LEVEL_WEIGHT = 0.5


def zone_co2_forecast(zone_hours: DataFrame, backtest_days: int = 7, level_weight: float = LEVEL_WEIGHT) -> DataFrame:
    """Predicted and actual CO2 for the last days seen and the 24 hours after them.

    ``zone_hours`` holds ``zone, window_start, avg_co2``.  A prediction is the
    zone's mean for that hour of day, drawn towards the zone's overall mean
    while few such hours are known; a zone without history takes the mean of
    all zones.  Every mean is a running one that ends a day before the hour
    predicted, so the backtest sees only what a forecast would have seen.
    Windows run over one row per zone and hour, never over readings.
    """
    hours = zone_hours.select("zone", (epoch_micros("window_start") / MICROS_PER_HOUR).cast("long").alias("h"),
                              F.col("avg_co2").alias("actual_co2"))
    last = hours.agg(F.max("h").alias("last"))
    ahead = (hours.select("zone").distinct().crossJoin(F.broadcast(last))
             .select("zone", F.explode(F.sequence(F.col("last") + 1, F.col("last") + AHEAD_HOURS)).alias("h"),
                     F.lit(None).cast("double").alias("actual_co2")))
    rows = hours.unionByName(ahead)

    def known(*keys: str):
        return Window.partitionBy(*keys).orderBy("h").rangeBetween(Window.unboundedPreceding, -AHEAD_HOURS)

    # One row per hour of the calendar, so a single sequence stays small.
    everywhere = rows.groupBy("h").agg(F.sum("actual_co2").alias("s"), F.count("actual_co2").alias("n"))
    everywhere = everywhere.select("h", (F.sum("s").over(known()) / F.nullif(F.sum("n").over(known()), F.lit(0)))
                                   .alias("fleet"))
    same_hour = known("zone", "hour_of_day")
    level = F.coalesce(F.avg("actual_co2").over(known("zone")), "fleet")
    seasonal = ((F.coalesce(F.sum("actual_co2").over(same_hour), F.lit(0.0)) + F.lit(level_weight) * level)
                / (F.count("actual_co2").over(same_hour) + F.lit(level_weight)))
    return (rows.join(everywhere, "h").withColumn("hour_of_day", F.pmod("h", F.lit(24)))
            .withColumn("predicted_co2", seasonal).crossJoin(F.broadcast(last))
            .filter(F.col("h") > F.col("last") - 24 * backtest_days)
            .select("zone", F.timestamp_micros(F.col("h") * MICROS_PER_HOUR).alias("window_start"),
                    "actual_co2", "predicted_co2"))
