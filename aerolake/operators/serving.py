"""Queries behind the monitoring page and the console inspection reports.

The page's inputs stay DataFrames: filters run in Spark before anything is
collected, and only results whose size is bounded by the Gold table (at most
zones x 25 hours) or by a top-k are meant to be collected.  The map is served
from a grid aggregate so it never needs all of Silver on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.summaries import GOLD_KEYS

MICRODEGREES = 1_000_000
CELL_MICRODEGREES = 1_000


def filter_zones(df: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Rows whose zone is one of ``zones`` (exact, case-sensitive).

    ``None`` means every zone (no filter); an empty choice keeps nothing.
    """
    if zones is None:
        return df
    zones = list(zones)
    if not zones:
        return df.filter(F.lit(False))
    return df.filter(F.col("zone").isin(zones))


def raw_positions(bronze: DataFrame) -> DataFrame:
    """Raw position and time text of every Bronze row, unfiltered."""
    return bronze.select("msg_id", "latitude", "longitude", "timestamp")


def map_points(silver: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Silver readings of the chosen zones with position, category and measures."""
    return filter_zones(silver, zones).select(
        "msg_id", "latitude", "longitude", "zone", "pollution_category", "co2_ppm", "noise_db",
        "timestamp")


def hourly_series(gold: DataFrame, metric: str, zones: Sequence[str] | None = None) -> DataFrame:
    """One series of ``metric`` by integer hour per zone; NULL hours are left out."""
    return (filter_zones(gold, zones).filter(F.col("hour").isNotNull())
            .select("zone", "hour", metric).orderBy(*GOLD_KEYS))


def overview_kpis(gold: DataFrame) -> DataFrame:
    """Total records, distinct zones and distinct non-NULL hours of Gold, before any filter."""
    return gold.agg(
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count_distinct("zone").alias("zones"),
        F.count_distinct("hour").alias("hours"),
    )


def distinct_zones(gold: DataFrame) -> DataFrame:
    """Zones present in Gold: the choices of the zone filter."""
    return gold.select("zone").distinct()


def records_by_zone(gold: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Total Gold record count per chosen zone, NULL hour included."""
    return (filter_zones(gold, zones).groupBy("zone")
            .agg(F.sum("record_count").cast("bigint").alias("records")))


def summary_table(gold: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Gold rows of the chosen zones, sorted by zone then hour (NULL hour first)."""
    return filter_zones(gold, zones).orderBy(*GOLD_KEYS)


def co2_listing(silver: DataFrame) -> DataFrame:
    """Zone, hour and CO2 of every Silver reading, sorted by zone then hour.

    The order among readings of one zone and hour is free, so ``msg_id`` is
    added as a last sort key: the range partitioner can then split a hot
    (zone, hour) group over many tasks instead of sorting it in one.
    """
    return silver.select("msg_id", "zone", "hour", "co2_ppm").orderBy(*GOLD_KEYS, "msg_id")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; after a sort this plans as a top-k (TakeOrderedAndProject)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def grid_cell(coordinate: str) -> Column:
    """0.001-degree cell of a coordinate; NULL for an infinite one.

    Coordinates are rounded to whole microdegrees (halves away from zero) and
    the cell is that integer divided by 1000, rounded down.
    """
    micro = F.round(F.col(coordinate) * F.lit(float(MICRODEGREES))).try_cast("bigint")
    return F.floor(micro / F.lit(CELL_MICRODEGREES)).cast("bigint")


def map_grid(silver: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Count, mean CO2 and mean noise per zone and grid cell; infinite positions share a null cell."""
    return (filter_zones(silver, zones)
            .groupBy("zone", grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("co2_ppm").alias("avg_co2"),
                 F.avg("noise_db").alias("avg_noise")))


def _ranked(top: DataFrame, order) -> DataFrame:
    # The window runs over the k rows left after the top-k, so one partition is fine.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_grid_cells(grid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` grid cells with the highest mean CO2 (ties: more readings, then key)."""
    order = [F.col("avg_co2").desc(), F.col("readings").desc(), F.col("zone").asc(),
             F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = grid.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "zone", "cell_lat", "cell_lon", "readings",
                                      "avg_co2", "avg_noise")


def busiest_sensors_top(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sensors with the most Bronze rows (ties by sensor id)."""
    counts = (bronze.filter(F.col("sensor_id").isNotNull())
              .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings")))
    order = [F.col("readings").desc(), F.col("sensor_id").asc()]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "sensor_id", "readings")


# Reference statements in DuckDB; "gold" and "silver" are relations of those layers.
OVERVIEW_KPIS_SQL = """SELECT CAST(coalesce(sum(record_count), 0) AS BIGINT) AS total_records,
  count(DISTINCT zone) AS zones, count(DISTINCT hour) AS hours FROM gold"""
RECORDS_BY_ZONE_SQL = "SELECT zone, CAST(sum(record_count) AS BIGINT) AS records FROM gold GROUP BY zone"
MAP_GRID_SQL = """SELECT zone, CAST(floor(CAST(round(latitude * 1000000e0) AS BIGINT) / 1000) AS BIGINT) AS cell_lat,
  CAST(floor(CAST(round(longitude * 1000000e0) AS BIGINT) / 1000) AS BIGINT) AS cell_lon,
  count(*) AS readings, avg(co2_ppm) AS avg_co2, avg(noise_db) AS avg_noise FROM silver GROUP BY ALL"""
TOP_GRID_CELLS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY avg_co2 DESC, readings DESC, zone, cell_lat, cell_lon) AS INTEGER) AS rank,
  zone, cell_lat, cell_lon, readings, avg_co2, avg_noise FROM ({MAP_GRID_SQL})
  ORDER BY avg_co2 DESC, readings DESC, zone, cell_lat, cell_lon LIMIT 10"""
BUSIEST_SENSORS_TOP_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sensor_id) AS INTEGER) AS rank,
  sensor_id, count(*) AS readings FROM bronze_readings WHERE sensor_id IS NOT NULL
  GROUP BY sensor_id ORDER BY readings DESC, sensor_id LIMIT 10"""


PANEL_COLUMNS = ("panel", "zone", "hour", "cell_lat", "cell_lon", "metric", "value")


def _panel(df: DataFrame, panel: str, metrics: Sequence[str]) -> DataFrame:
    ids = [c for c in ("zone", "hour", "cell_lat", "cell_lon") if c in df.columns]
    long = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ids, list(metrics), "metric", "value")
    for c, t in (("zone", "string"), ("hour", "int"), ("cell_lat", "bigint"), ("cell_lon", "bigint")):
        if c not in long.columns:
            long = long.withColumn(c, F.lit(None).cast(t))
    return long.select(F.lit(panel).alias("panel"), *PANEL_COLUMNS[1:])


def dashboard_panels(gold: DataFrame, grid: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Everything the monitoring page shows, as one long table of (panel, keys, metric, value).

    Panels: headline metrics (before the zone filter), the zone choices, the
    two hourly series, the record bars, the summary table and the map grid.
    Every panel comes from Gold or the grid aggregate, so the page never
    collects raw readings.
    """
    kpis = overview_kpis(gold)
    panels = [
        _panel(kpis, "kpis", ["total_records", "zones", "hours"]),
        _panel(distinct_zones(gold).withColumn("present", F.lit(1)), "zones", ["present"]),
        _panel(hourly_series(gold, "avg_co2", zones), "co2_series", ["avg_co2"]),
        _panel(hourly_series(gold, "avg_noise", zones), "noise_series", ["avg_noise"]),
        _panel(records_by_zone(gold, zones), "records", ["records"]),
        _panel(summary_table(gold, zones), "summary", ["avg_co2", "avg_noise", "record_count"]),
        _panel(filter_zones(grid, zones), "map", ["readings", "avg_co2", "avg_noise"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
