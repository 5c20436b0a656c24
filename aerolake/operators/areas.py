"""Areas on the map: high-impact cells joined into hotspots, and values estimated between measured cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_RULES, RefineRules
from aerolake.functions.labels import pollution_category
from aerolake.functions.time import utc_hour_start
from aerolake.operators.components import connected_components
from aerolake.operators.serving import grid_cell
from aerolake.sources.tables import materialize


def hot_cells(silver: DataFrame, rules: RefineRules = DEFAULT_RULES) -> DataFrame:
    """Grid cells whose mean CO2 and noise are high impact, with the sums behind the means.

    Zones do not split cells.  Readings at an infinite position have no cell.
    """
    cells = (silver.groupBy(grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lon"))
             .agg(F.count(F.lit(1)).alias("readings"), F.sum("co2_ppm").alias("co2"), F.sum("noise_db").alias("noise")))
    label = pollution_category(F.col("co2") / F.col("readings"), F.col("noise") / F.col("readings"),
                               rules.tiers, rules.top_tier)
    return cells.filter(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull() & (label == rules.top_tier))


def pollution_hotspots(silver: DataFrame, rules: RefineRules = DEFAULT_RULES) -> DataFrame:
    """One row per maximal set of hot cells connected through shared sides.

    A hotspot is named by its cell with the least ``cell_lat``, then
    ``cell_lon``, and may have any extent.  Means are over all its readings.
    """
    cells = materialize(hot_cells(silver, rules), "hot-cells")
    place = F.struct("cell_lat", "cell_lon")
    # Every side is shared by a cell and the next one up or to the right.
    steps = F.explode(F.array(F.struct((F.col("cell_lat") + 1).alias("cell_lat"), "cell_lon"),
                              F.struct("cell_lat", (F.col("cell_lon") + 1).alias("cell_lon"))))
    sides = cells.select(place.alias("a"), steps.alias("b"))
    links = sides.join(cells.select(place.alias("b")), "b")
    found = connected_components(links)
    rooted = (cells.withColumn("node", place).join(found, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    return (rooted.groupBy("root")
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("readings").alias("readings"),
                 F.sum("co2").alias("co2"), F.sum("noise").alias("noise"))
            .select("root.cell_lat", "root.cell_lon", "cells", "readings",
                    (F.col("co2") / F.col("readings")).alias("avg_co2"),
                    (F.col("noise") / F.col("readings")).alias("avg_noise")))


#: Metres from one cell to the next by latitude and by longitude, and how far a measured cell reaches.
CELL_METRES = (111, 69)
REACH_METRES = 500


def pollution_surface(silver: DataFrame) -> DataFrame:
    """CO2 and noise per dated hour for measured cells and all cells within ``REACH_METRES`` of one.

    A cell without readings in an hour takes the mean of the measured cells
    in reach, each weighing 1 / distance squared.  Every measured cell sends its
    means to the fixed set of cells around it, so cells are never joined.
    Readings without a time or off the globe play no part.
    """
    up, right = CELL_METRES
    around = [(i, j, (up * i) ** 2 + (right * j) ** 2)
              for i in range(-(REACH_METRES // up), REACH_METRES // up + 1)
              for j in range(-(REACH_METRES // right), REACH_METRES // right + 1)]
    steps = F.array(*[F.struct(F.lit(i).alias("up"), F.lit(j).alias("right"), F.lit(float(d)).alias("square"))
                      for i, j, d in around if d <= REACH_METRES ** 2])
    cells = (silver.filter(F.col("event_ts").isNotNull() & F.col("latitude").between(-90, 90)
                           & F.col("longitude").between(-180, 180))
             .groupBy(utc_hour_start("event_ts").alias("hour_start"), grid_cell("latitude").alias("cell_lat"),
                      grid_cell("longitude").alias("cell_lon"))
             .agg(F.avg("co2_ppm").alias("co2_ppm"), F.avg("noise_db").alias("noise_db")))
    sent = cells.withColumn("step", F.explode(steps)).select(
        "hour_start", (F.col("cell_lat") + F.col("step.up")).alias("cell_lat"),
        (F.col("cell_lon") + F.col("step.right")).alias("cell_lon"), F.col("step.square").alias("square"), "co2_ppm", "noise_db")
    own = F.col("square") == 0
    weight = F.when(~own, 1 / F.nullif("square", F.lit(0.0)))

    def value(c: str):
        """The cell's own mean, else the weighted one, which rounding must not carry past its sources."""
        mean = F.sum(weight * F.col(c)) / F.sum(weight)
        return F.coalesce(F.max(F.when(own, F.col(c))), F.greatest(F.min(c), F.least(F.max(c), mean))).alias(c)

    return sent.groupBy("hour_start", "cell_lat", "cell_lon").agg(
        F.bool_or(own).alias("measured"), value("co2_ppm"), value("noise_db"))


# The surface over a relation "silver", in DuckDB: each cell in reach looks for the measured ones around it.
POLLUTION_SURFACE_SQL = """WITH m AS (
  SELECT epoch_us(event_ts) // 3600000000 AS h,
    CAST(floor(CAST(round(latitude * 1000000e0) AS BIGINT) / 1000) AS BIGINT) AS y,
    CAST(floor(CAST(round(longitude * 1000000e0) AS BIGINT) / 1000) AS BIGINT) AS x,
    avg(co2_ppm) AS co2, avg(noise_db) AS noise
  FROM silver WHERE event_ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
near AS (SELECT DISTINCT h, y + i AS y, x + j AS x FROM m, range(-5, 6) a(i), range(-8, 9) b(j)),
p AS (SELECT n.h, n.y, n.x, m.co2, m.noise, sqrt((111 * (n.y - m.y)) ** 2 + (69 * (n.x - m.x)) ** 2) AS d
  FROM near n JOIN m ON n.h = m.h AND abs(n.y - m.y) <= 5 AND abs(n.x - m.x) <= 8)
SELECT make_timestamptz(h * 3600000000) AS hour_start, y AS cell_lat, x AS cell_lon, bool_or(d = 0) AS measured,
  coalesce(max(co2) FILTER (d = 0), sum(co2 / d ** 2) FILTER (d > 0) / sum(1 / d ** 2) FILTER (d > 0)) AS co2_ppm,
  coalesce(max(noise) FILTER (d = 0), sum(noise / d ** 2) FILTER (d > 0) / sum(1 / d ** 2) FILTER (d > 0)) AS noise_db
FROM p WHERE d <= 500 GROUP BY ALL"""

# Hotspots over a relation "silver", in DuckDB: every cell spreads its own place to all it can reach.
POLLUTION_HOTSPOTS_SQL = """WITH RECURSIVE cells AS (
  SELECT CAST(floor(CAST(round(latitude * 1000000e0) AS BIGINT) / 1000) AS BIGINT) AS cell_lat,
    CAST(floor(CAST(round(longitude * 1000000e0) AS BIGINT) / 1000) AS BIGINT) AS cell_lon,
    count(*) AS readings, sum(co2_ppm) AS co2, sum(noise_db) AS noise
  FROM silver WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL),
hot AS (SELECT * FROM cells WHERE NOT (co2 / readings < 800 AND noise / readings < 70)),
reach(cell_lat, cell_lon, root) AS (
  SELECT cell_lat, cell_lon, {'lat': cell_lat, 'lon': cell_lon} FROM hot
  UNION
  SELECT h.cell_lat, h.cell_lon, r.root FROM reach r JOIN hot h
    ON abs(h.cell_lat - r.cell_lat) + abs(h.cell_lon - r.cell_lon) = 1),
rooted AS (SELECT cell_lat, cell_lon, min(root) AS root FROM reach GROUP BY ALL)
SELECT root.lat AS cell_lat, root.lon AS cell_lon, count(*) AS cells, CAST(sum(readings) AS BIGINT) AS readings,
  sum(co2) / sum(readings) AS avg_co2, sum(noise) / sum(readings) AS avg_noise
FROM rooted JOIN hot USING (cell_lat, cell_lon) GROUP BY root"""
