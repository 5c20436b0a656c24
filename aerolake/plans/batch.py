"""Batch queries over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``sensor_messages``, ``bronze_readings``, ``device_payloads`` as Parquet) and
returns a DataFrame; nothing is collected.  They are thin compositions of the
operators, so each reads as the question it answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import areas, fields, fleet, forecast, lateness, signals
from aerolake.operators import devices as devices_ops
from aerolake.operators import health, ingest, landing, quarantine, refine, serving, summaries
from aerolake.sources.tables import load_table, materialize

# Zones the dashboard's zone filter is set to in the filtered views.
DEFAULT_ZONE_CHOICE = ("residential", "construction")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze readings table."""
    return load_table(spark, folder, "bronze_readings")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed broker messages."""
    return load_table(spark, folder, "sensor_messages")


def devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device-shape messages parsed to columns."""
    return load_table(spark, folder, "device_payloads")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows refined from the Bronze table."""
    return refine.silver_readings(bronze(spark, folder))


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold computed from the Bronze table: the zone and hour-of-day summary."""
    return summaries.zone_hourly_summary(silver(spark, folder))


# Summaries -------------------------------------------------------------------

def zone_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2, mean noise and reading count per zone and hour of day."""
    return gold(spark, folder)


def zone_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings per zone and hour of day, sorted: the inspection report."""
    return summaries.zone_hour_counts(silver(spark, folder))


def zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings per zone."""
    return summaries.zone_counts(silver(spark, folder))


def windowed_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The Gold measures per zone and dated one-hour window of event time."""
    return summaries.windowed_zone_summary(silver(spark, folder))


def zone_exceedance_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Dated hours in which a zone's mean CO2 or noise reached the high-impact bounds."""
    return summaries.zone_exceedance_hours(silver(spark, folder))


def zone_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The Gold measures per zone and UTC day of event time."""
    return summaries.zone_daily_summary(silver(spark, folder))


def zone_time_of_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The Gold measures per zone and part of day."""
    return summaries.zone_time_of_day_summary(silver(spark, folder))


def pollution_mix_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of readings per pollution category within each zone."""
    return summaries.pollution_mix_by_zone(silver(spark, folder))


def sensor_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor statistics for each dated UTC hour of event time."""
    return summaries.sensor_hourly_rollup(silver(spark, folder))


def co2_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 CO2 per zone and hour of day."""
    return summaries.co2_quantiles_approx(silver(spark, folder))


def distinct_sensors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting sensors per zone and UTC day."""
    return summaries.distinct_sensors_approx(silver(spark, folder))


def device_zone_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The Gold summary over device payloads mapped to Bronze names."""
    mapped = ingest.normalize_device_payloads(devices(spark, folder))
    return summaries.zone_hourly_summary(refine.silver_readings(mapped))


# Dashboard and inspection ------------------------------------------------------

def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline metrics: total records, zones and hours in Gold."""
    return serving.overview_kpis(gold(spark, folder))


def distinct_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zones present in Gold: the choices of the dashboard's zone filter."""
    return serving.distinct_zones(gold(spark, folder))


def records_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Total Gold records per zone: the dashboard's bar chart."""
    return serving.records_by_zone(gold(spark, folder))


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Gold sorted by zone and hour: the dashboard's summary table."""
    return serving.summary_table(gold(spark, folder))


def filter_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows of the dashboard's chosen zones (residential and construction)."""
    return serving.filter_zones(gold(spark, folder), DEFAULT_ZONE_CHOICE)


def gold_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 Gold rows in zone and hour order: the console preview."""
    return serving.preview(gold(spark, folder), 20, order_by=summaries.GOLD_KEYS)


def hourly_co2_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2 by hour per zone: the dashboard's first line chart."""
    return serving.hourly_series(gold(spark, folder), "avg_co2")


def hourly_noise_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean noise by hour per zone: the dashboard's second line chart."""
    return serving.hourly_series(gold(spark, folder), "avg_noise")


def co2_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Zone, hour and CO2 of every Silver reading, sorted by zone and hour."""
    return serving.co2_listing(silver(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings with position, category and measures: the dashboard map's points."""
    return serving.map_points(silver(spark, folder))


def raw_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw position and time text of every Bronze row: the Bronze sanity check."""
    return serving.raw_positions(bronze(spark, folder))


def map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, mean CO2 and mean noise per zone and 0.001-degree grid cell."""
    return serving.map_grid(silver(spark, folder))


def top_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The ten grid cells with the highest mean CO2, ranked."""
    return serving.top_grid_cells(serving.map_grid(silver(spark, folder)))


def pollution_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Connected areas of high-impact grid cells."""
    return areas.pollution_hotspots(silver(spark, folder))


def pollution_surface(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 and noise per hour for measured map cells and the cells around them."""
    return areas.pollution_surface(silver(spark, folder))


def zone_co2_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's hourly CO2 a day ahead, and what the same method gave for the last week."""
    return forecast.zone_co2_forecast(materialize(windowed_zone_summary(spark, folder), "zone-hours"))


def busiest_sensors_top(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sensors with the most Bronze rows, ranked."""
    return serving.busiest_sensors_top(bronze(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel of the monitoring page, from Gold and the map grid."""
    refined = silver(spark, folder)
    return serving.dashboard_panels(summaries.zone_hourly_summary(refined), serving.map_grid(refined))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of Bronze rows that refinement drops, each with the first rule it fails."""
    return materialize(refine.rejected_readings(bronze(spark, folder)), "silver_rejects")


# Messages ---------------------------------------------------------------------

def normalize_device_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed device payloads under Bronze column names."""
    return ingest.normalize_device_payloads(devices(spark, folder))


def explode_batch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per element of every batch-array message, with its position."""
    return ingest.explode_batch_payloads(messages(spark, folder)).drop("arrival_ts")


def unified_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """All three wire shapes landed in one Bronze-shaped table, tagged by shape."""
    return ingest.unified_bronze(messages(spark, folder))


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message with the first reason it is unusable, or NULL."""
    return quarantine.quarantine_payloads(messages(spark, folder))


def quarantine_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable raw messages per arrival day and reason."""
    return quarantine.quarantine_daily_counts(messages(spark, folder))


def payload_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types that each wire shape really carries, and since when."""
    return fields.payload_field_report(messages(spark, folder))


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Site, domain and sensor of every message topic."""
    return landing.route_topics(messages(spark, folder))


def landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records that landed more than once, with their number of copies."""
    return landing.landing_duplicates(messages(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of broker offsets missing from each topic partition."""
    return landing.offset_gaps(messages(spark, folder))


def topic_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct sensors per sensor domain and arrival hour."""
    return landing.topic_volume_hourly(messages(spark, folder))


# Fleet health -------------------------------------------------------------------

def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze with resent copies removed (first arrival kept)."""
    return health.deduplicate_readings(bronze(spark, folder))


def health_input(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated Bronze, written once for multi-branch health plans.

    The health reports read the de-duplicated readings in many branches (skew,
    ordering, runs, gaps); writing them once to the shared scratch folder cuts
    the lineage, instead of repeating the de-duplication shuffle per branch.
    """
    return materialize(deduplicated(spark, folder), "dedup")


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze without resent copies: the first arrival of each reading."""
    return deduplicated(spark, folder)


def dedup_zone_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The Gold summary with each reading counted once."""
    return summaries.zone_hourly_summary(refine.silver_readings(deduplicated(spark, folder)))


def stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of five or more consecutive readings with identical measures per sensor."""
    return health.stuck_runs(deduplicated(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between a sensor's consecutive readings, with the readings missed."""
    return health.reporting_gaps(deduplicated(spark, folder))


def clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's clock offset: the exact median of event minus arrival time."""
    return health.clock_skew(health_input(spark, folder))


def clock_skew_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's clock offset from a mergeable quantile sketch, for long histories."""
    return health.clock_skew_approx(deduplicated(spark, folder))


def skew_corrected_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's event time corrected by its sensor's clock offset."""
    return health.skew_corrected_times(health_input(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's corrected delivery delay, lateness and out-of-order flag."""
    return health.late_arrivals(health_input(spark, folder))


def arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per clock-corrected delivery-delay bucket (six fixed buckets, empty ones included)."""
    return health.arrival_delay_histogram(health.delivery_delays(health_input(spark, folder)))


def reconnect_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Late readings of a sensor that arrive together after a reconnect."""
    return health.reconnect_bursts(health.delivery_delays(health_input(spark, folder)))


def high_impact_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least three consecutive high-impact readings per sensor, for alerting."""
    return health.high_impact_episodes(deduplicated(spark, folder))


def sensor_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """One health line per sensor: volume, gaps, stuck runs, skew, late and out-of-order."""
    return health.sensor_health_report(health_input(spark, folder))


def data_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: readings, rejects, unparseable times, resends and late arrivals."""
    return health.data_quality_daily(bronze(spark, folder), dedup=health_input(spark, folder))


def sensor_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the expected reports each sensor delivered per UTC day, silent days included."""
    return fleet.sensor_uptime_daily(health_input(spark, folder))


def sensor_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor beside the other sensors of its zone in the same hours, to find drift."""
    return fleet.sensor_bias(deduplicated(spark, folder))


def spike_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Single readings that jump away from those around them."""
    return signals.spike_readings(deduplicated(spark, folder))


def sensor_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 and noise of every sensor on one common minute grid, short gaps bridged."""
    return signals.sensor_minute_series(health_input(spark, folder))


def lateness_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """What each lateness allowance would lose from the dated zone summaries."""
    columns = ("msg_id", "arrival_ts", "event_ts", "zone", "co2_ppm")
    return lateness.lateness_tradeoff(materialize(silver(spark, folder).select(*columns), "arrivals"))


# Devices -------------------------------------------------------------------------

def firmware_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sensors and messages per firmware version."""
    return devices_ops.firmware_inventory(devices(spark, folder))


def battery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Last contact, latest and lowest battery level, and message count per device sensor."""
    return devices_ops.battery_status(devices(spark, folder))


# Reference statements ------------------------------------------------------------
# DuckDB SQL over the source tables registered as views under their own names,
# stating what each query above returns.  The layers are common table
# expressions, so each statement is standalone.

def over_layers(body: str) -> str:
    layers = {
        "bronze_with_event_ts": refine.BRONZE_WITH_EVENT_TS_SQL,
        "silver": refine.SILVER_READINGS_SQL,
        "gold": summaries.ZONE_HOURLY_SUMMARY_SQL,
        "dedup": health.DEDUPLICATE_READINGS_SQL,
        "dedup_silver": refine.silver_sql("dedup"),
    }
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in layers.items())
    return f"WITH {ctes}\nSELECT * FROM ({body})"


ZONE_HOURLY_SUMMARY_SQL = over_layers("SELECT * FROM gold")
ZONE_HOUR_COUNTS_SQL = over_layers(summaries.ZONE_HOUR_COUNTS_SQL)
ZONE_COUNTS_SQL = over_layers(summaries.ZONE_COUNTS_SQL)
WINDOWED_ZONE_SUMMARY_SQL = over_layers(summaries.WINDOWED_ZONE_SUMMARY_SQL)
ZONE_DAILY_SUMMARY_SQL = over_layers(summaries.ZONE_DAILY_SUMMARY_SQL)
ZONE_TIME_OF_DAY_SUMMARY_SQL = over_layers(summaries.ZONE_TIME_OF_DAY_SUMMARY_SQL)
POLLUTION_MIX_BY_ZONE_SQL = over_layers(summaries.POLLUTION_MIX_BY_ZONE_SQL)
SENSOR_HOURLY_ROLLUP_SQL = over_layers(summaries.SENSOR_HOURLY_ROLLUP_SQL)
DEVICE_ZONE_HOURLY_SUMMARY_SQL = over_layers(
    summaries.ZONE_HOURLY_SUMMARY_SQL.replace(
        "FROM silver",
        "FROM (" + refine.silver_sql(
            "(SELECT *, " + refine.EVENT_TS_SQL + " AS event_ts FROM ("
            + ingest.NORMALIZE_DEVICE_PAYLOADS_SQL + "))") + ")"))
OVERVIEW_KPIS_SQL = over_layers(serving.OVERVIEW_KPIS_SQL)
DISTINCT_ZONES_SQL = over_layers("SELECT DISTINCT zone FROM gold")
RECORDS_BY_ZONE_SQL = over_layers(serving.RECORDS_BY_ZONE_SQL)
SUMMARY_TABLE_SQL = over_layers("SELECT * FROM gold ORDER BY zone, hour NULLS FIRST")
FILTER_ZONES_SQL = over_layers("SELECT * FROM gold WHERE zone IN ('residential', 'construction')")
GOLD_PREVIEW_SQL = over_layers("SELECT * FROM gold ORDER BY zone, hour NULLS FIRST LIMIT 20")
HOURLY_CO2_SERIES_SQL = over_layers("SELECT zone, hour, avg_co2 FROM gold WHERE hour IS NOT NULL ORDER BY zone, hour")
HOURLY_NOISE_SERIES_SQL = over_layers(
    "SELECT zone, hour, avg_noise FROM gold WHERE hour IS NOT NULL ORDER BY zone, hour")
CO2_LISTING_SQL = over_layers("SELECT msg_id, zone, hour, co2_ppm FROM silver ORDER BY zone, hour NULLS FIRST")
MAP_POINTS_SQL = over_layers("""SELECT msg_id, latitude, longitude, zone, pollution_category, co2_ppm,
  noise_db, "timestamp" FROM silver""")
RAW_POSITIONS_SQL = 'SELECT msg_id, latitude, longitude, "timestamp" FROM bronze_readings'
MAP_GRID_SQL = over_layers(serving.MAP_GRID_SQL)
TOP_GRID_CELLS_SQL = over_layers(serving.TOP_GRID_CELLS_SQL)
BUSIEST_SENSORS_TOP_SQL = serving.BUSIEST_SENSORS_TOP_SQL
REJECTED_READINGS_SQL = refine.REJECTED_READINGS_SQL
NORMALIZE_DEVICE_PAYLOADS_SQL = ingest.NORMALIZE_DEVICE_PAYLOADS_SQL
ROUTE_TOPICS_SQL = landing.ROUTE_TOPICS_SQL
LANDING_DUPLICATES_SQL = landing.LANDING_DUPLICATES_SQL
OFFSET_GAPS_SQL = landing.OFFSET_GAPS_SQL
TOPIC_VOLUME_HOURLY_SQL = landing.TOPIC_VOLUME_HOURLY_SQL
FIRMWARE_INVENTORY_SQL = devices_ops.FIRMWARE_INVENTORY_SQL
BATTERY_STATUS_SQL = devices_ops.BATTERY_STATUS_SQL
DEDUPLICATE_READINGS_SQL = over_layers("SELECT * FROM dedup")
DEDUP_ZONE_HOURLY_SUMMARY_SQL = over_layers(
    summaries.ZONE_HOURLY_SUMMARY_SQL.replace("FROM silver", "FROM dedup_silver"))
STUCK_RUNS_SQL = over_layers(health.STUCK_RUNS_SQL)
REPORTING_GAPS_SQL = over_layers(health.REPORTING_GAPS_SQL)
CLOCK_SKEW_SQL = over_layers(health.CLOCK_SKEW_SQL)
SKEW_CORRECTED_TIMES_SQL = over_layers(health.SKEW_CORRECTED_TIMES_SQL)
LATE_ARRIVALS_SQL = over_layers(health.LATE_ARRIVALS_SQL)
ARRIVAL_DELAY_HISTOGRAM_SQL = over_layers(health.ARRIVAL_DELAY_HISTOGRAM_SQL)
RECONNECT_BURSTS_SQL = over_layers(health.RECONNECT_BURSTS_SQL)
HIGH_IMPACT_EPISODES_SQL = over_layers(health.high_impact_episodes_sql("dedup_silver"))
SENSOR_HEALTH_REPORT_SQL = over_layers(health.SENSOR_HEALTH_REPORT_SQL)
DATA_QUALITY_DAILY_SQL = over_layers(health.data_quality_daily_sql())
SILVER_SQL = over_layers("SELECT * FROM silver")
EXPLODE_BATCH_PAYLOADS_SQL = ingest.EXPLODE_BATCH_PAYLOADS_SQL
UNIFIED_BRONZE_SQL = ingest.UNIFIED_BRONZE_SQL
QUARANTINE_PAYLOADS_SQL = quarantine.QUARANTINE_PAYLOADS_SQL
QUARANTINE_DAILY_COUNTS_SQL = quarantine.QUARANTINE_DAILY_COUNTS_SQL
ZONE_EXCEEDANCE_HOURS_SQL = over_layers(summaries.ZONE_EXCEEDANCE_HOURS_SQL)
POLLUTION_HOTSPOTS_SQL = over_layers(areas.POLLUTION_HOTSPOTS_SQL)
SENSOR_UPTIME_DAILY_SQL = over_layers(fleet.SENSOR_UPTIME_DAILY_SQL)
SENSOR_BIAS_SQL = over_layers(fleet.SENSOR_BIAS_SQL)
SPIKE_READINGS_SQL = over_layers(signals.SPIKE_READINGS_SQL)
SENSOR_MINUTE_SERIES_SQL = over_layers(signals.SENSOR_MINUTE_SERIES_SQL)
LATENESS_TRADEOFF_SQL = over_layers(lateness.LATENESS_TRADEOFF_SQL)
POLLUTION_SURFACE_SQL = over_layers(areas.POLLUTION_SURFACE_SQL)
