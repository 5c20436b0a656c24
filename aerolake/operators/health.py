"""Fleet health: resends, stuck sensors, reporting gaps, clock skew and delivery.

All per-sensor sequence work goes through :mod:`aerolake.operators.sequence`,
so no sensor's history is ever gathered in one task, and medians are exact
selections by rank, computed from histograms rather than from sorted lists.
Times are compared in whole microseconds so results do not depend on floating
rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.config import DEFAULT_HEALTH, DEFAULT_RULES, HealthRules, RefineRules
from aerolake.functions.time import MICROS_PER_SECOND, utc_day
from aerolake.operators import refine
from aerolake.operators.sequence import RunAgg, consecutive_pairs, exclusive_prefix_max, maximal_runs

BRONZE_COLUMNS = ("msg_id", "sensor_id", "timestamp", "co2_ppm", "noise_db", "temperature_c",
                  "latitude", "longitude", "humidity", "arrival_ts")


def _keyed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())


def deduplicate_readings(bronze: DataFrame) -> DataFrame:
    """Keep the first arrival of each reading (sensor, parsed event time).

    Copies are rows with the same non-NULL ``sensor_id`` and event time; the
    earliest ``arrival_ts`` wins, then the lower ``msg_id``.  Rows lacking
    either key are all kept (each is its own group via ``msg_id``).  The
    winner is an ``argmin`` aggregate, which Spark combines map-side, so even
    a reading with a huge number of copies is reduced before the shuffle.
    """
    cols = [c for c in BRONZE_COLUMNS if c in bronze.columns]
    rows = refine.with_event_time(bronze)
    lone = F.when(F.col("sensor_id").isNull() | F.col("event_ts").isNull(), F.col("msg_id"))
    rest = [c for c in cols if c not in ("arrival_ts", "msg_id")]
    best = F.min(F.struct("arrival_ts", "msg_id", *rest, "event_ts")).alias("_best")
    return (rows.groupBy("sensor_id", "event_ts", lone.alias("_lone")).agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) for c in cols], F.col("_best.event_ts").alias("event_ts")))


def stuck_runs(dedup: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """Runs of at least ``stuck_min_run`` consecutive readings with identical measures.

    Two readings match when all measures are equal, NULL equal to NULL and NaN
    equal to NaN (Spark's null-safe equality treats NaN as equal to itself).
    """
    measures = list(rules.stuck_measures)

    def joins(prev, cur):
        cond = None
        for m in measures:
            c = cur[m].eqNullSafe(prev[m])
            cond = c if cond is None else cond & c
        return cond

    runs = maximal_runs(
        _keyed(dedup), "sensor_id", ["event_ts", "msg_id"], measures, joins,
        [RunAgg("start_ts", F.min("event_ts"), F.min), RunAgg("end_ts", F.max("event_ts"), F.max)],
        rules.bucket_seconds, rules.stuck_min_run)
    return runs.select("sensor_id", "start_ts", "end_ts", F.col("_len").alias("readings"))


def reporting_gaps(dedup: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """Consecutive readings more than ``max_gap_s`` apart, with the readings missed."""
    pairs = consecutive_pairs(_keyed(dedup).select("sensor_id", "event_ts", "msg_id"),
                              "sensor_id", ["event_ts", "msg_id"], ["event_ts"], rules.bucket_seconds)
    gap_us = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")
    gap_s = gap_us / F.lit(float(MICROS_PER_SECOND))
    return (pairs.filter(gap_us > F.lit(int(rules.max_gap_s * MICROS_PER_SECOND)))
            .select("sensor_id", F.col("prev_event_ts").alias("gap_start"),
                    F.col("event_ts").alias("gap_end"), gap_s.alias("gap_s"),
                    (F.round(gap_s / F.lit(rules.interval_s)) - 1).cast("bigint").alias("missed")))


def _offsets_us(dedup: DataFrame) -> DataFrame:
    """Keyed rows with ``_d``: event time minus arrival time, in microseconds."""
    return _keyed(dedup).withColumn("_d", F.unix_micros("event_ts") - F.unix_micros("arrival_ts"))


def median_twice_us(values: DataFrame, key: str, value: str, coarse_shift: int = 20) -> DataFrame:
    """Exact median of an integer column per key, as ``_m2`` = twice the median.

    Twice the median is an integer (the sum of the two middle values, or
    twice the middle one), so no rounding happens here.  Selection runs in
    two rounds of histograms: counts per coarse bin of ``2**coarse_shift``
    units locate the bins holding the middle ranks, then counts per distinct
    value inside those bins give the values.  Each round is a partial
    aggregation, and each window runs over histogram rows of one key, never
    over its raw rows.
    """
    v = values.select(key, F.col(value).alias("_x")).withColumn("_bin", F.shiftright("_x", coarse_shift))
    hist = v.groupBy(key, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    wk = Window.partitionBy(key)
    hist = (hist.withColumn("_n", F.sum("_c").over(wk))
            .withColumn("_before", F.sum("_c").over(wk.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)))
            .fillna(0, subset=["_before"])
            .withColumn("_k1", F.floor((F.col("_n") + 1) / 2))
            .withColumn("_k2", F.floor(F.col("_n") / 2) + 1))

    def holds(k: str):
        return (F.col("_before") < F.col(k)) & (F.col(k) <= F.col("_before") + F.col("_c"))

    located = hist.filter(holds("_k1") | holds("_k2")).select(key, "_bin", "_n", "_before", "_k1", "_k2")
    fine = (v.join(located, [key, "_bin"])
            .groupBy(key, "_bin", "_n", "_before", "_k1", "_k2", "_x").agg(F.count(F.lit(1)).alias("_c")))
    wf = Window.partitionBy(key, "_bin").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_hi", F.col("_before") + F.sum("_c").over(wf))
    fine = fine.withColumn("_lo", F.col("_hi") - F.col("_c") + 1)

    def hit(k: str):
        return F.when((F.col("_lo") <= F.col(k)) & (F.col(k) <= F.col("_hi")), F.col("_x"))

    picked = fine.groupBy(key, "_n").agg(F.max(hit("_k1")).alias("_v1"), F.max(hit("_k2")).alias("_v2"))
    return picked.select(key, "_n", (F.col("_v1") + F.col("_v2")).alias("_m2"))


def clock_skew_exact(dedup: DataFrame) -> DataFrame:
    """Per sensor: ``readings``, ``skew_s`` and ``_m2_us`` (twice the median offset, µs)."""
    m = median_twice_us(_offsets_us(dedup), "sensor_id", "_d")
    return m.select("sensor_id", F.col("_n").alias("readings"),
                    (F.col("_m2") / F.lit(2.0 * MICROS_PER_SECOND)).alias("skew_s"),
                    F.col("_m2").alias("_m2_us"))


def clock_skew(dedup: DataFrame) -> DataFrame:
    """Each sensor's clock offset: the exact median of event minus arrival time, seconds."""
    return clock_skew_exact(dedup).drop("_m2_us")


def clock_skew_approx(dedup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median offset per sensor from a mergeable quantile sketch.

    For long histories: rank error at most ``readings / accuracy``, and the
    value returned is one of the sensor's own offsets.
    """
    d = _offsets_us(dedup).withColumn("_ds", F.col("_d") / F.lit(float(MICROS_PER_SECOND)))
    return d.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"),
                                      F.percentile_approx("_ds", 0.5, accuracy).alias("skew_s"))


def skew_corrected_times(dedup: DataFrame) -> DataFrame:
    """Each keyed reading with its sensor's skew and the corrected event time.

    ``corrected_ts`` is the event time minus the skew, rounded to the nearest
    microsecond, halves away from zero, computed exactly on integers.
    """
    skew = clock_skew_exact(dedup).select("sensor_id", "skew_s", "_m2_us")
    num = F.lit(2) * F.unix_micros("event_ts") - F.col("_m2_us")
    half_away = F.signum(num).cast("long") * F.floor((F.abs(num) + 1) / 2).cast("long")
    return (_keyed(dedup).join(skew, "sensor_id")
            .select("msg_id", "sensor_id", "event_ts", "skew_s",
                    F.timestamp_micros(half_away).alias("corrected_ts")))


def delivery_delays(dedup: DataFrame, rules: HealthRules = DEFAULT_HEALTH,
                    skew: DataFrame | None = None) -> DataFrame:
    """Each keyed reading's clock-corrected delivery delay and whether it is late.

    ``delay_s`` is arrival minus event time plus the sensor's skew, computed
    on whole microseconds (twice the median keeps it an integer).  ``skew``
    may pass :func:`clock_skew_exact`'s result when it is already at hand.
    """
    skew = (clock_skew_exact(dedup) if skew is None else skew).select("sensor_id", "skew_s", "_m2_us")
    delay2 = F.lit(2) * (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) + F.col("_m2_us")
    return (_keyed(dedup).select("msg_id", "sensor_id", "event_ts", "arrival_ts").join(skew, "sensor_id")
            .select("msg_id", "sensor_id", "event_ts", "arrival_ts",
                    (delay2 / F.lit(2.0 * MICROS_PER_SECOND)).alias("delay_s"),
                    (delay2 > F.lit(int(2 * rules.late_threshold_s * MICROS_PER_SECOND))).alias("is_late")))


def late_arrivals(dedup: DataFrame, rules: HealthRules = DEFAULT_HEALTH,
                  skew: DataFrame | None = None) -> DataFrame:
    """Delivery delay after clock correction, lateness and out-of-order flags per reading.

    A reading is out of order when some reading of the same sensor that
    arrived earlier (by arrival time, then ``msg_id``) has a later event time:
    a running maximum over the arrival order, split into buckets for skew
    safety.
    """
    delays = delivery_delays(dedup, rules, skew)
    ordered = exclusive_prefix_max(delays, "sensor_id", ["arrival_ts", "msg_id"], "event_ts",
                                   rules.bucket_seconds, "_max_before")
    return ordered.select("msg_id", "sensor_id", "event_ts", "arrival_ts", "delay_s", "is_late",
                          F.coalesce(F.col("_max_before") > F.col("event_ts"), F.lit(False)).alias("is_out_of_order"))


# Bucket bounds of the delay histogram, in seconds: below 0, then [0, 5), [5, 60), ...
DELAY_BUCKET_BOUNDS = (0.0, 5.0, 60.0, 600.0, 3600.0)


def arrival_delay_histogram(late: DataFrame) -> DataFrame:
    """Readings per delay bucket; all six buckets appear, empty ones with 0."""
    bucket = F.lit(len(DELAY_BUCKET_BOUNDS))
    for i in range(len(DELAY_BUCKET_BOUNDS) - 1, -1, -1):
        bucket = F.when(F.col("delay_s") < DELAY_BUCKET_BOUNDS[i], i).otherwise(bucket)
    counts = late.groupBy(bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    spark = late.sparkSession
    lowers = [(0, None)] + [(i + 1, b) for i, b in enumerate(DELAY_BUCKET_BOUNDS)]
    frame = spark.createDataFrame(lowers, "bucket int, lower_s double")
    return (frame.join(counts, "bucket", "left")
            .select("bucket", "lower_s", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def reconnect_bursts(late: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """Late readings of a sensor that arrive together, each less than ``burst_gap_s`` apart."""
    rows = (late.filter(F.col("is_late")).select("sensor_id", "msg_id", "arrival_ts")
            .withColumn("_a", F.unix_micros("arrival_ts")))
    limit = F.lit(int(rules.burst_gap_s * MICROS_PER_SECOND))
    runs = maximal_runs(
        rows, "sensor_id", ["arrival_ts", "msg_id"], ["_a"], lambda p, c: (c["_a"] - p["_a"]) < limit,
        [RunAgg("burst_start", F.min("arrival_ts"), F.min), RunAgg("burst_end", F.max("arrival_ts"), F.max)],
        rules.bucket_seconds, rules.burst_min_size)
    return runs.select("sensor_id", "burst_start", "burst_end", F.col("_len").alias("size"))


def high_impact_episodes(dedup: DataFrame, refine_rules: RefineRules = DEFAULT_RULES,
                         rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """Runs of at least ``episode_min_len`` consecutive valid readings labelled high impact."""
    valid = refine.label_readings(dedup.filter(refine.is_valid(refine_rules)), refine_rules)
    rows = _keyed(valid).withColumn("_hi", F.col("pollution_category") == refine_rules.top_tier)
    runs = maximal_runs(
        rows, "sensor_id", ["event_ts", "msg_id"], ["_hi"], lambda p, c: c["_hi"] & p["_hi"],
        [RunAgg("start_ts", F.min("event_ts"), F.min), RunAgg("end_ts", F.max("event_ts"), F.max),
         RunAgg("max_co2", F.max("co2_ppm"), F.max), RunAgg("_all_hi", F.min(F.col("_hi").cast("int")), F.min)],
        rules.bucket_seconds, rules.episode_min_len)
    return (runs.filter(F.col("_all_hi") == 1)
            .select("sensor_id", "start_ts", "end_ts", F.col("_len").alias("readings"), "max_co2"))


def sensor_health_report(dedup: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """One line per sensor: volume, span, gaps, stuck runs, skew, late and out-of-order counts.

    Every part is an aggregate with one row per sensor, so the joins combine
    small tables keyed by sensor.
    """
    keyed = _keyed(dedup)
    base = keyed.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"),
                                          F.min("event_ts").alias("first_ts"),
                                          F.max("event_ts").alias("last_ts"))
    gaps = reporting_gaps(dedup, rules).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("missed").alias("missed"))
    stuck = stuck_runs(dedup, rules).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("stuck_runs"))
    exact_skew = clock_skew_exact(dedup)
    skew = exact_skew.select("sensor_id", "skew_s")
    late = late_arrivals(dedup, rules, exact_skew).groupBy("sensor_id").agg(
        F.sum(F.col("is_late").cast("long")).alias("late"),
        F.sum(F.col("is_out_of_order").cast("long")).alias("out_of_order"))
    zero = F.lit(0).cast("bigint")
    return (base.join(gaps, "sensor_id", "left").join(stuck, "sensor_id", "left")
            .join(skew, "sensor_id", "left").join(late, "sensor_id", "left")
            .select("sensor_id", "readings", "first_ts", "last_ts",
                    F.coalesce("gaps", zero).alias("gaps"), F.coalesce("missed", zero).alias("missed"),
                    F.coalesce("stuck_runs", zero).alias("stuck_runs"), "skew_s",
                    F.coalesce("late", zero).alias("late"),
                    F.coalesce("out_of_order", zero).alias("out_of_order")))


def data_quality_daily(bronze: DataFrame, refine_rules: RefineRules = DEFAULT_RULES,
                       rules: HealthRules = DEFAULT_HEALTH, dedup: DataFrame | None = None) -> DataFrame:
    """Per UTC arrival day: readings, rejects, unparseable times, resends and late arrivals.

    Resends per day are the day's rows minus the day's rows kept by
    de-duplication, so no row-level join against the de-duplicated table is
    needed; late rows are counted from the late-arrival flags by their own
    arrival day.  All parts are one row per day.  ``dedup`` may pass the
    de-duplicated readings when they are already at hand.
    """
    flagged = refine.with_event_time(bronze).select(
        utc_day("arrival_ts").alias("day"),
        refine.rejection_reason(refine_rules).isNotNull().cast("long").alias("_rej"),
        F.col("event_ts").isNull().cast("long").alias("_unparsed"))
    base = flagged.groupBy("day").agg(F.count(F.lit(1)).alias("readings"), F.sum("_rej").alias("rejected"),
                                      F.sum("_unparsed").alias("unparsed_time"))
    dedup = deduplicate_readings(bronze) if dedup is None else dedup
    kept = dedup.groupBy(utc_day("arrival_ts").alias("day")).agg(F.count(F.lit(1)).alias("_kept"))
    late = (delivery_delays(dedup, rules).filter(F.col("is_late"))
            .groupBy(utc_day("arrival_ts").alias("day")).agg(F.count(F.lit(1)).alias("_late")))
    zero = F.lit(0).cast("bigint")
    return (base.join(kept, "day", "left").join(late, "day", "left")
            .select("day", "readings", "rejected", "unparsed_time",
                    (F.col("readings") - F.coalesce("_kept", zero)).alias("resent"),
                    F.coalesce("_late", zero).alias("late")))


# Reference statements in DuckDB.  Each is a plain per-sensor window over the
# whole history: the obvious formulation, against which the bucketed plans
# above are checked.
_KEYED = "SELECT * FROM dedup WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL"

DEDUPLICATE_READINGS_SQL = """SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, event_ts,
      CASE WHEN sensor_id IS NULL OR event_ts IS NULL THEN msg_id END
      ORDER BY arrival_ts, msg_id) AS _rn
  FROM bronze_with_event_ts) WHERE _rn = 1"""

STUCK_RUNS_SQL = f"""WITH k AS ({_KEYED}),
m AS (SELECT *, CASE WHEN lag(msg_id) OVER w IS NULL THEN 1
    WHEN co2_ppm IS NOT DISTINCT FROM lag(co2_ppm) OVER w AND noise_db IS NOT DISTINCT FROM lag(noise_db) OVER w
     AND temperature_c IS NOT DISTINCT FROM lag(temperature_c) OVER w
     AND humidity IS NOT DISTINCT FROM lag(humidity) OVER w THEN 0 ELSE 1 END AS s
  FROM k WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ts, msg_id)),
r AS (SELECT *, sum(s) OVER (PARTITION BY sensor_id ORDER BY event_ts, msg_id ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT sensor_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings
FROM r GROUP BY sensor_id, run HAVING count(*) >= 5"""

REPORTING_GAPS_SQL = f"""WITH k AS ({_KEYED}),
p AS (SELECT sensor_id, event_ts, lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts, msg_id) AS prev FROM k)
SELECT sensor_id, prev AS gap_start, event_ts AS gap_end,
  (epoch_us(event_ts) - epoch_us(prev)) / 1e6 AS gap_s,
  CAST(round((epoch_us(event_ts) - epoch_us(prev)) / 1e6 / 10) - 1 AS BIGINT) AS missed
FROM p WHERE epoch_us(event_ts) - epoch_us(prev) > 15000000"""

# Twice the exact median offset per sensor, in microseconds, by explicit ranks.
SKEW_SQL = f"""WITH k AS ({_KEYED}),
d AS (SELECT sensor_id, epoch_us(event_ts) - epoch_us(arrival_ts) AS d,
    row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_us(event_ts) - epoch_us(arrival_ts)) AS rn,
    count(*) OVER (PARTITION BY sensor_id) AS n FROM k)
SELECT sensor_id, any_value(n) AS readings,
  sum(d) FILTER (WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1) * CASE WHEN any_value(n) % 2 = 1 THEN 2 ELSE 1 END AS m2
FROM d GROUP BY sensor_id"""

CLOCK_SKEW_SQL = f"SELECT sensor_id, readings, m2 / 2e6 AS skew_s FROM ({SKEW_SQL})"

SKEW_CORRECTED_TIMES_SQL = f"""WITH k AS ({_KEYED}), sk AS ({SKEW_SQL})
SELECT msg_id, sensor_id, event_ts, m2 / 2e6 AS skew_s,
  make_timestamptz(CAST(CASE WHEN 2 * epoch_us(event_ts) - m2 >= 0 THEN (2 * epoch_us(event_ts) - m2 + 1) // 2
       ELSE -((m2 - 2 * epoch_us(event_ts) + 1) // 2) END AS BIGINT)) AS corrected_ts
FROM k JOIN sk USING (sensor_id)"""

LATE_ARRIVALS_SQL = f"""WITH k AS ({_KEYED}), sk AS ({SKEW_SQL})
SELECT msg_id, sensor_id, event_ts, arrival_ts,
  (2 * (epoch_us(arrival_ts) - epoch_us(event_ts)) + m2) / 2e6 AS delay_s,
  (2 * (epoch_us(arrival_ts) - epoch_us(event_ts)) + m2) > 120000000 AS is_late,
  coalesce(max(event_ts) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, msg_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > event_ts, false) AS is_out_of_order
FROM k JOIN sk USING (sensor_id)"""

ARRIVAL_DELAY_HISTOGRAM_SQL = f"""WITH la AS ({LATE_ARRIVALS_SQL}),
b AS (SELECT * FROM (VALUES (0, NULL::DOUBLE), (1, 0e0), (2, 5e0), (3, 60e0), (4, 600e0), (5, 3600e0)) t(bucket, lower_s))
SELECT CAST(b.bucket AS INTEGER) AS bucket, b.lower_s, count(la.msg_id) AS rows FROM b LEFT JOIN la ON
  CASE WHEN la.delay_s < 0 THEN 0 WHEN la.delay_s < 5 THEN 1 WHEN la.delay_s < 60 THEN 2
       WHEN la.delay_s < 600 THEN 3 WHEN la.delay_s < 3600 THEN 4 ELSE 5 END = b.bucket
GROUP BY b.bucket, b.lower_s"""

RECONNECT_BURSTS_SQL = f"""WITH la AS ({LATE_ARRIVALS_SQL}),
l AS (SELECT sensor_id, msg_id, arrival_ts,
    CASE WHEN lag(arrival_ts) OVER w IS NULL
      OR epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) >= 1000000 THEN 1 ELSE 0 END AS s
  FROM la WHERE is_late WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ts, msg_id)),
r AS (SELECT *, sum(s) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, msg_id ROWS UNBOUNDED PRECEDING) AS run FROM l)
SELECT sensor_id, min(arrival_ts) AS burst_start, max(arrival_ts) AS burst_end, count(*) AS size
FROM r GROUP BY sensor_id, run HAVING count(*) >= 2"""


def high_impact_episodes_sql(silver_of_dedup: str) -> str:
    """Episodes over a relation of refined, de-duplicated readings."""
    return f"""WITH k AS (SELECT * FROM {silver_of_dedup} WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL),
m AS (SELECT *, CASE WHEN pollution_category = 'High Impact'
      AND lag(pollution_category) OVER w = 'High Impact' THEN 0 ELSE 1 END AS s
  FROM k WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ts, msg_id)),
r AS (SELECT *, sum(s) OVER (PARTITION BY sensor_id ORDER BY event_ts, msg_id ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT sensor_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings, max(co2_ppm) AS max_co2
FROM r GROUP BY sensor_id, run
HAVING count(*) >= 3 AND bool_and(pollution_category = 'High Impact')"""


SENSOR_HEALTH_REPORT_SQL = f"""WITH k AS ({_KEYED}),
g AS (SELECT sensor_id, count(*) AS gaps, sum(missed) AS missed FROM ({REPORTING_GAPS_SQL}) GROUP BY sensor_id),
st AS (SELECT sensor_id, count(*) AS stuck_runs FROM ({STUCK_RUNS_SQL}) GROUP BY sensor_id),
sk AS ({CLOCK_SKEW_SQL}),
la AS (SELECT sensor_id, count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE is_out_of_order) AS out_of_order
       FROM ({LATE_ARRIVALS_SQL}) GROUP BY sensor_id)
SELECT k.sensor_id, count(*) AS readings, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
  coalesce(any_value(g.gaps), 0) AS gaps, CAST(coalesce(any_value(g.missed), 0) AS BIGINT) AS missed,
  coalesce(any_value(st.stuck_runs), 0) AS stuck_runs, any_value(sk.skew_s) AS skew_s,
  coalesce(any_value(la.late), 0) AS late, coalesce(any_value(la.out_of_order), 0) AS out_of_order
FROM k LEFT JOIN g USING (sensor_id) LEFT JOIN st USING (sensor_id) LEFT JOIN sk USING (sensor_id)
  LEFT JOIN la USING (sensor_id) GROUP BY k.sensor_id"""


def data_quality_daily_sql() -> str:
    """Daily quality counts, in DuckDB; needs relations bronze_with_event_ts and dedup."""
    return f"""WITH la AS ({LATE_ARRIVALS_SQL}),
b AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, count(*) AS readings,
    count(*) FILTER (WHERE co2_ppm IS NULL OR isnan(co2_ppm) OR noise_db IS NULL OR isnan(noise_db)
      OR temperature_c IS NULL OR isnan(temperature_c) OR latitude IS NULL OR isnan(latitude)
      OR longitude IS NULL OR isnan(longitude) OR NOT (co2_ppm > 0 AND co2_ppm < 10000)
      OR NOT (noise_db > 10 AND noise_db < 150)) AS rejected,
    count(*) FILTER (WHERE event_ts IS NULL) AS unparsed_time
  FROM bronze_with_event_ts GROUP BY 1),
kept AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, count(*) AS kept FROM dedup GROUP BY 1),
late AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, count(*) AS late FROM la WHERE is_late GROUP BY 1)
SELECT b.day, b.readings, b.rejected, b.unparsed_time, b.readings - coalesce(kept.kept, 0) AS resent,
  coalesce(late.late, 0) AS late
FROM b LEFT JOIN kept USING (day) LEFT JOIN late USING (day)"""
