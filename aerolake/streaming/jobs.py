"""The pipeline's streaming jobs, each a function from a streaming frame to a running query.

The transformations are the same functions the batch queries use; only the
source, the sink and, where state is involved, the watermark differ.  Every
job writes its own layer and owns its own checkpoint.

Layer names written here: ``bronze``, ``silver``, ``silver_rejects``, ``gold``,
``bronze_device``, ``bronze_batch``, ``quarantine``, ``domain_<name>``,
``bronze_dedup``, ``zone_windows``, ``sensor_state``, ``health_alerts``, ``message_archive``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerolake import schemas
from aerolake.config import DEFAULT_HEALTH, DEFAULT_RULES, DEFAULT_STREAM, HealthRules, RefineRules, StreamSettings
from aerolake.functions.topics import topic_part
from aerolake.operators import ingest, quarantine, refine, summaries
from aerolake.sources.tables import Lake
from aerolake.streaming.sinks import start_append, start_snapshot, start_upsert


DEVICE_BRONZE_SCHEMA = schemas.DEVICE_BRONZE
BATCH_BRONZE_SCHEMA = schemas.BATCH_BRONZE
QUARANTINE_SCHEMA = schemas.QUARANTINE
DOMAIN_SCHEMA = schemas.DOMAIN
WINDOWS_SCHEMA = schemas.ZONE_WINDOWS
SENSOR_STATE_SCHEMA = schemas.SENSOR_STATE
REJECTS_SCHEMA = schemas.REJECTS


def start_bronze_copy(bronze: DataFrame, lake: Lake, trigger: dict | None = None) -> StreamingQuery:
    """Land already-parsed Bronze readings in the Bronze layer unchanged."""
    return start_append(bronze, lake, "bronze", trigger, "bronze_copy")


def ingest_bronze(messages: DataFrame, lake: Lake, trigger: dict | None = None) -> StreamingQuery:
    """Messages to the Bronze layer: parse every payload against the flat schema."""
    return start_append(ingest.bronze_readings(messages), lake, "bronze", trigger, "ingest_bronze")


def refine_silver(bronze: DataFrame, lake: Lake, rules: RefineRules = DEFAULT_RULES,
                  trigger: dict | None = None) -> StreamingQuery:
    """Bronze to Silver: validate, parse event time and label; append-only."""
    return start_append(refine.silver_readings(bronze, rules), lake, "silver", trigger, "refine_silver")


def quarantine_rejects(bronze: DataFrame, lake: Lake, rules: RefineRules = DEFAULT_RULES,
                       trigger: dict | None = None) -> StreamingQuery:
    """The Bronze rows Silver drops, with the first rule each fails, beside Silver."""
    return start_append(refine.rejected_readings(bronze, rules), lake, "silver_rejects", trigger,
                        "silver_rejects")


def summarize_gold(silver: DataFrame, lake: Lake, trigger: dict | None = None) -> StreamingQuery:
    """Silver to Gold: the zone-hour aggregate, replaced whole on every micro-batch.

    There is no watermark, so late rows always count; the state is one row per
    (zone, hour), at most zones x 25.
    """
    return start_snapshot(summaries.zone_hourly_summary(silver), lake, "gold", trigger, "summarize_gold")


def ingest_devices(messages: DataFrame, lake: Lake, trigger: dict | None = None) -> StreamingQuery:
    """Device-shape messages to their own Bronze layer, nested fields flattened."""
    return start_append(ingest.device_readings(messages), lake, "bronze_device", trigger, "ingest_devices")


def ingest_batches(messages: DataFrame, lake: Lake, trigger: dict | None = None) -> StreamingQuery:
    """Batch-array messages to their own Bronze layer, one row per element."""
    return start_append(ingest.batch_readings(messages), lake, "bronze_batch", trigger, "ingest_batches")


def quarantine_messages(messages: DataFrame, lake: Lake, trigger: dict | None = None) -> StreamingQuery:
    """Unusable raw messages, with their reason, to the quarantine layer."""
    return start_append(quarantine.rejected_messages(messages), lake, "quarantine", trigger,
                        "quarantine_messages")


def route_domains(messages: DataFrame, lake: Lake, domains: Iterable[str],
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """One query, table and checkpoint per sensor domain; unparsed topics go nowhere."""
    routed = messages.select(
        "msg_id", topic_part("topic", "site").alias("site"), topic_part("topic", "domain").alias("domain"),
        topic_part("topic", "sensor_id").alias("sensor_id"), "arrival_ts", "payload")
    return [start_append(routed.filter(F.col("domain") == d), lake, f"domain_{d}", trigger, f"domain_{d}")
            for d in domains]


DEDUP_STATE = T.StructType([
    T.StructField("sensor_id", T.ArrayType(T.StringType())),
    T.StructField("event_us", T.ArrayType(T.LongType())),
    T.StructField("last_kept_us", T.ArrayType(T.LongType())),
    T.StructField("newest_us", T.LongType()),
])
DEDUP_OUT = T.StructType(list(schemas.BRONZE.fields) + [T.StructField("event_ts", T.TimestampType())])
_DOUBLES = [f.name for f in schemas.BRONZE.fields if isinstance(f.dataType, T.DoubleType)]
_DEDUP_CARRY = T.StructType(list(DEDUP_OUT.fields) + [T.StructField("_nan", T.IntegerType())])


def _nan_mask(cols: list[str]):
    """Bitmask of which double columns hold NaN (pandas would turn NaN into NULL)."""
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.isnan(c), 1 << i).otherwise(0)
    return mask.cast("int")


def _restore_nan(df: DataFrame, cols: list[str]) -> DataFrame:
    for i, c in enumerate(cols):
        df = df.withColumn(c, F.when((F.col("_nan").bitwiseAND(1 << i)) != 0, F.lit(float("nan"))).otherwise(F.col(c)))
    return df.drop("_nan")

def _dedup_group(horizon_us: int, idle_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        frames = list(batches)
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        newest_us = int(rows["_a"].max())
        remembered: dict = {}
        if state.exists:
            sids, evs, lasts, newest_before = state.get
            remembered = {(s, e): a for s, e, a in zip(sids, evs, lasts)}
            newest_us = max(newest_us, newest_before)
        rows = rows.sort_values(["sensor_id", "_e", "_a", "msg_id"], kind="stable").reset_index(drop=True)
        first = ~rows.duplicated(["sensor_id", "_e"], keep="first")
        single = first & ~rows.duplicated(["sensor_id", "_e"], keep=False)
        sids, evs, arrs = rows["sensor_id"].to_numpy(), rows["_e"].to_numpy(), rows["_a"].to_numpy()
        seen = (pd.Series([(s, int(e)) in remembered for s, e in zip(sids, evs)], index=rows.index, dtype=bool)
                if remembered else pd.Series(False, index=rows.index))
        fresh = (single & ~seen).to_numpy()
        keep = fresh.copy()
        remembered.update(zip(zip(sids[fresh].tolist(), evs[fresh].tolist()), arrs[fresh].tolist()))
        # Keys with several rows in this batch, or already remembered: greedy in arrival
        # order, jumping straight to the first row beyond the horizon of the last kept one.
        slow = rows.index[~(single & ~seen)]
        if len(slow):
            part = rows.loc[slow]
            for (sid, ev), grp in part.groupby(["sensor_id", "_e"], sort=False):
                arrivals = grp["_a"].to_numpy()
                idx = grp.index.to_numpy()
                last = remembered.get((sid, int(ev)))
                i = 0
                while i < len(arrivals):
                    at = int(arrivals[i])
                    if last is not None and abs(at - last) <= horizon_us:
                        at = last
                    else:
                        # Files can come out of order, so this may have arrived long before the last kept copy.
                        keep[idx[i]] = True
                        last = at if last is None else max(last, at)
                    i = int(np.searchsorted(arrivals, at + horizon_us, side="right"))
                remembered[(sid, int(ev))] = last
        items = [(k, v) for k, v in remembered.items() if v + horizon_us >= newest_us]
        state.update(([k[0] for k, _ in items], [k[1] for k, _ in items], [v for _, v in items], newest_us))
        state.setTimeoutTimestamp(state.getCurrentProcessingTimeMs() + idle_ms)
        yield rows.loc[keep].drop(columns=["_a", "_e", "_hour", "_clock"])

    return step


def deduplicate_stream(bronze: DataFrame, lake: Lake, settings: StreamSettings = DEFAULT_STREAM,
                       trigger: dict | None = None) -> StreamingQuery:
    """Drop resent copies with state bounded by a horizon of arrival time.

    Copies share a non-NULL sensor and event time.  Taken in order of arrival
    (then ``msg_id``), a copy is dropped when a kept copy arrived at most the
    horizon earlier.  Each sensor and hour of event time is one state group, so
    groups stay small however much data there is.  A group remembers only keys
    kept within the horizon before its newest arrival, and goes once it gets no
    rows for ``dedup_idle`` of clock time.  No reading is dropped for being
    late.  Rows without a key bypass the state and are all kept.
    """
    horizon_us = int(pd.Timedelta(settings.dedup_horizon).total_seconds() * 1_000_000)
    rows = refine.with_event_time(bronze)
    keyed = F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull()
    idle_ms = int(pd.Timedelta(settings.dedup_idle).total_seconds() * 1000)
    # A watermark on the clock lets idle groups expire but makes no reading late.
    stateful = (rows.filter(keyed).withColumn("_clock", F.current_timestamp()).withWatermark("_clock", "1 second")
                .withColumn("_a", F.unix_micros("arrival_ts"))
                .withColumn("_e", F.unix_micros("event_ts"))
                .withColumn("_nan", _nan_mask(_DOUBLES))
                .withColumn("_hour", F.floor(F.col("_e") / 3_600_000_000))
                .groupBy("sensor_id", "_hour")
                .applyInPandasWithState(_dedup_group(horizon_us, idle_ms), _DEDUP_CARRY, DEDUP_STATE, "append",
                                        GroupStateTimeout.EventTimeTimeout))
    stateful = _restore_nan(stateful, _DOUBLES)
    passthrough = rows.filter(~keyed).select(*DEDUP_OUT.fieldNames())
    return start_append(stateful.unionByName(passthrough), lake, "bronze_dedup", trigger, "deduplicate_stream")


def windowed_zones(bronze: DataFrame, lake: Lake, settings: StreamSettings = DEFAULT_STREAM,
                   rules: RefineRules = DEFAULT_RULES, trigger: dict | None = None) -> StreamingQuery:
    """Dated zone windows of event time, each emitted once when final.

    The watermark trails the greatest event time seen by the lateness
    allowance; a window is appended when the watermark passes its end, and
    its state is then dropped, so state stays bounded.
    """
    silver = refine.silver_readings(bronze, rules).withWatermark("event_ts", settings.window_lateness)
    return start_append(summaries.windowed_zone_summary(silver, settings.window_size), lake, "zone_windows",
                        trigger, "windowed_zones")


STATE_FIELDS = ("event_ts", "msg_id", "co2_ppm", "noise_db", "temperature_c", "latitude", "longitude",
                "zone", "pollution_category")


def latest_sensor_state(bronze: DataFrame, lake: Lake, rules: RefineRules = DEFAULT_RULES,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert each sensor's newest valid reading and its reading count.

    The streaming aggregate keeps, per sensor, the greatest (event time,
    msg_id) reading and a count; an older reading can never replace a newer
    one, but it still counts.  Each micro-batch upserts the touched sensors.
    """
    silver = refine.silver_readings(bronze, rules)
    considered = silver.filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    agg = (considered.groupBy("sensor_id")
           .agg(F.max(F.struct(*STATE_FIELDS)).alias("_s"), F.count(F.lit(1)).alias("readings"))
           .select("sensor_id", *[F.col(f"_s.{c}").alias(c) for c in STATE_FIELDS], "readings"))
    return start_upsert(agg, lake, "sensor_state", ["sensor_id"], trigger, "latest_sensor_state")


ALERT_OUT = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("alert", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
])
ALERT_STATE = T.StructType([
    T.StructField("last_us", T.LongType()),
    T.StructField("run_len", T.LongType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("offsets", T.ArrayType(T.LongType())),
])

# Device clocks are at most this many seconds off; larger offsets are late arrivals.
MAX_SKEW_S = 60


def _alert_group(rules: HealthRules):
    gap_us = int(rules.max_gap_s * 1_000_000)
    late_us = rules.late_threshold_s * 1_000_000
    measures, min_run, reach = list(rules.stuck_measures), rules.stuck_min_run, MAX_SKEW_S

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["event_us", "msg_id"], kind="stable")
        if state.exists:
            last_us, run_len, run_key, offsets = state.get
        else:
            last_us, run_len, run_key, offsets = None, 0, None, [0] * (2 * reach + 1)
        # One counter per whole second of offset, so the median follows all readings seen.
        ahead = ((rows["event_us"] - rows["arrival_us"]) / 1e6).round()
        counts = np.array(offsets) + np.bincount(
            (ahead[ahead.abs() <= reach] + reach).astype(int), minlength=2 * reach + 1)
        seen = np.cumsum(counts)
        skew = (int(np.searchsorted(seen, seen[-1] / 2)) - reach) * 1e6 if seen[-1] else 0.0
        out = []
        sensor = key[0]
        for r in rows.itertuples(index=False):
            e, a = r.event_us, r.arrival_us
            delay = (a - e) + skew
            if delay > late_us:
                out.append((sensor, "late", r.event_ts, r.msg_id, delay / 1e6))
            if last_us is not None and e <= last_us:
                # Older than the last reading seen, or a resend of it: lateness only.
                continue
            if last_us is not None and e - last_us > gap_us:
                out.append((sensor, "gap", r.event_ts, r.msg_id, (e - last_us) / 1e6))
            mkey = "|".join(repr(getattr(r, m)) for m in measures) + f"|{r.nan_mask}"
            run_len = run_len + 1 if mkey == run_key else 1
            run_key = mkey
            if run_len == min_run:
                out.append((sensor, "stuck", r.event_ts, r.msg_id, float(run_len)))
            last_us = e
        state.update((last_us, run_len, run_key, counts.tolist()))
        yield pd.DataFrame(out, columns=ALERT_OUT.fieldNames())

    return step


def sensor_health_alerts(bronze: DataFrame, lake: Lake, rules: HealthRules = DEFAULT_HEALTH,
                         trigger: dict | None = None) -> StreamingQuery:
    """Raise stuck, gap and late alerts per sensor as readings arrive.

    Per-sensor state holds the last event time, the current run of identical
    measures and counts of clock offsets, whose median is the skew.
    A reading not newer than the last one seen (a late reading, or a resend
    of the last one) is checked for lateness only.
    State per sensor is a handful of values, and the per-sensor work of a
    micro-batch is bounded by the trigger's rate limit.
    """
    rows = refine.with_event_time(bronze).filter(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    cols = ["sensor_id", "msg_id", "event_ts", *rules.stuck_measures,
            F.unix_micros("event_ts").alias("event_us"), F.unix_micros("arrival_ts").alias("arrival_us"),
            _nan_mask(list(rules.stuck_measures)).alias("nan_mask")]
    alerts = (rows.select(*cols).groupBy("sensor_id")
              .applyInPandasWithState(_alert_group(rules), ALERT_OUT, ALERT_STATE, "append",
                                      GroupStateTimeout.NoTimeout))
    return start_append(alerts, lake, "health_alerts", trigger, "sensor_health_alerts")


ARCHIVE = T.StructType([schemas.MESSAGES[c] for c in ("topic", "broker_partition", "broker_offset", "arrival_ts", "payload")])
# Offsets of one partition that are remembered together.
OFFSET_BLOCK = 100_000
# State groups that share all blocks: a fixed number, as each costs time in every micro-batch.
ARCHIVE_GROUPS = 128
# The blocks of a group, and ranges of places seen, both ends included, in rising order.
# Offset ``o`` of the block at index ``i`` has place ``i * (OFFSET_BLOCK + 1) + o % OFFSET_BLOCK``.
PLACES_SEEN = "blocks array<string>, starts array<long>, ends array<long>"


def join_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges after adding single offsets that lie in none of them."""
    lo, hi = np.concatenate([starts, offsets]), np.concatenate([ends, offsets])
    order = np.argsort(lo)
    lo, hi = lo[order], hi[order]
    apart = lo[1:] > hi[:-1] + 1
    return lo[np.concatenate([[True], apart])], hi[np.concatenate([apart, [True]])]


def _archive_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates(["block", "broker_offset"])
    blocks, starts, ends = state.get if state.exists else ([], [], [])
    blocks, starts, ends = list(blocks), np.array(starts, np.int64), np.array(ends, np.int64)
    nth, found = pd.factorize(rows["block"])
    known = {b: i for i, b in enumerate(blocks)}
    index = np.array([known.setdefault(b, len(known)) for b in found], np.int64)
    places = index[nth] * (OFFSET_BLOCK + 1) + rows["broker_offset"].to_numpy(np.int64) % OFFSET_BLOCK
    # Ranges before the place: it was seen exactly if the last of them reaches it.
    before = np.searchsorted(starts, places, side="right")
    seen = np.concatenate([[-1], ends])[before] >= places
    if not seen.all():
        starts, ends = join_ranges(starts, ends, places[~seen])
        state.update((list(known), starts.tolist(), ends.tolist()))
    yield rows.loc[~seen, ["topic", "broker_partition", "broker_offset", "arrival_us", "payload"]]


def archive_messages(messages: DataFrame, lake: Lake, trigger: dict | None = None) -> StreamingQuery:
    """Every broker record once, exactly as sent, however often it landed.

    A record is its topic, partition and offset.  The offsets seen are kept as
    ranges and never expire, so a copy is recognised in any later micro-batch
    and after a restart, while a gapless history costs one range per block of
    ``OFFSET_BLOCK`` offsets.  Blocks also split a busy partition over tasks.
    They are dealt to ``ARCHIVE_GROUPS`` state groups, so that a fleet whose
    sensors each have a topic does not need a call per sensor and micro-batch.
    """
    number = F.floor(F.col("broker_offset") / OFFSET_BLOCK)
    block = F.concat_ws("/", number, F.coalesce(F.col("broker_partition").cast("string"), F.lit("")), "topic")
    carried = "topic string, broker_partition int, broker_offset long, arrival_us long, payload string"
    once = (messages.select("topic", "broker_partition", "broker_offset", F.unix_micros("arrival_ts").alias("arrival_us"),
                            "payload", block.alias("block"))
            .withColumn("nth", F.pmod(F.xxhash64("block"), F.lit(ARCHIVE_GROUPS))).groupBy("nth")
            .applyInPandasWithState(_archive_group, carried, PLACES_SEEN, "append", GroupStateTimeout.NoTimeout))
    return start_append(once.select("topic", "broker_partition", "broker_offset",
                                    F.timestamp_micros("arrival_us").alias("arrival_ts"), "payload"),
                        lake, "message_archive", trigger, "archive_messages")
