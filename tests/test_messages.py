"""Parsing, mapping and judging raw messages, on hand-built messages.

All payloads here are made up for the tests, including the broken ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import ingest, landing, quarantine

T0 = dt.datetime(2026, 3, 2, 6, 0)
DEV = "harbourside/sensors/air/snr-000001"
GOOD_DEVICE = ('{"sensor_id": "snr-000001", "timestamp": "2026-03-02T06:00:00Z", "temperature": 3.5, '
               '"humidity": 80.1, "co2_ppm": 612, "noise_dba": 48.2, "location": {"lat": 51.7, "lon": 5.3}, '
               '"battery": 56, "fw": "2.5.0"}')
GOOD_FLAT = ('{"timestamp": "2026-03-02T06:00:00Z", "co2_ppm": 598.0, "noise_db": 52.6, "temperature_c": 4.1, '
             '"latitude": 51.74, "longitude": 5.38}')


def msgs(spark, rows):
    full = [(i, topic, 0, i, T0, payload) for i, (topic, payload) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.MESSAGES)


def test_flat_parse_field_by_field(spark):
    df = msgs(spark, [
        ("readings.flat.v1", GOOD_FLAT),
        ("readings.flat.v1", '{"timestamp": 7, "co2_ppm": "NaN", "noise_db": "warm", "Latitude": 1.0}'),
        ("readings.flat.v1", "{broken"), ("readings.flat.v1", ""), ("readings.flat.v1", "null"),
        ("readings.flat.v1", "[1]"), (DEV, GOOD_DEVICE),
    ])
    rows = {r.msg_id: r for r in ingest.bronze_readings(df).collect()}
    assert len(rows) == 7
    assert rows[0].co2_ppm == 598.0 and rows[0].longitude == 5.38
    r1 = rows[1]
    assert r1.timestamp == "7" and r1.co2_ppm != r1.co2_ppm and r1.noise_db is None and r1.latitude is None
    for i in (2, 3, 4, 5):
        assert all(rows[i][c] is None for c in ("timestamp", "co2_ppm", "noise_db", "latitude"))
    assert rows[6].timestamp == "2026-03-02T06:00:00Z" and rows[6].co2_ppm == 612.0 and rows[6].noise_db is None


def test_device_readings(spark):
    df = msgs(spark, [
        (DEV, GOOD_DEVICE),
        (DEV, '{"sensor_id": 42, "timestamp": "later", "location": "here", "battery": 5.5, "co2_ppm": 400}'),
        (DEV, "[1, 2]"), ("readings.flat.v1", GOOD_FLAT), (DEV, '{"location": null}'),
    ])
    rows = {r.msg_id: r for r in ingest.device_readings(df).collect()}
    assert sorted(rows) == [0, 1, 4]
    assert rows[0].noise_db == 48.2 and rows[0].latitude == 51.7 and rows[0].battery == 56
    assert rows[1].sensor_id == "42" and rows[1].latitude is None and rows[1].battery is None
    assert rows[1].co2_ppm == 400.0


def test_batch_explode(spark):
    df = msgs(spark, [
        ("readings.batch.v1", '[{"sensor_id": "gw-1", "timestamp": "2026-03-02 07:00:00", "temperature": 1.5, '
                              '"humidity": 60}, 3, {"temperature": "NaN"}]'),
        ("readings.batch.v1", '{"sensor_id": "gw-2", "temperature": 2.0}'),
        ("readings.batch.v1", '"text"'), ("readings.batch.v1", "{broken"), (DEV, '[{"temperature": 1}]'),
    ])
    rows = sorted((r.msg_id, r.pos, r.sensor_id, r.temperature) for r in ingest.explode_batch_payloads(df).collect())
    assert [(m, p, s) for m, p, s, _ in rows] == [(0, 0, "gw-1"), (0, 1, None), (0, 2, None), (1, 0, "gw-2")]
    assert rows[0][3] == 1.5 and rows[1][3] is None and rows[2][3] != rows[2][3]


@pytest.mark.parametrize("topic, payload, reason", [
    (DEV, GOOD_DEVICE, None),
    (DEV, "{broken", "invalid_json"),
    (DEV, "", "invalid_json"),
    (DEV, "   ", "invalid_json"),
    (DEV, None, "invalid_json"),
    (DEV, "null", "not_an_object"),
    (DEV, "[1]", "not_an_object"),
    (DEV, '"just a string"', "not_an_object"),
    (DEV, '{"sensor_id": 7, "timestamp": "soon"}', "bad_timestamp"),
    (DEV, '{"temperature": "warm"}', "type_mismatch"),
    (DEV, '{"co2_ppm": 612, "noise_dba": 48.2, "location": "here"}', "type_mismatch"),
    (DEV, '{"timestamp": "2024-01-01T06:00:00Z"}', "missing_field"),
    (DEV, GOOD_DEVICE.replace('"co2_ppm": 612', '"co2_ppm": "NaN"'), None),
    (DEV, GOOD_DEVICE.replace('"co2_ppm": 612', '"co2_ppm": null'), "missing_field"),
    (DEV, GOOD_DEVICE.replace('"temperature"', '"température"'), "missing_field"),
    ("readings.flat.v1", GOOD_FLAT, None),
    ("readings.flat.v1", GOOD_FLAT.replace('"noise_db": 52.6, ', ""), "missing_field"),
    ("readings.flat.v1", GOOD_FLAT.replace('"2026-03-02T06:00:00Z"', "null"), "bad_timestamp"),
    ("readings.batch.v1", '[{"sensor_id": "gw-1", "timestamp": "2026-03-02 07:00:00", "temperature": 1.5}]', None),
    ("readings.batch.v1", '[{"sensor_id": "gw-1", "timestamp": "2026-03-02 07:00:00", "temperature": 1.5}, '
                          '{"timestamp": "bad", "temperature": "x"}, 5]', "type_mismatch"),
    ("readings.batch.v1", '[{"timestamp": "2026-03-02 07:00:00"}, 5]', "missing_field"),
    ("readings.batch.v1", '[5, {"timestamp": "2026-03-02 07:00:00"}]', "not_an_object"),
    ("readings.batch.v1", '{"timestamp": "2026-03-02 07:00:00", "temperature": 1.0}', "not_an_object"),
    ("readings.batch.v1", '["{\\"timestamp\\": \\"2026-03-02 07:00:00\\", \\"temperature\\": 1.0}"]', "not_an_object"),
    ("readings.batch.v1", "[] x", "invalid_json"),
    (DEV, '{"co2_ppm": 1} x', "invalid_json"),
    (DEV, '{"co2_ppm": 1}] x', "invalid_json"),
    (DEV, "{'co2_ppm': 1}", "invalid_json"),
    (DEV, GOOD_DEVICE + " \n", None),
    (DEV, GOOD_DEVICE.replace("612", '"Infinity"'), "type_mismatch"),
])
def test_quarantine_reason(spark, topic, payload, reason):
    got = quarantine.quarantine_payloads(msgs(spark, [(topic, payload)])).first()
    assert got.reason == reason


def test_route_topics(spark):
    topics = ["harbourside/sensors/air/snr-1", "Harbourside/Sensors/air/snr-1", "a/sensor/air/x", "a/sensors/air",
              "a/sensors/air/x/y", "a/sensors//x", "readings.flat.v1", "oldmill/sensors/noise/snr-2"]
    df = msgs(spark, [(t, "{}") for t in topics])
    got = [(r.site, r.domain, r.sensor_id) for r in landing.route_topics(df).orderBy("msg_id").collect()]
    none = (None, None, None)
    assert got == [("harbourside", "air", "snr-1"), none, none, none, none, none, none, ("oldmill", "noise", "snr-2")]


def test_landing_duplicates(spark):
    rows = [(1, "t", 0, 5, T0, "{}"), (1, "t", 0, 5, T0, "{}"), (2, "t", 0, 6, T0, "{}"), (3, "t", 1, 5, T0, "{}")]
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    assert [tuple(r) for r in landing.landing_duplicates(df).collect()] == [("t", 0, 5, 1, 2)]


def test_inline_and_folded_batch_reasons_agree(spark, data_dir):
    from pyspark.sql import functions as F
    from aerolake.plans import batch
    msgs = batch.messages(spark, f"{data_dir}/odd").filter(F.col("topic") == "readings.batch.v1")
    folded = quarantine.judge_messages(msgs).select("msg_id", "reason")
    inline = msgs.select("msg_id", quarantine._inline_batch_reason(F.col("payload")).alias("reason"))
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(map(tuple, inline.collect()), key=str)


def test_kafka_options_and_message_frame(spark, tmp_path):
    from aerolake.sources.replay import kafka_options, message_source
    opts = kafka_options("broker:9092", "readings.flat.v1", group="ingest")
    assert opts["subscribe"] == "readings.flat.v1" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.fetch.max.bytes"] == str(50 * 1024 * 1024) and opts["kafka.group.id"] == "ingest"
    (tmp_path / "landing").mkdir()
    stream = message_source(spark, schemas.MESSAGES, path=str(tmp_path / "landing"), max_messages_per_trigger=10)
    assert stream.isStreaming and stream.schema == schemas.MESSAGES


def test_reasons_on_odd_tables_are_known(spark, data_dir):
    from aerolake.plans import batch
    got = {r.reason for r in batch.quarantine_payloads(spark, f"{data_dir}/odd").select("reason").distinct().collect()}
    assert None in got and (got - {None}) <= set(quarantine.REASONS) and len(got) == 6


def test_payload_must_be_one_whole_json_value(spark):
    """Payloads made up for the test: text after the value and a bare NaN are not JSON."""
    broken = ['{"co2_ppm": 1} x', '{"co2_ppm": 1}] x', '{"co2_ppm": NaN}', '{"co2_ppm": 1}, {}', "{'co2_ppm': 1}"]
    flat = ingest.parse_readings(msgs(spark, [("readings.flat.v1", p) for p in broken]))
    assert [r.co2_ppm for r in flat.collect()] == [None] * len(broken)
    assert ingest.device_readings(msgs(spark, [(DEV, p) for p in broken])).count() == 0


def test_infinities_are_named_in_flat_payloads_only(spark):
    text = '{"co2_ppm": "-INF", "noise_db": "Infinity", "noise_dba": "Infinity"}'
    flat = ingest.parse_readings(msgs(spark, [("readings.flat.v1", text)])).first()
    assert (flat.co2_ppm, flat.noise_db) == (-float("inf"), float("inf"))
    device = ingest.device_readings(msgs(spark, [(DEV, text)])).first()
    assert (device.co2_ppm, device.noise_db) == (None, None)


def test_text_elements_that_hold_json_are_not_objects(spark):
    text = '["{\\"temperature\\": 1}", "\\u007b\\"temperature\\": 1}", {"temperature": 2}]'
    rows = ingest.explode_batch_payloads(msgs(spark, [("readings.batch.v1", text)])).orderBy("pos").collect()
    assert [r.temperature for r in rows] == [None, None, 2.0]


def test_grid_survives_infinite_position(spark):
    from aerolake.operators import serving
    df = spark.createDataFrame([("z", float("inf"), 1.0, 400.0, 50.0)],
                               "zone string, latitude double, longitude double, co2_ppm double, noise_db double")
    assert serving.map_grid(df).first().cell_lat is None


def test_elements_of_a_streamed_batch_are_parsed_only_twice(spark):
    """Once as text and once as numbers, however many rules look at their fields."""
    messages = spark.createDataFrame([], schemas.MESSAGES).select(quarantine._inline_batch_reason(F.col("payload")))
    plan = messages._jdf.queryExecution().analyzed().toString()
    assert plan.count("from_json(namedlambdavariable") == 2


def test_judging_messages_shuffles_nothing(spark):
    judged = quarantine.quarantine_payloads(spark.createDataFrame([], schemas.MESSAGES).unionByName(
        spark.createDataFrame([(1, "readings.batch.v1", 0, 0, dt.datetime(2026, 3, 2), "[1]")], schemas.MESSAGES)))
    assert [r.reason for r in judged.collect()] == ["not_an_object"]
    assert "Exchange" not in judged._jdf.queryExecution().executedPlan().toString()
