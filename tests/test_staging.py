import datetime as dt

from pyspark.sql import functions as F

from fixtures import GOLDEN_PAYLOADS, topic
from shopstream import schemas
from shopstream.operators import staging
from shopstream.sources.topic import kafka_messages


def test_golden_messages_stage_fourteen_rows(spark):
    raw = staging.parse_raw_messages(topic(spark, GOLDEN_PAYLOADS))
    staged = staging.stage_events(raw)
    assert staged.count() == 14
    nulls = staged.where(F.col("session_id").isNull()).select("event_id").collect()
    assert [r.event_id for r in nulls] == ["e12"]
    e13 = staged.where(F.col("event_id") == "e13").first()
    assert e13.event_type is None


def test_corrupt_payload_is_kept_aside(spark):
    # made-up messages, some deliberately not JSON
    msgs = topic(spark, ["not json", '{"a": 1}', None, "[1, 2]", '{"event_type": "view"}', '{"a": 1} x'])
    raw = staging.parse_raw_messages(msgs).orderBy("msg_offset").collect()
    assert [r.corrupt_payload for r in raw] == ["not json", None, None, None, None, '{"a": 1} x']
    assert [r.event_data is None for r in raw] == [True, False, True, False, False, True]
    assert all(r.loaded_at is not None for r in raw)
    reasons = staging.quarantine_corrupt_messages(msgs).orderBy("msg_offset").select("reason").collect()
    assert [r.reason for r in reasons] == ["not_json", "no_event_type", "not_json", "not_object", "not_json"]
    staged = staging.stage_events(staging.parse_raw_messages(msgs)).count()
    assert staged + len(reasons) == msgs.count()


def test_bad_values_keep_the_row(spark):
    msgs = topic(spark, ['{"event_type": "view", "price": "n/a", "timestamp": "never"}'])
    row = staging.stage_events(staging.parse_raw_messages(msgs)).first()
    assert row.event_type == "view" and row.price is None and row.event_timestamp is None


def test_loaded_at_is_naive_utc_whatever_the_session_zone(spark):
    msgs = topic(spark, ['{"event_type": "view"}'])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        loaded = staging.parse_raw_messages(msgs).first().loaded_at
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(loaded) == "2024-01-01 09:00:00"


def test_encoded_events_stage_back_to_the_same_rows(spark):
    staged = staging.stage_events(staging.parse_raw_messages(topic(spark, GOLDEN_PAYLOADS)))
    encoded = staging.encode_events(staged)
    values = [r.value for r in encoded.collect()]
    assert all('"session_id": ' in v and '"event_type": ' in v for v in values)
    again = staging.stage_events(staging.parse_raw_messages(topic(spark, values)))
    cols = [c for c in staged.columns if c != "loaded_at"]
    assert sorted(map(tuple, again.select(cols).collect()), key=str) == \
        sorted(map(tuple, staged.select(cols).collect()), key=str)


def test_stage_messages_keeps_message_columns(spark):
    rows = staging.stage_messages(topic(spark, GOLDEN_PAYLOADS)).collect()
    assert len(rows) == 14
    assert rows[0].payload == GOLDEN_PAYLOADS[0] and rows[0].msg_ts is not None


def test_encoded_time_does_not_move_with_the_session_zone(spark):
    from fixtures import event
    msgs = topic(spark, [event("a", "u", "s", "view", "X", 1.0, "2025-03-09T02:30:27.2"),
                         event("b", "u", "s", "view", "X", 1.0, "2025-03-09T02:30:27")])
    staged = staging.stage_events(staging.parse_raw_messages(msgs))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        values = sorted(r.value for r in staging.encode_events(staged).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert '"timestamp": "2025-03-09T02:30:27.200000"' in values[0]
    assert '"timestamp": "2025-03-09T02:30:27"' in values[1]


def test_staging_decodes_each_payload_in_one_place(spark, capsys):
    msgs = topic(spark, GOLDEN_PAYLOADS)
    staging.stage_events(staging.parse_raw_messages(msgs)).explain(mode="extended")
    text = capsys.readouterr().out
    plan = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # the optimized plan names the decode by its implementation
    decode_sites = [line for line in plan.splitlines() if "parseJson(" in line]
    assert len(decode_sites) == 1 and decode_sites[0].lstrip(" +-").startswith("Project")


def test_kafka_rows_become_topic_messages(spark):
    raw = spark.createDataFrame([(b"k", bytearray("{\"a\": \"é\"}".encode()), "events", 3, 7, dt.datetime(2025, 3, 1), 0),
                                 (None, None, "events", 0, 8, dt.datetime(2025, 3, 2), 0)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                                "timestampType int")
    got = kafka_messages(raw)
    assert got.columns == schemas.TOPIC_MESSAGES.names
    assert [f.dataType for f in got.schema] == [f.dataType for f in schemas.TOPIC_MESSAGES]
    assert [(r.msg_partition, r.msg_offset, r.payload) for r in got.collect()] == [(3, 7, '{"a": "é"}'), (0, 8, None)]
