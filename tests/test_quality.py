import datetime as dt

from fixtures import GOLDEN_PAYLOADS, facts_rows, topic
from shopstream import schemas
from shopstream.operators import quality as Q
from shopstream.operators import sessions as S
from shopstream.operators import staging


def raw_of(spark, payloads):
    return staging.parse_raw_messages(topic(spark, payloads))


def test_golden_report(spark):
    raw = raw_of(spark, GOLDEN_PAYLOADS)
    facts = S.session_facts(staging.stage_events(raw))
    intents = spark.createDataFrame([], schemas.SESSION_INTENT)
    report = {r.check_name: r for r in Q.quality_report(raw, facts, intents).collect()}
    assert report["Null critical fields"].metric == 2 and report["Null critical fields"].status == "FAIL"
    assert report["Null critical fields"].details == "2 raw events missing event_type or session_id"
    assert report["Duplicate events"].metric == 1
    assert report["Duplicate events"].details == "1 duplicate event_id(s) found"
    assert report["Negative session duration"].status == "PASS"
    assert report["AI classification failures"].details == "0 unclassified sessions (within normal range)"


def test_duplicate_ids_count_values_not_copies(spark):
    raw = raw_of(spark, ['{"event_id": "a"}'] * 3 + ['{"x": 1}', '{"x": 2}', '{"event_id": 7}',
                                                      '{"event_id": "7"}', "not json"])
    assert Q.check_duplicate_events(raw).first().metric == 2
    assert Q.check_null_fields(raw).first().metric == 8
    clean = raw_of(spark, ['{"event_id": "a", "event_type": "view", "session_id": null}'])
    row = Q.check_null_fields(clean).first()
    assert (row.status, row.details) == ("PASS", "No missing critical fields found")
    assert Q.check_duplicate_events(clean).first().details == "No duplicate events found"


def test_negative_duration_and_unclassified_tolerance(spark):
    bad = facts_rows(spark, [("s", "u", None, None, 0, 0, 0, 0.0, None, None, -1, 1)])
    row = Q.check_negative_duration(bad).first()
    assert (row.status, row.details) == ("FAIL", "1 sessions with negative duration")
    now = dt.datetime(2024, 1, 1)
    three = spark.createDataFrame([("s", "unclassified", "r", now)] * 3 + [("s", "Unclassified", "r", now)],
                                  schemas.SESSION_INTENT)
    assert Q.check_unclassified(three).first().status == "PASS"
    four = three.union(spark.createDataFrame([("t", "unclassified", "r", now)], schemas.SESSION_INTENT))
    row = Q.check_unclassified(four).first()
    assert (row.status, row.details, row.metric) == ("FAIL", "4 sessions the AI could not classify", 4)


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (None,), (2,), (2,)], "id int")
    assert tuple(Q.check_unique(df, "id").first()) == ("id", "FAIL", 1)
    assert tuple(Q.check_unique(df.where("id != 2 or id is null"), "id").first()) == ("id", "PASS", 0)
    assert tuple(Q.check_not_null(df, "id").first()) == ("id", "FAIL", 1)


def test_profiles(spark):
    raw = raw_of(spark, ['{"event_type": "view", "price": "n/a", "timestamp": "never"}',
                         '{"event_type": "View", "price": 2, "timestamp": null, "extra": null}',
                         '{"event_type": null}', '{"other": 1}', '[1]', 'bad'])
    casts = {r.field_name: (r.present_rows, r.failed_rows) for r in Q.field_cast_failures(raw).collect()}
    assert casts == {"price": (2, 1), "timestamp": (1, 1)}
    keys = {r.key_name: (r.messages, r.null_messages) for r in Q.payload_key_profile(raw).collect()}
    assert keys == {"event_type": (3, 1), "price": (2, 0), "timestamp": (2, 1), "extra": (1, 1), "other": (1, 0)}
    types = {(r.event_type, r.key_present): r.messages for r in Q.event_type_counts(raw).collect()}
    assert types == {("view", True): 1, ("View", True): 1, (None, True): 1, (None, False): 1}


def test_duplicate_event_report(spark):
    payload = '{"event_id": "a", "event_type": "view"}'
    msgs = topic(spark, [payload, payload, payload.replace("view", "view "), '{"event_id": "b", "event_type": "x"}'])
    report = Q.duplicate_event_report(staging.stage_messages(msgs)).collect()
    assert [(r.event_id, r.copies, r.distinct_payloads) for r in report] == [("a", 3, 2)]
    assert report[0].first_arrival < report[0].last_arrival
