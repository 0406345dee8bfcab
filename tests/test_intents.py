import datetime as dt
import json

import pytest

from fixtures import GOLDEN_PAYLOADS, facts_rows, topic, ts
from shopstream import schemas
from shopstream.operators import intents as I
from shopstream.operators import sessions as S
from shopstream.operators import staging


def golden_facts(spark):
    return S.session_facts(staging.stage_events(staging.parse_raw_messages(topic(spark, GOLDEN_PAYLOADS))))


def replies(spark, texts):
    rows = [(i, f"s{i}", "m", t, dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.MODEL_REPLIES)


def test_reply_parsing(spark):
    # made-up model replies, well formed and broken
    texts = ['{"intent": "browsing", "reasoning": "r"}', '  \n{"intent": "browsing", "reasoning": "r"}\n ',
             '{"intent": "other", "reasoning": "r"}', '```json\n{"intent": "browsing", "reasoning": "r"}\n```',
             'Sure! {"intent": "browsing", "reasoning": "r"}', '{"intent": "browsing"}', '[1]', '',
             '{"intent": 5, "reasoning": null}', '{"intent": "a", "intent": "b", "reasoning": "r"}',
             ' {"intent": "browsing", "reasoning": "r"}　', "x" * 300]
    got = [(r.intent, r.reasoning) for r in I.parse_intent(replies(spark, texts)).orderBy("reply_id").collect()]
    assert got[0] == ("browsing", "r") and got[1] == ("browsing", "r")
    assert got[2] == ("other", "r")
    for i in (3, 4, 5, 6, 7):
        assert got[i][0] == "unclassified"
    assert got[3][1] == "Could not parse model response: " + texts[3][:100]
    assert got[7][1] == "Could not parse model response: "
    assert got[8] == ("5", None)
    assert got[9] == ("b", "r")
    assert got[10] == ("browsing", "r")
    assert got[11][1] == "Could not parse model response: " + "x" * 100


def test_reply_summary_counts_unknown_labels(spark):
    texts = ['{"intent": "browsing", "reasoning": "r"}', '{"intent": "Browsing", "reasoning": "r"}',
             '{"intent": null, "reasoning": "r"}', 'oops']
    row = I.reply_parse_summary(replies(spark, texts)).first()
    assert (row.replies, row.unclassified, row.unknown_label) == (4, 1, 2)


def test_rubric_on_golden_sessions(spark):
    got = {r.session_id: r.rubric_intent for r in I.rubric_intent(golden_facts(spark)).collect()}
    assert got["s1"] == got["s2"] == got["s3"] == "ready_to_buy"
    assert got["s4"] == "comparison_shopping" and got["s5"] == "abandoned_cart" and got["s6"] == "browsing"


def many_sessions(spark, n, shared=()):
    rows = []
    for i in range(n):
        start = ts("2024-01-01 00:00:00") + dt.timedelta(minutes=i)
        rows.append((f"s{i:03d}", "u", "A", None, 1, 0, 0, 0.0, start, start, 0, 1))
    for i in shared:
        start = ts("2024-01-01 00:00:00") + dt.timedelta(minutes=i, seconds=30)
        rows.append((f"s{i:03d}", "v", "A", None, 1, 0, 0, 0.0, start, start, 0, 1))
    return facts_rows(spark, rows)


def test_pending_order_and_limit(spark):
    facts = many_sessions(spark, 25)
    log = spark.createDataFrame([("s000", "browsing", "r", dt.datetime(2024, 1, 1)), (None, "x", "r",
                                                                                       dt.datetime(2024, 1, 1))],
                                schemas.SESSION_INTENT)
    pending = [r.session_id for r in I.pending_sessions(facts, log).collect()]
    assert pending == [f"s{i:03d}" for i in range(1, 21)]


class FailingBackend:
    def __call__(self, prompts):
        raise ConnectionError("model server unreachable")


def test_log_views(spark):
    facts = golden_facts(spark)
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    log = spark.createDataFrame([("s1", "browsing", "r1", t1), ("s1", "ready_to_buy", "r2", t2),
                                 ("s1", "abandoned_cart", "r3", t2), ("s4", "unclassified", "x", t1),
                                 ("zz", "browsing", "r", t1), (None, "browsing", "r", t1)], schemas.SESSION_INTENT)
    latest = {r.session_id: (r.intent, r.label_rows) for r in I.latest_intent_per_session(log).collect()}
    assert latest == {"s1": ("abandoned_cart", 3), "s4": ("unclassified", 1), "zz": ("browsing", 1)}
    orphans = sorted(str(r.session_id) for r in I.orphan_intents(log, facts).collect())
    assert orphans == ["None", "zz"]
    feed = I.intent_feed(log, facts).collect()
    assert len(feed) == 4 and feed[0].classified_at == t2
    assert feed[-1].viewed_product in ("Backpack", "Yoga Mat")
    breakdown = {r.intent: (r.sessions, r.share) for r in I.intent_breakdown(I.intent_feed(log, facts)).collect()}
    assert breakdown["browsing"] == (1, 0.25)
    coverage = I.intent_coverage(facts, log).first()
    assert tuple(coverage) == (6, 2, 4, 1)
    agreement = {(r.logged_intent, r.rubric_intent): r.sessions
                 for r in I.intent_rubric_agreement(log, facts).collect()}
    assert agreement == {("abandoned_cart", "ready_to_buy"): 1, ("unclassified", "comparison_shopping"): 1}
    recent = I.recent_classifications(I.intent_feed(log, facts), 2).collect()
    assert [r.classified_at for r in recent] == [t2, t2]


def test_label_latency_uses_the_first_label(spark):
    facts = golden_facts(spark)
    log = spark.createDataFrame([("s1", "browsing", "r", dt.datetime(2024, 1, 1, 10, 1, 2, 900000)),
                                 ("s1", "browsing", "r", dt.datetime(2024, 1, 2)),
                                 ("nope", "browsing", "r", dt.datetime(2024, 1, 2))], schemas.SESSION_INTENT)
    rows = I.label_latency(log, facts).collect()
    assert [(r.session_id, r.latency_seconds) for r in rows] == [("s1", 60.0)]
