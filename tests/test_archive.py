"""The message archive: nothing is lost or doubled, and no session is torn apart."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from fixtures import GOLDEN_PAYLOADS, topic
from shopstream.functions.timeutil import naive_utc
from shopstream.plans.archive import RawMessages
from shopstream.plans.tables import ShopTables

CUT_OFF = dt.datetime(2025, 3, 16)


def keyed(messages):
    """(partition, offset, payload) and arrival of every message."""
    return [((r[0], r[1], r[2]), r[3]) for r in messages.select(
        "msg_partition", "msg_offset", "payload", naive_utc(F.col("msg_ts"))).collect()]


def session_of(payload):
    doc = brute.strict_document(payload)
    return brute._text(doc, "session_id") if isinstance(doc, dict) else None


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_old_messages_move_unless_their_session_goes_on(spark, scratch, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    given = ShopTables(spark, folder).topic_messages
    store = RawMessages(spark, scratch)
    store.add(given)
    report = store.archive(CUT_OFF).collect()
    messages = keyed(given)
    going_on = {session_of(key[2]) for key, arrival in messages if arrival >= CUT_OFF} - {None}
    moved = [(k, t) for k, t in messages if t < CUT_OFF and session_of(k[2]) not in going_on]
    assert Counter(keyed(store.archived())) == Counter(moved)
    assert Counter(keyed(store.raw())) == Counter(messages) - Counter(moved)
    total, gone = Counter(t.date() for _, t in messages), Counter(t.date() for _, t in moved)
    assert {tuple(r) for r in report} == {(day, n, gone[day], n - gone[day]) for day, n in total.items()}
    assert sum(r.archived for r in store.archive(CUT_OFF).collect()) == 0
    assert Counter(keyed(store.archived())) == Counter(moved)


def test_a_stopped_run_changes_nothing_and_later_runs_go_on(spark, scratch, monkeypatch):
    store = RawMessages(spark, scratch)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    store.add(topic(spark, GOLDEN_PAYLOADS, arrival=start))
    after_third = dt.datetime(2024, 1, 1, 0, 0, 2)
    with monkeypatch.context() as patch:
        patch.setattr("shopstream.plans.archive.append_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.archive(after_third)
    assert store.raw().count() == 15 and store.archived().count() == 0
    # the third event of the first session arrives at the cut-off, so the first two stay
    assert [tuple(r)[1:] for r in store.archive(after_third).collect()] == [(15, 0, 15)]
    store.add(topic(spark, GOLDEN_PAYLOADS[3:4], start_offset=15, arrival=start + dt.timedelta(days=1)))
    days = {r.arrival_date.day: (r.archived, r.kept) for r in store.archive(dt.datetime(2024, 1, 2)).collect()}
    assert days == {1: (12, 3), 2: (0, 1)}  # the second session goes on
    assert sum(r.archived for r in store.archive(after_third).collect()) == 0
    assert store.raw().count() == 4 and store.archived().count() == 12
