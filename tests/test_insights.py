"""Customer and delivery reports against plain-Python versions of their rules on whole tables."""

import datetime as dt
import json
import os
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

import brute
from shopstream.functions.timeutil import naive_utc
from shopstream.operators import accounts, intent_model, lost_sessions
from shopstream.plans import insights
from shopstream.plans.erasure import TABLES, CustomerRecords
from shopstream.plans.tables import ShopTables
from shopstream.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(spark, request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def messages(spark, folder):
    """(arrival, partition, offset, payload) of every message, first arrivals first."""
    rows = ShopTables(spark, folder).topic_messages.select(naive_utc(F.col("msg_ts")).alias("t"), "msg_partition",
                                                           "msg_offset", "payload").collect()
    return sorted(map(tuple, rows), key=lambda r: r[:3])


@pytest.fixture(scope="module")
def staged(messages):
    """Staged rows in the order of arrival, which is each row's last value."""
    return brute.stage([(payload, arrival) for arrival, _, _, payload in messages])


@pytest.fixture(scope="module")
def facts(staged):
    return brute.session_facts(staged)


def rows(df):
    return {tuple(r) for r in df.collect()}


def close(got, expected):
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v, nan_ok=True) for k, v in expected.items())


def test_weekly_retention(spark, folder, facts):
    weeks = defaultdict(set)
    for f in facts.values():
        if f["user_id"] is not None and f["session_start"] is not None:
            day = f["session_start"].date()
            weeks[f["user_id"]].add(day - dt.timedelta(days=day.weekday()))
    size = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), (one - min(w)).days // 7) for w in weeks.values() for one in w)
    expected = {(c, later, size[c], n, n / size[c]) for (c, later), n in active.items()}
    assert rows(insights.weekly_retention(spark, folder)) == expected


def test_abandoned_carts(spark, folder, staged, facts):
    prices = defaultdict(dict)
    for _, user, session, kind, product, _, price, _, _ in staged:
        if kind == "add_to_cart" and product is not None:
            products = prices[session, user]
            products[product] = max(products.get(product, 0.0), price or 0.0)
    expected = {k: (sorted(prices[k]), sum(prices[k].values()), f["session_end"]) for k, f in facts.items()
                if None not in k and f["added_to_cart"] and not f["purchased"]}
    got = {(r[0], r[1]): tuple(r)[2:] for r in insights.abandoned_carts(spark, folder).collect()}
    assert {k: (v[0], v[2]) for k, v in got.items()} == {k: (v[0], v[2]) for k, v in expected.items()}
    close({k: v[1] for k, v in got.items()}, {k: v[1] for k, v in expected.items()})


def test_related_products(spark, folder, staged):
    baskets = defaultdict(set)
    for _, user, session, kind, product, *_ in staged:
        if kind == "view" and session is not None and product is not None:
            baskets[session, user].add(product)
    viewed = Counter(p for b in baskets.values() for p in b)
    together = defaultdict(Counter)
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            together[a][b] += 1
    names = dict(ShopTables(spark, folder).products.select("product_id", "product_name").collect())
    expected = {(a, place, b, names.get(b), n, n / viewed[a]) for a, others in together.items()
                for place, (b, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:5], 1)}
    assert rows(insights.related_products(spark, folder)) == expected


def test_repeat_delivery_rate(spark, folder, messages):
    total, repeats, seen = Counter(), Counter(), set()
    for arrival, _, _, payload in messages:
        hour = arrival.replace(minute=0, second=0, microsecond=0)
        doc = brute.strict_document(payload)
        event = brute._text(doc, "event_id") if isinstance(doc, dict) else None
        total[hour] += 1
        repeats[hour] += event is not None and event in seen
        seen.add(event)
    assert rows(insights.repeat_delivery_rate(spark, folder)) == {
        (h, n, repeats[h], repeats[h] / n) for h, n in total.items()}


def test_late_event_sessions(spark, folder, staged, facts):
    cut = insights.LATE_FROM
    new = Counter((r[2], r[1]) for r in staged if r[8] >= cut)
    expected = set()
    for key, f in facts.items():
        known, start = f["total_events"] > new[key], f["session_start"]
        if new[key] and (known or (start is not None and start < cut)):
            expected.add((*key, start, known, new[key], f["total_events"]))
    assert rows(insights.late_event_sessions(spark, folder)) == expected


def kpi(facts):
    carts, bought = (sum(f[c] for f in facts.values()) for c in ("added_to_cart", "purchased"))
    return (len(facts), sum(f["viewed"] for f in facts.values()), carts, bought,
            sum(f["session_revenue"] for f in facts.values()), brute.round_half_up(bought, carts, 100, 1) or 0.0)


def test_restated_kpi(spark, folder, staged, facts):
    seen, firsts = set(), []
    for row in staged:
        if row[0] is None or row[0] not in seen:
            firsts.append(row)
        seen.add(row[0])
    cleaned = brute.session_facts(firsts)
    users = brute.user_facts(cleaned, firsts)
    counts = [u["total_sessions"] for u in users.values()]
    mean = sum(counts) / len(counts)
    limit = mean + 2 * (sum((n - mean) ** 2 for n in counts) / (len(counts) - 1)) ** 0.5
    flagged = {k for k, u in users.items() if u["total_sessions"] > limit
               or (u["purchase_rate"] == 1.0 and u["total_sessions"] >= 3)}
    left = {k: f for k, f in cleaned.items() if k[1] not in flagged and not (
        f["purchased"] and f["session_duration_seconds"] is not None and f["session_duration_seconds"] <= 2)}
    got = {r.basis: tuple(r)[1:] for r in insights.restated_kpi(spark, folder).collect()}
    close(got, {"reported": kpi(facts), "repeats_removed": kpi(cleaned), "unflagged": kpi(left)})


def test_learned_intents_beat_the_commonest_label(spark, folder):
    t = ShopTables(spark, folder)
    labels = {r.session_id: r for r in intent_model.known_labels(
        insights.intents.latest_intent_per_session(t.session_intent)).collect()}
    got = insights.learn_session_intent(spark, folder).collect()
    assert len(got) == t.fct_sessions.where("session_id IS NOT NULL").count()
    assert {r.predicted_intent for r in got} <= set(intent_model.LABELS)
    late = [r for r in got if r.session_id in labels and labels[r.session_id].classified_at >= insights.HELD_OUT_FROM]
    assert {r.session_id for r in got if r.held_out} == {r.session_id for r in late}
    if len(late) >= 100:
        truth = [labels[r.session_id].intent for r in late]
        wrong = sum(r.predicted_intent != label for r, label in zip(late, truth, strict=True))
        assert wrong <= 0.75 * (len(late) - max(Counter(truth).values()))


def test_intents_without_labels_follow_the_rubric(spark, folder):
    facts = ShopTables(spark, folder).fct_sessions
    none = spark.createDataFrame([], "session_id string, intent string")
    assert intent_model.learn_intents(facts, none) is None
    assert intent_model.predict_intents(facts, None).where("predicted_intent IS NULL").count() == 0


def small_records(spark, scratch):
    """Customer records made up for the test, with three users to tell apart."""
    stamp = dt.datetime(2025, 3, 1)
    payloads = [json.dumps({"user_id": u, "session_id": s}) for u, s in (("u1", "s1"), ("u2", "s1"), ("u2", "s2"),
                                                                         ('q"1', "s3"), ("u1", None))]
    payloads += ['cut "user_id": "u1", "sess', 'cut "user_id": "u12"', "not json", None, 'cut "q"1" off', "[1]"]
    tables = {
        "topic_messages": [(0, i, stamp, p) for i, p in enumerate(payloads)],
        "session_intent": [("s1", "browsing", "r", stamp), ("s1", "browsing", "r", stamp), ("s2", "x", "r", stamp),
                           (None, "x", "r", stamp)],
        "model_replies": [(1, "s1", "m", "r", stamp), (2, "s2", "m", "r", stamp), (3, None, "m", "r", stamp)],
        "session_anomalies": [(None, "u1", "a", "r", stamp), ("s3", "u9", "a", "r", stamp), (None, "u2", "a", "r", stamp),
                              (None, None, "a", "r", stamp)],
    }
    records = CustomerRecords(spark, f"{scratch}/records")
    records.initialise({name: spark.createDataFrame(tables[name], TABLES[name]) for name in TABLES})
    return records


def test_erased_users_leave_every_table(spark, scratch):
    records = small_records(spark, scratch)
    users = spark.createDataFrame([("u1",), ('q"1',), (None,), ("u1",)], "user_id string")
    assert rows(records.erase(users)) == {("topic_messages", 11, 5), ("session_intent", 4, 2), ("model_replies", 3, 1),
                                          ("session_anomalies", 4, 2)}
    left = records.read()
    assert {r.msg_offset for r in left["topic_messages"].collect()} == {1, 2, 6, 7, 8, 10}
    assert {r.user_id for r in left["session_anomalies"].collect()} == {"u2", None}
    assert {r.rows_removed for r in records.erase(users).collect()} == {0}


def test_an_interrupted_erasure_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    records = small_records(spark, scratch)
    users = spark.createDataFrame([("u1",)], "user_id string")
    with monkeypatch.context() as patch:
        patch.setattr("shopstream.plans.erasure.append_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            records.erase(users)
    assert records.read()["topic_messages"].count() == 11
    assert {r.table_name: r.rows_removed for r in records.erase(users).collect()}["session_intent"] == 2


def test_customer_scores(spark, folder, facts):
    buyers = defaultdict(list)
    for f in facts.values():
        if f["purchased"] and f["user_id"] is not None:
            buyers[f["user_id"]].append(f)
    values = {}
    for user, own in buyers.items():
        last = max((f["session_start"] for f in own if f["session_start"] is not None), default=None)
        values[user] = (last or dt.datetime.min, len(own), round(sum(f["session_revenue"] for f in own), 2))
    ordered = [sorted(v[i] for v in values.values()) for i in range(3)]
    got = {r.user_id: r for r in insights.customer_scores(spark, folder).collect()}
    assert set(got) == set(values)
    for user, r in got.items():
        last, purchases, revenue = values[user]
        assert (r.last_purchase or dt.datetime.min, r.purchases) == (last, purchases)
        assert r.revenue == pytest.approx(revenue)
        scores = tuple(1 + 5 * bisect_left(ordered[i], v) // len(values) for i, v in enumerate(values[user]))
        assert (r.recency_score, r.frequency_score, r.money_score) == scores


def test_scores_of_few_and_equal_buyers(spark, folder):
    facts = ShopTables(spark, folder).fct_sessions
    few = accounts.customer_scores(facts.where("purchased = 1 AND user_id IS NOT NULL").limit(1))
    assert [tuple(r)[4:] for r in few.collect()] == [(1, 1, 1)]
    assert accounts.customer_scores(facts.limit(0)).collect() == []


def groups(pairs):
    """The smallest member of the group of each end of ``pairs``."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [] if start in found else [start]
        while todo:
            one = todo.pop()
            if one not in found:
                found[one] = start
                todo += near[one]
    return found


def test_linked_accounts(spark, folder, staged):
    users = defaultdict(set)
    for _, user, session, *_ in staged:
        if user is not None and session is not None:
            users[session].add(user)
    group = groups((min(u), other) for u in users.values() for other in u if other != min(u))
    flagged = {r.user_id for r in ShopTables(spark, folder).session_anomalies.select("user_id").collect()}
    size, bad = Counter(group.values()), Counter(g for u, g in group.items() if u in flagged)
    assert rows(insights.linked_accounts(spark, folder)) == {(u, g, size[g], u in flagged, bad[g]) for u, g in group.items()}


def test_long_chains_and_large_groups_of_accounts(spark, scratch):
    # made up: a chain in mixed order, a session that many accounts share, and two accounts apart
    chain = [f"c{i * 37 % 101:03}" for i in range(101)]
    pairs = list(zip(chain, chain[1:])) + [("s000", f"s{i:03}") for i in range(1, 200)] + [("x", "y")]
    links = spark.createDataFrame([(max(p), min(p)) for p in pairs], "a string, b string")
    assert dict(map(tuple, accounts.smallest_linked(links, scratch).collect())) == groups(pairs)


def test_explain_revenue_changes(spark, folder, staged):
    sold = defaultdict(lambda: defaultdict(float))
    for _, _, _, kind, product, _, price, time, _ in staged:
        if kind == "purchase" and price is not None and time is not None:
            sold[time.date()][product] += price
    names = dict(ShopTables(spark, folder).products.select("product_id", "product_name").collect())
    got = {r.sales_date: r for r in insights.explain_revenue_changes(spark, folder).collect()}
    day, expected = min(sold) + dt.timedelta(days=1), set()
    while day <= max(sold):
        now, before = sold.get(day, {}), sold.get(day - dt.timedelta(days=1), {})
        change = round(round(sum(now.values()), 2) - round(sum(before.values()), 2), 2)
        if change:
            expected.add(day)
            own = {p: round(round(now.get(p, 0), 2) - round(before.get(p, 0), 2), 2) for p in {*now, *before}}
            main = min(own, key=lambda p: (-own[p] if change > 0 else own[p], p is None, p or ""))
            r = got[day]
            assert (r.product_id, r.product_name) == (main, names.get(main))
            assert (r.revenue, r.revenue_change, r.product_change) == pytest.approx((sum(now.values()), change, own[main]), abs=0.006)
            assert r.explanation
        day += dt.timedelta(days=1)
    assert set(got) == expected


def nearest_session(user, time, known):
    """The nearest known session of the user within half an hour, and its distance in seconds."""
    if user is None or time is None:
        return None, None
    near = [(abs(time - t), s) for t, s in known[user] if abs(time - t) <= lost_sessions.REACH]
    gap, session = min(near, default=(None, None))
    return session, None if gap is None else gap.total_seconds()


def test_restore_session_ids(spark, folder, scratch, messages, staged):
    known, expected = defaultdict(list), {}
    for _, user, session, _, _, _, _, time, _ in staged:
        if None not in (user, session, time):
            known[user].append((time, session))
    for arrival, partition, offset, payload in messages:
        for _, user, session, _, _, _, _, time, _ in brute.stage([(payload, arrival)]):
            if session is None:
                session, gap = nearest_session(user, time, known)
                expected[partition, offset] = (user, session, gap)
    got = insights.restore_session_ids(spark, folder, scratch).collect()
    assert len(got) == len(expected)
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected
    facts = read_table(spark, f"{scratch}/fct_sessions")
    assert facts.agg(F.sum("total_events")).first()[0] == len(staged)


def test_nearest_session_across_slots_and_ties(spark):
    # made up: times in minutes around the borders of the half-hour slots
    start = dt.datetime(2025, 3, 1)
    times = {"a": [0, 29.5, 61, 120, 200], "b": [31, 61, 90, 120], "c": [30, 150]}
    asked = [0, 15, 30, 30.25, 45.25, 59, 60, 105, 120, 150, 180, 180.5, 229.99, 230, 231]
    events = [(i, "u", s, start + dt.timedelta(minutes=t)) for i, (s, t) in enumerate((s, t) for s, ts in times.items() for t in ts)]
    lost = [(100 + i, "u", None, start + dt.timedelta(minutes=t)) for i, t in enumerate(asked)]
    lost += [(200, None, None, start), (201, "u", None, None), (202, "other", None, start)]
    staged = spark.createDataFrame(events + lost, "n int, user_id string, session_id string, event_timestamp timestamp_ntz")
    known = defaultdict(list, u=[(t, s) for _, _, s, t in events])
    got = {r.n: (r.restored_session_id, r.gap_seconds) for r in lost_sessions.restore_session_ids(staged).collect()}
    assert got == {n: nearest_session(user, t, known) for n, user, _, t in lost}
