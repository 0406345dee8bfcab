"""The operators against plain-Python versions of the same rules on whole test tables.

The odd tables hold NULLs, repeated rows and repeated keys, and sf0.01 is a
regular small scale; each check runs the whole table through Spark and
through the row-by-row rules in brute.py.
"""

import math
import os
from collections import Counter

import pytest

import brute
from shopstream.operators import intents as I
from shopstream.operators import quality as Q
from shopstream.operators import staging, users
from shopstream.plans.tables import ShopTables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def odd(spark, request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return ShopTables(spark, folder)


@pytest.fixture(scope="module")
def payloads(odd):
    return [r.payload for r in odd.topic_messages.orderBy("msg_partition", "msg_offset").collect()]


def _key(row):
    return tuple("" if v is None else repr(v) for v in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_staged_rows(odd, payloads):
    expected = Counter(_key(r[:8]) for r in brute.stage([(p, None) for p in payloads]))
    got = Counter(_key(tuple(r)[:8]) for r in odd.stg_events.collect())
    assert got == expected


def test_session_and_user_facts(odd, payloads):
    staged = brute.stage([(p, None) for p in payloads])
    facts = brute.session_facts(staged)
    spark_facts = {(r.session_id, r.user_id): r.asDict() for r in odd.fct_sessions.collect()}
    assert set(spark_facts) == set(facts)
    for key, row in facts.items():
        assert all(_same(v, spark_facts[key][c]) for c, v in row.items()), key
    user_rows = brute.user_facts(facts, staged)
    spark_users = {r.user_id: r.asDict() for r in odd.fct_users.collect()}
    assert set(spark_users) == set(user_rows)
    for key, row in user_rows.items():
        for c, v in row.items():
            assert _same(v, spark_users[key][c]), (key, c, v, spark_users[key][c])


def test_raw_checks_and_profiles(odd, payloads):
    missing, repeated = brute.raw_checks(payloads)
    report = {r.check_name: r.metric for r in Q.raw_event_checks(odd.raw_events).collect()}
    assert report == {"Null critical fields": missing, "Duplicate events": repeated}
    assert Q.check_null_fields(odd.raw_events).first().metric == missing
    assert Q.check_duplicate_events(odd.raw_events).first().metric == repeated
    profile = {r.key_name: (r.messages, r.null_messages) for r in Q.payload_key_profile(odd.raw_events).collect()}
    assert profile == brute.key_profile(payloads)


def test_quarantine_accounts_for_every_message(odd, payloads):
    expected = Counter(r for r in brute.quarantine_reasons(payloads) if r is not None)
    got = Counter(r.reason for r in staging.quarantine_corrupt_messages(odd.topic_messages).collect())
    assert got == expected
    assert sum(got.values()) + odd.stg_events.count() == len(payloads)


def test_reply_parsing(odd):
    rows = odd.model_replies.collect()
    got = {r.reply_id: (r.intent, r.reasoning) for r in I.parse_intent(odd.model_replies).collect()}
    for r in rows:
        assert got[r.reply_id] == brute.parse_reply(r.reply), r.reply


def test_encoded_messages_stage_to_the_same_rows(spark, odd):
    from fixtures import topic
    encoded = [r.value for r in staging.encode_events(odd.stg_events).collect()]
    again = staging.stage_events(staging.parse_raw_messages(topic(spark, encoded)))
    cols = [c for c in staging.STAGED_COLUMNS if c != "loaded_at"]
    assert Counter(map(_key, again.select(cols).collect())) == Counter(map(_key, odd.stg_events.select(cols).collect()))


def test_user_views_sum_to_view_events(odd):
    views = users.user_product_views(odd.stg_events).agg({"view_count": "sum"}).first()[0]
    assert views == odd.stg_events.where("event_type = 'view'").count()


@pytest.fixture(scope="module")
def model(odd, payloads):
    """Brute-force staged rows (with arrival times), facts and users of the odd topic."""
    msgs = odd.topic_messages.orderBy("msg_partition", "msg_offset").collect()
    staged = brute.stage([(r.payload, r.msg_ts.replace(tzinfo=None) if r.msg_ts.tzinfo else r.msg_ts)
                          for r in msgs])
    facts = brute.session_facts(staged)
    return staged, facts, brute.user_facts(facts, staged)


def _rate(n, d, scale, places):
    return brute.round_half_up(n, d, scale, places)


def test_kpis_and_daily_kpis(odd, model):
    from shopstream.operators import reports as R
    _, facts, _ = model
    rows = list(facts.values())
    k = R.kpi_summary(odd.fct_sessions).first()
    carts, buys = sum(r["added_to_cart"] for r in rows), sum(r["purchased"] for r in rows)
    assert (k.total_sessions, k.total_viewed, k.total_cart, k.total_purchased) == (
        len(rows), sum(r["viewed"] for r in rows), carts, buys)
    assert math.isclose(k.total_revenue, sum(r["session_revenue"] for r in rows), rel_tol=1e-9)
    assert k.cart_to_purchase_pct == (_rate(buys, carts, 100, 1) or 0.0)
    daily = {}
    for r in rows:
        d = r["session_start"].date() if r["session_start"] else None
        daily.setdefault(d, []).append(r)
    got = {r.session_date: r for r in R.daily_kpi(odd.fct_sessions).collect()}
    assert set(got) == set(daily)
    for d, rs in daily.items():
        c, p = sum(x["added_to_cart"] for x in rs), sum(x["purchased"] for x in rs)
        assert (got[d].sessions, got[d].cart_sessions, got[d].purchase_sessions) == (len(rs), c, p)
        assert got[d].cart_to_purchase_pct == (_rate(p, c, 100, 1) or 0.0)


def test_anomaly_rules(odd, model):
    import statistics
    from shopstream.operators import anomalies as N
    _, facts, user_rows = model
    fast = {k for k, r in facts.items() if r["purchased"] == 1 and r["session_duration_seconds"] is not None
            and r["session_duration_seconds"] <= 2}
    got = {(r.session_id, r.user_id) for r in N.fast_purchases(odd.fct_sessions).collect()}
    assert got == fast
    counts = [u["total_sessions"] for u in user_rows.values()]
    threshold = statistics.mean(counts) + 2 * statistics.stdev(counts)
    high = {u for u, r in user_rows.items() if r["total_sessions"] > threshold}
    assert {r.user_id for r in N.high_activity_users(odd.fct_users).collect()} == high
    perfect = {u for u, r in user_rows.items() if r["purchase_rate"] == 1.0 and r["total_sessions"] >= 3}
    assert {r.user_id for r in N.perfect_converters(odd.fct_users).collect()} == perfect


def test_product_and_view_reports(odd, model):
    from collections import defaultdict

    from shopstream.operators import reports as R
    staged, _, _ = model
    per = defaultdict(lambda: [0, 0, 0, 0.0])
    views = Counter()
    for r in staged:
        p = per[r[4]]
        p[0] += r[3] == "view"
        p[1] += r[3] == "add_to_cart"
        p[2] += r[3] == "purchase"
        if r[3] == "purchase" and r[6] is not None:
            p[3] += r[6]
        if r[3] == "view":
            views[(r[1], r[5])] += 1
    got = {r.product_id: r for r in R.product_performance(odd.stg_events, odd.products).collect()}
    assert set(got) == set(per)
    for pid, (v, c, b, rev) in per.items():
        assert (got[pid].views, got[pid].carts, got[pid].purchases) == (v, c, b)
        assert math.isclose(got[pid].revenue, rev, rel_tol=1e-9, abs_tol=1e-9)
    got_views = {(r.user_id, r.product_name): r.view_count for r in users.user_product_views(odd.stg_events).collect()}
    assert got_views == dict(views)


def test_profiles_against_rows(odd, payloads, model):
    staged, _, _ = model
    types = Counter()
    for text in payloads:
        doc = brute.strict_document(text)
        if isinstance(doc, dict):
            types[(brute._text(doc, "event_type"), "event_type" in doc)] += 1
    got = {(r.event_type, r.key_present): r.messages for r in Q.event_type_counts(odd.raw_events).collect()}
    assert got == dict(types)
    price_present = ts_present = price_failed = ts_failed = 0
    for text in payloads:
        doc = brute.strict_document(text)
        if isinstance(doc, dict) and "event_type" in doc:
            if doc.get("price") is not None:
                price_present += 1
                price_failed += brute._price(doc) is None
            if doc.get("timestamp") is not None:
                ts_present += 1
                ts_failed += brute._timestamp(doc) is None
    casts = {r.field_name: (r.present_rows, r.failed_rows) for r in Q.field_cast_failures(odd.raw_events).collect()}
    assert casts == {"price": (price_present, price_failed), "timestamp": (ts_present, ts_failed)}


def test_quantiles_within_rank_tolerance(odd, model):
    from shopstream.operators import reports as R
    staged, facts, _ = model
    durations = sorted(r["session_duration_seconds"] for r in facts.values()
                       if r["session_duration_seconds"] is not None)
    n = len(durations)
    for r in R.session_duration_quantiles(odd.fct_sessions).collect():
        ranks = [i for i, d in enumerate(durations, 1) if d == r.duration_seconds]
        assert ranks and min(abs(i - r.percentile * n) for i in ranks) <= 0.01 * n + 1
    late = sorted((r[8] - r[7]).total_seconds() for r in staged if r[7] is not None)
    m = len(late)
    for r in R.lateness_quantiles(odd.stg_events).collect():
        ranks = [i for i, x in enumerate(late, 1) if abs(x - r.lateness_seconds) < 1e-6]
        assert ranks and min(abs(i - r.percentile * m) for i in ranks) <= 0.001 * m + 1


def test_approximate_counts_within_five_percent(odd, model):
    from collections import defaultdict

    from shopstream.operators import reports as R
    staged, _, _ = model
    days, reach = defaultdict(set), defaultdict(set)
    for r in staged:
        if r[1] is not None and r[7] is not None:
            days[r[7].date()].add(r[1])
        if r[3] == "view" and r[4] is not None and r[1] is not None:
            reach[r[4]].add(r[1])
    for r in R.approx_daily_active_users(odd.stg_events).collect():
        assert abs(r.active_users - len(days[r.event_date])) <= 0.05 * len(days[r.event_date])
    got = {r.product_id: r.viewers for r in R.approx_product_reach(odd.stg_events).collect()}
    assert set(got) == set(reach)
    assert all(abs(got[p] - len(u)) <= 0.05 * len(u) for p, u in reach.items())


def test_intent_log_views(odd, model):
    _, facts, _ = model
    log = odd.session_intent.collect()
    sids = {k[0] for k in facts if k[0] is not None}
    orphans = [r for r in log if r.session_id is None or r.session_id not in sids]
    assert I.orphan_intents(odd.session_intent, odd.fct_sessions).count() == len(orphans)
    feed = sum(sum(1 for k in facts if k[0] == r.session_id) for r in log if r.session_id is not None)
    assert I.intent_feed(odd.session_intent, odd.fct_sessions).count() == feed
    labelled_ids = {r.session_id for r in log if r.session_id is not None}
    cov = I.intent_coverage(odd.fct_sessions, odd.session_intent).first()
    with_id = [k for k in facts if k[0] is not None]
    assert (cov.sessions, cov.labelled) == (len(with_id), sum(1 for k in with_id if k[0] in labelled_ids))


def test_delivery_and_volume_reports(odd):
    from collections import defaultdict

    from shopstream.operators import reports as R
    msgs = odd.topic_messages.collect()
    copies = defaultdict(list)
    volume = defaultdict(lambda: [0, set()])
    for m in msgs:
        doc = brute.strict_document(m.payload)
        if not (isinstance(doc, dict) and "event_type" in doc):
            continue
        eid = brute._text(doc, "event_id")
        if eid is not None:
            copies[eid].append(m)
        day = m.msg_ts.astimezone(__import__("datetime").timezone.utc).date()
        v = volume[(day, brute._text(doc, "event_type"))]
        v[0] += 1
        if brute._text(doc, "user_id") is not None:
            v[1].add(brute._text(doc, "user_id"))
    expected = {e: (len(ms), len({m.payload for m in ms})) for e, ms in copies.items() if len(ms) > 1}
    got = {r.event_id: (r.copies, r.distinct_payloads)
           for r in Q.duplicate_event_report(odd.staged_with_message).collect()}
    assert got == expected
    daily = {(r.arrival_date, r.event_type): (r.events, r.users) for r in R.daily_event_volume(odd.stg_events).collect()}
    assert daily == {k: (v[0], len(v[1])) for k, v in volume.items()}


def test_rankings_and_pending_order(odd, model):
    from shopstream.operators import reports as R
    _, facts, user_rows = model
    rows = list(facts.values())

    def nf(x):
        return (x is None, x or "")

    recent = sorted(rows, key=lambda r: (r["session_start"] is None,
                                         -(r["session_start"].timestamp() if r["session_start"] else 0),
                                         r["session_id"] is not None, r["session_id"] or "",
                                         r["user_id"] is not None, r["user_id"] or ""))[:20]
    got = [(r.session_id, r.user_id) for r in R.recent_sessions(odd.fct_sessions).collect()]
    assert got == [(r["session_id"], r["user_id"]) for r in recent]
    top = sorted(user_rows.values(), key=lambda u: (-u["total_sessions"],) + nf(u["user_id"]))[:10]
    assert [r.user_id for r in R.top_users(odd.fct_users).collect()] == [u["user_id"] for u in top]
    labelled = {r.session_id for r in odd.session_intent.collect()}
    pending = sorted((r for r in rows if r["session_id"] is not None and r["session_id"] not in labelled),
                     key=lambda r: (r["session_start"] is not None, r["session_start"] or 0,
                                    r["session_id"], r["user_id"] is not None, r["user_id"] or ""))[:20]
    got = [(r.session_id, r.user_id) for r in I.pending_sessions(odd.fct_sessions, odd.session_intent).collect()]
    assert got == [(r["session_id"], r["user_id"]) for r in pending]


def test_uniqueness_checks_and_reply_summary(odd, model):
    staged, _, _ = model
    ids = Counter(r[0] for r in staged if r[0] is not None)
    assert Q.check_unique(odd.stg_events, "event_id").first().metric == sum(1 for n in ids.values() if n > 1)
    assert Q.check_not_null(odd.stg_events, "session_id").first().metric == sum(1 for r in staged if r[2] is None)
    known = {"browsing", "comparison_shopping", "abandoned_cart", "ready_to_buy"}
    per_model = {}
    for r in odd.model_replies.collect():
        intent, _ = brute.parse_reply(r.reply)
        c = per_model.setdefault(r.model, [0, 0, 0])
        c[0] += 1
        c[1] += intent == "unclassified"
        c[2] += intent is None or (intent not in known and intent != "unclassified")
    got = {r.model: [r.replies, r.unclassified, r.unknown_label]
           for r in I.reply_parse_summary(odd.model_replies).collect()}
    assert got == per_model


def test_new_flags_skip_logged_ones(odd, model):
    from shopstream.operators import anomalies as N
    logged = {(r.session_id, r.user_id, r.anomaly_type) for r in odd.session_anomalies.collect()}
    flags = N.detect_anomalies(odd.fct_sessions, odd.fct_users)
    expected = sorted(((r.session_id, r.user_id, r.anomaly_type) for r in flags.collect()
                       if (r.session_id, r.user_id, r.anomaly_type) not in logged), key=repr)
    got = sorted(((r.session_id, r.user_id, r.anomaly_type)
                  for r in N.new_anomaly_flags(flags, odd.session_anomalies).collect()), key=repr)
    assert got == expected
