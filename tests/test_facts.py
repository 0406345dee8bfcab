import math

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_PAYLOADS, staged_rows, topic, ts
from shopstream.operators import sessions as S
from shopstream.operators import staging, users


@pytest.fixture(scope="module")
def golden_staged(spark):
    return staging.stage_events(staging.parse_raw_messages(topic(spark, GOLDEN_PAYLOADS))).cache()


EXPECTED_SESSIONS = {
    ("s1", "u1"): ("Backpack", "Yoga Mat", 1, 1, 1, 25.00, 2, 3),
    ("s2", "u1"): ("Yoga Mat", "Coffee Maker", 1, 1, 1, 45.00, 3, 3),
    ("s3", "u1"): (None, "Backpack", 0, 0, 1, 79.98, 0, 2),
    ("s4", "u2"): ("Yoga Mat", None, 1, 0, 0, 0.0, 5, 2),
    ("s5", "u2"): ("Yoga Mat", None, 1, 1, 0, 0.0, 2, 2),
    (None, "u3"): ("Coffee Maker", None, 1, 0, 0, 0.0, 0, 1),
    ("s6", "u4"): (None, None, 0, 0, 0, 0.0, 0, 1),
}


def test_golden_sessions(spark, golden_staged):
    facts = S.session_facts(golden_staged)
    assert facts.columns == S.FACT_COLUMNS
    got = {(r.session_id, r.user_id): r for r in facts.collect()}
    assert set(got) == set(EXPECTED_SESSIONS)
    for key, (vp, pp, v, c, p, rev, dur, n) in EXPECTED_SESSIONS.items():
        r = got[key]
        assert (r.viewed_product, r.purchased_product, r.viewed, r.added_to_cart, r.purchased) == (vp, pp, v, c, p)
        assert math.isclose(r.session_revenue, rev, abs_tol=1e-9)
        assert (r.session_duration_seconds, r.total_events) == (dur, n)


def test_duration_counts_second_boundaries_in_any_zone(spark):
    rows = staged_rows(spark, [
        ("a", "u", "s", "view", "P", "X", 1.0, ts("2024-03-10 06:59:59.900000")),
        ("b", "u", "s", "view", "P", "X", 1.0, ts("2024-03-10 07:00:02.100000")),
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert S.session_facts(rows).first().session_duration_seconds == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shared_session_id_gives_one_row_per_user(spark):
    rows = staged_rows(spark, [
        ("a", "u1", "s", "view", "P", "X", 1.0, ts("2024-01-01 00:00:00")),
        ("b", "u2", "s", "view", "P", "X", 1.0, ts("2024-01-01 00:00:01")),
        ("c", "u1", "s", "purchase", "P", "X", 2.5, None),
    ])
    facts = S.session_facts(rows)
    assert facts.count() == 2
    shared = S.shared_session_ids(facts).collect()
    assert [(r.session_id, r.user_rows, r.total_events) for r in shared] == [("s", 2, 3)]
    all_null = S.session_facts(staged_rows(spark, [("z", "u9", "q", "view", "P", "X", 1.0, None)])).first()
    assert all_null.session_start is None and all_null.session_duration_seconds is None


def test_facts_do_not_depend_on_partitioning(spark, golden_staged):
    one = sorted(map(str, S.session_facts(golden_staged.coalesce(1)).collect()))
    many = sorted(map(str, S.session_facts(golden_staged.repartition(7)).collect()))
    assert one == many


def test_combining_split_batches_equals_a_full_build(spark, golden_staged):
    rows = golden_staged.withColumn("half", F.col("event_id") > "e05")
    first = S.session_facts(rows.where(~F.col("half")).drop("half"))
    second = S.session_facts(rows.where(F.col("half")).drop("half"))
    merged = S.combine_session_facts(first.unionByName(second))
    assert sorted(map(str, merged.collect())) == sorted(map(str, S.session_facts(golden_staged).collect()))


def test_total_events_sums_to_staged_rows(spark, golden_staged):
    assert S.session_facts(golden_staged).agg(F.sum("total_events")).first()[0] == golden_staged.count()


def test_golden_users(spark, golden_staged):
    facts = S.session_facts(golden_staged)
    got = {r.user_id: r for r in users.user_facts(facts, golden_staged).collect()}
    assert got["u1"].total_sessions == 3 and got["u1"].purchase_rate == 1.0
    assert math.isclose(got["u1"].lifetime_revenue, 149.98)
    assert (got["u1"].most_viewed_product, got["u1"].most_viewed_product_count) == ("Backpack", 1)
    assert str(got["u1"].first_seen) == "2024-01-01 10:00:00.100000"
    assert str(got["u1"].last_seen) == "2024-01-01 12:00:00"
    assert (got["u2"].total_sessions, got["u2"].total_cart_sessions, got["u2"].purchase_rate) == (2, 1, 0.0)
    assert (got["u2"].most_viewed_product, got["u2"].most_viewed_product_count) == ("Yoga Mat", 2)
    assert got["u3"].total_sessions == 0 and got["u3"].purchase_rate is None
    assert got["u3"].most_viewed_product == "Coffee Maker"
    assert got["u4"].most_viewed_product is None and got["u4"].purchase_rate == 0.0
    revenue = facts.agg(F.sum("session_revenue")).first()[0]
    assert math.isclose(sum(r.lifetime_revenue for r in got.values()), revenue)


@pytest.mark.parametrize("purchases, sessions, rate", [(1, 8, 0.13), (29, 200, 0.15), (199, 200, 1.0),
                                                       (3, 3, 1.0), (0, 5, 0.0)])
def test_purchase_rate_rounds_half_up(spark, purchases, sessions, rate):
    rows = [(f"s{i}", "u", "A", "A" if i < purchases else None, 1, 0, int(i < purchases), 1.0,
             ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), 0, 1) for i in range(sessions)]
    from fixtures import facts_rows
    totals = users.user_totals(facts_rows(spark, rows)).first()
    assert totals.purchase_rate == rate


def test_favourite_ties_take_the_smallest_name_and_null_last(spark):
    rows = staged_rows(spark, [
        ("1", "u", "s", "view", "P", "b", 1.0, None), ("2", "u", "s", "view", "P", "a", 1.0, None),
        ("3", "u", "s", "view", "P", None, 1.0, None), ("4", "v", "t", "view", "P", None, 1.0, None),
        ("5", None, "t", "view", "P", "a", 1.0, None),
    ])
    fav = {r.user_id: (r.product_name, r.view_count)
           for r in users.most_viewed_product(users.user_product_views(rows)).collect()}
    assert fav == {"u": ("a", 1), "v": (None, 1)}
