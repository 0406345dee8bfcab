import math

from pyspark.sql import functions as F

from fixtures import GOLDEN_PAYLOADS, facts_rows, staged_rows, topic, ts
from shopstream import schemas
from shopstream.operators import reports as R
from shopstream.operators import sessions as S
from shopstream.operators import staging, users


def golden_facts(spark):
    return S.session_facts(staging.stage_events(staging.parse_raw_messages(topic(spark, GOLDEN_PAYLOADS))))


def test_golden_kpis_and_funnel(spark):
    facts = golden_facts(spark)
    k = R.kpi_summary(facts).first()
    assert (k.total_sessions, k.total_viewed, k.total_cart, k.total_purchased) == (7, 5, 3, 3)
    assert math.isclose(k.total_revenue, 149.98) and k.cart_to_purchase_pct == 100.0
    funnel = [(r.stage_order, r.stage, r.sessions, r.pct_of_first) for r in
              R.conversion_funnel(facts).orderBy("stage_order").collect()]
    assert funnel == [(1, "Viewed", 5, 100.0), (2, "Added to Cart", 3, 60.0), (3, "Purchased", 3, 60.0)]


def test_empty_sessions_give_zeros(spark):
    empty = spark.createDataFrame([], schemas.FCT_SESSIONS)
    assert tuple(R.kpi_summary(empty).first()) == (0, 0, 0, 0, 0.0, 0.0)
    funnel = R.conversion_funnel(empty).orderBy("stage_order").collect()
    assert [(r.sessions, r.pct_of_first) for r in funnel] == [(0, None)] * 3


def test_cart_to_purchase_rounds_half_up(spark):
    rows = [(f"s{i}", "u", None, None, 0, 1, int(i == 0), 0.0, None, None, None, 1) for i in range(16)]
    assert R.kpi_summary(facts_rows(spark, rows)).first().cart_to_purchase_pct == 6.3


def test_daily_kpi_groups_by_start_date(spark):
    facts = golden_facts(spark)
    rows = R.daily_kpi(facts).collect()
    assert len(rows) == 1 and rows[0].sessions == 7 and str(rows[0].session_date) == "2024-01-01"


def test_rankings_break_ties(spark):
    facts = golden_facts(spark)
    recent = [r.session_id for r in R.recent_sessions(facts, 3).collect()]
    assert recent == ["s6", None, "s5"]
    top = [r.user_id for r in R.top_users(users.user_facts(facts, staging.stage_events(
        staging.parse_raw_messages(topic(spark, GOLDEN_PAYLOADS)))), 2).collect()]
    assert top == ["u1", "u2"]


def test_product_reports_use_catalog_names(spark):
    staged = staged_rows(spark, [
        ("1", "u", "s", "view", "P1", "x", 5.0, None), ("2", "u", "s", "purchase", "P1", "x", 5.0, None),
        ("3", "u", "s", "purchase", "P2", "y", 7.0, None), ("4", "u", "s", "view", None, "z", 1.0, None),
        ("5", "u", "s", "purchase", "P3", "w", None, None),
    ])
    catalog = spark.createDataFrame([("P1", "One", 5.0), ("P2", "Two", 7.5)], schemas.PRODUCTS)
    perf = {r.product_id: r for r in R.product_performance(staged, catalog).collect()}
    assert perf["P1"].catalog_name == "One" and perf["P1"].views == 1 and perf["P1"].revenue == 5.0
    assert perf[None].views == 1 and perf[None].catalog_name is None
    assert perf["P3"].revenue == 0.0 and perf["P3"].purchases == 1
    top = [(r.product_id, r.product_name) for r in R.top_products(staged, catalog).collect()]
    assert top == [("P2", "Two"), ("P1", "One"), ("P3", None)]


def test_quantiles_and_distinct_counts(spark):
    rows = [(f"s{i}", "u", None, None, 1, 0, 0, 0.0, None, None, i, 1) for i in range(1, 101)]
    q = {r.percentile: r.duration_seconds for r in R.session_duration_quantiles(facts_rows(spark, rows)).collect()}
    assert abs(q[0.5] - 50) <= 1 and abs(q[0.9] - 90) <= 1 and abs(q[0.99] - 99) <= 1
    staged = staged_rows(spark, [(str(i), f"u{i % 40}", "s", "view", f"P{i % 3}", "x", 1.0,
                                  ts("2024-01-01 10:00:00")) for i in range(400)])
    dau = R.approx_daily_active_users(staged).first()
    assert dau.active_users == 40
    reach = {r.product_id: r.viewers for r in R.approx_product_reach(staged).collect()}
    assert reach["P0"] == staged.where(F.col("product_id") == "P0").select("user_id").distinct().count()


def test_lateness_is_arrival_minus_event_time(spark):
    rows = staged_rows(spark, [(str(i), "u", "s", "view", "P", "x", 1.0, ts("2024-01-01 10:00:00"),
                                ts("2024-01-01 10:00:00") + __import__("datetime").timedelta(seconds=i))
                               for i in range(-5, 995)])
    q = {r.percentile: r.lateness_seconds for r in R.lateness_quantiles(rows).collect()}
    assert abs(q[0.5] - 495) <= 2 and abs(q[0.999] - 994) <= 2


def test_price_drift_counts_events_off_the_catalog(spark):
    staged = staged_rows(spark, [
        ("1", "u", "s", "view", "P1", "x", 5.0, None), ("2", "u", "s", "view", "P1", "x", 5.5, None),
        ("3", "u", "s", "view", "P1", "x", 4.0, None), ("4", "u", "s", "view", "P2", "y", None, None),
        ("5", "u", "s", "view", "P9", "z", 1.0, None),
    ])
    catalog = spark.createDataFrame([("P1", "One", 5.0), ("P2", "Two", 7.5), ("P3", "Three", None)],
                                    schemas.PRODUCTS)
    rows = {r.product_id: (r.priced_events, r.off_catalog_events, r.max_abs_difference)
            for r in R.price_drift(staged, catalog).collect()}
    assert rows == {"P1": (3, 2, 1.0)}


def test_busiest_user_share_per_day(spark):
    day1, day2 = ts("2024-01-01 10:00:00"), ts("2024-01-02 10:00:00")
    staged = staged_rows(spark, [(str(i), "bot", "s", "view", "P", "x", 1.0, day1) for i in range(6)]
                         + [("a", "u1", "s", "view", "P", "x", 1.0, day1), ("b", "u2", "t", "view", "P", "x", 1.0, day2),
                            ("c", "u1", "t", "view", "P", "x", 1.0, day2), ("d", None, "t", "view", "P", "x", 1.0, day2)])
    rows = {str(r.event_date): (r.user_id, r.user_events, r.day_events, r.share)
            for r in R.busiest_user_share(staged).collect()}
    assert rows == {"2024-01-01": ("bot", 6, 7, 6 / 7), "2024-01-02": ("u1", 1, 3, 1 / 3)}
