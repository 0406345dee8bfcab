import datetime as dt

from fixtures import GOLDEN_PAYLOADS, topic
from shopstream import schemas
from shopstream.operators import anomalies as N
from shopstream.operators import sessions as S
from shopstream.operators import staging, users


def golden(spark):
    staged = staging.stage_events(staging.parse_raw_messages(topic(spark, GOLDEN_PAYLOADS)))
    facts = S.session_facts(staged)
    return facts, users.user_facts(facts, staged)


def user_rows(spark, counts):
    rows = [(f"u{i}", n, 0, 0, 0, 0.0, 0.0, None, None, None, None) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, schemas.FCT_USERS)


def test_golden_flags(spark):
    facts, user_table = golden(spark)
    fast = sorted(r.session_id for r in N.fast_purchases(facts).collect())
    assert fast == ["s1", "s3"]
    assert N.high_activity_users(user_table).count() == 0
    perfect = N.perfect_converters(user_table).collect()
    assert [(r.session_id, r.user_id) for r in perfect] == [(None, "u1")]
    assert perfect[0].details == "User purchased in all 3 of their sessions (100% conversion)"
    assert N.detect_anomalies(facts, user_table).count() == 3
    s3 = N.fast_purchases(facts).where("session_id = 's3'").first()
    assert s3.details == "Session went from view to purchase in 0 seconds"


def test_high_activity_threshold_uses_sample_deviation(spark):
    flagged = N.high_activity_users(user_rows(spark, [1, 1, 1, 1, 1, 10])).collect()
    assert [(r.user_id, r.details) for r in flagged] == [("u5", "User has 10 sessions, far above the average")]
    assert N.high_activity_users(user_rows(spark, [1, 1, 1, 1, 10])).count() == 0
    assert N.high_activity_users(user_rows(spark, [4, 4, 4])).count() == 0
    assert N.high_activity_users(user_rows(spark, [50])).count() == 0


def test_perfect_conversion_needs_three_sessions(spark):
    rows = [("a", 2, 0, 0, 2, 0.0, 1.0, None, None, None, None), ("b", 3, 0, 0, 3, 0.0, 1.0, None, None, None, None),
            ("c", 200, 0, 0, 199, 0.0, 1.0, None, None, None, None)]
    got = sorted(r.user_id for r in N.perfect_converters(spark.createDataFrame(rows, schemas.FCT_USERS)).collect())
    assert got == ["b", "c"]


def test_new_flags_skip_logged_keys_with_null_equal_to_null(spark):
    facts, user_table = golden(spark)
    flags = N.detect_anomalies(facts, user_table)
    now = dt.datetime(2024, 1, 2)
    log = spark.createDataFrame([("s1", "u1", N.FAST_PURCHASE, "r", now), (None, "u1", N.PERFECT_CONVERSION, "r", now)],
                                schemas.SESSION_ANOMALIES)
    fresh = N.new_anomaly_flags(flags, log).collect()
    assert [(r.session_id, r.anomaly_type) for r in fresh] == [("s3", N.FAST_PURCHASE)]


def test_log_views(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    log = spark.createDataFrame([
        ("abcdefghijk", "u1", "A", "old", t1), ("abcdefghijk", "u1", "A", "new b", t2),
        ("abcdefghijk", "u1", "A", "new a", t2), (None, "user-123456789", "B", "x", t1),
        (None, "user-123456789", "B", "x", t1), (None, None, "B", "y", t1),
    ], schemas.SESSION_ANOMALIES)
    labels = [r.label for r in N.anomaly_feed(log).collect()]
    assert labels[:2] == ["Session abcdefgh...", "Session abcdefgh..."]
    assert set(labels[2:]) == {"User user-123...", None, "Session abcdefgh..."}
    summary = {r.anomaly_type: (r.flags, r.total_flags) for r in N.anomaly_summary(log).collect()}
    assert summary == {"A": (3, 6), "B": (3, 6)}
    deduped = {(r.session_id, r.user_id): r for r in N.dedupe_anomaly_log(log).collect()}
    a = deduped[("abcdefghijk", "u1")]
    assert (a.ai_reasoning, a.times_logged, a.first_flagged_at, a.last_flagged_at) == ("new a", 3, t1, t2)
    assert deduped[(None, "user-123456789")].times_logged == 2
    assert deduped[(None, None)].times_logged == 1


def test_flagged_user_review(spark):
    facts, user_table = golden(spark)
    flags = N.detect_anomalies(facts, user_table)
    review = N.flagged_user_review(user_table, flags).collect()
    assert len(review) == 1
    assert review[0].flag_types == [N.PERFECT_CONVERSION, N.FAST_PURCHASE] and review[0].flags == 3


def test_fast_purchase_rates_per_day(spark):
    facts, _ = golden(spark)
    rows = N.fast_purchase_rates(facts).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.sessions, r.purchase_sessions, r.fast_purchases) == (7, 3, 2)
    assert abs(r.fast_share_of_purchases - 2 / 3) < 1e-12
