"""Rules that flag scripted or suspicious behaviour, and views over the flag log.

Each rule returns ``session_id, user_id, anomaly_type, details``; session-level
rules keep the session id, user-level rules leave it NULL.  The mean and
standard deviation of the high-activity rule are one global aggregate that
Spark evaluates as a scalar subquery, so the user table is scanned twice and
never collected or cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.backends import complete
from shopstream.functions.text import prompt_with_facts, short_label
from shopstream.functions.timeutil import ntz_micros

FAST_PURCHASE = "Superhuman session speed"
HIGH_ACTIVITY = "Abnormally high session count"
PERFECT_CONVERSION = "Perfect conversion rate"
FLAG_KEY = ["session_id", "user_id", "anomaly_type"]
FLAG_COLUMNS = FLAG_KEY + ["details"]


def is_fast_purchase(max_seconds: int = 2) -> Column:
    """True for a fact row that purchased within ``max_seconds``; a NULL duration is false."""
    return F.coalesce((F.col("purchased") == 1) & (F.col("session_duration_seconds") <= max_seconds),
                      F.lit(False))


def fast_purchase_details() -> Column:
    return F.format_string("Session went from view to purchase in %d seconds", F.col("session_duration_seconds"))


def fast_purchases(sessions: DataFrame, max_seconds: int = 2) -> DataFrame:
    """Sessions that purchased and lasted at most ``max_seconds`` (a lone purchase counts)."""
    return (sessions.where(is_fast_purchase(max_seconds))
            .select("session_id", "user_id", F.lit(FAST_PURCHASE).alias("anomaly_type"),
                    fast_purchase_details().alias("details")))


def high_activity_users(users: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Users whose session count is above the mean plus ``sigmas`` sample deviations.

    The statistics include every user row, the NULL user and the outliers
    themselves; with fewer than two users the deviation is NULL and nobody
    is flagged.
    """
    threshold = users.select(
        F.avg("total_sessions") + F.lit(sigmas) * F.stddev_samp("total_sessions")).scalar()
    return (users.where(F.col("total_sessions") > threshold)
            .select(F.lit(None).cast("string").alias("session_id"), "user_id",
                    F.lit(HIGH_ACTIVITY).alias("anomaly_type"),
                    F.format_string("User has %d sessions, far above the average",
                                    F.col("total_sessions")).alias("details")))


def perfect_converters(users: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Users whose rounded purchase rate is 1.00 over at least ``min_sessions`` sessions."""
    return (users.where((F.col("purchase_rate") == 1.0) & (F.col("total_sessions") >= min_sessions))
            .select(F.lit(None).cast("string").alias("session_id"), "user_id",
                    F.lit(PERFECT_CONVERSION).alias("anomaly_type"),
                    F.format_string("User purchased in all %d of their sessions (100%% conversion)",
                                    F.col("total_sessions")).alias("details")))


def detect_anomalies(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """All flags of the three rules, every row kept."""
    return (fast_purchases(sessions)
            .unionByName(high_activity_users(users))
            .unionByName(perfect_converters(users)))


def without_flagged(sessions: DataFrame, flags: DataFrame) -> DataFrame:
    """The fact rows that no flag touches: a fast purchase drops its session, the others all of the user's."""
    fast = F.col("anomaly_type") == FAST_PURCHASE
    quick = flags.where(fast).select("session_id", "user_id").distinct()
    flagged = flags.where(~fast).select("user_id").distinct()
    left = sessions.join(quick, [sessions[c].eqNullSafe(quick[c]) for c in ("session_id", "user_id")], "left_anti")
    return left.join(flagged, left["user_id"].eqNullSafe(flagged["user_id"]), "left_anti")


def _null_safe_key(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in FLAG_KEY]


def new_anomaly_flags(flags: DataFrame, log: DataFrame) -> DataFrame:
    """Flags whose ``(session_id, user_id, anomaly_type)`` is not in the log yet, NULL equal to NULL."""
    logged = log.select(*FLAG_KEY).distinct()
    return flags.join(logged, _null_safe_key(flags, logged), "left_anti").select(*FLAG_COLUMNS)


def anomaly_prompts(flags: DataFrame) -> DataFrame:
    """Flags with ``prompt``: the type and details, asking for one sentence on why it is suspicious."""
    prompt = prompt_with_facts("Our shop flagged this traffic. Does it look like a bot, a script or fraud, or is it a "
                               "false alarm? Give your reason in one short sentence.",
                               anomaly_type=F.col("anomaly_type"), details=F.col("details"))
    return flags.withColumn("prompt", prompt)


def explain_anomalies(flags: DataFrame, backend) -> DataFrame:
    """Flags with ``ai_reasoning``, the backend's one-sentence reply to each flag's prompt.

    Equal type and details give equal prompts, so each distinct flag text is
    sent once.
    """
    explained = complete(anomaly_prompts(flags), "prompt", backend, reply_col="ai_reasoning")
    return explained.select(*flags.columns, F.coalesce(F.col("ai_reasoning"), F.lit("")).alias("ai_reasoning"))


def anomaly_feed(log: DataFrame) -> DataFrame:
    """Every logged flag, newest first, with a display label for its session or user."""
    label = F.coalesce(short_label("Session", F.col("session_id")), short_label("User", F.col("user_id")))
    return (log.select("session_id", "user_id", "anomaly_type", "ai_reasoning", "flagged_at",
                       label.alias("label"))
            .orderBy(F.desc("flagged_at")))


def anomaly_summary(log: DataFrame) -> DataFrame:
    """Flags per anomaly type (NULL is a type) and the total row count of the log."""
    total = log.select(F.count(F.lit(1))).scalar()
    return (log.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("flags"))
            .withColumn("total_flags", total))


def dedupe_anomaly_log(log: DataFrame) -> DataFrame:
    """One row per flag key with how often and when it was logged, and its latest reasoning.

    The latest reasoning is the minimum of ``(-flagged_at, reasoning is NULL,
    reasoning)``, an ordinary aggregate that combines map-side, so a key that
    every run logged again never forms a large group in one task.
    """
    latest = F.struct(
        -ntz_micros(F.col("flagged_at")).alias("neg_time"),
        F.col("ai_reasoning").isNull().alias("missing"),
        F.col("ai_reasoning").alias("ai_reasoning"),
    )
    return (log.groupBy(*FLAG_KEY).agg(
        F.min(latest).alias("latest"),
        F.count(F.lit(1)).alias("times_logged"),
        F.min("flagged_at").alias("first_flagged_at"),
        F.max("flagged_at").alias("last_flagged_at"),
    ).select(*FLAG_KEY, F.col("latest.ai_reasoning").alias("ai_reasoning"),
             "times_logged", "first_flagged_at", "last_flagged_at"))


def flagged_user_review(users: DataFrame, flags: DataFrame) -> DataFrame:
    """Each flagged user's facts with the sorted distinct rule names and number of flags."""
    per_user = (flags.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.array_sort(F.collect_set("anomaly_type")).alias("flag_types"),
                     F.count(F.lit(1)).alias("flags")))
    return (per_user.join(users.where(F.col("user_id").isNotNull()), "user_id", "left")
            .select("user_id", "total_sessions", "total_purchase_sessions", "lifetime_revenue",
                    "purchase_rate", "flag_types", "flags"))


# The same anomaly log reports written in DuckDB SQL; the tests run them
# over the log table (named session_anomalies) and compare with the operators.

ANOMALY_SUMMARY_SQL = """
SELECT anomaly_type,
       count(*) AS flags,
       (SELECT count(*) FROM session_anomalies) AS total_flags
FROM session_anomalies
GROUP BY anomaly_type
"""

ANOMALY_FEED_SQL = """
SELECT session_id, user_id, anomaly_type, ai_reasoning, flagged_at,
       CASE WHEN session_id IS NOT NULL THEN 'Session ' || substr(session_id, 1, 8) || '...'
            WHEN user_id IS NOT NULL THEN 'User ' || substr(user_id, 1, 8) || '...'
       END AS label
FROM session_anomalies
ORDER BY flagged_at DESC
"""

DEDUPE_ANOMALY_LOG_SQL = """
WITH ranked AS (
    SELECT session_id, user_id, anomaly_type, ai_reasoning, flagged_at,
           row_number() OVER (PARTITION BY session_id, user_id, anomaly_type
                              ORDER BY flagged_at DESC, ai_reasoning ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY session_id, user_id, anomaly_type) AS times_logged,
           min(flagged_at) OVER (PARTITION BY session_id, user_id, anomaly_type) AS first_flagged_at,
           max(flagged_at) OVER (PARTITION BY session_id, user_id, anomaly_type) AS last_flagged_at
    FROM session_anomalies
)
SELECT session_id, user_id, anomaly_type, ai_reasoning, times_logged, first_flagged_at, last_flagged_at
FROM ranked
WHERE rn = 1
"""


def fast_purchase_rates(sessions: DataFrame, max_seconds: int = 2) -> DataFrame:
    """Per day of session start: sessions, purchasing sessions, fast purchases and their share.

    Shows on which days scripted buying happens, next to the ordinary
    purchase volume of the same day.
    """
    return (sessions.groupBy(F.to_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("purchased").cast("bigint").alias("purchase_sessions"),
                 F.count_if(is_fast_purchase(max_seconds)).alias("fast_purchases"))
            .withColumn("fast_share_of_purchases",
                        F.try_divide(F.col("fast_purchases").cast("double"),
                                     F.nullif(F.col("purchase_sessions"), F.lit(0)))))
