"""Purchase-intent labels: prompts, reply parsing, the fixed rubric, and views over the label log.

The language-model call itself lives in :mod:`shopstream.backends`; this
module builds what goes in and reads what comes out, entirely with JVM-side
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import json as J
from shopstream.functions.text import prompt_with_facts, strip_outer_whitespace
from shopstream.functions.timeutil import ntz_micros
from shopstream.session import configure

INTENT_LABELS = ("browsing", "comparison_shopping", "abandoned_cart", "ready_to_buy")
UNCLASSIFIED = "unclassified"
PARSE_FAILURE_PREFIX = "Could not parse model response: "
PENDING_COLUMNS = ["session_id", "user_id", "viewed", "added_to_cart", "purchased",
                   "viewed_product", "purchased_product", "session_duration_seconds"]
FEED_COLUMNS = ["session_id", "intent", "reasoning", "classified_at", "viewed_product", "purchased_product"]


def _yes_no(flag: Column) -> Column:
    return F.when(flag == 1, "Yes").otherwise("No")


INTENT_MEANINGS = {
    "ready_to_buy": "bought something, or filled a cart during a long, engaged visit",
    "abandoned_cart": "filled a cart and left without buying",
    "comparison_shopping": "a short visit that looked at products and settled on none",
    "browsing": "looked at products, nothing more",
}
INTENT_TASK = "\n".join([
    "What was this visitor of our online shop up to?",
    *(f"{label} = {meaning}" for label, meaning in INTENT_MEANINGS.items()),
    "Answer with a JSON object only. Its key intent holds one of these names, its key reasoning a short sentence.",
])


def intent_prompt(viewed: Column, viewed_product: Column, added: Column, purchased: Column,
                  purchased_product: Column, duration: Column) -> Column:
    """The classification prompt for one session's facts; it never names the session or user."""
    return prompt_with_facts(
        INTENT_TASK, viewed=_yes_no(viewed), viewed_product=F.coalesce(viewed_product, F.lit("None")),
        added_to_cart=_yes_no(added), purchased=_yes_no(purchased),
        purchased_product=F.coalesce(purchased_product, F.lit("None")), duration_seconds=duration)


def intent_prompts(sessions: DataFrame) -> DataFrame:
    """``session_id, user_id, prompt`` for every session fact row."""
    return sessions.select("session_id", "user_id", intent_prompt(
        F.col("viewed"), F.col("viewed_product"), F.col("added_to_cart"), F.col("purchased"),
        F.col("purchased_product"), F.col("session_duration_seconds")).alias("prompt"))


def parsed_reply(reply: Column) -> tuple[Column, Column]:
    """``(intent, reasoning)`` read from one raw model reply, with the fallback on bad replies."""
    stripped = strip_outer_whitespace(reply)
    doc = J.strict_json(stripped)
    ok = (F.coalesce(J.is_object(doc), F.lit(False)) & J.has_key(doc, "intent")
          & J.has_key(doc, "reasoning"))
    intent = F.when(ok, J.text_field(doc, "intent")).otherwise(F.lit(UNCLASSIFIED))
    reasoning = F.when(ok, J.text_field(doc, "reasoning")).otherwise(
        F.concat(F.lit(PARSE_FAILURE_PREFIX), F.coalesce(F.substring(stripped, 1, 100), F.lit(""))))
    return intent, reasoning


def parse_intent(replies: DataFrame) -> DataFrame:
    """``reply_id, session_id, intent, reasoning`` for each raw model reply."""
    configure(replies.sparkSession)
    intent, reasoning = parsed_reply(F.col("reply"))
    return replies.select("reply_id", "session_id", intent.alias("intent"), reasoning.alias("reasoning"))


def reply_parse_summary(replies: DataFrame) -> DataFrame:
    """Per model: replies, unparseable ones, and ones whose label is outside the four known labels."""
    configure(replies.sparkSession)
    intent, _ = parsed_reply(F.col("reply"))
    return (replies.select("model", intent.alias("intent"))
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count_if(F.col("intent") == F.lit(UNCLASSIFIED)).alias("unclassified"),
                 F.count_if(F.col("intent").isNull()
                            | (~F.col("intent").isin(*INTENT_LABELS) & (F.col("intent") != F.lit(UNCLASSIFIED))))
                 .alias("unknown_label")))


def rubric_intent(sessions: DataFrame, engaged_seconds: int = 60, short_seconds: int = 30) -> DataFrame:
    """The prompt's rubric as fixed rules, first match wins; a NULL duration fails every comparison."""
    d = F.col("session_duration_seconds")
    label = (F.when((F.col("purchased") == 1) | ((F.col("added_to_cart") == 1) & (d >= engaged_seconds)),
                    "ready_to_buy")
             .when(F.col("added_to_cart") == 1, "abandoned_cart")
             .when((F.col("viewed") == 1) & (d > 0) & (d <= short_seconds), "comparison_shopping")
             .otherwise("browsing"))
    return sessions.select("session_id", "user_id", label.alias("rubric_intent"))


def pending_order() -> list[Column]:
    """Oldest first, then by session and user id, NULLs first."""
    return [F.asc_nulls_first("session_start"), F.asc_nulls_first("session_id"), F.asc_nulls_first("user_id")]


def unlabelled_sessions(sessions: DataFrame, intents: DataFrame) -> DataFrame:
    """Fact rows with a session id that no log row carries yet."""
    labelled = intents.select("session_id").where(F.col("session_id").isNotNull())
    return (sessions.where(F.col("session_id").isNotNull())
            .join(labelled, "session_id", "left_anti"))


def pending_sessions(sessions: DataFrame, intents: DataFrame, limit: int | None = 20) -> DataFrame:
    """The next ``limit`` unlabelled sessions, oldest first; ``limit=None`` for all of them."""
    ordered = unlabelled_sessions(sessions, intents).orderBy(*pending_order())
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select(*PENDING_COLUMNS)


def intent_feed(intents: DataFrame, sessions: DataFrame) -> DataFrame:
    """Log rows joined to the products of their sessions, newest first."""
    products = sessions.select("session_id", "viewed_product", "purchased_product").where(
        F.col("session_id").isNotNull())
    return (intents.join(products, "session_id", "inner")
            .select(*FEED_COLUMNS)
            .orderBy(F.desc("classified_at")))


def recent_classifications(feed: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest feed rows."""
    return feed.orderBy(F.desc("classified_at"), F.asc("session_id")).limit(n)


def intent_breakdown(feed: DataFrame) -> DataFrame:
    """Rows and share per label over feed rows with a label."""
    labelled = feed.where(F.col("intent").isNotNull())
    total = labelled.select(F.count(F.lit(1))).scalar()
    return (labelled.groupBy("intent").agg(F.count(F.lit(1)).alias("sessions"))
            .withColumn("share", F.col("sessions") / total)
            .orderBy(F.desc("sessions"), F.asc("intent")))


def latest_intent_per_session(intents: DataFrame) -> DataFrame:
    """The latest label per session id and how many log rows the session has.

    Latest means greatest ``classified_at``, then smallest intent, then
    smallest reasoning, NULLs last: the minimum of one struct, an aggregate
    that combines map-side.
    """
    order = F.struct(
        -ntz_micros(F.col("classified_at")).alias("neg_time"),
        F.col("intent").isNull().alias("no_intent"), F.col("intent").alias("intent"),
        F.col("reasoning").isNull().alias("no_reasoning"), F.col("reasoning").alias("reasoning"),
        F.col("classified_at").alias("classified_at"),
    )
    return (intents.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min(order).alias("latest"), F.count(F.lit(1)).alias("label_rows"))
            .select("session_id", "latest.intent", "latest.reasoning", "latest.classified_at", "label_rows"))


def orphan_intents(intents: DataFrame, sessions: DataFrame) -> DataFrame:
    """Log rows whose session id is NULL or belongs to no session fact row."""
    known = sessions.select("session_id").where(F.col("session_id").isNotNull())
    return intents.join(known, "session_id", "left_anti").select("session_id", "intent", "reasoning",
                                                                 "classified_at")


def intent_coverage(sessions: DataFrame, intents: DataFrame) -> DataFrame:
    """One row: sessions with an id, how many are labelled, pending, and latest-labelled unclassified."""
    latest = latest_intent_per_session(intents).select(
        "session_id", F.col("intent").alias("latest_intent"), F.lit(True).alias("matched"))
    joined = (sessions.where(F.col("session_id").isNotNull()).select("session_id")
              .join(latest, "session_id", "left"))
    counts = joined.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("matched").alias("labelled"),
        F.count_if(F.col("latest_intent") == F.lit(UNCLASSIFIED)).alias("unclassified"),
    )
    return counts.select("sessions", "labelled", (F.col("sessions") - F.col("labelled")).alias("pending"),
                         "unclassified")


def intent_rubric_agreement(intents: DataFrame, sessions: DataFrame) -> DataFrame:
    """Confusion table of each session's latest logged label against its rubric label."""
    latest = latest_intent_per_session(intents).select("session_id", F.col("intent").alias("logged_intent"))
    rubric = rubric_intent(sessions.where(F.col("session_id").isNotNull()))
    return (latest.join(rubric, "session_id", "inner")
            .groupBy("logged_intent", "rubric_intent")
            .agg(F.count(F.lit(1)).alias("sessions")))


# The latest-label report written in DuckDB SQL; the tests run it over the
# log table (named session_intent) and compare with the operator.

LATEST_INTENT_PER_SESSION_SQL = """
WITH ranked AS (
    SELECT session_id, intent, reasoning, classified_at,
           row_number() OVER (PARTITION BY session_id
                              ORDER BY classified_at DESC, intent ASC NULLS LAST,
                                       reasoning ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY session_id) AS label_rows
    FROM session_intent
    WHERE session_id IS NOT NULL
)
SELECT session_id, intent, reasoning, classified_at, label_rows
FROM ranked
WHERE rn = 1
"""


def label_latency(intents: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per labelled session row: seconds from the session's last event to its first label.

    Tells how far the labelling job runs behind the traffic; negative values
    mean a session was labelled while it was still active.
    """
    first = (intents.where(F.col("session_id").isNotNull()).groupBy("session_id")
             .agg(F.min("classified_at").alias("first_classified_at")))
    facts = sessions.where(F.col("session_id").isNotNull() & F.col("session_end").isNotNull()).select(
        "session_id", "user_id", "session_end")
    latency = (ntz_micros(F.col("first_classified_at")) - ntz_micros(F.col("session_end"))) / F.lit(1_000_000.0)
    return facts.join(first, "session_id", "inner").select(
        "session_id", "user_id", "session_end", "first_classified_at", latency.alias("latency_seconds"))
