"""Reports on customers and deliveries over a table folder, one function per report.

Each takes ``(spark, folder)`` like those of :mod:`shopstream.plans.batch`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.backends import RuleBackend
from shopstream.operators import (accounts, anomalies, customers, deliveries, intent_model, intents, lost_sessions, reports,
                                  revenue, staging, users)
from shopstream.operators.sessions import session_facts
from shopstream.plans.tables import FACT_FIELDS, ShopTables
from shopstream.session import job_folder
from shopstream.sources.tables import materialize

#: Labels from here on test the learned intents; earlier ones teach them.
HELD_OUT_FROM = dt.datetime(2025, 3, 18)
#: Arrivals from here on count as late for sessions that began before.
LATE_FROM = dt.datetime(2025, 3, 20)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each week's new users who come back in later weeks."""
    return customers.weekly_retention(ShopTables(spark, folder).fct_sessions)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Carts left without a purchase, with their products and value."""
    fields = ("user_id", "session_id", "event_type", "product_id", "price", "event_timestamp")
    return customers.abandoned_carts(ShopTables(spark, folder, fields=fields).stg_events)


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often viewed together with each product."""
    t = ShopTables(spark, folder, fields=("user_id", "session_id", "event_type", "product_id"))
    return customers.related_products(t.stg_events, t.products)


def repeat_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The share of repeated messages per hour of arrival."""
    return deliveries.repeat_delivery_rate(ShopTables(spark, folder).topic_messages)


def late_event_sessions(spark: SparkSession, folder: str, cut_off: dt.datetime = LATE_FROM) -> DataFrame:
    """Sessions that messages arriving after a cut-off changed."""
    t = ShopTables(spark, folder, fields=("user_id", "session_id", "event_timestamp"))
    return deliveries.late_event_sessions(t.stg_events, cut_off)


def learn_session_intent(spark: SparkSession, folder: str, held_out_from: dt.datetime = HELD_OUT_FROM) -> DataFrame:
    """An intent for every session, learned from the labels given before ``held_out_from``."""
    t = ShopTables(spark, folder)
    facts = materialize(t.fct_sessions.where(F.col("session_id").isNotNull()), job_folder(spark, "session_intent"))
    labels = intent_model.known_labels(intents.latest_intent_per_session(t.session_intent))
    later = F.col("classified_at") >= F.lit(held_out_from.isoformat(sep=" ")).cast("timestamp_ntz")
    model = intent_model.learn_intents(facts, labels.where(~later))
    held_out = labels.where(later).select("session_id", F.lit(True).alias("held_out"))
    return (intent_model.predict_intents(facts, model).join(held_out, "session_id", "left")
            .select("session_id", "user_id", "predicted_intent", F.coalesce("held_out", F.lit(False)).alias("held_out")))


def restated_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures as reported, without repeated deliveries, and without flagged traffic too."""
    t = ShopTables(spark, folder)
    work = job_folder(spark, "restated")
    staged = materialize(staging.stage_messages(t.topic_messages, deliveries.ARRIVAL, ("event_id", *FACT_FIELDS)),
                         f"{work}/staged")
    cleaned = materialize(session_facts(deliveries.first_deliveries(staged)), f"{work}/fct_sessions")
    flags = anomalies.detect_anomalies(cleaned, users.user_totals(cleaned))
    unflagged = materialize(anomalies.without_flagged(cleaned, flags), f"{work}/unflagged_sessions")
    rows = [reports.kpi_summary(facts).select(F.lit(basis).alias("basis"), "*") for basis, facts in (
        ("reported", session_facts(staged)), ("repeats_removed", cleaned), ("unflagged", unflagged))]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they buy."""
    return accounts.customer_scores(ShopTables(spark, folder).fct_sessions)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked by shared sessions, with the flagged ones of their group."""
    t = ShopTables(spark, folder, fields=("user_id", "session_id"))
    return accounts.linked_accounts(t.stg_events, t.session_anomalies)


def explain_revenue_changes(spark: SparkSession, folder: str, backend=None) -> DataFrame:
    """Each day's change in revenue, the product behind most of it and a sentence on the reason."""
    t = ShopTables(spark, folder, fields=("event_type", "product_id", "price", "event_timestamp"))
    return revenue.explain_revenue_changes(revenue.revenue_changes(t.stg_events, t.products), backend or RuleBackend())


def restore_session_ids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Events without a session id and the id each gets back; writes the facts rebuilt with them to ``out_dir``."""
    out = out_dir or job_folder(spark, "restored_sessions")
    messages = ShopTables(spark, folder).topic_messages
    staged = materialize(staging.stage_messages(messages, ("msg_partition", "msg_offset"), FACT_FIELDS), f"{out}/staged")
    restored = materialize(lost_sessions.restore_session_ids(staged), f"{out}/restored_events")
    materialize(session_facts(lost_sessions.with_restored_ids(staged, restored)), f"{out}/fct_sessions")
    return restored.select("msg_partition", "msg_offset", "user_id", "restored_session_id", "gap_seconds")
