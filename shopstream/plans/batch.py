"""Batch reports over a table folder, one function per report.

Each function takes ``(spark, folder)``, where ``folder`` holds the shop's
Parquet tables (``topic_messages``, ``products``, ``session_intent``,
``model_replies``, ``session_anomalies``), and returns the report as a lazy
DataFrame built from the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.backends import RuleBackend, complete
from shopstream.operators import anomalies as N
from shopstream.operators import intents as I
from shopstream.operators import quality as Q
from shopstream.operators import reports as R
from shopstream.operators import sessions as S
from shopstream.operators import staging, users
from shopstream.plans.tables import FACT_FIELDS, ShopTables
from shopstream.session import job_folder
from shopstream.sources.tables import materialize
from shopstream.sources.topic import write_message_files


def _t(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(spark, folder)


def _shared(spark: SparkSession, folder: str, raw_checks: bool = False) -> ShopTables:
    """Tables for reports that read the fields of the facts more than once."""
    return ShopTables(spark, folder, reuse=True, fields=FACT_FIELDS, raw_checks=raw_checks)



# Staging -----------------------------------------------------------------------

def parse_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message decoded into a raw event: its JSON document, or the text kept aside."""
    return _t(spark, folder).raw_events


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """The eight event fields of every message as typed columns, keyed by partition and offset."""
    return staging.flatten_events(_t(spark, folder).raw_events)


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """The staged event table, written with its declared schema and read back."""
    return materialize(_t(spark, folder).stg_events, f"{job_folder(spark, 'stg_events')}/stg_events")


def quarantine_corrupt_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be staged, written to their own table and read back."""
    quarantined = staging.quarantine_corrupt_messages(_t(spark, folder).topic_messages)
    return materialize(quarantined, f"{job_folder(spark, 'quarantine')}/quarantined_messages")


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events encoded as JSON messages, written as text files and read back."""
    path = f"{job_folder(spark, 'encode_events')}/messages"
    write_message_files(staging.encode_events(_t(spark, folder).stg_events), path)
    return spark.read.schema("value string").option("lineSep", "\n").text(path)


# Facts -------------------------------------------------------------------------

def build_session_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The session fact table, written and read back."""
    return materialize(_t(spark, folder).fct_sessions, f"{job_folder(spark, 'fct_sessions')}/fct_sessions")


def build_user_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The user fact table, written and read back."""
    return materialize(_shared(spark, folder).fct_users, f"{job_folder(spark, 'fct_users')}/fct_users")


def user_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """View events per user and product name."""
    return users.user_product_views(_t(spark, folder).stg_events)


def most_viewed_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most viewed product name and its view count."""
    return users.most_viewed_product(users.user_product_views(_t(spark, folder).stg_events))


def shared_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids used by more than one user, with their fact rows and events."""
    return S.shared_session_ids(_t(spark, folder).fct_sessions)


# Reports -----------------------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: sessions, funnel stage counts, revenue, cart-to-purchase percentage."""
    return R.kpi_summary(_t(spark, folder).fct_sessions)


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions reaching view, cart and purchase, with the percent of the first stage."""
    return R.conversion_funnel(_t(spark, folder).fct_sessions)


def daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures per day of session start."""
    return R.daily_kpi(_t(spark, folder).fct_sessions)


def recent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recently started sessions."""
    return R.recent_sessions(_t(spark, folder).fct_sessions)


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most sessions."""
    return R.top_users(_shared(spark, folder).fct_users)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the highest lifetime revenue."""
    return R.top_customers_by_revenue(_shared(spark, folder).fct_users)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue, named from the catalog."""
    t = _t(spark, folder)
    return R.top_products(t.stg_events, t.products)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts, purchases and revenue for every product id, with catalog name and price."""
    t = _t(spark, folder)
    return R.product_performance(t.stg_events, t.products)


def session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail session durations."""
    return R.session_duration_quantiles(_t(spark, folder).fct_sessions)


def lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How late events arrive relative to their own timestamps."""
    return R.lateness_quantiles(_t(spark, folder).stg_events)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per event date."""
    return R.approx_daily_active_users(_t(spark, folder).stg_events)


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct viewers per product."""
    return R.approx_product_reach(_t(spark, folder).stg_events)


def daily_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events and active users per arrival date and event type."""
    return R.daily_event_volume(_t(spark, folder).stg_events)


# Anomalies -----------------------------------------------------------------------

def fast_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that bought within two seconds, a sign of scripted traffic."""
    return N.fast_purchases(_t(spark, folder).fct_sessions)


def high_activity_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose session count is more than two deviations above the mean."""
    return N.high_activity_users(_shared(spark, folder).fct_users)


def perfect_converters(spark: SparkSession, folder: str) -> DataFrame:
    """Users who bought in every one of at least three sessions."""
    return N.perfect_converters(_shared(spark, folder).fct_users)


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """All flags of the three anomaly rules."""
    t = _shared(spark, folder)
    return N.detect_anomalies(t.fct_sessions, t.fct_users)


def new_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly flags that the anomaly log does not hold yet."""
    t = _shared(spark, folder)
    return N.new_anomaly_flags(N.detect_anomalies(t.fct_sessions, t.fct_users), t.session_anomalies)


def explain_anomalies(spark: SparkSession, folder: str, backend=None) -> DataFrame:
    """Every anomaly flag with a one-sentence explanation from the backend."""
    t = _shared(spark, folder)
    return N.explain_anomalies(N.detect_anomalies(t.fct_sessions, t.fct_users), backend or RuleBackend())


def anomaly_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The anomaly log, newest first, with a display label."""
    return N.anomaly_feed(_t(spark, folder).session_anomalies)


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Logged flags per anomaly type and in total."""
    return N.anomaly_summary(_t(spark, folder).session_anomalies)


def dedupe_anomaly_log(spark: SparkSession, folder: str) -> DataFrame:
    """The anomaly log folded to one row per flag with first and last time."""
    return N.dedupe_anomaly_log(_t(spark, folder).session_anomalies)


def flagged_user_review(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged users with their facts and the rules that flagged them."""
    t = _shared(spark, folder)
    return N.flagged_user_review(t.fct_users, N.detect_anomalies(t.fct_sessions, t.fct_users))


# Quality -----------------------------------------------------------------------

def check_null_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events missing an event type or session id."""
    return Q.check_null_fields(_t(spark, folder).raw_events)


def check_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event id values delivered more than once."""
    return Q.check_duplicate_events(_t(spark, folder).raw_events)


def check_negative_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Session facts with a negative duration."""
    return Q.check_negative_duration(_t(spark, folder).fct_sessions)


def check_unclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Intent labels the model could not produce, against a tolerance of three."""
    return Q.check_unclassified(_t(spark, folder).session_intent)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Staged event ids that repeat."""
    return Q.check_unique(ShopTables(spark, folder, fields=["event_id"]).stg_events, "event_id")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events without a session id."""
    return Q.check_not_null(ShopTables(spark, folder, fields=["session_id"]).stg_events, "session_id")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four data-quality checks as one table."""
    t = _shared(spark, folder, raw_checks=True)
    return Q.quality_report(None, t.fct_sessions, t.session_intent, raw_flags=t.raw_flags)


def explain_failures(spark: SparkSession, folder: str, backend=None) -> DataFrame:
    """The quality report with a plain-language explanation of each failure."""
    t = _shared(spark, folder, raw_checks=True)
    report = Q.quality_report(None, t.fct_sessions, t.session_intent, raw_flags=t.raw_flags)
    return Q.explain_failures(report, backend or RuleBackend())


def field_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and timestamps present in the message but not convertible."""
    return Q.field_cast_failures(_t(spark, folder).raw_events)


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of the event documents and how often they hold null."""
    return Q.payload_key_profile(_t(spark, folder).raw_events)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per raw event type, with explicit nulls and absent keys apart."""
    return Q.event_type_counts(_t(spark, folder).raw_events)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids staged more than once, with copies, texts and arrival times."""
    return Q.duplicate_event_report(_t(spark, folder).staged_with_message)


# Intents -----------------------------------------------------------------------

def pending_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The next twenty sessions without an intent label, oldest first."""
    t = _t(spark, folder)
    return I.pending_sessions(t.fct_sessions, t.session_intent)


def intent_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One intent-classification prompt per session."""
    return I.intent_prompts(_t(spark, folder).fct_sessions)


def complete_prompts(spark: SparkSession, folder: str, backend=None) -> DataFrame:
    """Each session's prompt with the backend's reply."""
    prompts = I.intent_prompts(_t(spark, folder).fct_sessions)
    return complete(prompts, "prompt", backend or RuleBackend())


def parse_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Intent and reasoning read from each raw model reply."""
    return I.parse_intent(_t(spark, folder).model_replies)


def reply_parse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: replies, unparseable ones and unknown labels."""
    return I.reply_parse_summary(_t(spark, folder).model_replies)


def rubric_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Each session labelled by the fixed intent rubric."""
    return I.rubric_intent(_t(spark, folder).fct_sessions)


def intent_rubric_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Latest logged label against the rubric label, as a confusion table."""
    t = _t(spark, folder)
    return I.intent_rubric_agreement(t.session_intent, t.fct_sessions)


def latest_intent_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """The latest intent label of every session."""
    return I.latest_intent_per_session(_t(spark, folder).session_intent)


def orphan_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Intent labels whose session has no facts."""
    t = _t(spark, folder)
    return I.orphan_intents(t.session_intent, t.fct_sessions)


def intent_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Intent labels with the products of their sessions, newest first."""
    t = _t(spark, folder)
    return I.intent_feed(t.session_intent, t.fct_sessions)


def intent_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of feed rows per intent label."""
    t = _t(spark, folder)
    return I.intent_breakdown(I.intent_feed(t.session_intent, t.fct_sessions))


def recent_classifications(spark: SparkSession, folder: str) -> DataFrame:
    """The six most recent intent labels."""
    t = _t(spark, folder)
    return I.recent_classifications(I.intent_feed(t.session_intent, t.fct_sessions))


def intent_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions labelled, pending and unclassified."""
    t = _t(spark, folder)
    return I.intent_coverage(t.fct_sessions, t.session_intent)



def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose price differs from the catalog price, per product."""
    t = _t(spark, folder)
    return R.price_drift(t.stg_events, t.products)


def busiest_user_share(spark: SparkSession, folder: str) -> DataFrame:
    """The most active user of each day and that user's share of the day's events."""
    return R.busiest_user_share(_t(spark, folder).stg_events)


def label_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each labelled session's last event to its first label."""
    t = _t(spark, folder)
    return I.label_latency(t.session_intent, t.fct_sessions)


def fast_purchase_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fast purchases per day of session start, as a share of purchasing sessions."""
    return N.fast_purchase_rates(_t(spark, folder).fct_sessions)
