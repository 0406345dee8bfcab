"""The shop's tables in one folder, and the models derived from them.

``ShopTables(spark, folder)`` reads ``<folder>/<name>.parquet`` with explicit
schemas and builds the staged events and fact tables as lazy DataFrames, so
each report is one logical plan from the Parquet scans to its result and
Catalyst prunes every column it does not need.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import sessions as S
from shopstream.operators import quality, staging, users
from shopstream.session import configure, job_folder
from shopstream.sources.tables import materialize, read_table
from shopstream.sources.topic import read_topic


#: Session setting: the number of tasks over which a topic of few row groups is spread before it is decoded.
TOPIC_TASKS = "spark.shopstream.topicTasks"

#: What the session and user facts read of each event.
FACT_FIELDS = ("user_id", "session_id", "event_type", "product_name", "price", "event_timestamp")


def decoded_messages(messages: DataFrame, fields: Sequence[str] = staging.EVENT_FIELDS,
                     raw_checks: bool = True) -> DataFrame:
    """One row per message with ``stageable``, the staged ``fields`` and the raw-check columns, if asked for.

    All columns come from one decode of the payload.  Meant to be written
    once: filtering it lazily would push the filter below the decode.
    """
    raw = staging.parse_raw_messages(messages)
    doc = F.col("event_data")
    checks = quality.raw_check_columns(doc) if raw_checks else []
    return raw.select("msg_partition", "msg_offset", *checks, staging.stageable(doc).alias("stageable"),
                      *staging.event_columns(doc, fields), "loaded_at")


class ShopTables:
    """Source tables and derived models of one table folder.

    With ``reuse`` the decoded messages are written once to a folder under
    ``spark.checkpoint.dir`` when first needed, so a report that reads them
    several times (user facts, the anomaly rules, the quality report) decodes
    the JSON payloads once and scans typed columns afterwards.  Only the event
    ``fields`` that the report reads are decoded and written, and the columns
    of the raw checks only with ``raw_checks``.
    """

    def __init__(self, spark: SparkSession, folder: str, reuse: bool = False,
                 fields: Sequence[str] = staging.EVENT_FIELDS, raw_checks: bool = False):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")
        self.reuse, self.fields, self.raw_checks = reuse, fields, raw_checks
        self._work = job_folder(spark, "models") if reuse else None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    # Source tables ---------------------------------------------------------
    @cached_property
    def topic_messages(self) -> DataFrame:
        return read_topic(self.spark, self.path("topic_messages"), int(self.spark.conf.get(TOPIC_TASKS, "0")))

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.path("products"), schemas.PRODUCTS)

    @cached_property
    def session_intent(self) -> DataFrame:
        return read_table(self.spark, self.path("session_intent"), schemas.SESSION_INTENT)

    @cached_property
    def model_replies(self) -> DataFrame:
        return read_table(self.spark, self.path("model_replies"), schemas.MODEL_REPLIES)

    @cached_property
    def session_anomalies(self) -> DataFrame:
        return read_table(self.spark, self.path("session_anomalies"), schemas.SESSION_ANOMALIES)

    # Derived models ----------------------------------------------------------
    @cached_property
    def raw_events(self) -> DataFrame:
        return staging.parse_raw_messages(self.topic_messages)

    @cached_property
    def decoded(self) -> DataFrame:
        """Every message decoded once, and written if ``reuse`` is set."""
        table = decoded_messages(self.topic_messages, self.fields, self.raw_checks)
        return materialize(table, f"{self._work}/decoded") if self.reuse else table

    @cached_property
    def raw_flags(self) -> DataFrame:
        """Per-message columns of the raw checks, from the decoded table when it is written."""
        if self.reuse and self.raw_checks:
            return self.decoded.select("event_id_json", "missing_critical")
        return self.raw_events.select(*quality.raw_check_columns(F.col("event_data")))

    @cached_property
    def stg_events(self) -> DataFrame:
        if self.reuse:
            return self.decoded.where(F.col("stageable")).select(*self.fields, "loaded_at")
        return staging.stage_messages(self.topic_messages, keep=(), fields=self.fields)

    @cached_property
    def fact_events(self) -> DataFrame:
        """The staged events with no more fields than the facts need."""
        return self.stg_events if self.reuse else staging.stage_messages(self.topic_messages, (), FACT_FIELDS)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return S.session_facts(self.fact_events)

    @cached_property
    def fct_users(self) -> DataFrame:
        return users.user_facts(self.fct_sessions, self.fact_events)

    @cached_property
    def staged_with_message(self) -> DataFrame:
        """Staged events with the message's ``msg_partition, msg_offset, msg_ts, payload``."""
        return staging.stage_messages(self.topic_messages)
