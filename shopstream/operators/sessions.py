"""Session facts: one row per ``(session_id, user_id)`` of staged events.

Sessions are assigned by the client, so nothing is inferred here: the facts
are one conditional aggregation.  Every aggregate is algebraic (min, max,
sum, count), so Spark combines map-side before the shuffle and a user or
session that holds a large share of the events never lands whole in one
task.  The same aggregates merge two fact tables, which is what the
incremental merge and the streaming path rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.timeutil import seconds_crossed

SESSION_KEY = ["session_id", "user_id"]
FACT_COLUMNS = [f.name for f in schemas.FCT_SESSIONS.fields]


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


def session_aggregates() -> list[Column]:
    """The aggregate columns of the fact table, without the derived duration."""
    return [
        F.max(F.when(_is("view"), F.col("product_name"))).alias("viewed_product"),
        F.max(F.when(_is("purchase"), F.col("product_name"))).alias("purchased_product"),
        _flag(_is("view")).alias("viewed"),
        _flag(_is("add_to_cart")).alias("added_to_cart"),
        _flag(_is("purchase")).alias("purchased"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("price"))), F.lit(0.0)).alias("session_revenue"),
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
    ]


def with_duration(facts: DataFrame) -> DataFrame:
    """Add ``session_duration_seconds`` (second boundaries crossed) and order the columns."""
    return facts.withColumn(
        "session_duration_seconds", seconds_crossed(F.col("session_start"), F.col("session_end"))
    ).select(*FACT_COLUMNS)


def session_facts(events: DataFrame) -> DataFrame:
    """The twelve-column session fact table of staged events.

    NULL ids are ordinary group values, and a session id shared by two users
    gives two rows.  Products are the greatest name by code point among view
    and among purchase rows; revenue counts repeated deliveries each time.
    """
    return with_duration(events.groupBy(*SESSION_KEY).agg(*session_aggregates()))


def merge_aggregates() -> list[Column]:
    """Aggregates that combine fact rows of the same key into one."""
    return [
        F.max("viewed_product").alias("viewed_product"),
        F.max("purchased_product").alias("purchased_product"),
        F.max("viewed").cast("int").alias("viewed"),
        F.max("added_to_cart").cast("int").alias("added_to_cart"),
        F.max("purchased").cast("int").alias("purchased"),
        F.sum("session_revenue").alias("session_revenue"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("total_events").alias("total_events"),
    ]


def combine_session_facts(facts: DataFrame) -> DataFrame:
    """Fold fact rows that share a key (for example old and new batches) into one row each."""
    return with_duration(facts.groupBy(*SESSION_KEY).agg(*merge_aggregates()))


def shared_session_ids(facts: DataFrame) -> DataFrame:
    """Non-NULL session ids with more than one fact row: ``session_id, user_rows, total_events``."""
    return (facts.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("user_rows"), F.sum("total_events").alias("total_events"))
            .where(F.col("user_rows") > 1))
