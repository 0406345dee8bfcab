"""Repeated and late deliveries: how often they happen and what they change.

The topic delivers some messages again and some late.  Staging keeps every
delivery, so these reports measure the effect instead of hiding it.  They group
by event id or session with aggregates that combine map-side, so neither the
messages without an id nor a bot's sessions land whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import json as J
from shopstream.functions.timeutil import naive_utc, ntz_hour
from shopstream.operators.sessions import SESSION_KEY
from shopstream.session import configure

ARRIVAL = ["msg_ts", "msg_partition", "msg_offset"]


def repeat_delivery_rate(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, those that repeat an earlier event id, and their share.

    Of the messages with one id all but the first to arrive are repeats.
    Messages without an id, unreadable ones too, count as messages only.
    """
    configure(messages.sparkSession)
    per_hour = (messages.select(ntz_hour(naive_utc(F.col("msg_ts"))).alias("arrival_hour"),
                                J.text_field(J.strict_json(F.col("payload")), "event_id").alias("event_id"))
                .groupBy("event_id", "arrival_hour").agg(F.count(F.lit(1)).alias("n")))
    # one row per id and hour is left here, also for the messages without an id
    first = F.min("arrival_hour").over(Window.partitionBy("event_id"))
    repeats = F.when(F.col("event_id").isNotNull(),
                     F.col("n") - F.when(F.col("arrival_hour") == F.col("first_hour"), 1).otherwise(0)).otherwise(0)
    return (per_hour.withColumn("first_hour", first).groupBy("arrival_hour")
            .agg(F.sum("n").alias("messages"), F.sum(repeats).alias("repeats"))
            .withColumn("repeat_rate", F.col("repeats") / F.col("messages")))


def late_event_sessions(staged: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Sessions that messages arriving from ``cut_off`` (naive UTC) on changed after the fact.

    ``staged`` has ``session_id, user_id, event_timestamp, loaded_at``, where
    ``loaded_at`` is the arrival as naive UTC.  A session counts if it has new
    events and was known before or had begun before the cut-off; sessions that
    both began and arrived later are ordinary traffic.
    """
    limit = F.lit(cut_off.isoformat(sep=" ")).cast("timestamp_ntz")
    new = F.count_if(F.col("loaded_at") >= limit)
    return (staged.groupBy(*SESSION_KEY)
            .agg(F.min("event_timestamp").alias("session_start"), new.alias("new_events"),
                 F.count(F.lit(1)).alias("total_events"))
            .withColumn("known_before", F.col("total_events") > F.col("new_events"))
            .where((F.col("new_events") > 0) & (F.col("known_before") | (F.col("session_start") < limit)))
            .select(*SESSION_KEY, "session_start", "known_before", "new_events", "total_events"))


def first_deliveries(staged: DataFrame) -> DataFrame:
    """``staged`` with only the first arrival of each event id; events without an id all stay.

    Needs the columns ``msg_ts, msg_partition, msg_offset`` to tell which came first.
    """
    rest = [c for c in staged.columns if c not in ARRIVAL and c != "event_id"]
    firsts = (staged.where(F.col("event_id").isNotNull()).groupBy("event_id")
              .agg(F.min(F.struct(*ARRIVAL, *rest)).alias("first"))
              .select("event_id", "first.*"))
    return staged.where(F.col("event_id").isNull()).unionByName(firsts)
