"""Events that lost their session id, given back to the session they came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeutil import ntz_micros

REACH = dt.timedelta(minutes=30)


def restore_session_ids(staged: DataFrame, reach: dt.timedelta = REACH) -> DataFrame:
    """The events without a session id, with ``restored_session_id`` and ``gap_seconds``.

    The id is that of the same user's nearest event in time, at most ``reach``
    away; of equally near ones the smallest.  Both columns are NULL where there
    is none, or where the event has no user or time.

    Time is cut into slots of length ``reach``.  An event's nearest neighbours lie in
    its own slot or are the last and first of the slots beside it, so each slot
    of a user is searched on its own, and a bot's events spread over many tasks.
    """
    length = reach // dt.timedelta(microseconds=1)
    at = ntz_micros(F.col("event_timestamp"))
    lost = staged.where(F.col("session_id").isNull())
    placeable = F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    slot = (F.col("at") - F.pmod("at", F.lit(length))).alias("slot")
    searched = lost.where(placeable).withColumn("at", at).select("*", slot)

    known = (staged.where(placeable & F.col("session_id").isNotNull()).groupBy("user_id", at.alias("at"))
             .agg(F.min("session_id").alias("known_id")).select("*", slot))
    event = F.struct("at", "known_id")
    ends = known.groupBy("user_id", "slot").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    beside = [ends.select("user_id", f"{end}.at", f"{end}.known_id", (F.col("slot") + shift).alias("slot"))
              for end, shift in (("last", length), ("first", -length))]
    near = known.unionByName(beside[0]).unionByName(beside[1]).join(
        searched.select("user_id", "slot").distinct(), ["user_id", "slot"], "left_semi")

    def nearest(order: Column) -> Column:
        # events at the same time belong to the range too
        up_to_now = Window.partitionBy("user_id", "slot").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
        return F.last(F.when(F.col("known_id").isNotNull(), event), ignorenulls=True).over(up_to_now)

    def candidate(end: str) -> Column:
        gap = F.abs(F.col("at") - F.col(f"{end}.at"))
        return F.when(gap <= length, F.struct(gap.alias("gap"), F.col(f"{end}.known_id").alias("id")))

    found = (searched.withColumn("is_lost", F.lit(True)).unionByName(near, allowMissingColumns=True)
             .withColumn("before", nearest(F.asc("at"))).withColumn("after", nearest(F.desc("at")))
             .where("is_lost").withColumn("best", F.least(candidate("before"), candidate("after"))))
    restored = found.select(*staged.columns, F.col("best.id").alias("restored_session_id"),
                            (F.col("best.gap") / 1_000_000).alias("gap_seconds"))
    return restored.unionByName(lost.where(~placeable), allowMissingColumns=True)


def with_restored_ids(staged: DataFrame, restored: DataFrame) -> DataFrame:
    """All of ``staged``, the events of ``restored`` under their restored ids."""
    found = restored.withColumn("session_id", F.col("restored_session_id")).select(*staged.columns)
    return staged.where(F.col("session_id").isNotNull()).unionByName(found)
