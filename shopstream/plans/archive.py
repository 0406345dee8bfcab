"""Move old raw messages into a dated archive without tearing sessions apart.

New messages are added under the date of their arrival.  An archive run writes the
old messages once, divided into those that leave and those that stay, and then
records itself, which is the one step that readers notice.  From then on the
raw table is what the run let stay and all that arrived since its cut-off.  A
run that stops before leaves no trace in either table and can be repeated.

What arrived before the last recorded cut-off is never read from ``incoming``
again, so the storage's own retention may delete it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream import schemas
from shopstream.functions import json as J
from shopstream.functions.timeutil import naive_utc
from shopstream.session import configure
from shopstream.sources.tables import append_log, read_or_empty, read_table

_DATED = T.StructType([*schemas.TOPIC_MESSAGES.fields, T.StructField("arrival_date", T.DateType())])
_DIVIDED = T.StructType([*schemas.TOPIC_MESSAGES.fields, T.StructField("run", T.StringType()),
                         T.StructField("stays", T.BooleanType()), T.StructField("arrival_date", T.DateType())])


class RawMessages:
    """The raw messages and their archive, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = configure(spark), root.rstrip("/")

    def add(self, messages: DataFrame) -> None:
        """Add messages that arrived since the last cut-off."""
        (messages.select(*schemas.TOPIC_MESSAGES.names, F.to_date(naive_utc(F.col("msg_ts"))).alias("arrival_date"))
         .write.mode("append").partitionBy("arrival_date").parquet(f"{self.root}/incoming"))

    def _runs(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/runs", schemas.ARCHIVE_RUNS)

    def _divided(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/divided", _DIVIDED)

    def raw(self) -> DataFrame:
        """The messages that aren't archived, with ``arrival_date``."""
        incoming = read_table(self.spark, f"{self.root}/incoming", _DATED)
        last = self._runs().orderBy(F.desc("recorded_at")).first()
        if last is None:
            return incoming
        stayed = self._divided().where((F.col("run") == last.run) & F.col("stays")).select(*_DATED.names)
        # the date alone already leaves out the folders of older days
        since = (F.col("arrival_date") >= F.lit(last.cut_off.date())) & ~_before(last.cut_off)
        return incoming.where(since).unionByName(stayed)

    def archived(self) -> DataFrame:
        """The archived messages, with ``arrival_date`` and the ``run`` that moved them."""
        return self._divided().where(~F.col("stays")).join(self._runs().select("run"), "run", "left_semi").drop("stays")

    def archive(self, cut_off: dt.datetime) -> DataFrame:
        """Archive what arrived before ``cut_off`` (naive UTC), and count ``messages, archived, kept`` per arrival date.

        Messages stay if their session has a message that arrived later.  An
        earlier cut-off than the last one stands for that one.
        """
        last = self._runs().agg(F.max("cut_off")).first()[0]
        cut_off = max(cut_off, last or cut_off)
        run = f"run-{uuid.uuid4().hex}"
        session = J.text_field(J.strict_json(F.col("payload")), "session_id")
        raw = self.raw()
        open_sessions = (raw.where(~_before(cut_off)).select(session.alias("session_id")).where("session_id IS NOT NULL")
                         .distinct().select("session_id", F.lit(-1).cast("bigint").alias("spread"), F.lit(True).alias("found")))
        # messages without a session match nothing; their offset spreads them over the tasks
        old = (raw.where(_before(cut_off)).withColumn("session_id", session)
               .withColumn("spread", F.when(F.col("session_id").isNull(), F.abs("msg_offset")).otherwise(-1))
               .withColumn("session_id", F.coalesce("session_id", F.lit(""))))
        (old.join(open_sessions, ["session_id", "spread"], "left")
         .select(*schemas.TOPIC_MESSAGES.names, F.coalesce("found", F.lit(False)).alias("stays"), "arrival_date")
         .write.partitionBy("stays", "arrival_date").parquet(f"{self.root}/divided/run={run}"))
        append_log(self.spark.createDataFrame([(run, cut_off)], "run string, cut_off timestamp_ntz"), f"{self.root}/runs",
                   schemas.ARCHIVE_RUNS, "recorded_at")
        moved = self.archived().where(F.col("run") == run).select("arrival_date", F.lit(1).alias("moved"))
        both = moved.unionByName(self.raw().select("arrival_date", F.lit(0).alias("moved")))
        return both.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("messages"), F.sum("moved").alias("archived"),
                                                F.sum(1 - F.col("moved")).alias("kept"))


def _before(cut_off: dt.datetime):
    return naive_utc(F.col("msg_ts")) < F.lit(cut_off.isoformat(sep=" ")).cast("timestamp_ntz")
