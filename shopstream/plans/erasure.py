"""Erase users from the raw messages and from every log after a privacy request.

The four tables live together in generations.  Erasing writes a new generation
without the erased rows and then records it, which is the one step that
readers notice.  A run that stops before leaves the recorded generation
as it was, and the next run erases everything on its list from there.

Former generations are left for the storage's own retention to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions import json as J
from shopstream.session import configure
from shopstream.sources.tables import append_log, materialize, read_table

TABLES = {
    "topic_messages": schemas.TOPIC_MESSAGES, "session_intent": schemas.SESSION_INTENT,
    "model_replies": schemas.MODEL_REPLIES, "session_anomalies": schemas.SESSION_ANOMALIES,
}
MESSAGE_KEY = ["msg_partition", "msg_offset"]


def _between_quotes(text: Column, marks: int) -> Column:
    """Every part of ``text`` that stands directly between two double quotes and holds ``marks`` more."""
    parts = F.split(text, '"')
    count = F.size(parts) - 2 - marks
    return F.when(count > 0, F.transform(F.sequence(F.lit(2), count + 1), lambda i: F.array_join(
        F.slice(parts, i, F.lit(marks + 1)), '"'))).otherwise(F.array().cast("array<string>"))


def erased_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Keys and session ids of the messages of ``users`` (``user_id``).

    A message that isn't JSON counts if it holds one of the ids in double quotes.
    """
    configure(messages.sparkSession)
    # an id with quotes in it is rare, but must be found too; this is one row per number of quotes
    quotes = F.length("user_id") - F.length(F.replace(F.col("user_id"), F.lit('"'), F.lit("")))
    marks = sorted(r[0] for r in users.select(quotes).distinct().collect())
    parsed = messages.select(*MESSAGE_KEY, "payload", J.strict_json(F.col("payload")).alias("doc"))
    found = F.flatten(F.array(F.array().cast("array<string>"), *(_between_quotes(F.col("payload"), n) for n in marks)))
    ids = F.when(F.col("doc").isNotNull(), F.array(J.text_field(F.col("doc"), "user_id"))).otherwise(found)
    return (parsed.select(*MESSAGE_KEY, J.text_field(F.col("doc"), "session_id").alias("session_id"),
                          F.explode(ids).alias("user_id"))
            .join(users, "user_id", "left_semi").select(*MESSAGE_KEY, "session_id").distinct())


class CustomerRecords:
    """The messages and logs that hold customer data, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _write(self, tables: dict[str, DataFrame]) -> None:
        generation = uuid.uuid4().hex
        for name, table in tables.items():
            table.write.parquet(f"{self.root}/{generation}/{name}")
        append_log(self.spark.createDataFrame([(generation,)], "generation string"), f"{self.root}/generations",
                   schemas.GENERATIONS, "recorded_at")

    def initialise(self, tables: dict[str, DataFrame]) -> None:
        """Take in the first version of all four tables."""
        self._write({name: tables[name] for name in TABLES})

    def read(self) -> dict[str, DataFrame]:
        """The four tables of the last recorded generation."""
        log = read_table(self.spark, f"{self.root}/generations", schemas.GENERATIONS)
        last = log.orderBy(F.desc("recorded_at")).first().generation
        return {name: read_table(self.spark, f"{self.root}/{last}/{name}", schema) for name, schema in TABLES.items()}

    def erase(self, users: DataFrame) -> DataFrame:
        """Remove all rows of ``users`` (``user_id``) and return ``table_name, rows_before, rows_removed``.

        Labels, replies and flags of a removed message's session go too.  Other
        users' messages stay, even within such a session.
        """
        tables = self.read()
        work = f"{self.root}/requests/{uuid.uuid4().hex}"
        users = materialize(users.select("user_id").where(F.col("user_id").isNotNull()).distinct(), f"{work}/users")
        gone = materialize(erased_messages(tables["topic_messages"], users), f"{work}/messages")
        sessions = gone.select("session_id").where(F.col("session_id").isNotNull()).distinct()
        kept = {name: table.join(sessions, "session_id", "left_anti") for name, table in tables.items()
                if name != "topic_messages"}
        kept["topic_messages"] = tables["topic_messages"].join(gone.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        kept["session_anomalies"] = kept["session_anomalies"].join(users, "user_id", "left_anti")
        self._write({name: kept[name].select(*tables[name].columns) for name in TABLES})
        counts = [(name, tables[name].count(), after.count()) for name, after in self.read().items()]
        return self.spark.createDataFrame([(name, before, before - left) for name, before, left in counts],
                                          "table_name string, rows_before bigint, rows_removed bigint")
