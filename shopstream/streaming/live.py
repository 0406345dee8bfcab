"""Structured Streaming jobs over the event topic.

Ingestion and staging are stateless appends to file sinks, which together
with the checkpoint give exactly-once output across restarts.

Live session facts use Spark's own streaming aggregation, with the same
aggregates as the batch build, in update mode.  Sessions carry no event-time
bound (late events count however late), so the state holds every session;
the RocksDB state store keeps it on local disk rather than the JVM heap.
Each micro-batch's updated rows are written by ``foreachBatch`` into their
own ``batch_id=N`` folder, overwritten if the batch is replayed, and the
current table is the latest row per key.  Running figures (KPIs, quality
counters) are kept as per-batch increments added to the previous totals, so
no batch re-reads the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.ratios import cart_to_purchase_pct
from shopstream.functions.timeutil import naive_utc
from shopstream.operators import anomalies as N
from shopstream.operators import quality as Q
from shopstream.operators import sessions as S
from shopstream.operators import staging
from shopstream.session import configure
from shopstream.sources.tables import read_table, table_exists
from shopstream.sources.topic import read_topic_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless another provider was chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# Stateless streams ---------------------------------------------------------------

def ingest_raw_events(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True):
    """Append every message to the raw event table, stamped with its write time.

    Undecodable payloads are kept in ``corrupt_payload``; no message stops the
    stream.  The table is partitioned by ``load_date`` (UTC date of
    ``loaded_at``), so incremental readers prune to the days they need.
    Returns the streaming query (finished when ``available_now``).
    """
    configure(spark)
    raw = staging.parse_raw_messages(messages, loaded_at=naive_utc(F.current_timestamp()))
    raw = raw.withColumn("load_date", F.to_date("loaded_at"))
    writer = (raw.writeStream.format("parquet").outputMode("append").partitionBy("load_date")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def live_stage_events(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True):
    """Append staged events as messages arrive; equal to batch staging over the same messages."""
    configure(spark)
    staged = staging.stage_events(staging.parse_raw_messages(messages))
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


# Live session facts ----------------------------------------------------------------

def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row with the greatest ``batch_id`` of every key (NULL keys included)."""
    order = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def _previous(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The running-total row written by the latest batch before ``batch_id`` (empty if none)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = read_table(spark, path).where(F.col("batch_id") < batch_id)
    last = rows.select(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == last).drop("batch_id")


class LiveSessions:
    """Session facts kept current by a streaming aggregation, stored under ``root``.

    ``root/updates/batch_id=N`` holds the fact rows micro-batch N changed and
    ``root/flags/batch_id=N`` the fast-purchase state of those same keys, so
    each batch writes work in proportion to what it touched.  Readers take
    the latest row of every key.  :meth:`compact` folds the updates so far
    into a snapshot; later reads start from the newest snapshot and only
    scan the update folders written after it.
    """

    def __init__(self, spark: SparkSession, root: str, max_seconds: int = 2):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.updates = f"{self.root}/updates"
        self.flags = f"{self.root}/flags"
        self.snapshots = f"{self.root}/snapshots"
        self.max_seconds = max_seconds

    def _snapshot(self) -> tuple[int, DataFrame | None]:
        if not table_exists(self.spark, self.snapshots):
            return -1, None
        done = read_table(self.spark, self.snapshots).where(F.col("complete"))
        upto = done.select(F.max("upto")).first()[0]
        if upto is None:
            return -1, None
        rows = done.where(F.col("upto") == upto).select(*S.FACT_COLUMNS,
                                                          F.lit(upto).cast("bigint").alias("batch_id"))
        return int(upto), rows

    def current(self) -> DataFrame:
        """The current session facts: the latest row of every key."""
        upto, snapshot = self._snapshot()
        if not table_exists(self.spark, self.updates):
            if snapshot is None:
                return self.spark.createDataFrame([], schemas.FCT_SESSIONS)
            return snapshot.select(*S.FACT_COLUMNS)
        rows = read_table(self.spark, self.updates).where(F.col("batch_id") > upto)
        rows = rows.select(*S.FACT_COLUMNS, F.col("batch_id").cast("bigint").alias("batch_id"))
        if snapshot is not None:
            rows = snapshot.unionByName(rows)
        return _latest(rows, S.SESSION_KEY).select(*S.FACT_COLUMNS)

    def compact(self) -> None:
        """Write the current facts as a snapshot covering every batch written so far."""
        if not table_exists(self.spark, self.updates):
            return
        upto = read_table(self.spark, self.updates).select(F.max("batch_id")).first()[0]
        path = f"{self.snapshots}/upto={upto}"
        self.current().withColumn("complete", F.lit(True)).write.mode("overwrite").parquet(path)

    def _write_batch(self, updated: DataFrame, batch_id: int) -> None:
        path = f"{self.updates}/batch_id={batch_id}"
        S.with_duration(updated).write.mode("overwrite").parquet(path)
        active = N.is_fast_purchase(self.max_seconds)
        (read_table(self.spark, path)
         .select(*S.SESSION_KEY, active.alias("active"), F.when(active, N.fast_purchase_details()).alias("details"))
         .write.mode("overwrite").parquet(f"{self.flags}/batch_id={batch_id}"))

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True):
        """Run the streaming aggregation from ``messages`` (topic rows) into this table."""
        use_rocksdb_state(self.spark)
        staged = staging.stage_events(staging.parse_raw_messages(messages))
        facts = staged.groupBy(*S.SESSION_KEY).agg(*S.session_aggregates())
        writer = (facts.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda df, batch_id: self._write_batch(df, batch_id)))
        return _run(writer, available_now)

    def flag_changes(self) -> DataFrame:
        """The fast-purchase state written for the sessions of each batch (``active`` true or false)."""
        if not table_exists(self.spark, self.flags):
            return self.spark.createDataFrame([], "session_id string, user_id string, active boolean, "
                                                  "details string, batch_id int")
        return read_table(self.spark, self.flags)

    def fast_purchase_flags(self) -> DataFrame:
        """Sessions whose current state is a fast purchase, as fast-purchase flag rows.

        Read from the current facts, which start from the newest snapshot; a
        flag that a late event cleared is absent.
        """
        return N.fast_purchases(self.current(), self.max_seconds)


# Live headline figures -------------------------------------------------------------

_KPI_TOTALS = ("total_sessions bigint, total_viewed bigint, total_cart bigint, total_purchased bigint, "
               "total_revenue double")


class LiveKpi:
    """The headline figures kept current with work per micro-batch in proportion to the batch.

    A session counts once, when its first event arrives, and once per funnel
    stage, when its first event of that stage arrives: streaming
    deduplication on ``(stage, session_id, user_id)`` keeps exactly those
    rows.  Revenue is the sum of purchase prices, so each batch adds its own.
    Each batch adds its counts to the totals of the batch before it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.totals = f"{self.root}/kpi"

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True):
        use_rocksdb_state(self.spark)
        staged = staging.stage_events(staging.parse_raw_messages(messages))
        et = F.col("event_type")
        stages = F.array_compact(F.array(
            F.lit("session"), F.when(et == "view", F.lit("view")), F.when(et == "add_to_cart", F.lit("cart")),
            F.when(et == "purchase", F.lit("purchase"))))
        firsts = (staged.select(F.explode(stages).alias("kind"), *S.SESSION_KEY)
                  .dropDuplicates(["kind", *S.SESSION_KEY])
                  .select("kind", F.lit(None).cast("double").alias("amount")))
        revenue = staged.where((et == "purchase") & F.col("price").isNotNull()).select(
            F.lit("revenue").alias("kind"), F.col("price").alias("amount"))
        writer = (firsts.unionByName(revenue).writeStream.outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda df, batch_id: self._write_batch(df, batch_id)))
        return _run(writer, available_now)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        k = F.col("kind")
        delta = batch.agg(
            F.count_if(k == "session").alias("total_sessions"), F.count_if(k == "view").alias("total_viewed"),
            F.count_if(k == "cart").alias("total_cart"), F.count_if(k == "purchase").alias("total_purchased"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"))
        both = delta.unionByName(_previous(self.spark, self.totals, batch_id, _KPI_TOTALS))
        totals = both.agg(*[F.sum(c).alias(c) for c in delta.columns])
        (totals.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
         .write.mode("overwrite").parquet(f"{self.totals}/batch_id={batch_id}"))

    def kpi(self) -> DataFrame:
        """The headline figures after the latest processed batch."""
        latest = _previous(self.spark, self.totals, 2 ** 62, _KPI_TOTALS)
        zeros = self.spark.createDataFrame([(0, 0, 0, 0, 0.0)], _KPI_TOTALS)
        totals = latest.unionByName(zeros).agg(*[F.sum(c).alias(c) for c in zeros.columns])
        return totals.withColumn("cart_to_purchase_pct",
                                 cart_to_purchase_pct(F.col("total_purchased"), F.col("total_cart")))


# Running quality counters -------------------------------------------------------------

_ADDITIVE = "messages bigint, corrupt_messages bigint, missing_critical bigint, staged_rows bigint"


class LiveQualityCounters:
    """Data-quality counters over the whole stream, refreshed after each micro-batch.

    Two streaming queries share the checkpoint folder.  One adds each batch's
    message, corrupt, missing-field and staged counts to the previous totals.
    The other counts messages per event id value (as JSON text; messages
    without one share the NULL value) in Spark's state store; an id that
    reaches two messages is written once to ``repeated/``, found by an anti
    join against the ids recorded by earlier batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.additive = f"{self.root}/additive"
        self.repeated = f"{self.root}/repeated"

    def _flags(self, messages: DataFrame) -> DataFrame:
        raw = staging.parse_raw_messages(messages)
        doc = F.col("event_data")
        return raw.select(
            Q.event_id_value(doc).alias("event_id_json"),
            F.col("event_data").isNull().cast("int").alias("corrupt"),
            Q.missing_critical_fields(raw).cast("int").alias("missing"),
            staging.stageable(doc).cast("int").alias("staged"),
        )

    def _write_additive(self, batch: DataFrame, batch_id: int) -> None:
        delta = batch.agg(F.count(F.lit(1)).alias("messages"),
                          F.coalesce(F.sum("corrupt"), F.lit(0)).cast("bigint").alias("corrupt_messages"),
                          F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_critical"),
                          F.coalesce(F.sum("staged"), F.lit(0)).cast("bigint").alias("staged_rows"))
        both = delta.unionByName(_previous(self.spark, self.additive, batch_id, _ADDITIVE))
        (both.agg(*[F.sum(c).alias(c) for c in delta.columns])
         .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
         .write.mode("overwrite").parquet(f"{self.additive}/batch_id={batch_id}"))

    def _write_repeated(self, counts: DataFrame, batch_id: int) -> None:
        reached = counts.where(F.col("messages") > 1).select("event_id_json")
        if table_exists(self.spark, self.repeated):
            earlier = read_table(self.spark, self.repeated).where(F.col("batch_id") < batch_id).select(
                "event_id_json")
            reached = reached.join(earlier, reached["event_id_json"].eqNullSafe(earlier["event_id_json"]),
                                   "left_anti")
        reached.write.mode("overwrite").parquet(f"{self.repeated}/batch_id={batch_id}")

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True):
        use_rocksdb_state(self.spark)
        flags = self._flags(messages)
        additive = (flags.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/additive")
                    .foreachBatch(lambda df, batch_id: self._write_additive(df, batch_id)))
        counts = flags.groupBy("event_id_json").agg(F.count(F.lit(1)).alias("messages"))
        repeated = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/repeated")
                    .foreachBatch(lambda df, batch_id: self._write_repeated(df, batch_id)))
        return [_run(additive, available_now), _run(repeated, available_now)]

    def counters(self) -> DataFrame:
        totals = _previous(self.spark, self.additive, 2 ** 62, _ADDITIVE)
        zeros = self.spark.createDataFrame([(0, 0, 0, 0)], _ADDITIVE)
        totals = totals.unionByName(zeros).agg(*[F.sum(c).alias(c) for c in zeros.columns])
        repeated = (read_table(self.spark, self.repeated).select(F.count(F.lit(1))).scalar()
                    if table_exists(self.spark, self.repeated) else F.lit(0).cast("bigint"))
        return totals.select("messages", "corrupt_messages", "missing_critical",
                             repeated.alias("duplicate_ids"), "staged_rows")


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a file stream (a folder of Parquet files, or one file)."""
    return read_topic_stream(spark, path, max_files_per_trigger)
