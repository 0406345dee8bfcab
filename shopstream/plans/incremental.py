"""Incremental loads: merging new messages into session facts, and loading exported files.

The session fact table is a Parquet table partitioned by ``arrival_date``,
the arrival date of the batch that first brought the session.  That date
never changes once given, so a merge only adds rows to partitions: it finds
the partitions of the sessions it touches by scanning the key columns,
folds the new facts into the rows of those partitions only, and replaces
just those partitions with Spark's dynamic partition overwrite.  New
messages mostly belong to recent sessions, so a merge rewrites recent
partitions rather than the whole table.  The merged partitions are first
written to a staging folder named after the batch, and the batch is noted in
``_staged_batches``.  Every merge begins by putting such a batch in place if an
earlier merge stopped before that, so no batch builds on partitions that
another is about to replace.  A batch recorded in ``_batches`` is skipped.  One
merge may run at a time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream import schemas
from shopstream.functions import json as J
from shopstream.functions.timeutil import naive_utc, seconds_crossed
from shopstream.operators import sessions as S
from shopstream.operators import staging
from shopstream.session import configure
from shopstream.sources.tables import files_below, materialize, read_or_empty, read_table

_BATCH_LOG = T.StructType([T.StructField("batch_id", T.StringType())])
_LAYOUT = "arrival_date"


def batch_facts(messages: DataFrame) -> DataFrame:
    """Session facts of a batch of topic messages with the ``arrival_date`` of each session's first message."""
    staged = staging.stage_events(staging.parse_raw_messages(messages))
    facts = staged.groupBy(*S.SESSION_KEY).agg(*S.session_aggregates(),
                                                F.to_date(F.min("loaded_at")).alias(_LAYOUT))
    return (facts.withColumn("session_duration_seconds", seconds_crossed(F.col("session_start"),
                                                                         F.col("session_end")))
            .select(*S.FACT_COLUMNS, _LAYOUT))


def _key_match(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in S.SESSION_KEY]


class SessionFactTable:
    """A session fact table at ``root`` that accepts merges of new message batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.batches_path = f"{self.root}/_batches"
        self.staged_path = f"{self.root}/_staged_batches"

    def _stored(self) -> DataFrame:
        schema = T.StructType(schemas.FCT_SESSIONS.fields + [T.StructField(_LAYOUT, T.DateType())])
        return read_or_empty(self.spark, self.data, schema)

    def read(self) -> DataFrame:
        """The current session facts."""
        return self._stored().select(*S.FACT_COLUMNS)

    def has_batch(self, batch_id: str) -> bool:
        batches = read_or_empty(self.spark, self.batches_path, _BATCH_LOG)
        return batches.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _record(self, batch_id: str, log: str) -> None:
        self.spark.createDataFrame([(batch_id,)], _BATCH_LOG).write.mode("append").parquet(log)

    def _staging(self, batch_id: str) -> str:
        return f"{self.root}/_staging/{batch_id}"

    def initialise(self, messages: DataFrame, batch_id: str = "initial") -> DataFrame:
        """Build the table from a first batch of messages, unless that batch is recorded."""
        return self.merge(messages, batch_id)

    def merge(self, messages: DataFrame, batch_id: str) -> DataFrame:
        """Fold the facts of a new message batch into the table; a recorded batch id changes nothing.

        Old and new rows of a session are combined with the aggregates that
        built them (max of flags and products, sums of revenue and events,
        min start, max end), so the result equals a full rebuild.
        """
        self._finish_staged()
        if not self.has_batch(batch_id):
            self._stage(messages, batch_id)
            self._finish_staged()
        return self.read()

    def _finish_staged(self) -> None:
        """Put the partitions of a staged batch in place, if an earlier merge stopped before that was recorded."""
        staged = read_or_empty(self.spark, self.staged_path, _BATCH_LOG)
        recorded = read_or_empty(self.spark, self.batches_path, _BATCH_LOG)
        # one batch at most: nothing is staged while another batch waits
        for row in staged.join(recorded, "batch_id", "left_anti").distinct().collect():
            merged = read_table(self.spark, self._staging(row.batch_id))
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(_LAYOUT).parquet(self.data))
            self._record(row.batch_id, self.batches_path)

    def _stage(self, messages: DataFrame, batch_id: str) -> None:
        fresh = materialize(batch_facts(messages), f"{self.root}/_fresh/{batch_id}")
        self._stage_partitions(fresh, self._staging(batch_id))
        self._record(batch_id, self.staged_path)

    def _stage_partitions(self, fresh: DataFrame, staging_path: str) -> None:
        stored = self._stored()
        keys = fresh.select(*S.SESSION_KEY)
        touched = stored.select(*S.SESSION_KEY, _LAYOUT).join(keys, _key_match(stored, keys), "left_semi")
        # touched sessions keep the partition they already have
        f, t = fresh.alias("f"), touched.alias("t")
        placed = (f.join(t, [F.col(f"f.{k}").eqNullSafe(F.col(f"t.{k}")) for k in S.SESSION_KEY], "left")
                  .select(*[F.col(f"f.{c}") for c in S.FACT_COLUMNS],
                          F.coalesce(F.col(f"t.{_LAYOUT}"), F.col(f"f.{_LAYOUT}")).alias(_LAYOUT)))
        dates = [r[0] for r in placed.select(_LAYOUT).distinct().collect()]
        known = [d for d in dates if d is not None]
        in_place = stored.where(F.col(_LAYOUT).isin(known) | (F.col(_LAYOUT).isNull() if None in dates
                                                              else F.lit(False)))
        combined = (in_place.unionByName(placed)
                    .groupBy(*S.SESSION_KEY)
                    .agg(*S.merge_aggregates(), F.max(_LAYOUT).alias(_LAYOUT)))
        combined = combined.withColumn("session_duration_seconds",
                                       seconds_crossed(F.col("session_start"), F.col("session_end")))
        (combined.select(*S.FACT_COLUMNS, _LAYOUT).write.mode("overwrite").partitionBy(_LAYOUT)
         .parquet(staging_path))


# Exported message files ----------------------------------------------------------

_LOADED_FILES = T.StructType([T.StructField("load", T.StringType()), T.StructField("source_file", T.StringType())])
_LINES = T.StructType([T.StructField("value", T.StringType())])
_RAW_LINES = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("event_data", T.VariantType()), T.StructField("corrupt_payload", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType())])


def load_event_files(spark: SparkSession, source_dir: str, raw_table: str) -> DataFrame:
    """Load new exported message files (one JSON message per line) into a raw event table.

    Each load writes a folder of its own and then records its files in the
    table's ``_loaded_files`` log.  Recorded files are skipped, so a rerun
    appends nothing, and only recorded loads are read, so a load that stopped
    half-way counts for nothing and its files are loaded by the next run.
    Lines keep their 1-based number within the file, computed per file split
    from Spark's file metadata without gathering a file into one task.
    Returns the whole raw table ``source_file, line_no, event_data,
    corrupt_payload, loaded_at``.
    """
    configure(spark)
    root = source_dir.rstrip("/")
    table = raw_table.rstrip("/")
    done = read_or_empty(spark, f"{table}/_loaded_files", _LOADED_FILES)
    found = files_below(spark, root).withColumn("source_file", _relative(F.col("path"), root))
    # the paths of new files only
    files = [r.path for r in found.join(done, "source_file", "left_anti").select("path").collect()]
    if files:
        load = uuid.uuid4().hex
        _numbered_lines(spark, files, root).write.parquet(f"{table}/data/load=load-{load}")
        names = spark.createDataFrame([(p,) for p in files], "path string")
        # one file, so that the log holds all files of a load or none
        (names.select(F.lit(f"load-{load}").alias("load"), _relative(F.col("path"), root).alias("source_file"))
         .coalesce(1).write.mode("append").parquet(f"{table}/_loaded_files"))
    loads = read_or_empty(spark, f"{table}/_loaded_files", _LOADED_FILES).select("load").distinct()
    stored = read_or_empty(spark, f"{table}/data", T.StructType([*_RAW_LINES, _LOADED_FILES["load"]]))
    return stored.join(loads, "load", "left_semi").select(*_RAW_LINES.names)


def _numbered_lines(spark: SparkSession, files: list[str], root: str) -> DataFrame:
    lines = (spark.read.schema(_LINES).option("lineSep", "\n").text(files)
             .select("value",
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("row_id")))
    blocks = (lines.groupBy("file_path", "block_start")
              .agg(F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n")))
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(
        _block_window()), F.lit(0)) - F.col("n"))
    doc = J.strict_json(F.col("value"))
    return lines.join(blocks, ["file_path", "block_start"]).select(
        _relative(F.col("file_path"), root).alias("source_file"),
        (F.col("lines_before") + F.col("row_id") - F.col("first_row") + F.lit(1)).alias("line_no"),
        doc.alias("event_data"),
        F.when(doc.isNull(), F.col("value")).alias("corrupt_payload"),
        naive_utc(F.current_timestamp()).alias("loaded_at"),
    )


def _block_window():
    return Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def _relative(path: Column, root: str) -> Column:
    """A path below ``root`` without it; local paths may come with or without their ``file:`` scheme."""
    plain_root = re.sub(r"^file:/+", "/", root)
    return F.substring(F.regexp_replace(path, r"^file:/+", "/"), len(plain_root) + 2, 1 << 30)
