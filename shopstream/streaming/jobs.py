"""Streaming jobs over a table folder, run to completion on what has arrived.

Each function takes ``(spark, folder)``, reads ``folder/topic_messages.parquet``
as a stream from the first message, processes everything available with an
``availableNow`` trigger and returns the resulting table.  Outputs and
checkpoints go to a fresh folder under ``spark.checkpoint.dir``; calling a
job again with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import anomalies as N
from shopstream.session import job_folder
from shopstream.sources.tables import read_table
from shopstream.streaming import live


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return live.topic_stream(spark, f"{folder.rstrip('/')}/topic_messages.parquet")


def ingest_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message appended to the raw event table by a checkpointed stream."""
    work = job_folder(spark, "ingest_raw_events")
    live.ingest_raw_events(spark, _topic(spark, folder), f"{work}/raw_events", f"{work}/_checkpoint")
    return read_table(spark, f"{work}/raw_events").drop("load_date")


def live_stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events appended as messages stream in."""
    work = job_folder(spark, "live_stage_events")
    live.live_stage_events(spark, _topic(spark, folder), f"{work}/stg_events", f"{work}/_checkpoint")
    return read_table(spark, f"{work}/stg_events")


def _live_sessions(spark: SparkSession, folder: str, name: str) -> live.LiveSessions:
    work = job_folder(spark, name)
    table = live.LiveSessions(spark, f"{work}/sessions")
    table.start(_topic(spark, folder), f"{work}/_checkpoint")
    return table


def live_session_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Session facts kept current by a streaming aggregation."""
    return _live_sessions(spark, folder, "live_session_facts").current()


def live_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures kept current while events stream in."""
    work = job_folder(spark, "live_kpi_summary")
    figures = live.LiveKpi(spark, f"{work}/kpi")
    figures.start(_topic(spark, folder), f"{work}/_checkpoint")
    return figures.kpi()


def streaming_fast_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Fast-purchase flags of the current session state of a stream."""
    return _live_sessions(spark, folder, "streaming_fast_purchases").fast_purchase_flags().select(
        *N.FLAG_COLUMNS)


def streaming_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Running data-quality counters over the whole stream."""
    work = job_folder(spark, "streaming_quality_counters")
    counters = live.LiveQualityCounters(spark, f"{work}/quality")
    counters.start(_topic(spark, folder), f"{work}/_checkpoint")
    return counters.counters()
