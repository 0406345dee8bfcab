"""Write jobs over a table folder whose outputs are new tables.

Each function takes ``(spark, folder)``, reads the shop's tables in
``folder`` and writes its results to a fresh folder under
``spark.checkpoint.dir``, returning what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.plans import jobs
from shopstream.plans.tables import FACT_FIELDS, ShopTables
from shopstream.session import job_folder


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the staged events and both fact tables; returns their row counts."""
    t = ShopTables(spark, folder)
    return jobs.refresh_marts(spark, t.topic_messages, job_folder(spark, "marts"))


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate and log the quality checks into a new quality log; returns the logged rows."""
    t = ShopTables(spark, folder, reuse=True, fields=FACT_FIELDS, raw_checks=True)
    log = f"{job_folder(spark, 'quality')}/data_quality_log"
    return jobs.run_quality_checks(spark, None, t.fct_sessions, t.session_intent, log, raw_flags=t.raw_flags)
