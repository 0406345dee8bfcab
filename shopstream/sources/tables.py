"""Parquet tables by path: reads with explicit schemas, overwrites and appends."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.timeutil import naive_utc


def _listing(spark: SparkSession, path: str) -> DataFrame:
    # the binary file source lists files without reading their content
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when something has been written at ``path`` (a table folder or a file)."""
    try:
        _listing(spark, path)
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table; with a schema, no footer inference is needed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    if table_exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with ``schema`` if none exists at ``path``."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order; missing ones become NULL."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_log(df: DataFrame, path: str, schema: T.StructType, stamp_col: str | None = None,
               now: Column | None = None) -> DataFrame:
    """Append rows to a log table, creating it if absent, stamped with the insert time.

    Returns the appended frame.  It is lazy: callers that need the rows again
    should pass in a written table, so that nothing is computed twice.
    """
    if stamp_col is not None:
        df = df.withColumn(stamp_col, now if now is not None else naive_utc(F.current_timestamp()))
    out = conform(df, schema)
    out.write.mode("append").parquet(path)
    return out


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return the written table.

    Cuts the lineage: later actions read the files instead of recomputing,
    which matters when the plan calls a language model or holds a
    nondeterministic time stamp.
    """
    schema = df.schema
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def files_below(spark: SparkSession, folder: str) -> DataFrame:
    """The ``path`` of each data file below ``folder`` (names starting with '_' or '.' skipped)."""
    if not table_exists(spark, folder):
        return spark.createDataFrame([], "path string")
    return _listing(spark, folder)
