"""Reading input tables, cutting lineage, and numbering rows within groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.session import job_folder
from shopstream.sources.tables import materialize


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared job folder and read back.

    Later steps then read files that any executor can reach, so a lost
    executor costs its running tasks only.
    """
    return materialize(df, job_folder(df.sparkSession, job))


def set_aside(rows: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``rows`` with neutral names for all columns but ``used``, and a function that gives them their names back.

    So no column of the input can clash with one that an operator works with.
    One that is named like a column of the result gives way to it.
    """
    names = {f"_given_{i}": c for i, c in enumerate(rows.columns) if c not in used}

    def restore(result: DataFrame) -> DataFrame:
        added = [c for c in result.columns if c not in names]
        taken = {c.lower() for c in added}
        return result.select(*(F.col(c).alias(name) for c, name in names.items() if name.lower() not in taken), *added)

    return rows.toDF(*(c if c in used else f"_given_{i}" for i, c in enumerate(rows.columns))), restore


def number_rows(rows: DataFrame, key: str, job: str) -> DataFrame:
    """``rows`` with ``place``: a gapless number from 0 within each value of ``key``.

    Rows are counted per input partition first and then numbered inside
    (key, partition) cells, so no task ever holds a whole key, however
    common it is.  The rows are written once, because their partition must
    stay the same in both steps.
    """
    table = written(rows.withColumn("_part", F.spark_partition_id())
                    .withColumn("_row", F.monotonically_increasing_id()), job)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (table.groupBy(key, "_part").count()
              .select(key, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row")) - 1
    return (table.withColumn("_within", within).join(starts, [key, "_part"])
            .withColumn("place", F.col("_start") + F.col("_within"))
            .drop("_part", "_row", "_within", "_start"))


def slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``limit``, one item at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if sizes:
        yield slice(start, len(sizes))


def batch_parts(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts of consecutive rows, so that what a task makes of long texts doesn't add up in memory."""
    for part in slices(pc.fill_null(sizes, 0).to_pylist(), limit):
        yield batch.slice(part.start, part.stop - part.start)
