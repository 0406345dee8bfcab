"""Row selection that evaluates an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``df.select(columns)`` for the rows where ``condition`` holds, in one pass.

    Catalyst pushes a filter below the projection that defines its columns
    and copies their expressions into the filter, so a condition and columns
    that share an expensive input (decoding a JSON document) would decode it
    again for the filter.  A generator that emits the row only when the
    condition holds keeps both in one operator over the decoded column.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
