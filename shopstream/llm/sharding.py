"""Deal documents into shards of equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups are taken largest first, and each
goes to the shard with the least bytes so far, found through a heap.  The
scheduled groups are bundles of equal-text groups.  A text's hash names its
bundle, so nothing has to be shuffled by text, and the number of bundles is
fixed.  Bundles come in levels, each holding half the bytes of the one before:
the large ones settle most of the bytes and the small ones level out what is
left, down to about the size of one document.

A null text counts as an empty one.  Repeated rows are kept and stay together.
A text that outweighs a shard makes its shard the largest by what it is over.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import number_rows, set_aside

LEVELS = 20
BUNDLES_PER_LEVEL = 256


def schedule(groups: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(group, shard, first slot) for groups given as (group, bytes, rows)."""
    heap = [(0, shard) for shard in range(shards)]
    rows_in = [0] * shards
    placed = []
    for group, size, rows in sorted(groups, key=lambda g: (-g[1], g[0])):
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
        placed.append((group, shard, rows_in[shard]))
        rows_in[shard] += rows
    return placed


def shard_documents(documents: DataFrame, shards: int = 16, text: str = "text") -> DataFrame:
    """The other columns of ``documents`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one for a separator; ``slot`` runs
    from 0 without gaps in each shard.  At most LEVELS * BUNDLES_PER_LEVEL
    bundle totals reach Spark's driver, at any input size.  A column named like
    one of the results gives way to it.
    """
    documents, restore = set_aside(documents, text)
    spark = documents.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    name = F.xxhash64(body)
    # the number of trailing zero bits is 0 for half of all hashes, 1 for a quarter, ...
    level = F.least(F.bit_count(name.bitwiseAND(-name) - 1), F.lit(LEVELS - 1))
    bundle = level * BUNDLES_PER_LEVEL + F.pmod(F.shiftrightunsigned(name, 32), F.lit(BUNDLES_PER_LEVEL))
    rows = documents.withColumns({
        "size": F.octet_length(body).cast("long") + 1,
        "text_crc32": F.crc32(body.cast("binary")),
        "_bundle": bundle.cast("int"),
    }).drop(text)
    numbered = number_rows(rows, "_bundle", "shards")
    totals = numbered.groupBy("_bundle").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    placed = schedule([tuple(r) for r in totals.collect()], shards)
    plan = spark.createDataFrame(placed, "_bundle int, shard int, _first long")
    return restore(numbered.join(plan, "_bundle")
                   .withColumn("slot", F.col("_first") + F.col("place"))
                   .drop("_bundle", "_first", "place"))
