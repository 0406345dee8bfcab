"""Exact nearest neighbours by integer inner product.

Distributed histogram selection: every query is scored against every vector,
block against block, in each of a few passes.  A pass counts the scores of a
query in equal bins over the range that must hold its k-th highest score; the
summed counts name one bin, which is the next pass's range.  Once a bin is one
score wide, the k-th score is known exactly, and a last pass returns what
reaches it.  Ties go to the smaller id, and a block returns no more than k ties.

Vectors that are null or hold a null or non-finite component take no part, as
query or as candidate.  Missing trailing components count as zero.  A query
with fewer than k others gets all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import written

BINS = 1024
QUERIES_PER_BLOCK = 512
VECTORS_PER_BLOCK = 8192


def quantised(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x), or null if the vector can't take part."""
    sound = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                                          & ~F.isnan(x))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _blocks(rows: int, width: int) -> Callable:
    """Rows of (id, vector, more integers) packed into blocks of bytes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                matrix = np.zeros((len(part), width), np.int64)
                for i, v in enumerate(part["vector"]):
                    matrix[i, :len(v)] = v
                yield pd.DataFrame({"ids": [part.drop(columns="vector").to_numpy(np.int64).tobytes()],
                                    "vectors": [matrix.tobytes()]})
    return run


def _scored(width: int, use: Callable) -> Callable:
    """Calls ``use`` with the query columns, the candidate ids and the score matrix of each pair of blocks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for q_ids, q, c_ids, c in batch[["q_ids", "q_vectors", "ids", "vectors"]].itertuples(index=False):
                q, c, ids = (np.frombuffer(x, np.int64) for x in (q, c, c_ids))
                queries = np.frombuffer(q_ids, np.int64).reshape(len(q) // width, -1)
                most = width * int(np.abs(q).max(initial=0)) * int(np.abs(c).max(initial=0))
                kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64  # exact sums
                scores = q.reshape(-1, width).astype(kind) @ c.reshape(-1, width).astype(kind).T
                yield use(queries, ids, scores)
    return run


def _counts(k: int) -> Callable:
    def use(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        out = []
        for (query, low, width), row in zip(queries, scores, strict=True):
            bins = ((row[ids != query].astype(np.int64) - low) // width)
            counts = np.bincount(np.clip(bins, -1, BINS) + 1, minlength=BINS + 2)
            # this block alone has k scores from the last kept bin up, so no lower one can hold the k-th
            from_top = np.cumsum(counts[::-1])
            keep = np.arange(BINS + 1, BINS - min(BINS, int(np.searchsorted(from_top, k))), -1)
            keep = keep[counts[keep] > 0]
            out.append(np.column_stack([np.full(len(keep), query), keep - 1, counts[keep]]))
        return pd.DataFrame(np.concatenate(out), columns=["query_id", "bin", "n"])
    return use


def _reaching(k: int) -> Callable:
    def use(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        out = []
        for (query, least, _), row in zip(queries, scores, strict=True):
            at = np.flatnonzero((row >= least) & (ids != query))
            at = at[np.lexsort((ids[at], -row[at]))[:k]]
            out.append(np.column_stack([np.full(len(at), query), ids[at], row[at].astype(np.int64)]))
        return pd.DataFrame(np.concatenate(out), columns=["query_id", "vec_id", "score"])
    return use


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors."""
    spark = vectors.sparkSession
    sound = written(vectors.select(F.col(key).cast("long").alias("id"), quantised(F.col(vector), scale).alias("vector"),
                                   is_query.alias("is_query")).where("vector IS NOT NULL"), "top_k")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    width, longest = sound.agg(F.max(F.size("vector")), F.max(norm)).first()
    width, longest = max(1, width or 0), longest or 0.0
    candidates = written(sound.select("id", "vector")
                         .mapInPandas(_blocks(VECTORS_PER_BLOCK, width), "ids binary, vectors binary"), "top_k")

    # no inner product exceeds the product of the norms
    bound = F.ceil(norm * longest).cast("long") + 1
    ranges = written(sound.where("is_query").select(
        "id", "vector", (-bound).alias("low"), F.ceil((2 * bound + 1) / BINS).cast("long").alias("width")), "top_k")

    def scored(use: Callable, schema: str) -> DataFrame:
        blocks = (ranges.select("id", "low", "width", "vector")
                  .mapInPandas(_blocks(QUERIES_PER_BLOCK, width), "ids binary, vectors binary")
                  .toDF("q_ids", "q_vectors"))
        # the stated queries meet all rows here, a block at a time
        return candidates.crossJoin(blocks).mapInPandas(_scored(width, use), schema)

    while (step := ranges.agg(F.max("width")).first()[0]) is not None:
        counts = scored(_counts(k), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        found = (counts.withColumn("down_to", F.sum("n").over(down))
                 .where(F.col("down_to") >= k).groupBy("query_id").agg(F.max("bin").alias("bin")))
        low = F.when(F.col("bin") >= 0, F.col("low") + F.col("bin") * F.col("width")).otherwise(F.col("low"))
        ranges = written(ranges.join(found, ranges["id"] == found["query_id"], "left").select(
            "id", "vector", F.coalesce(low, F.col("low")).alias("low"),
            F.ceil(F.col("width") / BINS).cast("long").alias("width")), "top_k")
        if step == 1:
            break
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored(_reaching(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
