"""Group documents whose texts are nearly the same.

Two texts are near duplicates if the weighted Jaccard similarity of their
shingles, SHINGLE words in a row, is SIMILARITY or more.  A shingle weighs its
count in the text times its inverse document frequency.  That factor varies by
IDF_SHARE only: shingles of a text copied thousands of times are common too, and
must still outweigh the few words that differ between its copies.  Document
frequencies are kept in COUNTERS hashed counters, at any corpus size, from which
the mean load is taken off.

Improved consistent weighted sampling gives each text SAMPLES samples, of which two
texts share each one with a probability equal to their similarity.  Texts that
share the first samples of a band meet in a bucket.  There each is compared in full
with one text, the leader.  The first leaders are the texts whose shingles are the
most common ones, which holds for the original of many edited copies.  Buckets that links
don't connect as a whole are then divided by further samples of the band, so that
texts meet their likeliest matches, and each part gets a leader drawn at random.
That connects most groups with one comparison per text, band and round, however
large they are.

An exact search finds every other link between texts of buckets that are still not
connected as a whole.  Each text takes its rarest shingles, until the others weigh too
little for a similar text to share only those.  So two similar texts have one of
them in common, and texts that merely share a common passage never meet.  Groups
are what links connect.

Texts with the same words, apart from case and punctuation, are copies and only
one takes part.  That includes texts without words and null ones.  Shorter
texts than a shingle have copies only.  Rows without an id get a null group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import written
from shopstream.llm.words import flat, mix, strings, word_names

SHINGLE, SIMILARITY = 5, 0.8
BANDS, PER_BAND = 12, 3
SAMPLES = BANDS * PER_BAND
COUNTERS, IDF_SHARE = 1 << 18, 0.25
GAP = r"[^\p{L}\p{N}]+"
AT_ONCE = 2048
#: How many samples of a band the texts of a bucket share, in each round.
SHARED = (PER_BAND, 5, 8, 12)
#: Ratio of the steps by which texts with a common shingle are sorted by size.
STEP = 1.05
#: Allowance for rounded sums of weights.
ROUNDING = 1e-5

_random = np.random.default_rng(1)
SEEDS = _random.integers(0, 1 << 63, (SAMPLES, 1), np.uint64)
#: Draws of the gamma distribution with shape 2, picked by bits of a shingle's hash.
GAMMA = np.maximum(_random.gamma(2, 1, 1 << 14), 1e-3).astype(np.float32)
LOG_GAMMA = np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32)


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of one text in order, and their counts."""
    return np.unique(strings(words, SHINGLE), return_counts=True)


def _each(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    words, lengths = flat(batch.column(column))
    ends = np.cumsum(lengths)
    return (words[end - n:end] for end, n in zip(ends, lengths, strict=True))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = np.zeros(COUNTERS, np.int64), 0
    for batch in batches:
        for words in _each(batch, "words"):
            np.add.at(counts, (shingles(words)[0] % np.uint64(COUNTERS)).astype(np.int64), 1)
            texts += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1).astype("i4")), pa.array(np.append(counts[used], texts))],
                                     ["counter", "n"])


def _counted(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts (``words``) fall on each counter, and last, how many texts there are."""
    total = np.zeros(COUNTERS + 1, np.int64)
    for counter, n in texts.select("words").mapInArrow(_count, "counter int, n long").groupBy("counter").agg(
            F.sum("n")).collect():  # at most COUNTERS + 1 rows
        total[counter] = n
    return total


def shingle_factors(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency factor of each counter, from all texts (``words``)."""
    total = _counted(texts)
    counts, n = total[:-1], max(2, total[-1])
    seen = np.clip(counts - counts.mean(), 1, n)
    return (1 - IDF_SHARE * np.log(seen) / np.log(n)).astype(np.float32)


def samples(names: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: the least value of each, which names its shingle and level."""
    best = np.full(SAMPLES, np.inf, np.float32)
    for i in range(0, len(names), AT_ONCE):
        bits = mix(names[i:i + AT_ONCE] ^ SEEDS)
        r = GAMMA[bits & np.uint64(len(GAMMA) - 1)]
        shift = (bits >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        level = np.floor(np.log(weights[i:i + AT_ONCE]) / r + shift)
        value = LOG_GAMMA[(bits >> np.uint64(16)) & np.uint64(len(LOG_GAMMA) - 1)] - r * (level - shift + 1)
        np.minimum(best, value.min(axis=1), out=best)
    return best


def _weighted(words: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    names, counts = shingles(words)
    return names, counts.astype(np.float32) * factors[(names % np.uint64(COUNTERS)).astype(np.int64)]


def _sign(factors: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, signs, common = [], [], []
            for words in _each(batch, "words"):
                copies.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
                names, weights = _weighted(words, factors)
                signs.append(samples(names, weights) if len(names) else None)
                common.append(-float(factors[(names % np.uint64(COUNTERS)).astype(np.int64)].mean()) if len(names) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(copies, pa.binary()), pa.array(signs, pa.list_(pa.float32())),
                                              pa.array(common, pa.float32())], ["id", "copy", "samples", "common"])
    return run


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two weighted sets of names in order."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    return both / max(float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - both, 1e-9)


def _compare(factors: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = weighted = None
        for batch in batches:
            alike = []
            for a, b in zip(_each(batch, "words"), _each(batch, "first_words"), strict=True):
                if leader is None or not np.array_equal(leader, b):  # rows with the same leader mostly come together
                    leader, weighted = b.copy(), _weighted(b, factors)
                alike.append(similarity(_weighted(a, factors), weighted) >= SIMILARITY)
            keep = pa.array(alike, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("part").filter(keep), batch.column("first_part").filter(keep)],
                                             ["a", "b"])
    return run


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``part`` of every end of ``links`` (``a``, ``b``): equal parts are connected.

    In each round every end moves to the neighbour that a new random order puts
    first, which shrinks chains and stars alike, until no link is left.
    """
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    parts, left, n = written(ends.withColumn("part", F.col("id")), "groups"), links, 0
    while not left.isEmpty():
        n += 1
        both = left.union(left.select("b", "a")).union(left.select("a", "a")).union(left.select("b", "b"))
        moves = written(both.groupBy("a").agg(F.min(F.struct(F.xxhash64(F.lit(n), "b"), "b")).alias("m"))
                        .select(F.col("a").alias("old"), F.col("m.b").alias("new")), "groups")
        parts = written(parts.join(moves, F.col("part") == F.col("old"), "left")
                        .select("id", F.coalesce("new", "part").alias("part")), "groups")
        left = written(left.join(moves, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                       .join(moves, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
                       .where("a <> b").distinct(), "groups")
    return parts


def _members(texts: DataFrame, shared: int) -> DataFrame:
    """The buckets of each text, one per band: ``bucket, id, part, common``."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    own = F.slice(F.concat("samples", "samples"), F.col("band") * PER_BAND + 1, F.lit(shared))
    return (texts.select("id", "part", "common", "samples", band.alias("band"))
            .select(F.xxhash64("band", own).alias("bucket"), "id", "part", "common"))


def _apart(members: DataFrame) -> DataFrame:
    """The members of all buckets that hold more than one part."""
    apart = (members.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low <> high").select("bucket"))
    return written(members.join(apart, "bucket"), "near_duplicates")


def _unconnected(texts: DataFrame, shared: int) -> DataFrame:
    return _apart(_members(texts.where("samples IS NOT NULL"), shared))


def _with_leaders(members: DataFrame, n: int) -> DataFrame:
    """Each text of a bucket with the leader that the bucket has in round ``n``."""
    # a text has the same rank in all buckets, so that texts often meet the same leader again, which counts once
    rank = F.struct(F.col("common") if n == 0 else F.xxhash64(F.lit(n), "id"), F.col("id"), F.col("part"))
    leaders = members.groupBy("bucket").agg(F.max(rank).alias("first")).select(
        "bucket", F.col("first.id").alias("first"), F.col("first.part").alias("first_part"))
    return members.join(leaders, "bucket").where("part <> first_part")


def _rarest(factors: np.ndarray, counts: np.ndarray) -> Callable:
    """The rarest shingles of each text, of which any similar text shares one.

    ``most`` is the greatest size of a similar text that shares this shingle and no rarer one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buckets, sizes, greatest = [], [np.empty(0, np.uint64)], [np.empty(0)], [np.empty(0)]
            for words in _each(batch, "words"):
                names, weights = _weighted(words, factors)
                order = np.lexsort((names, counts[(names % np.uint64(COUNTERS)).astype(np.int64)]))
                left = np.cumsum(weights[order][::-1], dtype=np.float64)[::-1]
                size = left[0] if len(left) else 0.0
                # similar texts share at least SIMILARITY / (1 + SIMILARITY) of both sizes together
                most = left * (1 + 1 / SIMILARITY) * (1 + ROUNDING) - size
                n = np.count_nonzero(most >= SIMILARITY * size * (1 - ROUNDING))
                rows.append(n)
                buckets.append(names[order[:n]])
                sizes.append(np.full(n, size))
                greatest.append(most[:n])
            at = pa.array(np.repeat(np.arange(len(rows)), np.array(rows, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(buckets).view(np.int64)), batch.column("id").take(at), batch.column("part").take(at),
                 pa.array(np.concatenate(sizes)), pa.array(np.concatenate(greatest))], ["bucket", "id", "part", "size", "most"])
    return run


def _with_similar(texts: DataFrame, factors: np.ndarray) -> DataFrame:
    """Every two of ``texts`` (``id, part, words``) that lie in different parts and can be similar.

    They share one of their rarest shingles, and their sizes allow for all that each has before it.
    """
    kind = texts.schema["id"].dataType.simpleString()
    counts = _counted(texts)[:-1]
    members = _apart(texts.select("id", "part", "words").mapInArrow(
        _rarest(factors, counts), f"bucket long, id {kind}, part {kind}, size double, most double"))

    def step(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(STEP))

    size, most = F.col("size"), F.col("most")
    smaller = members.where(most >= size).select("bucket", "id", "part", "size", "most", step(size).alias("low"),
                                                 F.explode(F.sequence(step(size), step(most))).alias("high"))
    larger = members.select("bucket", F.col("id").alias("first"), F.col("part").alias("first_part"), size.alias("first_size"),
                            most.alias("first_most"), step(size).alias("high"),
                            F.explode(F.sequence(step(size * SIMILARITY * (1 - ROUNDING)), step(F.least(size, most)))).alias("low"))
    return (smaller.join(larger, ["bucket", "low", "high"])
            .where("part <> first_part AND first_size <= most AND size <= first_most")
            .where(F.struct("size", "id") < F.struct("first_size", "first")))


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``group_id``, the smallest id of its group, for every row of ``documents``."""
    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    words = word_names(F.lower("text"), GAP)
    factors = shingle_factors(texts.select(words.alias("words")))
    signed = written(texts.select("id", words.alias("words"))
                     .mapInArrow(_sign(factors), f"id {kind}, copy binary, samples array<float>, common float"), "near_duplicates")
    firsts = written(signed.where("id IS NOT NULL").groupBy("copy")
                     .agg(F.min("id").alias("id"), F.first("samples").alias("samples"), F.first("common").alias("common")),
                     "near_duplicates")

    def alike(pairs: DataFrame) -> DataFrame:
        """The links between parts that remain of ``pairs`` after each is compared in full."""
        return written(pairs.select("id", "part", "first", "first_part").distinct()
                       .join(texts, "id").withColumnRenamed("text", "own")
                       .join(texts.select(F.col("id").alias("first"), "text"), "first")
                       .select("part", "first_part", word_names(F.lower("own"), GAP).alias("words"), words.alias("first_words"))
                       .mapInArrow(_compare(factors), f"a {kind}, b {kind}"), "near_duplicates").distinct()

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        """``groups`` with one part for all parts that ``links`` connect."""
        moved = connected(links).select(F.col("id").alias("part"), F.col("part").alias("joined"))
        return written(groups.join(moved, "part", "left").withColumn("part", F.coalesce("joined", "part")).drop("joined"),
                       "near_duplicates")

    groups = apart = firsts.withColumn("part", F.col("id"))
    links = groups.select(F.col("id").alias("a"), F.col("part").alias("b")).limit(0)
    members = first_members = _unconnected(groups, SHARED[0])
    for n in range(len(SHARED)):
        if members.isEmpty():
            break
        found = alike(_with_leaders(members, n))
        links = links.union(found)
        if n + 1 < len(SHARED):
            # the other texts get their parts once, at the end: none of them meets another part in the next rounds
            apart = joined(apart.join(members.select("id").distinct(), "id", "left_semi"), found)
            members = _unconnected(apart, SHARED[n + 1])
    met = groups.join(first_members.select("id").distinct(), "id", "left_semi")
    members = _unconnected(joined(met, links), SHARED[0])
    if not members.isEmpty():
        rest = written(members.select("id", "part").distinct().join(texts, "id").select("id", "part", words.alias("words")),
                       "near_duplicates")
        links = links.union(alike(_with_similar(rest, factors)))
    groups = joined(groups, links)
    smallest = groups.groupBy("part").agg(F.min("id").alias("group_id"))
    groups = groups.join(smallest, "part").select("copy", "group_id")
    return (signed.select("id", "copy").join(groups, "copy", "left")
            .select(F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.col("group_id")).alias("group_id")))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the smallest id of each group only; rows without an id stay."""
    groups = group_near_duplicates(documents, key, text)
    return documents.join(groups.where(F.col(key) != F.col("group_id")).select(key).distinct(), key, "left_anti").select(
        *documents.columns)
