"""Audit how the sources of each language differ in their words.

Each task folds whole documents into stripes: a hash table from a language's term to
the number of its documents and its count in each source.  A full table is emitted
and started anew, so memory does not grow with the task.  Spark adds up equal
entries and gathers each term's stripe, which has one entry per source at most.

A language keeps the terms that stand in DOCUMENTS of its documents or more.  A term's
share in a group is 1 + floor(SCALE (count + 2) / (N + 2 V)), where V is the number of
kept terms and N their count in the group.  The divergence of shares p and q is
floor((p - q)^2 / (p + q)).  Merged stripes give the divergences of all pairs of
sources, summed over all terms, and each source's terms that its language as a whole
uses less.  All numbers are whole, so results are exact.

Terms are runs of letters A to Z, lower-cased, and characters beyond ASCII.  Null
values count as empty texts, and an empty language or source is one like any other.
Repeated rows count each time.  Groups without kept terms have divergences of 0.
Other columns are not used.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import written

DOCUMENTS, SCALE, TOP = 10, 1_000_000_000, 10
#: entries of the stripes that a task holds at a time
ENTRIES = 200_000
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _emitted(stripes: dict[str, dict[bytes, dict[str | None, int]]]) -> Iterator[pa.RecordBatch]:
    """A row per entry of all stripes; a stripe's first one carries its number of documents (kept under None)."""
    for lang, terms in stripes.items():
        rows = []
        for term, stripe in terms.items():
            documents = stripe.pop(None)
            for source, n in stripe.items():
                rows.append((term, source, n, documents))
                documents = 0
        if rows:
            term, source, n, documents = zip(*rows, strict=True)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(rows)), "term": pa.array(term, pa.binary()).cast(pa.string()),
                "source": pa.array(source), "n": pa.array(n, pa.int64()), "documents": pa.array(documents, pa.int64())})


def _fold(most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, entries = defaultdict(dict), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = stripes[lang]
                for term, n in Counter(text.translate(TERM_BYTES).split()).items():
                    stripe = terms.get(term)
                    if stripe is None:
                        stripe = terms[term] = {None: 0}
                    if source not in stripe:
                        stripe[source] = 0
                        entries += 1
                    stripe[None] += 1
                    stripe[source] += n
                if entries > most:
                    yield from _emitted(stripes)
                    stripes, entries = defaultdict(dict), 0
        yield from _emitted(stripes)
    return run


class Language(NamedTuple):
    """The sources of a language, their counts of kept terms, and the number of these terms."""

    sources: list[str]
    counts: np.ndarray
    terms: int


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    return 1 + SCALE * (counts + 2) // (total + 2 * terms)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _diverge(languages: dict[str, Language]) -> Callable:
    def rows(part: str, lang: str, sources: list[str], items: list[str], values: np.ndarray) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_pydict({"part": pa.array([part] * n, pa.string()), "lang": pa.array([lang] * n, pa.string()),
                                           "source": pa.array(sources, pa.string()), "item": pa.array(items, pa.string()),
                                           "value": pa.array(values, pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(one.sources),) * 2, np.int64) for lang, one in languages.items()}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                one = languages[lang]
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                own = own.take(pc.sort_indices(own.column("term").cast(pa.binary())))
                stripe, terms = own.column("stripe"), own.column("term").to_pylist()
                entry = stripe.flatten()
                counts = np.zeros((len(one.sources), len(terms)), np.int64)
                counts[pc.index_in(entry.field("source"), pa.array(one.sources)).to_numpy(),
                       pc.list_parent_indices(stripe).to_numpy()] = entry.field("n").to_numpy()
                whole = shares(counts.sum(axis=0), one.counts.sum(), one.terms)
                own_shares = shares(counts, one.counts[:, None], one.terms)
                for i, source in enumerate(one.sources):
                    p = own_shares[i]
                    sums[lang][i] += divergence(p, own_shares).sum(axis=1)
                    more = np.flatnonzero((counts[i] > 0) & (p > whole))
                    value = divergence(p[more], whole[more])
                    best = np.argsort(-value, kind="stable")[:TOP]  # equal ones stay in the order of terms
                    yield rows("term", lang, [source] * len(best), [terms[t] for t in more[best]], value[best])
        for lang, one in languages.items():
            n = len(one.sources)
            yield rows("pair", lang, np.repeat(one.sources, n).tolist(), one.sources * n, sums[lang].ravel())
    return run


def audit_sources(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                  entries: int = ENTRIES) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    In part ``pair`` the item is another source of the language; in part ``term`` it is
    one of the TOP terms that set the source apart from its language.
    A task emits its stripes when they have more than ``entries`` entries.
    """
    given = documents.select(*(F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in (
        ("lang", lang), ("source", source), ("text", text))))
    merged = (given.withColumn("text", F.col("text").cast("binary"))
              .mapInArrow(_fold(entries), "lang string, term string, source string, n long, documents long")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = written(merged.groupBy("lang", "term")
                   .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("stripe"))
                   .where(F.col("documents") >= DOCUMENTS), "divergence")

    # one row per source and language, where the result has one per pair of sources
    counted = kept.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = written(given.select("lang", "source").distinct().join(counted, ["lang", "source"], "left"), "divergence")
    terms = dict(kept.groupBy("lang").count().collect())
    sources = defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():
        sources[row.lang].append((row.source, row.n or 0))
    languages = {name: Language([s for s, _ in own], np.array([n for _, n in own], np.int64), terms[name])
                 for name, own in sources.items() if name in terms}

    found = written(kept.select("lang", "term", "stripe").mapInArrow(
        _diverge(languages), "part string, lang string, source string, item string, value long"), "divergence")
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    ranking = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(found.where("part = 'term'")).withColumn("rank", F.row_number().over(ranking))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP)))
