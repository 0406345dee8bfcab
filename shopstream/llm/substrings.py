"""Remove passages that already stand earlier in the corpus.

A window is WINDOW consecutive words of one document.  A word goes if any window
over it also starts earlier: in a document with a smaller id, or before it in
the same one.  Windows are judged on the input, not on what is left of it.

Recompression finds the windows worth comparing.  In each of ROUNDS rounds every
symbol gets one of two sides from its name, and a left symbol followed by a
right one becomes a new symbol, named by the two.  Names are hashes, so all
tasks agree on them.  Symbols of a run have the same side and stay apart.  The
borders left in the end depend on a few words around them, so equal windows
have equal borders inside.  Each window is represented by one of these, its
anchor, together with the CONTEXT words from there on.  Only windows whose anchor
occurs more than once in the corpus are then compared in full.

Rows that repeat an id with the same text count as one document.  Rows without
an id, null and empty texts, and texts shorter than a window lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.llm.tables import batch_parts, set_aside, written
from shopstream.llm.words import flat, joined, mix, strings, word_names

WINDOW = 20
ROUNDS = 3
#: words before a border that decide on it, and the most words a symbol has
BEFORE, LONGEST = 2 ** (ROUNDS - 1), 2 ** ROUNDS
CONTEXT = WINDOW - BEFORE - LONGEST + 1
GAP = r"[\x20\x09-\x0D]+"
WORDS_AT_ONCE = 300_000


def symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the symbols start after all rounds, and their names."""
    starts, names = np.arange(len(words)), words
    for n in range(ROUNDS):
        right = mix(names + np.uint64(n + 1)) >> np.uint64(63) == 1
        second = np.zeros(len(names), bool)
        second[1:] = ~right[:-1] & right[1:]
        first = np.flatnonzero(second) - 1
        names = names.copy()
        names[first] = joined(names[first], names[first + 1])
        starts, names = starts[~second], names[~second]
    return starts, names


def windows(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of a batch start, and where their anchors are."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rank = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    starts, names = symbols(words)
    rank[starts] = names >> np.uint64(1)
    within = np.lib.stride_tricks.sliding_window_view(rank[BEFORE:len(words) - CONTEXT + 1], LONGEST)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
    at = np.flatnonzero(left >= WINDOW)
    return at, at + BEFORE + within[at].argmin(axis=1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from batch_parts(batch, pc.list_value_length(batch.column("words")), WORDS_AT_ONCE)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        words, lengths = flat(batch.column("words"))
        anchors = np.unique(windows(words, lengths)[1])
        doc = np.searchsorted(np.cumsum(lengths), anchors, "right")
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(doc)), pa.array((anchors - (np.cumsum(lengths) - lengths)[doc]).astype("i4")),
             pa.array(strings(words, CONTEXT)[anchors].view(np.int64))], ["id", "at", "name"])


def _shared_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch, where each document starts, the windows with a shared anchor and their documents."""
    words, lengths = flat(batch.column("words"))
    first = np.cumsum(lengths) - lengths
    shared = np.zeros(len(words), bool)
    at, n = flat(batch.column("shared"))
    shared[at.view(np.int64) + np.repeat(first, n)] = True
    starts, anchors = windows(words, lengths)
    starts = starts[shared[anchors]]
    return words, first, starts, np.searchsorted(first + lengths, starts, "right")


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        words, first, starts, doc = _shared_windows(batch)
        name = strings(words, WINDOW)[starts]
        # a second name from other hashes: two windows are equal if both agree
        check = strings(mix(words ^ np.uint64(0xA5A5A5A5A5A5A5A5)), WINDOW)[starts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(name.view(np.int64)), pa.array(check.view(np.int64)), batch.column("id").take(pa.array(doc)),
             pa.array(starts - first[doc])], ["name", "check", "id", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        words, first, starts, _ = _shared_windows(batch)
        kept, n = flat(batch.column("earliest"))
        again = np.setdiff1d(starts, kept.view(np.int64) + np.repeat(first, n), assume_unique=False)
        change = np.zeros(len(words) + 1, np.int64)
        change[again] += 1
        change[again + WINDOW] -= 1
        keep = np.cumsum(change)[:-1] == 0
        out, counts, removed = [], [], []
        lengths = flat(batch.column("words"))[1]
        for text, start, length in zip(batch.column("text").to_pylist(), first, lengths, strict=True):
            own = (text or "").encode().split()
            if length:
                left = list(compress(own, keep[start:start + length].tolist()))
            else:
                left = own
            out.append(b" ".join(left).decode())
            counts.append(len(own))
            removed.append(len(own) - len(left))
        given = [c for c in batch.schema.names if c not in ("words", "shared", "earliest")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in given), pa.array(counts, pa.int64()),
                                          pa.array(removed, pa.int64()), pa.array(out, pa.string())],
                                         [*given, "n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.

    A column named like one of these gives way to it.  All others come along, so
    that callers need no second join, which would move all texts again.
    """
    kind = documents.schema[key].dataType.simpleString()
    rows, restore = set_aside(documents, key, text)
    others = [c for c in rows.columns if c not in (key, text)]
    texts = rows.select(F.col(key).alias("id"), F.col(text).alias("text"), *others)
    names = word_names(F.col("text"), GAP)
    anchors = (texts.where("id IS NOT NULL").select("id", names.alias("words"))
               .mapInArrow(_anchors, f"id {kind}, at int, name long"))
    repeated = anchors.groupBy("name").count().where("count > 1").select("name")
    shared = written(anchors.join(repeated, "name").groupBy("id")
                     .agg(F.collect_set(F.col("at").cast("long")).alias("shared")), "repeats")
    # the earliest place of each window; all others repeat it
    earliest = (texts.join(shared, "id").select("id", names.alias("words"), "shared")
                .mapInArrow(_names, f"name long, check long, id {kind}, start long")
                .groupBy("name", "check").agg(F.min(F.struct("id", "start")).alias("e"))
                .groupBy("e.id").agg(F.collect_list("e.start").alias("earliest")))
    found = written(shared.join(earliest, "id", "left"), "repeats")
    none = F.array().cast("array<bigint>")
    schema = StructType()
    for field in texts.schema:
        schema.add(field.name, field.dataType)
    schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return restore(texts.join(found, "id", "left")
                   .select("id", "text", *others, F.when(F.col("shared").isNotNull(), names).otherwise(none).alias("words"),
                           F.coalesce("shared", none).alias("shared"), F.coalesce("earliest", none).alias("earliest"))
                   .mapInArrow(_cut, schema)
                   .select(F.col("id").alias(key), F.col("text").alias(text), *others, "n_words", "n_removed", "kept"))
