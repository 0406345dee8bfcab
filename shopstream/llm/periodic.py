"""Find passages that repeat one string of words over and over, and keep one copy of the string.

A run is a stretch of consecutive words whose smallest period q fits into it
EXPONENT times or more, and that no neighbouring word extends.  It has at least
SHORTEST words.  Collapsing drops every word that stands after the first q words
of some run.

Runs are found with string synchronising sets, on scales that double.  On scale
t each string of t words has a hash.  A place is selected if the least hash of
the strings from there up to t words on is that of the first or the last of
them.  So the choice depends on the next 2 t words only, and every t places in a
row hold a selected one, unless their words have a period below t / 4.  In a run
of period t to 2 t selected places with equal next words lie exactly one period
apart: the closest such pairs propose the period, and comparing words from there on
finds the borders of the run.  Strings with a period below t / 4 are passed over,
because smaller scales have found their runs already, and periods below the first
scale are found by comparing the words directly.

A row's result depends on its own text, so repeated rows and ids, also null ones,
give a row each.  Null and empty texts have no runs and an empty rest.  Columns
other than the id and the text are not used.  A task holds a few
numbers for each word of BYTES_AT_ONCE bytes of text, or of one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import batch_parts
from shopstream.llm.words import joined, mix, split_words

EXPONENT, SHORTEST = 4, 6
FIRST_SCALE = 4
BYTES_AT_ONCE = 2_500_000
NEVER = np.uint64(np.iinfo(np.uint64).max)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _short_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and period of the runs whose period is below the first scale."""
    found = []
    for period in range(1, FIRST_SCALE):
        same = np.zeros(max(0, len(words) - period) + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        first, end = np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)
        for start in np.flatnonzero(end - first >= (EXPONENT - 1) * period):
            a = int(first[start])
            if period == 1 or (words[a:a + period] != words[a]).any():  # else its period is 1
                found.append((a, int(end[start]) + period, period))
    return found


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches share from their start on."""
    at, step = 0, 64
    while at < len(a):
        differ = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(a)


def _proposals(names: np.ndarray, scale: int, runs: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``scale`` up to twice as many, given the names of all strings of ``scale`` words."""
    order = mix(names ^ np.uint64(scale))
    for start, end, period in runs:
        if EXPONENT * period <= scale <= end - start:
            order[start:end - scale + 1] = NEVER
    least, width = order, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    chosen = np.flatnonzero(((least == order[:-scale]) | (least == order[scale:])) & (least != NEVER))
    context = joined(names[chosen], names[chosen + scale])
    by_context = np.argsort(context, kind="stable")
    place, context = chosen[by_context], context[by_context]
    period = np.diff(place)
    near = np.flatnonzero((context[:-1] == context[1:]) & (period >= scale) & (period < 2 * scale))
    near = near[np.argsort(place[near])]
    return place[near], period[near]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``text, start, length, period`` of all runs of texts that lie in ``words`` one after another."""
    longest_first = np.argsort(-lengths, kind="stable")
    # each text goes behind all longer ones, followed by a word that occurs nowhere else
    ends = np.cumsum(lengths[longest_first] + 1)
    first = np.empty(len(lengths), np.int64)
    first[longest_first] = ends - lengths[longest_first] - 1
    line = -1 - np.arange(len(words) + len(lengths))
    line[np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(len(words))] = words

    runs = _short_periods(line)
    names, scale = mix(line.view(np.uint64)), 1
    while (texts := int(np.count_nonzero(lengths >= EXPONENT * scale))) and ends[texts - 1] > 2 * scale:
        names = names[:ends[texts - 1]]
        if scale >= FIRST_SCALE:
            reached: dict[int, int] = {}
            for at, period in zip(*(x.tolist() for x in _proposals(names, scale, runs)), strict=True):
                if at + period + 2 * scale <= reached.get(period, 0):
                    continue  # in the run found last
                start = at - _equal(line[:at][::-1], line[period:at + period][::-1])
                end = at + period + _equal(line[at:len(line) - period], line[at + period:])
                reached[period] = end
                if end - start >= EXPONENT * period:
                    runs.append((start, end, period))
        names, scale = joined(names[:-scale], names[scale:]), 2 * scale
    start, end, period = np.array(runs, np.int64).reshape(-1, 3).T
    text = longest_first[np.searchsorted(ends, start, "right")]
    found = np.stack([text, start - first[text], end - start, period], axis=1)[end - start >= SHORTEST]
    return found[np.lexsort(found.T[[3, 1, 0]])]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_parts(batch, pc.binary_length(batch.column("text")), BYTES_AT_ONCE):
            words, lengths = split_words(rows.column("text"))
            first = np.cumsum(lengths) - lengths
            text, start, length, period = find_runs(
                words.dictionary_encode().indices.to_numpy().astype(np.int64), lengths).T
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first[text] + start + period, 1)
            np.add.at(change, first[text] + start + length, -1)
            keep = np.cumsum(change)[:-1] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[np.append(first, len(words))].astype(np.int32)
            rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept), words.filter(pa.array(keep))), " ")
            offsets = np.searchsorted(text, np.arange(len(lengths) + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                [pa.array(start), pa.array(length), pa.array(period)], fields=list(RUN)))
            yield pa.RecordBatch.from_arrays([rows.column("id"), runs, rest], ["id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (start, length and period in words, in order) and ``collapsed``, the other words.

    The words that are left are joined by single spaces.
    """
    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(_collapse, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", key))
