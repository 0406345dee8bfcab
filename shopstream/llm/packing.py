"""Pack tokenised documents into as few fixed-length sequences as possible.

Items of equal length are interchangeable, so packing works on the histogram
of lengths, which has no more entries than a sequence has tokens.  First comes
the dominance reduction of Martello and Toth: a set of items is fixed for good
where some optimal packing must contain it.  That holds for an item that
nothing else fits beside, for a pair that fills a sequence exactly, and for an
item with its largest partner when no two others fit beside it.  In each case any
other set with the item can give up its rest for the fixed one's.  Best fit,
longest item first, packs the rest.

Documents longer than a sequence are cut into full pieces and a last, shorter
one; no other document is cut.  A null text counts as empty and still yields
its end mark.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import number_rows, slices
from shopstream.llm.words import split_words

END_ID = 1
#: units whose ids a task remembers, and the text it splits at a time
KNOWN_UNITS = 400_000
BYTES_AT_ONCE = 2_000_000
UNITS_AT_ONCE = 500


class Run(NamedTuple):
    """Items ``first`` and up of one length: ``per_sequence`` go side by side from ``offset`` on."""

    length: int
    first: int
    sequence: int
    per_sequence: int
    offset: int


class _Planner:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {k: n for k, n in counts.items() if n}
        self.taken: dict[int, int] = {}
        self.runs: list[Run] = []
        self.sequences = 0

    def take(self, length: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        first = self.taken.get(length, 0)
        self.runs.append(Run(length, first, sequence, per_sequence, offset))
        self.taken[length] = first + n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def fix(self, large: int, small: int | None, n: int) -> None:
        """``n`` sequences that hold ``large`` and, if given, ``small``."""
        self.take(large, n, self.sequences, 1, 0)
        if small:
            self.take(small, n, self.sequences, 1, large)
        self.sequences += n

    def reduce(self) -> None:
        """Fix the sets that dominate all others with one of their items."""
        changed = True
        while changed:
            changed = False
            for large in sorted(self.left, reverse=True):
                while n := self.left.get(large, 0):
                    room, lengths = self.capacity - large, sorted(self.left)
                    # the two smallest of the other items; three lengths hold them, as one may be this item's own
                    others = [x for x in lengths[:3] for _ in range(min(2, self.left[x] - (x == large)))][:2]
                    if not others or others[0] > room:
                        self.fix(large, None, n if large > room else 1)
                    else:
                        if len(others) < 2 or sum(others) > room:
                            fitting = lengths[:bisect.bisect_right(lengths, room)]
                            partner = next(x for x in reversed(fitting) if self.left[x] > (x == large))
                        elif self.left.get(room, 0) > (room == large):
                            partner = room
                        else:
                            break
                        self.fix(large, partner, n // 2 if partner == large else min(n, self.left[partner]))
                    changed = True

    def best_fit(self) -> None:
        """Longest first, into the fullest sequences that still have room."""
        open_: dict[int, list[tuple[int, int]]] = {}  # free room -> ranges of sequences
        rooms = 0  # bit r: some sequence has r tokens free

        def put(room: int, first: int, n: int) -> None:
            nonlocal rooms
            if n and room:
                open_.setdefault(room, []).append((first, n))
                rooms |= 1 << room

        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length, 0):
                fitting = rooms >> length
                if fitting:
                    room = length + (fitting & -fitting).bit_length() - 1
                    first, count = open_[room].pop()
                    if not open_[room]:
                        del open_[room]
                        rooms ^= 1 << room
                else:
                    room = self.capacity
                    first, count = self.sequences, -(-n // (room // length))
                    self.sequences += count
                each = room // length
                full = min(count, n // each)
                if full:
                    self.take(length, full * each, first, each, self.capacity - room)
                    put(room - each * length, first, full)
                if full < count and (part := min(n - full * each, each)):
                    self.take(length, part, first + full, each, self.capacity - room)
                    put(room - part * length, first + full, 1)
                    full += 1
                put(room, first + full, count - full)


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the items of each length go; ``counts`` has the number of items by length."""
    p = _Planner(counts, capacity)
    p.reduce()
    p.best_fit()
    return sorted(p.runs)


#: How the tokenizer splits lower-cased text into units, and its units that are not runs of letters.
UNITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MARKS = r"('s|'t|'re|'ve|'m|'ll|'d|[^\t-\r \p{L}\p{N}]+|\p{N})"
#: Anything but Latin letters, digits, usual marks and plain white space.
UNUSUAL = r"[^\t-\r -~\x{a1}-\x{12f}\x{131}-\x{24f}\x{2010}-\x{2027}\x{20ac}]"


class Encoder:
    """Token ids of whole texts as little-endian bytes, with an end mark.

    A tokenizer that lower-cases texts and splits them into UNITS gives a text the ids
    of its units in turn.  These are cut out for all texts of a part at once, and each
    distinct one is tokenised once while it is remembered.  Texts with UNUSUAL
    characters, and those for other tokenizers, are tokenised as they are.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, parts = Tokenizer.from_str(spec), json.loads(spec)
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_units = (steps == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
                         and cuts[0]["pattern"] == {"Regex": UNITS})
        self.units_only = Tokenizer(self.tokenizer.model)
        self.units_only.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> None:
        for at in range(0, len(units), UNITS_AT_ONCE):
            part = units[at:at + UNITS_AT_ONCE]
            got = self.units_only.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids, ends = np.array(got.ids, "<u4").tobytes(), np.cumsum(np.bincount(got.word_ids, minlength=len(part))) * 4
            for unit, start, end in zip(part, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                self.known[unit] = ids[start:end]

    def _from_units(self, texts: pa.StringArray) -> list[bytes]:
        if len(self.known) > KNOWN_UNITS:
            self.known = {}
        units, lengths = split_words(pc.replace_substring_regex(pc.utf8_lower(texts), MARKS, r" \1 "))
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([u for u in distinct if u not in self.known])
        ids = [self.known[u] for u in distinct]
        # the ids of all units in a row, from those of the distinct ones
        size, unit = np.fromiter(map(len, ids), np.int64, len(ids)) // 4, coded.indices.to_numpy()
        count = size[unit]
        ends = np.concatenate([[0], np.cumsum(count)])
        place = np.repeat((np.cumsum(size) - size)[unit] - ends[:-1], count) + np.arange(ends[-1])
        whole = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        stops = (ends[np.cumsum(lengths)] * 4).tolist()
        return [whole[start:stop] for start, stop in zip([0, *stops[:-1]], stops, strict=True)]

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        texts, end = pc.fill_null(texts, ""), np.array([END_ID], "<u4").tobytes()
        for cut in slices(pc.binary_length(texts).to_pylist(), BYTES_AT_ONCE):
            part = texts[cut]
            usual = pc.invert(pc.match_substring_regex(part, UNUSUAL)) if self.by_units else pa.array([False] * len(part))
            fast = iter(self._from_units(part.filter(usual)) if pc.any(usual).as_py() else ())
            whole = iter(self.tokenizer.encode_batch_fast(part.filter(pc.invert(usual)).to_pylist(), add_special_tokens=False))
            for from_units in usual.to_pylist():
                yield (next(fast) if from_units else np.array(next(whole).ids, "<u4").tobytes()) + end


def pieces_of(ids: bytes, capacity: int) -> Iterator[tuple[int, int, bytes]]:
    """(piece, start, ids) of one document."""
    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
        yield piece, at // 4, ids[at:at + 4 * capacity]


def _cut(key: str, text: str, spec: str, capacity: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(spec)
        for batch in batches:
            rows = [(doc, piece, start, len(ids) // 4, zlib.crc32(ids))
                    for doc, whole in zip(batch[key], encoder.encode(pa.array(batch[text], pa.string())), strict=True)
                    for piece, start, ids in pieces_of(whole, capacity)]
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids_crc32"])
    return run


def _place(runs: list[Run]) -> Callable:
    table = np.array(runs, np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(starts, (batch["length"].to_numpy() << 48) + batch["place"].to_numpy(), "right") - 1
            nth = batch["place"].to_numpy() - table[at, 1]
            yield batch.drop(columns="place").assign(
                sequence_id=table[at, 2] + nth // table[at, 3],
                offset=table[at, 4] + nth % table[at, 3] * batch["length"].to_numpy())
    return run


def pack(documents: DataFrame, tokenizer: str, capacity: int = 4096, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece of a document with its ``sequence_id`` and ``offset``.

    ``tokenizer`` is a tokenizer's JSON text.  ``ids_crc32`` is the checksum of
    the piece's ids, by which ``build_sequences`` output can be verified.  The
    texts are read and tokenised once and never shuffled; the plan has a few
    rows per length, at any number of documents.
    """
    kind = documents.schema[key].dataType.simpleString()
    cut = documents.select(key, text).mapInPandas(
        _cut(key, text, tokenizer, capacity),
        f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")
    numbered = number_rows(cut, "length", "packing")
    counts = {r[0]: r[1] for r in numbered.groupBy("length").count().collect()}
    return numbered.mapInPandas(
        _place(plan(counts, capacity)),
        f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def build_sequences(documents: DataFrame, packed: DataFrame, tokenizer: str, capacity: int = 4096,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its token ``ids``, for a packing of distinct keys."""
    kind = documents.schema[key].dataType.simpleString()

    def ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for doc, whole in zip(batch[key], encoder.encode(pa.array(batch[text], pa.string())), strict=True):
                yield pd.DataFrame([(doc, piece, np.frombuffer(part, "<u4").astype("i4"))
                                    for piece, _, part in pieces_of(whole, capacity)], columns=[key, "piece", "ids"])

    parts = documents.select(key, text).mapInPandas(ids, f"`{key}` {kind}, piece int, ids array<int>")
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most ``capacity`` tokens a group
    return (parts.join(packed.select(key, "piece", "sequence_id", "offset"), [key, "piece"])
            .groupBy("sequence_id").agg(F.flatten(F.transform(placed, lambda x: x["ids"])).alias("ids")))
