"""Encode texts with a SentencePiece model, keep where each piece comes from, and decode them again.

A text is first normalised: at each place the longest entry of the model's compiled
character map that fits there is replaced, and what no entry fits stays.  White
space is then marked and, if the model says so, thinned out.  Each byte of the result
remembers the byte of the source that it came from.  The model's pieces cut the
normalised text, so that piece i covers the bytes from ``bounds[i]`` up to
``bounds[i + 1]`` of the source.  Of the pieces that stand for single bytes of a
character, the last one covers it.

Each row gives one row, also if it is repeated or has no id.  Null and empty texts
have no pieces and decode to an empty text.  Columns other than the id and the text
are not used.  Texts are encoded CHARS_AT_ONCE characters at a time, or alone if
longer, and never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import batch_parts

CHARS_AT_ONCE = 1_000_000
MARK = "▁".encode()
SPACE = ord(" ")


class CharacterMap:
    """A compiled character map: a trie of UTF-8 keys, and the texts that replace them.

    A node of the trie is a number of 32 bits: its label in the lowest 8, whether a key
    ends there in the next, and from bit 10 on the distance to its children, in steps of
    256 if bit 9 is set.  A key's own node, the first child, holds the place of its text.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.nodes = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size:]

    @staticmethod
    def _children(node: int) -> int:
        return node >> 10 << (8 if node >> 9 & 1 else 0)

    def longest(self, text: bytes, at: int) -> tuple[bytes, int]:
        """What the longest key at a place becomes, and its length; without a key the character itself."""
        place, length, found = self._children(self.nodes[0]), 0, None
        for n, byte in enumerate(text[at:], 1):
            child = place ^ byte
            if child >= len(self.nodes) or self.nodes[child] & 0x8000_00FF != byte:
                break
            place = child ^ self._children(self.nodes[child])
            if self.nodes[child] >> 8 & 1:
                found, length = self.nodes[place] & 0x7FFF_FFFF, n
        if found is None:
            lead = text[at]
            length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            return text[at:at + length], length
        return self.texts[found:self.texts.index(b"\0", found)], length

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text after all replacements, and the place in the source of each of its bytes."""
        parts, sizes, starts, at = [], [], [], 0
        while at < len(text):
            part, length = self.longest(text, at)
            parts.append(part)
            sizes.append(len(part))
            starts.append(at)
            at += length
        return b"".join(parts), np.repeat(np.array(starts, np.int64), sizes)


class Normalizer:
    """A model's normalisation, with the source of each byte."""

    def __init__(self, spec):
        self.spec = spec
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source of each of its bytes and of its end."""
        out, source = self.map.replace(text) if self.map else (text, np.arange(len(text)))
        source = np.append(source, len(text))
        if self.spec.remove_extra_whitespaces:
            space = np.frombuffer(out, np.uint8) == SPACE
            keep = ~space | ~np.concatenate([[True], space])[:-1]
            if not keep.any():
                return b"", source[:1]
            out, source = np.frombuffer(out, np.uint8)[keep].tobytes(), source[np.append(keep, True)]
        if not out:
            return b"", source
        if self.spec.add_dummy_prefix:
            out, source = b" " + out, np.concatenate([source[:1], source])
        mark = " "
        if self.spec.escape_whitespaces:
            mark = MARK.decode()
            source = np.repeat(source, np.append(np.where(np.frombuffer(out, np.uint8) == SPACE, len(MARK), 1), 1))
            out = out.replace(b" ", MARK)
        if self.spec.remove_extra_whitespaces:
            out = out.decode().rstrip(mark).encode()
        return out, source[:len(out) + 1]


class PieceEncoder:
    """A model split into its normalisation and its pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark white space behind a word are not supported")
        self.normalizer = Normalizer(type(proto.normalizer_spec).FromString(proto.normalizer_spec.SerializeToString()))
        self.whole = SentencePieceProcessor(model_proto=model)
        # the texts come normalised
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        for step in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(proto.normalizer_spec, step, False)
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())
        names = [self.pieces.id_to_piece(i) for i in range(len(self.pieces))]
        self.lengths = np.array([len(name.encode()) for name in names])
        self.bytes = np.array([int(name[3:5], 16) if self.pieces.is_byte(i) else -1 for i, name in enumerate(names)])
        self.unknown = self.pieces.unk_id()

    def _lengths(self, ids: np.ndarray, text: str) -> np.ndarray:
        """How many bytes of the normalised text each piece covers."""
        if (ids == self.unknown).any():
            return np.array([len(p.encode()) for p in self.pieces.encode(text, out_type=str)])
        lengths, byte = self.lengths[ids], self.bytes[ids]
        single = np.flatnonzero(byte >= 0)
        if len(single):
            value = byte[single]
            size = 1 + (value >= 0xC0) + (value >= 0xE0) + (value >= 0xF0)
            lengths[single] = 0
            lead = (value < 0x80) | (value >= 0xC0)
            lengths[single[lead] + size[lead] - 1] = size[lead]
        return lengths

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids and bounds of each text."""
        normal = [self.normalizer.normalize(t.encode()) for t in texts]
        inputs = [out.decode() for out, _ in normal]
        for ids, text, (_, source) in zip(self.pieces.encode(inputs, num_threads=1), inputs, normal, strict=True):
            ids = np.array(ids, np.int32)
            ends = np.cumsum(self._lengths(ids, text), dtype=np.int64)
            yield ids, source[np.concatenate([[0], ends])].astype(np.int32)

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.whole.decode([i.tolist() for i in ids], num_threads=1) if ids else []


@cache
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for all batches of a Python worker."""
    return PieceEncoder(model)


def _lists(arrays: Sequence[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *arrays]), kind, safe=False))


def _each(column: pa.ListArray) -> list[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.split(values, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))[:-1])


def _encode(model: bytes, decoded: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_parts(batch, pc.binary_length(batch.column("text")), CHARS_AT_ONCE):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                ids, bounds = zip(*encoder(model).encode(texts), strict=True)
                out = {"id": rows.column("id"), "ids": _lists(ids, pa.int32()), "bounds": _lists(bounds, pa.int32())}
                if decoded:
                    out["decoded"] = pa.array(encoder(model).decode(list(ids)), pa.string())
                yield pa.RecordBatch.from_pydict(out)
    return run


def encode_pieces(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text",
                  decoded: bool = False) -> DataFrame:
    """``key``, ``ids`` and ``bounds`` of every text under a serialised ``model``, without begin or end ids.

    With ``decoded`` also the text that the ids decode to.
    """
    columns = f"id {documents.schema[key].dataType.simpleString()}, ids array<int>, bounds array<int>"
    return (documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(_encode(model, decoded), columns + ", decoded string" * decoded).withColumnRenamed("id", key))


def decode_pieces(encoded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``decoded``, the text of the ids of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_parts(batch, pc.list_value_length(batch.column("ids")), CHARS_AT_ONCE):
                yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "decoded": pa.array(
                    encoder(model).decode(_each(rows.column("ids"))), pa.string())})

    return (encoded.select(F.col(key).alias("id"), F.col(ids).alias("ids"))
            .mapInArrow(run, f"id {encoded.schema[key].dataType.simpleString()}, decoded string")
            .withColumnRenamed("id", key))
