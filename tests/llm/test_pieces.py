"""Piece encoding against the sentencepiece library, with its spans, and odd rows."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shopstream.llm.pieces import Normalizer, PieceEncoder, decode_pieces, encode_pieces
from shopstream.llm.queries import piece_model

PARTS = [*"abc  \t\n▁éß漢🧿½ﬁ㍿ｶﾞ́　 %$AB12", "the ", "  ", " ̈", "株", "\x00", " ", "ǻ"]


def texts(n: int) -> list[str]:
    rng = random.Random(n)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n)]


def test_ids_spans_and_texts_are_those_of_the_library():
    encoder, library = PieceEncoder(piece_model()), SentencePieceProcessor(model_proto=piece_model())
    given = texts(1500)
    for text, (ids, bounds) in zip(given, encoder.encode(given), strict=True):
        assert ids.tolist() == library.encode(text)
        assert list(zip(bounds[:-1], bounds[1:], strict=True)) == [
            (p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("thin_out", [False, True])
@pytest.mark.parametrize("mark", [False, True])
def test_normalisation_and_its_alignment_are_those_of_the_library(rule, thin_out, mark):
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=mark, remove_extra_whitespaces=thin_out,
                                      escape_whitespaces=mark)
    own = Normalizer(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    for text in texts(700):
        out, source = own.normalize(text.encode())
        characters = np.cumsum([0, *(len(c.encode()) for c in text)])
        starts = np.cumsum([0, *(len(c.encode()) for c in out.decode())])
        assert (out.decode(), np.searchsorted(characters, source[starts]).tolist()) == library.normalize(
            text, with_offsets=True)


def test_every_row_is_encoded_and_decoded(spark):
    given = [(1, "Hello  world\n", 0), (2, None, 0), (3, "", 0), (None, "é", 0), (1, "Hello  world\n", 0), (4, "wörd " * 300_000, 0)]
    docs = spark.createDataFrame(given, "doc_id long, text string, ids int").repartition(2)
    encoded = encode_pieces(docs, piece_model(), decoded=True)
    expected = sorted(((i, t or "") for i, t, _ in given), key=str)
    got = encoded.collect()
    assert sorted(((r.doc_id, r.decoded) for r in got), key=str) == expected
    assert sorted(map(tuple, decode_pieces(encoded, piece_model()).collect()), key=str) == expected
    assert all(r.bounds[-1] == len(r.decoded.encode()) and len(r.bounds) == len(r.ids) + 1 for r in got)
    assert decode_pieces(encode_pieces(docs.limit(0), piece_model()), piece_model()).count() == 0
