"""SentencePiece ids and texts against the SentencePiece library."""

from __future__ import annotations

import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from clicklab.llm.pieces import PieceModel, with_pieces, with_round_trip, with_text

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "a", " a", "a ", "  a  b\n\n c \n d", "\n", " \n", "日本語テスト漢字", "😀 x 🤖\t\ttab", "a" * 3000, "ab" * 900,
       "x▁y", "\x00\x01", "12,3 4", " " * 50 + "x", "\r\nfoo\r\n", "-" * 700 + "=" * 900]


def texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ODD + ["".join(rng.choices(" \n abcdeéü漢字.,-_=:/\t", k=rng.randint(1, 80))) for _ in range(n)]


def field(number: int, value) -> bytes:
    """A field of a protocol-buffer message."""
    if isinstance(value, int):
        return bytes([number << 3, value])
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    size = bytes([len(value)]) if len(value) < 128 else bytes([len(value) & 127 | 128, len(value) >> 7])
    return bytes([number << 3 | 2]) + size + value


@pytest.mark.parametrize("spelt", [True, False])
def test_unigram_model(spelt):
    """A small model made up here, with and without pieces for single bytes."""
    rng, pieces = random.Random(2), [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256 * spelt)]
    pieces += [(p, -rng.uniform(1, 12), 1) for p in sorted(
        {"▁", *"abcdeé", *("▁" * rng.randint(0, 1) + "".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300))})]
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    data += field(2, field(3, 1) + (b"\x98\x02\x01" if spelt else b""))
    data += field(3, field(1, b"identity") + field(3, 1) + field(4, 0))
    library, model = SentencePieceProcessor(model_proto=data), PieceModel(data)
    for text in texts(500):
        own = [i for ids in model.encode_words([w.replace(" ", "▁") for w in model.words(text)]) for i in ids.tolist()]
        # Ways of equal score, such as "aa a" and "a aa", are told apart by rounding only.
        theirs = library.encode(text)
        assert library.decode(own) == library.decode(theirs) and len(own) == len(theirs), text
        assert abs(sum(map(library.get_score, own)) - sum(map(library.get_score, theirs))) < 1e-3, text


def test_equals_the_library(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    rows = texts(500) + [r.text for r in table.collect()] + [None]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(rows)], "doc_id long, text string, token_ids string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    encoded = with_pieces(docs, MODEL)
    for r in with_text(encoded, MODEL, text_col="back").collect():
        assert r.token_ids == library.encode(r.text or ""), r.text
        assert r.back == library.decode(r.token_ids), r.text
    both = with_round_trip(docs, MODEL, back_col="ids").orderBy("doc_id").collect()
    assert [(r.token_ids, r.ids) for r in both] == [(library.encode(t or ""), library.decode(library.encode(t or ""))) for t in rows]
    assert with_pieces(docs.limit(0), MODEL).count() == 0
