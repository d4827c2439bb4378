"""Token counts and pre-tokens against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from clicklab.llm.pretokens import pre_tokens
from clicklab.llm.token_counts import with_token_count

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "a", " a", "a ", "  a  b\n\n c \n d", "\n", " \n", "日本語テスト漢字", "😀 x 🤖\t\ttab", "a" * 3000, "x▁ y", "\x00\x01",
       " " * 50 + "x", "\r\nfoo\r\n", "<s> </s><unk> <0x0A>", "a\x85  b\x1c  c \xa0 d"]


def texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ODD + ["".join(rng.choices(" \n abcdeéü漢字.,-_=:/\t\x85\xa0\x1c▁", k=rng.randint(1, 80))) for _ in range(n)]


def test_parts_spell_the_texts():
    rows = [None, *texts(200)]
    (parts,) = pre_tokens(pa.array(rows))
    assert len(set(parts.distinct)) == len(parts.distinct) and all(p[0] in " \n" for p in parts.distinct)
    spelt = ["".join(parts.distinct[k] for k in parts.index[a:b]) for a, b in zip(parts.offsets, parts.offsets[1:])]
    assert spelt == [" " + t if t else "" for t in rows]


def test_equals_the_library(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    rows = [None, *texts(2000), *(r.text for r in table.collect()), "many words " * 900_000, "a" * 1_000_000]
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_tokens string")
    got = with_token_count(docs, MODEL)
    assert got.columns == ["doc_id", "text", "n_tokens"]
    assert [r.n_tokens for r in got.orderBy("doc_id").collect()] == [len(library.encode(t or "")) for t in rows]
    assert with_token_count(docs.limit(0), MODEL).count() == 0


def test_refuses_a_model_whose_pieces_reach_over_words(spark, tmp_path):
    pieces = [(b"<unk>", 2), ("▁".encode(), 1), ("a▁b".encode(), 1), (b"a", 1), (b"b", 1)]

    def field(number: int, value) -> bytes:
        """A field of a protocol-buffer message."""
        return bytes([number << 3, value]) if isinstance(value, int) else bytes([number << 3 | 2, len(value)]) + value

    (tmp_path / "own.model").write_bytes(b"".join(field(1, field(1, p) + field(3, k)) for p, k in pieces))
    with pytest.raises(Exception, match="reach over"):
        with_token_count(spark.createDataFrame([("a b",)], "text string"), str(tmp_path / "own.model")).collect()
