"""Token links of two tokenizers against a comparison of all byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicklab.llm import alignment
from clicklab.llm.alignment import Alignment, Incidence, TokenPair, align_tokens

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "a", "  a  b\n\n c \n d", "日本語テスト漢字 ab", "😀 x 🤖\t\ttab", "a" * 300, "x▁y is not spelt", "\x00\x01",
       "<|endoftext|> <s> text", "naïve façade", "a" * 300]


def spans(ids: list[int], spelt: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(spelt[i])))
        at = out[-1][2]
    return out


def brute_force(texts: list[str | None]) -> list[tuple]:
    a_library, b_library = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    a_library.encode_special_tokens = True
    with open(A_FILE, "rb") as a, open(B_FILE, "rb") as b:
        pair = TokenPair(a.read(), b.read())
    found = []
    for text in texts:
        a = spans(a_library.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes) if text else []
        b = spans(b_library.encode(text), pair.b_bytes) if text else []
        if any(b"".join(spelt[i] for i, *_ in x) != (" " + text).encode() for x, spelt in ((a, pair.a_bytes), (b, pair.b_bytes)) if text):
            a = b = []
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[i for i, s, e in x if lo <= s < hi] for x in (a, b)] for lo, hi in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        found.append((len(a), len(b), groups, links))
    count = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, len(groups), sum(len(a) * len(b) for a, b in groups), len(links), sum(count[x] == most[x[1]] for x in links),
             sum(count[x] for x in links), ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups))
            for n_a, n_b, groups, links in found]


def test_blocks_have_the_same_links(monkeypatch):
    with open(A_FILE, "rb") as a, open(B_FILE, "rb") as b:
        pair = TokenPair(a.read(), b.read())
    *ids, _ = pair.encode([" " + t for t in ODD if t] * 3)
    whole = Alignment(pair, *ids)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 7)
    parts = Alignment(pair, *ids)
    assert all((getattr(whole, k) == getattr(parts, k)).all() for k in ("rows", "columns", "group_links"))


@pytest.mark.parametrize("common", [1e-6, 0.01, 1.0])
def test_equals_a_comparison_of_byte_ranges(spark, common):
    rng = random.Random(3)
    words = "the of token tokenizer unbelievable 12345 3.14 don't straße señor\n\n \t == // naïveté 漢字 zxqj".split(" ")
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = align_tokens(docs, A_FILE, B_FILE, common=common)
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == brute_force(texts)


def test_a_table_without_tokens(spark):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in align_tokens(docs, A_FILE, B_FILE).collect()] == [(0,) * 7 + ("",)] * 2
    assert align_tokens(docs.limit(0), A_FILE, B_FILE).count() == 0


def test_products_equal_those_of_full_matrices():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a_sizes, b_sizes = rng.multinomial(30, np.ones(8) / 8), rng.multinomial(30, np.ones(11) / 11)
        a, b = Incidence.of(a_sizes, np.arange(30)), Incidence.of(b_sizes, np.arange(30))
        full = [np.zeros((len(s), 30), int) for s in (a_sizes, b_sizes)]
        for x, m in zip((a, b), full):
            m[x.rows(), x.columns] = 1
        product, got = a.times(b.transposed(30)), np.zeros((8, 11), int)
        got[product.rows(), product.columns] = product.counts
        assert (got == full[0] @ full[1].T).all()
