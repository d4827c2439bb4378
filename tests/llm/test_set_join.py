"""Near-duplicate texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from clicklab.llm import set_join
from clicklab.llm.set_join import near_duplicates


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width: int, percent: int):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets)


def corpus(words):
    rng = random.Random(5)
    rows = []
    for g in range(12):
        base = words(rng.choice([3, 40, 120, 300]), g)
        for _ in range(rng.choice([1, 3, 20])):
            text = list(base)
            for _ in range(rng.randint(0, 3 + len(text) // 60)):
                text[rng.randrange(len(text))] = rng.choice(["new", "other", "word"])
            rows.append(" ".join(text))
    passage = " ".join(words(60, 99))
    rows += [passage + " " + " ".join(words(150, 200 + k)) for k in range(30)]      # a shared passage only
    rows += [None, "", " \t\n", "One", "one", "ONE ", "É x", "é x", rows[0].upper(), "a " * 3000]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("width,percent,cell", [(4, 85, None), (5, 80, None), (4, 85, 2_000)])
def test_equals_a_comparison_of_all_pairs(spark, words, monkeypatch, width, percent, cell):
    if cell:                                    # groups larger than a cell meet in parts
        monkeypatch.setattr(set_join, "CELL_SHINGLES", cell)
    rows = corpus(words)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, width=width, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, width, percent)


def test_odd_tables(spark):
    schema = "doc_id long, text string, n int, rep string, component string, keys string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d e f", 1, "x", None, None), (3, "a b c d e f", 1, "x", None, None),
            (7, "a b c d e f", None, None, "y", "z"), (None, "a b c d e f", 1, None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(3, 2, 3), (3, 2, 3), (7, 2, 3)]
