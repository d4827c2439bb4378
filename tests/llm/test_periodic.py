"""Periodic runs against a comparison of all words at all distances."""

from __future__ import annotations

import random

from clicklab.llm.periodic import strongest_run, with_periodic_runs, word_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - first + period
            if length >= max(24, 3 * period):
                found.setdefault((first - period, length), period)     # the smallest comes first
            at += 1
    return sorted((*stretch, period) for stretch, period in found.items())


def repetitive(rng: random.Random) -> list[str]:
    words, n = [], rng.choice([10, 60, 200, 400])
    while len(words) < n:
        words += rng.choices("aaabc", k=rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 33, 64])) * rng.randint(1, 12)
        words += words[-rng.randint(1, 60):] * rng.randint(0, 4)
    return words


def test_equals_a_comparison_at_all_distances():
    rng = random.Random(5)
    texts = [repetitive(rng) for _ in range(400)]
    runs = [word_runs(words) for words in texts]
    assert runs == [brute_force(words) for words in texts] and sum(map(len, runs)) > 400


def test_one_word_fills_a_long_text():
    assert word_runs(["la"] * 100_000) == [(0, 100_000, 1)]


def test_collapsed_texts_and_odd_rows(spark):
    chorus = " ".join(f"w{k}" for k in range(9))
    rows = [(1, f"start\t{chorus} {chorus}\n{chorus}  w0 w1 end", "x"), (2, "no run here ", "x"), (3, "", "x"),
            (None, None, None), (2, " ".join(["ha"] * 30 + ["x"] + ["a", "b"] * 12), "x"), (4, "ha " * 23, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = with_periodic_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    found = {r.text: ([tuple(run) for run in r.runs], r.collapsed) for r in got.collect()}
    assert found == {rows[0][1]: ([(1, 29, 9)], f"start {chorus} end"), rows[1][1]: ([], "no run here"), "": ([], ""),
                     None: ([], ""), rows[4][1]: ([(0, 30, 1), (31, 24, 2)], "ha x a b"), rows[5][1]: ([], ("ha " * 23).strip())}
    best = got.select("text", strongest_run("runs").alias("r")).where("r is not null").collect()
    assert {r.text: tuple(r.r) for r in best} == {rows[0][1]: (1, 29, 9), rows[4][1]: (0, 30, 1)}
    assert with_periodic_runs(docs.limit(0)).count() == 0
