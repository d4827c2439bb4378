"""Mixing: targets against a plain loop, taken words near them, whole documents."""

from __future__ import annotations

import random
from collections import defaultdict

from clicklab.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, mix string, key string"


def plain_targets(sizes: dict, weights=(3, 1, 2), percent=150, repeats=2) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, target, free = sum(sizes.values()) * percent / 100, dict.fromkeys(names, 0.0), set(names)
    while budget > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += budget * weight[s] / total
        budget = sum(max(0.0, target[s] - repeats * sizes[s]) for s in free)
        for s in [s for s in free if target[s] >= repeats * sizes[s]]:
            target[s] = repeats * sizes[s]
            free.discard(s)
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    sources = ["hot"] * 2000 + ["b", "é", "Z", None, "", "tiny"] * 60
    rows = [(i, " ".join(["w"] * min(4000, int(rng.lognormvariate(4, 1)))), s, "x", "y", None)
            for i, s in enumerate(sources)]
    rows += [(9000, None, "b", None, None, None), (9001, " \t", "blank", None, None, None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "source", "size", "mix.*").toDF(
        "doc_id", "source", "other", "size", "source_size", "target", "taken").collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"])
    want = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + r.target)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 0.01 * sizes[s], (s, taken[s], want[s], sizes[s])


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b", None, None, None, None), (1, "a b", None, None, None, None)] * 2
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.mix["size"], r.mix.source_size, r.mix.target) for r in got} == {(2, 8, 12.0)}
    assert sum(r.mix.taken for r in got) == 12
