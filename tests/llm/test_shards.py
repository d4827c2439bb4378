"""Shards: near equal sizes, whole groups of equal texts, gapless slots, same again."""

from __future__ import annotations

import zlib
from collections import defaultdict

from clicklab.llm import shards
from clicklab.llm.shards import balanced_shards

SCHEMA = "doc_id long, text string, size string, shard string, key string"


def test_sizes_groups_and_slots(spark, words, monkeypatch):
    monkeypatch.setattr(shards, "CELL_ROWS", 50)
    texts = [" ".join(words(1 + k * 37 % 400, k)) for k in range(900)]
    texts += ["a copy of little weight"] * 300 + [" ".join(words(300, 1))] * 500 + [None, "", "é"]
    rows = [(i, t, None, "x", None) for i, t in enumerate(texts)]
    got = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows]
    total, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        total[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert sorted(total) == list(range(8))
    assert max(total.values()) < 1.02 * min(total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only the text that outweighs a shard is spread.
    assert {t for t, h in homes.items() if len(h) > 1} == {texts[1200]}
    again = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_odd_tables(spark):
    assert balanced_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, None)] * 2 + [(1, "a", None, None, None)] * 3
    got = balanced_shards(spark.createDataFrame(rows, SCHEMA), shards=2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
