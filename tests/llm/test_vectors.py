"""Near-duplicate embeddings against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from clicklab.llm import vectors
from clicklab.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, n string, vector string"


def brute_force(rows, cosine):
    links, comp = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    fine = [(i, np.array(v, np.float64)) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and np.any(v)]
    edges = []
    for k, (i, x) in enumerate(fine):
        for j, y in fine[:k]:
            if len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                links[i] += 1
                links[j] += 1
                edges.append((i, j))
    for _ in rows:
        for i, j in edges:
            comp[i] = comp[j] = min(comp[i], comp[j])
    return sorted((i, links[i], comp[i], comp[i] == i) for i, _ in rows)


@pytest.mark.parametrize("tile", [400_000, 800])
def test_equals_all_cosines(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE_VALUES", tile)
    monkeypatch.setattr(vectors, "BLOCK", 32)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 20))
    made = [centres[k % 30] + rng.normal(size=20) * rng.choice([0.02, 0.2, 0.3, 1]) for k in range(300)]
    made += [centres[0]] * 40 + [centres[1] * 3]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(made, 5)]
    rows += [(900, None), (901, []), (902, [0.0] * 20), (903, [1.0, None] * 10), (904, [float("nan")] * 20),
             (905, [float("inf")] * 20), (906, [1.0, 2.0]), (907, [2.0, 4.0])]
    rng.shuffle(rows := [(i, v) for i, v in rows])
    table = spark.createDataFrame([(int(i), v, "a", "b", "c") for i, v in rows], SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == brute_force(rows, 0.95)


def test_odd_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 0.0], None, None, None)] * 2 + [(None, [1.0, 0.0], None, None, None)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True)] * 2
