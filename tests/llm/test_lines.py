"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import math
import random

import pytest

from clicklab.llm import lines
from clicklab.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, pos int, line string, dropped_lines string"


def near(a: str, b: str) -> bool:
    """Whether the edit distance is within what the longer line's length allows."""
    n = max(len(a), len(b))
    k = max(1, min(n // 20, math.isqrt(n // 5)))
    if abs(len(a) - len(b)) > k:
        return False
    row = {j: j for j in range(k + 1)}
    for i, x in enumerate(a, 1):
        new = {}
        for j in range(max(0, i - k), min(len(b), i + k) + 1):
            new[j] = i if j == 0 else min(row.get(j, n) + 1, new.get(j - 1, n) + 1, row.get(j - 1, n) + (x != b[j - 1]))
        row = new
        if min(row.values()) > k:
            return False
    return row[len(b)] <= k


def brute_force(rows):
    seen, out = [], []
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < lines.MIN_CHARS or not any(near(line, s) for s in seen):
                kept.append(line)
            if len(line) >= lines.MIN_CHARS:
                seen.append(line)
        dropped = len((text or "").split("\n")) - len(kept)
        out.append((i, None if text is None else "\n".join(kept), dropped))
    return out


@pytest.mark.parametrize("crowd", [20, 0])
def test_equals_a_comparison_of_all_lines(spark, words, monkeypatch, crowd):
    monkeypatch.setattr(lines, "CROWD", crowd)
    rng = random.Random(4)
    pool = [" ".join(words(rng.randint(4, 40), k)) for k in range(40)] + ["}", "", "short line", "ä" * 25]
    pool += [f"the common start of very many lines {k:04d}" for k in range(60)]

    def edited(line: str) -> str:
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 6, 8])):
            at = rng.randrange(len(line) + 1)
            line = line[:at] + rng.choice(["", "x", "é"]) + line[at + rng.randint(0, 1):]
        return line

    rows = [(i, "\n".join(edited(rng.choice(pool)) for _ in range(rng.randint(1, 9)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, "\n\n"), (83, rows[3][1]), (84, "a line that ends with a break\n")]
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], SCHEMA)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "pos", "line", "dropped_lines", "dropped_chars"]
    assert sorted((r.doc_id, r.text, r.dropped_lines) for r in got.collect()) == brute_force(rows)


def test_a_changed_word_or_number_is_a_repeat(spark, words):
    text = words(30, 1)
    first, word, number = (" ".join(text[:9] + [w] + text[9:]) for w in ("2017 house", "2017 mouth", "2039 house"))
    other = " ".join(text[:5] + words(8, 2) + text[13:])
    docs = spark.createDataFrame([(k, t, 1, "x", "y") for k, t in enumerate((first, word, number, other))], SCHEMA)
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [first, "", "", other]


def test_common_ends_are_not_compared(spark, words):
    text = " ".join(words(400, 1))
    at = len(text) // 3
    pairs = [(text, text[:at] + "xyz" + text[at + 5:]), (text, text), (text, text[:at]), ("ä" * 70, "ä" * 64), ("", text), ("ab", "ba")]
    pairs = spark.createDataFrame([(k, *p, *p) for k, p in enumerate(pairs)], "k int, a string, b string, x string, y string")
    got = (lines._without_common_ends(pairs, "x", "y")
           .selectExpr("levenshtein(a, b) = levenshtein(x, y)", "length(x)", "length(y)").toDF("same", "x", "y").orderBy("k").collect())
    assert all(r.same for r in got)
    assert max(got[0].x, got[0].y) < len(text) / 8


def test_very_long_lines(spark, words):
    # Comparing two such lines from end to end would take minutes.
    text = " ".join(words(60_000, 1))
    docs = spark.createDataFrame([(k, t, 1, "x", "y") for k, t in enumerate((text, text[:99_999] + "#" + text[100_001:]))], SCHEMA)
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [text, ""]


def test_odd_tables(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    line = "a line that is long enough"
    rows = [(None, line, None, None, None), (1, line, None, None, None), (1, line, None, None, None), (2, "b\n" + line, None, None, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (1, ""), (1, ""), (2, "b")]
