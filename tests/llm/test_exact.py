"""Exact duplicates against a plain grouping of the rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicklab.llm.exact import exact_duplicates

SCHEMA = "doc_id long, text string, hash string, keep_id string"


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text).cast("string")])
def test_equals_a_plain_grouping(spark, content_hash):
    """Also with a hash that gives many different texts the same value."""
    texts = ["same"] * 40 + ["Same", "same ", "sane", None, "", "é", "é", "x" * 200_000, "x" * 200_000]
    rows = [(i, t, "h", None) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), content_hash=content_hash)
    assert sorted(map(tuple, got.collect())) == want


def test_odd_tables(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a", None, None), (2, "a", None, None), (2, "a", None, None), (None, "b", None, None)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).drop("text_sha256").collect()
    assert sorted(map(tuple, got), key=repr) == [
        (2, 2, 3, True), (2, 2, 3, True), (None, 2, 3, False), (None, None, 1, True)]
