"""Quality scores: accuracy on texts that the model has not seen, and odd tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from clicklab.llm.quality import fit_quality, with_quality

SCHEMA = "doc_id long, text string, quality int, score string, draw string, label string"


@pytest.fixture(scope="module")
def labelled(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    return spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")


def test_held_out_accuracy(labelled):
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    scored = with_quality(labelled.where(~seen), fit_quality(labelled.select('doc_id', 'text'), labelled.where(seen).select('doc_id', 'quality')))
    by_label = {r.quality: r for r in scored.groupBy("quality").agg(
        F.avg((F.col("score") >= 0.5).cast("int")).alias("good"), F.avg("score").alias("score")).collect()}
    assert by_label[1].good > 0.97 and by_label[0].good < 0.1
    assert by_label[1].score > 0.9 and by_label[0].score < 0.2           # calibrated


def test_odd_tables(spark):
    rows = [(1, None, 1, None, None, None), (None, "", 0, "x", None, None), (2, "a" * 100_000, 7, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for table in (docs, docs.limit(0)):                      # no text of both kinds
        assert {r.score for r in with_quality(docs, fit_quality(docs, table)).collect()} <= {0.5, 1 / 3}
    few = spark.createDataFrame([(k, f"text {k} {'!' * 9 * (k % 2)}", k % 2, None, None, None) for k in range(12)], SCHEMA)
    assert all(0 <= r.score <= 1 for r in with_quality(docs, fit_quality(few, few)).collect())
    assert with_quality(docs.limit(0), fit_quality(few, few)).count() == 0


def test_every_part_of_a_long_text_counts(spark, words):
    """The two kinds differ only in the last tenth of their long texts."""
    start = " ".join(words(9000, 1))
    kinds = [words(300, 2), words(300, 3)]

    def ending(k: int) -> str:
        draw = random.Random(k)
        return " ".join(draw.choice(kinds[k % 2]) for _ in range(1000))

    docs = spark.createDataFrame([(k, start + " " + ending(k), k % 2) for k in range(60)], "doc_id long, text string, quality int")
    model = fit_quality(docs, docs)
    new = spark.createDataFrame([(k, ending(k)) for k in range(60, 80)], "doc_id long, text string")
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in with_quality(new, model).collect())
