"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def after_dedup(spark, texts):
    """(id, text) of what the line stage and the near-duplicate stage leave."""
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)
    lines = pipeline.drop_lines(spark, docs, "")
    left = pipeline.keep_one_of_near_duplicates(spark, lines, "")
    assert left.columns == list(pipeline.COLUMNS)
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)


def test_every_repeated_line_goes(spark, words):
    a, b, c = (" ".join(words(12, k)) for k in range(3))
    texts = [(1, f"{a}\n{b}"), (2, f"{b}\nshort end"), (3, f"{c}\n{c}\n{c}"), (4, f"{b}\n \n{a}")]
    assert after_dedup(spark, texts) == [(1, f"{a}\n{b}"), (2, "short end"), (3, c)]


def test_one_of_an_original_and_its_copies_remains(spark, words):
    stock, *own = (" ".join(words(20, k)) for k in range(6))
    other, new = (" ".join(words(20, k)) for k in (10, 11))
    original = "\n".join([stock, *own, "the end"])
    near = "\n".join([stock, *own, "the end", new[:60]])
    texts = [(1, f"{stock}\n{other}"), (2, original), (3, original), (4, near)]
    assert after_dedup(spark, texts) == [(1, f"{stock}\n{other}"), (2, "\n".join([*own, "the end"]))]


def test_what_is_left_of_two_documents_is_compared_too(spark, words):
    stock = [" ".join(words(30, k)) for k in range(2)]
    body = words(60, 5)
    texts = [(1, stock[0]), (2, stock[1]), (3, stock[0] + "\n" + " ".join(body)),
             (4, stock[1] + "\n" + " ".join(body[:-1] + words(4, 6)))]
    assert [i for i, _ in after_dedup(spark, texts)] == [1, 2, 3]


def test_null_and_repeated_ids(spark, words):
    a, b, c = (" ".join(words(12, k)) for k in range(3))
    texts = [(None, a), (None, b), (1, c), (1, c), (1, "another"), (2, None)]
    assert after_dedup(spark, texts) == sorted([(None, a), (None, b), (1, c), (1, "another"), (2, None)], key=repr)
