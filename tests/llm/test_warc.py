"""WARC archives: an exact round trip of the pages."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from clicklab.llm.warc import read_captures, write_warc

SCHEMA = "page_id long, url string, html string, id string, digest string"


@pytest.mark.parametrize("payload", [True, False])
def test_round_trip(spark, tmp_path, payload):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20, "x" * 100
    pages = [(1, "http://a.example/x?y=1", "short"), (2, "http://a.example/b c\r\nX: y", "short"), (3, None, long),
             (9, "http://[bad", long), (4, "é", long), (-5, "http://b.example", other), (6, "", other), (7, "u", other[1:]),
             (8, "u", other[1:]), (10, "u", None), (11, "u", ""), (12, "u", "z" * 3_000_000)]
    table = spark.createDataFrame([(*p, None, "x") for p in pages], SCHEMA).repartition(3)
    archives = write_warc(table, f"file://{tmp_path}/warc")
    captures = read_captures(spark, archives, payload).collect()
    want = {}
    for page, _, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        again = len(data) >= 100 and first != page
        want[page] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
        found = next(c for c in captures if c.page_id == page)
        if payload:
            assert found.response.payload == (None if again else data)
        assert found.request.head.startswith("GET /") and found.metadata is not None
    assert len(captures) == len(pages)
    assert want == {c.page_id: (c.response.payload_bytes, c.response.payload_digest, c.response.type,
                                c.response.refers_to_page) for c in captures}
    with gzip.open(archives.first().uri.removeprefix("file://")) as f:      # any gzip reader reads the archive
        assert f.read(8) == b"WARC/1.1"


def test_odd_tables(spark, tmp_path):
    assert read_captures(spark, write_warc(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/none")).count() == 0
    rows = [(None, "u", "a", None, None), (1, "u", "b" * 200, None, None), (1, "u", "b" * 200, None, None)]
    got = read_captures(spark, write_warc(spark.createDataFrame(rows, SCHEMA), f"file://{tmp_path}/odd")).collect()
    assert [(c.page_id, c.response.type) for c in got] == [(1, "response")]
