"""WARC archives of web pages, and captures put together again from their records."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.llm.files import new_file, open_file
from clicklab.sources.scratch import Scratch

# Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("uri", pa.string()), ("head", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary())])


def _record_id(kind: str, page: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{kind}')}>"


def _record(kind: str, record_id: str, date: str, content_type: str, block: bytes, **fields: str | None) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date,
            **{"WARC-" + k.replace("_", "-"): v for k, v in fields.items() if v is not None},
            "Content-Type": content_type, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _capture(page: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> Iterator[bytes]:
    """The request, response (or revisit) and metadata records of one page."""
    uri = None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    try:
        parts = urlsplit(uri or "")
        host, path = parts.netloc, "/" + parts.path.lstrip("/") + (f"?{parts.query}" if parts.query else "")
    except ValueError:                                   # not a readable address
        host, path = "", "/"
    own = _record_id("response", page)
    yield _record("request", _record_id("request", page), date, "application/http; msgtype=request",
                  f"GET {path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(), Target_URI=uri, Concurrent_To=own)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    common = {"Target_URI": uri, "Payload_Digest": f"sha256:{digest}"}
    if first is None:
        yield _record("response", own, date, "application/http; msgtype=response", head + payload, **common)
    else:
        yield _record("revisit", own, date, "application/http; msgtype=response", head, **common,
                      Profile=PROFILE, Refers_To=_record_id("response", first))
    yield _record("metadata", _record_id("metadata", page), date, "application/warc-fields",
                  f"page-id: {page}\r\n".encode(), Target_URI=uri, Concurrent_To=own)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with new_file(uri) as out:
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("id", "url", "digest", "first")]
                for page, url, digest, first, payload in zip(*columns, batch.column("html").cast(pa.binary())):
                    for record in _capture(page, url, payload.as_py() or b"", digest, first, date):
                        out.write(record)
        yield pa.RecordBatch.from_pydict({"uri": [uri]})
    return run


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a capture for every page and return the archives' addresses (uri).

    A capture has a request, a response and a metadata record. The payload is the html
    in UTF-8; a null one is empty. Of pages with equal payloads of ``REVISIT_BYTES`` or
    more, the one with the smallest id has the response and the others are revisits of
    it, which hold no payload. Addresses are percent-encoded where a header needs it, and
    a null one is left out. Page ids name the records: rows with a null id are left out,
    and of rows that repeat an id a reader finds one capture. Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "write_warc")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = (pages.where(F.col(id_col).isNotNull())
                 .select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
                 .withColumn("digest", F.sha2("html", 256)))
    firsts = scratch.keep(rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                              .where("n > 1").drop("n"), "firsts")
    first = F.when(F.col("first") != F.col("id"), F.col("first"))
    written = rows.join(firsts, "digest", "left").withColumn("first", first).mapInArrow(_write(folder, date), "uri string")
    # The list of archives is written at once, so that reading it never writes again.
    written.write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def _records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.strip().lower()] = value.strip()
        size = int(head["content-length"])
        block = stream.read(size)
        if len(block) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['warc-record-id']} is cut short")
        yield head, block


def _parse(with_payload: bool):
    def row(head: dict[str, str], block: bytes) -> dict:
        kind, payload, size, digest = head["warc-type"], None, None, None
        if kind in ("response", "revisit"):
            first, _, payload = block.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in first.decode().split("\r\n")[1:])
            size, digest = int(fields["Content-Length"]), head["warc-payload-digest"].removeprefix("sha256:")
            if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                raise ValueError(f"record {head['warc-record-id']} is damaged")
            block = first
        return {"record_id": head["warc-record-id"], "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
                "refers_to": head.get("warc-refers-to"), "uri": head.get("warc-target-uri"), "head": block.decode(),
                "payload_bytes": size, "payload_digest": digest,
                "payload": payload if with_payload and kind == "response" else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                rows, size = [], 0
                with open_file(uri) as source, gzip.GzipFile(fileobj=source) as stream:
                    for head, block in _records(stream):
                        rows.append(row(head, block))
                        size += len(block)
                        if len(rows) >= 10_000 or size > 16_000_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
    return run


def read_captures(spark: SparkSession, archives: DataFrame, payload: bool = True) -> DataFrame:
    """One row for each capture in the archives (uri): page_id, uri and the structs
    request, response and metadata. A capture without one of them has null there.

    Requests and metadata name their response in WARC-Concurrent-To, which brings the
    three together. ``response`` has the payload's size and SHA-256, checked against the
    stored bytes, and, for a revisit, the id of the page that it refers to. ``payload``
    false leaves the payloads out of what is shuffled and returned.
    """
    n = max(1, archives.count())
    records = archives.repartition(n, "uri").mapInArrow(
        _parse(payload), "record_id string, type string, concurrent_to string, refers_to string, uri string, "
                         "head string, payload_bytes long, payload_digest string, payload binary")

    def of(kinds: tuple[str, ...], *fields: str):
        return F.first(F.when(F.col("type").isin(*kinds), F.struct(*fields)), ignorenulls=True)

    captures = (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture"))
                       .agg(F.first("uri", ignorenulls=True).alias("uri"), of(("request",), "record_id", "head").alias("request"),
                            of(("response", "revisit"), "record_id", "type", "refers_to", "head", "payload_bytes",
                               "payload_digest", "payload").alias("response"),
                            of(("metadata",), "record_id", "head").alias("metadata"))
                       .withColumn("page_id", F.regexp_extract("metadata.head", r"page-id: (-?\d+)", 1).try_cast("long")))
    scratch = Scratch(spark, "captures")
    captures = scratch.keep(captures, "captures")        # read twice below
    targets = captures.select(F.col("capture").alias("target"), F.col("page_id").alias("refers_to_page"))
    return (captures.withColumn("target", F.col("response.refers_to")).join(targets, "target", "left")
                    .select("page_id", "uri", "request",
                            F.col("response").withField("refers_to_page", F.col("refers_to_page")).alias("response"), "metadata"))
