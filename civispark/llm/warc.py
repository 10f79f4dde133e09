"""WARC archives of page captures, written and read back as transactions.

A capture is three records: the request, the response (or a revisit, if an equal
payload is already archived) and metadata. Request and metadata name the
response's record in ``WARC-Concurrent-To``; reading joins them on it and returns
one nested row per capture. Every record is a gzip member of its own, and files
are read as streams, so memory does not grow with an archive.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm import files
from civispark.llm.workspace import stored

#: Bytes from which an equal payload is archived once, and bytes after which a new file is begun.
REVISIT_BYTES, FILE_BYTES = 1000, 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, type string, concurrent_to string, target_uri string, payload_digest string, payload_bytes long, fields map<string, string>"


def _record(kind: str, own: str, block: bytes, **headers: str | None) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": own, "Content-Length": str(len(block))}
    named |= {k.replace("_", "-"): v for k, v in headers.items() if v is not None}
    # a header ends with its line, so line breaks and per cent signs in values are escaped
    lines = "".join(f"{k}: {re.sub('[%\r\n]', lambda m: f'%{ord(m[0]):02X}', v) if k == 'WARC-Target-URI' else v}\r\n" for k, v in named.items())
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _capture(page: int | None, url: str | None, html: str | None, digest: str, original: int | None) -> bytes:
    payload = (html or "").encode()
    response, now = f"<urn:uuid:{uuid.uuid4()}>", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    shared = {"WARC_Date": now, "WARC_Target_URI": url}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digests = {"WARC_Payload_Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}", "Content_Type": "application/http;msgtype=response"}
    if original is None:
        main = _record("response", response, head + payload, **shared, **digests)
    else:
        main = _record("revisit", response, head, **shared, **digests, WARC_Profile=_PROFILE)
    request = _record("request", f"<urn:uuid:{uuid.uuid4()}>", b"GET / HTTP/1.1\r\n\r\n", **shared, WARC_Concurrent_To=response, Content_Type="application/http;msgtype=request")
    fields = {"page-id": page, "payload-bytes": len(payload), "refers-to-page": original}
    about = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()
    return request + main + _record("metadata", f"<urn:uuid:{uuid.uuid4()}>", about, **shared, WARC_Concurrent_To=response, Content_Type="application/warc-fields")


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; returns the complete files (column ``file``).

    Of equal payloads of at least ``REVISIT_BYTES`` the one with the largest page_id
    is a response and the others revisit it. Rows without a page_id never serve as
    the original. A task that is repeated writes new files, and only those returned count.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    repeated = pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    rows = pages.join(repeated.select("digest", "original"), "digest", "left").select("page_id", "url", "html", "digest", original)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, size = None, "", 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.create(folder, name)
                size += out.write(_capture(*(x.as_py() for x in row))) or 0
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    return stored(spark, rows.mapInArrow(written, "file string"), "archives")


def _headers(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode("utf-8", "replace").partition(":") for line in lines)}


def read_records(stream) -> Iterator[tuple]:
    """The records of an archive in order, as in ``_RECORD``; payloads are hashed piece by piece."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        left, kind, fields = int(head.get("content-length", 0)), head.get("warc-type"), {}
        digest = size = None
        if kind == "response":
            while left > 0 and (line := stream.readline(left)).strip():
                left -= len(line)
            left, hashed, size = left - len(line), hashlib.sha1(), 0
            while left > 0 and (part := stream.read(min(left, 1 << 20))):
                hashed.update(part)
                size, left = size + len(part), left - len(part)
            digest = hashed.hexdigest()
        elif kind == "metadata":
            lines = stream.read(left).decode("utf-8", "replace").splitlines()
            fields, left = dict(x.split(": ", 1) for x in lines if ": " in x), 0
        elif "sha1:" in head.get("warc-payload-digest", ""):
            digest = b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        while left > 0 and (part := stream.read(min(left, 1 << 20))):
            left -= len(part)
        uri = re.sub("%(25|0D|0A)", lambda m: chr(int(m[1], 16)), head["warc-target-uri"]) if "warc-target-uri" in head else None
        yield head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), uri, digest, size, list(fields.items())


def read_transactions(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """One row per capture: ``request``, ``response`` (also revisits) and ``metadata``, each a record or null."""
    columns = [pa.string()] * 5 + [pa.int64(), pa.map_(pa.string(), pa.string())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = files.place(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows = []
            with system.open_input_stream(f"{path}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in read_records(stream):
                    rows.append(row)
                    if len(rows) == 5000:
                        yield _batch(rows)
                        rows = []
            yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        values = list(zip(*rows, strict=True)) or [()] * len(columns)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns, strict=True)], [c.split()[0] for c in _RECORD.split(", ") if " " in c])

    spread = archives.select("file").repartition(max(1, archives.count()), "file")
    records = stored(spark, spread.mapInArrow(read, _RECORD), "records")
    part = F.struct(*records.columns)
    main = records.where(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("id"), part.alias("response"))
    request, metadata = (records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("id"), part.alias(kind)) for kind in ("request", "metadata"))
    return main.join(request, "id", "left").join(metadata, "id", "left").select("request", "response", "metadata")
