"""WARC archives of web pages: a writer and a sequential reader.

Every record is a gzip member of its own, so that a reader can start at any of
them.  Pages whose payload another page already holds are stored as revisits, with
the headers of the response alone.  Archives are files in a folder that all
executors share; a table written by Spark names those that are complete, so what a
lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.session import new_subdir, written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_READ = 1 << 16


class BadRecord(ValueError):
    """An archive breaks off, is framed wrongly or fails a digest."""


def digest(data: bytes) -> str:
    """SHA-1 in base32, as WARC headers hold it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; Spark's names of a scheme are translated to Arrow's.

    Tasks reach S3 with the credentials that Arrow finds in their environment.
    """
    for scheme in ("s3a:", "s3n:"):
        if path.startswith(scheme):
            path = "s3:" + path.removeprefix(scheme)
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(kind: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response, or with a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    target = "".join(c for c in url or "" if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if kind == "revisit":
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a stream, unpacked a little at a time."""
    data = stream.read(_READ)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data:
                raise BadRecord("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(_READ)
        yield b"".join(parts)
        data = data or stream.read(_READ)


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        raise BadRecord("a header block has no end")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def parse(data: bytes) -> dict:
    """The fields of one record, checked against its length and digests."""
    headers, rest = _headers(data)
    size = int(headers["content-length"])
    block = rest[:size]
    if not data.startswith(b"WARC/") or len(block) < size or rest[size:] != b"\r\n\r\n":
        raise BadRecord("a record has another length than it says")
    http, payload = _headers(block)
    checked = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (headers["warc-type"] == "response")
    for name, content in checked:
        if headers[name] != f"sha1:{digest(content)}":
            raise BadRecord(f"{name} does not match")

    def page(name: str) -> int | None:
        value = headers.get(name, "").strip("<>").removeprefix(_ID)
        return int(value) if value else None

    return {"page_id": page("warc-record-id"), "url": headers["warc-target-uri"], "record_type": headers["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_bytes": int(http["content-length"]),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "payload": payload if headers["warc-type"] == "response" else None}


def write_archives(pages: DataFrame, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per page and return the complete archives: ``path`` and ``records``.

    ``pages`` needs ``page_id`` (integer), ``url`` and ``html``; a NULL html is an empty
    payload.  Of pages with equal payloads, that with the smallest page_id is the
    response and the others are revisits of it.  Rows that repeat this page_id with
    the same payload are responses as well, as are pages without a page_id.  An archive
    is closed once it holds ``archive_bytes``.
    """
    folder = new_subdir(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, out, size, count = "", None, 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first_id"))):
                page_id, url, html, first_id = row
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                again = page_id is not None and first_id is not None and page_id != first_id
                data = record("revisit" if again else "response", page_id, url, (html or "").encode("utf-8", "surrogatepass"),
                              first_id if again else None, date)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    key = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    copied = written(pages.select("page_id", key.alias("_payload")).groupBy("_payload").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("_last")).filter("first_id < _last").drop("_last"), "copied-pages")
    return written(pages.withColumn("_payload", key).join(copied, "_payload", "left").drop("_payload").mapInArrow(
        run, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives that the column ``path`` names, one task per archive at a time.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``payload`` (NULL for revisits).  A
    damaged archive stops the job with BadRecord.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _open(path)
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for data in members(stream):
                        rows.append(parse(data))
                        size += len(data)
                        if size > 1 << 24 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # The list is short but its files are large: each goes to a partition of its own.
    numbered = archives.select("path", (F.row_number().over(Window.orderBy("path")) - 1).cast("int").alias("_n"))
    dealt = numbered.repartitionById(max(1, archives.count()), F.col("_n"))
    return dealt.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                 "payload_digest string, payload binary")
