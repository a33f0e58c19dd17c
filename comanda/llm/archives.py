"""Web archives (WARC 1.1) of captured pages, compressed record by record.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a stream once, writes each record as a gzip member of
its own, and puts a sidecar index beside the archive: a line for each record with
its offset and length, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.files import create, open_file
from comanda.session import fresh_path, stored

#: A new archive is begun when one holds this many bytes of records.
ARCHIVE_BYTES = 1 << 30

_CHUNK = 1 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return "<urn:page:>" if page_id is None else f"<urn:page:{page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A ``response`` record with the page, or a ``revisit`` record that points at an equal one."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", url or "") or "about:blank"
    fields = [
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_name(refers_to)}",
        ]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def _header(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as it stands and by field; None at the end."""
    lines = [stream.readline()]
    while lines[-1] in (b"\r\n", b"\n"):
        lines = [stream.readline()]
    if not lines[0]:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(f"no archive record begins with {lines[0][:40]!r}")
    while lines[-1].strip():
        lines.append(stream.readline())
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:-1])
    return b"".join(lines), {k.strip().lower(): v.strip() for k, _, v in fields}


def write_archives(pages: DataFrame, folder: str | None = None, date: str | None = None) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into archives of one gzip stream each.

    Of pages with equal html the one with the largest id is stored and the
    others refer to it.  Null html is an empty payload.  Null page ids are the
    smallest; rows that repeat the stored page's id are stored as well.
    Returns ``path`` and ``records`` of each archive; an empty table gives none.
    """
    folder = folder or fresh_path(pages.sparkSession, "archives/streams")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only groups of equal pages are joined back, so most pages need no partner.
    shared = stored(
        pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "archives/shared"
    )
    marked = pages.join(shared, "digest", "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = squeeze = None
        size, count, done = 0, 0, []

        def close() -> None:
            out.write(squeeze.flush())
            out.close()
            done.append({"path": path, "records": count})

        for batch in batches:
            for row in batch.to_pylist():
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        close()
                    path, out = create(folder, ".warc.gz")
                    squeeze, size, count = zlib.compressobj(1, zlib.DEFLATED, 31), 0, 0
                revisit = row["kept"] is not None and row["page_id"] != row["kept"]
                raw = record(row["page_id"], row["url"], row["html"].encode(), row["kept"], revisit, date)
                out.write(squeeze.compress(raw))
                size, count = size + len(raw), count + 1
        if out is not None:
            close()
            yield pa.RecordBatch.from_pylist(done)

    return stored(marked.mapInArrow(write, "path string, records long"), "archives/written")


def _per_file(archives: DataFrame, handle: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``handle`` for each row of a list of files, spread evenly over tasks."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from handle(row)

    return archives.repartition(max(archives.count(), 1)).mapInArrow(each, schema)


def normalise_archives(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrite each archive in ``path`` with a gzip member for each record, and an index beside it.

    Archives may be one gzip stream or several.  Records are copied as they
    are, a piece at a time.  Returns ``path``, ``index`` and ``records``.
    """
    folder = folder or fresh_path(archives.sparkSession, "archives/members")

    def rewrite(row: dict) -> Iterator[pa.RecordBatch]:
        path, out = create(folder, ".warc.gz")
        index, sidecar = create(folder, ".idx")
        at = records = 0
        with open_file(row["path"]) as file, io.BufferedReader(gzip.GzipFile(fileobj=file), _CHUNK) as stream, out, sidecar:
            while head := _header(stream):
                squeeze = zlib.compressobj(4, zlib.DEFLATED, 31)
                out.write(squeeze.compress(head[0]))
                left = int(head[1]["content-length"])
                while left:
                    piece = stream.read(min(left, _CHUNK))
                    if not piece:
                        raise ValueError(f"{row['path']} ends within a record")
                    left -= len(piece)
                    out.write(squeeze.compress(piece))
                out.write(squeeze.compress(b"\r\n\r\n") + squeeze.flush())
                size = out.tell() - at
                sidecar.write(f"{at} {size} {head[1].get('warc-type')} {head[1].get('warc-record-id')}\n".encode())
                at, records = at + size, records + 1
        yield pa.RecordBatch.from_pylist([{"path": path, "index": index, "records": records}])

    return stored(_per_file(archives.select("path"), rewrite, "path string, index string, records long"), "archives/normalised")


def read_record(file, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Fields and block of the record that an index line points at."""
    file.seek(offset)
    stream = io.BytesIO(gzip.decompress(file.read(length)))
    _, fields = _header(stream)
    return fields, stream.read(int(fields["content-length"]))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read normalised archives through their indexes: a row for each record.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``; size and digest are those of the full payload, also for a
    revisit.  A stored payload that does not fit its digest raises.
    """

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        found = []
        with open_file(row["index"]) as sidecar, open_file(row["path"]) as file:
            for line in io.BufferedReader(sidecar):
                offset, length = map(int, line.split()[:2])
                fields, block = read_record(file, offset, length)
                head, _, payload = block.partition(b"\r\n\r\n")
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"{row['path']} is damaged at byte {offset}")
                found.append(
                    (
                        _page(fields["warc-record-id"]), int(re.search(rb"(?i)content-length: *([0-9]+)", head)[1]),
                        digest, fields["warc-type"], _page(fields.get("warc-refers-to")),
                    )
                )
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)] if found else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return _per_file(archives.select("path", "index"), read, schema)
