"""WARC archives of crawled pages: written with large records in segments, read back whole.

A record above the segment size is split: the first part keeps the record's headers, the
others are continuation records that name it as their origin. Readers then never hold more
than one segment per archive, and segments may lie in any order and in any file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.storage import create_file, new_folder, open_file, written
from harvestkit.sources.tables import table

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PART_FIELDS = [("record_id", pa.string()), ("page_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()),
                ("refers_to_page", pa.string()), ("url", pa.string()), ("digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
_PARTS = ("record_id string, page_id string, type string, refers_to string, refers_to_page string, url string, "
          "digest string, segment int, total long, block binary")
_RECORD_FIELDS = [("record_id", pa.string()), ("page_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                  ("refers_to_page", pa.string()), ("url", pa.string()),
                  ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("error", pa.string())]
_RECORDS = ("record_id string, page_id string, record_type string, refers_to string, refers_to_page string, url string, payload binary, "
            "payload_bytes long, payload_digest string, error string")


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 by which WARC records name their payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; ValueError where the framing breaks off."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size, at = int(body[at:line].split(b";")[0], 16), line + 2
        if not size:
            return b"".join(out)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is cut off")
        out.append(body[at:at + size])
        at += size + 2


def _record(headers: dict, block: bytes) -> bytes:
    """One record as a gzip member of its own; headers without a value are left out. Line
    breaks in a value, which would start another header, are percent-encoded."""
    clean = lambda v: str(v).replace("\r", "%0D").replace("\n", "%0A")
    lines = [f"{k}: {clean(v)}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace")
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def _new_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def _response(name: str, page_id, url: str | None, html: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    payload = (html or "").encode("utf-8", "replace")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record({"WARC-Type": "response", "WARC-Record-ID": name, "Page-ID": page_id, "WARC-Date": date, "WARC-Target-URI": url,
                   "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
                   "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": _new_id(), "WARC-Date": date,
                       "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def _revisit(page_id, url: str | None, size: int, digest: str, refers_to: str, refers_to_page, date: str) -> bytes:
    return _record({"WARC-Type": "revisit", "WARC-Record-ID": _new_id(), "Page-ID": page_id, "WARC-Date": date, "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
                    "Content-Type": "application/http; msgtype=response", "WARC-Profile": _PROFILE,
                    "WARC-Refers-To": refers_to, "Refers-To-Page-ID": refers_to_page},
                   b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, segment_bytes: int = 32768,
                   file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and list the archives.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest id is
    stored as a response; the others become revisits that refer to it. A null html is an
    empty payload and a null url is left out. Pages without an id are always responses.
    Rows that repeat an id and its payload are written each. Every record has a name of its
    own; the page's id is a header beside it.
    """
    html = F.coalesce("html", F.lit(""))
    keys = pages.select("page_id", "url", F.octet_length(html).alias("size"), F.sha1(html).alias("digest")).where(F.col("size") >= least_bytes)
    newest = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = written(keys.join(newest, "digest").where("page_id < refers_to_page"), "revisits")
    responses = pages.select("page_id", "url", "html", F.sha1(html).alias("digest")).join(
        revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")

    def write(records):
        """Write what ``records`` gives for each row, and list each file with the digests and
        names of its responses that have a page id."""
        def run(batches):
            uri = out = None
            for batch in batches:
                named = []
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        uri, out = create_file(folder, ".warc.gz")
                        named.append((uri, None, None))
                    digest, name, parts = records(*row)
                    for part in parts:
                        out.write(part)
                    if digest is not None:
                        named.append((None, digest, name))
                    if out.tell() >= file_bytes:
                        out.close()
                        out = None
                if named:
                    yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*named)], ["file", "digest", "name"])
            if out is not None:
                out.close()
        return run

    def response(page_id, url, html, digest):
        name = _new_id()
        return None if page_id is None else digest, name, _response(name, page_id, url, html, date, segment_bytes)

    def revisit(page_id, url, size, digest, refers_to, refers_to_page):
        return None, None, [_revisit(page_id, url, size, digest, refers_to, refers_to_page, date)]

    listed = "file string, digest string, name string"
    stored = written(responses.select("page_id", "url", "html", "digest").mapInArrow(write(response), listed), "archive-list")
    originals = stored.where("digest is not null").groupBy("digest").agg(F.max("name").alias("refers_to"))
    referring = written(revisits.join(originals, "digest").select("page_id", "url", "size", "digest", "refers_to", "refers_to_page")
                        .mapInArrow(write(revisit), listed), "archive-list")
    return stored.unionByName(referring).where("file is not null").select("file")


def _parts(uri: str) -> Iterator[tuple]:
    """Every record of an archive, one at a time."""
    with io.BufferedReader(gzip.GzipFile(fileobj=open_file(uri))) as f:
        while line := f.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = {}
            while (line := f.readline().rstrip(b"\r\n")):
                name, _, value = line.partition(b":")
                headers[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
            block = f.read(int(headers["content-length"]))
            number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
            yield (headers.get("warc-segment-origin-id", headers.get("warc-record-id")), headers.get("page-id"), headers.get("warc-type"),
                   headers.get("warc-refers-to"), headers.get("refers-to-page-id"), headers.get("warc-target-uri"),
                   headers.get("warc-payload-digest"),
                   number and int(number), total and int(total), block)


def _decoded(record_id, page_id, kind, refers_to, refers_to_page, url, digest, total, block: bytes) -> tuple:
    """A whole record's payload, or what is wrong with it."""
    about = record_id, page_id, kind, refers_to, refers_to_page, url
    stated = digest and digest.removeprefix("sha1:")
    if total is not None and total != len(block):
        return *about, None, None, stated, f"{len(block)} of {total} bytes found"
    head, _, body = block.partition(b"\r\n\r\n")
    http = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if kind == "revisit":
        return *about, None, int(http.get(b"content-length", b"0")), stated, None
    try:
        payload = dechunked(body) if http.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    except ValueError as e:
        return *about, None, None, stated, f"broken framing: {e}"
    found = payload_digest(payload)
    return *about, payload, len(payload), found, "digest differs" if stated and found != stated else None


def _batches(rows: Iterator[tuple], fields: list, at: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches bounded by the bytes in column ``at``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[at] or b"") + 200
        if size >= most_bytes:
            yield _batch(held, fields)
            held, size = [], 0
    if held:
        yield _batch(held, fields)


def _batch(rows: list, fields: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])


def _joined(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Records from their segments, which come ordered by record and segment number."""
    first, blocks, last, total = None, [], 0, None

    def finish():
        if first[7] != 1 or total is None:
            found = sum(map(len, blocks))
            return (*first[:6], None, None, None, f"segments are missing: {found} bytes found")
        return _decoded(*first[:7], total, b"".join(blocks))

    for row in rows:
        if first is None or row[0] != first[0]:
            if first is not None:
                yield finish()
            first, blocks, last, total = row, [], 0, None
        if row[7] != last:  # a segment that was stored twice counts once
            blocks.append(row[9])
            last, total = row[7], row[8] if row[8] is not None else total
    if first is not None:
        yield finish()


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the listed archives with its payload.

    Segments are grouped by the record they belong to, ordered by number and checked against
    the stated total length; chunked framing is removed. ``error`` says what is wrong with a
    record whose segments, framing or digest do not agree. A revisit has no payload, but
    states the length and digest of the one it refers to.
    """
    def read(segmented: bool):
        def run(batches):
            found = (p for b in batches for uri in b.column(0).to_pylist() for p in _parts(uri) if (p[7] is not None) == segmented)
            if segmented:
                yield from _batches(found, _PART_FIELDS, 9)
            else:
                yield from _batches((_decoded(*p[:7], None, p[9]) for p in found), _RECORD_FIELDS, 6)
        return run

    def join(batches):
        yield from _batches(_joined(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), _RECORD_FIELDS, 6)

    # One task per archive: a list of files is too small for Spark to split by itself.
    files = files.select("file").repartition(max(files.count(), 1))
    segments = files.mapInArrow(read(True), _PARTS).repartition("record_id").sortWithinPartitions("record_id", "segment")
    return files.mapInArrow(read(False), _RECORDS).unionByName(segments.mapInArrow(join, _RECORDS))


def archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every crawled page and read the archives back: what each record stores."""
    files = write_archives(table(spark, folder, "pages"), new_folder(spark, "archives"))
    return read_archives(files).select(F.col("page_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                                       "record_type", F.col("refers_to_page").try_cast("long").alias("refers_to"), "error")
