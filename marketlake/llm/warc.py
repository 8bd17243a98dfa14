"""Web archives (WARC): writing with revisit records, and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every record; where a check fails, it searches
for the next valid member or version line, goes on from there and reports the bytes between as a gap. The
same holds inside a member that has several records, and for what a damaged member still gives.
Files are written and read through Spark and can be in any store it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm.tables import stored

_MEMBER = b"\x1f\x8b\x08"
_RESUME = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r?\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r?\n")
_HEAD = re.compile(rb"WARC/1\.[01]\r?\n(.*?)\r?\n\r?\n", re.S)
_CHUNK = 1 << 16

FOUND = "path string, offset long, length long, gap string, record_type string, record_id string, refers_to string, uri string, payload_digest string, payload_bytes long, payload binary, inner_offset long, inner_length long"


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload`` (the html in UTF-8, null as empty), ``digest`` and ``refers_to`` to ``pages`` (page_id, url, html).

    Of pages with an equal payload of at least ``least_bytes``, that with the largest page_id is the
    response the others refer to. Rows that repeat its page_id are responses too."""
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    large = pages.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    shared = stored(large.filter("n > 1 and first is not null").select("digest", "first"), "shared_payloads")
    return (pages.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record with its HTTP header; a revisit has no payload, but its header still tells the length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
            "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
            "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", per_file: int = 5000) -> None:
    """Write what ``with_revisits`` returns to ``path``, at most ``per_file`` records to a file."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [gzip.compress(record(*row, date), 5, mtime=0) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.record_batch([pa.array(members, pa.binary())], ["value"])

    # Spark's text writer ends each row with a separator; an empty gzip member is one that readers pass over.
    nothing = gzip.compress(b"", mtime=0).decode("latin-1")
    (pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(build, "value binary").select(F.col("value").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", nothing).option("maxRecordsPerFile", per_file).text(path))


class Found(NamedTuple):
    """A record, or a gap if ``gap`` gives a reason; in the file at ``offset``.

    In a gzip member, ``offset`` and ``length`` are the member's, and the inner ones the place in its content."""

    offset: int
    length: int
    gap: str | None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    uri: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    inner_offset: int | None = None
    inner_length: int | None = None


class Damaged(ValueError):
    pass


def _parse(data: bytes, at: int) -> tuple[Found, int]:
    """The record at ``at`` and where it ends; raises ``Damaged`` if any check fails."""
    head = _HEAD.match(data, at)
    if not head:
        raise Damaged("no record header")
    fields = {}
    for line in head[1].decode("utf-8", "replace").splitlines():
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("malformed header line")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    end = head.end() + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block, kind = data[head.end() : end], fields.get("warc-type")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size = int(told[1]) if kind == "revisit" and told else len(payload)
    digest = fields.get("warc-payload-digest", "")
    try:
        digest = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
    except ValueError:
        raise Damaged("malformed digest") from None
    if kind != "revisit" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise Damaged("wrong payload digest")
    return Found(at, end + 4 - at, None, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), digest, size, payload), end + 4


def _member(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``start``, where it ends, and what is wrong if it ends early."""
    unzip, parts, at, step = zlib.decompressobj(31), [], start, _CHUNK
    while not unzip.eof:
        if at >= len(data):
            return b"".join(parts), at, "member cut short"
        try:
            parts.append(unzip.decompress(data[at : at + step]))
            at += len(data[at : at + step])
        except zlib.error:
            if step == 1:
                return b"".join(parts), at, "damaged member"
            # What the failed call had unpacked is lost, so its chunk is read again byte by byte.
            unzip, step = zlib.decompressobj(31), 1
            for k in range(start, at, _CHUNK):
                unzip.decompress(data[k : k + _CHUNK])
    return b"".join(parts), at - len(unzip.unused_data), None


def _inside(raw: bytes, doubtful: bool) -> Iterator[Found]:
    """Records and gaps in the content of a member; of ``doubtful`` content only records that a digest confirms."""
    at, lost, why = 0, None, ""
    while at < len(raw):
        try:
            found, end = _parse(raw, at)
            if doubtful and (found.record_type == "revisit" or not found.payload_digest):
                raise Damaged("no digest in a damaged member")
        except Damaged as e:
            if lost is None:
                lost, why = at, str(e)
            further = _VERSION.search(raw, at + 1)
            at = further.start() if further else len(raw)
            continue
        if lost is not None:
            yield Found(0, 0, why, inner_offset=lost, inner_length=at - lost)
            lost = None
        yield found._replace(inner_offset=at, inner_length=end - at)
        at = end
    if lost is not None:
        yield Found(0, 0, why, inner_offset=lost, inner_length=len(raw) - lost)


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive, compressed or not, and the gaps between them.

    A member without any valid record is a gap as a whole; one that breaks off is a gap from its last valid record."""
    at, lost, why, view = 0, None, "", memoryview(data)
    while at < len(data):
        broken = None
        try:
            if data.startswith(_MEMBER, at):
                raw, end, broken = _member(view, at)
                records = list(_inside(raw, broken == "damaged member"))
                if all(f.gap for f in records) and (records or broken):
                    raise Damaged(broken or records[0].gap)
                if broken:
                    while records[-1].gap:
                        records.pop()
                    good = records[-1].inner_offset + records[-1].inner_length
                    if good < len(raw):
                        unzip = zlib.decompressobj(31)
                        unzip.decompress(view[at:], good)
                        end = len(data) - len(unzip.unconsumed_tail)
                records = [f._replace(offset=at, length=end - at) for f in records]
            else:
                found, end = _parse(data, at)
                records = [found]
        except Damaged as e:
            if lost is None:
                lost, why = at, str(e)
            further = _RESUME.search(data, at + 1)
            at = further.start() if further else len(data)
            continue
        if lost is not None and records:
            yield Found(lost, at - lost, why)
            lost = None
        yield from records
        at = end
        if broken and at < len(data):
            lost, why = at, broken
            further = _RESUME.search(data, at)
            at = further.start() if further else len(data)
    if lost is not None:
        yield Found(lost, len(data) - lost, why)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``, with the columns ``FOUND``; ``gap`` is null for records.

    ``payload``: whether to return the payloads, or only their lengths and digests. An archive is read
    by one task as a whole. Empty files give no rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), *((c, pa.string()) for c in Found._fields[2:8]), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("inner_offset", pa.int64()), ("inner_length", pa.int64())])
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows: list[dict] = []
                for found in salvage(content.as_py()):
                    rows.append(found._asdict() | {"path": name} | ({} if payload else {"payload": None}))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, FOUND)
