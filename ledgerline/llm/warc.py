"""Web archives: write pages as WARC records, and read records back from their segments."""

from __future__ import annotations

import datetime as dt
import gzip
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ship_package

_END = b"\r\n\r\n"
_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
#: A record, or one segment of it, as it stands in an archive.
SEGMENT = ("record_id string, record_type string, refers_to string, payload_digest string, "
           "segment int, total_length long, block binary")
RECORD = "record_id string, record_type string, refers_to string, payload_digest string, payload_length long, payload binary, complete boolean"


def _chunked(body: bytes, size: int) -> bytes:
    """Chunked transfer framing: each part behind its length in hexadecimal, then an empty one."""
    parts = [b"%x\r\n%b\r\n" % (len(p), p) for p in (body[k:k + size] for k in range(0, len(body), size))]
    return b"".join(parts) + b"0" + _END


def dechunked(framed: bytes) -> bytes | None:
    """The body inside chunked transfer framing, or None where the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        head = framed[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", head):
            return None
        size = int(head, 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if framed[at - 2:at] != b"\r\n":
            return None
        parts.append(framed[end + 2:at - 2])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 20, chunk_bytes: int = 4096,
                   revisit_bytes: int = 1000, records_per_file: int = 1000) -> None:
    """Write one WARC record per page to new archives under ``path``, each record its own gzip member.

    Takes ``page_id, url, html``; null html is an empty payload.  Of pages with
    equal payloads of at least ``revisit_bytes``, the one with the largest id is
    stored as a response and the others as revisits of it.  Responses
    have chunked transfer framing, and blocks longer than ``segment_bytes`` are cut
    into continuation records.  Records are named ``<urn:page:ID:ROW>``.
    """
    ship_package(pages.sparkSession)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ").encode()
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    # Distinct rows of one id keep apart by their row number.
    keyed = pages.select("page_id", "url", body.alias("body"), F.monotonically_increasing_id().alias("row")).withColumn("digest", F.sha1("body"))
    kept = (keyed.where(F.length("body") >= revisit_bytes).groupBy(F.col("digest").alias("kept_digest"))
            .agg(F.max(F.struct("page_id", "row")).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = (keyed.join(kept, (F.col("digest") == F.col("kept_digest")) & (F.length("body") >= revisit_bytes), "left")
            .select("page_id", "url", "body", "row", "digest", "kept.*")
            .toDF("page_id", "url", "body", "row", "digest", "kept_id", "kept_row"))

    def name(page_id: object, row: int) -> bytes:
        return f"<urn:page:{'' if page_id is None else page_id}:{row}>".encode()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                own, common = name(r["page_id"], r["row"]), [b"WARC-Date: " + date, b"WARC-Payload-Digest: sha1:" + r["digest"].encode()]
                if r["url"] and not re.search(r"[\r\n]", r["url"]):
                    common.append(b"WARC-Target-URI: " + r["url"].encode("utf-8", "replace"))
                if r["kept_row"] is not None and r["kept_row"] != r["row"]:
                    kind = b"revisit"
                    common += [b"WARC-Refers-To: " + name(r["kept_id"], r["kept_row"]),
                               b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
                    block = _OK + b"Content-Length: %d" % len(r["body"]) + _END
                else:
                    kind, block = b"response", _OK + b"Transfer-Encoding: chunked" + _END + _chunked(r["body"], chunk_bytes)
                parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
                for k, part in enumerate(parts):
                    lines = [b"WARC/1.1", b"WARC-Type: " + (b"continuation" if k else kind),
                             b"WARC-Record-ID: " + (own[:-1] + b":%d>" % (k + 1) if k else own)]
                    lines += [b"WARC-Segment-Origin-ID: " + own, b"WARC-Date: " + date] if k else [*common, b"Content-Type: application/http; msgtype=response"]
                    if len(parts) > 1:
                        lines.append(b"WARC-Segment-Number: %d" % (k + 1))
                        if k + 1 == len(parts):
                            lines.append(b"WARC-Segment-Total-Length: %d" % len(block))
                    record = b"\r\n".join([*lines, b"Content-Length: %d" % len(part)]) + _END + part + _END
                    out.append(gzip.compress(record, 6, mtime=0)[:-1])
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    # A member ends with its length in four bytes, the last of them 0 for records under 16 MiB.  The text writer
    # adds that byte as its line end, so that the files are plain gzip files.
    (rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def _unpacked(archive: bytes) -> Iterator[bytes]:
    """The gzip members of an archive one by one, or an uncompressed archive as it is.  A cut member is shorter and the last."""
    if not archive.startswith(b"\x1f\x8b"):
        yield archive
        return
    view, at = memoryview(archive), 0
    while at < len(view):
        member, parts = zlib.decompressobj(wbits=31), []
        while at < len(view) and not member.eof:
            part = view[at:at + (1 << 16)]
            try:
                parts.append(member.decompress(part))
            except zlib.error:
                yield b"".join(parts)
                return
            at += len(part) - len(member.unused_data)
        yield b"".join(parts)


def _segments(archive: bytes) -> Iterator[tuple]:
    """The records in an archive.  A record whose length runs past the end has a null block and is the last."""
    for data in _unpacked(archive):
        at = 0
        while (start := data.find(b"WARC/", at)) >= 0:
            end = data.find(_END, start)
            lines = data[start:end if end >= 0 else len(data)].decode("utf-8", "replace").split("\r\n")[1:]
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            length = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else len(data)
            block = data[end + 4:end + 4 + length]
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            whole = end >= 0 and len(block) == length
            yield (fields.get("warc-segment-origin-id", fields.get("warc-record-id")), fields.get("warc-type"), fields.get("warc-refers-to"),
                   fields.get("warc-payload-digest"), int(number) if number else None, int(total) if total else None, block if whole else None)
            if not whole:
                return
            at = end + 4 + length


def _record(record_id: str, kind: str, refers: str | None, digest: str | None, block: bytes | None) -> tuple:
    """A record with its payload decoded.  A revisit has no payload, but its full length."""
    head, _, body = (block or b"").partition(_END)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if kind == "revisit":
        length = fields.get(b"content-length", b"")
        return record_id, kind, refers, digest, int(length) if length.isdigit() else None, None, block is not None
    if block is not None and fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = dechunked(body)
    if block is None or body is None:
        return record_id, kind, refers, digest, None, None, False
    return record_id, kind, refers, digest, len(body), body, True


def _table(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)] or [[] for _ in names]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


_SEGMENT_KINDS = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
_RECORD_KINDS = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.bool_()]
_names = lambda schema: [c.split()[0] for c in schema.split(", ")]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, reassembled and decoded.

    Segments are grouped by the record that they continue, wherever they are
    stored, ordered by number and checked against the total length; then
    chunked transfer framing is taken off.  ``complete`` is false and ``payload`` null for a record
    with a missing, repeated or cut segment, a wrong length or broken framing.
    Each archive is one task's work; it should fit in its memory.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                yield _table([_record(*s[:4], s[6]) for s in _segments(data.as_py()) if s[4] is None], _RECORD_KINDS, _names(RECORD))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                yield _table([s for s in _segments(data.as_py()) if s[4] is not None], _SEGMENT_KINDS, _names(SEGMENT))

    def joined(table: pa.Table) -> pa.Table:
        rows = table.sort_by("segment").to_pylist()
        first = next((r for r in rows if r["segment"] == 1), rows[0])
        block = b"".join(r["block"] or b"" for r in rows)
        total = [r["total_length"] for r in rows if r["total_length"] is not None]
        good = [r["segment"] for r in rows] == list(range(1, len(rows) + 1)) and total == [len(block)] and all(r["block"] is not None for r in rows)
        record = _record(first["record_id"], first["record_type"], first["refers_to"], first["payload_digest"], block if good else None)
        return pa.Table.from_batches([_table([record], _RECORD_KINDS, _names(RECORD))])

    return files.mapInArrow(whole, RECORD).union(
        files.mapInArrow(partial, SEGMENT).groupBy("record_id").applyInArrow(joined, RECORD))
