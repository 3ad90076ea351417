"""Web archives (WARC, one gzip member per record): writing them, and reading them in splits.

A reading task gets a byte range of an archive. It looks for the gzip magic, accepts a
place only if a whole WARC record decodes there and the archive goes on as a chain of
records up to the end of the range, and owns the records that start inside its range.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylog.llm.stored import new_folder, stored

MAGIC = b"\x1f\x8b\x08"
CHUNK = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def archive_record(record_id: str, url: str | None, payload: bytes, first_id: str | None, date: str) -> bytes:
    """One record: a response with ``payload``, or a revisit of the record ``first_id``, which
    has the HTTP header of the full response but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if first_id else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if first_id:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{first_id}>"}
    block = http if first_id else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return b"WARC/1.1\r\n" + head.encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write ``records`` (record_id, url, payload, first_id) as archives under ``folder``.

    Returns the table of archives ``(path, size)``. Every task writes files of its own and
    only those of tasks that ended well are listed, so repeated tasks do no harm.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(posixpath.join(root, "archives"), recursive=True)
        out, path, size = None, "", 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "first_id")), strict=True):
                record_id, url, payload, first_id = (x.as_py() for x in row)
                if out is None:
                    path, size = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(posixpath.join(root, path), compression=None)
                size += out.write(gzip.compress(archive_record(record_id, url, payload or b"", first_id, date), 6, mtime=0))
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.record_batch([pa.array([posixpath.join(folder, path)]), pa.array([size])], ["path", "size"])
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([posixpath.join(folder, path)]), pa.array([size])], ["path", "size"])

    return stored(records.mapInArrow(write, "path string, size long"), folder, "list")


def _records_from(file: pa.NativeFile, at: int) -> Iterator[tuple[int, bytes]]:
    """Offsets and contents of the records that follow each other from ``at`` to the end of
    the file. Raises ValueError where no record decodes."""
    file.seek(at)
    data = file.read(CHUNK)
    while data:
        member, parts, used = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data:
                raise ValueError(f"the archive ends within the record at {at}")
            try:
                parts.append(member.decompress(data))
            except zlib.error as error:
                raise ValueError(f"no gzip member at {at}") from error
            used += len(data)
            data = member.unused_data if member.eof else file.read(CHUNK)
        record = b"".join(parts)
        if not record.startswith(b"WARC/") or b"\r\n\r\n" not in record:
            raise ValueError(f"no WARC record at {at}")
        yield at, record
        at += used - len(data)
        data = data or file.read(CHUNK)


def first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record at or after ``start`` and before ``end`` begins.

    Payloads can hold the magic, and even whole archives, so a chain of records counts only
    if it goes on to ``end``.
    """
    if start == 0:
        return 0
    at, held = start, b""
    while at < end:
        file.seek(at)
        held = file.read(CHUNK + len(MAGIC) - 1)
        found = held.find(MAGIC)
        if found < 0:
            at += CHUNK
            continue
        at += found
        if at >= end:
            return None
        try:
            for offset, _ in _records_from(file, at):
                if offset >= end:
                    break
            return at
        except ValueError:
            at += 1
    return None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(_fields(http).get("content-length", len(payload)))
    revisit = fields.get("warc-type") == "revisit"
    return (
        fields.get("warc-record-id", "").strip("<>") or None,
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to", "").strip("<>") or None,
        fields.get("warc-payload-digest"),
        length if revisit else len(payload),
        None if revisit else payload,
    )


def read_archives(archives: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """The records of ``archives`` (path, size), read in splits of ``split_bytes``.

    Returns the columns of ``RECORDS``. A revisit has no payload; its digest and
    ``payload_bytes`` are those its headers give for the full one. An archive nested in a
    payload is not read, unless it is stored uncompressed and covers a whole split.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(split["path"])
            with store.open_input_file(path) as file:
                at = first_record(file, split["start"], split["end"])
                rows, held = [], 0
                for offset, record in _records_from(file, at) if at is not None else ():
                    if offset >= split["end"]:
                        break
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > CHUNK * 128:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    splits = archives.where("size > 0").select("path", "size", starts.alias("start"))
    splits = splits.select("path", "start", F.least(F.col("start") + split_bytes, "size").alias("end"))
    # One task per split: they are few rows but long work.
    return splits.repartition(max(1, splits.count()), "path", "start").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a record and return the archives.

    Of pages with equal html of at least ``min_revisit_bytes`` bytes, that with the smallest
    id is a response and the others revisit it. Null html is an empty payload. Repeats of the
    smallest id itself, and pages without an id, are responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    long = pages.where(F.length("payload") >= min_revisit_bytes).select("page_id", F.sha2("payload", 256).alias("digest"))
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = long.join(first, "digest").where("page_id > first").select("page_id", "first").distinct()
    records = pages.join(revisits, "page_id", "left").select(
        record_urn("page_id").alias("record_id"), "url", "payload", record_urn("first").alias("first_id")
    )
    return write_archives(records, folder)


def record_urn(page_id: str) -> Column:
    """The record id of a page; null for null."""
    return F.concat(F.lit("urn:page:"), F.col(page_id).cast("string"))


def page_of(urn: str) -> Column:
    """The page id in a record id made by ``record_urn``; null if there is none."""
    return F.substring_index(urn, ":", -1).try_cast("long")


def new_archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the session's shared folder."""
    return new_folder(pages.sparkSession, "warc")
