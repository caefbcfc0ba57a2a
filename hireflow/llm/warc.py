"""Web pages as WARC archives, written and read as streams of chunks.

A payload never has to fit in one buffer: it travels as rows of (record id,
chunk number, bytes). The writer compresses chunk by chunk; the reader emits
chunk rows again, each with the digest of the payload up to that point.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.text import table
from hireflow.sinks.staging import Staged, scratch_folder

CHUNK_BYTES = 1 << 16
_PAYLOAD_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("record_id long, record_type string, refers_to long, chunk_no long, is_last boolean, "
            "payload_bytes long, payload_digest string, content binary")


def payload_roles(pages: DataFrame, min_bytes: int) -> DataFrame:
    """`pages` (page_id, url, payload) with payload_bytes, payload_digest (SHA-1)
    and refers_to: the largest page_id that has the same payload, or NULL for
    that page itself and for payloads under `min_bytes`."""
    keyed = pages.select("page_id", "url", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.sha1("payload").alias("payload_digest"), F.xxhash64("payload").alias("payload_key"))
    same = ["payload_digest", "payload_key", "payload_bytes"]
    shared = (keyed.where(F.col("payload_bytes") >= min_bytes).groupBy(*same)
              .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return keyed.join(shared, same, "left").select(*keyed.columns, other.alias("refers_to"))


def payload_chunks(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk of each page's payload, in order; a page without
    content to store (empty, or a revisit) has a single empty chunk."""
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes) - 1, F.lit(0)).cast("long")
    chunk = F.substring(F.col("payload"), (F.col("chunk_no") * chunk_bytes + 1).cast("int"),
                        F.when(stored > 0, chunk_bytes).otherwise(0).cast("int"))
    return (pages.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk_no", chunk.alias("content")))


def _urn(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def _opening(page: dict, written_at: str) -> bytes:
    """The record's headers, up to where its payload starts."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    revisit = page["refers_to"] is not None
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "") or _urn(page["page_id"])[1:-1]
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {_urn(page['page_id'])}", f"WARC-Target-URI: {uri}", f"WARC-Date: {written_at}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else page['payload_bytes'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: {_urn(page['refers_to'])}", f"WARC-Profile: {_PAYLOAD_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Writes chunk rows as gzipped WARC files in `folder` and returns their names.

    Each task writes one file of its own, a gzip member per record. A task that
    is run again writes another file; only files of finished tasks are named in
    the result, so half-written ones are never read.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        out = packer = None
        for batch in batches:
            for page in batch.to_pylist():
                if page["chunk_no"] == 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    out.write(packer.compress(_opening(page, written_at)))
                out.write(packer.compress(page["content"]))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return Staged(chunks.mapInArrow(write, "archive string"), "warc-manifest").df


class _Members:
    """Reads a file of gzip members as one stream, a bounded piece at a time."""

    def __init__(self, raw):
        self.raw, self.unpacker, self.held, self.rest = raw, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        if self.unpacker.eof:
            self.rest, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
        packed = self.unpacker.unconsumed_tail or self.rest or self.raw.read(CHUNK_BYTES)
        self.rest = b""
        self.held += self.unpacker.decompress(packed, CHUNK_BYTES)
        return bool(packed)

    def headers(self) -> dict[str, str] | None:
        """The next block of headers, names in lower case; None at the end of the file."""
        while b"\r\n\r\n" not in self.held.lstrip(b"\r\n"):
            if not self._more():
                return None
        block, _, self.held = self.held.lstrip(b"\r\n").partition(b"\r\n\r\n")
        pairs = (line.partition(": ") for line in block.decode().split("\r\n")[1:])
        return {name.lower(): value for name, _, value in pairs} | {":bytes": str(len(block) + 4)}

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes in pieces; one empty piece when there are none."""
        if size == 0:
            yield b""
        while size:
            if not self.held and not self._more():
                raise EOFError("the archive ends within a record")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            if piece:
                yield piece


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _records(archive: str, with_content: bool) -> Iterator[dict]:
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_stream(path, compression=None) as raw:
        members = _Members(raw)
        while (warc := members.headers()) is not None:
            http = members.headers()
            stored, digest, seen = int(warc["content-length"]) - int(http[":bytes"]), hashlib.sha1(), 0
            row = {"record_id": _page_of(warc["warc-record-id"]), "record_type": warc["warc-type"],
                   "refers_to": _page_of(warc.get("warc-refers-to"))}
            if row["record_type"] == "revisit":
                named = base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex()
                yield row | {"chunk_no": 0, "is_last": True, "payload_bytes": int(http["content-length"]),
                             "payload_digest": named, "content": None}
                continue
            for number, piece in enumerate(members.pieces(stored)):
                digest.update(piece)
                seen += len(piece)
                if with_content or seen == stored:
                    yield row | {"chunk_no": number, "is_last": seen == stored, "payload_bytes": seen,
                                 "payload_digest": digest.hexdigest(), "content": piece if with_content else None}


def read_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """The records of WARC files (archive: their paths) as a table of chunks.

    One row per chunk: record_id, record_type, refers_to, chunk_no, is_last,
    payload_bytes and payload_digest (size and SHA-1 of the payload up to and
    with this chunk) and content. A revisit has one row without content, which
    carries the size and digest of the payload that it refers to. Without
    `with_content`, only each record's last row is returned.
    """
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("chunk_no", pa.int64()), ("is_last", pa.bool_()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("content", pa.binary())])
    rows_per_batch = 64 if with_content else 4096

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                for row in _records(archive, with_content):
                    held.append(row)
                    if len(held) == rows_per_batch:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return archives.repartitionByRange(max(archives.count(), 1), "archive").mapInArrow(read, _RECORDS)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Writes a WARC record for every row of `pages` (page_id, url, html; other
    columns are ignored) and returns the names of the archives.

    The payload is the html in UTF-8, empty for NULL. Of the pages that share a
    payload of at least `min_revisit_bytes`, the one with the largest page_id
    stores it and the others are revisits that refer to it. Repeated rows are
    written once each; rows without an id get a record without a number.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    roles = payload_roles(pages.select("page_id", "url", payload), min_revisit_bytes)
    return write_archives(payload_chunks(roles, chunk_bytes), folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives written for it."""
    archives = archive_pages(table(spark, folder, "pages"), scratch_folder(spark, "warc"))
    return (read_archives(archives, with_content=False).where("is_last")
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))


# What the archives hold, stated as one query over `pages`.
ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages),
     r AS (SELECT page_id, octet_length(payload) AS n, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS top
           FROM p)
SELECT page_id, n AS payload_bytes, digest AS payload_digest,
       CASE WHEN n >= 1000 AND page_id <> top THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN n >= 1000 AND page_id <> top THEN top END AS refers_to
FROM r
"""
