"""Web archives: write pages as WARC records, give each record its own gzip member, and read them back.

Archives often arrive as one gzip stream for a whole file, which can only be
read from its start. The normaliser inflates such a stream once, writes every
record as a gzip member of its own, and keeps an index of the members beside
the archive, so that a reader can fetch any record alone.

Of pages with equal payloads, the one with the largest ``page_id`` is stored as
a response; the others are revisits that name it and hold no payload. Null
pages count as empty, and rows that share the largest ``page_id`` are all
responses. A page may have several rows with payloads of their own. Each task
writes files of its own name, so a repeated task leaves those of the first
unused and spoils none.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm.store import stored
from genosurv.llm.words import text_batches
from genosurv.session import run_dir, table

#: Bytes of records after which a task begins a new archive.
ARCHIVE_BYTES = 512 << 20
#: Pages up to which the list of revisits is sent to every executor; a longer one is joined by a shuffle.
BROADCAST_ROWS = 500_000
_PIECE = 1 << 20
_FAST = 1
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def page_text() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit(""))


def payload_digest() -> Column:
    return F.unhex(F.sha1(page_text().cast("binary")))


def page_revisits(pages: DataFrame, least: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of payloads of at least ``least`` bytes that a later page repeats."""
    digests = stored(pages.select("page_id", payload_digest().alias("digest"), F.octet_length(page_text()).alias("size")), "digests")
    groups = digests.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    found = digests.join(groups.where("n > 1"), "digest").where("page_id < refers_to")
    return found.select("page_id", "digest", "refers_to").distinct()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record with an HTTP response; a revisit has its header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def read_head(stream: BinaryIO) -> bytes:
    """The next record's header with the empty line after it; nothing at the end."""
    head = b""
    while line := stream.readline():
        head += line
        if line == b"\r\n" and head.strip():
            return head.lstrip()
    return b""


def write_pages(pages: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page, one gzip stream an archive; returns the paths as ``archive``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        sink = packer = None
        size, made = 0, []
        for batch in batches:
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if sink is None:
                    made.append(f"pages-{TaskContext.get().taskAttemptId()}-{len(made)}.warc.gz")
                    sink, packer, size = store.open_output_stream(f"{root}/{made[-1]}", compression=None), zlib.compressobj(_FAST, wbits=31), 0
                data = record(page, url, (html or "").encode(), refers_to)
                sink.write(packer.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    sink = _finish(sink, packer)
        if sink is not None:
            _finish(sink, packer)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}" for name in made], pa.string())], ["archive"])

    few = F.broadcast(revisits) if revisits.count() <= BROADCAST_ROWS else revisits
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), payload_digest().alias("digest"))
    rows = rows.join(few, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return stored(text_batches(rows).mapInArrow(write, "archive string"), "archives")


def _finish(sink: pa.NativeFile, packer) -> None:
    sink.write(packer.flush())
    sink.close()


def normalise(source: BinaryIO, sink: BinaryIO) -> list[tuple[int, int, str]]:
    """Copy records from one gzip stream to members of their own; returns offset, length and id of each."""
    index, at = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        while head := read_head(stream):
            fields, packer = _fields(head), zlib.compressobj(_FAST, wbits=31)
            written = sink.write(packer.compress(head))
            left = int(fields["content-length"])
            while left:
                piece = stream.read(min(left, _PIECE))
                if not piece:
                    raise EOFError(f"the archive ends inside record {fields['warc-record-id']}")
                written += sink.write(packer.compress(piece))
                left -= len(piece)
            written += sink.write(packer.compress(b"\r\n\r\n") + packer.flush())
            index.append((at, written, fields["warc-record-id"]))
            at += written
    return index


def _per_archive(archives: DataFrame, work: Callable[[str], pa.RecordBatch | Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``work`` to each path, one archive a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield from work(path)

    return archives.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(run, schema)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive anew with a member for each record and ``.index`` beside it; returns the new paths."""

    def rewrite(path: str) -> Iterator[pa.RecordBatch]:
        store, source = fs.FileSystem.from_uri(path)
        into, root = fs.FileSystem.from_uri(folder)
        into.create_dir(root)
        name = f"{TaskContext.get().taskAttemptId()}-{source.rpartition('/')[2]}"
        with store.open_input_stream(source, compression=None) as old, into.open_output_stream(f"{root}/{name}", compression=None) as new:
            index = normalise(old, new)
        with into.open_output_stream(f"{root}/{name}.index", compression=None) as new:
            new.write("".join(f"{at} {size} {key}\n" for at, size, key in index).encode())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["archive"])

    return stored(_per_archive(archives, rewrite, "archive string"), "archives")


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, full payload size and digest, type, and the page that a revisit refers to."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, rest = block.partition(b"\r\n\r\n")
    size = int(_fields(http)["content-length"])
    page, refers_to = (fields.get(k, "").strip("<>").rpartition(":")[2] for k in ("warc-record-id", "warc-refers-to"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and base64.b32encode(hashlib.sha1(rest[:size]).digest()).decode() != digest:
        raise ValueError(f"the payload of record {page} does not match its digest")
    return int(page) if page else None, size, digest, fields["warc-type"], int(refers_to) if refers_to else None


def read_archives(archives: DataFrame) -> DataFrame:
    """Fetch every record by its place in the index beside the archive."""

    def read(path: str) -> Iterator[pa.RecordBatch]:
        store, source = fs.FileSystem.from_uri(path)
        with store.open_input_stream(f"{source}.index", compression=None) as f:
            places = [tuple(map(int, line.split()[:2])) for line in f.read().decode().splitlines()]
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        with store.open_input_file(source) as f:
            for at in range(0, len(places), 1000):
                rows = [parse_record(gzip.decompress(f.read_at(size, start))) for start, size in places[at : at + 1000]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return _per_archive(archives, read, RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, normalise the archives and read all records back."""
    pages, folder = table(spark, tables, "pages"), run_dir(spark, "warc")
    streams = write_pages(pages, page_revisits(pages), f"{folder}/streams")
    return read_archives(normalise_archives(streams, f"{folder}/members"))
