"""WARC archives with one gzip member for each record, and an index beside them.

Some tools compress an archive as one gzip stream, which can only be read from the
start. ``normalise`` inflates such a stream once, writes every record as a member
of its own, and notes each member's offset in a sidecar file, so that a reader can
go straight to a record.

Null payloads count as empty, and null or unusable URLs leave the record without
one. Records without an id are always responses; rows that repeat an id and its
payload are all responses if it is the first with this payload. An archive that
breaks off keeps the records before the break, and one with a malformed record
keeps all others. Where the number of records is known, fewer are an error, and so
is storage that cannot be read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.session import run_dir

Record = tuple[dict[str, str], bytes]  # headers by lower-case name, and the block


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in headers.items()]
    return "".join(["WARC/1.0\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, block and raw bytes of each record of an inflated stream.

    Goes on at the next record after a malformed one, and ends where the compressed data break off."""
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):  # blank, or left of a malformed record
                continue
            raw, headers = [line], {}
            while (line := stream.readline()).strip():
                raw.append(line)
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            if not re.fullmatch("[0-9]+", headers.get("content-length", "")):
                continue
            size = int(headers["content-length"])
            block = stream.read(size)
            if len(block) < size:
                return
            yield headers, block, b"".join([*raw, b"\r\n", block, b"\r\n\r\n"])
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def normalise(source, archive, index) -> int:
    """Rewrite a gzipped archive record by record; returns the number of records.

    The index has a line of JSON for each: offset, length, record id, type, URL."""
    offset = count = 0
    for headers, _, raw in read_records(gzip.GzipFile(fileobj=source)):
        member = gzip.compress(raw, 6, mtime=0)
        archive.write(member)
        entry = {"offset": offset, "length": len(member), "id": headers.get("warc-record-id"),
                 "type": headers.get("warc-type"), "url": headers.get("warc-target-uri")}
        index.write(json.dumps(entry).encode() + b"\n")
        offset, count = offset + len(member), count + 1
    return count


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit that only names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url and not re.search(r"[\x00-\x20\x7f]", url):
        headers["WARC-Target-URI"] = url
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return record_bytes(headers, http + (payload if refers_to is None else b""))


def page_of(headers: dict[str, str], block: bytes) -> tuple:
    """Page id, payload length, digest, record type and page referred to, from a record."""
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)>", headers.get(name, ""))) else None
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["warc-type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return number("warc-record-id"), size, headers["warc-payload-digest"].partition(":")[2], "revisit", number("warc-refers-to")
    return number("warc-record-id"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None


def mark_revisits(pages: DataFrame, smallest: int = 100) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``, the smallest id with
    an equal payload (null for that page itself, and for payloads under ``smallest`` bytes)."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = known.filter((F.length("payload") >= smallest) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("last > refers_to")
    again = large.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    return known.join(again, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write marked pages as archives of one gzip stream each; returns ``path`` and ``records`` of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, count = None, 0
        for batch in batches:
            columns = [batch.column(x) for x in ("page_id", "url", "payload", "digest", "refers_to")]
            for row in zip(*columns):
                if out is None:
                    store.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    target = store.open_output_stream(f"{base}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=6, mtime=0)
                out.write(page_record(*(x.as_py() for x in row), date))
                count += 1
        if out is not None:
            out.close()
            target.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return pages.mapInArrow(write, "path string, records long")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives named in ``path``; returns ``path`` of the new ones, ``index`` and ``records``.

    Fails if ``archives`` has a column ``records`` too and an archive does not have as many."""
    counted = "records" in archives.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            wanted = batch.column("records").to_pylist() if counted else [None] * batch.num_rows
            for path, expected in zip(batch.column("path").to_pylist(), wanted):
                store.create_dir(base, recursive=True)
                name = uuid.uuid4().hex
                source, at = fs.FileSystem.from_uri(path)
                with source.open_input_stream(at, compression=None) as stream, \
                        store.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as archive, \
                        store.open_output_stream(f"{base}/{name}.index") as index:
                    count = normalise(stream, archive, index)
                if expected is not None and count != expected:
                    raise OSError(f"{path}: read {count} records of {expected}")
                yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}.warc.gz"], "index": [f"{folder}/{name}.index"], "records": [count]})

    return archives.mapInArrow(rewrite, "path string, index string, records long")


def read_pages(archives: DataFrame) -> DataFrame:
    """One row per page record, each read at the offset that the index gives."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch.column("path").to_pylist(), batch.column("index").to_pylist()):
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_stream(fs.FileSystem.from_uri(index)[1]) as file:
                    entries = [json.loads(x) for x in file.read().splitlines()]
                with store.open_input_file(at) as file:
                    for k in range(0, len(entries), 1000):
                        rows = []
                        for entry in entries[k:k + 1000]:
                            file.seek(entry["offset"])
                            raw = gzip.decompress(file.read(entry["length"]))
                            head, _, rest = raw.partition(b"\r\n\r\n")
                            headers = dict((a.lower(), b) for a, _, b in (x.partition(": ") for x in head.decode().split("\r\n")[1:]))
                            rows.append(page_of(headers, rest[:-4]))
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return archives.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages to archives, normalise these, and report the records read back."""
    folder = run_dir(spark, "warc")
    write_archives(mark_revisits(pages), f"{folder}/streams").write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    spread = written.repartition(max(1, written.count()), "path")
    normalise_archives(spread, f"{folder}/records").write.parquet(f"{folder}/normalised")
    done = spark.read.parquet(f"{folder}/normalised")
    return read_pages(done.repartition(max(1, done.count()), "path"))
