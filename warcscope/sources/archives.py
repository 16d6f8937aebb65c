"""Gzipped WARC and ARC archives as DataFrames, parallel over files.

Gzip is not splittable, so a file is the unit of work: each file is read by
one task, which decompresses its gzip members in sequence and frames records
by their declared lengths (so ``WARC/1.0`` inside a body is just content).
The same pass emits one summary row per file (records, captures, whether it
ends cleanly), so validating a crawl and reading it cost one scan.

Two inputs are supported: a table of stored files with their bytes
(``path, content``), and a table of file paths that executors open and
stream themselves, which is the form to use for large files.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.functions.urls import url_host

ARCHIVE_ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),           # 'record' or 'file'
    T.StructField("record_index", T.LongType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("crawl_date", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("raw_content", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("captures", T.LongType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

_CHUNK = 1 << 20
_BATCH = 4 << 20  # characters of content sent to Spark at once


Parser = Callable[[str, str | None, Iterable[bytes]], Iterator[dict]]  # of a file's path, format and bytes


def file_system(path: str):
    """The Arrow file system that holds ``path``, and the path within it."""
    from pyarrow import fs
    # Spark writes local paths with one slash after the scheme.
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


class Truncated(Exception):
    """The file stops inside a gzip member or a record."""


def decompressed(chunks: Iterable[bytes], members: list[tuple[int, int]] | None = None) -> Iterator[bytes]:
    """Decompressed bytes of a multi-member gzip stream; raises Truncated if cut.

    ``members`` receives the place of each member: in the decompressed bytes and in the file."""
    d = zlib.decompressobj(31)
    started = False
    plain = stored = 0
    for chunk in chunks:
        data = chunk
        while data:
            if not started and members is not None:
                members.append((plain, stored + len(chunk) - len(data)))
            started = True
            out = d.decompress(data)
            plain += len(out)
            if out:
                yield out
            if d.eof:
                data = d.unused_data
                d = zlib.decompressobj(31)
                started = False
            else:
                data = b""
        stored += len(chunk)
    if started:
        raise Truncated("file ends inside a gzip member")


class _Buffer:
    """A byte buffer over a stream of chunks with exact-length reads."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks = chunks
        self.buf = bytearray()
        self.filled = 0
        self.done = False

    def place(self) -> int:
        """Number of bytes taken so far."""
        return self.filled - len(self.buf)

    def _fill(self) -> bool:
        if self.done:
            return False
        try:
            chunk = next(self.chunks)
            self.buf += chunk
            self.filled += len(chunk)
            return True
        except StopIteration:
            self.done = True
            return False

    def at_end(self) -> bool:
        while not self.buf:
            if not self._fill():
                return True
        return False

    def peek(self, n: int) -> bytes:
        while len(self.buf) < n and self._fill():
            pass
        return bytes(self.buf[:n])

    def read_until(self, marker: bytes) -> bytes:
        start = 0
        while True:
            i = self.buf.find(marker, start)
            if i >= 0:
                out = bytes(self.buf[:i])
                del self.buf[:i + len(marker)]
                return out
            start = max(0, len(self.buf) - len(marker) + 1)
            if not self._fill():
                raise Truncated("record header is cut")

    def read(self, n: int) -> bytes:
        while len(self.buf) < n:
            if not self._fill():
                raise Truncated("record block is cut")
        out = bytes(self.buf[:n])
        del self.buf[:n]
        return out

    def skip_newlines(self) -> None:
        while True:
            while self.buf[:1] in (b"\r", b"\n"):
                del self.buf[:1]
            if self.buf or not self._fill():
                return


def _warc_date(value: str) -> int | None:
    digits = re.sub(r"[^0-9]", "", value)[:14]
    return int(digits) if len(digits) == 14 else None


class Record(NamedTuple):
    place: int  # in the decompressed file
    record_type: str
    url: str | None
    crawl_date: int | None
    is_capture: bool
    block: bytes


def records_in(chunks: Iterable[bytes], fmt: str | None, members: list[tuple[int, int]] | None = None) -> Iterator[Record]:
    """Every complete record of an archive file; raises Truncated if it ends inside one. For ``members`` see :func:`decompressed`."""
    buf = _Buffer(decompressed(chunks, members))
    while True:
        buf.skip_newlines()
        if buf.at_end():
            return
        place, start = buf.place(), buf.peek(16)
        if start.startswith(b"WARC/") or (fmt == "warc" and not start.startswith(b"filedesc")):
            head = buf.read_until(b"\r\n\r\n").decode("utf-8", "replace")
            fields = {}
            for line in head.split("\r\n")[1:]:
                k, _, v = line.partition(":")
                fields[k.strip().lower()] = v.strip()
            block = buf.read(int(fields.get("content-length", "0") or 0))
            rtype = fields.get("warc-type", "")
            yield Record(place, rtype, fields.get("warc-target-uri"), _warc_date(fields.get("warc-date", "")), rtype == "response", block)
        else:
            line = buf.read_until(b"\n").decode("utf-8", "replace").rstrip("\r")
            parts = line.rsplit(" ", 4)
            if len(parts) != 5:
                raise Truncated("bad ARC record header")
            url, _ip, date_s, _mime, length = parts
            block = buf.read(int(length))
            rtype = "filedesc" if url.startswith("filedesc://") else "arc"
            date = int(date_s[:14]) if date_s[:14].isdigit() and len(date_s) >= 14 else None
            yield Record(place, rtype, url, date, rtype != "filedesc", block)


def parse_archive(path: str, fmt: str | None, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Captures of one archive file, then one summary row for the file."""
    index = captures = 0
    complete, error = True, None
    try:
        for record in records_in(chunks, fmt):
            if record.is_capture:
                captures += 1
                yield {"path": path, "kind": "record", "record_index": index, "record_type": record.record_type,
                       "crawl_date": record.crawl_date, "url": record.url, "raw_content": record.block.decode("utf-8", "replace")}
            index += 1
    except Truncated as exc:
        complete, error = False, str(exc)
    except (zlib.error, ValueError) as exc:
        complete, error = False, f"{type(exc).__name__}: {exc}"
    yield {"path": path, "kind": "file", "records": index, "captures": captures,
           "complete": complete, "error": error}


def _arrow_schema(schema: T.StructType):
    import pyarrow as pa
    kinds = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.BooleanType(): pa.bool_(), T.IntegerType(): pa.int32(),
             T.BinaryType(): pa.binary()}
    return pa.schema([(f.name, kinds[f.dataType]) for f in schema.fields])


def _rows(batches, chunks_of, parse, schema):
    """Arrow batches of the rows that ``parse`` gives for each file, each of a few megabytes of content or one record."""
    import pyarrow as pa
    schema = _arrow_schema(schema)
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            out, size = [], 0
            for record in parse(row["path"], row.get("format"), chunks_of(row)):
                out.append(record)
                size += sum(len(x) for x in record.values() if isinstance(x, (str, bytes)))
                if size > _BATCH:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)


def scan(files: DataFrame, parse: Parser = parse_archive, schema: T.StructType = ARCHIVE_ROW_SCHEMA) -> DataFrame:
    """Rows that ``parse`` makes of each file: from its ``content`` if the table has it, else from its path."""
    return (scan_stored if "content" in files.columns else scan_paths)(files, parse, schema)


def scan_stored(files: DataFrame, parse: Parser = parse_archive, schema: T.StructType = ARCHIVE_ROW_SCHEMA) -> DataFrame:
    """Record and file rows from a table of stored files (path, format, content)."""
    def run(batches):
        def chunks(row):
            data = row["content"] or b""
            return (data[i:i + _CHUNK] for i in range(0, len(data), _CHUNK))
        return _rows(batches, chunks, parse, schema)

    return files.select("path", "format", "content").mapInArrow(run, schema)


def scan_paths(paths: DataFrame, parse: Parser = parse_archive, schema: T.StructType = ARCHIVE_ROW_SCHEMA) -> DataFrame:
    """Record and file rows from a table of file paths (path, format), streamed
    on the executor through the Arrow file systems, so no file is held whole.

    Paths are spread over a fixed number of partitions first: a path row is
    tiny, so a size-based split would put many files into one task.
    """
    def run(batches):
        def chunks(row):
            filesystem, inner = file_system(row["path"])
            with filesystem.open_input_stream(inner, compression=None) as stream:
                while True:
                    block = stream.read(_CHUNK)
                    if not block:
                        return
                    yield bytes(block)
        return _rows(batches, chunks, parse, schema)

    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = paths.select("path", "format").repartition(parts, "path")
    return spread.mapInArrow(run, schema)


def captures_of(scan: DataFrame) -> DataFrame:
    """(path, record_index, crawl_date, domain, url, raw_content) of complete captures."""
    return (scan.filter(F.col("kind") == "record")
                .select("path", "record_index", "crawl_date", url_host("url").alias("domain"), "url",
                        "raw_content"))


def file_report(scan: DataFrame, files: DataFrame) -> DataFrame:
    """(path, format, records, captures, complete, empty) per file."""
    summary = scan.filter(F.col("kind") == "file").select("path", "records", "captures", "complete")
    return (files.select("path", "format", (F.col("length") == 0).alias("empty"))
                 .join(summary, "path", "left")
                 .select("path", "format", F.coalesce("records", F.lit(0)).alias("records"),
                         F.coalesce("captures", F.lit(0)).alias("captures"),
                         F.coalesce("complete", F.lit(False)).alias("complete"), "empty"))
