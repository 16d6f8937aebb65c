"""New WARC files with the captures of one site each, made from archives of a whole crawl."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.functions.urls import url_host
from warcscope.sources import archives as AR
from warcscope.sources.runs import new_run, publish, published_runs

BLOCK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("record_index", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("crawl_date", T.LongType()), T.StructField("block", T.BinaryType())])
DIGEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("url", T.StringType()), T.StructField("crawl_date", T.LongType()),
    T.StructField("block_sha256", T.StringType())])


def block_rows(path: str, fmt: str | None, chunks: Iterable[bytes]) -> Iterator[dict]:
    """The complete captures of a file with their bytes."""
    try:
        for index, record in enumerate(AR.records_in(chunks, fmt)):
            if record.is_capture:
                yield {"path": path, "record_index": index, "url": record.url, "crawl_date": record.crawl_date, "block": record.block}
    except (AR.Truncated, zlib.error, ValueError):
        pass  # the file ends early: records before that count


def digest_rows(path: str, fmt: str | None, chunks: Iterable[bytes]) -> Iterator[dict]:
    for row in block_rows(path, fmt, chunks):
        yield {x: row[x] for x in ("path", "url", "crawl_date")} | {"block_sha256": hashlib.sha256(row["block"]).hexdigest()}


def response_record(name: str, url: str | None, crawl_date: int | None, block: bytes) -> bytes:
    """A response record in a gzip member of its own. ``name`` gives its id."""
    fields = ["WARC/1.0", "WARC-Type: response", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {url}")
    if crawl_date is not None:
        d = f"{crawl_date:014d}"
        fields.append(f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z")
    if block.startswith(b"HTTP/"):
        fields.append("Content-Type: application/http; msgtype=response")
    fields.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def export_sites(files: DataFrame, folder: str, file_size: int = 1 << 30) -> None:
    """Write every capture of the archive ``files`` to WARC files under ``folder``, one site in each.

    Captures are sorted by site and dealt out in even ranges, so a large site is written by
    several tasks and fills several files of about ``file_size`` bytes. Source files that an
    earlier run has exported to this folder are skipped, unless their ``length`` has changed.
    A file gets its name once it is whole, and a repeated task writes the same names again.
    """
    spark = files.sparkSession
    runs = published_runs(spark, folder)
    if runs:
        done = spark.read.parquet(*[os.path.join(x, "sources") for x in runs])
        files = files.join(done, ["path", "length"], "left_anti")
    run = new_run(spark, folder)
    files.select("path", "length").write.parquet(os.path.join(run, "sources"))
    AR.scan(files, block_rows, BLOCK_SCHEMA).write.parquet(os.path.join(run, "blocks"))
    target = os.path.join(run, "sites")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = AR.file_system(target)
        task, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        out, site, path, written, number = None, None, "", 0, 0

        def finish() -> pa.RecordBatch:
            out.close()
            system.move(f"{path}.{attempt}.part", path)
            return pa.RecordBatch.from_pydict({"path": [os.path.join(target, os.path.relpath(path, base))], "length": [written]})

        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if out is not None and (row["site"] != site or written >= file_size):
                    yield finish()
                    out = None
                if out is None:
                    site, written, number = row["site"], 0, number + 1
                    place = f"{base}/{'no-site' if site is None else 'site-' + re.sub('[^a-z0-9.-]', '_', site)[:150]}"
                    system.create_dir(place, recursive=True)
                    path = f"{place}/{task:06d}-{number:06d}.warc.gz"
                    out = system.open_output_stream(f"{path}.{attempt}.part", compression=None)
                data = response_record(f"{row['path']}#{row['record_index']}", row["url"], row["crawl_date"], row["block"])
                out.write(data)
                written += len(data)
        if out is not None:
            yield finish()

    order = ["site", "path", "record_index"]
    blocks = spark.read.parquet(os.path.join(run, "blocks")).withColumn("site", url_host("url"))
    (blocks.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "path string, length long")
           .write.parquet(os.path.join(run, "files")))
    publish(spark, run)


def exported_captures(spark: SparkSession, folder: str) -> DataFrame:
    """(path, site, url, crawl_date, block_sha256) of each capture in the exported files."""
    files = spark.read.schema("path string, length long").parquet(*[os.path.join(x, "files") for x in published_runs(spark, folder)])
    return (AR.scan(files.withColumn("format", F.lit("warc")), digest_rows, DIGEST_SCHEMA)
              .select("path", url_host("url").alias("site"), "url", "crawl_date", "block_sha256"))
