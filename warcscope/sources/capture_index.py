"""An index of archived captures by URL, time and byte range, to fetch one page without reading whole archives.

Archives hold one record per gzip member, so a member's bytes alone give its record.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.functions.dates import crawl_timestamp
from warcscope.functions.urls import url_host
from warcscope.sources import archives as AR

INDEX_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("record_offset", T.LongType()), T.StructField("record_length", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("crawl_date", T.LongType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body_sha1", T.StringType())])


def status_and_body(block: bytes) -> tuple[int | None, memoryview]:
    """The status code of an HTTP answer and its body; other blocks are all body."""
    if not block.startswith(b"HTTP/"):
        return None, memoryview(block)
    status = re.match(rb"HTTP/\S* +([0-9]{3})(?![0-9])", block)
    blank = re.search(rb"\r\n\r\n|\n\n", block)
    return int(status[1]) if status else None, memoryview(block)[blank.end() if blank else len(block):]


def index_rows(path: str, fmt: str | None, chunks: Iterable[bytes]) -> Iterator[dict]:
    """One row per complete capture of a file. They wait for the end of the file, without their contents."""
    members: list[tuple[int, int]] = []
    size, found = 0, []

    def counted() -> Iterator[bytes]:
        nonlocal size
        for chunk in chunks:
            size += len(chunk)
            yield chunk

    try:
        for record in AR.records_in(counted(), fmt, members):
            if record.is_capture:
                status, body = status_and_body(record.block)
                found.append((record.place, {"path": path, "url": record.url, "crawl_date": record.crawl_date, "http_status": status,
                                             "body_sha1": hashlib.sha1(body).hexdigest()}))
    except (AR.Truncated, zlib.error, ValueError):
        pass  # the file ends early: records before that count
    plain, stored = [x for x, _ in members], [x for _, x in members] + [size]
    for place, row in found:
        member = bisect_right(plain, place) - 1
        yield row | {"record_offset": stored[member], "record_length": stored[member + 1] - stored[member]}


def store_index(files: DataFrame, folder: str) -> DataFrame:
    """Index archive files (``path``, ``format`` and maybe ``content``) into ``folder``, in order of URL and time."""
    spark = files.sparkSession
    found, ordered = os.path.join(folder, "found"), os.path.join(folder, "index")
    AR.scan(files, index_rows, INDEX_SCHEMA).write.parquet(found)
    (spark.read.parquet(found).withColumn("domain", url_host("url"))
          .select("path", "record_offset", "record_length", "url", "crawl_date", "domain", "http_status", "body_sha1")
          .orderBy("url", "crawl_date", "path", "record_offset").write.parquet(ordered))
    return spark.read.parquet(ordered)


def fetch_capture(index: DataFrame, url: str, crawl_date: int, folder: str = "") -> AR.Record | None:
    """The capture of ``url`` nearest in time to ``crawl_date``, the earlier one if two are equally near.

    Only its own bytes are read. ``folder`` is where the index's paths start, unless they are whole."""
    away = F.abs(F.timestamp_diff("SECOND", crawl_timestamp("crawl_date"), crawl_timestamp(F.lit(crawl_date))))
    row = (index.filter(F.col("url") == url).orderBy(away.asc_nulls_last(), "crawl_date", "path", "record_offset")
                .select("path", "record_offset", "record_length").first())
    if row is None:
        return None
    system, path = AR.file_system(os.path.join(folder, row["path"]))
    with system.open_input_file(path) as file:
        file.seek(row["record_offset"])
        data = file.read(row["record_length"])
    return next(x for x in AR.records_in([data], None) if x.is_capture and x.url == url)
