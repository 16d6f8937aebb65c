"""Archive reading on made-up WARC and ARC files."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from warcscope.sources import archives as AR


def _member(data: bytes) -> bytes:
    return gzip.compress(data)


def _warc(rtype: str, url: str | None, block: bytes, date: str = "2024-05-06T07:08:09Z") -> bytes:
    head = [b"WARC/1.0", f"WARC-Type: {rtype}".encode()]
    if url:
        head.append(f"WARC-Target-URI: {url}".encode())
    head += [f"WARC-Date: {date}".encode(), f"Content-Length: {len(block)}".encode()]
    return _member(b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n")


def _arc(url: str, block: bytes, date: str = "20230922010203") -> bytes:
    return _member(f"{url} 192.0.2.1 {date} text/html {len(block)}\n".encode() + block + b"\n")


# Made-up archive contents.
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
WARC_FILE = (_warc("warcinfo", None, b"software: x\r\n")
             + _warc("request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n")
             + _warc("response", "http://WWW.A.example:80/p", HTTP + b"<p>body with WARC/1.0\r\n\r\ninside</p>")
             + _warc("metadata", "http://a.example/p", b"x: y")
             + _warc("response", "http://b.example/latin", HTTP + "café".encode("latin-1")))
ARC_FILE = (_arc("filedesc://x.arc.gz", b"1 1 InternetArchive\nURL IP-address Archive-date Content-type Archive-length\n")
            + _arc("https://c.example/a b", HTTP + b"<p>arc page</p>"))
TRUNCATED = (_warc("response", "http://d.example/1", HTTP + b"first")
             + _warc("response", "http://d.example/2", HTTP + b"second")[:40])


def _files(spark):
    rows = [("w.warc.gz", "warc", len(WARC_FILE), WARC_FILE), ("a.arc.gz", "arc", len(ARC_FILE), ARC_FILE),
            ("t.warc.gz", "warc", len(TRUNCATED), TRUNCATED), ("e.warc.gz", "warc", 0, b"")]
    return spark.createDataFrame(rows, "path string, format string, length long, content binary")


def test_captures(spark):
    files = _files(spark)
    caps = {(r.path, r.record_index): r for r in AR.captures_of(AR.scan_stored(files)).collect()}
    assert sorted(caps) == [("a.arc.gz", 1), ("t.warc.gz", 0), ("w.warc.gz", 2), ("w.warc.gz", 4)]
    w = caps[("w.warc.gz", 2)]
    assert w.url == "http://WWW.A.example:80/p" and w.domain == "a.example" and w.crawl_date == 20240506070809
    assert "WARC/1.0\r\n\r\ninside" in w.raw_content
    assert caps[("w.warc.gz", 4)].raw_content.endswith("caf�")
    a = caps[("a.arc.gz", 1)]
    assert a.url == "https://c.example/a b" and a.crawl_date == 20230922010203


def test_file_report(spark):
    files = _files(spark)
    got = {r.path: (r.records, r.captures, r.complete, r.empty)
           for r in AR.file_report(AR.scan_stored(files), files).collect()}
    assert got == {"w.warc.gz": (5, 2, True, False), "a.arc.gz": (2, 1, True, False),
                   "t.warc.gz": (1, 1, False, False), "e.warc.gz": (0, 0, True, True)}


def test_path_scan_matches_stored_scan(spark, tmp_path):
    for name, data in (("w.warc.gz", WARC_FILE), ("a.arc.gz", ARC_FILE)):
        (tmp_path / name).write_bytes(data)
    paths = spark.createDataFrame([(str(tmp_path / "w.warc.gz"), "warc"), (str(tmp_path / "a.arc.gz"), "arc")],
                                  "path string, format string")
    got = AR.captures_of(AR.scan_paths(paths)).select("record_index", "url", "raw_content")
    want = AR.captures_of(AR.scan_stored(_files(spark)).filter(F.col("path").isin("w.warc.gz", "a.arc.gz")))
    assert sorted(got.collect()) == sorted(want.select("record_index", "url", "raw_content").collect())
