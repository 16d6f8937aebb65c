"""Byte ranges of archived captures, and archives of single sites, from made-up files."""

import gzip
import hashlib
import os

import pytest

from test_archives import ARC_FILE, HTTP, TRUNCATED, WARC_FILE, _warc
from warcscope.functions.urls import url_host
from warcscope.plans.collection import archives_in
from warcscope.session import run_dir
from warcscope.sources import archives as AR
from warcscope.sources import capture_index as CI
from warcscope.sources import site_archives as SA

MORE = (_warc("response", "http://b.example/latin", HTTP + b"later", date="2024-05-08T00:00:00Z")
        + _warc("response", "dns:b.example", b"192.0.2.1") + _warc("response", "http://b.example/latin", b"HTTP/1.0 404\n\nlater")
        + _warc("response", "http://ü%20b.example/", HTTP) + _warc("response", "http://b.example/cut", b"HTTP/1.1 200 OK"))


@pytest.fixture
def folder(tmp_path):
    for name, data in {"w.warc.gz": WARC_FILE, "x/a.arc.gz": ARC_FILE, "t.warc.gz": TRUNCATED, "e.warc.gz": b"", "m.warc.gz": MORE}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    return str(tmp_path)


def test_byte_ranges_hold_whole_records(spark, folder):
    index = CI.store_index(archives_in(spark, folder), run_dir(spark, "index-test"))
    rows = index.collect()
    captures = AR.captures_of(AR.scan(archives_in(spark, folder))).collect()
    assert sorted((x.path, x.url, x.crawl_date, x.domain) for x in rows) == sorted((x.path, x.url, x.crawl_date, x.domain) for x in captures)
    for row in rows:
        with open(row.path.removeprefix("file:"), "rb") as file:
            file.seek(row.record_offset)
            record = gzip.decompress(file.read(row.record_length))
        assert row.url.encode() in record[:300] and record.startswith((b"WARC/1.0", b"https://c.example/a b"))
    found = {(x.url, x.crawl_date, x.http_status): x.body_sha1 for x in rows}
    assert found["http://b.example/latin", 20240508000000, 200] == found["http://b.example/latin", 20240506070809, 404] == hashlib.sha1(b"later").hexdigest()
    assert found["dns:b.example", 20240506070809, None] == hashlib.sha1(b"192.0.2.1").hexdigest()
    assert found["http://b.example/cut", 20240506070809, 200] == hashlib.sha1(b"").hexdigest()


def test_the_nearest_capture_is_fetched(spark, folder):
    index = CI.store_index(archives_in(spark, folder), run_dir(spark, "index-test"))
    assert CI.fetch_capture(index, "http://b.example/latin", 20240507230000).block == HTTP + b"later"
    assert CI.fetch_capture(index, "http://b.example/latin", 20200101000000).crawl_date == 20240506070809
    assert CI.fetch_capture(index, "https://c.example/a b", 20240101000000).block.endswith(b"arc page</p>")
    assert CI.fetch_capture(index, "http://none.example/", 20240101000000) is None


def test_each_site_gets_archives_of_its_own_once(spark, folder):
    out = run_dir(spark, "export-test")
    blocks = AR.scan(archives_in(spark, folder), SA.block_rows, SA.BLOCK_SCHEMA).withColumn("site", url_host("url"))
    want = sorted((str(x.site), x.url, x.crawl_date, hashlib.sha256(x.block).hexdigest()) for x in blocks.collect())
    SA.export_sites(archives_in(spark, folder), out, file_size=300)
    for again in range(2):
        rows = SA.exported_captures(spark, out).collect()
        assert sorted((str(x.site), x.url, x.crawl_date, x.block_sha256) for x in rows) == want
        SA.export_sites(archives_in(spark, folder), out)
    sites = {}
    for row in rows:
        sites.setdefault(row.path, set()).add(row.site)
    assert all(len(x) == 1 for x in sites.values()) and sum(x == {"b.example"} for x in sites.values()) > 1
    with open(os.path.join(folder, "new.warc.gz"), "wb") as file:
        file.write(_warc("response", "http://b.example/new", HTTP))
    SA.export_sites(archives_in(spark, folder), out)
    assert SA.exported_captures(spark, out).count() == len(want) + 1
