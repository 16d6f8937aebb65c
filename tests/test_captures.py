"""Capture jobs: SQL checks, hand-made pages and accuracy bounds."""

from __future__ import annotations

import html
import re
from urllib.parse import urldefrag, urljoin, urlsplit

import pytest
from pyspark.sql import functions as F
from warcscope.operators.analytics import score_trend
from warcscope.operators.integrity import Collection
from warcscope.functions.urls import url_host
from warcscope.operators import pages as PG
from warcscope.plans import captures as C

from conftest import assert_same_rows, data_root, duck_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["url_keys", "strip_http_headers", "dedupe_captures", "recrawl_history",
                                  "capture_inventory", "content_term_search"])
def test_job_matches_sql(spark, sf, name):
    root = data_root(sf)
    cols, rows = duck_rows(root, getattr(C, name.upper() + "_SQL"))
    assert_same_rows(getattr(C, name)(spark, root), cols, rows)


def test_url_host_cases(spark):
    # Made-up URLs covering ports, user info, case, spaces and missing hosts.
    urls = [("https://User:pw@WWW.Example.COM:8080/a?b#c", "example.com"),
            ("http://www.www.x.org", "www.x.org"), ("http://ex_ample.org/p q", "ex_ample.org"),
            ("https://Café.Example/x", "café.example"), ("no-scheme.example/x", None),
            ("http:///path", None), ("http://bad host/x", None), ("http://a\\b/x", None),
            (None, None), ("http://host:/x", "host")]
    df = spark.createDataFrame([(u,) for u, _ in urls], "url string")
    got = [r[0] for r in df.select(url_host("url")).collect()]
    assert got == [d for _, d in urls]


def test_strip_http_headers(spark):
    # Made-up records with and without HTTP heads.
    rows = [("HTTP/1.1 200 OK\r\nA: b\r\n\r\n<p>x</p>\r\n\r\nmore", "<p>x</p>\r\n\r\nmore"),
            ("HTTP/1.0 200 OK\nA: b\n\nbody", "body"), ("HTTP/1.1 200 OK\r\nA: b", ""),
            ("<html>no header</html>", "<html>no header</html>"), (None, None), ("", "")]
    df = spark.createDataFrame([(r,) for r, _ in rows], "raw string")
    assert [r[0] for r in df.select(PG.strip_http_headers("raw")).collect()] == [b for _, b in rows]


# Made-up page: malformed markup, entities, a script holding "</p>", boilerplate.
PAGE = ("<!DOCTYPE html><html lang=\"en\"><head><title> A &amp; B  title </title>"
        "<style>p{x:1}</style><script>var s = \"</p>\";</script></head><body>"
        "<nav><a href=\"/home\">Home</a> | <a href='../up.html'>Up</a></nav><!-- note -->"
        "<div class=\"ad\">Sponsored: buy</div><article><h1>Head line</h1>"
        "<p>First <b>bold para with &quot;quotes&quot; and &amp;lt;tag&amp;gt; text that is long enough"
        "<p>Second para &copy; 2024 &middot; more words here to make it count"
        "<p><a href=\"//other.example/x\">other <i>site</i></a> <a href=\"#top\">top</a>"
        " <a href=\"mailto:a@b.c\">mail</a> <a href=\"javascript:void(0)\">js</a> <a href=\"\">self</a>"
        "</article><footer>&copy; Footer <a href=\"https://x.example/about\">About</a></footer></body>")


def _page_df(spark):
    return spark.createDataFrame([("https://www.site.example/dir/page.html#frag", PAGE, 20240101000000)],
                                 "url string, html string, crawl_date long")


def test_text_title_and_main(spark):
    row = PG.analyse_pages(_page_df(spark)).select("page.*").first()
    assert row["title"] == "A & B title"
    text = row["text"]
    assert "var s" not in text and "p{x:1}" not in text and "note" not in text
    assert "&lt;tag&gt;" in text and '"quotes"' in text and "© 2024 · more" in text
    assert re.sub(" ", "", text).startswith("A&Btitle")
    main = row["main_text"]
    assert main.startswith("Head line First bold para")
    for boiler in ("Sponsored", "Footer", "Home"):
        assert boiler not in main
    assert row["main_html"].startswith("<article>") and row["main_html"].endswith("</article>")
    assert row["error"] is None


def test_repaired_page_is_well_formed(spark):
    row = PG.analyse_pages(_page_df(spark), want_repaired=True).select("page.*").first()
    assert 'var s = "</p>";' in row["clean_html"]
    clean = re.sub(r"<script>.*?</script>", "<script></script>", row["clean_html"], flags=re.S)
    opened = re.findall(r"<(\w+)[ >]", clean)
    closed = re.findall(r"</(\w+)>", clean)
    voids = {"meta", "br", "img", "hr", "link", "input"}
    assert sorted(t for t in opened if t not in voids) == sorted(closed)


def test_links(spark):
    pages = PG.analyse_pages(_page_df(spark), want_main=False, want_links=True)
    edges = [(r.dest, r.anchor) for r in PG.link_edges(pages).collect()]
    assert edges == [
        ("https://www.site.example/home", "Home"), ("https://www.site.example/up.html", "Up"),
        ("https://other.example/x", "other site"), ("https://www.site.example/dir/page.html#top", "top"),
        ("https://www.site.example/dir/page.html", "self"), ("https://x.example/about", "About")]


def test_bad_pages_never_fail(spark):
    # Made-up broken inputs.
    bad = ["", "<", "<html><body><p>unclosed <b>tags", "</div></p>stray", "\x00�<<>>", None,
           "<a href='http://[bad/'>x</a>"]
    df = spark.createDataFrame([("http://a.example/", b) for b in bad], "url string, html string")
    rows = PG.analyse_pages(df, want_links=True).select("page.*").collect()
    assert len(rows) == len(bad)


def test_detect_language_accuracy(spark):
    root = data_root("sf0.1")
    langs = C.page_languages(spark, spark.read.parquet(f"{root}/captures.parquet"))
    pages = PG.html_records(spark.read.parquet(f"{root}/captures.parquet"), status_ok=True, non_empty=True)
    truth = pages.select("archive_file", "record_offset",
                         F.regexp_extract("html", r"<html lang=\"(\w+)\"", 1).alias("truth"))
    joined = langs.join(truth, ["archive_file", "record_offset"]).filter(
        F.size(F.split(F.trim("text"), r"\s+")) >= 50)
    n = joined.count()
    ok = joined.filter(F.col("lang") == F.col("truth")).count()
    assert n > 100 and ok / n >= 0.95


def test_extract_reader_rows_quality(spark):
    root = data_root("sf0.1")
    caps = spark.read.parquet(f"{root}/captures.parquet")
    rows = C.reader_rows(PG.distinct_records(caps))
    cand = PG.html_records(caps, status_ok=True, non_empty=True).select(
        "archive_file", "record_offset", "url", "crawl_date",
        F.regexp_extract("html", r"<html lang=\"(\w+)\"", 1).alias("truth"))
    kept = rows.select("url", "crawl_date", "reader").join(cand, ["url", "crawl_date"])
    en_total = cand.filter(F.col("truth") == "en").count()
    other_total = cand.filter(F.col("truth") != "en").count()
    en_kept = kept.filter(F.col("truth") == "en").select("archive_file", "record_offset").distinct().count()
    other_kept = kept.filter(F.col("truth") != "en").select("archive_file", "record_offset").distinct().count()
    assert en_kept / en_total >= 0.95
    assert other_kept / max(other_total, 1) <= 0.03
    assert rows.select("extract_date").distinct().count() == 1
    assert rows.filter(F.col("hash") != F.md5("url")).count() == 0


def _brute_text(body: str) -> str:
    """Text by regular expressions alone: an independent check."""
    body = re.sub(r"(?is)<!--.*?-->", " ", body)
    body = re.sub(r"(?is)<(script|style)[^>]*>.*?</\1\s*>", " ", body)
    body = re.sub(r"(?is)<!doctype[^>]*>", " ", body)
    body = re.sub(r"<[^>]*>", " ", body)
    return re.sub(r"\s+", " ", html.unescape(body)).strip()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_text_and_titles_match_brute_force(spark, sf):
    root = data_root(sf)
    caps = spark.read.parquet(f"{root}/captures.parquet")
    pages = PG.html_records(caps, non_empty=True).select("archive_file", "record_offset", "html")
    got = {(r.archive_file, r.record_offset): r for r in
           PG.analyse_pages(pages.withColumn("url", F.lit("http://x.example/")), want_main=False)
             .select("archive_file", "record_offset", "html", "page.text", "page.title").collect()}
    assert got
    for row in got.values():
        assert row.text.replace(" ", "") == _brute_text(row.html).replace(" ", "")
        m = re.search(r"(?is)<title[^>]*>(.*?)</title>", row.html)
        want = None if m is None else re.sub(r"\s+", " ", html.unescape(m.group(1))).strip()
        assert row.title == want


def test_links_match_brute_force(spark):
    root = data_root("sf0.01")
    caps = spark.read.parquet(f"{root}/captures.parquet")
    got = sorted((r.src, r.dest) for r in C.archive_link_graph(spark, root).collect())
    want = []
    for r in PG.html_records(caps, non_empty=True).select("url", "html").collect():
        body = re.sub(r"(?is)<!--.*?-->|<script[^>]*>.*?</script>", " ", r.html)
        for m in re.finditer(r"""(?is)<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)')""", body):
            href = html.unescape(m.group(1) if m.group(1) is not None else m.group(2)).strip()
            dest = urldefrag(r.url)[0] if href == "" else urljoin(r.url, href)
            if urlsplit(dest).scheme in ("http", "https"):
                want.append((r.url, dest))
    assert got == sorted(want)


def test_language_mix_close_to_markup_share(spark):
    root = data_root("sf0.1")
    mix = C.language_mix_by_domain(spark, root)
    caps = spark.read.parquet(f"{root}/captures.parquet")
    truth = (PG.html_records(caps, status_ok=True, non_empty=True).filter(F.col("domain").isNotNull())
             .groupBy("domain").agg(F.count(F.lit(1)).alias("n"),
                                    F.avg((F.regexp_extract("html", r"<html lang=\"(\w+)\"", 1) == "en")
                                          .cast("double")).alias("share")))
    joined = mix.join(truth, "domain")
    assert joined.filter(F.col("pages") != F.col("n")).count() == 0
    assert joined.filter((F.col("n") >= 30) & (F.abs(F.col("english_share") - F.col("share")) > 0.05)).count() == 0


def test_registrable_domain(spark):
    # Made-up hosts and suffix list.
    suffixes = spark.createDataFrame([("com",), ("co.uk",), ("uk",), ("example",)], "suffix string")
    hosts = [("blog.news.example", "news.example"), ("a.b.co.uk", "b.co.uk"), ("co.uk", "co.uk"),
             ("x.com", "x.com"), ("m.x.com", "x.com"), ("local", "local"), (None, None)]
    df = spark.createDataFrame([(h,) for h, _ in hosts], "domain string")
    got = {r.domain: r.site for r in PG.with_registrable_domain(df, suffixes).collect()}
    assert got == dict(hosts)


def test_trend_periods_are_utc_days_in_any_session(spark):
    pages = spark.createDataFrame([("a", 20240301003000, "d", "u"), ("b", 20240301235959, "d", "v")], "hash string, crawl_date long, domain string, url string")
    scores = spark.createDataFrame([("a", "Q1", 0.5, 1), ("b", "Q1", 0.7, 1)], "hash string, qid string, score double, suggest_date long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for grain in ("day", "month"):
            found = score_trend(Collection(pages, scores, None), grain).selectExpr("unix_timestamp(period)", "score_count").collect()
            assert [tuple(x) for x in found] == [(1709251200, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
