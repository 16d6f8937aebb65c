"""Jobs over captured archive records: keys, headers, text, language, links, reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.functions.dates import run_stamp
from warcscope.functions.language import SEED_PROFILES
from warcscope.functions.urls import url_host, url_key
from warcscope.operators import language as L
from warcscope.operators import links as LK
from warcscope.operators import pages as PG
from warcscope.operators import search as SE
from warcscope.operators import versions as V
from warcscope.operators.subjects import latest_text_per_hash
from warcscope.session import run_dir
from warcscope.sources.tables import read_table


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def url_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct captured URL with its 128-bit key and bare lower-case host."""
    urls = _captures(spark, root).select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_key("url").alias("hash"), url_host("url").alias("domain"))


def strip_http_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record's body without its HTTP status line and headers."""
    return (PG.distinct_records(_captures(spark, root))
            .select("archive_file", "record_offset", PG.strip_http_headers("raw_content").alias("html")))


def page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title of each HTML record with a non-empty body."""
    pages = PG.analyse_pages(PG.html_records(_captures(spark, root), non_empty=True), want_main=False)
    return pages.select("archive_file", "record_offset", "url", F.col("page.title").alias("title"))


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of each HTML record: markup removed, entities decoded, spaces collapsed."""
    pages = PG.analyse_pages(PG.html_records(_captures(spark, root)), want_main=False)
    return pages.select("archive_file", "record_offset", F.col("page.text").alias("text"))


def main_content_text(spark: SparkSession, root: str) -> DataFrame:
    """The main block of each HTML page, as repaired HTML and as text."""
    pages = PG.analyse_pages(PG.html_records(_captures(spark, root), non_empty=True))
    return pages.select("archive_file", "record_offset", "url",
                        F.col("page.main_html").alias("main_html"),
                        F.col("page.main_text").alias("main_text"),
                        F.col("page.error").alias("error"))


def page_languages(spark: SparkSession, captures: DataFrame, learn: bool = True) -> DataFrame:
    """(archive_file, record_offset, domain, text, lang) of 200 HTML pages with a body.

    The visible text is extracted once and materialised under the working
    folder. With ``learn``, seed profiles label the pages, profiles are
    learned from the labelled text, and the text is labelled again with the
    learned and seed words together.
    """
    pages = PG.analyse_pages(PG.html_records(captures, status_ok=True, non_empty=True), want_main=False)
    path = os.path.join(run_dir(spark, "page_languages"), "text")
    (pages.select("archive_file", "record_offset", "domain", F.col("page.text").alias("text"),
                  F.col("page.lang").alias("lang"))
          .write.mode("overwrite").parquet(path))
    texts = spark.read.parquet(path)
    if not learn:
        return texts
    learned = L.learn_profiles(texts.filter(F.col("lang") != "und"))
    profiles = L.profiles_dict(learned, SEED_PROFILES)
    return texts.withColumn("lang", L.text_language(F.col("text"), profiles))


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each 200 HTML page's visible text, by learned word profiles."""
    return page_languages(spark, _captures(spark, root)).select("archive_file", "record_offset", "lang")


def language_mix_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Per site: 200 HTML pages with a body and the share detected as English."""
    langs = page_languages(spark, _captures(spark, root)).filter(F.col("domain").isNotNull())
    return (langs.groupBy("domain")
                 .agg(F.count(F.lit(1)).alias("pages"),
                      F.avg((F.col("lang") == "en").cast("double")).alias("english_share")))


def dedupe_captures(spark: SparkSession, root: str) -> DataFrame:
    """First capture of each URL (least crawl_date, then file and offset) and its
    number of distinct records; later captures are written as a side table."""
    out = run_dir(spark, "dedupe_captures")
    records = PG.distinct_records(_captures(spark, root)).filter(F.col("url").isNotNull())
    first = (records.groupBy("url")
                    .agg(F.min(F.struct("crawl_date", "archive_file", "record_offset")).alias("f"),
                         F.count(F.lit(1)).alias("captures"))
                    .select("url", "f.crawl_date", "f.archive_file", "f.record_offset", "captures"))
    path = os.path.join(out, "first")
    first.write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path)
    rejected = records.join(kept.select("archive_file", "record_offset"), ["archive_file", "record_offset"],
                            "left_anti")
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    return kept


DEDUPE_CAPTURES_SQL = """
WITH R AS (SELECT DISTINCT ON (archive_file, record_offset) * FROM captures)
SELECT url, arg_min(crawl_date, (crawl_date, archive_file, record_offset)) AS crawl_date,
       arg_min(archive_file, (crawl_date, archive_file, record_offset)) AS archive_file,
       arg_min(record_offset, (crawl_date, archive_file, record_offset)) AS record_offset,
       count(*) AS captures
FROM R WHERE url IS NOT NULL GROUP BY url"""


def page_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each version of a page's main text, when it was seen and how many words changed."""
    pages = PG.html_records(_captures(spark, root), status_ok=True, non_empty=True)
    path = os.path.join(run_dir(spark, "page_version_history"), "words")
    V.page_words(pages).write.parquet(path)
    return V.versions(spark.read.parquet(path))


def recrawl_history(spark: SparkSession, root: str) -> DataFrame:
    """Per site: URLs, records, recrawled URLs and the crawl period.

    URLs are aggregated first, so the per-site step sees one row per URL.
    """
    records = PG.distinct_records(_captures(spark, root)).filter(F.col("domain").isNotNull())
    per_url = records.groupBy("domain", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("crawl_date").alias("lo"), F.max("crawl_date").alias("hi"))
    return per_url.groupBy("domain").agg(
        F.count("url").alias("urls"), F.sum("n").cast("long").alias("captures"),
        F.sum((F.col("n") > 1).cast("long")).alias("recrawled_urls"),
        F.min("lo").alias("first_crawl"), F.max("hi").alias("last_crawl"))


RECRAWL_HISTORY_SQL = """
WITH R AS (SELECT DISTINCT ON (archive_file, record_offset) * FROM captures),
U AS (SELECT domain, url, count(*) AS n, min(crawl_date) AS lo, max(crawl_date) AS hi
      FROM R WHERE domain IS NOT NULL GROUP BY domain, url)
SELECT domain, count(url) AS urls, CAST(sum(n) AS BIGINT) AS captures,
       CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS recrawled_urls,
       min(lo) AS first_crawl, max(hi) AS last_crawl
FROM U GROUP BY domain"""


def capture_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per archive file: records by outcome and the crawl period."""
    r = PG.distinct_records(_captures(spark, root))
    empty = F.col("raw_content").isNull() | (F.col("raw_content") == "")

    def n(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    return r.groupBy("archive_file").agg(
        F.count(F.lit(1)).alias("records"),
        n((F.col("mime_type") == "text/html") & (F.col("http_status") == "200") & ~empty).alias("html_ok"),
        n(F.col("http_status").startswith("3")).alias("redirects"),
        n(F.col("http_status").startswith("4") | F.col("http_status").startswith("5")).alias("errors"),
        n(empty).alias("empty"),
        F.min("crawl_date").alias("first_crawl"), F.max("crawl_date").alias("last_crawl"))


CAPTURE_INVENTORY_SQL = """
WITH R AS (SELECT DISTINCT ON (archive_file, record_offset) * FROM captures)
SELECT archive_file, count(*) AS records,
  CAST(count(*) FILTER (WHERE mime_type = 'text/html' AND http_status = '200'
                        AND raw_content IS NOT NULL AND raw_content <> '') AS BIGINT) AS html_ok,
  CAST(count(*) FILTER (WHERE http_status LIKE '3%') AS BIGINT) AS redirects,
  CAST(count(*) FILTER (WHERE http_status LIKE '4%' OR http_status LIKE '5%') AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE raw_content IS NULL OR raw_content = '') AS BIGINT) AS empty,
  min(crawl_date) AS first_crawl, max(crawl_date) AS last_crawl
FROM R GROUP BY archive_file"""


def reader_rows(captures: DataFrame, at: dt.datetime | None = None,
                langs: tuple[str, ...] = ("en",), dedupe: bool = True, keep_failed: bool = False) -> DataFrame:
    """Main text of 200 HTML captures in ``langs``, keyed by URL hash, stamped once.

    Returns (hash, crawl_date, domain, url, reader, extract_date, error); the
    language is that of the extracted main text. ``keep_failed`` adds pages whose
    parse failed in any language, and ``in_language`` to tell them apart.
    """
    pages = PG.analyse_pages(PG.html_records(captures, status_ok=True, non_empty=True, dedupe=dedupe))
    wanted = F.coalesce(F.col("page.main_lang").isin(*langs), F.lit(False))
    extra = [wanted.alias("in_language")] if keep_failed else []
    return (pages.filter(wanted | F.col("page.error").isNotNull() if keep_failed else wanted)
                 .select(url_key("url").alias("hash"), "crawl_date", "domain", "url",
                         F.col("page.main_text").alias("reader"), run_stamp(at).alias("extract_date"),
                         F.col("page.error").alias("error"), *extra))


def write_reader_tables(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Write reader rows, split them into webpages and content, count failures."""
    path = os.path.join(out, "reader_rows")
    rows.write.mode("overwrite").parquet(path)
    every = spark.read.parquet(path)
    written = every.filter("in_language").drop("in_language") if "in_language" in every.columns else every
    written.select("hash", "crawl_date", "domain", "url").write.mode("overwrite").parquet(
        os.path.join(out, "webpages"))
    written.select("hash", F.col("reader").alias("text"), "extract_date").write.mode("overwrite").parquet(
        os.path.join(out, "page_content"))
    (every.groupBy(F.col("error").isNotNull().alias("failed")).agg(F.count(F.lit(1)).alias("pages"))
            .write.mode("overwrite").parquet(os.path.join(out, "failures")))
    return written.drop("error")


def extract_reader_rows(spark: SparkSession, root: str) -> DataFrame:
    """English main text of each HTML capture, as reader rows and split tables."""
    out = run_dir(spark, "extract_reader_rows")
    rows = reader_rows(_captures(spark, root), keep_failed=True)
    return write_reader_tables(spark, rows, out)


def archive_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """One edge per <a href> of each HTML capture, with an absolute http(s) target."""
    pages = PG.analyse_pages(PG.html_records(_captures(spark, root), non_empty=True),
                             want_main=False, want_links=True)
    return PG.link_edges(pages)


def domain_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """Site-to-site link counts, aggregated map-side from page edges."""
    edges = archive_link_graph(spark, root)
    return (edges.select(url_host("src").alias("src_domain"), url_host("dest").alias("dest_domain"))
                 .groupBy("src_domain", "dest_domain").agg(F.count(F.lit(1)).alias("links")))


def site_link_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """Rank of each site by the links of other well-linked sites."""
    return LK.link_rank(spark, domain_link_graph(spark, root), run_dir(spark, "site_link_rank"), damping)


def uncaptured_links(spark: SparkSession, root: str) -> DataFrame:
    """Pages that captures link to but that were never captured, as seeds for the next crawl."""
    return LK.uncaptured_links(archive_link_graph(spark, root), _captures(spark, root))


def content_term_search(spark: SparkSession, root: str, term: str = "the") -> DataFrame:
    """Page texts containing ``term`` as a whole word (case-insensitive), with counts."""
    rows = read_table(spark, root, "page_content").dropDuplicates(["hash", "extract_date"])
    return (rows.select("hash", "extract_date", PG.term_occurrences(F.col("text"), term).alias("occurrences"))
                .filter(F.col("occurrences") > 0))


def full_text_search(spark: SparkSession, root: str, searches: list[str] | None = None, n: int = 10) -> DataFrame:
    """The best page texts for each search, by default for every label of the vocabulary."""
    out = run_dir(spark, "full_text_search")
    texts = latest_text_per_hash(read_table(spark, root, "page_content")).select("hash", "text")
    SE.build_index(texts, os.path.join(out, "index"))
    asked = (read_table(spark, root, "vocab").select(F.col("pref_label").alias("search")) if searches is None
             else spark.createDataFrame([(x,) for x in searches], "search string"))
    return SE.search_many(spark, os.path.join(out, "index"), asked, out, n)


FULL_TEXT_SEARCH_SQL = r"""
WITH T AS (SELECT hash, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'), lambda x: x <> '') AS words FROM page_content
           WHERE text IS NOT NULL AND hash IS NOT NULL QUALIFY row_number() OVER (PARTITION BY hash ORDER BY extract_date DESC) = 1),
L AS (SELECT hash, words, len(words) AS l FROM T WHERE len(words) > 0),
P AS (SELECT hash, l, word, count(*) AS f FROM (SELECT hash, l, unnest(words) AS word FROM L) GROUP BY hash, l, word),
M AS (SELECT word, count(*) AS m FROM P GROUP BY word),
S AS (SELECT DISTINCT search, unnest(list_distinct(list_filter(regexp_split_to_array(lower(search), '[^\p{L}\p{Nd}]+'), lambda x: x <> ''))) AS word
      FROM (SELECT DISTINCT pref_label AS search FROM vocab)),
R AS (SELECT search, hash, sum(ln(1 + ((SELECT count(*) FROM L) - m + 0.5) / (m + 0.5)) * f * 2.2
                               / (f + 1.2 * (0.25 + 0.75 * l / (SELECT avg(l) FROM L)))) AS score
      FROM S JOIN M ON S.word = M.word JOIN P ON S.word = P.word GROUP BY search, hash)
SELECT search, CAST(rank AS INTEGER) AS rank, hash, score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, hash) AS rank FROM R) WHERE rank <= 10"""


CONTENT_TERM_SEARCH_SQL = r"""
WITH R AS (SELECT DISTINCT ON (hash, extract_date) * FROM page_content)
SELECT hash, extract_date, occurrences FROM (
  SELECT hash, extract_date,
         CAST(len(list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'), lambda x: x = 'the')) AS BIGINT)
           AS occurrences
  FROM R WHERE text IS NOT NULL)
WHERE occurrences > 0"""


URL_KEYS_SQL = """
SELECT url, md5(url) AS hash,
  CASE WHEN position('://' IN url) = 0 THEN NULL
       WHEN h = '' OR h LIKE '% %' OR position(chr(92) IN h) > 0 THEN NULL ELSE h END AS domain
FROM (SELECT url, regexp_replace(
        translate(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''),
                                 ':[0-9]*$', ''),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\\.', '') AS h
      FROM (SELECT DISTINCT url FROM captures WHERE url IS NOT NULL))"""


STRIP_HTTP_HEADERS_SQL = r"""
SELECT archive_file, record_offset,
  CASE WHEN raw_content IS NULL THEN NULL
       WHEN starts_with(raw_content, 'HTTP/') THEN
         CASE WHEN regexp_matches(raw_content, '(\r\n\r\n|\n\n)')
              THEN regexp_replace(raw_content, '^HTTP/(?s:.*?)(\r\n\r\n|\n\n)', '')
              ELSE '' END
       ELSE raw_content END AS html
FROM (SELECT DISTINCT ON (archive_file, record_offset) * FROM captures)"""
