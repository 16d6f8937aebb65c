"""Operators over captured records: headers, page parsing, text, links, language.

Header removal, keys, hosts and filters are JVM-side expressions. Everything
that needs an HTML parse goes through one Arrow-batched pandas UDF per plan
(:func:`analyse_pages`), which calls the per-page helper in
:mod:`warcscope.functions.html`. The UDF is marked non-deterministic so that
Catalyst never copies it into several projections or filters: each page is
parsed once per plan. None of these operators shuffles except where a query
groups (dedupe, per-site and per-file reports).
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.functions import html as H
from warcscope.functions.language import SEED_PROFILES, as_sets
from warcscope.functions.urls import url_host, url_key

LINK_TYPE = T.ArrayType(T.StructType([T.StructField("dest", T.StringType()),
                                      T.StructField("anchor", T.StringType())]))
PAGE_TYPE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("clean_html", T.StringType()),
    T.StructField("main_html", T.StringType()),
    T.StructField("main_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("main_lang", T.StringType()),
    T.StructField("links", LINK_TYPE),
    T.StructField("error", T.StringType()),
])


RECORD_KEY = ["archive_file", "record_offset"]


def distinct_records(captures: DataFrame) -> DataFrame:
    """One row per (archive_file, record_offset): repeated reads of a file collapse.

    Copies of a record are identical, so the raw content never needs to move:
    a key-only aggregate finds the keys that occur more than once and the
    first copy of each (by Parquet file path and row index), and a left join to
    that list, which Spark broadcasts while it is small, filters out the others.
    Streams and inputs that are not file scans are deduplicated by a shuffle on the key.
    """
    if captures.isStreaming:
        return captures.dropDuplicates(RECORD_KEY)
    try:
        ided = captures.select("*", F.col("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_row"))
        ided.schema
    except AnalysisException:  # not a file scan: no row identity to keep
        return captures.dropDuplicates(RECORD_KEY)
    repeated = (ided.groupBy(*RECORD_KEY)
                    .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("_file", "_row")).alias("_keep"))
                    .filter(F.col("_n") > 1).select(*RECORD_KEY, "_keep"))
    joined = ided.join(repeated, RECORD_KEY, "left")
    first = F.col("_keep").isNull() | ((F.col("_file") == F.col("_keep._file")) & (F.col("_row") == F.col("_keep._row")))
    return joined.filter(first).select(*captures.columns)


def strip_http_headers(raw: Column | str) -> Column:
    """The body of a record: for content starting with 'HTTP/', everything after
    the first empty line (CRLF CRLF or LF LF), or '' without one. Other content
    passes unchanged and null stays null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    blank = r"(\r\n\r\n|\n\n)"
    return (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(c.startswith("HTTP/"),
                   F.when(c.rlike(blank), F.regexp_replace(c, r"(?s)^HTTP/.*?" + blank, ""))
                    .otherwise(F.lit("")))
             .otherwise(c))


def with_body(captures: DataFrame) -> DataFrame:
    """Adds ``html``: the record body after its HTTP header block."""
    return captures.withColumn("html", strip_http_headers("raw_content"))


def html_records(captures: DataFrame, status_ok: bool = False, non_empty: bool = False,
                 dedupe: bool = True) -> DataFrame:
    """Distinct text/html records with their body; optionally only status 200
    and only records with a non-empty body after the headers. ``dedupe=False``
    is for inputs already holding one row per record."""
    records = distinct_records(captures) if dedupe else captures
    df = with_body(records.filter(F.col("mime_type") == "text/html"))
    if status_ok:
        df = df.filter(F.col("http_status") == "200")
    if non_empty:
        df = df.filter(F.col("html").isNotNull() & (F.col("html") != ""))
    return df


def page_parser(want_main: bool = True, want_links: bool = False,
                profiles: dict | None = None, want_repaired: bool = False):
    """A pandas UDF (html, url) -> PAGE_TYPE struct; one parse per page."""
    sets = as_sets(profiles or SEED_PROFILES)

    def parse_batch(markup: pd.Series, url: pd.Series) -> pd.DataFrame:
        records = []
        for h, u in zip(markup, url):
            r = H.analyse(h, u, want_links=want_links, want_main=want_main, want_repaired=want_repaired)
            r["lang"] = None if r["text"] is None else H.language_of(r["text"], sets)
            r["main_lang"] = None if r["main_text"] is None else H.language_of(r["main_text"], sets)
            if r["links"] is not None:
                r["links"] = [{"dest": d, "anchor": a} for d, a in r["links"]]
            records.append(r)
        return pd.DataFrame.from_records(records, columns=[f.name for f in PAGE_TYPE.fields])

    return F.pandas_udf(parse_batch, PAGE_TYPE).asNondeterministic()


def analyse_pages(df: DataFrame, html_col: str = "html", url_col: str = "url",
                  want_main: bool = True, want_links: bool = False,
                  profiles: dict | None = None, want_repaired: bool = False) -> DataFrame:
    """Adds ``page``: title, text, repaired page (``want_repaired``), main
    block, language and links of each row's HTML.

    Only the columns the parser needs cross into Python; the rest stay in the JVM.
    """
    parser = page_parser(want_main, want_links, profiles, want_repaired)
    return df.withColumn("page", parser(F.col(html_col), F.col(url_col)))


def with_url_key(df: DataFrame, url_col: str = "url") -> DataFrame:
    return df.withColumn("hash", url_key(url_col))


def with_domain(df: DataFrame, url_col: str = "url", name: str = "domain") -> DataFrame:
    return df.withColumn(name, url_host(url_col))


def link_edges(pages: DataFrame) -> DataFrame:
    """(crawl_date, src, dest, anchor): one edge per link of each analysed page."""
    return (pages.select("crawl_date", F.col("url").alias("src"), F.explode("page.links").alias("l"))
                 .select("crawl_date", "src", F.col("l.dest").alias("dest"),
                         F.coalesce(F.col("l.anchor"), F.lit("")).alias("anchor")))


def words_of(text: Column) -> Column:
    """Unicode-lower-cased words: maximal runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def term_occurrences(text: Column, term: str) -> Column:
    """How many words of ``text`` equal ``term`` after lower-casing both."""
    t = F.lower(F.lit(term))
    return F.size(F.filter(words_of(text), lambda w: w == t)).cast("long")


def with_registrable_domain(df: DataFrame, suffixes: DataFrame, host_col: str = "domain",
                            name: str = "site") -> DataFrame:
    """Adds ``name``: the registrable domain of ``host_col`` by a suffix table.

    ``suffixes`` has one column ``suffix`` of public suffixes in lower case
    (``com``, ``co.uk``, ...). The registrable domain is the longest suffix
    that ends the host plus one more label; a host that is itself a suffix,
    or matches none, keeps its whole value. Work is done once per distinct
    host: each host's candidate suffixes are joined to the table, and the result
    is joined back to the rows by host.
    """
    hosts = df.select(F.col(host_col).alias("_host")).filter(F.col("_host").isNotNull()).distinct()
    labels = F.split(F.col("_host"), r"\.")
    cands = (hosts.select("_host", F.posexplode(labels).alias("_i", "_l"))
                  .select("_host", "_i", F.array_join(F.slice(labels, F.col("_i") + 1, F.size(labels)), ".")
                          .alias("suffix")))
    table = suffixes.select(F.lower("suffix").alias("suffix")).distinct()
    best = (cands.join(table, "suffix").groupBy("_host").agg(F.min("_i").alias("_i")))
    sites = (hosts.join(best, "_host", "left")
                  .select("_host", F.when(F.col("_i") > 0,
                                          F.array_join(F.slice(labels, F.col("_i"), F.size(labels)), "."))
                                    .otherwise(F.col("_host")).alias(name)))
    return df.join(sites, df[host_col] == sites["_host"], "left").drop("_host")
