"""Taking sites out of a collection for good, as takedown requests demand."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.functions.urls import fold_ascii_case, url_host
from warcscope.operators import analytics as A
from warcscope.operators.integrity import Collection, load_scores, load_vocab, load_webpages
from warcscope.session import run_dir
from warcscope.sources.tables import read_table

ROWS = {"webpages": "page_rows", "page_content": "text_rows", "scores": "score_rows", "subject_examples": "example_rows"}


def on_sites(rows: DataFrame, host: str, sites: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``host`` is one of ``sites`` (``site``) or lies below one; with ``left_anti`` all others."""
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    found = (rows.select(host).filter(F.col(host).isNotNull()).distinct().withColumn("_site", F.explode(above))
                 .join(sites.select(fold_ascii_case("site").alias("_site")), "_site", "left_semi").select(host).distinct())
    return rows.join(found, host, how)


def largest_site(webpages: DataFrame) -> DataFrame:
    """The host with most pages (``site``), the least of equals."""
    return (webpages.select(url_host("url").alias("site"), "hash").filter(F.col("site").isNotNull())
                    .groupBy("site").agg(F.countDistinct("hash").alias("pages")).orderBy(F.desc("pages"), "site").limit(1).select("site"))


def remove_pages_of(tables: dict[str, DataFrame], vocab: DataFrame, sites: DataFrame, out: str) -> DataFrame:
    """Write the ``tables`` named in ``ROWS`` to ``out`` without the pages of ``sites``; returns what went.

    A page goes if any of its URLs lies on a listed site, whatever its ``domain`` says, and
    takes all rows of its hash along. Every other row stays as it is, repeated rows and rows
    with nulls too. ``out`` also gets the summaries of what is left, and ``removed_sites``,
    the list that later loads skip. One row per removed hash: its least URL, and how many
    rows each table lost.
    """
    spark = vocab.sparkSession
    sites.select(fold_ascii_case("site").alias("site")).distinct().write.parquet(os.path.join(out, "removed_sites"))
    sites = spark.read.parquet(os.path.join(out, "removed_sites"))
    pages = tables["webpages"].select("hash", url_host("url").alias("host"))
    on_sites(pages, "host", sites).select("hash").filter(F.col("hash").isNotNull()).distinct().write.parquet(os.path.join(out, "removed"))
    removed = spark.read.parquet(os.path.join(out, "removed"))

    report, left = removed, {}
    for name, column in ROWS.items():
        table, path = tables[name], os.path.join(out, name)
        lost = table.join(removed, "hash", "left_semi").groupBy("hash").agg(
            F.count("*").alias(column), *([F.min("url").alias("url")] if name == "webpages" else []))
        report = report.join(lost, "hash", "left")
        table.join(removed, "hash", "left_anti").select(table.columns).write.parquet(path)
        left[name] = spark.read.parquet(path)
    rest = Collection(webpages=load_webpages(left["webpages"]), scores=load_scores(left["scores"]), vocab=load_vocab(vocab))
    A.domain_summary(rest).write.parquet(os.path.join(out, "domain_summary"))
    A.label_summary(rest).write.parquet(os.path.join(out, "label_summary"))
    return report.select("hash", "url", *[F.coalesce(x, F.lit(0)).alias(x) for x in ROWS.values()])


def remove_sites(spark: SparkSession, root: str, sites: list[str] | None = None) -> DataFrame:
    """Remove ``sites``, by default the largest one, from the stored tables; returns the removed pages."""
    tables = {x: read_table(spark, root, x) for x in ROWS}
    listed = largest_site(tables["webpages"]) if sites is None else spark.createDataFrame([(x,) for x in sites], "site string")
    return remove_pages_of(tables, read_table(spark, root, "vocab"), listed, run_dir(spark, "remove_sites"))


REMOVE_SITES_SQL = """
WITH H AS (
  SELECT hash, url, regexp_replace(
    translate(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\\.', '') AS host
  FROM webpages),
W AS (SELECT hash, url, CASE WHEN host = '' OR host LIKE '% %' OR position(chr(92) IN host) > 0 THEN NULL ELSE host END AS host FROM H),
SITE AS (SELECT host AS site FROM W WHERE host IS NOT NULL GROUP BY host ORDER BY count(DISTINCT hash) DESC, host LIMIT 1),
R AS (SELECT DISTINCT hash FROM W, SITE WHERE host = site OR ends_with(host, '.' || site))
SELECT hash, (SELECT min(url) FROM W WHERE W.hash = R.hash) AS url,
       (SELECT count(*) FROM webpages t WHERE t.hash = R.hash) AS page_rows,
       (SELECT count(*) FROM page_content t WHERE t.hash = R.hash) AS text_rows,
       (SELECT count(*) FROM scores t WHERE t.hash = R.hash) AS score_rows,
       (SELECT count(*) FROM subject_examples t WHERE t.hash = R.hash) AS example_rows
FROM R WHERE hash IS NOT NULL"""
