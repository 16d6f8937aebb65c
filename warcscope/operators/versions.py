"""Versions of archived pages: what changed in a page's main text between captures."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.functions import html as H

CAPTURE = ["crawl_date", "archive_file", "record_offset"]  # identifies a capture of a URL, in order of time


@F.pandas_udf(T.StringType())
def article_pieces(markup: pd.Series) -> pd.Series:
    """Text of the first <article>, or of the whole page without one; tags and comments become spaces."""
    def pieces(page: str) -> str:
        root = H.parse(page)
        return " ".join(H.text_pieces(H.find_first(root, "article") or root))
    return markup.map(pieces)


@F.pandas_udf(T.LongType())
def words_in_common(one: pd.Series, other: pd.Series) -> pd.Series:
    """Number of words that two texts share, repeats counted, order ignored. Null shares none."""
    return pd.Series([(Counter((a or "").split()) & Counter((b or "").split())).total() for a, b in zip(one, other)], dtype="int64")


def page_words(pages: DataFrame) -> DataFrame:
    """(url, crawl_date, archive_file, record_offset, text, words, digest) of each page in ``html``.

    ``text`` is the main text's runs of letters and digits, parted by spaces."""
    words = F.regexp_extract_all(article_pieces("html"), F.lit(r"([\p{L}\p{Nd}]+)"))
    return (pages.select("url", *CAPTURE, words.alias("found"))
                 .select("url", *CAPTURE, F.array_join("found", " ").alias("text"), F.size("found").cast("long").alias("words"))
                 .withColumn("digest", F.sha2("text", 256)))


def versions(pages: DataFrame) -> DataFrame:
    """One row per version: a longest run of a URL's successive captures with the same words.

    ``pages`` comes from :func:`page_words`, stored. Captures are put in order by digest
    alone; texts are only fetched for the first capture of each version, to count the
    words gained and lost. Returning to an older text makes a new version.
    """
    in_time = Window.partitionBy("url").orderBy(*CAPTURE)
    changed = ~F.col("digest").eqNullSafe(F.lag("digest").over(in_time))
    runs = (pages.select("url", *CAPTURE, "digest").withColumn("changed", changed.cast("int"))
                 .withColumn("version", F.sum("changed").over(in_time).cast("int"))
                 .groupBy("url", "version")
                 .agg(F.min(F.struct(*CAPTURE)).alias("first"), F.max("crawl_date").alias("last_seen"), F.count("*").alias("captures"))
                 .withColumn("before", F.lag("first").over(Window.partitionBy("url").orderBy("version"))))
    now = pages.select("url", F.struct(*CAPTURE).alias("first"), F.col("text").alias("new"), "words")
    then = pages.select("url", F.struct(*CAPTURE).alias("before"), F.col("text").alias("old"), F.col("words").alias("had"))
    return (runs.join(now, ["url", "first"]).join(then, ["url", "before"], "left")
                .withColumn("same", words_in_common("new", "old"))
                .select("url", "version", F.col("first.crawl_date").alias("first_seen"), "last_seen", "captures", "words",
                        (F.col("words") - F.col("same")).alias("added"),
                        (F.coalesce("had", F.lit(0)) - F.col("same")).alias("removed")))
