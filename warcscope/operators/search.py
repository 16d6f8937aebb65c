"""Ranked text search over a word index that is built once and read in small parts.

The index holds one row per word and text, clustered by word: a search reads only the
files and row groups that hold its words. Scores are BM25 with k1 = 1.2 and b = 0.75.

Many searches run as one job. A word that many searches share is looked up once for each
of them, but searches with the same words are answered once, and a text that can't reach the
best of a search is dropped early: each search first takes its best texts by rare words, and
common words bring in new texts only where they could still win.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from warcscope.operators.mentions import text_words
from warcscope.sources.tables import write_clustered

K1, B = 1.2, 0.75


def build_index(texts: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write the word index of ``texts`` (hash, text) to ``folder``.

    ``postings`` has word, hash and ``gain``: how much the word's weight counts in this text,
    from its occurrences and the text's length. ``words`` has word, ``weight`` and ``texts``.
    """
    words = texts.select("hash", text_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    counted = (words.select("hash", F.size("words").alias("length"), F.explode("words").alias("word"))
                    .groupBy("hash", "length", "word").agg(F.count("*").alias("f")))
    counted.write.parquet(os.path.join(folder, "_counted"))
    counted = texts.sparkSession.read.parquet(os.path.join(folder, "_counted"))
    total = counted.groupBy("hash").agg(F.first("length").alias("length")).agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    n, mean = total["n"], total["mean"] or 1.0
    gain = F.col("f") * (K1 + 1) / (F.col("f") + K1 * (1 - B + B * F.col("length") / mean))
    write_clustered(counted.select("word", "hash", gain.alias("gain")), os.path.join(folder, "postings"), ["word", "hash"], rows_per_file)
    weight = F.log(1 + (n - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    postings = texts.sparkSession.read.parquet(os.path.join(folder, "postings"))
    frequency = postings.groupBy("word").agg(F.count("*").alias("texts"), F.max("gain").alias("most"))
    write_clustered(frequency.select("word", "texts", weight.alias("weight"), (weight * F.col("most")).alias("most")),
                    os.path.join(folder, "words"), ["word"], rows_per_file)


def search_words(search: Column) -> Column:
    """The distinct words of a search in one order, whatever its case, order and repeats."""
    return F.array_sort(F.array_distinct(text_words(search)))


def _ranked(scored: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("words").orderBy(F.desc(F.round("score", 6)), "hash")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def search_one(spark: SparkSession, folder: str, search: str, n: int = 10) -> DataFrame:
    """(hash, score, rank) of the best texts for one search, from the parts of the index that hold its words."""
    wanted = [x for x in spark.range(1).select(search_words(F.lit(search))).first()[0]]
    words = spark.read.parquet(os.path.join(folder, "words")).filter(F.col("word").isin(wanted)).select("word", "weight")
    postings = spark.read.parquet(os.path.join(folder, "postings")).filter(F.col("word").isin(wanted))
    scored = postings.join(F.broadcast(words), "word").groupBy("hash").agg(F.sum(F.col("gain") * F.col("weight")).alias("score"))
    return _ranked(scored.withColumn("words", F.lit(0)), n).select("hash", "score", "rank")


def search_many(spark: SparkSession, folder: str, searches: DataFrame, out: str, n: int = 10, first_texts: int = 1000) -> DataFrame:
    """(search, rank, hash, score): the ``n`` best texts for each distinct ``search``.

    Words in at most ``first_texts`` texts, and the rarest word of each search, are looked up in
    full. The other words of a search can add no more than their highest gains: where the best
    texts so far are safe from that, other texts aren't fetched for them. Steps are written to ``out``.
    """
    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    asked = stored(searches.select("search").distinct().select("search", search_words(F.col("search")).alias("terms")), "asked")
    # Each set of words has a short number: it stands in every row that is moved for a search.
    numbered = stored(asked.select("terms").distinct().withColumn("words", F.monotonically_increasing_id()), "numbered")
    index = spark.read.parquet(os.path.join(folder, "words"))
    postings = spark.read.parquet(os.path.join(folder, "postings"))
    parts = numbered.select("words", F.explode("terms").alias("word")).join(index, "word")
    rarest = F.row_number().over(Window.partitionBy("words").orderBy("texts", "word")) == 1
    parts = stored(parts.withColumn("early", rarest | (F.col("texts") <= first_texts)), "parts")

    def products(rows: DataFrame, found: DataFrame) -> DataFrame:
        return rows.join(found, "word").groupBy("words", "hash").agg(F.sum(F.col("gain") * F.col("weight")).alias("score"))

    seen = stored(products(parts.filter("early").select("words", "word", "weight"), postings), "seen")
    late = parts.filter("not early")
    room = late.groupBy("words").agg(F.sum("most").alias("room"))
    last = _ranked(seen, n).filter(F.col("rank") == n).select("words", (F.col("score") - 1e-5).alias("last"))
    bounds = stored(last.join(room, "words", "full").select("words", F.coalesce("room", F.lit(0.0)).alias("room"),
                                                            F.coalesce("last", F.lit(0.0)).alias("last")), "bounds")
    # Texts that can't reach the best any more go here, before anything else is looked up or moved.
    able = stored(seen.join(bounds, "words", "left").filter("last IS NULL OR score + room >= last")
                      .select("words", "hash", "score", F.coalesce(F.expr("room < last"), F.lit(False)).alias("sure")), "able")
    unsure = late.join(bounds.filter("room >= last").select("words"), "words", "left_semi")
    looked_up = able.filter("sure").join(late.select("words", "word", "weight"), "words").join(postings, ["word", "hash"])
    more = looked_up.select("words", "hash", (F.col("gain") * F.col("weight")).alias("score"))
    everything = able.drop("sure").unionByName(more).unionByName(products(unsure.select("words", "word", "weight"), postings))
    best = _ranked(everything.groupBy("words", "hash").agg(F.sum("score").alias("score")), n)
    return asked.join(numbered, "terms").join(best, "words").select("search", "rank", "hash", "score")
