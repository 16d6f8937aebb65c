"""Which page texts name which subjects, for all labels of the vocabulary at once.

A label of several words is looked for only in texts that hold its rarest word. Texts are
cut into words once; the few texts left for each label are then searched for the phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_words(text: Column) -> Column:
    """Runs of letters and digits in lower case, in order."""
    return F.transform(F.filter(F.split(text, r"[^\p{L}\p{Nd}]+"), lambda w: w != ""), F.lower)


def _spaced(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def named_phrases(spark: SparkSession, texts: DataFrame, phrases: DataFrame, folder: str) -> DataFrame:
    """(hash, phrase) for each text (``hash``, ``text``) that has the words of a phrase one after another.

    ``phrases`` has distinct arrays ``words``; ``phrase`` is their text with single spaces around words.
    """
    words = text_words(F.col("text"))
    texts.select("hash", _spaced(words).alias("spaced"), F.array_distinct(words).alias("words")).write.parquet(f"{folder}/words")
    read = spark.read.parquet(f"{folder}/words")
    held = read.select("hash", F.explode("words").alias("word"))
    frequency = held.groupBy("word").agg(F.count("*").alias("texts"))
    parts = phrases.select(_spaced(F.col("words")).alias("phrase"), F.size("words").alias("size"),
                           F.explode(F.array_distinct("words")).alias("word"))
    texts_with = F.coalesce("texts", F.lit(0))
    rarest = (parts.join(frequency, "word", "left").groupBy("phrase", "size")
                   .agg(F.min_by("word", F.struct(texts_with, "word")).alias("word")))  # one that no text has finds none
    rarest.write.parquet(f"{folder}/rarest")
    found = held.join(spark.read.parquet(f"{folder}/rarest"), "word").select("hash", "phrase", "size")
    several = found.filter("size > 1").groupBy("hash").agg(F.collect_set("phrase").alias("phrases"))
    inside = F.filter("phrases", lambda x: F.col("spaced").contains(x))
    return (found.filter("size = 1").select("hash", "phrase")
                 .unionByName(read.select("hash", "spaced").join(several, "hash").select("hash", F.explode(inside).alias("phrase"))))


def mention_audit(spark: SparkSession, texts: DataFrame, scores: DataFrame, vocab: DataFrame, folder: str) -> DataFrame:
    """(qid, pref_label, named_pages, scored_pages, both_pages) of subjects that a text names or is scored with.

    ``scores`` has distinct (hash, qid). Labels without words are named nowhere.
    """
    labels = vocab.select("qid", "pref_label", text_words(F.col("pref_label")).alias("words")).withColumn("phrase", _spaced(F.col("words")))
    phrases = labels.filter(F.size("words") > 0).select("words").distinct()
    named_phrases(spark, texts, phrases, folder).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    scored = scores.join(texts.select("hash"), "hash", "left_semi").join(labels.select("qid", "phrase"), "qid")
    both = scored.join(named, ["hash", "phrase"], "left_semi").groupBy("qid").agg(F.count("*").alias("both_pages"))
    counts = named.groupBy("phrase").agg(F.count("*").alias("named_pages"))
    pages = scored.groupBy("qid").agg(F.count("*").alias("scored_pages"))
    every = (labels.join(counts, "phrase", "left").join(pages, "qid", "left").join(both, "qid", "left")
                   .fillna(0, ["named_pages", "scored_pages", "both_pages"]))
    return every.filter("named_pages > 0 or scored_pages > 0").select("qid", "pref_label", "named_pages", "scored_pages", "both_pages")
