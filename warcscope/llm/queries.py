"""Jobs over a folder of tables: each reads its tables and reports per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.llm import (article_text, decontaminate, fill_in_middle, language_id, near_dedup, packing, periodic_runs,
                           quality_classifier, quality_rules, sentence_spans, suffix_dedup, token_files, warc_normalise)
from warcscope.session import run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def sentence_span_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that stand in an earlier place too."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_passages(spark, docs)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = decontaminate.find_benchmark(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    found = quality_rules.judge(spark, table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; one fold of four is kept out of learning."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(language_id.fold("doc_id", 4) == 2, F.lit(False))
    known = language_id.learn_dictionaries(docs.filter(~held_out))
    found = language_id.predict_languages(spark, docs, known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents written as token-id files and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index, by_rank = token_files.write_token_files(spark, table(spark, root, "documents"), tokenizer, run_dir(spark, "token_ids"))
    return token_files.read_token_files(spark, index, by_rank)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document, or piece of a long one, in sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(spark, table(spark, root, "documents"), tokenizer)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality; one fold of five is kept out of learning."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality_classifier.learn_quality(docs, labels.filter(language_id.fold("doc_id", 5) != 0))
    found = quality_classifier.score_quality(spark, docs, model)
    held_out = F.coalesce(language_id.fold("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages as records of normalised WARC archives, repeated payloads as revisits."""
    return warc_normalise.archive_pages(spark, table(spark, root, "pages"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of each document, and the one document to keep of each."""
    return near_dedup.near_duplicates(spark, table(spark, root, "documents"))


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without any string of 200 bytes that occurs twice."""
    found = suffix_dedup.remove_repeated_strings(spark, table(spark, root, "documents"), 200, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged to learn filling in the middle, and the text rebuilt from that."""
    found = fill_in_middle.rearrange(table(spark, root, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    found = article_text.extract_articles(table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the longest run of repeated passages, digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
