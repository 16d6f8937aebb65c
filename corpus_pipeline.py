"""Training corpus from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables, and returns a DataFrame. All but the last return documents, with
the columns they came with. ``run`` writes every stage's result before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.llm import decontaminate, near_dedup, packing, quality_rules, sentence_spans
from warcscope.session import run_dir

#: Rows are matched by a hash of id and text, so missing or repeated ids do no harm.
_KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the weakly supervised quality rules keep."""
    docs = _keyed(docs)
    verdicts = quality_rules.judge(spark, docs, id_column=_KEY)
    return docs.join(verdicts.filter("kept").select(_KEY), _KEY, "left_semi").drop(_KEY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    docs = _keyed(docs)
    classes = near_dedup.near_duplicates(spark, docs, id_column=_KEY)
    return docs.join(classes.filter("kept").select(_KEY), _KEY, "left_semi").dropDuplicates([_KEY]).drop(_KEY)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    found = sentence_spans.remove_repeated_passages(spark, docs)
    found = found.filter((F.col("n_removed_bytes") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    docs = _keyed(docs)
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    hits = decontaminate.find_benchmark(spark, docs, benchmark, id_column=_KEY)
    return docs.join(hits.filter("n_hit > 0").select(_KEY), _KEY, "left_anti").drop(_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` under ``root``; returns the last one's result."""
    docs, folder = spark.read.parquet(os.path.join(root, "documents.parquet")), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
