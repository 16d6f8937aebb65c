"""Structured Streaming jobs that keep the collection current as files arrive.

Each job reads a landing folder with the file source (one Parquet file per
trigger by default), keeps its progress in a checkpoint folder and writes its
output in per-epoch folders. A micro-batch rewrites only its own epoch folder,
so a restart that replays an epoch replaces what that epoch wrote instead of
adding to it: restarts neither lose nor repeat rows.

* :func:`ingest_suggestion_stream` keeps, per document, the answer of the
  usable batch with the latest ``sent_at`` in Spark's state store (a
  streaming ``max_by`` aggregate in update mode) and logs each change.
* :func:`index_content_stream` scores arriving page texts not yet scored,
  leaving out the pages that earlier micro-batches noted.
* :func:`domain_summary_stream` keeps each (page, subject) winner in the
  state store and merges only changed winners into per-site partials.
* :func:`reader_row_stream` extracts English main text from arriving
  captures into a Parquet sink with exactly-once file commits.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.functions.dates import run_stamp
from warcscope.operators import subjects as SJ
from warcscope.operators.pages import distinct_records
from warcscope.plans.captures import reader_rows
from warcscope.session import run_dir
from warcscope.sources.tables import SCORES_SCHEMA

SUGGESTIONS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("endpoint", T.StringType()), T.StructField("batch_start", T.LongType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def epochs(spark: SparkSession, folder: str) -> list[int]:
    """Epoch numbers of the ``epoch=<n>`` folders under ``folder``."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = re.fullmatch(r"epoch=(\d+)", status.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_epochs(spark: SparkSession, folder: str, schema: T.StructType,
                below: int | None = None) -> DataFrame | None:
    """All committed epoch folders under ``folder`` (optionally only those < ``below``)."""
    found = [e for e in epochs(spark, folder) if below is None or e < below]
    if not found:
        return None
    return spark.read.schema(schema).parquet(*[os.path.join(folder, f"epoch={e}") for e in found])


def _run(query_builder, checkpoint: str, max_files: int):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# Service answers -------------------------------------------------------------

LOG_SCHEMA = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("version", T.StructType([T.StructField("sent_at", T.TimestampType()),
                                           T.StructField("batch_id", T.LongType())])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("uri", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("notation", T.StringType()), T.StructField("score", T.DoubleType())]))),
    T.StructField("suggest_date", T.LongType()),
])


def ingest_suggestion_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             at: dt.datetime | None = None, max_files: int = 1):
    """Consume answer files from ``source``; log each document's latest answer.

    The state store holds one (version, results) per document, where version
    is (sent_at, batch_id), so an answer that arrives late but was sent last
    still wins. Each micro-batch writes the documents it changed.
    """
    stamp = run_stamp(at)
    stream = (spark.readStream.schema(SUGGESTIONS_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(source))
    latest = (SJ.suggestion_entries(stream).groupBy("document_id")
              .agg(F.max(F.struct("sent_at", "batch_id")).alias("version"),
                   F.max_by("results", F.struct("sent_at", "batch_id")).alias("results")))
    log = os.path.join(out, "log")

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("suggest_date", stamp).write.mode("overwrite").parquet(
            os.path.join(log, f"epoch={epoch}"))

    return _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint, max_files)


def suggestion_scores(spark: SparkSession, out: str) -> DataFrame:
    """Current score rows of the answer log: the latest logged answer per document."""
    log = read_epochs(spark, os.path.join(out, "log"), LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], SCORES_SCHEMA)
    latest = (log.groupBy("document_id")
                 .agg(F.max_by(F.struct("results", "suggest_date"), "version").alias("l"))
                 .select("document_id", F.col("l.results").alias("results"),
                         F.col("l.suggest_date").alias("suggest_date")))
    return (latest.select(F.col("document_id").alias("hash"), F.explode("results").alias("r"), "suggest_date")
                  .select("hash", SJ.qid_of_uri(F.col("r.uri")).alias("qid"),
                          F.col("r.score").alias("score"), "suggest_date"))


# Page texts to scores ---------------------------------------------------------

CONTENT_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("extract_date", T.LongType()),
])
PAGE_KEY_SCHEMA = T.StructType([T.StructField("hash", T.StringType())])


def index_content_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         profiles: DataFrame, existing: DataFrame | None = None,
                         at: dt.datetime | None = None, max_files: int = 1, limit: int = 5):
    """Score arriving page texts and append up to ``limit`` subjects each.

    Each page is scored once, by its latest text in the micro-batch that first brings
    one, and never if ``existing`` has scores of it. Each micro-batch notes the pages it
    brought under ``out``, and later ones leave these out by a join on page keys alone.
    The profiles are laid out for scoring once, not for each micro-batch.
    """
    stamp = run_stamp(at)
    stream = (spark.readStream.schema(CONTENT_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(source))
    scored = None
    if existing is not None:
        path = os.path.join(run_dir(spark, "index_content_stream"), "scored")
        existing.select("hash").filter(F.col("hash").isNotNull()).distinct().write.parquet(path)
        scored = spark.read.schema(PAGE_KEY_SCHEMA).parquet(path)
    blocks = SJ.profile_blocks(profiles)
    log, offered = os.path.join(out, "log"), os.path.join(out, "offered")

    def write(batch: DataFrame, epoch: int) -> None:
        texts = SJ.latest_text_per_hash(batch)
        for done in (scored, read_epochs(spark, offered, PAGE_KEY_SCHEMA, below=epoch)):
            if done is not None:
                texts = texts.join(done, "hash", "left_anti")
        rows = SJ.best_in_blocks(SJ.packed_vectors(texts), blocks, limit).select("hash", "qid", "score")
        rows.withColumn("suggest_date", stamp).write.mode("overwrite").parquet(os.path.join(log, f"epoch={epoch}"))
        brought = batch.filter(F.col("text").isNotNull() & F.col("hash").isNotNull()).select("hash").distinct()
        brought.write.mode("overwrite").parquet(os.path.join(offered, f"epoch={epoch}"))

    return _run(stream.writeStream.foreachBatch(write), checkpoint, max_files)


def indexed_scores(spark: SparkSession, out: str) -> DataFrame:
    log = read_epochs(spark, os.path.join(out, "log"), SCORES_SCHEMA)
    return log if log is not None else spark.createDataFrame([], SCORES_SCHEMA)


# Score rows to the per-site summary -------------------------------------------

SUMMARY_SCHEMA = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("max_score", T.DoubleType()),
    T.StructField("avg_score", T.DoubleType()), T.StructField("min_score", T.DoubleType()),
    T.StructField("label_count", T.LongType()), T.StructField("unique_label_count", T.LongType()),
])


WINNER_SCHEMA = "hash string, qid string, score double, replaces boolean"
PARTIAL_SCHEMA = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("qid", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType()),
    T.StructField("hi", T.DoubleType()), T.StructField("lo", T.DoubleType()),
])


def domain_summary_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          webpages: DataFrame, max_files: int = 1):
    """Keep the per-site summary current while score files arrive.

    ``webpages`` is the loaded page table. The state store keeps each (hash, qid)'s
    winning score, with the times of the micro-batches that brought it and the first
    score; a micro-batch goes on only with winners that it made or replaced itself.
    Replaced scores are looked up in the log of earlier winners. Per-(site, QID)
    partials (count, sum, max, min) are merged with those changes; a group whose max
    or min may have been replaced is recomputed exactly from the winner log, cut to
    its QIDs by a semi-join. The site summary is then the aggregate of the partials,
    whose size is bounded by sites times subjects, not by score rows.
    """
    stream = (spark.readStream.schema(SCORES_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(source)).dropna(how="any")
    # Within a micro-batch the current time is one value, also if the batch is repeated after a stop.
    now = F.current_timestamp()
    changes = (stream.withColumn("came", now).groupBy("hash", "qid")
                     .agg(F.min(F.struct("suggest_date", "came", "score")).alias("best"), F.min("came").alias("first"))
                     .filter(F.col("best.came") == now)
                     .select("hash", "qid", F.col("best.score").alias("score"), (F.col("first") < now).alias("replaces")))
    winners, partials, snapshots = (os.path.join(out, d) for d in ("winners", "partials", "summary"))
    pages = webpages.select("hash", "domain")

    def write(batch: DataFrame, epoch: int) -> None:
        here = os.path.join(winners, f"epoch={epoch}")
        batch.sortWithinPartitions("qid").write.mode("overwrite").parquet(here)
        fresh = spark.read.schema(WINNER_SCHEMA).parquet(here)
        replaced = fresh.filter("replaces").select("hash", "qid")
        old = spark.createDataFrame([], "hash string, qid string, old_score double")
        any_replaced = not replaced.isEmpty()
        if any_replaced:
            old = (spark.read.schema(WINNER_SCHEMA).parquet(winners).filter(F.col("epoch") < epoch)
                        .join(replaced, ["hash", "qid"], "left_semi")
                        .groupBy("hash", "qid").agg(F.max_by("score", "epoch").alias("old_score")))
        moved = fresh.join(old, ["hash", "qid"], "left").join(pages, "hash")
        delta = (moved.groupBy("domain", "qid")
                      .agg(F.sum(F.col("old_score").isNull().cast("long")).alias("dn"),
                           F.sum(F.col("score") - F.coalesce(F.col("old_score"), F.lit(0.0))).alias("dt"),
                           F.max("score").alias("dhi"), F.min("score").alias("dlo")))
        earlier = [e for e in epochs(spark, partials) if e < epoch]
        prev = (spark.read.schema(PARTIAL_SCHEMA).parquet(os.path.join(partials, f"epoch={earlier[-1]}"))
                if earlier else spark.createDataFrame([], PARTIAL_SCHEMA))
        merged = (prev.join(delta, ["domain", "qid"], "full")
                      .select("domain", "qid",
                              (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("long").alias("n"),
                              (F.coalesce("total", F.lit(0.0)) + F.coalesce("dt", F.lit(0.0))).alias("total"),
                              F.greatest("hi", "dhi").alias("hi"), F.least("lo", "dlo").alias("lo")))
        # A replaced score that was the group's max or min may leave it stale.
        stale = (moved.filter(F.col("old_score").isNotNull()).join(prev, ["domain", "qid"])
                      .filter((F.col("old_score") >= F.col("hi")) | (F.col("old_score") <= F.col("lo")))
                      .select("domain", "qid").distinct())
        if any_replaced and not stale.isEmpty():
            log = (spark.read.parquet(winners).join(stale.select("qid").distinct(), "qid", "left_semi")
                        .groupBy("hash", "qid").agg(F.max_by("score", "epoch").alias("score")))
            exact = (log.join(pages, "hash").join(stale, ["domain", "qid"], "left_semi")
                        .groupBy("domain", "qid")
                        .agg(F.max("score").alias("hi2"), F.min("score").alias("lo2")))
            merged = (merged.join(exact, ["domain", "qid"], "left")
                            .select("domain", "qid", "n", "total", F.coalesce("hi2", "hi").alias("hi"),
                                    F.coalesce("lo2", "lo").alias("lo")))
        merged.write.mode("overwrite").parquet(os.path.join(partials, f"epoch={epoch}"))
        current = spark.read.schema(PARTIAL_SCHEMA).parquet(os.path.join(partials, f"epoch={epoch}"))
        (current.groupBy("domain")
                .agg(F.max("hi").alias("max_score"), (F.sum("total") / F.sum("n")).alias("avg_score"),
                     F.min("lo").alias("min_score"), F.sum("n").cast("long").alias("label_count"),
                     F.count(F.lit(1)).alias("unique_label_count"))
                .write.mode("overwrite").parquet(os.path.join(snapshots, f"epoch={epoch}")))

    return _run(changes.writeStream.outputMode("update").foreachBatch(write), checkpoint, max_files)


def current_summary(spark: SparkSession, out: str) -> DataFrame:
    """The latest committed summary snapshot."""
    found = epochs(spark, os.path.join(out, "summary"))
    if not found:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(os.path.join(out, "summary", f"epoch={found[-1]}"))


# Captures to reader rows --------------------------------------------------------

CAPTURES_SCHEMA = T.StructType([
    T.StructField("crawl_date", T.LongType()), T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("mime_type", T.StringType()),
    T.StructField("http_status", T.StringType()), T.StructField("archive_file", T.StringType()),
    T.StructField("record_offset", T.LongType()), T.StructField("raw_content", T.StringType()),
])


def reader_row_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      at: dt.datetime | None = None, max_files: int = 1):
    """Extract English main text from arriving capture files into ``out``.

    Records read twice are dropped by key in the state store; the Parquet
    sink commits each micro-batch's files exactly once.
    """
    stream = (spark.readStream.schema(CAPTURES_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(source))
    rows = reader_rows(distinct_records(stream), at, dedupe=False).drop("error")
    return _run(rows.writeStream.format("parquet").option("path", out).outputMode("append"),
                checkpoint, max_files)
