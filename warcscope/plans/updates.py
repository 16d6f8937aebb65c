"""A stored collection that grows: new archive files and imported files join it run by run.

A store is a folder of runs. Each run writes its own pages, texts, scores, ledger of
archive files and refreshed summaries into a folder of its own, and publishes them all at
once by creating one small file there at the end. Readers see published runs only. A run
that stops half-way leaves nothing to clean up or repair: repeating it starts afresh. One
writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.functions.dates import run_stamp
from warcscope.operators import analytics as A
from warcscope.operators import subjects as SJ
from warcscope.operators.integrity import Collection, first_per_key, load_content, load_scores, load_vocab, load_webpages
from warcscope.plans.captures import reader_rows
from warcscope.plans.collection import archives_in, captures_from_scan
from warcscope.plans.removal import on_sites
from warcscope.plans.subjects import SIGNIFICANCE
from warcscope.sources import archives as AR
from warcscope.sources.runs import new_run, publish, published_runs
from warcscope.sources.tables import CONTENT_SCHEMA, SCORES_SCHEMA, WEBPAGES_SCHEMA

LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("length", T.LongType()), T.StructField("records", T.LongType()),
    T.StructField("captures", T.LongType()), T.StructField("complete", T.BooleanType()), T.StructField("error", T.StringType())])
STORED = {"webpages": WEBPAGES_SCHEMA, "page_content": CONTENT_SCHEMA, "scores": SCORES_SCHEMA, "archives": LEDGER_SCHEMA,
          "removed_sites": T.StructType([T.StructField("site", T.StringType())])}


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One table of the store, over all published runs; rows of the newest run have ``newest`` true."""
    runs, schema = published_runs(spark, store), STORED[name]
    frame = spark.createDataFrame([], schema).withColumn("newest", F.lit(False))
    for paths, newest in ((runs[:-1], False), (runs[-1:], True)):
        if paths:
            rows = spark.read.schema(schema).parquet(*[os.path.join(x, name) for x in paths])
            frame = frame.unionByName(rows.withColumn("newest", F.lit(newest)))
    return frame


def summaries(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The site and subject summaries of the newest run."""
    run = published_runs(spark, store)[-1]
    return tuple(spark.read.parquet(os.path.join(run, x)) for x in ("domain_summary", "label_summary"))


def _publish(spark: SparkSession, store: str, run: str, vocab: DataFrame) -> None:
    """Refresh the summaries over all runs and this one, then publish it."""
    tables = {x: stored_table(spark, store, x).drop("newest").unionByName(spark.read.schema(STORED[x]).parquet(os.path.join(run, x)))
              for x in ("webpages", "scores")}
    every = Collection(webpages=tables["webpages"], scores=tables["scores"], vocab=vocab)
    A.domain_summary(every).write.parquet(os.path.join(run, "domain_summary"))
    A.label_summary(every).write.parquet(os.path.join(run, "label_summary"))
    publish(spark, run)


def start_store(spark: SparkSession, store: str, webpages: DataFrame, content: DataFrame, scores: DataFrame, vocab: DataFrame,
                removed_sites: DataFrame | None = None) -> None:
    """Begin a store with imported tables: rows with nulls go, and one row per key stays, the one with the least date.

    Updates skip captures of ``removed_sites`` (``site``) and of the sites below them."""
    run = new_run(spark, store)
    tables = {"webpages": load_webpages(webpages), "page_content": load_content(content), "scores": load_scores(scores),
              "archives": spark.createDataFrame([], LEDGER_SCHEMA),
              "removed_sites": removed_sites or spark.createDataFrame([], STORED["removed_sites"])}
    for name, frame in tables.items():
        frame.select(STORED[name].fieldNames()).write.parquet(os.path.join(run, name))
    _publish(spark, store, run, load_vocab(vocab))


def subject_model(spark: SparkSession, store: str, vocab: DataFrame, examples: DataFrame) -> DataFrame:
    """Subject profiles learned once from the store's texts, and kept in it."""
    path = os.path.join(store, "model", "profiles")
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        vectors = os.path.join(store, "model", "vectors")
        texts = SJ.latest_text_per_hash(stored_table(spark, store, "page_content"))
        SJ.packed_vectors(texts).write.mode("overwrite").parquet(vectors)
        SJ.subject_profiles(load_vocab(vocab), examples, spark.read.parquet(vectors), significance=SIGNIFICANCE) \
          .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def new_archives(spark: SparkSession, archives: str, ledger: DataFrame) -> DataFrame:
    """(path, length, format) of the archive files in a folder or glob that no published run has read.

    A file that has grown since counts as new."""
    return archives_in(spark, archives).join(ledger.select("path", "length"), ["path", "length"], "left_anti")


def update_collection(spark: SparkSession, archives: str, store: str, vocab: DataFrame, examples: DataFrame,
                      at: dt.datetime | None = None) -> DataFrame:
    """Add the archive files in a folder or glob to the store; returns its pages (see :func:`collection_pages`).

    Files that an earlier run has read are skipped. Stored pages keep their values: only URLs
    that the store lacks are added, each with its earliest English capture. Texts without any
    score get up to five subjects, stored scores stay as they are. The ledger says for each
    file how many records it gave and whether it ends early.
    """
    profiles = subject_model(spark, store, vocab, examples)
    run = new_run(spark, store)

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(os.path.join(run, name))
        return spark.read.parquet(os.path.join(run, name))

    files = written(new_archives(spark, archives, stored_table(spark, store, "archives")), "_files")
    scan = written(AR.scan_paths(files), "_scan")
    ended = scan.filter("kind = 'file'").select("path", "records", "captures", "complete", "error")
    written(files.join(ended, "path", "left").select(LEDGER_SCHEMA.fieldNames()), "archives")

    written(spark.createDataFrame([], STORED["removed_sites"]), "removed_sites")
    captures = on_sites(captures_from_scan(scan).filter(F.col("domain").isNotNull()), "domain", stored_table(spark, store, "removed_sites"),
                        "left_anti")
    rows = written(reader_rows(captures, at, dedupe=False), "_rows")
    known = stored_table(spark, store, "webpages").select("url")
    pages = first_per_key(rows.join(known, "url", "left_anti"), ["hash"], "crawl_date")
    pages = written(pages, "_pages")
    written(pages.select(WEBPAGES_SCHEMA.fieldNames()), "webpages")
    texts = written(pages.select("hash", F.col("reader").alias("text"), "extract_date"), "page_content")

    every = stored_table(spark, store, "page_content").drop("newest").unionByName(texts)
    pending = SJ.pending_documents(every, stored_table(spark, store, "scores"))
    written(SJ.suggest_subjects(pending, profiles).withColumn("suggest_date", run_stamp(at)), "scores")
    _publish(spark, store, run, load_vocab(vocab))
    return collection_pages(spark, store)


def collection_pages(spark: SparkSession, store: str) -> DataFrame:
    """(url, crawl_date, domain, added) of each stored URL; ``added`` if the newest run brought it.

    Where several page keys share a URL, the one captured first counts."""
    first = F.min(F.struct("crawl_date", "hash", "domain", F.col("newest").alias("added")))
    return (stored_table(spark, store, "webpages").groupBy("url").agg(first.alias("p"))
            .select("url", "p.crawl_date", "p.domain", "p.added"))


def ended_early(spark: SparkSession, store: str) -> DataFrame:
    """Archive files that end inside a record or can't be read further."""
    return stored_table(spark, store, "archives").filter(~F.coalesce("complete", F.lit(False))).drop("newest")
