"""From archive files to a queryable collection in one Spark application.

Scan the archives, extract English main text, keep the first good capture of each URL, split it into page and content tables, score every text against the
subject vocabulary, compute the per-site and per-subject summaries, and
publish all tables as Parquet registered for SQL. Every stage is written
before the next reads it, so lineage stays short and a lost executor only
costs the stage it was running.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.operators import analytics as A
from warcscope.operators import subjects as SJ
from warcscope.operators.integrity import Collection, first_per_key, load_vocab
from warcscope.plans.archives import scan_collection
from warcscope.plans.captures import reader_rows, write_reader_tables
from warcscope.plans.subjects import stored_profiles
from warcscope.functions.dates import run_stamp
from warcscope.session import run_dir
from warcscope.sources import archives as AR
from warcscope.sources.tables import open_tables, read_table, save_tables


def captures_from_scan(scan: DataFrame) -> DataFrame:
    """Archive captures in the capture table's shape, with status and MIME type
    read from the HTTP response head."""
    caps = AR.captures_of(scan)
    head = F.substring_index(F.col("raw_content"), "\r\n\r\n", 1)
    mime = F.lower(F.trim(F.regexp_extract(head, r"(?im)^content-type:\s*([^;\r\n]*)", 1)))
    status = F.regexp_extract(F.col("raw_content"), r"^HTTP/\S+\s+(\d{3})", 1)
    return caps.select("crawl_date", "domain", "url",
                       F.when(mime == "", F.lit("text/html")).otherwise(mime).alias("mime_type"),
                       F.when(status == "", F.lit("200")).otherwise(status).alias("http_status"),
                       F.col("path").alias("archive_file"), F.col("record_index").alias("record_offset"),
                       "raw_content")


def archives_in(spark: SparkSession, archives: str) -> DataFrame:
    """(path, length, format) of the archive files in a folder, at any depth, or matching a glob. Reads no contents."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(archives)
                  .filter(F.col("path").rlike(r"\.w?arc(\.gz)?$")))
    kind = F.when(F.col("path").rlike(r"\.warc(\.gz)?$"), "warc").otherwise("arc")
    return found.select("path", "length", kind.alias("format"))


def build(spark: SparkSession, files: DataFrame, vocab: DataFrame, examples: DataFrame | None,
          out: str, at: dt.datetime | None = None, profiles: DataFrame | None = None) -> dict[str, str]:
    """Build and publish the collection under ``out``; returns table paths.

    ``files`` are stored archives with their ``content``, or only their paths (see :func:`archives_in`).
    Subject ``profiles`` learned elsewhere are used as they are; otherwise they are
    learned from the archived pages and those of them that ``examples`` names."""
    scan = scan_collection(spark, files, os.path.join(out, "_scan"))
    caps = captures_from_scan(scan).filter(F.col("url").isNotNull())
    stage = os.path.join(out, "_extract")
    # Extraction comes first: a URL's earliest capture may be an error page.
    rows_path = os.path.join(out, "_rows")
    reader_rows(caps, at, dedupe=False).write.mode("overwrite").parquet(rows_path)
    write_reader_tables(spark, first_per_key(spark.read.parquet(rows_path), ["hash"], "crawl_date"), stage)
    pages = spark.read.parquet(os.path.join(stage, "webpages"))
    content = spark.read.parquet(os.path.join(stage, "page_content"))
    v = load_vocab(vocab)
    profiles_path = os.path.join(out, "_profiles")
    vectors_path = os.path.join(out, "_vectors")
    SJ.packed_vectors(SJ.latest_text_per_hash(content)).write.mode("overwrite").parquet(vectors_path)
    vectors = spark.read.parquet(vectors_path)
    if profiles is None:
        profiles = SJ.subject_profiles(v, examples, vectors)
    profiles.write.mode("overwrite").parquet(profiles_path)
    scores = (SJ.suggest_from_vectors(vectors, spark.read.parquet(profiles_path))
              .withColumn("suggest_date", run_stamp(at)))
    save_tables({"webpages": pages, "page_content": content, "vocab": v, "scores": scores}, out)
    t = Collection(webpages=read_table(spark, out, "webpages"), scores=read_table(spark, out, "scores"),
                   vocab=read_table(spark, out, "vocab"))
    save_tables({"domain_summary": A.domain_summary(t), "label_summary": A.label_summary(t)}, out)
    names = ["webpages", "page_content", "vocab", "scores", "domain_summary", "label_summary"]
    open_tables(spark, out, names)
    return {n: os.path.join(out, f"{n}.parquet") for n in names}


def build_collection(spark: SparkSession, root: str) -> DataFrame:
    """Build the collection from the archive files under ``root``; one row per
    published table with its row count."""
    out = run_dir(spark, "build_collection")
    # Indexers named subjects of pages in the stored tables, so these teach the model.
    profiles = stored_profiles(spark, root, os.path.join(out, "_model"))
    paths = build(spark, read_table(spark, root, "archive_files"), read_table(spark, root, "vocab"), None, out, profiles=profiles)
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n, p in paths.items()]
    return reduce(DataFrame.unionByName, counts)
