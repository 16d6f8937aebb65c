"""Load-time jobs: key and not-null rules, orphan audits, merges and table layout.

Side outputs (rejected rows, quarantines, loaded tables, CSV and clustered
copies) go to a fresh folder under the session's shared working folder.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.operators import integrity as I
from warcscope.session import run_dir
from warcscope.sources.tables import (CONTENT_SCHEMA, read_csv, read_table, write_clustered,
                                      write_csv)

# Name in reports -> stored table name.
REPORT_TABLES = {"webpages": "webpages", "content": "page_content", "scores": "scores", "vocab": "vocab"}


def keep_first_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per page hash (least crawl_date); other rows are written as rejected,
    each carrying the hash it collided on."""
    out = run_dir(spark, "keep_first_pages")
    kept, rejected = I.keep_first(read_table(spark, root, "webpages"), ["hash"], "crawl_date")
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    return kept


def keep_first_scores(spark: SparkSession, root: str) -> DataFrame:
    """One score per (hash, qid): the earliest suggestion. Rows with a null key and
    later duplicates are written as rejected with their reason."""
    out = run_dir(spark, "keep_first_scores")
    kept, rejected = I.keep_first(read_table(spark, root, "scores"), ["hash", "qid"], "suggest_date")
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    return kept


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_rows, rejected_rows) for columns with nulls.

    One aggregate pass over the table counts nulls of every column and of the
    row as a whole; ``stack`` turns the single result row into one row per column.
    """
    cols = df.columns
    agg = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}") for i, c in enumerate(cols)],
                 F.sum(I.any_null(cols).cast("long")).alias("rejected_rows"))
    pairs = ", ".join(f"'{c}', coalesce(n{i}, 0L)" for i, c in enumerate(cols))
    return (agg.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)",
                           "coalesce(rejected_rows, 0L) AS rejected_rows")
               .filter(F.col("null_rows") > 0)
               .select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("null_rows").cast("long"), F.col("rejected_rows").cast("long")))


def reject_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Not-null rules of the four tables: per (table, column) the rows with a null.

    Valid rows and a quarantine of rejected rows are written per table.
    """
    out = run_dir(spark, "reject_invalid_rows")
    reports = []
    for name, stored in REPORT_TABLES.items():
        df = read_table(spark, root, stored)
        valid, rejected = I.conform(df)
        valid.write.mode("overwrite").parquet(os.path.join(out, "valid", name))
        rejected.write.mode("overwrite").parquet(os.path.join(out, "quarantine", name))
        reports.append(null_counts(df, name))
    return reduce(DataFrame.unionByName, reports)


REJECT_INVALID_ROWS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{name}' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows, "
    f"CAST((SELECT count(*) FROM {stored} WHERE {' OR '.join(f'{c} IS NULL' for c in cols)}) AS BIGINT) "
    f"AS rejected_rows FROM (VALUES "
    + ", ".join(f"('{c}', (SELECT count(*) FROM {stored} WHERE {c} IS NULL))" for c in cols)
    + ") AS t(c, n)) WHERE null_rows > 0"
    for name, stored, cols in [
        ("webpages", "webpages", ["hash", "crawl_date", "domain", "url"]),
        ("content", "page_content", ["hash", "text", "extract_date"]),
        ("scores", "scores", ["hash", "qid", "score", "suggest_date"]),
        ("vocab", "vocab", ["qid", "pref_label"]),
    ])


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Child keys with no parent for the references between the four tables."""
    w = read_table(spark, root, "webpages")
    c = read_table(spark, root, "page_content")
    s = read_table(spark, root, "scores")
    v = read_table(spark, root, "vocab")
    parts = [
        I.orphan_counts(s, "hash", w, "hash", "scores.hash->webpages"),
        I.orphan_counts(s, "qid", v, "qid", "scores.qid->vocab"),
        I.orphan_counts(c, "hash", w, "hash", "content.hash->webpages"),
        I.orphan_counts(w, "hash", s, "hash", "webpages.hash->scores"),
        I.orphan_counts(v, "qid", s, "qid", "vocab.qid->scores"),
    ]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{rel}' AS relation, CAST(count(*) AS BIGINT) AS orphan_keys, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows FROM ("
    f"SELECT {ck} AS k, count(*) AS n FROM {child} WHERE {ck} IS NOT NULL GROUP BY {ck}) c "
    f"WHERE k NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
    for rel, child, ck, parent, pk in [
        ("scores.hash->webpages", "scores", "hash", "webpages", "hash"),
        ("scores.qid->vocab", "scores", "qid", "vocab", "qid"),
        ("content.hash->webpages", "page_content", "hash", "webpages", "hash"),
        ("webpages.hash->scores", "webpages", "hash", "scores", "hash"),
        ("vocab.qid->scores", "vocab", "qid", "scores", "qid"),
    ])


def load_tables_with_report(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Load the four tables under their rules into ``out``.

    Writes ``out/loaded/<table>`` and ``out/rejected/<table>`` (with ``reason``
    'null' or 'duplicate') and returns the loaded table paths.
    """
    paths = {}
    for name, stored in REPORT_TABLES.items():
        key, order = I.TABLE_KEYS[name]
        df = read_table(spark, root, stored)
        valid, nulls = I.conform(df)
        kept, dups = I.keep_first_in_place(valid, key, order)
        rejected = nulls.withColumn("reason", F.lit("null")).unionByName(dups)
        paths[name] = os.path.join(out, "loaded", name)
        kept.write.mode("overwrite").parquet(paths[name])
        rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected", name))
    return paths


def load_collection(spark: SparkSession, root: str) -> DataFrame:
    """Load the four tables and report per table what was kept and rejected.

    The loaded tables are written and registered as temp views (``webpages``,
    ``content``, ``scores``, ``vocab``) for ad hoc SQL; rejected rows keep
    their table and reason. Counts are read back from the written tables.
    """
    out = run_dir(spark, "load_collection")
    paths = load_tables_with_report(spark, root, out)
    reports = []
    for name in REPORT_TABLES:
        loaded = spark.read.parquet(paths[name])
        loaded.createOrReplaceTempView(name)
        rejected = spark.read.parquet(os.path.join(out, "rejected", name))
        outcomes = rejected.select("reason").unionByName(loaded.select(F.lit("loaded").alias("reason")))
        reports.append(outcomes.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("input_rows"),
            F.sum((F.col("reason") == "null").cast("long")).alias("null_rows"),
            F.sum((F.col("reason") == "duplicate").cast("long")).alias("duplicate_rows"),
            F.sum((F.col("reason") == "loaded").cast("long")).alias("loaded_rows"))
            .select("table_name", "input_rows",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("null_rows", "duplicate_rows", "loaded_rows")]))
    return reduce(DataFrame.unionByName, reports)


LOAD_COLLECTION_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS input_rows, "
    f"CAST(count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in cols)}) AS BIGINT) AS null_rows, "
    f"CAST(count(*) FILTER (WHERE NOT ({' OR '.join(f'{c} IS NULL' for c in cols)})) "
    f"- (SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {stored} "
    f"WHERE NOT ({' OR '.join(f'{c} IS NULL' for c in cols)}))) AS BIGINT) AS duplicate_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {stored} "
    f"WHERE NOT ({' OR '.join(f'{c} IS NULL' for c in cols)}))) AS BIGINT) AS loaded_rows FROM {stored}"
    for name, stored, cols, key in [
        ("webpages", "webpages", ["hash", "crawl_date", "domain", "url"], ["hash"]),
        ("content", "page_content", ["hash", "text", "extract_date"], ["hash"]),
        ("scores", "scores", ["hash", "qid", "score", "suggest_date"], ["hash", "qid"]),
        ("vocab", "vocab", ["qid", "pref_label"], ["qid"]),
    ])


def merge_page_batch(spark: SparkSession, stored_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of page rows into the stored page table at ``stored_path``.

    Stored keys win: the batch is reduced to one row per hash (least
    crawl_date), rows whose hash is already stored are rejected, and only new
    hashes are appended (``from_batch`` true), so stored rows are never
    rewritten and merging the same batch again appends nothing. The rejected rows of
    each merge are written to a folder of their own beside the table, under ``_rejected``, and returned.
    """
    stored = spark.read.parquet(stored_path)
    keys = stored.select("hash")
    kept, dups = I.keep_first(batch.select("hash", "crawl_date", "domain", "url"), ["hash"], "crawl_date")
    new = (kept.join(keys, "hash", "left_anti").withColumn("from_batch", F.lit(True))
               .checkpoint(eager=True))
    collided = (kept.join(keys, "hash", "left_semi").withColumn("reason", F.lit("stored_key"))
                .unionByName(dups.withColumn("reason", F.lit("batch_duplicate"))))
    rejected_path = os.path.join(os.path.dirname(stored_path.rstrip("/")), "_rejected",
                                 os.path.basename(stored_path.rstrip("/")), uuid.uuid4().hex)
    collided.write.parquet(rejected_path)
    new.select(*stored.columns).write.mode("append").parquet(stored_path)
    return spark.read.parquet(rejected_path)


def export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write page_content as headerless CSV and return it as read back."""
    path = os.path.join(run_dir(spark, "export_tables_csv"), "content")
    write_csv(read_table(spark, root, "page_content"), path)
    return read_csv(spark, path, CONTENT_SCHEMA)


def cluster_tables(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write scores by qid, webpages by domain and vocab by pref_label, each
    range-partitioned and sorted; returns the clustered scores as read back."""
    out = run_dir(spark, "cluster_tables")
    for stored, by in [("scores", ["qid", "hash"]), ("webpages", ["domain", "hash"]), ("vocab", ["pref_label", "qid"])]:
        write_clustered(read_table(spark, root, stored), os.path.join(out, stored), by, rows_per_file)
    return spark.read.parquet(os.path.join(out, "scores"))


def pending_documents(spark: SparkSession, root: str) -> DataFrame:
    """Content rows whose hash has no score row at all; repeats stay repeated."""
    from warcscope.operators.subjects import pending_documents as pending
    return pending(read_table(spark, root, "page_content"), read_table(spark, root, "scores"))


PENDING_DOCUMENTS_SQL = """
SELECT hash, text, extract_date FROM page_content
WHERE hash NOT IN (SELECT hash FROM scores WHERE hash IS NOT NULL)"""


def subject_suggestion_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per page labelled by indexers: agreement of stored scores with the labels."""
    from warcscope.operators.subjects import suggestion_quality
    scores = I.load_scores(read_table(spark, root, "scores"))
    return suggestion_quality(scores, read_table(spark, root, "subject_examples"))


SUBJECT_SUGGESTION_QUALITY_SQL = """
WITH S AS (
  SELECT hash, qid, score, suggest_date FROM scores
  WHERE hash IS NOT NULL AND qid IS NOT NULL AND score IS NOT NULL AND suggest_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash, qid ORDER BY suggest_date) = 1),
G AS (SELECT DISTINCT hash, qid FROM subject_examples),
GC AS (SELECT hash, count(*) AS gold_count FROM G GROUP BY hash),
SC AS (SELECT hash, count(*) AS n FROM S GROUP BY hash),
H AS (SELECT S.hash, count(*) AS n FROM S JOIN G ON S.hash = G.hash AND S.qid = G.qid GROUP BY S.hash)
SELECT GC.hash, GC.gold_count, CAST(coalesce(SC.n, 0) AS BIGINT) AS suggested_count,
       CAST(coalesce(H.n, 0) AS BIGINT) AS hits,
       CASE WHEN coalesce(SC.n, 0) = 0 THEN NULL ELSE coalesce(H.n, 0) / SC.n END AS precision,
       coalesce(H.n, 0) / GC.gold_count AS recall
FROM GC LEFT JOIN SC ON GC.hash = SC.hash LEFT JOIN H ON GC.hash = H.hash"""


KEEP_FIRST_PAGES_SQL = """
SELECT hash, crawl_date, domain, url FROM webpages WHERE hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY crawl_date) = 1"""

KEEP_FIRST_SCORES_SQL = """
SELECT hash, qid, score, suggest_date FROM scores WHERE hash IS NOT NULL AND qid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash, qid ORDER BY suggest_date) = 1"""

EXPORT_TABLES_CSV_SQL = "SELECT hash, text, extract_date FROM page_content"

CLUSTER_TABLES_SQL = "SELECT hash, qid, score, suggest_date FROM scores"
