"""Subject-indexing jobs: profiles, suggestions, resumable indexing, service answers.

Appended score rows are written to a folder of run subfolders (one per run),
so a run never rewrites earlier output and a restart sees every finished run.
Each document's rows come from one task, so they land in one file.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.functions.dates import run_stamp
from warcscope.operators import subjects as SJ
from warcscope.operators.integrity import load_scores
from warcscope.operators.mentions import mention_audit
from warcscope.session import run_dir
from warcscope.sources.tables import SCORES_SCHEMA, read_table


#: Log-likelihood ratio that chance reaches once in a thousand words.
SIGNIFICANCE = 10.83


def packed_collection_vectors(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Vectors of the latest text per hash, one row per document, written once under ``out``."""
    path = os.path.join(out, "vectors")
    texts = SJ.latest_text_per_hash(read_table(spark, root, "page_content"))
    SJ.packed_vectors(texts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def collection_vectors(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The same vectors in one row per document and word."""
    return SJ.unpacked(packed_collection_vectors(spark, root, out))


def collection_profiles(spark: SparkSession, root: str, examples: DataFrame | None = None,
                        vectors: DataFrame | None = None) -> DataFrame:
    """Subject profiles from the vocabulary and indexer examples under ``root``."""
    vocab = read_table(spark, root, "vocab").dropna()
    if examples is None:
        examples = read_table(spark, root, "subject_examples")
    if vectors is None:
        # Written once: the profiles need them several times.
        vectors = packed_collection_vectors(spark, root, run_dir(spark, "collection_profiles"))
    return SJ.subject_profiles(vocab, examples, vectors, significance=SIGNIFICANCE)


def collection_model(spark: SparkSession, root: str, out: str,
                     examples: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(packed document vectors, subject profiles), both materialised under ``out``."""
    vectors = packed_collection_vectors(spark, root, out)
    path = os.path.join(out, "profiles")
    collection_profiles(spark, root, examples, vectors=vectors).write.mode("overwrite").parquet(path)
    return vectors, spark.read.parquet(path)


def subject_profiles(spark: SparkSession, root: str) -> DataFrame:
    """(qid, term, weight) per vocabulary subject, written as a model table."""
    return collection_model(spark, root, run_dir(spark, "subject_profiles"))[1]


def suggest_with_examples(spark: SparkSession, root: str, examples: DataFrame | None = None) -> DataFrame:
    """Up to five scored subjects for every page text (latest extraction per hash).

    Document vectors and the profile model are materialised once under the
    working folder; scoring reuses the vectors instead of re-reading texts.
    """
    vectors, profiles = collection_model(spark, root, run_dir(spark, "suggest_subjects"), examples)
    return SJ.suggest_from_vectors(vectors, profiles)


def suggest_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Up to five subjects per page text, learned from all indexer examples."""
    return suggest_with_examples(spark, root)


def top_subjects(spark: SparkSession, root: str, limit: int = 5, threshold: float = 0.0) -> DataFrame:
    """The best ``limit`` loaded scores per page at or above ``threshold``."""
    return SJ.top_subjects(load_scores(read_table(spark, root, "scores")), limit, threshold) \
        .select("hash", "qid", "score", "rank")


TOP_SUBJECTS_SQL = """
SELECT hash, qid, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT hash, qid, score, row_number() OVER (PARTITION BY hash ORDER BY score DESC, qid) AS rank
  FROM (SELECT hash, qid, score, suggest_date FROM scores
        WHERE hash IS NOT NULL AND qid IS NOT NULL AND score IS NOT NULL AND suggest_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hash, qid ORDER BY suggest_date) = 1)
  WHERE score >= 0.0)
WHERE rank <= 5"""


def tune_subject_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of stored suggestions with human indexers for each cut-off, to choose the best one."""
    return SJ.cutoff_grid(load_scores(read_table(spark, root, "scores")), read_table(spark, root, "subject_examples"))


TUNE_SUBJECT_CUTOFF_SQL = """
WITH S AS (
  SELECT hash, qid, score FROM scores
  WHERE hash IS NOT NULL AND qid IS NOT NULL AND score IS NOT NULL AND suggest_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash, qid ORDER BY suggest_date) = 1),
G AS (SELECT DISTINCT hash, qid FROM subject_examples WHERE hash IN (SELECT hash FROM S)),
GRID AS (SELECT CAST(m.range AS INTEGER) AS m, CAST(5 * p.range AS INTEGER) AS p FROM range(1, 6) m, range(20) p),
K AS (
  SELECT m, p, hash, qid FROM GRID JOIN S ON score >= p / 100
  WHERE hash IN (SELECT hash FROM G)
  QUALIFY row_number() OVER (PARTITION BY m, p, hash ORDER BY score DESC, qid) <= m),
C AS (
  SELECT GRID.m, GRID.p, count(K.hash) AS kept, count(G.hash) AS hits, (SELECT count(*) FROM G) AS size
  FROM GRID LEFT JOIN K ON GRID.m = K.m AND GRID.p = K.p LEFT JOIN G ON G.hash = K.hash AND G.qid = K.qid
  GROUP BY GRID.m, GRID.p)
SELECT m AS max_subjects, p AS min_score_pct, kept, hits, CASE WHEN kept > 0 THEN hits / kept END AS precision,
       hits / size AS recall, 2 * hits / (kept + size) AS f1,
       row_number() OVER (ORDER BY 2 * hits / (kept + size) DESC, m, p DESC) = 1 AS best
FROM C WHERE size > 0"""


def failed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Scoring batches with an HTTP error or an unreadable body."""
    return SJ.failed_batches(read_table(spark, root, "suggestions"))


FAILED_BATCHES_SQL = """
SELECT batch_id, run_id, endpoint, status,
       CASE WHEN status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM suggestions
WHERE status <> 200 OR body IS NULL
   OR CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) <> 'ARRAY' ELSE true END"""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def stored_profiles(spark: SparkSession, root: str, model_dir: str) -> DataFrame:
    """The subject profiles in ``model_dir``, built from the collection if there are none yet."""
    path = os.path.join(model_dir, "profiles")
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        collection_model(spark, root, model_dir)
    return spark.read.parquet(path)


def _read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """Every run folder under ``path`` as one score table, or None if there is none."""
    if not _exists(spark, path):
        return None
    return (spark.read.schema(SCORES_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(path))


def append_run(rows: DataFrame, scores_dir: str) -> str:
    """Append one run's rows to ``scores_dir`` as a new run folder; returns it."""
    path = os.path.join(scores_dir, f"run-{uuid.uuid4().hex}")
    rows.write.mode("overwrite").parquet(path)
    return path


def _report_path(scores_dir: str, run_path: str, kind: str) -> str:
    """Run reports live beside the score folder, never inside it."""
    return os.path.join(scores_dir.rstrip("/") + "_reports", kind, os.path.basename(run_path))


def append_suggestions(spark: SparkSession, suggestions: DataFrame, scores_dir: str,
                       existing: DataFrame | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Turn answers into score rows and append those of documents not yet scored.

    ``existing`` is the score table already stored (if any); rows appended by
    earlier runs into ``scores_dir`` also count, so a rerun appends nothing new.
    Unusable batches are written per status beside the rows. Returns this run's rows.
    """
    rows = SJ.ingest_suggestions(suggestions, run_stamp(at))
    done = [d for d in (existing, _read_runs(spark, scores_dir)) if d is not None]
    for d in done:
        rows = rows.join(d.select("hash").distinct(), "hash", "left_anti")
    path = append_run(rows, scores_dir)
    report = (SJ.failed_batches(suggestions).groupBy("status", "reason")
              .agg(F.count(F.lit(1)).alias("batches")))
    report.write.mode("overwrite").parquet(_report_path(scores_dir, path, "failed_batches"))
    return spark.read.parquet(path)


def ingest_suggestions(spark: SparkSession, root: str, scores_dir: str | None = None) -> DataFrame:
    """Score rows from the service answers under ``root``, appended to ``scores_dir``.

    Pages that already have rows there get no others. Without a folder the job starts a new one."""
    scores_dir = scores_dir or os.path.join(run_dir(spark, "ingest_suggestions"), "scores")
    return append_suggestions(spark, read_table(spark, root, "suggestions"), scores_dir)


def index_pending(spark: SparkSession, content: DataFrame, existing: DataFrame | None,
                  profiles: DataFrame, scores_dir: str, at: dt.datetime | None = None,
                  limit: int = 5) -> tuple[DataFrame, DataFrame]:
    """Score every pending page text and append the rows as a new run.

    Pending means no row in ``existing`` nor in any run under ``scores_dir``,
    so a restart after a stop scores only what is still pending. Returns
    (rows of this run, pending documents that got no subject).
    """
    done = [d for d in (existing, _read_runs(spark, scores_dir)) if d is not None]
    pending = content
    for d in done:
        pending = SJ.pending_documents(pending, d)
    rows = SJ.suggest_subjects(pending, profiles, limit).withColumn("suggest_date", run_stamp(at))
    path = append_run(rows, scores_dir)
    written = spark.read.parquet(path)
    unscored = (pending.select("hash").distinct().join(written.select("hash").distinct(), "hash", "left_anti"))
    report = _report_path(scores_dir, path, "unscored")
    unscored.write.mode("overwrite").parquet(report)
    return written, spark.read.parquet(report)


def index_pending_content(spark: SparkSession, root: str, scores_dir: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Give every not yet scored page text up to five subjects; returns the appended rows.

    Rows go to ``scores_dir``, and pages that have rows there are done. A model
    stored in ``model_dir`` is used as it is, so only pending texts are read for
    words. Without these folders the job starts new ones.
    """
    out = run_dir(spark, "index_pending_content")
    profiles = stored_profiles(spark, root, model_dir or out)
    rows, _ = index_pending(spark, read_table(spark, root, "page_content"), read_table(spark, root, "scores"),
                            profiles, scores_dir or os.path.join(out, "scores"))
    return rows


def index_until_complete(spark: SparkSession, root: str, scores_dir: str | None = None,
                         model_dir: str | None = None) -> DataFrame:
    """Indexing rounds until nothing is pending or a round scores nothing.

    Each round appends its rows before the next starts; the report has one row
    per round with the distinct pending hashes at its start and those scored.
    The folders are those of :func:`index_pending_content`.
    """
    out = run_dir(spark, "index_until_complete")
    profiles = stored_profiles(spark, root, model_dir or out)
    content = read_table(spark, root, "page_content")
    existing = read_table(spark, root, "scores")
    scores_dir = scores_dir or os.path.join(out, "scores")
    report = []
    for number in count(1):
        done = [d for d in (existing, _read_runs(spark, scores_dir)) if d is not None]
        pending = content
        for d in done:
            pending = SJ.pending_documents(pending, d)
        pending_docs = pending.select("hash").distinct().count()
        if pending_docs == 0:
            break
        rows, _ = index_pending(spark, content, existing, profiles, scores_dir)
        scored_docs = rows.select("hash").distinct().count()
        report.append((number, pending_docs, scored_docs))
        if scored_docs == 0:
            break
    return spark.createDataFrame(report, "round int, pending_docs long, scored_docs long")


def score_in_batches(spark: SparkSession, root: str, batch_size: int = 32, uri_prefix: str = "subject/",
                     pending_only: bool = False, model: Callable[[], SJ.Scorer] | None = None,
                     worker_rows: int = 2_000_000) -> DataFrame:
    """Apply a subject model to all page texts, or the pending ones, in batches of at most 32.

    ``model`` makes the scorer of each Python worker. Without one, the profile table
    is the model: each worker loads it from the shared folder if it has at most
    ``worker_rows`` rows; beyond that, documents and profiles are joined instead.
    """
    texts = SJ.latest_text_per_hash(read_table(spark, root, "page_content"))
    if pending_only:
        texts = SJ.pending_documents(texts, read_table(spark, root, "scores"))
    if model is not None:
        return SJ.score_in_batches(texts, model, batch_size)
    out = run_dir(spark, "score_in_batches")
    vectors, profiles = collection_model(spark, root, out)
    if profiles.count() <= worker_rows:
        return SJ.score_in_batches(texts, profile_model_factory(os.path.join(out, "profiles"), uri_prefix), batch_size)
    if pending_only:
        vectors = vectors.join(texts.select("hash"), "hash", "left_semi")
    return SJ.suggestions_in_batches(texts, SJ.suggest_from_vectors(vectors, profiles), batch_size, uri_prefix)


def profile_model_factory(path: str, uri_prefix: str = "subject/") -> Callable[[], SJ.Scorer]:
    """A factory that loads the profile table at ``path`` on the worker; answers
    name subjects as ``uri_prefix + qid``."""
    def factory():
        import pyarrow.dataset as ds
        table = ds.dataset(path.replace("file:", ""), format="parquet").to_table()
        rows = list(zip(table.column("qid").to_pylist(), table.column("term").to_pylist(),
                        table.column("weight").to_pylist()))
        return SJ.profile_scorer_factory(rows, uri_prefix)()
    return factory


def subject_mention_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, the pages scored with it against the pages whose text names it."""
    out = run_dir(spark, "subject_mention_audit")
    SJ.latest_text_per_hash(read_table(spark, root, "page_content")).write.parquet(os.path.join(out, "texts"))
    scores = read_table(spark, root, "scores").dropna().select("hash", "qid").distinct()
    return mention_audit(spark, spark.read.parquet(os.path.join(out, "texts")), scores, read_table(spark, root, "vocab"), out)


SUBJECT_MENTION_AUDIT_SQL = r"""
WITH T AS (SELECT hash, text FROM page_content WHERE text IS NOT NULL AND hash IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY hash ORDER BY extract_date DESC) = 1),
TW AS (SELECT hash, ' ' || trim(regexp_replace(lower(text), '[^\p{L}\p{Nd}]+', ' ', 'g')) || ' ' AS words FROM T),
VW AS (SELECT qid, pref_label, trim(regexp_replace(lower(pref_label), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS phrase FROM vocab),
N AS (SELECT qid, hash FROM VW JOIN TW ON phrase <> '' AND contains(words, ' ' || phrase || ' ')),
S AS (SELECT DISTINCT hash, qid FROM scores WHERE score IS NOT NULL AND qid IS NOT NULL AND hash IN (SELECT hash FROM T)),
B AS (SELECT coalesce(N.qid, S.qid) AS qid, count(N.hash) AS named_pages, count(S.hash) AS scored_pages,
             count(CASE WHEN N.hash IS NOT NULL AND S.hash IS NOT NULL THEN 1 END) AS both_pages
      FROM N FULL JOIN S ON N.qid = S.qid AND N.hash = S.hash GROUP BY 1)
SELECT vocab.qid, pref_label, named_pages, scored_pages, both_pages FROM vocab JOIN B ON vocab.qid = B.qid"""
