"""Subject indexing: pending documents, subject profiles, scoring and ingestion.

The scorer is a vector-space model kept as tables:

* a document is the L2-normalised vector of sublinear term frequencies
  ``1 + ln(tf)`` over its words (counted and normalised within each document's row);
* a subject profile is a unit vector built from its label words and from the
  centroid of pages that indexers gave it, with each term weighted by its
  inverse document frequency scaled to (0, 1];
* a score is the dot product of the two, so it lies in [0, 1].

Documents are scored where they lie: a worker holds the profiles as compact arrays
(in blocks, if there are many), adds up the products of each document there and
passes on only its best subjects. The products themselves, which grow with documents
times subjects per word, are never stored or moved. :func:`score_vectors` gives them
all, by a join. Document vectors are built once per run and reused for document
frequencies, example centroids and scoring.
"""

from __future__ import annotations

import math
import os
import unicodedata
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from warcscope.session import run_dir


def _accent_fold_table() -> tuple[str, str]:
    """Lower-case Latin letters with diacritics and their base ASCII letters."""
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[0]
        if ch.islower() and base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_fold_table()


def words(text: Column) -> Column:
    """Lower-cased, accent-folded words (runs of letters and digits) of a text."""
    folded = F.translate(F.lower(text), ACCENTED, UNACCENTED)
    return F.filter(F.split(folded, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)


PACKED_SCHEMA = "hash string, words array<struct<term:string,w:double>>"


def _word_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors of sublinear term frequencies from lists of words."""
    for batch in batches:
        lists = batch.column("words")
        words = lists.flatten().dictionary_encode()
        size = max(1, len(words.dictionary))
        doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        keys, tf = np.unique(doc * size + words.indices.to_numpy(zero_copy_only=False), return_counts=True)
        doc, w = keys // size, 1.0 + np.log(tf)
        norm = np.sqrt(np.bincount(doc, weights=w * w, minlength=len(lists)))
        entries = pa.StructArray.from_arrays([words.dictionary.take(pa.array(keys % size)), pa.array(w / norm[doc])], ["term", "w"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(lists)))])
        packed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)
        yield pa.RecordBatch.from_arrays([batch.column("hash"), packed], ["hash", "words"])


def packed_vectors(texts: DataFrame) -> DataFrame:
    """(hash, words): the vectors of :func:`document_vectors` in one row per document, without a shuffle."""
    split = texts.select("hash", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    return split.mapInArrow(_word_weights, PACKED_SCHEMA)


def unpacked(vectors: DataFrame) -> DataFrame:
    """Packed vectors in one row per word, beside their other columns; others as they are."""
    if "words" not in vectors.columns:
        return vectors
    return vectors.select(*[x for x in vectors.columns if x != "words"], F.inline("words"))


def document_vectors(texts: DataFrame) -> DataFrame:
    """(hash, term, w): unit-length sublinear term-frequency vector per document.

    ``texts`` holds one (hash, text) per document.
    """
    return unpacked(packed_vectors(texts))


def document_frequencies(vectors: DataFrame) -> DataFrame:
    """(term, df): documents containing each term, combined map-side."""
    return unpacked(vectors).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def _surplus(pages_with: Column, pages: Column, df: Column, n_docs: int) -> Column:
    """Log-likelihood ratio of a word's share of example pages against its share of all documents; 0 if not higher."""
    share, usual = pages_with / pages, df / F.lit(float(n_docs))
    absent = F.when(pages_with < pages, (pages - pages_with) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    return F.when(share > usual, 2 * (pages_with * F.log(share / usual) + absent)).otherwise(0.0)


def subject_profiles(vocab: DataFrame, examples: DataFrame | None, vectors: DataFrame,
                     label_weight: float = 1.0, example_weight: float = 1.0, significance: float = 0.0) -> DataFrame:
    """(qid, term, weight): one unit vector per subject.

    ``vocab`` gives (qid, pref_label); ``examples`` gives indexer-assigned
    (hash, qid) pairs; ``vectors`` are the collection's document vectors (see
    :func:`document_vectors`), packed or not. Label words get ``label_weight``; example pages
    add ``example_weight`` times their centroid. Every term is weighted by
    idf / max idf over the collection, so one that every document has weighs
    nothing and falls away. Words of example pages also need a log-likelihood
    ratio of at least ``significance`` against the collection (10.83 leaves one
    chance in a thousand); in small collections, where hardly a word can reach
    it, three quarters of the greatest possible ratio. By default all stay.
    """
    n_docs = max(1, vectors.select("hash").distinct().count())
    max_idf = _idf(F.lit(0), n_docs)
    label_terms = (vocab.select("qid", F.explode(F.array_distinct(words(F.col("pref_label")))).alias("term"))
                   .select("qid", "term", F.lit(label_weight).alias("raw")))
    raw = label_terms
    if examples is not None:
        pairs = examples.select("hash", "qid").distinct()
        per_subject = pairs.groupBy("qid").agg(F.count(F.lit(1)).alias("n"))
        centroid = (unpacked(pairs.join(vectors, "hash")).groupBy("qid", "term")
                    .agg(F.sum("w").alias("s"), F.count(F.lit(1)).alias("k")).join(per_subject, "qid"))
        least = min(significance, 1.5 * math.log(n_docs))
        if least > 0:
            centroid = (centroid.join(document_frequencies(vectors), "term")
                                .filter(_surplus(F.col("k"), F.col("n"), F.col("df"), n_docs) >= least))
        raw = raw.unionByName(centroid.select("qid", "term", (F.lit(example_weight) * F.col("s") / F.col("n")).alias("raw")))
    raw = raw.groupBy("qid", "term").agg(F.sum("raw").alias("raw"))
    weighted = (raw.join(document_frequencies(vectors), "term", "left")
                   .select("qid", "term",
                           (F.col("raw") * _idf(F.coalesce(F.col("df"), F.lit(0)), n_docs) / max_idf)
                           .alias("weight")))
    weighted = weighted.filter(F.col("weight") > 0)
    norm = weighted.groupBy("qid").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return (weighted.join(norm, "qid")
               .select("qid", "term", (F.col("weight") / F.col("norm")).alias("weight")))


def _idf(df: Column, n_docs: int) -> Column:
    return F.log(F.lit(float(n_docs + 1)) / (df + F.lit(1.0)))


def score_vectors(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """(hash, qid, score) in (0, 1] for every subject sharing a term with a document.

    Document terms are first cut to the profile vocabulary by a semi-join
    against its distinct terms (far smaller than the profiles, so usually
    broadcast by Spark's size check): words in no profile, such as the
    collection's stop words, never reach the join on ``term``, which would
    otherwise gather every occurrence of a common word into one partition.
    """
    terms = profiles.select("term").distinct()
    products = vectors.join(terms, "term", "left_semi").join(profiles, "term")
    return _rounded(products.groupBy("hash", "qid").agg(F.sum(F.col("w") * F.col("weight")).alias("score")))


def _rounded(scored: DataFrame) -> DataFrame:
    """Scores to 8 decimals in (0, 1]; those that round to 0 go."""
    return (scored.select("hash", "qid", F.least(F.round("score", 8), F.lit(1.0)).alias("score"))
                  .filter(F.col("score") > 0))


class ProfileBlock:
    """Profile rows as arrays: for each term its subjects, numbered in the order of their ids."""

    def __init__(self, folder: str):
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        table = ds.dataset(folder.replace("file:", ""), format="parquet").to_table(columns=["qid", "term", "weight"])
        qids, terms = (pc.unique(table.column(x)) for x in ("qid", "term"))
        self.qids = qids.take(pc.sort_indices(qids))
        self.terms = pd.Index(terms.to_pandas())
        term = pc.index_in(table.column("term"), terms).to_numpy()
        order = np.argsort(term, kind="stable")
        self.subject = pc.index_in(table.column("qid"), self.qids).to_numpy()[order]
        self.weight = table.column("weight").to_numpy()[order]
        self.start = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(terms)))]).astype(np.int64)
        self.total = np.zeros(len(qids))
        self.last = np.zeros(len(qids), np.int64)

    def best(self, terms: np.ndarray, w: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The best subjects of a document (numbers of terms and their weights) and their scores, to 8 decimals."""
        counts = self.start[terms + 1] - self.start[terms]
        rows = np.repeat(self.start[terms] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        subject = self.subject[rows]
        np.add.at(self.total, subject, self.weight[rows] * np.repeat(w, counts))
        self.last[subject] = np.arange(len(subject))
        subject = subject[self.last[subject] == np.arange(len(subject))]
        score = np.minimum(np.floor(self.total[subject] * 1e8 + 0.5) / 1e8, 1.0)
        self.total[subject] = 0.0
        if len(score) > limit:
            high = score >= np.partition(score, -limit)[-limit]
            subject, score = subject[high], score[high]
        order = np.lexsort((subject, -score))[:limit]
        order = order[score[order] > 0]
        return subject[order], score[order]


def _best_of_block(folder: str, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _worker_scorer(folder, lambda: ProfileBlock(folder))
        for batch in batches:
            lists = batch.column("words")
            entries = lists.flatten()
            words = entries.field("term").dictionary_encode()
            terms = block.terms.get_indexer(words.dictionary.to_pandas())[words.indices.to_numpy()]
            w = entries.field("w").to_numpy()
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            found = []
            for a, b in zip(ends, ends[1:]):
                known = terms[a:b] >= 0
                found.append(block.best(terms[a:b][known], w[a:b][known], limit))
            sizes = np.array([len(x) for x, _ in found], np.int64)
            if sizes.sum():
                subject, score = (np.concatenate(x) for x in zip(*found))
                rank = np.arange(len(subject)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("hash").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), block.qids.take(pa.array(subject)),
                     pa.array(score), pa.array(rank, pa.int32())], ["hash", "qid", "score", "rank"])
    return run


def profile_blocks(profiles: DataFrame, thousand_rows: int = 8000) -> list[str]:
    """Write the profiles once under the shared working folder, where workers read them, in
    blocks of about ``thousand_rows`` thousand rows. Returns the blocks' folders."""
    spark = profiles.sparkSession
    folder = run_dir(spark, "profile_blocks")
    whole = os.path.join(folder, "all")
    profiles.write.parquet(whole)
    stored = spark.read.parquet(whole)
    blocks = max(1, math.ceil(stored.count() / (1000 * thousand_rows)))
    if blocks == 1:
        return [whole]
    paths = [os.path.join(folder, f"block-{k}") for k in range(blocks)]
    for k, path in enumerate(paths):
        stored.filter(F.pmod(F.xxhash64("qid"), F.lit(blocks)) == k).write.parquet(path)
    return paths


def best_in_blocks(vectors: DataFrame, blocks: list[str], limit: int = 5) -> DataFrame:
    """:func:`best_subjects` with profiles that :func:`profile_blocks` has written.

    Each block takes a pass over the documents."""
    if "words" not in vectors.columns:
        vectors = vectors.groupBy("hash").agg(F.collect_list(F.struct("term", "w")).alias("words"))
    found = [vectors.mapInArrow(_best_of_block(path, limit), "hash string, qid string, score double, rank int") for path in blocks]
    return found[0] if len(found) == 1 else top_subjects(reduce(DataFrame.unionByName, found).drop("rank"), limit)


def best_subjects(vectors: DataFrame, profiles: DataFrame, limit: int = 5, thousand_rows: int = 8000) -> DataFrame:
    """(hash, qid, score, rank): the ``limit`` best rows of :func:`score_vectors` per document.

    ``vectors`` may be packed, which saves gathering each document's words.
    """
    return best_in_blocks(vectors, profile_blocks(profiles, thousand_rows), limit)


def top_subjects(scored: DataFrame, limit: int = 5, threshold: float = 0.0) -> DataFrame:
    """The best ``limit`` subjects per page at or above ``threshold``, with rank.

    Ties on score go to the smaller QID. Spark limits each window group before
    its sort (``WindowGroupLimit``), so a page's candidates are cut map-side.
    """
    w = Window.partitionBy("hash").orderBy(F.desc("score"), F.asc("qid"))
    return (scored.filter(F.col("score") >= threshold)
                  .withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= limit))


def cutoff_grid(scored: DataFrame, examples: DataFrame, most: int = 5, step: int = 5) -> DataFrame:
    """How well the best suggestions agree with human indexers, for each number of
    subjects per page up to ``most`` and each least score in steps of ``step`` percent.

    ``scored`` has one row per page and subject. Only pages with both scores and examples
    count. A subject's rank doesn't depend on the least score, so one count per rank and
    score step holds all that the grid needs; ``best`` marks the highest ``f1``, ties by
    fewer subjects, then by the higher least score. Without examples there are no rows.
    """
    gold = (examples.select("hash", "qid").filter(F.col("hash").isNotNull() & F.col("qid").isNotNull()).distinct()
                    .join(scored.select("hash"), "hash", "left_semi"))
    best = top_subjects(scored.join(gold, "hash", "left_semi"), most).join(gold.withColumn("gold", F.lit(1)), ["hash", "qid"], "left")
    steps = F.array(*[F.lit(k) for k in range(0, 100, step)])
    cells = (best.groupBy("rank", F.filter(steps, lambda k: k / 100 <= F.col("score")).alias("pcts"))
                 .agg(F.count("*").alias("kept"), F.count("gold").alias("hits"))
                 .select(F.sequence("rank", F.lit(most)).alias("limits"), "pcts", "kept", "hits", F.lit(0).alias("size")))
    total = gold.agg(F.count("*").alias("size")).select(
        F.sequence(F.lit(1), F.lit(most)).alias("limits"), steps.alias("pcts"), F.lit(0).alias("kept"), F.lit(0).alias("hits"), "size")
    grid = (cells.unionByName(total).withColumn("max_subjects", F.explode("limits")).withColumn("min_score_pct", F.explode("pcts"))
                 .groupBy("max_subjects", "min_score_pct").agg(*[F.sum(x).alias(x) for x in ("kept", "hits", "size")])
                 .filter(F.col("size") > 0)
                 .withColumn("f1", 2 * F.col("hits") / (F.col("kept") + F.col("size"))))
    place = F.row_number().over(Window.orderBy(F.desc("f1"), "max_subjects", F.desc("min_score_pct")))
    return grid.select("max_subjects", "min_score_pct", "kept", "hits", F.try_divide("hits", "kept").alias("precision"),
                       (F.col("hits") / F.col("size")).alias("recall"), "f1", (place == 1).alias("best"))


def latest_text_per_hash(content: DataFrame) -> DataFrame:
    """One text per hash: the row with the greatest extract_date, non-null text.

    Texts are hash-partitioned into ``spark.sql.shuffle.partitions`` parts
    first: tokenising and counting words is the heavy step that follows, and
    a fixed partition count keeps it spread over all cores instead of being
    coalesced by size (text is small in bytes but costly per byte).
    """
    rows = content.filter(F.col("text").isNotNull() & F.col("hash").isNotNull())
    parts = int(content.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(parts, "hash").groupBy("hash").agg(F.max(F.struct("extract_date", "text")).alias("_r"))
                .select("hash", F.col("_r.text").alias("text"), F.col("_r.extract_date").alias("extract_date")))


def suggest_subjects(content: DataFrame, profiles: DataFrame, limit: int = 5) -> DataFrame:
    """(hash, qid, score): up to ``limit`` best subjects per page text."""
    return suggest_from_vectors(packed_vectors(latest_text_per_hash(content)), profiles, limit)


def suggest_from_vectors(vectors: DataFrame, profiles: DataFrame, limit: int = 5) -> DataFrame:
    """(hash, qid, score): up to ``limit`` best subjects per document vector."""
    return best_subjects(vectors, profiles, limit).select("hash", "qid", "score")


def pending_documents(content: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Content rows whose hash has no row in ``scores``; repeats stay repeated.

    Score hashes are reduced to distinct keys (map-side) before the anti-join,
    which shuffles on ``hash``. With no earlier scores, everything is pending.
    """
    if scores is None:
        return content.select("hash", "text", "extract_date")
    done = scores.select("hash").filter(F.col("hash").isNotNull()).distinct()
    return content.join(done, "hash", "left_anti").select("hash", "text", "extract_date")


def suggestion_quality(scores: DataFrame, examples: DataFrame) -> DataFrame:
    """Per gold page: gold subjects, stored suggestions, hits, precision, recall."""
    gold = examples.select("hash", "qid").distinct()
    gold_count = gold.groupBy("hash").agg(F.count(F.lit(1)).alias("gold_count"))
    s = scores.select("hash", "qid").join(gold.select("hash").distinct(), "hash", "left_semi")
    suggested = s.groupBy("hash").agg(F.count(F.lit(1)).alias("suggested_count"))
    hits = s.join(gold, ["hash", "qid"], "left_semi").groupBy("hash").agg(F.count(F.lit(1)).alias("hits"))
    out = gold_count.join(suggested, "hash", "left").join(hits, "hash", "left")
    sc = F.coalesce(F.col("suggested_count"), F.lit(0)).cast("long")
    h = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    return out.select("hash", F.col("gold_count").cast("long"), sc.alias("suggested_count"), h.alias("hits"),
                      F.when(sc > 0, h / sc).alias("precision"),
                      (h / F.col("gold_count")).alias("recall"))


# Answers of a scoring service ---------------------------------------------

SUGGESTION_BODY_SCHEMA = (
    "array<struct<document_id:string,results:array<struct<uri:string,label:string,"
    "notation:string,score:double>>>>")


def usable_body(status: Column, body: Column) -> Column:
    """True for a 200 answer whose body is a valid JSON array."""
    # Inside brackets of its own a valid array is one element; text after it would make more, or none.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return (status == 200) & F.coalesce(F.json_array_length(body).isNotNull() & alone, F.lit(False))


def failed_batches(suggestions: DataFrame) -> DataFrame:
    """Batches that produced nothing usable: 'http_error' or 'bad_body'."""
    reason = (F.when(F.col("status") != 200, F.lit("http_error"))
               .when(~usable_body(F.col("status"), F.col("body")), F.lit("bad_body")))
    return (suggestions.select("batch_id", "run_id", "endpoint", "status", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def qid_of_uri(uri: Column) -> Column:
    """Text after the last '/' (whole URI without '/', '' after a trailing '/')."""
    return F.substring_index(uri, "/", -1)


def suggestion_entries(suggestions: DataFrame) -> DataFrame:
    """(document_id, batch_id, sent_at, results) of every entry of usable batches."""
    usable = suggestions.filter(usable_body(F.col("status"), F.col("body")))
    return (usable.select("batch_id", "sent_at",
                          F.explode(F.from_json("body", SUGGESTION_BODY_SCHEMA)).alias("e"))
                  .select(F.col("e.document_id").alias("document_id"), "batch_id", "sent_at",
                          F.col("e.results").alias("results"))
                  .filter(F.col("document_id").isNotNull()))


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per document, the entry of the batch with the latest sent_at (ties: highest batch_id)."""
    return (entries.groupBy("document_id")
                   .agg(F.max_by("results", F.struct("sent_at", "batch_id")).alias("results")))


def suggestion_rows(latest: DataFrame, stamp: Column) -> DataFrame:
    """(hash, qid, score, suggest_date), one per result; empty results give none."""
    return (latest.select(F.col("document_id").alias("hash"), F.explode("results").alias("r"))
                  .select("hash", qid_of_uri(F.col("r.uri")).alias("qid"),
                          F.col("r.score").alias("score"), stamp.alias("suggest_date")))


def ingest_suggestions(suggestions: DataFrame, stamp: Column) -> DataFrame:
    """Score rows from raw answers, skipping failed or unreadable batches."""
    return suggestion_rows(latest_entries(suggestion_entries(suggestions)), stamp)


# Batched scoring with a user's model ----------------------------------------

BATCH_RESULT_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("uri", T.StringType()), T.StructField("score", T.DoubleType())]))),
    T.StructField("batch", T.LongType()),
    T.StructField("error", T.StringType()),
])

# A scorer takes a list of (document_id, text) and returns
# {document_id: [(uri, score), ...]}; it may raise for a failed batch.
Scorer = Callable[[list[tuple[str, str]]], dict]
_SCORERS: dict[str, Scorer | ProfileBlock] = {}


def _worker_scorer(key: str, factory: Callable[[], Scorer | ProfileBlock]) -> Scorer | ProfileBlock:
    """The worker's model for this job; that of an earlier job makes room."""
    if key not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[key] = factory()
    return _SCORERS[key]


def score_in_batches(content: DataFrame, scorer_factory: Callable[[], Scorer],
                     batch_size: int = 32) -> DataFrame:
    """Apply a user's model to (hash, text) in batches of at most ``batch_size``.

    The model is built once per Python worker by ``scorer_factory`` and reused.
    Answers are matched to documents by id; a batch that raises gives one row
    per document with ``error`` set and no results, so it can be offered again.
    ``batch`` numbers batches within a task.
    """
    key = uuid.uuid4().hex

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _worker_scorer(key, scorer_factory)
        number = 0
        for frame in frames:
            for start in range(0, len(frame), batch_size):
                chunk = frame.iloc[start:start + batch_size]
                docs = list(zip(chunk["hash"], chunk["text"].fillna("")))
                number += 1
                try:
                    answers = scorer(docs)
                    error = None
                except Exception as exc:  # a failed batch is reported, not fatal
                    answers, error = {}, f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame({
                    "hash": [d for d, _ in docs],
                    "results": [None if error else [{"uri": u, "score": float(s)}
                                                    for u, s in answers.get(d, [])] for d, _ in docs],
                    "batch": [number] * len(docs),
                    "error": [error] * len(docs),
                })

    return content.select("hash", "text").mapInPandas(run, BATCH_RESULT_SCHEMA)


def suggestions_in_batches(content: DataFrame, suggestions: DataFrame, batch_size: int, uri_prefix: str) -> DataFrame:
    """Suggestions (hash, qid, score) in the shape of :func:`score_in_batches`, one row per document of ``content``."""
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "qid")))
    found = suggestions.groupBy("hash").agg(best.alias("best"))
    results = F.transform(F.coalesce("best", F.array().cast("array<struct<s:double,qid:string>>")),
                          lambda x: F.struct(F.concat(F.lit(uri_prefix), x.qid).alias("uri"), (-x.s).alias("score")))
    number = F.monotonically_increasing_id() % (1 << 33)  # counts the rows of a task
    return (content.select("hash").join(found, "hash", "left")
                   .select("hash", results.alias("results"), (F.floor(number / batch_size) + 1).cast("long").alias("batch"),
                           F.lit(None).cast("string").alias("error")))


def profile_scorer_factory(profiles: list[tuple[str, str, float]], uri_prefix: str,
                           limit: int = 5) -> Callable[[], Scorer]:
    """A scorer over collected profile rows (qid, term, weight), for batch use.

    Every worker holds all of them, so check their number first.
    """
    import re

    table = str.maketrans(ACCENTED, UNACCENTED)
    split = re.compile(r"[^\w]+|_")

    def factory() -> Scorer:
        by_term: dict[str, list[tuple[str, float]]] = {}
        for qid, term, weight in profiles:
            by_term.setdefault(term, []).append((qid, weight))

        def score(docs: list[tuple[str, str]]) -> dict:
            out = {}
            for doc_id, text in docs:
                counts: dict[str, int] = {}
                for w in split.split(text.lower().translate(table)):
                    if w:
                        counts[w] = counts.get(w, 0) + 1
                vec = {w: 1.0 + math.log(c) for w, c in counts.items()}
                norm = math.sqrt(sum(v * v for v in vec.values())) or 1.0
                sums: dict[str, float] = {}
                for w, v in vec.items():
                    for qid, weight in by_term.get(w, ()):
                        sums[qid] = sums.get(qid, 0.0) + v / norm * weight
                rounded = [(-min(round(s, 8), 1.0), q) for q, s in sums.items()]
                out[doc_id] = [(uri_prefix + q, -s) for s, q in sorted(rounded)[:limit] if s < 0]
            return out
        return score
    return factory
