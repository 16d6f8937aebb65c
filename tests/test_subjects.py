"""Subject indexing: top-k, service answers, batches, resumable indexing, quality."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from warcscope.operators import subjects as SJ
from warcscope.plans import subjects as P
from warcscope.session import run_dir
from warcscope.sources.tables import read_table

from conftest import assert_same_rows, data_root, duck_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["top_subjects", "failed_batches"])
def test_job_matches_sql(spark, sf, name):
    root = data_root(sf)
    cols, rows = duck_rows(root, getattr(P, name.upper() + "_SQL"))
    assert_same_rows(getattr(P, name)(spark, root), cols, rows)


def test_top_subjects_laws(spark):
    scores = spark.read.parquet(os.path.join(data_root("sf0.01"), "scores.parquet")).dropna()
    low = SJ.top_subjects(scores, 5, 0.2)
    high = SJ.top_subjects(scores, 5, 0.6)
    assert low.groupBy("hash").count().filter("count > 5").count() == 0
    assert high.join(low, ["hash", "qid"], "left_anti").count() == 0


def _answers(spark):
    # Made-up service answers: an error, a cut-off body, an object body, a late
    # resend that wins, empty results and URIs without or ending in '/'.
    def body(*docs):
        return json.dumps([{"document_id": d, "results": [{"uri": u, "label": "l", "notation": None,
                                                            "score": s} for u, s in res]} for d, res in docs])
    t = dt.datetime
    rows = [
        (1, 1, "e", 0, t(2025, 1, 1, 0, 0, 5), 200, body(("d1", [("https://v/Q1", 0.5)]), ("d2", []))),
        (2, 1, "e", 32, t(2025, 1, 1, 0, 0, 1), 500, '{"error": "boom"}'),
        (3, 1, "e", 64, t(2025, 1, 1, 0, 0, 2), 200, body(("d3", [("https://v/Q3", 0.4)]))[:-10]),
        (4, 2, "e", 0, t(2025, 1, 1, 0, 0, 9), 200, body(("d1", [("Q9", 0.7), ("https://v/", 0.2)]))),
        (5, 2, "e", 32, t(2025, 1, 1, 0, 0, 3), 200, '{"document_id": "d4"}'),
        (6, 2, "e", 64, t(2025, 1, 1, 0, 0, 4), 200, None),
        (7, 2, "e", 96, t(2025, 1, 1, 0, 0, 4), 503, None),
    ]
    return spark.createDataFrame(rows, "batch_id long, run_id long, endpoint string, batch_start long, "
                                       "sent_at timestamp, status int, body string")


def test_failed_batches_reasons(spark):
    got = {r.batch_id: r.reason for r in SJ.failed_batches(_answers(spark)).collect()}
    assert got == {2: "http_error", 3: "bad_body", 5: "bad_body", 6: "bad_body", 7: "http_error"}


def test_ingest_latest_answer_wins_and_rerun_appends_nothing(spark):
    answers = _answers(spark)
    scores_dir = os.path.join(run_dir(spark, "ingest-test"), "scores")
    first = P.append_suggestions(spark, answers, scores_dir)
    assert sorted((r.hash, r.qid, r.score) for r in first.collect()) == [("d1", "", 0.2), ("d1", "Q9", 0.7)]
    assert first.select("suggest_date").distinct().count() == 1
    again = P.append_suggestions(spark, answers, scores_dir)
    assert again.count() == 0


def test_score_in_batches_sizes_and_failures(spark):
    # Made-up model: fails on any batch holding a document named "bad".
    def factory():
        def score(docs):
            assert len(docs) <= 32
            if any(d == "bad" for d, _ in docs):
                raise RuntimeError("model failed")
            return {d: [("https://v/Q1", 0.5)] for d, _ in docs}
        return score

    for n in (0, 32, 33):
        docs = spark.createDataFrame([(f"h{i}", "text") for i in range(n)], "hash string, text string")
        out = SJ.score_in_batches(docs.coalesce(1), factory).collect()
        assert len(out) == n and all(r.error is None and len(r.results) == 1 for r in out)
    docs = spark.createDataFrame([(f"h{i}", "t") for i in range(40)] + [("bad", "t")], "hash string, text string")
    out = SJ.score_in_batches(docs.coalesce(1), factory).collect()
    failed = [r for r in out if r.error]
    assert 0 < len(failed) <= 32 and all(r.results is None for r in failed)


def test_index_pending_twice_appends_nothing_new(spark):
    root = data_root("sf0.01")
    out = run_dir(spark, "index-test")
    profiles = P.collection_profiles(spark, root).cache()
    content = spark.read.parquet(os.path.join(root, "page_content.parquet"))
    existing = spark.read.parquet(os.path.join(root, "scores.parquet"))
    first, _ = P.index_pending(spark, content, existing, profiles, os.path.join(out, "scores"))
    second, _ = P.index_pending(spark, content, existing, profiles, os.path.join(out, "scores"))
    assert first.count() > 0
    assert second.join(first.select("hash").distinct(), "hash", "left_semi").count() == 0
    assert first.join(existing.select("hash").distinct(), "hash", "left_semi").count() == 0
    assert first.groupBy("hash").count().filter("count > 5").count() == 0
    assert first.filter((F.col("score") <= 0) | (F.col("score") > 1)).count() == 0


def test_index_until_complete_laws(spark):
    rounds = [tuple(r) for r in P.index_until_complete(spark, data_root("sf0.01")).orderBy("round").collect()]
    assert rounds and rounds[0][0] == 1
    for (r1, p1, s1), (r2, p2, s2) in zip(rounds, rounds[1:]):
        assert r2 == r1 + 1 and p2 == p1 - s1 and s1 > 0
    last = rounds[-1]
    assert last[2] == 0 or last[1] - last[2] == 0


def test_index_quality_on_example_pages(spark):
    root = data_root("sf0.1")
    rows = P.index_pending_content(spark, root)
    ex = spark.read.parquet(os.path.join(root, "subject_examples.parquet")).select("hash", "qid").distinct()
    pending_ex = ex.select("hash").distinct().join(rows.select("hash").distinct(), "hash", "left_semi")
    content = spark.read.parquet(os.path.join(root, "page_content.parquet"))
    scored = spark.read.parquet(os.path.join(root, "scores.parquet")).select("hash").distinct()
    pending = content.select("hash").distinct().join(scored, "hash", "left_anti")
    targets = ex.select("hash").distinct().join(pending, "hash", "left_semi")
    hit = rows.join(ex, ["hash", "qid"], "left_semi").select("hash").distinct().count()
    assert targets.count() == 0 or hit / targets.count() >= 0.5
    assert pending_ex.count() <= targets.count()


def test_indexing_job_run_twice_on_one_folder_appends_nothing_new(spark):
    root, out = data_root("sf0.001"), run_dir(spark, "index-job-test")
    folders = os.path.join(out, "scores"), os.path.join(out, "model")
    first = P.index_pending_content(spark, root, *folders)
    second = P.index_pending_content(spark, root, *folders)
    assert first.count() > 0
    assert second.join(first.select("hash"), "hash", "left_semi").count() == 0


def test_score_in_batches_job_answers_all_pages(spark):
    root = data_root("sf0.01")
    out = P.score_in_batches(spark, root).cache()
    content = spark.read.parquet(os.path.join(root, "page_content.parquet"))
    texts = content.filter("text is not null and hash is not null").select("hash").distinct()
    assert out.count() == texts.count()
    assert out.filter(F.col("error").isNotNull()).count() == 0
    results = out.select(F.explode("results").alias("r"))
    assert results.count() > 0
    assert results.filter((F.col("r.score") <= 0) | (F.col("r.score") > 1)).count() == 0
    assert out.filter(F.size("results") > 5).count() == 0


def test_profiles_keep_every_word_but_those_of_all_documents(spark):
    words = [f"word{k}" for k in range(100)]
    texts = spark.createDataFrame([("a", " ".join([*words, "all", "x"])), ("b", "all other"), ("c", "all word0 y")], "hash string, text string")
    vocab = spark.createDataFrame([("Q1", "label")], "qid string, pref_label string")
    examples = spark.createDataFrame([("a", "Q1")], "hash string, qid string")
    found = SJ.subject_profiles(vocab, examples, SJ.document_vectors(texts)).collect()
    assert {x["term"] for x in found} == {*words, "x", "label"}


def _stored_vectors(spark, root, out):
    return P.collection_vectors(spark, root, out), read_table(spark, root, "vocab"), read_table(spark, root, "subject_examples")


@pytest.mark.parametrize("subjects_per_term", [1, 3, 12])
def test_best_subjects_are_those_of_the_full_join(spark, subjects_per_term):
    out = run_dir(spark, "best-test")
    vectors, vocab, examples = _stored_vectors(spark, data_root("sf0.01"), out)
    for significance in (0.0, P.SIGNIFICANCE):
        path = os.path.join(out, f"profiles-{significance}")
        SJ.subject_profiles(vocab, examples, vectors, significance=significance).write.parquet(path)
        profiles = spark.read.parquet(path)
        want = {(x.hash, x["rank"]): x.score for x in SJ.top_subjects(SJ.score_vectors(vectors, profiles)).collect()}
        got = {(x.hash, x["rank"]): x.score for x in SJ.best_subjects(vectors, profiles, 5, subjects_per_term).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) <= 1.1e-8 for k in want)


def test_significant_profiles_join_few_rows(spark):
    out = run_dir(spark, "growth-test")
    vectors, vocab, examples = _stored_vectors(spark, data_root("sf0.01"), out)
    joined = [SJ.subject_profiles(vocab, examples, vectors, significance=x).join(vectors, "term").count() for x in (0.0, P.SIGNIFICANCE)]
    assert 20 * joined[1] < joined[0]


def test_tiny_scores_are_no_suggestions(spark):
    vectors = spark.createDataFrame([("a", "x", 1e-6), ("a", "y", 1.0)], "hash string, term string, w double")
    profiles = spark.createDataFrame([("Q1", "x", 1e-3), ("Q2", "y", 1.0)], "qid string, term string, weight double")
    assert [tuple(x) for x in SJ.score_vectors(vectors, profiles).collect()] == [("a", "Q2", 1.0)]


def test_batches_by_join_and_by_worker_agree(spark):
    root = data_root("sf0.001")
    by_worker, by_join = (P.score_in_batches(spark, root, worker_rows=n).collect() for n in (10**9, 0))
    found = [{x.hash: [(r.uri, round(r.score, 6)) for r in x.results] for x in rows} for rows in (by_worker, by_join)]
    assert found[0] == found[1]
    assert all(x.error is None for x in by_join)


def test_a_word_of_many_subjects_moves_only_the_best(spark):
    # 3,000 subjects share one word: 200 texts with it have 600,000 products, of which 1,000 are wanted.
    profiles = spark.range(3000).selectExpr("concat('Q', lpad(id, 4, '0')) AS qid", "'common' AS term", "1 - id / 6000 AS weight")
    texts = spark.range(200).selectExpr("concat('h', id) AS hash", "'common' AS text", "id AS extract_date")
    found = SJ.suggest_subjects(texts, profiles)
    assert "Join" not in found._jdf.queryExecution().toString()
    assert sorted({(x.qid, x.score) for x in found.collect()}) == [(f"Q{k:04d}", round(1 - k / 6000, 8)) for k in range(5)]
    assert found.count() == 1000
