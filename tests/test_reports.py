"""Nested page records, approximate aggregates and the site link graph."""

from __future__ import annotations


from pyspark.sql import functions as F

from warcscope.functions.urls import url_host
from warcscope.operators import analytics as A
from warcscope.plans import analytics as P
from warcscope.plans import captures as C

from conftest import data_root


def test_page_subjects(spark):
    t = P.load_tables(spark, data_root("odd"))
    nested = A.page_subjects(t)
    assert nested.count() == t.webpages.count()
    assert nested.select("hash").distinct().count() == nested.count()
    flat = nested.select("hash", F.posexplode("subjects").alias("i", "s"))
    joined = t.scores.join(t.webpages.select("hash"), "hash")
    assert flat.count() == joined.count()
    for row in nested.collect():
        keys = [(-s.score, s.qid) for s in row.subjects]
        assert keys == sorted(keys)
    labels = t.vocab.select("qid").distinct()
    orphan = flat.join(labels, flat["s.qid"] == labels["qid"], "left_anti")
    assert orphan.filter(F.col("s.pref_label").isNotNull()).count() == 0


def test_approx_distinct_within_bounds(spark):
    t = P.load_tables(spark, data_root("sf0.1"))
    exact = A.vocab_count_per_domain(t)
    approx = A.approx_distinct_subjects(t)
    both = exact.join(approx, "domain", "full")
    assert both.filter(F.col("vocab_count").isNull() | F.col("approx_subjects").isNull()).count() == 0
    err = both.select((F.abs(F.col("approx_subjects") - F.col("vocab_count")) / F.col("vocab_count")).alias("e"))
    n = err.count()
    assert err.filter(F.col("e") > 0.10).count() == 0
    assert err.filter(F.col("e") <= 0.05).count() >= 0.95 * n


def test_approx_quantiles_are_own_scores_near_exact_rank(spark):
    t = P.load_tables(spark, data_root("sf0.1"))
    q = A.approx_score_quantiles(t)
    sw = A.scores_pages(t).select("domain", "score")
    for row in q.orderBy(F.desc("score_count")).limit(20).collect():
        scores = sorted(r.score for r in sw.filter(F.col("domain") == row.domain).collect())
        n = len(scores)
        assert n == row.score_count
        tol = max(1, int(0.01 * n))
        for value, p in ((row.p50, 0.5), (row.p90, 0.9)):
            assert value in scores
            ranks = [i for i, v in enumerate(scores) if v == value]
            assert min(abs(r - p * n) for r in ranks) <= tol + 1


def test_domain_link_graph_sums_edges(spark):
    root = data_root("sf0.01")
    edges = C.archive_link_graph(spark, root)
    graph = C.domain_link_graph(spark, root)
    assert graph.agg(F.sum("links")).first()[0] == edges.count()
    by_hand = (edges.select(url_host("src").alias("s"), url_host("dest").alias("d"))
                    .groupBy("s", "d").count().collect())
    assert sorted((r.s, r.d, r["count"]) for r in by_hand) == sorted(
        (r.src_domain, r.dest_domain, r.links) for r in graph.collect())
    assert edges.filter(~F.col("dest").rlike("^https?://")).count() == 0
