"""Sites taken out of a collection, on made-up pages and the stored tables."""

import os

import pytest

from conftest import assert_same_rows, data_root, duck_rows
from warcscope.plans import removal as R
from warcscope.session import run_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_removed_pages_match_sql(spark, tables):
    root = data_root(tables)
    assert_same_rows(R.remove_sites(spark, root), *duck_rows(root, R.REMOVE_SITES_SQL))


def test_only_listed_sites_and_those_below_go(spark):
    pages = [("h1", 1, "x", "http://www.A.example/1"), ("h2", 1, None, "http://m.a.example/2"), ("h2", 2, "x", "http://z.example/2"),
             ("h3", 1, "a.example", "http://ba.example/3"), ("h3", 1, "a.example", "http://ba.example/3"), ("h4", 1, "a.example", "no url")]
    tables = {"webpages": spark.createDataFrame(pages, "hash string, crawl_date long, domain string, url string"),
              "page_content": spark.createDataFrame([("h1", None, 1), ("h9", "t", 1), ("h9", "t", 1)], "hash string, text string, extract_date long"),
              "scores": spark.createDataFrame([("h2", "Q1", None, 1), ("h2", "Q1", None, 1), (None, "Q1", 0.5, 1), ("h3", "Q1", 0.5, 1)],
                                              "hash string, qid string, score double, suggest_date long"),
              "subject_examples": spark.createDataFrame([("h3", "Q1", "i")], "hash string, qid string, indexer string")}
    vocab, sites = spark.createDataFrame([("Q1", "one")], "qid string, pref_label string"), spark.createDataFrame([("A.Example",)], "site string")
    out = run_dir(spark, "removal-test")
    found = R.remove_pages_of(tables, vocab, sites, out)
    assert sorted(map(tuple, found.collect())) == [("h1", "http://www.A.example/1", 1, 1, 0, 0), ("h2", "http://m.a.example/2", 2, 0, 2, 0)]
    left = {x: spark.read.parquet(os.path.join(out, x)) for x in R.ROWS}
    for name, frame in left.items():
        kept = tables[name].filter("hash is null or hash not in ('h1', 'h2')")
        assert frame.columns == kept.columns and sorted(map(str, frame.collect())) == sorted(map(str, kept.collect()))
    assert [x.domain for x in spark.read.parquet(os.path.join(out, "domain_summary")).collect()] == ["a.example"]
    assert R.remove_pages_of(left, vocab, sites, run_dir(spark, "removal-test")).count() == 0
