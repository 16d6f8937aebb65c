"""Ranked search from the stored word index against a direct computation."""

import pytest
from pyspark.sql import functions as F

from warcscope.operators.search import build_index, search_many, search_one
from warcscope.operators.subjects import latest_text_per_hash
from warcscope.plans import captures
from warcscope.session import run_dir

from conftest import assert_same_rows, data_root, duck_rows


@pytest.fixture(scope="module")
def index(spark):
    folder = run_dir(spark, "search-test")
    build_index(latest_text_per_hash(spark.read.parquet(f"{data_root('sf0.01')}/page_content.parquet")), folder, rows_per_file=5000)
    return folder


@pytest.mark.parametrize("first_texts", [0, 20, 10**9])
def test_ranking_matches_sql(spark, index, first_texts):
    root = data_root("sf0.01")
    searches = spark.read.parquet(f"{root}/vocab.parquet").select(F.col("pref_label").alias("search"))
    found = search_many(spark, index, searches, run_dir(spark, "search-test"), first_texts=first_texts)
    assert_same_rows(found, *duck_rows(root, captures.FULL_TEXT_SEARCH_SQL))


def test_case_order_and_repeats_change_nothing(spark, index):
    searches = ["the water of the town", "Town, WATER the (of)", "nosuchword", "", "nosuchword water"]
    found = search_many(spark, index, spark.createDataFrame([(x,) for x in searches], "search string"), run_dir(spark, "search-test")).collect()
    by_search = {x: [(r["rank"], r["hash"], round(r["score"], 9)) for r in found if r["search"] == x] for x in searches}
    assert sorted(by_search[searches[0]]) == sorted(by_search[searches[1]])
    assert not by_search["nosuchword"] and not by_search[""]
    one = [(r["rank"], r["hash"], round(r["score"], 9)) for r in search_one(spark, index, searches[0]).collect()]
    assert sorted(one) == sorted(by_search[searches[0]])


def test_texts_out_of_reach_are_dropped_early(spark):
    # 500 made-up texts of different lengths share a word: only the best ten go on.
    texts = spark.range(500).selectExpr("concat('h', id) AS hash", "concat('shared', repeat(' filler', int(id))) AS text")
    folder, out = run_dir(spark, "search-test"), run_dir(spark, "search-test")
    build_index(texts, folder)
    found = search_many(spark, folder, spark.createDataFrame([("shared",)], "search string"), out).collect()
    assert sorted((x["rank"], x["hash"]) for x in found) == [(k + 1, f"h{k}") for k in range(10)]
    assert spark.read.parquet(f"{out}/seen").count() == 500
    assert 10 <= spark.read.parquet(f"{out}/able").count() < 20
