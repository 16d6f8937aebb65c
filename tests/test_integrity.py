"""Key and not-null rules, orphan audits, CSV round trips and clustered layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from warcscope.operators import integrity as I
from warcscope.plans import integrity as P
from warcscope.session import run_dir
from warcscope.sources.tables import CONTENT_SCHEMA, read_csv, write_csv

from conftest import assert_same_rows, data_root, duck_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["keep_first_pages", "keep_first_scores", "reject_invalid_rows",
                                  "orphan_report", "load_collection", "pending_documents",
                                  "subject_suggestion_quality", "export_tables_csv", "cluster_tables"])
def test_job_matches_sql(spark, sf, name):
    root = data_root(sf)
    cols, rows = duck_rows(root, getattr(P, name.upper() + "_SQL"))
    assert_same_rows(getattr(P, name)(spark, root), cols, rows)


def test_keep_first_is_a_partition_of_the_input(spark):
    df = spark.read.parquet(os.path.join(data_root("odd"), "scores.parquet"))
    kept, rejected = I.keep_first(df, ["hash", "qid"], "suggest_date")
    assert kept.groupBy("hash", "qid").count().filter("count > 1").count() == 0
    both = kept.unionByName(rejected.drop("reason"))
    assert both.exceptAll(df).count() == 0 and df.exceptAll(both).count() == 0
    assert set(r[0] for r in rejected.select("reason").distinct().collect()) <= {"null_key", "duplicate"}


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up texts: quotes, commas, newlines, backslashes, outer spaces, empty vs null.
    rows = [("h1", 'say "hi", then\nleave', 1), ("h2", "  padded  ", 2), ("h3", "", 3),
            ("h4", None, 4), ("h5", "back\\slash \\\"q\\\"", 5), ("h6", '"', 6), ("h7", ",", 7),
            ("h8", "\r\nline\r\n", 8)]
    df = spark.createDataFrame(rows, CONTENT_SCHEMA)
    path = os.path.join(run_dir(spark, "csv-test"), "c")
    write_csv(df, path)
    write_csv(df.limit(2), path, mode="append")
    back = read_csv(spark, path, CONTENT_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect() + df.limit(2).collect(), key=str)


def test_merge_page_batch_keeps_stored_keys_and_is_idempotent(spark):
    # Made-up stored pages and batch.
    base = run_dir(spark, "merge-test")
    stored_path = os.path.join(base, "webpages")
    stored = spark.createDataFrame([("a", 20240101000000, "x.test", "u1", False),
                                    ("b", 20240102000000, "y.test", "u2", False)],
                                   "hash string, crawl_date long, domain string, url string, from_batch boolean")
    stored.write.parquet(stored_path)
    batch = spark.createDataFrame([("a", 20240801000000, "x.test", "u1"), ("c", 20240903000000, "z.test", "u3"),
                                   ("c", 20240802000000, "z.test", "u3")],
                                  "hash string, crawl_date long, domain string, url string")
    rejected = P.merge_page_batch(spark, stored_path, batch)
    merged = sorted(tuple(r) for r in spark.read.parquet(stored_path).collect())
    assert merged == [("a", 20240101000000, "x.test", "u1", False), ("b", 20240102000000, "y.test", "u2", False),
                      ("c", 20240802000000, "z.test", "u3", True)]
    assert rejected.count() == 2
    P.merge_page_batch(spark, stored_path, batch)
    assert sorted(tuple(r) for r in spark.read.parquet(stored_path).collect()) == merged


def test_cluster_layout_sorted_files(spark):
    # Each clustered scores file covers a qid range that does not overlap the next.
    df = P.cluster_tables(spark, data_root("sf0.01"), rows_per_file=1000).withColumn("f", F.input_file_name())
    ranges = sorted((r["lo"], r["hi"]) for r in df.filter(F.col("qid").isNotNull())
                    .groupBy("f").agg(F.min("qid").alias("lo"), F.max("qid").alias("hi")).collect())
    assert len(ranges) > 1 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_keep_first_in_place_matches_shuffled_rule(spark):
    df = spark.read.parquet(os.path.join(data_root("odd"), "page_content.parquet"))
    valid, _ = I.conform(df)
    kept, rejected = I.keep_first_in_place(valid, ["hash"], "extract_date")
    want_kept, want_rejected = I.keep_first(valid, ["hash"], "extract_date", reject_null_key=False)
    assert "_metadata" not in kept.columns
    assert sorted(kept.collect(), key=str) == sorted(want_kept.collect(), key=str)
    assert sorted(rejected.collect(), key=str) == sorted(want_rejected.collect(), key=str)
    assert not any("Exchange" in line and "text" in line
                   for line in kept._jdf.queryExecution().executedPlan().toString().splitlines())
