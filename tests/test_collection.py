"""Vocabulary files and the archive-to-collection build."""

from __future__ import annotations


from pyspark.sql import functions as F

from warcscope.plans import collection
from warcscope.sources.tables import read_vocab_tsv

from conftest import data_root


def test_read_vocab_tsv(spark, tmp_path):
    # Made-up vocabulary lines: commas, quotes, parentheses, accents, case.
    lines = ["Q1\tWashington, D.C.", 'Q2\tThe "Big" Apple', "Q3\tcafé (drink)", "Q4\tMERCURY"]
    path = tmp_path / "vocab.tsv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_vocab_tsv(spark, str(path)).collect())
    assert got == sorted(tuple(line.split("\t")) for line in lines)


def test_build_collection_publishes_queryable_tables(spark):
    report = {r.table_name: r.rows for r in collection.build_collection(spark, data_root("sf0.01")).collect()}
    assert set(report) == {"webpages", "page_content", "vocab", "scores", "domain_summary", "label_summary"}
    assert report["webpages"] == report["page_content"] > 0
    per_page = spark.sql("SELECT hash, count(*) AS n FROM scores GROUP BY hash")
    assert per_page.filter(F.col("n") > 5).count() == 0
    joined = spark.sql("SELECT count(*) FROM scores s JOIN webpages w ON s.hash = w.hash").first()[0]
    assert joined == report["scores"]
    assert spark.sql("SELECT sum(label_count) FROM domain_summary").first()[0] == report["scores"]
