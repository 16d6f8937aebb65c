"""Every operator takes odd documents and empty tables, and returns a row for each document."""

import os

import pytest

from warcscope.llm import (article_text, decontaminate, fill_in_middle, language_id, near_dedup, packing, periodic_runs,
                           quality_classifier, quality_rules, sentence_spans, suffix_dedup, token_files)
from warcscope.session import run_dir


def _languages(spark, docs, folder):
    labelled = docs.selectExpr("doc_id", "text", "'a' as lang")
    return language_id.predict_languages(spark, docs, language_id.learn_dictionaries(labelled))


def _quality(spark, docs, folder):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    return quality_classifier.score_quality(spark, docs, quality_classifier.learn_quality(docs, labels))


def _token_files(spark, docs, folder):
    index, by_rank = token_files.write_token_files(spark, docs, os.path.join(folder, "word_bpe_49k.json"), run_dir(spark, "test"))
    return token_files.read_token_files(spark, index, by_rank)


OPERATORS = {
    "sentence spans": lambda spark, docs, folder: sentence_spans.remove_repeated_passages(spark, docs),
    "suffix arrays": lambda spark, docs, folder: suffix_dedup.remove_repeated_strings(spark, docs),
    "quality classifier": _quality,
    "near duplicates": lambda spark, docs, folder: near_dedup.near_duplicates(spark, docs),
    "languages": _languages,
    "token files": _token_files,
    "benchmark": lambda spark, docs, folder: decontaminate.find_benchmark(
        spark, docs, spark.createDataFrame([("a", "the same row"), ("b", None), (None, "x"), ("c", "")], "item_id string, text string")),
    "packing": lambda spark, docs, folder: packing.pack(spark, docs, os.path.join(folder, "byte_bpe_50k.json")).filter("piece = 0"),
    "fill in the middle": lambda spark, docs, folder: fill_in_middle.rearrange(docs),
    "articles": lambda spark, docs, folder: article_text.extract_articles(docs, html_column="text"),
    "periodic runs": lambda spark, docs, folder: periodic_runs.periodic_runs(docs),
    "quality rules": lambda spark, docs, folder: quality_rules.judge(spark, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, documents, odd_rows, tokenizers, name):
    found = OPERATORS[name](spark, documents(odd_rows), tokenizers).select("doc_id").collect()
    assert sorted(str(x[0]) for x in found) == sorted(str(x[0]) for x in odd_rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, documents, tokenizers, name):
    assert OPERATORS[name](spark, documents([]), tokenizers).collect() == []
