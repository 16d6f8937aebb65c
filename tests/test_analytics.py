"""Analytical jobs against their SQL statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from warcscope.plans import analytics as P

from conftest import assert_same_rows, data_root, duck_rows

CASES = [
    "domain_summary", "label_summary", "domains_by_label_frequency", "top_label_domain_pairs",
    "top_labels_with_domains", "top_labels_for_domain_pattern", "domains_for_qid",
    "domains_for_label_pattern", "similar_domains", "domain_avg_score_for_qid",
    "top_labels_for_domain", "score_distribution_for_domain", "most_diverse_domains",
    "domain_volume_vs_score_for_qid", "domain_diversity_vs_avg_score",
    "domain_label_frequency_vs_score", "domain_score_range", "domain_avg_score",
    "top_labels_by_avg_score", "pages_per_domain", "score_distribution_for_qid",
    "vocab_count_per_domain", "scores_for_domain", "domain_volume_vs_score",
    "avg_score_by_crawl_date", "page_label_count_vs_score", "domain_diversity_vs_max_score",
    "label_reach_vs_score", "score_histogram", "domain_page_share", "metric_correlation",
    "score_trend", "top_labels_per_domain", "subject_trend", "domain_similarity",
    "subject_cooccurrence",
]

# Queries whose SQL fixes the full output order.
ORDERED = {"domains_by_label_frequency", "top_label_domain_pairs", "top_labels_with_domains",
           "top_labels_for_domain_pattern", "domains_for_qid", "domains_for_label_pattern",
           "similar_domains", "top_labels_for_domain", "score_distribution_for_domain",
           "most_diverse_domains", "domain_volume_vs_score_for_qid", "domain_diversity_vs_avg_score",
           "domain_score_range", "top_labels_by_avg_score", "domain_volume_vs_score",
           "avg_score_by_crawl_date", "page_label_count_vs_score", "domain_diversity_vs_max_score",
           "label_reach_vs_score", "score_histogram", "score_trend"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf, name):
    root = data_root(sf)
    df = getattr(P, name)(spark, root)
    cols, rows = duck_rows(root, getattr(P, name.upper() + "_SQL"))
    assert_same_rows(df, cols, rows, ordered=name in ORDERED)


def test_crawl_time_ignores_session_time_zone(spark):
    import datetime as dt

    from warcscope.functions.dates import crawl_timestamp
    # Made-up crawl dates: a daylight-saving gap in New York, bad dates, 8 digits.
    values = [(20240310023000,), (20241301000000,), (20240230000000,), (20240101,), (None,)]
    df = spark.createDataFrame(values, "d long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(crawl_timestamp("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), None, None, None, None]
