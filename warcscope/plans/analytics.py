"""Analytical jobs: read the collection tables under ``root`` and run one query.

Each job loads the tables under their key and not-null rules (see
:func:`load_tables`), then calls the operator of the same name in
:mod:`warcscope.operators.analytics`. A parameter left as ``None`` (a seed
domain, QID or pattern) is derived from the data: the QID with the most loaded
scores and the domain with the most joined scores, ties by name. Each
``*_SQL`` constant states what the job returns with its defaults, as SQL over
the raw tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.functions.urls import LOWER_ASCII, UPPER_ASCII
from warcscope.operators import analytics as A
from warcscope.operators.communities import communities, similar_pairs
from warcscope.operators.integrity import (Collection, load_scores, load_vocab,
                                           load_webpages)
from warcscope.session import run_dir
from warcscope.sources.tables import read_table


def load_tables(spark: SparkSession, root: str) -> Collection:
    """The loaded pages, scores and vocabulary of the collection under ``root``."""
    pages = read_table(spark, root, "webpages")
    return Collection(
        webpages=load_webpages(pages),
        scores=load_scores(read_table(spark, root, "scores")),
        vocab=load_vocab(read_table(spark, root, "vocab")),
        pages_of_domain=lambda d: load_webpages(pages.filter(F.col("domain") == d)),
    )


def hot_qid(t: Collection) -> str | None:
    """The QID with the most loaded scores (ties: least QID)."""
    row = (t.scores.groupBy("qid").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("qid")).select("qid").first())
    return row[0] if row else None


def hot_domain(t: Collection) -> str | None:
    """The domain with the most joined scores (ties: least domain)."""
    row = (A.scores_pages(t).groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("domain")).select("domain").first())
    return row[0] if row else None


def hot_label(t: Collection) -> str | None:
    """The label string with the most joined scores (ties: least label)."""
    row = (A.scores_pages_vocab(t).groupBy("pref_label").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("pref_label")).select("pref_label").first())
    return row[0] if row else None


def _ascii_upper(s: str) -> str:
    return s.translate(str.maketrans(LOWER_ASCII, UPPER_ASCII))


def default_domain_pattern(t: Collection) -> str:
    """``<FIRST LABEL OF THE HOT DOMAIN>.%`` in ASCII upper case."""
    d = hot_domain(t)
    return _ascii_upper(d.split(".")[0]) + ".%" if d else "%"


def default_label_pattern(t: Collection) -> str:
    """The first four characters of the hottest label in ASCII upper case, then ``%``."""
    label = hot_label(t)
    return _ascii_upper(label[:4]) + "%" if label else "%"


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = run_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# SQL over the raw tables: the loaded tables, joins and derived defaults.
LOADED_TABLES_SQL = """
WITH W AS (
  SELECT hash, crawl_date, domain, url FROM webpages
  WHERE hash IS NOT NULL AND crawl_date IS NOT NULL AND domain IS NOT NULL AND url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY crawl_date, domain, url) = 1),
S AS (
  SELECT hash, qid, score, suggest_date FROM scores
  WHERE hash IS NOT NULL AND qid IS NOT NULL AND score IS NOT NULL AND suggest_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash, qid ORDER BY suggest_date, score) = 1),
V AS (SELECT qid, pref_label FROM vocab WHERE qid IS NOT NULL AND pref_label IS NOT NULL),
SW AS (SELECT S.hash, S.qid, S.score, S.suggest_date, W.crawl_date, W.domain, W.url
       FROM S JOIN W ON S.hash = W.hash),
SWV AS (SELECT SW.*, V.pref_label FROM SW JOIN V ON SW.qid = V.qid),
HOT_QID AS (SELECT qid FROM S GROUP BY qid ORDER BY count(*) DESC, qid LIMIT 1),
HOT_DOMAIN AS (SELECT domain FROM SW GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 1),
HOT_LABEL AS (SELECT pref_label FROM SWV GROUP BY pref_label ORDER BY count(*) DESC, pref_label LIMIT 1)
"""

_FOLD = "translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_UPPER = "translate({0}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def domain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Writes the per-domain summary table and returns it as read back."""
    return _write_and_read(spark, A.domain_summary(load_tables(spark, root)), "domain_summary")


DOMAIN_SUMMARY_SQL = LOADED_TABLES_SQL + """
SELECT domain, max(score) AS max_score, avg(score) AS avg_score, min(score) AS min_score,
       count(*) AS label_count, count(DISTINCT qid) AS unique_label_count
FROM SW GROUP BY domain"""


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Writes the per-subject summary table and returns it as read back."""
    return _write_and_read(spark, A.label_summary(load_tables(spark, root)), "label_summary")


LABEL_SUMMARY_SQL = LOADED_TABLES_SQL + """
SELECT qid, min(pref_label) AS label, max(score) AS max_score, avg(score) AS avg_score,
       min(score) AS min_score, count(*) AS score_count, count(DISTINCT domain) AS unique_domain_count
FROM SWV GROUP BY qid"""


def domains_by_label_frequency(spark: SparkSession, root: str) -> DataFrame:
    return A.domains_by_label_frequency(load_tables(spark, root))


DOMAINS_BY_LABEL_FREQUENCY_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(*) AS label_frequency,
       string_agg(DISTINCT pref_label, ',' ORDER BY pref_label) AS associated_labels
FROM SWV GROUP BY domain ORDER BY label_frequency DESC, domain"""


def top_label_domain_pairs(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return A.top_label_domain_pairs(load_tables(spark, root), n)


TOP_LABEL_DOMAIN_PAIRS_SQL = LOADED_TABLES_SQL + """,
F AS (SELECT qid, count(*) AS frequency FROM S GROUP BY qid),
P AS (SELECT pref_label, qid, domain, max(score) AS best FROM SWV GROUP BY pref_label, qid, domain)
SELECT P.pref_label, P.qid, P.domain, F.frequency FROM P JOIN F ON P.qid = F.qid
ORDER BY F.frequency DESC, P.best DESC, P.qid, P.domain LIMIT 50"""


def top_labels_with_domains(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return A.top_labels_with_domains(load_tables(spark, root), n)


TOP_LABELS_WITH_DOMAINS_SQL = LOADED_TABLES_SQL + """
SELECT qid, pref_label, count(*) AS frequency,
       string_agg(DISTINCT domain, ',' ORDER BY domain) AS associated_domains
FROM SWV GROUP BY qid, pref_label ORDER BY frequency DESC, qid LIMIT 20"""


def top_labels_for_domain_pattern(spark: SparkSession, root: str, pattern: str | None = None,
                                  n: int = 15) -> DataFrame:
    t = load_tables(spark, root)
    return A.top_labels_for_domain_pattern(t, pattern if pattern is not None else default_domain_pattern(t), n)


TOP_LABELS_FOR_DOMAIN_PATTERN_SQL = LOADED_TABLES_SQL + f""",
PAT AS (SELECT {_UPPER.format("split_part(domain, '.', 1)")} || '.%' AS p FROM HOT_DOMAIN)
SELECT pref_label, min(domain) AS domain, count(*) AS label_frequency
FROM SWV, PAT WHERE {_FOLD.format("domain")} LIKE {_FOLD.format("PAT.p")}
GROUP BY pref_label ORDER BY label_frequency DESC, pref_label LIMIT 15"""


def domains_for_qid(spark: SparkSession, root: str, qid: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    return A.domains_for_qid(t, qid if qid is not None else hot_qid(t))


DOMAINS_FOR_QID_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(*) AS domain_frequency FROM SW WHERE qid = (SELECT qid FROM HOT_QID)
GROUP BY domain ORDER BY domain_frequency DESC, domain"""


def domains_for_label_pattern(spark: SparkSession, root: str, pattern: str | None = None,
                              n: int = 10) -> DataFrame:
    t = load_tables(spark, root)
    return A.domains_for_label_pattern(t, pattern if pattern is not None else default_label_pattern(t), n)


DOMAINS_FOR_LABEL_PATTERN_SQL = LOADED_TABLES_SQL + f""",
PAT AS (SELECT {_UPPER.format("left(pref_label, 4)")} || '%' AS p FROM HOT_LABEL)
SELECT domain, count(*) AS domain_frequency FROM SWV, PAT
WHERE {_FOLD.format("pref_label")} LIKE {_FOLD.format("PAT.p")}
GROUP BY domain ORDER BY domain_frequency DESC, domain LIMIT 10"""


def similar_domains(spark: SparkSession, root: str, domain: str | None = None, n_labels: int = 5,
                    n: int = 10) -> DataFrame:
    t = load_tables(spark, root)
    return A.similar_domains(t, domain if domain is not None else hot_domain(t), n_labels, n)


SIMILAR_DOMAINS_SQL = LOADED_TABLES_SQL + """,
TOP AS (SELECT pref_label FROM SWV WHERE domain = (SELECT domain FROM HOT_DOMAIN)
        GROUP BY pref_label ORDER BY count(*) DESC, pref_label LIMIT 5)
SELECT domain, count(*) AS total_frequency FROM SWV
WHERE pref_label IN (SELECT pref_label FROM TOP) AND domain <> (SELECT domain FROM HOT_DOMAIN)
GROUP BY domain ORDER BY total_frequency DESC, domain LIMIT 10"""


def domain_avg_score_for_qid(spark: SparkSession, root: str, qid: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    return A.domain_avg_score_for_qid(t, qid if qid is not None else hot_qid(t))


DOMAIN_AVG_SCORE_FOR_QID_SQL = LOADED_TABLES_SQL + """
SELECT domain, avg(score) AS avg_score FROM SWV WHERE qid = (SELECT qid FROM HOT_QID)
GROUP BY domain ORDER BY avg_score DESC, domain"""


def top_labels_for_domain(spark: SparkSession, root: str, domain: str | None = None,
                          n: int = 10) -> DataFrame:
    t = load_tables(spark, root)
    return A.top_labels_for_domain(t, domain if domain is not None else hot_domain(t), n)


TOP_LABELS_FOR_DOMAIN_SQL = LOADED_TABLES_SQL + """
SELECT pref_label, count(*) AS label_frequency FROM SWV WHERE domain = (SELECT domain FROM HOT_DOMAIN)
GROUP BY pref_label ORDER BY label_frequency DESC, pref_label LIMIT 10"""


def score_distribution_for_domain(spark: SparkSession, root: str, domain: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    return A.score_distribution_for_domain(t, domain if domain is not None else hot_domain(t))


SCORE_DISTRIBUTION_FOR_DOMAIN_SQL = LOADED_TABLES_SQL + """
SELECT score, count(*) AS score_count FROM SW WHERE domain = (SELECT domain FROM HOT_DOMAIN)
GROUP BY score ORDER BY score"""


def most_diverse_domains(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.most_diverse_domains(load_tables(spark, root), n)


MOST_DIVERSE_DOMAINS_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(DISTINCT qid) AS unique_label_count FROM SW
GROUP BY domain ORDER BY unique_label_count DESC, domain LIMIT 10"""


def domain_volume_vs_score_for_qid(spark: SparkSession, root: str, qid: str | None = None,
                                   min_pages: int = 50) -> DataFrame:
    t = load_tables(spark, root)
    return A.domain_volume_vs_score_for_qid(t, qid if qid is not None else hot_qid(t), min_pages)


DOMAIN_VOLUME_VS_SCORE_FOR_QID_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(*) AS webpage_count, avg(score) AS avg_score FROM SWV
WHERE qid = (SELECT qid FROM HOT_QID) GROUP BY domain HAVING count(*) > 50
ORDER BY webpage_count, domain"""


def domain_diversity_vs_avg_score(spark: SparkSession, root: str, min_labels: int = 10) -> DataFrame:
    return A.domain_diversity_vs_avg_score(load_tables(spark, root), min_labels)


DOMAIN_DIVERSITY_VS_AVG_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(DISTINCT qid) AS distinct_label_count, avg(score) AS avg_score FROM SW
GROUP BY domain HAVING count(DISTINCT qid) > 10 ORDER BY distinct_label_count, domain"""


def domain_label_frequency_vs_score(spark: SparkSession, root: str, min_freq: int = 100,
                                    max_freq: int = 3000) -> DataFrame:
    return A.domain_label_frequency_vs_score(load_tables(spark, root), min_freq, max_freq)


DOMAIN_LABEL_FREQUENCY_VS_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT domain, label_frequency, avg_score FROM (
  SELECT domain, qid, count(*) AS label_frequency, avg(score) AS avg_score FROM SWV GROUP BY domain, qid)
WHERE label_frequency > 100 AND label_frequency < 3000 ORDER BY label_frequency, domain"""


def domain_score_range(spark: SparkSession, root: str, min_scores: int = 20) -> DataFrame:
    return A.domain_score_range(load_tables(spark, root), min_scores)


DOMAIN_SCORE_RANGE_SQL = LOADED_TABLES_SQL + """
SELECT domain, max(score) AS max_score, min(score) AS min_score FROM SW
GROUP BY domain HAVING count(*) > 20 ORDER BY max_score, domain"""


def domain_avg_score(spark: SparkSession, root: str) -> DataFrame:
    return A.domain_avg_score(load_tables(spark, root))


DOMAIN_AVG_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT domain, avg(score) AS avg_score FROM SW GROUP BY domain"""


def top_labels_by_avg_score(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.top_labels_by_avg_score(load_tables(spark, root), n)


TOP_LABELS_BY_AVG_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT pref_label, avg(score) AS avg_score FROM S JOIN V ON S.qid = V.qid
GROUP BY pref_label ORDER BY avg_score DESC, pref_label LIMIT 10"""


def pages_per_domain(spark: SparkSession, root: str) -> DataFrame:
    return A.pages_per_domain(load_tables(spark, root))


PAGES_PER_DOMAIN_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(*) AS webpage_count FROM W GROUP BY domain"""


def score_distribution_for_qid(spark: SparkSession, root: str, qid: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    return A.score_distribution_for_qid(t, qid if qid is not None else hot_qid(t))


SCORE_DISTRIBUTION_FOR_QID_SQL = LOADED_TABLES_SQL + """
SELECT score, count(*) AS score_count FROM S WHERE qid = (SELECT qid FROM HOT_QID) GROUP BY score"""


def vocab_count_per_domain(spark: SparkSession, root: str) -> DataFrame:
    return A.vocab_count_per_domain(load_tables(spark, root))


VOCAB_COUNT_PER_DOMAIN_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(DISTINCT qid) AS vocab_count FROM SW GROUP BY domain"""


def scores_for_domain(spark: SparkSession, root: str, domain: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    return A.scores_for_domain(t, domain if domain is not None else hot_domain(t))


SCORES_FOR_DOMAIN_SQL = LOADED_TABLES_SQL + """
SELECT qid, score FROM SW WHERE domain = (SELECT domain FROM HOT_DOMAIN)"""


def domain_volume_vs_score(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    return A.domain_volume_vs_score(load_tables(spark, root), min_rows)


DOMAIN_VOLUME_VS_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(*) AS webpage_count, avg(score) AS avg_score FROM SW
GROUP BY domain HAVING count(*) > 50 ORDER BY webpage_count, domain"""


def avg_score_by_crawl_date(spark: SparkSession, root: str) -> DataFrame:
    return A.avg_score_by_crawl_date(load_tables(spark, root))


AVG_SCORE_BY_CRAWL_DATE_SQL = LOADED_TABLES_SQL + """
SELECT crawl_date, avg(score) AS avg_score FROM SW GROUP BY crawl_date ORDER BY crawl_date"""


def page_label_count_vs_score(spark: SparkSession, root: str, min_labels: int = 5) -> DataFrame:
    return A.page_label_count_vs_score(load_tables(spark, root), min_labels)


PAGE_LABEL_COUNT_VS_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT hash, count(*) AS label_count, avg(score) AS avg_score FROM SW
GROUP BY hash HAVING count(*) > 5 ORDER BY label_count, hash"""


def domain_diversity_vs_max_score(spark: SparkSession, root: str, min_labels: int = 10) -> DataFrame:
    return A.domain_diversity_vs_max_score(load_tables(spark, root), min_labels)


DOMAIN_DIVERSITY_VS_MAX_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(DISTINCT qid) AS distinct_label_count, max(score) AS max_score FROM SW
GROUP BY domain HAVING count(DISTINCT qid) > 10 ORDER BY distinct_label_count, domain"""


def label_reach_vs_score(spark: SparkSession, root: str, min_domains: int = 10) -> DataFrame:
    return A.label_reach_vs_score(load_tables(spark, root), min_domains)


LABEL_REACH_VS_SCORE_SQL = LOADED_TABLES_SQL + """
SELECT qid, avg(score) AS avg_score, count(DISTINCT domain) AS domain_count FROM SW
GROUP BY qid HAVING count(DISTINCT domain) > 10 ORDER BY domain_count, qid"""


def score_histogram(spark: SparkSession, root: str, bins: int = 10, domain: str | None = None,
                    qid: str | None = None) -> DataFrame:
    return A.score_histogram(load_tables(spark, root), bins, domain, qid)


SCORE_HISTOGRAM_SQL = LOADED_TABLES_SQL + """,
B AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)),
C AS (SELECT CAST(least(floor(score * 10) + 1, 10) AS INTEGER) AS bin, count(*) AS n
      FROM S WHERE score >= 0 AND score <= 1 GROUP BY 1)
SELECT B.bin, (B.bin - 1) / 10.0 AS lo, B.bin / 10.0 AS hi, CAST(coalesce(C.n, 0) AS BIGINT) AS score_count
FROM B LEFT JOIN C ON B.bin = C.bin ORDER BY B.bin"""


def domain_page_share(spark: SparkSession, root: str) -> DataFrame:
    return A.domain_page_share(load_tables(spark, root))


DOMAIN_PAGE_SHARE_SQL = LOADED_TABLES_SQL + """
SELECT domain, count(*) AS webpage_count, count(*) / (SELECT count(*) FROM W) AS share
FROM W GROUP BY domain"""


def metric_correlation(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    return A.metric_correlation(load_tables(spark, root), min_rows)


METRIC_CORRELATION_SQL = LOADED_TABLES_SQL + """,
P AS (SELECT domain, count(*) AS x, avg(score) AS y FROM SW GROUP BY domain HAVING count(*) > 50)
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r
FROM P"""


def score_trend(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return A.score_trend(load_tables(spark, root), grain)


SCORE_TREND_SQL = LOADED_TABLES_SQL + """
SELECT date_trunc('day', strptime(CAST(crawl_date AS VARCHAR), '%Y%m%d%H%M%S')) AS period,
       count(*) AS score_count, avg(score) AS avg_score
FROM SW WHERE length(CAST(crawl_date AS VARCHAR)) = 14
  AND try_strptime(CAST(crawl_date AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY 1 ORDER BY 1"""


def top_labels_per_domain(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return A.top_labels_per_domain(load_tables(spark, root), n)


TOP_LABELS_PER_DOMAIN_SQL = LOADED_TABLES_SQL + """
SELECT domain, pref_label, label_frequency, CAST(rank AS INTEGER) AS rank FROM (
  SELECT domain, pref_label, count(*) AS label_frequency,
         row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, pref_label) AS rank
  FROM SWV GROUP BY domain, pref_label)
WHERE rank <= 5"""


def page_subjects(spark: SparkSession, root: str) -> DataFrame:
    return A.page_subjects(load_tables(spark, root))


def subject_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.subject_trend(load_tables(spark, root))


SUBJECT_TREND_SQL = LOADED_TABLES_SQL + """
SELECT qid, CAST(date_trunc('month', strptime(CAST(crawl_date AS VARCHAR), '%Y%m%d%H%M%S')) AS DATE) AS month,
       count(*) AS score_count, avg(score) AS avg_score
FROM SW WHERE length(CAST(crawl_date AS VARCHAR)) = 14
  AND try_strptime(CAST(crawl_date AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY 1, 2"""


def approx_distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_subjects(load_tables(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_score_quantiles(load_tables(spark, root))


def domain_similarity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    from warcscope.operators.similarity import domain_similarity as similarity
    return similarity(load_tables(spark, root), k)


DOMAIN_SIMILARITY_SQL = LOADED_TABLES_SQL + """,
C AS (SELECT domain, qid, count(*)::DOUBLE AS c FROM SW GROUP BY domain, qid),
N AS (SELECT domain, sqrt(sum(c * c)) AS n FROM C GROUP BY domain),
U AS (SELECT C.domain, qid, c / n AS u FROM C JOIN N ON C.domain = N.domain),
P AS (SELECT a.domain, b.domain AS similar_domain, round(sum(a.u * b.u), 12) AS cosine
      FROM U a JOIN U b ON a.qid = b.qid AND a.domain <> b.domain GROUP BY a.domain, b.domain)
SELECT domain, similar_domain, cosine, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY cosine DESC, similar_domain) AS rank
  FROM P WHERE cosine > 0)
WHERE rank <= 10"""


def _subject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Joined score rows per site and subject."""
    return A.scores_pages(load_tables(spark, root)).groupBy("domain", "qid").agg(F.count("*").alias("c"))


def domain_similarity_threshold(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """All pairs of sites whose subjects are more alike than ``threshold``."""
    return similar_pairs(spark, _subject_counts(spark, root), run_dir(spark, "domain_similarity_threshold"), threshold)


#: The threshold of one half, squared, on whole numbers.
DOMAIN_SIMILARITY_THRESHOLD_SQL = LOADED_TABLES_SQL + """,
C AS (SELECT domain, qid, count(*)::HUGEINT AS c FROM SW GROUP BY domain, qid),
N AS (SELECT domain, sum(c * c)::HUGEINT AS n FROM C GROUP BY domain),
P AS (SELECT a.domain AS domain_a, b.domain AS domain_b, sum(a.c * b.c)::HUGEINT AS dot
      FROM C a JOIN C b ON a.qid = b.qid AND a.domain < b.domain GROUP BY a.domain, b.domain)
SELECT domain_a, domain_b, dot / (sqrt(na.n) * sqrt(nb.n)) AS cosine
FROM P JOIN N na ON na.domain = domain_a JOIN N nb ON nb.domain = domain_b
WHERE 4 * dot * dot > na.n * nb.n"""


def domain_communities(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Communities of sites that write about the same subjects."""
    return communities(spark, _subject_counts(spark, root), run_dir(spark, "domain_communities"), threshold)


def subject_cooccurrence(spark: SparkSession, root: str, min_pages: int = 5) -> DataFrame:
    from warcscope.operators.similarity import subject_cooccurrence as cooccurrence
    return cooccurrence(load_tables(spark, root), min_pages)


SUBJECT_COOCCURRENCE_SQL = LOADED_TABLES_SQL + """,
N AS (SELECT count(DISTINCT hash) AS n FROM S),
Q AS (SELECT qid, count(*) AS n FROM S GROUP BY qid),
P AS (SELECT a.qid AS qid_a, b.qid AS qid_b, count(*) AS pages
      FROM S a JOIN S b ON a.hash = b.hash AND a.qid < b.qid GROUP BY a.qid, b.qid HAVING count(*) >= 5)
SELECT qid_a, qid_b, pages, pages * (SELECT n FROM N) / (qa.n * qb.n) AS lift
FROM P JOIN Q qa ON P.qid_a = qa.qid JOIN Q qb ON P.qid_b = qb.qid"""
