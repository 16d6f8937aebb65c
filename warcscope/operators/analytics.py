"""Analytical operators over the loaded collection (pages, scores, vocabulary).

``S`` is the loaded score table, ``W`` the loaded page table and ``V`` the
vocabulary (see :mod:`warcscope.operators.integrity`). ``SW`` joins scores to
pages on ``hash``; ``SWV`` also joins the vocabulary on ``qid``. All joins are
inner, so orphan rows drop out exactly where a query joins a table and nowhere
else. Every ``min_*``/``max_*`` bound is strict. Limits are top-k reports, so
each has a total order (the group key breaks ties).

All operators are plain DataFrame plans: hash aggregates with map-side
combining, equi-joins that Catalyst and AQE plan (the vocabulary is bounded, so
AQE broadcasts it when its runtime size allows), and ``orderBy().limit()``
which plans as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from warcscope.functions.dates import crawl_timestamp
from warcscope.functions.urls import like_ascii_ci
from warcscope.operators.integrity import Collection


def scores_pages(t: Collection, domain: str | None = None) -> DataFrame:
    """SW: scores joined to pages on hash, optionally for one exact domain.

    The domain filter is applied to the page table; with
    ``Collection.pages_of_domain`` it reaches the Parquet scan.
    """
    if domain is None:
        w = t.webpages
    elif t.pages_of_domain is not None:
        w = t.pages_of_domain(domain)
    else:
        w = t.webpages.filter(F.col("domain") == domain)
    return t.scores.join(w, "hash")


def scores_pages_vocab(t: Collection, domain: str | None = None) -> DataFrame:
    """SWV: scores joined to pages and vocabulary."""
    return scores_pages(t, domain).join(t.vocab, "qid")


def _sorted_join(values: Column) -> Column:
    """Distinct values sorted by code point and joined with ','."""
    return F.array_join(F.array_sort(values), ",")


# Summary tables ------------------------------------------------------------

def domain_summary(t: Collection) -> DataFrame:
    """Per domain: max/avg/min score, joined score rows and distinct QIDs."""
    return (scores_pages(t).groupBy("domain")
            .agg(F.max("score").alias("max_score"), F.avg("score").alias("avg_score"),
                 F.min("score").alias("min_score"), F.count(F.lit(1)).alias("label_count"),
                 F.countDistinct("qid").alias("unique_label_count")))


def label_summary(t: Collection) -> DataFrame:
    """Per QID: its label, max/avg/min score, joined rows and distinct domains.

    QIDs sharing a label stay apart.
    """
    return (scores_pages_vocab(t).groupBy("qid")
            .agg(F.first("pref_label").alias("label"), F.max("score").alias("max_score"),
                 F.avg("score").alias("avg_score"), F.min("score").alias("min_score"),
                 F.count(F.lit(1)).alias("score_count"),
                 F.countDistinct("domain").alias("unique_domain_count")))


# Queries ------------------------------------------------------------------

def domains_by_label_frequency(t: Collection) -> DataFrame:
    """Per domain: joined assignments and its distinct labels, comma-joined.

    Distinct (domain, label) pairs are formed by an aggregate first, so the
    per-domain list only gathers distinct labels (bounded by the vocabulary).
    """
    swv = scores_pages_vocab(t)
    freq = swv.groupBy("domain").agg(F.count(F.lit(1)).alias("label_frequency"))
    labels = (swv.select("domain", "pref_label").distinct()
                 .groupBy("domain").agg(_sorted_join(F.collect_list("pref_label")).alias("associated_labels")))
    return (freq.join(labels, "domain")
                .orderBy(F.desc("label_frequency"), F.asc("domain")))


def top_label_domain_pairs(t: Collection, n: int = 50) -> DataFrame:
    """Subject-domain pairs of the most frequent subjects.

    Frequency counts every loaded score of the QID, including scores of pages
    missing from the page table; pairs are then ranked by the pair's best score.
    """
    freq = t.scores.groupBy("qid").agg(F.count(F.lit(1)).alias("frequency"))
    pairs = (scores_pages_vocab(t).groupBy("pref_label", "qid", "domain")
             .agg(F.max("score").alias("_best")))
    return (pairs.join(freq, "qid")
                 .orderBy(F.desc("frequency"), F.desc("_best"), F.asc("qid"), F.asc("domain"))
                 .limit(n)
                 .select("pref_label", "qid", "domain", "frequency"))


def top_labels_with_domains(t: Collection, n: int = 20) -> DataFrame:
    """The n most frequent subjects (joined rows) with their distinct domains.

    Domains are gathered only for the n subjects kept, after the top-k.
    """
    swv = scores_pages_vocab(t)
    top = (swv.groupBy("qid", "pref_label").agg(F.count(F.lit(1)).alias("frequency"))
              .orderBy(F.desc("frequency"), F.asc("qid")).limit(n))
    domains = (swv.join(F.broadcast(top.select("qid")), "qid", "left_semi")
                  .select("qid", "domain").distinct()
                  .groupBy("qid").agg(_sorted_join(F.collect_list("domain")).alias("associated_domains")))
    return (top.join(domains, "qid")
               .select("qid", "pref_label", "frequency", "associated_domains")
               .orderBy(F.desc("frequency"), F.asc("qid")))


def top_labels_for_domain_pattern(t: Collection, pattern: str, n: int = 15) -> DataFrame:
    """Most frequent label strings over domains matching a LIKE pattern.

    LIKE folds ASCII letters only and has no escape character. QIDs sharing a
    label merge; ``domain`` is the least matching domain of the label.
    """
    w = t.webpages.filter(like_ascii_ci("domain", pattern))
    return (t.scores.join(w, "hash").join(t.vocab, "qid")
            .groupBy("pref_label")
            .agg(F.min("domain").alias("domain"), F.count(F.lit(1)).alias("label_frequency"))
            .orderBy(F.desc("label_frequency"), F.asc("pref_label"))
            .limit(n))


def domains_for_qid(t: Collection, qid: str) -> DataFrame:
    """Domains by joined score rows of one QID (no vocabulary join), all of them."""
    return (t.scores.filter(F.col("qid") == qid).join(t.webpages, "hash")
            .groupBy("domain").agg(F.count(F.lit(1)).alias("domain_frequency"))
            .orderBy(F.desc("domain_frequency"), F.asc("domain")))


def domains_for_label_pattern(t: Collection, pattern: str, n: int = 10) -> DataFrame:
    """Top domains for subjects whose label matches a LIKE pattern.

    A page counts once per matching subject.
    """
    v = t.vocab.filter(like_ascii_ci("pref_label", pattern))
    return (t.scores.join(v, "qid").join(t.webpages, "hash")
            .groupBy("domain").agg(F.count(F.lit(1)).alias("domain_frequency"))
            .orderBy(F.desc("domain_frequency"), F.asc("domain"))
            .limit(n))


def similar_domains(t: Collection, domain: str, n_labels: int = 5, n: int = 10) -> DataFrame:
    """Domains ranked by how often they carry the seed domain's top labels.

    The seed's top ``n_labels`` label strings form a bounded list that is
    broadcast into a semi-join; the seed itself is excluded.
    """
    top = (scores_pages_vocab(t, domain).groupBy("pref_label").agg(F.count(F.lit(1)).alias("_c"))
           .orderBy(F.desc("_c"), F.asc("pref_label")).limit(n_labels).select("pref_label"))
    w = t.webpages.filter(F.col("domain") != domain)
    return (t.scores.join(w, "hash").join(t.vocab, "qid")
            .join(F.broadcast(top), "pref_label", "left_semi")
            .groupBy("domain").agg(F.count(F.lit(1)).alias("total_frequency"))
            .orderBy(F.desc("total_frequency"), F.asc("domain"))
            .limit(n))


def domain_avg_score_for_qid(t: Collection, qid: str) -> DataFrame:
    """Mean score of one QID per domain (the QID must be in the vocabulary)."""
    return (t.scores.filter(F.col("qid") == qid).join(t.webpages, "hash")
            .join(t.vocab.filter(F.col("qid") == qid), "qid")
            .groupBy("domain").agg(F.avg("score").alias("avg_score"))
            .orderBy(F.desc("avg_score"), F.asc("domain")))


def top_labels_for_domain(t: Collection, domain: str, n: int = 10) -> DataFrame:
    """Most frequent label strings of one domain (exact match)."""
    return (scores_pages_vocab(t, domain)
            .groupBy("pref_label").agg(F.count(F.lit(1)).alias("label_frequency"))
            .orderBy(F.desc("label_frequency"), F.asc("pref_label"))
            .limit(n))


def score_distribution_for_domain(t: Collection, domain: str) -> DataFrame:
    """Joined score rows per exact score value for one domain, by score."""
    return (scores_pages(t, domain).groupBy("score").agg(F.count(F.lit(1)).alias("score_count"))
            .orderBy("score"))


def most_diverse_domains(t: Collection, n: int = 10) -> DataFrame:
    """Domains with the most distinct QIDs."""
    return (scores_pages(t).groupBy("domain").agg(F.countDistinct("qid").alias("unique_label_count"))
            .orderBy(F.desc("unique_label_count"), F.asc("domain")).limit(n))


def domain_volume_vs_score_for_qid(t: Collection, qid: str, min_pages: int = 50) -> DataFrame:
    """For one QID: joined rows and mean score per domain, above ``min_pages``."""
    return (t.scores.filter(F.col("qid") == qid).join(t.webpages, "hash")
            .join(t.vocab.filter(F.col("qid") == qid), "qid")
            .groupBy("domain").agg(F.count(F.lit(1)).alias("webpage_count"), F.avg("score").alias("avg_score"))
            .filter(F.col("webpage_count") > min_pages)
            .orderBy(F.asc("webpage_count"), F.asc("domain")))


def domain_diversity_vs_avg_score(t: Collection, min_labels: int = 10) -> DataFrame:
    """Per domain: distinct QIDs against mean score, above ``min_labels``."""
    return (scores_pages(t).groupBy("domain")
            .agg(F.countDistinct("qid").alias("distinct_label_count"), F.avg("score").alias("avg_score"))
            .filter(F.col("distinct_label_count") > min_labels)
            .orderBy(F.asc("distinct_label_count"), F.asc("domain")))


def domain_label_frequency_vs_score(t: Collection, min_freq: int = 100, max_freq: int = 3000) -> DataFrame:
    """Per (domain, QID) inside the frequency band: count and mean score.

    The QID is not output, so a domain can repeat.
    """
    return (scores_pages_vocab(t).groupBy("domain", "qid")
            .agg(F.count(F.lit(1)).alias("label_frequency"), F.avg("score").alias("avg_score"))
            .filter((F.col("label_frequency") > min_freq) & (F.col("label_frequency") < max_freq))
            .orderBy(F.asc("label_frequency"), F.asc("domain"), F.asc("qid"))
            .select("domain", "label_frequency", "avg_score"))


def domain_score_range(t: Collection, min_scores: int = 20) -> DataFrame:
    """Highest and lowest score per domain with more than ``min_scores`` rows."""
    return (scores_pages(t).groupBy("domain")
            .agg(F.max("score").alias("max_score"), F.min("score").alias("min_score"),
                 F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > min_scores)
            .orderBy(F.asc("max_score"), F.asc("domain"))
            .select("domain", "max_score", "min_score"))


def domain_avg_score(t: Collection) -> DataFrame:
    """Mean score per domain, unordered."""
    return scores_pages(t).groupBy("domain").agg(F.avg("score").alias("avg_score"))


def top_labels_by_avg_score(t: Collection, n: int = 10) -> DataFrame:
    """Label strings with the highest mean score; no page join, no minimum support."""
    return (t.scores.join(t.vocab, "qid").groupBy("pref_label").agg(F.avg("score").alias("avg_score"))
            .orderBy(F.desc("avg_score"), F.asc("pref_label")).limit(n))


def pages_per_domain(t: Collection) -> DataFrame:
    """Pages per domain, scored or not, unordered."""
    return t.webpages.groupBy("domain").agg(F.count(F.lit(1)).alias("webpage_count"))


def score_distribution_for_qid(t: Collection, qid: str) -> DataFrame:
    """Loaded score rows per exact score value for one QID; no joins, unordered."""
    return (t.scores.filter(F.col("qid") == qid)
            .groupBy("score").agg(F.count(F.lit(1)).alias("score_count")))


def vocab_count_per_domain(t: Collection) -> DataFrame:
    """Distinct QIDs per scored domain, whether or not they are in the vocabulary."""
    return scores_pages(t).groupBy("domain").agg(F.countDistinct("qid").alias("vocab_count"))


def scores_for_domain(t: Collection, domain: str) -> DataFrame:
    """Every joined (qid, score) of one domain; repeats from different pages stay."""
    return scores_pages(t, domain).select("qid", "score")


def domain_volume_vs_score(t: Collection, min_rows: int = 50) -> DataFrame:
    """Per domain: joined **score rows** (not pages) and mean score, above ``min_rows``."""
    return (scores_pages(t).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("webpage_count"), F.avg("score").alias("avg_score"))
            .filter(F.col("webpage_count") > min_rows)
            .orderBy(F.asc("webpage_count"), F.asc("domain")))


def avg_score_by_crawl_date(t: Collection) -> DataFrame:
    """Mean score per exact stored crawl_date value, ascending."""
    return (scores_pages(t).groupBy("crawl_date").agg(F.avg("score").alias("avg_score"))
            .orderBy("crawl_date"))


def page_label_count_vs_score(t: Collection, min_labels: int = 5) -> DataFrame:
    """Per page: joined subjects and mean score, above ``min_labels``."""
    return (scores_pages(t).groupBy("hash")
            .agg(F.count(F.lit(1)).alias("label_count"), F.avg("score").alias("avg_score"))
            .filter(F.col("label_count") > min_labels)
            .orderBy(F.asc("label_count"), F.asc("hash")))


def domain_diversity_vs_max_score(t: Collection, min_labels: int = 10) -> DataFrame:
    """Per domain: distinct QIDs against best score, above ``min_labels``."""
    return (scores_pages(t).groupBy("domain")
            .agg(F.countDistinct("qid").alias("distinct_label_count"), F.max("score").alias("max_score"))
            .filter(F.col("distinct_label_count") > min_labels)
            .orderBy(F.asc("distinct_label_count"), F.asc("domain")))


def label_reach_vs_score(t: Collection, min_domains: int = 10) -> DataFrame:
    """Per QID (no vocabulary join): mean score against distinct domains."""
    return (scores_pages(t).groupBy("qid")
            .agg(F.avg("score").alias("avg_score"), F.countDistinct("domain").alias("domain_count"))
            .filter(F.col("domain_count") > min_domains)
            .orderBy(F.asc("domain_count"), F.asc("qid")))


# Chart-ready tables ---------------------------------------------------------

def score_histogram(t: Collection, bins: int = 10, domain: str | None = None,
                    qid: str | None = None) -> DataFrame:
    """Counts over ``bins`` equal-width bins of [0, 1]; empty bins give 0.

    bin = floor(score * bins) + 1, with 1.0 in the last bin. The bin table is
    ``spark.range(bins)``, whose size is the parameter.
    """
    s = t.scores if qid is None else t.scores.filter(F.col("qid") == qid)
    if domain is not None:
        s = s.join(t.webpages.filter(F.col("domain") == domain), "hash")
    counts = (s.filter((F.col("score") >= 0) & (F.col("score") <= 1))
               .select(F.least(F.floor(F.col("score") * bins) + 1, F.lit(bins)).cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("score_count")))
    spark = t.scores.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("lo"),
                    (F.col("bin") / F.lit(float(bins))).alias("hi"),
                    F.coalesce(F.col("score_count"), F.lit(0)).cast("long").alias("score_count"))
            .orderBy("bin"))


def domain_page_share(t: Collection) -> DataFrame:
    """Each domain's pages and share of all pages; shares sum to 1.

    The total is one number computed by a separate aggregate and used as a
    literal, so no row-level join against it is needed.
    """
    total = t.webpages.count()
    return (pages_per_domain(t)
            .withColumn("share", F.col("webpage_count") / F.lit(float(total) if total else None)))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """(n, pearson_r): sample Pearson correlation; null for n < 2 or zero variance."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double")),
                     F.stddev_samp(F.col(x).cast("double")) * F.stddev_samp(F.col(y).cast("double")))
        .alias("pearson_r"))


def metric_correlation(t: Collection, min_rows: int = 50) -> DataFrame:
    """Correlation between domain volume (score rows) and mean score."""
    points = domain_volume_vs_score(t, min_rows)
    r = pearson(points, "webpage_count", "avg_score")
    return r.select("n", F.when((F.col("n") >= 2) & ~F.isnan(F.coalesce(F.col("pearson_r"), F.lit(0.0))),
                                F.col("pearson_r")).alias("pearson_r"))


def score_trend(t: Collection, grain: str = "day") -> DataFrame:
    """Scores per UTC day (or month) of crawl: count and mean."""
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    ts = crawl_timestamp("crawl_date")
    day = F.dayofmonth(ts) if grain == "day" else F.lit(1)
    zero = F.lit(0)
    period = F.make_timestamp(F.year(ts), F.month(ts), day, zero, zero, zero, F.lit("UTC"))
    return (scores_pages(t).select(period.alias("period"), "score")
            .filter(F.col("period").isNotNull())
            .groupBy("period").agg(F.count(F.lit(1)).alias("score_count"), F.avg("score").alias("avg_score"))
            .orderBy("period"))


# Further reports ------------------------------------------------------------

def top_labels_per_domain(t: Collection, n: int = 5) -> DataFrame:
    """Every domain's n most frequent label strings, ranked, in one pass.

    Counts are aggregated per (domain, label) first; the ranking window then
    sorts one domain's distinct labels only, and Spark limits each window
    group before the sort.
    """
    counts = scores_pages_vocab(t).groupBy("domain", "pref_label").agg(
        F.count(F.lit(1)).alias("label_frequency"))
    w = Window.partitionBy("domain").orderBy(F.desc("label_frequency"), F.asc("pref_label"))
    return (counts.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= n))


def page_subjects(t: Collection) -> DataFrame:
    """One nested record per page: its subjects (qid, pref_label, score), best first."""
    subj = (t.scores.join(t.vocab, "qid", "left")
            .groupBy("hash")
            .agg(F.collect_list(F.struct(F.col("score"), F.col("qid"), F.col("pref_label"))).alias("_s")))
    # Sort by score descending then qid ascending: negate the score in the key.
    ordered = F.transform(
        F.array_sort(F.transform(F.col("_s"), lambda s: F.struct(
            (-s["score"]).alias("k"), s["qid"].alias("qid"), s["pref_label"].alias("pref_label"),
            s["score"].alias("score")))),
        lambda s: F.struct(s["qid"].alias("qid"), s["pref_label"].alias("pref_label"),
                           s["score"].alias("score")))
    empty = F.array().cast("array<struct<qid:string,pref_label:string,score:double>>")
    return (t.webpages.join(subj, "hash", "left")
            .select("hash", "url", "domain", "crawl_date",
                    F.when(F.col("_s").isNull(), empty).otherwise(ordered).alias("subjects")))


def subject_trend(t: Collection) -> DataFrame:
    """Monthly score count and mean per QID across the crawl period."""
    month = F.trunc(F.to_date(crawl_timestamp("crawl_date")), "month")
    return (scores_pages(t).select("qid", month.alias("month"), "score")
            .filter(F.col("month").isNotNull())
            .groupBy("qid", "month")
            .agg(F.count(F.lit(1)).alias("score_count"), F.avg("score").alias("avg_score")))


def approx_distinct_subjects(t: Collection, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct QIDs per domain, from one HyperLogLog sketch each."""
    sketch = F.hll_sketch_agg("qid", log2_buckets)
    return (scores_pages(t).groupBy("domain")
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_subjects")))


def approx_score_quantiles(t: Collection, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of scores per domain."""
    return (scores_pages(t).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("score_count"),
                 F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"))
            .select("domain", "score_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
