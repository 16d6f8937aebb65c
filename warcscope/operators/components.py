"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, over any number of
    steps) for each node of ``links`` (columns ``a`` and ``b``) but the roots.

    Every step hangs nodes on smaller ones, and is written to ``folder``, so that
    lineage stays short. The number of steps grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before, step = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        path = f"{folder}/step-{step}"
        smaller.union(least.select("a", F.col("low").alias("b"))).distinct().write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = now, step + 1
