"""Uses of the crawl's link graph: the rank of sites, and pages that are linked but not captured."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.functions.urls import url_host


def without_fragment(url: Column | str) -> Column:
    """The URL up to its first ``#``."""
    return F.substring_index(F.col(url) if isinstance(url, str) else url, "#", 1)


def uncaptured_links(edges: DataFrame, captured: DataFrame) -> DataFrame:
    """(url, linking_pages, linking_sites, first_seen) for link targets without a capture.

    ``edges`` has ``src``, ``dest`` and ``crawl_date``, ``captured`` has ``url``. Fragments
    don't count. Each target and page is reduced to one row before anything is counted, and
    counts of pages and sites are sums over such rows, so a target that every page links to
    is combined before the shuffle.
    """
    seen = (edges.select(without_fragment("dest").alias("url"), without_fragment("src").alias("page"), "crawl_date")
                 .groupBy("url", "page").agg(F.min("crawl_date").alias("first_seen")))
    done = captured.select(without_fragment("url").alias("url")).distinct()
    sites = (seen.join(done, "url", "left_anti").groupBy("url", url_host("page").alias("site"))
                 .agg(F.count("page").alias("pages"), F.min("first_seen").alias("first_seen")))
    return sites.groupBy("url").agg(F.sum("pages").cast("long").alias("linking_pages"), F.count("site").alias("linking_sites"),
                                    F.min("first_seen").alias("first_seen"))


def _settle(damping: float, total: int, idle_ranks: dict[int, float]):
    """Ranks of one block of sites, given what flows in from the others."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        outside_idle = sum(rank for block, rank in idle_ranks.items() if block != key[0])
        sites, links = rows[rows["dest"].isna()], rows[rows["dest"].notna()]
        place = pd.Series(np.arange(len(sites)), index=sites["site"])
        source, target = place[links["site"]].to_numpy(), place[links["dest"]].to_numpy()
        out = sites["links_to"].to_numpy(float)
        idle, share = out == 0, 1 / np.maximum(out, 1)
        fixed = (1 - damping) / total + damping * (sites["inflow"].to_numpy(float) + outside_idle / total)
        rank, last = sites["rank"].to_numpy(float), np.inf
        while True:
            inside = np.bincount(target, (rank * share)[source], len(rank)) + rank[idle].sum() / total
            new = fixed + damping * inside
            change, rank = np.abs(new - rank).sum(), new
            if change < 1e-15 or change >= last:  # as close as rounding allows
                return pd.DataFrame({"site": sites["site"], "links_to": sites["links_to"], "block": sites["block"], "rank": rank})
            last = change
    return run


def link_rank(spark: SparkSession, links: DataFrame, folder: str, damping: float = 0.85, block_sites: int = 500_000,
              tolerance: float = 1e-12) -> DataFrame:
    """(domain, rank, linked_from, links_to) of each site in ``links`` (``src_domain``, ``dest_domain``).

    A site's rank is what a reader has who follows a random link with probability
    ``damping`` and else goes to any site; sites without links to others pass their rank on
    to all. Links from a site to itself and repeated links don't count.

    Sites are dealt over blocks of about ``block_sites``. In each round, rank flows between
    blocks by a join and a sum per target, then every block settles among its own sites.
    Rounds end when ranks change by less than ``tolerance`` in all; one block needs one round.
    Every round is written under ``folder``, so lineage stays short.
    """
    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = stored(links.select("src_domain", "dest_domain").distinct(), "named")
    pairs = named.dropna().filter("src_domain != dest_domain")
    names = named.select(F.explode(F.array("src_domain", "dest_domain")).alias("site")).dropna().distinct()
    total = names.count()
    if not total:
        return spark.createDataFrame([], "domain string, rank double, linked_from long, links_to long")
    blocks = math.ceil(total / block_sites)
    block = F.pmod(F.xxhash64("site"), F.lit(blocks)).cast("int")
    given = pairs.groupBy(F.col("src_domain").alias("site")).agg(F.count("*").alias("links_to"))
    taken = pairs.groupBy(F.col("dest_domain").alias("site")).agg(F.count("*").alias("linked_from"))
    sites = stored(names.join(given, "site", "left").join(taken, "site", "left").fillna(0).withColumn("block", block), "sites")
    edges = pairs.select(F.col("src_domain").alias("site"), F.col("dest_domain").alias("dest"))
    place = sites.select(F.col("site").alias("dest"), F.col("block").alias("dest_block"))
    edges = edges.join(sites.select("site", "block"), "site").join(place, "dest")
    inner = stored(edges.filter("block = dest_block").select("site", "dest", "block"), "inner")
    outer = stored(edges.filter("block != dest_block").select("site", "dest"), "outer") if blocks > 1 else None

    ranks, turn = sites.select("site", "links_to", "block", F.lit(1 / total).alias("rank")), 0
    while True:
        if outer is None:
            flow, idle = sites.select("site", F.lit(0.0).alias("inflow")), {0: 0.0}
        else:
            flow = (outer.join(ranks.select("site", (F.col("rank") / F.col("links_to")).alias("part")), "site")
                         .groupBy(F.col("dest").alias("site")).agg(F.sum("part").alias("inflow")))
            idle = {x["block"]: x["rank"] for x in ranks.filter("links_to = 0").groupBy("block").agg(F.sum("rank").alias("rank")).collect()}
        rows = (ranks.join(flow, "site", "left").fillna(0.0, ["inflow"])
                     .select("block", "site", F.lit(None).cast("string").alias("dest"), "links_to", "rank", "inflow")
                     .unionByName(inner.select("block", "site", "dest"), allowMissingColumns=True))
        settled = rows.groupBy("block").applyInPandas(_settle(damping, total, idle), "site string, links_to long, block int, rank double")
        new = stored(settled, f"ranks-{turn}")
        if outer is None:
            ranks = new
            break
        change = new.join(ranks.select("site", F.col("rank").alias("old")), "site").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks, turn = new, turn + 1
        if change < tolerance:
            break
    return ranks.select("site", "rank").join(sites, "site").select(F.col("site").alias("domain"), "rank", "linked_from", "links_to")
