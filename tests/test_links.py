"""Site ranks against a linear solve, and uncaptured links against a plain set difference."""

import random

import numpy as np
import pytest

from warcscope.operators.links import link_rank, uncaptured_links
from warcscope.plans import captures
from warcscope.session import run_dir

from conftest import data_root


def solved(pairs, d=0.85):
    """Ranks by solving the linear equations directly."""
    links = {(a, b) for a, b in pairs if a and b and a != b}
    sites = sorted({x for pair in pairs for x in pair if x})
    place, n = {x: k for k, x in enumerate(sites)}, len(sites)
    flow = np.zeros((n, n))
    for a, b in links:
        flow[place[b], place[a]] = 1
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - d * flow, np.full(n, (1 - d) / n))
    return {x: (rank[k], sum(b == x for _, b in links), sum(a == x for a, _ in links)) for x, k in place.items()}


def same(found, want):
    found = {x["domain"]: (x["rank"], x["linked_from"], x["links_to"]) for x in found.collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k][0] - want[k][0]) < 1e-10 and found[k][1:] == want[k][1:] for k in want)
    assert abs(sum(x[0] for x in found.values()) - 1) < 1e-10


@pytest.mark.parametrize("block_sites", [1000, 9])
def test_rank_is_the_solution_of_its_equations(spark, block_sites):
    rng = random.Random(5)
    sites = [f"s{k}.example" for k in range(30)]
    pairs = [(rng.choice(sites[:20]), rng.choice(sites)) for _ in range(80)] + [("s1.example", "hub.example")] * 3
    pairs += [("alone.example", "alone.example"), (None, "s2.example"), ("s3.example", None), ("a.example", "b.example"), ("b.example", "a.example")]
    links = spark.createDataFrame(pairs, "src_domain string, dest_domain string")
    same(link_rank(spark, links, run_dir(spark, "rank-test"), block_sites=block_sites), solved(pairs))


def test_rank_of_the_crawl(spark):
    root = data_root("sf0.01")
    pairs = [(x.src_domain, x.dest_domain) for x in captures.domain_link_graph(spark, root).collect()]
    same(captures.site_link_rank(spark, root), solved(pairs))


def test_no_links_no_ranks(spark):
    links = spark.createDataFrame([], "src_domain string, dest_domain string")
    assert link_rank(spark, links, run_dir(spark, "rank-test")).collect() == []


def by_hand(edges, urls):
    found, done = {}, {x.split("#")[0] for x in urls}
    for date, src, dest in edges:
        url = dest.split("#")[0]
        if url not in done:
            found.setdefault(url, []).append((date, src.split("#")[0]))
    return {url: (len({p for _, p in x}), min(d for d, _ in x)) for url, x in found.items()}


def test_uncaptured_links_of_the_crawl(spark):
    root = data_root("sf0.01")
    edges = [(x.crawl_date, x.src, x.dest) for x in captures.archive_link_graph(spark, root).collect()]
    urls = [x.url for x in spark.read.parquet(f"{root}/captures.parquet").select("url").collect()]
    found = captures.uncaptured_links(spark, root).collect()
    assert {x.url: (x.linking_pages, x.first_seen) for x in found} == by_hand(edges, urls)


def test_repeated_links_and_fragments_raise_no_count(spark):
    edges = [(3, "http://a.example/#x", "http://n.example/p#1"), (2, "http://a.example/", "http://n.example/p"), (2, "http://a.example/", "http://n.example/p"),
             (5, "http://www.a.example/2", "http://n.example/p#2"), (4, "no host", "http://n.example/p"), (1, "http://a.example/", "http://a.example/#top"),
             (1, "http://a.example/", "http://n.example/P")]
    captured = spark.createDataFrame([("http://a.example/",), ("http://a.example/",), ("http://n.example/P#z",)], "url string")
    found = uncaptured_links(spark.createDataFrame(edges, "crawl_date long, src string, dest string"), captured).collect()
    assert [tuple(x) for x in found] == [("http://n.example/p", 3, 1, 2)]
