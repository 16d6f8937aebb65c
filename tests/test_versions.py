"""Page versions by words, against a plain loop over made-up captures."""

import itertools
import random
import re
from collections import Counter

from conftest import data_root
from warcscope.operators import versions as V
from warcscope.plans.captures import page_version_history


def test_versions_match_a_plain_loop(spark):
    draw = random.Random(5)
    captures = [(f"http://a.example/{draw.randrange(6)}", draw.randrange(20), draw.choice("ab"), k,
                 "<p>menu %d</p><article>%s</article>" % (k, " ".join(draw.choices("xyz", k=draw.randrange(3))))) for k in range(150)]
    want = []
    for url, group in itertools.groupby(sorted(captures), key=lambda x: x[0]):
        old, version = Counter(), 0
        for words, run in itertools.groupby(group, key=lambda x: re.findall("[xyz]+", x[4].split("<article>")[1][:-10])):
            run, new, version = list(run), Counter(words), version + 1
            want.append((url, version, run[0][1], run[-1][1], len(run), len(words), (new - old).total(), (old - new).total()))
            old = new
    pages = spark.createDataFrame(captures, "url string, crawl_date long, archive_file string, record_offset long, html string")
    assert sorted(map(tuple, V.versions(V.page_words(pages)).collect())) == want


def test_tags_and_comments_end_words(spark):
    pages = ["<title>T</title>a<b>b</b>c<!-- x -->d &eacute;1_2", "<p>no</p><article>ja<script>x</script></article><article>no</article>", " "]
    rows = spark.createDataFrame([("u", 1, "f", k, x) for k, x in enumerate(pages)],
                                 "url string, crawl_date long, archive_file string, record_offset long, html string")
    assert [x.text for x in V.page_words(rows).orderBy("record_offset").collect()] == ["T a b c d é1 2", "ja", ""]


def test_repeated_captures_count_once(spark):
    once, odd = (page_version_history(spark, data_root(x)).select("url", "version", "captures").collect() for x in ("sf0.001", "odd"))
    assert once and len({x[:2] for x in odd}) == len(odd)
