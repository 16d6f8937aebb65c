"""Rearranged documents against a plain rewrite in Python, and back again."""

import hashlib
import re

from pyspark.sql import functions as F

from warcscope.llm.fill_in_middle import UNIT, rearrange, restore


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(units)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_units_forms_and_way_back(spark, documents, odd_rows, prose):
    rows = [*odd_rows, *[(100 + k, prose(k)) for k in range(60)]]
    rows += [(200 + k, x) for k in range(20) for x in ("a\n", " \n\n lines \r\n end $1 \\ \n", " \U0001F600  x ", "with <P> in it", "<S", "> <M")]
    docs = documents(rows).select("doc_id", "text").distinct()
    found = rearrange(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    got = sorted((str(x.doc_id), x.restored, x.n, x.form, x.prefix_chars, x.middle_chars, x.output) for x in found)
    want = sorted((str(i), t or "", *by_hand(i, t)) for i, t in set(rows))
    assert [[repr(v) for v in x] for x in got] == [[repr(v) for v in x] for x in want]
    assert {x.form for x in found} == {"plain", "psm", "spm"}


def test_very_long_texts_need_no_deep_recursion(spark, documents, prose):
    text = prose(300_000)
    for row in rearrange(documents([(k, text) for k in range(6)]), percent=100).collect():
        assert (row.n, row.form, row.output) == (300_000, *[by_hand(row.doc_id, text)[k] for k in (1, 4)]) or by_hand(row.doc_id, text)[1] == "plain"
        assert len(row.output) == len(text) + 9
