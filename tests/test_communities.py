"""Similar pairs of sites and their communities against a comparison of all sites."""

import math
import random
from fractions import Fraction

import pytest
from warcscope.plans import analytics

from conftest import assert_same_rows, data_root, duck_rows


def test_pairs_match_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(analytics.domain_similarity_threshold(spark, root), *duck_rows(root, analytics.DOMAIN_SIMILARITY_THRESHOLD_SQL))


def vectors(seed, sites=60):
    """Made-up subject counts: one subject that nearly all sites have, and many rarer ones."""
    rng = random.Random(seed)
    return {f"s{k:02d}": {q: rng.randint(1, 9) for q in {0 if rng.random() < .9 else 1, *(int(40 * rng.random() ** 3) for _ in range(rng.randint(1, 8)))}}
            for k in range(sites)}


def counts(spark, table):
    return spark.createDataFrame([(s, f"Q{q}", c) for s, v in table.items() for q, c in v.items()], "domain string, qid string, c long")


def all_pairs(table, threshold):
    names, found = sorted(table), {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            dot = sum(c * table[b].get(q, 0) for q, c in table[a].items())
            square = sum(c * c for c in table[a].values()) * sum(c * c for c in table[b].values())
            if dot > 0 and dot * dot > Fraction(str(threshold)) ** 2 * square:
                found[a, b] = dot / math.sqrt(square)
    return found
