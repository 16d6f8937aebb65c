"""Periodic runs of random word sequences against a search through all periods."""

import random

import pyarrow as pa
import pytest

from warcscope.llm.periodic_runs import find_runs, periodic_runs
from warcscope.llm.words import SPACED, split_words


def all_runs(words):
    """(start, length, period) by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((a, b, c) for (a, b), c in found.items())


def sequences(seed, texts):
    rng = random.Random(seed)
    for _ in range(texts):
        letters, words = rng.choice([1, 2, 3, 5, 30]), []
        for _ in range(rng.randint(0, 7)):
            words += [str(rng.randrange(letters)) for _ in range(rng.randint(1, 14))] * rng.choice([1, 1, 2, 4, 5, 9])
        yield words


@pytest.mark.parametrize("seed", range(8))
def test_all_runs_are_found(seed):
    texts = list(sequences(seed, 60))
    words = split_words(pa.array([" ".join(x) for x in texts]), SPACED)
    found = sorted(zip(*(x.tolist() for x in find_runs(words.hashes, words.first))))
    assert found == sorted((int(words.first[k]) + a, b, c) for k, x in enumerate(texts) for a, b, c in all_runs(x))


def test_long_periods(prose):
    passage = prose(7001)
    words = split_words(pa.array([prose(500) + " " + " ".join([passage] * 5) + " end"]), SPACED)
    assert [x.tolist() for x in find_runs(words.hashes, words.first)] == [[500], [5 * 7001], [7001]]


def test_text_without_repeats(spark, documents):
    rows = [(1, "a  b\nb b b b b c"), (2, "x y x y x y x y x z"), (3, "one two\tthree "), (4, None), (5, "a a a a a")]
    found = {x.doc_id: (x.collapsed, [tuple(r) for r in x.runs]) for x in periodic_runs(documents(rows)).collect()}
    assert found == {1: ("a b c", [(1, 6, 1)]), 2: ("x y z", [(0, 9, 2)]), 3: ("one two three", []), 4: ("", []), 5: ("a a a a a", [])}
