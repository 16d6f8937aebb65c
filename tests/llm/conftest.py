"""Invented words and odd documents for the tests of the training-data operators."""

from __future__ import annotations

import os
import random

import pytest

#: Columns whose names the operators use themselves.
EXTRA = ["id", "version", "node", "tokens", "length"]


@pytest.fixture
def prose():
    """Makes invented prose of so many words, the same in every run."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwy", k=rng.randint(2, 9))) for _ in range(3000)]

    def make(count: int) -> str:
        return " ".join(rng.choice(words) + ("." if k % 9 == 8 else "") for k in range(count))

    return make


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) rows, with clashing extra columns."""
    schema = "doc_id long, text string, " + ", ".join(f"{x} string" for x in EXTRA)

    def make(rows: list[tuple]):
        return spark.createDataFrame([(*row, *["x"] * len(EXTRA)) for row in rows], schema)

    return make


@pytest.fixture
def odd_rows(prose):
    """Null ids and texts, empty and blank texts, a very long one, a repeated row, ties, other scripts."""
    long = prose(60_000)
    return [(None, "no id at all"), (None, None), (1, None), (2, ""), (3, " \n\t "), (4, long), (5, "the same row"),
            (5, "the same row"), (6, "the same row"), (7, "Ελληνικά, 日本語 and \U0001F600"), (8, "x" * 200_000), (9, "\\N \x01 \x00 \r\n")]


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
