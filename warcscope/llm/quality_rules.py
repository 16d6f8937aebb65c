"""Quality filter by weak supervision.

Simple rules look at each text and vote good (1), bad (-1) or abstain (0). How
far each rule can be trusted is not set by hand: expectation-maximisation over
the votes of the whole collection estimates, for good and for bad documents, how
often each rule votes which way, and from that the probability that a document
is good. The votes fall into at most 3 ** len(RULES) patterns, so only counts
per pattern reach Spark's driver.

Null and empty texts have no words: they fail the base check and are not kept.
Repeated rows are judged alike, one result each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.session import run_dir

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
_MARKS = frozenset(x.encode() for x in SYMBOLS + "-+=/~.,:;!?_")

#: What is measured for each text; all are counts.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper_words", "n_short_words", "n_doubled_marks"]

#: Rule: (numerator, denominator, good up to, bad from). Between the two it abstains.
#: A rule with the larger number first reads the other way round.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.3),
    "repeats": ("n_repeat_words", "n_words", 0.1, 0.4),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.4),
    "capitals": ("n_upper_words", "n_words", 0.1, 0.4),
    "exclamations": ("n_doubled_marks", "n_words", 0.02, 0.3),
    "word_length": ("word_chars", "n_words", 9.0, 20.0),
    "short_words": ("n_short_words", "n_words", 0.15, 0.05),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named by MEASURES. Words are runs between ASCII white space."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = Counter(x for x in text.split("\n") if x.strip(BLANKS))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        until = 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, until)
                until = at + 3
    n_lines = sum(lines.values())
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            n_lines - len(lines), repeated, n_lines, int((np.fromiter(map(bytes.isupper, words), bool, len(words)) & (sizes > 2)).sum()),
            int((sizes <= 3).sum()) - sum(map(_MARKS.__contains__, words)), text.count("!!") + text.count("??"))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(x.as_py()) for x in batch.column(1)]
        columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64()) for _ in MEASURES]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *MEASURES])


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the MEASURES."""
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = frame.schema["id"].dataType.simpleString()
    return frame.mapInArrow(_measured, f"id {kind}, " + ", ".join(f"{x} long" for x in MEASURES)).withColumnRenamed("id", id_column)


def vote(rule: str) -> Column:
    """The vote of a rule; a text without what the rule divides by gets none."""
    top, bottom, good, bad = RULES[rule]
    share = F.col(top) / F.col(bottom)
    if good > bad:
        share, good, bad = -share, -good, -bad
    return F.when(F.col(bottom) == 0, 0).when(share >= bad, -1).when(share <= good, 1).otherwise(0).alias(rule)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Fit the model to vote patterns (rows) and how often each occurs.

    Returns the log odds of good before any vote, and for each rule what its
    votes -1, 0 and 1 add to them. A rule is taken to vote against at most one
    good document in fifty and to be no more often against good ones than bad ones.
    """
    n, rules = votes.shape
    picks = np.stack([votes == v for v in (-1, 0, 1)], 2).astype(float)
    good = np.where((votes < 0).any(1), 0.1, 0.9) if n else np.zeros(0)
    prior = np.array([[0.02, 0.2, 0.78], [0.4, 0.2, 0.4]]) * 10  # ten invented documents of each class
    share, table = 0.9, np.zeros((2, rules, 3))
    for _ in range(rounds):
        for k, weight in enumerate((good * counts, (1 - good) * counts)):
            seen = np.einsum("p,prv->rv", weight, picks) + prior[k]
            table[k] = seen / seen.sum(1, keepdims=True)
        table[0, :, 0] = np.minimum(table[0, :, 0], 0.02)
        table[1, :, 0] = np.maximum(table[1, :, 0], table[0, :, 0])
        share = (good @ counts + 9) / (counts.sum() + 10)
        adds = np.log(table[0] / table[1])
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", picks, adds)
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        done = n == 0 or np.abs(new - good).max() < 1e-7
        good = new
        if done:
            break
    return float(np.log(share / (1 - share))), np.log(table[0] / table[1])


def judge(spark: SparkSession, docs: DataFrame, threshold: float = 0.5, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Measures, ``base_failed``, ``p_good`` and ``kept`` of each document.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word
    windows. ``kept``: not failed, and good with at least ``threshold``.
    """
    path = run_dir(spark, "quality_rules")
    measures(docs, id_column, text_column).write.parquet(path)
    found = spark.read.parquet(path)
    patterns = found.groupBy([vote(x) for x in RULES]).count().collect()
    votes = np.array([[row[x] for x in RULES] for row in patterns], int).reshape(-1, len(RULES))
    base, adds = estimate(votes, np.array([row["count"] for row in patterns], float))
    odds = F.lit(base)
    for rule, (against, none, in_favour) in zip(RULES, adds.tolist()):
        odds = odds + F.when(vote(rule) < 0, against).when(vote(rule) > 0, in_favour).otherwise(none)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    p_good = 1 / (1 + F.exp(-odds))
    return found.select("*", failed.alias("base_failed"), p_good.alias("p_good"),
                        (~failed & (p_good >= threshold)).alias("kept"))
