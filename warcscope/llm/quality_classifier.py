"""Text quality classifier: a linear support vector machine on naive Bayes features.

A text is the set of its byte n-grams and of the repetition patterns of its word
triples (a pattern's second, third and later occurrences are indicators of their own). Each indicator is scaled by the log ratio of how often the two classes
have it, rows are brought to length 1, and dual coordinate descent fits a
hinge-loss model to them. A held-back part of the labelled texts turns its margins
into probabilities.

The model learns from a bounded sample of labelled texts; scoring covers all.
Null and empty texts have no indicators and get the score of the bias alone.
Repeated rows are scored alike. Without labels of both classes every text gets the
share of label 1 (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.llm.words import SPACED, slices, split_words

BITS = 18
GRAM = 4
_OFTEN = 512  # occurrences of a pattern that count apart
_SHAPES = 8 * _OFTEN  # places at the end of the table for them


class Model(NamedTuple):
    ratios: np.ndarray
    weights: np.ndarray  # already scaled by the ratios
    bias: float
    slope: float
    shift: float

    def scores(self, rows: list[np.ndarray]) -> list[float]:
        """Probability of label 1 for each set of indicators."""
        margins = np.array([self.weights[x].sum() / max(1e-9, float(np.sqrt(self.ratios[x] @ self.ratios[x]))) for x in rows])
        return (1 / (1 + np.exp(-np.clip(self.slope * (margins + self.bias) + self.shift, -40, 40)))).tolist()


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """For each text the distinct numbers of its n-grams and repetition patterns."""
    words = split_words(texts, SPACED)
    data = words.data.astype(np.uint32)
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        grams |= data[k:k + len(grams)] << np.uint32(8 * k)
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    grams %= np.uint32((1 << BITS) - _SHAPES)
    a, b, c = words.hashes[:-2], words.hashes[1:-1], words.hashes[2:]
    shapes = (a == b) + 2 * (b == c) + 4 * (a == c)
    last, found = np.zeros(1 << BITS, np.int64), []
    for k in range(len(texts)):
        often = np.bincount(shapes[words.first[k]:max(words.first[k], words.first[k + 1] - 2)], minlength=8)[1:]
        own = np.concatenate((grams[words.offsets[k]:max(words.offsets[k], words.offsets[k + 1] - GRAM + 1)],
                              *[(1 << BITS) - _SHAPES + _OFTEN * s + np.arange(min(n, _OFTEN)) for s, n in enumerate(often.tolist()) if n]))
        here = np.arange(len(own))
        last[own] = here
        found.append(own[last[own] == here].astype(np.int32))
    return found


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: float = 1.0,
            rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; the last weight is the bias."""
    weights, alpha = np.zeros(size + 1), np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    square = np.array([x @ x + 1 for x in values])
    # Each class carries the same total cost, however rare it is.
    limits = cost * np.where(signs > 0, (signs < 0).sum(), (signs > 0).sum()) * 2 / len(signs)
    for _ in range(rounds):
        moved = 0.0
        for k in rng.permutation(len(rows)):
            slope = signs[k] * (weights[rows[k]] @ values[k] + weights[-1]) - 1
            new = min(max(alpha[k] - slope / square[k], 0.0), limits[k])
            if new != alpha[k]:
                step = (new - alpha[k]) * signs[k]
                weights[rows[k]] += step * values[k]
                weights[-1] += step
                moved = max(moved, abs(new - alpha[k]))
                alpha[k] = new
        if moved < 1e-3:
            break
    return weights


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities (Newton's method)."""
    slope, shift = 1.0, 0.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -40, 40)))
        miss, w = p - labels, p * (1 - p)
        gradient = np.array([miss @ margins + 0.01 * slope, miss.sum() + 0.01 * shift])
        curve = np.array([[w @ margins ** 2 + 0.01, w @ margins], [w @ margins, w.sum() + 0.01]])
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return float(slope), float(shift)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """A model from sets of indicators and their labels (0 or 1)."""
    size = 1 << BITS
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(size), np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))
    learn = np.arange(len(rows)) % 5 > 0
    counts = np.ones((2, size))
    for k in np.flatnonzero(learn):
        counts[int(labels[k])][rows[k]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratios[x] / max(1e-9, float(np.sqrt(ratios[x] @ ratios[x]))) for x in rows]
    part = np.flatnonzero(learn)
    weights = descend([rows[k] for k in part], [values[k] for k in part], np.where(labels[part] > 0, 1.0, -1.0), size)
    held = np.flatnonzero(~learn)
    margins = np.array([weights[rows[k]] @ values[k] + weights[-1] for k in held])
    return Model(ratios, weights[:-1] * ratios, float(weights[-1]), *calibrate(margins, labels[held].astype(float)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 12_000, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> Model:
    """Learn from at most ``sample`` labelled texts, those whose ids hash lowest."""
    drawn = (labels.filter(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).distinct()
             .orderBy(F.xxhash64("id"), "label").limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(
                    [x.tobytes() for x in indicators(part.column("text"))], pa.binary())], ["id", "label", "features"])

    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "id")
    kind = frame.schema["id"].dataType.simpleString()
    found = frame.select("id", "label", "text").mapInArrow(features, f"id {kind}, label int, features binary").toArrow()
    found = found.take(pa.compute.sort_indices(found, [("id", "ascending"), ("label", "ascending")]))
    order = np.random.default_rng(3).permutation(found.num_rows)
    rows = found.column("features")
    return fit([np.frombuffer(rows[int(k)].as_py(), np.int32) for k in order], found.column("label").to_numpy()[order])


def score_quality(spark: SparkSession, docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and ``score``, the probability of label 1."""
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()
    known = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(known.value.scores(indicators(part.column("text"))), pa.float64())],
                                                 ["id", "score"])

    return frame.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)
