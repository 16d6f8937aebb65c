"""Finds benchmark passages in training texts with a positional inverted index.

The index consists of segments, one row each for a few megabytes of text: the
positions of every term that the benchmark uses, term by term. A phrase is found
by intersecting the lists of its terms, each moved back by the term's place in the
phrase, from the rarest term on; with ``slop`` the terms may be that many words
out of place. Segments are independent, so a term that fills the collection is
spread over all of them.

Words are runs of digits, ASCII letters (A-Z folded) and non-ASCII characters.
Null and empty texts have no words and are never hit; benchmark items without
words or without an id are ignored, and repeated items count once. Repeated
documents get a row each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.llm.words import slices
from warcscope.session import run_dir

_FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The words of a text."""
    return (text or "").encode().translate(_FOLD).split()


def index_segments(docs: DataFrame, vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index rows: ``ids`` and word counts ``sizes`` of the texts, and for the terms
    found (numbers in the broadcast ``vocabulary``) how many positions each has, and these."""
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, numbers = [], []
                for text in part.column("text"):
                    words = terms_of(text.as_py())
                    sizes.append(len(words))
                    numbers.append(np.fromiter(map(number, words, repeat(-1)), np.int32, len(words)))
                numbers = np.concatenate(numbers)
                places = np.flatnonzero(numbers >= 0)
                places = places[np.argsort(numbers[places], kind="stable")]
                terms, counts = np.unique(numbers[places], return_counts=True)
                ids = part.column("id")
                lists = [pa.array(x.astype(np.int32)) for x in (np.array(sizes), terms, counts, places)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, *lists)],
                    ["ids", "sizes", "terms", "counts", "places"])

    return frame.mapInArrow(segments, f"ids array<{kind}>, sizes array<int>, terms array<int>, counts array<int>, places array<int>")


def phrase_places(lists: list[np.ndarray], sizes: np.ndarray, ends: np.ndarray, slop: int = 0) -> tuple[np.ndarray, ...]:
    """Text, first and last position of each occurrence of a phrase, given the sorted positions
    of each of its terms in turn, and each text's size and end. No occurrence crosses texts."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    base = lists[order[0]] - order[0]
    first = last = lists[order[0]]
    text = np.searchsorted(ends, first, "right")
    for k in order[1:]:
        if not len(base):
            break
        near = np.searchsorted(lists[k], np.maximum(base + k - slop, ends[text] - sizes[text]))
        found = lists[k][np.minimum(near, len(lists[k]) - 1)]
        fits = (near < len(lists[k])) & (found <= base + k + slop) & (found < ends[text])
        base, found, text = base[fits], found[fits], text[fits]
        first, last = np.minimum(first[fits], found), np.maximum(last[fits], found)
    return text, first, last


def search_segment(sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, places: np.ndarray,
                   windows: np.ndarray, items: np.ndarray, slop: int = 0) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Words hit in each text of a segment, and the numbers of the items that hit it.

    ``windows`` has a row of term numbers for each phrase, filled up with -1.
    """
    ends = np.cumsum(sizes)
    change = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int32)
    hit: dict[int, set[int]] = {}
    begin = np.concatenate(([0], np.cumsum(counts)))
    if len(terms):
        at = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
        for row in np.flatnonzero(((terms[at] == windows) | (windows < 0)).all(1)):
            lists = [places[begin[k]:begin[k + 1]] for k in at[row][windows[row] >= 0]]
            text, first, last = phrase_places(lists, sizes, ends, slop)
            np.add.at(change, first, 1)
            np.add.at(change, last + 1, -1)
            for k in np.unique(text).tolist():
                hit.setdefault(k, set()).add(int(items[row]))
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return covered[ends] - covered[ends - sizes], hit


def find_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0,
                   largest_benchmark: int = 1 << 28, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside occurrences)
    and ``items`` (ids of the items found, as text, sorted).

    Phrases are all runs of ``window`` words of an item, or the whole item if it
    is shorter. The phrases are sent to every task, so a benchmark of over
    ``largest_benchmark`` bytes raises an error: search such a one in parts.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > largest_benchmark:
        raise ValueError(f"the benchmark has {size} bytes; search it in {math.ceil(size / largest_benchmark)} parts")
    rows = items.collect()
    names = sorted({row["item"] for row in rows})
    number = {name: k for k, name in enumerate(names)}
    vocabulary: dict[bytes, int] = {}
    phrases: set[tuple[int, tuple[int, ...]]] = set()
    for row in rows:
        words = [vocabulary.setdefault(x, len(vocabulary)) for x in terms_of(row["text"])]
        for k in range(max(1, len(words) - window + 1) if words else 0):
            phrases.add((number[row["item"]], tuple(words[k:k + window])))
    ordered = sorted(phrases)
    table = np.array([[*p, *[-1] * (window - len(p))] for _, p in ordered], np.int32).reshape(-1, window)
    send = spark.sparkContext.broadcast
    queries = send((table, np.array([k for k, _ in ordered], np.int32), names))
    path = run_dir(spark, "positional_index")
    index_segments(docs, send(vocabulary), id_column, text_column).write.parquet(path)
    kind = docs.select(id_column).schema[0].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, owners, labels = queries.value
        for batch in batches:
            for k in range(batch.num_rows):
                ids, *parts = (batch.column(c)[k].values for c in range(5))
                sizes, terms, counts, places = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in parts)
                hits, found = search_segment(sizes, terms, counts, places, windows, owners, slop)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(hits, pa.int64()),
                     pa.array([sorted(labels[i] for i in found.get(d, ())) for d in range(len(sizes))], pa.list_(pa.string()))],
                    ["id", "n_words", "n_hit", "items"])

    found = spark.read.parquet(path).mapInArrow(search, f"id {kind}, n_words long, n_hit long, items array<string>")
    return found.withColumnRenamed("id", id_column)
