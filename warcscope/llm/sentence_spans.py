"""Removal of passages that stand in several documents, found by sentence spans.

Runs of several consecutive sentences are hashed, equal hashes meet in one global
aggregation, and text covered by a repeated run goes, except where the run occurs
first (smallest id, then smallest position).

A passage may also begin and end in mid-sentence, so runs of LONG words count too. Of
those, only one with the smallest hash among NEAR neighbours is kept: which one that is
depends on the words alone, so it is the same in every document, and any
LONG + NEAR - 1 = 51 words hold a kept run. Equal runs agree in two separate hashes, 96
bits in all.

Null and empty texts have no sentences and stay as they are. Rows that repeat
both id and text count as one document and get the same result. An empty table
gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.llm.words import SPACED, mix, powers, slices, sliding, split_words
from warcscope.session import run_dir

LONG = 30
NEAR = 22
_STOPS = np.isin(np.arange(256), list(b".!?"))


def chosen(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which runs have the smallest hash of any NEAR neighbours in one text."""
    if len(hashes) < NEAR:
        return np.zeros(len(hashes), bool)
    low = np.where(text[NEAR - 1:] == text[:1 - NEAR], sliding(np.minimum, hashes, NEAR), np.uint64(0))
    edge = np.zeros(NEAR - 1, np.uint64)
    return hashes == sliding(np.maximum, np.concatenate((edge, low, edge)), NEAR)


def spans(texts: pa.Array, sentences: int = 3, min_words: int = 12) -> tuple[np.ndarray, ...]:
    """Runs of ``sentences`` with at least ``min_words``, and chosen runs of LONG words.

    For each sentence the shortest run that ends with it. Returns text number, first
    byte, byte after the last one, and two hashes of each run.
    """
    words = split_words(texts, SPACED)
    n = len(words.hashes)
    if not n:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    lines = np.flatnonzero(words.data == 10)
    opens = np.zeros(n, bool)  # words that begin a sentence
    opens[0] = True
    opens[1:] = _STOPS[words.data[words.ends[:-1] - 1]] | (np.diff(np.searchsorted(lines, words.starts)) > 0)
    opens[words.first[:-1][words.first[:-1] < n]] = True
    text = np.searchsorted(words.first, np.arange(n), "right") - 1

    at = np.flatnonzero(opens)  # first word of each sentence
    end = np.append(at[1:], n)
    begin = np.minimum(np.arange(len(at)) - sentences + 1, np.searchsorted(at, end - min_words, "right") - 1)
    enough, begin = begin >= 0, np.maximum(begin, 0)
    whole = enough & (text[at[begin]] == text[at])

    up, down = powers(n)
    sums = [np.concatenate((np.zeros(1, np.uint64), (x * up[:n]).cumsum(dtype=np.uint64)))
            for x in (words.hashes, mix(words.hashes + np.uint64(1)))]
    runs = np.flatnonzero(text[LONG - 1:] == text[:1 - LONG]) if n >= LONG else np.zeros(0, np.int64)
    runs = runs[chosen(mix((sums[0][runs + LONG] - sums[0][runs]) * down[runs]), text[runs])]

    begin, end = np.concatenate((at[begin[whole]], runs)), np.concatenate((end[whole], runs + LONG))
    start = words.offsets[text[begin]]
    hashes = [mix((x[end] - x[begin]) * down[begin]) for x in sums]
    return text[begin], words.starts[begin] - start, words.ends[end - 1] - start, *hashes


def cut(text: str | None, starts: list[int] | None, ends: list[int] | None) -> str | None:
    """The text without these byte ranges, which may overlap."""
    if text is None or not starts:
        return text
    data, kept, until = text.encode(), [], 0
    for a, b in sorted(zip(starts, ends)):
        if a > until:
            kept.append(data[until:a])
        until = max(until, b)
    return b"".join([*kept, data[until:]]).decode()


def repeated_spans(spark: SparkSession, docs: DataFrame, sentences: int = 3, min_words: int = 12,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs that also occur earlier: ``id``, ``version`` (hash of the text), ``starts`` and ``ends`` in bytes."""
    frame = docs.select(F.col(id_column).alias("id"), F.hash(text_column).alias("version"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, start, end, run, check = spans(part.column("text"), sentences, min_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), part.column("version").take(pa.array(text)),
                     pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(run.view(np.int64)),
                     pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["id", "version", "start", "end", "run", "check"])

    # Written step by step, so that the shuffled rows of one step can go before the next.
    folder = run_dir(spark, "sentence_spans")
    frame.mapInArrow(found, f"id {kind}, version int, start int, end int, run long, check int").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    both = ["run", "check"]
    runs.groupBy(both).count().filter("count > 1").select(both).write.parquet(f"{folder}/repeated")
    runs.join(spark.read.parquet(f"{folder}/repeated"), both).write.parquet(f"{folder}/places")
    every = spark.read.parquet(f"{folder}/places")
    place = F.struct("id", "version", "start")
    again = every.groupBy(both).agg(F.min(place).alias("earliest"))
    return (every.join(again, both).filter(~place.eqNullSafe(F.col("earliest")))
            .groupBy("id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sentences: int = 3, min_words: int = 12,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``n_removed_bytes``."""
    found = repeated_spans(spark, docs, sentences, min_words, id_column, text_column)
    found = found.select(*[F.col(x).alias(f"_found_{x}") for x in found.columns])
    joined = docs.join(found, F.col(id_column).eqNullSafe(F.col("_found_id"))
                       & (F.hash(text_column) == F.col("_found_version")), "left")
    # A filter on the text would otherwise cut it once more, in a second Python worker for each task.
    remove = F.udf(cut, "string", useArrow=True).asNondeterministic()
    text = F.when(F.col("_found_starts").isNull(), F.col(text_column)).otherwise(
        remove(text_column, "_found_starts", "_found_ends"))
    left = joined.withColumn("_found_text", text)
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) - F.coalesce(F.octet_length("_found_text"), F.lit(0))
    kept = [F.col("_found_text").alias(x) if x == text_column else F.col(x) for x in docs.columns]
    return left.select(*kept, size.alias("n_removed_bytes"))
