"""Near-duplicate documents by weighted MinHash over word shingles.

A text is the multiset of its runs of five words. BagMinHash draws, for every
shingle, a Poisson process over time and weight; a text sees the points below its
own weight of the shingle, and keeps for each place of its signature the earliest
point. Two texts agree in a place with the probability of their weighted Jaccard
similarity. Weights are whole numbers, taken in intervals that double in size, so
that a shingle costs little however often it occurs.

Texts that agree in a band of places are candidates and are verified on their
shingles. To find all classes without comparing all pairs of a bucket, members are
first compared with one of them, the hub. Where that leaves several classes, each member
is taken as its differences from the hub. A member unlike the hub can only be like
another that shares a good part of its differences, and then they share one of the first
few when differences are put in order, rare ones first. So the many edited copies of one
text, each with edits of its own, aren't compared with each other.

Equal multisets are one node from the start, however many copies there are. Null
texts and texts without words resemble nothing. Texts of under five words have one
shingle, the whole text. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from warcscope.operators.components import components
from warcscope.llm.words import LETTERS, joined_rows, mix, slices, split_words
from warcscope.session import run_dir

SHINGLE = 5
BANDS, ROWS = 20, 6  # misses two in a thousand pairs of similarity 0.8 at first sight
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """The shingle hashes of each text, in text order."""
    words = split_words(texts, LETTERS)
    runs = joined_rows(SHINGLE, words.hashes)
    found = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        found.append(runs[a:b - SHINGLE + 1] if b - a >= SHINGLE else joined_rows(b - a, words.hashes[a:b]) if b > a else runs[:0])
    return found


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


def signature(items: np.ndarray, weights: np.ndarray, places: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signature of a multiset: distinct items and how often each occurs."""
    parts, width, low = [(items, weights, 1, 0)], 1, 1
    while (more := weights > low).any():  # intervals 0-1, 1-2, 2-4, 4-8 ...
        parts.append((items[more], weights[more], width, low))
        low, width = 2 * low, 2 * width
    seeds = np.concatenate([mix(x + np.uint64((w * int(_STEP) + b) % 2**64)) for x, _, w, b in parts])
    limits = np.concatenate([(own - b) / w for _, own, w, b in parts])  # share of the interval below the weight
    rates = np.concatenate([np.full(len(x), float(w)) for x, _, w, _ in parts])
    until = places * (np.log(places) + 4) / weights.sum()
    while True:
        block = np.arange(1, 1 + max(1, int(until * rates.sum() / len(seeds))), dtype=np.uint64)
        seed, limit, rate, time, drawn = seeds, limits, rates, np.zeros(len(seeds)), 0
        times, points = [], []
        while len(seed):
            point = mix(seed[:, None] + (block + np.uint64(drawn)) * _STEP)
            arrival = time[:, None] - np.cumsum(np.log(_uniform(point)), 1) / rate[:, None]
            seen = (arrival <= until) & (_uniform(mix(point ^ _STEP)) < limit[:, None])
            times.append(arrival[seen])
            points.append(point[seen])
            on = arrival[:, -1] <= until
            seed, limit, rate, time, drawn = seed[on], limit[on], rate[on], arrival[on, -1], drawn + len(block)
        points = np.concatenate(points)[np.argsort(-np.concatenate(times), kind="stable")]
        place = (mix(points + np.uint64(1)) % np.uint64(places)).astype(np.int64)
        found, filled = np.zeros(places, np.uint64), np.zeros(places, bool)
        found[place], filled[place] = points, True  # the earliest point of a place is written last
        if filled.all():
            return found
        until *= 2


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets."""
    x, n = np.unique(a, return_counts=True)
    y, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / max(1, len(a) + len(b) - shared)


def signatures(docs: DataFrame) -> DataFrame:
    """For ``id``, ``version``, ``text``: ``node`` (hash of the multiset; null without words) and ``bands``."""
    kind = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                nodes, bands = [], []
                for row in shingles(part.column("text")):
                    if not len(row):
                        nodes.append(None)
                        bands.append(None)
                        continue
                    items, counts = np.unique(row, return_counts=True)
                    own = mix(items + counts.astype(np.uint64) * _STEP)
                    nodes.append(int(mix(own.sum(keepdims=True) + np.uint64(len(row))).view(np.int64)[0]))
                    rows = signature(items, counts).reshape(BANDS, ROWS)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        key = mix(key * _STEP + rows[:, k])
                    bands.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("version"), pa.array(nodes, pa.int64()),
                                                  pa.array(bands, pa.list_(pa.int64()))], ["id", "version", "node", "bands"])

    return docs.mapInArrow(sign, f"id {kind}, version long, node long, bands array<long>")


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted shingles of each node's text; 32 bits of each are enough to compare two texts."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = [np.sort((x >> np.uint64(32)).astype("<u4")).tobytes() for x in shingles(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])


DIFFERENCES = "hub long, node long, root long, size int, hub_size int, changes int, item long"


def _items(shingles: bytes) -> np.ndarray:
    """A multiset as a set: second and later occurrences of a shingle are items of their own."""
    row = np.frombuffer(shingles, "<u4").astype(np.int64)
    return (row << 20) + np.arange(len(row)) - np.searchsorted(row, row)


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item that only the node or only its hub has."""
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            own, hub = _items(row["shingles"]), _items(row["hub_shingles"])
            items = np.concatenate((2 * np.setdiff1d(own, hub, True), 2 * np.setdiff1d(hub, own, True) + 1))
            same = [(row["hub"], np.int64), (row["node"], np.int64), (row["root"], np.int64), (len(own), np.int32), (len(hub), np.int32),
                    (len(items), np.int32)]
            yield pa.RecordBatch.from_arrays([*(pa.array(np.full(len(items), x, kind)) for x, kind in same), pa.array(items)],
                                             ["hub", "node", "root", "size", "hub_size", "changes", "item"])


def rare_partners(differences: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of nodes with one hub and different roots that may have a similarity of
    ``threshold``; no such pair is missing where nodes that resemble their hub share its root.

    Nodes of n and m items are as alike as that if at most (n + m) * (1 - t) / (1 + t) items are in
    one of them only. Of c and d changes they then share at least half of what is beyond that.
    """
    share = (1 - threshold) / (1 + threshold)
    texts = differences.groupBy("hub", "item").agg(F.count("*").alias("texts"))
    order = F.row_number().over(Window.partitionBy("hub", "node").orderBy("texts", "item"))
    placed = differences.join(texts, ["hub", "item"]).withColumn("place", order).filter("texts > 1")
    outside = placed.filter((F.col("changes") > share * (F.col("size") + F.col("hub_size")) - 1e-6)
                            & (F.col("place") <= share * F.col("size") * (1 + 1 / threshold) + 1 + 1e-6))
    outside = outside.select("hub", "item", *[F.col(x).alias(f"x_{x}") for x in ("node", "root", "size", "changes", "place")])
    others = placed.filter(F.col("place") <= (F.col("changes") + share * (F.col("size") - F.col("hub_size"))) / 2 + 1 + 1e-6)
    room, more = share * (F.col("x_size") + F.col("size")) + 1e-6, F.col("x_changes") - F.col("changes")
    fits = (F.col("x_root") != F.col("root")) & (F.col("x_place") <= (room + more) / 2 + 1) & (F.col("place") <= (room - more) / 2 + 1)
    return (outside.join(others, ["hub", "item"]).filter(fits)
                   .select(F.greatest("x_node", "node").alias("a"), F.least("x_node", "node").alias("b")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, ``class_id`` (the smallest id among the documents it is
    linked to by similarities of ``threshold`` or more, over any number of steps) and
    ``kept``, true for the document with that id."""
    folder = run_dir(spark, "near_duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    frame = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    signed = stored(signatures(frame), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(F.min(F.struct("id", "version")).alias("row"), F.any_value("bands").alias("bands"))
    members = nodes.select("node", "row", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(members.join(shared, "bucket"), "shared")
    # The text that others were made from shares most buckets with them: compare with that one first.
    central = members.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs_of = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("reach", "node")).alias("hub"))
    members = stored(members.join(hubs_of, "bucket"), "members")
    wanted = members.groupBy("node").agg(F.first("row").alias("row")).select("node", "row.*")
    texts = frame.join(wanted.select("node", F.col("id").alias("own"), F.col("version").alias("edition")),
                       F.col("id").eqNullSafe(F.col("own")) & (F.col("version") == F.col("edition"))).select("node", "text")
    multisets = stored(texts.mapInArrow(_multisets, "node long, shingles binary").dropDuplicates(["node"]), "shingles")

    @F.pandas_udf("boolean")
    def alike(a, b):
        return a.combine(b, lambda x, y: similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) >= threshold).astype(bool)

    def verified(pairs: DataFrame) -> DataFrame:
        first = multisets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
        second = multisets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
        return pairs.join(first, "a").join(second, "b").select("a", "b", alike("left", "right").alias("linked"))

    pairs = members.filter("node != hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    tested = stored(verified(pairs), "pairs-0")
    roots = components(spark, tested.filter("linked"), f"{folder}/roots-0")
    placed = members.filter("size > 2").join(roots, "node", "left").select("bucket", "hub", "node", F.coalesce("root", "node").alias("root"))
    several = placed.groupBy("bucket").agg((F.min("root") < F.max("root")).alias("several")).filter("several")
    unsettled = placed.join(several, "bucket", "left_semi").filter("node != hub").select("hub", "node", "root").distinct()
    hubs_own = multisets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    found = unsettled.join(multisets, "node").join(hubs_own, "hub").mapInArrow(_differences, DIFFERENCES)
    pairs = rare_partners(stored(found, "differences"), threshold)
    new = stored(verified(pairs.join(tested, ["a", "b"], "left_anti")), "pairs-1").filter("linked")
    if not new.isEmpty():
        roots = components(spark, new.select("a", "b").union(roots.select("node", "root")), f"{folder}/roots-1")

    classed = signed.select("id", "node").join(roots, "node", "left").select("id", F.coalesce("root", "node").alias("class"))
    least = classed.filter("class is not null").groupBy("class").agg(F.min("id").alias("class_id"))
    found = classed.join(least, "class", "left").select("id", F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"))
    return found.select(F.col("id").alias(id_column), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
