"""Removal of repeated byte strings, found with suffix arrays.

A string of ``length`` bytes repeats if it also starts elsewhere, in the same text
or another. Sorting all suffixes of a large collection in one place is impossible,
so texts are taken apart first: neighbouring strings with the same smallest hash of
a short substring form a piece. Equal strings have the same smallest hash, so all
their places meet under one key, and most keys occur once and are dropped.

Equal pieces become one with a count. Where a key has different pieces, these are
sorted by suffix. In that order, the nearest entries to either side that stand
earlier in the collection hold the longest earlier match of a suffix, and those that
stand later its longest later match. Keys with very many different pieces are
settled by one aggregation over the hashes of their strings instead.

Order is by id, then position. Null and empty texts, and texts shorter than
``length``, lose nothing. Rows that repeat id and text count as one document and get
the same result. Cutting bytes may split a character, so results are binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.llm.words import mix, powers, slices, sliding, text_bytes
from warcscope.session import run_dir

SEED = 64  # bytes of the substrings that give a string its key; longer than most stock phrases
_MOST = 1024  # strings in a piece
_BATCH = 1 << 17  # bytes sorted at once; larger ones leave the processor cache


def take_apart(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: key, hash, text number, first byte, number of strings, and
    whether the key's substring stands in the piece twice, so that it may repeat itself."""
    data, offsets = text_bytes(texts)
    span, found = length - SEED + 1, []
    for begin in range(0, max(0, len(data) - length + 1), 1 << 20):
        part = data[begin:begin + (1 << 20) + length - 1]
        up, down = powers(len(part))
        sums = np.concatenate((np.zeros(1, np.uint64), ((part + np.uint64(1)) * up[:len(part)]).cumsum(dtype=np.uint64)))
        seeds = mix((sums[SEED:] - sums[:-SEED]) * down[:len(part) - SEED + 1])
        low = sliding(np.minimum, seeds, span)
        text = np.searchsorted(offsets, begin + np.arange(len(low)), "right") - 1
        inside = begin + np.arange(len(low)) + length <= offsets[text + 1]
        opens = inside.copy()
        opens[1:] &= (low[1:] != low[:-1]) | (text[1:] != text[:-1])
        here = np.arange(len(low))
        opens |= inside & ((here - np.maximum.accumulate(np.where(opens, here, 0))) % _MOST == 0)
        starts = np.flatnonzero(opens)
        # A piece ends before the next one, or where strings would reach over the end of the text.
        ends = np.minimum(np.append(starts[1:], len(low)), offsets[text[starts] + 1] - length + 1 - begin)
        content = mix((sums[ends + length - 1] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        edge = np.zeros(span - 1, np.uint64)
        chosen = np.flatnonzero(seeds == sliding(np.maximum, np.concatenate((edge, low, edge)), span))
        again = np.flatnonzero(seeds[chosen[1:]] == seeds[chosen[:-1]])
        twice = np.zeros(len(starts), bool)
        if len(starts):
            nearest = np.searchsorted(starts, chosen[again], "right") - 1
            for k in range(4):  # the windows that hold both lie in the last few pieces begun
                piece = np.maximum(nearest - k, 0)
                twice[piece[low[starts[piece]] == seeds[chosen[again]]]] = True
        found.append((low[starts].view(np.int64), content.view(np.int64), text[starts],
                      (begin + starts - offsets[text[starts]]).astype(np.int32), (ends - starts).astype(np.int32), twice))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32, bool))
    return tuple(np.concatenate(x) for x in zip(*found))


def suffix_order(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes' first ``depth`` or more bytes, and how
    many bytes (up to that) each shares with the one before it."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + n]
    # A rank stands for ``size`` bytes. As many ranks as 63 bits hold make the key of the next level.
    bits, levels, size = n.bit_length(), [], 8
    many = 63 // bits
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        levels.append((size, rank))
        if size >= depth or rank[order[-1]] == n:
            break
        keys = rank[:-1].copy()
        for k in range(1, many):
            keys <<= bits
            keys[:max(0, n - k * size)] |= rank[k * size:n]
        size *= many
    order = starts[np.argsort(rank[starts], kind="stable")]
    shared = np.zeros(len(order), np.int64)
    ahead = [(size, rank, 1 if k else -(-depth // size)) for k, (size, rank) in enumerate(reversed(levels))]
    for size, rank, turns in [(a, b, max(c, many - 1)) for a, b, c in ahead] + [(1, padded[:n + 1], depth % 8)]:
        for _ in range(turns):
            a, b = (np.minimum(x + shared[1:], n) for x in (order[:-1], order[1:]))
            shared[1:] += size * ((rank[a] == rank[b]) & (a < n) & (b < n))
    return order, shared


def nearest_smaller(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
    """For each entry, how much it shares with the nearest one before it that has a
    smaller position; 0 if that is under ``depth``. All entries jump at once, over
    those that others have already passed."""
    at, least = np.arange(len(order)) - 1, shared.copy()
    at[least < depth] = -1
    move = np.arange(len(order))  # those that have not arrived yet
    while True:
        move = move[at[move] >= 0]
        move = move[order[at[move]] > order[move]]
        if not len(move):
            return np.where(at >= 0, least, 0)
        over = at[move]
        least[move] = np.minimum(least[move], least[over])
        at[move] = np.where(least[move] >= depth, at[over], -1)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of each string of ``length`` bytes."""
    up, down = powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), ((data + np.uint64(1)) * up[:len(data)]).cumsum(dtype=np.uint64)))
    return mix((sums[length:] - sums[:-length]) * down[:len(data) - length + 1])


def longest_factors(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest earlier and longest later match of the suffixes at ``starts``, where at least ``depth``."""
    order, shared = suffix_order(data, starts, depth)
    near = shared >= depth  # others match nothing
    near[:-1] |= near[1:]
    order, shared = order[near], shared[near]
    back = np.append(shared[1:], 0)[::-1]
    both = []
    for sign in (1, -1):
        best = np.maximum(nearest_smaller(sign * order, shared, depth), nearest_smaller(sign * order[::-1], back, depth)[::-1])
        result = np.zeros(len(data), np.int64)
        result[order] = best
        both.append(result[starts])
    return both[0], both[1]


def runs(flags: np.ndarray) -> list[dict[str, int]]:
    """Begin and end of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"begin": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()]


_RUNS = "array<struct<begin:int,end:int>>"
_RUNS_TYPE = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
_FACTORS = {"key": pa.int64(), "content": pa.int64(), "count": pa.int32(), "before": _RUNS_TYPE, "anywhere": _RUNS_TYPE}


def repeated_strings(spark: SparkSession, docs: DataFrame, length: int = 200, keep_first: bool = True, largest: int = 10_000) -> DataFrame:
    """Byte ranges to remove from ``docs`` (columns ``id``, ``version``, ``text``): id, version, ``ranges``.

    ``keep_first`` spares the first place of each string. Keys with over ``largest``
    different pieces are settled by string hashes."""
    kind = docs.schema["id"].dataType.simpleString()
    ids = f"id {kind}, version long"

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                key, content, text, start, count, twice = take_apart(part.column("text"), length)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(text)), part.column("version").take(pa.array(text)),
                                                  *map(pa.array, (key, content, start, count, twice))],
                                                 ["id", "version", "key", "content", "start", "count", "twice"])

    folder = run_dir(spark, "suffix_dedup")
    docs.mapInArrow(apart, f"{ids}, key long, content long, start int, count int, twice boolean").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    again = pieces.groupBy("key").agg(F.count("*").alias("n"),
                                       ((F.min("content") < F.max("content")) | F.max("twice")).alias("mixed")).filter("n > 1 or mixed")
    pieces.join(again.select("key", "mixed"), "key").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    place = F.struct("id", "version", "start")
    distinct = candidates.groupBy("key", "content", "count").agg(F.min(place).alias("first"), F.countDistinct(place).alias("times"), F.first("mixed").alias("mixed"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    # Fetch the bytes of one piece of each kind, all of a text together.
    sizes = distinct.filter("mixed").groupBy("key").agg((F.count("*") > largest).alias("large"))
    needed = (distinct.filter("mixed").join(sizes, "key").select("first.*", "key", "content", "count", "large")
              .groupBy(F.col("id").alias("own"), F.col("version").alias("edition"))
              .agg(F.collect_list(F.struct("start", "key", "content", "count", "large")).alias("parts")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column("text")[row].as_py().encode()
                parts = batch.column("parts")[row].values
                start, count = (parts.field(x).to_numpy() for x in ("start", "count"))
                owner = pa.array(np.full(len(start), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(owner), batch.column("version").take(owner), *(parts.field(x) for x in ("start", "key", "content", "count", "large")),
                     pa.array([data[a:a + n + length - 1] for a, n in zip(start.tolist(), count.tolist())], pa.binary())],
                    ["id", "version", "start", "key", "content", "count", "large", "bytes"])

    joined = docs.join(needed, F.col("id").eqNullSafe(F.col("own")) & (F.col("version") == F.col("edition")))
    joined.select("id", "version", "text", "parts").dropDuplicates(["id", "version"]).mapInArrow(
        fetch, f"{ids}, start int, key long, content long, count int, large boolean, bytes binary").write.parquet(f"{folder}/bytes")
    fetched = spark.read.parquet(f"{folder}/bytes")

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def settle(rows: list[tuple]) -> pa.RecordBatch:
            # Pieces without a string that stands here twice have no match and needn't be sorted.
            strings = [string_hashes(np.frombuffer(x[3], np.uint8), length) for x in rows]
            owner, hashes = np.repeat(np.arange(len(rows)), [len(x) for x in strings]), np.concatenate(strings)
            order = np.argsort(hashes)
            same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
            found = np.zeros(len(hashes), bool)
            found[order[same]] = found[order[same + 1]] = True
            wanted = np.bincount(owner[found], minlength=len(rows)) > 0
            rows, found = [x for x, want in zip(rows, wanted.tolist()) if want], found[wanted[owner]]
            if not rows:
                return pa.RecordBatch.from_pydict({x: pa.array([], t) for x, t in _FACTORS.items()})
            data = np.frombuffer(b"".join(x[3] for x in rows), np.uint8)
            ends = np.cumsum([len(x[3]) for x in rows])
            starts = np.concatenate([np.arange(end - len(x[3]), end - length + 1) for x, end in zip(rows, ends.tolist())])
            earlier, later = np.zeros((2, len(starts)), np.int64)
            earlier[found], later[found] = longest_factors(data, starts[found], length)
            cuts = np.cumsum([x[2] for x in rows])[:-1]
            before, anywhere = (np.split(x >= length, cuts) for x in (earlier, np.maximum(earlier, later)))
            keys, contents, counts, _ = zip(*rows)
            columns = keys, contents, counts, [runs(x) for x in before], [runs(x) for x in anywhere]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _FACTORS.values())], list(_FACTORS))

        for batch in batches:
            for row in zip(*(batch.column(x).to_pylist() for x in ("key", "content", "count", "bytes"))):
                if size > _BATCH and row[0] != held[-1][0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield settle(held)

    result = f"key long, content long, count int, before {_RUNS}, anywhere {_RUNS}"
    small = (fetched.filter("not large").repartition("key").sortWithinPartitions("key", "id", "version", "start")
             .select("key", "content", "count", "bytes").mapInArrow(sort_suffixes, result))

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                strings = string_hashes(np.frombuffer(batch.column("bytes")[row].as_py(), np.uint8), length).view(np.int64)
                same = pa.array(np.full(len(strings), row))
                yield pa.RecordBatch.from_arrays([*(batch.column(x).take(same) for x in ("id", "version", "start", "key", "content", "count")),
                                                  pa.array(np.arange(len(strings), dtype=np.int32)), pa.array(strings)],
                                                 ["id", "version", "start", "key", "content", "count", "at", "string"])

    strings = fetched.filter("large").select("id", "version", "start", "key", "content", "count", "bytes").mapInArrow(
        hash_strings, f"{ids}, start int, key long, content long, count int, at int, string long")
    spot = F.struct("id", "version", (F.col("start") + F.col("at")).alias("place"))
    common = strings.groupBy("key", "string").agg(F.min(spot).alias("earliest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    one = F.struct(F.col("at").alias("begin"), (F.col("at") + 1).alias("end"))
    large = strings.join(common, ["key", "string"]).groupBy("key", "content", "count").agg(
        F.collect_list(F.when(~spot.eqNullSafe(F.col("earliest")), one)).alias("before"), F.collect_list(one).alias("anywhere"))

    small.unionByName(large).write.parquet(f"{folder}/factors")
    factors = spark.read.parquet(f"{folder}/factors").select("key", "content", "count", F.col("before" if keep_first else "anywhere").alias("runs"))
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("count").alias("end")))
    copied = ~place.eqNullSafe(F.col("first")) if keep_first else F.col("times") > 1
    settled = distinct.select("key", "content", "count", "first", "times").join(factors, ["key", "content", "count"], "left")
    found = candidates.join(settled, ["key", "content", "count"]).select("id", "version", "start", F.when(copied, whole).otherwise(F.col("runs")).alias("runs"))
    ranges = F.transform("runs", lambda x: F.struct((F.col("start") + x["begin"]).alias("begin"), (F.col("start") + x["end"] + length - 1).alias("end")))
    return found.filter(F.size("runs") > 0).groupBy("id", "version").agg(F.flatten(F.collect_list(ranges)).alias("ranges"))


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, length: int = 200, keep_first: bool = True, largest: int = 10_000,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes) and ``kept`` (binary)."""
    frame = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()
    found = repeated_strings(spark, frame, length, keep_first, largest).select(F.col("id").alias("own"), F.col("version").alias("edition"), "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data, kept, until, spans = text.as_py().encode(), [], 0, 0
                pairs = np.array([]) if not ranges.is_valid else np.stack([ranges.values.field(x).to_numpy() for x in ("begin", "end")], 1)
                for a, b in pairs[np.argsort(pairs[:, 0], kind="stable")].tolist() if len(pairs) else ():
                    if a > until or not spans:
                        spans += 1
                        kept.append(data[until:a])
                    until = max(until, b)
                kept = b"".join([*kept, data[until:]])
                rows.append((len(data), len(data) - len(kept), spans, kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.binary())],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = frame.join(found, F.col("id").eqNullSafe(F.col("own")) & (F.col("version") == F.col("edition")), "left")
    return joined.select("id", "text", "ranges").mapInArrow(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
