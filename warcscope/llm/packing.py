"""Packs tokenised documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them. So
Spark counts the pieces of each length, Spark's driver plans fillings for these
counts (bin completion, see ``plan``), and each piece finds its place from its
length and its number among the pieces of that length.

Null and empty texts make a piece of one token, the end mark. Repeated rows are
packed each on their own; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warcscope.llm.tokens import text_encoder
from warcscope.llm.words import slices
from warcscope.session import run_dir

Filling = tuple[tuple[int, ...], int]  # lengths in one sequence, and in how many sequences


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    groups: dict[int, list[list]] = {}  # free room: [lengths, sequences]
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r in groups if r >= size), default=None)
            if room is None:
                groups.setdefault(capacity - size, []).append([(size,), 1 if 2 * size <= capacity and left < capacity // size else max(1, left // max(1, capacity // size))])
                left -= groups[capacity - size][-1][1]
                continue
            lengths, many = groups[room].pop()
            if many > left:
                groups[room].append([lengths, many - left])
                many = left
            if not groups[room]:
                del groups[room]
            groups.setdefault(room - size, []).append([(*lengths, size), many])
            left -= many
    return [(lengths, many) for rows in groups.values() for lengths, many in rows]


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Sequences needed at least: large pieces stand alone, and pieces of ``small`` tokens
    or more can only use the room that the larger ones leave for them."""
    sizes = np.array(sorted(counts), np.int64)
    many = np.array([counts[x] for x in sizes.tolist()], np.int64)
    number, tokens = (np.concatenate(([0], np.cumsum(x))) for x in (many, many * sizes))
    half = int(np.searchsorted(sizes, capacity // 2, "right"))
    least = 0
    for small in [0, *sizes[:half].tolist()]:
        low, high = np.searchsorted(sizes, small), max(half, int(np.searchsorted(sizes, capacity - small, "right")))
        room = (number[high] - number[half]) * capacity - (tokens[high] - tokens[half])
        least = max(least, number[-1] - number[half] + max(0, -((room - (tokens[half] - tokens[low])) // capacity)))
    return int(least)


def fullest(sizes: list[int], counts: dict[int, int], room: int) -> tuple[int, tuple[int, ...]]:
    """The least room that any filling leaves, and such a filling, with large pieces where possible."""
    fit = sizes[:bisect_right(sizes, room)]
    sums = [1]  # bit s is set if pieces of the sizes so far can fill s
    for size in fit:
        can, left, take = sums[-1], min(counts[size], room // size), 1
        while left:
            take = min(take, left)
            can |= can << size * take
            left, take = left - take, 2 * take
        sums.append(can & (2 << room) - 1)
    total = sums[-1].bit_length() - 1
    waste, taken = room - total, []
    for size, can in zip(reversed(fit), reversed(sums[:-1])):
        many = next(n for n in range(min(counts[size], total // size), -1, -1) if can >> total - n * size & 1)
        taken += [size] * many
        total -= many * size
    return waste, tuple(taken)


def completions(sizes: list[int], counts: dict[int, int], room: int, most: int = 4) -> list[tuple[int, ...]]:
    """Ways to fill ``room``, least waste first. None leaves room for another piece
    or could take a larger piece in place of its last one."""

    def greedy(taken: list[int], room: int) -> tuple[int, tuple[int, ...]]:
        used = Counter(taken)
        at = bisect_right(sizes, room) - 1
        while at >= 0 and room:
            if counts[sizes[at]] > used[sizes[at]]:
                taken.append(sizes[at])
                used[sizes[at]] += 1
                room -= sizes[at]
                at = min(at, bisect_right(sizes, room) - 1)
            else:
                at -= 1
        return room, tuple(sorted(taken, reverse=True))

    sizes = [x for x in sizes if counts[x]]
    end = bisect_right(sizes, room)
    found = {greedy([], room)}
    if min(found)[0]:
        found |= {greedy([a], room - a) for a in sizes[:end]}
    if min(found)[0]:
        found.add(fullest(sizes, counts, room))
    return [x for _, x in sorted(found, key=lambda x: (x[0], len(x[1]), [-s for s in x[1]]))[:most]]


def plan(counts: dict[int, int], capacity: int, nodes: int = 1500) -> list[Filling]:
    """Bin completion: fill up around the largest piece left, and branch over the
    undominated fillings. A branch ends when its waste rules out beating the best
    solution so far, which starts as best-fit's. The search ends at the lower bound
    or after ``nodes`` steps (the best solution so far then stands)."""
    total = sum(size * many for size, many in counts.items())
    least = lower_bound(counts, capacity)
    best = best_fit(counts, capacity)
    fewest = sum(many for _, many in best)
    stack = [(counts, 0, 0, None)]  # pieces left, sequences, waste, fillings so far (linked)
    while stack and nodes and fewest > least:
        left, used, waste, so_far = stack.pop()
        if waste > (fewest - 1) * capacity - total:
            continue
        nodes -= 1
        if not left:
            if used >= fewest:
                continue
            best, fewest = [], used
            while so_far:
                filling, so_far = so_far
                best.append(filling)
            continue
        sizes = sorted(left)
        largest = sizes[-1]
        rest = {**left, largest: left[largest] - 1}
        branches = []
        for filling in completions(sizes, rest, capacity - largest):
            filling = (largest, *filling)
            need = Counter(filling)
            many = min(left[size] // n for size, n in need.items())
            gap = capacity - sum(filling)
            after = {size: n - many * need[size] for size, n in left.items() if n > many * need[size]}
            branches.append((after, used + many, waste + (many if after else many - 1) * gap, ((filling, many), so_far)))
        stack += reversed(branches)
    return best


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and its
    number ``nth`` among the pieces of this length in the ``task`` that made it."""
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, seen = np.array([end_id], "<u4").tobytes(), Counter()
        encoder = text_encoder(tokenizer)
        task = TaskContext.get().partitionId()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows, owners = [], []
            for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids += end
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), task, seen[b - a]))
                    owners.append(row)
                    seen[b - a] += 1
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owners, pa.int64())), *columns],
                                             ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return frame.mapInArrow(made, f"id {kind}, piece long, start long, length long, ids_crc32 long, task long, nth long")


def places(fillings: list[Filling]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of places: number of the first piece, first sequence,
    number of sequences, and offset. The runs are in order of the first number."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    given: Counter = Counter()
    sequence = 0
    for lengths, many in fillings:
        offset = 0
        for size in lengths:
            runs.setdefault(size, []).append((given[size], sequence, many, offset))
            given[size] += many
            offset += size
        sequence += many
    return {size: tuple(np.array(x, np.int64) for x in zip(*rows)) for size, rows in runs.items()}


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, and its place
    ``sequence_id``, ``offset``. Only documents longer than a sequence are cut."""
    path = run_dir(spark, "packing")
    pieces(docs, tokenizer, capacity, end_id, id_column, text_column).write.parquet(path)
    made = spark.read.parquet(path)
    by_task = made.groupBy("length", "task").agg(F.count("*").alias("many"))
    totals = {row["length"]: row["many"] for row in by_task.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    where = spark.sparkContext.broadcast(places(plan(totals, capacity)))
    before = F.sum("many").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    firsts = by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = made.join(firsts, ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    kind = numbered.schema["id"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = where.value
        for batch in batches:
            length, number = (batch.column(x).to_numpy() for x in ("length", "number"))
            sequence, offset = np.zeros_like(number), np.zeros_like(number)
            for size in np.unique(length).tolist():
                rows = np.flatnonzero(length == size)
                first, begin, _, shift = runs[size]
                at = np.searchsorted(first, number[rows], "right") - 1
                sequence[rows] = begin[at] + number[rows] - first[at]
                offset[rows] = shift[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered.mapInArrow(placed, f"`{id_column}` {kind}, piece long, start long, length long, ids_crc32 long, "
                                       "sequence_id long, offset long")
