"""Stretches of text that repeat one passage over and over, found by internal pattern matching.

A run of period q repeats its first q words at least four times. It then holds a whole
block of L words, from a grid of blocks every L / 2 words, for the power of two L next to
q. Inside the window of L words after it, that block occurs again exactly every q words:
its occurrences are an arithmetic progression, and the step to the first one is the only
period that the block can belong to. So each block asks one question: where does it occur
next?

All occurrences of a block are neighbours in the suffix array. Sorting suffixes by
doubling gives their range for each L on the way, and a wavelet tree over the array finds
the next occurrence in that range. Neighbouring blocks with the same answer form one run,
whose ends lie less than L / 2 words further out and are found by comparing words.

Only blocks that occur twice in their text are sorted and looked up, so plain prose costs
one sort of its four-word blocks. Documents are worked on one by one inside tasks, several
at once, in time and memory close to proportional to their length.

Null and empty texts have no words and no runs. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warcscope.llm.words import SPACED, joined_rows, mix, slices, split_words

REPEATS = 4
SHORTEST = 6
BLOCK = 4  # words of the smallest blocks; finds periods of one to four words
_STEP = np.uint64(0x9E3779B97F4A7C15)


def wavelet_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The levels of a wavelet tree, from the highest bit: bit number, and zeros before each place.

    Values with a zero move to the front for the next level, in their order.
    """
    for bit in range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1):
        zero = (values >> bit) & 1 == 0
        yield bit, np.concatenate(([0], np.cumsum(zero)))
        values = np.concatenate((values[zero], values[~zero]))


def next_in_range(values: np.ndarray, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
    """For each query the smallest of ``values[low:high]`` greater than ``above``, or -1.

    ``values`` is a permutation of 0, 1, 2, ...
    """
    begin, end, limit = low, high, above + 1
    order = np.zeros(len(low), np.int64)  # how many in the range are not greater
    for bit, zeros in wavelet_levels(values):
        a, b = zeros[begin], zeros[end]
        one = (limit >> bit) & 1 == 1
        order += np.where(one, b - a, 0)
        begin, end = np.where(one, zeros[-1] + begin - a, a), np.where(one, zeros[-1] + end - b, b)
    over = limit >= len(values)
    found = ~over & (order < high - low)
    begin, end, order, value = low[found], high[found], order[found], np.zeros(int(found.sum()), np.int64)
    for bit, zeros in wavelet_levels(values):
        a, b = zeros[begin], zeros[end]
        one = order >= b - a
        order = np.where(one, order - (b - a), order)
        value |= one.astype(np.int64) << bit
        begin, end = np.where(one, zeros[-1] + begin - a, a), np.where(one, zeros[-1] + end - b, b)
    result = np.full(len(low), -1, np.int64)
    result[found] = value
    return result


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, per row the first row with the same key and the row after the last."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.append(first, len(keys)))
    return np.repeat(first, size), np.repeat(first + size, size)


def block_steps(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For L = 4, 8, 16 ...: L, blocks that occur again at most L words later, and how much later.

    ``words`` holds the hashes of several texts, ``first`` the first word of each and the number of all.
    """
    n = len(words)
    whole = np.repeat(first[1:], np.diff(first)) - np.arange(n) >= BLOCK
    whole = np.flatnonzero(whole)
    if not len(whole):
        return
    text = np.searchsorted(first, whole, "right").astype(np.uint64)
    keys = mix(joined_rows(BLOCK, words)[whole] + text * _STEP)
    order = np.argsort(keys, kind="stable")
    low, high = _groups(keys[order])
    again = high - low > 1
    suffixes = whole[order[again]]  # the suffix array of those whose first block occurs twice
    if not len(suffixes):
        return
    low, high = _groups(keys[order[again]])
    places = np.sort(suffixes)
    rank = np.arange(n, n + n + 1)  # others are alone, each with a number of its own
    rank[suffixes] = low
    size, slots, asked = BLOCK, np.arange(len(suffixes)), []
    while len(slots):
        block = suffixes[slots]
        grid = block % (size // 2) == 0
        asked.append((np.full(int(grid.sum()), size), block[grid], low[grid], high[grid]))
        # Suffixes that share their first block are sorted by the one after it.
        after = np.minimum(block + size, n)
        order = np.lexsort((rank[after], low))
        suffixes[slots] = block[order]
        low, high = _groups(low[order] * (2 * n + 2) + rank[after[order]])
        low, high = slots[low], slots[high - 1] + 1
        rank[suffixes[slots]] = low
        on = high - low > 1
        slots, low, high, size = slots[on], low[on], high[on], 2 * size
    sizes, blocks, low, high = (np.concatenate(x) for x in zip(*asked))
    own = np.searchsorted(places, blocks)
    following = next_in_range(np.searchsorted(places, suffixes), low, high, own)
    step = places[following] - blocks
    near = (following >= 0) & (step <= sizes)
    sizes, blocks, step = sizes[near], blocks[near], step[near]
    for size in np.unique(sizes).tolist():
        chosen = sizes == size
        yield size, blocks[chosen], step[chosen]


def _reach(words: np.ndarray, at: np.ndarray, step: np.ndarray, limit: np.ndarray, way: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, going ``way``, equal the one ``step`` later; at most ``limit`` or ``most``."""
    found = np.zeros(len(at), np.int64)
    rows = max(1, (1 << 22) // most)
    for k in range(0, len(at), rows):
        part = slice(k, k + rows)
        offset = np.arange(most)
        inside = offset < limit[part, None]
        place = np.where(inside, at[part, None] + way * offset, 0)
        same = inside & (words[place] == words[np.where(inside, place + step[part, None], 0)])
        found[part] = np.where(same.all(1), most, np.argmin(same, 1))
    return found


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs, in this order; words are counted over all texts."""
    found = [np.zeros((0, 3), np.int64)]
    for size, block, step in block_steps(words, first):
        order = np.lexsort((block, step))
        block, step = block[order], step[order]
        new = np.concatenate(([True], (step[1:] != step[:-1]) | (block[1:] - block[:-1] != size // 2)))
        head = np.flatnonzero(new)
        begin, end, step = block[head], block[np.append(head[1:], len(block)) - 1] + size, step[head]
        text = np.searchsorted(first, begin, "right")
        begin = begin - _reach(words, begin - 1, step, begin - first[text - 1], -1, size // 2)
        end = end + _reach(words, end, step, first[text] - end - step, 1, size // 2) + step
        long = end - begin >= np.maximum(SHORTEST, REPEATS * step)
        found.append(np.stack((begin, end - begin, step), 1)[long])
    return tuple(np.unique(np.concatenate(found), axis=0).T)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    period) and ``collapsed``: its words joined by single spaces, each run cut to its first period."""
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED)
                begin, length, period = find_runs(words.hashes, words.first)
                text = np.searchsorted(words.first, begin, "right") - 1
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, begin + period, 1)
                np.add.at(change, begin + length, -1)
                dropped = np.cumsum(change[:-1]) > 0
                data, kept = words.data.tobytes(), []
                for row in range(part.num_rows):
                    a, b = words.first[row:row + 2]
                    own = data[words.offsets[row]:words.offsets[row + 1]].split()
                    if dropped[a:b].any():
                        own = [own[k] for k in np.flatnonzero(~dropped[a:b]).tolist()]
                    kept.append(b" ".join(own))
                rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (begin - words.first[text], length, period)],
                                                  ["start", "length", "period"])
                offsets = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(offsets, rows),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    found = frame.mapInArrow(find, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
