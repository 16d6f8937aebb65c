"""Word hashes of whole text columns, computed with numpy on Arrow buffers.

A word is a maximal run of bytes that a byte table keeps; the table also folds
bytes (upper to lower case, say) before hashing. Equal words get equal 64-bit
hashes in every task and at every position. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_PIECE = 1 << 20
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _table(kept: list[int], fold: dict[int, int] | None = None) -> np.ndarray:
    table = np.zeros(256, np.uint16)
    for byte in kept:
        table[byte] = (fold or {}).get(byte, byte) + 1
    return table


#: Everything but ASCII white space, as written.
SPACED = _table([b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D])
#: Digits, letters and all non-ASCII bytes, with A-Z in lower case.
LETTERS = _table([b for b in range(256) if b >= 0x80 or chr(b).isalnum()],
                 {b: b + 32 for b in range(0x41, 0x5B)})


class Words(NamedTuple):
    """Words of several texts, one after another."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # first byte, counted over all texts joined
    ends: np.ndarray  # byte after the last one
    first: np.ndarray  # per text its first word, and the number of words at the end
    offsets: np.ndarray  # per text its first byte, and the number of bytes at the end
    data: np.ndarray  # the joined bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd factor and of its inverse, modulo 2**64."""
    have = _powers.get(0)
    if have is None or len(have[0]) <= n:
        have = tuple(np.concatenate(([np.uint64(1)], np.full(max(n, _PIECE), f, np.uint64))).cumprod(dtype=np.uint64)
                     for f in (_FACTOR, _INVERSE))
        if n <= 2 * _PIECE:
            _powers[0] = have
    return have


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:done - width], values[width - done:]) if done < width else values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and the offsets of its rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """All words of a text column. Works in pieces, so long texts need little memory."""
    data, offsets = text_bytes(texts)
    n = len(data)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    begin = 0
    while begin < n:
        end = min(n, begin + _PIECE)
        while end < n:  # up to the next byte outside a word
            gap = np.flatnonzero(table[data[end:end + _PIECE]] == 0)
            if len(gap):
                end += int(gap[0])
                break
            end = min(n, end + _PIECE)
        code = table[data[begin:end]]
        word = code > 0
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        cuts = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        opens[cuts] = word[cuts]
        cuts = cuts[cuts > 0] - 1
        closes[cuts] = word[cuts]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = powers(len(code))
        sums = np.concatenate((np.zeros(1, np.uint64), (code * up[:len(code)]).cumsum(dtype=np.uint64)))
        found.append((mix((sums[ends] - sums[starts]) * down[starts]), starts + begin, ends + begin))
        begin = end
    if found:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    else:
        hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets, data)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each, at least one row each."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def joined_rows(n: int, hashes: np.ndarray) -> np.ndarray:
    """Hash of each run of ``n`` consecutive hashes (order matters)."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_FACTOR) + hashes[k:k + size]
    return mix(total)
