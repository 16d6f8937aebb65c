"""Whole texts to token ids with the tokenizers library, at the speed of a lookup.

Tokenizers that never let a token reach over a space give a text the ids of its
space-separated parts, one after another. Parts repeat, so each different part of a batch
is encoded once, many at a time, and a worker remembers their ids, frequent parts first,
up to a number of bytes. A tokenizer without that property encodes each text as a whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_MARK = "\x01"
_GROUP = 64  # parts encoded as one text
_ENTRY = 150  # bytes of a dictionary's entry with its string and number, without the characters
_NONE = np.zeros(0, np.int64)
_PROBE = "It's  a (test) of 12,345 parts.\nNew lines, ###!! and\tTabs. Élan vital's x"
_UNSURE = re.compile(r"\s (?!\S)|\0")
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
_loaded: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, memory_bytes: int = 48 << 20):
        self.tokenizer = Tokenizer.from_file(path)
        self.memory_bytes = memory_bytes
        self.forget()
        whole = self._plain([_PROBE])[0]
        # Does white space vanish (then a space goes between parts), or does it belong to the next part?
        self.drops_space = self._plain(["a b"]) == self._plain([" a   b "])
        self.between = f" {_MARK} "
        self.mark = np.frombuffer(self._plain([f" {_MARK}"])[0], "<u4")
        # Where a token can only begin with a space if a part does, no mark is needed.
        self.opens = None
        if not self.drops_space:
            tokens = self.tokenizer.get_vocab()
            self.opens = np.zeros(max(tokens.values()) + 1, bool)
            self.opens[[k for x, k in tokens.items() if x.startswith("\u0120")]] = True  # a space, as byte-level vocabularies write it
        self.by_parts = False
        if len(self.mark) == 1 or not self.drops_space:
            self.by_parts = True
            self.by_parts = self.encode([_PROBE])[0] == whole
        self.forget()

    def forget(self) -> None:
        """Give back the memory of parts met so far."""
        self.known: dict[str, int] = {}  # place of a part's ids in known_ids
        self.known_ids, self.room = pa.array([], pa.large_binary()), self.memory_bytes

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts one after another, many parts encoded at once, and how many ids each has."""
        groups = [parts[i:i + _GROUP] for i in range(0, len(parts), _GROUP)]
        found, sizes = [], []
        for at in range(0, len(groups), 64):
            joined = [(self.between if self.drops_space else "").join(x) for x in groups[at:at + 64]]
            for group, encoding in zip(groups[at:at + 64], self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
                row = np.array(encoding.ids, "<u4")
                if self.drops_space:
                    marks = row == self.mark[0]
                    ends = np.append(np.flatnonzero(marks), len(row))
                    size, row = np.diff(ends, prepend=-1) - 1, row[~marks]
                else:
                    size = np.diff(np.flatnonzero(self.opens[row]), append=len(row))
                if len(size) != len(group):
                    row, size = self._one_by_one(group)
                found.append(row)
                sizes.append(size)
        return np.concatenate(found or [_NONE]), np.concatenate(sizes or [_NONE])

    def _one_by_one(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._plain(parts)
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found], np.int64)

    def _ids_of(self, parts: list[str], times: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """A list of ids, and where in it each of these different parts has its own.
        Those that the texts have most ``times`` are remembered first."""
        known = self.known
        places = np.array([known.get(x, -1) for x in parts], np.int64)
        new = np.flatnonzero(places < 0)
        # A part with the mark in it, or one that opens a text without a space, can't stand among others.
        alone = np.array([_MARK in parts[k] or not (self.drops_space or parts[k][:1] == " ") for k in new.tolist()], bool)
        new = np.concatenate((new[~alone], new[alone]))
        strings, among = [parts[k] for k in new.tolist()], len(alone) - int(alone.sum())
        ids, sizes = map(np.concatenate, zip(self._learn(strings[:among]), self._one_by_one(strings[among:])))
        ends = np.concatenate(([0], 4 * np.cumsum(sizes))).astype("<i8")
        learned = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
        places[new] = len(known) + np.arange(len(new))
        found = pa.concat_arrays([self.known_ids, learned])
        often = np.argsort(-times[new], kind="stable")[:max(0, self.room // _ENTRY)]
        if len(often):
            kept, words = learned.take(pa.array(often)), [strings[k] for k in often.tolist()]
            known.update(zip(words, range(len(known), len(known) + len(words))))
            self.known_ids = pa.concat_arrays([self.known_ids, kept])
            self.room -= kept.nbytes + sum(map(len, words)) + _ENTRY * len(words)
        return found, places

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: none) as bytes, four for each id."""
        texts = [x or "" for x in texts]
        if not self.by_parts:
            return self._plain(texts)
        # White space before a space may belong to either part: such texts are encoded as a whole.
        unsure = [] if self.drops_space else [k for k, x in enumerate(texts) if _UNSURE.search(x)]
        whole = dict(zip(unsure, self._plain([texts[k] for k in unsure]) if unsure else []))
        column = pa.array(["" if k in whole else x for k, x in enumerate(texts)], pa.large_string())
        if self.drops_space:
            lists = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        else:
            lists = pc.split_pattern(pc.replace_substring(column, " ", "\0 "), "\0")
        parts = lists.flatten().dictionary_encode()
        indices = parts.indices.to_numpy()
        ids, places = self._ids_of(parts.dictionary.to_pylist(), np.bincount(indices, minlength=len(parts.dictionary)))
        found = ids.take(pa.array(places[indices]))
        _, ends, data = found.buffers()
        edges = np.frombuffer(ends, "<i8")[lists.offsets.to_numpy()].tolist()
        data = memoryview(data) if data else b""
        return [whole[k] if k in whole else bytes(data[a:b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file, with the parts that earlier tasks met."""
    if path not in _loaded:
        _loaded.clear()  # workers outlive jobs: keep one tokenizer at a time
        _loaded[path] = TextEncoder(path)
    return _loaded[path]
