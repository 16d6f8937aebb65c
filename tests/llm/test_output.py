"""Packing, token files and archives: exact round trips."""

import gzip
import hashlib
import io
import json
import os
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from warcscope.llm import packing, token_files, warc_normalise
from warcscope.llm.tokens import TextEncoder
from warcscope.session import run_dir


def ids_of(path: str, text: str | None) -> np.ndarray:
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_packed_pieces(spark, documents, odd_rows, prose, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = dict(x for x in odd_rows if x[0] not in (None, 5)) | {100 + k: prose(20 * k) for k in range(25)}
    rows = packing.pack(spark, documents(list(texts.items())), path).collect()
    for doc, text in texts.items():
        ids, own = ids_of(path, text), sorted((x for x in rows if x["doc_id"] == doc), key=lambda x: x["piece"])
        assert [x["piece"] for x in own] == list(range(-(-len(ids) // 1024)))
        assert [x["length"] for x in own[1:]] == [1024] * (len(own) - 1)
        ends = np.cumsum([x["length"] for x in own]).tolist()
        assert [x["start"] for x in own] == [0, *ends[:-1]] and ends[-1] == len(ids)
        assert all(x["ids_crc32"] == zlib.crc32(ids[x["start"]:x["start"] + x["length"]].tobytes()) for x in own)
    sequences = {}
    for x in rows:
        sequences.setdefault(x["sequence_id"], []).append((x["offset"], x["length"]))
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts]).tolist()
        assert [a for a, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 1024


def fewest(sizes: list[int], capacity: int) -> int:
    """Sequences needed, by trying every place for each size."""
    best = len(sizes)

    def place(k: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best and k < len(sizes):
            return
        if k == len(sizes):
            best = min(best, len(rooms))
            return
        for room in set(rooms):
            if room >= sizes[k]:
                left = list(rooms)
                left.remove(room)
                place(k + 1, tuple(sorted([*left, room - sizes[k]])))
        place(k + 1, tuple(sorted([*rooms, capacity - sizes[k]])))

    place(0, ())
    return best


def test_plans_need_the_fewest_sequences():
    for kinds in combinations_with_replacement([2, 3, 4, 5, 6, 7], 6):
        counts = {x: kinds.count(x) for x in kinds}
        made = packing.plan(counts, 10)
        assert sum(many for _, many in made) == fewest(sorted(kinds, reverse=True), 10), kinds
        assert sorted(x for lengths, many in made for x in lengths * many) == sorted(kinds)


@given(st.dictionaries(st.integers(1, 12), st.integers(1, 4), max_size=5), st.integers(0, 30))
def test_fullest_filling(counts, room):
    pieces = [size for size, many in counts.items() for _ in range(many)]
    sums = {0}
    for size in pieces:
        sums |= {x + size for x in sums if x + size <= room}
    waste, taken = packing.fullest(sorted(counts), counts, room)
    assert waste == room - max(sums) == room - sum(taken) and all(taken.count(x) <= counts[x] for x in taken)


@given(st.lists(st.integers(300, 499), min_size=300, max_size=400))
@settings(max_examples=10, deadline=None)
def test_plans_are_never_worse_than_best_fit(sizes):
    counts = {x: sizes.count(x) for x in set(sizes)}
    made = packing.plan(counts, 1024)
    assert sum(many for _, many in made) <= sum(many for _, many in packing.best_fit(counts, 1024))
    assert sorted(x for lengths, many in made for x in lengths * many) == sorted(sizes)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory_bytes", [0, 1 << 20])
def test_encoding_by_parts(tokenizers, name, memory_bytes):
    path = os.path.join(tokenizers, name)
    encoder, library = TextEncoder(path, memory_bytes), Tokenizer.from_file(path)

    @given(st.lists(st.text(" \n\t\0\x01aB'é1.\u3000", max_size=30) | st.none(), max_size=20))
    @settings(deadline=None)
    def same(texts):
        expected = [library.encode(x or "", add_special_tokens=False).ids for x in texts]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected

    same()


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert token_files.decode_ids(*token_files.encode_ids(ids), len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("files", [1, 4])
def test_token_files(spark, documents, odd_rows, prose, tokenizers, files):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = dict(x for x in odd_rows if x[0] not in (None, 5)) | {-k: prose(k) for k in range(1, 40)}
    index, by_rank = token_files.write_token_files(spark, documents(list(texts.items())), path, run_dir(spark, "test"), files=files)
    start = 0
    for row in sorted(token_files.read_token_files(spark, index, by_rank).collect()):
        ids = ids_of(path, texts.pop(row["doc_id"]))
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not texts


def test_archived_pages(spark):
    large, tie = "<p>é</p>" * 40, "y" * 100
    pages = [(1, "http://a.test/", large), (2, "http://b.test/ x", large), (3, None, None), (4, "u", None), (5, "u", tie), (6, "u", tie[:99]), (7, "u", tie[:99]),
             (0, "u", tie), (None, "u", large), (8, "u", "WARC/1.0\r\n\r\n" * 3)]
    found = warc_normalise.archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    revisits = {2: 1, 5: 0}
    want = [(p, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if p in revisits else "response", revisits.get(p)) for p, _, h in pages]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert warc_normalise.archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_archive_of_one_stream_is_taken_apart():
    records = [warc_normalise.record_bytes({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:x:{k}>"}, b"WARC/1.0\r\n\r\n" * k) for k in range(4)]
    archive, index = io.BytesIO(), io.BytesIO()
    assert warc_normalise.normalise(io.BytesIO(gzip.compress(b"".join(records))), archive, index) == 4
    for line, record in zip(index.getvalue().splitlines(), records, strict=True):
        entry = json.loads(line)
        assert gzip.decompress(archive.getvalue()[entry["offset"]:entry["offset"] + entry["length"]]) == record
    broken = gzip.compress(b"".join(records), mtime=0)[:-20]
    assert warc_normalise.normalise(io.BytesIO(broken), io.BytesIO(), io.BytesIO()) < 5


def test_unreadable_storage_is_an_error():
    class Failing(io.BytesIO):
        def read(self, *size):
            if self.tell() > 1000:
                raise OSError("storage does not answer")
            return super().read(min(500, *size))

    rng = np.random.default_rng(5)
    archive = gzip.compress(b"".join(warc_normalise.record_bytes({"WARC-Type": "resource"}, rng.bytes(400)) for _ in range(20)))
    with pytest.raises(OSError, match="does not answer"):
        warc_normalise.normalise(Failing(archive), io.BytesIO(), io.BytesIO())


def test_records_after_a_malformed_one_are_kept():
    good = [warc_normalise.record_bytes({"WARC-Record-ID": f"<urn:x:{k}>"}, b"text") for k in range(3)]
    # Deliberately corrupted for the test: a length that is no number, and bytes that belong to no record.
    bad = [good[0].replace(b"Length: 4", b"Length: four"), b"no record\r\n"]
    archive = gzip.compress(b"".join([good[0], bad[0], good[1], bad[1], good[2]]))
    index = io.BytesIO()
    assert warc_normalise.normalise(io.BytesIO(archive), io.BytesIO(), index) == 3
    assert [json.loads(x)["id"] for x in index.getvalue().splitlines()] == ["<urn:x:0>", "<urn:x:1>", "<urn:x:2>"]


def test_missing_records_are_an_error(spark, tmp_path):
    path = tmp_path / "short.warc.gz"
    path.write_bytes(gzip.compress(warc_normalise.record_bytes({"WARC-Type": "resource"}, b"text")))
    archives = spark.createDataFrame([(str(path), 2)], "path string, records long")
    with pytest.raises(Exception, match="read 1 records of 2"):
        warc_normalise.normalise_archives(archives, run_dir(spark, "test")).collect()
