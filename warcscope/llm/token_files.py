"""Token-id files: ids by frequency rank in byte-aligned variable-length coding.

Ids are renumbered by how often the collection uses them, so that frequent ones
need one byte. Of each id the low bytes are stored, and apart from them control
bytes that say how many bytes each of four ids has; a table gives numpy the
layout for every control byte at once. Documents follow each other in ascending
order of their ids through all files, and an index tells where each file begins.

A file holds blocks: three 64-bit numbers (documents, ids, data bytes), the
documents' ids (64 bits; a flag byte each tells nulls), their lengths (64 bits),
control bytes, data bytes. All numbers are little-endian.

Null and empty texts have only the end mark. Repeated rows are written one by
one; documents with a null id come first. An empty table gives no file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warcscope.llm.tokens import text_encoder
from warcscope.llm.words import slices
from warcscope.session import run_dir

#: For each control byte, which of 4 x 4 bytes are stored.
LAYOUTS = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
_BLOCK = 1 << 20


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    size = (ids > 0xFF).astype(np.uint8) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = size
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= size[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``encode_ids`` was given."""
    stored = LAYOUTS[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    full = np.zeros((count, 4), np.uint8)
    full[stored] = np.frombuffer(data, np.uint8)
    return full.view("<u4").ravel()


def write_block(out, docs: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    control, data = encode_ids(ids)
    out.write(np.array([len(docs), len(ids), len(data)], "<i8").tobytes())
    out.write(np.array([x or 0 for x in docs], "<i8").tobytes())
    out.write(bytes(x is None for x in docs))
    out.write(np.array(lengths, "<i8").tobytes())
    out.write(control)
    out.write(data)


def read_blocks(file) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Documents' ids, their lengths, and token ranks, block by block."""
    while head := file.read(24):
        docs, count, size = np.frombuffer(head, "<i8").tolist()
        names = np.frombuffer(file.read(8 * docs), "<i8").tolist()
        unknown = file.read(docs)
        lengths = np.frombuffer(file.read(8 * docs), "<i8")
        control = file.read(-(-count // 4))
        yield [None if u else x for x, u in zip(names, unknown)], lengths, decode_ids(control, file.read(size), count)


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, files: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, np.ndarray]:
    """Write the files to ``folder``. Returns their index (``path``, ``documents``,
    ``tokens``, and ``start``, the number of ids in earlier files) and the token id of
    each rank. Only files in the index count: a task that failed may leave others."""
    frame = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        encoder = text_encoder(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids = [np.frombuffer(x + end, "<u4") for x in encoder.encode(batch.column("text").to_pylist())]
            small = all(x.max() < 1 << 16 for x in ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([2 if small else 4] * len(ids), pa.int32()),
                 pa.array([x.astype("<u2" if small else "<u4").tobytes() for x in ids], pa.binary())], ["id", "width", "tokens"])

    def ids_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(x.as_py(), f"<u{w}") for x, w in zip(batch.column("tokens"), batch.column("width").to_pylist())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                new = np.bincount(np.concatenate(ids_of(batch.slice(k, 256))))
                total = np.pad(total, (0, max(0, len(new) - len(total))))
                total[:len(new)] += new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "times"])

    path = run_dir(spark, "token_files")
    frame.mapInArrow(tokenise, "id long, width int, tokens binary").write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    counts = tokens.mapInArrow(count, "token long, times long").groupBy("token").agg(F.sum("times").alias("times"))
    by_rank = np.array([row["token"] for row in counts.orderBy(F.desc("times"), "token").collect()], np.uint32)
    rank_of = np.zeros(int(by_rank.max()) + 1 if len(by_rank) else 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    files = files or max(1, tokens.rdd.getNumPartitions())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, first, n_docs, n_tokens = f"{uuid.uuid4().hex}.ids", None, 0, 0
        out, docs, held, size = None, [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("id").to_pylist(), ids_of(batch)):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out, first = store.open_output_stream(f"{base}/{name}"), doc
                docs.append(doc)
                held.append(ids)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
                size += len(ids)
                if size > _BLOCK:
                    write_block(out, docs, list(map(len, held)), ranks.value[np.concatenate(held)])
                    docs, held, size = [], [], 0
        if out is not None:
            if held:
                write_block(out, docs, list(map(len, held)), ranks.value[np.concatenate(held)])
            out.close()
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.int64()), "path": [f"{folder}/{name}"],
                                              "documents": [n_docs], "tokens": [n_tokens]})

    dealt = tokens.repartitionByRange(files, "id").sortWithinPartitions("id")
    dealt.mapInArrow(write, "first long, path string, documents long, tokens long").write.parquet(f"{path}-index")
    index = spark.read.parquet(f"{path}-index")
    before = F.sum("tokens").over(Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1))
    return index.select("path", "documents", "tokens", F.coalesce(before, F.lit(0)).alias("start")), by_rank


def read_token_files(spark: SparkSession, index: DataFrame, by_rank: np.ndarray, id_column: str = "doc_id") -> DataFrame:
    """One row per document, from the files: its id, ``start`` (ids before it in all
    files), ``n_tokens`` and ``ids_crc32``, over its ids as 32-bit numbers."""
    tokens = spark.sparkContext.broadcast(by_rank.astype("<u4"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, base = fs.FileSystem.from_uri(path)
                with store.open_input_stream(base) as file:
                    for docs, lengths, ranks in read_blocks(file):
                        ids, ends = tokens.value[ranks], np.cumsum(lengths)
                        sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(start + ends - lengths),
                                                          pa.array(lengths), pa.array(sums, pa.int64())],
                                                         [id_column, "start", "n_tokens", "ids_crc32"])
                        start += int(ends[-1])

    files = max(1, index.count())
    return index.repartition(files, "path").mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids_crc32 long")
