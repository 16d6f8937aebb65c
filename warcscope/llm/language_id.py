"""Language identification by compression.

A text packs best with a dictionary of its own language. Each language has some
dictionaries of raw text, taken from labelled documents; a text is cut into blocks
so that its own repetitions don't hide the dictionaries' effect, every block is
compressed with each dictionary, and the language with the smallest total wins.
A narrow win is reported as not ``confident``.

Texts that are null, empty or without a letter get ``und``. Repeated rows are
judged alike. Without any labelled text every text gets ``und``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 4096


def learn_dictionaries(docs: DataFrame, each: int = 3, size: int = 100_000, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "lang") -> dict[str, list[bytes]]:
    """``each`` dictionaries of about ``size`` bytes for every label, from a bounded
    sample of the labelled texts: the beginnings (1,000 characters) of those whose ids hash lowest.
    Texts under 200 characters only count where a label has too few longer ones."""
    wanted = math.ceil(each * size / 500)
    short = F.length(text_column) < 200
    labelled = (docs.filter(F.col(label_column).isNotNull() & (F.length(text_column) > 0))
                .select(F.col(label_column).cast("string").alias("label"), F.substring(text_column, 1, 1000).alias("text"), short.alias("short"),
                        F.concat(short.cast("string"), F.col(label_column).cast("string")).alias("pool"),
                        F.xxhash64(id_column, F.lit("dictionary")).alias("draw")))
    # Hashes are spread evenly, so those up to this limit are several times the texts wanted. Only they are ranked.
    counts = labelled.groupBy("pool").agg(F.approx_count_distinct("draw").alias("many")).collect()
    if not counts:
        return {}
    limits = F.create_map(*[F.lit(x) for row in counts
                            for x in (row["pool"], min((1 << 63) - 1, (4 * wanted << 64) // row["many"] - (1 << 63)))])
    ranked = (labelled.filter(F.col("draw") <= limits[F.col("pool")])
              .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("short", "draw", "text"))))
    found: dict[str, list[bytes]] = {}
    for row in ranked.filter(F.col("place") <= wanted).orderBy("label", "place").collect():
        found.setdefault(row["label"], []).append(row["text"].lower().encode())
    return {label: [b"\n".join(dict.fromkeys(texts[k::each]))[:size] for k in range(each)] for label, texts in found.items()}


class Languages:
    """Compressors of one worker for a set of dictionaries."""

    def __init__(self, dictionaries: dict[str, list[bytes]]):
        self.labels = sorted(dictionaries)
        self.packers = []
        for label in self.labels:
            self.packers.append([])
            for raw in dictionaries[label]:
                known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                # Greedy matching also uses short matches, which tell languages apart in short texts.
                way = zstandard.ZstdCompressionParameters.from_level(
                    3, dict_size=len(raw), source_size=BLOCK, strategy=zstandard.STRATEGY_GREEDY, min_match=3,
                    write_content_size=False, write_dict_id=False)
                known.precompute_compress(compression_params=way)
                self.packers[-1].append(zstandard.ZstdCompressor(dict_data=known, compression_params=way))

    def sizes(self, text: str) -> list[float]:
        """Compressed size for each label. Short texts try every dictionary, long ones take turns."""
        data = text.lower().encode()
        blocks = [data[k:k + BLOCK] for k in range(0, len(data), BLOCK)]
        turns = len(self.packers[0])
        return [sum(len(x.compress(blocks[0])) for x in own) / turns + sum(len(own[k % turns].compress(b)) for k, b in enumerate(blocks[1:]))
                for own in self.packers]

    def predict(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """Label, score from 0 to 1, and whether the next best label is further off than ``margin``."""
        if not self.labels or not text or not any(map(str.isalpha, text)):
            return "und", 0.0, False
        sizes = self.sizes(text)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        # Sizes are bytes, so a lead of one byte makes a language a few times likelier.
        score = 1 / sum(math.exp(min(0.0, sizes[best] - x)) for x in sizes)
        second = min((x for k, x in enumerate(sizes) if k != best), default=math.inf)
        return self.labels[best], score, second - sizes[best] > margin * sizes[best]


def predict_languages(spark: SparkSession, docs: DataFrame, dictionaries: dict[str, list[bytes]], margin: float = 0.01,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` and ``confident``."""
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()
    known = spark.sparkContext.broadcast(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = Languages(known.value)
        for batch in batches:
            rows = [languages.predict(x.as_py(), margin) for x in batch.column("text")]
            labels, scores, sure = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(sure, pa.bool_())], ["id", "lang_pred", "score", "confident"])

    return frame.mapInArrow(predict, f"id {kind}, lang_pred string, score double, confident boolean").withColumnRenamed("id", id_column)


def fold(column: str, folds: int) -> Column:
    """A fixed fold number for each id: the CRC-32 of its digits modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
