"""Collection tables: schemas, Parquet reads, headerless CSV and clustered layout."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.sources.imports import read_fields

WEBPAGES_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("crawl_date", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
])
CONTENT_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("extract_date", T.LongType()),
])
SCORES_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("qid", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("suggest_date", T.LongType()),
])
VOCAB_SCHEMA = T.StructType([
    T.StructField("qid", T.StringType()),
    T.StructField("pref_label", T.StringType()),
])
READER_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("crawl_date", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("reader", T.StringType()),
    T.StructField("extract_date", T.LongType()),
])

# Stored table name -> schema of the collection table it holds.
COLLECTION_SCHEMAS = {
    "webpages": WEBPAGES_SCHEMA,
    "page_content": CONTENT_SCHEMA,
    "scores": SCORES_SCHEMA,
    "vocab": VOCAB_SCHEMA,
}

# CSV dialect that round-trips quotes, newlines, commas, backslashes, outer
# spaces and empty strings against nulls.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "quoteAll": "false",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the collection under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV part files; ``mode="append"`` adds files and rewrites none."""
    # A text that reads like the null mark gets one more backslash.
    texts = {f.name: F.when(F.col(f.name).rlike(r"^\\+N$"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
             for f in df.schema if isinstance(f.dataType, T.StringType)}
    writer = df.withColumns(texts).write.mode(mode)
    for key, value in CSV_OPTIONS.items():
        if key != "multiLine":
            writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless CSV read by position into ``schema`` with the same dialect."""
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        if key not in ("quoteAll", "emptyValue"):
            reader = reader.option(key, value)
    # An empty quoted field reads back as the empty string, not null.
    df = reader.option("emptyValue", "").csv(path)
    return df.withColumns({f.name: F.when(F.col(f.name).rlike(r"^\\{2,}N$"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name))
                           for f in schema if isinstance(f.dataType, T.StringType)})


def read_vocab_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated vocabulary file of ``qid, pref_label``; fields may be quoted."""
    return read_fields(spark, path, VOCAB_SCHEMA.fieldNames(), "\t")


def write_clustered(df: DataFrame, path: str, by: list[str], rows_per_file: int = 1_000_000,
                    mode: str = "overwrite") -> None:
    """Write ``df`` range-partitioned and sorted by ``by`` so each file covers a
    narrow key range and Parquet min/max statistics skip files on selective reads.
    A second column splits the rows of a frequent key over several files.
    Nulls sort first and are kept."""
    n = max(1, math.ceil(df.count() / rows_per_file))
    (df.repartitionByRange(n, *by).sortWithinPartitions(*by)
       .write.mode(mode).parquet(path))


def save_tables(tables: dict[str, DataFrame], root: str, mode: str = "overwrite") -> None:
    """Persist named tables as ``<root>/<name>.parquet``."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(table_path(root, name))


def open_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Read stored tables and register each as a temp view for ad hoc SQL."""
    out = {}
    for name in names:
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out
