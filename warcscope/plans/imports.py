"""Loads a collection from delimited files, and says what became of each row."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warcscope.operators.integrity import TABLE_KEYS, keep_first_in_place
from warcscope.sources.imports import read_fields, typed_rows
from warcscope.sources.tables import CONTENT_SCHEMA, SCORES_SCHEMA, VOCAB_SCHEMA, WEBPAGES_SCHEMA

#: Table, its columns, and the separator of its files.
FILES = {"webpages": (WEBPAGES_SCHEMA, ","), "content": (CONTENT_SCHEMA, ","), "scores": (SCORES_SCHEMA, ","), "vocab": (VOCAB_SCHEMA, "\t")}


def import_collection_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the files under ``folder/<table>`` into typed Parquet tables ``out/loaded/<table>``.

    Rejected rows go to ``out/rejected/<table>`` with ``reason`` ('mistyped' or 'duplicate'),
    the column at fault and all fields as they were read. Returns one row per table with the
    rows read, mistyped, rejected as duplicates and loaded, and the characters of all loaded text.
    """
    reports = []
    for name, (schema, separator) in FILES.items():
        fields = read_fields(spark, os.path.join(folder, name), schema.fieldNames(), separator)
        typed_rows(fields, schema).write.parquet(f"{out}/read/{name}")
        read = spark.read.parquet(f"{out}/read/{name}")
        wrong = read.filter("column_name is not null").select(F.lit("mistyped").alias("reason"), "column_name", "fields")
        read.filter("column_name is null").select("row.*").write.parquet(f"{out}/typed/{name}")
        kept, again = keep_first_in_place(spark.read.parquet(f"{out}/typed/{name}"), *TABLE_KEYS[name])
        kept.write.parquet(f"{out}/loaded/{name}")
        as_read = F.array(*[F.col(x).cast("string") for x in schema.fieldNames()])
        again = again.select("reason", F.lit(None).cast("string").alias("column_name"), as_read.alias("fields"))
        wrong.unionByName(again).write.parquet(f"{out}/rejected/{name}")
        loaded, rejected = spark.read.parquet(f"{out}/loaded/{name}"), spark.read.parquet(f"{out}/rejected/{name}")
        texts = [F.length(f.name) for f in schema if isinstance(f.dataType, T.StringType)]
        rows = loaded.select(F.lit("loaded").alias("reason"), reduce(lambda a, b: a + b, texts).cast("long").alias("chars")).unionByName(
            rejected.select("reason", F.lit(0).cast("long").alias("chars")))
        reports.append(rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("read_rows"),
                                *[F.count_if(F.col("reason") == x).alias(f"{y}_rows") for x, y in
                                  (("mistyped", "mistyped"), ("duplicate", "duplicate"), ("loaded", "loaded"))],
                                F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("characters")))
    return reduce(DataFrame.unionByName, reports)
