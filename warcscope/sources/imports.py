"""Headerless CSV and TSV files as typed tables, with a reason for each row that doesn't fit.

Fields are read as text first, exactly as written, and only then given their type: a value
that is no number doesn't turn into a null, but rejects its row as ``mistyped``. Rows that
are well typed are held to one per key.

A quoted field may hold line breaks, so a file can only be read from its start, by one task.
Collections come in many files; one very large file is better cut into parts before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = r"^[+-]?[0-9]{1,19}$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_fields(spark: SparkSession, path: str, names: list[str], separator: str = ",") -> DataFrame:
    """All fields of headerless files as text. Quotes around a field go, doubled quotes inside
    become single ones, and everything else stays: outer spaces, backslashes, line breaks."""
    schema = T.StructType([T.StructField(x, T.StringType()) for x in names])
    options = {"sep": separator, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}
    return spark.read.schema(schema).options(**options).csv(path).fillna("")


def typed(name: str, kind: T.DataType) -> Column:
    """The field as ``kind``; null if it doesn't hold such a value. Doubles are finite."""
    if isinstance(kind, T.StringType):
        return F.col(name)
    if isinstance(kind, T.DoubleType):
        value = F.col(name).try_cast(kind)
        return F.when(F.col(name).rlike(NUMBER) & (F.abs(value) < float("inf")), value)
    return F.when(F.col(name).rlike(WHOLE), F.col(name).try_cast(kind))


def typed_rows(fields: DataFrame, schema: T.StructType) -> DataFrame:
    """Per row ``fields`` as read, ``row`` with typed values, and ``column_name``: the first column whose value
    has the wrong type, null if all fit. ``fields`` is kept only for rows that don't."""
    wrong = F.coalesce(*[F.when(typed(f.name, f.dataType).isNull(), F.lit(f.name)) for f in schema])
    values = F.struct(*[typed(f.name, f.dataType).alias(f.name) for f in schema])
    return (fields.withColumn("column_name", wrong)
                  .select(F.when(F.col("column_name").isNotNull(), F.array(*schema.fieldNames())).alias("fields"),
                          F.when(F.col("column_name").isNull(), values).alias("row"), "column_name"))
