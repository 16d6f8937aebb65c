"""Key and not-null rules of the collection tables, as load-time operators.

Every declared column is NOT NULL and every table has a primary key. A load
keeps the first row per key (least date) and rejects the rest, which is how
recrawls of a URL and reruns of the scorer collapse. All operators here are
hash aggregates or joins on the key, so they partition by the key and keep
map-side combining; none sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Table -> (key columns, ordering column that picks the first row per key).
TABLE_KEYS = {
    "webpages": (["hash"], "crawl_date"),
    "content": (["hash"], "extract_date"),
    "scores": (["hash", "qid"], "suggest_date"),
    "vocab": (["qid"], None),
}


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def first_per_key(df: DataFrame, key: list[str], order_by: str | None) -> DataFrame:
    """One row per ``key``: the row with the least ``order_by``.

    Rows tied on ``(key, order_by)`` are identical in these tables, so the least
    struct of the remaining columns is that row. Expressed as a min aggregate it
    combines map-side and needs no per-group sort.
    """
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates(key)
    ordered = ([order_by] if order_by else []) + [c for c in rest if c != order_by]
    return (df.groupBy(*key)
              .agg(F.min(F.struct(*ordered)).alias("_first"))
              .select(*key, *[F.col(f"_first.{c}").alias(c) for c in rest])
              .select(*df.columns))


def keep_first(df: DataFrame, key: list[str], order_by: str | None,
               reject_null_key: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, rejected): one kept row per key, the rest rejected.

    ``rejected`` carries ``reason``: 'null_key' for a null in a key column,
    'duplicate' for every row after the first of its key. Kept plus rejected
    equals the input as a multiset. Keys are page hashes, so groups are small
    and the numbering window sorts only within a key.
    """
    null_key = any_null(key) if reject_null_key else F.lit(False)
    nulls = df.filter(null_key).withColumn("reason", F.lit("null_key"))
    order = [F.col(order_by).asc_nulls_last()] if order_by else []
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in key and c != order_by]
    numbered = (df.filter(~null_key)
                  .withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(*order))))
    kept = numbered.filter(F.col("_rn") == 1).drop("_rn")
    dup = numbered.filter(F.col("_rn") > 1).drop("_rn").withColumn("reason", F.lit("duplicate"))
    return kept, nulls.unionByName(dup)


def keep_first_in_place(df: DataFrame, key: list[str], order_by: str | None) -> tuple[DataFrame, DataFrame]:
    """:func:`keep_first` for rows without null keys, moving only keys when it can.

    A key-only aggregate finds the keys that occur more than once and, for
    each, its first row (least ``order_by``, then Parquet file path and row
    index). The rows are joined to that list and split; while Spark can broadcast
    it, wide columns such as page text are not shuffled. Inputs that are not file
    scans go to :func:`keep_first`.
    """
    try:
        ided = df.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
        ided.schema
    except AnalysisException:  # not a file scan: no row identity to keep
        return keep_first(df, key, order_by, reject_null_key=False)
    order = ([order_by] if order_by else []) + ["_file", "_row"]
    repeated = (ided.groupBy(*key)
                    .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_keep"))
                    .filter(F.col("_n") > 1).select(*key, "_keep"))
    joined = ided.join(repeated, key, "left")
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_keep.{c}") for c in order])
    kept = joined.filter(F.col("_keep").isNull() | same).select(*df.columns)
    rejected = (joined.filter(F.col("_keep").isNotNull() & ~same).select(*df.columns)
                      .withColumn("reason", F.lit("duplicate")))
    return kept, rejected


def conform(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply NOT NULL to every column: (valid, rejected). Empty strings are valid."""
    bad = any_null(df.columns)
    return df.filter(~bad), df.filter(bad)


@dataclass
class Collection:
    """The loaded tables: one row per key, no nulls.

    ``pages_of_domain`` optionally loads the pages of one site with the site
    filter applied before the one-row-per-hash rule, so it reaches the Parquet
    scan. That gives the same rows as filtering loaded pages because a page
    hash is a key of its URL and the site is derived from the URL.
    """

    webpages: DataFrame
    scores: DataFrame
    vocab: DataFrame
    content: DataFrame | None = None
    pages_of_domain: Callable[[str], DataFrame] | None = None


def load_webpages(df: DataFrame) -> DataFrame:
    """Loaded pages: no nulls, one row per hash (least crawl_date)."""
    return first_per_key(df.dropna(how="any"), ["hash"], "crawl_date")


def load_scores(df: DataFrame) -> DataFrame:
    """Loaded scores: no nulls, one row per (hash, qid) (least suggest_date).

    Rows are hash-partitioned on ``hash`` before the per-key minimum, so the
    same shuffle serves the later join to pages on ``hash``. ``min_by`` keeps
    the aggregate buffer fixed-width, so it runs as a hash aggregate.
    """
    rows = df.dropna(how="any")
    return (rows.repartition("hash").groupBy("hash", "qid")
                .agg(F.min_by("score", "suggest_date").alias("score"),
                     F.min("suggest_date").alias("suggest_date"))
                .select(*df.columns))


def load_vocab(df: DataFrame) -> DataFrame:
    """Loaded vocabulary: no nulls, one row per qid."""
    return first_per_key(df.dropna(how="any"), ["qid"], None)


def load_content(df: DataFrame) -> DataFrame:
    """Loaded content: no nulls, one row per hash (least extract_date)."""
    return first_per_key(df.dropna(how="any"), ["hash"], "extract_date")


def orphan_counts(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                  relation: str) -> DataFrame:
    """(relation, orphan_keys, orphan_rows) for child keys with no equal parent key.

    The child is pre-aggregated to one row per key before the anti-join, so the
    join moves distinct keys only.
    """
    keys = (child.filter(F.col(child_key).isNotNull())
                 .groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows")))
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    orphans = keys.join(parents, "_k", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_keys"),
                       F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows")) \
                  .select(F.lit(relation).alias("relation"), "orphan_keys", "orphan_rows")
