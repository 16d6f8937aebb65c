"""Jobs over stored archive files: scan into captures and validate each file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcscope.session import run_dir
from warcscope.sources import archives as AR
from warcscope.sources import capture_index as CI
from warcscope.sources import site_archives as SA
from warcscope.sources.tables import read_table


def scan_collection(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Scan files once into ``out/scan`` (records and per-file rows): those with ``content`` from
    the table, others from their path.

    Files ending early or unreadable are written to ``out/ended_early`` with
    their path and error.
    """
    path = os.path.join(out, "scan")
    AR.scan(files).write.mode("overwrite").parquet(path)
    scan = spark.read.parquet(path)
    (scan.filter((F.col("kind") == "file") & ~F.col("complete"))
         .select("path", "records", "error").write.mode("overwrite").parquet(os.path.join(out, "ended_early")))
    return scan


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """One row per complete HTTP capture of the stored WARC and ARC files."""
    out = run_dir(spark, "read_archives")
    return AR.captures_of(scan_collection(spark, read_table(spark, root, "archive_files"), out))


def archive_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stored file: records read, captures, clean end and emptiness."""
    out = run_dir(spark, "archive_file_report")
    files = read_table(spark, root, "archive_files")
    return AR.file_report(scan_collection(spark, files, out), files)


def archive_capture_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each capture of the stored archive files lies, stored in order of URL and time."""
    return CI.store_index(read_table(spark, root, "archive_files"), run_dir(spark, "archive_capture_index"))


def export_site_archives(spark: SparkSession, root: str) -> DataFrame:
    """The captures of the stored archive files, read back from new WARC files of one site each."""
    folder = run_dir(spark, "export_site_archives")
    SA.export_sites(read_table(spark, root, "archive_files"), folder)
    return SA.exported_captures(spark, folder)
