"""Folders that grow by runs: each run writes a folder of its own and publishes it at its end.

Publishing creates one small file. Readers see published runs only, so a run that stops
half-way leaves nothing to repair. One writer at a time is assumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DONE = "_PUBLISHED"


def published_runs(spark: SparkSession, store: str) -> list[str]:
    """Folders of the published runs, oldest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "run-*", DONE))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(x.getPath().getParent().toString() for x in found or [])


def new_run(spark: SparkSession, store: str) -> str:
    """The folder for the next run."""
    return os.path.join(store, f"run-{len(published_runs(spark, store)):06d}-{uuid.uuid4().hex}")


def publish(spark: SparkSession, run: str) -> None:
    mark = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(run, DONE))
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
