"""Stage snapshots and report bundles written as Parquet folders.

A snapshot counts as complete only when Spark's commit marker ``_SUCCESS`` is present, so a run
stopped while writing is never mistaken for a finished stage. Reports can also be published as versions:
the list of contents is written last, and the newest version that has one is the current one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
CONTENTS = "contents"
#: Folders that a task writes side by side; only beyond that many does Spark sort its rows by folder.
OPEN_FOLDERS = 32


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def snapshot_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, SUCCESS_MARKER))


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage, replacing any earlier attempt at the same path."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if not partition_by:
        writer.parquet(path)
        return
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, max(OPEN_FOLDERS, int(before)))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(key, before)


def read_snapshot(spark: SparkSession, path: str, stage: str = "stage") -> DataFrame:
    """Read a complete snapshot; fail if the upstream stage is absent or unfinished."""
    if not snapshot_complete(spark, path):
        raise FileNotFoundError(f"{stage} snapshot is absent or incomplete at {path}")
    return spark.read.parquet(path)


def write_reports(bundle: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named report table to its own folder under ``root``; returns name -> path."""
    paths = {}
    for name, df in bundle.items():
        path = os.path.join(root, name)
        df.write.mode("overwrite").format(fmt).save(path)
        paths[name] = path
    return paths


def _names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what lies in a folder; none if it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest version that was published completely."""
    for name in reversed(_names(spark, root)):
        if snapshot_complete(spark, os.path.join(root, name, CONTENTS)):
            return os.path.join(root, name)
    return None


def publish(spark: SparkSession, bundle: dict[str, DataFrame], root: str) -> DataFrame:
    """Write all reports as one new version under ``root``; returns its contents (ordinal, report, rows).

    Readers see the version before it until all reports and the contents are there, so a run that stops midway changes
    nothing for them. Earlier versions stay readable.
    """
    names = _names(spark, root)
    version = os.path.join(root, f"{int(names[-1].split('-')[0]) + 1 if names else 1:09d}-{uuid.uuid4().hex[:8]}")
    contents = None
    for at, (name, path) in enumerate(write_reports(bundle, version).items()):
        size = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(at).cast("long").alias("ordinal"), F.lit(name).alias("report"), "rows")
        contents = size if contents is None else contents.unionByName(size)
    write_snapshot(contents.coalesce(1), os.path.join(version, CONTENTS))
    return spark.read.parquet(os.path.join(version, CONTENTS)).orderBy("ordinal")


def read_published(spark: SparkSession, root: str, report: str = CONTENTS) -> DataFrame:
    """A report of the current version, or its list of contents."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(os.path.join(version, report))
