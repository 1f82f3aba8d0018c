"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_KEY = "spark.cohortlens.outputRoot"


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC, zone-less time handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoints written to cut lineage are removed by Spark once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; raises if none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Where jobs write stage snapshots and reports: the configured root, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "cohortlens-output")


def cut_lineage(df: DataFrame, cache: bool = True) -> DataFrame:
    """A reliably checkpointed, cached copy of ``df`` whose plan no longer carries its lineage.

    Iterative jobs (Newton steps) then plan and run against a small stored table; a lost executor
    re-reads the checkpoint files in the shared folder instead of recomputing the stage chain. The
    input is cached while the checkpoint is written, so it is computed once. With ``cache`` the result
    is also kept in memory (release it with ``unpersist()``); without, each use reads the stored files.
    """
    checkpoint_dir(df.sparkSession)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = source.checkpoint(eager=True)
    finally:
        source.unpersist()
    return stored.persist(StorageLevel.MEMORY_AND_DISK) if cache else stored
