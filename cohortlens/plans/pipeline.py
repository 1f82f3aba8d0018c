"""Stage snapshots with resume: raw export → interim → candidate → v01 → v02 → v03.

Snapshots live under a folder keyed by a fingerprint of the input files and of the stage rules, so
a changed input never reuses an old stage. A stage is reused only when its commit marker exists; a
stopped run therefore resumes from the last completely written stage and rewrites the rest. Each
stage is built from the previous snapshot read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import __version__, presets
from cohortlens.operators import tabulate
from cohortlens.plans import stages
from cohortlens.session import output_root
from cohortlens.sources import snapshots, tables

STAGE_ORDER = ("interim", "candidate", "v01", "v02", "v03")
STAGE_RULES_VERSION = "2"
#: The counts of period, onset and mode that are written with the last stage.
CUBE = "outcome_cube"
#: The last stage lies in one folder for each period, so that a study of one period reads no other.
PERIOD_FOLDER = "period_folder"


def _period_folder(period: Column) -> Column:
    """A folder name that Spark reads back as the text it is, also for empty or number-like period names."""
    return F.coalesce(F.concat(F.lit("of "), period), F.lit("none"))


def _file_signature(spark: SparkSession, paths: list[str]) -> str:
    """Number and hash of the files under ``paths``: their names, sizes and times, but not their contents.

    Spark lists and hashes them, so the driver holds one row however many files there are.
    """
    for path in paths:
        if not snapshots.path_exists(spark, path):
            raise FileNotFoundError(f"input {path} not found")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("sum")).first()
    return f"{row['n']}:{row['sum']}"


def input_fingerprint(spark: SparkSession, folder: str, names=(tables.RECORDS, tables.CALENDAR)) -> str:
    rules = sorted((k, repr(v)) for k, v in vars(presets).items() if k.isupper())
    sig = [f"cohortlens={__version__}", f"rules={STAGE_RULES_VERSION}", repr(rules)]
    sig.append(_file_signature(spark, [tables.table_path(folder, n) for n in names]))
    return hashlib.sha1("\n".join(sig).encode()).hexdigest()[:16]


class StageStore:
    """Where one input's stage snapshots and job reports are kept."""

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark = spark
        self.folder = folder
        base = root or os.path.join(output_root(spark), "stages")
        self.root = os.path.join(base, input_fingerprint(spark, folder))

    def path(self, stage: str) -> str:
        return os.path.join(self.root, stage)

    def report_dir(self, job: str) -> str:
        return os.path.join(self.root, "reports", job)

    def complete(self, stage: str) -> bool:
        return snapshots.snapshot_complete(self.spark, self.path(stage))

    def read(self, stage: str, period: str | None = None) -> DataFrame:
        """A complete stage; of the last one only the records of ``period``, if one is given."""
        df = snapshots.read_snapshot(self.spark, self.path(stage), stage)
        if period is not None:
            df = df.filter(F.col(PERIOD_FOLDER) == _period_folder(F.lit(period)))
        return df.drop(PERIOD_FOLDER)

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        if stage == "v03":
            snapshots.write_snapshot(df.withColumn(PERIOD_FOLDER, _period_folder(F.col("COVID_POLICY_PERIOD_FINAL"))), self.path(stage), [PERIOD_FOLDER])
        else:
            snapshots.write_snapshot(df, self.path(stage))
        return self.read(stage)

    def write_reports(self, job: str, bundle: dict[str, DataFrame]) -> dict[str, str]:
        return snapshots.write_reports(bundle, self.report_dir(job))


def _builders(store: StageStore) -> dict[str, Callable[[], DataFrame]]:
    spark, folder = store.spark, store.folder
    return {
        "interim": lambda: stages.interim_stage(tables.load_records(spark, folder)),
        "candidate": lambda: stages.candidate_stage(store.read("interim")),
        "v01": lambda: stages.v01_stage(store.read("candidate"), tables.load_calendar(spark, folder)),
        "v02": lambda: stages.v02_stage(store.read("v01")),
        "v03": lambda: stages.v03_stage(store.read("v02"), tables.load_calendar(spark, folder)),
    }


def build_stage(store: StageStore, stage: str) -> DataFrame:
    """Build one stage from its upstream snapshot (which must be complete) and write it; v03 with its outcome cube."""
    df = store.write(stage, _builders(store)[stage]())
    if stage == "v03":
        store.write(CUBE, tabulate.outcome_cube(df).coalesce(1))
    return df


def ensure_stage(store: StageStore, stage: str, on_build: Callable[[str, DataFrame], None] | None = None) -> DataFrame:
    """Reuse complete snapshots up to ``stage``, building the missing ones in order."""
    for name in STAGE_ORDER[: STAGE_ORDER.index(stage) + 1]:
        if store.complete(name):
            continue
        df = build_stage(store, name)
        if on_build is not None:
            on_build(name, df)
    return store.read(stage)


def run_log(store: StageStore) -> DataFrame:
    """Input names, paths and row counts of this run, with the time it was written."""
    spark = store.spark
    parts = []
    for name in (tables.RECORDS, tables.CALENDAR):
        df = tables.read_table(spark, store.folder, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("input"), F.lit(tables.table_path(store.folder, name)).alias("path"), F.col("rows").cast("long")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("logged_at", F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")))


def refresh_all_stages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw export to the final stage in one entry point, resuming from the last complete snapshot."""
    for name in (tables.RECORDS, tables.CALENDAR):
        tables.read_table(spark, folder, name)
    store = StageStore(spark, folder, root)
    v03 = ensure_stage(store, "v03")
    log_path = os.path.join(store.root, "run_log", dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f"))
    run_log(store).write.mode("overwrite").parquet(log_path)
    return v03.select("row_id", "LABOR_ONSET_GROUP_FINAL", "DELIVERY_MODE_GROUP_FINAL", "CS_BINARY_FINAL",
                      "COVID_POLICY_PERIOD_FINAL")
