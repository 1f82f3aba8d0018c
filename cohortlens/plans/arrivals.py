"""Stages kept up to date while record files arrive, one after the other.

Only new files are read. What an arrival must know of earlier records is whether a chart number was there before, so
every arrival leaves a small table of its charts with their counts. From those, its own records are flagged, and each
earlier record whose chart was alone until then is noted as corrected. Reading a stage applies the corrections, so
earlier records are never written again.

Everything that an arrival writes lies in ``<table>/arrival=<n>`` folders, which count once the arrival is committed.
A run that was stopped goes on with the files it had begun, keeps the tables it had finished and writes the others
anew. The same history serves a stream, where an arrival is a micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.numeric import flag
from cohortlens.plans import stages
from cohortlens.sources import snapshots, tables

FLAG = "FLAG_DUPLICATE_CHART"
FILE_SCHEMA = "path string, length long"
CHART_SCHEMA = "key string, n long, row_id long, before long, alone_before long"


class ArrivalStore:
    """Tables written arrival by arrival under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, table: str, arrival: int) -> str:
        return os.path.join(self.root, table, f"arrival={arrival}")

    def committed(self) -> int:
        """How many arrivals are complete."""
        done = 0
        while snapshots.snapshot_complete(self.spark, self.path("committed", done + 1)):
            done += 1
        return done

    def read(self, table: str, schema: str | None = None, until: int | None = None) -> DataFrame:
        """``table`` of the first ``until`` arrivals (all complete ones), with an ``arrival`` column."""
        until = self.committed() if until is None else until
        if not until:
            if schema is None:
                raise FileNotFoundError(f"no complete arrival of {table} under {self.root}")
            return self.spark.createDataFrame([], f"{schema}, arrival int").limit(0)  # known to be empty when it is planned
        return self.spark.read.option("basePath", os.path.join(self.root, table)).parquet(
            *[self.path(table, n) for n in range(1, until + 1)])

    def keep(self, table: str, arrival: int, df: DataFrame, again: bool = False) -> DataFrame:
        """``df`` written as the arrival's part of ``table``; a part that was completely written stays, unless ``again``."""
        path = self.path(table, arrival)
        if again or not snapshots.snapshot_complete(self.spark, path):
            snapshots.write_snapshot(df, path)
        return snapshots.read_snapshot(self.spark, path, table)

    def commit(self, arrival: int) -> None:
        snapshots.write_snapshot(self.spark.range(1), self.path("committed", arrival))


def chart_counts(store: ArrivalStore, new: DataFrame, arrival: int, key: str = P.KEY_COLUMN) -> DataFrame:
    """Per key of the ``new`` records: their number ``n``, how many came ``before``, and the record that was alone before.

    Earlier arrivals take part with one row for each of their keys. NULL is a key like any other. New records and earlier
    keys are grouped together, in one shuffle and without sorting; none of them go through the driver.
    """
    own = new.select(F.col(f"`{key}`").cast("string").alias("key"), F.lit(1).cast("long").alias("_own"), F.col(P.ROW_ID).alias("_own_row"))
    known = store.read("charts", CHART_SCHEMA, until=arrival - 1).select("key", F.col("n").alias("_known"), F.col("row_id").alias("_known_row"))
    met = own.unionByName(known, allowMissingColumns=True).groupBy("key").agg(
        F.sum("_own").alias("n"), F.min("_own_row").alias("row_id"), F.coalesce(F.sum("_known"), F.lit(0)).alias("before"),
        F.min("_known_row").alias("_first"))
    return met.filter("n > 0").select("key", "n", "row_id", "before", F.when(F.col("before") == 1, F.col("_first")).alias("alone_before"))


def flag_repeated(store: ArrivalStore, new: DataFrame, arrival: int, again: bool = False, key: str = P.KEY_COLUMN) -> DataFrame:
    """``new`` with FLAG_DUPLICATE_CHART as of this arrival; the store gets the arrival's charts."""
    charts = store.keep("charts", arrival, chart_counts(store, new, arrival, key), again)
    # Only a chart's single record is looked up, by its id, so a chart of very many records burdens no task.
    alone = charts.filter("n + before = 1").select(F.col("row_id").alias("_row"), F.col("key").alias("_key"))
    same = F.col(P.ROW_ID).eqNullSafe(F.col("_row")) & F.col(f"`{key}`").cast("string").eqNullSafe(F.col("_key"))
    found = new.join(alone.withColumn("_alone", F.lit(True)).hint("shuffle_hash"), same, "left")
    return found.withColumn(FLAG, flag(F.col("_alone").isNull())).drop("_row", "_key", "_alone")


def with_corrections(store: ArrivalStore, records: DataFrame, until: int | None = None) -> DataFrame:
    """``records`` of a table with the flag as it is by now, and ``corrected_by``, the arrival that raised it later."""
    fixes = store.read("charts", CHART_SCHEMA, until).filter("alone_before IS NOT NULL").select(
        F.col("alone_before").alias(P.ROW_ID), F.col("arrival").cast("long").alias("corrected_by"))
    return records.join(fixes, P.ROW_ID, "left").withColumn(FLAG, F.when(F.col("corrected_by").isNotNull(), 1).otherwise(F.col(FLAG)).cast("long"))


def new_files(store: ArrivalStore, folder: str, arrival: int) -> DataFrame:
    """The Parquet files under ``folder`` that no earlier arrival has processed."""
    found = store.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(
        folder).select("path", "length")
    return found.join(store.read("files", FILE_SCHEMA, until=arrival - 1).select("path"), "path", "left_anti")


def refresh(spark: SparkSession, folder: str, calendar: DataFrame, root: str) -> int:
    """Process the record files that have come to ``folder`` since the last call; returns the number of complete arrivals.

    A file is known by its path and must not change once it is there. Without new files nothing happens.
    """
    store = ArrivalStore(spark, root)
    arrival = store.committed() + 1
    # The list is written first, so that a stopped run goes on with the same files.
    if not snapshots.snapshot_complete(spark, store.path("files", arrival)) and new_files(store, folder, arrival).isEmpty():
        return arrival - 1
    files = [r["path"] for r in store.keep("files", arrival, new_files(store, folder, arrival)).select("path").collect()]
    raw = tables.nan_as_null(spark.read.parquet(*files))
    interim = store.keep("interim", arrival, flag_repeated(store, stages.interim_stage(raw, with_duplicate_flag=False), arrival))
    candidate = store.keep("candidate", arrival, stages.candidate_stage(interim))
    v01 = store.keep("v01", arrival, stages.v01_stage(candidate, calendar))
    v02 = store.keep("v02", arrival, stages.v02_stage(v01))
    store.keep("v03", arrival, stages.v03_stage(v02, calendar))
    store.commit(arrival)
    return arrival


def read_stage(spark: SparkSession, root: str, stage: str = "v03", until: int | None = None) -> DataFrame:
    """A stage over all complete arrivals (or the first ``until``), each record as it stands after the last of them."""
    store = ArrivalStore(spark, root)
    until = store.committed() if until is None else until
    return with_corrections(store, store.read(stage, until=until), until)
