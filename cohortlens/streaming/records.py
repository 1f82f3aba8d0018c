"""Streaming versions of the record derivations.

Record files arriving in a folder are read as a stream. Row-local flags and final labels need no
state, so flagged rows are appended to a Parquet table by the exactly-once file sink. Monthly counts
keep running state per (month, onset group) with no watermark, so late records of any month are still
counted; the complete result is rewritten on every micro-batch. The repeated-chart flag needs all earlier
charts: each micro-batch joins a history that holds one row a chart, and corrects the records it finds there.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import flag
from cohortlens.operators import clean, labels, periods
from cohortlens.plans import arrivals
from cohortlens.session import checkpoint_dir, output_root
from cohortlens.sources import tables

RECORD_FLAG_COLUMNS = ("row_id", "FLAG_STAGE1_EXTREME", "FLAG_STAGE2_NEGATIVE", "FLAG_STAGE2_EXTREME",
                       "FLAG_DELIVERY_TIME_CONFLICT", "FLAG_GESTAT_INCONSISTENT", "LABOR_ONSET_GROUP_FINAL",
                       "DELIVERY_MODE_GROUP_FINAL", "COVID_POLICY_PERIOD_FINAL")

#: Each micro-batch costs some seconds whatever it holds, so small files are taken together.
BATCH_BYTES = 1 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A folder streams as it is; a single file is turned into a one-file glob, since file streams list folders."""
    if _is_dir(spark, path):
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def stream_base(spark: SparkSession, folder: str, name: str, root: str | None = None) -> str:
    """Where a stream keeps its table and progress: the same folder whatever files the input has by now."""
    source = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(root or output_root(spark), "streams", source, name)


def read_record_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The record table as a stream, with the batch table's schema and NaN read as NULL.

    A micro-batch takes the files that have come, up to ``batch_bytes``, but at least one.
    """
    path = tables.table_path(folder, tables.RECORDS)
    schema = tables.read_table(spark, folder, tables.RECORDS).schema
    stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
              .parquet(stream_source_path(spark, path)))
    return tables.nan_as_null(stream)


def flag_and_label(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Row-local quality flags, final labels and the linked period; works on batch and streaming frames."""
    out = records.withColumns({r.name: flag(r.predicate()) for r in clean.QUALITY_RULES})
    out = labels.recode_final(labels.classify_final(out))
    out = periods.link_periods(out, calendar, "delivery_time", "COVID_POLICY_PERIOD_FINAL")
    return out.select(*RECORD_FLAG_COLUMNS)


def static_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar with its ordinals, checkpointed so the streaming plan joins a plain stored table."""
    checkpoint_dir(spark)
    return tables.load_calendar(spark, folder).checkpoint(eager=True)


def stream_record_flags(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Flag and label records as they arrive; each record is appended once to the output table."""
    base = stream_base(spark, folder, "record_flags", root)
    flagged = flag_and_label(read_record_stream(spark, folder), static_calendar(spark, folder))
    query = (flagged.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(base, "checkpoint"))
             .trigger(availableNow=True).start(os.path.join(base, "table")))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(base, "table"))


def monthly_onset_counts(records: DataFrame) -> DataFrame:
    """Births and cesareans per (yyyy-MM of delivery_time, final onset group); NULL times left out."""
    derived = labels.binary_outcomes(labels.recode_final(labels.classify_final(records)), lineage=False)
    return (derived.filter(F.col("delivery_time").isNotNull())
            .groupBy(F.date_format("delivery_time", "yyyy-MM").alias("month"),
                     F.col("LABOR_ONSET_GROUP_FINAL").alias("onset_group"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("CS_BINARY_FINAL") == 1).alias("cs_events"))
            .select("month", "onset_group", F.col("n").cast("long"), F.col("cs_events").cast("long")))


def stream_monthly_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running monthly counts by final onset group, with checkpointed aggregation state."""
    base = stream_base(spark, folder, "monthly_counts", root)
    table = os.path.join(base, "table")

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    counts = monthly_onset_counts(read_record_stream(spark, folder))
    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", os.path.join(base, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table).orderBy("month", F.col("onset_group").asc_nulls_last())


def stream_repeated_charts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every record once, with its repeated-chart flag as all records up to now make it.

    A micro-batch that is run again after a stop replaces what it had written.
    """
    base = stream_base(spark, folder, "repeated_charts", root)
    history = os.path.join(base, "history")

    def flag_batch(batch: DataFrame, batch_id: int) -> None:
        store, arrival = arrivals.ArrivalStore(batch.sparkSession, history), batch_id + 1
        flagged = arrivals.flag_repeated(store, batch, arrival, again=True)
        store.keep("flags", arrival, flagged.select("row_id", arrivals.FLAG), again=True)
        store.commit(arrival)

    records = read_record_stream(spark, folder).select("row_id", "chart")
    query = (records.writeStream.foreachBatch(flag_batch).option("checkpointLocation", os.path.join(base, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    store = arrivals.ArrivalStore(spark, history)
    return arrivals.with_corrections(store, store.read("flags", f"row_id long, {arrivals.FLAG} long")).select("row_id", arrivals.FLAG)
