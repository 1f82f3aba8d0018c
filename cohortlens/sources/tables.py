"""Reading the raw export tables.

Every reader fails on a missing table. Double columns have NaN turned into NULL on entry, because
NaN compares true against thresholds in Spark, while the cleaning rules treat it as unknown.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from cohortlens import presets
from cohortlens.functions.text import strip_text

RECORDS = "birth_records"
CODEBOOK = "codebook"
SHEET_HEADERS = "sheet_headers"
CALENDAR = "period_calendar"
WORKBOOK_TABLES = (RECORDS, CODEBOOK, CALENDAR, SHEET_HEADERS)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; a missing table is an error naming it."""
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"input table {name!r} not found at {path}") from exc


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column; other columns are untouched."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.col(f"`{field.name}`")
            cols.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def missing_tokens_as_null(df: DataFrame, tokens: Iterable[str] = presets.MISSING_TOKENS) -> DataFrame:
    """In text columns, values equal to a missing token after stripping become NULL; NaN too."""
    tokens = list(tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            cols.append(F.when(~strip_text(c).isin(tokens) | c.isNull(), c).alias(field.name))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record export with NaN read as NULL (text kept as typed)."""
    return nan_as_null(read_table(spark, folder, RECORDS))


def load_text_export(spark: SparkSession, path: str, schema: StructType, tokens: Iterable[str] = presets.MISSING_TOKENS) -> DataFrame:
    """The record export from comma-separated UTF-8 text, with the types of ``schema``.

    Every file starts with a header line of the column names in the order of ``schema``; another header is an
    error. Fields may be quoted, with quotes doubled and line breaks inside. Missing-value tokens, NaN, empty
    text and fields that don't read as their column's type become NULL; other text stays as typed.
    """
    texts = StructType([StructField(f.name, StringType()) for f in schema])
    reader = spark.read.schema(texts).options(
        header=True, enforceSchema=False, multiLine=True, lineSep="\n", quote='"', escape='"', encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST")
    try:
        rows = reader.csv(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"text export not found at {path}") from exc
    typed = [F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).try_cast(f.dataType).alias(f.name) for f in schema]
    return missing_tokens_as_null(rows.select(*typed), tokens)


def load_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record export exactly as stored (NaN kept)."""
    return read_table(spark, folder, RECORDS)


def scan_records(spark: SparkSession, folder: str, tokens: Iterable[str] = presets.MISSING_TOKENS) -> DataFrame:
    """The record export with missing-value tokens and NaN turned into NULL, every row kept."""
    return missing_tokens_as_null(read_table(spark, folder, RECORDS), tokens)


def with_ordinal(df: DataFrame, name: str = "ordinal") -> DataFrame:
    """Number the rows of a small side table in file order, from 0.

    Used only for side tables (calendar, header cells) whose size does not grow with the records.
    """
    tagged = df.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.orderBy("_pos")
    return tagged.withColumn(name, (F.row_number().over(w) - 1).cast("long")).drop("_pos")


def load_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The period calendar with an ``ordinal`` column giving its row order, by file name and then row."""
    calendar = read_table(spark, folder, CALENDAR)
    placed = calendar.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("_pos"))
    return placed.withColumn("ordinal", (F.row_number().over(Window.orderBy("_pos")) - 1).cast("long")).drop("_pos")


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """A calendar kept as UTF-8 CSV: every column text, quoted commas allowed, empty cells as ''."""
    df = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
          .option("encoding", "UTF-8").option("inferSchema", False).csv(path))
    return with_ordinal(df.fillna(""))


def load_workbook(spark: SparkSession, folder: str, names: Iterable[str] = WORKBOOK_TABLES) -> dict[str, DataFrame]:
    """All named tables of the export; any missing one is an error."""
    return {name: read_table(spark, folder, name) for name in names}
