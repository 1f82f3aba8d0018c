"""Dealing documents into shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone. When a shard is appended, a
document either stays or moves into the new shard, and no table of ring positions is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together; a shard with more is numbered in several parts.
ROWS_PER_PART = 100_000


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key among ``shards`` shards (Lamping and Veach, 2014)."""
    state = keys.astype(np.uint64)
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        with np.errstate(over="ignore"):
            state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = (1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = np.minimum((shard[moving] + 1) * chance, float(1 << 62)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_column(key: str, shards: int):
    """The shard of each row by the hash of column ``key``; null is a key like any other."""
    @F.pandas_udf("int")
    def deal(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(hashes.to_numpy(), shards).astype(np.int32))

    return deal(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1), ``slot`` and ``grown_shard`` (with one more shard).

    ``slot`` numbers the rows of a shard from 0 without gaps, whatever the order of the input; equal keys
    are numbered next to each other. Existing columns of these names are replaced. Null keys share a shard.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot", "grown_shard")]
    parts = max(1, docs.count() // (shards * rows_per_part))
    part = F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(parts)).cast("int")
    rows = docs.select(F.struct(*[f"`{c}`" for c in names]).alias("row"), F.col(key).alias("key"), part.alias("part"),
                       shard_column(key, shards).alias("shard"), shard_column(key, shards + 1).alias("grown_shard"))
    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).select(
        "row.*", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
