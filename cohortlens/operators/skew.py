"""Group statistics attached back to member rows, safe under heavily repeated keys.

A placeholder key (or NULL) may hold a large share of all rows. A window partitioned by the key, or a
plain shuffle join on it, would send that whole group to one task. Instead the per-key statistics are
pre-aggregated (map-side combine), keys holding at least ``hot_fraction`` of all rows are broadcast
(at most ``1 / hot_fraction`` of them, so the broadcast is bounded), and the shuffle join for the
remaining keys is also keyed by a hash: of the key for them, of the row id for rows of hot keys, which
therefore spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 1e-4
HOT_MIN_ROWS = 1000
SALT_BUCKETS = 512


def attach_group_stats(df: DataFrame, keys: list[str], stats: dict[str, Column], spread_by: str,
                       count_name: str = "_group_n", hot_fraction: float = HOT_FRACTION,
                       hot_min_rows: int = HOT_MIN_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``count_name`` (rows sharing the row's key, NULL keys grouped together) and ``stats``.

    ``stats`` maps output names to aggregate expressions over the group. ``spread_by`` is a column
    with many distinct values (the row id) used to salt rows of hot keys.
    """
    qkeys = [f"`{k}`" for k in keys]
    aggs = [F.count(F.lit(1)).alias(count_name)] + [expr.alias(name) for name, expr in stats.items()]
    per_key = df.groupBy(*qkeys).agg(*aggs)
    return attach_key_table(df, per_key, keys, count_name, spread_by, how="left", hot_fraction=hot_fraction,
                            hot_min_rows=hot_min_rows, salt_buckets=salt_buckets)


def attach_key_table(df: DataFrame, per_key: DataFrame, keys: list[str], count_name: str, spread_by: str,
                     how: str = "left", hot_fraction: float = HOT_FRACTION, hot_min_rows: int = HOT_MIN_ROWS,
                     salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join a one-row-per-key table to the rows of ``df`` (NULL-safe on ``keys``) without a hot task.

    ``per_key[count_name]`` must hold the number of ``df`` rows of each key; keys at or above the hot
    threshold are broadcast (bounded by ``1 / hot_fraction``) and the rest joined by a salted shuffle.
    ``how`` is ``left`` (keep every row) or ``inner`` (keep rows whose key is in the table).
    """
    total = per_key.agg(F.sum(count_name).alias("_total_rows"))
    threshold = F.greatest(F.lit(hot_min_rows).cast("double"), F.col("_total_rows") * F.lit(hot_fraction))
    graded = per_key.crossJoin(F.broadcast(total)).withColumn("_hot", F.col(count_name) >= threshold).drop("_total_rows")

    stat_names = [c for c in per_key.columns if c not in keys]
    hot = graded.filter("_hot").select(*[F.col(f"`{k}`").alias(f"_hk{i}") for i, k in enumerate(keys)],
                                        *[F.col(f"`{n}`").alias(f"_h_{n}") for n in stat_names], F.lit(True).alias("_is_hot"))
    cold = graded.filter(~F.col("_hot")).select(*[F.col(f"`{k}`").alias(f"_ck{i}") for i, k in enumerate(keys)],
                                                 *[F.col(f"`{n}`").alias(f"_c_{n}") for n in stat_names],
                                                 F.xxhash64(*[F.col(f"`{k}`") for k in keys]).alias("_csalt"), F.lit(True).alias("_is_cold"))

    hot_cond = reduce(lambda a, b: a & b, [F.col(f"`{k}`").eqNullSafe(F.col(f"_hk{i}")) for i, k in enumerate(keys)])
    with_hot = df.join(F.broadcast(hot), hot_cond, "left")
    salt = F.when(F.col("_is_hot").isNotNull(),
                  F.pmod(F.xxhash64(F.col(f"`{spread_by}`")), F.lit(salt_buckets))).otherwise(F.xxhash64(*[F.col(f"`{k}`") for k in keys]))
    with_hot = with_hot.withColumn("_salt", salt)
    cold_cond = reduce(lambda a, b: a & b, [F.col(f"`{k}`").eqNullSafe(F.col(f"_ck{i}")) for i, k in enumerate(keys)])
    # The rows of ``df`` may be wide; a hash table of the narrow keys spares sorting them.
    out = with_hot.join(cold.hint("shuffle_hash"), cold_cond & (F.col("_salt") == F.col("_csalt")), "left")
    if how == "inner":
        out = out.filter(F.col("_is_hot").isNotNull() | F.col("_is_cold").isNotNull())
    elif how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    out = out.withColumns({n: F.coalesce(F.col(f"_h_{n}"), F.col(f"_c_{n}")) for n in stat_names})
    drop = [f"_hk{i}" for i in range(len(keys))] + [f"_ck{i}" for i in range(len(keys))]
    drop += [f"_h_{n}" for n in stat_names] + [f"_c_{n}" for n in stat_names] + ["_salt", "_csalt", "_is_hot", "_is_cold"]
    return out.drop(*drop)
