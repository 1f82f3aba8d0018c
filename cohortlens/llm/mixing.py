"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all rates that meet the targets, the ones closest to
taking every word once (by relative entropy) are exponentials of one multiplier for each source, which
Newton steps on the convex dual find. A source's documents enter the dual only through their total size,
so that sum is built where the rows are, and each step then touches one row for each source.

Rates become whole copies by an even spread along the documents' sizes: the document at place p of its
source is taken ``floor(rate*(p+1) + 1/2) - floor(rate*p + 1/2)`` times. As neighbours are of like size, the
words taken differ from the target by no more than the source's longest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import store

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
NEWTON_STEPS = 80
#: Parts in which the documents of one source and size are numbered.
PARTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size, one row for each source) with the words that the mix should take of each.

    The targets share all words in proportion to ``weights``, repeated along the sources in code-point order
    with null last. None is above ``most`` times its source; the excess goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)).withColumn(
        "ceiling", F.col("source_size") * most)
    # Sources reach their ceilings in the order of ceiling by weight. The level is what a unit of weight
    # gets once those before a source are at their ceilings and this one is the first that is not.
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("ceiling").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("ceiling") / F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least(F.col("ceiling").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).select(
        "source", "source_size", "target")


def balanced_rate(size: str, target: str, most: int = MOST_COPIES, steps: int = NEWTON_STEPS) -> Column:
    """exp(multiplier) that minimises ``size * exp(m) - target * m``, by Newton steps from m = 0; 0 for no target."""
    wanted = F.col(target) / F.col(size)
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0),
                             lambda m, _: m - F.lit(1.0) + wanted * F.exp(-m))
    return F.when((F.col(size) > 0) & (F.col(target) > 0), F.least(F.exp(multiplier), F.lit(float(most)))).otherwise(0.0)


def _sized(docs: DataFrame, key: Column, text_col: str, source_col: str, parts: int, *carried: Column) -> DataFrame:
    """key, source, size in words, part, and the carried columns."""
    return docs.select(key.alias("key"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                       F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part"), *carried)


def _with_copies(rows: DataFrame, sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``rows`` with source_size, target, rate and copies. ``sized`` has the same key, source, size and part, stored."""
    groups = sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    by_size = groups.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most)
    targets = targets.withColumn("rate", balanced_rate("source_size", "target", most)).withColumnRenamed("source", "of_source")
    earlier = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    size_starts = by_size.select(F.col("source").alias("s"), F.col("size").alias("z"), F.sum("n").over(earlier).alias("size_start"))
    inner = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (groups.withColumn("part_start", F.sum("n").over(inner))
              .join(size_starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
              .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
              .select(F.struct("source", "size", "part").alias("group"), "source_size", "target", "rate",
                      (F.coalesce("size_start", F.lit(0)) + F.coalesce("part_start", F.lit(0))).alias("start")))
    # Numbering and join share one key, so the rows are shuffled once.
    place = F.row_number().over(Window.partitionBy("group").orderBy("key")) - 1
    placed = rows.withColumn("group", F.struct("source", "size", "part")).withColumn("place", place).join(starts, "group")
    at, rate = F.col("start") + F.col("place"), F.col("rate")
    return placed.withColumn("copies", F.floor(rate * (at + 1) + 0.5) - F.floor(rate * at + 0.5))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", parts: int = PARTS) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` in words, ``source_size``, ``target``, ``rate``, ``copies``, ``taken``.

    ``taken`` is ``copies * size``. Null sources form one source; texts without words have size 0. Ties of size
    are ordered by a hash of the id, so reruns agree. An empty table gives an empty result.
    """
    sized = store(_sized(docs, F.col(id_col), text_col, source_col, parts))
    return _with_copies(sized, sized, weights, most).select(
        F.col("key").alias(id_col), "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", parts: int = PARTS) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it has copies, all columns as they are.

    Every row has copies of its own, whether or not its id is null or repeated.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    sized = store(_sized(docs, key, text_col, source_col, parts))
    rows = _sized(docs, key, text_col, source_col, parts, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = _with_copies(rows, sized, weights, most).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
