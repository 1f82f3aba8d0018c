"""Connected components of a link table, computed by alternating star contractions.

The links never leave the executors. Each round replaces a link by one to the smallest neighbour seen
so far, first for the larger neighbours of every node and then for the smaller ones, so a component
turns into a star around its smallest node after a few rounds. A node's smallest neighbour is found by
an aggregate with map-side combine, so a node with very many links is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_dir


def store(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder and read from there by every later use."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (u, v: bigint) to (node, root): every linked node with the smallest node it can reach.

    Nodes without a link to another node are absent; rows with a null end or equal ends are ignored.
    An empty link table gives an empty result.
    """
    edges = store(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .filter("u IS NOT NULL AND v IS NOT NULL AND u <> v").distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (both.filter("v > u").join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.u", "e.v")
        edges = store(smaller.filter("u <> v").distinct())
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
