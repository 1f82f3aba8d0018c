"""Deliveries of each mother in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators import labels

UNREGISTERED_CHART = "000000000"


def mother_history(records: DataFrame, unregistered: str = UNREGISTERED_CHART) -> DataFrame:
    """One row per delivery (chart and delivery number) with its place among the mother's deliveries.

    Finds vaginal births after an earlier cesarean that aren't recorded as such, and records with no more
    pregnancies than births. Records without a chart or delivery number, and those under the chart that stands
    for unregistered mothers, belong to no one's history. A delivery without a time has no place, and none
    counts it as earlier. Records are reduced to deliveries before they are ordered.
    """
    derived = labels.binary_outcomes(labels.recode_final(records.filter(F.col("chart") != unregistered).dropna(subset=["parto_no"])),
                                     lineage=False)
    deliveries = derived.groupBy("chart", "parto_no").agg(
        F.countDistinct("baby_no").alias("babies"), F.min("delivery_time").alias("delivered_at"),
        F.max("CS_BINARY_FINAL").alias("cesarean"),
        F.coalesce(F.bool_or(F.col("DELIVERY_MODE_GROUP_FINAL") == "VBAC"), F.lit(False)).alias("_vbac"),
        F.coalesce(F.bool_or(F.col("gravida") <= F.col("para")), F.lit(False)).cast("long").alias("gravida_conflict"))
    order = Window.partitionBy("chart").orderBy(F.col("delivered_at").asc_nulls_last(), "parto_no")
    timed = F.col("delivered_at").isNotNull()
    earlier = F.coalesce(F.max("cesarean").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = deliveries.select(
        "*", F.when(timed, F.row_number().over(order)).cast("long").alias("delivery_no"),
        F.when(timed, F.datediff("delivered_at", F.lag("delivered_at").over(order))).cast("long").alias("interval_days"),
        F.when(timed, earlier).cast("long").alias("after_cesarean"))
    unrecorded = (F.col("after_cesarean") == 1) & (F.col("cesarean") == 0) & ~F.col("_vbac")
    return placed.select("chart", "parto_no", "babies", "delivered_at", "cesarean", "delivery_no", "interval_days", "after_cesarean",
                         F.coalesce(unrecorded, F.lit(False)).cast("long").alias("unrecorded_vbac"), "gravida_conflict")
