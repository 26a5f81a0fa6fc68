"""Places of rows in an order that no single task could sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their `place` in their `tree`, from 0, and `width`, the rows of
    that tree. A tree of any size is sorted in many parts, which are then counted."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = ordered.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33)).checkpoint()
    parts = ordered.groupBy("tree", "_part").agg(F.min("_id").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("_part")) - F.col("n")
    parts = parts.select("_part", F.col("tree").alias("_tree"), (before - F.col("first")).alias("_shift"), F.sum("n").over(whole).alias("width"))
    shifted = ordered.alias("o").join(parts.alias("p"), F.expr("o._part = p._part and o.tree <=> p._tree"))
    return shifted.select(*(F.col(f"o.{c}") for c in rows.columns), (F.col("_id") + F.col("_shift")).alias("place"), "width")
