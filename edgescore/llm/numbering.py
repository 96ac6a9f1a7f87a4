"""Numbering the rows of a table in a global order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgescore.plans.workspace import run_folder, write_table

_PLACE_BITS = 33  # monotonically_increasing_id() keeps the partition above these bits


def numbered(table: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``table`` with the column ``name``: 1 for the first row in ``order``, and so on.

    Rows are dealt to ranges of the order and counted there; a row's number is
    its place in its range plus the sizes of the ranges before.  Rows that tie
    are numbered in any order.
    """
    ranged = table.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = write_table(ranged.withColumn(name, F.monotonically_increasing_id()),
                         f"{run_folder(table.sparkSession, 'numbering')}/placed")
    part = F.shiftrightunsigned(name, _PLACE_BITS)
    # One row for each range, so the running total and the broadcast stay small.
    sizes = placed.groupBy(part.alias("_range")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    place = F.col(name).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (placed.join(F.broadcast(starts), part == F.col("_range"))
            .withColumn(name, F.col("_before") + place + 1).drop("_range", "_before"))
