"""Consecutive numbers for the rows of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgescore.plans.workspace import write_table


def numbered(rows: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """``rows``, different in ``keys``, with ``number`` from 0 up, in an order that looks random.

    Rows are dealt to partitions by a hash and written at ``path``.  Each
    partition is numbered by itself, from the size of those before it, so no
    task sees more than one partition.
    """
    dealt = write_table(rows.repartition(*keys).withColumn("_part", F.spark_partition_id()), path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = dealt.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy(F.xxhash64(*keys), *keys)
    return (dealt.withColumn("_row", F.row_number().over(inside)).join(F.broadcast(starts), "_part")
            .withColumn("number", F.col("_start") + F.col("_row") - 1).drop("_part", "_row", "_start"))
