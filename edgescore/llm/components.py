"""Connected components of an edge list, as joins and aggregates.

Uses the alternating large-star and small-star steps: each pass points
neighbours at the smallest node seen so far, and the edges settle into one star
per component.  The edges never leave the cluster, and each pass is written to
the shared folder, so a lost executor costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgescore.plans.workspace import run_folder, write_table


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """For every ``node``, link its neighbours and itself to the smallest of them."""
    smallest = (links.groupBy("node").agg(F.min("near").alias("low"))
                .select("node", F.least("node", "low").alias("low")))
    moved = links.join(smallest, "node")
    return (moved.select(F.col("near").alias("node"), F.col("low").alias("near"))
            .union(smallest.select("node", F.col("low").alias("near")))
            .filter("node <> near").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
    return (both.join(smallest, "node").filter("near > node")
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .filter("node <> near").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; component is its smallest node.

    Null ends and self links are ignored; an empty edge list gives an empty
    table.  Nodes that no edge names are not listed.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    links = write_table(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct(), f"{folder}/pass-0")
    state, number = None, 0
    while True:
        number += 1
        links = write_table(_point_at_smallest(_large_star(links)), f"{folder}/pass-{number}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            lowest = links.select(F.col("near").alias("node")).distinct()
            return (links.select("node", F.col("near").alias("component"))
                    .union(lowest.select("node", F.col("node").alias("component"))))
        state = now
