"""Labelled pairs from a citation graph, for data that comes without pair files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgescore.operators.numbering import numbered
from edgescore.plans.workspace import write_table

TEST_SHARE = 0.2
#: Graphs with at most this many possible pairs, or four for each citation, list all of them.
LISTED_PAIRS = 10_000


def _drawn_pairs(papers: int, seed: int, rows: DataFrame) -> DataFrame:
    """``src, dst``: numbers of two different papers for each id of ``rows``, the same after a retry."""
    src = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(papers))
    other = F.pmod(F.xxhash64("id", F.lit(~seed)), F.lit(papers - 1))
    return rows.select(src.alias("src"), other.alias("dst")).withColumn(
        "dst", F.col("dst") + (F.col("dst") >= F.col("src")).cast("long"))


def pairs_without_citation(papers: DataFrame, citations: DataFrame, work: str, seed: int = 11) -> DataFrame:
    """As many different ordered pairs of ``papers(node_id)`` as there are ``citations``, none of them cited.

    Both tables hold each row once, and citations join two different papers.
    All such pairs are equally likely; if there are fewer, all come out.
    """
    spark = papers.sparkSession
    nodes = write_table(numbered(papers, ["node_id"], f"{work}/dealt-papers"), f"{work}/numbered-papers")
    n, wanted = nodes.count(), citations.count()
    possible = n * (n - 1)

    def uncited(numbers: DataFrame, path: str) -> DataFrame:
        named = (numbers.join(nodes.select(F.col("number").alias("src"), F.col("node_id").alias("src_id")), "src")
                 .join(nodes.select(F.col("number").alias("dst"), F.col("node_id").alias("dst_id")), "dst")
                 .select("src_id", "dst_id").join(citations, ["src_id", "dst_id"], "left_anti"))
        return numbered(named, ["src_id", "dst_id"], path)

    if possible <= max(4 * wanted, LISTED_PAIRS):
        others = max(n - 1, 1)
        every = spark.range(possible).select(F.expr(f"id div {others}").alias("src"),
                                             (F.col("id") % others).alias("dst"))
        every = every.withColumn("dst", F.col("dst") + (F.col("dst") >= F.col("src")).cast("long"))
        return uncited(every, f"{work}/uncited").filter(F.col("number") < wanted).drop("number")

    spare = 6
    while True:
        # So many draws give ``wanted`` different uncited pairs, and some to spare, on average.
        share = min((wanted + spare * math.sqrt(wanted) + 10) / (possible - wanted), 0.9)
        draws = math.ceil(-possible * math.log1p(-share))
        found = uncited(_drawn_pairs(n, seed, spark.range(draws)).distinct(), f"{work}/uncited-{spare}")
        if found.count() >= wanted:
            return found.filter(F.col("number") < wanted).drop("number")
        spare *= 2


def labelled_pairs(papers: DataFrame, citations: DataFrame, work: str, *, test_share: float = TEST_SHARE,
                   seed: int = 11) -> DataFrame:
    """``src_id, dst_id, label, part``: all citations, as many uncited pairs, and a random split.

    ``part`` is 'test' with probability ``test_share``, else 'train'.
    """
    pairs = citations.withColumn("label", F.lit(1)).unionByName(
        pairs_without_citation(papers, citations, work, seed).withColumn("label", F.lit(0)))
    draw = F.pmod(F.xxhash64("src_id", "dst_id", F.lit(seed)), F.lit(1_000_000))
    return pairs.withColumn("part", F.when(draw < round(1_000_000 * test_share), "test").otherwise("train"))
