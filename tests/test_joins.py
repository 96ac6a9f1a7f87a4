"""Skew-safe joins: the salted plan returns exactly the rows of a plain join.

The pair table is built here: one cited id holds a third of all rows, some
ids are null, some pairs repeat and one paper id appears twice.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgescore.operators.joins import find_hot_ends, find_hot_keys, skew_safe_join


def _pairs():
    rows = []
    for i in range(300):
        rows.append((f"s{i}", "hot"))           # a third of the rows cite one paper
    for i in range(600):
        rows.append((f"s{i % 97}", f"d{i % 41}"))
    rows += [(None, "hot"), ("s1", None), (None, None), ("s2", "hot"), ("s2", "hot")]
    return rows


def _papers():
    rows = [("hot", "H")] + [(f"d{i}", f"D{i}") for i in range(0, 41, 2)]
    rows += [("d4", "D4-copy"), (None, "nameless")]   # a repeated id and a null id
    return rows


def _brute(pairs, papers, how):
    """Null-safe equi-join of pairs.dst_id with papers.node_id, in Python."""
    out = Counter()
    for src, dst in pairs:
        hits = [name for node, name in papers if node == dst]
        for name in hits:
            out[(src, dst, name)] += 1
        if not hits and how == "left":
            out[(src, dst, None)] += 1
    return out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    pairs = spark.createDataFrame(_pairs(), "src_id string, dst_id string")
    papers = spark.createDataFrame(_papers(), "node_id string, name string")
    hot = find_hot_ends(pairs, ("src_id", "dst_id"), sample_fraction=1.0)
    assert ("hot",) in hot["dst_id"]
    joined = skew_safe_join(pairs, papers, ["dst_id"], ["node_id"], how,
                            hot=hot["dst_id"], spread_by=["src_id"])
    got = Counter((r["src_id"], r["dst_id"], r["name"]) for r in joined.collect())
    assert got == _brute(_pairs(), _papers(), how)
    assert set(joined.columns) == {"src_id", "dst_id", "node_id", "name"}


def test_hot_rows_spread_over_sub_keys(spark):
    pairs = spark.createDataFrame(_pairs(), "src_id string, dst_id string")
    papers = spark.createDataFrame(_papers(), "node_id string, name string")
    joined = skew_safe_join(pairs, papers, ["dst_id"], ["node_id"], "inner",
                            hot={("hot",): 8}, spread_by=["src_id"])
    plain = skew_safe_join(pairs, papers, ["dst_id"], ["node_id"], "inner", hot={})

    def hot_parts(df):
        return (df.filter(F.col("dst_id") == "hot")
                .select(F.spark_partition_id().alias("p")).distinct().count())

    # Force a shuffled join with all its partitions, as on large tables.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert hot_parts(plain) == 1
        assert hot_parts(joined) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_hot_keys_get_sub_keys_by_their_share(spark):
    # One id holds half the rows, another a tenth; the rest are light.
    ids = ["half"] * 5000 + ["tenth"] * 1000 + [f"d{i}" for i in range(4000)]
    pairs = spark.createDataFrame([(f"s{i}", d) for i, d in enumerate(ids)], "src_id string, dst_id string")
    hot = find_hot_ends(pairs, sample_fraction=1.0, tasks=100)
    assert hot == {"src_id": {}, "dst_id": {("half",): 100, ("tenth",): 20}}
    assert find_hot_keys(pairs.limit(0), ["dst_id"]) == {}


def test_two_thousand_hot_keys_leave_no_large_sub_key(spark):
    pairs = (spark.range(100_000).select(F.concat(F.lit("s"), "id").alias("src_id"), F.when(
        F.col("id") % 2 == 0, F.lit("half")).otherwise((F.col("id") % 4000).cast("string")).alias("dst_id")))
    tasks = 2500
    hot = find_hot_keys(pairs, ["dst_id"], sample_fraction=1.0, tasks=tasks)
    assert len(hot) == 2001 and hot[("half",)] == tasks
    sizes = {(r["dst_id"],): r["count"] for r in pairs.groupBy("dst_id").count().collect()}
    assert max(sizes[key] / parts for key, parts in hot.items()) <= 100_000 / tasks / 2
    papers = pairs.select(F.col("dst_id").alias("node_id")).distinct()
    joined = skew_safe_join(pairs, papers, ["dst_id"], ["node_id"], hot=hot, spread_by=["src_id"])
    assert joined.count() == 100_000
