"""Influence of papers in the whole citation graph (PageRank).

Influence passes from a paper to those that it cites, in equal shares.  The
result is the sum of what arrives after 0, 1, 2, ... citations.  Papers that
cite none hand their influence to all papers alike, which scales every paper by
the same factor, so it is enough to divide by the total at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgescore.operators.joins import find_hot_ends, skew_safe_join
from edgescore.operators.numbering import numbered
from edgescore.plans.workspace import write_keyed_table, write_table

DAMPING = 0.85
#: Largest relative error of any paper's influence.
TOLERANCE = 2e-5
#: Citations of one paper that stand together; longer lists are spread over several tasks.
LIST_PART = 100_000
#: At most so many papers have longer lists; in very large graphs, parts grow to keep to it.
LONG_LISTS = 100_000
#: Steps between two written tables.
STEPS = 4


def _place(part: Column, number: str) -> Column:
    """One number for a part of a paper's list; it equals the paper's number for the first part."""
    return F.shiftleft(part.cast("long"), 40) + F.col(number)


def influence(papers: DataFrame, citations: DataFrame, work: str, *, damping: float = DAMPING,
              tolerance: float = TOLERANCE) -> DataFrame:
    """``node_id, influence`` of all ``papers(node_id)``; it sums to 1.

    Both tables hold each row once, and citations join two different papers.
    The state is written under ``work`` every few steps, so a lost executor
    costs at most those.
    """
    list_part = max(LIST_PART, citations.count() // LONG_LISTS)
    # Numbers are shorter than ids, and links dealt by their citing end stay where they are in every step.
    names = write_table(numbered(papers, ["node_id"], f"{work}/papers-dealt"), f"{work}/papers-numbered")
    hot, linked = find_hot_ends(citations), citations
    for end, other in (("src", "dst_id"), ("dst", "src_id")):
        ends = names.select(F.col("node_id").alias(f"_{end}"), F.col("number").alias(end))
        linked = skew_safe_join(linked, ends, [f"{end}_id"], [f"_{end}"], hot=hot[f"{end}_id"], spread_by=[other])
    linked = write_table(linked.select("src", "dst"), f"{work}/numbered-links")
    cites = linked.groupBy(F.col("src").alias("number")).agg(F.count("*").alias("cites"))
    state = write_keyed_table(
        names.select("number").join(cites, "number", "left").withColumns({
            "parts": F.ceil(F.coalesce("cites", F.lit(0)) / list_part), "total": F.lit(1.0), "arrived": F.lit(1.0)}),
        f"{work}/state-0", "number")
    parts = F.broadcast(state.filter("parts > 1").select(F.col("number").alias("src"), "parts"))
    part = F.coalesce(F.pmod(F.xxhash64("dst"), "parts"), F.lit(0))
    links = write_keyed_table(linked.join(parts, "src", "left").select(_place(part, "src").alias("place"), "dst")
                              .repartition("place"), f"{work}/links", "place")

    step, error = 0, 1.0
    while error > tolerance:
        for _ in range(STEPS):
            step += 1
            shares = state.filter("parts > 0 AND arrived > 0").select(
                "number", (F.col("arrived") * damping / F.col("cites")).alias("share"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).select(
                _place(F.col("part"), "number").alias("place"), "share")
            arrived = (links.join(shares, "place").groupBy(F.col("dst").alias("number"))
                       .agg(F.sum("share").alias("now")))
            state = state.join(arrived, "number", "left").select(
                "number", "cites", "parts", F.col("total").alias("before"),
                (F.col("total") + F.coalesce("now", F.lit(0.0))).alias("total"),
                F.coalesce("now", F.lit(0.0)).alias("arrived"))
        state = write_keyed_table(state, f"{work}/state-{step}", "number")
        # What arrives now is at most this share of the mean of all steps before, for every paper, and so
        # everything that is still to come is at most this share of the whole.
        error = (state.agg(F.max(F.col("arrived") * step / F.col("before"))).first()[0]) or 0.0
    whole = state.agg(F.sum("total")).first()[0] or 1.0
    return names.join(state, "number").select("node_id", (F.col("total") / whole).alias("influence"))
