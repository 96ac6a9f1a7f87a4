"""Data-quality summaries of the paper and pair tables.

Counts come from grouped aggregates: rows are first collapsed to distinct rows
with their multiplicity (map-side combine keeps exact copies cheap), and id
checks are joins against the distinct paper ids with hot ids spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgescore.functions.text import is_usable_year
from edgescore.operators.joins import find_hot_ends, skew_safe_join
from edgescore.operators.text_prep import PAPER_COLUMNS
from edgescore.plans.workspace import run_folder, write_table


def _empty(col: str):
    return F.col(col).isNull() | (F.col(col) == "")


def validate_papers(papers: DataFrame) -> DataFrame:
    """One row: row_count, distinct_ids, duplicate_rows, conflicting_ids,
    bad_year and null-or-empty counts of title, authors, journal, abstract."""
    versions = papers.groupBy(*PAPER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    w = F.col("_copies")
    per_row = versions.select(
        "node_id", w,
        F.when(~is_usable_year("year"), w).otherwise(0).alias("_bad_year"),
        *[F.when(_empty(c), w).otherwise(0).alias(f"_null_{c}")
          for c in ("title", "authors", "journal", "abstract")])
    per_id = per_row.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_copies").alias("_rows"),
        *[F.sum(c).alias(c) for c in ("_bad_year", "_null_title", "_null_authors",
                                       "_null_journal", "_null_abstract")])
    return per_id.agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("_versions") >= 2).cast("bigint").alias("conflicting_ids"),
        F.sum("_bad_year").cast("bigint").alias("bad_year"),
        F.sum("_null_title").cast("bigint").alias("null_title"),
        F.sum("_null_authors").cast("bigint").alias("null_authors"),
        F.sum("_null_journal").cast("bigint").alias("null_journal"),
        F.sum("_null_abstract").cast("bigint").alias("null_abstract"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "row_count", "distinct_ids", "duplicate_rows", "conflicting_ids", "bad_year",
        "null_title", "null_authors", "null_journal", "null_abstract")])


def _known_flags(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """Pairs (collapsed to distinct rows with a copy count) with flags for
    whether each end names a paper."""
    known_src = ids.select(F.col("node_id").alias("_ks"), F.lit(True).alias("_src_known"))
    known_dst = ids.select(F.col("node_id").alias("_kd"), F.lit(True).alias("_dst_known"))
    hot = find_hot_ends(pairs, ("src_id", "dst_id"))
    with_src = skew_safe_join(pairs, known_src, ["src_id"], ["_ks"], "left",
                              hot=hot["src_id"], spread_by=["dst_id"])
    both = skew_safe_join(with_src, known_dst, ["dst_id"], ["_kd"], "left",
                          hot=hot["dst_id"], spread_by=["src_id"])
    return both.drop("_ks", "_kd")


def validate_pair_table(name: str, pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Quality counts of one pair table against the paper ids.

    Rows are collapsed to one per (src_id, dst_id) first, with their count,
    distinct labels and bad labels, so the id joins see each pair once.
    """
    has_label = "label" in pairs.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if has_label:
        label = F.col("label")
        aggs += [
            F.size(F.collect_set(F.struct(label))).alias("_versions"),
            F.count_if(label.isNull() | ~label.isin(0, 1)).alias("_bad"),
            F.count_if(label == 0).alias("_zeros"),
            F.count_if(label == 1).alias("_ones"),
        ]
    per_pair = pairs.groupBy("src_id", "dst_id").agg(*aggs)
    if not has_label:
        per_pair = per_pair.withColumn("_versions", F.lit(1))
    # Written once, since finding the hot ids of both ends reads it too.
    per_pair = write_table(per_pair, f"{run_folder(pairs.sparkSession, 'pair-quality')}/{name}")
    flagged = _known_flags(per_pair, papers.select("node_id").distinct())
    rows = F.col("_rows")
    out = [
        F.sum(rows).alias("row_count"),
        F.sum(rows - F.col("_versions")).alias("duplicate_rows"),
        F.sum(F.when(F.col("src_id") == F.col("dst_id"), rows).otherwise(0)).alias("self_pairs"),
        F.sum(F.when(F.col("_src_known").isNull(), rows).otherwise(0)).alias("unknown_src"),
        F.sum(F.when(F.col("dst_id").isNull() | F.col("_dst_known").isNull(), rows)
              .otherwise(0)).alias("unknown_dst"),
    ]
    if has_label:
        out += [F.sum("_bad").alias("bad_label"),
                F.count_if((F.col("_zeros") > 0) & (F.col("_ones") > 0)).alias("conflicting_pairs")]
    else:
        out += [F.lit(None).alias("bad_label"), F.lit(None).alias("conflicting_pairs")]
    counted = ("row_count", "duplicate_rows", "self_pairs", "unknown_src", "unknown_dst")
    labelled = ("bad_label", "conflicting_pairs")
    return flagged.agg(*out).select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counted],
        *[(F.coalesce(F.col(c), F.lit(0)) if has_label else F.col(c)).cast("bigint").alias(c)
          for c in labelled])


def validate_pairs(train: DataFrame, test: DataFrame, edges: DataFrame,
                   papers: DataFrame) -> DataFrame:
    """One row per pair table: repeats, self pairs, unknown ids, bad labels, conflicts."""
    return (validate_pair_table("train_pairs", train, papers)
            .unionByName(validate_pair_table("test_pairs", test, papers))
            .unionByName(validate_pair_table("cite_edges", edges, papers)))
