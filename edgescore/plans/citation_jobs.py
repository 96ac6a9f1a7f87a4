"""Jobs over the citation list: repairing ids, suggesting citations, making pairs and rating papers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgescore.operators import influence, pair_sampling
from edgescore.operators.joins import find_hot_keys, skew_safe_join
from edgescore.operators.pairs import HotKeys
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources import tables


def _bare(paper_id: str) -> Column:
    return F.ltrim(F.col(paper_id), F.lit("0"))


def restored_ids(ids: DataFrame, papers: DataFrame) -> DataFrame:
    """``id, restored`` for every row of ``ids(id)``, which holds each id once.

    An id that ``papers`` holds stays.  Any other becomes the one paper id that
    equals it without leading zeros, or null if there is none or several.
    """
    known = papers.filter("node_id IS NOT NULL").select("node_id").distinct()
    single = (known.groupBy(_bare("node_id").alias("_bare"))
              .agg(F.min("node_id").alias("_only"), F.count("*").alias("_n")).filter("_n = 1"))
    return (ids.join(known, ids["id"] == known["node_id"], "left")
            .join(single, _bare("id") == F.col("_bare"), "left")
            .select("id", F.coalesce("node_id", "_only").alias("restored")))


def restored_edges(edges: DataFrame, papers: DataFrame, work: str) -> DataFrame:
    """``edges`` with ``restored_src_id`` and ``restored_dst_id``, written under ``work``."""
    ends = (edges.select(F.explode(F.array("src_id", "dst_id")).alias("id"))
            .filter("id IS NOT NULL").distinct())
    ids = write_table(restored_ids(ends, papers), f"{work}/ids")
    hot, joined = HotKeys.of(edges), edges
    for end, other, keys in (("src", "dst_id", hot.src), ("dst", "src_id", hot.dst)):
        names = ids.select(F.col("id").alias(f"_{end}"), F.col("restored").alias(f"restored_{end}_id"))
        joined = skew_safe_join(joined, names, [f"{end}_id"], [f"_{end}"], "left", hot=keys,
                                spread_by=[other])
    return write_table(joined.select("src_id", "dst_id", "restored_src_id", "restored_dst_id"),
                       f"{work}/restored")


def citations_between(papers: DataFrame, edges: DataFrame, work: str) -> DataFrame:
    """``src_id, dst_id``: every citation between two different ``papers`` once, with restored ids."""
    found = restored_edges(edges, papers, work).select(
        F.col("restored_src_id").alias("src_id"), F.col("restored_dst_id").alias("dst_id"))
    # The comparison also drops ends that could not be restored.
    return write_table(found.filter("src_id <> dst_id").distinct(), f"{work}/citations")


def restore_citation_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The citation list with ids that lost their leading zeros restored.

    Also writes ``edges``, the restored list ready for labelling, and
    ``set_aside``, the rows with an end that could not be restored.
    """
    work = run_folder(spark, "restore_citation_ids")
    restored = restored_edges(tables.cite_edges(spark, folder), tables.papers(spark, folder), work)
    whole = F.col("restored_src_id").isNotNull() & F.col("restored_dst_id").isNotNull()
    write_table(restored.filter(whole).select(F.col("restored_src_id").alias("src_id"),
                                              F.col("restored_dst_id").alias("dst_id")), f"{work}/edges")
    write_table(restored.filter(~whole), f"{work}/set_aside")
    return restored


def suggestions(edges: DataFrame, top: int = 10) -> DataFrame:
    """``src_id, dst_id, paths, rank``: papers that a paper's own citations cite.

    ``paths`` counts the cited papers in between.  Papers that are cited already
    and the paper itself are left out.  The ``top`` suggestions with the most
    paths stay; ties go to the smaller id.
    """
    links = edges.filter("src_id <> dst_id").select("src_id", "dst_id").distinct()
    onward = links.select(F.col("src_id").alias("_between"), F.col("dst_id").alias("_far"))
    paths = (skew_safe_join(links, onward, ["dst_id"], ["_between"], hot=find_hot_keys(links, ["dst_id"]),
                            spread_by=["src_id"])
             .filter("src_id <> _far").groupBy("src_id", F.col("_far").alias("dst_id"))
             .agg(F.count("*").alias("paths")))
    best = Window.partitionBy("src_id").orderBy(F.desc("paths"), "dst_id")
    # Spark keeps only the first rows of each window before it shuffles them.
    return (paths.join(links, ["src_id", "dst_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))


def suggest_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten likely missing citations for every citing paper."""
    edges = tables.cite_edges(spark, folder).filter("src_id <> dst_id").select("src_id", "dst_id").distinct()
    return suggestions(write_table(edges, run_folder(spark, "suggest_citations")))


def _paper_ids(spark: SparkSession, folder: str, work: str) -> DataFrame:
    papers = tables.papers(spark, folder).filter("node_id IS NOT NULL").select("node_id").distinct()
    return write_table(papers, f"{work}/papers")


def make_pairs_from_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled training and test pairs for users who have papers and citations only.

    Also writes ``train``, with labels, and ``test``, without, which are ready
    for training and scoring.
    """
    work = run_folder(spark, "make_pairs_from_citations")
    papers = _paper_ids(spark, folder, work)
    citations = citations_between(papers, tables.cite_edges(spark, folder), work)
    pairs = write_table(pair_sampling.labelled_pairs(papers, citations, work), f"{work}/pairs")
    write_table(pairs.filter("part = 'train'").select("src_id", "dst_id", "label"), f"{work}/train")
    write_table(pairs.filter("part = 'test'").select("src_id", "dst_id"), f"{work}/test")
    return pairs


def rank_papers_by_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of every paper, where a citation from an influential paper counts for more."""
    work = run_folder(spark, "rank_papers_by_influence")
    papers = _paper_ids(spark, folder, work)
    return influence.influence(papers, citations_between(papers, tables.cite_edges(spark, folder), work), work)


# ---------------------------------------------------------------- DuckDB statements
# Independent SQL statements of what the jobs above return, used in tests.

RESTORE_CITATION_IDS_SQL = """
WITH known AS (SELECT DISTINCT node_id FROM papers WHERE node_id IS NOT NULL),
single AS (SELECT ltrim(node_id, '0') AS bare, min(node_id) AS node_id FROM known
           GROUP BY bare HAVING count(*) = 1)
SELECT e.src_id, e.dst_id, coalesce(ks.node_id, ss.node_id) AS restored_src_id,
       coalesce(kd.node_id, sd.node_id) AS restored_dst_id
FROM cite_edges e
LEFT JOIN known ks ON ks.node_id = e.src_id LEFT JOIN single ss ON ss.bare = ltrim(e.src_id, '0')
LEFT JOIN known kd ON kd.node_id = e.dst_id LEFT JOIN single sd ON sd.bare = ltrim(e.dst_id, '0')"""

SUGGEST_CITATIONS_SQL = """
WITH e AS (SELECT DISTINCT src_id, dst_id FROM cite_edges WHERE src_id <> dst_id),
p AS (SELECT a.src_id, b.dst_id, count(*)::BIGINT AS paths
      FROM e a JOIN e b ON a.dst_id = b.src_id WHERE a.src_id <> b.dst_id GROUP BY ALL)
SELECT src_id, dst_id, paths,
       row_number() OVER (PARTITION BY src_id ORDER BY paths DESC, dst_id)::INT AS rank
FROM p ANTI JOIN e USING (src_id, dst_id) QUALIFY rank <= 10"""
