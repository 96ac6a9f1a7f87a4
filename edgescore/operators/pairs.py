"""Pair operators: label candidates from citations and attach paper attributes.

All joins compare ids as exact text with nulls matching nulls, and keep the
fan-out of repeated ids: a pair meets every papers row of its ids, and a
candidate meets every copy of its citation edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgescore.functions.text import usable_year, with_occurrence_codes
from edgescore.operators.joins import HotKeyParts, find_hot_ends, skew_safe_join
from edgescore.plans.workspace import run_folder, write_table


def label_pairs(candidates: DataFrame, edges: DataFrame, *, dedupe: bool = False) -> DataFrame:
    """Label each candidate 1 per matching directed edge row, else 0 once.

    An edge listed twice doubles its candidate, unless ``dedupe`` is set, and edge (A, B) does not label
    candidate (B, A).  Returns the candidate's src_id and dst_id plus ``label``.
    The join key is the whole pair, so rows sharing a key are identical
    copies: there is nothing to salt them by, and adaptive execution splits a
    partition that a heavily repeated candidate makes too large.
    """
    e = edges.select(F.col("src_id").alias("_edge_src"), F.col("dst_id").alias("_edge_dst"),
                     F.lit(1).alias("_edge"))
    if dedupe:
        e = e.distinct()
    joined = skew_safe_join(candidates.select("src_id", "dst_id"), e, ["src_id", "dst_id"],
                            ["_edge_src", "_edge_dst"], "left")
    return joined.select("src_id", "dst_id",
                         F.when(F.col("_edge").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                         .cast("int").alias("label"))


@dataclass(frozen=True)
class HotKeys:
    """Ids to spread when joining pairs to papers, with their numbers of sub-keys, per end."""

    src: HotKeyParts
    dst: HotKeyParts

    @staticmethod
    def of(pairs: DataFrame) -> "HotKeys":
        found = find_hot_ends(pairs, ("src_id", "dst_id"))
        return HotKeys(found["src_id"], found["dst_id"])

    @staticmethod
    def none() -> "HotKeys":
        return HotKeys({}, {})


@dataclass(frozen=True)
class OverlapOptions:
    """Opt-in departures from the project's feature definitions.

    ``trim_authors`` trims blanks around author names so ' Bob' matches
    'Bob'.  With ``missing_matches`` off, empty tokens, empty author names and
    empty journals no longer count as shared.
    """

    trim_authors: bool = False
    missing_matches: bool = True


OVERLAP_LISTS = ("authors", "title", "abstract")
OVERLAP_INPUTS = ("year_value", "journal_key", *(f"{name}_codes" for name in OVERLAP_LISTS))
# Seeds tried for the token codes; with a billion different tokens, one in 40 has two with the same code.
CODE_SEEDS = range(8)
# Bits of the short codes that travel with the pairs.
SHORT_BITS = 31
# Codes with the numbers -1 to -32,768, which travel in 16 bits.
FREQUENT_CODES = 1 << 15


def with_overlap_inputs(nodes: DataFrame, options: OverlapOptions = OverlapOptions(), *,
                        seed: int = 0, checks: bool = False) -> DataFrame:
    """A prepared paper table plus the per-paper inputs of the pair features.

    Adds year_value (usable year), journal_key and the occurrence codes of the
    author, clean title and clean abstract lists.  This is the expensive,
    once-per-paper-row part of feature building; ``coded_papers`` writes it
    down for the joins.  A table that already has the codes is returned as it
    is.  With ``checks``, a second, independent code stands beside each one.
    """
    if "title_codes" in nodes.columns:
        return nodes
    authors = F.col("authors_tokens")
    if options.trim_authors:
        authors = F.transform(authors, lambda a: F.trim(a))
    lists = [authors, F.col("title_clean"), F.col("abstract_clean")]
    journal = F.col("journal")
    if not options.missing_matches:
        lists = [F.filter(x, lambda t: t != "") for x in lists]
        journal = F.when(journal != "", journal)
    side = nodes.select("*", usable_year("year").alias("year_value"),
                        journal.alias("journal_key"), lists[0].alias("_authors_list"),
                        lists[1].alias("_title_list"), lists[2].alias("_abstract_list"))
    for name in OVERLAP_LISTS:
        seeds = {f"{name}_codes": seed} | ({f"{name}_checks": ~seed} if checks else {})
        side = with_occurrence_codes(side, f"_{name}_list", seeds)
    return side.drop(*[f"_{name}_list" for name in OVERLAP_LISTS])


def codes_are_exact(coded: DataFrame) -> bool:
    """Whether every code of a table with ``checks`` stands for one token occurrence only."""
    pairs = F.concat(*[F.arrays_zip(F.col(f"{name}_codes").alias("code"), F.col(f"{name}_checks").alias("check"))
                       for name in OVERLAP_LISTS])
    return (coded.select(F.explode(pairs).alias("p")).groupBy("p.code")
            .agg(F.min("p.check").alias("low"), F.max("p.check").alias("high"))
            .filter("low <> high").isEmpty())


def _short(code: Column) -> Column:
    return F.shiftrightunsigned(code, 64 - SHORT_BITS).cast("int")


def with_short_codes(coded: DataFrame) -> DataFrame:
    """Add ``title_short`` and so on: the codes of each list as 32-bit numbers, different for different codes.

    A short code is the start of the long one.  The ``FREQUENT_CODES`` most
    frequent codes get the numbers from -1 down instead, which fit into 16 bits.
    Of other codes that start alike, all but the least get negative numbers
    too; these are few (2,000 of 3 million different codes), so every task can
    hold them.
    """
    codes = (coded.select(F.explode(F.concat(*[f"{name}_codes" for name in OVERLAP_LISTS])).alias("code"))
             .groupBy("code").agg(F.count("*").alias("n")))
    frequent = codes.orderBy(F.desc("n"), "code").limit(FREQUENT_CODES).toArrow()["code"].to_numpy()
    alike = codes.groupBy(_short(F.col("code")).alias("short")).agg(F.sort_array(F.collect_list("code")).alias("codes"))
    others = alike.filter(F.size("codes") > 1).select(F.explode(F.slice("codes", 2, F.size("codes"))).alias("code"))
    special = np.append(frequent, np.setdiff1d(others.toArrow()["code"].to_numpy(), frequent))
    if not len(special):
        return coded.withColumns({f"{name}_short": F.transform(f"{name}_codes", _short) for name in OVERLAP_LISTS})
    order = np.argsort(special)
    special = special[order]

    @F.arrow_udf("array<int>")
    def shortened(lists: pa.Array) -> pa.Array:
        codes = lists.flatten().to_numpy()
        short = (codes.view(np.uint64) >> np.uint64(64 - SHORT_BITS)).astype(np.int32)
        at = np.minimum(np.searchsorted(special, codes), len(special) - 1)
        found = special[at] == codes
        short[found] = -1 - order[at[found]]
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(short), mask=lists.is_null())

    return coded.withColumns({f"{name}_short": shortened(f"{name}_codes") for name in OVERLAP_LISTS})


def coded_papers(nodes: DataFrame, *, keep: Sequence[str] = (),
                 options: OverlapOptions = OverlapOptions()) -> DataFrame:
    """``node_id``, the overlap inputs and the columns ``keep`` of all papers, written once.

    Codes depend only on the token and a seed, so recomputed rows get the same
    ones.  A seed under which two tokens of these papers share a code is given
    up for the next, which makes overlaps of codes equal overlaps of words.
    Joins carry the short codes (see ``with_short_codes``).
    """
    folder = run_folder(nodes.sparkSession, "coded-papers")
    for seed in CODE_SEEDS:
        coded = write_table(with_overlap_inputs(nodes, options, seed=seed, checks=True).select(
            "node_id", *OVERLAP_INPUTS, *[f"{name}_checks" for name in OVERLAP_LISTS], *keep), f"{folder}/{seed}")
        if codes_are_exact(coded):
            short = with_short_codes(coded.drop(*[f"{name}_checks" for name in OVERLAP_LISTS]))
            return write_table(short, f"{folder}/short")
    raise RuntimeError("the papers have too many different words for 64-bit codes")


def node_side(nodes: DataFrame, prefix: str, *, attributes: bool = True,
              overlap_inputs: bool = True, tfidf: bool = False, extra: Sequence[str] = (),
              options: OverlapOptions = OverlapOptions()) -> DataFrame:
    """Per-paper columns needed at one end of a pair, and ``extra`` ones, renamed with ``prefix``.

    ``nodes`` is a prepared paper table, with or without its overlap inputs
    (see ``with_overlap_inputs``); they are computed here when missing.
    """
    if overlap_inputs:
        nodes = with_overlap_inputs(nodes, options)
    cols = [F.col("node_id").alias(f"{prefix}node_id")]
    if attributes:
        cols += [
            F.col("year").alias(f"{prefix}year"),
            F.col("journal").alias(f"{prefix}journal"),
            F.col("authors_tokens").alias(f"{prefix}authors"),
            F.col("title_clean").alias(f"{prefix}title_clean"),
            F.col("abstract_clean").alias(f"{prefix}abstract_clean"),
        ]
    if overlap_inputs:
        short = {f"{name}_codes": f"{name}_short" for name in OVERLAP_LISTS} if "title_short" in nodes.columns else {}
        cols += [F.col(short.get(c, c)).alias(f"{prefix}{c}") for c in OVERLAP_INPUTS]
    if tfidf:
        cols.append(F.col("tf_idf").alias(f"{prefix}tf_idf"))
    return nodes.select(*cols, *[F.col(c).alias(f"{prefix}{c}") for c in extra])


def _separator(column: str) -> str:
    """A character that no item of the list has: names were split at commas, words at white space."""
    return "," if column.endswith("authors") else "\n"


def packed_lists(side: DataFrame) -> DataFrame:
    """``side`` with its lists in the form that takes the fewest bytes in a shuffle; see ``unpacked_lists``.

    Words become one text, each after a separator.  Numbers that fit into 16 bits are kept apart from the others.
    """
    def packed(name: str, kind: str) -> Column:
        items = F.col(name)
        if kind == "array<string>":
            mark = F.lit(_separator(name))
            return F.when(F.size(items) > 0, F.concat(mark, F.array_join(items, _separator(name)))).when(
                items.isNotNull(), "")
        if kind == "array<int>":
            return F.when(items.isNotNull(), F.struct(
                F.filter(items, lambda i: i.between(-1 << 15, -1)).cast("array<smallint>").alias("small"),
                F.filter(items, lambda i: ~i.between(-1 << 15, -1)).alias("large")))
        return items

    return side.select(*[packed(name, kind).alias(name) for name, kind in side.dtypes])


def unpacked_lists(joined: DataFrame, side: DataFrame) -> DataFrame:
    """``joined`` with the packed columns of ``side`` as lists again; numbers may stand in another order."""
    def unpacked(name: str, kind: str) -> Column:
        if kind == "array<string>":
            items = F.split(name, _separator(name), -1)
            return F.slice(items, F.lit(2), F.size(items))
        return F.concat(F.col(name)["small"].cast("array<int>"), F.col(name)["large"])

    return joined.withColumns({name: unpacked(name, kind) for name, kind in side.dtypes
                               if name in joined.columns and kind in ("array<string>", "array<int>")})


def _join_source(pairs: DataFrame, side: DataFrame, hot: HotKeys) -> DataFrame:
    spread = [c for c in ("dst_id", "label") if c in pairs.columns]
    return skew_safe_join(pairs, side, ["src_id"], ["src_node_id"], "inner",
                          hot=hot.src, spread_by=spread).drop("src_node_id")


def attach_source(pairs: DataFrame, nodes: DataFrame, *, hot: HotKeys | None = None,
                  attributes: bool = True, overlap_inputs: bool = False,
                  options: OverlapOptions = OverlapOptions()) -> DataFrame:
    """Inner join of pairs with the citing paper's prepared attributes."""
    side = node_side(nodes, "src_", attributes=attributes, overlap_inputs=overlap_inputs,
                     options=options)
    return _join_source(pairs, side, hot or HotKeys.none())


def attach_both(pairs: DataFrame, nodes: DataFrame, *, hot: HotKeys | None = None,
                attributes: bool = True, overlap_inputs: bool = True,
                tfidf: bool = False, cited_columns: Sequence[str] = (),
                options: OverlapOptions = OverlapOptions()) -> DataFrame:
    """Join pairs to the citing and the cited paper; pairs missing either drop out.

    The cited end is joined last because it carries the wide TF-IDF vector and
    the much-cited papers; its hot ids are spread over sub-keys.  Every pair
    takes the citing paper's lists along to that join, so they travel packed.
    """
    hot = hot or HotKeys.none()
    source = node_side(nodes, "src_", attributes=attributes, overlap_inputs=overlap_inputs, options=options)
    with_src = _join_source(pairs, packed_lists(source), hot)
    side = node_side(nodes, "dst_", attributes=attributes, overlap_inputs=overlap_inputs,
                     tfidf=tfidf, extra=cited_columns, options=options)
    spread = [c for c in ("src_id", "label") if c in pairs.columns]
    joined = skew_safe_join(with_src, side, ["dst_id"], ["dst_node_id"], "inner",
                            hot=hot.dst, spread_by=spread).drop("dst_node_id")
    return unpacked_lists(joined, source)


def attach_columns(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The attribute columns of a two-ended join in their documented order."""
    cols = ["src_id", "dst_id", "label"]
    for name in ("year", "journal", "authors", "title_clean", "abstract_clean"):
        cols += [f"src_{name}", f"dst_{name}"]
    return joined.select(*cols, *extra)
