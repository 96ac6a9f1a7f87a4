"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in at most ``MAX_BITS`` bits link their documents.

Finding the links takes each distinct fingerprint once.  Cut into eight bytes,
two fingerprints within two bits agree on at least six of the bytes, so each
fingerprint goes to one shard for every choice of six bytes, and each shard
links its own points through a BK-tree.  Only two bytes vary inside a shard, so
no shard holds more than 65,536 points, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.llm.components import connected_components
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BITS_AT_ONCE = 65_536


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as an unsigned integer; 0 if it has no words.

    Words are lower-cased (A-Z) and separated by ASCII white space.  A bit is
    set if it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return _majority([xxhash.xxh64_intdigest(joined, HASH_SEED)])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    digest = xxhash.xxh64_intdigest
    return _majority([digest(joined[a:b], HASH_SEED)
                      for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())])


def _majority(hashes: list[int]) -> int:
    values = np.array(hashes, dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(values), _BITS_AT_ONCE):
        part = values[at:at + _BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(F.col(text))


class BKTree:
    """Points of a Hamming space; each child hangs at its distance from its parent."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, point: int, label: int) -> None:
        node = [point, label, {}]
        if self.root is None:
            self.root = node
            return
        at = self.root
        while True:
            apart = (at[0] ^ point).bit_count()
            below = at[2].get(apart)
            if below is None:
                at[2][apart] = node
                return
            at = below

    def within(self, point: int, radius: int) -> Iterator[int]:
        """Labels of the points at most ``radius`` bits from ``point``."""
        stack = [self.root] if self.root else []
        while stack:
            at = stack.pop()
            apart = (at[0] ^ point).bit_count()
            if apart <= radius:
                yield at[1]
            for distance, below in at[2].items():
                if apart - radius <= distance <= apart + radius:
                    stack.append(below)


def link_shard(points: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all points connected within ``radius``, as index pairs.

    A point is linked only to one member of each group that it touches, so n
    points give fewer than n links.
    """
    group = list(range(len(points)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    tree, links = BKTree(), []
    for i, point in enumerate(points):
        for j in tree.within(point, radius):
            a, b = top(i), top(j)
            if a != b:
                group[a] = b
                links.append((i, j))
        tree.add(point, i)
    return links


def _masks(max_bits: int) -> list[int]:
    """One mask for each choice of the bytes that must agree."""
    free = combinations(range(8), max_bits)
    full = (1 << 64) - 1
    return [full & ~sum(0xFF << (8 * byte) for byte in choice) for choice in free]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: ids of distinct fingerprints that connect within ``max_bits`` bits.

    ``points`` has one row per distinct ``fingerprint``, with an ``id``.  The
    links connect the same groups as all pairs within the distance would.
    """
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("same"))
        for i, m in enumerate(_masks(max_bits))])).alias("s")
    sorted_points = (points.select("id", "fingerprint", shards)
                     .select("s.mask", "s.same", "fingerprint", "id")
                     .repartition("mask", "same").sortWithinPartitions("mask", "same"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if kept is not None:
                columns = [np.concatenate(pair) for pair in zip(kept, columns)]
            mask, same = columns[:2]
            new = np.flatnonzero((mask[1:] != mask[:-1]) | (same[1:] != same[:-1])) + 1
            starts = np.concatenate([[0], new]) if len(mask) else new
            if not len(starts):
                continue
            kept = [c[starts[-1]:] for c in columns]
            yield _linked(columns, starts)
        if kept is not None:
            yield _linked(kept, np.array([0, len(kept[0])]))

    def _linked(columns: list[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
        """Links of each run between two starts; the last start only ends a run."""
        prints, ids = columns[2].view(np.uint64), columns[3]
        a, b = [], []
        for run in np.flatnonzero(np.diff(starts) > 1):
            low, high = starts[run], starts[run + 1]
            for i, j in link_shard(prints[low:high].tolist(), max_bits):
                a.append(ids[low + i])
                b.append(ids[low + j])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return sorted_points.mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``<id>, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own
    included.  Null and blank texts have fingerprint zero and link like any
    other; rows without an id take part in no link and only adopt the
    component of their fingerprint.  Rows that repeat come out as often.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    prints = write_table(docs.select(F.col(id_column).cast("long").alias("id"),
                                     fingerprint_column(text_column, shingle_words).alias("fingerprint")),
                         f"{folder}/fingerprints")
    points = write_table(prints.filter("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")),
                         f"{folder}/points")
    groups = connected_components(fingerprint_links(points, max_bits))
    labels = (points.join(groups, points["id"] == groups["node"], "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(labels, "fingerprint", "left")
            .select(F.col("id").alias(id_column),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Rows that share an id stay together, and rows without an id all stay.
    """
    groups = near_duplicate_groups(docs, id_column=id_column, text_column=text_column)
    later = groups.filter(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(later, id_column, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents of the folder by SimHash."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
