"""Near-duplicate documents by MinHash signatures and an inverted join of their coordinates.

A document is the set of its word shingles, and its signature has one smallest
hash for each of ``COORDINATES`` hash functions.  Two sets agree in a coordinate
with the probability of their similarity, so near duplicates agree in at least
``MIN_MATCHES`` of them.

Documents are posted under their coordinate values and meet there.  Values are
ordered by how many documents have them, and a document is posted only under as
many of its rarest ones as could hold the first agreement.  Most documents share
too few values with any other and are never posted.  Groups that agree in
enough coordinates are then compared by their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.llm.components import connected_components
from edgescore.llm.runs import runs, spanning_links
from edgescore.llm.tables import by_size
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table

SHINGLE_WORDS = 3
MIN_PERCENT = 85
COORDINATES = 64
#: Sets as similar as ``MIN_PERCENT`` agree in fewer coordinates with a probability of 2.4 in a million.
MIN_MATCHES = 40
#: Documents, and shingles of documents, of one group that a task compares with as many others.
BLOCK_DOCUMENTS = 8192
BLOCK_SHINGLES = 4_000_000
#: Keys of texts sent to every task at once, 16 bytes each; more are looked up by a shuffle of the texts.
BROADCAST_ROWS = 2_000_000
#: Shingles that are hashed for all coordinates at once.
_SHINGLES_AT_ONCE = 32_768
_BYTES_AT_ONCE = 2_000_000

_RANDOM = np.random.default_rng(20_11)
_FLIPS = _RANDOM.integers(0, 1 << 64, COORDINATES, np.uint64)
_FACTORS = _RANDOM.integers(0, 1 << 64, COORDINATES, np.uint64) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[bytes | None], shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles.

    Words are lower-cased (A-Z) and separated by ASCII white space.  A text with
    fewer words is one shingle, and one without words has none.
    """
    words = [(t or b"").lower().split() for t in texts]
    hashed = {w: xxhash.xxh3_64_intdigest(w) or 1 for w in set().union(*words)}
    found = []
    for some in words:
        keys = np.fromiter(map(hashed.get, some), np.uint64, len(some))
        if 0 < len(keys) < shingle_words:
            keys = np.concatenate([np.zeros(shingle_words - len(keys), np.uint64), keys])
        count = max(0, len(keys) - shingle_words + 1)
        together = np.zeros(count, np.uint64)
        for i in range(shingle_words):
            together = _mixed(together + keys[i:i + count])
        found.append(np.unique(together))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row for each set, none of them empty: its smallest hash under every hash function."""
    found = np.empty((len(sets), COORDINATES), np.uint64)
    sizes = np.cumsum([len(s) for s in sets]) // _SHINGLES_AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sets)] if sets else []
    for low, high in zip(bounds, bounds[1:]):
        joined = np.concatenate(sets[low:high])
        lengths = [len(s) for s in sets[low:high]]
        starts = np.cumsum([0, *lengths[:-1]])
        for i in range(COORDINATES):
            found[low:high, i] = np.minimum.reduceat((joined ^ _FLIPS[i]) * _FACTORS[i], starts)
    return found


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coordinate = np.arange(COORDINATES, dtype=np.uint64)
    for batch in batches:
        for rows in by_size(batch, 1, _BYTES_AT_ONCE):
            sets = shingle_sets(rows.column("text").cast(pa.binary()).to_pylist())
            full = np.array([len(s) > 0 for s in sets], bool)
            values = np.zeros((len(sets), COORDINATES), np.uint64)
            values[full] = _mixed(signatures([s for s in sets if len(s)]) + coordinate)
            keys = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("text_key"), pa.array(keys, mask=~full), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * COORDINATES, pa.int32()),
                                          pa.array(values.view(np.int64).ravel())),
                 pa.array([v.astype(np.uint8).tobytes() for v in values], pa.binary())],
                ["id", "text_key", "key", "n_shingles", "coordinates", "sketch"])


def _in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """``rows`` with ``low`` and ``high``: every two blocks of a group meet under one such pair.

    A group of one block, as nearly all are, is not copied.
    """
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("own"))
    return (rows.withColumn("blocks", blocks.cast("int")).withColumn("own", own)
            .withColumn("other", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0)))))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("blocks", "own", "other"))


def _sketches(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _links(keys: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(keys[ends[:, 0]]), pa.array(keys[ends[:, 1]])], ["a", "b"])


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents under one coordinate value that agree in enough coordinates."""
    for rows in runs(batches, 3):
        if rows.num_rows > 1:
            sketches = _sketches(rows)
            yield _links(rows.column("key").to_numpy(), spanning_links(rows.num_rows, lambda at, others: (
                np.count_nonzero(sketches[others] == sketches[at], axis=1) >= MIN_MATCHES)))


def similar(first: int, second: int, common: int, percent: int = MIN_PERCENT) -> bool:
    """Whether sets of these sizes with so many common members are near duplicates."""
    return 100 * common >= percent * (first + second - common)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of one group whose full sets are similar."""
    for rows in runs(batches, 3):
        if rows.num_rows < 2:
            continue
        sketches, sets = _sketches(rows), shingle_sets(rows.column("text").cast(pa.binary()).to_pylist())
        sizes = np.array([len(s) for s in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        coded = np.split(codes, np.cumsum(sizes)[:-1])
        present = np.zeros(len(distinct), bool)

        def near(at: int, others: np.ndarray) -> np.ndarray:
            hit = np.zeros(len(others), bool)
            # A one-byte sketch never has fewer matches than the signature.
            able = (np.count_nonzero(sketches[others] == sketches[at], axis=1) >= MIN_MATCHES) & similar(
                sizes[at], sizes[others], np.minimum(sizes[at], sizes[others]))
            present[coded[at]] = True
            for i in np.flatnonzero(able).tolist():
                other = others[i]
                hit[i] = similar(sizes[at], sizes[other], np.count_nonzero(present[coded[other]]))
            present[coded[at]] = False
            return hit

        yield _links(rows.column("key").to_numpy(), spanning_links(len(sets), near))


def _linked(rows: DataFrame, group: str, link, *more: str) -> DataFrame:
    """``a, b`` of the links that ``link`` finds in each pair of blocks of each group."""
    return (rows.select(group, "low", "high", "key", "sketch", *more).repartition(group, "low", "high")
            .sortWithinPartitions(group, "low", "high").mapInArrow(link, "a long, b long"))


def posted(distinct: DataFrame, folder: str) -> DataFrame:
    """``value, documents, key``: the coordinate values under which each set has to be looked for.

    Two sets that agree in ``MIN_MATCHES`` values share one of the first
    ``COORDINATES - MIN_MATCHES + 1`` of either, in any common order of all
    values.  Here rare ones come first, and those of a single set need no look.
    """
    values = distinct.select("key", F.explode("coordinates").alias("value"))
    counts = write_table(values.groupBy("value").agg(F.count("*").alias("documents")).filter("documents > 1"),
                         f"{folder}/values")
    shared = (values.join(counts, "value").groupBy("key")
              .agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("shared"))
              .filter(F.size("shared") >= MIN_MATCHES))
    first = F.slice("shared", F.lit(1), F.size("shared") - MIN_MATCHES + 1)
    return shared.select("key", F.explode(first).alias("v")).select("v.value", "v.documents", "key")


def near_duplicate_sets(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own
    included, and ``kept`` marks the rows that have it.  Null and blank texts
    have no shingles and link with nothing.  Rows without an id adopt the
    component of their text, if it has one.  Rows that repeat come out as often.
    """
    folder = run_folder(docs.sparkSession, "minhash")
    texts = docs.select(F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    measured = write_table(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                    F.xxhash64(text_column).alias("text_key")).mapInArrow(
            _measured, "id long, text_key long, key long, n_shingles long, coordinates array<long>, sketch binary"),
        f"{folder}/sets")
    # Equal sets are one from here on, found again by the text of one of them.
    distinct = write_table(measured.filter("key IS NOT NULL").groupBy("key").agg(
        F.min("text_key").alias("text_key"), F.first("coordinates").alias("coordinates"),
        F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")), f"{folder}/distinct")

    posts = write_table(posted(distinct, folder), f"{folder}/posts").join(distinct.select("key", "sketch"), "key")
    matches = _linked(_in_blocks(posts, F.ceil(F.col("documents") / BLOCK_DOCUMENTS)), "value", _matching)
    groups = write_table(connected_components(matches), f"{folder}/groups")

    members = groups.join(distinct.drop("coordinates"), groups["node"] == distinct["key"]).drop("node")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("all_shingles"))
    members = write_table(members.join(sizes, "component"), f"{folder}/members")
    wanted = members.select("text_key", "key")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    found = texts.join(wanted, "text_key").groupBy("key").agg(F.first("text").alias("text"))
    full = _in_blocks(members.join(found, "key"), F.ceil(F.col("all_shingles") / BLOCK_SHINGLES))
    joined = connected_components(_linked(full, "component", _confirmed, "text"))

    ids = measured.groupBy("key").agg(F.min("id").alias("id"))
    labelled = ids.join(joined, ids["key"] == joined["node"], "left").select(
        "key", "id", F.coalesce("component", "key").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("key", "component_id")
    own = F.coalesce("component_id", "id")
    return measured.select("id", "key", "n_shingles").join(labels, "key", "left").select(
        F.col("id").alias(id_column), "n_shingles", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept"))


def near_duplicates_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents of the folder by the similarity of their shingle sets."""
    return near_duplicate_sets(read_table(spark, folder, "documents"))
