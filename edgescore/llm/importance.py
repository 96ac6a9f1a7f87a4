"""Drawing documents whose wording resembles a target text, by importance resampling.

Runs of one to three words are counted in hashed buckets, once over all
documents and once over the target texts.  A bucket gains by how much likelier
it is in the target; a document weighs as much as the gains of its runs.  Texts
are scanned once: their buckets are kept in a table, two bytes for each run,
which costs far less than a second scan.  The
draw adds Gumbel noise to the weights and takes the highest sums, which samples
without replacement in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.llm.numbering import numbered
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table

BUCKETS = 10_000
#: Weights and noise are whole thousandths.
SCALE = 1000
SEED = 42
MIN_WORDS = 20
DRAWN_PERCENT = 5
#: Runs hashed before they are packed, which bounds what a very long text holds at once.
RUNS_AT_ONCE = 1_000_000
_BYTES_AT_ONCE = 8_000_000

#: Lower-cases A-Z and turns every other ASCII character but a digit or letter into a space.
_CLEAN = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 0x20 for i in range(0x80)) + bytes(range(0x80, 0x100))
#: A word and, where the text goes on, the two words after it.  Overlapped scanning starts one at every word.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?+( [^ ]++)?+")


def run_buckets(text: bytes) -> bytes:
    """Buckets of all runs of one to three words of a UTF-8 text, as little-endian 16-bit integers."""
    cleaned = b" ".join(text.translate(_CLEAN).split())
    packed, found = [], []
    for match in _RUNS.finditer(cleaned, overlapped=True):
        first, second, third = match.groups()
        # Each longer run goes on from the checksum of the shorter one.
        found.append(check := crc32(first))
        if second:
            found.append(check := crc32(second, check))
            if third:
                found.append(crc32(third, check))
        if len(found) >= RUNS_AT_ONCE:
            packed.append((np.array(found, np.uint32) % BUCKETS).astype("<u2").tobytes())
            found = []
    packed.append((np.array(found, np.uint32) % BUCKETS).astype("<u2").tobytes())
    return b"".join(packed)


def scanned(texts: DataFrame) -> DataFrame:
    """``id, buckets`` for every row of ``texts(id, text)``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, size, start = [], 0, 0
            for text in batch.column(1).cast(pa.binary()):
                packed.append(run_buckets(text.as_py() or b""))
                size += len(packed[-1])
                if size > _BYTES_AT_ONCE or start + len(packed) == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(packed)), pa.array(packed, pa.binary())], ["id", "buckets"])
                    packed, size, start = [], 0, start + len(packed)

    return texts.mapInArrow(scan, "id long, buckets binary")


def bucket_counts(packed: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_py(), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = np.zeros(BUCKETS, np.int64)
    rows = packed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # at most one row for each bucket
        counted[bucket] = n
    return counted


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: int | None, seed: int = SEED) -> int:
    """Thousandths of Gumbel noise from a hash of the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-SCALE * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text") -> DataFrame:
    """``<id>, n_features, weight, score, rank`` of every row of ``docs``.

    ``rank`` orders the drawn documents from 1 and is null for all others.
    Documents with fewer than ``MIN_WORDS`` words are never drawn.  Null texts
    have no words; rows without an id all get the same noise and rank last
    among equal scores.  Repeated rows are drawn one by one.  An empty
    ``target`` makes buckets gain that are rare in ``docs``.
    """
    folder = run_folder(docs.sparkSession, "resampling")
    packed = write_table(scanned(docs.select(F.col(id_column).cast("long").alias("id"),
                                             F.col(text_column).alias("text"))), f"{folder}/buckets")
    wanted = scanned(target.select(F.lit(None).cast("long").alias("id"), F.col(target_column).alias("text")))
    gains = bucket_gains(bucket_counts(packed), bucket_counts(wanted))

    @F.arrow_udf("n_features long, weight long, noise long")
    def weigh(ids: pa.Array, packed: pa.Array) -> pa.Array:
        rows = []
        for doc_id, buckets in zip(ids.to_pylist(), packed):
            found = np.frombuffer(buckets.as_py(), "<u2")
            rows.append((len(found), int(gains[found].sum()), gumbel_noise(doc_id)))
        columns = zip(*rows) if rows else [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["n_features", "weight", "noise"])

    scored = write_table(
        packed.select("id", weigh("id", "buckets").alias("w"))
        .select("id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("w.noise")).alias("score"),
                # n words have 3n - 3 runs, from two words on.
                (F.col("w.n_features") >= 3 * MIN_WORDS - 3).alias("able"),
                F.monotonically_increasing_id().alias("row")),
        f"{folder}/scores")
    drawn = DRAWN_PERCENT * scored.filter("able").count() // 100
    ordered = numbered(scored, [F.desc("able"), F.desc("score"), F.asc_nulls_last("id"), F.asc("row")], "place")
    return ordered.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                          F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh all documents of the folder by their likeness to its benchmark, and draw from them."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
