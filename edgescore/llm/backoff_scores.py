"""Language-model scores of documents from n-gram counts with stupid backoff.

The model is counted on the documents themselves, with every word that they
have.  Words, pairs and triples are keyed by 64-bit hashes.  Texts are cut into
slices of many documents.  Each slice asks once for the counts of its different
n-grams; the keys are dealt over buckets, added up there, and the counts go back
to the slice.  So the model grows with the text and no task holds a vocabulary.

An n-gram seen once is dropped from the model, and its word is scored by the
shorter context times ``BACKOFF``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.llm.tables import by_size
from edgescore.plans.workspace import run_folder, write_keyed_table
from edgescore.sources.tables import read_table

MIN_COUNT = 2
BACKOFF = 0.4
#: About this much text is cut into words at once; a longer document is cut alone.
CUT_BYTES = 2_000_000
#: A slice ends with the document that reaches this many words.
SLICE_WORDS = 1_000_000
#: N-grams of one bucket on average, repeats included.
BUCKET_NGRAMS = 4_000_000
#: Joins the keys of the words of an n-gram.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PACKED = pa.list_(pa.binary())


def _pack(numbers: np.ndarray) -> list[bytes]:
    """Whole numbers as their lowest bytes, the next ones and so on, each compressed alone, up to the last not zero."""
    places = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    used = np.flatnonzero(places.any(axis=1))
    return [pa.compress(p.tobytes(), codec="zstd", asbytes=True) for p in places[:used[-1] + 1 if len(used) else 0]]


def _unpack(packed: list[bytes], size: int) -> np.ndarray:
    places = np.zeros((size, 8), np.uint8)
    for i, place in enumerate(packed):
        places[:, i] = np.frombuffer(pa.decompress(place, size, codec="zstd"), np.uint8)
    return places.view("<u8").ravel()


def _pack_keys(keys: np.ndarray) -> list[bytes]:
    """Keys as steps from one to the next, which are short where keys ascend."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: list[bytes], size: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, size), dtype=np.uint64)


def word_slices(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ids, sizes, n_words, n_keys, keys, codes``: documents with their words as numbers in a list of keys."""
    def finished(ids: list, sizes: list, words: list) -> pa.RecordBatch:
        found = np.concatenate(words)
        keys, code, n = np.unique(found, return_inverse=True, return_counts=True)
        order = np.lexsort((keys, -n))  # frequent words get small numbers
        number = np.empty(len(keys), np.int64)
        number[order] = np.arange(len(keys))
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([len(found)]),
             pa.array([len(keys)]),
             pa.array([_pack_keys(keys[order])], _PACKED), pa.array([_pack(number[code])], _PACKED)],
            ["ids", "sizes", "n_words", "n_keys", "keys", "codes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, words = [], [], []
        for batch in batches:
            for part in by_size(batch, 1, CUT_BYTES):
                texts = [(t or b"").split() for t in part.column(1).cast(pa.binary()).to_pylist()]
                key = {w: xxhash.xxh64_intdigest(w) for w in set().union(*texts)}
                ids += part.column(0).to_pylist()
                sizes += map(len, texts)
                words.append(np.array([x for t in texts for x in map(key.get, t)], np.uint64))
                if sum(map(len, words)) >= SLICE_WORDS:
                    yield finished(ids, sizes, words)
                    ids, sizes, words = [], [], []
        if ids:
            yield finished(ids, sizes, words)

    return (docs.select(F.col(id_column).cast("long").alias("id"), text_column)
            .mapInArrow(cut, "ids array<long>, sizes array<long>, n_words long, n_keys long, keys array<binary>, "
                             "codes array<binary>"))


def _ngrams(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the word, pair and triple that end at each word of a slice, one after another, and the words' places."""
    words = _unpack_keys(row["keys"], row["n_keys"])[_unpack(row["codes"], row["n_words"]).astype(np.int64)]
    sizes = np.array(row["sizes"], np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    pairs = np.where(place > 0, np.roll(words, 1) * _BASE + words, np.uint64(0))
    triples = np.where(place > 1, np.roll(pairs, 1) * _BASE + words, np.uint64(0))
    return np.concatenate([words, pairs, triples]), place


def ngram_requests(slices: DataFrame, buckets: int) -> DataFrame:
    """``bucket, slice, size, keys, counts``: the different n-grams of each slice, by ranges of their keys."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, counts = np.unique(_ngrams(row)[0], return_counts=True)
                at = np.searchsorted(keys, edges)
                parts = [(b, k, n) for b, (k, n) in enumerate(zip(np.split(keys, at), np.split(counts, at))) if len(k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in parts], pa.int32()), pa.array([row["slice"]] * len(parts), pa.int64()),
                     pa.array([len(k) for _, k, _ in parts], pa.int64()),
                     pa.array([_pack_keys(k) for _, k, _ in parts], _PACKED),
                     pa.array([_pack(n) for _, _, n in parts], _PACKED)],
                    ["bucket", "slice", "size", "keys", "counts"])

    return slices.mapInArrow(ask, "bucket int, slice long, size long, keys array<binary>, counts array<binary>")


def _add_up(asked: pa.Table) -> pa.Table:
    """The counts over all slices of the n-grams that each slice asked for, in its order."""
    sizes = asked["size"].to_numpy()
    keys = np.concatenate([_unpack_keys(k.as_py(), n) for k, n in zip(asked["keys"], sizes)])
    counts = np.concatenate([_unpack(c.as_py(), n) for c, n in zip(asked["counts"], sizes)])
    at = np.unique(keys, return_inverse=True)[1]
    found = np.bincount(at, counts)[at]
    answers = [_pack(part) for part in np.split(found, np.cumsum(sizes)[:-1])]
    return asked.select(["bucket", "slice", "size"]).append_column("counts", pa.array(answers, _PACKED))


def backoff_scores(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, n_words, log_score, mean_log_score`` of every document.

    Rows that share an id, or have none, are scored as one document.  Texts
    without words, null ones included, have score 0 and no mean.
    """
    folder = run_folder(docs.sparkSession, "backoff-scores")
    slices = write_keyed_table(word_slices(docs, id_column=id_column, text_column=text_column)
                               .withColumn("slice", F.monotonically_increasing_id()), f"{folder}/slices", "slice")
    total = slices.agg(F.sum("n_words")).first()[0] or 1
    counts = (ngram_requests(slices, -(-3 * total // BUCKET_NGRAMS)).groupBy("bucket")
              .applyInArrow(_add_up, "bucket int, slice long, size long, counts array<binary>"))

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        ngrams, place = _ngrams(row)
        answers = answers.sort_by("bucket")
        found = [_unpack(c.as_py(), n) for c, n in zip(answers["counts"], answers["size"].to_numpy())]
        at = np.unique(ngrams, return_inverse=True)[1]
        word, pair, triple = np.concatenate([np.zeros(0), *found])[at].reshape(3, -1)
        by_triple = (place > 1) & (triple >= MIN_COUNT)
        by_pair = ~by_triple & (place > 0) & (pair >= MIN_COUNT)
        context = np.where(by_triple, np.roll(pair, 1), np.where(by_pair, np.roll(word, 1), total))
        dropped = np.where(by_triple, 0, np.minimum(place, 2) - by_pair)
        scores = np.log(np.where(by_triple, triple, np.where(by_pair, pair, word)) / context) + dropped * math.log(BACKOFF)
        document = np.repeat(np.arange(len(row["sizes"])), row["sizes"])
        return pa.table({"id": pa.array(row["ids"], pa.int64()), "n_words": pa.array(row["sizes"], pa.int64()),
                         "log_score": np.bincount(document, scores, len(row["sizes"])).astype(float)})

    scored = slices.groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(
        score, "id long, n_words long, log_score double")
    return (scored.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
            .select(F.col("id").alias(id_column), "n_words", "log_score",
                    F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents of the folder."""
    return backoff_scores(read_table(spark, folder, "documents"))
