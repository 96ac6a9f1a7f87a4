"""Document quality rules: repetition counts and compression bands.

Natural text compresses by a predictable factor for its length.  Text far below
that factor repeats itself; text far above it is noise such as encoded data.
The whole document must stay inside its band, and so must nearly all of the
overlapping chunks of a long one, so a repetitive stretch cannot hide in it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.llm.tables import unused_names
from edgescore.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.20
WINDOW_WORDS = 5
CHUNK_BYTES = 4096
LONG_WORD_BYTES = 40
#: Up to this many bytes, a text's compressed size must be between these shares of its size.  Prose lies
#: well inside; encoded data comes to about 0.75.  Very short texts do not compress, so they have no upper limit.
BANDS = ((200, 0.30, float("inf")), (1000, 0.25, 0.95), (4096, 0.20, 0.70), (float("inf"), 0.15, 0.65))
#: The share of chunks that may lie outside their band, such as a table of contents in a book.
MAX_BAD_CHUNKS = 0.1
_SYMBOLS = re.compile(rb"[#*$%&|<>]")

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, bad_chunks long, n_chunks long")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside ``window``-word windows that occur at least twice in the text."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    windows = [joined[a:b] for a, b in zip((ends - lengths).tolist(), ends[window - 1:].tolist())]
    if len(set(windows)) == count:
        return 0
    seen = Counter(windows)
    repeated = np.fromiter((seen[w] > 1 for w in windows), np.int8, count)
    return int((np.convolve(repeated, np.ones(window, np.int8)) > 0).sum())


def outside_band(size: int, packed: int) -> bool:
    """Whether a text of ``size`` bytes that packs to ``packed`` is repetitive or noise."""
    low, high = next((low, high) for limit, low, high in BANDS if size <= limit)
    return not low * size <= packed <= high * size


def overlapping_chunks(text: bytes) -> list[bytes]:
    """Chunks of ``CHUNK_BYTES``, each half over the one before and the last at the end; none for a shorter text."""
    last = len(text) - CHUNK_BYTES
    return [text[at:at + CHUNK_BYTES] for at in (*range(0, last, CHUNK_BYTES // 2), last)] if last > 0 else []


def measure(text: bytes | None, packer: zstandard.ZstdCompressor) -> tuple:
    """The numbers of ``RESULT`` for one UTF-8 text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    letters = b"".join(words)
    seen, repeats = set(), 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            repeats += line in seen
            seen.add(line)
    size = len(text)
    ratio = len(packer.compress(text)) / size if size else 0.0
    # Long words, such as encoded data, are put together, so they cannot hide by being scattered in prose.
    unbroken = [w for w in words if len(w) > LONG_WORD_BYTES] if size > CHUNK_BYTES else []
    chunks = overlapping_chunks(
        b" ".join([w for w in words if len(w) <= LONG_WORD_BYTES] + unbroken) if unbroken else text)
    bad = sum(outside_band(len(c), len(packer.compress(c))) for c in chunks)
    return (len(words), len(letters.decode("utf-8", "replace")), len(_SYMBOLS.findall(text)), repeats,
            repeated_words(words), ratio, bad, len(chunks))


def _measurements(text: Column) -> Column:
    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = [pa.float64() if name == "ratio" else pa.int64() for name in names]

    @F.arrow_udf(RESULT)
    def measured(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        rows = [measure(t, packer) for t in texts.cast(pa.binary()).to_pylist()]
        columns = list(zip(*rows)) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measured(text)


def _in_band(size: Column, ratio: Column) -> Column:
    verdict = F.lit(False)
    for limit, low, high in reversed(BANDS):
        verdict = F.when(size <= F.lit(limit), ratio.between(low, high)).otherwise(verdict)
    return verdict


def quality_column(text: Column) -> Column:
    """Counts and verdict of a text column as one struct."""
    def judged(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > F.lit(MAX_REPEATED_SHARE) * m["n_words"])
        kept = (~failed & _in_band(F.octet_length(text), m["ratio"])
                & (m["bad_chunks"] <= F.lit(MAX_BAD_CHUNKS) * m["n_chunks"]))
        return F.struct(*[m[field.split()[0]].alias(field.split()[0]) for field in RESULT.split(", ")],
                        failed.alias("base_failed"), F.coalesce(kept, F.lit(False)).alias("kept"))

    return F.transform(F.array(_measurements(text)), judged)[0]


def quality_rules(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and verdict for every row of ``docs``, read once and without a shuffle.

    ``base_failed`` marks texts under ten words and those with over a fifth of
    their words in repeated five-word windows; ``kept`` also needs the
    compression bands.  Null and empty texts have no words and are not kept.
    """
    return docs.select(id_column, quality_column(F.col(text_column)).alias("_q")).select(id_column, "_q.*")


def good_documents(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns."""
    name, = unused_names(docs, "_quality")
    return docs.withColumn(name, quality_column(F.col(text_column))).filter(F.col(name)["kept"]).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts for all documents of the folder."""
    return quality_rules(read_table(spark, folder, "documents"))
