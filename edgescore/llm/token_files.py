"""Token ids of documents in binary files with random access to every token.

A file stores its ids as directly addressable codes.  Each id is cut into bytes,
lowest first.  Level 0 holds the lowest byte of every id; a bitmap marks the ids
that go on in level 1, and so on.  Counts of set bits before every 512th bit
turn a place in one level into the place in the next, so a token is found by a
few reads at known places, without decoding its neighbours.

Layout, all little-endian: ``MAGIC``; shard number, documents, tokens and levels
as 64-bit integers; the document ids and the end of each document as 64-bit
integers; then for each level its length (64-bit), its bytes, its bitmap (lowest
bit first) and its counts (64-bit).
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgescore.llm.tables import by_size
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table

MAGIC = b"TOKENS-1"
BLOCK_BITS = 512
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
#: A file is closed at the first document that takes it to this many tokens.
SHARD_TOKENS = 4_000_000
#: A worker that knows more words than this forgets the later half; frequent words come early.
REMEMBERED_WORDS = 800_000
#: Longer pieces, such as whole texts without spaces, are not remembered, which bounds the memory in bytes.
REMEMBERED_LETTERS = 40
#: Text that is cut into pieces at once.
_BYTES_AT_ONCE = 1_000_000
_NO_ID = np.iinfo(np.int64).min


def encode_levels(ids: np.ndarray) -> bytes:
    """The levels of one file, lowest bytes first."""
    parts, rest = [], ids.astype("<u4")
    while True:
        more = rest > 0xFF
        in_block = np.add.reduceat(more, np.arange(0, len(rest), BLOCK_BITS), dtype="<i8") if len(rest) else rest
        before = np.cumsum(in_block, dtype="<i8") - in_block
        parts += [len(rest).to_bytes(8, "little"), rest.astype(np.uint8).tobytes(),
                  np.packbits(more, bitorder="little").tobytes(), before.astype("<i8").tobytes()]
        rest = rest[more] >> 8
        if not len(rest):
            return len(parts[::4]).to_bytes(8, "little") + b"".join(parts)


class TokenFile:
    """One encoded file, held as bytes."""

    def __init__(self, data: bytes) -> None:
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        self.shard, documents, self.tokens = np.frombuffer(data, "<i8", 3, len(MAGIC)).tolist()
        at = len(MAGIC) + 24
        self.ids = np.frombuffer(data, "<i8", documents, at)
        self.ends = np.frombuffer(data, "<i8", documents, at + 8 * documents)
        at += 16 * documents
        levels, at, self.levels = int.from_bytes(data[at:at + 8], "little"), at + 8, []
        for _ in range(levels):
            n, at = int.from_bytes(data[at:at + 8], "little"), at + 8
            chunks = np.frombuffer(data, np.uint8, n, at)
            bitmap = np.frombuffer(data, np.uint8, -(-n // 8), at + n)
            at += n + len(bitmap)
            before = np.frombuffer(data, "<i8", -(-n // BLOCK_BITS), at)
            at += before.nbytes
            self.levels.append((chunks, bitmap, before))

    def token(self, place: int) -> int:
        """The id at ``place``, read without decoding any other."""
        value = 0
        for level, (chunks, bitmap, before) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * level)
            if not bitmap[place // 8] >> (place % 8) & 1:
                return value
            block = place // BLOCK_BITS
            bits = int.from_bytes(bitmap[block * BLOCK_BITS // 8:place // 8 + 1].tobytes(), "little")
            place = int(before[block]) + (bits & ((1 << (place - block * BLOCK_BITS)) - 1)).bit_count()
        raise ValueError("the last level cannot continue")

    def all_tokens(self) -> np.ndarray:
        """All ids of the file in order."""
        values = np.zeros(0, "<u4")
        for chunks, bitmap, _ in reversed(self.levels):
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            here = chunks.astype("<u4")
            here[more] |= values << 8
            values = here
        return values


@lru_cache(maxsize=1)  # a worker process keeps its words from task to task
def word_encoder(vocabulary: str, remembered: int = REMEMBERED_WORDS) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as bytes of little-endian 32-bit integers.

    The vocabulary cuts texts before every space that a visible character
    follows, and encodes the pieces one by one.  So each piece is encoded once
    and remembered.  Texts with other white space around spaces, or with one of
    the vocabulary's special tokens, are encoded as a whole.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known: dict[str, bytes] = {}
    marks: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encoded(texts: list[str]) -> list[bytes]:
        if len(known) > remembered:
            early = dict(islice(known.items(), remembered // 2))
            known.clear()
            known.update(early)
        pieces, whole = [], []
        for i, text in enumerate(texts):
            if "\0" in text or _ODD_SPACE.search(text) or any(s in text for s in special):
                pieces.append(None)
                whole.append(i)
            else:
                pieces.append(text.replace(" ", "\0 ").split("\0"))
        # A set difference with the keys would walk through all of them.
        new = [p for p in set().union(*filter(None, pieces)) if p not in known]
        stems = {p: p[:-1] for p in new if p[-1:] in _MARKS and p[-2:-1].isalpha()}
        plain = [*{p for p in new if p not in stems}.union(s for s in stems.values() if s not in known)]
        known.update(zip(plain, encode(plain)))
        known.update((p, known[stem] + marks[p[-1]]) for p, stem in stems.items())
        out = [b"".join(map(known.__getitem__, cut)) if cut else b"" for cut in pieces]
        for piece in (*plain, *stems):
            if len(piece) > REMEMBERED_LETTERS:
                del known[piece]
        for i, ids in zip(whole, encode([texts[i] for i in whole])):
            out[i] = ids
        return out

    marks.update(zip(_MARKS, encode(list(_MARKS))))
    return encoded


#: Marks that the vocabulary always cuts off a letter before them, so words are remembered without them.
_MARKS = ",.;:!?"
#: A space that ends the text or stands before other white space.
_ODD_SPACE = re.compile(r" (?:[\s\x85]|\Z)")


def _shards(vocabulary: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoded, end = word_encoder(vocabulary), end_id.to_bytes(4, "little")
        number, ids, ends, tokens = TaskContext.get().partitionId() << 24, [], [], bytearray()

        def shard() -> pa.RecordBatch:
            data = b"".join([MAGIC, np.array([number, len(ids), len(tokens) // 4], "<i8").tobytes(),
                             np.array(ids, "<i8").tobytes(), np.array(ends, "<i8").tobytes(),
                             encode_levels(np.frombuffer(bytes(tokens), "<u4"))])
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for part in (part for batch in batches for part in by_size(batch, 1, _BYTES_AT_ONCE)):
            texts = ["" if t is None else t for t in part.column(1).to_pylist()]
            for doc_id, found in zip(part.column(0).to_pylist(), encoded(texts)):
                ids.append(_NO_ID if doc_id is None else doc_id)
                tokens += found + end
                ends.append(len(tokens) // 4)
                if ends[-1] >= SHARD_TOKENS:
                    yield shard()
                    number, ids, ends, tokens = number + 1, [], [], bytearray()
        if ids:
            yield shard()

    return encode


def write_token_files(docs: DataFrame, path: str, vocabulary: str, *, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID, as_stored: bool = False) -> None:
    """Write the ids of all texts to ``path``, in ascending order of the document id.

    ``vocabulary`` is the content of a tokenizer file.  ``end_id`` closes each
    document.  A null text is written as an empty one; rows without an id come
    first.  Rows that share an id are ordered by their text.  With
    ``as_stored``, documents keep the order in which ``docs`` is stored, such
    as the random one of a mixed corpus.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    if not as_stored:
        rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = rows.mapInArrow(_shards(vocabulary, end_id), "value binary")
    # One row to a file: the text writer puts down the bytes as they are, and a line end.
    shards.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, *, id_column: str = "doc_id") -> DataFrame:
    """``<id>, start, n_tokens, ids_crc32`` of every document in the files of ``path``.

    ``start`` counts the ids of all documents before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                file = TokenFile(data.as_py())
                tokens, ends = file.all_tokens(), file.ends
                starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), file.shard)), pa.array(file.ids, mask=file.ids == _NO_ID),
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["shard", "id", "place", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    found = write_table(files.mapInArrow(read, "shard long, id long, place long, n_tokens long, ids_crc32 long"),
                        f"{run_folder(spark, 'token-files')}/documents")
    sizes = found.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return found.join(starts, "shard").select(
        F.col("id").alias(id_column), (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def vocabulary_text(folder: str | None = None) -> str:
    """The tokenizer file's content, read from ``folder`` or else from ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of the folder as token files and describe what the files hold."""
    return token_files_of(read_table(spark, folder, "documents"))


def token_files_of(docs: DataFrame, *, as_stored: bool = False) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and describe what the files hold."""
    path = f"{run_folder(docs.sparkSession, 'token-files')}/files"
    write_token_files(docs, path, vocabulary_text(), as_stored=as_stored)
    return read_token_files(docs.sparkSession, path)
