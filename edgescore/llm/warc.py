"""Web archives: writing pages as WARC records and reading the records back.

Equal payloads are stored once; the other pages that have them become revisit
records.  A reader cannot trust every place where a record seems to start,
since a payload may contain such text itself.  So each seeming start names its
successor by its stated length, and only starts that are reached from the
beginning of the file are records.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
#: Payloads of fewer bytes are stored again for every page.
MIN_REVISIT_BYTES = 1000
#: Records in one archive, by the size of their payloads: an archive stays near 130 MB, or holds one page.
RECORDS_PER_FILE = {1 << 16: 2000, 1 << 21: 64, 1 << 26: 2, (1 << 31) - 1: 1}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Revisits sent to every task at once; more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n")
RECORD = ("record_id string, uri string, record_type string, payload_digest string, payload_bytes long, "
          "refers_to string")
HEADERS = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Type", "WARC-Payload-Digest", "WARC-Payload-Length",
           "WARC-Refers-To")


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, digest, size, refers_to``: payloads of pages that the page with the largest id stores.

    ``pages`` has ``page_id, digest, size``.
    """
    large = pages.filter((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    stored = (large.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    return (large.join(stored, ["digest", "size"]).filter("page_id < refers_to")
            .select("page_id", "digest", "size", "refers_to").distinct())


def write_archives(pages: DataFrame, path: str, fetched: datetime | None = None) -> None:
    """Write one record for every row of ``pages(page_id, url, html)`` under ``path``.

    ``fetched`` is the time that the records carry, by default that of the call.

    A null page has an empty payload; its missing url or id is left empty.
    Pages that repeat with their id repeat as records of the same id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    again = write_table(revisits(pages.select("page_id", "digest", "size")),
                        f"{run_folder(pages.sparkSession, 'archives')}/revisits")
    if again.count() <= BROADCAST_ROWS:
        again = F.broadcast(again)

    def line(name: str, value: F.Column) -> F.Column:
        return F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce(F.col("html"), F.lit("")))
    date = (fetched or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(VERSION.decode()),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        # A line end inside an address would end the header.
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("size")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
                                 line("WARC-Profile", F.lit(SAME_PAYLOAD))))
        .otherwise(line("Content-Type", F.lit("text/html; charset=utf-8"))), line("Content-Length", F.octet_length(body)), F.lit("\r\n"), body)
    # The writer closes each row with the two line ends that close a record.
    # An id may occur with several payloads, of which only some are stored elsewhere.
    records = pages.join(again, ["page_id", "digest", "size"], "left").select("size", record.alias("value"))
    limit = F.lit(None)
    for most in sorted(RECORDS_PER_FILE, reverse=True):
        limit = F.when(F.col("size") <= most, most).otherwise(limit)
    # Nearly always all pages are small, and this is one write.
    for most, in pages.select(limit).distinct().collect() or [(min(RECORDS_PER_FILE),)]:
        (records.filter(limit == most).select("value").write.mode("append").option("lineSep", END.decode())
         .option("maxRecordsPerFile", RECORDS_PER_FILE[most]).text(path))


def candidates(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Offsets where a record may start, and the offset after each by its stated length."""
    starts, after = [], []
    at = data.find(VERSION)
    while at >= 0:
        header_end = data.find(END, at)
        length = _LENGTH.search(data, at, header_end + 2) if header_end >= 0 else None
        if length:
            starts.append(at)
            after.append(header_end + len(END) + int(length[1]) + len(END))
        at = data.find(VERSION, at + 1)
    return np.array(starts, np.int64), np.array(after, np.int64)


def reachable(starts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Marks the starts that a chain of successors from offset 0 reaches.

    Pointer jumping: every pass doubles the length of the jumps, so a chain of
    n records takes about log2(n) passes.
    """
    end = len(starts)
    place = np.searchsorted(starts, after)
    exact = (place < end) & (starts[np.minimum(place, end - 1)] == after) if end else np.zeros(0, bool)
    jump = np.append(np.where(exact, place, end), end)
    reached = np.zeros(end + 1, bool)
    if end and starts[0] == 0:
        reached[0] = True
        while True:
            before = reached.sum()
            reached[jump[reached]] = True
            jump = jump[jump]
            if reached.sum() == before and (jump == end).all():
                break
    return reached[:end]


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of one archive, in order."""
    starts, after = candidates(data)
    for index in np.flatnonzero(reachable(starts, after)):
        start, body = int(starts[index]), data.find(END, int(starts[index])) + len(END)
        lines = data[start + len(VERSION):body - len(END)].decode("utf-8", "replace").split("\r\n")
        yield dict(line.split(": ", 1) for line in lines if ": " in line), data[body:int(after[index]) - len(END)]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The columns of ``RECORD`` for every record in the archives under ``path``.

    Digest and size of a stored payload are taken from its bytes, those of a
    revisit from its header.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for headers, payload in read_records(data.as_py()):
                    record_id, uri, kind, digest, size, refers_to = (headers.get(h) for h in HEADERS)
                    if kind != "revisit":
                        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
                    rows.append((record_id, uri, kind, digest.removeprefix("sha1:"), int(size), refers_to))
                columns = list(zip(*rows)) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if n == "payload_bytes" else pa.string())
                     for n, c in zip(names, columns)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def _page_number(urn: str) -> F.Column:
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages of the folder to archives and describe the records read back."""
    path = f"{run_folder(spark, 'archives')}/warc"
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_number("refers_to").alias("refers_to"))
