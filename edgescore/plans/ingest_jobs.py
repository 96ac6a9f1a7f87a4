"""Jobs that parse landed upstream files into typed tables.

The readers return one row per parsed line with its path and line number;
the pair readers also write the lines they cannot parse to a quarantine
table rather than failing.  ``ingest_landed_files`` parses every landed line
once and writes the node, training, candidate and citation tables, the
quarantine and a per-file load report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources import landed, tables


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node CSV lines as path, line_no and six nullable strings."""
    return landed.read_nodes(tables.source_lines(spark, folder))


def _with_quarantine(spark: SparkSession, job: str, parsed: tuple) -> DataFrame:
    good, bad = parsed
    work = run_folder(spark, job)
    write_table(bad, f"{work}/quarantine")
    return write_table(good, f"{work}/parsed")


def read_labeled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines as typed labelled pairs; malformed lines quarantined."""
    return _with_quarantine(spark, "read_labeled_pairs",
                            landed.read_labeled_pairs(tables.source_lines(spark, folder)))


def read_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Testing lines as candidate pairs; malformed lines quarantined."""
    return _with_quarantine(spark, "read_candidate_pairs",
                            landed.read_candidate_pairs(tables.source_lines(spark, folder)))


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Citation lines as directed edges; malformed lines quarantined."""
    return _with_quarantine(spark, "read_edges",
                            landed.read_edges(tables.source_lines(spark, folder)))


def ingest(lines: DataFrame, out: str) -> DataFrame:
    """Parse all landed lines once and write the typed tables under ``out``.

    Writes ``nodes``, ``labeled_pairs``, ``candidate_pairs``, ``edges``,
    ``quarantine`` (path, line_no, line) and ``report``; returns the report:
    one row per path with kind, distinct lines, loaded, quarantined and blank.
    """
    parsed = landed.parse_all(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = parsed.filter(F.col("status") == "loaded")
        write_table(loaded.filter(F.col("kind") == "nodes")
                    .select("path", "line_no", *landed.NODE_FIELDS), f"{out}/nodes")
        write_table(loaded.filter(F.col("kind") == "training")
                    .select("path", "line_no", "src_id", "dst_id", "label"),
                    f"{out}/labeled_pairs")
        write_table(loaded.filter(F.col("kind") == "testing")
                    .select("path", "line_no", "src_id", "dst_id"), f"{out}/candidate_pairs")
        write_table(loaded.filter(F.col("kind") == "edges")
                    .select("path", "line_no", "src_id", "dst_id"), f"{out}/edges")
        write_table(parsed.filter(F.col("status") == "quarantined")
                    .select("path", "line_no", "line"), f"{out}/quarantine")
        report = parsed.groupBy("path").agg(
            F.first("kind", ignorenulls=True).alias("kind"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "loaded").alias("loaded"),
            F.count_if(F.col("status") == "quarantined").alias("quarantined"),
            F.count_if(F.col("status") == "blank").alias("blank"))
        return write_table(report, f"{out}/report")
    finally:
        parsed.unpersist()


def ingest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed file into typed tables; per-file load counts."""
    return ingest(tables.source_lines(spark, folder), run_folder(spark, "ingest_landed_files"))
