"""Loading the project's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Reads declare only what is needed;
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("papers", "train_pairs", "test_pairs", "cite_edges", "model_scores", "source_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def papers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "papers")


def train_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_pairs")


def test_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_pairs")


def cite_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cite_edges")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def source_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_lines")
