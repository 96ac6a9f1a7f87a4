"""Reading the upstream files directly from storage.

The node file is headerless CSV read with Spark's CSV reader (six nullable
strings, Spark's CSV defaults); pair and edge files are text read
line by line and split with the same rules as landed lines.  Plain text reads
carry no line numbers, so ``line_no`` is null here; tables of landed lines
(``edgescore.sources.landed``) keep exact line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.sources import landed

NODE_SCHEMA = ("node_id string, year string, title string, authors string, journal string, "
               "abstract string")


def read_node_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headerless six-field node CSV with Spark's CSV defaults (extra options allowed)."""
    return spark.read.csv(path, schema=NODE_SCHEMA, header=False, **options)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with the file they came from: path, line_no (null), line."""
    return spark.read.text(path).select(F.input_file_name().alias("path"),
                                        F.lit(None).cast("bigint").alias("line_no"),
                                        F.col("value").alias("line"))


def read_labeled_pair_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(pairs, malformed lines) of a 'src dst label' file."""
    return landed.parse_labeled_lines(read_lines(spark, path))


def read_candidate_pair_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(pairs, malformed lines) of a 'src dst' file."""
    return landed.parse_two_field_lines(read_lines(spark, path), " ")


def read_edge_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(edges, malformed lines) of a tab-separated edge file."""
    return landed.parse_two_field_lines(read_lines(spark, path), "\t")
