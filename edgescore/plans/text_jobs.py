"""Jobs over the paper table: text preparation, sampling and quality.

Each job takes a session and the folder holding the tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.functions.text import split_authors as split_authors_column
from edgescore.functions.vectors import sparse_entries
from edgescore.operators import quality
from edgescore.operators import text_prep as T
from edgescore.plans.sql_common import USABLE_YEAR
from edgescore.plans.workspace import run_folder
from edgescore.sources import sampling, tables


def fill_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Papers with null title, authors, journal and abstract replaced by ''."""
    return T.fill_and_split(tables.papers(spark, folder)).select(*T.PAPER_COLUMNS)


def split_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Each paper's author field split at every comma, pieces kept as written."""
    return tables.papers(spark, folder).select(
        "node_id", split_authors_column("authors").alias("authors_tokens"))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased title and abstract tokens, cut at single whitespace characters."""
    return T.tokenize(tables.papers(spark, folder)).select(
        "node_id", "title_tokens", "abstract_tokens")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Title and abstract tokens without English stop words, order and repeats kept."""
    return T.tokenize(tables.papers(spark, folder)).select(
        "node_id", "title_clean", "abstract_clean")


def hashed_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Clean abstract token counts per paper row and hash bucket."""
    return T.bucket_counts(tables.papers(spark, folder))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF of every abstract hash bucket."""
    return T.idf_weights(tables.papers(spark, folder))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight per paper row and non-empty bucket, unnormalised."""
    prepared = T.prepare_nodes(tables.papers(spark, folder))
    idx, val = sparse_entries("tf_idf")
    return (prepared.nodes.select("node_id", F.explode(F.arrays_zip(
        idx.alias("bucket"), val.alias("weight"))).alias("e"))
        .select("node_id", F.col("e.bucket").cast("int").alias("bucket"),
                F.col("e.weight").alias("weight")))


def prepare_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared attributes of every paper row with its sparse TF-IDF vector.

    The fitted preparation is saved as a ``PipelineModel`` under the shared
    checkpoint root, so later papers can get the same weights.
    """
    prepared = T.prepare_nodes(tables.papers(spark, folder))
    prepared.model.write().save(f"{run_folder(spark, 'prepare_nodes')}/preparation")
    idx, val = sparse_entries("tf_idf")
    return prepared.nodes.select(
        "node_id", "year", "journal", "authors_tokens", "title_clean", "abstract_clean",
        idx.cast("array<int>").alias("tfidf_indices"), val.alias("tfidf_values"))


def sample_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """About a tenth of paper rows, each kept independently."""
    return sampling.sample_rows(tables.papers(spark, folder))


def sample_nodes_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of about a tenth of paper ids, chosen by a hash of seed and id."""
    return sampling.sample_by_id(tables.papers(spark, folder))


def validate_papers(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality summary of the paper table."""
    return quality.validate_papers(tables.papers(spark, folder))


# ---------------------------------------------------------------- DuckDB statements
# Independent SQL statements of what the jobs above return, used in tests.

FILL_MISSING_TEXT_SQL = """
SELECT node_id, year, coalesce(title, '') AS title, coalesce(authors, '') AS authors,
       coalesce(journal, '') AS journal, coalesce(abstract, '') AS abstract
FROM papers"""

VALIDATE_PAPERS_SQL = f"""
SELECT count(*)::BIGINT AS row_count,
       count(DISTINCT node_id)::BIGINT AS distinct_ids,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM papers)))::BIGINT
         AS duplicate_rows,
       (SELECT count(*) FROM (SELECT node_id FROM (SELECT DISTINCT * FROM papers)
                              GROUP BY node_id HAVING count(*) >= 2))::BIGINT
         AS conflicting_ids,
       count(*) FILTER (WHERE {USABLE_YEAR.format('year')} IS NULL)::BIGINT AS bad_year,
       count(*) FILTER (WHERE coalesce(title, '') = '')::BIGINT AS null_title,
       count(*) FILTER (WHERE coalesce(authors, '') = '')::BIGINT AS null_authors,
       count(*) FILTER (WHERE coalesce(journal, '') = '')::BIGINT AS null_journal,
       count(*) FILTER (WHERE coalesce(abstract, '') = '')::BIGINT AS null_abstract
FROM papers"""
