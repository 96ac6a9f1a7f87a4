"""Text preparation of papers: tokens, stop words, hashed term counts and TF-IDF.

The stages are Spark ML transformers, so a fitted preparation can be saved and
applied to later papers with the same weights.  Only the IDF stage needs a fit,
which is one distributed aggregate of document frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgescore.functions.text import FILLED_TEXT_COLUMNS, split_authors
from edgescore.functions.vectors import sparse_entries

# Width of the hashed term-frequency vector of an abstract.
TF_BUCKETS = 10_000

PAPER_COLUMNS = ("node_id", "year", "title", "authors", "journal", "abstract")


def token_stages() -> list:
    """Tokenise and remove stop words from title and abstract (no fit needed)."""
    return [
        Tokenizer(inputCol="abstract", outputCol="abstract_tokens"),
        StopWordsRemover(inputCol="abstract_tokens", outputCol="abstract_clean"),
        Tokenizer(inputCol="title", outputCol="title_tokens"),
        StopWordsRemover(inputCol="title_tokens", outputCol="title_clean"),
    ]


def tfidf_stages(num_features: int = TF_BUCKETS) -> list:
    """Hash clean abstract tokens into counts, then weight them by IDF."""
    return [
        HashingTF(inputCol="abstract_clean", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tf_idf"),
    ]


def fill_and_split(papers: DataFrame) -> DataFrame:
    """Fill missing text with '' and split authors at commas."""
    return (papers.na.fill("", subset=list(FILLED_TEXT_COLUMNS))
            .withColumn("authors_tokens", split_authors("authors")))


def tokenize(papers: DataFrame) -> DataFrame:
    """Filled papers with author lists and raw and clean title and abstract tokens."""
    df = fill_and_split(papers)
    for stage in token_stages():
        df = stage.transform(df)
    return df


def hashed_term_counts(papers: DataFrame, num_features: int = TF_BUCKETS) -> DataFrame:
    """Tokenised papers plus ``tf``, the hashed counts of clean abstract tokens."""
    return tfidf_stages(num_features)[0].transform(tokenize(papers))


@dataclass
class PreparedNodes:
    """A fitted text preparation and the papers it produced."""

    model: PipelineModel
    nodes: DataFrame

    def apply(self, papers: DataFrame) -> DataFrame:
        """Prepare other papers with the same fitted weights."""
        return self.model.transform(fill_and_split(papers))


def prepare_nodes(papers: DataFrame, num_features: int = TF_BUCKETS) -> PreparedNodes:
    """Fill, split, tokenise, hash and TF-IDF-weight every paper row.

    The IDF is fitted over the rows given, repeats counted, which is the one
    aggregate this step runs.
    """
    base = fill_and_split(papers)
    model = Pipeline(stages=token_stages() + tfidf_stages(num_features)).fit(base)
    return PreparedNodes(model, model.transform(base))


def bucket_counts(papers: DataFrame, num_features: int = TF_BUCKETS) -> DataFrame:
    """One row per paper row and hash bucket holding at least one clean token.

    Columns: node_id, bucket, term_count.
    """
    tf = hashed_term_counts(papers, num_features)
    idx, val = sparse_entries("tf")
    return (tf.select("node_id", F.explode(F.arrays_zip(idx.alias("bucket"),
                                                        val.alias("term_count"))).alias("e"))
            .select("node_id", F.col("e.bucket").cast("int").alias("bucket"),
                    F.col("e.term_count").alias("term_count")))


def idf_weights(papers: DataFrame, num_features: int = TF_BUCKETS) -> DataFrame:
    """Document frequency and IDF weight of every hash bucket, zero counts included.

    Computed as a Spark aggregate over the exploded bucket lists; it gives the
    same weights ``ln((m + 1) / (doc_freq + 1))`` that the IDF stage fits.
    """
    spark = papers.sparkSession
    tf = hashed_term_counts(papers, num_features)
    idx, _ = sparse_entries("tf")
    df = tf.select(F.explode(idx).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("doc_freq"))
    m = papers.count()
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    doc_freq = F.coalesce(F.col("doc_freq"), F.lit(0)).cast("bigint")
    return (buckets.join(df, "bucket", "left")
            .select("bucket", doc_freq.alias("doc_freq"),
                    F.log(F.lit(float(m + 1)) / (doc_freq + 1)).alias("idf")))
