"""From raw documents to a tokenised training corpus.

Each stage takes the documents that the stage before it kept.  Between stages
they are written to the shared folder, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgescore.llm.decontaminate import clean_documents
from edgescore.llm.mixing import mix_sources, tempered_rates
from edgescore.llm.quality import good_documents
from edgescore.llm.simhash import one_of_each_group
from edgescore.llm.token_files import token_files_of
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order."""
    return mix_sources(docs, tempered_rates(docs)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the random order of the mix and describe what they hold."""
    return token_files_of(docs, as_stored=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder; returns what the token files hold."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
