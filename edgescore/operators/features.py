"""Pair features: word, author and abstract overlap, year gap, journal match.

The five features are symmetric in the two papers; the cited paper's TF-IDF
vector, appended by ``assemble_features``, is the only part that tells (A, B)
from (B, A).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgescore.functions.text import tagged_overlap
from edgescore.operators.pairs import HotKeys, OverlapOptions, attach_both

FEATURE_COLUMNS = (
    "common_title_words",
    "common_authors",
    "common_abstract_words",
    "publication_year_difference",
    "is_same_journal",
)

# Slots of the assembled vector: the five features, then the cited paper's TF-IDF.
VECTOR_INPUTS = FEATURE_COLUMNS + ("dst_tf_idf",)


def binarize_label(label: Column | str) -> Column:
    """1 becomes 1.0 and any other integer 0.0; null stays null."""
    col = F.col(label) if isinstance(label, str) else label
    return F.when(col.isNull(), F.lit(None).cast("double")).when(col == 1, F.lit(1.0)) \
        .otherwise(F.lit(0.0))


def feature_expressions() -> dict[str, Column]:
    """The five features over a two-ended join built with overlap inputs."""
    return {
        "common_title_words": tagged_overlap("src_title_codes", "dst_title_codes"),
        "common_authors": tagged_overlap("src_authors_codes", "dst_authors_codes"),
        "common_abstract_words": tagged_overlap("src_abstract_codes", "dst_abstract_codes"),
        "publication_year_difference": F.abs(F.col("src_year_value") - F.col("dst_year_value")),
        "is_same_journal": F.coalesce(
            (F.col("src_journal_key") == F.col("dst_journal_key")).cast("int"), F.lit(0)),
    }


def joined_features(pairs: DataFrame, nodes: DataFrame, *, hot: HotKeys | None = None,
                    tfidf: bool = False, attributes: bool = False,
                    options: OverlapOptions = OverlapOptions()) -> DataFrame:
    """Every joined row of ``pairs`` with both papers, with the five features.

    Keeps src_id, dst_id and, if present, the raw ``label``; adds
    ``label_value`` when there is a label and ``dst_tf_idf`` when asked.
    Incomplete rows are kept here; ``complete_rows`` removes them.
    """
    joined = attach_both(pairs, nodes, hot=hot, attributes=attributes,
                         overlap_inputs=True, tfidf=tfidf, options=options)
    exprs = feature_expressions()
    cols = [F.col("src_id"), F.col("dst_id")]
    if "label" in pairs.columns:
        cols += [F.col("label"), binarize_label("label").alias("label_value")]
    cols += [e.alias(n) for n, e in exprs.items()]
    if tfidf:
        cols.append(F.col("dst_tf_idf"))
    if attributes:
        for name in ("year", "journal", "authors", "title_clean", "abstract_clean"):
            cols += [F.col(f"src_{name}"), F.col(f"dst_{name}")]
    return joined.select(*cols)


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose label (when present) or year gap is missing.

    Runs before vector assembly, which cannot take nulls.
    """
    cond = F.col("publication_year_difference").isNotNull()
    if "label_value" in df.columns:
        cond = cond & F.col("label_value").isNotNull()
    return df.filter(cond)


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows that feature building drops, with the reason flags."""
    missing_label = F.col("label_value").isNull()
    missing_year = F.col("publication_year_difference").isNull()
    return (df.filter(missing_label | missing_year)
            .select("src_id", "dst_id", "label", missing_label.alias("missing_label"),
                    missing_year.alias("missing_year")))


def pair_feature_table(pairs: DataFrame, nodes: DataFrame, *, hot: HotKeys | None = None,
                       tfidf: bool = False,
                       options: OverlapOptions = OverlapOptions()) -> DataFrame:
    """Feature table: src_id, dst_id, label (double) and the five features.

    ``pairs`` may carry an integer ``label``; without one (unlabelled
    candidates) only the ids and features come out.
    """
    df = complete_rows(joined_features(pairs, nodes, hot=hot, tfidf=tfidf, options=options))
    cols = ["src_id", "dst_id"]
    if "label" in pairs.columns:
        cols.append(F.col("label_value").alias("label"))
    cols += list(FEATURE_COLUMNS)
    if tfidf:
        cols.append("dst_tf_idf")
    return df.select(*cols)


def assembler(inputs=VECTOR_INPUTS, output: str = "features") -> VectorAssembler:
    """Vector assembler for the five features followed by the cited TF-IDF."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output)


def assemble_features(features: DataFrame, *, with_tfidf: bool = True,
                      output: str = "features") -> DataFrame:
    """Add the feature vector: five features then, if present, the cited TF-IDF.

    The label is marked as having two classes; classifiers would otherwise
    build all features once more to count them.
    """
    inputs = VECTOR_INPUTS if with_tfidf else FEATURE_COLUMNS
    if "label" in features.columns:
        features = features.withMetadata("label", {"ml_attr": {"type": "binary", "name": "label"}})
    return assembler(inputs, output).transform(features)

