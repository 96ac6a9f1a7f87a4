"""Jobs over pairs: labelling, attaching papers, pair features and pair quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.functions.vectors import nonzero_entries, sparse_entries, vector_size
from edgescore.operators import features as FT
from edgescore.operators import pairs as P
from edgescore.operators import quality
from edgescore.operators import text_prep as T
from edgescore.operators.joins import skew_safe_join
from edgescore.plans.sql_common import (
    LABELLED_CANDIDATES,
    PREPARED_PAPERS,
    joined_features,
)
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources import sampling, tables


def _coded(spark: SparkSession, folder: str) -> DataFrame:
    return P.coded_papers(T.tokenize(tables.papers(spark, folder)))


def _train_joined(spark: SparkSession, folder: str) -> DataFrame:
    train = tables.train_pairs(spark, folder)
    return FT.joined_features(train, _coded(spark, folder), hot=P.HotKeys.of(train))


def label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates labelled 1 per matching directed citation row, else 0."""
    return P.label_pairs(tables.test_pairs(spark, folder), tables.cite_edges(spark, folder))


def attach_source(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs joined to the citing paper's prepared attributes."""
    papers = tables.papers(spark, folder)
    train = tables.train_pairs(spark, folder)
    joined = P.attach_source(train, T.tokenize(papers), hot=P.HotKeys.of(train))
    return joined.select("src_id", "dst_id", "label", "src_year", "src_journal",
                         "src_authors", "src_title_clean", "src_abstract_clean")


def attach_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs joined to both papers, with the cited paper's TF-IDF."""
    papers = tables.papers(spark, folder)
    train = tables.train_pairs(spark, folder)
    nodes = T.prepare_nodes(papers).nodes
    joined = P.attach_both(train, nodes, hot=P.HotKeys.of(train), attributes=True,
                           overlap_inputs=False, tfidf=True)
    idx, val = sparse_entries("dst_tf_idf")
    return joined.select(
        "src_id", "dst_id", "label", "src_year", "dst_year", "src_journal", "dst_journal",
        "src_authors", "dst_authors", "src_title_clean", "dst_title_clean",
        "src_abstract_clean", "dst_abstract_clean",
        idx.cast("array<int>").alias("dst_tfidf_indices"), val.alias("dst_tfidf_values"))


def _one_feature(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _train_joined(spark, folder).select("src_id", "dst_id", name)


def common_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Shared clean title words of every joined training pair, repeats counted."""
    return _one_feature(spark, folder, "common_title_words")


def common_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Shared author names of every joined training pair, repeats counted."""
    return _one_feature(spark, folder, "common_authors")


def common_abstract_words(spark: SparkSession, folder: str) -> DataFrame:
    """Shared clean abstract words of every joined training pair, repeats counted."""
    return _one_feature(spark, folder, "common_abstract_words")


def publication_year_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute year gap of every joined training pair; null for unusable years."""
    return _one_feature(spark, folder, "publication_year_difference")


def is_same_journal(spark: SparkSession, folder: str) -> DataFrame:
    """1 where both papers of a joined training pair name the same journal."""
    return _one_feature(spark, folder, "is_same_journal")


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Raw training labels with the model label: 1 to 1.0, other integers 0.0."""
    train = tables.train_pairs(spark, folder)
    return train.select("src_id", "dst_id", "label",
                        FT.binarize_label("label").alias("label_value"))


def drop_incomplete_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Joined training rows that feature building drops, with the reasons."""
    return FT.incomplete_rows(_train_joined(spark, folder))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training feature table (not written)."""
    train = tables.train_pairs(spark, folder)
    return FT.pair_feature_table(train, _coded(spark, folder), hot=P.HotKeys.of(train))


def _write_features(spark: SparkSession, folder: str, pairs: DataFrame, hot_source: DataFrame,
                    job: str) -> DataFrame:
    feats = FT.pair_feature_table(pairs, _coded(spark, folder), hot=P.HotKeys.of(hot_source))
    return write_table(feats, run_folder(spark, job))


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the training feature table: label and five features."""
    train = tables.train_pairs(spark, folder)
    return _write_features(spark, folder, train, train, "pair_features")


def test_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled candidate pairs with the five features (not written)."""
    test = tables.test_pairs(spark, folder)
    labelled = P.label_pairs(test, tables.cite_edges(spark, folder))
    return FT.pair_feature_table(labelled, _coded(spark, folder), hot=P.HotKeys.of(test))


def test_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the labelled candidate feature table."""
    test = tables.test_pairs(spark, folder)
    labelled = P.label_pairs(test, tables.cite_edges(spark, folder))
    return _write_features(spark, folder, labelled, test, "test_pair_features")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each training pair's 10,005-slot vector as its non-zero slots."""
    papers = tables.papers(spark, folder)
    train = tables.train_pairs(spark, folder)
    nodes = P.coded_papers(T.prepare_nodes(papers).nodes, keep=["tf_idf"])
    feats = FT.assemble_features(FT.pair_feature_table(train, nodes, hot=P.HotKeys.of(train),
                                                       tfidf=True))
    idx, val = nonzero_entries("features")
    return feats.select("src_id", "dst_id", "label",
                        vector_size("features").cast("int").alias("feature_size"),
                        idx.alias("feature_indices"), val.alias("feature_values"))


def feature_means_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean of each feature for citing and non-citing pairs."""
    feats = training_features(spark, folder)
    return feats.groupBy("label").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in FT.FEATURE_COLUMNS])


def validate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of the training, candidate and citation tables."""
    return quality.validate_pairs(tables.train_pairs(spark, folder),
                                  tables.test_pairs(spark, folder),
                                  tables.cite_edges(spark, folder),
                                  tables.papers(spark, folder))


def pair_coverage_after_sampling(spark: SparkSession, folder: str,
                                 fraction: float = sampling.NODE_FRACTION,
                                 seed: int = sampling.NODE_SEED) -> DataFrame:
    """How many pairs have both papers, and how many keep both when a tenth
    of paper ids is kept by hash."""
    ids = tables.papers(spark, folder).select("node_id").distinct()
    known_src = ids.select(F.col("node_id").alias("_ks"), F.lit(True).alias("_s"))
    known_dst = ids.select(F.col("node_id").alias("_kd"), F.lit(True).alias("_d"))
    kept = sampling.keep_id("src_id", fraction, seed) & sampling.keep_id("dst_id", fraction, seed)
    parts = []
    for name, pairs in (("train_pairs", tables.train_pairs(spark, folder)),
                        ("test_pairs", tables.test_pairs(spark, folder))):
        counted = pairs.groupBy("src_id", "dst_id").agg(F.count(F.lit(1)).alias("_rows"))
        hot = P.HotKeys.of(pairs)
        j = skew_safe_join(counted, known_src, ["src_id"], ["_ks"], "left", hot=hot.src,
                           spread_by=["dst_id"])
        j = skew_safe_join(j, known_dst, ["dst_id"], ["_kd"], "left", hot=hot.dst,
                           spread_by=["src_id"])
        both = F.col("_s").isNotNull() & F.col("_d").isNotNull()
        parts.append(j.agg(
            F.sum("_rows").alias("pairs"),
            F.sum(F.when(both, F.col("_rows")).otherwise(0)).alias("joinable"),
            F.sum(F.when(both & kept, F.col("_rows")).otherwise(0)).alias("kept"))
            .select(F.lit(name).alias("table_name"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("pairs", "joinable", "kept")]))
    return parts[0].unionByName(parts[1])


def most_cited_papers(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` papers holding the most training pairs as the cited end.

    Per paper id: training rows as cited and as citing end, citation rows
    received and made, and the shares of all training and citation rows.
    These are the ids the destination join spreads over sub-keys.  Counting
    is a grouped aggregate with map-side combine, so hot ids stay cheap;
    ties go to the smaller id.
    """
    train = tables.train_pairs(spark, folder)
    edges = tables.cite_edges(spark, folder)

    def ends(df, table):
        return df.select(F.explode(F.array(
            F.struct(F.lit(table).alias("t"), F.lit("citing").alias("end"),
                     F.col("src_id").alias("node_id")),
            F.struct(F.lit(table).alias("t"), F.lit("cited").alias("end"),
                     F.col("dst_id").alias("node_id")))).alias("e")).select("e.*")

    both = ends(train, "train").unionByName(ends(edges, "edges"))
    per_id = both.filter(F.col("node_id").isNotNull()).groupBy("node_id").agg(
        F.count_if((F.col("t") == "train") & (F.col("end") == "cited")).alias("train_as_cited"),
        F.count_if((F.col("t") == "train") & (F.col("end") == "citing")).alias("train_as_citing"),
        F.count_if((F.col("t") == "edges") & (F.col("end") == "cited")).alias("citations_received"),
        F.count_if((F.col("t") == "edges") & (F.col("end") == "citing")).alias("citations_made"))
    n_train, n_edges = train.count(), edges.count()
    return (per_id.orderBy(F.desc("train_as_cited"), F.asc("node_id")).limit(top)
            .select("node_id", "train_as_cited", "train_as_citing", "citations_received",
                    "citations_made",
                    (F.col("train_as_cited") / F.lit(max(n_train, 1))).alias("train_share"),
                    (F.col("citations_received") / F.lit(max(n_edges, 1)))
                    .alias("citation_share")))


# ---------------------------------------------------------------- DuckDB statements
# Independent SQL statements of what the jobs above return, used in tests.

_TRAIN_JOINED = f"WITH {PREPARED_PAPERS}, {joined_features('SELECT * FROM train_pairs')}"
_TEST_JOINED = f"WITH {PREPARED_PAPERS}, {joined_features(LABELLED_CANDIDATES)}"
_FEATURES = ("common_title_words, common_authors, common_abstract_words, "
             "publication_year_difference, is_same_journal")

LABEL_PAIRS_SQL = LABELLED_CANDIDATES

COMMON_TITLE_WORDS_SQL = f"{_TRAIN_JOINED} SELECT src_id, dst_id, common_title_words FROM jf"
COMMON_AUTHORS_SQL = f"{_TRAIN_JOINED} SELECT src_id, dst_id, common_authors FROM jf"
COMMON_ABSTRACT_WORDS_SQL = f"{_TRAIN_JOINED} SELECT src_id, dst_id, common_abstract_words FROM jf"
PUBLICATION_YEAR_DIFFERENCE_SQL = (
    f"{_TRAIN_JOINED} SELECT src_id, dst_id, publication_year_difference FROM jf")
IS_SAME_JOURNAL_SQL = f"{_TRAIN_JOINED} SELECT src_id, dst_id, is_same_journal FROM jf"

BINARIZE_LABEL_SQL = """
SELECT src_id, dst_id, label,
       CASE WHEN label IS NULL THEN NULL WHEN label = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END
         AS label_value
FROM train_pairs"""

DROP_INCOMPLETE_PAIRS_SQL = f"""{_TRAIN_JOINED}
SELECT src_id, dst_id, label, label_value IS NULL AS missing_label,
       publication_year_difference IS NULL AS missing_year
FROM jf WHERE label_value IS NULL OR publication_year_difference IS NULL"""

PAIR_FEATURES_SQL = f"""{_TRAIN_JOINED}
SELECT src_id, dst_id, label_value AS label, {_FEATURES}
FROM jf WHERE label_value IS NOT NULL AND publication_year_difference IS NOT NULL"""

TEST_PAIR_FEATURES_SQL = f"""{_TEST_JOINED}
SELECT src_id, dst_id, label_value AS label, {_FEATURES}
FROM jf WHERE label_value IS NOT NULL AND publication_year_difference IS NOT NULL"""

FEATURE_MEANS_BY_LABEL_SQL = f"""{_TRAIN_JOINED}
SELECT label_value AS label, count(*)::BIGINT AS pairs,
       avg(common_title_words)::DOUBLE AS mean_common_title_words,
       avg(common_authors)::DOUBLE AS mean_common_authors,
       avg(common_abstract_words)::DOUBLE AS mean_common_abstract_words,
       avg(publication_year_difference)::DOUBLE AS mean_publication_year_difference,
       avg(is_same_journal)::DOUBLE AS mean_is_same_journal
FROM jf WHERE label_value IS NOT NULL AND publication_year_difference IS NOT NULL
GROUP BY label_value"""


def _pair_quality_sql(name: str, labelled: bool) -> str:
    label_cols = (
        "count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1))::BIGINT",
        "(SELECT count(*) FROM (SELECT src_id, dst_id FROM train_pairs WHERE label IN (0, 1) "
        "GROUP BY src_id, dst_id HAVING count(DISTINCT label) = 2))::BIGINT",
    ) if labelled else ("NULL::BIGINT", "NULL::BIGINT")
    return f"""
SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT
         AS duplicate_rows,
       count(*) FILTER (WHERE src_id = dst_id)::BIGINT AS self_pairs,
       count(*) FILTER (WHERE src_id NOT IN (SELECT node_id FROM papers)
                        OR src_id IS NULL AND NOT EXISTS (
                          SELECT 1 FROM papers WHERE node_id IS NULL))::BIGINT AS unknown_src,
       count(*) FILTER (WHERE dst_id IS NULL
                        OR dst_id NOT IN (SELECT node_id FROM papers))::BIGINT AS unknown_dst,
       {label_cols[0]} AS bad_label, {label_cols[1]} AS conflicting_pairs
FROM {name}"""


VALIDATE_PAIRS_SQL = " UNION ALL ".join(
    _pair_quality_sql(n, n == "train_pairs") for n in ("train_pairs", "test_pairs", "cite_edges"))

MOST_CITED_PAPERS_SQL = """
WITH e AS (
  SELECT 'train' AS t, 'citing' AS e, src_id AS node_id FROM train_pairs
  UNION ALL SELECT 'train', 'cited', dst_id FROM train_pairs
  UNION ALL SELECT 'edges', 'citing', src_id FROM cite_edges
  UNION ALL SELECT 'edges', 'cited', dst_id FROM cite_edges),
c AS (
  SELECT node_id,
         count(*) FILTER (WHERE t = 'train' AND e = 'cited') AS train_as_cited,
         count(*) FILTER (WHERE t = 'train' AND e = 'citing') AS train_as_citing,
         count(*) FILTER (WHERE t = 'edges' AND e = 'cited') AS citations_received,
         count(*) FILTER (WHERE t = 'edges' AND e = 'citing') AS citations_made
  FROM e WHERE node_id IS NOT NULL GROUP BY node_id
  ORDER BY train_as_cited DESC, node_id ASC LIMIT 20)
SELECT node_id, train_as_cited::BIGINT AS train_as_cited, train_as_citing::BIGINT AS train_as_citing,
       citations_received::BIGINT AS citations_received, citations_made::BIGINT AS citations_made,
       train_as_cited::DOUBLE / (SELECT greatest(count(*), 1) FROM train_pairs) AS train_share,
       citations_received::DOUBLE / (SELECT greatest(count(*), 1) FROM cite_edges)
         AS citation_share
FROM c"""
