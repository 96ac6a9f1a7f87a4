"""Shared pieces of the DuckDB SQL that states what several jobs return.

The SQL runs over the project's tables registered as views under their own
names.  It is a second, independent statement of each result, used to test
the Spark jobs; nothing here runs on Spark.
"""

from __future__ import annotations

from edgescore.functions.text import STOP_WORDS_EN

# Class-1 score of every stored row that has probabilities.
SCORES = """
SELECT run_id, pair_id, label, probability[2] AS score
FROM model_scores WHERE probability IS NOT NULL"""


def curve_cte(scores_sql: str = SCORES, score: str = "score") -> str:
    """CTEs ``c`` (counts per distinct score) and ``curve`` (cumulative counts)."""
    return f"""
s AS ({scores_sql}),
c AS (
  SELECT run_id, {score} AS threshold,
         count(*) FILTER (WHERE label = 1.0) AS pos_at,
         count(*) FILTER (WHERE label <> 1.0) AS neg_at
  FROM s WHERE {score} IS NOT NULL GROUP BY run_id, {score}),
curve AS (
  SELECT run_id, threshold, pos_at, neg_at,
         sum(pos_at) OVER (PARTITION BY run_id ORDER BY threshold DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg_at) OVER (PARTITION BY run_id ORDER BY threshold DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos_at) OVER (PARTITION BY run_id) AS p_total,
         sum(neg_at) OVER (PARTITION BY run_id) AS n_total
  FROM c)"""


def ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0::DOUBLE ELSE ({num})::DOUBLE / ({den}) END)"


CURVE_POINTS = f"""
curve_m AS (
  SELECT run_id, threshold, tp, fp, p_total, n_total, pos_at, neg_at,
         {ratio('tp', 'tp + fp')} AS precision_1,
         {ratio('tp', 'p_total')} AS recall_1,
         {ratio('2 * tp', 'tp + fp + p_total')} AS f1_1
  FROM curve),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1_1 DESC, threshold DESC) AS rn
    FROM curve_m) WHERE rn = 1)"""

ROC_AREA = f"""
roc AS (
  SELECT run_id,
         sum(({ratio('fp', 'n_total')} - {ratio('fp - neg_at', 'n_total')})
             * ({ratio('tp', 'p_total')} + {ratio('tp - pos_at', 'p_total')}) / 2)
         + CASE WHEN max(n_total) = 0
                THEN (1 + CASE WHEN max(p_total) > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE / 2
                ELSE 0.0::DOUBLE END AS auc
  FROM curve GROUP BY run_id)"""

PR_AREA = f"""
pr AS (
  SELECT run_id,
         sum(({ratio('tp', 'p_total')} - {ratio('tp - pos_at', 'p_total')})
             * ({ratio('tp', 'tp + fp')}
                + CASE WHEN tp - pos_at + fp - neg_at = 0 THEN {ratio('tp', 'tp + fp')}
                       ELSE {ratio('tp - pos_at', 'tp - pos_at + fp - neg_at')} END) / 2)
         AS auc_pr
  FROM curve GROUP BY run_id)"""


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOP_WORDS_LIST = _sql_list(STOP_WORDS_EN)

_WS = r"[ \t\n\x0B\f\r]"


def tokens(col: str) -> str:
    """Lower-cased tokens cut at single whitespace, trailing empties dropped."""
    return f"""(CASE WHEN coalesce({col}, '') = '' THEN ['']
      WHEN regexp_full_match({col}, '{_WS}+') THEN []::VARCHAR[]
      ELSE regexp_split_to_array(regexp_replace(lower({col}), '{_WS}+$', ''), '{_WS}') END)"""


def clean_tokens(col: str) -> str:
    """Tokens without the English stop words."""
    return (f"list_filter({tokens(col)}, lambda x: NOT list_contains({STOP_WORDS_LIST}, x))")


def tags(list_sql: str) -> str:
    """Each element tagged with its occurrence number, for multiset overlaps."""
    return (f"list_transform({list_sql}, lambda x, i: x || chr(0) || "
            f"len(list_filter(({list_sql})[1:i - 1], lambda y: y = x)))")


USABLE_YEAR = r"TRY_CAST(regexp_extract({0}, '^[ \t]*([0-9]+)(\.[0-9]+)?[ \t]*$', 1) AS INTEGER)"

# Prepared papers with the inputs of the five pair features.
PREPARED_PAPERS = f"""
prep0 AS (
  SELECT node_id, year, coalesce(journal, '') AS journal,
         string_split(coalesce(authors, ''), ',') AS authors_tokens,
         {clean_tokens('title')} AS title_clean,
         {clean_tokens('abstract')} AS abstract_clean,
         {USABLE_YEAR.format('year')} AS year_value
  FROM papers),
prep AS (
  SELECT *, {tags('authors_tokens')} AS authors_tags, {tags('title_clean')} AS title_tags,
         {tags('abstract_clean')} AS abstract_tags
  FROM prep0)"""


def joined_features(pairs_sql: str) -> str:
    """CTE ``jf``: every join of ``pairs_sql`` (src_id, dst_id, label) with both
    papers, with the five features and the model label."""
    return f"""
pairs AS ({pairs_sql}),
jf AS (
  SELECT t.src_id, t.dst_id, t.label,
         CASE WHEN t.label IS NULL THEN NULL WHEN t.label = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END
           AS label_value,
         len(list_intersect(s.title_tags, d.title_tags))::INTEGER AS common_title_words,
         len(list_intersect(s.authors_tags, d.authors_tags))::INTEGER AS common_authors,
         len(list_intersect(s.abstract_tags, d.abstract_tags))::INTEGER AS common_abstract_words,
         abs(s.year_value - d.year_value)::INTEGER AS publication_year_difference,
         CASE WHEN s.journal = d.journal THEN 1 ELSE 0 END AS is_same_journal
  FROM pairs t
  JOIN prep s ON t.src_id IS NOT DISTINCT FROM s.node_id
  JOIN prep d ON t.dst_id IS NOT DISTINCT FROM d.node_id)"""


LABELLED_CANDIDATES = """
SELECT t.src_id, t.dst_id, CASE WHEN e.src_id IS NULL THEN 0 ELSE 1 END AS label
FROM test_pairs t LEFT JOIN cite_edges e
  ON t.src_id IS NOT DISTINCT FROM e.src_id AND t.dst_id IS NOT DISTINCT FROM e.dst_id"""
