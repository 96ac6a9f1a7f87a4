"""Parsing landed upstream files into typed tables.

Upstream files arrive as raw lines ``(path, line_no, line, arrived_at)``.  The
file name at the end of ``path`` gives the kind:

* ``node_information.csv``: six comma-separated fields, double-quoted fields may
  hold commas; node_id, year, title, authors, journal, abstract.
* ``training_set.txt``: ``src dst label`` separated by single spaces.
* ``testing_set.txt``: ``src dst`` separated by single spaces.
* ``citation_edges.tsv``: ``src<TAB>dst``.

Pieces are split at every single separator, trailing empty pieces are dropped
and nothing is trimmed, so ids keep stray tabs or carriage returns exactly as
delivered.  A file delivered twice has identical lines, so each
``(path, line_no)`` is loaded once.  All parsing is built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_FILE = "node_information.csv"
TRAINING_FILE = "training_set.txt"
TESTING_FILE = "testing_set.txt"
EDGES_FILE = "citation_edges.tsv"

# File name -> kind of table it feeds.
KINDS = {NODE_FILE: "nodes", TRAINING_FILE: "training", TESTING_FILE: "testing",
         EDGES_FILE: "edges"}

NODE_FIELDS = ("node_id", "year", "title", "authors", "journal", "abstract")

# One CSV field after a leading comma.  A quoted part may hold commas; whatever
# follows its closing quote belongs to the field, up to the next comma.  Possessive
# quantifiers keep Java's regex engine from recursing on long quoted abstracts.
_CSV_FIELD = r',("[^"]*+"[^,]*+|[^,]*+)'
_QUOTED = r'^"[^"]*+"\z'
# A label is an optional sign and decimal digits; range is checked by the cast.
# ``\z`` is the very end: Java's ``$`` would also match before a final '\r'.
_INTEGER = r"^[+-]?[0-9]+\z"
# Lines made only of whitespace carry no node.
_BLANK = r"^\s*$"


def file_kind(path: Column | str = "path") -> Column:
    """nodes, training, testing or edges from the file name; null otherwise."""
    col = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(col, r"([^/]*)$", 1)
    expr = None
    for fname, kind in KINDS.items():
        expr = (F.when(name == fname, F.lit(kind)) if expr is None
                else expr.when(name == fname, F.lit(kind)))
    return expr


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (path, line_no) once; a re-delivered file has the same lines."""
    return lines.dropDuplicates(["path", "line_no"])


def lines_of(lines: DataFrame, file_name: str, dedupe: bool = True) -> DataFrame:
    """Lines of one kind of file, each (path, line_no) once."""
    df = lines.filter(F.col("path").endswith("/" + file_name) | (F.col("path") == file_name))
    return distinct_lines(df) if dedupe else df


def split_pieces(line: Column | str, separator: str) -> Column:
    """Pieces between single separators, trailing empty pieces dropped."""
    col = F.col(line) if isinstance(line, str) else line
    sep = "\\t" if separator == "\t" else separator
    trimmed_tail = F.regexp_replace(col, f"(?:{sep})+\\z", "")
    return F.when(trimmed_tail == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed_tail, sep, -1))


def _substring_inner(f: Column) -> Column:
    return f.substr(F.lit(2), F.length(f) - 2)


def csv_fields(line: Column | str) -> Column:
    """Fields of a CSV line: quotes around a field removed, unquoted empty fields null.

    A field with further quotes inside keeps all of them, the outer ones too.
    """
    col = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(f == "", F.lit(None).cast("string"))
                       .when(f.rlike(_QUOTED), _substring_inner(f))
                       .otherwise(f))


def parse_node_lines(lines: DataFrame) -> DataFrame:
    """Node CSV lines (not blank) to path, line_no and six nullable strings."""
    return (lines.filter(~F.col("line").rlike(_BLANK))
            .select("path", "line_no", csv_fields("line").alias("_f"))
            .select("path", "line_no",
                    *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(NODE_FIELDS)]))


def blank_node_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line").rlike(_BLANK))


def _pair_pieces(lines: DataFrame, separator: str) -> DataFrame:
    return lines.select("path", "line_no", "line", split_pieces("line", separator).alias("_p"))


def _label_ok(piece: Column) -> Column:
    return piece.rlike(_INTEGER) & piece.try_cast("int").isNotNull()


def parse_labeled_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training lines to (pairs, malformed).

    A line needs three pieces and an integer third piece within 32 bits.
    """
    p = _pair_pieces(lines, " ")
    third = F.get(F.col("_p"), 2)
    ok = (F.size("_p") >= 3) & F.coalesce(_label_ok(third), F.lit(False))
    good = p.filter(ok).select("path", "line_no", F.get(F.col("_p"), 0).alias("src_id"),
                               F.get(F.col("_p"), 1).alias("dst_id"),
                               third.try_cast("int").alias("label"))
    bad = p.filter(~ok).select("path", "line_no", "line")
    return good, bad


def parse_two_field_lines(lines: DataFrame, separator: str) -> tuple[DataFrame, DataFrame]:
    """Candidate (space) or edge (tab) lines to (pairs, malformed); two pieces needed."""
    p = _pair_pieces(lines, separator)
    ok = F.size("_p") >= 2
    good = p.filter(ok).select("path", "line_no", F.get(F.col("_p"), 0).alias("src_id"),
                               F.get(F.col("_p"), 1).alias("dst_id"))
    bad = p.filter(~ok).select("path", "line_no", "line")
    return good, bad


def read_nodes(lines: DataFrame) -> DataFrame:
    """Parsed node rows of the landed node files."""
    return parse_node_lines(lines_of(lines, NODE_FILE))


def read_labeled_pairs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, malformed) of the landed training files."""
    return parse_labeled_lines(lines_of(lines, TRAINING_FILE))


def read_candidate_pairs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, malformed) of the landed testing files."""
    return parse_two_field_lines(lines_of(lines, TESTING_FILE), " ")


def read_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges, malformed) of the landed citation files."""
    return parse_two_field_lines(lines_of(lines, EDGES_FILE), "\t")


def parse_all(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct landed line parsed in one pass, with its outcome.

    Columns: path, line_no, line, kind, status ('loaded', 'quarantined',
    'blank'), the six node fields, src_id, dst_id, label.  Lines of unknown
    files have a null kind and are quarantined.
    """
    df = (distinct_lines(lines) if dedupe else lines).withColumn("kind", file_kind("path"))
    spaces = split_pieces("line", " ")
    tabs = split_pieces("line", "\t")
    pieces = (F.when(F.col("kind") == "edges", tabs)
              .when(F.col("kind").isin("training", "testing"), spaces))
    df = df.withColumn("_p", pieces)
    third = F.get(F.col("_p"), 2)
    blank = (F.col("kind") == "nodes") & F.col("line").rlike(_BLANK)
    ok = (F.when(F.col("kind") == "nodes", F.lit(True))
          .when(F.col("kind") == "training",
                (F.size("_p") >= 3) & F.coalesce(_label_ok(third), F.lit(False)))
          .when(F.col("kind").isin("testing", "edges"), F.size("_p") >= 2)
          .otherwise(F.lit(False)))
    status = F.when(blank, F.lit("blank")).when(ok, F.lit("loaded")).otherwise(F.lit("quarantined"))
    is_node = (F.col("kind") == "nodes") & (F.col("status") == "loaded")
    is_pair = F.col("kind").isin("training", "testing", "edges") & (F.col("status") == "loaded")
    df = df.withColumn("status", status).withColumn(
        "_f", F.when(is_node, csv_fields("line")))
    node_cols = [F.get(F.col("_f"), i).alias(n) for i, n in enumerate(NODE_FIELDS)]
    return df.select(
        "path", "line_no", "line", "kind", "status", *node_cols,
        F.when(is_pair, F.get(F.col("_p"), 0)).alias("src_id"),
        F.when(is_pair, F.get(F.col("_p"), 1)).alias("dst_id"),
        F.when(is_pair & (F.col("kind") == "training"), third.try_cast("int")).alias("label"),
    )
