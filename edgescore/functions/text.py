"""Column expressions for paper text: filling, author lists, years and word overlap.

Everything here is a built-in Spark SQL expression, so it runs in the JVM and
composes with whatever plan the caller builds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default English stop-word list of Spark ML's StopWordsRemover, in the
# order Spark ships it (181 words). Kept as text so SQL written for other
# engines can inline the same list.
STOP_WORDS_EN = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# Text columns that are filled with '' before tokenising; year is left as is.
FILLED_TEXT_COLUMNS = ("title", "authors", "journal", "abstract")

# A year is usable when, after trimming spaces and tabs, it is ASCII digits with
# an optional fractional part; the integer part is its value.
USABLE_YEAR_PATTERN = r"^[ \t]*([0-9]+)(\.[0-9]+)?[ \t]*\z"

# Separates a token from its occurrence number; the number never contains it,
# so the tagged form stays unique.
_TAG_SEPARATOR = "\u0000"


def fill_missing_text(df, columns=FILLED_TEXT_COLUMNS):
    """Replace null title, authors, journal and abstract with ''."""
    return df.na.fill("", subset=list(columns))


def split_authors(authors: Column | str) -> Column:
    """Split an author field at every comma, keeping every piece as written.

    Null reads as '', which gives [''] so two papers without authors share one.
    """
    return F.split(F.coalesce(F.col(authors) if isinstance(authors, str) else authors,
                              F.lit("")), ",", -1)


def usable_year(year: Column | str) -> Column:
    """Integer value of a year written as digits with an optional '.digits' part.

    Null, '', 'n/a' and '199x' give null, as does a value beyond 32 bits.
    """
    col = F.col(year) if isinstance(year, str) else year
    digits = F.regexp_extract(col, USABLE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_usable_year(year: Column | str) -> Column:
    """True for digits with an optional '.digits' part, of any length; never null."""
    return F.coalesce(F.col(year) if isinstance(year, str) else year, F.lit("")).rlike(USABLE_YEAR_PATTERN)


def occurrence_tags(tokens: Column | str) -> Column:
    """Tag each token with its occurrence number within the list.

    ['x', 'x', 'y'] becomes ['x\\0' + '0', 'x\\0' + '1', 'y\\0' + '0'].  The
    tagged lists of two texts share exactly min(count in A, count in B) entries
    per word, so the multiset overlap is the size of a plain set intersection.
    This form rescans the list for every token; ``with_occurrence_codes`` is
    the fast form for whole tables.
    """
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(
        arr,
        lambda x, i: F.concat(
            x,
            F.lit(_TAG_SEPARATOR),
            F.size(F.filter(F.slice(arr, F.lit(1), i), lambda y: y == x)).cast("string"),
        ),
    )


def with_occurrence_codes(df, tokens: str, seeds: Mapping[str, int]):
    """Add columns of integer occurrence codes of the token list ``tokens``, one for each seed.

    The k-th occurrence of a token has a 64-bit hash of the seed, the token and
    k as its code, so two lists share as many codes as ``occurrence_tags``.  Time
    is linear: the list is sorted, the start of each run of equal tokens is
    found, and each run yields one code for each of its members.  The steps are
    separate projections so the sorted list and the run starts are computed once.
    """
    s_name, r_name = f"_{tokens}_sorted", f"_{tokens}_starts"
    s, r = F.col(s_name), F.col(r_name)
    n = F.size(s)
    starts = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                      lambda i: (i < n) & ((i == 0) | (F.get(s, i) != F.get(s, i - 1))))

    def codes(seed: int) -> Column:
        runs = F.transform(r, lambda start, j: F.transform(
            F.sequence(F.lit(0), F.coalesce(F.get(r, j + 1), n) - start - 1),
            lambda k: F.xxhash64(F.lit(seed), F.get(s, start), k)))
        return F.when(n == 0, F.array().cast("array<long>")).otherwise(F.flatten(runs))

    return (df.withColumn(s_name, F.sort_array(tokens)).withColumn(r_name, starts)
            .withColumns({out: codes(seed) for out, seed in seeds.items()}).drop(s_name, r_name))


def tagged_overlap(tags_a: Column | str, tags_b: Column | str) -> Column:
    """Multiset overlap of two token lists given their occurrence tags or codes; 0 for null."""
    a = F.col(tags_a) if isinstance(tags_a, str) else tags_a
    b = F.col(tags_b) if isinstance(tags_b, str) else tags_b
    return F.coalesce(F.size(F.array_intersect(a, b)), F.lit(0))


def multiset_overlap(a: Column | str, b: Column | str) -> Column:
    """Sum over distinct words of the smaller count in the two lists; 0 for null.

    A direct form for ad-hoc use on two columns; pair features use integer
    codes, so the per-pair cost stays linear in the list lengths.
    """
    return tagged_overlap(occurrence_tags(a), occurrence_tags(b))
