"""Column-level building blocks: text, years, overlaps and vectors."""

from edgescore.functions.text import (
    FILLED_TEXT_COLUMNS,
    STOP_WORDS_EN,
    fill_missing_text,
    is_usable_year,
    multiset_overlap,
    occurrence_tags,
    split_authors,
    tagged_overlap,
    usable_year,
)
from edgescore.functions.vectors import (
    class_one_probability,
    nonzero_entries,
    sparse_entries,
    vector_size,
)

__all__ = [
    "FILLED_TEXT_COLUMNS",
    "STOP_WORDS_EN",
    "class_one_probability",
    "fill_missing_text",
    "is_usable_year",
    "multiset_overlap",
    "nonzero_entries",
    "occurrence_tags",
    "sparse_entries",
    "split_authors",
    "tagged_overlap",
    "usable_year",
    "vector_size",
]
