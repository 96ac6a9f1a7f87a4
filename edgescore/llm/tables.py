"""Small helpers for tables of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """Each name with as many leading underscores as it takes to differ from all columns of ``table``."""
    taken, found = {c.lower() for c in table.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def by_size(batch: pa.RecordBatch, text: int, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes in column ``text``; a longer text is a part alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = [0, *(np.flatnonzero(np.diff(size // most)) + 1).tolist(), len(size)]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)
