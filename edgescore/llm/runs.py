"""Working through sorted rows group by group, where groups are many and mostly small."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that are equal in the first ``keys`` columns, all integers, and stand together."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        starts = [0, *new.tolist(), batch.num_rows]
        if waiting and last != [c[0] for c in columns]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, end in zip(starts, starts[1:]):
            waiting.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
        last = [c[-1] for c in columns]
    if waiting:
        yield pa.Table.from_batches(waiting)


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same members as all pairs that are ``near`` would.

    ``near(i, others)`` marks the others that are near to member i.  A member
    that is joined is not looked up again, so n members give fewer than n links.
    """
    links, left = [], np.arange(size)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = near(at, left)
            found = left[hit].tolist()
            links += [(at, other) for other in found]
            reached += found
            left = left[~hit]
    return links
