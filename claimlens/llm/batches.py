"""Batches of rows on their way through a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows that are worked on together. Spark sends 10,000 at once, whose texts and results would fill much memory.
ROWS = 500


def small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, at most ROWS in a batch."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)
