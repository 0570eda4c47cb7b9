"""Small batches for functions on whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def few_rows(batches: Iterator[pa.Array | pa.RecordBatch], rows: int = 512) -> Iterator[pa.Array | pa.RecordBatch]:
    """The same rows in slices, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for at in range(0, max(len(batch), 1), rows):
            yield batch.slice(at, rows)
