"""Walking through Arrow batches in small steps, so that a worker never holds a whole batch as Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 200


def stretches(texts: pa.Array, size: int) -> Iterator[list[str | None]]:
    """Consecutive texts, in order, of about ``size`` characters together."""
    stretch, held = [], 0
    for first in range(0, len(texts), ROWS):
        for text in texts.slice(first, ROWS).to_pylist():
            stretch.append(text)
            held += len(text or "")
            if held >= size:
                yield stretch
                stretch, held = [], 0
    if stretch:
        yield stretch


def steps(values: pa.Array) -> Iterator[list]:
    """Consecutive values, in order, a few hundred at a time."""
    for first in range(0, len(values), ROWS):
        yield values.slice(first, ROWS).to_pylist()


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """All rows, in order, in tables of at least ``rows`` rows but the last."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
