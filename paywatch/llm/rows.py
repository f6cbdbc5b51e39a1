"""Rows of Arrow batches inside tasks, for operators that read sorted partitions as a stream."""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa

#: Rows and bytes of one batch that a task returns.
ROWS, BYTES = 4096, 16 << 20


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """One tuple of plain values for each row."""
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)


def opened(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Schema | None, Iterator[pa.RecordBatch]]:
    """The schema of the batches, None if there are none, and all of the batches."""
    first = next(batches, None)
    return (None, iter(())) if first is None else (first.schema, chain([first], batches))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, weight: int | None = None) -> Iterator[pa.RecordBatch]:
    """The rows in batches; `weight` is the place of a value whose length counts towards a batch's size."""
    rows = iter(rows)
    while part := list(islice(rows, 1)):
        held = len(part[0][weight]) if weight is not None else 0
        while len(part) < ROWS and held < BYTES and (more := next(rows, None)) is not None:
            part.append(more)
            held += len(more[weight]) if weight is not None else 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)
