"""Small helpers for Arrow-batched work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mergewise.session import ship_package


#: Rows handled at once, which bounds the copies of long texts in memory.
SLICE = 1000


def _in_slices(batches: Iterator[pa.RecordBatch], fn: Callable) -> Iterable[pa.RecordBatch]:
    return fn(b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_in_slices, fn=fn), schema)


def texts(column: pa.Array) -> list[str]:
    """A string column as Python strings, null as the empty text."""
    return ["" if t is None else t for t in column.to_pylist()]


def matrix(column: pa.Array, width: int, dtype: str = "float64") -> np.ndarray:
    """A column of equally long number lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, width)


def lists(values: np.ndarray) -> pa.ListArray:
    """A matrix as a column of number lists, one per row."""
    n, width = values.shape
    offsets = np.arange(0, (n + 1) * width, width, dtype=np.int32)[: n + 1] if width else np.zeros(n + 1, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 65_536) -> Iterator[pa.Table]:
    """Regroup key-sorted batches so that no run of equal keys is cut.

    Yields tables of about ``rows`` rows or one longer run; a run is as long as
    its group, so callers bound the group sizes beforehand.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        same = np.ones(table.num_rows, bool)
        for k in keys:
            column = table[k].to_numpy()
            same &= column == column[-1]
        first = table.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if first:
            yield table.slice(0, first)
            rest = table.slice(first).combine_chunks()
            held, count = rest.to_batches(), rest.num_rows
        rows = max(rows, 2 * count)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
