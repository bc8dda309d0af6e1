"""Sums over a whole table that are a short array of numbers, such as counts for each term."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def array_sum(rows: DataFrame, step: Callable[[pa.RecordBatch], np.ndarray | None], size: int) -> np.ndarray:
    """Add up what `step` makes of each batch of rows: `size` numbers, or nothing.

    Every task sends one array; 64 tasks add those up, and four tasks what these send, before the last sum.
    """

    def first(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(step(part) for part in parts)

    def second(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(np.frombuffer(data) for part in parts for data in part["data"].to_pylist())

    sums = rows.mapInArrow(first, "data binary")
    for tasks in (64, 4):
        sums = sums.repartition(tasks).mapInArrow(second, "data binary")
    return np.sum([np.zeros(size), *(np.frombuffer(row.data) for row in sums.collect())], axis=0)


def _total(arrays: Iterator[np.ndarray | None]) -> Iterator[pa.RecordBatch]:
    total = None
    for array in arrays:
        if array is not None:
            total = array.astype(np.float64) if total is None else total + array
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["data"])
