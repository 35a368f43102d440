"""Counts in a table of fixed size, gathered from all tasks.

Every task counts into its own table and sends it in parts; equal parts are
summed one after another, so memory does not grow with the number of tasks.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PART = 1 << 14


def gather_counts(rows: DataFrame, size: int, count: Callable[[pa.RecordBatch, np.ndarray], None], shrink: Callable[[np.ndarray], np.ndarray] = np.asarray) -> np.ndarray:
    """The sum of all tasks' tables of ``size`` int64 numbers. ``count`` adds
    a batch of ``rows`` to a table in place. ``shrink`` may turn the sums into
    smaller numbers, 0 into 0, before they leave the tasks."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(-(-size // _PART) * _PART, dtype=np.int64)
        for batch in batches:
            count(batch, table[:size])
        parts = table.reshape(-1, _PART)
        for at in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([parts[at]])], ["part", "seen"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(_PART, dtype=np.int64), None
        for b in parts:
            if len(b):
                part = b.column(0)[:1]
                total += b.column(1).flatten().to_numpy().reshape(-1, _PART).sum(axis=0)
        yield pa.RecordBatch.from_arrays([part, pa.array([shrink(total).tobytes()])], ["part", "seen"])

    out = np.zeros(-(-size // _PART) * _PART, dtype=shrink(np.zeros(1, dtype=np.int64)).dtype)
    counted = rows.mapInArrow(fill, "part bigint, seen array<bigint>").groupBy("part")
    for r in counted.applyInArrow(add, "part bigint, seen binary").toArrow().to_batches():
        for part, seen in zip(r.column(0).to_pylist(), r.column(1)):
            out[part * _PART :][:_PART] = np.frombuffer(seen.as_buffer(), dtype=out.dtype)
    return out[:size]
