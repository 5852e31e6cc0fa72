"""Sums of numeric vectors over all partitions of a DataFrame.

Every task adds up its own rows and sends one vector; a second, small round of
tasks adds those, so the driver gets a fixed number of vectors however many
partitions the data has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MERGE_TASKS = 8


def partition_sums(df: DataFrame, vector: Callable[[pa.RecordBatch], np.ndarray], length: int) -> np.ndarray:
    """The sum of ``vector(batch)``, an array of ``length`` doubles, over all
    Arrow batches of ``df``; zeros when there are none."""

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(length)
        for part in parts:
            out += part
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["sums"])

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(vector(b) for b in batches if b.num_rows)

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(s.as_buffer(), np.float64) for b in batches for s in b.column(0))

    merged = df.mapInArrow(add_rows, "sums binary").repartition(MERGE_TASKS).mapInArrow(add_sums, "sums binary")
    return np.sum([np.frombuffer(bytes(r.sums)) for r in merged.collect()] or [np.zeros(length)], axis=0)
