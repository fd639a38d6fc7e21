"""Sums of equally shaped arrays that tasks compute, added up on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

GROUPS = 16


def sum_arrays(df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of ``partial`` over all partitions of ``df``; each returns one flat array.

    Tasks send one array each to a fixed number of adding tasks, and those send theirs to the
    driver, so what the driver receives does not grow with the data.
    """
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.asarray(partial(batches), np.float64)
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId() % GROUPS], pa.int32()), "total": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("total"):
                value = np.frombuffer(value.as_py())
                total = value.copy() if total is None else total + value
        if total is not None:
            yield pa.record_batch({"total": [total.tobytes()]})

    sums = df.mapInArrow(one, "part int, total binary").repartition(GROUPS, "part").select("total").mapInArrow(add, "total binary")
    return sum(np.frombuffer(r["total"]) for r in sums.collect())
