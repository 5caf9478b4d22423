"""Rows that carry whole numpy arrays as binary columns, so that hundreds of
millions of small values cross a shuffle as a few thousand rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.tables import tidy


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """values[bounds[i]:bounds[i + 1]] as binary value i."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpack(column: pa.Array, dtype) -> np.ndarray:
    """The arrays of all binary values of a column, one after another."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].view(dtype) if data else np.zeros(0, dtype)


def by_part(rows: DataFrame, parts: int,
            gathered: Callable[[list[pa.RecordBatch]], Iterator[pa.RecordBatch]],
            schema: str) -> DataFrame:
    """Sends each row to the partition named by its column part and calls
    gathered once with all rows of a partition, which holds 1 / parts of the
    whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if own:
            yield from gathered(own)

    return rows.repartitionById(parts, "part").mapInArrow(tidy(run), schema)


def shuffle_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split(key: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts rows of one part together and otherwise keeps
    them, the parts that have rows, and their bounds in that order."""
    part = ((key >> np.uint64(20)) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    return order, found.astype(np.int32), np.append(first, len(part))
