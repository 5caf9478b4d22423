"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.packed import pack


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the document's id as text, modulo divisor; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int,
                    features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
                    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The 0/1 labels, feature numbers and feature values of at most rows
    labelled documents, chosen by a hash of their ids.

    features takes a text array and gives the numbers and values of all its
    documents, and the bounds of each document in them."""
    chosen = (labels.where(F.col(target).isin(0, 1)).select("doc_id", F.col(target).cast("int").alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, value, bounds = features(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pack(number.astype(np.int32), bounds),
                     pack(value.astype(np.float32), bounds)], ["label", "number", "value"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("label", "text").mapInArrow(run, "label int, number binary, value binary")
             .toArrow())
    return (np.array(found.column("label").to_pylist(), np.float32),
            [np.frombuffer(x, np.int32) for x in found.column("number").to_pylist()],
            [np.frombuffer(x, np.float32) for x in found.column("value").to_pylist()])


class Adam:
    """Adam steps for a set of numpy parameters."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.state = rate, 0, {}

    def update(self, **pairs: tuple[np.ndarray, np.ndarray]) -> None:
        self.steps += 1
        for name, (parameter, gradient) in pairs.items():
            m, v = self.state.setdefault(name, (np.zeros_like(parameter), np.zeros_like(parameter)))
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            parameter -= self.rate * (m / (1 - 0.9 ** self.steps)) / (
                np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
