"""Reading the document tables and running Arrow functions over them."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobmart.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; also sees to it that checkpoints have a folder."""
    shared_dir(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def release_memory() -> None:
    """Gives memory that was freed back to the system.  Workers and the driver
    live on, and without this each keeps the most that it ever needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
         ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function for mapInArrow, releasing memory when its task ends."""

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return tidied


def describe(docs: DataFrame, fields: str, columns: Callable[[pa.Array], list]) -> DataFrame:
    """One row per document: its doc_id and the given fields, computed from
    whole texts.  columns takes a text array and gives one array per field;
    other columns of docs play no part."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *T._parse_datatype_string(fields).fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(as_array, columns(batch.column("text")))], names)

    return docs.select("doc_id", "text").mapInArrow(tidy(run), schema)


def keep_rows(docs: DataFrame, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The documents for whose text wanted is true, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(wanted(batch.column("text"))))

    return docs.mapInArrow(tidy(run), docs.schema)


def as_array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
