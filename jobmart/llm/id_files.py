"""Token ids of all documents in compressed files, in ascending order of
doc_id.

A file is a Parquet file of blocks; each block names its documents with their
numbers of ids and holds the ids as id_coder packs them.  Spark commits the
files, so a lost executor leaves no half-written one, and any block can be
read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.llm.id_coder import decode, encode
from jobmart.llm.tables import read_table
from jobmart.llm.token_ids import coder, tokenizer_file
from jobmart.llm.words import blocks
from jobmart.session import new_work_folder

END = 2
#: Ids in a block, about; a document is never split.
BLOCK = 1 << 21


def write_ids(docs: DataFrame, tokenizer: Broadcast, path: str) -> None:
    """Writes the ids of every document, followed by END, to path.  A null or
    empty text is END alone."""
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
                           T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
                           T.StructField("n_ids", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, number = coder(tokenizer, False), TaskContext.get().partitionId(), 0
        docs_, sizes, ids = [], [], []

        def row() -> pa.RecordBatch:
            flat, size = np.concatenate(ids), np.concatenate(sizes)
            names = pa.concat_arrays(docs_)
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(size)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), whole(names),
                 whole(pa.array(size.astype(np.int32))), pa.array([len(flat)]), pa.array([encode(flat)], pa.binary())],
                schema.names)

        for batch in batches:
            for block in blocks(batch.column("text")):
                found, bounds = own.encode(block)
                ids.append(np.insert(found, bounds[1:], END))
                sizes.append(np.diff(bounds) + 1)
                docs_.append(batch.column("doc_id").slice(block.first, block.n))
                if sum(map(len, ids)) >= BLOCK:
                    yield row()
                    number += 1
                    docs_, sizes, ids = [], [], []
        if ids:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, schema).write.parquet(path))


def read_ids(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document the ids of all documents before it, the number of its own
    and their checksum as little-endian 32-bit integers; with_ids adds them."""
    files = spark.read.parquet(path)
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
                           T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType),
                           *T._parse_datatype_string("inside bigint, n_tokens bigint, ids_crc32 bigint"
                                                     + (", ids array<int>" if with_ids else "")).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                size = one.column("sizes").flatten().to_numpy()
                ids = decode(one.column("ids")[0].as_py())
                edges = np.append(0, np.cumsum(size))
                wide = ids.astype("<u4")
                crc = [zlib.crc32(wide[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                same = lambda name: pa.array(np.full(len(size), one.column(name)[0].as_py(), np.int32))
                columns = [same("part"), same("block"), one.column("doc_ids").flatten(), pa.array(edges[:-1]),
                           pa.array(size.astype(np.int64)), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    # Ids before each block: those of the parts before, and of the blocks before in its part.
    sizes = files.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    before = sizes.join(parts, "part").select("part", "block", (
        F.col("earlier") + F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("before"))
    found = files.select("part", "block", "doc_ids", "sizes", "ids").mapInArrow(run, schema)
    return found.join(before, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32",
        *(["ids"] if with_ids else []))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents and describes them from the files."""
    path = f"{new_work_folder(spark, 'token-ids')}/ids"
    write_ids(read_table(spark, folder, "documents"), tokenizer_file(spark, "word_bpe_49k.json"), path)
    return read_ids(spark, path)
