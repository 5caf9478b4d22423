"""Packing of token ids into training sequences by first-fit decreasing.

Every document is cut into full sequences and a rest.  The pieces are dealt at
random into groups; each group is packed on its own, the longest piece first,
always into the first sequence with room for it, which a tournament tree of
the free room finds in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.llm.packed import pack
from jobmart.llm.tables import read_table, tidy
from jobmart.llm.token_ids import coder, tokenizer_file
from jobmart.llm.words import blocks

LENGTH = 2048
END = 1
#: Pieces that are packed together, at most, and the bytes of their rows.
GROUP = 1 << 16
GROUP_BYTES = 16 << 20

PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def pieces(docs: DataFrame, tokenizer: Broadcast, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each followed by END, in pieces of at most
    length.  A null or empty text is END alone.  with_ids adds the ids as
    16-bit integers."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *T._parse_datatype_string(PIECE + (", ids binary" if with_ids else "")).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(tokenizer, True)
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, bounds = own.encode(block)
                ids = np.insert(ids, bounds[1:], END)
                bounds = bounds + np.arange(block.n + 1)
                size = np.diff(bounds)
                count = -(-size // length)
                doc = np.repeat(np.arange(block.n), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * length
                edges = np.append(bounds[doc] + start, len(ids))
                wide = ids.astype("<u4")
                crc = [zlib.crc32(wide[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                columns = [batch.column("doc_id").take(pa.array(doc + block.first)), pa.array(start),
                           pa.array(np.diff(edges)), pa.array(crc, pa.int64()), pa.array(size[doc])]
                yield pa.RecordBatch.from_arrays(columns + [pack(ids, edges)] * with_ids, schema.names)

    return docs.select("doc_id", "text").mapInArrow(tidy(run), schema)


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; bins hold room."""
    order = np.argsort(-sizes, kind="stable").tolist()
    width = 1 << max(0, len(order) - 1).bit_length()
    most = [room] * (2 * width)  # the most free room below each node
    where, offset = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    size_of = sizes.tolist()
    for k in order:
        size, node = size_of[k], 1
        while node < width:
            node *= 2
            if most[node] < size:
                node += 1
        where[k], offset[k] = node - width, room - most[node]
        most[node] -= size
        while node > 1:
            node //= 2
            left, right = most[2 * node], most[2 * node + 1]
            top = left if left > right else right
            if most[node] == top:
                break
            most[node] = top
    return where, offset


def packed_sequences(found: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """The pieces with the sequence of each and its offset there."""
    schema = T.StructType([*found.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.Table:
            table = pa.Table.from_batches(waiting)
            sizes = table.column("length").to_numpy()
            where, offset = first_fit_decreasing(sizes, length)
            return (table.append_column("sequence_id", pa.array(where + next_id))
                    .append_column("offset", pa.array(offset)))

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= group or sum(b.nbytes for b in waiting) >= GROUP_BYTES:
                yield from packed().to_batches()
                next_id += sum(b.num_rows for b in waiting)
                waiting = []
        if sum(b.num_rows for b in waiting):
            yield from packed().to_batches()

    # The order makes a repeated task pack the same way.
    draw = F.xxhash64("doc_id", "start")
    return (found.repartition(draw).sortWithinPartitions(draw, "doc_id", "start", "ids_crc32")
            .mapInArrow(tidy(run), schema))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    tokenizer = tokenizer_file(spark, "byte_bpe_50k.json")
    return packed_sequences(pieces(read_table(spark, folder, "documents"), tokenizer))
