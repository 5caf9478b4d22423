"""Token counts of whole texts, without a shuffle.

Words are looked up in two tiers.  The first is one compact hash table, sent to
all workers, with the number of tokens of every whole word in the tokenizer's
vocabulary: a vocabulary learned by merging the most frequent pairs holds the
words that are most frequent.  What is not there is encoded by the library once
and remembered by the worker.  Texts never leave their task, and the table's
size depends on the tokenizer alone.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from jobmart.llm.tables import read_table
from jobmart.llm.words import Block, blocks, hash_spans

#: A document with more tokens is over the limit.
LIMIT = 2048
#: Words that a worker remembers beside the common table, at most (16 MB).
REMEMBERED = 1 << 20

_SPACE = np.isin(np.arange(256), [32, 10])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_SIGN = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])
WORD_END = "</w>"


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray, bool]:
    """Start and end bytes of pieces that the tokenizer treats one by one:
    between spaces and line ends and, unless a special token may stand in the
    block, before a sign that follows a letter.  Also whether there is none, so
    that case makes no difference."""
    plain = b"<|" not in block.data.tobytes()
    gap = np.append(_SPACE[block.data], True)
    cut = np.zeros(len(gap), bool)
    cut[block.offsets] = True
    cut[1:] |= gap[:-1]
    if plain:
        cut[1:-1] |= _LETTER[block.data[:-1]] & _SIGN[block.data[1:]]
    starts = np.flatnonzero(cut & ~gap)
    stops = np.flatnonzero(cut | gap)
    return starts, stops[np.searchsorted(stops, starts, "right")], plain


class Lengths:
    """Numbers of tokens by the hash of a word, in sorted arrays."""

    def __init__(self, names: np.ndarray, counts: np.ndarray):
        order = np.argsort(names, kind="stable")
        self.names, self.counts = names[order], counts[order].astype(np.int32)

    def find(self, names: np.ndarray) -> np.ndarray:
        """The number of tokens of each name, or -1."""
        if not len(self.names):
            return np.full(len(names), -1, np.int32)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, self.counts[at], -1)

    def add(self, names: np.ndarray, counts: np.ndarray) -> None:
        """names ascend and are new."""
        at = np.searchsorted(self.names, names)
        self.names, self.counts = np.insert(self.names, at, names), np.insert(self.counts, at, counts)


def nothing() -> Lengths:
    return Lengths(np.zeros(0, np.uint64), np.zeros(0, np.int32))


def encoded_lengths(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return np.fromiter((len(e.ids) for e in found), np.int32, len(texts))


def common_words(definition: str) -> Lengths:
    """The tokens of every whole word in the vocabulary."""
    words = sorted(w.removesuffix(WORD_END) for w in json.loads(definition)["model"]["vocab"]
                   if w.endswith(WORD_END) and w != WORD_END and w.removesuffix(WORD_END).isascii())
    data = "\n".join(words).encode()
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), len(data)) if words else np.zeros(0, int)
    names = hash_spans(np.frombuffer(data, np.uint8), np.append(0, ends[:-1] + 1)[:len(ends)], ends)
    return Lengths(names, encoded_lengths(Tokenizer.from_str(definition), words))


class Counter:
    """Counts the tokens of text blocks: first by the common table, then by the
    worker's own, last by the library."""

    def __init__(self, definition: str, common: Lengths, remembered: int = REMEMBERED):
        self.tokenizer, self.common, self.remembered = Tokenizer.from_str(definition), common, remembered
        self.own = nothing()

    def count(self, block: Block) -> np.ndarray:
        """The number of tokens of each document."""
        starts, ends, folded = words_of(block)
        names = hash_spans(block.data, starts, ends, fold=folded)
        counts = self.common.find(names)
        missed = np.flatnonzero(counts < 0)
        name, example, word = np.unique(names[missed], return_index=True, return_inverse=True)
        known = self.own.find(name)
        new = np.flatnonzero(known < 0)
        if len(new):
            data, at = block.data.tobytes(), missed[example[new]]
            known[new] = encoded_lengths(
                self.tokenizer, [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            if len(self.own.names) + len(new) > self.remembered:
                self.own = nothing()
            self.own.add(name[new], known[new])
        counts[missed] = known[word]
        total = np.append(0, np.cumsum(counts, dtype=np.int64))
        return np.diff(total[np.searchsorted(starts, block.offsets)])


_COUNTERS: dict[int, Counter] = {}


def counter(tokenizer: Broadcast) -> Counter:
    """The worker's counter, kept from task to task."""
    key = hash(tokenizer.value[0])
    if key not in _COUNTERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _COUNTERS.clear()
        _COUNTERS[key] = Counter(*tokenizer.value)
    return _COUNTERS[key]


def token_counts(docs: DataFrame, tokenizer: Broadcast, limit: int = LIMIT) -> DataFrame:
    """Per document its bytes in UTF-8, its tokens and whether they are more
    than limit.  tokenizer holds (definition, common words).  A null text is
    empty; repeated rows are counted one by one; other columns play no part."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *T._parse_datatype_string("n_bytes bigint, n_tokens bigint, over_limit boolean").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer)
        for batch in batches:
            for block in blocks(batch.column("text")):
                tokens = own.count(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.n), pa.array(np.diff(block.offsets)),
                     pa.array(tokens), pa.array(tokens > limit)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; tokenizers is the folder of vocabularies,
    $TOKENIZER_DIR by default."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    common = spark.sparkContext.broadcast((definition, common_words(definition)))
    return token_counts(read_table(spark, folder, "documents"), common)
