"""Benchmark decontamination with suffix arrays.

Every block of documents gets a suffix array over its words, sorted to the
window's depth.  Each suffix of every benchmark item is looked up in it by
binary search; matching windows that continue each other are joined into the
longest verbatim matches.  The benchmark is read in parts of bounded size, so
neither side has to fit in memory, and no row is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobmart.llm.tables import keep_rows, read_table
from jobmart.llm.words import ALNUM, BLOCK_DOCS, Block, blocks, hash_spans

WINDOW = 10
PART_BYTES = 16 << 20

MATCH = "matches array<struct<item_id:string,start:bigint,n_words:bigint>>"
REPORT = ("n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
          "contaminated boolean, longest_match bigint, " + MATCH)

_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())]))


class Suffixes:
    """The suffixes of at most BLOCK_DOCS benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        items = items or [("", "")]
        self.ids = [i for i, _ in items]
        block = next(blocks(pa.array([t for _, t in items], pa.string()), 1 << 60))
        starts, ends, bounds = block.spans(ALNUM)
        words = hash_spans(block.data, starts, ends)
        self.vocabulary = np.unique(words)
        sizes = np.diff(bounds)
        widths = np.minimum(sizes, window)
        runs = np.where(sizes > 0, sizes - widths + 1, 0)
        self.item = np.repeat(np.arange(len(items)), runs)
        self.at = np.arange(len(self.item)) - np.repeat(np.cumsum(runs) - runs, runs)
        self.width = widths[self.item]
        self.depth = int(self.width.max(initial=1))
        self.shortest = int(self.width.min(initial=self.depth))
        self.bits = max(1, len(self.vocabulary).bit_length())
        codes = np.append(np.searchsorted(self.vocabulary, words).astype(np.uint64) + np.uint64(1),
                          np.zeros(self.depth, np.uint64))
        first = bounds[self.item] + self.at
        top = np.uint64((1 << self.bits) - 1)
        self.low = self.keys(lambda k: np.where(k < self.width, codes[first + k], np.uint64(0)))
        self.high = self.keys(lambda k: np.where(k < self.width, codes[first + k], top))

    def keys(self, word) -> list[np.ndarray]:
        """The first words of suffixes, packed into as few integers as hold them."""
        each = 64 // self.bits
        out = []
        for k in range(0, self.depth, each):
            key = word(k)
            for j in range(k + 1, k + each):
                key = (key << np.uint64(self.bits)) | (word(j) if j < self.depth else np.uint64(0))
            out.append(key)
        return out

    def find(self, block: Block) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Words of each document, and the longest matches in the block:
        document, item, first word in the document, words."""
        starts, ends, bounds = block.spans(ALNUM)
        n_words = np.diff(bounds)
        none = (n_words, (np.zeros(0, np.int64),) * 4)
        if not len(starts) or not len(self.item):
            return none
        words = hash_spans(block.data, starts, ends)
        known = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        doc = np.repeat(np.arange(block.n), n_words)
        # A gap after each document keeps matches inside it.
        codes = np.zeros(len(words) + block.n + self.depth, np.uint64)
        codes[np.arange(len(words)) + doc] = np.where(self.vocabulary[known] == words, known + 1, 0)
        gaps = np.flatnonzero(codes == 0)
        suffixes = np.flatnonzero(codes)
        # A suffix that meets a word foreign to the benchmark sooner holds no window.
        suffixes = suffixes[gaps[np.searchsorted(gaps, suffixes)] - suffixes >= self.shortest]
        keys = self.keys(lambda k: codes[suffixes + k])
        order = np.lexsort(keys[::-1])
        suffixes, keys = suffixes[order], [k[order] for k in keys]
        low, high = _bound(keys, self.low, False), _bound(keys, self.high, True)
        count = np.maximum(high - low, 0)
        if not count.any():
            return none
        probe = np.repeat(np.arange(len(count)), count)
        at = suffixes[np.arange(len(probe)) + np.repeat(low - (np.cumsum(count) - count), count)]
        # Windows one word apart in both texts continue each other.
        slope = at - self.at[probe]
        order = np.lexsort((at, slope, self.item[probe]))
        at, slope, probe = at[order], slope[order], probe[order]
        item = self.item[probe]
        new = np.ones(len(at), bool)
        new[1:] = (item[1:] != item[:-1]) | (slope[1:] != slope[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        size = at[last] - at[first] + self.width[probe[last]]
        d = np.searchsorted(bounds[1:] + np.arange(1, block.n + 1), at[first], "right")
        return n_words, (d, item[first], at[first] - bounds[d] - d, size)


def _bound(keys: list[np.ndarray], probes: list[np.ndarray], right: bool) -> np.ndarray:
    """Where each probe belongs among keys sorted lexicographically."""
    lo = np.zeros(len(probes[0]), np.int64)
    hi = np.full(len(lo), len(keys[0]))
    while (open_ := lo < hi).any():
        mid = np.minimum((lo + hi) // 2, len(keys[0]) - 1)
        below = np.full(len(lo), right)
        for key, probe in zip(reversed(keys), reversed(probes)):
            k = key[mid]
            below = (k < probe) | ((k == probe) & below)
        lo = np.where(open_ & below, mid + 1, lo)
        hi = np.where(open_ & ~below, mid, hi)
    return lo


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[Suffixes]:
    """The benchmark in parts of about part_bytes; an item without an id
    counts under the empty string."""
    part: list[tuple[str, str]] = []
    size = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = row["text"] or ""
        part.append(("" if row["item_id"] is None else str(row["item_id"]), text))
        size += len(text)
        if size >= part_bytes or len(part) == BLOCK_DOCS:
            yield Suffixes(part)
            part, size = [], 0
    if part:
        yield Suffixes(part)


def _report(n_words: np.ndarray, matches: list[list[tuple[str, int, int]]]) -> list[pa.Array]:
    hit, items, longest = [], [], []
    for found in matches:
        reached = total = most = 0
        for _, start, n in sorted(found, key=lambda m: m[1]):
            total += max(0, start + n - max(start, reached))
            reached, most = max(reached, start + n), max(most, n)
        hit.append(total)
        longest.append(most)
        items.append(sorted({i for i, _, _ in found}))
    return [pa.array(n_words, pa.int64()), pa.array(hit, pa.int64()),
            pa.array([len(i) for i in items], pa.int64()),
            pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() for i in items], pa.string()),
            pa.array([h > 0 for h in hit], pa.bool_()), pa.array(longest, pa.int64()),
            pa.array([[{"item_id": i, "start": s, "n_words": n} for i, s, n in sorted(m)]
                      for m in matches], _MATCHES)]


def contamination(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document its words, the words inside benchmark windows, the items
    found and the longest verbatim matches with their places.

    A window is 10 consecutive words of an item, or all words of a shorter
    one.  A null or empty text has no words and is clean; with an empty
    benchmark every document is.  Repeated rows are reported each."""
    spark = docs.sparkSession
    parts = [spark.sparkContext.broadcast(p) for p in benchmark_parts(benchmark, part_bytes)]
    parts = parts or [spark.sparkContext.broadcast(Suffixes([]))]
    key = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    found = docs.select("doc_id", "text")
    for k, part in enumerate(parts):
        last = k == len(parts) - 1
        schema = T.StructType([key, *T._parse_datatype_string(
            REPORT if last else "text string, " + MATCH).fields])
        found = found.mapInArrow(_search(part, schema.names, last), schema)
    return found


def _search(part, names: list[str], last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes, text = part.value, batch.column("text")
            before = batch.column("matches").to_pylist() if "matches" in batch.schema.names else None
            matches = [[tuple(m.values()) for m in row] for row in before] if before \
                else [[] for _ in range(batch.num_rows)]
            n_words = np.zeros(batch.num_rows, np.int64)
            for block in blocks(text):
                n_words[block.first:block.first + block.n], found = suffixes.find(block)
                for d, i, start, n in zip(*(x.tolist() for x in found)):
                    matches[block.first + d].append((suffixes.ids[i], start, n))
            report = _report(n_words, matches)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(report if last else [text, report[-1]])], names)
    return run


def decontaminate(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    for suffixes in benchmark_parts(benchmark, part_bytes):
        docs = keep_rows(docs, _clean(docs.sparkSession.sparkContext.broadcast(suffixes)))
    return docs


def _clean(part):
    def wanted(text: pa.Array) -> np.ndarray:
        clean = np.ones(len(text), bool)
        for block in blocks(text):
            clean[block.first + part.value.find(block)[1][0]] = False
        return clean
    return wanted


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The contamination report of all documents."""
    return contamination(read_table(spark, folder, "documents"),
                         read_table(spark, folder, "benchmark"))
