"""Language-model scores by Brown classes.

Exchange clustering puts words into classes so that the class of a word tells
as much as it can about the class of the next.  The most frequent words move first, one
by one, and all others together with those of the same ending.  Then each other
word of the training documents goes to the class that gains most from its
neighbours; only words unknown from training keep the class of their ending.  A word's probability is that of its class after the class before,
times its own share of the class, smoothed by its share of all words.

All shares of a word are in proportion to its count plus DISCOUNT.  A text's
score is thus the sum of the logarithms of those counts and of a small table
over pairs of classes.  Counts of frequent words fit into a broadcast table of
fixed size; those of rare words stay spread over the cluster, and texts send
their rare words there and get their classes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.llm.labelled import remainder
from jobmart.llm.packed import by_part, pack, shuffle_parts, split, unpack
from jobmart.llm.tables import read_table
from jobmart.llm.words import SPACED, Block, blocks, hash_spans

DISCOUNT = 0.1
#: Words whose counts are broadcast, and those of them that are clustered one by one.
FREQUENT = 1 << 16
SINGLE = 1000
ENDINGS = 256
ITEMS = SINGLE + ENDINGS + 1
END = ITEMS - 1
CLASSES = 48
#: Kinds of neighbours on one side of a word: the classes, and the word itself.
SIDE = CLASSES + 1
#: Rare words whose neighbours are counted at a time.
CHUNK = 1 << 16
#: Weight of the class model against plain word shares.
CLASS_WEIGHT = 0.9
SLICES = 16


def word_names(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with the group of its ending in the last byte, and
    the bounds of the documents."""
    starts, ends, bounds = block.spans(SPACED)
    ending = hash_spans(block.data, np.maximum(starts, ends - 2), ends) % np.uint64(ENDINGS)
    name = hash_spans(block.data, starts, ends)
    return name - name % np.uint64(ENDINGS) + ending, bounds


def text_keys(block: Block) -> np.ndarray:
    full = np.flatnonzero(np.diff(block.offsets))
    out = np.zeros(block.n, np.uint64)
    out[full] = hash_spans(block.data, block.offsets[full], block.offsets[full + 1])
    return out


@dataclass
class Vocabulary:
    """Frequent words by name, the clustered ones marked by their item."""
    names: np.ndarray
    items: np.ndarray

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word among the frequent ones, else -1, and its item."""
        if not len(self.names):
            return np.full(len(names), -1), (names % np.uint64(ENDINGS)).astype(np.int64) + SINGLE
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        known = self.names[at] == names
        item = np.where(known, self.items[at], -1)
        return np.where(known, at, -1), np.where(
            item >= 0, item, (names % np.uint64(ENDINGS)).astype(np.int64) + SINGLE)


def frequent_words(docs: DataFrame, most: int = FREQUENT) -> Vocabulary:
    """The words that occur most in the training documents."""

    parts = shuffle_parts(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                name, count = np.unique(word_names(block)[0], return_counts=True)
                order, found, edges = split(name, parts)
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pack(name[order], edges), pack(count[order], edges)], ["part", "names", "counts"])

    def most_frequent(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = lambda name, kind: np.concatenate([unpack(b.column(name), kind) for b in batches])
        name, at = np.unique(get("names", np.uint64), return_inverse=True)
        count = np.bincount(at, weights=get("counts", np.int64)).astype(np.int64)
        name = name.view(np.int64)
        top = np.lexsort((name, -count))[:most]
        yield pa.RecordBatch.from_arrays([pa.array(name[top]), pa.array(count[top])], ["name", "n"])

    words = docs.where("train").select("text").mapInArrow(run, "part int, names binary, counts binary")
    top = (by_part(words, parts, most_frequent, "name bigint, n bigint")
           .orderBy(F.desc("n"), "name").limit(most).toArrow())
    name = top.column("name").to_numpy().view(np.uint64)
    item = np.where(np.arange(len(name)) < SINGLE, np.arange(len(name)), -1)
    order = np.argsort(name)
    return Vocabulary(name[order], item[order])


def class_items(item: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The items of all documents, each with END before and after it."""
    return np.insert(np.append(item, END), np.append(bounds[:-1], len(item)), END)[:-1]


def pair_counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """How often each item follows each in the training documents, and the
    count of each frequent word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    size = ITEMS * ITEMS + FREQUENT
    edges = np.linspace(0, size, SLICES + 1).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                names, bounds = word_names(block)
                place, item = shared.value.find(names)
                flow = class_items(item, bounds)
                np.add.at(total, flow[:-1] * ITEMS + flow[1:], 1)
                total[ITEMS * ITEMS:] += np.bincount(place[place >= 0], minlength=FREQUENT)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SLICES, dtype=np.int32)), pack(total, edges)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part = None
        for batch in batches:
            for k in range(batch.num_rows):
                own = unpack(batch.column("counts").slice(k, 1), np.int64)
                total = own.copy() if total is None else total + own
                part = batch.column("part")[k].as_py()
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pack(total, [0, len(total)])],
                                             ["part", "counts"])

    schema = "part int, counts binary"
    rows = (docs.where("train").select("text").mapInArrow(count, schema)
            .repartitionById(SLICES, "part").mapInArrow(add, schema).collect())
    total = np.zeros(size, np.int64)
    for r in rows:
        total[edges[r.part]:edges[r.part + 1]] = np.frombuffer(r.counts, np.int64)
    return total[:ITEMS * ITEMS].reshape(ITEMS, ITEMS), total[ITEMS * ITEMS:]


def class_gains(table: np.ndarray, right: np.ndarray, left: np.ndarray, same: np.ndarray) -> np.ndarray:
    """What each class gains by a word that is not in the table of class pairs,
    from the classes after and before it and the times it follows itself.
    The arrays may have a first axis of words."""
    f = lambda x: x * np.log(np.maximum(x, 1))
    turned, same = np.swapaxes(table, -1, -2), np.asarray(same)[..., None]
    rows, columns = table.sum(-1), table.sum(-2)
    gain = ((f(table + right[..., None, :]) - f(table)).sum(-1)
            + (f(turned + left[..., None, :]) - f(turned)).sum(-1))
    d = np.diagonal(table, axis1=-2, axis2=-1)
    gain += f(d + right + left + same) - f(d) - (f(d + right) - f(d)) - (f(d + left) - f(d))
    gain -= (f(rows + right.sum(-1, keepdims=True) + same) - f(rows)
             + f(columns + left.sum(-1, keepdims=True) + same) - f(columns))
    gain[..., 0] = -np.inf
    return gain


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """A class for each item.  Each item in turn moves to the class where the
    classes of neighbours tell most about each other, until none moves.  The
    last item stays alone in class 0."""
    n = len(pairs)
    weight = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-weight[:-1], kind="stable")
    own = np.zeros(n, np.int64)
    own[order] = 1 + np.arange(n - 1) % (classes - 1)
    of = np.zeros((n, classes))
    of[np.arange(n), own] = 1
    right, left = pairs @ of, pairs.T @ of  # by item and neighbour's class
    table = of.T @ right
    for _ in range(sweeps):
        moved = 0
        for w in order[weight[order] > 0]:
            a, r, l, s = own[w], right[w].copy(), left[w].copy(), pairs[w, w]
            table[a] -= r
            table[:, a] -= l
            table[a, a] += s
            r[a] -= s
            l[a] -= s
            gain = class_gains(table, r, l, s)
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-9:
                b = a
            table[b] += r
            table[:, b] += l
            table[b, b] += s
            if b != a:
                moved += 1
                own[w] = b
                right[:, a] -= pairs[:, w]
                right[:, b] += pairs[:, w]
                left[:, a] -= pairs[w]
                left[:, b] += pairs[w]
        if not moved:
            break
    return own


def neighbours(names: np.ndarray, bounds: np.ndarray, own: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class after and before each word; CLASSES stands for the word itself."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    flow, at = own[class_items(item, bounds)], np.arange(len(names)) + doc + 1
    right, left = flow[at + 1], flow[at - 1]
    same = np.flatnonzero((names[1:] == names[:-1]) & (doc[1:] == doc[:-1]))
    right[same] = left[same + 1] = CLASSES
    return right.astype(np.uint8), left.astype(np.uint8)


def best_classes(table: np.ndarray, start: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The class that gains most by each word.  near has per word the counts of
    right and then of left neighbours; the words are in the table by start."""
    profile, at = np.unique(np.column_stack([start, near]), axis=0, return_inverse=True)
    out = np.zeros(len(profile), np.uint8)
    for k in range(0, len(profile), 256):
        own, count = profile[k:k + 256, 0].astype(np.int64), profile[k:k + 256, 1:].astype(np.float64)
        right, same, left = count[:, :CLASSES], count[:, CLASSES], count[:, SIDE:SIDE + CLASSES]
        row = np.arange(len(own))
        rest = np.repeat(table[None].astype(np.float64), len(own), 0)
        rest[row, own] -= right
        rest[row, :, own] -= left
        rest[row, own, own] -= same
        gain = class_gains(rest, right, left, same)
        best = gain.argmax(1)
        out[k:k + 256] = np.where(gain[row, best] > gain[row, own] + 1e-9, best, own)
    return out[at.ravel()]


def frequent_classes(docs: DataFrame, vocabulary: Vocabulary, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each frequent word."""
    n = len(vocabulary.names)
    start = own[vocabulary.find(vocabulary.names)[1]]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, own, table, start))
    edges = np.linspace(0, n, SLICES + 1).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * 2 * SIDE, np.int32)
        for batch in batches:
            for block in blocks(batch.column("text")):
                names, bounds = word_names(block)
                place, item = shared.value[0].find(names)
                right, left = neighbours(names, bounds, own, item)
                known = place >= 0
                np.add.at(total, place[known] * 2 * SIDE + right[known], 1)
                np.add.at(total, place[known] * 2 * SIDE + SIDE + left[known], 1)
        found = np.flatnonzero(total)
        at = np.searchsorted(found, edges * 2 * SIDE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES, dtype=np.int32)), pack(found, at),
                                          pack(total[found], at)], ["part", "keys", "counts"])

    def choose(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = batches[0].column("part")[0].as_py()
        a, b = edges[part], edges[part + 1]
        near = np.zeros((b - a) * 2 * SIDE, np.int64)
        for batch in batches:
            np.add.at(near, unpack(batch.column("keys"), np.int64) - a * 2 * SIDE, unpack(batch.column("counts"), np.int32))
        _, _, table, start = shared.value
        found = best_classes(table, start[a:b], near.reshape(-1, 2 * SIDE))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pack(found, [0, len(found)])], ["part", "classes"])

    out = start.astype(np.uint8)
    rows = docs.where("train").select("text").mapInArrow(count, "part int, keys binary, counts binary")
    for r in by_part(rows, SLICES, choose, "part int, classes binary").collect():
        out[edges[r.part]:edges[r.part + 1]] = np.frombuffer(r.classes, np.uint8)
    return np.where(vocabulary.items >= 0, start, out).astype(np.uint8)


def runs_of(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places first, first + 1, ... of all runs, one run after another."""
    return np.repeat(first - np.append(0, np.cumsum(size))[:-1], size) + np.arange(size.sum())


RARE = "part int, keys binary, train binary, counts binary, names binary, places binary, right binary, left binary"
SUMS = ("part int, keys binary, sums binary, known binary, counts binary, places binary, classes binary, "
        "distinct binary")


def rare_words(docs: DataFrame, vocabulary: Vocabulary, own: np.ndarray, table: np.ndarray) -> DataFrame:
    """What the rare words add to each text: per part of text keys, the sums of
    log10(count + DISCOUNT), the words with a count, and the places and classes
    of all; and per part of words, how many of each class occur in training."""
    parts = shuffle_parts(docs)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, own, table))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, own, _ = shared.value
        for batch in batches:
            train = batch.column("train").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                names, bounds = word_names(block)
                place, item = vocabulary.find(names)
                right, left = neighbours(names, bounds, own, item)
                rare = np.flatnonzero(place < 0)
                order, found, edges = split(names[rare], parts)
                rare = rare[order]
                doc = np.searchsorted(bounds, rare, side="right") - 1
                new = np.append(True, doc[1:] != doc[:-1])[:len(doc)]
                new[edges[:-1][edges[:-1] < len(doc)]] = True
                start = np.flatnonzero(new)
                runs = np.searchsorted(start, edges)
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pack(text_keys(block)[doc[start]], runs),
                         pack(train[block.first + doc[start]].astype(np.uint8), runs),
                         pack(np.diff(np.append(start, len(doc))).astype(np.int32), runs),
                         pack(names[rare], edges), pack((rare - bounds[doc]).astype(np.int32), edges),
                         pack(right[rare], edges), pack(left[rare], edges)],
                        ["part", "keys", "train", "counts", "names", "places", "right", "left"])

    def sums(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, own, table = shared.value
        get = lambda name, kind: np.concatenate([unpack(b.column(name), kind) for b in batches])
        count = get("counts", np.int32)
        train = np.repeat(get("train", np.uint8), count).astype(bool)
        name, at = np.unique(get("names", np.uint64), return_inverse=True)
        total = np.bincount(at[train], minlength=len(name))
        of = own[(name % np.uint64(ENDINGS)).astype(np.int64) + SINGLE].astype(np.uint8)
        seen = np.flatnonzero(total)
        row = np.cumsum(total > 0) - 1
        for k in range(0, len(seen), CHUNK):
            chosen = np.flatnonzero(train & (row[at] >= k) & (row[at] < k + CHUNK))
            key, n = (row[at[chosen]] - k) * 2 * SIDE, min(CHUNK, len(seen) - k)
            near = (np.bincount(key + get("right", np.uint8)[chosen], minlength=n * 2 * SIDE)
                    + np.bincount(key + SIDE + get("left", np.uint8)[chosen], minlength=n * 2 * SIDE))
            own_words = seen[k:k + CHUNK]
            of[own_words] = best_classes(table, of[own_words], near.reshape(n, 2 * SIDE))
        distinct = np.bincount(of[seen], minlength=CLASSES)
        edges = np.append(0, np.cumsum(count))
        by_run = lambda x: np.diff(np.append(0, np.cumsum(x))[edges])
        # Copies of a text have equal sums; one is enough.
        key, first = np.unique(get("keys", np.uint64), return_index=True)
        value = by_run(np.log10(total + DISCOUNT)[at])
        known = by_run((total > 0)[at])
        order, found, bounds = split(key, parts)
        first = first[order]
        word = runs_of(edges[first], count[first])
        inner = np.append(0, np.cumsum(count[first]))[bounds]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pack(key[order], bounds), pack(value[first], bounds), pack(known[first], bounds),
             pack(count[first], bounds), pack(get("places", np.int32)[word], inner), pack(of[at[word]], inner),
             pack(distinct, [0] + [CLASSES] * len(found))],
            ["part", "keys", "sums", "known", "counts", "places", "classes", "distinct"])

    return by_part(docs.select("train", "text").mapInArrow(scatter, RARE), parts, sums, SUMS)


TEXTS = "key bigint, rare_sum double, rare_known bigint, places binary, classes binary"


def _by_text(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get = lambda name, kind: np.concatenate([unpack(b.column(name), kind) for b in batches])
    keys, count = get("keys", np.uint64), get("counts", np.int32)
    key, at = np.unique(keys, return_inverse=True)
    add = lambda x: np.bincount(at, weights=x, minlength=len(key))
    order = np.argsort(at, kind="stable")
    word = runs_of((np.cumsum(count) - count)[order], count[order])
    bounds = np.append(0, np.cumsum(add(count))).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(add(get("sums", np.float64))),
         pa.array(add(get("known", np.int64)).astype(np.int64)), pack(get("places", np.int32)[word], bounds),
         pack(get("classes", np.uint8)[word], bounds)], ["key", "rare_sum", "rare_known", "places", "classes"])


def sizes(column: pa.Array) -> np.ndarray:
    """Bytes of each binary value."""
    return np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]).astype(np.int64)


def class_flow(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all words of a batch with an end before and after each
    document, and the bounds of the documents among the steps between them."""
    flow, size = unpack(batch.column("flow"), np.uint8).copy(), sizes(batch.column("flow"))
    first = np.cumsum(size) - size
    flow[np.repeat(first, sizes(batch.column("classes"))) + unpack(batch.column("places"), np.int32)] = unpack(
        batch.column("classes"), np.uint8)
    return np.append(np.insert(flow, first, 0), 0).astype(np.int64), np.append(0, np.cumsum(size + 1))


def text_scores(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per document its tokens, those known from training, all training
    tokens, the plain score by word shares and the model's score, both as
    log10 of the text's probability.

    docs has a boolean column train that tells which documents to learn from.
    Tokens are the words in lower case and one end, so a null or empty text
    has one.  Without training documents all tokens are unknown.  frequent
    words are broadcast at most; results don't depend on it."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "train")
    vocabulary = frequent_words(docs, frequent)
    pairs, counts = pair_counts(docs, vocabulary)
    own = exchange_classes(pairs.astype(np.float64))
    of = np.eye(CLASSES, dtype=np.int64)[own]
    table = of.T @ pairs @ of
    classes = frequent_classes(docs, vocabulary, own, table)
    rare = rare_words(docs, vocabulary, own, table).checkpoint()
    distinct = np.bincount(classes, minlength=CLASSES)
    for r in rare.where("length(distinct) > 0").select("distinct").toLocalIterator():
        distinct = distinct + np.frombuffer(r["distinct"], np.int64)

    ends = int(pairs[:, END].sum())
    tokens = int(pairs.sum())
    distinct[own[END]] += ends > 0
    words = spark.sparkContext.broadcast((vocabulary, np.log10(counts + DISCOUNT), classes))
    end = float(np.log10(ends + DISCOUNT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, logs, classes = words.value
        classes = np.append(classes, np.uint8(0))  # for place -1, filled in from the rare words
        for batch in batches:
            for block in blocks(batch.column("text")):
                names, bounds = word_names(block)
                place, _ = vocabulary.find(names)
                total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.n), batch.column("train").slice(block.first, block.n),
                     pa.array(text_keys(block).view(np.int64)), pa.array(np.diff(bounds) + 1),
                     pa.array(total(place >= 0) + (ends > 0)), pa.array(total(np.where(place >= 0, logs[place], 0)) + end),
                     pack(classes[place], bounds)], schema.names)

    schema = T.StructType([docs.schema["doc_id"], docs.schema["train"], *T._parse_datatype_string(
        "key bigint, n_tokens bigint, known bigint, sums double, flow binary").fields])
    none = F.lit(b"")
    flows = docs.mapInArrow(run, schema).join(by_part(rare, shuffle_parts(docs), _by_text, TEXTS), "key", "left").select(
        "doc_id", "train", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("sums") + F.coalesce("rare_sum", F.lit(0.0))).alias("sums"), "flow",
        F.coalesce("places", none).alias("places"), F.coalesce("classes", none).alias("classes")).checkpoint()

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            if batch.num_rows:
                flow, _ = class_flow(batch)
                total += np.bincount(flow[:-1] * CLASSES + flow[1:], minlength=CLASSES * CLASSES)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    table = np.zeros(CLASSES * CLASSES, np.int64)
    for r in (flows.where("train").select("flow", "places", "classes").mapInArrow(steps, "pair bigint, n bigint")
              .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        table[r.pair] = r.n
    table = table.reshape(CLASSES, CLASSES)
    move = (table + DISCOUNT) / (table.sum(1, keepdims=True) + DISCOUNT * CLASSES)
    plain = tokens + DISCOUNT * (distinct.sum() + 1)
    share = 1 / (table.sum(0) + DISCOUNT * (distinct + 1))
    step = np.log10(CLASS_WEIGHT * move * share + (1 - CLASS_WEIGHT) / plain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flow, bounds = class_flow(batch)
                moves = np.diff(np.append(0, np.cumsum(step[flow[:-1], flow[1:]]))[bounds])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "train", "n_tokens", "n_known", "sums")), pa.array(moves)],
                    scored.names)

    scored = T.StructType([*flows.schema.fields[:5], T.StructField("moves", T.DoubleType())])
    return flows.mapInArrow(score, scored).select(
        "doc_id", "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("sums") - F.col("n_tokens") * float(np.log10(plain))).alias("base_score"),
        (F.col("sums") + F.col("moves")).alias("score"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").withColumn("train", remainder("doc_id", 10) != 0)
    return text_scores(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
