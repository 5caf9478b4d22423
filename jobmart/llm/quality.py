"""Quality rules: plain counts, and a logistic regression on hashed words and
character n-grams whose calibrated probability is held against a threshold.

A text's features are the shares of its words and of its byte trigrams in each
hash slot, so its score is the mean weight of its words plus that of its
trigrams; scoring takes one look-up for each and no sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobmart.llm.labelled import Adam, labelled_sample, sigmoid
from jobmart.llm.tables import describe, keep_rows, read_table, release_memory
from jobmart.llm.words import SPACED, Block, blocks, hash_spans, windows

SLOTS = 1 << 15
#: Labelled documents that the model is fitted on, at most.
FIT_ROWS = 6_000
#: Share of them that is held back to calibrate the probability.
CALIBRATION = 0.25
#: A text is rejected when it is of good quality with a smaller probability.
THRESHOLD = 0.4
FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, quality double, kept boolean")


def _slots(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash slots of the words and of the trigrams, each with the bounds of
    the documents."""
    starts, ends, bounds = block.spans(SPACED)
    word = (hash_spans(block.data, starts, ends) % np.uint64(SLOTS)).astype(np.int32)
    data = np.append(block.data, np.zeros(2, np.uint8)).astype(np.uint32)
    gram = data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)
    gram = (gram ^ (gram >> np.uint32(15))) % np.uint32(SLOTS) + np.uint32(SLOTS)
    return [(word, bounds), (gram.astype(np.int32), block.offsets)]


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, values = [], []
    for block in blocks(column):
        for slot, bounds in _slots(block):
            size = np.diff(bounds)
            doc = np.repeat(np.arange(block.n), size)
            key, count = np.unique(doc * (2 * SLOTS) + slot, return_counts=True)
            keys.append(key + block.first * 2 * SLOTS)
            values.append(count / size[key // (2 * SLOTS)])
    key, value = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(key)
    key, value = key[order], value[order]
    return key % (2 * SLOTS), value, np.searchsorted(key // (2 * SLOTS), np.arange(len(column) + 1))


class QualityModel:
    """Logistic regression on shares of hashed features, calibrated on rows
    that the weights were not fitted on."""

    def __init__(self, label: np.ndarray, number: list[np.ndarray], value: list[np.ndarray],
                 steps: int = 120):
        self.weight = np.zeros(2 * SLOTS, np.float32)
        self.scale = np.array([0.0, 3.0], np.float32)  # without labels every text is good
        back = max(1, int(len(label) * CALIBRATION))
        if len(label) < 2 * back + 2 or label.min() == label.max():
            return
        # Rows come in the table's order, which may follow their quality.
        order = np.random.default_rng(1).permutation(len(label))
        label, number, value = label[order], [number[k] for k in order], [value[k] for k in order]
        flat, share = np.concatenate(number[back:]).astype(np.int64), np.concatenate(value[back:])
        doc = np.repeat(np.arange(len(label) - back), [len(x) for x in number[back:]])
        y, bias = label[back:], np.zeros(1, np.float32)
        n = len(y)
        balance = np.where(y > 0, n / (2 * max(1, y.sum())), n / (2 * max(1, n - y.sum())))
        adam = Adam(2.0)
        for _ in range(steps):
            score = np.bincount(doc, weights=self.weight[flat] * share, minlength=n) + bias[0]
            slip = (sigmoid(score) - y) * balance / n
            pull = np.bincount(flat, weights=slip[doc] * share, minlength=2 * SLOTS)
            adam.update(weight=(self.weight, (pull + 1e-7 * self.weight).astype(np.float32)),
                        bias=(bias, np.array([slip.sum()], np.float32)))
        held = np.array([self.weight[a] @ b for a, b in zip(number[:back], value[:back])])
        middle, spread = held.mean(), held.std() + 1e-9
        line, adam = np.array([1.0, 0.0]), Adam(0.05)
        for _ in range(500):
            x = (held - middle) / spread
            slip = (sigmoid(line[0] * x + line[1]) - label[:back]) / back
            adam.update(line=(line, np.array([slip @ x, slip.sum()]) + 1e-3 * line))
        self.scale = np.array([line[0] / spread, line[1] - line[0] * middle / spread], np.float32)

    def quality(self, block: Block) -> np.ndarray:
        """The probability that each document is of good quality."""
        score = np.zeros(block.n)
        for slot, bounds in _slots(block):
            sums = np.append(0.0, np.cumsum(self.weight[slot], dtype=np.float64))
            score += (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
        return sigmoid(self.scale[0] * score + self.scale[1])


_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def counts(block: Block) -> list[np.ndarray]:
    """Words, code points in words, symbols, repeated lines, and words in
    three-word runs that occur twice or more."""
    starts, ends, bounds = block.spans(SPACED)
    total = lambda flags, at: np.diff(np.append(0, np.cumsum(flags))[at])
    letters = total(SPACED[block.data] & ((block.data & 0xC0) != 0x80), block.offsets)
    symbols = total(_SYMBOL[block.data], block.offsets)

    newline = np.ones(256, bool)
    newline[10] = False
    line, line_end, lines = block.spans(newline)
    doc = np.repeat(np.arange(block.n), np.diff(lines))
    full = np.searchsorted(starts, line) < np.searchsorted(starts, line_end)
    name = hash_spans(block.data, line, line_end, fold=False)[full]
    repeated = np.bincount(doc[full], minlength=block.n) - _distinct(name, doc[full], block.n)

    run, doc = windows(hash_spans(block.data, starts, ends, fold=False), bounds, 3)
    order = np.lexsort((run, doc))
    same = (run[order][1:] == run[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    twice = np.zeros(len(run), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    size = np.diff(bounds)
    first = np.cumsum(np.where(size >= 3, size - 2, np.minimum(size, 1)))
    at = np.arange(len(run)) - np.append(0, first)[doc] + bounds[doc]
    inside = np.zeros(len(starts) + 3, bool)
    for k in range(3):
        inside[at[twice] + k] = True
    return [size, letters, symbols, repeated, total(inside[:len(starts)], bounds)]


def _distinct(name: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((name, doc))
    name, doc = name[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])
    return np.bincount(doc[new], minlength=n)


def _judged(model: QualityModel, column: pa.Array) -> list[np.ndarray]:
    found = []
    for block in blocks(column):
        own = counts(block)
        failed = (own[0] < FEWEST_WORDS) | (100 * own[4] > MOST_REPEATED * own[0])
        quality = model.quality(block)
        found.append([*own, failed, quality, ~failed & (quality >= THRESHOLD)])
    return [np.concatenate(x) for x in zip(*found)]


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """A model fitted on at most rows labelled documents."""
    model = QualityModel(*labelled_sample(docs, labels, "quality", rows, _features))
    release_memory()
    return model


def quality_rules(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document the counts, its quality and whether it is kept.  A null or
    empty text has no words and is rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return describe(docs, FIELDS, lambda text: _judged(shared.value, text))


def keep_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, lambda text: _judged(shared.value, text)[-1])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all documents."""
    docs = read_table(spark, folder, "documents")
    return quality_rules(docs, fit_quality(docs, read_table(spark, folder, "labels")))
