"""Toxicity scores by a factorization machine over hashed terms.

Terms are the words of a text and the beginnings of longer words, which catch
inflected forms.  The terms that toxic and other labelled documents differ in
most enter a factorization machine, those that differ alone and those that
differ together: each has a weight and a short vector, and the product of two
vectors is the weight of the pair, so harmless words can be toxic side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobmart.llm.labelled import Adam, labelled_sample, remainder, sigmoid
from jobmart.llm.tables import describe, read_table
from jobmart.llm.words import ALNUM, Block, blocks, hash_spans

SLOTS = 1 << 22
#: Bytes of a word's beginnings that are terms as well.
BEGINNINGS = (5, 7)
#: Labelled documents that the model is fitted on, at most.
FIT_ROWS = 12_000
#: Terms in the model, at most.
MOST_TERMS = 4096
#: Terms that are searched for pairs, at most: the ones most tied to toxic texts.
PAIRED = 256
THRESHOLD = 0.3


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of the documents and the document of each; repeated."""
    starts, ends, bounds = block.spans(ALNUM)
    doc = np.repeat(np.arange(block.n), np.diff(bounds))
    found, docs = [hash_spans(block.data, starts, ends)], [doc]
    for n in BEGINNINGS:
        long = ends - starts > n
        found.append(hash_spans(block.data, starts[long], starts[long] + n) + np.uint64(n))
        docs.append(doc[long])
    return (np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(docs)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = []
    for block in blocks(column):
        term, doc = terms(block)
        found.append(np.unique((doc + block.first) * SLOTS + term))
    key = np.concatenate(found)
    return key % SLOTS, np.zeros(len(key)), np.searchsorted(key // SLOTS, np.arange(len(column) + 1))


def _contrast(a: np.ndarray, b: np.ndarray, n1: float, n0: float) -> tuple[np.ndarray, np.ndarray]:
    """How much more often something is in toxic texts (a of n1) than in others
    (b of n0): the log of the ratio, and the surplus in standard deviations."""
    odds = np.log((a + 0.5) / (n1 + 1)) - np.log((b + 0.5) / (n0 + 1))
    return odds, (a - (a + b) * n1 / (n1 + n0)) / (np.sqrt((a + b) * n1 * n0) / (n1 + n0) + 1e-9)


def _paired_terms(label: np.ndarray, found: list[np.ndarray], likely: np.ndarray, n1: float, n0: float) -> np.ndarray:
    """The terms among likely ones that mark toxic texts only in pairs."""
    both = np.zeros((2, len(likely), len(likely)), np.float32)
    for k in range(0, len(found) if len(likely) else 0, 1000):
        part = found[k:k + 1000]
        flat, doc = np.concatenate(part), np.repeat(np.arange(len(part)), [len(f) for f in part])
        at = np.minimum(np.searchsorted(likely, flat), len(likely) - 1)
        hit = likely[at] == flat
        rows = np.zeros((len(part), len(likely)), np.float32)
        rows[doc[hit], at[hit]] = 1
        for side in (0, 1):
            own = rows[label[k:k + 1000] == side]
            both[side] += own.T @ own
    odds, surplus = _contrast(both[1], both[0], n1, n0)
    alone = np.diag(odds)
    # Together they must say clearly more than either does; tens of thousands of pairs are tried.
    found_pairs = (odds > 1.5) & (surplus > 7) & (odds > 1 + np.maximum(alone[:, None], alone[None, :]))
    return likely[found_pairs.any(0)]


class FactorizationMachine:
    """Scores documents by the presence of chosen terms and of their pairs."""

    def __init__(self, label: np.ndarray, found: list[np.ndarray], rank: int = 4,
                 most_terms: int = MOST_TERMS, steps: int = 300):
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
        toxic = label[doc] > 0 if len(doc) else np.zeros(0, bool)
        n1, n0 = max(1.0, label.sum()), max(1.0, len(label) - label.sum())
        a = np.bincount(flat[toxic], minlength=SLOTS)
        b = np.bincount(flat[~toxic], minlength=SLOTS)
        odds, surplus = _contrast(a, b, n1, n0)
        # Terms whose share differs clearly and is no chance of a few documents.
        strong = np.flatnonzero((np.abs(odds) > 1.5) & (np.abs(surplus) > 4))
        strong = strong[np.argsort(-np.abs(odds[strong]) * np.sqrt(a + b)[strong], kind="stable")][:most_terms]
        rest = np.where(np.isin(np.arange(SLOTS), strong), 0, surplus)
        likely = np.argsort(-rest, kind="stable")[:PAIRED]
        paired = _paired_terms(label, found, np.sort(likely[rest[likely] > 4]), n1, n0)
        strong = np.sort(np.concatenate([strong[:most_terms - len(paired)], paired]))
        self.place = np.full(SLOTS, -1, np.int16)
        self.place[strong] = np.arange(len(strong))
        self.weight = np.zeros(len(strong), np.float32)
        self.vector = np.random.default_rng(1).normal(0, 0.01, (len(strong), rank)).astype(np.float32)
        self.bias = np.full(1, np.log(n1 / n0), np.float32)
        place = self.place[flat]
        place, doc = place[place >= 0].astype(np.int64), doc[place >= 0]
        adam, n = Adam(0.05), max(1, len(label))
        for _ in range(steps):
            score, sums = self._score(place, doc, len(label))
            slip = ((sigmoid(score) - label) / n).astype(np.float32)
            own = slip[doc]
            by = lambda x: np.bincount(place, weights=x, minlength=len(strong)).astype(np.float32)
            pull = np.stack([by(own * (sums[f][doc] - self.vector[place, f])) for f in range(rank)], 1)
            adam.update(bias=(self.bias, slip.sum(keepdims=True)),
                        weight=(self.weight, by(own) + 1e-4 * self.weight),
                        vector=(self.vector, pull + 1e-3 * self.vector))

    def _score(self, place: np.ndarray, doc: np.ndarray, n: int):
        total = lambda x: np.bincount(doc, weights=x, minlength=n)
        sums = [total(self.vector[place, f]) for f in range(self.vector.shape[1])]
        pairs = sum(s * s for s in sums) - total((self.vector[place] ** 2).sum(1))
        return self.bias[0] + total(self.weight[place]) + pairs / 2, sums

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        out = np.zeros(len(column))
        for block in blocks(column):
            term, doc = terms(block)
            place = self.place[term]
            key = np.unique(doc[place >= 0] * (1 << 16) + place[place >= 0])
            out[block.first:block.first + block.n] = sigmoid(
                self._score(key % (1 << 16), key >> 16, block.n)[0])
        return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> FactorizationMachine:
    """A model fitted on at most rows labelled documents; without labels it
    gives every text the same score."""
    label, found, _ = labelled_sample(docs, labels, "toxic", rows, _features)
    return FactorizationMachine(label, found)


def toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Per document its score from 0 to 1 and whether it reaches THRESHOLD.
    A null or empty text has the score of a text without any known term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def columns(text: pa.Array) -> list:
        score = shared.value.score(text)
        return [score, (score >= THRESHOLD).astype(np.int32)]

    return describe(docs, "score double, predicted int", columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by a model that never saw the fourth of the labels
    marked as held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(remainder("doc_id", 4) != 2))
    return toxicity(docs, model).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"),
                                        "score", "predicted")
