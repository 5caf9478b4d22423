"""Token ids of whole texts, each distinct piece encoded once.

A tokenizer treats the pieces between certain spaces and signs one by one, so
a text's ids are those of its pieces in turn.  Pieces are named by hashes;
the library encodes only those that the worker has not met yet.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from jobmart.llm.words import Block, hash_spans, table

#: Distinct pieces that a worker remembers, at most.
REMEMBERED = 2_000_000

_GAPS = ~table(" \n")
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_SIGN = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
#: First bytes of the characters beyond ASCII among which white space is.
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class PieceCoder:
    """Encodes blocks of texts with one tokenizer.

    spaces tells whether white space is part of the ids (byte-level pieces
    that begin with their space) or dropped by the tokenizer, which then also
    folds case."""

    def __init__(self, definition: str, spaces: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.spaces = spaces
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint16)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents and the bounds of each in them."""
        plain = b"<|" not in block.data.tobytes()  # else a special token may stand in the text
        starts, ends = self._pieces(block, plain)
        names = hash_spans(block.data, starts, ends, fold=plain and not self.spaces)
        name, example, piece = np.unique(names, return_index=True, return_inverse=True)
        self._learn(block, name, starts[example], ends[example])
        at = np.searchsorted(self.known, name)[piece]
        count = self.count[at]
        total = np.append(0, np.cumsum(count))
        ids = self.pool[np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], count)]
        return ids, total[np.searchsorted(starts, block.offsets)]

    def _pieces(self, block: Block, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        data = np.concatenate([[10, 10, 10], block.data, [10]]).astype(np.uint8)
        here, before, after = data[3:-1], data[2:-2], data[4:]
        cut = np.zeros(len(here) + 1, bool)
        cut[block.offsets] = True
        if plain:  # signs after a letter begin a piece of their own
            cut[:-1] |= _LETTER[before] & _SIGN[here]
        if not self.spaces:
            gap = _GAPS[here]
            cut[:-1] |= _GAPS[before] & ~gap
            starts = np.flatnonzero(cut[:-1] & ~gap)
            stops = np.flatnonzero(cut | np.append(gap, True))
            return starts, stops[np.searchsorted(stops, starts, "right")]
        wide = (before >= 0x80) & ((data[1:-3] == 0xC2) | _WIDE[data[:-4]])
        cut[:-1] |= (here == 32) & ~_SPACE[before] & ~wide & ~_SPACE[after] & ~_WIDE[after]
        edges = np.flatnonzero(cut)
        return edges[:-1], edges[1:]

    def _learn(self, block: Block, name: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.known) + len(name) > REMEMBERED:
            self._forget()
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, name), len(self.known) - 1)
            new = self.known[at] != name
            name, starts, ends = name[new], starts[new], ends[new]
        if not len(name):
            return
        data = block.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        ids: list = [None] * len(texts)
        model, rest = self.tokenizer.model, []
        for k, text in enumerate(texts):
            word = text[1:] if self.spaces and text[0] == " " else text
            if word.isascii() and word.isalpha():  # one piece for the model as it is
                word = (("Ġ" if len(word) < len(text) else "") + word) if self.spaces else word.lower()
                ids[k] = [t.id for t in model.tokenize(word)]
            else:
                rest.append(k)
        for k, found in zip(rest, self.tokenizer.encode_batch_fast([texts[k] for k in rest],
                                                                   add_special_tokens=False)):
            ids[k] = found.ids
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        first = np.cumsum(count) - count + len(self.pool)
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint16, int(count.sum()))])
        order = np.argsort(np.concatenate([self.known, name]), kind="stable")
        self.known = np.concatenate([self.known, name])[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]


_CODERS: dict[int, PieceCoder] = {}


def coder(definition: Broadcast, spaces: bool) -> PieceCoder:
    """The worker's coder of a tokenizer, kept from task to task."""
    key = hash((definition.value, spaces))
    if key not in _CODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _CODERS.clear()
        _CODERS[key] = PieceCoder(definition.value, spaces)
    return _CODERS[key]


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """A tokenizer's definition for all workers; its vocabulary must fit into
    16 bits.  folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    if Tokenizer.from_str(definition).get_vocab_size() > 1 << 16:
        raise ValueError(f"{name} has more than 65,536 ids")
    return spark.sparkContext.broadcast(definition)
