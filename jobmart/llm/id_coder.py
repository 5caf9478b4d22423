"""A range coder for token ids with mixed predictions.

A block of ids is cut into equal lanes that are coded side by side, so numpy
works on thousands of ids at a time.  All lanes share one model, which starts
afresh in every block: the id that last followed the two ids before, the one
that last followed the id before, and how often each id occurred so far.  The
three are mixed into one distribution, with weights by how well the first two
did lately when they were as sure as now; the distribution drives the
arithmetic coding.
"""

from __future__ import annotations

import zlib

import numpy as np

IDS = 1 << 16
LANES = 8192
#: Ids in a lane, at least, unless the block is smaller.
SHORTEST_LANE = 256

_TOTAL = 1 << 18  # of the order-0 frequencies
_WEIGHTS = 1 << 12  # of the mixture
_SLOTS = 1 << 18
_TOP, _BOTTOM, _SHIFT = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)


class _Model:
    """Predictions and their weights; encoder and decoder feed it alike."""

    def __init__(self, lanes: int):
        self.next1, self.sure1 = np.zeros(IDS, np.int64), np.zeros(IDS, np.int64)
        self.next2, self.sure2 = np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, np.int64)
        self.hits = np.tile([1.0, 1.0, 4.0], (16, 1))
        self.count = np.zeros(IDS, np.int64)
        self.last = self.before = np.zeros(lanes, np.int64)
        self.steps = 0
        self._frequencies()

    def _frequencies(self) -> None:
        seen = max(1, int(self.count.sum()))
        self.width = 1 + self.count * (_TOTAL - IDS) // seen
        self.width[0] += _TOTAL - int(self.width.sum())
        self.below = np.cumsum(self.width) - self.width
        self.holder = np.repeat(np.arange(IDS), self.width)

    def predict(self) -> None:
        self.slot = (self.before * 0x9E3779B1 + self.last * 0x85EBCA77 >> 7) & (_SLOTS - 1)
        self.p1, self.p2 = self.next1[self.last], self.next2[self.slot]
        self.state = self.sure2[self.slot] * 4 + self.sure1[self.last]
        share = (self.hits * ((_WEIGHTS - 64) / self.hits.sum(1, keepdims=True))).astype(np.int64)
        self.w2, w1 = share[self.state, 0], share[self.state, 1]
        self.w1 = np.where(self.p1 == self.p2, 0, w1)
        self.w0 = _WEIGHTS - self.w1 - self.w2

    def interval(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids x among _WEIGHTS * _TOTAL."""
        start = self.w0 * self.below[x] + _TOTAL * (self.w2 * (self.p2 < x) + self.w1 * (self.p1 < x))
        return start, self.w0 * self.width[x] + _TOTAL * (self.w2 * (self.p2 == x) + self.w1 * (self.p1 == x))

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        first = self.p1 < self.p2
        out = np.full(len(value), -1)
        for p, w in ((np.where(first, self.p1, self.p2), np.where(first, self.w1, self.w2)),
                     (np.where(first, self.p2, self.p1), np.where(first, self.w2, self.w1))):
            start = self.w0 * self.below[p]
            past = value >= start + self.w0 * self.width[p] + w * _TOTAL
            out = np.where((out < 0) & (value >= start) & ~past & (w > 0), p, out)
            value = np.where(past, value - w * _TOTAL, value)
        return np.where(out < 0, self.holder[np.clip(value // self.w0, 0, _TOTAL - 1)], out)

    def update(self, x: np.ndarray) -> None:
        hit2, hit1 = self.p2 == x, self.p1 == x
        event = np.where(hit2, 0, np.where(hit1, 1, 2))
        self.hits *= 0.98
        self.hits += np.bincount(self.state * 3 + event, minlength=48).reshape(16, 3) + 0.001
        for follow, sure, at, hit in ((self.next1, self.sure1, self.last, hit1),
                                      (self.next2, self.sure2, self.slot, hit2)):
            old = sure[at]
            follow[at] = np.where(old == 0, x, follow[at])
            sure[at] = np.where(hit, np.minimum(old + 1, 3), np.where(old == 0, 1, old - 1))
        np.add.at(self.count, x, 1)
        self.before, self.last = self.last, x
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 64 == 0:
            self._frequencies()


def _open(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose next 16 bits are settled; a span that has become too short
    across a border is cut off there, which settles them."""
    settled = (low ^ (low + span)) < _TOP
    short = np.flatnonzero(~settled & (span < _BOTTOM))
    span[short] = (~low[short] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
    settled[short] = True
    return np.flatnonzero(settled)


def encode(ids: np.ndarray) -> bytes:
    """A self-contained block: ids, lanes and checksum, then the lanes."""
    n = len(ids)
    lanes = max(1, min(LANES, n // SHORTEST_LANE))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, size = np.zeros((lanes, steps * 2 + 8), np.uint16), np.zeros(lanes, np.int64)

    def put(lane: np.ndarray) -> None:
        out[lane, size[lane]] = low[lane] >> np.uint64(48)
        size[lane] += 1
        low[lane] <<= _SHIFT
        span[lane] <<= _SHIFT

    for t in range(steps):
        x = table[t]
        model.predict()
        start, width = model.interval(x)
        span //= np.uint64(_WEIGHTS * _TOTAL)
        low += start.astype(np.uint64) * span
        span *= width.astype(np.uint64)
        while len(lane := _open(low, span)):
            put(lane)
        model.update(x)
    for _ in range(4):
        put(np.arange(lanes))
    head = np.array([n, lanes, zlib.crc32(np.ascontiguousarray(ids, "<u2"))], "<u4")
    inside = np.arange(out.shape[1]) < size[:, None]
    return head.tobytes() + size.astype("<u4").tobytes() + out[inside].astype("<u2").tobytes()


def decode(data: bytes) -> np.ndarray:
    """The ids of a block; fails when the checksum differs."""
    n, lanes, checksum = np.frombuffer(data, "<u4", 3).tolist()
    size = np.frombuffer(data, "<u4", lanes, 12).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u2", offset=12 + 4 * lanes), np.zeros(4, "<u2")).astype(np.uint64)
    steps = -(-n // lanes)
    table = np.zeros((steps, lanes), np.int64)
    model = _Model(lanes)
    low, span, code = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    at = np.cumsum(size) - size
    for _ in range(4):
        code = (code << _SHIFT) | words[at]
        at += 1
    for t in range(steps):
        model.predict()
        span //= np.uint64(_WEIGHTS * _TOTAL)
        value = np.minimum((code - low) // span, np.uint64(_WEIGHTS * _TOTAL - 1)).astype(np.int64)
        x = model.find(value)
        start, width = model.interval(x)
        low += start.astype(np.uint64) * span
        span *= width.astype(np.uint64)
        while len(lane := _open(low, span)):
            code[lane] = (code[lane] << _SHIFT) | words[np.minimum(at[lane], len(words) - 1)]
            at[lane] += 1
            low[lane] <<= _SHIFT
            span[lane] <<= _SHIFT
        table[t] = x
        model.update(x)
    ids = table.T.reshape(-1)[:n].astype(np.uint16)
    if zlib.crc32(ids.astype("<u2")) != checksum:
        raise ValueError("checksum of a block of token ids differs")
    return ids
