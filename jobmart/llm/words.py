"""Words of whole Arrow text batches as numpy arrays.

A batch is cut into blocks of whole documents; each block finds its words on
the UTF-8 bytes and names every word by a 64-bit hash, so no Python object is
made per word.  Two different words share a hash with a chance of about
1 in 2**64; the operators accept that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 1 << 16
_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _byte_codes(seed: int, fold: bool) -> np.ndarray:
    codes = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_FOLDED = _byte_codes(7, True)
_EXACT = _byte_codes(7, False)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2 * _SLICE)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * _SLICE)


def table(separators: str) -> np.ndarray:
    """Which of the 256 bytes belong to words, given the ASCII separators."""
    out = np.ones(256, bool)
    out[[ord(c) for c in separators]] = False
    return out


#: Words are runs of letters, digits and everything outside ASCII.
ALNUM = table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Words are runs of anything but white space.
SPACED = table(" \t\n\v\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold: bool = True) -> np.ndarray:
    """A hash of each byte span; starts ascend.  fold takes A-Z as a-z."""
    out = np.zeros(len(starts), np.uint64)
    codes = _FOLDED if fold else _EXACT
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends[i:], at + _SLICE, "right")) + i)
        stop = int(ends[i:j].max())
        if stop - at > _SLICE:  # one word longer than a slice
            piece, total = codes[data[at:stop]], np.uint64(0)
            for k in range(0, len(piece), _SLICE):
                part = piece[k:k + _SLICE]
                total = mix(np.array([total]))[0] + (part * _UP[:len(part)]).sum(dtype=np.uint64)
            out[i] = total
        else:
            sums = np.zeros(stop - at + 1, np.uint64)
            np.cumsum(codes[data[at:stop]] * _UP[:stop - at], out=sums[1:])
            a = starts[i:j] - at
            out[i:j] = (sums[ends[i:j] - at] - sums[a]) * _DOWN[a]
        i = j
    return mix(out)


@dataclass
class Block:
    """Whole documents of a batch: rows first..first+n, their bytes, and
    offsets of each document in them."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def spans(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the words before each
        document (n + 1 numbers)."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = word[self.data]
        cut = self.offsets[self.offsets < len(self.data)]
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside[:-1]
        ends_at = before & ~inside
        ends_at[cut] |= before[cut]
        before[cut] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(ends_at)
        return starts, ends, np.searchsorted(starts, self.offsets)

    def text(self, k: int) -> str:
        return self.data[self.offsets[k]:self.offsets[k + 1]].tobytes().decode()


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The documents of a text column in blocks of about block_bytes and at
    most BLOCK_DOCS rows; a null text is empty, and a longer document is a
    block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        j = min(j, i + BLOCK_DOCS)
        yield Block(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def windows(values: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of width values inside one document, and the
    document of each.  A document with fewer values, but not none, gives one
    run of them all."""
    sizes = np.diff(bounds)
    runs = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    docs = np.repeat(np.arange(len(sizes)), runs)
    at = np.arange(len(docs)) + np.repeat(bounds[:-1] - (np.cumsum(runs) - runs), runs)
    out = np.zeros(len(docs), np.uint64)
    stop = bounds[1:][docs]
    padded = np.append(values, np.zeros(width, np.uint64))
    for k in range(width):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(at + k < stop, padded[at + k], np.uint64(k + 1))
    return mix(out), docs
