"""Vectorised views of text columns inside Arrow tasks.

The operators of this package read whole texts as Arrow batches. Instead of
making a Python string per word, a batch's UTF-8 bytes are handled as one
numpy array: words are spans of it, and a span's 64-bit hash comes from
running sums. Batches are cut into slices of a few megabytes, so memory stays
bounded; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

#: Bytes that aren't part of letters: ASCII other than a-z and A-Z.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class TextSlice:
    """Consecutive texts of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts in order, about ``max_bytes`` at a time; null is empty."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset: chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            to = min(to, len(chunk))
            yield TextSlice(first + at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
            at = to
        first += len(chunk)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


class SpanHasher:
    """64-bit hashes of byte spans ``data[start:end]``; equal bytes, equal hash."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(found + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice in order: the text each lies in, its span and hash."""

    hasher: SpanHasher
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words of each text


def words(piece: TextSlice, between: np.ndarray = WHITE) -> Words:
    """Runs of bytes that don't stand ``between`` words (ASCII white space), with A-Z lower-cased."""
    data = LOWER[piece.data]
    ink = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[piece.offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = ink[:-1]
    starts = np.flatnonzero(ink & (edge[:-1] | ~before))
    after = np.zeros(len(data), bool)
    after[:-1] = ink[1:]
    ends = np.flatnonzero(ink & (edge[1:] | ~after)) + 1
    bounds = np.searchsorted(starts, piece.offsets)
    counts = np.diff(bounds)
    hasher = SpanHasher(data)
    return Words(hasher, np.repeat(np.arange(len(piece), dtype=np.int64), counts), starts, ends, hasher(starts, ends), counts)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after another."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - first, lengths)
