"""Words, lines and hashes of many texts at once, as array operations over their bytes.

A batch of texts is one flat byte array with a start and end per text, as Arrow stores it.
Spans (words, lines) are arrays of start and end positions, so nothing here loops over
texts or words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of a Python worker (a longer text is
#: handled alone).
SLICE_BYTES = 1_000_000

#: White space that ends a word: space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20230704).integers(1, 2**63, 256, dtype=np.uint64)
EXACT = _RANDOM * np.uint64(2) + np.uint64(1)
#: As EXACT, but A-Z hash like a-z.
CASELESS = EXACT.copy()
CASELESS[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]


class Slice(NamedTuple):
    """Texts ``first`` to ``first + len(starts)`` of a column; positions are in ``data``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Spans(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole texts of about ``max_bytes``; null is empty."""
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, int(offsets[first]) + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        base = offsets[first]
        bounds = offsets[first:last + 1].astype(np.int64) - base
        yield Slice(first, data[base:offsets[last]], bounds[:-1], bounds[1:])
        first = last


def words(part: Slice) -> Spans:
    """Maximal runs of bytes other than white space, within each text."""
    inside = ~IS_SPACE[part.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = part.ends > part.starts
    begins[part.starts[full]] = inside[part.starts[full]]
    stops[part.ends[full] - 1] = inside[part.ends[full] - 1]
    start = np.flatnonzero(begins)
    return Spans(start, np.flatnonzero(stops) + 1, text_of(part, start))


def lines(part: Slice) -> Spans:
    """The pieces between line feeds of each text; a text always has at least one."""
    breaks = np.flatnonzero(part.data == 0x0A)
    start = np.concatenate([part.starts, breaks + 1])
    text = np.concatenate([np.arange(len(part.starts)), text_of(part, breaks)])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True)) if len(text) else text
    end[last] = part.ends[text[last]]
    return Spans(start, end, text)


def text_of(part: Slice, position: np.ndarray) -> np.ndarray:
    """Index of the text that holds each byte position."""
    return np.searchsorted(part.ends, position, "right")


def per_text(spans_text: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of whole ``weights``, of the spans of each of ``n`` texts."""
    return np.bincount(spans_text, weights, n).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least n, modulo 2^64."""
    known = _POWERS.get(base)
    if known is None or len(known) <= n:
        known = np.full(n + n // 4 + 1000, base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.cumprod(known, dtype=np.uint64)
    return known


class SpanHashes:
    """64-bit hashes of any spans of a byte array from one pass of prefix sums."""

    def __init__(self, data: np.ndarray, letters: np.ndarray = EXACT):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers(_ODD_BASE, len(data))[:len(data)],
                  dtype=np.uint64, out=self.sums[1:])
        self.inverse = powers(pow(_ODD_BASE, -1, 2**64), len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(value + (end - start).astype(np.uint64))


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` neighbouring words of one text, and its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    factors = powers(_ODD_BASE, size)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i:i + n] * factors[i]
    first = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(total[first]), first
