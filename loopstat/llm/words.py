"""Word and word-sequence hashes of whole Arrow columns, computed without a loop over words.

A word is a run of bytes other than ASCII white space. Its hash is a
polynomial over its bytes, taken from running sums, so the work per text is a
few array operations however many words it has.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of ``_BASE`` modulo 2**64.
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SEGMENT = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(b"\t\n\v\f\r ")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _BASE)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry than texts). Null: empty."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    if not len(text) or text.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    return np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def bites(text: pa.Array, limit: int = 1 << 22) -> Iterator[pa.Array]:
    """Consecutive slices of a column with at most ``limit`` bytes (or one text) each."""
    _, offsets = text_bytes(text)
    start = 0
    while start < len(text):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield text.slice(start, end - start)
        start = end


def _segment_hashes(data: np.ndarray, row_starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~IS_SPACE[data]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = ~inside[:-1]
    breaks[row_starts] = True
    starts = np.flatnonzero(inside & breaks[:-1])
    closes = breaks[1:].copy()
    closes[:-1] |= ~inside[1:]
    ends = np.flatnonzero(inside & closes) + 1
    size = max(_SEGMENT * 2, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(text: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more entry than texts).

    ``fold_case`` treats A-Z as a-z. A null or blank text has no words.
    """
    data, offsets = text_bytes(text)
    values = _byte_values(fold_case)
    hashes, starts, a = [], [], 0
    while a < len(data):
        b = min(a + _SEGMENT, len(data))
        while b < len(data) and not IS_SPACE[data[b]]:  # segments end between words
            gap = np.flatnonzero(IS_SPACE[data[b:b + _SEGMENT]])
            b = b + int(gap[0]) if len(gap) else min(b + _SEGMENT, len(data))
        own = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
        h, s = _segment_hashes(data[a:b], own, values)
        hashes.append(h)
        starts.append(s + a)
        a = b
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def sequences(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the word index at which each starts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero(np.arange(len(hashes)) + n <= last)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[at + k]
    return mix(out), at
