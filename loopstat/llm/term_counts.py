"""Counts of terms in a column of texts, by packing them into machine words.

A term is a run of letters: A-Z (in lower case) and a-z, and any character
beyond ASCII. Terms are sorted by length bucket and their runs counted:

- up to 8 bytes: one unsigned 64-bit word, up to 16 bytes: two. These are
  radix-sorted, 16 bits at a time;
- longer ones: byte strings, in buckets of doubling length, so that a very
  long term doesn't widen the others.

Sorting is stable, so the occurrences of a term stay in order of document and
its documents are counted along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loopstat.llm.words import text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.zeros(256, bool)
_IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True

WORD_BYTES = 8


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, word: int) -> np.ndarray:
    """The ``word``-th eight bytes of each term as a number that sorts like the bytes; ``data`` ends with spare bytes."""
    views = np.lib.stride_tricks.sliding_window_view(data, WORD_BYTES)
    value = views[starts + WORD_BYTES * word].view(">u8").ravel().astype(np.uint64)
    unused = np.clip(WORD_BYTES * (word + 1) - lengths, 0, WORD_BYTES - 1).astype(np.uint64) * np.uint64(8)
    return value >> unused << unused


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned integer columns, the first being the most significant."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, word.dtype.itemsize * 8, 16):
            digit = (word >> word.dtype.type(shift)).astype(np.uint16)
            if np.any(digit != digit[0]):
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length bucket the numbers of its terms in order of group and term, and where a new group or term begins."""
    least, most = 0, WORD_BYTES
    while len(own := np.flatnonzero(lengths > least)):
        own = own[lengths[own] <= most]
        if len(own):
            s, n, g = starts[own], lengths[own], groups[own]
            if most <= 2 * WORD_BYTES:
                keys = [_packed(data, s, n, w) for w in range(most // WORD_BYTES)]
                order = radix_order([g, *keys])
            else:
                ends = np.cumsum(n)
                table = np.zeros((len(own), most), np.uint8)
                table[np.repeat(np.arange(len(own)), n), np.arange(ends[-1]) - np.repeat(ends - n, n)] = data[_spans(s, n)]
                keys = [table.view(f"S{most}").ravel()]
                order = np.argsort(keys[0], kind="stable")
                order = order[radix_order([g[order]])]
            new = np.ones(len(own), bool)
            new[1:] = np.any([k[order][1:] != k[order][:-1] for k in [g, *keys]], axis=0)
            yield own[order], new
        least, most = most, 2 * most


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all bytes of the given stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def count_terms(text: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of every term of every group.

    ``groups`` has an unsigned number for each text. A null text has no terms.
    """
    data, offsets = text_bytes(text)
    inside = _IN_TERM[data]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = ~inside[:-1]
    breaks[offsets] = True
    starts = np.flatnonzero(inside & breaks[:-1])
    breaks[:-1] |= ~inside
    lengths = np.flatnonzero(inside & breaks[1:]) + 1 - starts
    document = np.searchsorted(offsets, starts, "right") - 1
    data = np.append(_LOWER[data], np.zeros(2 * WORD_BYTES, np.uint8))
    firsts, counts, documents = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for order, new in _buckets(data, starts, lengths, groups[document]):
        at = np.flatnonzero(new)
        new_document = new.copy()
        new_document[1:] |= document[order[1:]] != document[order[:-1]]
        firsts.append(order[at])
        counts.append(np.diff(np.append(at, len(order))))
        documents.append(np.add.reduceat(new_document, at, dtype=np.int64))
    first = np.concatenate(firsts)
    ends = np.append(0, np.cumsum(lengths[first]))
    terms = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data[_spans(starts[first], lengths[first])])])
    return groups[document[first]], terms, np.concatenate(counts), np.concatenate(documents)
