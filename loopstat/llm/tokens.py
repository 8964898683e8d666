"""Token ids of whole texts, through the ``tokenizers`` library with a memory for words.

Byte-pair encoding is slow, and a corpus repeats its words. A byte-level
tokenizer never merges across the white space between two words, nor from a
letter into the punctuation after it, so the ids of a text are the ids of
these parts in a row. Each distinct part, here called a word, is encoded once
per worker process and looked up from then on; the result is the same as
encoding the whole text at once.

Words are known by two 64-bit hashes and kept in numpy arrays, at about 40
bytes each. Texts are cut, hashed and put together again as arrays as well.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loopstat.llm.words import bites, mix, text_bytes

#: Distinct words one worker process remembers; beyond that it drops those not used since it last did so.
MAX_WORDS = 700_000
#: New words join the others once there are a quarter as many, and at least a quarter of this.
LEAST_MERGED = 400_000
#: Longer stretches without a space are encoded as they come, in bytes.
LONGEST_WORD = 1 << 12

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: ASCII characters other than letters.
_MARK = ~_LETTER & (np.arange(256) < 128)
#: First bytes of two-byte characters that are all letters (Latin and Cyrillic), but for two signs after 0xC3.
_LETTER_PAIR = np.zeros(256, bool)
_LETTER_PAIR[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = True


@functools.cache
def _powers(multiplier: int) -> np.ndarray:
    out = np.full(LONGEST_WORD, multiplier, np.uint64)
    return np.multiply.accumulate(out)


def _ends_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bytes at these places end a character that no definition of white space includes.

    False for a few others, such as dashes.
    """
    last, before, lead = data[at], data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    wide = ((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | (
        (lead >= 0xE1) & (lead <= 0xE3) & ((before == 0x80) | (before == 0x81) | (before == 0x9A)))
    return ~(_SPACE[last] | wide)


def _ends_letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bytes at these places end a letter (false for letters other than Latin and Cyrillic ones)."""
    last, lead = data[at], data[np.maximum(at - 1, 0)]
    pair = _LETTER_PAIR[lead] & (last >= 0x80) & ((lead != 0xC3) | ((last != 0x97) & (last != 0xB7)))
    return _LETTER[last] | pair


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, a place where each occurs, and which of them each key is."""
    coded = pa.array(keys).dictionary_encode()
    distinct, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.argsort(distinct)
    rank, place = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    which = rank[codes]
    place[which] = np.arange(len(keys))
    return distinct[order], place, which


class _Memory:
    """Ids of words by hash: ``keys`` ascend, ``checks`` are second hashes, and each word has a stretch of ``ids``."""

    def __init__(self) -> None:
        self.keys = self.checks = np.zeros(0, np.uint64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.used = np.zeros(0, bool)

    def only(self, which: np.ndarray) -> _Memory:
        """Those words alone, as not used yet."""
        out, counts = _Memory(), np.diff(self.starts)[which]
        out.keys, out.checks, out.used = self.keys[which], self.checks[which], np.zeros(len(counts), bool)
        out.starts, out.ids = np.append(0, np.cumsum(counts)), self.ids[stretches(self.starts[:-1][which], counts)]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def add(self, keys: np.ndarray, checks: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Add words whose keys are not there yet."""
        keys, checks = np.append(self.keys, keys), np.append(self.checks, checks)
        starts = np.append(self.starts[:-1], len(self.ids) + np.cumsum(counts) - counts)
        counts, order = np.append(np.diff(self.starts), counts), np.argsort(keys, kind="stable")
        self.keys, self.checks = keys[order], checks[order]
        self.ids = np.append(self.ids, ids)[stretches(starts[order], counts[order])]
        self.starts = np.append(0, np.cumsum(counts[order]))
        self.used = np.append(self.used, np.zeros(len(order) - len(self.used), bool))[order]


def stretches(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices of all items of the given stretches, one stretch after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        pre = spec.get("pre_tokenizer") or {}
        self.by_word = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space") and not spec.get("normalizer")
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]))
        self.added = [t["content"].encode() for t in spec["added_tokens"]]  # never cut
        #: Bytes that each id stands for; a byte-level vocabulary has one character for each.
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.widths[i] = len(token)
        for token in spec["added_tokens"]:
            self.widths[token["id"]] = len(token["content"].encode())
        self.memories = [_Memory(), _Memory()]  # new words go to the second, which now and then joins the first

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32), np.array([len(x) for x in ids], np.int64)

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start: at each text, at each space or line feed after a word, and at each other ASCII mark after a letter."""
        marks = np.flatnonzero(_MARK[data[1:]]) + 1
        gap = (data[marks] == 32) | (data[marks] == 10)
        starts, raw = np.zeros(len(data), bool), data.tobytes()
        starts[marks[_ends_letter(data, marks - 1) | (gap & _ends_word(data, marks - 1))]] = True
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                starts[at + 1:at + len(token)] = False
                at = raw.find(token, at + 1)
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(starts)

    def _learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> None:
        """Encode distinct words and add them to the newer memory.

        Words between white space are encoded in one go, as a text, and told
        apart by the bytes that the ids stand for.
        """
        inner = _SPACE[data[starts]] & _ends_word(data, starts + lengths - 1)
        order = np.argsort(~inner, kind="stable")
        starts, lengths, inner = starts[order], lengths[order], np.count_nonzero(inner)
        ids, _ = self._encode([data[stretches(starts[:inner], lengths[:inner])].tobytes().decode()])
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(lengths[:inner]), "left") + 1
        raw = data.tobytes()
        others, counts = self._encode([raw[a:a + n].decode() for a, n in zip(starts[inner:].tolist(), lengths[inner:].tolist())])
        ids, counts = np.append(ids, others), np.append(np.diff(ends, prepend=0), counts)
        old, new = self.memories
        new.add(keys[order], checks[order], counts, ids)
        if 4 * len(new.keys) > len(old.keys) + LEAST_MERGED:
            if len(old.keys) + len(new.keys) > MAX_WORDS:
                old = old.only(old.used)
            if len(old.keys) + len(new.keys) > MAX_WORDS:
                old = _Memory()
            old.add(new.keys, new.checks, np.diff(new.starts), new.ids)
            self.memories = [old, _Memory()]

    def encode_column(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (one more entry than texts). Null: empty."""
        data, offsets = text_bytes(text)
        starts = self._cut(data, offsets) if self.by_word and len(data) else np.zeros(0, np.int64)
        lengths = np.diff(np.append(starts, len(data)))
        if not len(starts) or lengths.max() > LONGEST_WORD:
            return self._directly(text)
        inside = np.arange(len(data)) - np.repeat(starts, lengths)
        codes = data.astype(np.uint64) + np.uint64(1)
        keys, checks = (mix(np.add.reduceat(codes * _powers(m)[inside], starts)) for m in _MULTIPLIERS)
        distinct, first, which = _distinct(keys)
        found = [m.find(distinct) for m in self.memories]
        new = first[(found[0] < 0) & (found[1] < 0)]
        if len(new):
            self._learn(data, starts[new], lengths[new], keys[new], checks[new])
            found = [m.find(distinct) for m in self.memories]
        known, counts = np.zeros(len(distinct), np.uint64), np.zeros(len(distinct), np.int64)
        for memory, at in zip(self.memories, found):
            own = at >= 0
            known[own], counts[own] = memory.checks[at[own]], memory.starts[at[own] + 1] - memory.starts[at[own]]
        if np.any(known[which] != checks):  # two words share a hash
            return self._directly(text)
        places = np.cumsum(counts) - counts
        ids = np.zeros(counts.sum(), np.uint32)
        for memory, at in zip(self.memories, found):
            own = at >= 0
            memory.used[at[own]] = True
            ids[stretches(places[own], counts[own])] = memory.ids[stretches(memory.starts[at[own]], counts[own])]
        ends = np.append(0, np.cumsum(counts[which]))
        return ids[stretches(places[which], counts[which])], ends[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as bytes, four per id. Null: none."""
        ids, bounds = self.encode_column(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        raw = ids.astype("<u4", copy=False).tobytes()
        return [raw[a:b] for a, b in itertools.pairwise((4 * bounds).tolist())]

    def _directly(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = self._encode([t or "" for t in text.to_pylist()])
        return ids, np.append(0, np.cumsum(counts))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker process's own encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def encoded(texts: pa.Array, encoder: WordEncoder) -> Iterator[tuple[int, list[bytes]]]:
    """The ids of a column's texts, some at a time, with the row of the first; a null text is empty."""
    pa.default_memory_pool().release_unused()  # left over from other tasks of this worker
    row = 0
    for bite in bites(texts, 1 << 19):
        yield row, encoder.encode(bite)
        row += len(bite)
