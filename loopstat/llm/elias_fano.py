"""Elias-Fano coding of ascending numbers: about 2 + log2(range / count) bits each, with direct access.

Each number's low bits are stored as they are. Its high part is a gap count
in a bit string where the i-th set bit, less i, is the i-th high part. The
place of every 256th set bit is noted in 32 bits, so reading one number looks
at a short stretch of the bit string only.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqBq")
_STEP = 256


def encode(values: np.ndarray) -> bytes:
    """Ascending (or equal) int64 numbers to bytes."""
    values = np.asarray(values, np.int64)
    if not len(values):
        return _HEAD.pack(0, 0, 0, 0)
    base = int(values[0])
    rest = (values.astype(np.uint64) - np.uint64(base % 2**64)).astype(np.uint64)
    low = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
    bits = (rest[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    places = (rest >> np.uint64(low)).astype(np.int64) + np.arange(len(rest))
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    packed = np.packbits(high).tobytes()
    return b"".join([_HEAD.pack(len(rest), base, low, len(packed)), places[::_STEP].astype("<u4").tobytes(), packed,
                     np.packbits(bits.astype(np.uint8).reshape(-1)).tobytes()])


class Reader:
    """Access to encoded numbers by position."""

    def __init__(self, data: bytes):
        self.count, self.base, self.low, n_high = _HEAD.unpack_from(data)
        n_samples = -(-self.count // _STEP)
        self.samples = np.frombuffer(data, "<u4", n_samples, _HEAD.size)
        start = _HEAD.size + 4 * n_samples
        self.high = np.frombuffer(data, np.uint8, n_high, start)
        self.lows = np.frombuffer(data, np.uint8, -(-self.count * self.low // 8), start + n_high)

    def __len__(self) -> int:
        return self.count

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Numbers ``start`` to ``stop`` (exclusive)."""
        if start >= stop:
            return np.zeros(0, np.int64)
        first = start // _STEP
        a = int(self.samples[first]) // 8
        after = -(-stop // _STEP)
        b = int(self.samples[after]) // 8 + 1 if after < len(self.samples) else len(self.high)
        places = np.flatnonzero(np.unpackbits(self.high[a:b])) + 8 * a
        places = places[places >= self.samples[first]][start - first * _STEP:stop - first * _STEP]
        high = (places - np.arange(start, stop)).astype(np.uint64)
        low = np.zeros(stop - start, np.uint64)
        if self.low:
            c = start * self.low
            bits = np.unpackbits(self.lows[c // 8:-(-stop * self.low // 8)])[c % 8:][:(stop - start) * self.low]
            low = (bits.reshape(-1, self.low).astype(np.uint64) << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return ((high << np.uint64(self.low)) + low + np.uint64(self.base % 2**64)).view(np.int64)

    def select(self, i: int) -> int:
        """The ``i``-th number."""
        return int(self.slice(i, i + 1)[0])
