"""A run-length grammar of a sequence by recompression, and longest common extensions by it.

The sequence is shortened level by level. A block level names every maximal
block of one repeated symbol; a pair level splits the alphabet in two halves
and names every pair of a left and a right symbol. Where a symbol goes
depends only on its neighbours, so equal stretches are named alike except at
their ends. A common extension therefore climbs while the symbols agree and
comes down where they differ, with at most one step on each level.

Everything is done for whole arrays of symbols or of questions at once.
Negative symbols are borders: each must occur once, and they are never merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loopstat.llm.words import mix


@dataclass
class Level:
    """Symbols of one level, and how they form those of the next (none at the top)."""

    symbols: np.ndarray
    blocks: bool = False
    #: For each symbol, the one above that holds it.
    above: np.ndarray | None = None
    #: For each symbol above, its first symbol here; one more entry than symbols above.
    first: np.ndarray | None = None


def _merged(level: Level, starts: np.ndarray, merged: np.ndarray, keys: np.ndarray, fresh: int) -> tuple[np.ndarray, int]:
    """Set the links to the next level, and return its symbols: new names where ``merged``, by ``keys``."""
    level.above = np.cumsum(starts) - 1
    level.first = np.append(np.flatnonzero(starts), len(starts))
    above = level.symbols[level.first[:-1]].copy()
    names, which = np.unique(keys, return_inverse=True)
    above[merged] = fresh + which
    return above, fresh + len(names)


def _merge_blocks(level: Level, fresh: int) -> tuple[np.ndarray, int]:
    s = level.symbols
    starts = np.append(True, s[1:] != s[:-1])
    sizes = np.diff(np.append(np.flatnonzero(starts), len(s)))
    merged = sizes > 1
    keys = s[starts][merged] * np.int64(len(s) + 1) + sizes[merged]
    return _merged(level, starts, merged, keys, fresh)


def _merge_pairs(level: Level, fresh: int, salt: int) -> tuple[np.ndarray, int]:
    s = level.symbols
    side = mix(s.astype(np.uint64) + (np.uint64(salt) << np.uint64(40))) & np.uint64(1)
    left, right = (side == 0) & (s >= 0), (side == 1) & (s >= 0)
    pair, other = left[:-1] & right[1:], right[:-1] & left[1:]
    if np.count_nonzero(other) > np.count_nonzero(pair):
        pair = other
    starts = np.append(True, ~pair)
    merged = np.append(pair, False)[starts]
    at = np.flatnonzero(pair)
    return _merged(level, starts, merged, s[at] * np.int64(fresh) + s[at + 1], fresh)


def build(symbols: np.ndarray) -> list[Level]:
    """The levels of a sequence of int64 symbols that begins and ends with a border."""
    levels, fresh, tries = [Level(symbols)], int(symbols.max(initial=0)) + 1, 0
    while np.any((levels[-1].symbols[1:] >= 0) & (levels[-1].symbols[:-1] >= 0)):
        level = levels[-1]
        level.blocks = tries % 2 == 0
        above, fresh = _merge_blocks(level, fresh) if level.blocks else _merge_pairs(level, fresh, tries)
        if len(above) < len(level.symbols):  # else nothing was merged
            levels.append(Level(above))
        tries += 1
    levels[-1].above = levels[-1].first = None
    return levels


def _left_in_block(level: Level, at: np.ndarray, step: int) -> np.ndarray:
    """How many symbols the holder of each symbol has from there on, in the direction of ``step``."""
    own = level.above[at]
    return level.first[own + 1] - at if step > 0 else at - level.first[own] + 1


def extend(levels: list[Level], i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from ``i`` and ``j`` on, to the right (``step`` 1) or left (-1), ``i != j``."""
    start, i, j = i, i.copy(), j.copy()
    differ = np.full(len(i), len(levels) - 1)  # the level on which each question found two different symbols
    going = np.arange(len(i))
    for k, level in enumerate(levels):
        a, b = i[going], j[going]
        same = level.symbols[a] == level.symbols[b]
        differ[going[~same]] = k
        going, a, b = going[same], a[same], b[same]
        if level.above is None:  # at the top every symbol stands between borders
            i[going], j[going] = a + step, b + step
        if not len(going) or level.above is None:
            break
        # whoever isn't at the edge of its holder goes on to the next one
        own_a, own_b = level.above[a], level.above[b]
        edge = 0 if step > 0 else 1
        inside = (level.first[own_a + edge] - edge != a) | (level.first[own_b + edge] - edge != b)
        left_a, left_b = _left_in_block(level, a, step), _left_in_block(level, b, step)
        stride = np.where(inside, np.minimum(left_a, left_b) if level.blocks else 1, 0) * step
        a, b = a + stride, b + stride
        cut = inside & (left_a != left_b) if level.blocks else np.zeros(len(a), bool)
        i[going], j[going] = a, b
        differ[going[cut]] = k
        going = going[~cut]
        i[going], j[going] = level.above[i[going]], level.above[j[going]]
    for k in range(len(levels) - 1, 0, -1):
        level = levels[k - 1]
        down = np.flatnonzero(differ >= k)
        edge = 0 if step > 0 else 1
        a, b = level.first[i[down] + edge] - edge, level.first[j[down] + edge] - edge
        same = level.symbols[a] == level.symbols[b]
        stride = np.minimum(_left_in_block(level, a, step), _left_in_block(level, b, step)) if level.blocks else 1
        i[down], j[down] = a + step * same * stride, b + step * same * stride
    return (i - start) * step
