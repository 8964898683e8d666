"""Stretches of words that repeat with a fixed period, found exactly in every text.

A run is a stretch with smallest period q, at least ``MIN_REPEATS`` periods
and ``MIN_WORDS`` words long, that cannot be made longer. It holds every word
together with the one q further on, over at least three periods. So it is
enough to compare words q apart at every 3q-th place: over all periods that
is a harmonic sum, n log n places for n words. Wherever two words agree
there, longest common extensions to both sides give the whole run. They come
from a grammar of the words (see ``recompression``).

Odd input: a null or blank text has no words and no runs. Rows are treated
one by one, so repeated rows give repeated results. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loopstat.llm import recompression
from loopstat.llm.words import bites

MIN_WORDS = 6
MIN_REPEATS = 4
#: Bytes of text handled at once.
PORTION = 1 << 21

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the index of each text's first word (one more entry than texts)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(text, "").cast(pa.large_string()))
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    return words.filter(filled), before[offsets - offsets[0]]


def find_runs(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, ends and periods of all runs of a column's words, in order of first word and period.

    ``ids`` has one number, 0 or more, for each distinct word; no run crosses one of ``bounds``.
    """
    borders = np.arange(len(bounds))
    s = np.insert(ids.astype(np.int64), bounds, -1 - borders)  # a border before each text and one at the end
    at, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in range(1, int(np.diff(bounds).max(initial=0)) // MIN_REPEATS + 1):
        x = np.flatnonzero(s[:-q:3 * q] == s[q::3 * q]) * 3 * q
        if len(x):
            at.append(x)
            periods.append(np.full(len(x), q))
    x, q = np.concatenate(at), np.concatenate(periods)
    if not len(x):
        return x, x, q
    levels = recompression.build(s)
    ends = x + q + recompression.extend(levels, x, x + q, 1)
    starts = x + 1 - recompression.extend(levels, x, x + q, -1)
    long = ends - starts >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
    starts, ends, q = starts[long], ends[long], q[long]
    # a run is also found by multiples of its period; periods ascend, so the first find has the smallest
    _, first = np.unique(starts * np.int64(len(s) + 1) + ends, return_index=True)
    starts, ends, q = starts[first], ends[first], q[first]
    order = np.lexsort((q, starts))
    before = np.searchsorted(bounds + borders, starts[order], "right")
    return starts[order] - before, ends[order] - before, q[order]


def _judged(text: pa.Array) -> list[pa.Array]:
    """Word counts, runs and collapsed texts of a column."""
    words, bounds = split_words(text)
    starts, ends, periods = find_runs(words.dictionary_encode().indices.to_numpy(), bounds)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts + periods, 1)
    np.add.at(cover, ends, -1)
    kept = np.cumsum(cover[:-1]) == 0
    places = np.append(0, np.cumsum(kept))[bounds].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(places, words.filter(pa.array(kept))), pa.scalar(" ", words.type))
    owner = np.searchsorted(bounds, starts, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts - bounds[owner], ends - starts, periods)],
                                      names=RUN.names)
    return [pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(len(text) + 1)).astype(np.int32), runs), collapsed.cast(pa.string())]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every row its ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` is an array of (start, length, period), counted in words and
    ordered by start and period. ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for text in bites(batch.column(1), PORTION):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(text)), *_judged(text)], schema.names)
                row += len(text)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(judge, schema)
