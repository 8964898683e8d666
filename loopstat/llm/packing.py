"""Packing documents into training sequences: best fit within partitions, then a tree of merges.

Each task encodes its documents and cuts off full sequences. What remains of
each document is packed by best fit, largest first. Nearly full bins are
finished; the others are passed on, as items of a later round that sees the
bins of several tasks together. Rounds go on until one task can take all open
bins, or until merging no longer helps.

Odd input: a null or empty text is a document of its end id alone. Repeated
rows are packed as documents of their own. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.llm.tables import schema, written
from loopstat.llm.tokens import encoded, word_encoder

PIECES = schema("doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, is_open boolean")
MERGES = schema("bin long, sequence_id long, shift long, fill long, is_open boolean")
#: A bin with at most this share of room is finished early.
SLACK = 0.005
#: Remaining pieces a task holds before it packs them.
BUFFER_TOKENS = 2_000_000
#: Open bins that one task of a merge round takes.
BINS_PER_TASK = 100_000


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of item positions; items go largest first into the fullest bin that has room.

    Bins are kept by their room, and a bit per room says whether any bin has it.
    """
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        left = room - sizes[i]
        by_room[left].append(b)
        rooms |= 1 << left
    return bins


def _batches(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows), 2000):
        columns = zip(*rows[k:k + 2000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _pack_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 40
        groups: list[list[tuple]] = []  # pieces that share a bin so far

        def closed(last: bool) -> list[tuple]:
            nonlocal groups, next_id
            rows, kept = [], []
            sizes = [sum(p[3] for p in g) for g in groups]
            for b in best_fit(sizes, capacity):
                joined = [p for i in b for p in groups[i]]
                room = capacity - sum(sizes[i] for i in b)
                if last or room <= SLACK * capacity:
                    at = 0
                    for p in joined:
                        rows.append((*p, next_id, at, room > SLACK * capacity))
                        at += p[3]
                    next_id += 1
                else:
                    kept.append(joined)
            groups = kept
            return rows

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, bite in encoded(batch.column(1), encoder):
                full = []
                for i, tokens in enumerate(bite, first):
                    tokens += end
                    n, start = len(tokens) // 4, 0
                    for piece in range(-(-n // capacity)):
                        stop = start + ((n - start) % capacity or capacity)  # the shorter piece comes first
                        part = (ids[i], piece, start, stop - start, tokens[4 * start:4 * stop])
                        if stop - start == capacity:
                            full.append((*part, next_id, 0, False))
                            next_id += 1
                        else:
                            groups.append([part])
                        start = stop
                yield from _batches(full, PIECES.names, types)
                size = sum(p[3] for g in groups for p in g)
                if size > BUFFER_TOKENS:
                    yield from _batches(closed(False), PIECES.names, types)
        yield from _batches(closed(True), PIECES.names, types)

    return docs.mapInArrow(pack, PIECES)


def _merge(bins: DataFrame, capacity: int, last: bool) -> DataFrame:
    """One round: open bins (``bin``, ``fill``) are the items; each gets the bin it now lies in and its shift there."""
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes = [], []
        for batch in batches:
            names += batch.column(0).to_pylist()
            sizes += batch.column(1).to_pylist()
        rows = []
        for b in best_fit(sizes, capacity):
            fill, at = sum(sizes[i] for i in b), 0
            for i in b:
                rows.append((names[i], names[b[0]], at, fill, not last and capacity - fill > SLACK * capacity))
                at += sizes[i]
        yield from _batches(rows, MERGES.names, types)

    return bins.mapInArrow(merge, MERGES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Per piece of a document: its place in the document, its token ids and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit ids. ``sequence_id`` is any
    number; the pieces of a sequence fill it without gaps from offset 0.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = written(_pack_pieces(own, tokenizer, capacity, end_id), "pieces")
    open_bins = pieces.where("is_open").groupBy(F.col("sequence_id").alias("bin")).agg(F.sum("length").alias("fill"))
    open_bins = written(open_bins, "open-bins")
    n, moves = open_bins.count(), None
    while n:
        tasks = -(-n // BINS_PER_TASK)
        spread = open_bins.coalesce(1) if tasks == 1 else open_bins.repartition(tasks)
        step = written(_merge(spread, capacity, tasks == 1), "merged-bins")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("bin").alias("old"), F.col("sequence_id").alias("new"), F.col("shift").alias("more"))
            moves = written(moves.join(later, F.col("sequence_id") == F.col("old"), "left").select(
                "bin", F.coalesce("new", "sequence_id").alias("sequence_id"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")), "moves")
        open_bins = written(step.where("is_open").select(F.col("sequence_id").alias("bin"), "fill").distinct(), "open-bins")
        before, n = n, open_bins.count()
        if n > 0.98 * before:  # what is left no longer fits together
            break
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    if moves is None:
        return pieces.select(*columns)
    moves = moves.select("bin", F.col("sequence_id").alias("target"), "shift")
    moved = pieces.where("is_open").join(moves, F.col("sequence_id") == F.col("bin")).select(
        *columns[:5], F.col("target").alias("sequence_id"), (F.col("offset") + F.col("shift")).alias("offset"))
    return pieces.where("NOT is_open").select(*columns).unionByName(moved)
