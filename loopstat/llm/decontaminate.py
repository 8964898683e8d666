"""Training documents that hold passages of a benchmark, also edited or paraphrased ones.

1. All word triples of the benchmark items are seeds, so a passage is found by
   any three words in a row that its edits left alone.
2. Passages around seeds are cut from the documents and joined with the items
   that have these seeds.
3. Smith-Waterman alignment of passage and item, word by word, gives the
   score: the share of the item that the passage reproduces, less its edits.

The corpus is searched against a bit map instead of the list of seeds; what
passes by chance falls out in the exact join that follows.

Odd input: null or empty texts hold nothing. Items of fewer than three words
cannot be recognised and are left out. Repeated documents are all reported,
repeated item ids count as one item with several texts. Empty tables give an
empty result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat.llm import words
from loopstat.llm.tables import schema, written

SEED_WORDS = 3
#: Size of the bit map: so many bits a seed, within these bounds (1 to 128 MB).
BITS_PER_SEED = 64
LEAST_BITS, MOST_BITS = 1 << 23, 1 << 30
#: Words of context on either side of a seed; longer items are covered from several seeds.
MAX_REACH = 400
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.4
#: Parts that the passages of one seed are dealt into for the join, as a common triple has very many.
PARTS = 16
PASSAGES = T.ArrayType(schema("at long, passage string, seeds longs, places longs"))
LONGS = T.ArrayType(T.LongType())


def _grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hashes, bounds = words.word_hashes(text, fold_case=True)
    grams, at = words.sequences(hashes, bounds, SEED_WORDS)
    return grams.view(np.int64), at, np.searchsorted(at, bounds), bounds


@F.arrow_udf(LONGS)
def triples(text: pa.Array) -> pa.Array:
    """The hashes of all word triples of each text, in order."""
    grams, _, cuts, _ = _grams(text)
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(grams))


def _bit_map(hashes: DataFrame) -> bytes:
    """A map with the bit of every hash set, put together from one partial map for each task."""
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_SEED * hashes.count()).bit_length()))

    def part(batches):
        bits = np.zeros(size, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy().view(np.uint64) % np.uint64(size)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], names=["bits"])

    whole = np.zeros(size // 8, np.uint8)
    for row in hashes.coalesce(8).mapInArrow(part, "bits binary").toLocalIterator():
        whole |= np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def _maybe(grams: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = grams.view(np.uint64) % np.uint64(8 * len(bits))
    return (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _cutter(bit_map, reach: int):
    def cut(text: str, at: np.ndarray, grams: np.ndarray) -> list[dict]:
        """Seeds within reach of each other share a passage; ``places`` are counted from the first one."""
        own = text.encode().split()  # unlike text, bytes are only split at ASCII white space, as for the hashes
        breaks = np.flatnonzero(np.diff(at) > reach) + 1
        out = []
        for a, g in zip(np.split(at, breaks), np.split(grams, breaks)):
            seeds, first = np.unique(g, return_index=True)
            out.append({"at": int(a[0]), "passage": b" ".join(own[max(0, int(a[0]) - reach):int(a[-1]) + SEED_WORDS + reach]).decode(),
                        "seeds": seeds, "places": a[first] - a[0]})
        return out

    @F.arrow_udf(PASSAGES)
    def passages(text: pa.Array) -> pa.Array:
        out = []
        for bite in words.bites(text):
            grams, at, cuts, bounds = _grams(bite)
            found = np.flatnonzero(_maybe(grams, np.frombuffer(bit_map.value, np.uint8)))
            ends = np.searchsorted(found, cuts)
            out += [cut(bite[i].as_py(), at[found[a:b]] - bounds[i], grams[found[a:b]]) if b > a else []
                    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]))]
        longs = pa.list_(pa.int64())
        return pa.array(out, pa.list_(pa.struct([("at", pa.int64()), ("passage", pa.string()), ("seeds", longs), ("places", longs)])))

    return passages


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The best local alignment score of an item (word hashes) with each passage (one per row, padded with 0).

    Rows of the alignment table are computed for all passages at once. A run
    of gaps along a row is a running maximum once its cost is added back.
    """
    slope = -GAP * np.arange(1, passages.shape[1] + 1)
    above = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for word in item:
        row = np.maximum(above[:, :-1] + np.where(passages == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        row = np.maximum.accumulate(np.maximum(row, 0) + slope, axis=1) - slope
        above[:, 1:] = row
        best = np.maximum(best, row.max(axis=1))
    return best


@F.arrow_udf(T.DoubleType())
def alignment_score(item: pa.Array, passage: pa.Array) -> pa.Array:
    """The alignment score of each pair, as a share of what the whole item would score against itself."""
    (a, p), (b, q) = (words.word_hashes(t, fold_case=True) for t in (item, passage))
    groups = defaultdict(list)
    for i in range(len(item)):
        groups[a[p[i]:p[i + 1]].tobytes(), int(q[i + 1] - q[i]).bit_length()].append(i)
    scores = np.zeros(len(item))
    for (own, bits), rows in groups.items():
        own = np.frombuffer(own, np.uint64)
        for k in range(0, len(rows), step := max(1, (1 << 20) >> bits)):
            some = rows[k:k + step]
            table = np.zeros((len(some), max(1, max(int(q[i + 1] - q[i]) for i in some))), np.uint64)
            for j, i in enumerate(some):
                table[j, :q[i + 1] - q[i]] = b[q[i]:q[i + 1]]
            scores[some] = align(own, table) / max(1, MATCH * len(own))
    return pa.array(scores)


# Spark repeats a deterministic function for a filter on its result, in a second Python worker of the same task.
alignment_score = alignment_score.asNondeterministic()


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, doc_id: Column | str = "doc_id",
                 text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each document and benchmark item it holds, with the best ``score`` and ``word``, the place of the first triple they share."""
    docs = docs.select((F.col(doc_id) if isinstance(doc_id, str) else doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item")).dropDuplicates()
    items = written(items.withColumn("item_no", F.monotonically_increasing_id()), "items")
    seeds = written(items.select("item_no", F.explode(F.array_distinct(triples("item"))).alias("gram")), "seeds")
    longest = items.agg(F.max(F.size(F.split("item", r"\s+")))).first()[0]
    seed_map = docs.sparkSession.sparkContext.broadcast(_bit_map(seeds.select("gram")))
    cut = docs.select("doc_id", F.explode(_cutter(seed_map, min(longest or 1, MAX_REACH))("text")).alias("p"))
    passages = written(cut.select("doc_id", "p.*", F.sha2("p.passage", 256).alias("key")), "passages")
    # copies of a passage are aligned once
    distinct = passages.groupBy("key").agg(F.first(F.struct("passage", "seeds", "places")).alias("p")).select("key", "p.*")
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).alias("part")
    found = distinct.select("key", part, F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "key", "part", F.col("s.seeds").alias("gram"), F.col("s.places").alias("place"))
    dealt = seeds.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    pairs = found.join(dealt, ["gram", "part"]).groupBy("key", "item_no").agg(F.min("place").alias("place"))
    scored = (pairs.join(items, "item_no").join(distinct.select("key", "passage"), "key")
              .withColumn("score", alignment_score("item", "passage")).where(F.col("score") >= min_score))
    scored = written(scored.select("key", "item_id", "place", "score"), "scored")
    return passages.select("doc_id", "at", "key").join(scored, "key").groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"), F.min(F.col("at") + F.col("place")).alias("word"))


def keep_clean(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    key = F.xxhash64(F.col(doc_id), F.col(text))
    going = contaminated(docs, benchmark, doc_id=key, text=text).select(F.col("doc_id").alias("going")).distinct()
    kept = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return kept.join(going, F.col("key") == F.col("going"), "left_anti").select("doc.*")
