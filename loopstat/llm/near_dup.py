"""Near-duplicate documents: MinHash signatures, banding, verification and connected components.

A document is the set of its word shingles (runs of ``n`` words, A-Z as a-z).
Two documents are linked when their sets' Jaccard similarity reaches the
threshold, and documents that links connect form a group.

1. Each text gets a set size, a fingerprint of its set and many minima of
   universal hashes. Documents with the same set are one class from here on.
2. Classes that agree on all minima of a band share a bucket. A bucket's
   members are compared with its centre only, the member that meets most others
   in all its buckets. Copies are closer to their original than to each other,
   so this links a large group of them in linear time.
3. Members that this left outside their bucket's main group are compared with
   all others that share enough of their rarest shingles, so no link is lost.
4. A pair is first tested on its signatures and then confirmed on the full sets.

Odd input: a null, empty or blank text has an empty set and is linked with
nothing. A text with fewer words than a shingle is one shingle. Rows with a
repeated id count as documents of their own. A null id counts as
larger than all others. An empty table gives an empty result.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat.llm import words
from loopstat.llm.components import components
from loopstat.llm.tables import schema, written

BANDS, ROWS = 40, 6
SKETCH = schema("n_shingles long, set_a long, set_b long, minima binary")
#: How far a pair's estimated similarity may fall below the threshold before its sets are compared:
#: six standard deviations of an estimate from 240 minima.
MARGIN = 0.16


def shingle_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted within it, and where each text's begin."""
    hashes, bounds = words.word_hashes(text, fold_case=True)
    grams, at = words.sequences(hashes, bounds, n)
    cuts = np.searchsorted(at, bounds)
    sets = []
    for i in range(len(text)):
        own = grams[cuts[i]:cuts[i + 1]]
        if not len(own) and bounds[i + 1] > bounds[i]:  # shorter than a shingle: the whole text is one
            own = np.array([functools.reduce(lambda a, b: a * 31 + int(b) + 1, hashes[bounds[i]:bounds[i + 1]], 7) % 2**64],
                           np.uint64)
        sets.append(np.unique(own))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else grams), np.concatenate([[0], np.cumsum(sizes)])


@functools.cache
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_240_607)
    a, b = draw.integers(0, 2**64, (2, BANDS * ROWS), np.uint64)
    return a | np.uint64(1), b


def _sketch(text: pa.Array, n: int) -> pa.Array:
    grams, bounds = shingle_sets(text, n)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    minima = np.zeros((len(text), BANDS * ROWS), np.uint32)
    keys = np.zeros((2, len(text)), np.uint64)
    if len(full):
        starts = bounds[:-1][full]
        for k, (a, b) in enumerate(zip(*_hash_family())):
            minima[full, k] = np.minimum.reduceat(grams * a + b, starts) >> np.uint64(32)
        for k in range(2):
            keys[k, full] = np.add.reduceat(words.mix(grams + np.uint64(k + 1)), starts)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), *[pa.array(k.view(np.int64)) for k in keys],
         pa.array([m.tobytes() for m in minima], pa.binary())], names=SKETCH.names)


def _sketcher(n: int):
    @F.arrow_udf(SKETCH)
    def sketch(text: pa.Array) -> pa.Array:
        parts = [_sketch(x, n) for x in words.bites(text, 1 << 20)]
        return pa.concat_arrays(parts) if parts else _sketch(text, n)

    return sketch


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(minima: pa.Array) -> pa.Array:
    """One bucket key for each band of a signature."""
    rows = np.frombuffer(b"".join(minima.to_pylist()), np.uint32).reshape(len(minima), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(minima) + 1) * BANDS, pa.int32()),
                                    pa.array(keys.reshape(-1).view(np.int64)))


@F.arrow_udf(T.DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of minima on which two signatures agree, an estimate of the sets' similarity."""
    x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint32).reshape(len(s), -1) for s in (a, b))
    return pa.array((x == y).mean(axis=1) if len(a) else [], pa.float64())


def _confirmer(n: int, percent: int):
    @F.arrow_udf(T.BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(a), 512):
            (x, p), (y, q) = (shingle_sets(t.slice(start, 512), n) for t in (a, b))
            for i in range(len(p) - 1):
                u, v = x[p[i]:p[i + 1]], y[q[i]:q[i + 1]]
                both = len(np.intersect1d(u, v, assume_unique=True))
                out.append(100 * both >= percent * (len(u) + len(v) - both))
        return pa.array(out, pa.bool_())

    return similar


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets are similar enough; the signatures rule most others out first."""
    signs = classes.select("id", "minima")
    likely = (pairs.join(signs.toDF("a", "minima_a"), "a").join(signs.toDF("b", "minima_b"), "b")
              .where(agreement("minima_a", "minima_b") >= percent / 100 - MARGIN).select("a", "b"))
    return (likely.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .where(_confirmer(n, percent)("text_a", "text_b")).select(F.col("a").alias("u"), F.col("b").alias("v")))


def _overlapping(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b) pairs of unlinked documents, one of them outside, that can still reach the threshold.

    With shingles ordered from rare to common, similar sets share one among
    the first of each. What lies behind that shingle bounds how many they can
    share in all. Both tests are exact and leave few pairs even in a large
    group of loosely similar texts.
    """
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def shingles(text: pa.Array) -> pa.Array:
        parts = []
        for bite in words.bites(text):
            grams, bounds = shingle_sets(bite, n)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    own = written(docs.select("id", "n_shingles", "component", "outside", F.explode(shingles("text")).alias("shingle")), "shingles")
    common = own.groupBy("shingle").count()
    at = F.row_number().over(Window.partitionBy("id").orderBy("count", "shingle")) - 1
    heads = own.join(common, "shingle").withColumn("behind", F.col("n_shingles") - at)
    heads = written(heads.where((F.col("count") > 1) & (100 * F.col("behind") >= percent * F.col("n_shingles"))).drop("count"),
                    "rare-shingles")
    a, b = heads.where("outside").alias("a"), heads.alias("b")
    reach = F.least("a.behind", "b.behind") * (100 + percent) >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles"))
    once = ~F.col("b.outside") | (F.col("a.id") < F.col("b.id"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & once & reach)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per document its id, ``n_shingles``, ``component_id`` (its group's smallest id), ``row_key`` and ``chosen_key``.

    ``row_key`` is a hash of the document's id and text, ``chosen_key`` that of its group's first document.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    sketches = written(docs.select("doc", "row_key", _sketcher(shingle_words)("text").alias("s"))
                       .select("doc", "row_key", "s.*"), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    # a class stands for all documents with one set; its id is a row key, which also finds its text
    classes = written(sketches.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("row_key").alias("id"), F.min(F.struct(F.col("doc").isNull(), "doc", "row_key")).alias("lead"),
        F.first("minima").alias("minima")), "classes")

    buckets = classes.select("id", "n_shingles", F.explode(band_keys("minima")).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = written(buckets.join(shared, "bucket"), "bucket-members")
    ranked = met.join(met.groupBy("id").agg(F.sum("size").alias("meets")), "id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("meets", "id"))["id"].alias("centre"))
    members = written(met.drop("size").join(centres, "bucket"), "centred-members")
    texts = (docs.select(F.col("row_key").alias("id"), "text")
             .join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    texts = written(texts, "candidate-texts")

    to_centre = members.where("id != centre").select(
        F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct()
    links = written(_confirmed(to_centre, classes, texts, shingle_words, percent), "confirmed")
    groups = components(links)

    # what the first comparison left outside its bucket's main group meets the others of such buckets
    grouped = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", "n_shingles", "centre", F.coalesce("component", "id").alias("component"))
    heads = groups.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    grouped = grouped.join(heads, "centre", "left").withColumn(
        "outside", F.col("component") != F.coalesce("main", "centre"))
    grouped = written(grouped.select("bucket", "id", "n_shingles", "component", "outside"), "grouped")
    mixed = grouped.where("outside").select("bucket").distinct()
    left = written(grouped.join(mixed, "bucket").groupBy("id", "n_shingles", "component").agg(
        F.max("outside").alias("outside")), "left-over")
    rest = _overlapping(left.join(texts, "id"), shingle_words, percent)
    more = written(_confirmed(rest, classes, texts, shingle_words, percent), "confirmed")
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(more))

    found = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        *[F.col(c).alias(f"{c}_key") for c in same_set], "lead", F.coalesce("component", "id").alias("component"))
    leads = found.groupBy("component").agg(F.min("lead").alias("first_doc"))
    found = found.drop("lead").join(leads, "component")
    own = sketches.drop("minima").join(found, [F.col(c) == F.col(f"{c}_key") for c in same_set], "left")
    return own.select(F.col("doc").alias(doc_id), "n_shingles", F.coalesce("first_doc.doc", "doc").alias("component_id"),
                      "row_key", F.coalesce("first_doc.row_key", "row_key").alias("chosen_key"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
             percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    A row repeated with the same id and text is the same document and kept once.
    """
    going = (near_duplicates(docs, doc_id, text, shingle_words, percent)
             .where("row_key != chosen_key").select(F.col("row_key").alias("going")).distinct())
    kept = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    kept = kept.join(going, F.col("row_key") == F.col("going"), "left_anti")
    once = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return kept.withColumn("copy", once).where("copy = 1").select("doc.*")
