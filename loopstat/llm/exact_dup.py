"""Exact copies of documents by two passes over a Bloom filter, in SQL functions only.

The first pass counts how many documents fall on each bit of the filter and
keeps the bits that more than one falls on. The second looks every document
up in those bits: one with a bit of its own has no copy and is passed
straight through. Only the others are shuffled and grouped by their SHA-256.

The filter is split into blocks of 32,768 bits, and both bits of a document
lie in one block, so a lookup is a single join. It has 16 bits a document up
to ``MAX_BLOCKS`` (128 MB), which is what makes it safe to broadcast. A
corpus too large for that fills the filter, and more documents are grouped
than have copies; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstat.llm.tables import written

BLOCK_BITS = 1 << 15
BITS_PER_DOCUMENT = 16
MAX_BLOCKS = 1 << 15
#: Groups with at least this share of all documents are broadcast; there can be no more than its inverse.
HEAVY_SHARE = 1e-4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str = "text") -> Column:
    """The text with A-Z in lower case and all else as it is; null: empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.when(F.octet_length(whole) == F.char_length(whole), F.lower(whole)).otherwise(
        F.translate(whole, _UPPER, _LOWER))


def _placed(keys: DataFrame, blocks: int) -> DataFrame:
    """Add the filter block of each text and its two bits there, taken from one 64-bit hash."""
    h = F.xxhash64("text_sha256")
    return keys.withColumn("block", F.pmod(F.shiftrightunsigned(h, 30), F.lit(blocks))).withColumn(
        "bits", F.array(h.bitwiseAND(F.lit(BLOCK_BITS - 1)), F.shiftrightunsigned(h, 15).bitwiseAND(F.lit(BLOCK_BITS - 1))))


def shared_bits(keys: DataFrame, blocks: int) -> DataFrame:
    """First pass: (block, shared), a bitmap of the bits that two or more documents fall on.

    Counts are summed before the shuffle, so a text with very many copies
    sends two rows a task.
    """
    hits = _placed(keys, blocks).select("block", F.explode(F.array_distinct("bits")).alias("bit"))
    often = hits.groupBy("block", "bit").agg(F.count("*").alias("n")).where("n > 1")
    return often.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("shared"))


def _is_set(bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring("shared", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1


def _looked_up(rows: DataFrame, bits: DataFrame, blocks: int) -> DataFrame:
    """Second pass: ``rows`` with ``suspect``, false only for texts that surely occur once."""
    found = F.col("shared").isNotNull() & _is_set(F.col("bits")[0]) & _is_set(F.col("bits")[1])
    return _placed(rows, blocks).join(F.broadcast(bits), "block", "left").withColumn("suspect", found).drop("block", "bits", "shared")


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``keep_id`` and ``group_size`` of their texts among ``keys``.

    Groups large enough to overload a task are few, so they are broadcast;
    the rows of the others are shuffled to their group.
    """
    blocks = min(MAX_BLOCKS, keys.count() * BITS_PER_DOCUMENT // BLOCK_BITS + 1)
    bits = written(shared_bits(keys, blocks), "shared-bits")
    groups = written(_looked_up(keys, bits, blocks).where("suspect").groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "copies")
    heavy = F.col("group_size") >= max(2, int(keys.count() * HEAVY_SHARE))
    one = F.struct("keep_id", "group_size").alias("copies")
    judged = _looked_up(rows, bits, blocks)
    known = judged.where("suspect").join(F.broadcast(groups.where(heavy).select("text_sha256", one)), "text_sha256", "left")
    others = known.where("copies is null").drop("copies").join(groups.where(~heavy).select("text_sha256", one), "text_sha256", "left")
    alone = judged.where("not suspect").withColumn("copies", F.lit(None).cast(groups.select(one).schema[0].dataType))
    return alone.unionByName(known.where("copies is not null")).unionByName(others).drop("suspect").withColumns({
        "keep_id": F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("copies.keep_id")),
        "group_size": F.coalesce("copies.group_size", F.lit(1).cast("long"))}).drop("copies")


def _digest() -> Column:
    return F.unhex(F.sha2(normalised(), 256)).alias("text_sha256")


def find_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z. Of equal
    texts the one with the largest ``doc_id`` is kept. A null text counts as
    empty; a null id is the smallest. Rows that repeat both id and text are
    all counted and marked alike.
    """
    keys = written(docs.select("doc_id", _digest()), "text-keys")
    return _marked(keys, keys).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                                      F.lower(F.hex("text_sha256")).alias("text_sha256"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one row of each group of equal texts, as ``find_copies`` marks them.

    Rows whose text occurs once are not shuffled. Of rows that repeat both id
    and text, any one is kept.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", _digest())
    marked = _marked(rows, written(rows.select("doc_id", "text_sha256"), "text-keys"))
    first = marked.where((F.col("group_size") > 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["text_sha256"])
    return marked.where("group_size = 1").unionByName(first).select("doc.*")
