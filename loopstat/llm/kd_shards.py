"""Shards of near-equal bytes that keep similar documents together: a k-d tree over metadata.

The corpus is split at a weighted median of its widest dimension, then each
part again, until every part holds its share of bytes. A dimension orders
documents by a metadata value and, among equals, by their text, so equal texts
lie next to each other and a cut avoids parting them where it can. Medians
come from distributed histograms that are refined around the cut, never from a
sort of the corpus.

Odd input: a null text weighs one byte, as an empty one does. A null metadata
value sorts first. Repeated rows each take a slot. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopstat.llm.tables import written

#: A position is 62 bits: 14 for the metadata value, 28 for the text, 20 for the row.
VALUE_BITS, TEXT_BITS, ROW_BITS = 14, 28, 20
#: Bits of a position that one histogram pass settles.
STEP = 12
#: A cut may move by this share of a final shard's bytes to keep equal texts together.
TOLERANCE = 0.002


def _position(value: Column, text_hash: Column, row_hash: Column) -> Column:
    low = F.lit(1).cast("long")
    return (F.shiftleft(value.cast("long"), TEXT_BITS + ROW_BITS)
            + F.shiftleft(text_hash.bitwiseAND(F.shiftleft(low, TEXT_BITS) - 1), ROW_BITS)
            + row_hash.bitwiseAND(F.shiftleft(low, ROW_BITS) - 1))


def _value(kind: str, column: Column) -> Column:
    """A metadata value on a scale of 14 bits: logarithmic for numbers, the first letters for text."""
    top = (1 << VALUE_BITS) - 1
    if kind == "string":
        code = F.ascii(F.substring(column, 1, 1)) * 128 + F.ascii(F.substring(column, 2, 1))
    else:
        code = F.floor(F.log2(F.greatest(column.cast("double"), F.lit(0.0)) + 1) * 256)
    return F.least(F.greatest(F.coalesce(code, F.lit(0)), F.lit(0)), F.lit(top)).cast("long")


def _spreads(items: DataFrame, n: int) -> dict[int, tuple[int, list[float]]]:
    """Per node, its bytes and each dimension's spread, the weighted variance of its value."""
    sums = [F.sum("size").alias("w")]
    for d in range(n):
        v = F.shiftright(f"d{d}", TEXT_BITS + ROW_BITS).cast("double")
        sums += [F.sum(v * F.col("size")).alias(f"a{d}"), F.sum(v * v * F.col("size")).alias(f"b{d}")]
    return {r.node: (r.w, [r[f"b{d}"] / r.w - (r[f"a{d}"] / r.w) ** 2 for d in range(n)])
            for r in items.groupBy("node").agg(*sums).collect()}


def _pick(node: Column, choices: dict[int, object]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in choices.items() for x in kv]), node)


def _cuts(items: DataFrame, want: dict[int, float], tolerance: float) -> dict[int, int]:
    """Per node, the position below which the wanted bytes lie.

    Each pass counts bytes by the next bits of the positions that are still
    in question, at most 4096 sums per node.
    """
    total = VALUE_BITS + TEXT_BITS + ROW_BITS
    low, rest, settled, done = {n: 0 for n in want}, dict(want), 0, {}
    while settled < total and low:
        step = min(STEP, total - settled)
        shift = total - settled - step
        inside = items.where(F.col("node").isin(list(low))) if settled == 0 else items.where(
            F.shiftright("at", total - settled) == F.shiftright(_pick(F.col("node"), low), total - settled))
        rows = inside.groupBy("node", F.shiftright("at", shift).alias("bin")).agg(F.sum("size").alias("w")).collect()
        by_node: dict[int, list] = {}
        for r in sorted(rows, key=lambda r: (r.node, r.bin)):
            by_node.setdefault(r.node, []).append((r.bin, r.w))
        settled += step
        for node, bins in by_node.items():
            for b, w in bins:
                if w > rest[node]:
                    break
                rest[node] -= w
            else:
                b, w = b + 1, 0
            low[node] = b << shift
            # settle at a border between texts when it is near enough
            if settled >= VALUE_BITS and (w == 0 or (shift >= ROW_BITS and min(rest[node], w - rest[node]) <= tolerance)):
                done[node] = low.pop(node) + ((1 << shift) if w and w - rest[node] < rest[node] else 0)
    return done | low


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, spreading each group over many tasks.

    Rows are dealt to buckets by a hash; each bucket is numbered on its own
    and starts after those before it.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = written(df.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(tasks * 8))), "dealt")
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "bucket").count().select(
        group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order))
    return dealt.withColumn("own", own).join(sizes, [group, "bucket"]).withColumn(
        name, F.col("first") + F.col("own") - 1).drop("bucket", "own", "first")


def shard(docs: DataFrame, shards: int = 16, dimensions: tuple[str, ...] = ("lang", "n_chars"), doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Per document: id, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot`` within it.

    ``dimensions`` are metadata columns that tend to agree for equal texts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = dict(docs.dtypes)
    items = written(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        *[_position(_value(kinds[c], F.col(c)), F.xxhash64(body), F.xxhash64(F.col(doc_id))).alias(f"d{i}")
          for i, c in enumerate(dimensions)]), "shard-items")
    total = items.agg(F.sum("size")).first()[0] or 0
    # a node is named by its first shard and splits into halves of its shards
    leaves, tree = {0: shards}, F.lit(0)
    while max(leaves.values()) > 1:
        split = {n: k for n, k in leaves.items() if k > 1}
        now = items.withColumn("node", tree).where(F.col("node").isin(list(split)))
        spreads = _spreads(now, len(dimensions))
        split = {n: k for n, k in split.items() if n in spreads}
        if not split:
            break
        widest = {n: max(range(len(dimensions)), key=spreads[n][1].__getitem__) for n in split}
        at = F.coalesce(*[F.when(_pick(F.col("node"), widest) == d, F.col(f"d{d}")) for d in range(len(dimensions))])
        now = now.withColumn("at", at)
        cuts = _cuts(now, {n: spreads[n][0] * (k // 2) / k for n, k in split.items()}, TOLERANCE * total / shards)
        node = tree
        for n, k in split.items():
            tree = F.when((node == n) & (F.col(f"d{widest[n]}") >= cuts[n]), n + k // 2).otherwise(tree)
        leaves = {m: s for n, k in leaves.items()
                  for m, s in (((n, k // 2), (n + k // 2, k - k // 2)) if n in split else ((n, 1),))}
        items = written(items.withColumn("leaf", tree), "shard-items")
        tree = F.col("leaf")
        items = items.select("doc_id", "size", "text_crc32", *[f"d{i}" for i in range(len(dimensions))], "leaf")
    placed = items.select("doc_id", "size", "text_crc32", tree.cast("int").alias("shard"))
    return numbered(placed, "shard", ["doc_id", "size", "text_crc32"], "slot")
