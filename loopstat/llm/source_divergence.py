"""How the sources of a corpus differ in their choice of words, language by language.

Tasks count terms in their own texts (see ``term_counts``), and Spark adds the
counts up. A language's terms are those that at least ``MIN_DOCUMENTS`` of its
documents use. A source gives each of them a share, in parts per billion of
its own counts with 2 added to each. Two shares p and q differ by
floor((p - q)^2 / (p + q)). All of it is integer arithmetic, so results do not
depend on the order of the work.

The result has a row for every pair of sources of a language. It is meant for
sources such as feeds or crawls, of which a language has at most thousands.

Odd input: a null text, language or source counts as an empty one. A source
without terms is still compared. Repeated rows count as documents of their
own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstat.llm.tables import schema, written
from loopstat.llm.term_counts import count_terms
from loopstat.llm.words import bites

MIN_DOCUMENTS = 10
#: Terms reported for each source, those that it uses most beyond its language's share.
TOP_TERMS = 10
#: Bytes of text handled at once.
PORTION = 1 << 23

COUNTS = schema("lang string, source string, term string, n long, documents long")
SUMS = schema("lang string, a int, b int, value long")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, sources = (batch.column(k).dictionary_encode() for k in (0, 1))
        pairs, group = np.unique(langs.indices.to_numpy().astype(np.int64) * (len(sources.dictionary) + 1)
                                 + sources.indices.to_numpy(), return_inverse=True)
        lang, source = (pa.array(x) for x in np.divmod(pairs, len(sources.dictionary) + 1))
        lang, source = langs.dictionary.take(lang), sources.dictionary.take(source)
        none = pa.array(np.zeros(len(pairs), np.int64))
        # a row without a term for each source, so that those without terms are known as well
        yield pa.RecordBatch.from_arrays([lang, source, pa.nulls(len(pairs), pa.string()), none, none], COUNTS.names)
        row = 0
        for text in bites(batch.column(2), PORTION):
            own, terms, n, documents = count_terms(text, group[row:row + len(text)].astype(np.uint32))
            row += len(text)
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(own)), source.take(pa.array(own)), terms.cast(pa.string()),
                                              pa.array(n), pa.array(documents)], COUNTS.names)


def source_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences of each term, and a row with a null term for each source."""
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str) -> str:
    """SQL for one more than the parts per billion of a term with ``n`` of ``total`` occurrences; decimals keep huge counts exact."""
    return f"1 + CAST(1000000000 AS DECIMAL(18, 0)) * ({n} + 2) div ({total} + 2 * terms)"


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a batch's terms of the difference between every two sources of a language."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            shares = batch.column(1).filter(pa.array(langs.indices.to_numpy() == k))
            p = shares.flatten().to_numpy().reshape(len(shares), -1).T.copy()
            for a in range(len(p) - 1):
                gap, both = p[a + 1:] - p[a], p[a + 1:] + p[a]
                values = (gap * gap // both).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values)), pa.array(np.full(len(values), a, np.int32)),
                     pa.array(np.arange(a + 1, len(p), dtype=np.int32)), pa.array(values)], SUMS.names)


def divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` compares the source with each other one over all terms of
    the language. Part ``term`` has the ``TOP_TERMS`` terms that it uses most
    beyond the language as a whole. Ranks start at 1 with the greatest value,
    ties in order of the item.
    """
    counts = written(source_terms(docs), "source-terms")
    terms = written(counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "n")).alias("by_source")).where(F.col("documents") >= MIN_DOCUMENTS), "language-terms")
    each = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source"))
    own = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term is null").select("lang", "source").join(own, ["lang", "source"], "left").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0).cast("long")).alias("total")))).alias("sources"))
    languages = written(sources.join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")),
                                     "lang", "left"), "languages")

    counted = terms.join(languages, "lang").select("lang", "terms", "sources", F.map_from_entries("by_source").alias("counts"))
    shares = F.expr(f"transform(sources, s -> {_share('coalesce(counts[s.source], 0)', 's.total')})")
    sums = counted.select("lang", shares.alias("shares")).mapInArrow(_differences, SUMS).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = languages.select("lang", "sources", F.posexplode("sources").alias("i", "own")).select(
        "lang", "i", "own.source", F.posexplode("sources").alias("j", "other")).where("i != j")
    pairs = sides.join(sums, [sides.lang == sums.lang, F.least("i", "j") == F.col("a"), F.greatest("i", "j") == F.col("b")], "left").select(
        sides.lang, "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
        F.coalesce("value", F.lit(0).cast("long")).alias("value"))

    totals = languages.select("lang", "terms", "lang_total", F.inline("sources"))
    used = each.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", F.expr(_share("n", "total")).alias("p"), F.expr(_share("lang_n", "lang_total")).alias("q")).where("p > q")
    used = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)) for x in (pairs, used)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))
