"""Quality rules judged per host as well as per document.

Each document is measured once and checked against simple rules. The rules'
failures are counted by host (the ``source`` column), and each host's failure
rates are shrunk towards the corpus with a beta prior fitted to all hosts, so
a host with three documents is not condemned by one of them. The verdicts are
joined back:

- a document that fails a base rule (too short, or mostly repeated phrases) goes;
- a document that fails a softer rule (symbols, repeated lines) goes only if its host is known for that failure;
- everything from a host whose documents nearly all fail goes.

Odd input: a null or blank text has no words and fails as too short. A null
host takes no host verdict. Repeated rows are judged alike and all returned.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstat.llm import words
from loopstat.llm.tables import schema, written

MEASURES = schema("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True

MIN_WORDS = 50
#: Largest share of words in repeated three-word windows, in percent.
MAX_REPEAT_PERCENT = 50
#: More symbols than words, or more than 60 % repeated lines, is a soft failure.
MAX_DUP_LINE_PERCENT = 60
SOFT_RULES = ("symbols", "dup_lines")
#: A soft rule is enforced at hosts where at least this share of documents fails it.
ENFORCE_RATE = 0.02
#: A host goes as a whole when at least this share of its documents fails some rule.
REJECT_RATE = 0.9


def _measure(text: pa.Array) -> pa.Array:
    data, offsets = words.text_bytes(text)
    hashes, bounds = words.word_hashes(text)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    lines, dup_lines = [], []
    for t in text.to_pylist():
        own = [x for x in (t or "").split("\n") if x.strip("\t\n\v\f\r ")]
        lines.append(len(own))
        dup_lines.append(len(own) - len(set(own)))

    grams, at = words.sequences(hashes, bounds, 3)
    row = np.searchsorted(bounds, at, "right").astype(np.uint64)
    keys = words.mix(grams + row * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
        for k in range(3):
            repeated[at[found] + k + 1] = 1
    repeated = np.cumsum(repeated)
    starts = (data & 0xC0) != 0x80  # the first byte of each code point
    return pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (
            np.diff(bounds), per_text(starts & ~words.IS_SPACE[data]), per_text(_IS_SYMBOL[data]),
            lines, dup_lines, repeated[bounds[1:]] - repeated[bounds[:-1]])],
        names=MEASURES.names)


@F.arrow_udf(MEASURES)
def measure(text: pa.Array) -> pa.Array:
    """Word, symbol and repetition counts of each text."""
    parts = [_measure(x) for x in words.bites(text, 1 << 19)]
    return pa.concat_arrays(parts) if parts else _measure(text)


# Spark repeats a deterministic function for a filter on its result, in a second Python worker of the same task.
measure = measure.asNondeterministic()


def _failures(m: Column) -> dict[str, Column]:
    return {
        "base": (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words),
        "symbols": m.n_symbols > m.n_words,
        "dup_lines": 100 * m.n_dup_lines > MAX_DUP_LINE_PERCENT * m.n_lines,
    }


def host_rates(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Per host: its documents and, for each rule and for any rule, the failure rate shrunk to the corpus.

    The prior is a beta distribution with the mean of the corpus and the
    spread between hosts beyond what chance explains, by the method of moments.
    """
    failed = docs.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), measure(F.col(text)).alias("m"))
    rules = _failures(F.col("m"))
    rules["any"] = rules["base"] | rules["symbols"] | rules["dup_lines"]
    counts = written(failed.groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(x).alias(r) for r, x in rules.items()]), "host-rates")
    fit = counts.agg(
        F.sum("n").alias("n"), F.count("*").alias("hosts"),
        *[F.sum(r).alias(f"{r}_f") for r in rules],
        *[F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_s") for r in rules]).first()
    out = counts
    for r in rules:
        mean = (fit[f"{r}_f"] or 0) / (fit["n"] or 1)
        chance = mean * (1 - mean)
        # between-host variance, weighted by documents, less the binomial part
        spread = (fit[f"{r}_s"] or 0) / (fit["n"] or 1) - mean * mean - chance * fit["hosts"] / (fit["n"] or 1)
        weight = min(max(chance / spread - 1, 1.0), 1e4) if spread > 0 else 1e4
        out = out.withColumn(f"{r}_rate", (F.col(r) + mean * weight) / (F.col("n") + weight))
    return out


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Every document under ``doc`` (a struct of all its columns), its measures ``m``, ``base_failed`` and ``kept``."""
    hosts = host_rates(docs, text, host)
    known = hosts.select(
        F.col("host").alias("host_key"), (F.col("any_rate") >= REJECT_RATE).alias("rejected"),
        *[(F.col(f"{r}_rate") >= ENFORCE_RATE).alias(f"enforce_{r}") for r in SOFT_RULES])
    judged = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), measure(F.col(text)).alias("m"))
    judged = judged.join(known, F.col("host") == F.col("host_key"), "left")
    rules = _failures(F.col("m"))
    bad = F.coalesce("rejected", F.lit(False))
    for r in SOFT_RULES:
        bad = bad | (F.coalesce(f"enforce_{r}", F.lit(False)) & rules[r])
    return judged.select("doc", "m", rules["base"].alias("base_failed"), (~rules["base"] & ~bad).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(docs, text, host).where("kept").select("doc.*")
