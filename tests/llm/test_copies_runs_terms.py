"""Exact copies, periodic runs and term shares against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loopstat.llm import exact_dup, periodic, recompression, source_divergence, term_counts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_copies(rows):
    digests = [hashlib.sha256((t or "").translate(FOLD).encode()).hexdigest() for _, t in rows]
    groups = defaultdict(list)
    for (i, _), d in zip(rows, digests):
        groups[d].append(i)
    keep = {d: max((i for i in own if i is not None), default=None) for d, own in groups.items()}
    return Counter((i, keep[d], len(groups[d]), i == keep[d], d) for (i, _), d in zip(rows, digests))


@pytest.mark.parametrize("texts", [
    [], [None], [None, "", "a", "A", "Ä", "ä", " a", "é" * 9000, "É" * 9000, "é" * 9000],
    ["same"] * 700 + [f"text {k % 900}" for k in range(2000)]], ids=["empty", "one", "odd", "hot"])
def test_copies_match_a_plain_grouping(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, block long")
    expected = plain_copies(rows)
    assert Counter(tuple(r) for r in exact_dup.find_copies(docs).collect()) == expected
    left = exact_dup.keep_one(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r[0] for r in expected if r[3])


def test_a_repeated_or_missing_id_leaves_one_copy(spark):
    rows = [(5, "twice"), (5, "twice"), (None, "twice"), (None, "no id"), (None, "no id"), (7, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r) for r in exact_dup.find_copies(docs).collect()) == plain_copies(rows)
    assert Counter(tuple(r) for r in exact_dup.keep_one(docs).collect()) == Counter([(5, "twice"), (None, "no id"), (7, "alone")])


def test_a_full_filter_gives_the_same_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_dup, "MAX_BLOCKS", 1)
    monkeypatch.setattr(exact_dup, "BLOCK_BITS", 8)
    rows = [(i, f"text {i % 400}") for i in range(600)]
    found = exact_dup.find_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in found.collect()) == plain_copies(rows)


def test_unrepeated_rows_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)], "doc_id long, text string")
    keys = docs.select("doc_id", exact_dup._digest())
    blocks = 3000 * exact_dup.BITS_PER_DOCUMENT // exact_dup.BLOCK_BITS + 1
    judged = exact_dup._looked_up(keys, exact_dup.shared_bits(keys, blocks), blocks)
    assert judged.where("suspect").count() < 150  # false alarms of the filter


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_extensions_match_a_plain_comparison(letters):
    draw = np.random.default_rng(letters)
    inner = [draw.integers(0, letters, n) for n in (0, 1, 40, 300)]
    inner.append(np.tile(inner[2], 6))
    s = np.concatenate([[-1], *[np.append(x, -2 - k) for k, x in enumerate(inner)]]).astype(np.int64)
    levels = recompression.build(s)
    i, j = draw.integers(0, len(s), (2, 3000))
    i, j = i[i != j], j[i != j]
    for step in (1, -1):
        for a, b, n in zip(i, j, recompression.extend(levels, i, j, step)):
            k = 0
            while s[a + k * step] == s[b + k * step]:
                k += 1
            assert n == k


def test_runs_and_collapsed_text_of_odd_rows(spark):
    rows = [(1, "so so so so so so good"), (1, "a b a b a b a c"), (None, " x\ty\nx y x y x y x  "), (4, None), (5, "q " * 5),
            (6, "a a a a a a b " * 4)]
    found = periodic.periodic_runs(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int"))
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()] == [
        (1, 7, [(0, 6, 1)], "so good"), (1, 8, [], "a b a b a b a c"), (None, 9, [(0, 9, 2)], "x y"), (4, 0, [], ""),
        (5, 5, [], "q q q q q"), (6, 28, [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b")]


def test_terms_of_all_lengths_are_counted():
    made = ["ab", "Ab", "é", "q" * 8, "q" * 9, "Q" * 16, "q" * 17, "é" * 40, "z" * 3000]
    draw = np.random.default_rng(3)
    texts = [None, "", "1 2"] + ["".join(draw.choice([*made, " ", ".", "\x00"], 30)) for _ in range(200)]
    groups = draw.integers(0, 4, len(texts)).astype(np.uint32)
    n, documents = Counter(), Counter()
    for g, t in zip(groups.tolist(), texts):
        terms = [x.translate(FOLD) for x in TERM.findall(t or "")]
        n.update((g, x) for x in terms)
        documents.update((g, x) for x in set(terms))
    own, terms, counts, docs = term_counts.count_terms(pa.array(texts), groups)
    keys = list(zip(own.tolist(), terms.to_pylist()))
    assert len(set(keys)) == len(keys)
    assert dict(zip(keys, counts.tolist())) == n and dict(zip(keys, docs.tolist())) == documents


def plain_divergence(rows):
    counts, used, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [x.translate(FOLD) for x in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        used[lang].update(set(terms))
        sources[lang].add(source)
    for lang, own in sources.items():
        kept = [t for t, n in used[lang].items() if n >= 10]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in own}, shares(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            pairs = sorted((-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in own - {s})
            terms = sorted((-((p[s][t] - q[t])**2 // (p[s][t] + q[t])), t.encode())
                           for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            out.update((lang, s, part, item.decode(), -value, rank) for part, ranked in (("pair", pairs), ("term", terms[:10]))
                       for rank, (value, item) in enumerate(ranked, 1))
    return out


def test_source_divergence_matches_plain_arithmetic(spark):
    draw = np.random.default_rng(4)
    words = [f"{a}{b}" for a in "abcdeéΩ" for b in "xyzXä"]
    rows = [(" ".join(draw.choice(words, 20, p=draw.dirichlet(np.ones(len(words))))), str(draw.choice(["en", "de"])),
             f"s{draw.integers(0, 6)}") for _ in range(300)]
    rows += [(None, None, None), ("few words", None, "s1"), (None, "en", "silent"), ("x", "one", "only")] + [rows[0]] * 3
    found = source_divergence.divergence(spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, terms int"))
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows)
    assert source_divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
