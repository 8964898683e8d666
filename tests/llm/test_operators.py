"""Each corpus operator against a brute-force version or an exact round trip, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loopstat.llm import (components, decontaminate, elias_fano, host_quality, html_blocks, jobs, kd_shards, main_text, near_dup,
                          packing, personal_data, token_files, url_rules, warc)
from loopstat.llm.tokens import WordEncoder, word_encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string"


def sentence(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("abdeghiklmnorstu"), 6)) for _ in range(n)]


def documents(spark, texts: list, ids: list | None = None):
    """Documents with an extra column whose name operators also use inside."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "en", f"s{k % 2}", len(t or ""), "x") for k, (i, t) in enumerate(zip(ids, texts))], COLUMNS)


ODD = [None, "", " \n\t ", "one", "one", "é" * 5000, "Two  words", "two words", "a\n\na\nb c\x0bd\x1ce", "<|endoftext|> 1"]


def test_measures_match_a_plain_count(spark):
    texts = [*ODD, " ".join(sentence(1, 80)), " ".join(sentence(2, 20) * 4), "x y z\nx y z\n" * 30]
    rows = host_quality.judge(documents(spark, texts)).select("doc.text", "m.*", "base_failed", "kept").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, lines = WORD.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)


def test_a_filter_on_a_python_result_does_not_compute_it_again(spark):
    docs = documents(spark, [*ODD, " ".join(sentence(1, 80))])
    scored = docs.withColumn("score", decontaminate.alignment_score("key", "text")).where("score >= 0.4")
    for df in (host_quality.keep_good(docs), scored):
        assert df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_a_bad_host_takes_its_documents_along_but_a_tiny_one_does_not(spark):
    good, bad = " ".join(sentence(3, 90)), "too short"
    rows = [(0, good, "spam")] + [(i, bad, "spam") for i in range(1, 300)] + [(i, good, "fine") for i in range(300, 900)]
    rows += [(900, bad, "tiny"), (901, good, None)]
    kept = host_quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    ids = {r.doc_id for r in kept.collect()}
    assert ids == set(range(300, 900)) | {901}


def near(spark, texts, n, ids=None):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(documents(spark, texts, ids), shingle_words=n).collect()}


def test_groups_match_all_pairs(spark):
    base, texts = sentence(4, 200), [*ODD]
    for k in range(40):  # copies with more and more edits, in chains and near the threshold
        draw = np.random.default_rng(k)
        own = list(base)
        for at in draw.integers(0, 200, k):
            own[at] = f"w{k}-{at}"
        texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower() if (t or "").isascii() else t)
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert near(spark, texts, 2) == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_edited_copies_are_not_compared_with_all_other_copies(spark, monkeypatch):
    texts, pairs, copies = [], [], 120
    for group in range(4):
        base = sentence(100 + group, 300)
        texts.append(" ".join(base))
        for k in range(copies):  # each is similar enough to the original, but not to other copies
            at = k * 7 % 280
            texts.append(" ".join(base[:at] + sentence(1000 * (group + 1) + k, 18) + base[at + 18:]))
    confirmed = near_dup._confirmed
    monkeypatch.setattr(near_dup, "_confirmed", lambda found, *rest: pairs.append(found.count()) or confirmed(found, *rest))
    assert {i: c for i, (_, c) in near(spark, texts, 5).items()} == {i: i - i % (copies + 1) for i in range(len(texts))}
    assert sum(pairs) < 10 * len(texts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(sentence(5, 50))
    docs = documents(spark, [text, text, text.upper(), "other words here", None, None], [7, 7, 3, 9, 1, 2])
    kept = near_dup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 9]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (100, 90), (5, 5)], "u long, v long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_edited_benchmark_passages_are_found(spark):
    item, other = sentence(6, 40), sentence(7, 40)
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    del edited[20]
    texts = [" ".join(sentence(8, 300) + edited + sentence(9, 300)), " ".join(sentence(10, 600)), " ".join(item[:8]), *ODD]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "two words")], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)]
    assert decontaminate.keep_clean(docs, items).count() == len(texts) - 1


def test_passages_are_found_by_whatever_triples_edits_left(spark):
    # made-up edits; the untouched copy of the half passage's item must not draw its seeds away
    item, short = sentence(12, 40), sentence(13, 5)
    sixth = [w if i % 6 else f"changed{i}" for i, w in enumerate(item)]
    around = [sentence(14, 100), sentence(15, 100)]
    texts = [" ".join(around[0] + part + around[1]) for part in (sixth, item[:20], item, short[:3], short[:2])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, "only three words")], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, [*texts, "here are only three words"]), items).collect()
    assert {(r.doc_id, r.item_id): (round(r.score, 2), r.word) for r in found} == {
        (0, 1): (0.75, 101), (1, 1): (0.5, 100), (2, 1): (1.0, 100), (3, 2): (0.6, 100), (5, 3): (1.0, 2)}


def test_alignment_matches_the_textbook_table():
    draw = np.random.default_rng(11)
    item, passage = draw.integers(1, 5, 12).astype(np.uint64), draw.integers(1, 5, 30).astype(np.uint64)
    table = np.zeros((13, 31), int)
    for i, j in itertools.product(range(1, 13), range(1, 31)):
        same = decontaminate.MATCH if item[i - 1] == passage[j - 1] else decontaminate.MISMATCH
        table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
    assert decontaminate.align(item, passage[None])[0] == table.max()


def test_personal_data_of_fixed_forms(spark):
    # made-up contact data
    texts = ["mail a.b@c-d.org, x@y.z_q@r.s", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255", "é4111 1111 1111 1111 +1 (274) 555-9629)",
             "1 2 3 4 " * 3000, "+1" + "(" * 5000, "a" * 20000 + "@", *ODD]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, m):
        d = [int(c) for c in re.sub("[^0-9]", "", m)]
        if kind == "ip":
            return max(map(int, m.split("."))) <= 255
        if kind == "card":
            return 16 <= len(d) <= 19 and sum(d[-1::-2]) % 10 == -sum(x * 2 - 9 * (x > 4) for x in d[-2::-2]) % 10
        return kind == "email" or 8 <= len(d) <= 15

    docs = documents(spark, texts)
    for r in personal_data.find(docs).select("doc_id", personal_data.as_text(F.col("base")).alias("base")).collect():
        text = texts[r.doc_id] or ""
        assert r.base == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() if k != "email" or len(text) < 9999
                                  for m in re.finditer(p, text) if valid(k, m[0]))
    masked = {r.doc_id: r for r in personal_data.mask(docs).collect()}
    assert masked[0].text == "mail [EMAIL], [EMAIL][EMAIL]" and masked[0].n_chars == len(masked[0].text)
    assert masked[2].text == "é[CARD] [PHONE])" and masked[6].text is None and masked[12].text == "Two  words"


def test_unseen_identifiers_are_learned_from_their_context(spark):
    # made-up addresses; the last one has a form of its own
    texts = [f"{' '.join(sentence(i, 5))} reach me: user{i}@mail{i}.example.org today" for i in range(40)]
    texts += ["then reach me: user123456@localhost today", "in chapter 1234567 of it"]
    found = {r.doc_id: r for r in personal_data.find(documents(spark, texts)).collect()}
    assert [(s.kind, texts[40][s.start:s.end]) for s in found[40].spans] == [(0, "user123456@localhost")]
    assert found[41].spans == [] and len(found[0].spans) == 1


def test_unseen_identifiers_may_have_few_digits(spark):
    # made-up addresses
    texts = [f"{' '.join(sentence(i, 5))} reach me: user{i}@mail{i}.example.org today" for i in range(40)]
    texts += [f"{' '.join(sentence(i, 5))} my host: 10.0.0.{i} today" for i in range(40)]
    texts += ["then reach me: anna@intranet today", "and my host: fe80::1 today", "some anna@home and 1::2 too", "my host: 12 today"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in personal_data.find(documents(spark, texts)).collect()}
    assert [found[i] for i in range(80, 84)] == [[(0, "anna@intranet")], [(1, "fe80::1")], [], []]


def test_learned_identifiers_qualify_further_patterns(spark):
    # made-up numbers: local ones follow both words, the last one only the word that no plain form follows
    texts = [f"{' '.join(sentence(i, 5))} phone: +1 555 0100{i:03} today" for i in range(60)]
    texts += [f"{' '.join(sentence(100 + i, 5))} {word} 5550{i:03} today" for i in range(10) for word in ("phone:", "fax:")]
    texts += ["then fax: 5559999 today", "in chapter 5558888 of it"]
    found = {r.doc_id: r.spans for r in personal_data.find(documents(spark, texts)).collect()}
    assert [(s.kind, texts[80][s.start:s.end]) for s in found[80]] == [(3, "5559999")] and found[81] == []


def test_words_encode_like_whole_texts():
    path = jobs.tokenizer_path()
    texts = [t or "" for t in ODD] + ["a \n b", "x\x1c y", ".\x1c.", "a\xa0 b", "it's  ok's", "a\t b\n", "tail ", "  lead", "é  z. Z!"]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert word_encoder(path).encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_a_word_is_learned_once_whatever_punctuation_follows():
    path, words = jobs.tokenizer_path(), [*sentence(5, 50), "largeté", "мирож"]
    encoder = WordEncoder(path)
    texts = ["".join(f" {w}{mark}" for w in words) for mark in ("", ",", ".", "!?", "'s")]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]
    assert sum(len(m.keys) for m in encoder.memories) == len(words) + 4


def test_words_are_cut_only_where_the_tokenizer_cuts():
    path, draw = jobs.tokenizer_path(), np.random.default_rng(6)
    parts = ["a", "re", "s", "'", "'s", ".", "-", "7", " ", "\n", "\t", "\x1c", "é", "×", "÷", "ж", "中", "\u0301", "\xa0", "<|endoftext|>", "<|"]
    texts = ["".join(draw.choice(parts, 20)) for _ in range(3000)]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert WordEncoder(path).encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_packing_is_complete_and_tight(spark):
    texts = [*ODD, *[" ".join(sentence(i, 10 + 37 * i % 600)) for i in range(60)]]
    pieces = packing.pack(documents(spark, texts), jobs.tokenizer_path(), capacity=256).toPandas()
    whole = Tokenizer.from_file(jobs.tokenizer_path()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        assert b"".join(own.ids) == np.array([*whole[doc_id].ids, 2], "<u4").tobytes()
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and set(own.length[1:]) <= {256}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert pieces.sequence_id.nunique() <= 1.03 * pieces.length.sum() / 256 + 1


@pytest.mark.parametrize("values", [[], [5], [3, 3, 3], range(1000), np.sort(np.random.default_rng(1).integers(-2**62, 2**62, 3000))])
def test_ascending_numbers_round_trip(values):
    values = np.array(values, np.int64)
    reader = elias_fano.Reader(elias_fano.encode(values))
    assert (reader.slice(0, len(values)) == values).all()
    assert [reader.select(i) for i in range(0, len(values), 97)] == values[::97].tolist()


def test_token_files_round_trip(spark):
    ids = [5, None, 5, -3, 10**12, 1, 2, 3, 4, None]
    rows = token_files.store_and_read(documents(spark, ODD, ids), jobs.tokenizer_path()).orderBy("start").collect()
    whole = Tokenizer.from_file(jobs.tokenizer_path()).encode_batch([t or "" for t in ODD], add_special_tokens=False)
    sums = [zlib.crc32(np.array([*e.ids, 0], "<u4").tobytes()) for e in whole]
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: (i is not None, i))
    assert sorted((str(r.doc_id), r.ids_crc32) for r in rows) == sorted(zip(map(str, ids), sums))
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows[:-1])]


def test_archives_store_a_payload_once(spark):
    long, short = "<p>é</p>" * 20, "<p>same</p>"
    pages = [(3, "http://a/\r\nX: 1", long), (1, "http://b/", long), (2, None, long), (1, "http://b/", long), (4, "u", short),
             (5, "u", short), (6, "u", None), (None, "u", long)]
    rows = warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = sorted(((r.page_id or 99, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows), key=str)
    kinds = {3: ("revisit", 1), 2: ("revisit", 1), 99: ("revisit", 1)}
    want = sorted(((i or 99, *kinds.get(i or 99, ("response", None)), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest())
                   for i, _, h in pages), key=str)
    assert got == want
    assert all(r.payload == (dict((p[0], p[2]) for p in pages)[r.page_id] or "").encode() for r in rows if r.record_type == "response")


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title><script>var a = "</p><p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n text<br>here<p>Second &lt;p&gt;
      <aside>Read more</aside><form><input> Sign up</form></article><section id="comments"><p>Nice article, thanks a lot for it</p></section>
      <footer>&copy; me</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>only</nav>"), (5, "u", "<p a='")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract(pages).collect()}
    assert found[1].text == "A & B\n\nFirst bold text here\n\nSecond <p>"
    assert [found[i].text for i in (2, 3, 4, 5)] == [""] * 4 and found[1].n_chars == len(found[1].text)


def test_scripts_end_at_their_own_closing_tag():
    page = """<title>a <b</title><p>One<script>for(i=0;i<n;i++){f(i)}</script><p>Two<svg><style>a<b</STYLE ></svg><p>Three
      <textarea><!-- </textarea><p>Four<script>if(a<b) "</p><p>no"; """
    assert [b[0] for b in html_blocks.blocks(page)] == ["One", "Two", "Three", "Four"]


def test_names_and_forms_around_an_article_do_not_hide_it(spark):
    long = [" ".join(sentence(20 + i, 40)) for i in range(3)]
    article = f"<article><h1 class='page-header'>The title</h1><p>{long[0]}<p>{long[1]}</article>"
    menu = "<nav><a href=/>Home</a></nav><div class=sidebar><p>Some words on the side</div>"
    pages = [f"<div class='content with-sidebar'>{article}{menu}</div>", f"<form id=page>{menu}{article}</form>",
             f"<div class=sidebar>{article}</div>{menu}", f"<form><div><p>{long[0]}<p>{long[1]}</div>{menu}</form>",
             f"{article}<form><p>{long[2]}</form><div id=comments><article class=comment-body><p>{long[2]}</article></div>"]
    pages = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n\n") for r in main_text.extract(pages).collect()}
    assert found == {i: (["The title"] if i != 3 else []) + long[:2] for i in range(5)}


def test_main_text_of_pages_without_article_elements(spark):
    words = sentence(24, 200)
    long = [" ".join(words[i:i + 40]) for i in (0, 40, 80)]
    linked = f"{' '.join(words[120:135])} <a href=/x>{' '.join(words[135:141])}</a>"
    body = ["A short title", long[0], "Subheading", linked, long[1], "One short paragraph of text.", "Another heading", long[2], "The last words of it."]
    menu = "".join(f"<li><a href=/{i}>Menu entry {i}</a>" for i in range(5))
    page = f"<ul>{menu}</ul><div>{''.join(f'<div>{b}</div>' for b in body)}</div><ul>{menu}</ul><div>Imprint</div>"
    found = main_text.extract(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert found.text.split("\n\n") == [re.sub("<.*?>", "", b) for b in body]


def test_held_out_blocks_are_classified(spark):
    lines = main_text.LABELLED.splitlines()
    model = main_text.train(spark, "\n".join(x for i, x in enumerate(lines) if i % 4))
    held = [[float(x) for x in line.split()] for line in lines[::4]]
    table = spark.createDataFrame(held, [*main_text.FEATURES, "label"]).select(F.struct(*main_text.FEATURES).alias("b"), "label")
    right = [r.main == (r.label == 1) for r in table.select(main_text.as_condition(model, F.col("b")).alias("main"), "label").collect()]
    assert sum(right) >= 0.8 * len(right)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [" ".join(sentence(i % 900, 5 + i % 90)) for i in range(2000)]
    rows = kd_shards.shard(documents(spark, [*texts, *ODD]), shards=5).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) + len(ODD) and len(sizes) == 5 and sizes.max() <= 1.02 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    hot = kd_shards.shard(documents(spark, ["same text"] * 3000 + texts[:500]), shards=4).toPandas()
    assert hot.groupby("shard")["size"].sum().max() <= 1.05 * hot["size"].sum() / 4


def test_the_longest_url_rule_wins(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "example.org/en/12/a")]
    urls = ["http://www.Example.org/es/x?y", "http://example.org/en/15", "http://example.org/en/12/ab", "http://b.org", "http://b.org/",
            "http://notexample.com/es/", "no url", None, "http://example.org/es", "x://example.org#/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    want = ["example.org/es/", "example.org/en/1", "example.org/en/12/a", None, "org/", None, None, None, "org/", None]
    for limit in (url_rules.MAX_TRIE_CHARS, 0):  # the trie, and the join that replaces it for long lists
        found = url_rules.judge(pages, rules, max_trie_chars=limit).orderBy("page_id").collect()
        assert [r.rule for r in found] == want
        assert [r.verdict for r in found][:4] == ["block", "block", "allow", "allow"]


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [None]).limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.fspath(jobs.tokenizer_path())
    for result in (host_quality.keep_good(docs), near_dup.keep_one(docs), decontaminate.keep_clean(docs, items), personal_data.mask(docs),
                   packing.pack(docs, path), token_files.store_and_read(docs, path), kd_shards.shard(docs), warc.archive(pages),
                   main_text.extract(pages), url_rules.judge(pages, [("allow", "org/")])):
        assert result.count() == 0


def test_furniture_is_told_by_its_compound_names(spark):
    # made-up page parts, each longer than many an article
    words = {name: " ".join([name, *sentence(k, 40)]) for k, name in enumerate(
        ["slot", "advert", "comment", "reply", "signup", "cookies", "footer", "first", "second", "item"])}
    parts = f"""<p>{words['first']}</p><div class="ad-slot">{words['slot']}</div><p class="advertisement">{words['advert']}
        <ol class="comment-list"><li class="comment">{words['comment']}<li class="comment"><p>{words['reply']}</p></li></ol>
        <section class="newsletter-signup">{words['signup']}</section><div class="cookie-bar">{words['cookies']}</div>
        <ul><li class="comment">{words['reply']}<ul><li>{words['reply']}</li></ul>{words['reply']}</li><li>{words['item']}</li></ul>
        <p>{words['second']}</p><div class="site-footer">{words['footer']}</div>"""
    pages = [f"<article>{parts}</article>", f"<body class='has-cookie-bar'><div class='content with-sidebar'>{parts}</div>"]
    found = main_text.extract(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    assert [r.text.split("\n\n") for r in found.orderBy("page_id").collect()] == [[words[x] for x in ("first", "item", "second")]] * 2


def test_long_items_and_separators_inside_words_do_not_hide_copies(spark):
    long, short = sentence(20, 5000), sentence(21, 40)
    texts = [" ".join(long), "a\x1cb " * 300 + " ".join(short), " ".join(sentence(22, 400))]
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id): (r.score, r.word) for r in found} == {(0, 1): (1.0, 0), (1, 2): (1.0, 300)}
