"""Personal data in texts: fixed forms first, then identifiers learned from their surroundings.

Emails, IP addresses, card numbers and phone numbers of a plain form are found
by pattern. They are the seeds of a bootstrap:

- the words before a seed are a lexical pattern;
- a pattern is as good as the share of things it introduces that are known identifiers of one kind;
- a thing no form covers is as likely an identifier as the patterns before it are good;
- scores pass back and forth between patterns and things a few times, and things with a high score are reported too.

Everything is made of Spark SQL functions; texts never leave the JVM.
Positions count code points and exclude the end.

Odd input: a null or empty text holds nothing. Repeated rows are all reported.
Very long words and long runs of digits are read once, without backtracking.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstat.llm.tables import written

#: What is searched for each kind, in the order in which kinds are listed. Quantifiers are possessive and a match
#: can only start where a run of its characters does, which finds the same as the plain patterns in one pass.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMS)
#: A character each kind must hold, for a quick first look.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: Words with a digit or at sign, several in a row taken together.
THING = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"
SPAN = "array<struct<kind:int,start:int,end:int>>"

#: Known identifiers a pattern must introduce, and digits an unseen one must have if it holds no at sign or two colons.
MIN_SEEDS, MIN_DIGITS = 5, 6
MIN_SCORE = 0.8
ROUNDS = 3
#: Matches whose running lengths are summed together.
BLOCK = 256


def _running(sizes: Column) -> Column:
    """Running totals of an array, each before its own element; in blocks, so long arrays stay cheap."""
    def totals(some: Column, first: Column) -> Column:
        return F.aggregate(
            some, F.struct(first.cast("int").alias("at"), F.array().cast("array<int>").alias("out")),
            lambda a, x: F.struct((a["at"] + x).cast("int").alias("at"), F.array_append(a["out"], a["at"]).alias("out")),
            lambda a: a["out"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK)))
    firsts = totals(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x)), F.lit(0))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("b"), firsts.alias("f")), lambda z: totals(z["b"], z["f"])))


def _matches(df: DataFrame, text: str, form: str, name: str, wanted: Column) -> DataFrame:
    """Add ``name``: an array of (start, end, match, before) for all matches, where ``before`` is the text since the last."""
    found = F.when(wanted, F.regexp_extract_all(text, F.lit(form), 0))
    df = df.withColumn("_found", F.coalesce(found, F.array().cast("array<string>")))
    df = df.withColumn("_between", F.when(F.size("_found") > 0, F.slice(F.split(text, form, -1), F.lit(1), F.size("_found"))))
    pairs = F.arrays_zip(F.col("_found").alias("match"), F.col("_between").alias("before"))
    df = df.withColumn("_pairs", pairs).withColumn("_starts", F.when(F.size("_found") > 0, _running(
        F.transform("_pairs", lambda p: F.length(p["match"]) + F.length(p["before"])))))
    spans = F.transform(F.arrays_zip(F.col("_pairs").alias("p"), F.col("_starts").alias("s")), lambda z: F.struct(
        (z["s"] + F.length(z["p"]["before"])).alias("start"),
        (z["s"] + F.length(z["p"]["before"]) + F.length(z["p"]["match"])).alias("end"),
        z["p"]["match"].alias("match"), z["p"]["before"].alias("before")))
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    return df.withColumn(name, F.when(F.size("_found") > 0, spans).otherwise(empty)).drop("_found", "_between", "_pairs", "_starts")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of card numbers holds: every second digit from the right counts double, less 9 above 9."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + F.substring(
        F.when(i % 2 == 0, doubled).otherwise(digits), F.length(digits) - i + 1, F.lit(1)).cast("int"))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def base_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``: the spans of all fixed forms, by kind and start. ``text`` must not be null."""
    has_digit = F.col(text).rlike("[0-9]")
    for k, (kind, form) in enumerate(FORMS.items()):
        wanted = F.contains(F.col(text), F.lit(SIGNS[kind])) if SIGNS[kind] else F.lit(True)
        df = _matches(df, text, form, f"_{kind}", wanted if kind == "email" else wanted & has_digit)
        df = df.withColumn(f"_{kind}", F.transform(
            F.filter(f"_{kind}", lambda m: _valid(kind, m["match"])),
            lambda m: F.struct(F.lit(k).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).cast(SPAN))
    return df.withColumn("base", F.concat(*[f"_{k}" for k in KINDS])).drop(*[f"_{k}" for k in KINDS])


def _things(df: DataFrame) -> DataFrame:
    """Add ``things``: words that look like identifiers, the words before them and the kind of seed they start with."""
    df = _matches(df, "text", THING, "things", F.col("text").rlike("[0-9@]"))

    def described(t: Column) -> Column:
        seed = F.filter("base", lambda b: (b["start"] < t["end"]) & (b["end"] > t["start"]))
        last = F.lower(F.regexp_extract(F.right(t["before"], F.lit(80)), r"(\S+)\s*$", 1))
        two = F.lower(F.regexp_extract(F.right(t["before"], F.lit(80)), r"(\S+\s+\S+)\s*$", 1))
        return F.struct("row_key", t["start"].alias("start"), t["end"].alias("end"), F.sha2(t["match"], 256).alias("thing"),
                        ((F.length(_digits(t["match"])) >= MIN_DIGITS) | t["match"].rlike("@|:[^ ]*:")).alias("rich"),
                        F.try_element_at(seed["kind"], F.lit(1)).alias("kind"),
                        F.array_distinct(F.filter(F.array(last, two), lambda p: p != "")).alias("patterns"))

    return df.withColumn("things", F.transform("things", described))


def _learned(things: DataFrame) -> DataFrame:
    """(thing, kind) of the unseen identifiers, by scoring patterns and things in turn."""
    links = things.select("thing", "kind", "rich", F.explode("patterns").alias("pattern")).groupBy("pattern", "thing").agg(
        F.max("kind").alias("kind"), F.max("rich").alias("rich"))
    links = written(links, "pattern-things")
    # patterns with fewer things than that can never introduce enough identifiers
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_SEEDS)
    links = written(links.join(sizes, "pattern"), "pattern-things")
    seeds = links.where("kind IS NOT NULL").select("pattern", "thing", "n", "kind", F.lit(1.0).alias("score"))
    unseen = links.where("kind IS NULL AND rich").select("pattern", "thing", "n")
    scored = seeds
    for _ in range(ROUNDS):
        # identifiers found so far count like seeds, so they can qualify further patterns
        patterns = scored.groupBy("pattern", "n", "kind").agg(
            F.sum("score").alias("good"), F.count_if(F.col("score") >= MIN_SCORE).alias("known")).where(
            F.col("known") >= MIN_SEEDS).select("pattern", "kind", (F.col("good") / (F.col("n") + 1)).alias("quality"))
        likely = unseen.join(patterns, "pattern").groupBy("thing", "kind").agg(F.max("quality").alias("score"))
        likely = written(likely, "likely-things")
        scored = seeds.unionByName(unseen.join(likely, "thing").select("pattern", "thing", "n", "kind", "score"))
    best = likely.groupBy("thing").agg(F.max_by("kind", "score").alias("kind"), F.max("score").alias("score"))
    return best.where(F.col("score") >= MIN_SCORE).select("thing", F.col("kind").alias("learned"))


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``row_key`` (a hash of id and text), ``base`` spans and ``spans``, which adds the learned ones."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    looked = written(_things(base_spans(rows)).select("doc_id", "row_key", "base", "things"), "personal-data")
    things = looked.select(F.explode("things").alias("t")).select("t.*")
    more = things.where("kind IS NULL").join(_learned(things), "thing").groupBy("row_key").agg(F.collect_set(F.struct(
        F.col("learned").alias("kind"), "start", "end")).cast(SPAN).alias("more"))
    found = looked.select("doc_id", "row_key", "base").join(more.withColumnRenamed("row_key", "more_key"),
                                                           F.col("row_key") == F.col("more_key"), "left")
    return found.select("doc_id", "row_key", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", "more"))).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(a: Column, s: Column) -> Column:
        gap = F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                        F.when((s["start"] < a["at"]), a["out"]).otherwise(F.concat(a["out"], gap)).alias("out"))

    return F.aggregate(by_start, start, step, lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text))))


def mask(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str | None = "n_chars") -> DataFrame:
    """All documents with personal data replaced by its kind, as ``[EMAIL]``; ``n_chars`` is brought up to date."""
    found = find(docs, doc_id, text).where(F.size("spans") > 0).groupBy(F.col("row_key").alias("found_key")).agg(
        F.first("spans").alias("found_spans"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    rows = rows.join(written(found, "found-spans"), F.col("row_key") == F.col("found_key"), "left")
    body = F.col("doc")[text]
    clean = F.when(F.col("found_key").isNull(), body).otherwise(_masked(body, F.col("found_spans")))
    rows = rows.select("doc", "found_key", clean.alias("clean"))
    new = {text: F.col("clean")}
    if n_chars in docs.columns:
        new[n_chars] = F.when(F.col("found_key").isNull(), F.col("doc")[n_chars]).otherwise(F.length("clean").cast("long"))
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
