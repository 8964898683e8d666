"""Each corpus operator over a whole table of a data folder, with production parameters.

Every job takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstat.llm import (decontaminate, exact_dup, host_quality, kd_shards, main_text, near_dup, packing, periodic,
                          personal_data, source_divergence, token_files, url_rules, warc)
from loopstat.llm.tables import read

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and repetition counts of each document, and whether it is kept by its own rules and its host's record."""
    judged = host_quality.judge(read(spark, base_dir, "documents"))
    return judged.select("doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept")


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece, with a checksum of its ids."""
    packed = packing.pack(read(spark, base_dir, "documents"), tokenizer_path(), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to web archives, copies as revisits, and the records read back."""
    return warc.archive(read(spark, base_dir, "pages"), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in each document."""
    found = personal_data.find(read(spark, base_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near duplicates by two-word shingles at a similarity of 0.8."""
    found = near_dup.near_duplicates(read(spark, base_dir, "documents"), shingle_words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read(spark, base_dir, "pages"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the alignment score."""
    return decontaminate.contaminated(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, split along their metadata."""
    placed = kd_shards.shard(read(spark, base_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token ids with coded boundaries, and each one read back."""
    return token_files.store_and_read(read(spark, base_dir, "documents"), tokenizer_path(), end_id=0)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the allow and block rules on every page's url."""
    return url_rules.judge(read(spark, base_dir, "pages"), URL_RULES)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's exact copies, and whether it is the one that stays."""
    return exact_dup.find_copies(read(spark, base_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and checksums of all runs and of the text without them."""
    runs = periodic.periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"),
                        (-F.col("best.col3")).alias("period"),
                        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms typical of each."""
    return source_divergence.divergence(read(spark, base_dir, "documents"))
