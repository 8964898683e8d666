"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir) and works on everything its
predecessor kept. ``run`` writes each stage's result below the checkpoint
folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopstat.llm import decontaminate, host_quality, near_dup, packing, personal_data
from loopstat.llm.jobs import tokenizer_path
from loopstat.llm.tables import read, written


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of documents and hosts."""
    return host_quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dup.keep_one(docs, shingle_words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.keep_clean(docs, read(spark, base_dir, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_path(), capacity=1024, end_id=2)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("privacy", privacy),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
