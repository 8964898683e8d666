"""Publishing derived tables as immutable versions with a commit log.

Plain Parquet folders cannot be replaced atomically or updated in place, so a
table is a root folder holding one sub-folder per version plus ``_commits``, an
append-only Parquet log. A version becomes visible only when its commit row
is written, after Spark's own job commit of the data; a job that stops
half-way leaves an uncommitted folder that readers never see. Earlier
versions stay readable. The log is a few rows per run, so resolving the
latest version reads a tiny table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def new_version_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a published table (empty when nothing is published)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))
    except Exception as exc:  # a table that was never published has no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None, run_id: str | None = None,
            fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    Returns the version's folder. The data is written first into a fresh
    folder; the commit row that makes it current is appended afterwards.
    """
    spark = df.sparkSession
    version = new_version_id()
    path = f"{root.rstrip('/')}/versions/{version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rows = spark.read.format(fmt).options(**(options or {})).load(path).count()
    record = spark.createDataFrame(
        [(version, path, run_id, rows, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_commits_path(root))
    return path


def latest(spark: SparkSession, root: str) -> dict | None:
    """The newest commit row as a dict, or None when the table has no version."""
    row = commits(spark, root).orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def committed_run(spark: SparkSession, root: str, run_id: str) -> dict | None:
    """The commit row written by ``run_id``, if that run already published this table."""
    row = (commits(spark, root).where(F.col("run_id") == F.lit(run_id))
           .orderBy(F.col("version").desc()).limit(1).collect())
    return row[0].asDict() if row else None


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the current version of a published table."""
    head = latest(spark, root)
    if head is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(head["path"])


def read_version(spark: SparkSession, root: str, version: str, fmt: str = "parquet") -> DataFrame:
    """Read one earlier version of a published table."""
    row = commits(spark, root).where(F.col("version") == F.lit(version)).limit(1).collect()
    if not row:
        raise FileNotFoundError(f"version {version} is not committed under {root}")
    return spark.read.format(fmt).load(row[0]["path"])
