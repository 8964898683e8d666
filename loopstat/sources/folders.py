"""Looking at and removing folders through Spark's own file systems, so any storage Spark can open will do."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none when it does not exist."""
    fs, where = _opened(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _opened(spark, path)
    return fs.exists(where)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder and what it holds. Callers pass only folders that they made themselves in the same run."""
    fs, where = _opened(spark, path)
    fs.delete(where, True)
