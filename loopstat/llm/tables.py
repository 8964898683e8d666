"""Reading corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from loopstat.session import scratch_path

KINDS = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
         "binary": T.BinaryType(), "boolean": T.BooleanType(), "longs": T.ArrayType(T.LongType())}


def schema(columns: str) -> T.StructType:
    """A schema from text like ``"doc_id long, text string"``, also before any session exists."""
    return T.StructType([T.StructField(name, KINDS[kind]) for name, kind in map(str.split, columns.split(","))])


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the checkpoint folder and read back.

    Later steps then read finished files instead of repeating the work, also
    after an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_each(files: DataFrame) -> DataFrame:
    """A list of files dealt out to as many tasks, however short the list is."""
    return files.repartition(max(1, files.count()))
