"""CSV files whose columns nobody has declared: types found from every field, typed tables and column profiles.

All fields are first brought down to the distinct values of each column, with a
partial count in every task, and only those are tested for their type. A value
that stands in the last line alone still decides, and one very frequent value
costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat.sources.files import read_csv_text, typed_column

INTEGER = r"^-?[0-9]+\z"
DOUBLE = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}([0-9]{2})?\z"

PROFILE = "table_name string, column_name string, value_type string, row_count long, filled long, distinct_values long"


def _instant(value: str) -> Column:
    """The instant that a text of exactly that form names. A plain cast reads it, many times faster than a format pattern."""
    return F.when(F.col(value).rlike(TIMESTAMP), F.col(value).try_cast("timestamp"))


def column_profiles(fields: DataFrame) -> DataFrame:
    """One row per column of a table of text fields, whatever the order of rows and columns.

    ``value_type`` is the first of integer, double, timestamp and string that
    fits every filled field, and string when none is filled. Only an empty or
    null field is unfilled; white space is content. ``distinct_values`` compares
    text exactly and times as instants. ``fits_long`` tells whether every filled
    field is a whole number that a long can hold.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias("value"))
                      for i, c in enumerate(fields.columns)])
    values = fields.select(F.inline(cells)).groupBy("position", "value").agg(F.count("*").alias("n"))
    typed = values.select("position", "value", "n", _instant("value").alias("instant"))
    no_instant = F.col("instant").isNull()
    instants = typed.groupBy("position", "instant", F.when(no_instant, F.col("value")).alias("text")).agg(
        F.sum("n").alias("n"), F.count("value").alias("values"), F.min(no_instant & F.col("value").rlike(INTEGER)).alias("integer"),
        F.min(no_instant & F.col("value").rlike(DOUBLE)).alias("double"), F.min(F.col("value").try_cast("long").isNotNull()).alias("fits_long"))
    is_filled = F.col("values") > 0
    columns = instants.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(is_filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.sum("values").alias("texts"), F.count_if(is_filled).alias("instants"), F.min("integer").alias("integer"),
        F.min("double").alias("double"), F.min(F.when(is_filled, F.col("instant").isNotNull())).alias("timestamp"),
        F.min(F.when(is_filled, F.col("fits_long"))).alias("fits_long"))
    kind = F.when(F.col("integer"), "integer").when(F.col("double"), "double").when(F.col("timestamp"), "timestamp").otherwise("string")
    name = F.element_at(F.array(*[F.lit(c) for c in fields.columns]), F.col("position") + 1)
    return columns.select("position", name.alias("column_name"), kind.alias("value_type"), "row_count", "filled", F.when(
        F.col("timestamp"), F.col("instants")).otherwise(F.col("texts")).alias("distinct_values"), "fits_long")


def _stored_type(profile) -> T.DataType:
    """Whole numbers too long for a long are stored as text, so no digit is lost."""
    if profile["value_type"] == "integer":
        return T.LongType() if profile["fits_long"] else T.StringType()
    return {"double": T.DoubleType(), "timestamp": T.TimestampType(), "string": T.StringType()}[profile["value_type"]]


def load_tables(spark: SparkSession, csv_paths: dict[str, str], out_root: str) -> DataFrame:
    """Write each CSV source as a typed Parquet table below ``out_root`` and return the profiles of all columns.

    Names and types come from the files alone. Lines with a wrong number of
    fields go to ``<out_root>/_quarantine/<name>`` and don't count. A source
    with a header alone gives a table without rows and no profile of it counts
    any; its columns are text. Fails if a table is already there.

    A source is read once for its types and once for its table, and a third
    time only if the first reading met lines to set aside.
    """
    found = []
    for name, path in csv_paths.items():
        text = read_csv_text(spark, path, multi_line=True)
        columns = [c for c in text.columns if c != "_line"]
        fields = [F.col(f"`{c}`") for c in columns]
        complete, faulty = F.col("_line").isNull(), text.where(F.col("_line").isNotNull())
        counts = Observation()
        rows = text.observe(counts, F.count("_line").alias("faulty")).where(complete).select(*fields)
        seen = {r["column_name"]: r.asDict() for r in column_profiles(rows).collect()}
        if seen and counts.get["faulty"] == 0:  # without any complete line, Spark may leave out the count
            faulty = faulty.limit(0)
        empty = {"value_type": "string", "row_count": 0, "filled": 0, "distinct_values": 0}
        profiles = [seen.get(c, empty) for c in columns]
        schema = T.StructType([T.StructField(c, _stored_type(p)) for c, p in zip(columns, profiles)])
        faulty.select(*fields, F.lit("line").alias("failed_columns"), F.col("_line").alias("raw_line")).write.mode(
            "errorifexists").option("header", True).csv(f"{out_root}/_quarantine/{name}")
        # every field was found to fit its column's type, so no line can fail here
        text.where(complete).select(*[typed_column(f.name, f.dataType, None).alias(f.name) for f in schema.fields]).write.mode(
            "errorifexists").parquet(f"{out_root}/{name}")
        found += [(name, c, p["value_type"], p["row_count"], p["filled"], p["distinct_values"]) for c, p in zip(columns, profiles)]
    return spark.createDataFrame(found, PROFILE)
