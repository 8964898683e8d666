"""The bucket table grown by one batch for every UTC date on which readings arrived, with its latest states kept.

A batch adds its sums to the buckets it meets and rewrites only their dates, so
its cost depends on what arrived, not on how many batches came before. Each
stored bucket also holds the batch that first brought it (``added_on``) and the
last one that had readings for it (``changed_on``). What a batch added and
changed can so be told from its own version, after earlier ones are gone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat import schemas
from loopstat.functions.timecols import to_instant, utc_date
from loopstat.operators.rollup import aggregate_buckets, station_readings, with_bucket_date
from loopstat.sources import partitions

VERSIONED_BUCKETS = T.StructType(schemas.BUCKETS.fields + [
    T.StructField(name, T.DateType()) for name in ("bucket_date", "added_on", "changed_on")])

_RECEIVED = "received-on-"


def _batch_dates(spark: SparkSession, root: str) -> DataFrame:
    """The applied batches: ``version`` and ``batch_date``."""
    ours = partitions.log(spark, root).where(F.col("run_id").startswith(_RECEIVED))
    return ours.select("version", F.substring("run_id", len(_RECEIVED) + 1, 10).cast("date").alias("batch_date")).distinct()


def _merged(current: DataFrame, delta: DataFrame) -> DataFrame:
    both = current.unionByName(delta).groupBy("stationid", "startdate").agg(
        F.first("enddate").alias("enddate"), *[F.sum(c).alias(c) for c in schemas.MEASURES], F.first("bucket_date").alias("bucket_date"),
        F.min("added_on").alias("added_on"), F.max("changed_on").alias("changed_on"))
    return both.select(*[F.col(f.name).cast(f.dataType) for f in VERSIONED_BUCKETS.fields])


def apply_arrivals(readings: DataFrame, detectors: DataFrame, root: str, keep: int = partitions.KEPT_VERSIONS) -> None:
    """Apply every batch that the table under ``root`` lacks, in the order of arrival dates.

    After a batch the table equals the rollup of all readings received until
    the end of its date. An arrival date must be complete when it is applied.
    Batches up to the latest applied one are skipped, so a rerun changes
    nothing and a stopped run goes on where it ended. The latest ``keep``
    versions stay readable. Readings without an arrival time are in no batch.

    Of a long backlog, the batches whose versions would be removed again at once
    are applied together, so a first load is one rollup and ``keep`` batches.
    """
    spark = readings.sparkSession
    reached = _batch_dates(spark, root).agg(F.max("batch_date")).first()[0]
    waiting = readings.where(F.col("received_at").isNotNull())
    if reached is not None:
        waiting = waiting.where(F.col("received_at") >= F.lit(to_instant(reached + dt.timedelta(days=1), "UTC")))
    touched = waiting.groupBy(utc_date("received_at").alias("day")).agg(F.collect_set(utc_date("starttime")).alias("dates"))
    dates = dict(touched.collect())
    days = sorted(dates)
    steps = [days[:-keep], *([day] for day in days[-keep:])]
    for step in filter(None, steps):
        day = step[-1]
        lo, hi = to_instant(step[0], "UTC"), to_instant(day + dt.timedelta(days=1), "UTC")
        new = readings.where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        delta = with_bucket_date(aggregate_buckets(station_readings(new, detectors))).withColumns(
            {"added_on": F.lit(day), "changed_on": F.lit(day)})
        current = partitions.read(spark, root, VERSIONED_BUCKETS, only=sorted(set().union(*(dates[d] for d in step))))
        partitions.write_dates(_merged(current, delta), root, "bucket_date", run_id=f"{_RECEIVED}{day}", keep=keep)


def read_version(spark: SparkSession, root: str, batch_date: dt.date, keep: int = partitions.KEPT_VERSIONS) -> DataFrame:
    """The buckets as they stood after the batch of one arrival date, which must be among the latest ``keep``."""
    version = _batch_dates(spark, root).where(F.col("batch_date") == F.lit(batch_date)).agg(F.max("version")).first()[0]
    kept = partitions.versions(spark, root, keep)
    if version not in kept:
        raise LookupError(f"no version of {batch_date} is kept under {root}")
    return partitions.read_folders(spark, kept[version], VERSIONED_BUCKETS).select(*schemas.BUCKET_COLUMNS)


def version_report(spark: SparkSession, root: str, keep: int = partitions.KEPT_VERSIONS) -> DataFrame:
    """One row per readable version: its buckets and vehicles, and the buckets its batch added and changed.

    Versions share the folders of the dates that did not change between them;
    each folder is read once and its sums are given to all its versions.
    """
    kept = partitions.versions(spark, root, keep)
    uses = spark.createDataFrame([(version, path.split("/")[-2], date) for version, state in kept.items()
                                  for date, paths in state.items() for path in paths],
                                 "version string, written_in string, bucket_date date")
    shown = _batch_dates(spark, root).where(F.col("version").isin(list(kept)))
    shown = shown.groupBy("version").agg(F.max("batch_date").alias("batch_date"))
    paths = sorted({path for state in kept.values() for of_date in state.values() for path in of_date})
    stored = (spark.read.schema(VERSIONED_BUCKETS).parquet(*paths) if paths else spark.createDataFrame([], VERSIONED_BUCKETS).withColumn(
        "_metadata", F.struct(F.lit("").alias("file_path"))))
    written_in = F.regexp_extract("_metadata.file_path", f"/data/([^/]+)/{partitions.DIR_COLUMN}=", 1)
    sums = stored.groupBy(written_in.alias("written_in"), "bucket_date", "added_on", "changed_on").agg(
        F.count("*").alias("buckets"), F.sum("total_volume").alias("volume"))
    now = F.col("changed_on") == F.col("batch_date")
    added = F.col("added_on") == F.col("batch_date")

    def total(column: str, where=F.lit(True)):
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0)).cast("long")

    return shown.join(uses, "version", "left").join(sums, ["written_in", "bucket_date"], "left").groupBy("batch_date").agg(
        total("buckets").alias("buckets"), total("volume").alias("volume"), total("buckets", added).alias("added"),
        total("buckets", now & ~added).alias("changed"))
