"""CSV input and output, and the date-partitioned bucket store.

CSV files are read with every column as text under the names in the file's
header, then cast to the declared types by name, so a file with its columns
in another order still binds correctly. Lines whose fields do not parse go
to a quarantine folder. Exports carry the UTC offset in every timestamp, so
an instant reads back the same whatever the reader's zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat import schemas
from loopstat.functions.timecols import to_instant, utc_date
from loopstat.operators.quality import clean_readings, latest_reading_dedup
from loopstat.operators.rollup import aggregate_buckets, bucket_rollup, station_readings, with_bucket_date
from loopstat.sources import partitions

OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssx"
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def typed_column(col: str, dtype: T.DataType, timestamp_format: str | None) -> Column:
    """A text column as ``dtype``; null where it does not parse."""
    raw = F.col(f"`{col}`")
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(raw, F.lit(timestamp_format)) if timestamp_format else raw.try_cast("timestamp")
    return raw.try_cast(dtype)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Header CSV files with every column as text; ``_line`` holds lines with a wrong number of fields."""
    header = spark.read.option("header", True).option("inferSchema", False).option("multiLine", multi_line).csv(path).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_line"]])
    return (spark.read.schema(text).option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_line").option("multiLine", multi_line).csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, timestamp_format: str | None = None,
                   quarantine_path: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read header CSV files into ``schema``, binding columns by header name.

    Empty fields become null. A line with too few or too many fields, or with
    a non-empty field that does not parse as its declared type, is left out
    and, when ``quarantine_path`` is given, written there as text with the
    failing column names (``line`` for a wrong number of fields, with the
    line itself in ``raw_line``). All files of a folder must have the same
    header; the read fails when one differs, so no value lands in another column.
    """
    raw = read_csv_text(spark, path, multi_line)
    header = [c for c in raw.columns if c != "_line"]
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    typed = {f.name: typed_column(f.name, f.dataType, timestamp_format) for f in schema.fields}
    failed = [F.when(F.col(f"`{n}`").isNotNull() & (F.trim(F.col(f"`{n}`")) != "") & expr.isNull(), F.lit(n))
              for n, expr in typed.items()]
    checked = raw.withColumn("_failed", F.when(F.col("_line").isNotNull(), "line").otherwise(F.concat_ws(",", *failed)))
    if quarantine_path:
        bad = checked.where(F.col("_failed") != "")
        bad.select(*[F.col(f"`{c}`") for c in header], F.col("_failed").alias("failed_columns"),
                   F.col("_line").alias("raw_line")).write.mode("errorifexists").option("header", True).csv(quarantine_path)
    good = checked.where(F.col("_failed") == "")
    return good.select(*[typed[f.name].alias(f.name) for f in schema.fields])


READINGS_CSV = T.StructType([schemas.READINGS[c] for c in ("detectorid", "starttime", "volume", "speed")])


def read_readings_csv(spark: SparkSession, path: str, quarantine_path: str | None = None,
                      timestamp_format: str = OFFSET_TIMESTAMP_FORMAT) -> DataFrame:
    """Raw readings from CSV with local-offset timestamps (``2026-11-01 01:30:00-08``)."""
    return read_csv_table(spark, path, READINGS_CSV, timestamp_format, quarantine_path)


def read_detectors_csv(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    return read_csv_table(spark, path, schemas.DETECTORS, None, quarantine_path)


def read_stations_csv(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    return read_csv_table(spark, path, schemas.STATIONS, None, quarantine_path)


def read_highways_csv(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    return read_csv_table(spark, path, schemas.HIGHWAYS, None, quarantine_path)


# Text is written exactly: Spark's CSV writer trims white space unless told not to.
EXPORT_OPTIONS = {"header": True, "timestampFormat": EXPORT_TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": False,
                  "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with a header into a new folder; fails if the folder exists."""
    df.write.mode("errorifexists").options(**EXPORT_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back into ``schema``."""
    return read_csv_table(spark, path, schema, EXPORT_TIMESTAMP_FORMAT, multi_line=True)


STORED_BUCKETS = T.StructType(schemas.BUCKETS.fields + [T.StructField("bucket_date", T.DateType())])


def publish_buckets(buckets: DataFrame, root: str, run_id: str | None = None,
                    check: Callable[[DataFrame], None] | None = None) -> str:
    """Store a full rebuild of the buckets by the UTC date of ``startdate``, replacing the whole stored table.

    Dates that no longer have buckets become empty. ``check`` gets the written
    buckets before they become current; if it raises, the earlier table stays.
    """
    return partitions.write_dates(with_bucket_date(buckets), root, "bucket_date", run_id,
                                  clear=partitions.dates(buckets.sparkSession, root), check=check)


def read_bucket_range(spark: SparkSession, root: str, lo, hi) -> DataFrame:
    """Buckets of the stored table with ``startdate >= lo`` and ``enddate < hi``.

    Only the folders of the UTC dates from ``lo`` to ``hi`` are opened; a
    bucket ending before ``hi`` starts on or before ``hi``'s date.
    """
    lo_i, hi_i = to_instant(lo, "UTC"), to_instant(hi, "UTC")
    b = partitions.read(spark, root, STORED_BUCKETS, lo_i.date(), hi_i.date())
    b = b.where((F.col("startdate") >= F.lit(lo_i)) & (F.col("enddate") < F.lit(hi_i)))
    return b.select(*schemas.BUCKET_COLUMNS)


def read_buckets(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The stored bucket table, or only the given UTC dates of it."""
    return partitions.read(spark, root, STORED_BUCKETS, only=dates).select(*schemas.BUCKET_COLUMNS)


def merge_buckets(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert by (stationid, startdate): sums of existing keys are added, new keys inserted."""
    both = current.select(*schemas.BUCKET_COLUMNS).unionByName(delta.select(*schemas.BUCKET_COLUMNS))
    merged = both.groupBy("stationid", "startdate").agg(
        F.first("enddate").alias("enddate"),
        *[F.sum(c).alias(c) for c in schemas.MEASURES])
    return merged.select("stationid", "startdate", "enddate",
                         F.col("total_volume").cast("long").alias("total_volume"),
                         F.col("total_speed").cast("double").alias("total_speed"),
                         F.col("high_speed_volume").cast("long").alias("high_speed_volume"),
                         F.col("low_speed_volume").cast("long").alias("low_speed_volume"))


_REACHED = "received-before-"


def merged_until(spark: SparkSession, root: str) -> dt.datetime | None:
    """The arrival time before which all readings are merged into the stored buckets, or None at first."""
    # run ids hold UTC times of one fixed width, so the greatest text is the latest time
    last = (partitions.log(spark, root).where(F.col("run_id").startswith(_REACHED))
            .agg(F.max("run_id")).first()[0])
    return dt.datetime.fromisoformat(last.removeprefix(_REACHED)) if last else None


def _unmerged(readings: DataFrame, root: str, cutoffs) -> tuple[dt.datetime | None, list[dt.datetime]]:
    """Where the stored buckets stand, and the ends of the batches after that; the last is just after the newest arrival."""
    reached = merged_until(readings.sparkSession, root)
    newest = readings.agg(F.max(F.unix_micros("received_at"))).first()[0]
    end = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=(newest or 0) + 1)
    inner = {c for c in (to_instant(c, "UTC") for c in cutoffs) if c < end}
    return reached, sorted(c for c in inner | {end} if reached is None or c > reached)


def _arrived(reached: dt.datetime | None, hi: dt.datetime):
    """Condition for the readings of the batch from ``reached`` to ``hi``; the first also has those without an arrival time."""
    before = F.col("received_at") < F.lit(hi)
    return before | F.col("received_at").isNull() if reached is None else before & (F.col("received_at") >= F.lit(reached))


def _run_id(hi: dt.datetime) -> str:
    return _REACHED + hi.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")


def incremental_bucket_merge(readings: DataFrame, detectors: DataFrame, root: str, cutoffs) -> DataFrame:
    """Bring the stored bucket table up to date with the readings that arrived since the last run.

    ``cutoffs`` on ``received_at`` split the new arrivals into batches. A
    batch's buckets are merged with the stored rows of the UTC dates they
    touch, and only those dates are rewritten. The commit of a batch also
    records the arrival time it reached, where the next batch or run goes on:
    a rerun adds nothing twice, a stopped run resumes at its first unmerged
    batch, and other cutoffs give the same table, which equals the rollup of
    all readings. Readings without an arrival time belong to the first batch.
    """
    spark = readings.sparkSession
    reached, ends = _unmerged(readings, root, cutoffs)
    for hi in ends:
        run_id = _run_id(hi)
        delta = with_bucket_date(aggregate_buckets(station_readings(readings.where(_arrived(reached, hi)), detectors)))
        path = partitions.write_dates(delta, f"{root.rstrip('/')}/_delta/{run_id.replace(':', '')}", "bucket_date")
        delta = spark.read.schema(STORED_BUCKETS).parquet(path)
        dates = [x[0] for x in delta.select("bucket_date").distinct().collect()]
        if not dates:  # nothing to commit: the next batch starts where this one did
            continue
        current = partitions.read(spark, root, STORED_BUCKETS, min(dates), max(dates)).where(
            F.col("bucket_date").isin(dates))
        partitions.write_dates(with_bucket_date(merge_buckets(current, delta)), root, "bucket_date", run_id=run_id)
        reached = hi
    return read_buckets(spark, root)


def corrected_bucket_merge(readings: DataFrame, detectors: DataFrame, root: str, cutoffs) -> DataFrame:
    """Bring a stored bucket table up to date in which each reading counts once, in its latest valid version.

    Batches, reruns and stops work as in ``incremental_bucket_merge``. A
    corrected reading must take back what its earlier version added, and sums
    of floating-point speeds cannot be undone exactly. So the dates that a
    batch's valid readings fall on are summed anew, from all readings of those
    dates that arrived until then, and replaced. Late corrections touch few
    dates, and the dates bound what is read. ``readings`` must therefore still
    hold the earlier arrivals of any date that can be corrected.
    """
    reached, ends = _unmerged(readings, root, cutoffs)
    for hi in ends:
        new = clean_readings(readings.where(_arrived(reached, hi)), detectors)
        dates = [x[0] for x in new.select(utc_date("starttime")).distinct().collect()]
        if not dates:  # nothing to commit: the next batch starts where this one did
            continue
        lo, past = (to_instant(d, "UTC") for d in (min(dates), max(dates) + dt.timedelta(days=1)))
        so_far = readings.where(_arrived(None, hi) & (F.col("starttime") >= F.lit(lo)) & (F.col("starttime") < F.lit(past))
                                & utc_date("starttime").isin(dates))
        latest = latest_reading_dedup(clean_readings(so_far, detectors))
        partitions.write_dates(with_bucket_date(bucket_rollup(latest, detectors)), root, "bucket_date", run_id=_run_id(hi))
        reached = hi
    return read_buckets(readings.sparkSession, root)
