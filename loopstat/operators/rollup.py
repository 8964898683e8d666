"""Bucket rollup: raw readings to five-minute sums per station.

Plan shape: a pruned scan of the readings, a hash join to the detector table
(broadcast when Spark's size check allows, sort-merge otherwise), then a
two-phase hash aggregate. The partial aggregate runs before the shuffle, so a
station or detector that holds a large share of all rows is collapsed to one
row per task and bucket before anything moves; every measure is a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.functions.timecols import MICROS_PER_SECOND, bucket_start, utc_date

DEFAULT_WIDTH_SECONDS = 300
LOW_SPEED = 5.0
HIGH_SPEED = 80.0

WIDTHS = {
    "5 minutes": 300,
    "15 minutes": 900,
    "1 hour": 3600,
    "1 day": 86400,
}


def width_seconds(width) -> int:
    """Accept a width in seconds or one of the names in ``WIDTHS``."""
    if isinstance(width, int):
        return width
    return WIDTHS[width]


def readings_with_station(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Every reading with its detector's station; detectors without readings added.

    The rows of a full outer match on ``detectorid``; afterwards nulls in
    ``stationid``, ``volume`` and ``speed`` become 0, so an unknown detector
    or a detector without a station files its readings under station 0.
    ``starttime`` keeps its nulls.

    Written as a left join from the readings (the detector table is
    broadcast, so the readings are never shuffled) plus the detectors that
    no reading names, found from the distinct detector ids of the readings.
    A full outer join would shuffle every reading by detector and put all
    rows of a busy detector in one task.
    """
    r = readings.select("detectorid", "starttime", "volume", "speed")
    d = detectors.select("detectorid", "stationid")
    matched = r.join(d, "detectorid", "left")
    silent = d.join(r.select("detectorid").distinct(), "detectorid", "left_anti").select(
        "detectorid", F.lit(None).cast("timestamp").alias("starttime"), F.lit(None).cast("long").alias("volume"),
        F.lit(None).cast("double").alias("speed"), "stationid")
    joined = matched.unionByName(silent)
    return joined.select(
        "detectorid",
        F.coalesce("stationid", F.lit(0).cast("long")).alias("stationid"),
        "starttime",
        F.coalesce("volume", F.lit(0).cast("long")).alias("volume"),
        F.coalesce("speed", F.lit(0.0)).alias("speed"),
    )


def station_readings(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Timed readings with their station (0 when unknown) and nulls read as 0.

    The same rows as ``readings_with_station`` restricted to non-null
    ``starttime``: detectors without readings have no time and add nothing, so
    a left join from the readings is enough and can be broadcast.
    """
    r = readings.where(F.col("starttime").isNotNull()).select(
        "detectorid", "starttime",
        F.coalesce("volume", F.lit(0).cast("long")).alias("volume"),
        F.coalesce("speed", F.lit(0.0)).alias("speed"),
    )
    d = detectors.select("detectorid", "stationid")
    return r.join(d, "detectorid", "left").withColumn(
        "stationid", F.coalesce("stationid", F.lit(0).cast("long")))


def aggregate_buckets(rows: DataFrame, width=DEFAULT_WIDTH_SECONDS,
                      low: float = LOW_SPEED, high: float = HIGH_SPEED) -> DataFrame:
    """Sum station readings (``stationid, starttime, volume, speed``) into buckets."""
    w = width_seconds(width)
    v, s = F.col("volume"), F.col("speed")
    grouped = rows.groupBy("stationid", bucket_start("starttime", w).alias("startdate")).agg(
        F.sum(v).alias("total_volume"),
        F.sum(s * v).alias("total_speed"),
        F.sum(F.when(s > high, v).otherwise(F.lit(0))).alias("high_speed_volume"),
        F.sum(F.when((s > 0) & (s < low), v).otherwise(F.lit(0))).alias("low_speed_volume"),
    )
    return grouped.select(
        "stationid", "startdate",
        F.timestamp_micros(F.unix_micros("startdate") + F.lit(w * MICROS_PER_SECOND)).alias("enddate"),
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("total_speed").cast("double").alias("total_speed"),
        F.col("high_speed_volume").cast("long").alias("high_speed_volume"),
        F.col("low_speed_volume").cast("long").alias("low_speed_volume"),
    )


def bucket_rollup(readings: DataFrame, detectors: DataFrame, width=DEFAULT_WIDTH_SECONDS,
                  low: float = LOW_SPEED, high: float = HIGH_SPEED) -> DataFrame:
    """Five-minute (or ``width``) sums per station of every timed reading.

    ``total_speed`` is the sum of speed x volume; the two speed classes count
    vehicles with ``speed > high`` and ``0 < speed < low``. Repeats, re-sends
    and sentinel speeds all count as written.
    """
    return aggregate_buckets(station_readings(readings, detectors), width, low, high)


def with_bucket_date(buckets: DataFrame) -> DataFrame:
    """Add ``bucket_date``, the UTC date of ``startdate`` used to partition stored buckets."""
    return buckets.withColumn("bucket_date", utc_date("startdate"))


def rebucket(buckets: DataFrame, width="1 hour") -> DataFrame:
    """Merge buckets into wider UTC-aligned intervals by adding their sums.

    Equal to ``bucket_rollup`` run with the wider width on the raw readings,
    as long as the wider width is a multiple of the stored one.
    """
    w = width_seconds(width)
    grouped = buckets.groupBy("stationid", bucket_start("startdate", w).alias("startdate")).agg(
        *[F.sum(c).alias(c) for c in ("total_volume", "total_speed", "high_speed_volume", "low_speed_volume")]
    )
    return grouped.select(
        "stationid", "startdate",
        F.timestamp_micros(F.unix_micros("startdate") + F.lit(w * MICROS_PER_SECOND)).alias("enddate"),
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("total_speed").cast("double").alias("total_speed"),
        F.col("high_speed_volume").cast("long").alias("high_speed_volume"),
        F.col("low_speed_volume").cast("long").alias("low_speed_volume"),
    )


def known_station_buckets(buckets: DataFrame, stations: DataFrame) -> DataFrame:
    """Buckets whose station is in the station table (drops station 0 and unknown ids)."""
    return buckets.join(stations.select("stationid"), "stationid", "left_semi")
