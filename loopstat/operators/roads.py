"""Peak travel times of roads chosen by name and direction, from stored buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstat.functions.timecols import LOCAL_TZ, to_instant
from loopstat.functions.traffic import travel_time
from loopstat.operators.travel import PEAK_PERIODS, with_peak_period
from loopstat.sources import files

DEFAULT_RANGE = ("2026-09-17", "2026-11-15")


def peak_dates(lo, hi, periods=PEAK_PERIODS, tz: str = LOCAL_TZ) -> list[dt.date]:
    """The UTC dates on which a bucket of a peak between ``lo`` and ``hi`` can start."""
    lo, hi = to_instant(lo, tz), to_instant(hi, tz)
    day, found = lo.date() - dt.timedelta(days=1), set()
    while day <= hi.date() + dt.timedelta(days=1):
        midnight = dt.datetime(day.year, day.month, day.day)
        for _, start, end in periods:
            a = max(lo, to_instant(midnight + dt.timedelta(minutes=start), tz))
            b = min(hi, to_instant(midnight + dt.timedelta(minutes=end), tz))
            if a < b:
                found |= {a.date(), (b - dt.timedelta(microseconds=1)).date()}
        day += dt.timedelta(days=1)
    return sorted(found)


def chosen_roads(stations: DataFrame, highways: DataFrame, road: str | None = None, direction: str | None = None) -> DataFrame:
    """``stationid, highwayname, direction, length`` of the stations on the chosen roads, or on all.

    Case and surrounding white space don't matter; highways without name or direction are left out.
    """
    named = highways.select("highwayid", *[F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")).alias(c) for c in ("highwayname", "direction")])
    for column, wanted in (("highwayname", road), ("direction", direction)):
        named = named.where(F.col(column).isNotNull() if wanted is None else F.col(column) == wanted.strip().upper())
    return stations.join(named, "highwayid").select("stationid", "highwayname", "direction", "length")


def named_road_peak_times(buckets: DataFrame, stations: DataFrame, highways: DataFrame, road: str | None = None,
                          direction: str | None = None, lo=DEFAULT_RANGE[0], hi=DEFAULT_RANGE[1], periods=PEAK_PERIODS,
                          tz: str = LOCAL_TZ) -> DataFrame:
    """Per road and peak period: days and vehicles counted between ``lo`` and ``hi``, and the minutes to drive it.

    One mean speed over all its peak buckets, applied to the length of all its stations.
    """
    on_road = chosen_roads(stations, highways, road, direction)
    counted = with_peak_period(buckets.where((F.col("startdate") >= F.lit(to_instant(lo, tz))) & (F.col("enddate") < F.lit(to_instant(hi, tz)))),
                               periods, tz).where("period is not null")
    keys = ["highwayname", "direction"]
    daily = counted.join(on_road.drop("length"), "stationid").groupBy(*keys, "period", "local_date").agg(
        F.sum("total_volume").alias("v"), F.sum("total_speed").alias("s"))
    sums = daily.groupBy(*keys, "period").agg(F.count("*").alias("days"), F.sum("v").alias("volume"), F.sum("s").alias("speed"))
    return sums.join(on_road.groupBy(*keys).agg(F.sum("length").alias("miles")), keys).select(
        *keys, "period", "days", "volume", travel_time("miles", "speed", "volume", 60.0).alias("travel_minutes"))


def stored_road_peak_times(spark: SparkSession, root: str, stations: DataFrame, highways: DataFrame, road: str | None = None,
                           direction: str | None = None, lo=DEFAULT_RANGE[0], hi=DEFAULT_RANGE[1], periods=PEAK_PERIODS,
                           tz: str = LOCAL_TZ) -> DataFrame:
    """``named_road_peak_times`` from the stored bucket table, of which only the dates with a peak in the range are opened."""
    buckets = files.read_buckets(spark, root, peak_dates(lo, hi, periods, tz))
    return named_road_peak_times(buckets, stations, highways, road, direction, lo, hi, periods, tz)
