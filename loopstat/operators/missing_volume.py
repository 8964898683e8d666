"""Estimates of the vehicles that a station failed to report.

The model is a product of two learned parts: how busy roads are in each local
hour of weekdays and weekends, and how busy a station is compared with that.
A station's level is drawn towards that of the stations next to it, and theirs
towards their highway's, so a station with a few hours of readings still gets
a sensible one. Both parts are ratios of sums; the model is a row for each
hour and each station.

Every fifth day of a month is kept for checks: the model never sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstat.functions.timecols import LOCAL_TZ, bucket_start, local_date, local_hour, local_weekday
from loopstat.operators.graph import LINKS, materialize
from loopstat.operators.series import bucket_gap_fill

#: How many typical buckets of its own a station needs to count as much as its neighbours do.
PRIOR_BUCKETS = 3.0


def is_check(ts: str, tz: str = LOCAL_TZ) -> Column:
    """Whether an instant falls on a date kept for checks."""
    return F.dayofmonth(local_date(ts, tz)) % 5 == 0


def _hour_kind(ts: str, tz: str) -> list[Column]:
    return [local_hour(ts, tz).alias("hour"), (local_weekday(ts, tz) > 5).alias("weekend")]


def lane_volumes(readings: DataFrame, detectors: DataFrame, stations: DataFrame) -> DataFrame:
    """``stationid, startdate, volume``: vehicles that lane detectors of known stations counted in each five-minute bucket."""
    lanes = detectors.where("lanenumber is not null").join(stations, "stationid", "left_semi").select("detectorid", "stationid")
    return readings.where("starttime is not null").join(lanes, "detectorid").groupBy(
        "stationid", bucket_start("starttime").alias("startdate")).agg(F.sum(F.coalesce("volume", F.lit(0).cast("long"))).alias("volume"))


def fit_profile(volumes: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """``hour, weekend, typical``: mean vehicles a bucket; hours without data take the mean of all."""
    seen = volumes.groupBy(*_hour_kind("startdate", tz)).agg(F.avg("volume").alias("mean"))
    overall = volumes.agg(F.avg("volume").alias("overall")).first()[0] or 0.0
    every = volumes.sparkSession.range(48).select((F.col("id") % 24).cast("int").alias("hour"), (F.col("id") >= 24).alias("weekend"))
    return every.join(seen, ["hour", "weekend"], "left").select("hour", "weekend", F.coalesce("mean", F.lit(overall)).alias("typical"))


def fit_levels(volumes: DataFrame, profile: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """``stationid, level``: vehicles in proportion to the profile, for every station."""
    prior = PRIOR_BUCKETS * (profile.agg(F.avg("typical")).first()[0] or 1.0)
    sums = volumes.select("stationid", "volume", *_hour_kind("startdate", tz)).join(profile, ["hour", "weekend"]).groupBy("stationid").agg(
        F.sum("volume").alias("v"), F.sum("typical").alias("e"))
    own = materialize(stations.select("stationid", "highwayid", *LINKS).join(sums, "stationid", "left").fillna(0, ["v", "e"]))

    def drawn(v: str, e: str, towards: str) -> Column:
        return (F.col(v) + F.lit(prior) * F.col(towards)) / (F.col(e) + F.lit(prior))

    roads = own.withColumn("one", F.lit(1.0)).groupBy("highwayid", "one").agg(F.sum("v").alias("v"), F.sum("e").alias("e")).select(
        "highwayid", drawn("v", "e", "one").alias("road"))
    links = own.select("stationid", F.explode(F.array(*LINKS)).alias("next")).where("next != stationid").distinct()
    beside = links.join(own.select(F.col("stationid").alias("next"), "v", "e"), "next").groupBy("stationid").agg(
        F.sum("v").alias("beside_v"), F.sum("e").alias("beside_e"))
    near = own.join(roads, "highwayid").join(beside, "stationid", "left").fillna(0, ["beside_v", "beside_e"])
    return near.withColumn("near", drawn("beside_v", "beside_e", "road")).select("stationid", drawn("v", "e", "near").alias("level"))


def missing_volume_estimates(readings: DataFrame, detectors: DataFrame, stations: DataFrame, totals_path: str | None = None,
                             tz: str = LOCAL_TZ) -> DataFrame:
    """Estimated vehicles of each bucket without readings between a station's first and last, and of each on a check date.

    ``kind`` is ``missing`` or ``check``; only the latter have a ``volume`` to
    compare with. With ``totals_path``, a table of each station's vehicles a
    local date is written there, ``measured`` and ``estimated``.
    """
    volumes = materialize(lane_volumes(readings, detectors, stations))
    train = volumes.where(~is_check("startdate", tz))
    profile = materialize(fit_profile(train, tz))
    levels = fit_levels(train, profile, stations, tz)
    zero = F.lit(0).cast("long")
    buckets = volumes.select("stationid", "startdate", F.col("startdate").alias("enddate"), F.col("volume").alias("total_volume"),
                             F.lit(0.0).alias("total_speed"), zero.alias("high_speed_volume"), zero.alias("low_speed_volume"))
    series = bucket_gap_fill(buckets, stations).select("stationid", "startdate", F.when(~F.col("filled"), F.col("total_volume")).alias("volume"))
    estimated = series.select("*", *_hour_kind("startdate", tz)).join(profile, ["hour", "weekend"]).join(levels, "stationid").select(
        "stationid", "startdate", "volume", (F.col("typical") * F.col("level")).alias("estimate"))
    if totals_path:
        estimated.groupBy("stationid", local_date("startdate", tz).alias("local_date")).agg(
            F.coalesce(F.sum("volume"), zero).alias("measured"),
            F.sum(F.when(F.col("volume").isNull(), F.col("estimate")).otherwise(0.0)).alias("estimated")).write.parquet(totals_path)
    return estimated.where(F.col("volume").isNull() | is_check("startdate", tz)).select(
        "stationid", "startdate", F.when(F.col("volume").isNull(), "missing").otherwise("check").alias("kind"), "volume", "estimate")
