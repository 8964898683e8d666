"""Time-series jobs over each station's five-minute buckets.

Windows run per station and UTC day, never over a station's whole history:
the trailing hour of the previous day is copied in as context rows, and runs
that cross midnight are joined afterwards from the few pieces touching a day
boundary. Comparing a bucket with the one five minutes earlier is an equi-join
on the shifted start, which needs no ordering at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstat.functions.timecols import MICROS_PER_DAY, MICROS_PER_MINUTE
from loopstat.functions.traffic import mean_speed
from loopstat.operators.rollup import known_station_buckets

BUCKET_MICROS = 5 * MICROS_PER_MINUTE


def _shift(ts_col: str, micros: int):
    return F.timestamp_micros(F.unix_micros(ts_col) + F.lit(micros))


def moving_average_speed(buckets: DataFrame, stations: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Trailing mean speed per station at every bucket over ``(t - window, t]``, by time."""
    span = window_minutes * MICROS_PER_MINUTE
    b = known_station_buckets(buckets, stations).select(
        "stationid", "startdate", "total_volume", "total_speed",
        F.unix_micros("startdate").alias("_t"))
    block = max(MICROS_PER_DAY, span)  # each block of time sees the end of the one before it
    b = b.withColumn("_day", F.floor(F.col("_t") / F.lit(block)))
    context = b.where(F.pmod(F.col("_t"), F.lit(block)) >= F.lit(block - span)).withColumn(
        "_day", F.col("_day") + 1).withColumn("_ctx", F.lit(True))
    rows = b.withColumn("_ctx", F.lit(False)).unionByName(context)
    w = Window.partitionBy("stationid", "_day").orderBy("_t").rangeBetween(-(span - 1), 0)
    out = rows.select(
        "stationid", "startdate", "_ctx",
        F.count(F.lit(1)).over(w).cast("int").alias("window_buckets"),
        F.sum("total_volume").over(w).cast("long").alias("window_volume"),
        F.sum("total_speed").over(w).alias("_ws"))
    return out.where(~F.col("_ctx")).select(
        "stationid", "startdate", "window_buckets", "window_volume",
        F.when(F.col("window_volume") != 0, F.col("_ws") / F.col("window_volume")).alias("avg_speed"))


def speed_drop_alerts(buckets: DataFrame, stations: DataFrame, drop: float = 20.0) -> DataFrame:
    """Buckets whose mean speed fell by at least ``drop`` mph from the bucket five minutes before."""
    b = known_station_buckets(buckets, stations).select(
        "stationid", "startdate", mean_speed("total_speed", "total_volume").alias("speed"))
    prev = b.select("stationid", _shift("startdate", BUCKET_MICROS).alias("startdate"),
                    F.col("speed").alias("prev_speed"))
    j = b.join(prev, ["stationid", "startdate"], "inner").where(
        F.col("speed").isNotNull() & F.col("prev_speed").isNotNull()
        & ((F.col("prev_speed") - F.col("speed")) >= F.lit(drop)))
    return j.select("stationid", "startdate", "prev_speed", "speed",
                    (F.col("prev_speed") - F.col("speed")).alias("drop_mph"))


def congestion_episodes(buckets: DataFrame, stations: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Maximal runs of consecutive slow buckets (mean speed below ``threshold``) per station."""
    b = known_station_buckets(buckets, stations).select(
        "stationid", "startdate", "total_volume", mean_speed("total_speed", "total_volume").alias("speed"),
        F.unix_micros("startdate").alias("_t"))
    slow = b.where(F.col("speed") < F.lit(threshold)).withColumn(
        "_day", F.floor(F.col("_t") / F.lit(MICROS_PER_DAY)))
    w = Window.partitionBy("stationid", "_day").orderBy("_t")
    new = F.coalesce(F.col("_t") - F.lag("_t").over(w) != F.lit(BUCKET_MICROS), F.lit(True))
    slow = slow.withColumn("_eid", F.sum(new.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = slow.groupBy("stationid", "_day", "_eid").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("buckets"),
        F.sum("total_volume").alias("volume"), F.min("speed").alias("min_speed"))
    day0 = F.col("_day") * F.lit(MICROS_PER_DAY)
    starts_day = F.col("_first") == day0
    ends_day = F.col("_last") == day0 + F.lit(MICROS_PER_DAY - BUCKET_MICROS)
    interior = pieces.where(~(starts_day | ends_day))
    edge = pieces.where(starts_day | ends_day)
    ew = Window.partitionBy("stationid").orderBy("_first")
    cont = starts_day & (F.lag("_last").over(ew) == F.col("_first") - F.lit(BUCKET_MICROS))
    edge = edge.withColumn("_cont", F.coalesce(cont, F.lit(False)))
    edge = edge.withColumn("_grp", F.sum(F.when(F.col("_cont"), 0).otherwise(1)).over(
        ew.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edge.groupBy("stationid", "_grp").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("buckets").alias("buckets"),
        F.sum("volume").alias("volume"), F.min("min_speed").alias("min_speed"))
    cols = ["stationid", "_first", "_last", "buckets", "volume", "min_speed"]
    whole = interior.select(*cols).unionByName(merged.select(*cols))
    return whole.select(
        "stationid", F.timestamp_micros("_first").alias("episode_start"),
        F.timestamp_micros(F.col("_last") + F.lit(BUCKET_MICROS)).alias("episode_end"),
        F.col("buckets").cast("int").alias("buckets"), F.col("volume").cast("long").alias("volume"), "min_speed")


def bucket_gap_fill(buckets: DataFrame, stations: DataFrame) -> DataFrame:
    """A gapless five-minute series per station from its first to its last bucket, gaps as zeros.

    The slots are generated per station and UTC day (at most 288 per day),
    then matched to the buckets with an equi-join.
    """
    b = known_station_buckets(buckets, stations)
    span = b.groupBy("stationid").agg(F.min("startdate").alias("_lo"), F.max("startdate").alias("_hi"))
    lo_day = F.floor(F.unix_micros("_lo") / F.lit(MICROS_PER_DAY))
    hi_day = F.floor(F.unix_micros("_hi") / F.lit(MICROS_PER_DAY))
    days = span.select("stationid", "_lo", "_hi", F.explode(F.sequence(lo_day, hi_day)).alias("_day"))
    d0 = F.col("_day") * F.lit(MICROS_PER_DAY)
    first = F.greatest(F.unix_micros("_lo"), d0)
    last = F.least(F.unix_micros("_hi"), d0 + F.lit(MICROS_PER_DAY - BUCKET_MICROS))
    slots = days.select("stationid", F.explode(F.sequence(first, last, F.lit(BUCKET_MICROS))).alias("_t")).select(
        "stationid", F.timestamp_micros("_t").alias("startdate"))
    j = slots.join(b.drop("enddate"), ["stationid", "startdate"], "left")
    filled = F.col("total_volume").isNull()
    zero_long = F.lit(0).cast("long")
    return j.select(
        "stationid", "startdate", _shift("startdate", BUCKET_MICROS).alias("enddate"),
        F.coalesce("total_volume", zero_long).alias("total_volume"),
        F.coalesce("total_speed", F.lit(0.0)).alias("total_speed"),
        F.coalesce("high_speed_volume", zero_long).alias("high_speed_volume"),
        F.coalesce("low_speed_volume", zero_long).alias("low_speed_volume"),
        filled.alias("filled"))
