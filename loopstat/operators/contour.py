"""Speed maps over road and time: every point is a weighted mean of the buckets near it.

The weight falls with the distance in miles and in minutes, and it is a product
of the two. So sums are first spread along the road and then along time. That
makes 7 + 7 copies of a bucket instead of 7 x 7, and each step adds up within
its tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat.functions.timecols import MICROS_PER_MINUTE, utc_date

STEP_MILES, REACH_MILES, FADE_MILES = 0.5, 1.5, 0.5
STEP_MINUTES, REACH_MINUTES, FADE_MINUTES = 5, 15, 5.0

CONTOUR = T.StructType([
    T.StructField("highwayid", T.LongType()),
    T.StructField("milepost", T.DoubleType()),
    T.StructField("startdate", T.TimestampType()),
    T.StructField("buckets", T.LongType()),
    T.StructField("speed", T.DoubleType()),
])


def _spread(sums: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    return sums.groupBy(*keys).agg(F.sum("buckets").alias("buckets"), F.sum(F.col("total") * weight).alias("total"), F.sum(
        F.col("weight") * weight).alias("weight"), F.min("slowest").alias("slowest"), F.max("fastest").alias("fastest"))


def speed_contour_map(buckets: DataFrame, stations: DataFrame) -> DataFrame:
    """Speed at every half mile and five-minute mark of each highway direction that has a bucket near.

    Near means at most 1.5 miles and 15 minutes away. Buckets without vehicles
    or speed, and stations without a milepost, are left out.
    """
    speed = F.col("total_speed") / F.col("total_volume")
    places = stations.where(F.col("milepost").isNotNull()).select("stationid", "highwayid", F.col("milepost").alias("place"))
    seen = buckets.where("total_volume > 0 AND total_speed > 0").join(places, "stationid").select(
        "highwayid", "place", F.unix_micros("startdate").alias("t"), F.lit(1).alias("buckets"), F.col("total_speed").alias("total"),
        F.col("total_volume").alias("weight"), speed.alias("slowest"), speed.alias("fastest"))
    first, last = F.ceil((F.col("place") - REACH_MILES) / STEP_MILES), F.floor((F.col("place") + REACH_MILES) / STEP_MILES)
    on_road = seen.withColumn("step", F.explode(F.sequence(first, last))).withColumn("milepost", F.col("step") * F.lit(STEP_MILES))
    on_road = _spread(on_road, ["highwayid", "milepost", "t"], F.exp(-F.abs(F.col("milepost") - F.col("place")) / FADE_MILES))
    away = F.explode(F.array(*map(F.lit, range(-REACH_MINUTES, REACH_MINUTES + 1, STEP_MINUTES))))
    in_time = on_road.withColumn("away", away).withColumn("t", F.col("t") + F.col("away") * F.lit(MICROS_PER_MINUTE))
    points = _spread(in_time, ["highwayid", "milepost", "t"], F.exp(-F.abs("away") / FADE_MINUTES))
    # rounding must not take a mean beyond the speeds it is made of
    mean = F.greatest("slowest", F.least("fastest", F.col("total") / F.col("weight")))
    return points.select("highwayid", "milepost", F.timestamp_micros("t").alias("startdate"), "buckets", mean.alias("speed"))


def publish_contour(contour: DataFrame, path: str) -> DataFrame:
    """Write a map into a new folder, by highway and UTC date, and read it back; filters on the two open only their folders."""
    dated = contour.withColumn("map_date", utc_date("startdate"))
    dated.hint("rebalance", F.col("highwayid"), F.col("map_date")).write.mode("errorifexists").partitionBy("highwayid", "map_date").parquet(path)
    return contour.sparkSession.read.schema(T.StructType([*CONTOUR.fields, T.StructField("map_date", T.DateType())])).parquet(path)
