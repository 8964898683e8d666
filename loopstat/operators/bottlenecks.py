"""Where traffic jams begin: each slow bucket is charged to the station at the front of its queue.

The front is found by pointer doubling over the slow buckets, joined by station
and time. After round k every slow bucket within 2^k stations of its front
knows it, so a few rounds do for the longest queue, and no task holds a whole
queue or a whole station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.functions.timecols import local_date
from loopstat.functions.traffic import mean_speed
from loopstat.operators.graph import materialize

FREE_FLOW_MPH = 60.0


def _with_next(buckets: DataFrame, stations: DataFrame, threshold: float) -> DataFrame:
    """Slow buckets with ``front``, the next station if it is slow too, else their own.

    ``found`` says that the queue ends there, ``free`` that traffic flows at the station after it.
    """
    road = stations.select("stationid", "downstream", F.coalesce("length", F.lit(0.0)).alias("miles"))
    timed = materialize(buckets.join(road, "stationid").select(
        "stationid", "startdate", "downstream", "miles", F.col("total_volume").alias("volume"),
        mean_speed("total_speed", "total_volume").alias("speed")).where("speed > 0"))
    is_slow = F.col("speed") < threshold
    ahead = timed.select(F.col("stationid").alias("downstream"), "startdate", is_slow.alias("slow_ahead"))
    slow_ahead = F.coalesce("slow_ahead", F.lit(False))
    return timed.where(is_slow).join(ahead, ["downstream", "startdate"], "left").select(
        "stationid", "startdate", "miles", "volume", "speed", F.when(slow_ahead, F.col("downstream")).otherwise(F.col("stationid")).alias("front"),
        (~slow_ahead).alias("found"), F.coalesce(~F.col("slow_ahead"), F.lit(False)).alias("free"))


def _at_front(cells: DataFrame) -> DataFrame:
    """Slow buckets with the front of their queue; those whose way runs in a circle are left out."""
    cells = materialize(cells)
    waiting = cells.where("NOT found").count()
    while waiting:
        onward = cells.select(F.col("stationid").alias("front"), "startdate", F.col("front").alias("further"),
                              F.col("found").alias("further_found"), F.col("free").alias("further_free"))
        moved = cells.where("NOT found").drop("found", "free").join(onward, ["front", "startdate"]).select(
            "stationid", "startdate", "miles", "volume", "speed", F.col("further").alias("front"),
            F.col("further_found").alias("found"), F.col("further_free").alias("free"))
        cells = materialize(cells.where("found").unionByName(moved))
        left = cells.where("NOT found").count()
        if left == waiting:  # a round that reaches no front leaves only circles
            break
        waiting = left
    return cells.where("found")


def recurring_bottlenecks(buckets: DataFrame, stations: DataFrame, threshold: float = 30.0) -> DataFrame:
    """One row per station at which queues begin, with the delay of all traffic in them.

    A queue is followed downstream while the next station is slow in the same
    bucket. Its last station is the bottleneck if traffic flows at the station
    after it; without a bucket there, the place of the bottleneck is unknown
    and the queue is left out. Delay is against driving at 60 mph; ``queue_miles``
    is the greatest length of slow road at one time.
    """
    delay = F.col("volume") * (F.col("miles") / F.col("speed") - F.col("miles") / F.lit(FREE_FLOW_MPH))
    at_once = _at_front(_with_next(buckets, stations, threshold)).where("free").groupBy("front", "startdate").agg(
        F.sum(delay).alias("delay"), F.sum("miles").alias("miles"))
    by_day = at_once.groupBy("front", local_date("startdate").alias("day")).agg(
        F.count("*").alias("buckets"), F.sum("delay").alias("delay"), F.max("miles").alias("miles"))
    return by_day.groupBy(F.col("front").alias("stationid")).agg(
        F.count("*").alias("days"), F.sum("buckets").alias("buckets"), F.sum("delay").alias("delay_hours"), F.max("miles").alias("queue_miles"))
