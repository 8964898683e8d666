"""Traffic jams as connected groups of slow buckets in space and time.

Slow buckets of one station are first joined into runs within a day, with a
window per station and day. Runs are the nodes of a graph: they touch where
one station's run goes on after midnight, and where linked stations are slow
at the same time. The graph has far fewer nodes than there are slow buckets,
and its components are found by rounds of joins, so no task ever holds a
whole jam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstat.functions.timecols import MICROS_PER_DAY
from loopstat.functions.traffic import mean_speed
from loopstat.operators.graph import LINKS, connected_labels, materialize
from loopstat.operators.rollup import known_station_buckets
from loopstat.operators.series import BUCKET_MICROS


def slow_cells(buckets: DataFrame, stations: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Slow buckets (``stationid, t, volume, miles``) with their ``run``: its first time and the station.

    ``t`` is the start in microseconds. A run is cut at midnight UTC.
    """
    slow = known_station_buckets(buckets, stations).where(mean_speed("total_speed", "total_volume") < threshold).select(
        "stationid", F.unix_micros("startdate").alias("t"), F.col("total_volume").alias("volume"))
    day = Window.partitionBy("stationid", F.floor(F.col("t") / F.lit(MICROS_PER_DAY))).orderBy("t")
    starts = F.coalesce(F.col("t") - F.lag("t").over(day) != BUCKET_MICROS, F.lit(True))
    first = F.last(F.when(F.col("starts"), F.col("t")), ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0))
    miles = stations.select("stationid", F.coalesce("length", F.lit(0.0)).alias("miles"))
    return slow.withColumn("starts", starts).withColumn("run", F.struct(first.alias("t"), "stationid")).drop("starts").join(miles, "stationid")


def _touching_runs(cells: DataFrame, stations: DataFrame) -> DataFrame:
    """Pairs of runs (``a, b``) that touch."""
    one, other = cells.select("stationid", "t", F.col("run").alias("a")), cells.select("stationid", "t", F.col("run").alias("b"))
    overnight = one.where(F.col("t") % MICROS_PER_DAY == MICROS_PER_DAY - BUCKET_MICROS).withColumn("t", F.col("t") + BUCKET_MICROS)
    pairs = overnight.join(other, ["stationid", "t"]).select("a", "b")
    for link in LINKS:
        linked = stations.select("stationid", F.col(link).alias("next")).where("next != 0 AND next != stationid")
        pairs = pairs.unionByName(one.join(linked, "stationid").select(F.col("next").alias("stationid"), "t", "a").join(
            other, ["stationid", "t"]).select("a", "b"))
    return pairs.distinct()


def congestion_events(buckets: DataFrame, stations: DataFrame, threshold: float = 30.0) -> DataFrame:
    """One row per traffic jam: its beginning, end, extent and vehicles.

    Two slow buckets touch when they follow each other at one station, or
    start together at two stations of which one names the other as its
    upstream or downstream. ``first_station`` is the lowest station id at the
    start; ``max_miles`` is the greatest length of slow road at one time.
    """
    cells = materialize(slow_cells(buckets, stations, threshold))
    labels = connected_labels(cells.select(F.col("run").alias("v")).distinct(), _touching_runs(cells, stations))
    cells = cells.join(labels, F.col("run") == F.col("v"))
    at_once = cells.groupBy("label", "t").agg(F.count("*").alias("buckets"), F.sum("volume").alias("volume"), F.sum("miles").alias("miles"))
    whole = at_once.groupBy("label").agg(F.max("t").alias("last"), F.sum("buckets").alias("buckets"), F.sum("volume").alias("volume"),
                                         F.max("miles").alias("max_miles"))
    reach = cells.select("label", "stationid").distinct().groupBy("label").agg(F.count("*").alias("stations"))
    return whole.join(reach, "label").select(
        F.timestamp_micros("label.t").alias("event_start"), F.col("label.stationid").alias("first_station"),
        F.timestamp_micros(F.col("last") + F.lit(BUCKET_MICROS)).alias("event_end"), "stations", "buckets", "volume", "max_miles")
