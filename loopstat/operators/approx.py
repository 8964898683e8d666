"""Percentiles, distinct counts, samples and heavy hitters over readings.

Weighted percentiles are computed exactly from speed histograms: readings are
first summed per (group, speed), which is a partial aggregate, and only the
distinct speeds of a group are ordered. For the free-flow speed, whose group
spans a station's whole history, the histogram is first cut into 1 mph bins
to find the bin holding the percentile, and only that bin's distinct speeds
are ordered.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstat.functions.timecols import LOCAL_TZ, local_date, local_hour

MAX_SPEED = 200.0


def vehicle_speeds(readings: DataFrame, detectors: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings that stand for ``volume`` vehicles at a plausible speed, with their known station."""
    r = readings.where(F.col("starttime").isNotNull() & (F.col("volume") > 0) & (F.col("speed") > 0)
                       & (F.col("speed") <= MAX_SPEED))
    d = detectors.select("detectorid", "stationid").join(stations.select("stationid"), "stationid", "left_semi")
    return r.join(d, "detectorid", "inner").select("stationid", "starttime", "volume", "speed")


def _reaches(cum, total, q: float):
    """``cum >= q * total`` in exact integer arithmetic."""
    frac = Fraction(q).limit_denominator(1_000_000)
    return cum * F.lit(frac.denominator) >= total * F.lit(frac.numerator)


def weighted_percentiles(hist: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Smallest speed with at least share q of the group's vehicles at or below it.

    ``hist`` holds ``keys, speed, vehicles`` with one row per distinct speed.
    """
    w = Window.partitionBy(*keys).orderBy("speed").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*keys)
    c = hist.withColumn("_cum", F.sum("vehicles").over(w)).withColumn("_total", F.sum("vehicles").over(tot))
    aggs = [F.max("_total").cast("long").alias("vehicles")]
    for name, q in quantiles.items():
        aggs.append(F.min(F.when(_reaches(F.col("_cum"), F.col("_total"), q), F.col("speed"))).alias(name))
    return c.groupBy(*keys).agg(*aggs)


def approx_speed_quantiles(readings: DataFrame, detectors: DataFrame, stations: DataFrame,
                           tz: str = LOCAL_TZ) -> DataFrame:
    """Median and 85th-percentile vehicle speed per station and local date (exact nearest rank)."""
    v = vehicle_speeds(readings, detectors, stations)
    hist = v.groupBy("stationid", local_date("starttime", tz).alias("local_date"), "speed").agg(
        F.sum("volume").alias("vehicles"))
    return weighted_percentiles(hist, ["stationid", "local_date"], {"p50": 0.5, "p85": 0.85})


def free_flow_speed(readings: DataFrame, detectors: DataFrame, stations: DataFrame, q: float = 0.85,
                    night_hours=(0, 4), tz: str = LOCAL_TZ) -> DataFrame:
    """Night-time 85th-percentile vehicle speed of each station.

    Two passes over the speed histogram: 1 mph bins locate the bin where the
    cumulative share reaches ``q``, then the distinct speeds of that one bin
    are ordered with the vehicles below the bin as an offset.
    """
    v = vehicle_speeds(readings, detectors, stations)
    h = local_hour("starttime", tz)
    v = v.where((h >= night_hours[0]) & (h <= night_hours[1]))
    hist = v.groupBy("stationid", "speed").agg(F.sum("volume").alias("vehicles"))
    hist = hist.withColumn("_bin", F.floor("speed"))
    bins = hist.groupBy("stationid", "_bin").agg(F.sum("vehicles").alias("_bv"))
    bw = Window.partitionBy("stationid").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumn("_cum", F.sum("_bv").over(bw)).withColumn(
        "_total", F.sum("_bv").over(Window.partitionBy("stationid")))
    target = bins.where(_reaches(F.col("_cum"), F.col("_total"), q)).groupBy("stationid").agg(
        F.min_by(F.struct("_bin", (F.col("_cum") - F.col("_bv")).alias("_below"), "_total"), "_bin").alias("t"))
    target = target.select("stationid", F.col("t._bin").alias("_bin"), F.col("t._below").alias("_below"),
                           F.col("t._total").alias("_total"))
    inside = hist.join(target, ["stationid", "_bin"], "inner")
    sw = Window.partitionBy("stationid").orderBy("speed").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.col("_below") + F.sum("vehicles").over(sw))
    res = inside.groupBy("stationid").agg(
        F.first("_total").alias("_n"),
        F.min(F.when(_reaches(F.col("_cum"), F.col("_total"), q), F.col("speed"))).alias("free_flow_speed"))
    return res.select("stationid", F.col("_n").cast("long").alias("vehicles"), "free_flow_speed")


def approx_distinct_detectors(readings: DataFrame, tz: str = LOCAL_TZ, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct detectors reporting per local date, with exact row counts."""
    r = readings.where(F.col("starttime").isNotNull())
    return r.groupBy(local_date("starttime", tz).alias("local_date")).agg(
        F.approx_count_distinct("detectorid", rsd).cast("long").alias("detectors"),
        F.count(F.lit(1)).alias("rows"))


def sampled_volume_estimate(readings: DataFrame, detectors: DataFrame, fraction: float = 0.01,
                            seed: int | None = None) -> DataFrame:
    """Vehicles per highway estimated from a Bernoulli sample of readings (sum / fraction)."""
    r = readings.where(F.col("starttime").isNotNull()).select(
        "detectorid", F.coalesce("volume", F.lit(0).cast("long")).alias("volume"))
    r = r.join(detectors.select("detectorid", "highwayid"), "detectorid", "inner")
    s = r.sample(withReplacement=False, fraction=fraction, seed=seed)
    return s.groupBy("highwayid").agg((F.sum("volume") / F.lit(fraction)).alias("est_volume"))


def heavy_hitter_detectors(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` detectors sending the most rows.

    Counts are exact: the count per detector is a partial aggregate whose
    size is bounded by the number of detectors, and the top k is taken with
    ``TakeOrderedAndProject``; exact counts meet any error bound.
    """
    c = readings.groupBy("detectorid").agg(F.count(F.lit(1)).alias("est_rows"))
    return c.orderBy(F.col("est_rows").desc(), F.col("detectorid").asc()).limit(k)
