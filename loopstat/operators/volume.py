"""Vehicle counts from the bucket table: extremes, daily and range volumes, rollups.

All of these read only summed buckets, so the raw readings are scanned once
by the rollup and everything after it is a small aggregate. Station filters
are semi joins against the station table, which Spark broadcasts when its
size check allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.functions.timecols import LOCAL_TZ, day_bounds, local_date, to_instant
from loopstat.operators.directory import stations_named
from loopstat.operators.rollup import known_station_buckets, station_readings

DEFAULT_RANGE = ("2026-09-17T00:00", "2026-11-15T00:00")


def speed_extremes(buckets: DataFrame) -> DataFrame:
    """Vehicles below 5 mph and above 80 mph over all buckets; no row when empty."""
    agg = buckets.agg(
        F.sum("low_speed_volume").cast("long").alias("low_speed_volume"),
        F.sum("high_speed_volume").cast("long").alias("high_speed_volume"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).drop("_n")


def station_daily_volume(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Vehicles per known station and local date of the bucket start."""
    b = known_station_buckets(buckets, stations)
    return b.groupBy("stationid", local_date("startdate", tz).alias("local_date")).agg(
        F.sum("total_volume").cast("long").alias("volume"))


def in_range(lo, hi, drop_last_bucket: bool = True):
    """Range predicate on buckets between two instants.

    By default both ends must be inside, ``enddate`` strictly before ``hi``,
    which leaves out the closing bucket. With
    ``drop_last_bucket=False`` the closing bucket is kept (``enddate <= hi``).
    """
    cond = F.col("startdate") >= F.lit(lo)
    if drop_last_bucket:
        return cond & (F.col("enddate") < F.lit(hi))
    return cond & (F.col("enddate") <= F.lit(hi))


def range_volume(buckets: DataFrame, stations: DataFrame, lo, hi, name: str | None = None,
                 tz: str = LOCAL_TZ, drop_last_bucket: bool = True) -> DataFrame:
    """Vehicles per known station over a time range.

    ``lo`` and ``hi`` are local wall times in ``tz`` (or aware instants),
    converted with the zone's real offset. ``name`` keeps only the station
    with that exact name (lowest id when shared).
    """
    lo_i, hi_i = to_instant(lo, tz), to_instant(hi, tz)
    b = buckets.where(in_range(lo_i, hi_i, drop_last_bucket))
    b = b.join(stations_named(stations, name).select("stationid"), "stationid", "left_semi")
    return b.groupBy("stationid").agg(F.sum("total_volume").cast("long").alias("volume"))


def station_range_volume(buckets: DataFrame, stations: DataFrame, lo=DEFAULT_RANGE[0],
                         hi=DEFAULT_RANGE[1], name: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Vehicles per station over a long local range, by default two months across the autumn clock change."""
    return range_volume(buckets, stations, lo, hi, name, tz)


def reference_day_volume(buckets: DataFrame, stations: DataFrame, day="2026-09-17",
                         name: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Vehicles per station on one local day, leaving out the bucket that starts 23:55."""
    lo, hi = day_bounds(day, tz)
    return range_volume(buckets, stations, lo, hi, name, tz)


def highway_volume_rollup(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Vehicle totals at four levels in one pass.

    Level 3 per highway, station and local date; level 2 per highway and
    date; level 1 per highway; level 0 the grand total. One aggregate over
    grouping sets, so the buckets are shuffled once.
    """
    b = buckets.join(stations.select("stationid", "highwayid"), "stationid", "inner").select(
        "highwayid", "stationid", local_date("startdate", tz).alias("local_date"), "total_volume")
    sets = b.groupingSets(
        [["highwayid", "stationid", "local_date"], ["highwayid", "local_date"], ["highwayid"], []],
        "highwayid", "stationid", "local_date",
    ).agg(F.sum("total_volume").cast("long").alias("volume"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 2, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return sets.select(level.cast("int").alias("level"), "highwayid", "stationid", "local_date", "volume")


def lane_volume_share(readings: DataFrame, detectors: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Share of each station's daily vehicles carried by each lane.

    The day's lane sums are a small aggregate; the station-day total is a
    window over those few rows, not over readings.
    """
    d = detectors.where(F.col("stationid").isNotNull() & F.col("lanenumber").isNotNull()).select(
        "detectorid", "stationid", "lanenumber")
    r = readings.where(F.col("starttime").isNotNull()).select(
        "detectorid", "starttime", F.coalesce("volume", F.lit(0).cast("long")).alias("volume"))
    lanes = r.join(d, "detectorid", "inner").groupBy(
        "stationid", local_date("starttime", tz).alias("local_date"), "lanenumber").agg(
        F.sum("volume").cast("long").alias("volume"))
    from pyspark.sql import Window
    day = Window.partitionBy("stationid", "local_date")
    total = F.sum("volume").over(day)
    return lanes.select("stationid", "local_date", "lanenumber", "volume",
                        F.when(total != 0, F.col("volume") / total).alias("share"))


def corridor_daily_vmt(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Vehicles and vehicle miles travelled per highway and local date."""
    s = stations.select("stationid", "highwayid", F.coalesce("length", F.lit(0.0)).alias("length"))
    b = buckets.join(s, "stationid", "inner")
    return b.groupBy("highwayid", local_date("startdate", tz).alias("local_date")).agg(
        F.sum("total_volume").cast("long").alias("vehicles"),
        F.sum(F.col("total_volume") * F.col("length")).alias("vmt"),
    )


def volume_conservation_check(readings: DataFrame, buckets: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Raw vehicles against bucket vehicles per local date; ``difference`` must be 0.

    Five-minute buckets never straddle a local midnight (the zone's offsets are
    whole hours), so both sides group on the same dates.
    """
    raw = readings.where(F.col("starttime").isNotNull()).groupBy(
        local_date("starttime", tz).alias("local_date")).agg(
        F.sum(F.coalesce("volume", F.lit(0).cast("long"))).cast("long").alias("raw_volume"))
    bk = buckets.groupBy(local_date("startdate", tz).alias("local_date")).agg(
        F.sum("total_volume").cast("long").alias("bucket_volume"))
    j = raw.join(bk, "local_date", "left")
    bv = F.coalesce("bucket_volume", F.lit(0).cast("long"))
    return j.select("local_date", "raw_volume", bv.alias("bucket_volume"),
                    (bv - F.col("raw_volume")).alias("difference"))


def station_daily_summary(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per known station and local date: buckets, vehicles, mean speed and speed classes."""
    b = known_station_buckets(buckets, stations)
    g = b.groupBy("stationid", local_date("startdate", tz).alias("local_date")).agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum("total_volume").cast("long").alias("volume"),
        F.sum("total_speed").alias("_speed"),
        F.sum("low_speed_volume").cast("long").alias("low_speed_volume"),
        F.sum("high_speed_volume").cast("long").alias("high_speed_volume"),
    )
    return g.select("stationid", "local_date", "buckets", "volume",
                    F.when(F.col("volume") != 0, F.col("_speed") / F.col("volume")).alias("mean_speed"),
                    "low_speed_volume", "high_speed_volume")


def station_hour_volumes(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Vehicles per known station, local date and local hour (both autumn 01:00 hours merged)."""
    from loopstat.functions.timecols import local_hour
    b = known_station_buckets(buckets, stations)
    return b.groupBy("stationid", local_date("startdate", tz).alias("local_date"),
                     local_hour("startdate", tz).alias("hour")).agg(
        F.sum("total_volume").cast("long").alias("hour_volume"))


def hourly_volume_profile(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean hourly vehicles per station and local hour, weekdays and weekends apart."""
    h = station_hour_volumes(buckets, stations, tz)
    day_type = F.when(F.weekday("local_date") >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))
    return h.groupBy("stationid", day_type.alias("day_type"), "hour").agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.avg("hour_volume").alias("avg_volume"),
    )


def peak_hour_per_station(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The busiest local hour of each station and local date (ties to the earliest hour).

    ``max_by`` over a (volume, -hour) key picks the peak inside the aggregate,
    without a window or a second pass.
    """
    h = station_hour_volumes(buckets, stations, tz)
    key = F.struct(F.col("hour_volume"), (-F.col("hour")).alias("neg_hour"))
    return h.groupBy("stationid", "local_date").agg(
        F.max_by("hour", key).alias("peak_hour"),
        F.max("hour_volume").alias("peak_volume"),
        F.sum("hour_volume").cast("long").alias("day_volume"),
    )


def top_congested_stations(buckets: DataFrame, stations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with most vehicles below 5 mph (ties to the lower id).

    Per-station sums are one small aggregate; the top k is a
    ``TakeOrderedAndProject`` over them.
    """
    per = known_station_buckets(buckets, stations).groupBy("stationid").agg(
        F.sum("low_speed_volume").cast("long").alias("slow"),
        F.sum("total_volume").cast("long").alias("volume"),
    )
    top = per.orderBy(F.col("slow").desc(), F.col("stationid").asc()).limit(k)
    from pyspark.sql import Window
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("slow").desc(), F.col("stationid").asc())).cast("int"))
    names = stations.select("stationid", "locationtext")
    return ranked.join(names, "stationid", "left").select("rank", "stationid", "locationtext", "slow", "volume")


def detector_speed_classes(readings: DataFrame, tz: str = LOCAL_TZ, low: float = 5.0,
                           high: float = 80.0) -> DataFrame:
    """Readings and vehicles per detector, local date and speed class (low, high, other)."""
    s = F.coalesce("speed", F.lit(0.0))
    cls = F.when((s > 0) & (s < low), F.lit("low")).when(s > high, F.lit("high")).otherwise(F.lit("other"))
    r = readings.where(F.col("starttime").isNotNull())
    return r.groupBy("detectorid", local_date("starttime", tz).alias("local_date"), cls.alias("speed_class")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.coalesce("volume", F.lit(0).cast("long"))).cast("long").alias("vehicles"),
    )


def speed_histogram(readings: DataFrame, detectors: DataFrame, band_width: int = 5,
                    top_band: int = 100) -> DataFrame:
    """Vehicles and readings per highway and 5 mph speed band (100 and above in one band)."""
    r = readings.where(F.col("starttime").isNotNull() & F.col("volume").isNotNull()
                       & F.col("speed").isNotNull() & (F.col("speed") >= 0))
    r = r.join(detectors.select("detectorid", "highwayid"), "detectorid", "inner")
    band = F.least(F.floor(F.col("speed") / band_width) * band_width, F.lit(top_band)).cast("int")
    return r.groupBy("highwayid", band.alias("band")).agg(
        F.sum("volume").cast("long").alias("vehicles"),
        F.count(F.lit(1)).alias("readings"),
    )


def station_day_volume_from_readings(readings: DataFrame, detectors: DataFrame, stations: DataFrame,
                                     tz: str = LOCAL_TZ) -> DataFrame:
    """Daily vehicles per known station straight from readings (no bucket step)."""
    r = station_readings(readings, detectors).join(stations.select("stationid"), "stationid", "left_semi")
    return r.groupBy("stationid", local_date("starttime", tz).alias("local_date")).agg(
        F.sum("volume").cast("long").alias("volume"))


def station_hourly_occupancy(readings: DataFrame, detectors: DataFrame, stations: DataFrame,
                             tz: str = LOCAL_TZ) -> DataFrame:
    """Mean lane occupancy (percent of time a loop is covered) per station, local date and local hour.

    Lane detectors (classes 1 and 2) of known stations only; readings with a
    null occupancy or one outside 0-100 are left out of the mean but counted
    in ``readings``.
    """
    from loopstat.functions.timecols import local_hour
    d = detectors.where(F.col("detectorclass").isin(1, 2)).select("detectorid", "stationid").join(
        stations.select("stationid"), "stationid", "left_semi")
    r = readings.where(F.col("starttime").isNotNull()).join(d, "detectorid", "inner")
    ok = (F.col("occupancy") >= 0) & (F.col("occupancy") <= 100)
    return r.groupBy("stationid", local_date("starttime", tz).alias("local_date"),
                     local_hour("starttime", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(ok, F.col("occupancy"))).alias("mean_occupancy"))
