"""Trip times for drivers who leave at a given time and meet the speeds of each place when they get there.

When a driver enters a station depends on all stations before it, so a trip
cannot be summed up at once. All trips advance together instead, by rounds:
each is matched with the speeds along the rest of its route in the hour of day
it has reached, and an ordered fold over the route carries it on until it is
through or the hour is over. A round costs two joins, and there are as many
rounds as the longest trip has hours in which it enters a station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.functions.timecols import LOCAL_TZ, MICROS_PER_HOUR, local_hour
from loopstat.operators.graph import materialize, station_route

_BUCKETS_PER_HOUR = 12


def _speed(total_speed: str = "s", total_volume: str = "v"):
    return F.when((F.col(total_speed) > 0) & (F.col(total_volume) > 0), F.col(total_speed) / F.col(total_volume))


def _sums():
    return F.sum("total_speed").alias("s"), F.sum("total_volume").alias("v")


def usual_speeds(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """``stationid, hour, usual`` for every station and local hour of day.

    The first of these speeds that exists: of the station in that hour, of its
    highway in that hour, of its highway at any time.
    """
    hourly = buckets.join(stations.select("stationid", "highwayid"), "stationid").groupBy(
        "stationid", "highwayid", local_hour("startdate", tz).alias("hour")).agg(*_sums())
    hourly = materialize(hourly.withColumnsRenamed({"s": "total_speed", "v": "total_volume"}))
    own = hourly.select("stationid", "hour", _speed("total_speed", "total_volume").alias("own"))
    road = hourly.groupBy("highwayid", "hour").agg(*_sums()).select("highwayid", "hour", _speed().alias("road"))
    ever = hourly.groupBy("highwayid").agg(*_sums()).select("highwayid", _speed().alias("ever"))
    every = stations.select("stationid", "highwayid", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return every.join(own, ["stationid", "hour"], "left").join(road, ["highwayid", "hour"], "left").join(ever, "highwayid", "left").select(
        "stationid", "hour", F.coalesce("own", "road", "ever").alias("usual"))


def measured_speeds(buckets: DataFrame) -> DataFrame:
    """``stationid, clock_hour, speeds``: the speeds of a station's twelve buckets in one hour since 1970, null where unknown."""
    number = F.floor(F.unix_micros("startdate") / F.lit(MICROS_PER_HOUR // _BUCKETS_PER_HOUR))
    known = buckets.select("stationid", F.floor(number / F.lit(_BUCKETS_PER_HOUR)).alias("clock_hour"),
                           (number % _BUCKETS_PER_HOUR).cast("int").alias("number"),
                           _speed("total_speed", "total_volume").alias("speed")).where("speed is not null")
    by_number = known.groupBy("stationid", "clock_hour").agg(F.map_from_entries(F.collect_list(F.struct("number", "speed"))).alias("known"))
    return by_number.select("stationid", "clock_hour", F.transform(
        F.sequence(F.lit(0), F.lit(_BUCKETS_PER_HOUR - 1)), lambda k: F.col("known")[k]).alias("speeds"))


# One station after the other: ``at`` is the time in seconds, ``hop`` the next station to enter. A trip
# whose ``hop`` isn't the one at hand has left the hour and waits for the next round.
_DRIVE = """aggregate(ahead, struct(at, hop, measured, lost), (trip, x) -> if(
    trip.hop != x.hop OR floor(trip.at / 3600) != clock_hour, trip, named_struct(
        'at', trip.at + coalesce(x.length / coalesce(x.speeds[int(floor(trip.at / 300) % 12)], x.usual) * 3600, 0D),
        'hop', trip.hop + 1,
        'measured', trip.measured + int(x.speeds[int(floor(trip.at / 300) % 12)] IS NOT NULL),
        'lost', trip.lost OR coalesce(x.speeds[int(floor(trip.at / 300) % 12)], x.usual) IS NULL)))"""


def departure_trip_times(requests: DataFrame, stations: DataFrame, buckets: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Minutes from departure at ``requested_at`` until each requested trip has crossed its destination.

    A station is crossed at the speed of its bucket at the moment of entry, or
    else at its usual speed for that local hour (see ``usual_speeds``); one
    without a length takes no time. ``measured`` counts the stations with a
    speed of their own bucket. A station without any speed makes ``measured``
    and ``minutes`` null. Requests without a route have no row. The zone's
    offset must be whole hours.
    """
    route = materialize(station_route(requests, stations).select("request_id", F.col("hop").alias("stop"), "stationid").join(
        stations.select("stationid", "length"), "stationid"))
    usual, measured = materialize(usual_speeds(buckets, stations, tz)), materialize(measured_speeds(buckets))
    start = requests.select("request_id", F.col("requested_at").alias("departure"),
                            (F.unix_micros("requested_at") / F.lit(1e6)).alias("at")).dropDuplicates(["request_id"])
    trips = start.join(route.groupBy("request_id").agg(F.count("*").cast("int").alias("stations")), "request_id").select(
        "*", F.lit(0).alias("hop"), F.lit(0).alias("measured"), F.lit(False).alias("lost"))
    arrived, under_way = [], materialize(trips)
    while not under_way.isEmpty():
        now = under_way.withColumn("clock_hour", F.floor(F.col("at") / 3600)).withColumn(
            "hour", local_hour(F.timestamp_seconds("at"), tz))
        ahead = now.join(route, "request_id").where("stop >= hop").join(usual, ["stationid", "hour"]).join(
            measured, ["stationid", "clock_hour"], "left")
        driven = ahead.groupBy("request_id", "departure", "stations", "at", "hop", "measured", "lost", "clock_hour").agg(
            F.array_sort(F.collect_list(F.struct(F.col("stop").alias("hop"), "length", "usual", "speeds"))).alias("ahead"))
        after = materialize(driven.select("request_id", "departure", "stations", F.expr(_DRIVE).alias("trip")).select(
            "request_id", "departure", "stations", "trip.*"))
        arrived.append(after.where("lost OR hop = stations"))
        under_way = after.where("NOT lost AND hop < stations")
    done = trips.limit(0)
    for part in arrived:
        done = done.unionByName(part)
    known = ~F.col("lost")
    return done.select("request_id", "departure", "stations", F.when(known, F.col("measured")).alias("measured"),
                       F.when(known, (F.col("at") - F.unix_micros("departure") / F.lit(1e6)) / 60).alias("minutes"))
