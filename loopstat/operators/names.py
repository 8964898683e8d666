"""The station that a mistyped name was probably meant for: nearest names by edit distance.

Two texts within k edits share one of their 2k + 1 rarest letter pairs, so
names are joined on those instead of all with all. The search starts at one
edit and doubles; a name that finds a station is done. Names unlike every
station, and very short ones, are at last compared by length: with stations
whose length differs by no more than the best distance known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopstat.operators.graph import materialize

EDITS = (1, 2, 4)


def plain(name: str) -> Column:
    """A name in lower case, without surrounding white space and with single spaces inside."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)\s+", " "), "^ | $", ""))


def typed_names(edits: DataFrame, requests: DataFrame, stations: DataFrame) -> DataFrame:
    """``typed_name, uses`` of the names in edits and route requests that equal no station's name."""
    sources = [edits.select(F.col("locationtext").alias("typed_name"), "edit_id").distinct().select("typed_name")]
    sources += [requests.select(F.col(c).alias("typed_name")) for c in ("origin", "destination")]
    every = sources[0].unionAll(sources[1]).unionAll(sources[2]).where("typed_name is not null")
    return every.groupBy("typed_name").agg(F.count("*").alias("uses")).join(
        stations.select(F.col("locationtext").alias("typed_name")), "typed_name", "left_anti")


def _pairs(names: DataFrame) -> DataFrame:
    """``name, pair``: each two letters in a row, with a number that tells repeated pairs of a name apart."""
    places = names.where(F.length("name") > 1).select("name", F.explode(F.sequence(F.lit(1), F.length("name") - 1)).alias("at"))
    pairs = places.select("name", F.substring("name", F.col("at"), F.lit(2)).alias("letters"), "at")
    number = F.row_number().over(Window.partitionBy("name", "letters").orderBy("at"))
    return pairs.select("name", F.struct("letters", number.alias("number")).alias("pair"))


def _rarest_first(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    order = Window.partitionBy("name").orderBy(F.coalesce("stations", F.lit(0)), "pair")
    return pairs.join(counts, "pair", "left").select("name", "pair", F.row_number().over(order).alias("rank"))


def _nearest(candidates: DataFrame, most: Column) -> DataFrame:
    """The closest of each name's candidate stations within ``most`` edits; ties go to the lowest id."""
    near = candidates.withColumn("distance", F.levenshtein("name", "station_name"))
    return near.where(F.col("distance") <= most).groupBy("name").agg(
        F.min(F.struct("distance", "stationid", "locationtext")).alias("best"))


def nearest_stations(names: DataFrame, stations: DataFrame) -> DataFrame:
    """``name, best`` for distinct plain names, with the distance, id and stored name of the nearest station."""
    known = materialize(stations.where("locationtext is not null").groupBy(plain("locationtext").alias("station_name")).agg(
        F.min(F.struct("stationid", "locationtext")).alias("s")).select("station_name", "s.*"))
    counts = _pairs(known.select(F.col("station_name").alias("name"))).groupBy("pair").agg(F.count("*").alias("stations"))
    counts = materialize(counts)
    own = materialize(_rarest_first(_pairs(names), counts))
    theirs = materialize(_rarest_first(_pairs(known.select(F.col("station_name").alias("name"))), counts).withColumnRenamed("name", "station_name"))
    exact = names.join(known, F.col("name") == F.col("station_name"))
    found = materialize(_nearest(exact, F.lit(0)))
    for edits in EDITS:
        left = own.join(found, "name", "left_anti").where((F.length("name") > 2 * edits + 1) & (F.col("rank") <= 2 * edits + 1))
        meet = left.select("name", "pair").join(theirs.where(F.col("rank") <= 2 * edits + 1).select("station_name", "pair"), "pair")
        near = _nearest(meet.select("name", "station_name").distinct().join(known, "station_name"), F.lit(edits))
        found = materialize(found.unionByName(near))
    # any one station bounds the distance of those left, and so the lengths to look at
    some = known.agg(F.min("station_name")).first()[0] or ""
    bound = F.levenshtein("name", F.lit(some))
    lengths = F.sequence(F.greatest(F.length("name") - bound, F.lit(0)), F.length("name") + bound)
    by_length = names.join(found, "name", "left_anti").select("name", F.explode(lengths).alias("length"))
    rest = by_length.join(known.withColumn("length", F.length("station_name")), "length")
    return found.unionByName(_nearest(rest, F.col("distance")))


def station_name_suggestions(edits: DataFrame, requests: DataFrame, stations: DataFrame) -> DataFrame:
    """For every typed name that no station has, the station with the nearest name, and how often it was typed.

    Case and white space don't count towards the distance; accents do.
    """
    typed = materialize(typed_names(edits, requests, stations).withColumn("name", plain("typed_name")))
    best = nearest_stations(typed.select("name").distinct(), stations)
    return typed.join(best, "name").select("typed_name", "best.stationid", "best.locationtext", "best.distance", "uses")
