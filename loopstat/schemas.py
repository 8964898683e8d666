"""Declared schemas of the input tables and of the derived tables."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("detectorid", T.LongType()),
    T.StructField("starttime", T.TimestampType()),
    T.StructField("volume", T.LongType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("occupancy", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("dqflags", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

DETECTORS = T.StructType([
    T.StructField("detectorid", T.LongType()),
    T.StructField("highwayid", T.LongType()),
    T.StructField("milepost", T.DoubleType()),
    T.StructField("locationtext", T.StringType()),
    T.StructField("detectorclass", T.IntegerType()),
    T.StructField("lanenumber", T.IntegerType()),
    T.StructField("stationid", T.LongType()),
])

STATIONS = T.StructType([
    T.StructField("stationid", T.LongType()),
    T.StructField("highwayid", T.LongType()),
    T.StructField("locationtext", T.StringType()),
    T.StructField("milepost", T.DoubleType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("upstream", T.LongType()),
    T.StructField("downstream", T.LongType()),
    T.StructField("numberlanes", T.IntegerType()),
])

HIGHWAYS = T.StructType([
    T.StructField("highwayid", T.LongType()),
    T.StructField("direction", T.StringType()),
    T.StructField("highwayname", T.StringType()),
])

MILEPOST_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("locationtext", T.StringType()),
    T.StructField("milepost_text", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("submitted_by", T.StringType()),
])

ROUTE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

BUCKETS = T.StructType([
    T.StructField("stationid", T.LongType()),
    T.StructField("startdate", T.TimestampType()),
    T.StructField("enddate", T.TimestampType()),
    T.StructField("total_volume", T.LongType()),
    T.StructField("total_speed", T.DoubleType()),
    T.StructField("high_speed_volume", T.LongType()),
    T.StructField("low_speed_volume", T.LongType()),
])

STATION_DIRECTORY = T.StructType([
    T.StructField("stationid", T.LongType()),
    T.StructField("locationtext", T.StringType()),
    T.StructField("milepost", T.DoubleType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("upstream", T.LongType()),
    T.StructField("downstream", T.LongType()),
])

BUCKET_COLUMNS = [f.name for f in BUCKETS.fields]
MEASURES = ["total_volume", "total_speed", "high_speed_volume", "low_speed_volume"]
