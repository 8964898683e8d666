"""Local-time expressions around the clock changes, independent of the session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopstat.functions import timecols

UTC = dt.timezone.utc


@pytest.fixture
def instants(spark):
    rows = [(dt.datetime(2026, 11, 1, 8, 30, tzinfo=UTC),),   # 01:30 PDT, first 01:30 of the autumn day
            (dt.datetime(2026, 11, 1, 9, 30, tzinfo=UTC),),   # 01:30 PST, the repeated hour
            (dt.datetime(2026, 9, 17, 6, 55, tzinfo=UTC),),   # 23:55 PDT on 16 September
            (dt.datetime(2026, 3, 8, 10, 30, tzinfo=UTC),)]   # 03:30 PDT, just after the spring change
    return spark.createDataFrame(rows, "ts timestamp")


def _collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_local_date_hour_weekday(spark, instants, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = _collect(instants.select(timecols.local_date("ts").alias("d"), timecols.local_hour("ts").alias("h"),
                                       timecols.local_weekday("ts").alias("w")), "d", "h", "w")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(dt.date(2026, 11, 1), 1, 7), (dt.date(2026, 11, 1), 1, 7), (dt.date(2026, 9, 16), 23, 3),
                   (dt.date(2026, 3, 8), 3, 7)]


def test_local_midnights_give_25_and_23_hour_days(spark):
    days = spark.createDataFrame([(dt.date(2026, 11, 1),), (dt.date(2026, 3, 8),), (dt.date(2026, 9, 17),)], "d date")
    start = F.unix_micros(timecols.local_instant("d"))
    end = F.unix_micros(timecols.local_instant(F.date_add("d", 1)))
    hours = [r[0] for r in days.select(((end - start) / F.lit(timecols.MICROS_PER_HOUR)).alias("h")).collect()]
    assert hours == [25.0, 23.0, 24.0]


def test_parameters_to_instants():
    assert timecols.to_instant("2026-09-17T00:00") == dt.datetime(2026, 9, 17, 7, tzinfo=UTC)
    assert timecols.to_instant("2026-11-15T00:00") == dt.datetime(2026, 11, 15, 8, tzinfo=UTC)
    assert timecols.to_instant("2011-09-15T00:00", "-07:53") == dt.datetime(2011, 9, 15, 7, 53, tzinfo=UTC)
    assert timecols.to_instant(dt.date(2026, 9, 17)) == dt.datetime(2026, 9, 17, 7, tzinfo=UTC)
    assert timecols.day_bounds("2026-11-01") == (dt.datetime(2026, 11, 1, 7, tzinfo=UTC),
                                                 dt.datetime(2026, 11, 2, 8, tzinfo=UTC))


def test_bucket_start_aligns_to_utc_marks(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 3, 23, 59, 59, 999999, tzinfo=UTC),),
                                (dt.datetime(2026, 10, 4, 0, 0, tzinfo=UTC),)], "ts timestamp")
    got = [r[0] for r in df.select(F.unix_micros(timecols.bucket_start("ts", 300))).collect()]
    assert got == [int(dt.datetime(2026, 10, 3, 23, 55, tzinfo=UTC).timestamp()) * 1_000_000,
                   int(dt.datetime(2026, 10, 4, 0, 0, tzinfo=UTC).timestamp()) * 1_000_000]
