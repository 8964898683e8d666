"""Speed maps: values stay within their neighbours', and a stored map opens only what is asked for."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loopstat.operators.contour import publish_contour, speed_contour_map

T0 = dt.datetime(2026, 10, 1, 0, 0, tzinfo=dt.timezone.utc)


def test_points_near_two_made_up_stations(spark, scratch):
    stations = spark.createDataFrame([(1, 7, 1.0), (2, 7, 1.7), (3, 8, None)], "stationid long, highwayid long, milepost double")
    buckets = spark.createDataFrame([(1, T0, 10, 300.0), (2, T0, 30, 1800.0), (3, T0, 5, 100.0), (1, T0 + dt.timedelta(hours=1), 0, 0.0)],
                                    "stationid long, startdate timestamp, total_volume long, total_speed double")
    written = publish_contour(speed_contour_map(buckets, stations), f"{scratch}/map")
    rows = {(r["milepost"], r["minutes"]): (r["buckets"], r["speed"]) for r in written.withColumn(
        "minutes", (F.unix_seconds("startdate") - int(T0.timestamp())) / 60).collect()}
    # station 1 reaches -0.5 to 2.5 and station 2 reaches 0.5 to 3.0
    assert {m for m, _ in rows} == {-0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0}
    assert {t for _, t in rows} == set(range(-15, 16, 5))
    one, two = 10 * math.exp(-1.0), 30 * math.exp(-0.4)
    for minutes in (0, -15):
        assert rows[1.5, minutes] == (2, pytest.approx((one * 30 + two * 60) / (one + two)))
    assert rows[-0.5, 0] == (1, 30.0) and rows[3.0, 10] == (1, 60.0)
    day = written.where("highwayid = 7 AND map_date = date'2026-09-30'")
    assert len(day.inputFiles()) >= 1 and day.count() == 8 * 3
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "map_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
