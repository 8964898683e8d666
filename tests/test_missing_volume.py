"""Volume estimates: better than a highway's mean on dates the model never saw, and blind to them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loopstat.operators import missing_volume as mv
from loopstat.sources.tables import Inputs


@pytest.fixture(scope="module")
def t(spark):
    return Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_estimates_beat_the_highway_mean_by_a_fifth(t, scratch):
    found = mv.missing_volume_estimates(t.readings, t.detectors, t.stations, f"{scratch}/totals")
    assert found.where("estimate is null or estimate < 0 or (kind = 'missing') != (volume is null)").isEmpty()
    roads = t.stations.select("stationid", "highwayid")
    volumes = mv.lane_volumes(t.readings, t.detectors, t.stations)
    means = volumes.where(~mv.is_check("startdate")).join(roads, "stationid").groupBy("highwayid").agg(F.avg("volume").alias("mean"))
    checks = found.where("kind = 'check'").join(roads, "stationid").join(means, "highwayid").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("estimate") - F.col("volume"))).alias("own"),
        F.avg(F.abs(F.col("mean") - F.col("volume"))).alias("mean")).first()
    assert checks.n >= 1000 and checks.own < 0.5 * checks.mean
    totals = found.sparkSession.read.parquet(f"{scratch}/totals")
    assert totals.agg(F.sum("measured")).first()[0] == volumes.agg(F.sum("volume")).first()[0]
    missing = found.where("kind = 'missing'").agg(F.sum("estimate")).first()[0]
    assert totals.agg(F.sum("estimated")).first()[0] == pytest.approx(missing)


def test_check_dates_do_not_reach_the_model(spark, sf001):
    small = Inputs(spark, sf001)
    changed = small.readings.withColumn("volume", F.when(mv.is_check("starttime"), F.col("volume") + 1000).otherwise(F.col("volume")))

    def estimates(readings):
        found = mv.missing_volume_estimates(readings, small.detectors, small.stations)
        return {(r.stationid, r.startdate): round(r.estimate, 6) for r in found.where("kind = 'check'").collect()}

    assert estimates(small.readings) == estimates(changed)


def test_no_readings_give_no_rows(spark, sf0001):
    small = Inputs(spark, sf0001)
    assert mv.missing_volume_estimates(small.readings.limit(0), small.detectors, small.stations).isEmpty()
