"""Laws the jobs must keep whatever the data: conservation, additivity, error bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopstat.operators import approx, edits, rollup, volume
from loopstat.plans import jobs
from loopstat.sources.tables import Inputs


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Inputs(spark, sf001)


@pytest.fixture(scope="module")
def buckets(t):
    return rollup.bucket_rollup(t.readings, t.detectors).cache()


def _same(a, b):
    """Equal bags of rows; doubles compared after rounding, as sums in another order differ in the last bits."""
    def rounded(df):
        return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    a, b = rounded(a), rounded(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_volume_is_conserved(t, buckets):
    diffs = volume.volume_conservation_check(t.readings, buckets)
    assert diffs.where(F.col("difference") != 0).count() == 0
    assert buckets.where(F.col("low_speed_volume") + F.col("high_speed_volume") > F.col("total_volume")).count() == 0


def test_rollup_ignores_partitioning(t, buckets):
    shuffled = t.readings.repartition(13)
    _same(rollup.bucket_rollup(shuffled, t.detectors), buckets)


def test_wider_buckets_equal_direct_rollup(t, buckets):
    for width in ("15 minutes", "1 hour", "1 day"):
        _same(rollup.rebucket(buckets, width), rollup.bucket_rollup(t.readings, t.detectors, width=width))


def test_adjacent_ranges_add_up(t, buckets):
    parts = [("2026-09-17T00:00", "2026-10-01T00:00"), ("2026-10-01T00:00", "2026-11-03T00:00")]
    pieces = [volume.range_volume(buckets, t.stations, lo, hi, drop_last_bucket=False) for lo, hi in parts]
    whole = volume.range_volume(buckets, t.stations, parts[0][0], parts[1][1], drop_last_bucket=False)
    summed = pieces[0].unionByName(pieces[1]).groupBy("stationid").agg(F.sum("volume").alias("volume"))
    _same(summed.select("stationid", F.col("volume").cast("long").alias("volume")), whole)


def test_daily_volumes_add_to_station_totals(t, buckets):
    daily = volume.station_daily_volume(buckets, t.stations).groupBy("stationid").agg(F.sum("volume").alias("v"))
    total = rollup.known_station_buckets(buckets, t.stations).groupBy("stationid").agg(F.sum("total_volume").alias("v"))
    _same(daily, total)


def test_distinct_detectors_within_five_percent(t):
    est = approx.approx_distinct_detectors(t.readings)
    exact = t.readings.where(F.col("starttime").isNotNull()).groupBy(
        jobs.approx.local_date("starttime").alias("local_date")).agg(F.countDistinct("detectorid").alias("exact"))
    j = est.join(exact, "local_date")
    assert j.count() == est.count()
    assert j.where(F.abs(F.col("detectors") - F.col("exact")) > F.col("exact") * 0.05).count() == 0


def test_heavy_hitters_bounds(t):
    n = t.readings.count()
    hh = approx.heavy_hitter_detectors(t.readings)
    exact = t.readings.groupBy("detectorid").count()
    j = hh.join(exact, "detectorid")
    assert j.where(F.abs(F.col("est_rows") - F.col("count")) > n * 0.001).count() == 0
    big = {r[0] for r in exact.where(F.col("count") >= n * 0.05).collect()}
    assert big <= {r[0] for r in hh.collect()}


def test_sampled_volume_within_three_sigma(t):
    f = 0.01
    r = t.readings.where(F.col("starttime").isNotNull()).join(
        t.detectors.select("detectorid", "highwayid"), "detectorid").select(
        "highwayid", F.coalesce("volume", F.lit(0)).alias("v"))
    exact = r.groupBy("highwayid").agg(F.sum("v").alias("V"), F.sum(F.col("v") * F.col("v")).alias("Q"))
    misses = 0
    for seed in range(5):
        est = approx.sampled_volume_estimate(t.readings, t.detectors, f, seed)
        j = est.join(exact, "highwayid")
        misses += j.where(F.abs(F.col("est_volume") - F.col("V"))
                          > 3 * F.sqrt(F.col("Q") * (1 - f) / f)).count()
    assert misses <= 1


def test_stations_as_of_moves_from_table_to_final(t):
    before = edits.stations_as_of(t.stations, t.edits, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    _same(before, t.stations)
    after = edits.stations_as_of(t.stations, t.edits, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    _same(after, edits.apply_milepost_edits(t.stations, t.edits))


def test_forecast_no_worse_than_group_means(spark, t, buckets):
    from loopstat.operators import forecast
    targets = forecast.peak_targets(buckets, t.stations).cache()
    cutoff = dt.date(2026, 11, 2)
    pred = forecast.predict_travel_times(forecast.fit_travel_time_model(targets, cutoff), targets, cutoff)
    test = targets.where(F.col("local_date") >= F.lit(cutoff))
    assert pred.count() == test.count()
    base = targets.where(F.col("local_date") < F.lit(cutoff)).groupBy("highwayid", "period", "day_type").agg(
        F.avg("travel_minutes").alias("b"))
    j = test.join(pred, ["highwayid", "local_date", "period"]).join(base, ["highwayid", "period", "day_type"])
    m = j.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("travel_minutes"))).alias("model"),
              F.avg(F.abs(F.col("b") - F.col("travel_minutes"))).alias("base")).first()
    assert m["model"] <= m["base"] + 1e-9


def test_dedup_is_idempotent(t):
    from loopstat.operators import quality
    once = quality.latest_reading_dedup(t.readings)
    _same(quality.latest_reading_dedup(once), once)
    _same(quality.latest_reading_dedup(t.readings.repartition(7).union(t.readings.limit(0))), once)
