"""Labelled periods, trips, traffic jams and corrected buckets on small made-up rows, and the laws they keep."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loopstat import schemas
from loopstat.functions.timecols import to_instant
from loopstat.operators import congestion, quality, roads, rollup, series, trips
from loopstat.sources import files, partitions
from loopstat.sources.tables import Inputs

UTC = dt.timezone.utc
START = dt.datetime(2026, 9, 15, 15, tzinfo=UTC)  # 08:00 on the road's clock
FIVE = dt.timedelta(minutes=5)


def made_buckets(spark, rows):
    """Buckets from (station, start, volume, mean speed)."""
    return spark.createDataFrame([(s, at, at + FIVE, v, v * mph, 0, 0) for s, at, v, mph in rows], schemas.BUCKETS)


def made_stations(spark, rows):
    """Stations from (id, highway, length, upstream, downstream); each is named after its id."""
    return spark.createDataFrame([(i, h, f"S{i}", 1.0, n, up, down, 3) for i, h, n, up, down in rows], schemas.STATIONS)


def test_a_trip_uses_the_speed_of_each_place_and_time(spark):
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    stations = made_stations(spark, [(1, 7, 4.0, 0, 2), (2, 7, 30.0, 1, 3), (3, 7, 5.0, 2, 4), (4, 7, None, 3, 5), (5, 8, 6.0, 4, 0),
                                     (6, 9, 1.0, 0, 0)])
    buckets = made_buckets(spark, [
        (1, START, 10, 60.0),                # entered at 08:00: its own bucket, 4 minutes
        (2, START + day, 10, 30.0),          # the same hour on another day: 60 minutes
        (2, START + FIVE, 0, 0.0),           # no vehicles, no speed
        (1, START + hour, 10, 20.0), (2, START + hour, 30, 40.0),  # station 3 at 09:04: its highway in that hour, 35 mph
        (5, START - 5 * hour, 10, 12.0)])    # station 5: its highway at any time, 30 minutes
    requests = spark.createDataFrame([
        (1, "S1", "S5", "downstream", START), (2, "S1", "S1", "downstream", START), (3, "S6", "S6", "upstream", START),
        (4, "S5", "S1", "downstream", START), (5, "S3", "S3", "downstream", START + 12 * hour)], schemas.ROUTE_REQUESTS)
    got = {r.request_id: (r.stations, r.measured, r.minutes) for r in trips.departure_trip_times(requests, stations, buckets).collect()}
    assert got.keys() == {1, 2, 3, 5}
    assert got[1][:2] == (5, 1) and got[1][2] == pytest.approx(4 + 60 + 5 / 35 * 60 + 0 + 30)
    assert got[2] == (1, 1, pytest.approx(4)) and got[3] == (1, None, None)
    assert got[5] == (1, 0, pytest.approx(5 / ((600 + 300 + 200 + 1200) / 60) * 60))


def test_jams_join_neighbours_across_midnight(spark):
    night = dt.datetime(2026, 9, 15, 23, 55, tzinfo=UTC)
    stations = made_stations(spark, [(1, 7, 1.0, 0, 2), (2, 7, 2.0, 0, 0), (3, 7, None, 3, 0), (4, 8, 4.0, 0, 99)])
    slow = [(2, night), (2, night + FIVE), (1, night + FIVE), (1, night + 2 * FIVE), (3, night), (3, night + 2 * FIVE), (4, night)]
    buckets = made_buckets(spark, [(s, at, 5, 20.0) for s, at in slow] + [(3, night + FIVE, 5, 60.0), (1, night, 0, 0.0)])
    got = sorted(tuple(r)[1:] for r in congestion.congestion_events(buckets, stations).collect())
    end = [(night + k * FIVE).replace(tzinfo=None) for k in range(4)]
    assert [(f, e.astimezone(UTC).replace(tzinfo=None), *rest) for f, e, *rest in got] == [
        (2, end[3], 2, 4, 20, 3.0), (3, end[1], 1, 1, 5, 0.0), (3, end[3], 1, 1, 5, 0.0), (4, end[1], 1, 1, 5, 4.0)]


def test_jams_hold_every_slow_spell_once(spark, sf001):
    t = Inputs(spark, sf001)
    b = rollup.bucket_rollup(t.readings, t.detectors)
    sums = [F.sum("buckets"), F.sum("volume")]
    assert congestion.congestion_events(b, t.stations).agg(*sums).first() == series.congestion_episodes(b, t.stations).agg(*sums).first()


def test_corrections_replace_readings_whatever_the_batches(spark, scratch):
    detectors = spark.createDataFrame([(1, 7, 1.0, "S", 1, 1, 70)], schemas.DETECTORS)

    def reading(minute, volume, speed, hours_late):
        at = START + dt.timedelta(minutes=minute)
        return (1, at, volume, speed, 1, 0, 0, at + dt.timedelta(hours=hours_late))

    # made-up readings: a repeat, a correction, an invalid correction, one that comes two days late
    rows = [reading(0, 5, 50.0, 0), reading(0, 5, 50.0, 0), reading(1, 4, 40.0, 0), reading(1, 6, 60.0, 30), reading(0, 9, -1.0, 30),
            reading(7, 3, 30.0, 49), reading(1500, 2, 20.0, 0)]
    readings = spark.createDataFrame(rows, schemas.READINGS)
    expected = [(START, 11, 610.0), (START + FIVE, 3, 90.0), (START + 300 * FIVE, 2, 40.0)]
    cutoffs = [START + dt.timedelta(hours=h) for h in (1, 26, 31, 48)]
    for k, own in enumerate(([], cutoffs, cutoffs[1:2])):
        for _ in range(2):
            table = files.corrected_bucket_merge(readings, detectors, f"{scratch}/{k}", own)
            assert sorted((r.startdate.astimezone(UTC), r.total_volume, r.total_speed) for r in table.collect()) == expected
        assert len(partitions.applied_runs(spark, f"{scratch}/{k}")) <= len(own) + 1


def test_corrected_merge_resumes_after_a_stop(spark, sf0001, scratch, monkeypatch):
    t, write, calls = Inputs(spark, sf0001), partitions.write_dates, []

    def stops_at_second(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(*args, **kwargs)

    monkeypatch.setattr(partitions, "write_dates", stops_at_second)
    cutoffs = ["2026-10-01T00:00:00+00:00", "2026-10-20T00:00:00+00:00"]
    with pytest.raises(RuntimeError, match="stopped"):
        files.corrected_bucket_merge(t.readings, t.detectors, scratch, cutoffs)
    got = files.corrected_bucket_merge(t.readings, t.detectors, scratch, cutoffs)
    whole = rollup.bucket_rollup(quality.latest_reading_dedup(quality.clean_readings(t.readings, t.detectors)), t.detectors)
    columns = ["stationid", "startdate", "total_volume", F.round("total_speed", 6)]
    assert got.count() == whole.count() and got.select(*columns).exceptAll(whole.select(*columns)).isEmpty()


def test_only_dates_with_a_peak_in_the_range_are_opened(spark, sf0001, scratch):
    t = Inputs(spark, sf0001)
    b = rollup.bucket_rollup(t.readings, t.detectors)
    files.publish_buckets(b, scratch)
    assert roads.peak_dates("2026-09-17T10:00", "2026-09-17T15:00") == []
    assert roads.peak_dates("2026-09-17T10:00", "2026-09-17T23:00") == [dt.date(2026, 9, 17), dt.date(2026, 9, 18)]  # 16:00-18:00 is 23:00-01:00 UTC
    assert roads.peak_dates("2026-09-17", "2026-09-17T12:00") == [dt.date(2026, 9, 17)]
    name = t.highways.where("highwayname is not null and direction is not null").first()
    asked = {"road": f" {name.highwayname.lower()} ", "direction": name.direction.lower(), "lo": "2026-09-17", "hi": "2026-09-19T12:00"}
    days = roads.peak_dates(asked["lo"], asked["hi"])
    opened = files.read_buckets(spark, scratch, days).inputFiles()
    assert {f.split("_date_dir=")[1][:10] for f in opened} <= {str(d) for d in days}
    stored = roads.stored_road_peak_times(spark, scratch, t.stations, t.highways, **asked).collect()
    assert sorted(stored) == sorted(roads.named_road_peak_times(b, t.stations, t.highways, **asked).collect())
