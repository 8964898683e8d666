"""The versioned bucket table: kept states, reruns, stops, and upkeep over many small batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loopstat import schemas
from loopstat.operators import rollup
from loopstat.sources import bucket_versions, partitions

DETECTORS = [(1, 10), (2, 20)]


def _day(i: int) -> dt.datetime:
    return dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)


def _readings(spark, rows):
    """Made-up readings: (detector, day of the reading, vehicles, day of arrival)."""
    return spark.createDataFrame(
        [(d, None if t is None else _day(t), v, 50.0, _day(a)) for d, t, v, a in rows],
        "detectorid long, starttime timestamp, volume long, speed double, received_at timestamp")


def _bag(df):
    return sorted(map(tuple, df.select(*schemas.BUCKET_COLUMNS).collect()))


def _report(spark, root, keep):
    return [tuple(r) for r in bucket_versions.version_report(spark, root, keep).orderBy("batch_date").collect()]


# day 2 brings a late reading without vehicles for day 0; day 4 brings one without a time
ROWS = [(1, 0, 5, 0), (2, 0, 7, 0), (1, 1, 3, 1), (1, 0, 0, 2), (1, 2, 4, 2), (2, None, 9, 4), (2, 5, 1, 5)]


@pytest.fixture
def detectors(spark):
    return spark.createDataFrame(DETECTORS, "detectorid long, stationid long")


def test_versions_report_what_each_batch_added_and_changed(spark, detectors, scratch):
    readings = _readings(spark, ROWS)
    bucket_versions.apply_arrivals(readings, detectors, scratch, keep=4)
    expected = [(_day(1).date(), 3, 15, 1, 0), (_day(2).date(), 4, 19, 1, 1), (_day(4).date(), 4, 19, 0, 0), (_day(5).date(), 5, 20, 1, 0)]
    assert _report(spark, scratch, 4) == expected
    bucket_versions.apply_arrivals(readings, detectors, scratch, keep=4)
    assert _report(spark, scratch, 4) == expected
    for day, *_ in expected:
        so_far = readings.where(F.col("received_at") < F.lit(day + dt.timedelta(days=1)))
        assert _bag(bucket_versions.read_version(spark, scratch, day, keep=4)) == _bag(rollup.bucket_rollup(so_far, detectors))
    with pytest.raises(LookupError):
        bucket_versions.read_version(spark, scratch, _day(0).date(), keep=4)


def test_many_batches_keep_log_and_folders_short(spark, detectors, scratch, monkeypatch):
    monkeypatch.setattr(partitions, "SEGMENT_COMMITS", 2)
    rows = [(1, 0, 1, i) for i in range(9)] + [(2, i, 2, i) for i in range(9)]
    readings = _readings(spark, rows)
    for i in range(9):
        arrived = readings.where(F.col("received_at") <= F.lit(_day(i)))
        if i == 6:
            reader = bucket_versions.read_version(spark, scratch, _day(5).date(), keep=3)
            before = _bag(reader)
        bucket_versions.apply_arrivals(arrived, detectors, scratch, keep=3)
    assert _report(spark, scratch, 3) == [(_day(i).date(), i + 2, 3 * (i + 1), 1, 1) for i in (6, 7, 8)]
    assert partitions.log(spark, scratch).where("run_id IS NOT NULL").select("run_id").distinct().count() == 9
    assert len(os.listdir(f"{scratch}/_segments")) <= 2
    # day 0 is rewritten by every batch: only its three kept states are left on disk
    left = [v for v in os.listdir(f"{scratch}/data") if os.path.isdir(f"{scratch}/data/{v}/_date_dir={_day(0).date()}")]
    assert len(left) == 3
    assert len(before) == 7


def test_stopped_batch_is_applied_once(spark, detectors, scratch, monkeypatch):
    readings = _readings(spark, ROWS)
    commit, calls = partitions._commit, []

    def stops_at_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return commit(*args)

    monkeypatch.setattr(partitions, "_commit", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        bucket_versions.apply_arrivals(readings, detectors, scratch)
    bucket_versions.apply_arrivals(readings, detectors, scratch)
    assert [r[:3] for r in _report(spark, scratch, 7)][-1] == (_day(5).date(), 5, 20)
    assert len(calls) == 6


def test_folders_of_earlier_runs_are_never_removed(spark, detectors, scratch, monkeypatch):
    readings = _readings(spark, ROWS)
    bucket_versions.apply_arrivals(readings.where(F.col("received_at") <= F.lit(_day(1))), detectors, scratch, keep=1)
    stored = set(os.listdir(f"{scratch}/data"))
    monkeypatch.setattr(partitions, "_written_dates", {})  # as in a new run
    bucket_versions.apply_arrivals(readings, detectors, scratch, keep=1)
    assert stored <= set(os.listdir(f"{scratch}/data"))
