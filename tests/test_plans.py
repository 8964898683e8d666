"""Physical-plan checks: pruned scans, partition filters, broadcast dimensions, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest

from loopstat.plans import jobs

@pytest.fixture(autouse=True)
def _no_cached_tables(spark):
    spark.catalog.clearCache()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [n for n in ("bucket_rollup", "station_daily_volume", "corridor_peak_travel_time", "station_travel_times",
                          "apply_milepost_edits", "latest_reading_dedup", "moving_average_speed",
                          "congestion_episodes", "approx_speed_quantiles", "detector_sessions", "stuck_detectors")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_rollup_prunes_columns_and_broadcasts_detectors(spark, sf001):
    df = jobs.bucket_rollup(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    read_schemas = [line for line in plan.splitlines() if "loop_readings" in line]
    assert read_schemas and all(
        c not in line for line in read_schemas for c in ("occupancy", "received_at", "dqflags"))


@pytest.mark.parametrize("name", ["reporting_gaps", "detector_sessions"])
def test_gap_jobs_read_once_and_combine_readings_before_the_shuffle(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert sum("loop_readings.parquet" in line for line in plan.splitlines()) == 1
    assert "Aggregate" in plan[plan.rindex("Window"):]  # the lowest window sorts sums, not readings


def test_range_read_opens_only_its_dates(spark, sf001, scratch):
    from loopstat.operators import rollup
    from loopstat.sources import files, partitions
    from loopstat.sources.tables import Inputs
    t = Inputs(spark, sf001)
    root = f"{scratch}/buckets"
    files.publish_buckets(rollup.bucket_rollup(t.readings, t.detectors), root)
    lo, hi = dt.datetime(2026, 9, 17, 7, tzinfo=dt.timezone.utc), dt.datetime(2026, 9, 18, 7, tzinfo=dt.timezone.utc)
    assert len(partitions.current_folders(spark, root, lo.date(), hi.date())) == 2
    got = files.read_bucket_range(spark, root, lo, hi)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_date_dir=2026-09-16" not in plan and "_date_dir=2026-09-19" not in plan
    full = files.read_buckets(spark, root)
    expected = full.where((full.startdate >= lo) & (full.enddate < hi))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_corridor_peaks_scan_readings_once(spark, sf001):
    plan = _plan(jobs.corridor_peak_travel_time(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "loop_readings" in line]
    assert len(scans) == 1


def test_more_readings_make_more_tasks_for_stuck_runs(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "READINGS_PER_TASK", 1000)
    readings = jobs.Inputs(spark, sf001).readings.count()
    assert jobs.stuck_detectors(spark, sf001).rdd.getNumPartitions() == 1 + readings // 1000
