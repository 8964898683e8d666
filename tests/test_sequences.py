"""Sequence jobs on made-up readings that cross UTC midnight, against a plain Python walk."""

from __future__ import annotations

import datetime as dt

from loopstat import schemas
from loopstat.operators import quality, series

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 10, 3, 23, 50, tzinfo=UTC)


def _readings(spark, rows):
    # made-up readings: (detector, seconds after BASE, volume, speed); received a minute later
    data = [(d, BASE + dt.timedelta(seconds=s), v, sp, 5, 0, 0, BASE + dt.timedelta(seconds=s + 60))
            for d, s, v, sp in rows]
    return spark.createDataFrame(data, schemas.READINGS)


def _sessions_by_hand(rows, gap):
    out = []
    for det in sorted({r[0] for r in rows}):
        times = sorted((r[1], r[2] or 0) for r in rows if r[0] == det)
        start, last, n, veh = times[0][0], times[0][0], 0, 0
        for t, v in times:
            if t - last > gap:
                out.append((det, start, last, n, veh))
                start, n, veh = t, 0, 0
            last, n, veh = t, n + 1, veh + v
        out.append((det, start, last, n, veh))
    return sorted(out)


def test_sessions_cross_midnight(spark):
    rows = [(1, s, 1, 50.0) for s in range(0, 3 * 86400, 300)]          # every 5 minutes for three days
    rows += [(1, 3 * 86400 + 3600, 2, 40.0), (1, 3 * 86400 + 3600, 2, 40.0)]  # a repeat after a gap
    rows += [(2, 590, None, None), (2, 1200, 3, 30.0), (2, 1801, 1, 20.0)]    # gaps of 610 s and 601 s
    rows += [(3, 0, 1, 10.0), (3, 600, 1, 10.0)]                               # exactly the gap apart
    def secs(ts):
        return int((ts.replace(tzinfo=UTC) - BASE).total_seconds())
    got = sorted((r["detectorid"], secs(r["session_start"]), secs(r["session_end"]), r["readings"], r["vehicles"])
                 for r in quality.detector_sessions(_readings(spark, rows)).collect())
    assert got == _sessions_by_hand(rows, 600)


def test_sessions_of_one_very_busy_detector(spark):
    rows = [(1, s, 1, 50.0) for s in range(0, 7200, 2) if not 3000 < s <= 3700]  # silent for 702 s
    rows += rows[:500] + [(2, 100, 1, 50.0)]
    def secs(ts):
        return int((ts.replace(tzinfo=UTC) - BASE).total_seconds())
    got = sorted((r["detectorid"], secs(r["session_start"]), secs(r["session_end"]), r["readings"], r["vehicles"])
                 for r in quality.detector_sessions(_readings(spark, rows)).collect())
    assert got == _sessions_by_hand(rows, 600) and len(got) == 3


def test_stuck_run_spans_days_and_breaks_on_change(spark):
    rows = [(7, s, 4, 55.0) for s in range(0, 2 * 86400, 3600)]   # 48 identical hourly readings
    rows += [(7, 2 * 86400, 4, 56.0)]                              # a change ends the run
    rows += [(8, s, 3, 40.0) for s in range(0, 40 * 20, 20)]       # 40 readings, but one null in the middle
    rows[-20] = (8, rows[-20][1], None, 40.0)
    deduped = quality.latest_reading_dedup(_readings(spark, rows))
    got = sorted((r["detectorid"], r["readings"]) for r in quality.stuck_detectors(deduped, 10).collect())
    assert got == [(7, 48), (8, 19), (8, 20)]


def test_equal_runs_of_one_day_stay_apart(spark):
    rows = [(7, 20 * i, 4, 55.0 + (i == 12)) for i in range(25)]   # 12 equal readings, another one, 12 equal readings
    got = [r["readings"] for r in quality.stuck_detectors(quality.latest_reading_dedup(_readings(spark, rows)), 10).collect()]
    assert got == [12, 12]


def test_reporting_gap_across_days(spark):
    det = spark.createDataFrame([(9, 1, 1.0, "X", 1, 1, 100)], schemas.DETECTORS)
    rows = [(9, 0, 1, 50.0), (9, 600, 1, 50.0), (9, 600 + 2 * 86400, 1, 50.0), (9, 600 + 2 * 86400 + 7200, 1, 50.0)]
    got = sorted(int(r["gap_seconds"]) for r in quality.reporting_gaps(_readings(spark, rows), det).collect())
    assert got == [7200, 2 * 86400]


def test_congestion_episode_across_midnight(spark):
    start = dt.datetime(2026, 10, 3, 23, 40, tzinfo=UTC)
    slow = [(5, start + dt.timedelta(minutes=5 * i), start + dt.timedelta(minutes=5 * i + 5), 10, 200.0, 0, 0)
            for i in range(8)]                                       # 23:40 to 00:20, mean 20 mph
    fast = [(5, start + dt.timedelta(minutes=40), start + dt.timedelta(minutes=45), 10, 600.0, 0, 0)]
    later = [(5, start + dt.timedelta(minutes=50), start + dt.timedelta(minutes=55), 10, 100.0, 0, 0)]
    buckets = spark.createDataFrame(slow + fast + later, schemas.BUCKETS)
    stations = spark.createDataFrame([(5, 1, "S", 0.0, 1.0, 0, 0, 1)], schemas.STATIONS)
    got = sorted((r["buckets"], r["volume"], r["min_speed"])
                 for r in series.congestion_episodes(buckets, stations).collect())
    assert got == [(1, 10, 10.0), (8, 80, 20.0)]


def test_a_new_reading_counts_however_late_and_a_repeat_never_does(spark, scratch):
    import datetime as dt

    from loopstat import schemas
    from loopstat.streaming import rollup
    t0 = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)

    def row(detector, days, volume, received):
        return (detector, t0 + dt.timedelta(days=days), volume, 50.0, 1, 0, 0, t0 + dt.timedelta(days=received))

    batches = [[row(1, 0, 5, 0), row(1, 9, 6, 9)], [row(1, 0, 7, 10), row(2, 1, 8, 10)]]  # both of the second are late
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        query = rollup.start_first_versions(spark.readStream.schema(schemas.READINGS).parquet(f"{scratch}/feed"),
                                            f"{scratch}/clean", f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()
    kept = sorted((r.detectorid, r.volume) for r in rollup.clean_readings(spark, f"{scratch}/clean").collect())
    assert kept == [(1, 5), (1, 6), (2, 8)]


def test_first_versions_are_added_without_writing_stored_readings_again(spark, scratch, monkeypatch):
    import datetime as dt

    from loopstat import schemas
    from loopstat.sources import partitions
    from loopstat.streaming import rollup
    monkeypatch.setattr(partitions, "MOST_FOLDERS", 3)
    monkeypatch.setattr(partitions, "SEGMENT_COMMITS", 4)  # the log is summed up on the way
    monkeypatch.setattr(partitions, "KEPT_VERSIONS", 2)
    t0 = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)
    add = rollup.upsert_batch(f"{scratch}/clean", ["detectorid", "starttime"], "reading_date", keep_stored=True)
    folders, written = [], []
    for k in range(9):  # made-up readings: batch k brings detector k, and detector 0 of another day once more
        rows = [(k, t0, k, None, 1, 0, 0, t0, t0.date()), (0, t0 - dt.timedelta(days=1), k, 50.0, 1, 0, 0, t0, t0.date() - dt.timedelta(days=1))]
        add(spark.createDataFrame(rows, rollup.CLEAN_READINGS), k)
        stored = partitions.folders_by_date(spark, f"{scratch}/clean")
        folders.append([len(stored[d]) for d in sorted(stored)])
        written.append(spark.read.parquet(stored[t0.date()][-1]).count())
    assert folders == [[1, n] for n in (1, 2, 3, 1, 2, 3, 1, 2, 3)]
    assert written == [1, 1, 1, 4, 1, 1, 7, 1, 1]
    kept = sorted((r.starttime.day, r.detectorid, r.volume) for r in rollup.clean_readings(spark, f"{scratch}/clean").collect())
    assert kept == [(1, k, k) for k in range(9)] + [(30, 0, 0)]
    add(spark.createDataFrame(rows, rollup.CLEAN_READINGS), 8)  # a replay
    assert rollup.clean_readings(spark, f"{scratch}/clean").count() == 10
    latest = list(partitions.versions(spark, f"{scratch}/clean").values())[-1]
    assert latest == partitions.folders_by_date(spark, f"{scratch}/clean")
