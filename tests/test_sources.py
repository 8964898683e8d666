"""Round trips through CSV and the stored tables, and the publish and merge protocols."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from loopstat.operators import edits, rollup
from loopstat.sources import files, partitions, store
from loopstat.sources.tables import Inputs


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return Inputs(spark, sf0001)


def _same(a, b):
    a = a.select(*[F.round(c, 6).alias(c) if ty == "double" else F.col(c) for c, ty in a.dtypes])
    b = b.select(*[F.round(c, 6).alias(c) if ty == "double" else F.col(c) for c, ty in b.dtypes])
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_binds_by_header_and_quarantines_bad_lines(spark, scratch):
    raw = f"{scratch}/raw"
    with open(f"{scratch}/part.csv", "w") as fh:
        # made-up readings: columns out of order, one bad number, one bad time, one empty field
        fh.write("speed,starttime,detectorid,volume\n")
        fh.write("61.5,2026-11-01 01:30:00-07,7,3\n")
        fh.write("62.0,2026-11-01 01:30:00-08,7,4\n")
        fh.write("63.0,2026-11-01 02:00:00-08,7,x\n")
        fh.write(",not a time,8,1\n")
        fh.write(",2026-11-02 00:00:00-08,9,\n")
    import shutil
    shutil.copytree(scratch, raw, ignore=lambda d, names: [n for n in names if not n.endswith(".csv")])
    got = files.read_readings_csv(spark, raw, quarantine_path=f"{scratch}/quarantine")
    rows = sorted(got.collect(), key=lambda r: (r["detectorid"], str(r["starttime"])))
    assert [(r["detectorid"], r["volume"], r["speed"]) for r in rows] == [(7, 3, 61.5), (7, 4, 62.0), (9, None, None)]
    assert (rows[1]["starttime"] - rows[0]["starttime"]).total_seconds() == 3600
    bad = spark.read.option("header", True).csv(f"{scratch}/quarantine")
    assert sorted(r["failed_columns"] for r in bad.collect()) == ["starttime", "volume"]


def test_publish_keeps_versions_and_hides_uncommitted(spark, t, scratch):
    root = f"{scratch}/stations"
    first = store.publish(t.stations, root, run_id="a")
    second = store.publish(t.stations.limit(5), root, run_id="b")
    assert store.read_latest(spark, root).count() == 5
    assert store.committed_run(spark, root, "a")["path"] == first
    assert spark.read.parquet(first).count() == t.stations.count()
    t.stations.write.parquet(f"{root}/versions/99999999-unfinished")
    assert store.latest(spark, root)["path"] == second


def test_incremental_merge_resumes_after_a_stop(spark, t, scratch, monkeypatch):
    root = f"{scratch}/merged"
    cutoffs = ["2026-10-01T00:00:00+00:00", "2026-10-20T00:00:00+00:00"]
    write, commits = partitions.write_dates, []

    def stops_at_second(df, to, *args, **kwargs):
        if to == root:
            commits.append(to)
            if len(commits) == 2:
                raise RuntimeError("stopped")
        return write(df, to, *args, **kwargs)

    monkeypatch.setattr(partitions, "write_dates", stops_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        files.incremental_bucket_merge(t.readings, t.detectors, root, cutoffs)
    assert len(partitions.applied_runs(spark, root)) == 1
    merged = files.incremental_bucket_merge(t.readings, t.detectors, root, cutoffs)
    _same(merged, rollup.bucket_rollup(t.readings, t.detectors))
    assert len(partitions.applied_runs(spark, root)) == 3


def test_incremental_merge_adds_arrivals_once_whatever_the_cutoffs(spark, t, scratch):
    root = f"{scratch}/merged"
    early = t.readings.where("received_at < timestamp'2026-10-25 00:00:00Z' OR received_at IS NULL")
    files.incremental_bucket_merge(early, t.detectors, root, ["2026-10-01T00:00:00+00:00"])
    full = rollup.bucket_rollup(t.readings, t.detectors)
    for cutoffs in (["2026-10-05T00:00:00+00:00", "2026-11-01T00:00:00+00:00"], [], ["2026-10-10T00:00:00+00:00"]):
        _same(files.incremental_bucket_merge(t.readings, t.detectors, root, cutoffs), full)


def test_full_republish_leaves_no_old_dates_and_a_failed_check_changes_nothing(spark, t, scratch):
    root = f"{scratch}/buckets"
    full = rollup.bucket_rollup(t.readings, t.detectors)
    files.publish_buckets(full, root)
    fewer = full.where("startdate < timestamp'2026-10-15 00:00:00Z'")
    assert 0 < fewer.count() < full.count()

    def refuse(new):
        assert new.count() == fewer.count()
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        files.publish_buckets(fewer, root, check=refuse)
    _same(files.read_buckets(spark, root), full)
    files.publish_buckets(fewer, root)
    _same(files.read_buckets(spark, root), fewer)


def test_csv_lines_with_a_wrong_number_of_fields_are_quarantined(spark, scratch):
    # made-up readings: one good line, one short, one with a field too many
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("detectorid,starttime,volume,speed\n7,2026-11-01 01:30:00-07,3,61.5\n8\n9,2026-11-01 01:30:00-07,3,61.5,1\n")
    got = files.read_readings_csv(spark, f"{scratch}/a.csv", quarantine_path=f"{scratch}/quarantine")
    assert [r["detectorid"] for r in got.collect()] == [7]
    bad = spark.read.option("header", True).csv(f"{scratch}/quarantine").collect()
    assert sorted((r["failed_columns"], r["raw_line"]) for r in bad) == [
        ("line", "8"), ("line", "9,2026-11-01 01:30:00-07,3,61.5,1")]


def test_csv_files_with_differing_headers_fail_clearly(spark, tmp_path):
    # made-up readings in two column orders
    (tmp_path / "a.csv").write_text("detectorid,starttime,volume,speed\n7,2026-11-01 01:30:00-07,3,61.5\n")
    (tmp_path / "b.csv").write_text("volume,starttime,detectorid,speed\n3,2026-11-01 01:30:00-07,8,61.5\n")
    with pytest.raises(Exception, match="(?i)header"):
        files.read_readings_csv(spark, str(tmp_path)).collect()


def test_dimension_csvs_read_by_header(spark, t, scratch):
    for name, df, reader in (("stations", t.stations, files.read_stations_csv),
                             ("detectors", t.detectors, files.read_detectors_csv),
                             ("highways", t.highways, files.read_highways_csv)):
        shuffled = df.select(*reversed(df.columns))
        files.export_csv(shuffled, f"{scratch}/{name}")
        _same(reader(spark, f"{scratch}/{name}").select(*df.columns), df)


def test_nightly_refresh_reruns_only_unfinished_steps(spark, sf0001, scratch):
    from loopstat.plans import refresh
    out = f"{scratch}/refresh"
    first = {r["table_name"]: r["rows"] for r in refresh.nightly_refresh(spark, sf0001, out, "2026-11-16").collect()}
    versions = store.commits(spark, f"{out}/stations").count()
    again = {r["table_name"]: r["rows"] for r in refresh.nightly_refresh(spark, sf0001, out, "2026-11-16").collect()}
    assert first == again
    assert store.commits(spark, f"{out}/stations").count() == versions
    assert set(first) == {"quarantined_readings", "buckets", "station_directory", "stations", "rejected_edits"}


def test_repeated_station_update_writes_once(spark, t, scratch):
    roots = f"{scratch}/stations", f"{scratch}/rejected"
    first = edits.publish_station_update(t.stations, t.edits, *roots, run_id="monday")
    assert edits.publish_station_update(t.stations, t.edits, *roots, run_id="monday") == first
    assert edits.publish_station_update(t.stations, t.edits, *roots, run_id="tuesday") != first
    assert [store.commits(spark, root).count() for root in roots] == [2, 2]
