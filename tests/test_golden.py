"""Jobs on the hand-made network, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopstat import schemas
from loopstat.operators import edits, graph, rollup, volume
from tests import golden


@pytest.fixture(scope="module")
def g(spark):
    f = golden.frames(spark)
    f["buckets"] = rollup.bucket_rollup(f["readings"], f["detectors"]).cache()
    return f


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_rollup_rows_and_total(g):
    b = g["buckets"]
    assert b.count() == 15
    assert b.agg(F.sum("total_volume")).first()[0] == 289
    birch = {r["startdate"].replace(tzinfo=None): r for r in b.where("stationid = 13").collect()}
    noon = birch[dt.datetime(2011, 9, 15, 19, 0)]
    assert (noon["total_volume"], noon["total_speed"], noon["high_speed_volume"], noon["low_speed_volume"]) == (
        17, 102.0, 0, 3)
    unknown = b.where("stationid = 0").first()
    assert (unknown["total_volume"], unknown["high_speed_volume"]) == (8, 8)
    assert b.where("stationid = 13 and total_volume = 0").count() == 2


def test_speed_extremes(g):
    assert _rows(volume.speed_extremes(g["buckets"]), "low_speed_volume", "high_speed_volume") == [(3, 12)]
    empty = g["buckets"].where("false")
    assert volume.speed_extremes(empty).count() == 0


@pytest.mark.parametrize("drop, tz, expected", [(False, "America/Los_Angeles", 70), (True, "America/Los_Angeles", 63),
                                                (True, "-07:53", 24)])
def test_daily_volume_rules(g, drop, tz, expected):
    v = volume.range_volume(g["buckets"], g["stations"], "2011-09-15T00:00", "2011-09-16T00:00", "Birch NB", tz,
                            drop_last_bucket=drop)
    assert _rows(v, "stationid", "volume") == [(13, expected)]


def test_two_month_volume_across_clock_change(g):
    v = volume.range_volume(g["buckets"], g["stations"], "2011-09-15T00:00", "2011-11-15T00:00", "Birch NB")
    assert _rows(v, "volume") == [(101,)]


def test_unknown_name_gives_no_rows(g):
    assert volume.range_volume(g["buckets"], g["stations"], "2011-09-15T00:00", "2011-09-16T00:00",
                               "Nowhere").count() == 0


def test_routes(spark, g):
    # made-up route requests, including a misspelt link and a missing one
    req = spark.createDataFrame([
        (1, "Alder NB", "Cedar NB", "downstream", dt.datetime(2011, 9, 1)),
        (2, "Cedar NB", "Birch NB", "upstream", dt.datetime(2011, 9, 1)),
        (3, "Alder NB", "Alder SB", "downstream", dt.datetime(2011, 9, 1)),
        (4, "Loop A", "Alder NB", "downstream", dt.datetime(2011, 9, 1)),
        (5, "Birch NB", "Birch NB", "downstream", dt.datetime(2011, 9, 1)),
        (6, "Alder NB", "Cedar NB", "Downstream ", dt.datetime(2011, 9, 1)),
        (7, "Alder NB", "Cedar NB", None, dt.datetime(2011, 9, 1)),
    ], schemas.ROUTE_REQUESTS)
    r = graph.station_route(req, g["stations"]).orderBy("request_id", "hop")
    rows = _rows(r, "request_id", "hop", "stationid", "cumulative_length")
    assert rows == [(1, 0, 11, 1.0), (1, 1, 13, 2.5), (1, 2, 12, 5.0), (2, 0, 12, 2.5), (2, 1, 13, 4.0),
                    (5, 0, 13, 1.5)]
    status = dict(_rows(graph.route_request_validation(req, g["stations"]), "request_id", "status"))
    assert status == {1: "ok", 2: "ok", 3: "no_route", 4: "no_route", 5: "ok", 6: "bad_link", 7: "bad_link"}


def test_chain_walks_and_cycles(g):
    order = _rows(graph.chain_order(g["stations"]).orderBy("head", "position"), "head", "stationid", "position")
    assert order == [(11, 11, 0), (11, 13, 1), (11, 12, 2), (21, 21, 0)]
    issues = set(_rows(graph.link_consistency_check(g["stations"]), "stationid", "issue"))
    assert issues == {(31, "on_cycle"), (32, "on_cycle")}
    comps = dict(_rows(graph.chain_components(g["stations"]), "stationid", "component"))
    assert comps == {11: 11, 13: 11, 12: 11, 21: 21, 31: 31, 32: 31}
    reach = set(_rows(graph.station_reachability(g["stations"]), "from_station", "to_station", "hops"))
    assert reach == {(11, 13, 1), (11, 12, 2), (13, 12, 1), (31, 32, 1), (32, 31, 1)}


def test_milepost_update(spark, g):
    # made-up milepost edits: a repeated edit, an unknown name and text that is not a number
    e = spark.createDataFrame([
        (1, "Birch NB", "2.25", dt.datetime(2011, 10, 1), "ops-1"),
        (1, "Birch NB", "2.25", dt.datetime(2011, 10, 1), "ops-1"),
        (2, "Nowhere", "3.0", dt.datetime(2011, 10, 2), "ops-2"),
        (3, "Cedar NB", "abc", dt.datetime(2011, 10, 3), "ops-2"),
    ], schemas.MILEPOST_EDITS)
    new = dict(_rows(edits.apply_milepost_edits(g["stations"], e), "stationid", "milepost"))
    assert new == {11: 1.0, 13: 2.25, 12: 4.0, 21: 1.0, 31: 0.0, 32: 1.0}
    log = _rows(edits.milepost_change_log(g["stations"], e), "stationid", "old_milepost", "new_milepost", "edit_id")
    assert log == [(13, 2.0, 2.25, 1)]
    again = edits.apply_milepost_edits(edits.apply_milepost_edits(g["stations"], e), e)
    assert again.exceptAll(edits.apply_milepost_edits(g["stations"], e)).count() == 0
