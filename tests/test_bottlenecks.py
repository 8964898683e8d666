"""Queues and their fronts on a small made-up road."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loopstat.operators.bottlenecks import recurring_bottlenecks
from loopstat.operators.rollup import bucket_rollup
from loopstat.operators.series_sql import recurring_bottlenecks_sql
from loopstat.sources.tables import Inputs
from tests.compare import assert_same_rows, duckdb_result

T0 = dt.datetime(2026, 10, 1, 15, tzinfo=dt.timezone.utc)

# 1 -> 2 -> ... -> 9, then a branch 20 -> 5, and 30 <-> 31 in a circle that 32 leads into
LINKS = [(i, i + 1 if i < 9 else 0) for i in range(1, 10)] + [(20, 5), (30, 31), (31, 30), (32, 30), (40, 40)]


def _run(spark, speeds):
    """``speeds``: (station, bucket number, mean speed), ten vehicles each."""
    stations = spark.createDataFrame([(s, d, None if s == 20 else 1.0) for s, d in LINKS], "stationid long, downstream long, length double")
    buckets = spark.createDataFrame([(s, T0 + dt.timedelta(minutes=5 * b), 10, 10.0 * mph) for s, b, mph in speeds],
                                    "stationid long, startdate timestamp, total_volume long, total_speed double")
    return {r["stationid"]: tuple(r)[1:] for r in recurring_bottlenecks(buckets, stations).collect()}


def test_whole_queue_is_charged_to_its_front(spark):
    queue = [(s, 0, 20.0) for s in (1, 2, 3, 4, 5, 6, 7, 20)] + [(8, 0, 30.0)]
    later = [(7, 300, 20.0), (8, 300, 55.0)]  # 25 hours on
    hour = 10 * (1 / 20 - 1 / 60)
    got = _run(spark, queue + later)
    assert got == {7: (2, 2, pytest.approx(8 * hour), 7.0)}


def test_queues_without_a_known_end_and_circles_are_left_out(spark):
    unknown = [(2, 0, 20.0), (3, 0, 20.0), (9, 0, 10.0), (5, 0, 20.0), (6, 0, -5.0)]
    circle = [(s, 0, 20.0) for s in (30, 31, 32, 40)]
    assert _run(spark, unknown + circle) == {}


def test_matches_reference_sql_where_queues_exist(spark):
    # the smaller tables hold no queue with free traffic after it
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = Inputs(spark, base)
    expected = duckdb_result(base, recurring_bottlenecks_sql(58))
    assert len(expected) > 0
    assert_same_rows(recurring_bottlenecks(bucket_rollup(t.readings, t.detectors), t.stations, 58.0), expected)
