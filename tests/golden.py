"""A small hand-made network and readings covering the edge cases of the jobs.

All rows are made up for the tests. Highway 3 has no stations; stations 31
and 32 loop into each other on an unknown highway; station 13 has two
detectors; detector 4 never reports; detector 99 is unknown. The readings
cover bucket edges, null speed and volume, speeds of exactly 0, 5 and 80,
closing buckets, the repeated hour of the autumn clock change and a reading
exactly on a range's end.
"""

from __future__ import annotations

import datetime as dt

from loopstat import schemas

PDT = dt.timezone(dt.timedelta(hours=-7))
PST = dt.timezone(dt.timedelta(hours=-8))

HIGHWAYS = [(1, "NORTH", "Test Rd"), (2, "SOUTH", "Test Rd"), (3, "EAST", "Side Rd")]

STATIONS = [
    (11, 1, "Alder NB", 1.0, 1.0, 0, 13, 2),
    (13, 1, "Birch NB", 2.0, 1.5, 11, 12, 2),
    (12, 1, "Cedar NB", 4.0, 2.5, 13, 0, 2),
    (21, 2, "Alder SB", 1.0, 2.0, 0, 0, 2),
    (31, 9, "Loop A", 0.0, 1.0, 32, 32, 1),
    (32, 9, "Loop B", 1.0, 1.0, 31, 31, 1),
]

DETECTORS = [
    (1, 1, 1.0, "Alder NB", 1, 1, 11),
    (2, 1, 2.0, "Birch NB", 1, 1, 13),
    (3, 1, 2.0, "Birch NB", 1, 2, 13),
    (4, 1, 4.0, "Cedar NB", 1, 1, 12),
    (5, 2, 1.0, "Alder SB", 1, 1, 21),
]


def _t(y, mo, d, h, mi, s=0, tz=PDT):
    return dt.datetime(y, mo, d, h, mi, s, tzinfo=tz)


_RAW = [
    (2, _t(2011, 9, 15, 0, 0), 10, 60.0),
    (3, _t(2011, 9, 15, 0, 4, 40), 30, 40.0),
    (2, _t(2011, 9, 15, 0, 5), 4, 90.0),
    (3, _t(2011, 9, 15, 0, 5, 20), 2, None),
    (99, _t(2011, 9, 15, 10, 0), 8, 85.0),
    (2, _t(2011, 9, 15, 12, 0), 3, 4.0),
    (3, _t(2011, 9, 15, 12, 0), 2, 5.0),
    (2, _t(2011, 9, 15, 12, 0, 20), 1, 80.0),
    (3, _t(2011, 9, 15, 12, 0, 20), 11, 0.0),
    (2, _t(2011, 9, 15, 13, 0), None, 55.0),
    (2, _t(2011, 9, 15, 23, 57), 7, 54.0),
    (1, _t(2011, 9, 22, 7, 0), 10, 60.0),
    (2, _t(2011, 9, 22, 8, 0), 20, 30.0),
    (5, _t(2011, 9, 22, 8, 0), 50, 70.0),
    (1, _t(2011, 9, 22, 8, 57), 10, 80.0),
    (1, _t(2011, 9, 22, 17, 0), 10, 20.0),
    (2, _t(2011, 9, 22, 17, 30), 0, 0.0),
    (2, _t(2011, 11, 6, 1, 30), 5, 50.0),
    (2, _t(2011, 11, 6, 1, 30, tz=PST), 6, 50.0),
    (2, _t(2011, 11, 15, 0, 0, tz=PST), 100, 50.0),
]


def readings_rows():
    rows = []
    for i, (det, start, volume, speed) in enumerate(_RAW):
        rows.append((det, start, volume, speed, 10, 0, 0, start + dt.timedelta(minutes=1 + i)))
    return rows


def frames(spark):
    return {
        "readings": spark.createDataFrame(readings_rows(), schemas.READINGS),
        "detectors": spark.createDataFrame(DETECTORS, schemas.DETECTORS),
        "stations": spark.createDataFrame(STATIONS, schemas.STATIONS),
        "highways": spark.createDataFrame(HIGHWAYS, schemas.HIGHWAYS),
    }
