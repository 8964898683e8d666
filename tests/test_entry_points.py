"""The batch entry points against the jobs they run, and anomaly scores on a planted fault."""

from __future__ import annotations

import datetime as dt

from loopstat import schemas
from loopstat.operators import edits, forecast, volume
from loopstat.sources.tables import Inputs


def test_anomaly_scores_flag_a_stuck_detector(spark):
    # made-up readings: twenty lane detectors of one station reporting varied values for an hour,
    # and one detector that repeats the same sentinel reading throughout
    base = dt.datetime(2026, 10, 5, 8, tzinfo=dt.timezone.utc)
    rows = []
    for det in range(1, 21):
        for i in range(180):
            rows.append((det, base + dt.timedelta(seconds=20 * i), 3 + (i * det) % 7, 55.0 + (i * 7 + det) % 13,
                         10, 0, 0, base + dt.timedelta(seconds=20 * i + 30)))
    for i in range(180):
        rows.append((99, base + dt.timedelta(seconds=20 * i), 0, 255.0, 0, 0, 0,
                     base + dt.timedelta(seconds=20 * i + 30)))
    readings = spark.createDataFrame(rows, schemas.READINGS)
    detectors = spark.createDataFrame([(d, 1, 1.0, "S", 1, 1, 7) for d in list(range(1, 21)) + [99]],
                                      schemas.DETECTORS)
    scores = {r["detectorid"]: r for r in forecast.detector_anomaly_scores(readings, detectors).collect()}
    assert scores[99]["flagged"]
    assert sum(1 for d in range(1, 21) if scores[d]["flagged"]) <= 2
