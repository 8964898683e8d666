"""A detector whose clock runs ahead must not close the buckets of others."""

from __future__ import annotations

import datetime as dt

from loopstat import schemas
from loopstat.streaming import rollup
from loopstat.streaming.feed import reading_stream

START = dt.datetime(2026, 9, 15, 8, tzinfo=dt.timezone.utc)


def test_a_fast_clock_drops_no_other_readings(spark, scratch):
    hour = dt.timedelta(hours=1)
    detectors = spark.createDataFrame([(d, 7, 1.0, "S", 1, 1, 10 * d) for d in (1, 2)], schemas.DETECTORS)

    def reading(detector, at, received):
        return (detector, START + at * hour, 3, 50.0, 1, 0, 0, START + received * hour)

    # made-up readings: the first batch has one stamped a day ahead, the last one that is too late
    batches = [[reading(1, 0, 0.1), reading(2, 24, 0.1)], [reading(1, 1, 1.1)], [reading(1, 2, 2.1)],
               [reading(1, 3, 3.0), reading(1, 2, 3.0), reading(1, 0, 3.0)]]
    for batch in batches:
        spark.createDataFrame(batch, schemas.READINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        queries = rollup.start_bucket_rollup(reading_stream(spark, f"{scratch}/feed"), detectors, f"{scratch}/buckets",
                                             f"{scratch}/late", f"{scratch}/checkpoint")
        for query in queries:
            query.processAllAvailable()
            query.stop()
    found = rollup.current_buckets(spark, f"{scratch}/buckets", f"{scratch}/checkpoint").collect()
    assert sorted((r.stationid, (r.startdate.astimezone(dt.timezone.utc) - START) / hour, r.total_volume) for r in found) == [
        (10, 0, 3), (10, 1, 3), (10, 2, 6), (10, 3, 3), (20, 24, 3)]
    assert spark.read.parquet(f"{scratch}/late").count() == 1
