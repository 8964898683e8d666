"""Reporting sessions per detector, kept up to date from the reading feed.

A session is a maximal run of a detector's readings whose consecutive times
are at most ``gap`` apart. Every timed reading counts, however late; a late
reading may extend a session or join two. Each micro-batch merges its
readings into the sessions they can touch: a reading at ``t`` can only join
sessions ending at or after ``t - gap``. Sessions are stored by the UTC day
of their end, so a batch reads and rewrites only the days from the earliest
session it can touch onward; batches commit under the ids of their stream
and their own, so a replay after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loopstat.functions.timecols import utc_date
from loopstat.operators.quality import merge_sessions, reading_slots
from loopstat.sources import partitions

SESSION_SCHEMA = T.StructType([
    T.StructField("detectorid", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("readings", T.LongType()),
    T.StructField("vehicles", T.LongType()),
    T.StructField("end_date", T.DateType()),
])

SESSION_COLUMNS = ["detectorid", "session_start", "session_end", "readings", "vehicles"]


def apply_batch(batch: DataFrame, root: str, run_id: str, gap_seconds: float = 600.0) -> None:
    """Merge one batch of readings into the stored sessions."""
    spark = batch.sparkSession
    if partitions.is_applied(spark, root, run_id):
        return
    points = reading_slots(batch, gap_seconds)
    first = points.agg(F.min("session_start")).first()[0]
    if first is None:
        return
    lo = (first - dt.timedelta(seconds=gap_seconds)).date()
    touched = [d for d in partitions.dates(spark, root) if d >= lo]
    current = partitions.read(spark, root, SESSION_SCHEMA, lo, None).select(*SESSION_COLUMNS)
    merged = merge_sessions(current.unionByName(points), gap_seconds).withColumn("end_date", utc_date("session_end"))
    partitions.write_dates(merged, root, "end_date", run_id=run_id, clear=touched)


def sessions(spark, root: str) -> DataFrame:
    """The stored sessions."""
    return partitions.read(spark, root, SESSION_SCHEMA).select(*SESSION_COLUMNS)


def start_sessions(stream: DataFrame, root: str, checkpoint: str, gap_seconds: float = 600.0) -> StreamingQuery:
    """Keep the sessions under ``root`` up to date from a reading stream."""
    def run(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(batch, root, f"{stream_id}-batch-{batch_id}", gap_seconds)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run).start()
