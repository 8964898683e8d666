"""The reading feed as a streaming DataFrame.

The feed is a folder of Parquet files that arrive in ``received_at`` order.
Batches must keep that order, which the lateness rule relies on: a reading is
late when it arrives more than the allowed lateness after its five-minute
bucket ends. When each file holds one contiguous range of arrival times, one
file per micro-batch keeps it. When a range is spread over several files, a
batch must take them all: set no limit, and run the stream between deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopstat import schemas


def reading_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the readings of a feed folder, oldest file first; without a limit, a batch takes every new file."""
    reader = spark.readStream.schema(schemas.READINGS).option("recursiveFileLookup", "true")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_dir)
