"""Streaming bucket upkeep: closed buckets, late readings, dedup, alerts, sliding and daily volumes.

Lateness is decided per reading: it is late when ``received_at`` is more
than ``lateness`` after the end of its five-minute bucket. That test is a
stateless filter. The aggregates use a watermark with the same delay to close
buckets and drop their state. It follows ``starttime``, but never runs ahead
of ``received_at``: a detector whose clock is fast cannot close the buckets of
others. So with batches in arrival order the watermark only ever drops
readings the filter already calls late.

In append mode a bucket is written once, when the watermark passes its end.
Buckets still open when a feed pauses are in the query's state and can be
read with Spark's state reader (``open_aggregates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loopstat import schemas
from loopstat.functions.timecols import LOCAL_TZ, MICROS_PER_DAY, MICROS_PER_SECOND, bucket_start, local_date, seconds_between
from loopstat.session import scratch_path
from loopstat.sources import partitions

LATENESS_SECONDS = 3600
BUCKET_SECONDS = 300


def with_lateness(stream: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Timed readings with ``_late``: arrived after bucket end + lateness."""
    s = stream.where(F.col("starttime").isNotNull())
    end = F.unix_micros(bucket_start("starttime", BUCKET_SECONDS)) + F.lit(BUCKET_SECONDS * MICROS_PER_SECOND)
    late = F.unix_micros("received_at") > end + F.lit(lateness_seconds * MICROS_PER_SECOND)
    return s.withColumn("_late", late)


def _station_rows(on_time: DataFrame, detectors: DataFrame) -> DataFrame:
    d = detectors.select("detectorid", "stationid")
    return on_time.join(d, "detectorid", "left").select(
        F.coalesce("stationid", F.lit(0).cast("long")).alias("stationid"), "starttime",
        F.coalesce("volume", F.lit(0).cast("long")).alias("volume"),
        F.coalesce("speed", F.lit(0.0)).alias("speed"))


def _closing(rows: DataFrame, stream: DataFrame, lateness_seconds: int) -> DataFrame:
    """``rows`` with a watermark that waits for both ``starttime`` and the time of arrival.

    Spark closes windows by the slowest of a query's watermarks (the ``min``
    policy, its default). The second one is set on the arrival times, which
    add no rows.
    """
    arrivals = stream.select(*[(F.col("received_at") if f.name == "starttime" else F.lit(None).cast(f.dataType)).alias(f.name)
                               for f in rows.schema.fields])
    arrivals = arrivals.withWatermark("starttime", f"{lateness_seconds + 1} seconds").where(F.col("starttime").isNull())
    return rows.withWatermark("starttime", f"{lateness_seconds} seconds").unionByName(arrivals)


def closed_buckets(stream: DataFrame, detectors: DataFrame, lateness_seconds: int = LATENESS_SECONDS,
                   low: float = 5.0, high: float = 80.0) -> DataFrame:
    """Streaming five-minute buckets of on-time readings, emitted when they close."""
    rows = _station_rows(with_lateness(stream, lateness_seconds).where(~F.col("_late")), detectors)
    v, s = F.col("volume"), F.col("speed")
    agg = _closing(rows, stream, lateness_seconds).groupBy(
        "stationid", F.window("starttime", f"{BUCKET_SECONDS} seconds")).agg(
        F.sum(v).alias("total_volume"),
        F.sum(s * v).alias("total_speed"),
        F.sum(F.when(s > high, v).otherwise(F.lit(0))).alias("high_speed_volume"),
        F.sum(F.when((s > 0) & (s < low), v).otherwise(F.lit(0))).alias("low_speed_volume"))
    return agg.select("stationid", F.col("window.start").alias("startdate"), F.col("window.end").alias("enddate"),
                      "total_volume", "total_speed", "high_speed_volume", "low_speed_volume")


def late_readings(stream: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Readings that arrived too late to count, with their lag in whole seconds."""
    late = with_lateness(stream, lateness_seconds).where(F.col("_late"))
    return late.select("detectorid", "starttime", "volume", "speed", "received_at",
                       F.floor(seconds_between("received_at", "starttime")).cast("long").alias("lag_seconds"))


def congestion_alerts(buckets_stream: DataFrame, max_speed: float = 20.0, min_volume: int = 10) -> DataFrame:
    """Closed buckets of a known station that are busy (volume >= min) and slow (mean < max)."""
    b = buckets_stream.where((F.col("stationid") != 0) & (F.col("total_volume") >= min_volume)
                             & (F.col("total_speed") / F.col("total_volume") < max_speed))
    return b.select("stationid", "startdate", F.col("total_volume").alias("volume"),
                    (F.col("total_speed") / F.col("total_volume")).alias("mean_speed"))


def sliding_volume(stream: DataFrame, detectors: DataFrame, length_seconds: int = 900, slide_seconds: int = 300,
                   lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Vehicles per station in windows of ``length_seconds`` advancing every ``slide_seconds``."""
    rows = _station_rows(with_lateness(stream, lateness_seconds).where(~F.col("_late")), detectors)
    agg = _closing(rows, stream, lateness_seconds).groupBy(
        "stationid", F.window("starttime", f"{length_seconds} seconds", f"{slide_seconds} seconds")).agg(
        F.sum("volume").alias("volume"))
    return agg.select("stationid", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "volume")


def first_received(readings: DataFrame) -> DataFrame:
    """One reading per detector and instant: the first received (ties to larger values)."""
    order = F.struct((-F.unix_micros("received_at")).alias("first"), "volume", "speed", "occupancy", "status",
                     "dqflags")
    agg = readings.where(F.col("starttime").isNotNull()).groupBy("detectorid", "starttime").agg(F.max(order).alias("r"))
    return agg.select("detectorid", "starttime", "r.volume", "r.speed", "r.occupancy", "r.status", "r.dqflags",
                      F.timestamp_micros(-F.col("r.first")).alias("received_at"))


CLEAN_READINGS = T.StructType([*schemas.READINGS.fields, T.StructField("reading_date", T.DateType())])


def start_first_versions(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the first version of every reading in a table at ``root``, split by UTC date.

    Each batch is compared with the stored readings of the dates it touches,
    so a repeat is recognised and a new reading kept however late it comes,
    and the query holds no state.
    """
    add = upsert_batch(root, ["detectorid", "starttime"], "reading_date", keep_stored=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_micros("starttime") / F.lit(MICROS_PER_DAY)).cast("int"))
        add(first_received(batch).withColumn("reading_date", day), batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).start()


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings kept by ``start_first_versions``."""
    return partitions.read(spark, root, CLEAN_READINGS).select(*schemas.READINGS.fieldNames())


def start_append(df: DataFrame, path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the sink's log and the checkpoint make it exactly-once."""
    w = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.start(path)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Id of the last micro-batch a query committed, from its checkpoint's commit log."""
    names = spark.read.text(f"{checkpoint.rstrip('/')}/commits").select(
        F.col("_metadata.file_name").alias("name")).distinct()
    return int(names.select(F.max(F.col("name").try_cast("long"))).first()[0])


def committed_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state of a query's stateful operator as of its last committed batch."""
    batch = last_committed_batch(spark, checkpoint)
    return spark.read.format("statestore").option("batchId", batch).load(checkpoint)


def open_aggregates(spark: SparkSession, checkpoint: str, columns: list[str]) -> DataFrame:
    """Rows still held in a streaming aggregate's state, keys then values, renamed to ``columns``.

    Aggregate buffers often share a name (every sum is ``sum``), so values
    are taken by position.

    For a window aggregate the window becomes two columns, start and end.
    The rows are written below the checkpoint folder and read back, so the
    result is an ordinary Parquet table that can be joined and compared.
    """
    st = committed_state(spark, checkpoint)
    key_fields = st.schema["key"].dataType.fieldNames()
    parts = []
    for k in key_fields:
        if k == "window":
            parts += [F.col("key.window.start"), F.col("key.window.end")]
        else:
            parts.append(F.col(f"key.{k}"))
    value_type = st.schema["value"].dataType
    positional = T.StructType([T.StructField(f"v{i}", f.dataType) for i, f in enumerate(value_type.fields)])
    flat = st.select(*parts, F.col("value").cast(positional).alias("_v")).select(
        *[F.col(c) for c in st.select(*parts).columns], "_v.*").toDF(*columns)
    path = scratch_path(spark, "open-state")
    flat.write.parquet(path)
    return spark.read.parquet(path)


STATION_DAY_SCHEMA = T.StructType([
    T.StructField("stationid", T.LongType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("volume", T.LongType()),
])


def station_day_updates(stream: DataFrame, detectors: DataFrame, stations: DataFrame,
                        tz: str = LOCAL_TZ) -> DataFrame:
    """Running vehicle totals per known station and local date; every timed reading counts."""
    s = stream.where(F.col("starttime").isNotNull())
    rows = _station_rows(s, detectors).join(stations.select("stationid"), "stationid", "left_semi")
    return rows.groupBy("stationid", local_date("starttime", tz).alias("local_date")).agg(
        F.sum("volume").cast("long").alias("volume"))


def upsert_batch(root: str, keys: list[str], date_col: str, keep_stored: bool = False):
    """A ``foreachBatch`` function that upserts each batch's rows by ``keys`` into a date-partitioned table.

    Only the dates a batch touches are rewritten, each as its stored rows
    with the batch's keys replaced. With ``keep_stored`` the stored rows win:
    only their keys are read, and the rows with new keys are added beside them.
    Each batch commits under the id of its stream and its own; a batch already
    committed (a replay after a restart) is skipped.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"{stream_id}-batch-{batch_id}"
        if partitions.is_applied(spark, root, run_id):
            return
        batch = batch.persist()
        try:
            touched = [r[0] for r in batch.select(date_col).distinct().collect()]
            if not touched:
                return
            stored = partitions.folders_by_date(spark, root, only=touched)
            current = partitions.read_folders(spark, stored, batch.schema)
            if keep_stored:
                new = batch.join(current.select(*keys), keys, "left_anti")
                partitions.add_rows(new, root, date_col, stored, run_id)
            else:
                new = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
                partitions.write_dates(new, root, date_col, run_id=run_id)
        finally:
            batch.unpersist()
    return apply


def start_upsert(df: DataFrame, root: str, keys: list[str], date_col: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode aggregate and upsert its changed rows into a date-partitioned table."""
    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_batch(root, keys, date_col)).start())


# An alert query keeps only the two sums it reads; Spark prunes the others from its state.
ALERT_STATE_COLUMNS = ["stationid", "startdate", "enddate", "total_volume", "total_speed"]

BUCKET_STATE_COLUMNS = ["stationid", "startdate", "enddate", "total_volume", "total_speed", "high_speed_volume",
                        "low_speed_volume"]


def start_bucket_rollup(stream: DataFrame, detectors: DataFrame, buckets_path: str, late_path: str,
                        checkpoint_root: str) -> list[StreamingQuery]:
    """Start the two outputs of the streaming rollup: closed buckets and late readings."""
    root = checkpoint_root.rstrip("/")
    return [start_append(closed_buckets(stream, detectors), buckets_path, f"{root}/buckets"),
            start_append(late_readings(stream), late_path, f"{root}/late")]


def current_buckets(spark: SparkSession, buckets_path: str, checkpoint_root: str) -> DataFrame:
    """Closed buckets written so far plus the buckets still open in the rollup's state."""
    closed = spark.read.schema(schemas.BUCKETS).parquet(buckets_path)
    still_open = open_aggregates(spark, f"{checkpoint_root.rstrip('/')}/buckets", BUCKET_STATE_COLUMNS)
    still_open = still_open.select(*[F.col(f.name).cast(f.dataType) for f in schemas.BUCKETS.fields])
    return closed.unionByName(still_open)
