"""Data-quality jobs over the raw readings and the detector inventory.

Most are single aggregates. Reporting gaps and sessions first sum up readings
in time slots as wide as the gap and order only those. Stuck runs order the
readings themselves, per detector and UTC day, so one busy detector is spread
over as many tasks as it has days. Runs that touch the boundary of a day are
then joined across days in a second, small window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopstat.functions.timecols import (
    LOCAL_TZ, MICROS_PER_HOUR, MICROS_PER_SECOND, local_date, local_instant, seconds_between, utc_date,
)

READING_COLUMNS = ["detectorid", "starttime", "volume", "speed", "occupancy", "status", "dqflags", "received_at"]
MAX_VALID_SPEED = 200.0


def validation_reason(known: Column) -> Column:
    """First failing check of a reading, or null for a clean one."""
    speed, volume = F.col("speed"), F.col("volume")
    return (F.when(F.col("starttime").isNull(), F.lit("no_time"))
            .when(~known, F.lit("unknown_detector"))
            .when((speed < 0) | (speed > MAX_VALID_SPEED), F.lit("bad_speed"))
            .when(volume < 0, F.lit("bad_volume")))


def readings_with_reason(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Every reading with ``reason`` (null when clean)."""
    ids = detectors.select("detectorid", F.lit(True).alias("_known"))
    r = readings.join(ids, "detectorid", "left")
    return r.withColumn("reason", validation_reason(F.col("_known").isNotNull())).drop("_known")


def reading_validation(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Quarantined readings, one row per input row, with the first reason that applies."""
    r = readings_with_reason(readings, detectors).where(F.col("reason").isNotNull())
    return r.select("detectorid", "starttime", "volume", "speed", "received_at", "reason")


def clean_readings(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Readings that pass every check, with their original columns."""
    r = readings_with_reason(readings, detectors).where(F.col("reason").isNull())
    return r.select(*READING_COLUMNS)


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Per detector: rows, exact repeats, and instants holding conflicting values.

    The first aggregate groups whole rows, which both counts repeats and
    shrinks the data before anything else is shuffled.
    """
    whole = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per = whole.groupBy("detectorid").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
    values = whole.where(F.col("starttime").isNotNull()).groupBy(
        "detectorid", "starttime", "volume", "speed", "occupancy").agg(F.lit(1).alias("_one"))
    conflicts = values.groupBy("detectorid", "starttime").agg(F.count(F.lit(1)).alias("_versions")).where(
        F.col("_versions") > 1).groupBy("detectorid").agg(F.count(F.lit(1)).alias("conflicting_instants"))
    return per.join(conflicts, "detectorid", "left").select(
        "detectorid", "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        F.coalesce("conflicting_instants", F.lit(0).cast("long")).alias("conflicting_instants"))


def latest_reading_dedup(readings: DataFrame) -> DataFrame:
    """One reading per detector and instant: the latest received version.

    Ties on ``received_at`` go to larger volume, then speed, then occupancy,
    nulls lowest. The order names every column, so its greatest value is the
    reading itself. Repeats are merged map-side.
    """
    order = F.struct("received_at", "volume", "speed", "occupancy", "status", "dqflags")
    g = readings.where(F.col("starttime").isNotNull()).groupBy("detectorid", "starttime").agg(F.max(order).alias("r"))
    return g.select("detectorid", "starttime", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS[2:]])


def late_arrival_report(readings: DataFrame, limit_seconds: float = 3600.0, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local date: rows, rows received more than ``limit_seconds`` late, and the worst lag."""
    r = readings.where(F.col("starttime").isNotNull()).select(
        local_date("starttime", tz).alias("local_date"), seconds_between("received_at", "starttime").alias("lag"))
    g = r.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > F.lit(limit_seconds)).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"))
    return g.select("local_date", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"),
                    "max_lag_seconds")


def unknown_detector_readings(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Readings from detector ids missing from the inventory, summarised per id."""
    r = readings.join(detectors.select("detectorid"), "detectorid", "left_anti")
    return r.groupBy("detectorid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce("volume", F.lit(0).cast("long"))).cast("long").alias("vehicles"),
        F.min("starttime").alias("first_seen"),
        F.max("starttime").alias("last_seen"))


def detector_completeness(readings: DataFrame, detectors: DataFrame, tz: str = LOCAL_TZ,
                          slot_seconds: int = 20) -> DataFrame:
    """Share of the expected 20-second readings each lane detector delivered per local date.

    Slots count real elapsed time from the local midnight, so a 25-hour
    autumn day expects 4,500 slots and a 23-hour spring day 4,140.
    """
    lanes = detectors.where(F.col("detectorclass").isin(1, 2)).select("detectorid")
    r = readings.where(F.col("starttime").isNotNull()).join(lanes, "detectorid", "left_semi")
    r = r.select("detectorid", "starttime", local_date("starttime", tz).alias("local_date"))
    start = F.unix_micros(local_instant("local_date", 0, tz))
    end = F.unix_micros(local_instant(F.date_add("local_date", 1), 0, tz))
    slot = F.floor((F.unix_micros("starttime") - start) / F.lit(slot_seconds * MICROS_PER_SECOND))
    expected = ((end - start) / F.lit(MICROS_PER_HOUR) * F.lit(3600 // slot_seconds)).cast("long")
    slots = r.groupBy("detectorid", "local_date", slot.alias("_slot")).agg(F.first(expected).alias("expected"))
    g = slots.groupBy("detectorid", "local_date").agg(
        F.count(F.lit(1)).alias("slots"), F.first("expected").alias("expected"))
    return g.select("detectorid", "local_date", "slots", "expected",
                    (F.col("slots") / F.col("expected")).alias("completeness"))


def reading_slots(readings: DataFrame, gap_seconds: float) -> DataFrame:
    """Readings summed up per detector and time slot as wide as the gap: first and last time, count and vehicles.

    Two readings in one slot are always less than the gap apart, so sessions
    and silences follow from the slots alone. The sums combine before the
    shuffle, so a very busy detector leaves no more rows than a quiet one.
    """
    width = max(1, int(gap_seconds * MICROS_PER_SECOND))
    return readings.where(F.col("starttime").isNotNull()).groupBy(
        "detectorid", F.floor(F.unix_micros("starttime") / F.lit(width)).alias("_slot")).agg(
        F.min("starttime").alias("session_start"), F.max("starttime").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.coalesce("volume", F.lit(0).cast("long"))).alias("vehicles")).drop("_slot")


def merge_sessions(pieces: DataFrame, gap_seconds: float) -> DataFrame:
    """Merge session pieces that lie within ``gap_seconds`` of each other.

    Pieces are ordered by start per detector; a new session starts where a
    piece begins more than the gap after every earlier piece has ended.
    """
    w = Window.partitionBy("detectorid").orderBy("session_start", "session_end")
    reach = F.max(F.unix_micros("session_end")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.lit(int(gap_seconds * MICROS_PER_SECOND))
    new = F.coalesce(F.unix_micros("session_start") - reach > gap, F.lit(True))
    flagged = pieces.withColumn("_sid", F.sum(new.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = flagged.groupBy("detectorid", "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("readings").cast("long").alias("readings"), F.sum("vehicles").cast("long").alias("vehicles"))
    return merged.drop("_sid")


def reporting_gaps(readings: DataFrame, detectors: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive distinct reading times."""
    known = readings.join(detectors.select("detectorid"), "detectorid", "left_semi")
    w = Window.partitionBy("detectorid").orderBy("session_start")
    gaps = reading_slots(known, gap_seconds).select(
        "detectorid", F.lag("session_end").over(w).alias("gap_start"), F.col("session_start").alias("gap_end"))
    secs = seconds_between("gap_end", "gap_start")
    return gaps.where(secs > F.lit(float(gap_seconds))).select(
        "detectorid", "gap_start", "gap_end", F.floor(secs).cast("long").alias("gap_seconds"))


def stuck_detectors(deduped: DataFrame, min_len: int = 30, tasks: int | None = None) -> DataFrame:
    """Runs of at least ``min_len`` consecutive readings with the same nonzero volume and speed.

    ``deduped`` holds one reading per detector and instant (``latest_reading_dedup``).
    Nulls and zeros break a run; time gaps do not. Each day of a detector is cut
    into pieces of equal readings. Its first and last piece may go on in other
    days; of the others only long ones are kept. ``tasks`` is the number of
    tasks that share the ordering, by default the session's.
    """
    def dealt(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    valid = (F.col("volume") > 0) & (F.col("speed") > 0)
    r = dealt(deduped.select("detectorid", "starttime", F.when(valid, F.col("volume")).alias("_v"),
                             F.when(valid, F.col("speed")).alias("_s"), utc_date("starttime").alias("_day")), "detectorid", "_day")

    def same(w) -> Column:
        return F.lag("_v").over(w).eqNullSafe(F.col("_v")) & F.lag("_s").over(w).eqNullSafe(F.col("_s"))

    w = Window.partitionBy("detectorid", "_day").orderBy("starttime")
    r = r.select("*", F.lag("starttime").over(w).isNull().alias("_first"), F.lead("starttime").over(w).isNull().alias("_last"),
                 (~same(w)).cast("int").alias("_new"))
    r = r.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = r.groupBy("detectorid", "_day", "_piece").agg(
        F.min("starttime").alias("run_start"), F.max("starttime").alias("run_end"), F.count(F.lit(1)).alias("readings"),
        F.first("_v").alias("_v"), F.first("_s").alias("_s"), F.max("_first").alias("_first"), F.max("_last").alias("_last"))
    pieces = pieces.where(F.col("_first") | F.col("_last") | (F.col("_v").isNotNull() & (F.col("readings") >= min_len)))

    w = Window.partitionBy("detectorid").orderBy("run_start")
    pieces = dealt(pieces.drop("_day", "_piece"), "detectorid").withColumn("_new", (~(F.col("_first") & same(w))).cast("int"))
    runs = pieces.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).groupBy("detectorid", "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
        F.sum("readings").cast("long").alias("readings"), F.first("_v").alias("_v"))
    return runs.where(F.col("_v").isNotNull() & (F.col("readings") >= min_len)).select("detectorid", "run_start", "run_end", "readings")


def detector_sessions(readings: DataFrame, gap_seconds: float = 600.0) -> DataFrame:
    """Reporting sessions per detector, split where readings are more than ``gap_seconds`` apart."""
    return merge_sessions(reading_slots(readings, gap_seconds), gap_seconds)


def network_orphans(readings: DataFrame, detectors: DataFrame, stations: DataFrame,
                    highways: DataFrame) -> DataFrame:
    """Detectors, stations and highways that do not connect to the rest of the network."""
    st_ids = stations.select("stationid")
    no_station = detectors.join(st_ids, "stationid", "left_anti").select(
        F.lit("detector_no_station").alias("kind"), F.col("detectorid").alias("id"))
    reporting = readings.select("detectorid").distinct()
    silent = detectors.join(reporting, "detectorid", "left_anti").select(
        F.lit("detector_silent").alias("kind"), F.col("detectorid").alias("id"))
    used = detectors.where(F.col("stationid").isNotNull()).select("stationid")
    no_det = stations.join(used, "stationid", "left_anti").select(
        F.lit("station_no_detector").alias("kind"), F.col("stationid").alias("id"))
    no_hwy = stations.join(highways.select("highwayid"), "highwayid", "left_anti").select(
        F.lit("station_no_highway").alias("kind"), F.col("stationid").alias("id"))
    hwy_empty = highways.join(stations.select("highwayid"), "highwayid", "left_anti").select(
        F.lit("highway_no_station").alias("kind"), F.col("highwayid").alias("id"))
    return no_station.unionByName(silent).unionByName(no_det).unionByName(no_hwy).unionByName(hwy_empty).distinct()
