"""Milepost corrections typed in by operators, merged into the station table.

An edit targets the lowest station id whose name equals its ``locationtext``
exactly; its ``milepost_text`` must be a plain decimal number. Per station
the latest valid edit wins (ties to the higher ``edit_id``). Only ``milepost``
changes: lengths and links are never recomputed, and no station is added or
removed. The winner is picked with ``max_by`` inside one aggregate, so the
edit log is shuffled once whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.functions.timecols import to_instant
from loopstat.sources import store

# An optional sign, digits with at most one decimal point (at least one
# digit), and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

STATION_COLUMNS = ["stationid", "highwayid", "locationtext", "milepost", "length", "upstream", "downstream",
                   "numberlanes"]


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id``; rows sharing an id are copies."""
    return edits.dropDuplicates(["edit_id"])


def parse_milepost_text(text) -> tuple:
    """Column expressions ``(milepost, valid, reason)`` for a typed milepost."""
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(t, EDGE_SPACE_PATTERN, "")
    valid = F.coalesce(trimmed.rlike(NUMBER_PATTERN), F.lit(False))
    milepost = F.when(valid, trimmed.cast("double"))
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(t.isNull() | (trimmed == ""), F.lit("missing"))
              .otherwise(F.lit("malformed")))
    return milepost, valid, reason


def milepost_text_parse(edits: DataFrame) -> DataFrame:
    """Every distinct edit's typed milepost as a number, or the reason it is not one."""
    milepost, valid, reason = parse_milepost_text("milepost_text")
    return distinct_edits(edits).select("edit_id", milepost.alias("milepost"), valid.alias("valid"),
                                        reason.alias("reason"))


def classified_edits(stations: DataFrame, edits: DataFrame) -> DataFrame:
    """Distinct edits with their target station, parsed number and status.

    ``status`` is ``valid``, ``unknown_station`` (null or unmatched name),
    ``missing`` or ``malformed``.
    """
    targets = stations.groupBy("locationtext").agg(F.min("stationid").alias("target_stationid"))
    milepost, valid, reason = parse_milepost_text("milepost_text")
    e = distinct_edits(edits).select("edit_id", "locationtext", "milepost_text", "submitted_at", "submitted_by",
                                     milepost.alias("milepost"), valid.alias("valid"), reason.alias("reason"))
    e = e.join(targets, "locationtext", "left")
    status = (F.when(F.col("target_stationid").isNull(), F.lit("unknown_station"))
              .when(F.col("valid"), F.lit("valid"))
              .otherwise(F.col("reason")))
    return e.withColumn("status", status)


def winning_edits(stations: DataFrame, edits: DataFrame) -> DataFrame:
    """Per target station, the latest valid edit: ``stationid, edit_id, milepost, submitted_at``."""
    v = classified_edits(stations, edits).where(F.col("status") == "valid")
    order = F.struct("submitted_at", "edit_id")
    win = v.groupBy(F.col("target_stationid").alias("stationid")).agg(
        F.max_by(F.struct("edit_id", "milepost", "submitted_at"), order).alias("w"))
    return win.select("stationid", F.col("w.edit_id").alias("edit_id"), F.col("w.milepost").alias("new_milepost"),
                      F.col("w.submitted_at").alias("submitted_at"))


def apply_milepost_edits(stations: DataFrame, edits: DataFrame) -> DataFrame:
    """The station table with each station's winning milepost edit applied."""
    win = winning_edits(stations, edits).select("stationid", "new_milepost")
    j = stations.join(win, "stationid", "left")
    cols = [F.coalesce("new_milepost", "milepost").alias("milepost") if c == "milepost" else F.col(c)
            for c in STATION_COLUMNS]
    return j.select(*cols)


def milepost_change_log(stations: DataFrame, edits: DataFrame) -> DataFrame:
    """Old and new milepost of every station a winning edit updates."""
    win = winning_edits(stations, edits)
    s = stations.select("stationid", "locationtext", F.col("milepost").alias("old_milepost"))
    return win.join(s, "stationid", "inner").select(
        "stationid", "locationtext", "old_milepost", "new_milepost", "edit_id", "submitted_at")


def stations_as_of(stations: DataFrame, edits: DataFrame, at) -> DataFrame:
    """The station table after the edits entered up to and including instant ``at``."""
    t = to_instant(at, "UTC") if isinstance(at, str) else to_instant(at)
    return apply_milepost_edits(stations, edits.where(F.col("submitted_at") <= F.lit(t)))


def rejected_edits(stations: DataFrame, edits: DataFrame) -> DataFrame:
    """Distinct edits that cannot be applied, with the reason."""
    c = classified_edits(stations, edits).where(F.col("status") != "valid")
    return c.select("edit_id", "locationtext", "milepost_text", "submitted_at", "submitted_by",
                    F.col("status").alias("reason"))


def edit_activity_report(stations: DataFrame, edits: DataFrame) -> DataFrame:
    """Per operator: edits entered, with an unknown name, with a bad number, valid, and applied."""
    c = classified_edits(stations, edits)
    applied = winning_edits(stations, edits).select("edit_id", F.lit(True).alias("applied"))
    c = c.join(applied, "edit_id", "left")
    return c.groupBy("submitted_by").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(F.col("status") == "unknown_station").alias("bad_name"),
        F.count_if(F.col("status").isin("missing", "malformed")).alias("bad_number"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.coalesce(F.col("applied"), F.lit(False))).alias("applied"),
    )


def publish_station_update(stations: DataFrame, edits: DataFrame, stations_root: str, rejected_root: str,
                           run_id: str | None = None) -> str:
    """Write the updated station table as a new version, and the rejected edits beside it.

    Returns the station version's folder. The previous version stays readable.
    A run repeated under its ``run_id`` writes only what it had not yet
    committed.
    """
    def once(table: DataFrame, root: str) -> str:
        done = store.committed_run(stations.sparkSession, root, run_id) if run_id else None
        return done["path"] if done else store.publish(table, root, run_id=run_id)

    path = once(apply_milepost_edits(stations, edits), stations_root)
    once(rejected_edits(stations, edits), rejected_root)
    return path
